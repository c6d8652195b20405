"""Token counts against the tokenizer run on each whole text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import sentencepiece

from usagelens.llm.token_counts import count_tokens, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def whole(texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return [len(model.encode(t or "")) for t in texts]


def odd_texts():
    rng = random.Random(5)
    bits = ["a", "the", " ", "  ", "\n", "\t", "é", "▁", " ", "　", "<s>", "</s>",
            "日本", "\U0001f600", ".", "\x01", "hello", "ing"]
    made = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(1500)]
    return [None, "", " ", "  ", " a", "a ", "a  ", "\n", *made]


def test_counts_equal_those_of_whole_texts():
    texts = odd_texts()
    assert count_tokens(pa.array(texts), MODEL).tolist() == whole(texts)
    assert count_tokens(pa.array(texts)[7:99], MODEL).tolist() == whole(texts[7:99])
    assert count_tokens(pa.array([None, ""], pa.string()), MODEL).tolist() == [0, 0]


def test_rows_keep_ids_and_ignore_other_columns(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (2, "word " * 5000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, token_counts(docs, MODEL).collect()), key=str)
    n = whole(["a b", rows[3][1]])
    assert got == sorted([(1, 3, n[0], False)] * 2 + [(None, 0, 0, False), (2, 25000, n[1], True)],
                         key=str)
    assert token_counts(docs.limit(0), MODEL).count() == 0
