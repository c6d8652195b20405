"""Byte pairs: ids against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken

from usagelens.llm.byte_pairs import SPLIT, decoded, encoded, load

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
BITS = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "é", "\x85", "\xa0", "\x1c", "　", "'s", "12",
        "<|endoftext|>", "日本", "\U0001f600", ".", "!?", "don't", "'LL", "ж", "ß,"]


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=load(PATH).ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rng = random.Random(5)
    texts = [None, "", " ", *("".join(rng.choices(BITS, k=rng.randint(0, 40))) for _ in range(600))]
    rows = [(i // 2, text, "x") for i, text in enumerate(texts)]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encoded(docs, PATH)
    own = library()
    ids = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found.collect())
    assert ids == sorted((i, own.encode_ordinary(text or "")) for i, text, _ in rows)
    back = sorted((r.doc_id, bytes(r.decoded)) for r in decoded(found, PATH).collect())
    assert back == sorted((i, (text or "").encode()) for i, text, _ in rows)
    assert decoded(encoded(docs.limit(0), PATH), PATH).count() == 0


def test_a_match_of_any_length_merges_like_the_librarys():
    rng = random.Random(7)
    own, vocabulary = library(), load(PATH)
    for n in (300, 4095, 4096, 60_000):
        for letters in ("abcdeinrst", "a", "ab", "éaж"):
            text = "".join(rng.choices(letters, k=n))
            assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == own.encode_ordinary(text)
