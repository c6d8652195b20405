"""Packing: ids against the tokenizer on whole texts, and the fill of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from usagelens.llm.packing import best_two_fit, packed_documents, token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(3)
    bits = ["a", "the", " ", "  ", "\n", "\t", "é", "\x85", "\xa0", "\x1c", "　", "'s", "12",
            "<|endoftext|>", "日本", "\U0001f600", ".", "!?", "hello", " "]
    texts = [None, "", " ", *("".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(800))]
    tokenizer = Tokenizer.from_file(PATH)
    ids, first = token_ids(pa.array(texts), PATH)
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[first[i]:first[i + 1]].tolist() == expected


def test_two_pieces_replace_the_smallest_one():
    bins, places = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] and bins[1] != bins[0]
    assert sorted(places[[0, 2, 3]]) == [0, 6, 8]


def test_bins_hold_and_are_nearly_full():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, 2048)
    bins, places = best_two_fit(lengths, 2048)
    filled = np.bincount(bins, lengths)
    assert filled.max() <= 2048 and len(filled) <= np.ceil(lengths.sum() / 2048) * 1.002 + 1
    content = defaultdict(list)
    for b, p, n in zip(bins, places, lengths, strict=True):
        content[b].append((p, n))
    for rows in content.values():
        at = 0
        for place, n in sorted(rows):
            assert place == at
            at += n


def test_documents_are_cut_only_beyond_a_sequence(spark):
    texts = [(1, "word " * 4000, "x"), (2, None, "y"), (3, "short", "z"), (3, "short", "z"),
             (None, "", None), (5, "a" * 10, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, length string")
    rows = packed_documents(docs, PATH, with_ids=True).collect()
    whole_ids = whole(texts[0][1]) + [0]
    long = sorted((r for r in rows if r.doc_id == 1), key=lambda r: r.piece)
    assert [i for r in long for i in r.ids] == whole_ids
    assert [r.length for r in long][1:] == [2048] * (len(long) - 1)
    assert [r.start for r in long] == [sum(x.length for x in long[:k]) for k in range(len(long))]
    assert sum(r.doc_id == 3 for r in rows) == 2
    assert [r.ids for r in rows if r.doc_id in (2, None)] == [[0], [0]]
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert packed_documents(docs.limit(0), PATH).count() == 0
