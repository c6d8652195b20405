"""The corpus pipeline: every step on odd rows, on no rows, and on the test tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from usagelens.llm.mixing import mixed_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def odd_documents(spark):
    rng = random.Random(12)
    words = ["the", "cat", "and", "dog", "house", "Tür", "é", "x1", "river", "stone"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 200))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", None]), 3, None) for i in range(60)]
    return spark.createDataFrame(
        [*rows, rows[0], rows[0], (None, rows[1][1], None, None, None, "x"), (70, None, "en", "a", 0, ""),
         (71, "", "en", "a", 0, ""), (72, "123 ?!", None, "c", 6, ""), (73, "cat dog\n" * 9000, "en", "a", 1, "")],
        SCHEMA)


@pytest.mark.parametrize("name,step", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_each_step_takes_odd_rows_and_none(spark, name, step):
    docs = odd_documents(spark)
    found, nothing = step(spark, docs, ""), step(spark, docs.limit(0), "")
    assert found.count() > 0 and nothing.count() == 0
    if name != "packing":
        assert found.columns == nothing.columns == docs.columns
        assert {f.dataType for f in found.schema} == {f.dataType for f in docs.schema}


def test_languages_follow_the_texts_and_need_no_labels(spark):
    texts = {"en": "the cat and the dog with this ", "de": "der Hund und die Katze mit "}
    rows = [(i, t * (i % 5 + 1), lang) for i in range(40) for lang, t in texts.items()]
    rows += [(90, texts["en"] * 3, "de"), (91, texts["de"], None), (92, "123 !?", "en"), (93, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert got[90] == "en" and got[91] == "de" and not {92, 93} & set(got)
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, bare, "").collect()
    assert len(kept) == len(rows) - 2 and {r.lang for r in kept} == {None}


def test_mixed_documents_are_whole_or_made_of_their_words(spark):
    docs = odd_documents(spark).where("doc_id < 60").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = mixed_documents(docs, block=16).collect()
    times = Counter(r.doc_id for r in rows)
    assert max(times.values()) <= 2
    for r in rows:
        rest = iter(texts[r.doc_id].split())
        assert r.text.split() and all(word in rest for word in r.text.split())
    assert sum(r.text == texts[r.doc_id] for r in rows) > len(texts) / 2


def test_whole_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += r.length
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    assert filled and max(filled.values()) <= 2048
    assert len(filled) <= sum(filled.values()) / 2048 * 1.05 + 1
