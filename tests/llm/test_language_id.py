"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os
import random

from usagelens.llm.language_id import identify_languages, train
from usagelens.llm.queries import document_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).join(labels, "doc_id").where(
        "held_out and lang is not null").collect()
    right = sum(r.lang == r.lang_pred for r in rows)
    assert len(rows) > 250 and right >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_many_languages(spark):
    """Three hundred made-up languages, each with letters and endings of its own."""
    rng = random.Random(9)
    rows = []
    for k in range(300):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        rows += [(f"l{k:03}", i, " ".join("".join(rng.choices(syllables, k=2)) for _ in range(60)))
                 for i in range(12)]
    docs = spark.createDataFrame(rows, "lang string, part int, text string")
    model = train(docs.where("part < 9"))
    assert len(model.languages) == 300
    held_out = identify_languages(docs.where("part >= 9"), model)
    assert held_out.where("lang = lang_pred").count() >= 0.97 * 900


def test_odd_texts(spark):
    texts = {"en": "the cat and the dog with this ", "de": "der Hund und die Katze mit ", }
    rows = [(i, t * (i % 5 + 1), lang, None) for i in range(40) for lang, t in texts.items()]
    rows += [(90, None, "en", 1.0), (91, "123 !?", "de", 1.0), (92, "", None, 1.0),
             (93, "日本語", None, 1.0), (94, "the dog " * 100_000, None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, train(docs)).where("doc_id >= 90").collect()}
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3
    assert got[93].lang_pred in texts and got[94].lang_pred == "en"
    nothing = train(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), train(docs)).count() == 0
