"""Quality measures against plain Python counts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from usagelens.llm.quality_rules import quality
from usagelens.llm.text import WORD_PATTERN


def counted(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(WORD_PATTERN, x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts(spark):
    rng = random.Random(4)
    bits = ["a", "the", "b#", "é&<", "\U0001f600", "c", "d", "\n", "\n", "\x0b", " ", "\xa0", "\x1c"]
    texts = [None, "", "\n\n", "x " * 30, "the cat sat " * 4000,
             *("".join(rng.choice(bits) + rng.choice([" ", "", "\r"]) for _ in range(rng.randint(0, n)))
               for n in (9, 60, 400) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int")
    rows = quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == counted(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)
    assert quality(docs.limit(0)).count() == 0


def test_stop_words_judge_only_languages_with_a_list(spark):
    """Made-up texts without any listed word; the last is Italian prose."""
    russian = " ".join(f"слово{i} приходит" for i in range(20))
    latin = " ".join(f"kelime{i} geliyor" for i in range(20))
    italian = ("Il mercato apre presto e i banchi sono pieni di frutta che arriva dai campi vicini; "
               "chi viene per primo sceglie la merce migliore e non deve aspettare a lungo")
    rows = [(0, russian, None), (1, russian, "ru"), (2, latin, "tr"), (3, latin, None),
            (4, latin, "en"), (5, italian, None), (6, italian, "it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality(docs, lang_col="lang").collect()}
    assert kept == {0: True, 1: True, 2: True, 3: False, 4: False, 5: True, 6: True}


def test_good_documents_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id") \
        .where("not base_failed").collect()
    good = [r.kept for r in rows if r.quality]
    bad = [r.kept for r in rows if not r.quality]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.6 * len(bad)
