"""Repeated passages against a search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from usagelens.llm.repeated_passages import without_repeated_passages
from usagelens.llm.text import WORD_PATTERN


def brute_force(texts, size):
    """Kept words of each text when every window is compared with all others."""
    split = [re.findall(WORD_PATTERN, t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    kept = []
    for w in split:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1
                for j in range(i, i + size)}
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return kept


def corpus(rng):
    """Invented texts that share passages of all lengths, some nested, some within one text."""
    words = [f"w{i}" for i in range(60)]
    shared = [rng.choices(words, k=rng.randint(8, 90)) for _ in range(6)]
    texts = []
    for _ in range(90):
        parts = []
        for _ in range(rng.randint(0, 5)):
            if rng.random() < 0.5:
                passage = rng.choice(shared)
                a = rng.randint(0, 10)
                parts += passage[a:len(passage) - rng.randint(0, 10)]
            else:
                parts += rng.choices(words, k=rng.randint(0, 50))
        texts.append(rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "  "])
                                                     for w in parts))
    return [*texts, None, "", "  ", texts[0], "a " * 300, "a b " * 40, "é " * 36]


def test_same_words_stay_as_in_a_search_over_all_windows(spark):
    for seed, size in ((1, 35), (2, 12), (3, 5)):
        texts = corpus(random.Random(seed))
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                     "doc_id long, text string, n_words string")
        rows = {r.doc_id: r for r in without_repeated_passages(docs, size).collect()}
        assert len(rows) == len(texts)
        for i, kept in enumerate(brute_force(texts, size)):
            total = len(re.findall(WORD_PATTERN, texts[i] or ""))
            assert re.findall(WORD_PATTERN, rows[i].text or "") == kept
            assert (rows[i].n_words, rows[i].n_removed) == (total, total - len(kept))
            if len(kept) == total:
                assert rows[i].text == texts[i]


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "text string, _x int")).count() == 0
