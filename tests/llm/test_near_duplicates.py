"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from usagelens.llm import near_duplicates as operator
from usagelens.llm.near_duplicates import near_duplicates, without_near_duplicates
from usagelens.llm.text import WORD_PATTERN


def sets_of(texts, size):
    found = []
    for text in texts:
        w = re.findall(WORD_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} - {()}))
    return found


def brute_force(ids, sets):
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    smallest = {}
    for i, x in enumerate(ids):
        smallest[top(i)] = min(x, smallest.get(top(i), x))
    return [smallest[top(i)] for i in range(len(ids))]


def corpus(rng):
    """Invented texts: groups of edited copies, some large, and texts that stand alone."""
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "One", "one two", "ONE TWO", "\xc9 a", "\xe9 a"]
    for copies in (1, 1, 2, 3, 8, 40, 120):
        for _ in range(6 if copies < 40 else 1):
            base = rng.choices(words, k=rng.randint(20, 150))
            for _ in range(copies):
                own = base.copy()
                for _ in range(rng.randint(0, len(own) // 12)):
                    own[rng.randrange(len(own))] = rng.choice(words)
                texts.append(rng.choice([" ", "\n"]).join(own))
    return texts


@pytest.mark.parametrize("rare_list", [3, 64])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, rare_list):
    monkeypatch.setattr(operator, "RARE_LIST", rare_list)
    monkeypatch.setattr(operator, "MEMBERS", 16)
    monkeypatch.setattr(operator, "ASKING", 8)
    texts = corpus(random.Random(8))
    ids = random.Random(1).sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)],
                                 "doc_id long, text string, root string")
    sets = sets_of(texts, 2)
    expected = brute_force(ids, sets)
    rows = {r.doc_id: r for r in near_duplicates(docs, shingle_words=2).collect()}
    for i, group, items in zip(ids, expected, sets, strict=True):
        assert tuple(rows[i]) == (i, len(items), group, i == group)
    left = without_near_duplicates(docs, shingle_words=2)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected))


def test_documents_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    """Invented texts that share two thirds of their words, and one near copy."""
    rng = random.Random(2)
    template = " ".join(f"t{i}" for i in range(100))
    texts = [f"{template} {' '.join(f'w{rng.randrange(3000)}' for _ in range(60))}"
             for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, texts[7] + " end")],
                                 "doc_id long, text string")
    rows = {}
    real = operator.staged

    def counted(df, name):
        rows[name] = (found := real(df, name)).count()
        return found

    monkeypatch.setattr(operator, "staged", counted)
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=2).collect()}
    assert groups == {i: i for i in range(400)} | {400: 7}
    assert rows["mixed-clusters"] > 300
    assert rows["rare-pairs"] == rows["crowded-clusters"] == 0


def test_repeated_rows_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, None)],
                                 "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(1, 3, 1, True)] * 2 + [(None, 3, 1, False), (None, 0, None, True),
                                                  (2, 0, 2, True)], key=str)
    assert sorted(map(tuple, without_near_duplicates(docs).collect()), key=str) == sorted(
        [(1, text), (None, None), (2, None)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
