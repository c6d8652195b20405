"""The filter audit against filters applied one behind the other, for every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from usagelens.llm.filter_audit import filter_audit, positional_popcount


def test_bits_are_counted_per_position():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 1000, 4097):
        found = rng.integers(0, 1 << 32, n, np.uint32)
        assert positional_popcount(found).tolist() == [int((found >> b & 1).sum()) for b in range(32)]


def failures(docs):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, part or "", "".join(letter for letter, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < i)) if failed)


def expected(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    found, rows = list(failures(docs)), {}
    for part in {p for _, p, _ in found}:
        own = [(i, failed) for i, p, failed in found if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [i for i, failed in left if letter in failed]
                left = [(i, failed) for i, failed in left if letter not in failed]
                total[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in failed for _, failed in own) - len(gone),
                    sum(failed == letter for _, failed in own), len(good.intersection(gone)),
                    len(toxic.intersection(gone))]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return sorted((*key, *row) for key, row in rows.items())


def test_steps_equal_those_of_filters_in_a_row(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(400)]
    docs = [(0, None, "en"), (1, "", None), (2, " ", ""), (3, "é" * 30, "en")]
    for i in range(4, 160):
        words = rng.sample(vocabulary, 130) if i % 3 else rng.choices(vocabulary[:40], k=rng.randint(60, 140))
        text = " ".join(words)
        text = text.upper() if i % 7 == 0 else text
        text += " 50% #" if i % 5 == 0 else ""
        docs.append((i, text, rng.choice(["en", "fr"])))
    docs += [(200 + i, docs[i][1], "fr") for i in range(0, 60, 2)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 230, 2)]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, lang string, failed int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit(table, marks).collect())) == expected(docs, labels)
    # Repeated rows are equal to no smaller id, and further labels of an id don't repeat it.
    twice = filter_audit(table.union(table), marks.union(marks))
    assert twice.agg({"kept": "sum"}).first()[0] == 2 * sum(row[3] for row in expected(docs, labels))
    assert filter_audit(table.limit(0), marks).count() == 0
