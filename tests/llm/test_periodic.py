"""Runs of repeated words against a plain search over all periods."""

import random

import numpy as np
import pytest

from offerlens.llm import periodic
from offerlens.llm.suffix_tree import Extensions


def plain_runs(words: list, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize(("repeats", "shortest"), [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_a_plain_search(repeats, shortest):
    rng = random.Random(repeats)
    for _ in range(400):
        n, letters = rng.randint(0, 50), rng.choice([1, 2, 3, 8])
        words = [b"%d" % rng.randrange(letters) for _ in range(n)]
        if n and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randint(1, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert [tuple(r) for r in periodic.periodic_runs(words, repeats, shortest).tolist()] == plain_runs(words, repeats, shortest)


def test_extensions_equal_a_plain_count():
    rng = random.Random(5)
    text = [rng.randrange(2) for _ in range(70)]
    pairs = np.array([(a, b) for a in range(71) for b in range(71) if a != b])

    def agree(a, b):
        return next((k for k in range(70) if a + k >= 70 or b + k >= 70 or text[a + k] != text[b + k]), 70)

    assert Extensions(text)(pairs[:, 0], pairs[:, 1]).tolist() == [agree(a, b) for a, b in pairs.tolist()]


def test_documents_with_odd_rows(spark):
    loop = "so it goes " * 3000
    rows = [(1, "go " * 7 + "home", 1), (2, None, 1), (3, "", 1), (None, "a b a b a b a b", 1), (1, "go " * 7 + "home", 1),
            (4, f"x\t{loop}\nend", 1), (5, "a b c a b c a b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.find_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [(0, 7, 1)], "go home"), (1, [(0, 7, 1)], "go home"), (2, [], ""), (3, [], ""), (None, [(0, 8, 2)], "a b"),
        (4, [(1, 9000, 3)], "x so it goes end"), (5, [], "a b c a b c a b c")], key=str)
    assert periodic.find_runs(docs.limit(0)).count() == 0
