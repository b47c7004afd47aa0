"""Stretches of a document that repeat themselves word by word, such as looping generated text.

A run is a stretch that repeats its first ``period`` words and can't be made
longer in either direction.  Every run starts from a Lyndon word, one that is
smaller than all its own endings, and a text has at most two such candidates
for each place: one in the order of the words and one in the reverse order.
Each candidate is extended in both directions by longest common extensions,
from suffix trees of the text and of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.suffix_tree import Extensions
from offerlens.llm.words import free_name, map_texts

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: Multipliers that make one number of three words or of a word and its stretch.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def recurring(words: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches (first word, end) in which every three words in a row occur ``least`` times or more.

    Stretches are cut again until this holds within each, so that only text
    that may repeat itself is left.  Two triples with one hash count together,
    which can only keep more.
    """
    values = words.astype(np.uint64)
    triples = values[:-2] * SPREAD[0] + values[1:-1] * SPREAD[1] + values[2:] * SPREAD[2]
    kept = np.arange(len(triples))
    while len(kept):
        new = np.diff(kept, prepend=-2) > 1
        stretch = np.cumsum(new).astype(np.uint64)
        keys = (triples[kept] ^ (triples[kept] >> np.uint64(29))) + stretch * SPREAD[0]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        often = counts[which] >= least
        if often.all():
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(kept)) - 1
            yield from zip(kept[begins].tolist(), (kept[ends] + 3).tolist(), strict=True)
            return
        kept = kept[often]


def lyndon_ends(rank: list[int]) -> np.ndarray:
    """For each place the end of the longest Lyndon word from there, in both orders; -1 for none.

    That word ends where the next smaller suffix starts.  ``rank`` holds the
    place of each suffix in lexical order, the end of the text included.
    """
    ends = np.full((2, len(rank)), -1, np.int64)
    for row, sign in zip(ends, (1, -1), strict=True):
        waiting: list[int] = []
        for i, r in enumerate(rank):
            while waiting and sign * rank[waiting[-1]] > sign * r:
                row[waiting.pop()] = i
            waiting.append(i)
    return ends[:, :-1]


def runs_of(words: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a text of word numbers, by start, then period."""
    n = len(words)
    after, before = Extensions(words.tolist()), Extensions(words[::-1].tolist())
    _, start = np.nonzero((ends := lyndon_ends(after.rank.tolist())) > 0)
    end = ends[ends > 0]
    period = end - start
    left, right = before(n - start, n - end), after(start, end)
    found = np.stack([start - left, period + left + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, repeats * period)], axis=0)


def periodic_runs(words: list[bytes], repeats: int, shortest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a list of words."""
    numbers: dict[bytes, int] = {}
    text = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # A run of q words repeated r times holds each of its triples r - 1 times or more.
    least = min(repeats - 1, max(shortest, repeats) - 2)
    stretches = recurring(text, least) if least > 1 else [(0, len(text))]
    found = [runs_of(text[a:b], repeats, shortest) + [a, 0, 0] for a, b in stretches if b - a >= max(shortest, repeats)]
    return np.concatenate([np.zeros((0, 3), np.int64), *found])


def first_periods(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by single spaces, without those that only repeat a run's first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4,
              shortest: int = 6) -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for every document.

    ``runs`` lists (start, length, period), in words between ASCII white space,
    of each run with ``repeats`` (2 or more) times its period and ``shortest``
    words or more; runs may overlap.  ``collapsed`` is the text with each run
    cut to its first period.  A null or empty text has no runs and an empty
    ``collapsed``; repeated rows and rows without an id each get a row.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period twice or more")

    def compute(texts: list[bytes]) -> dict:
        runs, collapsed = [], []
        for text in texts:
            words = text.split()
            found = periodic_runs(words, repeats, shortest)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
            collapsed.append(first_periods(words, found) if len(found) else b" ".join(words))
        return {"runs": pa.array(runs, RUNS), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}

    key = free_name("id", ["runs", "collapsed"])
    found = map_texts(docs, {key: F.col(id_col)}, F.col(text_col),
                      "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", compute)
    return found.withColumnRenamed(key, id_col)
