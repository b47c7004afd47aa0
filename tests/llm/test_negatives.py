"""Hard negatives against a plain search over all pairs."""

import random

import pytest

from offerlens.llm import negatives

ROWS = "vec_id long, label int, embedding array<double>, vector string"


def plain(rows, anchor_ids, positives=5, count=5, low=80, high=100) -> set[tuple]:
    out = set()
    for a in anchor_ids:
        label, vector = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (_, v) in rows.items() if i != a)
        for minus, p in [s for s in scored if rows[s[1]][0] == label][:positives]:
            near = [(s, i) for s, i in scored if rows[i][0] != label and low * -minus <= 100 * -s <= high * -minus]
            out |= {(a, p, rank, i, -minus, -s) for rank, (s, i) in enumerate(near[:count], 1)}
    return out


@pytest.fixture(scope="module")
def embedded(spark):
    """Vectors made up for the test, with many ties, one very common vector and odd rows."""
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.randrange(-2, 9) / 4 for _ in range(3)], "other") for i in range(300)]
    rows += [(i, i % 3, [1.0, 1.0, 1.0], "other") for i in range(300, 450)]
    odd = [(500, None, [1.0] * 3, ""), (501, 1, None, ""), (502, 1, [1.0, None, 1.0], ""), (503, 1, [1.0, float("nan"), 1.0], ""),
           (504, 1, [1.0, float("-inf"), 1.0], ""), (None, 1, [1.0] * 3, ""), rows[0]]
    frame = spark.createDataFrame([*rows, *odd], ROWS).repartition(5)
    return frame, {i: (label, [int(x * 256 // 1) for x in v]) for i, label, v, _ in rows}


@pytest.mark.parametrize(("every", "options"), [
    (1, {}), (20, {"group": 7}), (20, {"positives": 2, "count": 3, "low": 50, "high": 90})])
def test_negatives_equal_a_plain_search(embedded, every, options):
    frame, rows = embedded
    usable = negatives.usable(frame)
    assert {(r.vec_id, r.label, tuple(r.vector)) for r in usable.collect()} == {(i, n, tuple(v)) for i, (n, v) in rows.items()}
    named = {"negatives" if k == "count" else k: v for k, v in options.items()}
    got = [tuple(r) for r in negatives.hard_negatives(usable, usable.where(f"vec_id % {every} = 0"), **named).collect()]
    expected = plain(rows, [i for i in rows if i % every == 0], **{k: v for k, v in options.items() if k != "group"})
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_no_anchor_and_no_partner(embedded):
    usable = negatives.usable(embedded[0])
    assert negatives.hard_negatives(usable, usable.limit(0)).count() == 0
    assert negatives.hard_negatives(usable.where("vec_id = 1"), usable.where("vec_id = 1")).count() == 0
