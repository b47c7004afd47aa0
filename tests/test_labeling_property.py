"""Labeling and the time split against a brute-force version on random logs."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import transcript
from offerlens.operators import labeling, splitting

EVENTS = ["offer received", "offer viewed", "transaction", "offer completed"]

row = st.tuples(
    st.sampled_from(["p1", "p2", "p3"]),
    st.sampled_from(EVENTS),
    st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
    st.one_of(st.none(), st.sampled_from(["A", "B"])),
    st.none(),
)


def brute_force(rows):
    receipts = {(p, o, t) for p, e, t, o, _ in rows if e == "offer received"}
    views = [(p, o, t) for p, e, t, o, _ in rows if e == "offer viewed"]
    out = {}
    for p, o, t in receipts:
        later = [vt for vp, vo, vt in views
                 if vp == p and o is not None and vo == o and t is not None and vt is not None and vt >= t]
        first = min(later) if later else None
        out[(p, o, t)] = (None if first is None else first - t, 1 if later else 0)
    return out


def quantile(values, q=0.75):
    xs = sorted(values)
    pos = q * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_labels_and_split_match_brute_force(spark, rows):
    log = transcript(spark, rows)
    examples = labeling.label_examples(log)
    got = {(r.person, r.offer_id, r.received_time): (r.duration_view, r.label) for r in examples.collect()}
    want = brute_force(rows)
    assert got == want
    split = {(r.person, r.offer_id, r.received_time): (r.cutoff, r.training_label)
             for r in splitting.temporal_split(examples).collect()}
    for person in {k[0] for k in want}:
        times = [k[2] for k in want if k[0] == person and k[2] is not None]
        cutoff = quantile(times) if times else None
        for key in (k for k in want if k[0] == person):
            c, flag = split[key]
            assert c == (None if cutoff is None else pytest.approx(cutoff, rel=1e-12))
            assert flag == (1 if key[2] is not None and cutoff is not None and key[2] <= cutoff else 0)
