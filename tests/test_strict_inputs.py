"""Inputs that look valid at first sight; all rows are made up for the tests."""

import datetime
import json

import pytest

from offerlens.functions.columns import member_flag
from offerlens.operators import checks
from offerlens.sources.store import read_headed_csv, write_headed_csv

GOOD = '{"person": "p1", "event": "offer viewed", "time": 5, "value": {"offer id": "o1"}}'


def test_null_member_of_a_list_is_no_answer_for_the_list(spark):
    rows = spark.createDataFrame([(["web", None],), ([None],), (None,)], "channels array<string>")
    got = rows.select(member_flag("channels", "web"), member_flag("channels", "email")).collect()
    assert [tuple(r) for r in got] == [(1, 0), (0, 0), (None, None)]


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, scratch):
    texts = [" outer spaces ", 'a "quoted" word', "two\nlines", "comma, inside"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    write_headed_csv(rows, f"{scratch}/csv")
    back = read_headed_csv(spark, f"{scratch}/csv", rows.schema, drop_blank_header=False)
    assert [r.text for r in back.orderBy("n").collect()] == texts


def test_join_check_counts_one_row_for_each_id(spark):
    split = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o9", "a"), ("o1", "x")], "offer_id string, person string")
    offers = spark.createDataFrame([("o1",)], "id string")
    people = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    offer_join, person_join = checks.check_join_cardinality(split, offers, people).collect()
    assert tuple(offer_join) == ("offers", 4, 3, 1, 0, False)
    assert tuple(person_join) == ("customers", 3, 2, 1, 1, False)
