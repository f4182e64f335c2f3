"""Edges of text, date and JSON rules."""

import pytest

from pyspark.sql import functions as F
from shoppulse.functions.jsonfields import parse_object
from shoppulse.functions.text import contains_all, search_terms
from shoppulse.functions.times import calendar_day, wall_clock_valid


@pytest.mark.parametrize(("body", "valid"), [
    ('{"a":1}', True), (' {"a":[{"b":[1]}]}\n', True), ('{"a":"}] [{"}', True), ("{}", True),
    ('{"a":1}{"b":2}', False), ('{"a":1} }', False), ('{"a":1},{"b":2}', False), ('{"a":1}] [{"b":2}', False),
    ("[1]", False), ("null", False), ("", False), (None, False), ('{"a":', False)])
def test_a_body_is_one_json_object(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(parse_object(F.col("body")).isNotNull()).first()[0] is valid


def test_times_end_where_their_form_ends(spark):
    df = spark.createDataFrame([("2025-06-07 10:00:00",), ("2025-06-07 10:00:00\n",)], "t string")
    assert [r[0] for r in df.select(wall_clock_valid(df.t)).collect()] == [True, False]


def test_only_plain_dates_name_a_day():
    assert str(calendar_day("2025-06-07")) == "2025-06-07"
    assert not any(map(calendar_day, ["2025-W23-6", "20250607", "2025-02-30", "", None, "2025-06-07\n"]))


def test_capital_sigma_matches_inside_longer_words(spark):
    df = spark.createDataFrame([("ΛΟΓΟΣΤΥΠΟ", "ΛΟΓΟΣ")], "name string, keyword string")
    assert df.select(contains_all(df.name, search_terms(df.keyword))).first()[0]
