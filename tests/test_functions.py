"""Column functions on single values."""

import pytest
from pyspark.sql import functions as F

from shoppulse.functions.text import contains_all, mask_phone, plain_decimal, search_terms
from shoppulse.functions.times import completed_years, utc_date, utc_hour, wall_clock_valid


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x"))).first()[0]


@pytest.mark.parametrize("tel,masked", [("13812345678", "*******5678"),
                                        ("+8613812345678", "*******2345678"),
                                        ("12345", "*******"), ("", "*******"), (None, None)])
def test_mask_phone(spark, tel, masked):
    assert one(spark, mask_phone, tel) == masked


@pytest.mark.parametrize("text,value", [("100.10", "100.10"), (" 12.30", "12.30"),
                                        ("-5.00", "-5.00"), ("1.005", "1.01"), ("", None),
                                        ("abc", None), ("1,234.50", None), (None, None),
                                        ("1e3", None)])
def test_plain_decimal(spark, text, value):
    got = one(spark, plain_decimal, text)
    assert (None if got is None else str(got)) == value


@pytest.mark.parametrize("text,ok", [("2020-11-06 20:32:00", True), ("2020/11/06 20:32:00", True),
                                     ("2020-11-06T20:32:00Z", False), ("2020-11-06 20:32", False),
                                     ("2020-02-30 10:00:00", False), ("2020-11/06 20:32:00", False),
                                     ("2020-11-06 24:00:00", False), (None, False),
                                     ("2020-11-06 20:32:00.5", False)])
def test_wall_clock_forms(spark, text, ok):
    assert one(spark, wall_clock_valid, text) is ok


def test_utc_date_and_hour(spark):
    assert one(spark, utc_date, 1604620799999, "bigint") == "2020-11-05"
    assert one(spark, utc_hour, 1604620799999, "bigint") == "23"
    assert one(spark, utc_date, 1604620800000, "bigint") == "2020-11-06"
    assert one(spark, utc_hour, 1604620800000, "bigint") == "00"


@pytest.mark.parametrize("birthday,age", [("2000-11-06", 20), ("2000-11-07", 19),
                                          ("0000-00-00", None), (None, None),
                                          ("2000-02-29", 20), ("2000-1-5", None)])
def test_completed_years(spark, birthday, age):
    assert one(spark, lambda c: completed_years(c, F.lit("2020-11-06")), birthday) == age


@pytest.mark.parametrize("name,keyword,hit", [
    ("Red Kettle", "kettle RED", True), ("Red Kettle", "red\tblue", False),
    ("Halvard Straße", "strasse", False), ("100% cotton", "100%", True),
    ("100 cotton", "10_", False), (None, "", True), (None, "a", False),
    ("ＰＲＯ cup", "ｐｒｏ", True), ("ＰＲＯ cup", "pro", False),
    ("a b", "a b", True), ("a b", "a b", False)])
def test_keyword_terms(spark, name, keyword, hit):
    df = spark.createDataFrame([(name, keyword)], "n string, k string")
    got = df.select(contains_all(F.col("n"), search_terms(F.col("k")))).first()[0]
    assert got is hit
