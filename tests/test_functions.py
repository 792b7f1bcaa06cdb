"""Edge cases of the Column functions, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.functions import (
    add_months_snapped, capitalise_first, composite_key, control_trim,
    epoch_seconds, flat_discount, lenient_int, tiered_discount, tokenize,
    valid_phone, is_exact_digits, has_digit_run, text_length)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_discounts(spark):
    amounts = [-5.0, 14.99, 15.0, 19.99, 20.0, 20.5, None]
    df = one_col(spark, amounts, "double").select(
        "v", flat_discount("v").alias("r"), tiered_discount("v").alias("t"),
        (F.col("v") - flat_discount("v")).alias("n"))
    got = {r.v: (r.r, r.t, r.n) for r in df.collect()}
    assert got[-5.0] == (0, 0, -5.0)
    assert got[14.99] == (0, 0, 14.99)
    assert got[15.0] == (0, 3, 15.0)
    assert got[19.99] == (0, 3, 19.99)
    assert got[20.0] == (3, 3, 17.0)
    assert got[20.5] == (3, 4, 17.5)
    assert got[None] == (3, None, None)


def test_lenient_int(spark):
    df = one_col(spark, ["85123A", " 12 ", "12.7", "PORT", None, "99999999999", "12\n", "-7", "2147483648"])
    assert [r[0] for r in df.select(lenient_int("v")).collect()] == [
        None, 12, None, None, None, None, None, -7, None]


def test_composite_key(spark):
    df = spark.createDataFrame([(None, "a"), (None, None), ("1", "2")], "a string, b string")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["a", "", "1|2"]


def test_digit_checks(spark):
    df = one_col(spark, [10001, 1234, 123456], "int")
    rows = df.select("v", is_exact_digits("v").alias("full"), (~has_digit_run("v")).alias("none")).collect()
    assert {r.v: (r.full, r.none) for r in rows} == {
        10001: (True, False), 1234: (False, True), 123456: (False, False)}


def test_phone(spark):
    # Made-up numbers for the test.
    values = ["0600000001", " 0600000001", "0600000001\t", "+33600000001", "8600000001",
              "06000000011", "060000000", "", "06 00 00 00 01", None, "\x000600000001\n"]
    got = [r[0] for r in one_col(spark, values).select(valid_phone("v")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, None, True]


def test_tokenize(spark):
    values = [" a  b  ", "", "   ", "a\tb c", "x", None]
    got = [r[0] for r in one_col(spark, values).select(tokenize("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], ["x"], None]


def test_control_trim_and_length(spark):
    df = one_col(spark, ["\t é ß \n", "abc", "  "])
    rows = df.select(control_trim("v").alias("t"), text_length("v").alias("n"),
                     text_length("v", trim=True).alias("m")).collect()
    assert [(r.t, r.n, r.m) for r in rows] == [("é ß", 7, 3), ("abc", 3, 3), ("", 2, 0)]


def test_add_months(spark):
    df = one_col(spark, [dt.date(2010, 12, 31), dt.date(2011, 2, 28), dt.date(2011, 1, 15), None], "date")
    snapped = [r[0] for r in df.select(add_months_snapped("v", 2)).collect()]
    plain = [r[0] for r in df.select(add_months_snapped("v", 2, snap_month_end=False)).collect()]
    assert snapped == [dt.date(2011, 2, 28), dt.date(2011, 4, 30), dt.date(2011, 3, 15), None]
    assert plain == [dt.date(2011, 2, 28), dt.date(2011, 4, 28), dt.date(2011, 3, 15), None]


def test_epoch_seconds_ignores_session_zone(spark):
    df = one_col(spark, [dt.date(2011, 1, 1)], "date")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert df.select(epoch_seconds("v")).first()[0] == 1293840000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("token,expected", [
    ("aB", "AB"), ("cD", "CD"), ("éTé", "ÉTé"), ("", ""), ("ß", "ß"), ("1x", "1x")])
def test_capitalise_first(spark, token, expected):
    df = one_col(spark, [token])
    assert df.select(capitalise_first(F.col("v"))).first()[0] == expected
