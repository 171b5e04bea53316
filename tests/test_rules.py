"""Typing and parsing rules on rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import age_accepted, typed_age, lenient_date, full_name, \
    silver_status_message


def test_age_typing(spark):
    texts = [None, "", "42", "-7", "007", " 42", "42 ", "42.5", "1e2", "abc",
             "9223372036854775807", "9223372036854775808", "٤٢"]
    df = spark.createDataFrame([(t,) for t in texts], "age string")
    got = {r.age_text: (r.ok, r.typed) for r in df.select(
        F.col("age").alias("age_text"), age_accepted(F.col("age")).alias("ok"),
        typed_age(F.col("age")).alias("typed")).collect()}
    assert got[None] == (True, None)
    assert got[""] == (True, None)
    assert got["42"] == (True, 42)
    assert got["-7"] == (True, -7)
    assert got["007"] == (True, 7)
    assert got["9223372036854775807"] == (True, 9223372036854775807)
    for refused in (" 42", "42 ", "42.5", "1e2", "abc", "9223372036854775808", "٤٢"):
        assert got[refused][0] is False, refused


def test_lenient_dates(spark):
    june28 = dt.date(2024, 6, 28)
    cases = {"6/28/2024": june28, " 6/28/2024 ": june28, "06/28/2024": june28,
             "2024-06-28": june28, "2024-6-28": june28, "28-Jun-2024": june28,
             "28-JUN-2024": june28, "28-jun-2024": june28, "2/29/2024": dt.date(2024, 2, 29),
             "2/30/2024": None, "13/01/2024": None, "6/28/24": None, "06-08-2024": None,
             "2024": None, "n/a": None, "": None, "2024-06-28 10:11:12": None, "TBD": None,
             "1719532800": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", lenient_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), (None, "Ruiz"), ("Ana", None), ("", "")],
                               "f string, l string")
    got = [r.n for r in df.select(full_name(F.col("f"), F.col("l")).alias("n")).collect()]
    assert got == ["Ana Ruiz", None, None, " "]


def test_status_message():
    assert silver_status_message(3, 2, 10) == \
        "Silver OK — passengers: 3, airports: 2, bookings: 10"
