"""Lenient readers of raw text values."""

import datetime as dt

from pyspark.sql import functions as F

from huddle.functions import path_stamp, play_type_simple, to_bool, to_int, to_utc_timestamp_iso


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("v")).first().v


def test_to_int(spark):
    cases = {"31": 31, " 31 ": 31, "3.5": 3, "-3.5": -3, "--": None, "n/a": None, "": None,
             "99999999999": None, None: None}
    for raw, want in cases.items():
        assert one(spark, to_int, raw) == want, raw


def test_to_bool(spark):
    cases = {"true": True, "TRUE": True, "False": False, "yes": None, "1": None, None: None}
    for raw, want in cases.items():
        assert one(spark, to_bool, raw) == want, raw


def test_to_timestamp(spark):
    cases = {
        "2024-09-08T17:05Z": dt.datetime(2024, 9, 8, 17, 5),
        "2024-09-08T17:05:07Z": dt.datetime(2024, 9, 8, 17, 5, 7),
        "2024-09-08 17:05-05:00": dt.datetime(2024, 9, 8, 22, 5),
        "2024-09-08T17:05": dt.datetime(2024, 9, 8, 17, 5),
        "2024-09-08T17:05:07.250Z": dt.datetime(2024, 9, 8, 17, 5, 7, 250000),
        "TBD": None, "": None, "2024": None,
    }
    for raw, want in cases.items():
        assert one(spark, to_utc_timestamp_iso, raw) == want, raw


def test_path_stamp_takes_the_last_stamp(spark):
    path = "archive/20250201T000000Z/raw/plays/game_1_20241009T210000Z.json"
    assert one(spark, path_stamp, path) == dt.datetime(2024, 10, 9, 21, 0)
    assert one(spark, path_stamp, "raw/games/no_stamp.json") is None


def test_play_classes(spark):
    cases = {"Rush": "Other", "Fake Punt Run": "Run", "PUNT": "Punt", " pass ": "Pass",
             "Field Goal Good": "Field Goal", None: "Other"}
    for raw, want in cases.items():
        assert one(spark, play_type_simple, raw) == want, raw


def test_fractions_are_cut_not_rounded(spark):
    rows = spark.createDataFrame([("6.9999999", 6), ("-3.99999999", -3), (" 31.9 ", 31), (".5", 0), ("1e3", 1000), ("--", None)], "x string, want int")
    assert all(r.got == r.want for r in rows.withColumn("got", to_int("x")).collect())
