"""Column functions: ISO time parsing, text cleaning and the twelve match features."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.functions.features import add_match_features
from matchlake.functions.text import clean_text
from matchlake.functions.times import parse_iso_timestamp


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2016-08-26T20:30:00", dt.datetime(2016, 8, 26, 20, 30)),
        ("2016-08-26T18:30:00Z", dt.datetime(2016, 8, 26, 18, 30)),
        (" 2016-08-26T18:30:00Z ", dt.datetime(2016, 8, 26, 18, 30)),
        ("2016-09-19T23:10:36.1", dt.datetime(2016, 9, 19, 23, 10, 36, 100000)),
        ("2016-09-19T23:10:36.123456", dt.datetime(2016, 9, 19, 23, 10, 36, 123456)),
        ("2023-10-29T01:30:00+02:00", dt.datetime(2023, 10, 28, 23, 30)),
        ("2023-10-29T01:30:00-01:30", dt.datetime(2023, 10, 29, 3, 0)),
        ("n/a", None),
        ("", None),
        ("2016-08-26 20:30:00", None),
        ("2016-02-30T20:30:00", None),
        ("2016-09-19T23:10:36.1234567", None),
        ("\t2016-08-26T20:30:00", None),
        (None, None),
    ],
)
def test_parse_iso_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_iso_timestamp(F.col("t")).alias("p")).first()["p"] == expected


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2023-10-29T01:30:00Z",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        value = df.select(parse_iso_timestamp(F.col("t")).alias("p")).first()["p"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value == dt.datetime(2023, 10, 29, 1, 30)


def test_clean_text(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), ("",), (None,), ("\ta",), ("a ",)], "t string")
    out = [r["c"] for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert out == ["a", None, None, None, "\ta", "a "]


FEATURE_CASES = [
    # gf, ga, home: difference, outcome, category, total, goalless, intensity, blowout, points
    (0, 0, True, 0, "draw", "low", 0, True, "normal", False, 1),
    (1, 0, True, 1, "win", "low", 1, False, "normal", False, 3),
    (1, 1, False, 0, "draw", "normal", 2, False, "normal", False, 1),
    (3, 1, True, 2, "win", "normal", 4, False, "normal", False, 3),
    (4, 1, True, 3, "win", "high", 5, False, "high", True, 3),
    (1, 4, False, -3, "loss", "high", 5, False, "high_away", True, 0),
    (None, 2, False, None, "draw", "normal", None, False, "normal", False, 1),
]


@pytest.mark.parametrize("case", FEATURE_CASES)
def test_match_features(spark, case):
    gf, ga, home, diff, outcome, category, total, goalless, intensity, blowout, points = case
    df = spark.createDataFrame(
        [(1, dt.datetime(2023, 12, 30, 15, 0), 1, 2, gf, ga, home)],
        "matchID bigint, matchDateTimeUTC timestamp_ntz, teamID bigint, opponentID bigint, "
        "goalsFor bigint, goalsAgainst bigint, isHome boolean",
    )
    r = add_match_features(df).first()
    assert r["goalDifference"] == diff
    assert r["matchOutcome"] == outcome
    assert r["scoringCategory"] == category
    assert r["totalGoals"] == total
    assert r["goallessDraw"] is goalless
    assert r["matchIntensity"] == intensity
    assert r["isBlowout"] is blowout
    assert r["points"] == points
    assert (r["matchYear"], r["matchMonth"], r["isWeekend"]) == (2023, 12, True)
    assert r["matchType"] == ("home" if home else "away")


def test_derby_and_null_kickoff(spark):
    df = spark.createDataFrame(
        [(1, None, 5, 5, 1, 1, True)],
        "matchID bigint, matchDateTimeUTC timestamp_ntz, teamID bigint, opponentID bigint, "
        "goalsFor bigint, goalsAgainst bigint, isHome boolean",
    )
    r = add_match_features(df).first()
    assert r["matchType"] == "derby"
    assert r["isWeekend"] is False
    assert r["matchYear"] is None
