"""Builders of small match records for tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.schema import MATCH_SCHEMA


def goal(s1, s2, minute=10, gid=1, scorer=7, name=" Scorer ", own=False, pen=False, ot=False, comment=""):
    return (comment, scorer, name, gid, ot, own, pen, minute, s1, s2)


def result(p1, p2, type_id=2, order=2, rid=1, name="Full time"):
    return (p1, p2, "", rid, name, order, type_id)


def team(tid, name="Team", short="T", group=None):
    return (short, group, "https://example.invalid/crest.png", tid, name)


def record(
    match_id=1,
    goals=None,
    results=None,
    updated="2020-01-01T10:00:00",
    kickoff="2020-01-04T15:30:00Z",
    local="2020-01-04T16:30:00",
    finished=True,
    viewers=1000,
    t1=10,
    t2=20,
    league=" lg1 ",
    season=2019,
    matchday=1,
    location=(" City ", 5, " Arena "),
    names=("Home FC", "Away FC"),
):
    return (
        goals,
        (100 + matchday, f"{matchday}. Matchday", matchday),
        updated,
        1000,
        "League 2019/2020",
        season,
        league,
        location,
        local,
        kickoff,
        match_id,
        finished,
        results,
        viewers,
        team(t1, names[0]) if t1 is not None else None,
        team(t2, names[1]) if t2 is not None else None,
        "W. Europe Standard Time",
    )


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MATCH_SCHEMA)
