"""Ratings over made-up fixtures: time slices, joined leagues, many teams, and fitted goal totals."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from matchlake.operators import perspective, ratings
from matchlake.sources import tables

SCHEMA = (
    "matchID bigint, matchDateTimeUTC timestamp_ntz, teamID bigint, opponentID bigint, isHome boolean, "
    "matchOutcome string, goalsFor bigint"
)


def home_rows(spark, fixtures):
    """Home rows of (home, away, outcome), one match an hour."""
    start = dt.datetime(2020, 1, 1)
    rows = [(i, start + dt.timedelta(hours=i), h, a, True, o, 1) for i, (h, a, o) in enumerate(fixtures)]
    return spark.createDataFrame(rows, SCHEMA)


def sequential_elo(fixtures):
    rating = {}
    for h, a, o in fixtures:
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        delta = 20 * ({"win": 1.0, "draw": 0.5, "loss": 0.0}[o] - 1 / (1 + 10 ** ((ra - rh) / 400)))
        rating[h], rating[a] = rh + delta, ra - delta
    return rating


def test_elo_over_time_slices_with_leagues_joined_by_a_cup(spark):
    rng = random.Random(5)
    outcomes = ["win", "draw", "loss"]
    league = [(*rng.sample(range(10 * g, 10 * g + 4), 2), rng.choice(outcomes)) for _ in range(15) for g in (1, 2)]
    fixtures = league[:15] + [(10, 20, "win"), (21, 11, "draw")] + league[15:]
    expected = sequential_elo(fixtures)
    got = ratings.elo_ratings(home_rows(spark, fixtures), slice_matches=12).collect()
    assert {r["teamID"] for r in got} == set(expected) and len(got) == len(expected)
    assert all(abs(r["rating"] - expected[r["teamID"]]) < 1e-9 for r in got)
    assert sum(r["matches"] for r in got) == 2 * len(fixtures)


def test_ratings_of_no_matches_are_empty(spark):
    none = home_rows(spark, [(1, 2, "win")]).where("false")
    assert ratings.elo_ratings(none).isEmpty()
    assert ratings.team_pagerank(none).isEmpty()
    assert ratings.attack_defense_ratings(none).isEmpty()


def test_pagerank_of_an_unbeaten_team(spark):
    got = {r["teamID"]: r["pagerank"] for r in ratings.team_pagerank(home_rows(spark, [(1, 2, "win")])).collect()}
    # r1 = 0.075 + 0.85 (r2 + r1 / 2), r2 = 0.075 + 0.85 r1 / 2
    assert abs(got[1] - 0.925 / 1.425) < 1e-9 and abs(got[2] - 0.5 / 1.425) < 1e-9


def test_goal_model_reproduces_goal_totals(spark, small_dir):
    rows = perspective.corrected_team_rows(tables.match_feed(spark, small_dir)).cache()
    fitted = ratings.attack_defense_ratings(rows, smoothing=1e-6).cache()
    assert abs(fitted.agg(F.avg("attack")).first()[0]) < 1e-9
    att = fitted.select("teamID", "attack", "homeAdvantage")
    dfn = fitted.select(F.col("teamID").alias("opponentID"), "defence")
    raw = F.exp(F.col("attack") - F.col("defence") + F.when(F.col("isHome"), F.col("homeAdvantage")).otherwise(0.0))
    sides = rows.join(att, "teamID").join(dfn, "opponentID").withColumn("raw", raw)
    total = sides.agg(F.sum("goalsFor") / F.sum("raw")).first()[0]
    per_team = sides.groupBy("teamID").agg(F.sum("goalsFor").alias("g"), (F.sum("raw") * total).alias("e")).collect()
    assert all(abs(r["g"] - r["e"]) < 0.01 + 1e-4 * r["g"] for r in per_team)


def test_goal_model_fits_thousands_of_teams(spark):
    # 500 made-up leagues of ten teams; everyone hosts everyone once.
    meetings = spark.range(500 * 100).select(
        F.expr("id div 100 * 10 + id % 10").alias("h"), F.expr("id div 100 * 10 + id div 10 % 10").alias("a"), "id"
    ).where("h <> a")
    sides = meetings.selectExpr(
        "inline(array(struct(h AS teamID, a AS opponentID, true AS isHome, pmod(hash(id), 4) AS goalsFor),"
        " struct(a AS teamID, h AS opponentID, false AS isHome, pmod(hash(id, 1), 3) AS goalsFor)))"
    )
    got = ratings.attack_defense_ratings(sides).collect()
    assert len(got) == 5000 and all(math.isfinite(r["attack"]) and math.isfinite(r["defence"]) for r in got)
    assert abs(got[0]["homeAdvantage"] - math.log(1.5)) < 0.05
