"""Player-level summaries over goal rows of counted matches.

Goal rows carry ``leagueShortcut`` and ``leagueSeason`` of their match (see
:func:`matchlake.operators.goals.goal_rows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def _scoring(goals: DataFrame) -> DataFrame:
    """Goals credited to their scorer: own goals out, scorer id known."""
    return goals.where(~F.coalesce(F.col("isOwnGoal"), F.lit(False)) & F.col("goalGetterID").isNotNull())


def _in_league_season(goals: DataFrame) -> DataFrame:
    return goals.where(F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull())


def top_scorers(goals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` scorers of every league-season by goals, ties at the cut kept."""
    per_player = (
        _in_league_season(_scoring(goals))
        .groupBy("leagueShortcut", "leagueSeason", "goalGetterID")
        .agg(
            F.count(F.lit(1)).alias("goals"),
            F.count_if(F.coalesce(F.col("isPenalty"), F.lit(False))).alias("penalties"),
        )
    )
    rank = F.rank().over(Window.partitionBy("leagueShortcut", "leagueSeason").orderBy(F.col("goals").desc()))
    return per_player.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def hat_tricks(goals: DataFrame, at_least: int = 3) -> DataFrame:
    """Every (match, scorer) with at least ``at_least`` goals, with first and last minute."""
    return (
        _scoring(goals)
        .groupBy("matchID", "goalGetterID")
        .agg(
            F.count(F.lit(1)).alias("goals"),
            F.min("matchMinute").alias("firstMinute"),
            F.max("matchMinute").alias("lastMinute"),
        )
        .where(F.col("goals") >= at_least)
    )


def most_common(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Per key, the non-null ``value`` seen most often (ties: smallest in binary order).

    Two hash aggregates: count per (key, value), then pick per key with
    ``min(struct(-count, value))``.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    best = counted.groupBy(*keys).agg(F.min(F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))).alias("__b"))
    return best.select(*keys, F.col("__b.v").alias(alias))


def player_season_stats(goals: DataFrame) -> DataFrame:
    """Goals, penalties, matches scored in and usual name per player and league-season."""
    keys = ["goalGetterID", "leagueShortcut", "leagueSeason"]
    rows = _in_league_season(_scoring(goals))
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(F.coalesce(F.col("isPenalty"), F.lit(False))).alias("penalties"),
        F.count_distinct("matchID").alias("matchesScoredIn"),
    )
    names = most_common(rows, keys, "goalGetterName", "name")
    return stats.join(names, keys, "left")


def approx_distinct_scorers(goals: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct scorers per league-season."""
    rows = _in_league_season(goals).where(F.col("goalGetterID").isNotNull())
    return rows.groupBy("leagueShortcut", "leagueSeason").agg(
        F.approx_count_distinct("goalGetterID", rsd).alias("approxScorers")
    )


def approx_quantiles(
    df: DataFrame, key: str, value: str, probs: list[float], names: list[str], type_name: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact count and approximate quantiles (Greenwald-Khanna sketches, merged map-side) per key."""
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("__q")
    )
    qs: list[Column] = [F.col("__q")[i].cast(type_name).alias(n) for i, n in enumerate(names)]
    return agg.select(key, "n", *qs)
