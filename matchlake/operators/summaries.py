"""Grouped summaries of team rows: per season, per league-season, per opponent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _outcome_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("matchesPlayed"),
        F.count_if(F.col("matchOutcome") == "win").alias("wins"),
        F.count_if(F.col("matchOutcome") == "draw").alias("draws"),
        F.count_if(F.col("matchOutcome") == "loss").alias("losses"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("totalPoints"),
    ]


def team_season_summary(team_rows: DataFrame, keys: Sequence[str] = ("teamID", "matchYear")) -> DataFrame:
    """Matches, wins, draws, losses and points per team and calendar year.

    One hash aggregate with a map-side partial step; null keys form groups.
    """
    return team_rows.groupBy(*keys).agg(*_outcome_counts())


def league_season_summary(team_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per league, season and team (and ``by``): matches, results, points and goals."""
    return team_rows.groupBy(*by, "leagueShortcut", "leagueSeason", "teamID").agg(
        *_outcome_counts(),
        F.sum("goalsFor").cast("bigint").alias("goalsFor"),
        F.sum("goalsAgainst").cast("bigint").alias("goalsAgainst"),
    )


def head_to_head_summary(team_rows: DataFrame) -> DataFrame:
    """All meetings of each ordered pair of teams: matches, results and goals."""
    rows = team_rows.where(F.col("teamID").isNotNull() & F.col("opponentID").isNotNull())
    return rows.groupBy("teamID", "opponentID").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("matchOutcome") == "win").alias("wins"),
        F.count_if(F.col("matchOutcome") == "draw").alias("draws"),
        F.count_if(F.col("matchOutcome") == "loss").alias("losses"),
        F.sum("goalsFor").cast("bigint").alias("goalsFor"),
        F.sum("goalsAgainst").cast("bigint").alias("goalsAgainst"),
    )
