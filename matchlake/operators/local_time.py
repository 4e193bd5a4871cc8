"""Match dates on the clock of the league instead of UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.features import is_weekend

# The zones behind the Windows labels that the feed carries.
ZONES = {
    "W. Europe Standard Time": "Europe/Berlin",
    "GMT Standard Time": "Europe/London",
    "Romance Standard Time": "Europe/Paris",
    "Central Europe Standard Time": "Europe/Budapest",
    "E. Europe Standard Time": "Europe/Chisinau",
}


def on_local_clock(kickoff: Column, zone_label: Column) -> Column:
    """A UTC kick-off as the clocks of the labelled zone show it, summer time included; null for an unknown label."""
    zone = F.lit(None).cast("string")
    for name, region in ZONES.items():
        zone = F.when(F.trim(zone_label) == name, F.lit(region)).otherwise(zone)
    return F.convert_timezone(F.lit("UTC"), zone, kickoff)


def local_match_calendar(matches: DataFrame) -> DataFrame:
    """Year, month and weekend of every match's kick-off as its league's clocks show it.

    Summer time counts.  A match without a known zone has no local time and is no
    weekend match.
    """
    dated = matches.select("matchID", on_local_clock(F.col("kickoff"), F.col("timeZoneID")).alias("localKickoff"))
    return dated.select(
        "matchID",
        "localKickoff",
        F.year("localKickoff").alias("matchYear"),
        F.month("localKickoff").alias("matchMonth"),
        is_weekend(F.col("localKickoff")).alias("isWeekend"),
    )


DIMENSIONS = ["leagueShortcut", "leagueSeason", "matchMonth", "isWeekend"]


def dashboard_cube(matches: DataFrame) -> DataFrame:
    """Match figures for every combination of league, season, local month and weekend, with all subtotals.

    ``dimensions`` names those a row is broken down by; the others are null in it.  Both teams
    of a match stand in rows of their own, so that one grouping counts matches and teams.
    """
    local = on_local_clock(F.col("kickoff"), F.col("timeZoneID"))
    home, away = F.col("finalTeam1"), F.col("finalTeam2")
    sides = matches.select(
        F.col("league").alias("leagueShortcut"),
        "leagueSeason",
        F.month(local).alias("matchMonth"),
        is_weekend(local).alias("isWeekend"),
        (home - away).alias("margin"),
        (home + away).alias("goals"),
        F.posexplode(F.array("team1.teamId", "team2.teamId")).alias("side", "team"),
    )
    once = F.col("side") == 0
    figures = sides.cube(*DIMENSIONS).agg(
        F.array_join(F.array(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS)), ",").alias("dimensions"),
        F.count_if(once).alias("matches"),
        F.count_distinct("team").alias("teams"),
        F.count_if(once & (F.col("margin") > 0)).alias("homeWins"),
        F.count_if(once & (F.col("margin") == 0)).alias("draws"),
        F.count_if(once & (F.col("margin") < 0)).alias("awayWins"),
        F.sum(F.when(once, F.col("goals"))).alias("goals"),
    )
    values = ["matches", "teams", "homeWins", "draws", "awayWins", "goals"]
    return figures.select("dimensions", *DIMENSIONS, *values, (F.col("goals") / F.col("matches")).alias("goalsPerMatch"))
