"""Attendance summaries of surviving matches.

Attendance is ``numberOfViewers`` as a 32-bit int; larger figures are treated
as errors and become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.text import clean_text
from matchlake.operators.scorers import most_common
from matchlake.operators.versions import attendance

ROBUST_Z_LIMIT = 3.5
MAD_SCALE = 1.4826


def home_attendance(scored: DataFrame) -> DataFrame:
    """Surviving matches with ``teamID`` (the home side), ``leagueSeason`` and ``attendance``."""
    return scored.select(
        "matchID",
        F.col("team1.teamId").alias("teamID"),
        "leagueSeason",
        F.col("league").alias("leagueShortcut"),
        attendance(F.col("numberOfViewers")).alias("attendance"),
        F.col("location.locationID").alias("locationID"),
        clean_text(F.col("location.locationStadium")).alias("stadium"),
    )


def attendance_by_team(scored: DataFrame) -> DataFrame:
    """Home matches, matches with a figure, mean and maximum per team and league-season."""
    rows = home_attendance(scored).where(F.col("teamID").isNotNull() & F.col("leagueSeason").isNotNull())
    return rows.groupBy("teamID", "leagueSeason").agg(
        F.count(F.lit(1)).alias("homeMatches"),
        F.count("attendance").alias("reported"),
        F.avg("attendance").alias("avgAttendance"),
        F.max("attendance").alias("maxAttendance"),
    )


def attendance_trend(by_team: DataFrame) -> DataFrame:
    """Each team-season's mean attendance against the team's previous season with a figure."""
    rows = by_team.where(F.col("avgAttendance").isNotNull())
    previous = F.lag("avgAttendance").over(Window.partitionBy("teamID").orderBy("leagueSeason"))
    return (
        rows.select("teamID", "leagueSeason", "avgAttendance", previous.alias("previousAvg"))
        .withColumn("change", F.col("avgAttendance") - F.col("previousAvg"))
        .withColumn("changePct", F.try_divide(F.col("change"), F.col("previousAvg")))
    )


def attendance_anomalies(scored: DataFrame, limit: float = ROBUST_Z_LIMIT) -> DataFrame:
    """Home matches whose attendance is extreme for the home team (robust z-score).

    Median and median absolute deviation per team are exact percentiles; the
    second pass joins the per-team median back, an aggregate of one row per team.
    """
    rows = home_attendance(scored).where(F.col("teamID").isNotNull() & F.col("attendance").isNotNull())
    medians = rows.groupBy("teamID").agg(F.percentile("attendance", 0.5).alias("median"))
    with_median = rows.join(medians, "teamID")
    mads = with_median.groupBy("teamID").agg(
        F.percentile(F.abs(F.col("attendance") - F.col("median")), 0.5).alias("mad")
    )
    scored_rows = with_median.join(mads, "teamID").where(F.col("mad") > 0)
    z = (F.col("attendance") - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad"))
    return scored_rows.select("matchID", "teamID", "attendance", "median", z.alias("robustZ")).where(
        F.abs(F.col("robustZ")) > limit
    )


def venue_summary(scored: DataFrame) -> DataFrame:
    """Per venue id: matches, name variants, the most used name and mean attendance."""
    rows = home_attendance(scored).where(F.col("locationID").isNotNull())
    stats = rows.groupBy("locationID").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("stadium").alias("nameVariants"),
        F.avg("attendance").alias("avgAttendance"),
    )
    names = most_common(rows, ["locationID"], "stadium", "stadium")
    return stats.join(names, "locationID", "left").select(
        "locationID", "matches", "nameVariants", "stadium", "avgAttendance"
    )
