"""The twelve match features of a team's view of one match.

Each function maps columns to one feature.  Null handling is that of plain SQL:
arithmetic on a null gives null, and a comparison with a null is treated as
false, so a null score falls through to the last branch of every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds and points of the feature rules.
HIGH_SCORING_TOTAL = 5
LOW_SCORING_TOTAL = 1
BLOWOUT_MARGIN = 3
POINTS_WIN, POINTS_DRAW, POINTS_LOSS = 3, 1, 0


def goal_difference(gf: Column, ga: Column) -> Column:
    return gf - ga


def match_outcome(gf: Column, ga: Column) -> Column:
    return F.when(gf > ga, "win").when(gf < ga, "loss").otherwise("draw")


def match_year(ts: Column) -> Column:
    return F.year(ts)


def match_month(ts: Column) -> Column:
    return F.month(ts)


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday; Spark's ``dayofweek`` runs 1 (Sunday) to 7 (Saturday)."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def scoring_category(gf: Column, ga: Column) -> Column:
    total = gf + ga
    return (
        F.when(total >= HIGH_SCORING_TOTAL, "high")
        .when(total <= LOW_SCORING_TOTAL, "low")
        .otherwise("normal")
    )


def match_type(team_id: Column, opponent_id: Column, is_home: Column) -> Column:
    return F.when(team_id == opponent_id, "derby").when(is_home, "home").otherwise("away")


def total_goals(gf: Column, ga: Column) -> Column:
    return gf + ga


def goalless_draw(gf: Column, ga: Column) -> Column:
    return F.coalesce((gf == 0) & (ga == 0), F.lit(False))


def match_intensity(total: Column, is_home: Column) -> Column:
    return (
        F.when((total >= HIGH_SCORING_TOTAL) & ~is_home, "high_away")
        .when(total >= HIGH_SCORING_TOTAL, "high")
        .otherwise("normal")
    )


def is_blowout(difference: Column) -> Column:
    return F.coalesce(F.abs(difference) >= BLOWOUT_MARGIN, F.lit(False))


def match_points(outcome: Column) -> Column:
    return (
        F.when(outcome == "win", F.lit(POINTS_WIN))
        .when(outcome == "draw", F.lit(POINTS_DRAW))
        .otherwise(F.lit(POINTS_LOSS))
    )


FEATURE_COLUMNS = [
    "goalDifference",
    "matchOutcome",
    "matchYear",
    "matchMonth",
    "isWeekend",
    "scoringCategory",
    "matchType",
    "totalGoals",
    "goallessDraw",
    "matchIntensity",
    "isBlowout",
    "points",
]


def add_match_features(df: DataFrame, calendar_tz: str | None = None) -> DataFrame:
    """Append the twelve features, in order, to rows of one team's view of a match.

    Year, month and weekend follow UTC, or the clocks of the zone ``calendar_tz``.

    Needs ``goalsFor``, ``goalsAgainst``, ``matchDateTimeUTC``, ``teamID``,
    ``opponentID`` and ``isHome``.  Two chained ``withColumns`` keep it to one
    projection after Catalyst collapses them.
    """
    gf, ga, ts = F.col("goalsFor"), F.col("goalsAgainst"), F.col("matchDateTimeUTC")
    if calendar_tz:
        ts = F.convert_timezone(F.lit("UTC"), F.lit(calendar_tz), ts)
    first = df.withColumns(
        {
            "goalDifference": goal_difference(gf, ga),
            "matchOutcome": match_outcome(gf, ga),
            "matchYear": match_year(ts),
            "matchMonth": match_month(ts),
            "isWeekend": is_weekend(ts),
            "scoringCategory": scoring_category(gf, ga),
            "matchType": match_type(F.col("teamID"), F.col("opponentID"), F.col("isHome")),
            "totalGoals": total_goals(gf, ga),
            "goallessDraw": goalless_draw(gf, ga),
        }
    )
    return first.withColumns(
        {
            "matchIntensity": match_intensity(F.col("totalGoals"), F.col("isHome")),
            "isBlowout": is_blowout(F.col("goalDifference")),
            "points": match_points(F.col("matchOutcome")),
        }
    )
