"""Team views of matches: a home row and an away row per match, with features.

Both rows come from one scan through ``inline(array(home, away))``, so the
match table is read once (a union of two projections would scan it twice)
and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.features import add_match_features
from matchlake.functions.text import clean_text
from matchlake.operators.versions import final_scores
from matchlake.schema import MATCH_TEAM_STATS_COLUMNS


def _side(
    match_id: Column,
    kickoff: Column,
    team_id: Column,
    team_name: Column,
    opponent_id: Column,
    goals_for: Column,
    goals_against: Column,
    is_home: bool,
    extra: Sequence[Column],
) -> Column:
    return F.struct(
        match_id.alias("matchID"),
        kickoff.alias("matchDateTimeUTC"),
        team_id.alias("teamID"),
        team_name.alias("teamName"),
        opponent_id.alias("opponentID"),
        goals_for.alias("goalsFor"),
        goals_against.alias("goalsAgainst"),
        F.lit(is_home).alias("isHome"),
        *extra,
    )


def home_perspective(silver: DataFrame) -> DataFrame:
    """Silver rows seen by the home side (team 1); scores are the kept goal's running score."""
    return silver.select(
        F.inline(F.array(_silver_side(silver, True)))
    )


def away_perspective(silver: DataFrame) -> DataFrame:
    """Silver rows seen by the away side (team 2), the mirror of :func:`home_perspective`."""
    return silver.select(F.inline(F.array(_silver_side(silver, False))))


def _col_or_null(df: DataFrame, name: str, type_name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(type_name)


def _silver_side(silver: DataFrame, home: bool) -> Column:
    a, b = ("team1", "team2") if home else ("team2", "team1")
    sa, sb = ("goal_scoreTeam1", "goal_scoreTeam2") if home else ("goal_scoreTeam2", "goal_scoreTeam1")
    return _side(
        F.col("matchID"),
        F.col("matchDateTimeUTC"),
        _col_or_null(silver, f"{a}_teamId", "bigint"),
        _col_or_null(silver, f"{a}_teamName", "string"),
        _col_or_null(silver, f"{b}_teamId", "bigint"),
        _col_or_null(silver, sa, "bigint"),
        _col_or_null(silver, sb, "bigint"),
        home,
        [],
    )


def team_perspective(silver: DataFrame) -> DataFrame:
    """Both sides of every silver match: exactly two rows per match, one scan."""
    return silver.select(F.inline(F.array(_silver_side(silver, True), _silver_side(silver, False))))


def match_team_stats(silver: DataFrame, calendar_tz: str | None = None) -> DataFrame:
    """Home and away rows of every silver match with the twelve match features, dated in UTC or ``calendar_tz``."""
    return add_match_features(team_perspective(silver), calendar_tz).select(*MATCH_TEAM_STATS_COLUMNS)


# Columns carried by the corrected team rows beyond the gold layout.
CONTEXT_COLUMNS = [
    "leagueShortcut",
    "leagueSeason",
    "leagueId",
    "matchday",
    "localKickoff",
    "finalTeam1",
    "finalTeam2",
]


def counted_matches(feed: DataFrame, chosen: bool = False) -> DataFrame:
    """Finished surviving matches with a final score: the matches that gold counts.

    One row per match with the survivor columns, ``finalTeam1``, ``finalTeam2``,
    the cleaned ``league`` label and ``matchday``.  With ``chosen``, ``feed`` holds survivors already.
    """
    return final_scores(feed, chosen).where(
        F.coalesce(F.col("isFinished"), F.lit(False))
        & F.col("finalTeam1").isNotNull()
        & F.col("finalTeam2").isNotNull()
    )


def corrected_team_rows(feed: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Home and away rows built on each counted match's official final score, with features.

    Goalless matches are kept.  Besides the gold columns, each row carries the
    survivor's cleaned ``leagueShortcut``, ``leagueSeason``, ``leagueId``,
    ``matchday`` (group order id), ``localKickoff`` (parsed local kick-off) and
    the final score as seen from team 1.
    """
    from matchlake.functions.times import parse_iso_timestamp

    m = counted_matches(feed) if matches is None else matches
    extra = [
        F.col("league").alias("leagueShortcut"),
        F.col("leagueSeason"),
        F.col("leagueId"),
        F.col("matchday"),
        parse_iso_timestamp(F.col("matchDateTime")).alias("localKickoff"),
        F.col("finalTeam1"),
        F.col("finalTeam2"),
    ]

    def side(home: bool) -> Column:
        a, b = ("team1", "team2") if home else ("team2", "team1")
        gf, ga = ("finalTeam1", "finalTeam2") if home else ("finalTeam2", "finalTeam1")
        return _side(
            F.col("matchID"),
            F.col("kickoff"),
            F.col(f"{a}Id"),
            clean_text(F.col(f"{a}Name")),
            F.col(f"{b}Id"),
            F.col(gf),
            F.col(ga),
            home,
            extra,
        )

    rows = m.select(F.inline(F.array(side(True), side(False))))
    return add_match_features(rows)


def match_team_stats_corrected(feed: DataFrame) -> DataFrame:
    """The gold match-team layout on official final scores (see :func:`corrected_team_rows`)."""
    return corrected_team_rows(feed).select(*MATCH_TEAM_STATS_COLUMNS)
