"""League tables that move with the ticker while matches are running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.streaming.changelog import work_dir
from matchlake.streaming.live import live_scores, run_events

SEASON_KEYS = ["leagueShortcut", "leagueSeason"]


def match_states(events: DataFrame) -> DataFrame:
    """Per match, whether a kick-off and a full-time event have arrived."""
    kind = F.coalesce("eventType", F.lit(""))
    return events.groupBy("matchID").agg(F.max(kind == "kickoff").alias("started"), F.max(kind == "fulltime").alias("over"))


def live_league_table(spark: SparkSession, folder: str, matches: DataFrame, base: str | None = None, table: str = "live_events") -> DataFrame:
    """The tables after all ticker events of ``folder``, counting every started match with its live score.

    ``matches`` are surviving matches with their league and teams.  ``base`` keeps the
    stream state: a later run with the same ``base`` reads only new events.  ``table`` names the
    events' table, or a pattern of tables that deliveries add.
    """
    base = base or work_dir(spark, "live-table")
    scores = run_events(spark, folder, f"{base}/scores", live_scores, ["matchID", "teamId"], table)
    states = run_events(spark, folder, f"{base}/states", match_states, ["matchID"], table).where("started")
    goals = scores.groupBy("matchID").agg(F.map_from_entries(F.collect_list(F.struct("teamId", "goals"))).alias("goals"))
    known = matches.select(
        "matchID", F.col("league").alias("leagueShortcut"), "leagueSeason", F.col("team1.teamId").alias("t1"), F.col("team2.teamId").alias("t2")
    ).where((F.col("t1") != F.col("t2")) & F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull())
    joined = known.join(states, "matchID").join(goals, "matchID", "left")
    g1, g2 = (F.coalesce(F.try_element_at("goals", F.col(t)), F.lit(0)) for t in ("t1", "t2"))
    sides = F.array(
        F.struct(F.col("t1").alias("teamID"), g1.alias("scored"), g2.alias("conceded")),
        F.struct(F.col("t2").alias("teamID"), g2.alias("scored"), g1.alias("conceded")),
    )
    rows = joined.select(*SEASON_KEYS, "over", F.inline(sides))
    points = F.when(F.col("scored") > F.col("conceded"), 3).when(F.col("scored") == F.col("conceded"), 1).otherwise(0)
    standings = rows.groupBy(*SEASON_KEYS, "teamID").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(~F.col("over")).alias("running"),
        F.sum(points).alias("points"),
        F.sum("scored").alias("goalsFor"),
        F.sum("conceded").alias("goalsAgainst"),
    )
    best = [F.desc("points"), (F.col("goalsFor") - F.col("goalsAgainst")).desc(), F.desc("goalsFor"), F.asc("teamID")]
    position = F.row_number().over(Window.partitionBy(*SEASON_KEYS).orderBy(*best))
    return standings.select(*SEASON_KEYS, "teamID", position.alias("position"), "played", "running", "points", "goalsFor", "goalsAgainst")
