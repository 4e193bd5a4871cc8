"""Chances of a home win, draw and away win after every goal on the live ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.goals import with_goal_sequence
from matchlake.streaming.changelog import work_dir
from matchlake.streaming.league_table import match_states
from matchlake.streaming.live import GOAL, GOAL_CANCELLED, run_events

EVENT_KEYS = ["matchID", "teamId", "eventType", "eventId"]
OUTCOMES = ["home", "draw", "away"]


def goal_reports(events: DataFrame) -> DataFrame:
    """Every minute that a goal or its cancellation was reported for, with the number of deliveries."""
    scoring = events.where(F.col("eventType").isin(GOAL, GOAL_CANCELLED) & F.col("matchMinute").isNotNull())
    return scoring.groupBy(*EVENT_KEYS, "matchMinute").agg(F.count(F.lit(1)).alias("deliveries"))


def live_leads(reports: DataFrame, matches: DataFrame) -> DataFrame:
    """The home side's lead at every reported minute of each match with two different known teams.

    An event reported for several minutes counts from the earliest of them.
    """
    teams = matches.select("matchID", F.col("team1.teamId").alias("t1"), F.col("team2.teamId").alias("t2")).where("t1 <> t2")
    named = reports.join(teams, "matchID").where(F.col("teamId").isin(F.col("t1"), F.col("t2")))
    first = F.row_number().over(Window.partitionBy(*EVENT_KEYS).orderBy("matchMinute")) == 1
    for_home = (F.col("teamId") == F.col("t1")) == (F.col("eventType") == GOAL)
    change = F.when(~F.col("first"), 0).when(for_home, 1).otherwise(-1)
    minutes = named.withColumn("first", first).groupBy("matchID", "matchMinute").agg(F.sum(change).alias("change"))
    lead = F.sum("change").over(Window.partitionBy("matchID").orderBy("matchMinute"))
    return minutes.select("matchID", F.col("matchMinute").alias("minute"), lead.alias("lead"))


def lead_changes(matches: DataFrame) -> DataFrame:
    """How many matches of each outcome enter (positive) or leave (negative) a lead at a minute.

    ``matches`` have a final score.  Those whose goals lack a minute or do not add up to it
    are left out.  Every match enters lead 0 at minute null, before its first goal.  Summing the changes of a
    lead up to a minute gives the matches that stood there, so no match is repeated for every minute.
    """
    goals = F.coalesce("goalSeq", F.array())

    def scored(side: int) -> Column:
        return F.size(F.filter(goals, lambda g: g["creditedSide"] == side))

    timed = F.forall(goals, lambda g: g["matchMinute"].isNotNull())
    complete = (scored(1) == F.col("finalTeam1")) & (scored(2) == F.col("finalTeam2")) & timed
    outcome = (
        F.when(F.col("finalTeam1") > F.col("finalTeam2"), "home").when(F.col("finalTeam1") < F.col("finalTeam2"), "away").otherwise("draw")
    )

    def step(g: Column) -> Column:
        change = F.when(g["creditedSide"] == 1, 1).when(g["creditedSide"] == 2, -1).otherwise(0)
        return F.struct(g["matchMinute"].alias("minute"), change.alias("change"))

    start = F.array(F.struct(F.lit(None).cast("bigint").alias("minute"), F.lit(0).alias("change")))
    steps = with_goal_sequence(matches).where(complete).select(
        "matchID", outcome.alias("outcome"), F.inline(F.concat(start, F.transform(goals, step)))
    )
    minutes = steps.groupBy("matchID", "outcome", "minute").agg(F.sum("change").alias("change"))
    after = F.sum("change").over(Window.partitionBy("matchID", "outcome").orderBy("minute"))
    entered = F.struct(F.col("after").alias("lead"), F.lit(1).alias("matches"))
    left = F.struct((F.col("after") - F.col("change")).alias("lead"), F.lit(-1).alias("matches"))
    moved = F.when(F.col("minute").isNull(), F.array(entered)).when(F.col("change") != 0, F.array(entered, left))
    changes = minutes.withColumn("after", after).select("outcome", "minute", F.inline(moved))
    return changes.groupBy("lead", "minute").pivot("outcome", OUTCOMES).agg(F.sum("matches"))


def with_chances(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Add to every lead and minute the earlier matches in that state and the shares of their outcomes."""
    asked = leads.select("lead", "minute").distinct().withColumn("asked", F.lit(True))
    up_to = Window.partitionBy("lead").orderBy("minute")
    stood = {o: F.coalesce(F.sum(o).over(up_to), F.lit(0)) for o in OUTCOMES}
    known = asked.unionByName(changes, allowMissingColumns=True).withColumns(stood).where("asked").drop("asked")
    rows = leads.join(known, ["lead", "minute"])
    comparable = F.col("home") + F.col("draw") + F.col("away")
    shares = [F.try_divide(F.col(o), comparable).alias(name) for o, name in zip(OUTCOMES, ["pHome", "pDraw", "pAway"])]
    return rows.select("matchID", "minute", "lead", comparable.alias("comparable"), *shares)


def live_win_probability(
    spark: SparkSession, folder: str, matches: DataFrame, counted: DataFrame, base: str | None = None, table: str = "live_events"
) -> DataFrame:
    """One row per match and minute with a goal report, after all ticker events of ``folder``.

    ``matches`` are surviving matches; ``counted`` are those with a final score, of which the ones
    that never were on the ticker serve as history.  ``base`` keeps the stream state: a later run
    with the same ``base`` reads only new events.  ``table`` is as in ``live_league_table``.
    """
    base = base or work_dir(spark, "win-probability")
    reports = run_events(spark, folder, f"{base}/reports", goal_reports, [*EVENT_KEYS, "matchMinute"], table)
    on_ticker = run_events(spark, folder, f"{base}/states", match_states, ["matchID"], table).select("matchID")
    return with_chances(live_leads(reports, matches), lead_changes(counted.join(on_ticker, "matchID", "left_anti")))
