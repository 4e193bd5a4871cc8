"""The live ticker: deduplicated events, live scores and match phase.

Every function here is a plain DataFrame transform that works unchanged on a
batch DataFrame and on a streaming one.  On a stream, repeated deliveries are
removed by a stateful ``dropDuplicates`` on ``eventId`` and the per-key
aggregates live in the state store, so results do not depend on batch
boundaries, arrival order or restarts, and no event is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.schema import LIVE_EVENT_SCHEMA
from matchlake.streaming.changelog import read_latest, read_table_stream, run_to_changelog, work_dir

GOAL = "goal"
GOAL_CANCELLED = "goal_cancelled"
LATE_AFTER_MINUTES = 10
WINDOW = "5 minutes"


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: its earliest delivery, with the number of deliveries."""
    others = [c for c in events.columns if c not in ("eventId", "receivedAt")]
    agg = events.groupBy("eventId").agg(
        F.min(F.struct("receivedAt", *others)).alias("__first"), F.count(F.lit(1)).alias("deliveries")
    )
    return agg.select(
        "eventId",
        *[F.col("__first").getField(c).alias(c) for c in ["matchID", "eventType", "eventTime", "receivedAt", "matchMinute", "teamId", "playerName"]],
        "deliveries",
    )


def live_scores(events: DataFrame) -> DataFrame:
    """Goals per match and team: distinct goal event ids minus distinct cancellation ids.

    Deduplicating on (event id, match, team, type) keeps the count exact, and every
    delivery sets the last event time, so neither depends on which copy of a
    repeated event arrives first, even when copies disagree.
    """
    scoring = events.where(F.col("eventType").isin(GOAL, GOAL_CANCELLED) & F.col("teamId").isNotNull())
    distinct = scoring.dropDuplicates(["eventId", "matchID", "teamId", "eventType"])
    delta = F.when(F.col("eventType") == GOAL, F.lit(1)).otherwise(F.lit(-1))
    counts = distinct.select("matchID", "teamId", delta.alias("delta"), F.lit(None).cast("timestamp_ntz").alias("eventTime"))
    rows = scoring.select("matchID", "teamId", F.lit(0).alias("delta"), "eventTime").unionByName(counts)
    return rows.groupBy("matchID", "teamId").agg(
        F.sum("delta").cast("bigint").alias("goals"), F.max("eventTime").alias("lastEventTime")
    )


def match_phases(events: DataFrame) -> DataFrame:
    """Per match: the phase implied by its events, last event time and distinct event count.

    Two branches of one stream feed one aggregate: every row sets the phase
    flags and the last event time (a ``max`` ignores repeats), while rows
    deduplicated on (event id, match) count the events.
    """
    t = F.col("eventType")
    flags = events.select(
        "matchID",
        F.lit(0).alias("n"),
        (t == "fulltime").cast("int").alias("full"),
        (t == "halftime").cast("int").alias("half"),
        (t == "kickoff").cast("int").alias("kick"),
        (t.isin(GOAL, GOAL_CANCELLED) & (F.col("matchMinute") > 45)).cast("int").alias("second"),
        "eventTime",
    )
    counts = events.dropDuplicates(["eventId", "matchID"]).select(
        "matchID",
        F.lit(1).alias("n"),
        *[F.lit(0).alias(c) for c in ("full", "half", "kick", "second")],
        F.lit(None).cast("timestamp_ntz").alias("eventTime"),
    )
    agg = flags.unionByName(counts).groupBy("matchID").agg(
        F.max("full").alias("__full"),
        F.max("half").alias("__half"),
        F.max("kick").alias("__kick"),
        F.max("second").alias("__second"),
        F.max("eventTime").alias("lastEventTime"),
        F.sum("n").cast("bigint").alias("events"),
    )
    status = (
        F.when(F.col("__full") == 1, "finished")
        .when((F.col("__half") == 1) & (F.col("__second") == 1), "second_half")
        .when(F.col("__half") == 1, "half_time")
        .when(F.col("__kick") == 1, "first_half")
        .otherwise("not_started")
    )
    return agg.select("matchID", status.alias("status"), "lastEventTime", "events")


def late_event_report(events: DataFrame) -> DataFrame:
    """Per day of play: distinct events, those delivered late, the worst delay in seconds."""
    first = events.groupBy("eventId").agg(F.min(F.struct("receivedAt", "eventTime")).alias("f"))
    delay = F.timestamp_diff("MICROSECOND", F.col("f.eventTime"), F.col("f.receivedAt"))
    rows = first.select(F.to_date(F.col("f.eventTime")).alias("eventDate"), delay.alias("delay"))
    return rows.groupBy("eventDate").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > LATE_AFTER_MINUTES * 60 * 1_000_000).alias("lateEvents"),
        F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("maxDelaySeconds"),
    )


def event_arrival_windows(events: DataFrame) -> DataFrame:
    """Deliveries and distinct events per five-minute arrival window and event type."""
    w = F.window("receivedAt", WINDOW)
    agg = events.groupBy(w.alias("w"), "eventType").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("eventId").alias("events")
    )
    return agg.select(
        F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "eventType", "deliveries", "events"
    )


def run_events(spark: SparkSession, folder: str, base: str, transform: Callable[[DataFrame], DataFrame], keys: list[str], table: str = "live_events") -> DataFrame:
    """Run ``transform`` over the new events of ``folder``; return its table, kept with the stream state under ``base``."""
    rows = transform(read_table_stream(spark, folder, table, LIVE_EVENT_SCHEMA))
    run_to_changelog(rows, f"{base}/table", f"{base}/checkpoint")
    return read_latest(spark, f"{base}/table", keys, rows.schema)


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Run the event dedup stream over ``folder`` to completion; return the deduplicated table."""
    return run_events(spark, folder, work_dir(spark, "event-dedup"), first_arrivals, ["eventId"])


def stream_live_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live score stream over ``folder`` to completion; return the score table."""
    return run_events(spark, folder, work_dir(spark, "live-scores"), live_scores, ["matchID", "teamId"])


def stream_match_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Run the match phase stream over ``folder`` to completion; return the status table."""
    return run_events(spark, folder, work_dir(spark, "live-status"), match_phases, ["matchID"])
