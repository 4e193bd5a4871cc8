"""Streams give the batch answer whatever the batches, and resume from their checkpoints."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from matchlake.sources import tables
from matchlake.streaming import live, upserts
from matchlake.streaming.changelog import read_latest, run_to_changelog


def _split(source: str, folder: str, prefix: str, parts: int) -> None:
    """Copy the rows of one Parquet file into ``parts`` files, to stream them one by one."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    for i in range(parts):
        target = os.path.join(folder, f"{prefix}{i}.parquet")
        rows = f"SELECT * FROM read_parquet('{source}') t WHERE hash(to_json(t)) % {parts} = {i}"
        con.sql(f"COPY ({rows}) TO '{target}' (FORMAT parquet)")


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_live_scores_stream_equals_batch_and_resumes(spark, small_dir, scratch):
    events = tables.live_events(spark, small_dir)
    src = os.path.join(scratch, "src")
    _split(tables.table_path(small_dir, "live_events"), src, "live_events_", 3)
    base = os.path.join(scratch, "state")
    first = spark.readStream.schema(events.schema).option("pathGlobFilter", "live_events_0*").parquet(src)
    run_to_changelog(live.live_scores(first), f"{base}/table", f"{base}/ck")
    # restart the same query over all files: the checkpoint makes it skip what it saw
    everything = spark.readStream.schema(events.schema).option("pathGlobFilter", "live_events_*").option(
        "maxFilesPerTrigger", 1
    ).parquet(src)
    run_to_changelog(live.live_scores(everything), f"{base}/table", f"{base}/ck")
    got = read_latest(spark, f"{base}/table", ["matchID", "teamId"]).select("matchID", "teamId", "goals", "lastEventTime")
    assert _sorted(got) == _sorted(live.live_scores(events))


def test_event_dedup_stream(spark, small_dir):
    got = live.stream_event_dedup(spark, small_dir)
    batch = live.first_arrivals(tables.live_events(spark, small_dir))
    assert got.count() == batch.count()
    assert _sorted(got.select("eventId", "receivedAt", "deliveries")) == _sorted(
        batch.select("eventId", "receivedAt", "deliveries")
    )
    twice = live.first_arrivals(got.drop("deliveries"))
    assert twice.where("deliveries <> 1").count() == 0


def test_match_upserts_independent_of_batches(spark, small_dir, scratch):
    feed = tables.match_feed(spark, small_dir)
    src = os.path.join(scratch, "feed")
    _split(tables.table_path(small_dir, "match_feed"), src, "match_feed_", 4)
    got = upserts.stream_match_upserts(spark, src, base=os.path.join(scratch, "up"), table="match_feed_*")
    batch = upserts.as_table(upserts.best_versions(feed))
    assert _sorted(got) == _sorted(batch)


def test_merge_is_idempotent(spark, small_dir, scratch):
    feed = tables.match_feed(spark, small_dir)
    early = F.col("leagueSeason") < 2015
    path = os.path.join(scratch, "table")
    upserts.write_match_table(upserts.best_versions(feed.where(early)), path)
    once = _sorted(upserts.merge_versions(spark, path, feed.where(~early)))
    twice = _sorted(upserts.merge_versions(spark, path, feed.where(~early)))
    assert once == twice == _sorted(upserts.as_table(upserts.best_versions(feed)))
