"""Streams over every table layout, stored layers and response parsing, on small made-up records."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from matchlake.operators.fetches import fetch_error_report, raw_lines
from matchlake.operators.ratings import connected_components
from matchlake.plans import queries
from matchlake.schema import LIVE_EVENT_SCHEMA, MATCH_SCHEMA
from matchlake.sources.layers import guarded_write, read_layer
from matchlake.streaming import live, upserts


@pytest.mark.parametrize("run", [live.stream_event_dedup, live.stream_live_scores, live.stream_match_phases])
def test_part_files_give_the_rows_of_a_single_file(spark, small_dir, scratch, run):
    spark.read.parquet(f"{small_dir}/live_events.parquet").repartition(3).write.parquet(f"{scratch}/live_events.parquet")
    rows = lambda df: sorted(df.toJSON().collect())
    assert rows(run(spark, scratch)) == rows(run(spark, small_dir)) != []


def test_match_upserts_read_part_files_and_empty_tables(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/match_feed.parquet").repartition(3).write.parquet(f"{scratch}/some/match_feed.parquet")
    got, wanted = (upserts.stream_match_upserts(spark, d).collect() for d in (f"{scratch}/some", small_dir))
    assert sorted(map(str, got)) == sorted(map(str, wanted)) != []
    spark.createDataFrame([], MATCH_SCHEMA).write.parquet(f"{scratch}/none/match_feed.parquet")
    spark.createDataFrame([], LIVE_EVENT_SCHEMA).write.parquet(f"{scratch}/none/live_events.parquet")
    assert upserts.stream_match_upserts(spark, f"{scratch}/none").count() == 0
    assert live.stream_live_scores(spark, f"{scratch}/none").count() == 0


def test_last_event_time_counts_every_copy(spark):
    """Two invented copies of one goal disagree on its time; the later time holds in either order."""
    early, late = dt.datetime(2020, 1, 1, 15, 5), dt.datetime(2020, 1, 1, 15, 9)
    for first, second in ((early, late), (late, early)):
        rows = [(1, 7, "goal", t, t, 5, 3, None) for t in (first, second)]
        got = live.live_scores(spark.createDataFrame(rows, LIVE_EVENT_SCHEMA)).collect()
        assert [(r.goals, r.lastEventTime) for r in got] == [(1, late)]


def test_long_chains_are_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.label for r in connected_components(chain).collect()} == {0}


def test_bodies_with_text_after_the_array_are_unparsable(spark):
    """Invented response bodies: only the first is one whole JSON array."""
    bodies = ['[{"matchID": 1}]', '[{"matchID": 2}] xyz', '[{"matchID": 3}], []', '[{"matchID": 4}', None, "[]"]
    rows = [(i, f"l{i}", 2020, dt.datetime(2020, 1, 1), 200, b) for i, b in enumerate(bodies)]
    schema = "requestId bigint, leagueShortcut string, leagueSeason bigint, requestedAt timestamp_ntz, httpStatus int, body string"
    responses = spark.createDataFrame(rows, schema)
    problems = {r.requestId: r.problem for r in fetch_error_report(responses).collect()}
    assert problems == {1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "unparsable", 5: "empty"}
    assert [r.line for r in raw_lines(responses).collect()] == ['{"matchID":1}']


def test_layers_are_stored_with_their_true_counts(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, logger="matchlake"):
        stored = queries.silver_matches(spark, small_dir)
    assert stored.inputFiles()
    feed = spark.read.parquet(f"{small_dir}/match_feed.parquet").count()
    assert f"rows before cleaning: {feed}, after cleaning: {stored.count()}" in caplog.text
    lines = queries.land_raw_seasons(spark, small_dir)
    assert all("league=" in f and "season=" in f for f in lines.inputFiles())
    assert queries.bronze_matches(spark, small_dir).count() == lines.count() > 0


def test_an_empty_layer_keeps_earlier_output(spark, scratch):
    assert guarded_write(spark.range(3), f"{scratch}/layer")
    assert not guarded_write(spark.range(0), f"{scratch}/layer")
    assert read_layer(spark, f"{scratch}/layer").count() == 3
