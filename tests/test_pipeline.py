"""The layered pipeline: landing, bronze round trip, guarded stages, restarts and previews."""

from __future__ import annotations

import csv
import glob
import json
import os

from pyspark.sql import functions as F

from matchlake.operators import fetches
from matchlake.plans import pipeline, queries
from matchlake.sources import tables
from matchlake.sources.layers import guarded_read, read_layer, read_raw


def test_landed_lines_round_trip(spark, mid_dir, scratch):
    responses = tables.api_responses(spark, mid_dir)
    lines = fetches.raw_lines(responses)
    pipeline.run_pipeline(spark, responses, scratch, stages=["raw"])
    stored = read_raw(spark, os.path.join(scratch, "raw"))
    assert sorted(stored.collect(), key=repr) == sorted(lines.collect(), key=repr)
    first = lines.orderBy("league", "season", "position").first()
    assert json.loads(first["line"])["matchID"] is not None


def test_failed_fetch_keeps_earlier_partition(spark, mid_dir, scratch):
    responses = tables.api_responses(spark, mid_dir)
    pipeline.run_pipeline(spark, responses, scratch, stages=["raw"])
    before = read_raw(spark, os.path.join(scratch, "raw")).count()
    failed = responses.withColumn("httpStatus", F.lit(503))
    report = pipeline.run_pipeline(spark, failed, scratch, stages=["raw"])
    assert report.statuses[0].wrote is False
    assert read_raw(spark, os.path.join(scratch, "raw")).count() == before


def test_full_run_restart_and_guards(spark, mid_dir, scratch):
    responses = tables.api_responses(spark, mid_dir)
    pipeline.run_pipeline(spark, responses, scratch)
    summary_path = pipeline.Layout(scratch).path("team_season_summary")
    first = sorted(read_layer(spark, summary_path).collect(), key=repr)
    # resume from silver onwards: same rows
    pipeline.run_pipeline(spark, None, scratch, stages=["match_team_stats", "team_season_summary"])
    assert sorted(read_layer(spark, summary_path).collect(), key=repr) == first
    # an empty bronze keeps every later layer as it was
    empty = os.path.join(scratch, "empty")
    report = pipeline.run_pipeline(spark, None, empty, stages=["silver", "match_team_stats"])
    assert [s.wrote for s in report.statuses] == [False, False]
    assert guarded_read(spark, os.path.join(empty, "silver")) is None
    law = read_layer(spark, summary_path).where("wins + draws + losses <> matchesPlayed OR totalPoints <> 3 * wins + draws")
    assert law.count() == 0


def test_bronze_parsing_is_permissive(spark):
    # made-up API payload for the test: one record gives attendance as text
    body = json.dumps([{"matchID": 1, "numberOfViewers": "12,345", "extra": 1, "team1": {"teamId": 3}}, {"matchID": 2}])
    responses = spark.createDataFrame(
        [(1, "lg", 2020, None, 200, body)],
        "requestId bigint, leagueShortcut string, leagueSeason bigint, requestedAt timestamp_ntz, httpStatus int, body string",
    )
    rows = fetches.bronze_from_responses(responses).orderBy("position").collect()
    assert [(r["matchID"], r["numberOfViewers"], r["position"]) for r in rows] == [(1, None, 0), (2, None, 1)]
    assert rows[0]["team1"]["teamId"] == 3


def test_previews_write_csv_per_layer(spark, small_dir):
    rows = queries.preview_exports(spark, small_dir).collect()
    counts = {}
    for r in rows:
        counts[r["layer"]] = counts.get(r["layer"], 0) + 1
        json.loads(r["rowJson"])
    assert counts["bronze"] == 20 and counts["silver"] == 20
    folder = spark.sparkContext.getCheckpointDir().replace("file:", "")
    files = glob.glob(os.path.join(folder, "matchlake", "previews-*", "silver", "*.csv"))
    with open(files[-1]) as fh:
        header = next(csv.reader(fh))
    assert "matchID" in header
