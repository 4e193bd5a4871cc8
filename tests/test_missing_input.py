"""Queries over tables that lack what they work on give defined results instead of errors."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchlake.plans import pipeline, queries
from matchlake.sources import tables
from matchlake.streaming import upserts


def folder_with(df, name: str, scratch: str) -> str:
    df.write.parquet(tables.table_path(scratch, name))
    return scratch


def test_models_of_an_empty_feed_are_empty(spark, small_dir, scratch):
    empty = folder_with(tables.match_feed(spark, small_dir).limit(0), "match_feed", scratch)
    for query in (queries.outcome_prediction, queries.total_goals_forecast, queries.team_style_clusters):
        assert query(spark, empty).collect() == []


def test_no_response_gives_no_summary(spark, small_dir, scratch):
    none = folder_with(tables.api_responses(spark, small_dir).withColumn("httpStatus", F.lit(500)), "api_responses", scratch)
    assert queries.end_to_end_refresh(spark, none).collect() == []
    assert queries.incremental_api_refresh(spark, none).collect() == []


def test_merge_into_a_table_without_rows(spark, small_dir, scratch):
    late = tables.match_feed(spark, small_dir).where("lastUpdateDateTime like '202%'")
    merged = queries.merge_match_versions(spark, folder_with(late, "match_feed", scratch))
    assert sorted(merged.collect(), key=repr) == sorted(upserts.as_table(upserts.best_versions(late)).collect(), key=repr) != []


def test_a_failing_layer_leaves_the_other_previews(spark, scratch):
    def fails_early():
        raise ValueError("made up for the test")

    fails_late = lambda: spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("string").alias("x"))
    layers = {"early": fails_early, "late": fails_late, "good": lambda: spark.range(9)}
    got = pipeline.export_previews(spark, layers, scratch, {"good": 4}).collect()
    assert [r.layer for r in got] == ["good"] * 4
    assert any(name.endswith(".csv") for name in os.listdir(f"{scratch}/good"))
    assert pipeline.export_previews(spark, {"early": fails_early}, f"{scratch}/x").collect() == []
