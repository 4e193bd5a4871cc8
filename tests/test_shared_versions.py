"""Queries on final scores find the best version of each match once (matches made up for the tests)."""

from __future__ import annotations

import pytest

from matchlake.plans import queries
from tests.records import feed, goal, record, result

NAMES = [
    "kickoff_slot_profile",
    "biggest_wins",
    "home_away_split",
    "clean_sheet_summary",
    "league_season_summary",
    "league_standings",
    "season_completion",
    "score_consistency_check",
    "match_team_stats_corrected",
    "final_score",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    feed(spark, [record(m, [goal(1, 0)], [result(1, 0)]) for m in range(4)]).write.parquet(f"{path}/match_feed.parquet")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_best_versions_are_found_once(spark, folder, name):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive plans show what they share only once they have run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = getattr(queries, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # One reading finds the best ranks, one sends the settled matches' columns, one the tied records.
    assert plan.count("FileScan") == 3
