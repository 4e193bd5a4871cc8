"""Refreshing stored layers by what changed gives the layers of a full run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlake.operators.perspective import corrected_team_rows
from matchlake.operators.summaries import league_season_summary
from matchlake.plans import incremental, refresh
from matchlake.plans.pipeline import BRONZE_SCHEMA, Layout, run_pipeline
from matchlake.sources import tables
from matchlake.sources.layers import current_version, read_layer, read_raw, replace_layer, superseded_versions

LAYERS = ["landed", "null_counts", "silver", "match_team_stats", "team_season_summary"]


def rows(df):
    return sorted(df.collect(), key=repr)


def contents(spark, base):
    layout = Layout(base)
    found = {name: rows(read_layer(spark, layout.path(name))) for name in LAYERS}
    bronze = rows(read_layer(spark, layout.path("bronze"), BRONZE_SCHEMA))
    return found | {"bronze": bronze, "raw": rows(read_raw(spark, layout.path("raw")))}


def newest_apart(responses):
    last = responses.groupBy("leagueShortcut", "leagueSeason").agg(F.max(F.struct("requestedAt", "requestId")).alias("r")).select("r.requestId")
    return responses.join(last, "requestId", "left_anti"), responses.join(last, "requestId", "left_semi")


def test_refresh_equals_a_full_run_and_repeats_without_changes(spark, mid_dir, scratch, monkeypatch):
    responses = tables.api_responses(spark, mid_dir)
    earlier, newest = newest_apart(responses)
    run_pipeline(spark, responses, f"{scratch}/full")
    run_pipeline(spark, earlier, f"{scratch}/step")

    # A stop between two layers leaves the refresh unfinished; running it again completes it.
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "replace_summary", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.refresh_layers(spark, newest, f"{scratch}/step")
    report = rows(incremental.refresh_layers(spark, newest, f"{scratch}/step"))
    assert contents(spark, f"{scratch}/step") == contents(spark, f"{scratch}/full")
    assert report and all(r.added >= 0 and r.removed >= 0 and r.requestId != r.previousRequestId for r in report)
    assert incremental.refresh_layers(spark, newest, f"{scratch}/step").count() == 0


def test_one_changed_match_is_counted_in_both_directions(spark, scratch):
    """Invented responses: a corrected score, a match that is gone and a new one."""

    def match(i, home, away):
        goal, result = f'{{"scoreTeam1": {home}, "scoreTeam2": {away}}}', f'{{"resultTypeID": 2, "pointsTeam1": {home}, "pointsTeam2": {away}}}'
        return f'{{"matchID": {i}, "matchDateTimeUTC": "2020-05-0{i}T18:00:00Z", "matchIsFinished": true, "team1": {{"teamId": 1}}, "team2": {{"teamId": 2}}, "goals": [{goal}], "matchResults": [{result}]}}'

    schema = "requestId bigint, leagueShortcut string, leagueSeason bigint, requestedAt timestamp_ntz, httpStatus int, body string"
    body = lambda *matches: f"[{', '.join(matches)}]"
    day = lambda n: F.lit(f"2021-01-0{n}").cast("timestamp_ntz")
    first = [(1, "lg", 2020, None, 200, body(match(1, 1, 0), match(2, 0, 1))), (2, "lg", 2021, None, 200, body(match(5, 1, 0)))]
    second = [(3, "lg", 2020, None, 200, body(match(1, 1, 1), match(3, 2, 1))), (4, "lg", 2021, None, 503, None)]
    run_pipeline(spark, spark.createDataFrame(first, schema).withColumn("requestedAt", day(1)), scratch)
    untouched = [f for f in read_raw(spark, Layout(scratch).path("raw")).inputFiles() if "season=2021" in f]
    report = incremental.refresh_layers(spark, spark.createDataFrame(second, schema).withColumn("requestedAt", day(2)), scratch)
    assert [tuple(r) for r in report.collect()] == [("lg", 2020, 1, 3, 2, 2)]
    summary = {r.teamID: (r.matchesPlayed, r.wins, r.draws, r.losses) for r in read_layer(spark, Layout(scratch).path("team_season_summary")).collect()}
    assert summary == {1: (3, 2, 1, 0), 2: (3, 0, 1, 2)}
    assert set(untouched) <= set(read_raw(spark, Layout(scratch).path("raw")).inputFiles())


def test_league_summary_refresh_equals_a_full_build(spark, small_dir, scratch):
    feed = tables.match_feed(spark, small_dir)
    for part in range(3):
        refresh.refresh_league_summary(spark, scratch, feed.where(F.pmod(F.hash("lastUpdateDateTime"), F.lit(3)) == part), matches_per_part=50)
    assert rows(refresh.stored_league_summary(spark, scratch)) == rows(league_season_summary(corrected_team_rows(feed)))
    again = refresh.refresh_league_summary(spark, scratch, feed.where(F.pmod(F.hash("lastUpdateDateTime"), F.lit(3)) == 1), matches_per_part=50)
    assert again.count() == 0


def test_a_stopped_write_leaves_the_old_layer(spark, scratch):
    path = f"{scratch}/layer"
    replace_layer(spark.range(3), path)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test")).cast("bigint")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        replace_layer(broken, path)
    assert read_layer(spark, path).count() == 3
    replace_layer(spark.range(5), path)
    assert read_layer(spark, path).count() == 5 and len(superseded_versions(spark, path)) == 2
    assert current_version(spark, path) not in superseded_versions(spark, path)
