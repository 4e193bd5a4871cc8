"""Every query over a folder of stored input tables, as ``f(spark, data_dir) -> DataFrame``.

Each function reads the tables it needs from ``data_dir`` (``match_feed``,
``api_responses``, ``league_seasons``, ``live_events``, ``team_records``) and returns a
DataFrame; nothing is collected.  The work of each query grows with its input
tables.  Queries that store something (layers, streams, merges, the
layered pipeline) use a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.times import parse_iso_timestamp
from matchlake.operators import (
    attendance,
    cleaning,
    drift,
    fetches,
    forecasting,
    goals,
    local_time,
    perspective,
    prematch,
    quality,
    ratings,
    scorers,
    silver,
    simulation,
    standings,
    summaries,
    versions,
)
from matchlake.operators.nested import explode_flatten, explode_flatten_multi, flatten_struct, normalize_strings
from matchlake.plans import incremental, pipeline, refresh
from matchlake.schema import FLATTENED_STRUCTS, PAIRED_ARRAYS, TEAM_SEASON_SUMMARY_COLUMNS
from matchlake.sources import tables
from matchlake.sources.layers import guarded_read, guarded_write, land_raw, read_layer, read_raw
from matchlake.streaming import league_table, live, upserts, win_probability
from matchlake.streaming.changelog import work_dir

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- shared inputs


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_feed(spark, data_dir)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving matches with final score, status and cleaned league label."""
    return versions.final_scores(_feed(spark, data_dir))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished surviving matches with a final score."""
    return perspective.counted_matches(_feed(spark, data_dir))


def _team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return perspective.corrected_team_rows(_feed(spark, data_dir))


def _counted_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal rows of counted matches, with the match's league and season."""
    m = _counted(spark, data_dir).drop("leagueShortcut").withColumnRenamed("league", "leagueShortcut")
    return goals.goal_rows(m, context=["leagueShortcut", "leagueSeason"])


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_matches(_feed(spark, data_dir))


# ---------------------------------------------------------------- layers of the pipeline


def _run_stage(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Store a layer through the guarded write and return the stored rows."""
    path = f"{work_dir(spark, name)}/{name}"
    return read_layer(spark, path) if guarded_write(rows, path) else spark.createDataFrame([], rows.schema)


def land_raw_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw JSON lines of each league-season's usable API response; return the stored lines."""
    path = f"{work_dir(spark, 'raw')}/raw"
    land_raw(fetches.raw_lines(tables.api_responses(spark, data_dir)), path)
    return read_raw(spark, path)


def bronze_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze rows, parsed from the landed lines with the fixed match schema."""
    return _run_stage(spark, "bronze", fetches.parse_match_lines(land_raw_seasons(spark, data_dir)))


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver: one cleaned, flattened row per valid match; log the rows before and after."""
    feed = _feed(spark, data_dir)
    stored = _run_stage(spark, "silver", silver.silver_matches(feed))
    log.info("rows before cleaning: %s, after cleaning: %s", feed.count(), stored.count())
    return stored


def match_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store home and away feature rows of every silver match."""
    return _run_stage(spark, "match_team_stats", perspective.match_team_stats(_silver(spark, data_dir)))


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store team results per calendar year, from the silver-based match stats."""
    stats = perspective.match_team_stats(_silver(spark, data_dir))
    return _run_stage(spark, "team_season_summary", summaries.team_season_summary(stats))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from API responses to the season summary; return the stored summary.

    Without any usable response there is no summary, and no row comes back.
    """
    base = work_dir(spark, "refresh")
    pipeline.run_pipeline(spark, tables.api_responses(spark, data_dir), base)
    summary = guarded_read(spark, pipeline.Layout(base).path("team_season_summary"))
    if summary is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return summary.select(*TEAM_SEASON_SUMMARY_COLUMNS)


SUMMARY_SCHEMA = "teamID bigint, matchYear int, matchesPlayed bigint, wins bigint, draws bigint, losses bigint, totalPoints bigint"


def incremental_api_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers without each league-season's newest response, then refresh them with it; report the changes."""
    responses = tables.api_responses(spark, data_dir)
    newest = responses.groupBy(*fetches.SEASON_KEYS).agg(F.max(F.struct("requestedAt", "requestId")).alias("r"))
    newest = newest.select("r.requestId")
    base = work_dir(spark, "api-refresh")
    pipeline.run_pipeline(spark, responses.join(newest, "requestId", "left_anti"), base)
    return incremental.refresh_layers(spark, responses.join(newest, "requestId", "left_semi"), base)


def guarded_stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage of a full run: did its input exist and hold rows, and did it write."""
    base = work_dir(spark, "stage-status")
    report = pipeline.run_pipeline(spark, tables.api_responses(spark, data_dir), base)
    return pipeline.status_frame(spark, report)


def preview_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows of each layer as JSON, after writing one headed CSV per layer."""
    stored = cache(lambda: _run_stage(spark, "silver", _silver(spark, data_dir)))
    stats = lambda: perspective.match_team_stats(stored())
    layers = {
        "bronze": lambda: _feed(spark, data_dir),
        "silver": stored,
        "match_team_stats": stats,
        "team_season_summary": lambda: summaries.team_season_summary(stats()),
    }
    return pipeline.export_previews(spark, layers, work_dir(spark, "previews"))


def export_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both gold tables (and the corrected ones) to a Parquet store; return a manifest."""
    feed = _feed(spark, data_dir)
    stats = perspective.match_team_stats(_run_stage(spark, "silver", silver.silver_matches(feed)))
    gold = {
        "match_team_stats": stats,
        "team_season_summary": summaries.team_season_summary(stats),
        "match_team_stats_corrected": perspective.match_team_stats_corrected(feed),
    }
    target = work_dir(spark, "gold-export")
    pipeline.export_gold(gold, target)
    parts = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(f"{target}/{name}").alias("location")
        )
        for name in gold
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five named columns of the silver rows with the smallest match ids."""
    return silver.silver_sample(_silver(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and struct field of the raw feed."""
    return cleaning.null_profile(_feed(spark, data_dir), expand_structs=[c for c, _ in FLATTENED_STRUCTS])


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null fraction of every paired silver column and whether silver drops it."""
    return silver.sparse_decisions(silver.clean_records(_feed(spark, data_dir)))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each step of the silver cleaning."""
    feed = _feed(spark, data_dir)
    return silver.row_count_audit(feed, silver.silver_matches(feed))


def normalize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_text_values(_feed(spark, data_dir))


def parse_match_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_match_times(_feed(spark, data_dir))


# ---------------------------------------------------------------- generic operators on the feed


def normalize_strings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with every string outside arrays trimmed and empty text nulled."""
    return normalize_strings(_feed(spark, data_dir))


def normalize_nested_strings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with every string trimmed, inside arrays too."""
    return normalize_strings(_feed(spark, data_dir), into_arrays=True)


def parse_timestamps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its three time fields parsed."""
    from matchlake.schema import TIMESTAMP_TEXT_COLUMNS

    return cleaning.parse_timestamps(_feed(spark, data_dir), TIMESTAMP_TEXT_COLUMNS)


def cast_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with attendance as int (null outside the int range)."""
    return cleaning.cast_columns(_feed(spark, data_dir), {"numberOfViewers": "int", "matchIsFinished": "boolean"})


def flatten_struct_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with team, venue and matchday structs flattened into prefixed columns."""
    df = _feed(spark, data_dir)
    for column, prefix in FLATTENED_STRUCTS:
        df = flatten_struct(df, column, prefix)
    return df


def explode_flatten_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per goal of every feed row, goal fields as ``goal_*`` columns."""
    return explode_flatten(_feed(spark, data_dir).drop("matchResults"), "goals", "goal", position="goal_position")


def explode_flatten_multi_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every goal paired with every result within each feed row."""
    return explode_flatten_multi(_feed(spark, data_dir), PAIRED_ARRAYS)


def filter_required_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a match id and a parsable kick-off."""
    feed = _feed(spark, data_dir).withColumn("kickoff", parse_iso_timestamp(F.col("matchDateTimeUTC")))
    return cleaning.filter_required(feed, ["matchID", "kickoff"])


def dedup_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed row per match id, the newest version first (null ids form one group)."""
    feed = _feed(spark, data_dir).withColumn("__u", parse_iso_timestamp(F.col("lastUpdateDateTime")))
    return cleaning.dedup_by_key(feed, ["matchID"], [F.col("__u")]).drop("__u")


def home_perspective_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return perspective.home_perspective(_silver(spark, data_dir))


def away_perspective_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return perspective.away_perspective(_silver(spark, data_dir))


def team_perspective_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return perspective.team_perspective(_silver(spark, data_dir))


# ---------------------------------------------------------------- scores and team rows


def final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.final_score_table(_feed(spark, data_dir))


def match_team_stats_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return perspective.match_team_stats_corrected(_feed(spark, data_dir))


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.league_season_summary(_team_rows(spark, data_dir))


def head_to_head_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.head_to_head_summary(_team_rows(spark, data_dir))


def rolling_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.rolling_team_stats(_team_rows(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.league_standings(_team_rows(spark, data_dir))


def matchday_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.matchday_standings(_team_rows(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.win_streaks(_team_rows(spark, data_dir))


def clean_sheet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.clean_sheet_summary(_team_rows(spark, data_dir))


def home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.home_away_split(_team_rows(spark, data_dir))


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.biggest_wins(_team_rows(spark, data_dir))


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.weekday_summary(_team_rows(spark, data_dir))


def kickoff_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.kickoff_slot_profile(_team_rows(spark, data_dir))


def home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.home_advantage_by_season(_counted(spark, data_dir))


def season_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.season_completion(_scored(spark, data_dir))


def matchday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.matchday_calendar(_scored(spark, data_dir))


def stale_unfinished_matches(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return standings.stale_unfinished_matches(_scored(spark, data_dir), as_of or standings.DEFAULT_AS_OF)


def timezone_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.timezone_offset_check(_scored(spark, data_dir))


def local_match_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and weekend of every counted match on its league's own clock."""
    return local_time.local_match_calendar(_counted(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match figures with all subtotals by league, season, month and weekend on the leagues' clocks."""
    return local_time.dashboard_cube(_counted(spark, data_dir))


def title_decided(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, and for whom, every league-season's title was decided."""
    return standings.title_decided(_scored(spark, data_dir))


# ---------------------------------------------------------------- goals and scorers


def goal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.goal_rows(_scored(spark, data_dir))


def result_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.result_rows(_scored(spark, data_dir))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorers.top_scorers(_counted_goals(spark, data_dir)).select(
        "leagueShortcut", "leagueSeason", "goalGetterID", "goals", "penalties", "rank"
    )


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorers.hat_tricks(_counted_goals(spark, data_dir))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorers.player_season_stats(_counted_goals(spark, data_dir))


def goal_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.goal_type_summary(_counted(spark, data_dir))


def goals_by_minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.goals_by_minute_bucket(_counted_goals(spark, data_dir))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.comeback_wins(_counted(spark, data_dir))


def first_goal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.first_goal_outcomes(_counted(spark, data_dir))


def halftime_fulltime(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.halftime_fulltime(_counted(spark, data_dir))


def score_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.score_consistency_issues(_scored(spark, data_dir))


def approx_distinct_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorers.approx_distinct_scorers(_counted_goals(spark, data_dir))


def approx_goal_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorers.approx_quantiles(
        _counted_goals(spark, data_dir), "leagueShortcut", "matchMinute", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], "bigint"
    )


# ---------------------------------------------------------------- attendance


def attendance_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.attendance_by_team(_scored(spark, data_dir))


def attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.attendance_trend(attendance.attendance_by_team(_scored(spark, data_dir)))


def attendance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.attendance_anomalies(_scored(spark, data_dir))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = attendance.home_attendance(_scored(spark, data_dir))
    return scorers.approx_quantiles(rows, "leagueShortcut", "attendance", [0.5, 0.9], ["p50", "p90"], "int")


def venue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.venue_summary(_scored(spark, data_dir))


# ---------------------------------------------------------------- ratings and models


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.elo_ratings(_team_rows(spark, data_dir))


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_pagerank(_team_rows(spark, data_dir))


def attack_defense_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.attack_defense_ratings(_team_rows(spark, data_dir))


def outcome_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.outcome_prediction(_team_rows(spark, data_dir))


def total_goals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.total_goals_forecast(_team_rows(spark, data_dir))


def prematch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table for match models: what was known before each kick-off."""
    return prematch.prematch_features(_team_rows(spark, data_dir))


def match_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' ten latest matches before every match, as sequences for deep-learning models."""
    return prematch.match_sequences(_team_rows(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model features of every season after training have moved from the training data."""
    return drift.feature_drift_report(prematch.season_features(_team_rows(spark, data_dir)))


def season_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title chances of every league-season from its halfway point."""
    return simulation.season_simulation(_team_rows(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.team_style_clusters(_team_rows(spark, data_dir))


# ---------------------------------------------------------------- feed quality


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_scorecard(_feed(spark, data_dir))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed rows with their reason, after storing accepted and rejected rows side by side."""
    accepted, rejected = quality.split_invalid(_feed(spark, data_dir))
    target = work_dir(spark, "quarantine")
    accepted.write.mode("overwrite").parquet(f"{target}/accepted")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/rejected")


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_version_history(_feed(spark, data_dir))


def late_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_score_corrections(_feed(spark, data_dir))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the name history of versions before 2020 (or undated), then merge every later delivery into it."""
    feed = _feed(spark, data_dir)
    early = _delivered_early()
    path = work_dir(spark, "team-names")
    quality.merge_team_names(spark, path, quality.team_name_observations(feed.where(early)))
    return quality.merge_team_names(spark, path, quality.team_name_observations(feed.where(~early)))


def team_name_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the name history of master data delivered before 2012, then merge all later deliveries into it."""
    records = tables.team_records(spark, data_dir)
    early = F.coalesce(F.col("deliveredAt") < F.lit(FIRST_DELIVERY_END).cast("timestamp_ntz"), F.lit(False))
    path = work_dir(spark, "team-records")
    quality.merge_team_names(spark, path, quality.record_name_observations(records.where(early)))
    return quality.merge_team_names(spark, path, quality.record_name_observations(records.where(~early)))


def names_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with the names its teams bore at kick-off."""
    return quality.names_at_kickoff(_scored(spark, data_dir), team_name_history_merge(spark, data_dir))


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_reconciliation(tables.league_seasons(spark, data_dir), _feed(spark, data_dir))


# ---------------------------------------------------------------- API fetches


def fetch_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.fetch_error_report(tables.api_responses(spark, data_dir))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.fetch_reliability(tables.api_responses(spark, data_dir))


def usable_fetch_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.usable_fetch_per_season(tables.api_responses(spark, data_dir))


def missing_season_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.missing_season_fetches(tables.league_seasons(spark, data_dir), tables.api_responses(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.schema_drift_report(tables.api_responses(spark, data_dir))


# ---------------------------------------------------------------- live ticker and streams


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.stream_event_dedup(spark, data_dir)


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.stream_live_scores(spark, data_dir)


def live_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.stream_match_phases(spark, data_dir)


def live_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables from the ticker, running matches included."""
    return league_table.live_league_table(spark, data_dir, _scored(spark, data_dir))


def live_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome chances after every goal on the ticker, from how earlier matches in that state ended."""
    return win_probability.live_win_probability(spark, data_dir, _scored(spark, data_dir), _counted(spark, data_dir))


def event_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.event_arrival_windows(tables.live_events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.late_event_report(tables.live_events(spark, data_dir))


def live_vs_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose ticker goal counts disagree with the feed's official final score."""
    events = tables.live_events(spark, data_dir)
    scores = live.live_scores(events)
    scored = _scored(spark, data_dir).where(
        F.col("finalTeam1").isNotNull()
        & F.col("finalTeam2").isNotNull()
        & F.col("team1.teamId").isNotNull()
        & F.col("team2.teamId").isNotNull()
        & (F.col("team1.teamId") != F.col("team2.teamId"))
    ).join(events.select("matchID").distinct(), "matchID", "left_semi")
    m = scored.select("matchID", F.col("team1.teamId").alias("t1"), F.col("team2.teamId").alias("t2"), "finalTeam1", "finalTeam2")
    s1 = scores.select("matchID", F.col("teamId").alias("t1"), F.col("goals").alias("liveTeam1"))
    s2 = scores.select("matchID", F.col("teamId").alias("t2"), F.col("goals").alias("liveTeam2"))
    joined = m.join(s1, ["matchID", "t1"], "left").join(s2, ["matchID", "t2"], "left").select(
        "matchID",
        F.coalesce("liveTeam1", F.lit(0)).cast("bigint").alias("liveTeam1"),
        F.coalesce("liveTeam2", F.lit(0)).cast("bigint").alias("liveTeam2"),
        "finalTeam1",
        "finalTeam2",
    )
    return joined.where((F.col("liveTeam1") != F.col("finalTeam1")) | (F.col("liveTeam2") != F.col("finalTeam2")))


def stream_match_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserts.stream_match_upserts(spark, data_dir)


MERGE_CUTOFF = dt.datetime(2020, 1, 1)
FIRST_DELIVERY_END = dt.datetime(2012, 1, 1)


def _delivered_early(cutoff: dt.datetime = MERGE_CUTOFF) -> Column:
    """Whether a feed row belongs to the first delivery: updated before the cutoff, or undated."""
    updated = parse_iso_timestamp(F.col("lastUpdateDateTime"))
    return F.coalesce(updated < F.lit(cutoff).cast("timestamp_ntz"), F.lit(True))


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the league-season summary of versions before 2012, refresh it with the rest, and report the changes."""
    feed, early = _feed(spark, data_dir), _delivered_early(FIRST_DELIVERY_END)
    path = work_dir(spark, "league-summary")
    refresh.refresh_league_summary(spark, path, feed.where(early))
    return refresh.refresh_league_summary(spark, path, feed.where(~early))


def merge_match_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table of versions before 2020 (or undated), then merge every later delivery into it."""
    feed = _feed(spark, data_dir)
    early = _delivered_early()
    path = work_dir(spark, "match-table") + "/table"
    upserts.write_match_table(upserts.best_versions(feed.where(early)), path)
    return upserts.merge_versions(spark, path, feed.where(~early))


__all__ = [name for name in dir() if not name.startswith("_")]


# ---------------------------------------------------------------- single match features


def _feature(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    stats = perspective.match_team_stats(_silver(spark, data_dir))
    return stats.select("matchID", "isHome", column)


def goal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "goalDifference")


def match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "matchOutcome")


def match_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "matchYear")


def match_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "matchMonth")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "isWeekend")


def scoring_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "scoringCategory")


def match_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "matchType")


def total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "totalGoals")


def goalless_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "goallessDraw")


def match_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "matchIntensity")


def is_blowout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "isBlowout")


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "points")


def drop_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without its time zone label, as silver drops it."""
    from matchlake.operators.nested import drop_columns

    return drop_columns(_feed(spark, data_dir), ["timeZoneID"])
