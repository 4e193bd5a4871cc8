"""Bringing the stored layers up to date with new API fetches, league-season by league-season.

The layer ``landed`` records which response each league-season was built from, so a refresh
knows which of them a delivery changes.  It parses only those, cleans only the matches they
touch, and corrects the season summary by what these matches counted before and count now.

The layers that later ones read are replaced first and ``landed`` last.  A refresh that
stopped halfway is simply run again: it finds the same changes and comes to the same layers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.fetches import SEASON_KEYS, chosen_responses, classify_responses, parse_match_lines, response_lines
from matchlake.operators.perspective import match_team_stats
from matchlake.operators.silver import dropped_columns, paired_layout, silver_matches, sparse_from_counts
from matchlake.operators.summaries import team_season_summary
from matchlake.plans.pipeline import BRONZE_PARTITIONS, BRONZE_SCHEMA, Layout, null_counts, record_landed, replace_summary, summary_in_step
from matchlake.schema import MATCH_COLUMNS
from matchlake.session import remove_own_folder
from matchlake.sources.layers import balanced, current_version, guarded_read, land_raw, read_layer, replace_layer

REPORT_SCHEMA = "league string, season bigint, previousRequestId bigint, requestId bigint, added bigint, removed bigint"


def newer_responses(responses: DataFrame, landed: DataFrame | None) -> DataFrame:
    """The usable response of each league-season that is newer than the one its layers are built from."""
    chosen = chosen_responses(classify_responses(responses))
    if landed is None:
        return chosen.withColumn("previousRequestId", F.lit(None).cast("bigint"))
    version = F.struct("requestedAt", "requestId")
    known = landed.select(*SEASON_KEYS, version.alias("known"))
    newer = chosen.join(known, SEASON_KEYS, "left").where(F.col("known").isNull() | (version > F.col("known")))
    return newer.withColumn("previousRequestId", F.col("known.requestId")).drop("known")


def record_changes(changed: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per changed league-season, how many distinct records its new response adds and lacks."""
    both = before.withColumn("new", F.lit(False)).unionByName(after.withColumn("new", F.lit(True)))
    records = both.groupBy(*BRONZE_PARTITIONS, *MATCH_COLUMNS).agg(F.min("new").alias("always"), F.max("new").alias("ever"))
    counts = records.groupBy(*BRONZE_PARTITIONS).agg(F.count_if("always").alias("added"), F.count_if(~F.col("ever")).alias("removed"))
    return changed.join(counts, BRONZE_PARTITIONS).select(*BRONZE_PARTITIONS, "previousRequestId", "requestId", "added", "removed")


def corrected_summary(summary: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``summary`` after the team rows ``before`` were taken out of it and the rows ``after`` put in."""
    keys = ["teamID", "matchYear"]
    counts = [c for c in summary.columns if c not in keys]
    taken = team_season_summary(before).select(*keys, *((-F.col(c)).alias(c) for c in counts))
    parts = summary.unionByName(taken).unionByName(team_season_summary(after))
    return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts)).where("matchesPlayed > 0")


def refresh_layers(spark: SparkSession, responses: DataFrame, base: str) -> DataFrame:
    """Bring the layers under ``base`` up to date with ``responses``; report the league-seasons that changed.

    Only responses newer than the landed ones count, so running a refresh again changes
    nothing and reports no rows.  Afterwards every layer equals a full run over all responses.
    """
    layout = Layout(base)
    work = f"{layout.path('refresh')}-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    changed = stored(newer_responses(responses, guarded_read(spark, layout.path("landed"))), "changed")
    if changed.isEmpty():
        remove_own_folder(spark, work)
        return spark.createDataFrame([], REPORT_SCHEMA)
    lines = response_lines(changed)
    fresh = stored(parse_match_lines(lines).select(*BRONZE_SCHEMA.names), "bronze")
    seasons = changed.select(F.col("leagueShortcut").alias("league"), F.col("leagueSeason").alias("season"), "previousRequestId", "requestId")
    bronze = guarded_read(spark, layout.path("bronze"), BRONZE_SCHEMA)
    bronze = fresh.limit(0) if bronze is None else bronze
    old = bronze.join(seasons, BRONZE_PARTITIONS, "left_semi")
    others = bronze.join(seasons, BRONZE_PARTITIONS, "left_anti")
    replace_layer(record_changes(seasons, old, fresh), layout.path("refresh_report"))
    touched = stored(old.select("matchID").union(fresh.select("matchID")).dropna().distinct(), "touched")

    counts = null_counts(fresh)
    known = guarded_read(spark, layout.path("null_counts"))
    if known is not None:
        counts = counts.unionByName(known.join(seasons, BRONZE_PARTITIONS, "left_anti"))
    replace_layer(counts, layout.path("null_counts"))
    sparse = dropped_columns(sparse_from_counts(read_layer(spark, layout.path("null_counts"))))
    _refresh_gold(spark, layout, others, fresh, touched, sparse, stored)

    land_raw(lines, layout.path("raw"))
    path = current_version(spark, layout.path("bronze"))
    if path is None:
        replace_layer(balanced(fresh, BRONZE_PARTITIONS), layout.path("bronze"), BRONZE_PARTITIONS)
    else:
        rows = balanced(fresh, BRONZE_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy(*BRONZE_PARTITIONS).parquet(path)
    record_landed(changed, layout)
    remove_own_folder(spark, work)
    return read_layer(spark, layout.path("refresh_report"))


def _refresh_gold(spark: SparkSession, layout: Layout, others: DataFrame, fresh: DataFrame, touched: DataFrame, sparse: list[str], stored) -> None:
    """Silver, match_team_stats and team_season_summary after the touched matches changed."""
    silver_path, stats_path, summary_path = map(layout.path, ("silver", "match_team_stats", "team_season_summary"))
    silver, stats = guarded_read(spark, silver_path), guarded_read(spark, stats_path)
    kept_columns = [name for name, _, _ in paired_layout() if name not in sparse]
    if silver is None or stats is None or silver.columns != kept_columns:
        # Other columns count as sparse now: every row changes.
        everything = others.unionByName(fresh).select(*MATCH_COLUMNS)
        replace_layer(silver_matches(everything, sparse=sparse), silver_path)
        replace_layer(match_team_stats(read_layer(spark, silver_path)), stats_path)
        replace_summary(team_season_summary(read_layer(spark, stats_path)), layout)
        return
    # A match can have records in several league-seasons; only these are read whole.
    homes = others.join(touched, "matchID", "left_semi").select(*BRONZE_PARTITIONS).distinct()
    shared = others.join(homes, BRONZE_PARTITIONS, "left_semi").join(touched, "matchID", "left_semi")
    records = shared.unionByName(fresh).select(*MATCH_COLUMNS)
    new_silver = stored(silver_matches(records, sparse=sparse), "silver")
    replace_layer(silver.join(touched, "matchID", "left_anti").select(*silver.columns).unionByName(new_silver), silver_path)

    new_stats = match_team_stats(new_silver)
    summary = guarded_read(spark, summary_path) if summary_in_step(spark, layout) else None
    old_stats = stats.join(touched, "matchID", "left_semi")
    replace_layer(stats.join(touched, "matchID", "left_anti").select(*stats.columns).unionByName(new_stats), stats_path)
    rows = team_season_summary(read_layer(spark, stats_path)) if summary is None else corrected_summary(summary, old_stats, new_stats)
    replace_summary(rows, layout)

