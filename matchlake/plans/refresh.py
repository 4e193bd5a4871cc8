"""A stored league-season summary, brought up to date with each delivery of match versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.operators.perspective import corrected_team_rows, counted_matches
from matchlake.operators.summaries import league_season_summary
from matchlake.operators.versions import merge_survivors, survivors
from matchlake.schema import MATCH_COLUMNS
from matchlake.session import path_exists, remove_own_folder
from matchlake.sources.layers import balanced, read_layer, replace_layer

KEYS = ["leagueShortcut", "leagueSeason", "teamID"]


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two summaries that differ, as inserts, deletes and updates; null keys match."""
    row = F.struct(*[c for c in after.columns if c not in KEYS]).alias("row")
    both = before.select(*KEYS, F.lit(True).alias("old"), row).unionByName(after.select(*KEYS, F.lit(False).alias("old"), row))
    paired = both.groupBy(*KEYS).agg(F.max(F.when(F.col("old"), F.col("row"))).alias("b"), F.max(F.when(~F.col("old"), F.col("row"))).alias("a"))
    change = F.when(F.col("b").isNull(), "insert").when(F.col("a").isNull(), "delete").otherwise("update")
    return paired.where(~F.col("a").eqNullSafe(F.col("b"))).select(
        *KEYS,
        change.alias("change"),
        F.col("b.matchesPlayed").alias("matchesBefore"),
        F.col("a.matchesPlayed").alias("matchesAfter"),
        F.col("b.totalPoints").alias("pointsBefore"),
        F.col("a.totalPoints").alias("pointsAfter"),
    )


def refresh_league_summary(spark: SparkSession, path: str, deliveries: DataFrame, matches_per_part: int = 1_000_000) -> DataFrame:
    """Merge ``deliveries`` into the summary stored under ``path``; return what changed.

    The newest version of every match is kept in parts, by ranges of its id, and beside each
    part its own counts.  A refresh reads and rewrites only the parts that the delivery
    touches; the summary is the sum of all counts.  A newer version replaces the match it
    belongs to, and running a refresh again, also after a stop, changes nothing more.
    """
    matches_path, counts_path, work = f"{path}/matches", f"{path}/counts", f"{path}/refresh-{uuid.uuid4().hex}"
    part = F.floor(F.col("matchID") / matches_per_part).alias("part")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    def replace_parts(rows: DataFrame, target: str) -> None:
        writer = balanced(rows, ["part"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(target)

    new = survivors(deliveries).select(*MATCH_COLUMNS, part)
    counts_schema = league_season_summary(corrected_team_rows(new).withColumn("part", part), by=["part"]).schema
    before = stored(_summed(spark, counts_path, counts_schema), "before")
    new = stored(new, "new")
    touched = new.select("part").distinct()
    if path_exists(spark, matches_path):
        held = spark.read.schema(new.schema).parquet(matches_path).join(touched, "part", "left_semi")
        merged = stored(merge_survivors(new, held).select(*MATCH_COLUMNS, part), "merged")
    else:
        merged = new
    replace_parts(merged, matches_path)
    team_rows = corrected_team_rows(merged, counted_matches(merged, chosen=True))
    counts = league_season_summary(team_rows.withColumn("part", part), by=["part"])
    # A part without a counted match still has a row, or its old counts would stay.
    nothing = touched.select("part", *(F.lit(0 if c not in KEYS else None).cast(counts.schema[c].dataType).alias(c) for c in counts.columns[1:]))
    replace_parts(counts.unionByName(nothing), counts_path)

    replace_layer(summary_changes(before, _summed(spark, counts_path, counts_schema)), f"{path}/changes")
    remove_own_folder(spark, work)
    return read_layer(spark, f"{path}/changes")


def _summed(spark: SparkSession, counts_path: str, schema: StructType) -> DataFrame:
    """The league-season summary as the sum of the stored counts."""
    parts = spark.read.schema(schema).parquet(counts_path) if path_exists(spark, counts_path) else spark.createDataFrame([], schema)
    values = [c for c in parts.columns if c not in [*KEYS, "part"]]
    return parts.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in values)).where("matchesPlayed > 0")


def stored_league_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary that refreshes keep under ``path``."""
    counts_path = f"{path}/counts"
    return _summed(spark, counts_path, spark.read.parquet(counts_path).schema)
