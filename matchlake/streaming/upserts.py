"""Keeping a table of the newest valid version of every match, by stream or by merge.

Each version is reduced to its rank key (update time, goal and result counts,
delivered JSON) and the few fields the table holds.  The table keeps the rank
key next to each row, so a later delivery replaces a row only when it ranks
higher: the rule is a ``max``, hence associative, commutative and idempotent,
which makes the result independent of batch boundaries, order, restarts and
re-runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.times import parse_iso_timestamp
from matchlake.operators.versions import version_rank_key, with_final_score
from matchlake.schema import MATCH_SCHEMA
from matchlake.session import remove_own_folder
from matchlake.streaming.changelog import read_latest, read_table_stream, run_to_changelog, work_dir

TABLE_COLUMNS = ["matchID", "lastUpdate", "kickoff", "isFinished", "finalTeam1", "finalTeam2"]
RANK_FIELDS = ["rankUpdated", "rankGoals", "rankResults", "rankJson"]


def ranked_versions(feed: DataFrame) -> DataFrame:
    """Valid versions as (matchID, rank struct ``v``) where ``v`` ends with the table fields."""
    kickoff = parse_iso_timestamp(F.col("matchDateTimeUTC"))
    valid = feed.where(F.col("matchID").isNotNull()).withColumn("kickoff", kickoff).where(F.col("kickoff").isNotNull())
    scored = with_final_score(valid)
    v = F.struct(
        *version_rank_key(),
        F.col("kickoff"),
        F.col("matchIsFinished").alias("isFinished"),
        F.col("finalTeam1"),
        F.col("finalTeam2"),
    )
    return scored.select("matchID", v.alias("v"))


def best_versions(feed: DataFrame) -> DataFrame:
    """The winning version per match as a keyed row with its rank key (works on streams too)."""
    best = ranked_versions(feed).groupBy("matchID").agg(F.max("v").alias("v"))
    return best.select("matchID", "v.*")


def as_table(best: DataFrame) -> DataFrame:
    """The public columns of the match table."""
    return best.select(
        "matchID",
        F.col("rankUpdated").alias("lastUpdate"),
        "kickoff",
        "isFinished",
        "finalTeam1",
        "finalTeam2",
    )


def stream_match_upserts(spark: SparkSession, folder: str, base: str | None = None, table: str = "match_feed") -> DataFrame:
    """Run the upsert stream over the feed table (or table pattern) of ``folder``; return the match table.

    ``base`` is the folder for the table and its checkpoint; restarting with the
    same ``base`` resumes from the checkpoint.
    """
    base = base or work_dir(spark, "match-upserts")
    best = best_versions(read_table_stream(spark, folder, table, MATCH_SCHEMA))
    run_to_changelog(best, f"{base}/table", f"{base}/checkpoint")
    return as_table(read_latest(spark, f"{base}/table", ["matchID"], best.schema))


def _bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("matchID"), F.lit(buckets)).cast("int"))


def write_match_table(best: DataFrame, path: str, buckets: int = 64) -> None:
    """Store a keyed match table (with rank keys) under ``path``, partitioned by a hash bucket of ``matchID``.

    A merge rewrites the buckets it touches, so choose more of them for a larger
    table.  Every row keeps the count, and merges go by it.
    """
    counted = _bucket(best, buckets).withColumn("buckets", F.lit(buckets))
    counted.write.mode("overwrite").partitionBy("bucket").parquet(path)


def merge_versions(spark: SparkSession, path: str, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into the stored match table at ``path``, in place.

    The deliveries are reduced to their best version per match; only buckets
    holding touched matches are rewritten (dynamic partition overwrite).  A row
    is replaced only by a higher-ranking version, matches new to the table are
    inserted and nothing is deleted, so running the same merge twice changes
    nothing.  Returns the merged table.
    """
    columns = best_versions(deliveries).schema.add("buckets", "integer").add("bucket", "integer")
    current = spark.read.schema(columns).parquet(path)
    stored = current.select("buckets").first()
    buckets = stored["buckets"] if stored else 64
    incoming = _bucket(best_versions(deliveries), buckets)
    touched = incoming.select("bucket").distinct()
    affected = current.join(F.broadcast(touched), "bucket", "left_semi")
    value_cols = [c for c in incoming.columns if c not in ("matchID", "bucket")]
    both = affected.select("matchID", "bucket", F.struct(*value_cols).alias("v")).unionByName(
        incoming.select("matchID", "bucket", F.struct(*value_cols).alias("v"))
    )
    merged = both.groupBy("bucket", "matchID").agg(F.max("v").alias("v")).select("bucket", "matchID", "v.*")
    merged = merged.withColumn("buckets", F.lit(buckets))
    staging = os.path.join(os.path.dirname(path.rstrip("/")), f"_merge-{uuid.uuid4().hex[:12]}")
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(merged.schema).parquet(staging).select(*[c for c in current.columns if c != "bucket"], "bucket")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    remove_own_folder(spark, staging)
    return as_table(spark.read.schema(columns).parquet(path).drop("bucket"))
