"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def stratified_shards(df: DataFrame, shards: int, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Deal all rows into ``shards`` shards whose row counts differ by one at most.

    Rows of a source are shuffled by a seeded hash and ranked; the fraction of the source
    that a row's rank stands for then orders the rows of all sources together.  Cutting
    that order evenly gives every shard its share of each source, to within two rows.
    Each source starts at a seeded offset of its own, which spreads small sources over all shards.

    Columns: ``id_col``, ``source_col``, size (UTF-8 bytes of the text plus 16), text_crc32,
    shard and slot (its place in the shard).  A null text counts as empty, null sources
    form a source of their own, and an empty table gives no rows.  Rows with the same
    id and source may swap places.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = df.select(id_col, source_col, (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("_order", F.xxhash64(F.lit(seed), id_col))
    buckets = F.lit(max(1, df.count() // ROWS_PER_BUCKET))

    # One source may hold most rows: it is ranked in buckets of the shuffled order.
    rows = rows.withColumn("_source", F.xxhash64(source_col))
    rows = ranked(rows, ["_source"], even_bucket(F.col("_order"), buckets), ["_order", id_col])
    offset = F.xxhash64(F.lit(seed), "_source") / F.lit(2.0**64) + 0.5
    share = (F.col("_rank") + offset) / F.col("_total")
    rows = rows.withColumn("_share", share).drop("_rank", "_total")
    rows = ranked(rows, [], F.floor(F.col("_share") * buckets), ["_share", "_source", "_order", id_col])
    rows = rows.withColumn("shard", F.expr(f"_rank * {int(shards)} div _total"))
    first = F.expr(f"(shard * _total + {int(shards) - 1}) div {int(shards)}")
    return rows.select(id_col, source_col, "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("_rank") - first).alias("slot"))


def even_bucket(order: Column, buckets: Column) -> Column:
    """The bucket of a 64-bit hash, in ascending order of the hash."""
    return F.floor((order / F.lit(2.0**64) + 0.5) * buckets)


def ranked(rows: DataFrame, groups: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Add ``_rank`` (from 0) in ``order`` within ``groups``, and ``_total``, the rows of the group.

    ``bucket`` must rise with ``order``; each bucket is ranked on its own and the
    rows of earlier buckets are added.
    """
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*groups)
    before = F.sum("_n").over(whole.orderBy("_bucket")) - F.col("_n")
    counts = counts.select(*groups, "_bucket", before.alias("_before"), F.sum("_n").over(whole).alias("_total"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    joined = rows.join(counts, [*groups, "_bucket"])
    return joined.withColumn("_rank", F.col("_before") + F.row_number().over(inside) - 1).drop("_before", "_bucket")
