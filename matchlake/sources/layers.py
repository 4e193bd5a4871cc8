"""Stored layers: raw JSON lines, Parquet tables, guarded reads and writes, CSV previews."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.session import list_names, path_exists, read_small_file, remove_own_folder, write_small_file

log = logging.getLogger(__name__)

# Names the folder that holds a layer's current content.
POINTER = "_current"
RAW_SCHEMA = "requestId bigint, position int, line string, league string, season bigint"


def balanced(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt by ``keys`` for a partitioned write, in tasks of even size.

    Adaptive execution packs small keys into one task and spreads a large one over several,
    so a folder has few files and no task holds much more than the advisory partition size.
    """
    return rows.hint("rebalance", *map(F.col, keys))


def land_raw(lines: DataFrame, path: str) -> None:
    """Write raw match lines under ``path``, one folder per league and season.

    Each stored line is a JSON object holding the request id, the position in
    the response and the record's own JSON text.  Only partitions present in
    ``lines`` are replaced (dynamic partition overwrite), so a league-season
    whose fetch failed keeps its earlier lines.
    """
    ordered = balanced(lines.select("requestId", "position", "line", "league", "season"), ["league", "season"])
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("league", "season").json(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw lines: ``league``, ``season``, ``requestId``, ``position``, ``line``."""
    df = spark.read.schema(RAW_SCHEMA).json(path)
    return df.select("league", "season", "requestId", "position", "line")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the layer at ``path`` now; None when nothing was ever stored there.

    A layer keeps every write in a folder of its own, and the file ``_current`` names the one
    that counts.  A folder of plain Parquet files is a layer too.
    """
    pointer = f"{path.rstrip('/')}/{POINTER}"
    if path_exists(spark, pointer):
        return f"{path.rstrip('/')}/{read_small_file(spark, pointer)}"
    return path if path_exists(spark, path) else None


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that no new reader uses.  Delete them once no running job reads them."""
    current = current_version(spark, path)
    names = [n for n in list_names(spark, path) if n.startswith("version-")] if current else []
    return [f"{path.rstrip('/')}/{n}" for n in names if not str(current).endswith(n)]


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of the layer at ``path``, which must be there."""
    version = current_version(spark, path) or path
    return spark.read.schema(schema).parquet(version) if schema else spark.read.parquet(version)


def guarded_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The layer at ``path``, or None when it is missing or holds no rows.

    Only a missing layer is tolerated; any other read error is raised.
    """
    if current_version(spark, path) is None:
        log.warning("input %s is missing", path)
        return None
    try:
        df = read_layer(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            log.warning("input %s is missing", path)
            return None
        raise
    if df.isEmpty():
        log.warning("input %s is empty", path)
        return None
    return df


def replace_layer(df: DataFrame, path: str, partition_by: Sequence[str] = (), keep_if_empty: bool = False) -> bool:
    """Store ``df`` as the new content of the layer at ``path``; return whether readers now see it.

    The rows are written once, into a new folder, and the layer is switched to it at the end,
    so a run stopped at any point leaves the old or the new content.  With ``keep_if_empty``
    an empty result leaves the old content in place.
    """
    spark, name = df.sparkSession, f"version-{uuid.uuid4().hex}"
    version = f"{path.rstrip('/')}/{name}"
    df.write.partitionBy(*partition_by).parquet(version) if partition_by else df.write.parquet(version)
    if keep_if_empty and spark.read.schema(df.schema).parquet(version).isEmpty():
        remove_own_folder(spark, version)
        return False
    write_small_file(spark, f"{path.rstrip('/')}/{POINTER}", name)
    return True


def guarded_write(df: DataFrame | None, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Replace the layer at ``path`` unless ``df`` is None or empty; return whether it wrote."""
    if df is not None and replace_layer(df, path, partition_by, keep_if_empty=True):
        return True
    log.warning("nothing to write to %s; earlier output kept", path)
    return False


def json_rendered(df: DataFrame) -> DataFrame:
    """Nested columns (struct, array, map) rendered as JSON text, for flat sinks such as CSV."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def sample_rows(df: DataFrame, n: int) -> DataFrame:
    """``n`` rows that only depend on the rows themselves: those with the smallest hashes.

    Every task keeps its own ``n`` smallest, so only these travel.
    """
    return df.orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).limit(n)


def write_preview_csv(df: DataFrame, path: str) -> None:
    """``df``, a few sample rows, as one headed CSV with nested values as JSON."""
    json_rendered(df).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
