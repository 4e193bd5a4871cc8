"""The layered pipeline: API responses -> raw -> bronze -> silver -> gold -> summary.

Each stage reads the stored layer before it and replaces its own layer, so
any stage can run alone and a stopped run resumes from the last stored layer.
A stage whose input is missing or empty writes nothing and keeps its earlier
output.  All paths come from the caller.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.operators.fetches import SEASON_KEYS, chosen_responses, classify_responses, parse_match_lines, response_lines
from matchlake.operators.perspective import match_team_stats
from matchlake.operators.silver import clean_records, dropped_columns, paired_null_counts, silver_matches, sparse_from_counts
from matchlake.operators.summaries import team_season_summary
from matchlake.schema import MATCH_COLUMNS, MATCH_SCHEMA
from matchlake.session import path_exists, read_small_file, remove_own_folder, write_small_file
from matchlake.sources.layers import (
    balanced,
    current_version,
    guarded_read,
    guarded_write,
    land_raw,
    read_layer,
    read_raw,
    replace_layer,
    sample_rows,
    write_preview_csv,
)

log = logging.getLogger(__name__)

BRONZE_PARTITIONS = ["league", "season"]
BRONZE_SCHEMA = T.StructType(
    [T.StructField("position", T.IntegerType()), *MATCH_SCHEMA.fields, T.StructField("league", T.StringType()), T.StructField("season", T.LongType())]
)
COUNTED = "_counted_version"
STAGES = ["raw", "bronze", "silver", "match_team_stats", "team_season_summary"]
PREVIEW_SIZES = {"bronze": 20, "silver": 20, "match_team_stats": 100, "team_season_summary": 100}


@dataclass
class Layout:
    """Where each layer lives under one base folder."""

    base: str

    def path(self, stage: str) -> str:
        return os.path.join(self.base, stage)


@dataclass
class StageStatus:
    stage: str
    input_exists: bool
    input_non_empty: bool
    wrote: bool


@dataclass
class RunReport:
    statuses: list[StageStatus] = field(default_factory=list)

    def add(self, stage: str, exists: bool, non_empty: bool, wrote: bool) -> None:
        self.statuses.append(StageStatus(stage, exists, non_empty, wrote))


def land_stage(responses: DataFrame, layout: Layout, report: RunReport) -> None:
    """Land each league-season's usable response as raw lines; failed fetches keep old lines.

    The layer ``landed`` records which response each league-season was built from.
    """
    spark, staging = responses.sparkSession, f"{layout.path('landing')}-{uuid.uuid4().hex}"
    chosen_responses(classify_responses(responses)).write.parquet(staging)
    chosen = spark.read.parquet(staging)
    wrote = not chosen.isEmpty()
    if wrote:
        land_raw(response_lines(chosen), layout.path("raw"))
        record_landed(chosen, layout)
    remove_own_folder(spark, staging)
    report.add("raw", True, wrote, wrote)


def record_landed(chosen: DataFrame, layout: Layout) -> None:
    """Note ``chosen`` as the responses that their league-seasons are built from."""
    now = chosen.select(*SEASON_KEYS, "requestedAt", "requestId")
    before = guarded_read(chosen.sparkSession, layout.path("landed"))
    if before is not None:
        now = now.unionByName(before.join(now, SEASON_KEYS, "left_anti"))
    replace_layer(now, layout.path("landed"))


def null_counts(bronze: DataFrame) -> DataFrame:
    """Null counts of the paired silver columns for each league-season of ``bronze``; they add up."""
    return paired_null_counts(clean_records(bronze), by=BRONZE_PARTITIONS)


def bronze_stage(spark: SparkSession, layout: Layout, report: RunReport) -> None:
    """Parse raw lines with the fixed match schema into bronze, and store its null counts."""
    path = layout.path("raw")
    exists = path_exists(spark, path)
    raw = read_raw(spark, path) if exists else None
    non_empty = raw is not None and not raw.isEmpty()
    wrote = False
    if non_empty:
        bronze = balanced(parse_match_lines(raw, keep=("league", "season", "position")), BRONZE_PARTITIONS)
        wrote = guarded_write(bronze, layout.path("bronze"), BRONZE_PARTITIONS)
        replace_layer(null_counts(guarded_read(spark, layout.path("bronze"), BRONZE_SCHEMA)), layout.path("null_counts"))
    report.add("bronze", exists, non_empty, wrote)


def silver_stage(spark: SparkSession, layout: Layout, report: RunReport) -> None:
    """Clean and flatten bronze into silver, logging row counts before and after.

    The stored null counts decide which columns are too sparse to keep.
    """
    bronze = guarded_read(spark, layout.path("bronze"), BRONZE_SCHEMA)
    wrote = False
    if bronze is not None:
        counts = guarded_read(spark, layout.path("null_counts"))
        sparse = None if counts is None else dropped_columns(sparse_from_counts(counts))
        wrote = guarded_write(silver_matches(bronze.select(*MATCH_COLUMNS), sparse=sparse), layout.path("silver"))
        if wrote:
            after = read_layer(spark, layout.path("silver")).count()
            log.info("rows before cleaning: %s, after cleaning: %s", bronze.count(), after)
    report.add("silver", current_version(spark, layout.path("bronze")) is not None, bronze is not None, wrote)


def match_stats_stage(spark: SparkSession, layout: Layout, report: RunReport) -> None:
    """Home and away feature rows of every silver match."""
    silver = guarded_read(spark, layout.path("silver"))
    wrote = guarded_write(match_team_stats(silver), layout.path("match_team_stats")) if silver is not None else False
    report.add("match_team_stats", current_version(spark, layout.path("silver")) is not None, silver is not None, wrote)


def replace_summary(rows: DataFrame, layout: Layout) -> None:
    """Store the season summary, and note beside it which version of match_team_stats it counts."""
    spark, path = rows.sparkSession, layout.path("team_season_summary")
    replace_layer(rows, path)
    write_small_file(spark, f"{path}/{COUNTED}", os.path.basename(current_version(spark, layout.path("match_team_stats"))))


def summary_in_step(spark: SparkSession, layout: Layout) -> bool:
    """Whether the stored summary counts the current version of match_team_stats."""
    note, stats = f"{layout.path('team_season_summary')}/{COUNTED}", current_version(spark, layout.path("match_team_stats"))
    return path_exists(spark, note) and read_small_file(spark, note) == os.path.basename(stats or "")


def summary_stage(spark: SparkSession, layout: Layout, report: RunReport) -> None:
    """Team results per calendar year."""
    stats = guarded_read(spark, layout.path("match_team_stats"))
    wrote = False
    if stats is not None:
        replace_summary(team_season_summary(stats), layout)
        wrote = True
    report.add("team_season_summary", current_version(spark, layout.path("match_team_stats")) is not None, stats is not None, wrote)


def run_pipeline(
    spark: SparkSession, responses: DataFrame | None, base: str, stages: list[str] | None = None
) -> RunReport:
    """Run the chosen stages (all by default) in order under ``base``."""
    layout = Layout(base)
    report = RunReport()
    chosen = STAGES if stages is None else stages
    if "raw" in chosen and responses is not None:
        land_stage(responses, layout, report)
    if "bronze" in chosen:
        bronze_stage(spark, layout, report)
    if "silver" in chosen:
        silver_stage(spark, layout, report)
    if "match_team_stats" in chosen:
        match_stats_stage(spark, layout, report)
    if "team_season_summary" in chosen:
        summary_stage(spark, layout, report)
    return report


def status_frame(spark: SparkSession, report: RunReport) -> DataFrame:
    """The run report as rows: stage, inputExists, inputNonEmpty, wrote."""
    rows = [(s.stage, s.input_exists, s.input_non_empty, s.wrote) for s in report.statuses]
    return spark.createDataFrame(rows, "stage string, inputExists boolean, inputNonEmpty boolean, wrote boolean")


def export_previews(spark: SparkSession, layers: dict[str, Callable[[], DataFrame]], folder: str, sizes: dict[str, int] | None = None) -> DataFrame:
    """A sample of each layer as a headed CSV under ``folder``; returns the samples as (layer, rowJson).

    ``layers`` gives a function for each layer that returns its rows.  A layer that fails, in
    this function or in its job, is logged and left out.
    """
    found = spark.createDataFrame([], "layer string, rowJson string")
    for name, rows in layers.items():
        try:
            sample = rows()
            path = os.path.join(folder, "samples", name)
            sample_rows(sample, (sizes or PREVIEW_SIZES).get(name, 20)).write.parquet(path)
            sample = spark.read.schema(sample.schema).parquet(path)
            write_preview_csv(sample, os.path.join(folder, name))
        except Exception:
            log.exception("preview of %s failed", name)
            continue
        text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in sample.columns]), {"ignoreNullFields": "false"})
        found = found.unionByName(sample.select(F.lit(name).alias("layer"), text.alias("rowJson")))
    return found


def export_gold(tables: dict[str, DataFrame], target: str, jdbc_options: dict[str, str] | None = None) -> None:
    """Export gold tables to a relational database (JDBC) or to an object-store/file URI.

    With ``jdbc_options`` (``url``, ``user``, ``password``, driver...) each table
    is written with ``write.jdbc`` into a table of the same name, replacing it;
    otherwise each becomes a Parquet folder under ``target``.
    """
    for name, df in tables.items():
        if jdbc_options:
            df.write.mode("overwrite").format("jdbc").options(dbtable=name, url=target, **jdbc_options).save()
        else:
            df.write.mode("overwrite").parquet(os.path.join(target, name))
