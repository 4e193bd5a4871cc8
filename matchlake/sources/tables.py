"""Reading the stored input tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_feed")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def league_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "league_seasons")


def live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_events")


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_records")
