"""Queries against their reference SQL in DuckDB, on the stored tables and on the odd copy."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from matchlake.plans import oracles, queries

TABLES = ["match_feed", "api_responses", "league_seasons", "live_events"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if type(v) is dt.date:
        v = dt.datetime(v.year, v.month, v.day)
    return v


def _duck(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    df = con.sql(sql).df()[columns].astype(object)
    df = df.where(pd.notnull(df), None)
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = getattr(queries, name)(spark, folder)
    rows = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=repr)
    assert rows == _duck(folder, oracles.ORACLE_SQL[name], got.columns)
