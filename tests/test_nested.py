"""Generic nested-data operators on a non-football schema with odd names and values."""

from __future__ import annotations

from pyspark.sql import types as T

from matchlake.operators.cleaning import drop_sparse_columns, null_profile
from matchlake.operators.nested import explode_flatten, flatten_struct, normalize_strings

SCHEMA = T.StructType(
    [
        T.StructField("a.b", T.StringType()),
        T.StructField("s", T.StructType([T.StructField("x", T.StringType()), T.StructField("n", T.LongType())])),
        T.StructField("arr", T.ArrayType(T.StructType([T.StructField("t", T.StringType())]))),
        T.StructField("m", T.MapType(T.StringType(), T.LongType())),
    ]
)


def test_normalize_strings_in_place(spark):
    df = spark.createDataFrame(
        [(" a ", (" x ", 1), [(" t ",)], {"k": 1}), ("  ", None, None, None), ("\ta", ("", 2), [], {})], SCHEMA
    )
    out = normalize_strings(df).collect()
    assert out[0]["a.b"] == "a" and out[0]["s"]["x"] == "x" and out[0]["arr"][0]["t"] == " t "
    assert out[1]["a.b"] is None and out[1]["s"] is None
    assert out[2]["a.b"] == "\ta" and out[2]["s"]["x"] is None and out[2]["s"]["n"] == 2
    assert normalize_strings(df).columns == df.columns
    deep = normalize_strings(df, into_arrays=True).collect()
    assert deep[0]["arr"][0]["t"] == "t"


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(" a ", (" x ", 1), [(" t ",)], None)], SCHEMA)
    once = normalize_strings(df, into_arrays=True)
    assert once.collect() == normalize_strings(once, into_arrays=True).collect()


def test_flatten_and_explode(spark):
    df = spark.createDataFrame([("v", None, [("p",), ("q",)], None), ("w", ("x", 3), None, None)], SCHEMA)
    flat = flatten_struct(df, "s", "s")
    assert flat.columns == ["a.b", "s_x", "s_n", "arr", "m"]
    assert [r["s_n"] for r in flat.collect()] == [None, 3]
    exploded = explode_flatten(df, "arr", "arr", position="pos").collect()
    assert [(r["pos"], r["arr_t"]) for r in exploded] == [(0, "p"), (1, "q")]
    kept = explode_flatten(df, "arr", "arr", keep_empty=True).collect()
    assert len(kept) == 3


def test_null_profile_and_sparse_drop(spark):
    rows = [(str(i) if i < 2 else None, None, None, None) for i in range(10)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("`a.b`", "s", "CAST(NULL AS string) AS z")
    prof = {r["column"]: (r["nulls"], r["total"]) for r in null_profile(df, ["s"]).collect()}
    assert prof["a.b"] == (8, 10) and prof["s_x"] == (10, 10) and prof["z"] == (10, 10)
    kept = drop_sparse_columns(df, 0.8)
    assert kept.columns == ["a.b"]
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_sparse_columns(empty).columns == empty.columns


def test_dedup_by_key_prefers_greatest(spark):
    from pyspark.sql import functions as F

    from matchlake.operators.cleaning import dedup_by_key

    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 9, "b"), (1, None, "c"), (None, 1, "d"), (None, 2, "e"), (2, 3, "f"), (2, 3, "f")],
        "k bigint, v bigint, s string",
    )
    got = {(r["k"], r["s"]) for r in dedup_by_key(df, ["k"], [F.col("v")]).collect()}
    assert got == {(1, "b"), (None, "e"), (2, "f")}
    assert dedup_by_key(df.repartition(3), ["k"]).count() == 3
