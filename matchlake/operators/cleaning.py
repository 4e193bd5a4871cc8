"""Generic cleaning operators: typing, validity filters, null profiles, dedup, audits.

They know nothing about football beyond default column names that callers can
override.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.times import parse_iso_timestamp
from matchlake.operators.nested import quoted


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the present ISO text columns into ``TIMESTAMP_NTZ``; bad text gives null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_iso_timestamp(F.col(quoted(c))) for c in present})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the present columns; a value that does not fit its new type becomes null."""
    present = {c: t for c, t in types.items() if c in df.columns}
    return df.withColumns({c: F.col(quoted(c)).try_cast(t) for c, t in present.items()})


def filter_required(df: DataFrame, columns: Sequence[str] = ("matchID", "matchDateTimeUTC")) -> DataFrame:
    """Keep rows where every named column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(quoted(c)).isNotNull()
    return df.where(cond)


def _profiled_columns(df: DataFrame, expand_structs: Iterable[str]) -> list[tuple[str, Column]]:
    expand = set(expand_structs)
    out = []
    for field in df.schema.fields:
        c = F.col(quoted(field.name))
        if field.name in expand and isinstance(field.dataType, T.StructType):
            out.extend((f"{field.name}_{f.name}", c.getField(f.name)) for f in field.dataType.fields)
        else:
            out.append((field.name, c))
    return out


def null_profile(df: DataFrame, expand_structs: Iterable[str] = ()) -> DataFrame:
    """Null count and null fraction of every column, in one pass over ``df``.

    Fields of the structs named in ``expand_structs`` are profiled as
    ``{struct}_{field}`` (a null struct makes them null).  An empty string is not
    null.  Output: ``column``, ``nulls``, ``total``, ``nullFraction`` (null when
    there are no rows).
    """
    cols = _profiled_columns(df, expand_structs)
    aggs = [F.count(F.lit(1)).alias("__total")] + [
        F.count_if(c.isNull()).alias(f"__n{i}") for i, (_, c) in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name.replace(chr(39), chr(39) * 2)}', `__n{i}`" for i, (name, _) in enumerate(cols))
    long = wide.selectExpr("__total", f"stack({len(cols)}, {stack}) AS (column, nulls)")
    return long.select(
        "column",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("__total").cast("bigint").alias("total"),
        F.try_divide(F.col("nulls").cast("double"), F.col("__total").cast("double")).alias("nullFraction"),
    )


def sparse_columns(profile: DataFrame, threshold: float = 0.8, protect: Iterable[str] = ()) -> list[str]:
    """Names whose null fraction is strictly above ``threshold``; a tiny driver-side list.

    The profile has one row per column, so collecting it is bounded by the
    schema width, not the data.
    """
    keep = set(protect)
    rows = profile.where(F.col("nullFraction") > threshold).select("column").collect()
    return [r["column"] for r in rows if r["column"] not in keep]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.8, protect: Iterable[str] = ()) -> DataFrame:
    """Drop each column whose null fraction is strictly above ``threshold``.

    Runs one aggregate job while the plan is built.  Empty input drops nothing.
    """
    names = sparse_columns(null_profile(df), threshold, protect)
    return df.drop(*names)


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key; nulls in a key form one group.

    With ``prefer`` (columns where the greater value wins, compared in order),
    the winner is picked by a grouped ``max`` over a struct of the preferences,
    a hash of the row as tie-break and the row itself.  The aggregate is
    combined map-side, so a key holding a large share of the rows never lands
    whole in one task, and the result does not depend on partitioning.
    Without ``prefer``, any row of the key wins.
    """
    if not prefer:
        return df.dropDuplicates(list(keys))
    row = F.struct(*[F.col(quoted(c)) for c in df.columns])
    tie = F.xxhash64(*[F.col(quoted(c)) for c in df.columns])
    ranked = F.struct(*[p.alias(f"p{i}") for i, p in enumerate(prefer)], tie.alias("tie"), row.alias("row"))
    best = df.groupBy(*[F.col(quoted(k)) for k in keys]).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col("__best.row").getField(c).alias(c) for c in df.columns])
