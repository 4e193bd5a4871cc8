"""Generic operators on nested data: string normalisation, struct flattening, array pairing.

None of them knows about football; they walk the DataFrame schema, so they work
on any struct layout, and quote every name so that dots in names are safe.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.text import clean_text


def quoted(name: str) -> str:
    """Backtick-quote one column name for use in ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def _contains_string(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.StringType):
        return True
    if isinstance(data_type, T.StructType):
        return any(_contains_string(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _contains_string(data_type.elementType)
    return False


def _normalize_value(c: Column, data_type: T.DataType, into_arrays: bool) -> Column | None:
    """Expression that cleans every string reachable in ``c``, or None if there is none."""
    if isinstance(data_type, T.StringType):
        return clean_text(c)
    if isinstance(data_type, T.StructType):
        parts = []
        changed = False
        for field in data_type.fields:
            inner = _normalize_value(c.getField(field.name), field.dataType, into_arrays)
            changed = changed or inner is not None
            parts.append((inner if inner is not None else c.getField(field.name)).alias(field.name))
        if not changed:
            return None
        # A null struct stays null instead of becoming a struct of nulls.
        return F.when(c.isNotNull(), F.struct(*parts))
    if into_arrays and isinstance(data_type, T.ArrayType):
        if not _contains_string(data_type.elementType):
            return None
        return F.transform(c, lambda e: _normalize_value(e, data_type.elementType, True))
    return None


def normalize_strings(
    df: DataFrame, into_arrays: bool = False, columns: Iterable[str] | None = None
) -> DataFrame:
    """Trim spaces from every string column and struct field; empty text becomes null.

    Struct fields are cleaned in place at any depth.  Strings inside arrays are
    left alone unless ``into_arrays`` is set.  ``columns`` limits the cleaning
    to some columns; the others pass through.  One ``select`` does all columns.
    """
    chosen = None if columns is None else set(columns)
    cols = []
    for field in df.schema.fields:
        c = F.col(quoted(field.name))
        if chosen is not None and field.name not in chosen:
            cols.append(c)
            continue
        cleaned = _normalize_value(c, field.dataType, into_arrays)
        cols.append((cleaned if cleaned is not None else c).alias(field.name))
    return df.select(*cols)


def flatten_struct(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Replace struct ``column`` by one column ``{prefix}_{field}`` per field, in place.

    A null struct gives null fields.  Other columns keep their positions.
    """
    prefix = column if prefix is None else prefix
    struct_type = df.schema[column].dataType
    cols = []
    for name in df.columns:
        if name == column:
            cols.extend(
                F.col(quoted(column)).getField(f.name).alias(f"{prefix}_{f.name}")
                for f in struct_type.fields
            )
        else:
            cols.append(F.col(quoted(name)))
    return df.select(*cols)


def flatten_structs(df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Flatten each present struct column; fields are appended after the other columns."""
    present = [(c, p) for c, p in columns if c in df.columns]
    keep = [F.col(quoted(n)) for n in df.columns if n not in {c for c, _ in present}]
    added = [
        F.col(quoted(c)).getField(f.name).alias(f"{p}_{f.name}")
        for c, p in present
        for f in df.schema[c].dataType.fields
    ]
    return df.select(*keep, *added)


def explode_flatten(
    df: DataFrame, column: str, prefix: str, keep_empty: bool = False, position: str | None = None
) -> DataFrame:
    """One row per element of array-of-struct ``column``, its fields as ``{prefix}_{field}``.

    A null or empty array removes the row, unless ``keep_empty`` is set (then the
    fields are null).  ``position`` names an optional column for the 0-based index.
    """
    element_type = df.schema[column].dataType.elementType
    others = [F.col(quoted(n)) for n in df.columns if n != column]
    gen = F.posexplode_outer if keep_empty else F.posexplode
    exploded = df.select(*others, gen(F.col(quoted(column))).alias("__pos", "__elem"))
    fields = [F.col("__elem").getField(f.name).alias(f"{prefix}_{f.name}") for f in element_type.fields]
    extra = [F.col("__pos").alias(position)] if position else []
    return exploded.select(*others, *extra, *fields)


def explode_flatten_multi(df: DataFrame, arrays: Iterable[tuple[str, str]]) -> DataFrame:
    """Apply :func:`explode_flatten` to each present array column in turn.

    Rows become the cross product of the arrays' elements within each input row.
    """
    for column, prefix in arrays:
        if column in df.columns and isinstance(df.schema[column].dataType, T.ArrayType):
            df = explode_flatten(df, column, prefix)
    return df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns that are present."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)
