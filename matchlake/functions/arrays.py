"""Helpers for ordering and scanning arrays of structs inside one row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KeyFn = Callable[[Column], Column]


def ascending_nulls_last(keys: Sequence[KeyFn]) -> Callable[[Column, Column], Column]:
    """Comparator for ``array_sort``: ascending on each key in turn, nulls last."""

    def compare(a: Column, b: Column) -> Column:
        result: Column = F.lit(0)
        for key in reversed(keys):
            ka, kb = key(a), key(b)
            result = (
                F.when(ka.isNull() & kb.isNull(), result)
                .when(ka.isNull(), F.lit(1))
                .when(kb.isNull(), F.lit(-1))
                .when(ka < kb, F.lit(-1))
                .when(ka > kb, F.lit(1))
                .otherwise(result)
            )
        return result

    return compare
