"""The silver layer: cleaned, flattened match records, one row per match.

This keeps the original pipeline's semantics, made deterministic: every goal of
a record is paired with every official result, the pairs are measured for
sparse columns, and one pair per match survives.  The survivor pair is the
first goal and first result of the winning record, so the pairs never need to
be materialised: the sparse-column profile weighs each record by its number
of pairs instead, and only the winning records are cleaned.  Null counts add up, so
they can be stored for each delivered part of the feed and summed for all of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.times import parse_iso_timestamp
from matchlake.operators.cleaning import cast_columns
from matchlake.operators.nested import normalize_strings, quoted
from matchlake.operators.versions import array_count, newest_records
from matchlake.schema import (
    FLATTENED_STRUCTS,
    GOAL_TYPE,
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    PAIRED_ARRAYS,
    RESULT_TYPE,
    TIMESTAMP_TEXT_COLUMNS,
)

SPARSE_THRESHOLD = 0.8
DROPPED_COLUMNS = ["timeZoneID"]


def clean_records(feed: DataFrame) -> DataFrame:
    """Trim strings outside arrays, parse the three time fields, type attendance.

    Other columns than the 17 record columns stay as they are.
    """
    cleaned = normalize_strings(feed, columns=MATCH_COLUMNS)
    cleaned = cleaned.withColumns(
        {c: parse_iso_timestamp(F.col(c)) for c in TIMESTAMP_TEXT_COLUMNS}
    )
    return cast_columns(cleaned, {"numberOfViewers": "int", "matchIsFinished": "boolean"})


def _scalar_columns() -> list[str]:
    skipped = {c for c, _ in FLATTENED_STRUCTS} | {c for c, _ in PAIRED_ARRAYS} | set(DROPPED_COLUMNS)
    return [c for c in MATCH_COLUMNS if c not in skipped]


def paired_layout() -> list[tuple[str, str, str | None]]:
    """(output column, source column, field) of the flattened pair layout, in order.

    ``field`` is None for a scalar column.  ``timeZoneID`` is not part of it.
    """
    out: list[tuple[str, str, str | None]] = [(c, c, None) for c in _scalar_columns()]
    for column, prefix in FLATTENED_STRUCTS:
        for f in MATCH_SCHEMA[column].dataType.fields:
            out.append((f"{prefix}_{f.name}", column, f.name))
    for column, prefix in PAIRED_ARRAYS:
        element = GOAL_TYPE if column == "goals" else RESULT_TYPE
        for f in element.fields:
            out.append((f"{prefix}_{f.name}", column, f.name))
    return out


def _paired() -> Column:
    """Whether a record has goals and results to pair."""
    return (array_count(F.col("goals")) > 0) & (array_count(F.col("matchResults")) > 0)


def paired_null_counts(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Nulls in every column of the goal x result pairs, without building them, for each ``by``.

    A record with g goals and r results stands for g*r pairs: a null scalar
    counts g*r times, a goal whose field is null counts r times, a result whose
    field is null g times.  Columns: ``by``, ``ord`` (place in the layout), ``column``,
    ``nulls`` and ``total``.  The counts of several parts of a feed add up to those of the whole.
    """
    goals, results = F.size("goals").cast("bigint"), F.size("matchResults").cast("bigint")
    layout = paired_layout()
    scalars = [(F.col(quoted(s)) if f is None else F.col(quoted(s)).getField(f)).isNull().alias(n) for n, s, f in layout if s not in ("goals", "matchResults")]
    # The first goal stands beside the first result, and so on; the scalars count beside the first ones.
    rows = cleaned.where(_paired()).select(*by, goals.alias("__goals"), results.alias("__results"), *scalars, F.posexplode(F.arrays_zip("goals", "matchResults")).alias("__at", "__pair"))
    weights = {
        "goals": F.when(F.col("__at") < F.col("__goals"), F.col("__results")),
        "matchResults": F.when(F.col("__at") < F.col("__results"), F.col("__goals")),
    }
    pairs = F.when(F.col("__at") == 0, F.col("__goals") * F.col("__results"))
    nulls = []
    for name, source, field in layout:
        missing = F.col("__pair").getField(source).getField(field).isNull() if source in weights else F.col(name)
        nulls.append(F.coalesce(F.sum(F.when(missing, weights.get(source, pairs))), F.lit(0)).alias(name))
    wide = rows.groupBy(*by).agg(F.coalesce(F.sum(pairs), F.lit(0)).alias("__total"), *nulls)
    stack = ", ".join(f"{k}, '{n}', `{n}`" for k, (n, _, _) in enumerate(layout))
    return wide.selectExpr(*by, f"stack({len(layout)}, {stack}) AS (ord, column, nulls)", "__total AS total")


def sparse_from_counts(counts: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Per paired column, from null counts of any parts: ``column``, ``nullFraction``, ``dropped`` (strictly above threshold)."""
    summed = counts.groupBy("ord", "column").agg(F.sum("nulls").cast("double").alias("nulls"), F.sum("total").cast("double").alias("total"))
    fraction = F.try_divide("nulls", "total")
    return summed.select("column", fraction.alias("nullFraction"), F.coalesce(fraction > threshold, F.lit(False)).alias("dropped"))


def sparse_decisions(cleaned: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Per paired column: ``column``, ``nullFraction``, ``dropped`` (fraction strictly above threshold)."""
    return sparse_from_counts(paired_null_counts(cleaned), threshold)


def dropped_columns(decisions: DataFrame) -> list[str]:
    """The columns that ``decisions`` (one row per column of the layout) drop."""
    return sorted(r["column"] for r in decisions.where("dropped").select("column").collect())


def pick_first_pairs(feed: DataFrame) -> DataFrame:
    """One paired row per non-null ``matchID``: the first goal and result of its best record.

    Best: latest parsed ``lastUpdateDateTime`` (null loses), more goals, more
    results, greatest delivered JSON.  Rows without goals or results never take
    part.  Output follows :func:`paired_layout`.
    """
    firsts = {source: f"first_{source}" for source, _ in PAIRED_ARRAYS}
    rows = feed.withColumns({name: F.get(F.col(source), 0) for source, name in firsts.items()})
    best = clean_records(newest_records(rows, _paired(), list(firsts.values())))
    cols = []
    for name, source, field in paired_layout():
        src = F.col(quoted(source))
        if source in firsts:
            cols.append(F.col(firsts[source]).getField(field).alias(name))
        elif field is None:
            cols.append(src.alias(name))
        else:
            cols.append(src.getField(field).alias(name))
    return best.select(*cols)


def silver_matches(
    feed: DataFrame,
    threshold: float = SPARSE_THRESHOLD,
    protect: Iterable[str] = (),
    sparse: list[str] | None = None,
) -> DataFrame:
    """Bronze match records -> silver: one cleaned, flattened row per valid match.

    ``sparse`` gives the columns to drop; when it is None they are measured
    first (one aggregate job) with ``threshold``, sparing ``protect``.  Rows
    whose ``matchID`` or kick-off is null are removed after the dedup.
    """
    if sparse is None:
        sparse = dropped_columns(sparse_decisions(clean_records(feed), threshold))
    sparse = [c for c in sparse if c not in set(protect)]
    picked = pick_first_pairs(feed)
    valid = picked.where(F.col("matchID").isNotNull() & F.col("matchDateTimeUTC").isNotNull())
    return valid.drop(*sparse)


def paired_rows(feed: DataFrame) -> DataFrame:
    """The materialised goal x result pairs (for inspection and tests; silver never builds them)."""
    from matchlake.operators.nested import explode_flatten, flatten_structs

    cleaned = clean_records(feed).drop(*DROPPED_COLUMNS)
    flat = flatten_structs(cleaned, FLATTENED_STRUCTS)
    flat = explode_flatten(flat, "goals", "goal")
    flat = explode_flatten(flat, "matchResults", "result")
    return flat.select(*[name for name, _, _ in paired_layout()])


def row_count_audit(feed: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts per stage of the silver cleaning: read, paired, deduplicated, valid.

    The first three come from one aggregate over the feed; ``deduplicated``
    counts distinct match ids among records that have pairs, null once.
    """
    g = array_count(F.col("goals"))
    r = array_count(F.col("matchResults"))
    has_pairs = (g > 0) & (r > 0)
    counts = feed.agg(
        F.count(F.lit(1)).alias("read"),
        F.coalesce(F.sum(F.when(has_pairs, (g * r).cast("bigint"))), F.lit(0)).alias("paired"),
        (
            F.count_distinct(F.when(has_pairs, F.col("matchID")))
            + F.max(F.when(has_pairs & F.col("matchID").isNull(), 1).otherwise(0))
        ).alias("deduplicated"),
    )
    feed_stages = counts.selectExpr(
        "stack(3, 'read', read, 'paired', paired, 'deduplicated', CAST(deduplicated AS BIGINT)) AS (stage, rows)"
    )
    valid = silver.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("valid").alias("stage"), "rows")
    return feed_stages.unionByName(valid).select("stage", F.col("rows").cast("bigint").alias("rows"))


def silver_sample(silver: DataFrame, n: int = 5) -> DataFrame:
    """Five named columns of the ``n`` silver rows with the smallest ``matchID``."""
    cols = ["matchID", "matchDateTimeUTC", "team1_teamName", "team2_teamName", "numberOfViewers"]
    present = [F.col(c) if c in silver.columns else F.lit(None).alias(c) for c in cols]
    return silver.select(*present).orderBy("matchID").limit(n)


