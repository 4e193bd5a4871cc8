"""Choosing the surviving version of each match, and its official final score.

The feed delivers a match many times: exact repeats, later versions with more
goals or a corrected score, and a live match re-sent at every poll that can hold
a large share of all rows.  The survivor of a match is the greatest version by these rules, in order:

1. the kick-off text must parse (rows that fail never compete);
2. latest ``lastUpdateDateTime`` (unparsable counts oldest);
3. more ``goals`` elements, then more ``matchResults`` elements;
4. greatest compact JSON of the delivered row (binary order).

Batch queries find the best rank of each match first, on the few narrow columns it needs,
and fetch the columns in use only for the winners (:func:`newest_records`).  Both steps combine
on the map side, so the hot match never lands whole in one task.  Streams take one ``max``
over rank and record, which gives the same survivor whatever the batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.text import clean_text
from matchlake.functions.times import parse_iso_timestamp
from matchlake.operators.nested import quoted
from matchlake.schema import MATCH_COLUMNS

FINAL_RESULT_TYPE = 2
HALF_TIME_RESULT_TYPE = 1

# Matches whose versions must be compared are marked in a broadcast bitmap first: this many words of 64 bits (a power of two), some MB at most.
MARK_WORDS = 1 << 18


def row_json(columns: list[str] | None = None) -> Column:
    """Compact JSON of the delivered row, fields in schema order, nulls written out."""
    names = MATCH_COLUMNS if columns is None else columns
    return F.to_json(F.struct(*[F.col(quoted(c)) for c in names]), {"ignoreNullFields": "false"})


def array_count(c: Column) -> Column:
    """Number of elements; a null array counts as none."""
    return F.coalesce(F.size(c), F.lit(0))


def version_rank_key(updated: Column | None = None) -> list[Column]:
    """The tie-break fields of the survivor rule, most significant first."""
    updated = parse_iso_timestamp(F.col("lastUpdateDateTime")) if updated is None else updated
    return [
        updated.alias("rankUpdated"),
        array_count(F.col("goals")).alias("rankGoals"),
        array_count(F.col("matchResults")).alias("rankResults"),
        row_json().alias("rankJson"),
    ]


def newest_records(feed: DataFrame, competes: Column, extra: Sequence[str] = ()) -> DataFrame:
    """The newest record of each non-null ``matchID`` among the rows where ``competes`` holds.

    The 17 record columns as delivered and the ``extra`` columns of ``feed``, plus ``lastUpdate``
    (parsed version time, null if unparsable).  The best rank of each match is found first.  Its rows
    then send only the columns in use, so values taken out of wide columns are best added to ``feed``
    before and named in ``extra``.  The list of best ranks is hashed and the rows stream past it unsorted.

    A digest tells mere repeats from different records that share the best rank.  Only the latter are
    sent whole, once, and have their JSON compared where they meet.
    """
    updated = parse_iso_timestamp(F.col("lastUpdateDateTime"))
    ranks = {
        "rankDated": updated.isNotNull(),
        "rankUpdated": F.coalesce(updated, F.lit("0001-01-01").cast("timestamp_ntz")),
        "rankGoals": array_count(F.col("goals")),
        "rankResults": array_count(F.col("matchResults")),
    }
    keys = ["matchID", *ranks]
    rows = feed.where(F.col("matchID").isNotNull() & competes)
    # The greatest complement is the complement of the least digest, so one grouping finds both ends.
    digest = F.xxhash64(row_json()).alias("digest")
    versions = rows.select("matchID", *(c.alias(n) for n, c in ranks.items()), digest)
    best = [F.max(F.struct(*ranks, value.alias("end"))) for value in (F.col("digest"), F.bitwise_not("digest"))]
    top = versions.groupBy("matchID").agg(best[0].alias("top"), best[1].alias("bottom"))
    top = top.select("matchID", "top.*", F.bitwise_not("bottom.end").alias("low")).withColumnRenamed("end", "high")
    kept = [F.col(quoted(c)) for c in [*MATCH_COLUMNS, *extra]]
    ranked = rows.select(*kept, *(c.alias(n) for n, c in ranks.items()))

    settled = ranked.join(top.where("low = high").select(*keys).hint("shuffle_hash"), keys).dropDuplicates(keys)

    tied = top.where("low < high").select(*keys)
    near = _with_marks(ranked, tied, "inner").where("marked")
    record = F.struct(*kept).alias("record")
    compared = near.drop("marked").join(tied.hint("shuffle_hash"), keys)
    compared = compared.groupBy(*keys).agg(F.max(F.struct(row_json().alias("text"), record)).alias("best"))

    columns = [*kept, F.when(F.col("rankDated"), F.col("rankUpdated")).alias("lastUpdate")]
    return settled.select(*columns).union(compared.select("best.record.*", "rankDated", "rankUpdated").select(*columns))


def _mark_place() -> tuple[Column, Column]:
    """Where a match is marked: a word of the marks, and one bit of its 64.

    Both are never null, unlike a remainder, so no null check keeps the list of best ranks from being shared.
    """
    place = F.xxhash64("matchID")
    bit = F.shiftright(place, 32).bitwiseAND(F.lit(63)).cast("int")
    return place.bitwiseAND(F.lit(MARK_WORDS - 1)), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)


def _with_marks(rows: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """``rows`` with ``marked``: true for every match in ``matches``, and by chance for a few others."""
    word, bit = _mark_place()
    marks = matches.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    near = rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word", how)
    return near.withColumn("marked", F.expr("coalesce(marks & bit, 0) <> 0")).drop("word", "bit", "marks")


def survivors(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``matchID``: its newest version with a valid kick-off.

    Output: the 17 record columns as delivered, plus ``kickoff`` (parsed UTC
    kick-off), ``lastUpdate`` (parsed version time, null if unparsable) and the
    ``extra`` columns of ``feed``.
    """
    kickoff = parse_iso_timestamp(F.col("matchDateTimeUTC"))
    newest = newest_records(feed, kickoff.isNotNull(), extra)
    return newest.select(*MATCH_COLUMNS, kickoff.alias("kickoff"), "lastUpdate", *extra)


def merge_survivors(new: DataFrame, held: DataFrame) -> DataFrame:
    """The survivors of two tables that each hold one valid version of a match, as the 17 record columns.

    Only matches that can lie in both tables are compared; all others stay where they are.
    """
    shared = new.select("matchID").intersect(held.select("matchID"))
    both = _with_marks(new.select(*MATCH_COLUMNS).unionByName(held.select(*MATCH_COLUMNS)), shared, "left")
    compared = survivors(both.where("marked")).select(*MATCH_COLUMNS)
    return both.where(~F.col("marked")).select(*MATCH_COLUMNS).unionByName(compared)


def result_of_type(results: Column, result_type: int) -> Column:
    """The element of ``results`` with ``resultTypeID`` = ``result_type`` and lowest order id.

    Null when there is none.  Ties keep array order (the sort is stable).
    """
    matching = F.filter(results, lambda r: r.getField("resultTypeID") == result_type)
    ordered = F.array_sort(
        matching,
        lambda a, b: F.when(a.getField("resultOrderID").isNull() & b.getField("resultOrderID").isNull(), 0)
        .when(a.getField("resultOrderID").isNull(), 1)
        .when(b.getField("resultOrderID").isNull(), -1)
        .when(a.getField("resultOrderID") < b.getField("resultOrderID"), -1)
        .when(a.getField("resultOrderID") > b.getField("resultOrderID"), 1)
        .otherwise(0),
    )
    return F.get(ordered, 0)


def with_final_score(df: DataFrame) -> DataFrame:
    """Add ``finalTeam1``, ``finalTeam2`` and ``source`` from ``matchResults`` and ``goals``.

    The official final score is the result element of type 2; failing that, each
    side's highest running score over the goals (0 for a side that never
    scored); failing that, null.
    """
    final = result_of_type(F.col("matchResults"), FINAL_RESULT_TYPE)
    has_goals = array_count(F.col("goals")) > 0
    goal_max1 = F.coalesce(F.array_max(F.transform("goals", lambda g: g.getField("scoreTeam1"))), F.lit(0))
    goal_max2 = F.coalesce(F.array_max(F.transform("goals", lambda g: g.getField("scoreTeam2"))), F.lit(0))
    return (
        df.withColumn("__final", final)
        .withColumns(
            {
                "finalTeam1": F.when(F.col("__final").isNotNull(), F.col("__final.pointsTeam1")).when(
                    has_goals, goal_max1
                ),
                "finalTeam2": F.when(F.col("__final").isNotNull(), F.col("__final.pointsTeam2")).when(
                    has_goals, goal_max2
                ),
                "source": F.when(F.col("__final").isNotNull(), F.lit("result")).when(has_goals, F.lit("goals")),
            }
        )
        .drop("__final")
    )


def final_scores(feed: DataFrame, chosen: bool = False) -> DataFrame:
    """Survivors with their final score and status, one row per match.

    Columns: the survivor columns of :func:`survivors`, plus ``finalTeam1``,
    ``finalTeam2``, ``source``, ``isFinished``, the cleaned labels ``league``
    (trimmed ``leagueShortcut``, empty is null) and ``matchday``, and both teams'
    ids and names as delivered.  All that lies in nested columns is taken out before
    the newest version is chosen, so that goals, results and teams need not travel.
    With ``chosen``, ``feed`` holds survivors already and no version is chosen again.
    """
    nested = {"matchday": F.col("group.groupOrderID")}
    for side in ("team1", "team2"):
        nested |= {f"{side}Id": F.col(side).getField("teamId"), f"{side}Name": F.col(side).getField("teamName")}
    scored = with_final_score(feed).withColumns(nested)
    if chosen:
        times = {"kickoff": "matchDateTimeUTC", "lastUpdate": "lastUpdateDateTime"}
        scored = scored.withColumns({name: parse_iso_timestamp(F.col(text)) for name, text in times.items()})
    else:
        scored = survivors(scored, ["finalTeam1", "finalTeam2", "source", *nested])
    return scored.withColumns({"isFinished": F.col("matchIsFinished"), "league": clean_text(F.col("leagueShortcut"))})


def final_score_table(feed: DataFrame) -> DataFrame:
    """The final score of every surviving match, finished or not."""
    return final_scores(feed).select("matchID", "finalTeam1", "finalTeam2", "source", "isFinished")


def attendance(c: Column) -> Column:
    """Attendance as a 32-bit int; values outside that range are null."""
    return c.try_cast("int")
