"""Goal-level facts of surviving match records, and what follows from goal order.

Goals of one match live in one array of one row, so ordering them, finding the
side each goal counts for and scanning the running score are array
expressions evaluated inside the row: no shuffle, no window, and the work is
independent of how many versions or matches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.arrays import ascending_nulls_last
from matchlake.functions.text import clean_text
from matchlake.operators.versions import HALF_TIME_RESULT_TYPE, result_of_type

GOAL_FACT_COLUMNS = [
    "matchID",
    "goalID",
    "position",
    "goalNumber",
    "matchMinute",
    "creditedSide",
    "creditedTeamID",
    "goalGetterID",
    "goalGetterName",
    "isPenalty",
    "isOwnGoal",
    "isOvertime",
    "scoreTeam1",
    "scoreTeam2",
]

RESULT_FACT_COLUMNS = [
    "matchID",
    "position",
    "resultID",
    "resultTypeID",
    "resultOrderID",
    "resultName",
    "pointsTeam1",
    "pointsTeam2",
    "isFinal",
]

_goal_order = ascending_nulls_last(
    [
        lambda g: g["goal"]["scoreTeam1"] + g["goal"]["scoreTeam2"],
        lambda g: g["goal"]["matchMinute"],
        lambda g: g["goal"]["goalID"],
    ]
)


def ordered_goals(goals: Column) -> Column:
    """Goals in goal order, each as ``struct(goal, position)``.

    Goal order: running total ascending, then minute (nulls last), then goal id;
    ``position`` is the index as delivered.
    """
    indexed = F.transform(goals, lambda g, i: F.struct(g.alias("goal"), i.alias("position")))
    return F.array_sort(indexed, _goal_order)


def with_goal_sequence(matches: DataFrame) -> DataFrame:
    """Add ``goalSeq``: the goals in goal order with number and credited side.

    Each element holds the goal's fields, ``position``, ``goalNumber`` (1-based)
    and ``creditedSide``: 1 if team 1's running score rose by exactly one over
    the previous goal (0 before the first), else 2 if team 2's did, else null.
    """
    ordered = matches.withColumn("__ordered", ordered_goals(F.col("goals")))

    def element(x: Column, k: Column) -> Column:
        prev = F.get(F.col("__ordered"), k - 1)["goal"]
        prev1 = F.when(k == 0, F.lit(0).cast("bigint")).otherwise(prev["scoreTeam1"])
        prev2 = F.when(k == 0, F.lit(0).cast("bigint")).otherwise(prev["scoreTeam2"])
        g = x["goal"]
        side = F.when(g["scoreTeam1"] == prev1 + 1, F.lit(1)).when(g["scoreTeam2"] == prev2 + 1, F.lit(2))
        return F.struct(
            g["goalID"].alias("goalID"),
            x["position"].alias("position"),
            (k + 1).alias("goalNumber"),
            g["matchMinute"].alias("matchMinute"),
            side.alias("creditedSide"),
            g["goalGetterID"].alias("goalGetterID"),
            clean_text(g["goalGetterName"]).alias("goalGetterName"),
            g["isPenalty"].alias("isPenalty"),
            g["isOwnGoal"].alias("isOwnGoal"),
            g["isOvertime"].alias("isOvertime"),
            g["scoreTeam1"].alias("scoreTeam1"),
            g["scoreTeam2"].alias("scoreTeam2"),
        )

    return ordered.withColumn("goalSeq", F.transform(F.col("__ordered"), element)).drop("__ordered")


def goal_rows(matches: DataFrame, context: list[str] | None = None) -> DataFrame:
    """One row per goal of each match row, in the goal-facts layout plus ``context`` columns."""
    context = context or []
    seq = with_goal_sequence(matches)
    exploded = seq.select(
        "matchID",
        F.col("team1.teamId").alias("__t1"),
        F.col("team2.teamId").alias("__t2"),
        *context,
        F.explode("goalSeq").alias("g"),
    )
    credited = F.when(F.col("g.creditedSide") == 1, F.col("__t1")).when(F.col("g.creditedSide") == 2, F.col("__t2"))
    cols = []
    for name in GOAL_FACT_COLUMNS:
        if name == "matchID":
            cols.append(F.col("matchID"))
        elif name == "creditedTeamID":
            cols.append(credited.alias(name))
        else:
            cols.append(F.col("g")[name].alias(name))
    return exploded.select(*cols, *context)


def result_rows(matches: DataFrame) -> DataFrame:
    """One row per official result element of each match row, as delivered."""
    exploded = matches.select("matchID", F.posexplode("matchResults").alias("position", "r"))
    return exploded.select(
        "matchID",
        "position",
        F.col("r.resultID").alias("resultID"),
        F.col("r.resultTypeID").alias("resultTypeID"),
        F.col("r.resultOrderID").alias("resultOrderID"),
        clean_text(F.col("r.resultName")).alias("resultName"),
        F.col("r.pointsTeam1").alias("pointsTeam1"),
        F.col("r.pointsTeam2").alias("pointsTeam2"),
        F.coalesce(F.col("r.resultTypeID") == 2, F.lit(False)).alias("isFinal"),
    )


def comeback_wins(matches: DataFrame) -> DataFrame:
    """Won matches in which the winner trailed after some goal, with the largest deficit.

    ``matches``: counted matches with ``finalTeam1``/``finalTeam2``.
    """
    decided = matches.where(F.col("finalTeam1") != F.col("finalTeam2"))
    winner = F.when(F.col("finalTeam1") > F.col("finalTeam2"), F.lit(1)).otherwise(F.lit(2))
    deficits = F.transform(
        ordered_goals(F.col("goals")),
        lambda x: F.when(
            winner == 1, x["goal"]["scoreTeam2"] - x["goal"]["scoreTeam1"]
        ).otherwise(x["goal"]["scoreTeam1"] - x["goal"]["scoreTeam2"]),
    )
    scored = decided.select(
        "matchID",
        winner.alias("winnerSide"),
        F.when(winner == 1, F.col("team1.teamId")).otherwise(F.col("team2.teamId")).alias("winnerTeamID"),
        F.array_max(deficits).alias("maxDeficit"),
    )
    return scored.where(F.col("maxDeficit") >= 1)


def _leader(a: Column, b: Column) -> Column:
    return F.when(a > b, F.lit("home")).when(a < b, F.lit("away")).otherwise(F.lit("draw"))


def halftime_fulltime(matches: DataFrame) -> DataFrame:
    """Half-time state against final result, counted per league."""
    half = result_of_type(F.col("matchResults"), HALF_TIME_RESULT_TYPE)
    rows = matches.withColumn("__half", half).where(
        F.col("__half.pointsTeam1").isNotNull() & F.col("__half.pointsTeam2").isNotNull() & F.col("league").isNotNull()
    )
    return (
        rows.select(
            F.col("league").alias("leagueShortcut"),
            _leader(F.col("__half.pointsTeam1"), F.col("__half.pointsTeam2")).alias("halfTime"),
            _leader(F.col("finalTeam1"), F.col("finalTeam2")).alias("fullTime"),
        )
        .groupBy("leagueShortcut", "halfTime", "fullTime")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def first_goal_outcomes(matches: DataFrame) -> DataFrame:
    """How the side that scored first fared, per league; a match whose first goal has no known side is left out."""
    seq = with_goal_sequence(matches.where(F.col("league").isNotNull()))
    first = F.get(F.col("goalSeq"), 0)["creditedSide"]
    for_first = F.when(first == 1, F.col("finalTeam1")).when(first == 2, F.col("finalTeam2"))
    against_first = F.when(first == 1, F.col("finalTeam2")).when(first == 2, F.col("finalTeam1"))
    rows = seq.where(first.isNotNull()).select(
        F.col("league").alias("leagueShortcut"), for_first.alias("gf"), against_first.alias("ga")
    )
    return (
        rows.groupBy("leagueShortcut")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("gf") > F.col("ga")).alias("firstScorerWon"),
            F.count_if(F.col("gf") == F.col("ga")).alias("firstScorerDrew"),
            F.count_if(F.col("gf") < F.col("ga")).alias("firstScorerLost"),
        )
        .withColumn("winShare", F.col("firstScorerWon") / F.col("matches"))
    )


def goal_type_summary(matches: DataFrame) -> DataFrame:
    """Goals, penalties, own goals and stoppage-time goals per league-season.

    Counted per match from the goals array, then one grouped sum, so goalless
    matches count without a join.
    """

    def count_true(field: str) -> Column:
        return F.size(F.filter(F.coalesce(F.col("goals"), F.array()), lambda g: F.coalesce(g[field], F.lit(False))))

    per_match = matches.select(
        F.col("league").alias("leagueShortcut"),
        "leagueSeason",
        F.coalesce(F.size("goals"), F.lit(0)).alias("g"),
        count_true("isPenalty").alias("p"),
        count_true("isOwnGoal").alias("o"),
        count_true("isOvertime").alias("t"),
    )
    return (
        per_match.groupBy("leagueShortcut", "leagueSeason")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("g").cast("bigint").alias("goals"),
            F.sum("p").cast("bigint").alias("penalties"),
            F.sum("o").cast("bigint").alias("ownGoals"),
            F.sum("t").cast("bigint").alias("overtimeGoals"),
        )
        .withColumn("goalsPerMatch", F.col("goals") / F.col("matches"))
    )


def minute_bucket(minute: Column) -> Column:
    """Fifteen-minute period of play; below 1 counts as the first, above 90 as ``90+``."""
    return (
        F.when(minute <= 15, "01-15")
        .when(minute <= 30, "16-30")
        .when(minute <= 45, "31-45")
        .when(minute <= 60, "46-60")
        .when(minute <= 75, "61-75")
        .when(minute <= 90, "76-90")
        .otherwise("90+")
    )


def goals_by_minute_bucket(goals: DataFrame) -> DataFrame:
    """Goals per league and period of play, with each period's share of the league's goals."""
    from pyspark.sql import Window

    counted = (
        goals.where(F.col("matchMinute").isNotNull() & F.col("leagueShortcut").isNotNull())
        .groupBy("leagueShortcut", minute_bucket(F.col("matchMinute")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("goals"))
    )
    league_total = F.sum("goals").over(Window.partitionBy("leagueShortcut"))
    return counted.withColumn("share", F.col("goals") / league_total)


def score_consistency_issues(matches: DataFrame) -> DataFrame:
    """Surviving records whose goals and official results contradict each other.

    Issues: ``goal_step`` (a running total that does not rise by exactly one,
    or a null score), ``final_mismatch`` (last goal's score differs from the
    final result), ``halftime_above_final`` (a half-time side above its final).
    """
    from matchlake.operators.versions import FINAL_RESULT_TYPE

    seq = matches.withColumn("__o", ordered_goals(F.coalesce(F.col("goals"), F.array())))

    def total(x: Column) -> Column:
        return x["goal"]["scoreTeam1"] + x["goal"]["scoreTeam2"]

    step_bad = F.exists(
        F.transform(
            F.col("__o"),
            lambda x, k: F.coalesce(
                total(x) != F.when(k == 0, F.lit(0)).otherwise(total(F.get(F.col("__o"), k - 1))) + 1,
                F.lit(True),
            ),
        ),
        lambda b: b,
    )
    final = result_of_type(F.col("matchResults"), FINAL_RESULT_TYPE)
    last = F.get(F.col("__o"), F.size("__o") - 1)["goal"]
    mismatch = (
        final.isNotNull()
        & (F.size("__o") > 0)
        & ~(last["scoreTeam1"].eqNullSafe(final["pointsTeam1"]) & last["scoreTeam2"].eqNullSafe(final["pointsTeam2"]))
    )
    halves = F.filter(F.coalesce(F.col("matchResults"), F.array()), lambda r: r["resultTypeID"] == HALF_TIME_RESULT_TYPE)
    above = final.isNotNull() & F.exists(
        halves,
        lambda h: F.coalesce(
            (h["pointsTeam1"] > final["pointsTeam1"]) | (h["pointsTeam2"] > final["pointsTeam2"]), F.lit(False)
        ),
    )
    issues = F.array_compact(
        F.array(
            F.when(step_bad, F.lit("goal_step")),
            F.when(mismatch, F.lit("final_mismatch")),
            F.when(above, F.lit("halftime_above_final")),
        )
    )
    return seq.select("matchID", F.explode(issues).alias("issue"))
