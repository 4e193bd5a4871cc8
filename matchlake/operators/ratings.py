"""Team strength ratings from counted results: Elo, PageRank, and a Poisson goals model.

Elo is a sequential pass over matches in kick-off order.  Teams that do not meet
within a time slice, directly or through others, do not influence each other
there, so each connected group of a slice is rated by its own task.  PageRank and
the Poisson model repeat a join and a grouped sum until a stated tolerance is met.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import ensure_checkpoint_dir, ship_by_value

ELO_START = 1500.0
ELO_K = 20.0
PAGERANK_DAMPING = 0.85


def rated_matches(team_rows: DataFrame) -> DataFrame:
    """One row per counted match (its home row) between two distinct known teams."""
    return team_rows.where(
        F.col("isHome")
        & F.col("teamID").isNotNull()
        & F.col("opponentID").isNotNull()
        & (F.col("teamID") != F.col("opponentID"))
    ).select(
        "matchID",
        F.col("matchDateTimeUTC").alias("ts"),
        F.col("teamID").alias("home"),
        F.col("opponentID").alias("away"),
        F.when(F.col("matchOutcome") == "win", 1.0).when(F.col("matchOutcome") == "draw", 0.5).otherwise(0.0).alias("s"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest member id) of every node of an undirected edge list (src, dst).

    Each round every node takes the smallest label among itself and its neighbours, and then
    the label of that label, so long chains need few rounds.  Rounds go on until no label
    changes.  Lineage is cut with ``checkpoint`` each round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        nearest = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")).checkpoint()
        further = nearest.select(F.col("node").alias("label"), F.col("label").alias("next"))
        updated = nearest.join(further, "label").select("node", F.col("next").alias("label")).checkpoint()
        old = labels.withColumnRenamed("label", "old")
        if updated.join(old, "node").where(F.col("label") != F.col("old")).isEmpty():
            return updated
        labels = updated


_ELO_SCHEMA = "teamID bigint, rating double, matches bigint"


def _rate_group(matches: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Rate one group of connected teams over one time slice, from the ratings carried over."""
    ratings = dict(zip(known["teamID"].tolist(), known["rating"].tolist()))
    played = dict(zip(known["teamID"].tolist(), known["matches"].tolist()))
    ordered = matches.sort_values(["ts", "matchID"], kind="mergesort")
    for home, away, s in zip(ordered["home"].tolist(), ordered["away"].tolist(), ordered["s"].tolist()):
        expected = 1.0 / (1.0 + 10.0 ** ((ratings[away] - ratings[home]) / 400.0))
        delta = ELO_K * (s - expected)
        ratings[home] += delta
        ratings[away] -= delta
        played[home] += 1
        played[away] += 1
    return pd.DataFrame({"teamID": list(ratings), "rating": list(ratings.values()), "matches": list(played.values())})


def _time_slices(matches: DataFrame, slice_matches: int) -> list[Column]:
    """Conditions that cut the matches into consecutive time slices of about ``slice_matches`` rows."""
    slices = -(-matches.count() // slice_matches)
    if slices <= 1:
        return [F.lit(True)]
    shares = [F.lit(i / slices) for i in range(1, slices)]
    cuts = matches.agg(F.percentile_approx("ts", F.array(*shares), 10 * slices).alias("c")).first()["c"]
    bounds = [F.lit(c).cast("timestamp_ntz") for c in sorted(set(cuts))]
    first, last = F.col("ts") <= bounds[0], F.col("ts") > bounds[-1]
    return [first, *[(F.col("ts") > a) & (F.col("ts") <= b) for a, b in zip(bounds, bounds[1:])], last]


def elo_ratings(team_rows: DataFrame, slice_matches: int = 1_000_000) -> DataFrame:
    """Elo rating after the last match of every team that played (start 1500, K 20).

    Exact for any fixture graph: the matches are cut into consecutive time
    slices, and within a slice every connected group of teams is one task that
    starts from the ratings of the slices before.  ``slice_matches`` bounds the
    rows of a task even where cups and promotions join all teams.
    """
    ensure_checkpoint_dir(team_rows.sparkSession)
    ship_by_value(sys.modules[__name__])
    matches = rated_matches(team_rows).where(F.col("ts").isNotNull()).checkpoint()
    teams = matches.select(F.explode(F.array("home", "away")).alias("teamID")).distinct()
    ratings = teams.select("teamID", F.lit(ELO_START).alias("rating"), F.lit(0).cast("bigint").alias("matches"))
    for in_slice in _time_slices(matches, slice_matches):
        current = matches.where(in_slice)
        labels = connected_components(current.select(F.col("home").alias("src"), F.col("away").alias("dst")))
        played = current.join(labels.select(F.col("node").alias("home"), F.col("label").alias("g")), "home")
        known = ratings.join(labels.select(F.col("node").alias("teamID"), F.col("label").alias("k")), "teamID")
        rated = played.groupBy("g").cogroup(known.groupBy("k")).applyInPandas(_rate_group, _ELO_SCHEMA).checkpoint()
        ratings = rated.unionByName(ratings.join(rated, "teamID", "left_anti")).checkpoint()
    return ratings


def pagerank_edges(m: DataFrame) -> DataFrame:
    """Weighted result edges from rated matches: a loss passes 1 to the winner, a draw 0.5 each way."""
    home_to_away = F.struct(F.col("home").alias("src"), F.col("away").alias("dst"), (1.0 - F.col("s")).alias("w"))
    away_to_home = F.struct(F.col("away").alias("src"), F.col("home").alias("dst"), F.col("s").alias("w"))
    edges = m.select(F.inline(F.array(home_to_away, away_to_home))).where("w > 0")
    return edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))


def team_pagerank(team_rows: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """PageRank of teams over result edges: damping 0.85, dangling mass spread evenly.

    Power iteration from equal ranks.  A step is one join of the ranks with the
    edges and one grouped sum; steps go on until the ranks change by less than
    ``tolerance`` in total.  Only that change and the dangling mass reach the
    driver.
    """
    ensure_checkpoint_dir(team_rows.sparkSession)
    m = rated_matches(team_rows).checkpoint()
    edges = pagerank_edges(m)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    shares = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("share")).checkpoint()
    teams = m.select(F.explode(F.array("home", "away")).alias("teamID")).distinct()
    passes_on = out.select(F.col("src").alias("teamID"), F.lit(False).alias("dangling"))
    teams = teams.join(passes_on, "teamID", "left").select("teamID", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    teams = teams.checkpoint()
    n = teams.count()
    ranks = teams.withColumn("pagerank", F.lit(1.0 / max(n, 1)))
    loose = F.sum(F.when(F.col("dangling"), F.col("pagerank")).otherwise(0.0)).alias("loose")
    change, mass = float(n > 0), ranks.agg(loose).first()["loose"]
    while change > tolerance:
        even = (1.0 - PAGERANK_DAMPING + PAGERANK_DAMPING * mass) / n
        received = shares.join(ranks.withColumnRenamed("teamID", "src"), "src").select(
            F.col("dst").alias("teamID"), (F.col("pagerank") * F.col("share")).alias("got")
        )
        summed = ranks.unionByName(received, allowMissingColumns=True).groupBy("teamID").agg(
            F.max("dangling").alias("dangling"),
            F.max("pagerank").alias("old"),
            (F.coalesce(F.sum("got"), F.lit(0.0)) * PAGERANK_DAMPING + even).alias("pagerank"),
        )
        step = summed.checkpoint()
        change, mass = step.agg(F.sum(F.abs(F.col("pagerank") - F.col("old"))), loose).first()
        ranks = step.drop("old")
    return ranks.select("teamID", "pagerank")


def attack_defense_ratings(team_rows: DataFrame, smoothing: float = 0.01, tolerance: float = 1e-7) -> DataFrame:
    """Per-team attacking and defensive strength from a Poisson model of goals.

    log E[goals] = venue + attack(scoring team) - defence(conceding team), with
    one venue term for home sides and one for away sides.  ``homeAdvantage`` is
    their difference.  Attack and defence are centred on 0 over all teams.

    The likelihood is maximised by turns: attacks that make every team's expected
    goals equal its goals, then defences, then venue terms.  A turn is a join and
    a grouped sum over pairs of teams.  Turns go on until no strength changes by
    more than ``tolerance``.  Every match also counts ``smoothing`` times with
    average goals, so teams that never scored or conceded keep finite strengths.
    """
    ensure_checkpoint_dir(team_rows.sparkSession)
    sides = team_rows.where(
        F.col("teamID").isNotNull() & F.col("opponentID").isNotNull() & F.col("goalsFor").isNotNull()
    )
    pairs = (
        sides.groupBy(F.col("teamID").alias("att"), F.col("opponentID").alias("dfn"))
        .agg(
            F.count_if("isHome").cast("double").alias("nHome"),
            F.count_if(~F.col("isHome")).cast("double").alias("nAway"),
            F.sum(F.when(F.col("isHome"), F.col("goalsFor")).otherwise(0)).cast("double").alias("gHome"),
            F.sum(F.when(~F.col("isHome"), F.col("goalsFor")).otherwise(0)).cast("double").alias("gAway"),
        )
        .checkpoint()
    )
    n_home, n_away, g_home, g_away = pairs.agg(*[F.sum(c) for c in ("nHome", "nAway", "gHome", "gAway")]).first()
    if not (g_home or g_away):
        return sides.select("teamID").distinct().select(
            "teamID", *[F.lit(0.0).alias(c) for c in ("attack", "defence", "homeAdvantage")]
        )
    extra = smoothing * (g_home + g_away) / (n_home + n_away)
    pairs = pairs.select(
        "att",
        "dfn",
        *[(F.col(c) * (1 + smoothing)).alias(c) for c in ("nHome", "nAway")],
        (F.col("gHome") + F.col("gAway") + extra * (F.col("nHome") + F.col("nAway"))).alias("goals"),
    ).checkpoint()
    g_home, g_away = g_home + extra * n_home, g_away + extra * n_away
    n_home, n_away = n_home * (1 + smoothing), n_away * (1 + smoothing)
    home, away = g_home / n_home if n_home else 1.0, g_away / n_away if n_away else 1.0

    def balanced(side: str, other: str, strengths: DataFrame) -> DataFrame:
        """Strengths of one side that make expected goals equal goals, given the other side's."""
        met = pairs.join(strengths.select(F.col("team").alias(other), F.col("x").alias("against")), other)
        weighed = met.groupBy(F.col(side).alias("team")).agg(
            F.sum("goals").alias("goals"),
            F.sum(F.col("nHome") * F.col("against")).alias("atHome"),
            F.sum(F.col("nAway") * F.col("against")).alias("atAway"),
        )
        expected = home * F.col("atHome") + away * F.col("atAway")
        return weighed.select("team", (F.col("goals") / expected).alias("x"), "atHome", "atAway")

    conceding = pairs.select(F.col("dfn").alias("team")).distinct().withColumn("x", F.lit(1.0))
    change = float("inf")
    while change > tolerance:
        scoring = balanced("att", "dfn", conceding)
        step = balanced("dfn", "att", scoring)
        before = conceding.select("team", F.col("x").alias("old"))
        step = step.join(before, "team").checkpoint()
        change, at_home, at_away = step.agg(
            F.max(F.abs(F.log(F.col("x") / F.col("old")))),
            F.sum(F.col("x") * F.col("atHome")),
            F.sum(F.col("x") * F.col("atAway")),
        ).first()
        new_home, new_away = g_home / at_home if n_home else home, g_away / at_away if n_away else away
        change = max(change, abs(np.log(new_home / home)), abs(np.log(new_away / away)))
        home, away = new_home, new_away
        conceding = step.select("team", "x")
    attack = balanced("att", "dfn", conceding).select(F.col("team").alias("teamID"), F.log("x").alias("attack"))
    defence = conceding.select(F.col("team").alias("teamID"), (-F.log("x")).alias("defence"))
    fitted = attack.join(defence, "teamID", "full_outer").checkpoint()
    mean_attack, mean_defence = fitted.agg(F.avg("attack"), F.avg("defence")).first()
    return fitted.select(
        "teamID",
        (F.col("attack") - mean_attack).alias("attack"),
        (F.col("defence") - mean_defence).alias("defence"),
        F.lit(float(np.log(home / away))).alias("homeAdvantage"),
    )
