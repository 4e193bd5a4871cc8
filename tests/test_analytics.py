"""Analytical queries: laws their results obey and brute-force checks on the smallest tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.functions.features import add_match_features
from matchlake.operators import forecasting, perspective, ratings, standings
from matchlake.plans import queries
from matchlake.sources import tables


def test_match_stats_laws(spark, small_dir):
    stats = queries.match_team_stats(spark, small_dir)
    per_match = stats.groupBy("matchID").agg({"goalDifference": "sum", "points": "sum", "*": "count"}).collect()
    assert all(r["count(1)"] == 2 for r in per_match)
    summary = queries.team_season_summary(spark, small_dir)
    assert summary.where("wins + draws + losses <> matchesPlayed OR totalPoints <> 3 * wins + draws").count() == 0


def test_elo_brute_force(spark, small_dir):
    rows = perspective.corrected_team_rows(tables.match_feed(spark, small_dir))
    matches = sorted(
        ratings.rated_matches(rows).collect(), key=lambda r: (r["ts"] is None, r["ts"], r["matchID"])
    )
    expected, played = {}, {}
    for m in matches:
        if m["ts"] is None:
            continue
        rh, ra = expected.get(m["home"], 1500.0), expected.get(m["away"], 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        expected[m["home"]], expected[m["away"]] = rh + 20 * (m["s"] - e), ra - 20 * (m["s"] - e)
        played[m["home"]] = played.get(m["home"], 0) + 1
        played[m["away"]] = played.get(m["away"], 0) + 1
    got = {r["teamID"]: (r["rating"], r["matches"]) for r in ratings.elo_ratings(rows).collect()}
    assert set(got) == set(expected)
    for team, (rating, n) in got.items():
        assert abs(rating - expected[team]) < 1e-9 and n == played[team]


def test_pagerank_power_iteration(spark, small_dir):
    rows = perspective.corrected_team_rows(tables.match_feed(spark, small_dir))
    edges = ratings.pagerank_edges(ratings.rated_matches(rows)).collect()
    got = {r["teamID"]: r["pagerank"] for r in ratings.team_pagerank(rows).collect()}
    teams = sorted(got)
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e["dst"]], idx[e["src"]]] += e["w"]
    out = w.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        spread = w @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[t] - r[idx[t]]) for t in teams) < 1e-9


def test_rolling_excludes_current_match(spark, small_dir):
    rows = perspective.corrected_team_rows(tables.match_feed(spark, small_dir))
    got = standings.rolling_team_stats(rows)
    first = got.where("prevMatches = 0")
    assert first.where("avgGoalsFor IS NOT NULL").count() == 0
    assert got.where("prevMatches > 5").count() == 0


def test_standings_positions_are_a_permutation(spark, small_dir):
    table = queries.league_standings(spark, small_dir)
    sizes = table.groupBy("leagueShortcut", "leagueSeason").agg({"position": "max", "*": "count"}).collect()
    assert all(r["max(position)"] == r["count(1)"] for r in sizes)
    md = queries.matchday_standings(spark, small_dir)
    assert md.where("played < 0").count() == 0


def deviance(goals: float, expected: float) -> float:
    return 2 * ((goals * math.log(goals / expected) if goals > 0 else 0) - (goals - expected))


@pytest.mark.parametrize(
    ("scored", "conceded", "outcome_limit", "goals_limit"),
    [
        # The stored results hold no team strength: forecasts may only be slightly worse than plain frequencies.
        ("goalsFor", "goalsAgainst", 1.01, 1.01),
        # Made-up scores that the team ids decide: forecasts must find that out.
        ("if(teamID < opponentID, 1L, 0L)", "if(opponentID < teamID, 1L, 0L)", 0.8, None),
        ("3L * (1 - teamID % 2)", "3L * (1 - opponentID % 2)", None, 0.8),
    ],
)
def test_forecasts_against_plain_frequencies(spark, mid_dir, scored, conceded, outcome_limit, goals_limit):
    rows = perspective.corrected_team_rows(tables.match_feed(spark, mid_dir)).dropna(subset=["teamID", "opponentID"])
    rows = add_match_features(rows.withColumns({"goalsFor": F.expr(scored), "goalsAgainst": F.expr(conceded)})).checkpoint()
    home = rows.where("isHome").select("matchID", "leagueSeason", "matchOutcome", "totalGoals")
    train = home.where("leagueSeason <= 2019").collect()
    later = {r.matchID: r for r in home.where("leagueSeason > 2019").collect()}
    if outcome_limit:
        known = Counter(r.matchOutcome for r in train)
        model = base = 0.0
        predicted = forecasting.outcome_prediction(rows).collect()
        assert len(predicted) == len(later)
        for p in predicted:
            chance = {"win": p.pHome, "draw": p.pDraw, "loss": p.pAway}
            assert abs(sum(chance.values()) - 1) < 1e-6
            outcome = later[p.matchID].matchOutcome
            model -= math.log(max(chance[outcome], 1e-15))
            base -= math.log(max(known[outcome] / len(train), 1e-15))
        assert model <= outcome_limit * base
    if goals_limit:
        mean = sum(r.totalGoals for r in train) / len(train)
        predicted = forecasting.total_goals_forecast(rows).collect()
        assert len(predicted) == len(later) and all(p.expectedGoals > 0 for p in predicted)
        model = sum(deviance(later[p.matchID].totalGoals, p.expectedGoals) for p in predicted)
        assert model <= goals_limit * sum(deviance(later[p.matchID].totalGoals, mean) for p in predicted)
