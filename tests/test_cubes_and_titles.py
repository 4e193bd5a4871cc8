"""Subtotals on local dates and decided titles against plain Python loops over the counted matches."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from matchlake.functions.features import add_match_features
from matchlake.operators.local_time import DIMENSIONS, dashboard_cube, local_match_calendar
from matchlake.operators.perspective import counted_matches
from matchlake.operators.standings import title_decided
from matchlake.operators.versions import final_scores
from matchlake.sources import tables


def test_every_subtotal(spark, mid_dir):
    matches = counted_matches(tables.match_feed(spark, mid_dir)).checkpoint()
    dates = {r.matchID: (r.matchMonth, r.isWeekend) for r in local_match_calendar(matches).collect()}
    expected: dict[tuple, list] = {}
    for m in matches.select("matchID", "league", "leagueSeason", "finalTeam1", "finalTeam2", F.col("team1.teamId").alias("a"), F.col("team2.teamId").alias("b")).collect():
        values = dict(zip(DIMENSIONS, (m.league, m.leagueSeason, *dates[m.matchID])))
        for n in range(5):
            for kept in combinations(DIMENSIONS, n):
                key = (",".join(kept), *(values[d] if d in kept else None for d in DIMENSIONS))
                row = expected.setdefault(key, [0, set(), 0, 0, 0, 0])
                row[0] += 1
                row[1] |= {m.a, m.b} - {None}
                row[2 + (m.finalTeam1 == m.finalTeam2) + 2 * (m.finalTeam1 < m.finalTeam2)] += 1
                row[5] += m.finalTeam1 + m.finalTeam2
    got = {tuple(r)[:5]: (*tuple(r)[5:11], round(r.goalsPerMatch, 9)) for r in dashboard_cube(matches).collect()}
    assert got == {k: (v[0], len(v[1]), *v[2:], round(v[5] / v[0], 9)) for k, v in expected.items()}
    assert dashboard_cube(matches.limit(0)).collect() == []


def test_titles(spark, mid_dir):
    matches = final_scores(tables.match_feed(spark, mid_dir)).checkpoint()
    seasons: dict[tuple, list] = {}
    for m in matches.select("league", "leagueSeason", "matchday", "isFinished", "finalTeam1", "finalTeam2", F.col("team1.teamId").alias("a"), F.col("team2.teamId").alias("b")).collect():
        if None not in (m.league, m.leagueSeason, m.matchday, m.a, m.b) and m.a != m.b:
            seasons.setdefault((m.league, m.leagueSeason), []).append(m)
    expected = {}
    for key, played in seasons.items():
        expected[key] = (None,) * 4
        for day in sorted({m.matchday for m in played}):
            points, still = {}, {}
            for m in played:
                done = bool(m.matchday <= day and m.isFinished and m.finalTeam1 is not None and m.finalTeam2 is not None)
                for team, ahead in ((m.a, (m.finalTeam1 or 0) - (m.finalTeam2 or 0)), (m.b, (m.finalTeam2 or 0) - (m.finalTeam1 or 0))):
                    points[team] = points.get(team, 0) + (done and (3 if ahead > 0 else ahead == 0))
                    still[team] = still.get(team, 0) + (not done)
            first = [t for t in points if all(points[t] > points[u] + 3 * still[u] for u in points if u != t)]
            if first:
                expected[key] = (first[0], day, points[first[0]], still[first[0]])
                break
    got = {(r.leagueShortcut, r.leagueSeason): (r.teamID, r.matchday, r.points, r.openMatches) for r in title_decided(matches).collect()}
    assert got == expected


def test_features_follow_the_chosen_clock(spark):
    row = spark.sql("SELECT 1L goalsFor, 0L goalsAgainst, TIMESTAMP_NTZ '2021-12-31 23:30:00' matchDateTimeUTC, 1L teamID, 2L opponentID, true isHome")
    dated = [tuple(add_match_features(row, zone).select("matchYear", "matchMonth", "isWeekend").first()) for zone in (None, "Europe/Berlin")]
    assert dated == [(2021, 12, False), (2022, 1, True)]
