"""Calendars, training features, title forecasts, names and refreshed tables over made-up matches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import product

import pytest

from matchlake.operators import local_time, perspective, prematch, quality, simulation, summaries
from matchlake.operators.versions import final_scores
from matchlake.plans.refresh import refresh_league_summary, stored_league_summary
from matchlake.schema import LIVE_EVENT_SCHEMA
from matchlake.streaming.league_table import live_league_table
from tests.records import feed, record, result


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_local_calendar(spark):
    cases = [
        (1, "2020-06-30T22:30:00Z", "W. Europe Standard Time", ("2020-07-01T00:30:00", 2020, 7, False)),
        (2, "2019-12-31T23:30:00Z", " GMT Standard Time ", ("2019-12-31T23:30:00", 2019, 12, False)),
        (3, "2020-01-03T22:30:00Z", "E. Europe Standard Time", ("2020-01-04T00:30:00", 2020, 1, True)),
        (4, "2020-01-04T12:00:00Z", None, (None, None, None, False)),
        (5, "2020-01-04T12:00:00Z", "w. europe standard time", (None, None, None, False)),
    ]
    rows = [(*record(i, [], [result(0, 0)], kickoff=kickoff)[:-1], zone) for i, kickoff, zone, _ in cases]
    found = local_time.local_match_calendar(perspective.counted_matches(feed(spark, rows))).collect()
    expected = {i: (at(want[0]) if want[0] else None, *want[1:]) for i, _, _, want in cases}
    assert {r["matchID"]: tuple(r)[1:] for r in found} == expected


def mean(values):
    return sum(values) / len(values) if values else None


def test_prematch_features_against_a_plain_loop(spark):
    draw = random.Random(3)
    rows, matches = [], []
    for i in range(80):
        home, away = draw.sample([10, 20, 30, 40], 2)
        day, season, league = draw.randrange(40), draw.choice([2019, 2020]), draw.choice([1, 2, None])
        kickoff, score = dt.datetime(2020, 1, 1, 15) + dt.timedelta(hours=18 * day), (draw.randrange(4), draw.randrange(4))
        row = list(record(i, [], [result(*score)], kickoff=f"{kickoff.isoformat()}Z", t1=home, t2=away, season=season))
        row[3] = league
        rows.append(tuple(row))
        matches.append((kickoff, i, home, away, score, season, league))
    # A team listed twice and a match without a season give no row and count for nothing but form.
    rows.append(record(900, [], [result(1, 0)], kickoff="2021-01-01T00:00:00Z", t1=10, t2=10))
    rows.append(record(901, [], [result(1, 0)], kickoff="2021-01-01T00:00:00Z", season=None))

    def points(scored, conceded):
        return 3 if scored > conceded else int(scored == conceded)

    played = defaultdict(list)
    for kickoff, i, home, away, (a, b), _, league in sorted(matches):
        played[home].append((kickoff, i, away, a, b, points(a, b), league))
        played[away].append((kickoff, i, home, b, a, points(b, a), league))
    found = {r["matchID"]: r for r in prematch.prematch_features(perspective.corrected_team_rows(feed(spark, rows))).collect()}
    assert set(found) == {m[1] for m in matches}
    for kickoff, i, home, away, (a, b), season, league in matches:
        row = found[i]
        assert (row["split"], row["label"]) == ("train" if season <= 2019 else "test", {3: "win", 1: "draw", 0: "loss"}[points(a, b)])
        for side, team in (("home", home), ("away", away)):
            last = [m for m in played[team] if m[:2] < (kickoff, i)][-5:]
            earlier = [m for m in played[team] if m[0] < kickoff]
            assert row[f"{side}Form"] == pytest.approx(mean([m[5] for m in last]))
            assert row[f"{side}Attack"] == pytest.approx(mean([m[3] for m in last]))
            assert row[f"{side}Defence"] == pytest.approx(mean([m[4] for m in last]))
            assert row[f"{side}RestDays"] == ((kickoff - earlier[-1][0]).days if earlier else None)
            same = [m[5] for m in earlier if league is not None and m[6] == league]
            assert row[f"{side}SeasonPoints"] == pytest.approx(mean(same))
        meetings = [m[5] for m in played[home] if m[0] < kickoff and m[2] == away]
        assert (row["meetings"], row["meetingPoints"]) == (len(meetings), pytest.approx(mean(meetings)))


def test_title_chances_against_all_endings(spark):
    played = [(10, 20, 2, 0, 1), (30, 10, 1, 1, 1), (20, 30, 0, 1, 2), (10, 30, 0, 2, 2)]
    rest = [(20, 10, 3), (30, 20, 4), (10, 20, 4)]
    rows = [record(i, [], [result(a, b)], t1=h, t2=w, matchday=d) for i, (h, w, a, b, d) in enumerate(played)]
    rows += [record(10 + i, [], [result(9, 0)], t1=h, t2=w, matchday=d) for i, (h, w, d) in enumerate(rest)]
    found = {r["teamID"]: r for r in simulation.season_simulation(perspective.corrected_team_rows(feed(spark, rows))).collect()}
    points = {10: 4, 20: 0, 30: 7}
    shares, titles = {"home": 0.25, "draw": 0.25, "away": 0.5}, dict.fromkeys(points, 0.0)
    for ending in product(shares, repeat=len(rest)):
        total, chance = dict(points), 1.0
        for (home, away, _), kind in zip(rest, ending):
            chance *= shares[kind]
            total[home] += {"home": 3, "draw": 1, "away": 0}[kind]
            total[away] += {"home": 0, "draw": 1, "away": 3}[kind]
        first = [t for t in total if total[t] == max(total.values())]
        for t in first:
            titles[t] += chance / len(first)
    assert {t: r["points"] for t, r in found.items()} == points
    assert {t: r["expectedPoints"] for t, r in found.items()} == {10: 4 + 1.75 + 1, 20: 1 + 1.75 + 1.75, 30: 7 + 1}
    assert all(abs(found[t]["titleShare"] - titles[t]) < 0.02 for t in points)
    assert sum(r["titleShare"] for r in found.values()) == pytest.approx(1)
    unplayed = [record(1, [], [result(1, 0)], matchday=1)]
    assert simulation.season_simulation(perspective.corrected_team_rows(feed(spark, unplayed))).count() == 0


def test_names_at_kickoff(spark, scratch):
    listed = [(10, "B", "2020-02-01"), (10, " A ", "2020-01-01"), (10, "C", "2020-02-01"), (10, "C", "2020-03-01"), (10, "", "2020-01-15"), (20, "Z", "2020-01-01")]
    records = spark.createDataFrame([(t, n, at(d)) for t, n, d in listed], "teamId bigint, teamName string, observedAt timestamp_ntz")
    history = quality.merge_team_names(spark, scratch, quality.record_name_observations(records))
    kickoffs = {1: "2019-12-01", 2: "2020-01-31", 3: "2020-02-01", 4: "2021-01-01"}
    rows = [record(i, kickoff=f"{day}T00:00:00Z", finished=False) for i, day in kickoffs.items()]
    rows.append(record(5, t1=None, t2=99))
    found = quality.names_at_kickoff(final_scores(feed(spark, rows)), history).collect()
    assert {r["matchID"]: (r["homeName"], r["awayName"]) for r in found} == {1: ("A", "Z"), 2: ("A", "Z"), 3: ("C", "Z"), 4: ("C", "Z"), 5: (None, None)}


def test_summary_refresh_reports_changes_once(spark, scratch):
    first = feed(spark, [record(1, [], [result(1, 0)]), record(2, [], [result(1, 1)], t1=30, t2=40, league=None)])
    later = feed(spark, [
        record(1, [], [result(1, 1)], updated="2021-01-01T00:00:00"),
        record(2, [], [result(2, 2)], t1=30, t2=50, league=None, updated="2021-01-01T00:00:00"),
    ])
    assert {r["change"] for r in refresh_league_summary(spark, scratch, first).collect()} == {"insert"}
    changes = {tuple(r) for r in refresh_league_summary(spark, scratch, later).collect()}
    assert changes == {
        ("lg1", 2019, 10, "update", 1, 1, 3, 1), ("lg1", 2019, 20, "update", 1, 1, 0, 1),
        (None, 2019, 30, "update", 1, 1, 1, 1), (None, 2019, 40, "delete", 1, None, 1, None), (None, 2019, 50, "insert", None, 1, None, 1),
    }
    assert refresh_league_summary(spark, scratch, later).count() == 0
    whole = summaries.league_season_summary(perspective.corrected_team_rows(first.union(later)))
    assert {tuple(r) for r in stored_league_summary(spark, scratch).collect()} == {tuple(r) for r in whole.collect()}


def test_live_table_resumes(spark, scratch):
    def deliver(name, events):
        moment = at("2020-01-04T16:00:00")
        rows = [(e, match, kind, moment, moment, 10, team, None) for e, match, kind, team in events]
        spark.createDataFrame(rows, LIVE_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/live_events-{name}.parquet")

    matches = final_scores(feed(spark, [record(1, finished=False), record(2, t1=20, t2=30), record(3, t1=10, t2=30)]))

    def table():
        return sorted(tuple(r)[2:] for r in live_league_table(spark, f"{scratch}/in", matches, f"{scratch}/state", "live_events-*").collect())

    deliver("a", [(1, 1, "kickoff", None), (2, 1, "goal", 10), (2, 1, "goal", 10), (3, 3, "goal", 10)])
    assert table() == [(10, 1, 1, 1, 3, 1, 0), (20, 2, 1, 1, 0, 0, 1)]
    deliver("b", [(2, 1, "goal", 10), (4, 1, "goal", 20), (5, 1, "fulltime", None), (6, 2, "kickoff", None)])
    assert table() == [(10, 2, 1, 0, 1, 1, 1), (20, 1, 2, 1, 2, 1, 1), (30, 3, 1, 1, 1, 0, 0)]
    assert table() == [(10, 2, 1, 0, 1, 1, 1), (20, 1, 2, 1, 2, 1, 1), (30, 3, 1, 1, 1, 0, 0)]
