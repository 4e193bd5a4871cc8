"""Live outcome chances over made-up deliveries, and feature drift on made-up values."""

from __future__ import annotations

import datetime as dt

from matchlake.operators import drift, perspective, prematch
from matchlake.operators.versions import final_scores
from matchlake.schema import LIVE_EVENT_SCHEMA
from matchlake.streaming.win_probability import live_win_probability
from tests.records import feed, goal, record, result


def test_live_chances_resume_and_follow_cancellations(spark, scratch):
    def deliver(name, events):
        moment = dt.datetime(2020, 1, 4, 16)
        rows = [(e, 1, kind, moment, moment, minute, team, None) for e, kind, minute, team in events]
        spark.createDataFrame(rows, LIVE_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/live_events-{name}.parquet")

    early, late = goal(1, 0, minute=10, gid=1), goal(1, 1, minute=80, gid=2)
    rows = feed(spark, [
        record(1, [early], [result(1, 0)]),
        record(2, [early], [result(1, 0)]),
        record(3, [early, late], [result(1, 1)]),
        record(4, None, [result(0, 0)]),
        # Match 1 is on the ticker itself. Left out as well: goals that do not add up to the result, and a goal without a minute.
        record(5, [early], [result(2, 0)]),
        record(6, [goal(1, 0, minute=None)], [result(1, 0)]),
    ])
    counted = perspective.counted_matches(rows)

    def chances():
        found = live_win_probability(spark, f"{scratch}/in", final_scores(rows), counted, f"{scratch}/state", "live_events-*")
        return sorted(tuple(r)[1:] for r in found.collect())

    deliver("a", [(1, "goal", 20, 10), (1, "goal", 20, 10), (2, "goal", 50, 20), (3, "goal", 60, 99), (4, "kickoff", 0, None)])
    first = [(20, 1, 2, 0.5, 0.5, 0.0), (50, 0, 1, 0.0, 1.0, 0.0)]
    assert chances() == first
    assert chances() == first
    # The first goal turns out to have fallen in minute 5, and the second one is withdrawn.
    deliver("b", [(1, "goal", 5, 10), (5, "goal_cancelled", 52, 20), (6, "goal", 85, 20), (7, "goal", 90, 20), (8, "goal", 91, 20)])
    after = [(5, 1, 0, None, None, None), (20, 1, 2, 0.5, 0.5, 0.0), (50, 0, 1, 0.0, 1.0, 0.0), (52, 1, 2, 0.5, 0.5, 0.0)]
    assert chances() == [*after, (85, 0, 2, 0.0, 1.0, 0.0), (90, -1, 0, None, None, None), (91, -2, 0, None, None, None)]


def test_drift_distance_and_missing_sides(spark):
    def report(rows):
        table = spark.createDataFrame(rows, "split string, leagueSeason bigint, a double, b int")
        return {(r["feature"], r["leagueSeason"]): tuple(r)[2:] for r in drift.feature_drift_report(table, ["a", "b"]).collect()}

    training = [("train", 2018, 1.0, 1), ("train", 2019, 2.0, None), ("train", 2019, 3.0, None), ("train", 2019, 4.0, None)]
    seasons = [("test", 2020, 2.5, None), ("test", 2021, 1.0, 7), ("test", 2021, 2.0, None), ("test", 2021, 3.0, 7), ("test", 2021, 4.0 + 1e-12, 7)]
    assert report(training + seasons) == {
        ("a", 2020): (1, 0.0, 0.0, 0.5), ("a", 2021): (4, 0.0, 0.0, 0.0), ("b", 2020): (1, 1.0, 0.75, None), ("b", 2021): (4, 0.25, 0.75, 1.0),
    }
    assert report(seasons)["a", 2020] == (1, 0.0, None, None)
    assert report(training) == {}


def test_sequences_of_matches_that_kick_off_together(spark):
    rows = [record(i, [], [result(i, 0)], kickoff="2020-01-01T12:00:00Z") for i in range(1, 13)]
    rows.append(record(20, [], [result(0, 1)], kickoff="2020-01-03T11:00:00Z", t1=20, t2=30, season=2021))
    found = {r["matchID"]: r for r in prematch.match_sequences(perspective.corrected_team_rows(feed(spark, rows))).collect()}
    empty = [[0.0] * 6] * 10
    assert all(found[i]["homeSequence"] == found[i]["awaySequence"] == empty for i in range(1, 13))
    last = found[20]
    assert (last["split"], last["label"], last["awaySequence"]) == ("test", "loss", empty)
    assert last["homeSequence"] == [[0.0, float(i), 0.0, 0.0, 1.0, 1.0] for i in range(3, 13)]
