"""Match queries over four made-up matches, with every expected row written out."""

from __future__ import annotations

import pytest

from matchlake.plans import queries
from tests.records import feed, goal, record, result


@pytest.fixture(scope="module")
def league_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("league")
    arena, dome, unnamed = ("City", 5, " Arena "), ("City", 5, "Dome"), ("City", 5, " ")

    def scores(full, half):
        return [result(*half, type_id=1, order=1), result(*full)]

    rows = [
        record(1, [goal(0, 1, 0, 1, 7, " Ann "), goal(1, 1, 45, 2, 8, "Bob", pen=True), goal(2, 1, 91, 3, 8, "Bob")],
               scores((2, 1), (0, 1)), kickoff="2020-01-04T15:30:00Z", location=arena, viewers=1000),
        record(2, [], scores((0, 0), (0, 0)), kickoff="2020-01-11T15:30:00Z", location=arena, viewers=2000, t1=20, t2=10),
        record(3, [goal(1, 0, 10, 4, 8, "Rob"), goal(2, 0, 20, 5, 8, "Rob"), goal(3, 0, 76, 6, 9, "Cy", own=True)],
               scores((3, 0), (2, 0)), kickoff="2020-01-18T15:30:00Z", location=dome, viewers=None),
        # The first goal of this match left the score as it was, so nobody is known to have scored it.
        record(4, [goal(0, 0, 5, 7, None, None), goal(1, 0, 50, 8, 7, "")],
               scores((1, 0), (0, 0)), kickoff="2020-01-25T15:30:00Z", location=unnamed, viewers=3000, t1=20, t2=10),
    ]
    feed(spark, rows + rows[:1]).write.parquet(f"{folder}/match_feed.parquet")
    return str(folder)


EXPECTED = {
    "comeback_wins": [(1, 1, 10, 1)],
    "first_goal_outcomes": [("lg1", 2, 1, 0, 1, 0.5)],
    "halftime_fulltime": [
        ("lg1", "away", "home", 1), ("lg1", "draw", "draw", 1), ("lg1", "draw", "home", 1), ("lg1", "home", "home", 1),
    ],
    "goals_by_minute_bucket": [
        ("lg1", "01-15", 3, 0.375), ("lg1", "16-30", 1, 0.125), ("lg1", "31-45", 1, 0.125),
        ("lg1", "46-60", 1, 0.125), ("lg1", "76-90", 1, 0.125), ("lg1", "90+", 1, 0.125),
    ],
    "biggest_wins": [
        ("lg1", 2019, 1, 1, 2, 10, 20, 2, 1), ("lg1", 2019, 3, 3, 1, 10, 20, 3, 0), ("lg1", 2019, 4, 1, 2, 20, 10, 1, 0),
    ],
    "clean_sheet_summary": [(10, "lg1", 2019, 4, 2, 2, 1), (20, "lg1", 2019, 4, 2, 2, 1)],
    "win_streaks": [(10, "lg1", 2019, 4, 1, 3), (20, "lg1", 2019, 4, 1, 1)],
    "home_away_split": [(10, "lg1", 2019, 2, 2, 6, 1, 5, 0), (20, "lg1", 2019, 2, 2, 4, 0, 1, 1)],
    "player_season_stats": [(7, "lg1", 2019, 2, 0, 2, "Ann"), (8, "lg1", 2019, 4, 1, 2, "Bob")],
    "venue_summary": [(5, 4, 2, "Arena", 2000.0)],
    "score_consistency_check": [(4, "goal_step")],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, league_dir, name):
    assert sorted(map(tuple, getattr(queries, name)(spark, league_dir).collect())) == EXPECTED[name]


def test_unusual_attendance(spark, scratch):
    viewers = [100, 110, 120, 130, 140, 1000]
    rows = [record(i, viewers=v, results=[result(0, 0)]) for i, v in enumerate(viewers)]
    feed(spark, rows).write.parquet(f"{scratch}/match_feed.parquet")
    (row,) = queries.attendance_anomalies(spark, scratch).collect()
    assert (row["matchID"], row["teamID"], row["attendance"], row["median"]) == (5, 10, 1000, 125.0)
    assert abs(row["robustZ"] - 875 / (1.4826 * 15)) < 1e-9
