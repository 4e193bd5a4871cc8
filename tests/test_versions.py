"""The survivor rule and final scores, against a brute-force Python reading of the rule."""

from __future__ import annotations

import json

from matchlake.functions.times import parse_iso_timestamp
from matchlake.operators.goals import goal_rows
from matchlake.operators.versions import final_score_table, final_scores, merge_survivors, survivors
from tests.records import feed, goal, record, result


def _rows(spark):
    return [
        # match 1: three versions, the newest has the corrected score
        record(1, [goal(1, 0)], [result(1, 0)], updated="2020-01-01T10:00:00"),
        record(1, [goal(1, 0), goal(1, 1, gid=2)], [result(1, 1)], updated="2020-01-02T10:00:00.5"),
        record(1, [goal(1, 0)], [result(1, 0)], updated="not a time"),
        # match 2: the newest version has no valid kick-off, so the older one survives
        record(2, [], [result(0, 0)], updated="2020-01-01T10:00:00"),
        record(2, [goal(0, 1)], [result(0, 1)], updated="2020-02-01T10:00:00", kickoff="n/a"),
        # match 3: tie on time: more goals wins; final result listed first with order 1
        record(3, [goal(1, 0)], [result(2, 0, order=1), result(1, 0, type_id=1, order=2)], updated="2020-01-01T10:00:00"),
        record(3, [goal(1, 0), goal(2, 0, gid=2)], [result(2, 0, order=1)], updated="2020-01-01T10:00:00"),
        # match 4: no final result, goals give the score; exact repeat rows
        record(4, [goal(0, 1, gid=2), goal(1, 1, gid=3)], None, finished=False),
        record(4, [goal(0, 1, gid=2), goal(1, 1, gid=3)], None, finished=False),
        # match 5: nothing to score from
        record(5, None, [], finished=False),
        # no match id: never survives
        record(None, [goal(5, 5)], [result(5, 5)]),
    ]


def _brute_force(spark, rows):
    df = feed(spark, rows)
    parsed = df.select(
        parse_iso_timestamp(df.matchDateTimeUTC).alias("k"), parse_iso_timestamp(df.lastUpdateDateTime).alias("u")
    ).collect()
    as_json = [r[0] for r in df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))").collect()]
    best = {}
    for row, p, j in zip(rows, parsed, as_json):
        match_id = row[10]
        if match_id is None or p["k"] is None:
            continue
        key = (
            p["u"] is not None,
            p["u"] or 0,
            len(row[0] or []),
            len(row[12] or []),
            j.encode(),
        )
        if match_id not in best or key > best[match_id][0]:
            best[match_id] = (key, row)
    out = {}
    for match_id, (_, row) in best.items():
        finals = sorted([r for r in (row[12] or []) if r[6] == 2], key=lambda r: (r[5] is None, r[5]))
        goals = row[0] or []
        if finals:
            out[match_id] = (finals[0][0], finals[0][1], "result", row[11])
        elif goals:
            out[match_id] = (max(g[8] for g in goals), max(g[9] for g in goals), "goals", row[11])
        else:
            out[match_id] = (None, None, None, row[11])
    return out


def test_final_scores_match_brute_force(spark):
    rows = _rows(spark)
    got = {r["matchID"]: (r["finalTeam1"], r["finalTeam2"], r["source"], r["isFinished"]) for r in final_score_table(feed(spark, rows)).collect()}
    assert got == _brute_force(spark, rows)
    assert got[1][:2] == (1, 1) and got[2][:2] == (0, 0) and got[3][:2] == (2, 0) and got[4][:3] == (1, 1, "goals")


def test_survivor_independent_of_partitioning(spark):
    rows = _rows(spark)
    df = feed(spark, rows)
    a = sorted(survivors(df).collect(), key=repr)
    b = sorted(survivors(df.repartition(7)).collect(), key=repr)
    assert a == b


def test_goal_order_and_credited_side(spark):
    rows = [
        record(9, [goal(2, 1, minute=80, gid=3), goal(1, 0, minute=5, gid=1), goal(1, 1, minute=40, gid=2)], [result(2, 1)]),
        record(8, [goal(1, 0, minute=None, gid=7), goal(1, 0, minute=3, gid=6)], [result(1, 0)]),
    ]
    m = survivors(feed(spark, rows))
    facts = {(r["matchID"], r["goalNumber"]): r for r in goal_rows(m).collect()}
    assert [facts[(9, n)]["position"] for n in (1, 2, 3)] == [1, 2, 0]
    assert [facts[(9, n)]["creditedSide"] for n in (1, 2, 3)] == [1, 2, 1]
    assert facts[(9, 2)]["creditedTeamID"] == 20
    assert facts[(9, 1)]["goalGetterName"] == "Scorer"
    # equal totals: minute with nulls last; the second goal does not step the score
    assert [facts[(8, n)]["goalID"] for n in (1, 2)] == [6, 7]
    assert facts[(8, 2)]["creditedSide"] is None


def test_row_json_is_compact_and_complete(spark):
    df = feed(spark, [record(1, None, None)])
    from matchlake.operators.versions import row_json

    text = df.select(row_json().alias("j")).first()["j"]
    parsed = json.loads(text)
    assert list(parsed) == df.columns and parsed["goals"] is None and ", " not in text


def test_different_records_of_one_rank_are_told_apart_by_their_json(spark):
    rows = [record(m, [goal(1, 0)], [result(1, 0)], viewers=v) for m in range(1, 40) for v in (90, 1000 + m, 90, 800)]
    rows += [record(m, [goal(1, 0)], [result(2, 0)], viewers=1) for m in range(40, 60) for _ in range(2)]
    found = survivors(feed(spark, rows)).collect()
    # As text, 90 comes after 800 and 1001.
    assert sorted((r["matchID"], r["numberOfViewers"]) for r in found) == [(m, 90 if m < 40 else 1) for m in range(1, 60)]


def test_goals_results_and_teams_stay_behind_when_only_scores_are_needed(spark):
    from matchlake.operators.perspective import match_team_stats_corrected

    plan = match_team_stats_corrected(feed(spark, _rows(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert "first(finalTeam1" in plan
    assert not any(f"first({wide}#" in plan for wide in ("goals", "matchResults", "team1", "team2", "group"))


def test_silver_sends_one_goal_and_one_result_of_each_record(spark):
    from matchlake.operators.silver import pick_first_pairs

    picked = pick_first_pairs(feed(spark, [record(1, [goal(1, 0, gid=5), goal(2, 0, gid=6)], [result(2, 0)])]))
    assert [(r["goal_goalID"], r["result_pointsTeam1"]) for r in picked.collect()] == [(5, 2)]
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    assert "first(first_goals#" in plan and "first(goals#" not in plan and "first(matchResults#" not in plan


def test_best_versions_are_found_once_for_settled_and_tied_matches(spark, scratch):
    feed(spark, _rows(spark)).write.parquet(f"{scratch}/feed")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive plans show what they share only once they have run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = final_score_table(spark.read.parquet(f"{scratch}/feed"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # One reading finds the best ranks, one sends the settled matches' columns, one the tied records.
    assert plan.count("FileScan") == 3


def test_merged_survivors_equal_the_choice_over_all_versions(spark):
    df = feed(spark, _rows(spark) + [record(6, viewers=v) for v in (90, 800)])
    first, later = df.where("lastUpdateDateTime < '2020-01-02' and coalesce(numberOfViewers, 0) <> 90"), df
    merged = merge_survivors(survivors(first), survivors(later))
    assert sorted(merged.collect(), key=repr) == sorted(survivors(df).select(*merged.columns).collect(), key=repr)
    alone = merge_survivors(survivors(df.where("matchID < 3")), survivors(df.where("matchID >= 3")))
    assert sorted(alone.collect(), key=repr) == sorted(merged.collect(), key=repr)


def test_scores_of_chosen_records_need_no_second_choice(spark):
    chosen = survivors(feed(spark, _rows(spark))).drop("kickoff", "lastUpdate")
    again, kept = final_scores(chosen), final_scores(chosen, chosen=True)
    assert sorted(kept.select(*again.columns).collect(), key=repr) == sorted(again.collect(), key=repr)
