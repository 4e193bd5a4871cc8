"""Results that several later steps read are computed once (matches made up for the tests)."""

from __future__ import annotations

from matchlake.operators import forecasting, perspective, quality
from tests.records import feed, record, result


def test_style_profiles_read_the_team_rows_once(spark):
    rows = [record(m, None, [result(m % 4, m % 3)], t1=m % 6, t2=6 + m % 5) for m in range(60)]
    team_rows = perspective.corrected_team_rows(feed(spark, rows)).localCheckpoint()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    found = forecasting.team_style_clusters(team_rows.mapInArrow(counted, team_rows.schema)).collect()
    assert len(found) == 11 and sum(r["matches"] for r in found) == 120
    assert read.value == 120


def test_late_corrections_choose_the_newest_versions_once(spark):
    rows = feed(spark, [
        record(1, None, [result(1, 0)], updated="2020-01-04T18:00:00"),
        record(1, None, [result(2, 0)], updated="2020-02-04T18:00:00"),
        record(2, None, [result(1, 0)], updated="2020-01-04T18:00:00"),
    ])
    found = quality.late_score_corrections(rows)
    assert [(r["matchID"], r["previousTeam1"], r["finalTeam1"]) for r in found.collect()] == [(1, 1, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
