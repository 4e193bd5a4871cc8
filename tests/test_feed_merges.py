"""Team names merged from several deliveries, and fields whose JSON type does not fit (made-up records)."""

from __future__ import annotations

import json

from matchlake.operators import fetches, quality
from tests.records import feed, record


def version(updated, name):
    return record(updated=updated, names=(name, "Other FC"))


def history(df):
    return sorted((r["teamID"], str(r["validFrom"]), r["teamName"], str(r["validTo"]), r["isCurrent"]) for r in df.collect())


def test_team_names_do_not_depend_on_delivery_order(spark, scratch):
    first = quality.team_name_observations(feed(spark, [version("2020-01-01T00:00:00", "Old"), version("2020-03-01T00:00:00", "Old")]))
    late = quality.team_name_observations(feed(spark, [version("2020-02-01T00:00:00", "New"), version("2020-01-01T00:00:00", " Old ")]))
    quality.merge_team_names(spark, f"{scratch}/a", first)
    merged = history(quality.merge_team_names(spark, f"{scratch}/a", late))
    assert [r[2] for r in merged if r[0] == 10] == ["Old", "New", "Old"]
    assert history(quality.merge_team_names(spark, f"{scratch}/a", late)) == merged
    quality.merge_team_names(spark, f"{scratch}/b", late)
    assert history(quality.merge_team_names(spark, f"{scratch}/b", first)) == merged
    assert history(quality.merge_team_names(spark, f"{scratch}/c", first.union(late))) == merged


def test_text_fields_take_only_json_strings(spark):
    line = {
        "leagueName": 5,
        "leagueShortcut": " 5 ",
        "timeZoneID": None,
        "matchDateTime": "2020-01-01",
        "matchID": 9,
        "numberOfViewers": "12,345",
        "team1": {"teamId": 3, "teamName": True, "shortName": ""},
        "goals": [{"goalID": 1, "comment": 7, "goalGetterName": "Ann"}],
    }
    rows = spark.createDataFrame([("l", 2020, 0, json.dumps(line)), ("l", 2020, 1, "{}")], "league string, season bigint, position int, line string")
    got, empty = sorted(fetches.parse_match_lines(rows).collect(), key=lambda r: r["position"])
    assert (got["leagueName"], got["leagueShortcut"], got["timeZoneID"]) == (None, " 5 ", None)
    assert (got["matchID"], got["numberOfViewers"], got["matchDateTime"]) == (9, None, "2020-01-01")
    assert (got["team1"]["teamId"], got["team1"]["teamName"], got["team1"]["shortName"]) == (3, None, "")
    assert (got["goals"][0]["comment"], got["goals"][0]["goalGetterName"]) == (None, "Ann")
    assert got["team2"] is None and all(v is None for v in empty[3:])
