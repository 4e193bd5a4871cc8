"""Data quality of the raw feed: defects, rejected records, version histories, catalogue checks.

Counts of distinct rows use the compact JSON of the delivered row, so two rows
are the same version exactly when every field, nested ones included, matches.
Distinct counts are planned by Spark as an aggregate on (key, row), which
spreads a hot match over all partitions before the per-key count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.text import clean_text
from matchlake.session import path_exists, ship_by_value
from matchlake.functions.times import parse_iso_timestamp
from matchlake.sources.layers import current_version, read_layer, replace_layer
from matchlake.streaming.changelog import work_dir
from matchlake.operators.versions import (
    FINAL_RESULT_TYPE,
    array_count,
    attendance,
    result_of_type,
    row_json,
    survivors,
)

TEXT_FIELDS = [
    ("leagueName", "leagueName"),
    ("leagueShortcut", "leagueShortcut"),
    ("timeZoneID", "timeZoneID"),
    ("team1.teamName", "team1.teamName"),
    ("team2.teamName", "team2.teamName"),
    ("team1.shortName", "team1.shortName"),
    ("team2.shortName", "team2.shortName"),
    ("location.locationCity", "location.locationCity"),
    ("location.locationStadium", "location.locationStadium"),
    ("group.groupName", "`group`.groupName"),
]
TIME_FIELDS = ["matchDateTime", "matchDateTimeUTC", "lastUpdateDateTime"]


def _field_values(feed: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Distinct (field, raw) pairs of non-null values of the given fields."""
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), F.expr(path).alias("raw")) for name, path in fields])
    return feed.select(F.inline(pairs)).where(F.col("raw").isNotNull()).distinct()


def normalize_text_values(feed: DataFrame) -> DataFrame:
    """Every distinct raw text value of the record's label fields next to its normalised form."""
    return _field_values(feed, TEXT_FIELDS).withColumn("normalized", clean_text(F.col("raw")))


def parse_match_times(feed: DataFrame) -> DataFrame:
    """Every distinct raw time text next to its parsed timestamp (null when it is not a date-time)."""
    return _field_values(feed, [(f, f) for f in TIME_FIELDS]).withColumn(
        "parsed", parse_iso_timestamp(F.col("raw"))
    )


def _no_final(results: Column) -> Column:
    return ~F.coalesce(F.exists(results, lambda r: r["resultTypeID"] == FINAL_RESULT_TYPE), F.lit(False))


def data_quality_scorecard(feed: DataFrame) -> DataFrame:
    """Per league, counts of the defects in the raw feed."""
    kickoff = parse_iso_timestamp(F.col("matchDateTimeUTC"))
    t1, t2 = F.col("team1.teamId"), F.col("team2.teamId")
    viewers = F.col("numberOfViewers")
    return feed.groupBy(clean_text(F.col("leagueShortcut")).alias("leagueShortcut")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row_json()).alias("distinctRows"),
        F.count_if(F.col("matchID").isNull()).alias("nullMatchId"),
        F.count_if(kickoff.isNull()).alias("badKickoff"),
        F.count_if(F.coalesce(t1 == t2, F.lit(False))).alias("sameTeam"),
        F.count_if(F.col("goals").isNull()).alias("noGoalsArray"),
        F.count_if(_no_final(F.col("matchResults"))).alias("noFinalResult"),
        F.count_if(viewers.isNotNull() & attendance(viewers).isNull()).alias("badViewers"),
    )


def rejection_reason(feed: DataFrame) -> Column:
    """The first failed check of a record, or null when it may enter silver."""
    kickoff = parse_iso_timestamp(F.col("matchDateTimeUTC"))
    t1, t2 = F.col("team1.teamId"), F.col("team2.teamId")
    missing_team = F.col("team1").isNull() | F.col("team2").isNull() | t1.isNull() | t2.isNull()
    return (
        F.when(F.col("matchID").isNull(), F.lit("null_match_id"))
        .when(kickoff.isNull(), F.lit("bad_kickoff"))
        .when(missing_team, F.lit("missing_team"))
        .when(t1 == t2, F.lit("same_team"))
    )


def split_invalid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows as ``matchID``, ``lastUpdateDateTime``, ``reason``)."""
    marked = feed.withColumn("__reason", rejection_reason(feed))
    accepted = marked.where(F.col("__reason").isNull()).drop("__reason")
    rejected = marked.where(F.col("__reason").isNotNull()).select(
        "matchID", "lastUpdateDateTime", F.col("__reason").alias("reason")
    )
    return accepted, rejected


def match_version_history(feed: DataFrame) -> DataFrame:
    """Per match: rows, distinct versions, update span, finished versions, distinct final scores.

    Rows are reduced to their distinct versions first, told apart by a 256-bit digest, so the
    records themselves are never shuffled.
    """
    final = F.filter("matchResults", lambda r: (r["resultTypeID"] == FINAL_RESULT_TYPE) & r["pointsTeam1"].isNotNull() & r["pointsTeam2"].isNotNull())
    version = {
        "digest": F.sha2(row_json(), 256),
        "updated": parse_iso_timestamp(F.col("lastUpdateDateTime")),
        "finished": F.coalesce("matchIsFinished", F.lit(False)),
        "finals": F.transform(final, lambda r: F.struct(r["pointsTeam1"].alias("a"), r["pointsTeam2"].alias("b"))),
    }
    rows = feed.where(F.col("matchID").isNotNull()).select("matchID", *(c.alias(n) for n, c in version.items()))
    versions = rows.groupBy("matchID", *version).agg(F.count("*").alias("n"))
    return versions.groupBy("matchID").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("versions"),
        F.min("updated").alias("firstUpdate"),
        F.max("updated").alias("lastUpdate"),
        F.count_if("finished").alias("finishedVersions"),
        F.size(F.array_distinct(F.flatten(F.collect_set("finals")))).cast("bigint").alias("finalScores"),
    )


def late_score_corrections(feed: DataFrame, after_days: int = 7) -> DataFrame:
    """Matches whose official final score changed in a version more than ``after_days`` after kick-off.

    The surviving versions that qualify are few; they are joined to the
    versions before them (Spark broadcasts the small side at run time, and
    adaptive execution splits a hot match on the other side).  They are stored,
    as they are needed twice.
    """
    final = result_of_type(F.col("matchResults"), FINAL_RESULT_TYPE)
    surv = survivors(feed.withColumn("__final", final), ["__final"])
    late = surv.where(
        F.col("__final").isNotNull()
        & (F.col("lastUpdate") > F.timestamp_add("DAY", F.lit(after_days), F.col("kickoff")))
    ).select(
        "matchID",
        "kickoff",
        F.col("lastUpdate").alias("correctedAt"),
        F.col("__final.pointsTeam1").alias("finalTeam1"),
        F.col("__final.pointsTeam2").alias("finalTeam2"),
    )
    path = f"{work_dir(feed.sparkSession, 'late-corrections')}/late"
    late.write.parquet(path)
    late = feed.sparkSession.read.schema(late.schema).parquet(path)
    updated = parse_iso_timestamp(F.col("lastUpdateDateTime"))
    # Only rows of corrected matches get as far as their JSON, which breaks ties.
    earlier = feed.join(late.select("matchID", "correctedAt"), "matchID").where(final.isNotNull() & (updated < F.col("correctedAt")))
    rank = F.struct(updated.alias("u"), array_count(F.col("goals")).alias("g"), array_count(F.col("matchResults")).alias("r"), row_json().alias("j"), final.alias("f"))
    prior = earlier.groupBy("matchID").agg(F.max(rank).alias("p"))
    joined = late.join(prior, "matchID")
    changed = ~(
        F.col("p.f.pointsTeam1").eqNullSafe(F.col("finalTeam1"))
        & F.col("p.f.pointsTeam2").eqNullSafe(F.col("finalTeam2"))
    )
    return joined.where(changed).select(
        "matchID",
        "kickoff",
        "correctedAt",
        F.col("p.f.pointsTeam1").alias("previousTeam1"),
        F.col("p.f.pointsTeam2").alias("previousTeam2"),
        "finalTeam1",
        "finalTeam2",
    )


def team_name_observations(feed: DataFrame) -> DataFrame:
    """Distinct (teamID, time, name) seen in versions with a parsable update time."""
    t = parse_iso_timestamp(F.col("lastUpdateDateTime"))
    sides = F.array(
        F.struct(F.col("team1.teamId").alias("teamID"), clean_text(F.col("team1.teamName")).alias("teamName")),
        F.struct(F.col("team2.teamId").alias("teamID"), clean_text(F.col("team2.teamName")).alias("teamName")),
    )
    return (
        feed.select(t.alias("t"), F.inline(sides))
        .where(F.col("t").isNotNull() & F.col("teamID").isNotNull() & F.col("teamName").isNotNull())
        .select("teamID", "t", "teamName")
        .distinct()
    )


_RUN_SCHEMA = "teamID bigint, t timestamp_ntz, teamName string"


def _local_run_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one sorted partition, keep each team's first row and every change of name."""
    prev_team = None
    prev_name = None
    for pdf in batches:
        if pdf.empty:
            continue
        team = pdf["teamID"]
        name = pdf["teamName"]
        before_team = team.shift(1)
        before_name = name.shift(1)
        if prev_team is not None:
            before_team.iloc[0] = prev_team
            before_name.iloc[0] = prev_name
        start = (team != before_team) | (name != before_name) | before_team.isna()
        prev_team = team.iloc[-1]
        prev_name = name.iloc[-1]
        yield pdf[start.to_numpy()]


def team_name_history(observations: DataFrame) -> DataFrame:
    """Slowly changing history of team names from (teamID, t, teamName) observations.

    A version starts at a team's first observation and whenever the name
    differs from the previous observation's (ordered by time, then name).  The
    observations are range-partitioned on (team, time, name), so even a team
    seen in a large share of all rows spreads over many tasks; each task keeps
    its local run starts, and one window over those few starts per team
    stitches the task boundaries.
    """
    ship_by_value(sys.modules[__name__])
    ranged = observations.repartitionByRange("teamID", "t", "teamName").sortWithinPartitions("teamID", "t", "teamName")
    candidates = ranged.mapInPandas(_local_run_starts, _RUN_SCHEMA)
    w = Window.partitionBy("teamID").orderBy("t", "teamName")
    starts = candidates.withColumn("__prev", F.lag("teamName").over(w)).where(
        F.col("__prev").isNull() | (F.col("__prev") != F.col("teamName"))
    )
    return starts.select(
        "teamID",
        "teamName",
        F.col("t").alias("validFrom"),
        F.lead("t").over(w).alias("validTo"),
    ).withColumn("isCurrent", F.col("validTo").isNull())


def record_name_observations(records: DataFrame) -> DataFrame:
    """Distinct (teamID, time, name) of master data listings; listings without team or name do not count."""
    name = clean_text(F.col("teamName"))
    seen = records.select(F.col("teamId").alias("teamID"), F.col("observedAt").alias("t"), name.alias("teamName"))
    return seen.dropna().distinct()


def merge_team_names(spark: SparkSession, path: str, observations: DataFrame) -> DataFrame:
    """Merge (teamID, t, teamName) observations into the history stored at ``path``; return the merged history.

    The observations are kept beside the history, because a late delivery can
    fall inside a run of equal names.  Only teams with observations not seen before are
    worked out again, so a repeated merge changes nothing and the order of deliveries does
    not matter.  The observations are added last: a merge stopped before can be run again.
    """
    seen_path, history_path = f"{path}/observations", f"{path}/history"
    columns = ["teamID", "t", "teamName"]
    seen = spark.read.schema(_RUN_SCHEMA).parquet(seen_path) if path_exists(spark, seen_path) else spark.createDataFrame([], _RUN_SCHEMA)
    replace_layer(observations.select(*columns).join(seen, columns, "left_anti"), f"{path}/new")
    new = read_layer(spark, f"{path}/new", seen.schema)
    teams = new.select("teamID").distinct()
    history = team_name_history(seen.join(teams, "teamID", "left_semi").select(*columns).union(new))
    if current_version(spark, history_path):
        history = history.union(read_layer(spark, history_path, history.schema).join(teams, "teamID", "left_anti").select(*history.columns))
    replace_layer(history, history_path)
    new.write.mode("append").parquet(seen_path)
    return read_layer(spark, history_path, history.schema)


def names_at_kickoff(matches: DataFrame, history: DataFrame) -> DataFrame:
    """The names both teams of every match bore at its kick-off.

    Before a team's first version, its first one counts.  A version that another of the
    same moment replaces is never in force.  A team has few versions, so they travel as
    one array per team.
    """
    in_force = history.where(F.col("validTo").isNull() | (F.col("validTo") > F.col("validFrom")))
    versions = F.array_sort(F.collect_list(F.struct("validFrom", "validTo", "teamName")))
    names = in_force.groupBy("teamID").agg(versions.alias("versions"))

    def name(versions: Column) -> Column:
        begun = F.filter(versions, lambda v: v.getField("validFrom") <= F.col("kickoff"))
        return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get(versions, 0)).getField("teamName")

    sides = matches.select("matchID", "kickoff", F.col("team1.teamId").alias("t1"), F.col("team2.teamId").alias("t2"))
    home = names.select(F.col("teamID").alias("t1"), F.col("versions").alias("v1"))
    away = names.select(F.col("teamID").alias("t2"), F.col("versions").alias("v2"))
    named = sides.join(home, "t1", "left").join(away, "t2", "left")
    return named.select("matchID", "kickoff", name(F.col("v1")).alias("homeName"), name(F.col("v2")).alias("awayName"))


def catalog_reconciliation(catalogue: DataFrame, feed: DataFrame) -> DataFrame:
    """League-seasons of the catalogue against the feed: matches and teams seen."""
    seen = (
        feed.where(F.col("leagueId").isNotNull())
        .select("leagueId", "matchID", F.explode(F.array("team1.teamId", "team2.teamId")).alias("teamId"))
        .groupBy("leagueId")
        .agg(F.count_distinct("matchID").alias("matches"), F.count_distinct("teamId").alias("teams"))
    )
    cat = catalogue.select("leagueId", "teamCount", F.lit(True).alias("catalogued"))
    joined = cat.join(seen, "leagueId", "full_outer")
    teams = F.coalesce(F.col("teams"), F.lit(0))
    return joined.select(
        "leagueId",
        F.coalesce(F.col("catalogued"), F.lit(False)).alias("catalogued"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
        teams.cast("bigint").alias("teams"),
        "teamCount",
        F.coalesce(F.col("teamCount").isNotNull() & (F.col("teamCount") != teams), F.lit(False)).alias(
            "teamCountMismatch"
        ),
    )
