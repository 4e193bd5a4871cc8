"""League tables, runs of form and per-match profiles built on the counted team rows.

Inputs are the rows of :func:`matchlake.operators.perspective.corrected_team_rows`
(two per counted match, carrying league, season and matchday) or the counted
matches themselves.  Windows here are partitioned by a team-season, a
league-season or a league-season-matchday: groups whose size is bounded by
the fixtures of one season, not by the volume of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.times import whole_units_between
from matchlake.operators.summaries import league_season_summary

SEASON_KEYS = ["leagueShortcut", "leagueSeason"]
TEAM_SEASON_KEYS = ["teamID", "leagueShortcut", "leagueSeason"]


def _table_order() -> list[Column]:
    return [
        F.col("points").desc(),
        F.col("goalDifference").desc(),
        F.col("goalsFor").desc(),
        F.col("teamID").asc(),
    ]


def league_standings(team_rows: DataFrame) -> DataFrame:
    """Final table of every league-season: points, goal difference and a tie-free position."""
    summary = league_season_summary(team_rows).where(
        F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull() & F.col("teamID").isNotNull()
    )
    table = summary.select(
        "leagueShortcut",
        "leagueSeason",
        "teamID",
        F.col("matchesPlayed").alias("played"),
        "wins",
        "draws",
        "losses",
        "goalsFor",
        "goalsAgainst",
        (F.col("goalsFor") - F.col("goalsAgainst")).alias("goalDifference"),
        F.col("totalPoints").alias("points"),
    )
    position = F.row_number().over(Window.partitionBy(*SEASON_KEYS).orderBy(*_table_order()))
    return table.withColumn("position", position.cast("int")).select(
        "leagueShortcut",
        "leagueSeason",
        "teamID",
        "position",
        "played",
        "wins",
        "draws",
        "losses",
        "goalsFor",
        "goalsAgainst",
        "goalDifference",
        "points",
    )


def matchday_standings(team_rows: DataFrame) -> DataFrame:
    """The table after every matchday of each league-season, cumulative over earlier matchdays.

    Every team of a league-season gets a row at every matchday of it (zeros
    before its first match).  The grid is an equi-join of the season's teams
    with its matchdays, which is exactly the size of the output.
    """
    rows = team_rows.where(
        F.col("teamID").isNotNull()
        & F.col("leagueShortcut").isNotNull()
        & F.col("leagueSeason").isNotNull()
        & F.col("matchday").isNotNull()
    )
    per_day = rows.groupBy(*SEASON_KEYS, "teamID", "matchday").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum("points").cast("bigint").alias("pts"),
        F.sum("goalDifference").cast("bigint").alias("gd"),
        F.sum("goalsFor").cast("bigint").alias("gf"),
    )
    teams = per_day.select(*SEASON_KEYS, "teamID").distinct()
    days = per_day.select(*SEASON_KEYS, "matchday").distinct()
    grid = teams.join(days, SEASON_KEYS).join(per_day, [*SEASON_KEYS, "teamID", "matchday"], "left")
    running = Window.partitionBy(*SEASON_KEYS, "teamID").orderBy("matchday").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = grid.select(
        *SEASON_KEYS,
        "matchday",
        "teamID",
        F.coalesce(F.sum("p").over(running), F.lit(0)).cast("bigint").alias("played"),
        F.coalesce(F.sum("pts").over(running), F.lit(0)).cast("bigint").alias("points"),
        F.coalesce(F.sum("gd").over(running), F.lit(0)).cast("bigint").alias("goalDifference"),
        F.coalesce(F.sum("gf").over(running), F.lit(0)).cast("bigint").alias("goalsFor"),
    )
    position = F.row_number().over(Window.partitionBy(*SEASON_KEYS, "matchday").orderBy(*_table_order()))
    return cumulative.withColumn("position", position.cast("int"))


def _team_order() -> list[Column]:
    return [F.col("matchDateTimeUTC").asc(), F.col("matchID").asc(), F.col("isHome").asc()]


def win_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest runs of wins and of unbeaten matches per team and league-season.

    Gaps and islands: the difference of two row numbers is constant along a run.
    """
    rows = team_rows.where(
        F.col("teamID").isNotNull() & F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull()
    )
    w = Window.partitionBy(*TEAM_SEASON_KEYS).orderBy(*_team_order())
    win = F.col("matchOutcome") == "win"
    unbeaten = F.col("matchOutcome") != "loss"
    marked = rows.select(
        *TEAM_SEASON_KEYS,
        win.alias("w"),
        unbeaten.alias("u"),
        F.row_number().over(w).alias("rn"),
        F.sum(F.when(win, 0).otherwise(1)).over(w).alias("winBreaks"),
        F.sum(F.when(unbeaten, 0).otherwise(1)).over(w).alias("unbeatenBreaks"),
    )
    win_runs = (
        marked.where("w")
        .groupBy(*TEAM_SEASON_KEYS, "winBreaks")
        .agg(F.count(F.lit(1)).alias("len"))
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.max("len").alias("longestWinRun"))
    )
    unbeaten_runs = (
        marked.where("u")
        .groupBy(*TEAM_SEASON_KEYS, "unbeatenBreaks")
        .agg(F.count(F.lit(1)).alias("len"))
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.max("len").alias("longestUnbeatenRun"))
    )
    counts = rows.groupBy(*TEAM_SEASON_KEYS).agg(F.count(F.lit(1)).alias("matches"))
    return (
        counts.join(win_runs, TEAM_SEASON_KEYS, "left")
        .join(unbeaten_runs, TEAM_SEASON_KEYS, "left")
        .select(
            *TEAM_SEASON_KEYS,
            "matches",
            F.coalesce("longestWinRun", F.lit(0)).cast("int").alias("longestWinRun"),
            F.coalesce("longestUnbeatenRun", F.lit(0)).cast("int").alias("longestUnbeatenRun"),
        )
    )


def clean_sheet_summary(team_rows: DataFrame) -> DataFrame:
    """Clean sheets, blanks and goalless draws per team and league-season."""
    rows = team_rows.where(
        F.col("teamID").isNotNull() & F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull()
    )
    return rows.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("goalsAgainst") == 0).alias("cleanSheets"),
        F.count_if(F.col("goalsFor") == 0).alias("failedToScore"),
        F.count_if((F.col("goalsFor") == 0) & (F.col("goalsAgainst") == 0)).alias("goallessDraws"),
    )


def home_away_split(team_rows: DataFrame) -> DataFrame:
    """Matches, points and goals at home against away per team and league-season."""
    rows = team_rows.where(
        F.col("teamID").isNotNull() & F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull()
    )
    home, away = F.col("isHome"), ~F.col("isHome")

    def total(cond: Column, c: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("bigint")

    return rows.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count_if(home).alias("homeMatches"),
        F.count_if(away).alias("awayMatches"),
        total(home, "points").alias("homePoints"),
        total(away, "points").alias("awayPoints"),
        total(home, "goalsFor").alias("homeGoalsFor"),
        total(away, "goalsFor").alias("awayGoalsFor"),
    )


def biggest_wins(team_rows: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` largest winning margins of each league-season, ties at the cut kept.

    ``rank() <= top`` lets Spark cut each partition to its top rows before the
    shuffle (a window group limit).
    """
    home = team_rows.where(
        F.col("isHome")
        & F.col("leagueShortcut").isNotNull()
        & F.col("leagueSeason").isNotNull()
        & (F.col("matchOutcome") != "draw")
    )
    home_won = F.col("goalsFor") > F.col("goalsAgainst")
    rows = home.select(
        *SEASON_KEYS,
        "matchID",
        F.abs("goalDifference").alias("margin"),
        F.when(home_won, F.col("teamID")).otherwise(F.col("opponentID")).alias("winnerTeamID"),
        F.when(home_won, F.col("opponentID")).otherwise(F.col("teamID")).alias("loserTeamID"),
        F.greatest("goalsFor", "goalsAgainst").alias("winnerGoals"),
        F.least("goalsFor", "goalsAgainst").alias("loserGoals"),
    )
    rank = F.rank().over(Window.partitionBy(*SEASON_KEYS).orderBy(F.col("margin").desc()))
    ranked = rows.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.select(
        *SEASON_KEYS, "matchID", "margin", "rank", "winnerTeamID", "loserTeamID", "winnerGoals", "loserGoals"
    )


def with_previous_means(team_rows: DataFrame, matches: int = 5) -> DataFrame:
    """Rows of known teams with the number and means of the team's previous ``matches`` matches."""
    w = Window.partitionBy("teamID").orderBy(*_team_order()).rowsBetween(-matches, -1)
    return team_rows.where(F.col("teamID").isNotNull()).withColumns(
        {
            "prevMatches": F.count(F.lit(1)).over(w).cast("int"),
            "avgGoalsFor": F.avg("goalsFor").over(w),
            "avgGoalsAgainst": F.avg("goalsAgainst").over(w),
            "avgPoints": F.avg("points").over(w),
        }
    )


def rolling_team_stats(team_rows: DataFrame, matches: int = 5) -> DataFrame:
    """Means over each team's previous ``matches`` matches, the current one excluded."""
    return with_previous_means(team_rows, matches).select(
        "matchID", "teamID", "isHome", "prevMatches", "avgGoalsFor", "avgGoalsAgainst", "avgPoints"
    )


def weekday_summary(team_rows: DataFrame) -> DataFrame:
    """Matches, goals and home win rate by weekday of the UTC kick-off (1 = Monday)."""
    home = team_rows.where(F.col("isHome"))
    return (
        home.groupBy((F.weekday("matchDateTimeUTC") + 1).alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("totalGoals").alias("avgGoals"),
            F.avg(F.when(F.col("matchOutcome") == "win", 1.0).otherwise(0.0)).alias("homeWinRate"),
        )
        .where(F.col("weekday").isNotNull())
    )


def kickoff_slot_profile(team_rows: DataFrame) -> DataFrame:
    """Matches and goals by local kick-off hour per league."""
    home = team_rows.where(
        F.col("isHome") & F.col("localKickoff").isNotNull() & F.col("leagueShortcut").isNotNull()
    )
    return home.groupBy("leagueShortcut", F.hour("localKickoff").alias("hour")).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("totalGoals").alias("avgGoals")
    )


def home_advantage_by_season(matches: DataFrame) -> DataFrame:
    """Home wins, draws and away wins with the home win rate per league-season."""
    return (
        matches.groupBy(F.col("league").alias("leagueShortcut"), "leagueSeason")
        .agg(
            F.count_if(F.col("finalTeam1") > F.col("finalTeam2")).alias("homeWins"),
            F.count_if(F.col("finalTeam1") == F.col("finalTeam2")).alias("draws"),
            F.count_if(F.col("finalTeam1") < F.col("finalTeam2")).alias("awayWins"),
            F.avg("finalTeam1").alias("avgHomeGoals"),
            F.avg("finalTeam2").alias("avgAwayGoals"),
        )
        .withColumn("matches", F.col("homeWins") + F.col("draws") + F.col("awayWins"))
        .withColumn("homeWinRate", F.col("homeWins") / F.col("matches"))
        .select(
            "leagueShortcut",
            "leagueSeason",
            "matches",
            "homeWins",
            "draws",
            "awayWins",
            "homeWinRate",
            "avgHomeGoals",
            "avgAwayGoals",
        )
    )


def season_completion(scored: DataFrame) -> DataFrame:
    """Per league-season: surviving matches, finished ones, those with a score, latest update."""
    return (
        scored.groupBy(F.col("league").alias("leagueShortcut"), "leagueSeason")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("isFinished")).alias("finished"),
            F.count_if(F.col("finalTeam1").isNotNull() & F.col("finalTeam2").isNotNull()).alias("withFinalScore"),
            F.max("lastUpdate").alias("lastUpdate"),
        )
        .withColumn("finishedShare", F.col("finished") / F.col("matches"))
    )


def matchday_calendar(scored: DataFrame) -> DataFrame:
    """Per league-season and matchday: matches and the span of kick-off times."""
    rows = scored.where(
        F.col("matchday").isNotNull() & F.col("league").isNotNull() & F.col("leagueSeason").isNotNull()
    )
    agg = rows.groupBy(F.col("league").alias("leagueShortcut"), "leagueSeason", "matchday").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("kickoff").alias("firstKickoff"),
        F.max("kickoff").alias("lastKickoff"),
    )
    return agg.withColumn(
        "spanHours", whole_units_between(F.col("firstKickoff"), F.col("lastKickoff"), "HOUR").cast("int")
    )


DEFAULT_AS_OF = dt.datetime(2024, 7, 1)


def stale_unfinished_matches(scored: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Surviving matches still unfinished more than ``days`` days after kick-off, as of ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    rows = scored.where(
        ~F.coalesce(F.col("isFinished"), F.lit(False))
        & (F.col("kickoff") < F.timestamp_add("DAY", F.lit(-days), as_of_col))
    )
    return rows.select(
        "matchID",
        F.col("league").alias("leagueShortcut"),
        "leagueSeason",
        "kickoff",
        "lastUpdate",
        whole_units_between(F.col("kickoff"), as_of_col, "DAY").cast("int").alias("daysSinceKickoff"),
    )


def timezone_offset_check(scored: DataFrame) -> DataFrame:
    """Local minus UTC kick-off, in minutes, counted per time zone label."""
    from matchlake.functions.text import clean_text
    from matchlake.functions.times import parse_iso_timestamp

    local = parse_iso_timestamp(F.col("matchDateTime"))
    rows = scored.withColumn("__local", local).where(F.col("__local").isNotNull())
    return rows.groupBy(
        clean_text(F.col("timeZoneID")).alias("timeZoneID"),
        whole_units_between(F.col("kickoff"), F.col("__local"), "MINUTE").cast("int").alias("offsetMinutes"),
    ).agg(F.count(F.lit(1)).alias("matches"))


def title_decided(matches: DataFrame) -> DataFrame:
    """The matchday after which nobody could overtake the leader of each league-season any more.

    ``matches`` are all scheduled ones with final score and status.  Every match that has no
    result by then counts as open, postponed ones included, and can still bring 3 points.
    teamID, matchday, points and openMatches are null where no matchday decides the title.
    """
    season = ["leagueShortcut", "leagueSeason"]
    t1, t2 = F.col("team1.teamId"), F.col("team2.teamId")
    known = (t1 != t2) & F.col("league").isNotNull() & F.col("leagueSeason").isNotNull() & F.col("matchday").isNotNull()
    counted = F.coalesce("isFinished", F.lit(False)) & F.col("finalTeam1").isNotNull() & F.col("finalTeam2").isNotNull()
    margin = F.col("finalTeam1") - F.col("finalTeam2")
    points = lambda ahead: F.when(counted, F.when(ahead > 0, 3).when(ahead == 0, 1).otherwise(0))
    sides = F.array(F.struct(t1.alias("teamID"), points(margin).alias("points")), F.struct(t2.alias("teamID"), points(-margin).alias("points")))
    rows = matches.where(known).select(F.col("league").alias("leagueShortcut"), "leagueSeason", "matchday", F.inline(sides))

    # Every team has a state after every matchday of its league-season, also when it did not play.
    daily = rows.groupBy(*season, "teamID", "matchday").agg(F.sum("points").alias("won"), F.count("points").alias("played"), F.count("*").alias("due"))
    teams = daily.groupBy(*season, "teamID").agg(F.sum("due").alias("scheduled"))
    states = teams.join(daily.select(*season, "matchday").distinct(), season).join(daily.drop("due"), [*season, "teamID", "matchday"], "left")
    so_far = Window.partitionBy(*season, "teamID").orderBy("matchday")
    states = states.select(
        *season,
        "teamID",
        "matchday",
        F.coalesce(F.sum("won").over(so_far), F.lit(0)).alias("points"),
        (F.col("scheduled") - F.coalesce(F.sum("played").over(so_far), F.lit(0))).alias("openMatches"),
    )
    reach = (F.col("points") + 3 * F.col("openMatches")).alias("reach")
    leader = F.max(F.struct("points", "teamID", "openMatches")).alias("leader")
    # A league-season has few teams: the two that can get furthest include the leader's best rival.
    days = states.groupBy(*season, "matchday").agg(leader, F.sort_array(F.collect_list(F.struct(reach, "teamID")), False).alias("reaches"))
    rival = F.get(F.filter("reaches", lambda r: r["teamID"] != F.col("leader.teamID")), 0)["reach"]
    decided = F.when(F.col("leader.points") > rival, F.struct("matchday", "leader.teamID", "leader.points", "leader.openMatches"))
    first = days.groupBy(*season).agg(F.min(decided).alias("d"))
    return first.select(*season, "d.teamID", "d.matchday", "d.points", "d.openMatches")
