"""Schemas of the match record and the other inputs, and gold column lists."""

from __future__ import annotations

from pyspark.sql import types as T

TEAM_TYPE = T.StructType(
    [
        T.StructField("shortName", T.StringType()),
        T.StructField("teamGroupName", T.StringType()),
        T.StructField("teamIconUrl", T.StringType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("teamName", T.StringType()),
    ]
)

GOAL_TYPE = T.StructType(
    [
        T.StructField("comment", T.StringType()),
        T.StructField("goalGetterID", T.LongType()),
        T.StructField("goalGetterName", T.StringType()),
        T.StructField("goalID", T.LongType()),
        T.StructField("isOvertime", T.BooleanType()),
        T.StructField("isOwnGoal", T.BooleanType()),
        T.StructField("isPenalty", T.BooleanType()),
        T.StructField("matchMinute", T.LongType()),
        T.StructField("scoreTeam1", T.LongType()),
        T.StructField("scoreTeam2", T.LongType()),
    ]
)

RESULT_TYPE = T.StructType(
    [
        T.StructField("pointsTeam1", T.LongType()),
        T.StructField("pointsTeam2", T.LongType()),
        T.StructField("resultDescription", T.StringType()),
        T.StructField("resultID", T.LongType()),
        T.StructField("resultName", T.StringType()),
        T.StructField("resultOrderID", T.LongType()),
        T.StructField("resultTypeID", T.LongType()),
    ]
)

# The 17 fields of one match record, in the order the API and bronze use.
MATCH_SCHEMA = T.StructType(
    [
        T.StructField("goals", T.ArrayType(GOAL_TYPE)),
        T.StructField(
            "group",
            T.StructType(
                [
                    T.StructField("groupID", T.LongType()),
                    T.StructField("groupName", T.StringType()),
                    T.StructField("groupOrderID", T.LongType()),
                ]
            ),
        ),
        T.StructField("lastUpdateDateTime", T.StringType()),
        T.StructField("leagueId", T.LongType()),
        T.StructField("leagueName", T.StringType()),
        T.StructField("leagueSeason", T.LongType()),
        T.StructField("leagueShortcut", T.StringType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("locationCity", T.StringType()),
                    T.StructField("locationID", T.LongType()),
                    T.StructField("locationStadium", T.StringType()),
                ]
            ),
        ),
        T.StructField("matchDateTime", T.StringType()),
        T.StructField("matchDateTimeUTC", T.StringType()),
        T.StructField("matchID", T.LongType()),
        T.StructField("matchIsFinished", T.BooleanType()),
        T.StructField("matchResults", T.ArrayType(RESULT_TYPE)),
        T.StructField("numberOfViewers", T.LongType()),
        T.StructField("team1", TEAM_TYPE),
        T.StructField("team2", TEAM_TYPE),
        T.StructField("timeZoneID", T.StringType()),
    ]
)

MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]

# Struct columns that the silver layer flattens, with the prefix of their fields.
FLATTENED_STRUCTS = [("team1", "team1"), ("team2", "team2"), ("location", "location"), ("group", "group")]
# Array columns that the silver layer pairs, with the prefix of their fields.
PAIRED_ARRAYS = [("goals", "goal"), ("matchResults", "result")]

TIMESTAMP_TEXT_COLUMNS = ["matchDateTime", "matchDateTimeUTC", "lastUpdateDateTime"]

API_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("requestId", T.LongType()),
        T.StructField("leagueShortcut", T.StringType()),
        T.StructField("leagueSeason", T.LongType()),
        T.StructField("requestedAt", T.TimestampNTZType()),
        T.StructField("httpStatus", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LIVE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("eventId", T.LongType()),
        T.StructField("matchID", T.LongType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("eventTime", T.TimestampNTZType()),
        T.StructField("receivedAt", T.TimestampNTZType()),
        T.StructField("matchMinute", T.IntegerType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("playerName", T.StringType()),
    ]
)

MATCH_TEAM_STATS_COLUMNS = [
    "matchID",
    "matchDateTimeUTC",
    "teamID",
    "teamName",
    "opponentID",
    "goalsFor",
    "goalsAgainst",
    "isHome",
    "goalDifference",
    "matchOutcome",
    "matchYear",
    "matchMonth",
    "isWeekend",
    "scoringCategory",
    "matchType",
    "totalGoals",
    "goallessDraw",
    "matchIntensity",
    "isBlowout",
    "points",
]

TEAM_SEASON_SUMMARY_COLUMNS = [
    "teamID",
    "matchYear",
    "matchesPlayed",
    "wins",
    "draws",
    "losses",
    "totalPoints",
]
