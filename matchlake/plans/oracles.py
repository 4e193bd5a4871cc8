"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each entry is the whole result of one query over the input tables registered
as views under their own names.  ``SURVIVORS_SQL`` defines, independently of
the Spark code, the surviving version of every match and its final score; the
query SQL builds on it.
"""

from __future__ import annotations

# ISO date-time with optional fraction (up to 6 digits) and optional zone.
_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"


def _parse(expr: str) -> str:
    """DuckDB expression parsing ISO text like the library does (UTC wall time)."""
    t = f"trim({expr}, ' ')"
    zone = f"regexp_extract({t}, '{_ISO}', 3)"
    offset = (
        f"(CASE WHEN length({zone}) = 6 THEN (CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({zone}[2:3] AS INTEGER) * 60 + CAST({zone}[5:6] AS INTEGER)) ELSE 0 END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN "
        f"try_cast(regexp_extract({t}, '{_ISO}', 1) AS TIMESTAMP) - to_minutes({offset}) END)"
    )


def _clean(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


SURVIVORS_SQL = f"""
WITH versions AS (
  SELECT f.*, {_parse('f.matchDateTimeUTC')} AS kickoff, {_parse('f.lastUpdateDateTime')} AS lastUpdate,
         coalesce(len(f.goals), 0) AS ng, coalesce(len(f.matchResults), 0) AS nr, to_json(f) AS j
  FROM match_feed f WHERE f.matchID IS NOT NULL
), survivors AS (
  SELECT * FROM versions WHERE kickoff IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY matchID ORDER BY lastUpdate DESC NULLS LAST, ng DESC, nr DESC, j DESC) = 1
), finals AS (
  SELECT s.*,
    list_sort(list_transform(list_filter(s.matchResults, lambda r: r.resultTypeID = 2),
                             lambda r: {{'o': r.resultOrderID, 'p1': r.pointsTeam1, 'p2': r.pointsTeam2}}), 'ASC', 'NULLS LAST')[1] AS fin
  FROM survivors s
), scored AS (
  SELECT *,
    CASE WHEN fin IS NOT NULL THEN fin.p1 WHEN ng > 0 THEN coalesce(list_max(list_transform(goals, lambda g: g.scoreTeam1)), 0) END AS finalTeam1,
    CASE WHEN fin IS NOT NULL THEN fin.p2 WHEN ng > 0 THEN coalesce(list_max(list_transform(goals, lambda g: g.scoreTeam2)), 0) END AS finalTeam2,
    CASE WHEN fin IS NOT NULL THEN 'result' WHEN ng > 0 THEN 'goals' END AS source,
    {_clean('leagueShortcut')} AS league
  FROM finals
), counted AS (
  SELECT * FROM scored WHERE matchIsFinished AND finalTeam1 IS NOT NULL AND finalTeam2 IS NOT NULL
), sides AS (
  SELECT matchID, kickoff AS matchDateTimeUTC, team1.teamId AS teamID, {_clean('team1.teamName')} AS teamName,
         team2.teamId AS opponentID, finalTeam1 AS gf, finalTeam2 AS ga, true AS isHome, league, leagueSeason,
         "group".groupOrderID AS matchday
  FROM counted
  UNION ALL
  SELECT matchID, kickoff, team2.teamId, {_clean('team2.teamName')}, team1.teamId, finalTeam2, finalTeam1, false,
         league, leagueSeason, "group".groupOrderID
  FROM counted
), team_rows AS (
  SELECT *, CASE WHEN gf > ga THEN 'win' WHEN gf < ga THEN 'loss' ELSE 'draw' END AS outcome,
         CASE WHEN gf > ga THEN 3 WHEN gf < ga THEN 0 ELSE 1 END AS pts
  FROM sides
)
"""

FINAL_SCORE_SQL = SURVIVORS_SQL + """
SELECT matchID, finalTeam1, finalTeam2, source, matchIsFinished AS isFinished FROM scored
"""

MATCH_TEAM_STATS_CORRECTED_SQL = SURVIVORS_SQL + """
SELECT matchID, matchDateTimeUTC, teamID, teamName, opponentID, gf AS goalsFor, ga AS goalsAgainst, isHome,
       gf - ga AS goalDifference, outcome AS matchOutcome,
       CAST(year(matchDateTimeUTC) AS INTEGER) AS matchYear, CAST(month(matchDateTimeUTC) AS INTEGER) AS matchMonth,
       coalesce(dayofweek(matchDateTimeUTC) IN (0, 6), false) AS isWeekend,
       CASE WHEN gf + ga >= 5 THEN 'high' WHEN gf + ga <= 1 THEN 'low' ELSE 'normal' END AS scoringCategory,
       CASE WHEN teamID = opponentID THEN 'derby' WHEN isHome THEN 'home' ELSE 'away' END AS matchType,
       gf + ga AS totalGoals, coalesce(gf = 0 AND ga = 0, false) AS goallessDraw,
       CASE WHEN gf + ga >= 5 AND NOT isHome THEN 'high_away' WHEN gf + ga >= 5 THEN 'high' ELSE 'normal' END AS matchIntensity,
       coalesce(abs(gf - ga) >= 3, false) AS isBlowout, CAST(pts AS INTEGER) AS points
FROM team_rows
"""

LEAGUE_SEASON_SUMMARY_SQL = SURVIVORS_SQL + """
SELECT league AS leagueShortcut, leagueSeason, teamID, count(*) AS matchesPlayed,
       count(*) FILTER (WHERE outcome = 'win') AS wins, count(*) FILTER (WHERE outcome = 'draw') AS draws,
       count(*) FILTER (WHERE outcome = 'loss') AS losses, CAST(sum(pts) AS BIGINT) AS totalPoints,
       CAST(sum(gf) AS BIGINT) AS goalsFor, CAST(sum(ga) AS BIGINT) AS goalsAgainst
FROM team_rows GROUP BY ALL
"""

LEAGUE_STANDINGS_SQL = SURVIVORS_SQL + """
, summary AS (
  SELECT league AS leagueShortcut, leagueSeason, teamID, count(*) AS played,
         count(*) FILTER (WHERE outcome = 'win') AS wins, count(*) FILTER (WHERE outcome = 'draw') AS draws,
         count(*) FILTER (WHERE outcome = 'loss') AS losses, CAST(sum(gf) AS BIGINT) AS goalsFor,
         CAST(sum(ga) AS BIGINT) AS goalsAgainst, CAST(sum(pts) AS BIGINT) AS points
  FROM team_rows WHERE league IS NOT NULL AND leagueSeason IS NOT NULL AND teamID IS NOT NULL GROUP BY ALL
)
SELECT leagueShortcut, leagueSeason, teamID,
       CAST(row_number() OVER (PARTITION BY leagueShortcut, leagueSeason
            ORDER BY points DESC, goalsFor - goalsAgainst DESC, goalsFor DESC, teamID) AS INTEGER) AS position,
       played, wins, draws, losses, goalsFor, goalsAgainst, goalsFor - goalsAgainst AS goalDifference, points
FROM summary
"""

HEAD_TO_HEAD_SUMMARY_SQL = SURVIVORS_SQL + """
SELECT teamID, opponentID, count(*) AS matches, count(*) FILTER (WHERE outcome = 'win') AS wins,
       count(*) FILTER (WHERE outcome = 'draw') AS draws, count(*) FILTER (WHERE outcome = 'loss') AS losses,
       CAST(sum(gf) AS BIGINT) AS goalsFor, CAST(sum(ga) AS BIGINT) AS goalsAgainst
FROM team_rows WHERE teamID IS NOT NULL AND opponentID IS NOT NULL GROUP BY ALL
"""

HOME_ADVANTAGE_BY_SEASON_SQL = SURVIVORS_SQL + """
SELECT league AS leagueShortcut, leagueSeason, count(*) AS matches,
       count(*) FILTER (WHERE finalTeam1 > finalTeam2) AS homeWins,
       count(*) FILTER (WHERE finalTeam1 = finalTeam2) AS draws,
       count(*) FILTER (WHERE finalTeam1 < finalTeam2) AS awayWins,
       count(*) FILTER (WHERE finalTeam1 > finalTeam2) / count(*) AS homeWinRate,
       avg(finalTeam1) AS avgHomeGoals, avg(finalTeam2) AS avgAwayGoals
FROM counted GROUP BY ALL
"""

ATTENDANCE_BY_TEAM_SQL = SURVIVORS_SQL + """
SELECT team1.teamId AS teamID, leagueSeason, count(*) AS homeMatches,
       count(try_cast(numberOfViewers AS INTEGER)) AS reported,
       avg(try_cast(numberOfViewers AS INTEGER)) AS avgAttendance,
       max(try_cast(numberOfViewers AS INTEGER)) AS maxAttendance
FROM scored WHERE team1.teamId IS NOT NULL AND leagueSeason IS NOT NULL GROUP BY ALL
"""

SEASON_COMPLETION_SQL = SURVIVORS_SQL + """
SELECT league AS leagueShortcut, leagueSeason, count(*) AS matches,
       count(*) FILTER (WHERE matchIsFinished) AS finished,
       count(*) FILTER (WHERE finalTeam1 IS NOT NULL AND finalTeam2 IS NOT NULL) AS withFinalScore,
       max(lastUpdate) AS lastUpdate, count(*) FILTER (WHERE matchIsFinished) / count(*) AS finishedShare
FROM scored GROUP BY ALL
"""

DATA_QUALITY_SCORECARD_SQL = f"""
SELECT {_clean('leagueShortcut')} AS leagueShortcut, count(*) AS rows, count(DISTINCT to_json(f)) AS distinctRows,
       count(*) FILTER (WHERE matchID IS NULL) AS nullMatchId,
       count(*) FILTER (WHERE {_parse('matchDateTimeUTC')} IS NULL) AS badKickoff,
       count(*) FILTER (WHERE team1.teamId = team2.teamId) AS sameTeam,
       count(*) FILTER (WHERE goals IS NULL) AS noGoalsArray,
       count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(matchResults, lambda r: r.resultTypeID = 2)), false))
         AS noFinalResult,
       count(*) FILTER (WHERE numberOfViewers NOT BETWEEN -2147483648 AND 2147483647) AS badViewers
FROM match_feed f GROUP BY ALL
"""

CATALOG_RECONCILIATION_SQL = """
WITH seen AS (
  SELECT leagueId, count(DISTINCT matchID) AS matches, count(DISTINCT t) AS teams
  FROM (SELECT leagueId, matchID, team1.teamId AS t FROM match_feed UNION ALL
        SELECT leagueId, matchID, team2.teamId FROM match_feed)
  WHERE leagueId IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.leagueId, s.leagueId) AS leagueId, c.leagueId IS NOT NULL AS catalogued,
       coalesce(s.matches, 0) AS matches, coalesce(s.teams, 0) AS teams, c.teamCount,
       coalesce(c.teamCount IS NOT NULL AND c.teamCount <> coalesce(s.teams, 0), false) AS teamCountMismatch
FROM league_seasons c FULL OUTER JOIN seen s ON c.leagueId = s.leagueId
"""

LATE_EVENT_REPORT_SQL = """
WITH first AS (
  SELECT eventId, arg_min(eventTime, receivedAt) AS eventTime, min(receivedAt) AS receivedAt
  FROM live_events GROUP BY 1
)
SELECT CAST(eventTime AS DATE) AS eventDate, count(*) AS events,
       count(*) FILTER (WHERE receivedAt - eventTime > INTERVAL 10 MINUTE) AS lateEvents,
       CAST(floor(max(epoch_us(receivedAt) - epoch_us(eventTime)) / 1000000) AS BIGINT) AS maxDelaySeconds
FROM first GROUP BY 1
"""

STREAM_LIVE_SCORES_SQL = """
SELECT matchID, teamId,
       CAST(count(DISTINCT eventId) FILTER (WHERE eventType = 'goal')
            - count(DISTINCT eventId) FILTER (WHERE eventType = 'goal_cancelled') AS BIGINT) AS goals,
       max(eventTime) AS lastEventTime
FROM live_events WHERE eventType IN ('goal', 'goal_cancelled') AND teamId IS NOT NULL GROUP BY 1, 2
"""

LIVE_MATCH_STATUS_SQL = """
SELECT matchID,
       CASE WHEN bool_or(eventType = 'fulltime') THEN 'finished'
            WHEN bool_or(eventType = 'halftime') AND bool_or(eventType IN ('goal', 'goal_cancelled') AND matchMinute > 45)
              THEN 'second_half'
            WHEN bool_or(eventType = 'halftime') THEN 'half_time'
            WHEN bool_or(eventType = 'kickoff') THEN 'first_half' ELSE 'not_started' END AS status,
       max(eventTime) AS lastEventTime, count(DISTINCT eventId) AS events
FROM live_events GROUP BY 1
"""

EVENT_ARRIVAL_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, receivedAt, TIMESTAMP '1970-01-01') AS windowStart,
       time_bucket(INTERVAL 5 MINUTE, receivedAt, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS windowEnd,
       eventType, count(*) AS deliveries, count(DISTINCT eventId) AS events
FROM live_events GROUP BY ALL
"""

FETCH_RELIABILITY_SQL = """
WITH c AS (
  SELECT *, CASE WHEN httpStatus <> 200 THEN 'http_error'
                 WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'unparsable'
                 WHEN json_array_length(body) = 0 THEN 'empty' END AS problem
  FROM api_responses
)
SELECT leagueShortcut, count(*) AS requests, count(*) FILTER (WHERE httpStatus = 200) AS ok,
       count(*) FILTER (WHERE httpStatus <> 200) AS httpErrors,
       count(*) FILTER (WHERE problem = 'empty') AS emptyBodies,
       count(*) FILTER (WHERE problem = 'unparsable') AS unparsable,
       count(DISTINCT leagueSeason) FILTER (WHERE problem IS NULL) AS seasonsUsable,
       count(DISTINCT leagueSeason) AS seasonsRequested
FROM c GROUP BY 1
"""

# Silver keeps the first goal and first result of each match's best record among records with
# goals and results; the two team group names are the columns these tables leave sparse.
SILVER_MATCHES_SQL = f"""
WITH v AS (
  SELECT f.*, {_parse('f.lastUpdateDateTime')} AS u, len(goals) AS ng, len(matchResults) AS nr, to_json(f) AS j
  FROM match_feed f WHERE len(goals) > 0 AND len(matchResults) > 0
), w AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY matchID ORDER BY u DESC NULLS LAST, ng DESC, nr DESC, j DESC) = 1
)
SELECT
       {_parse('lastUpdateDateTime')} AS lastUpdateDateTime,
       leagueId AS leagueId,
       {_clean('leagueName')} AS leagueName,
       leagueSeason AS leagueSeason,
       {_clean('leagueShortcut')} AS leagueShortcut,
       {_parse('matchDateTime')} AS matchDateTime,
       {_parse('matchDateTimeUTC')} AS matchDateTimeUTC,
       matchID AS matchID,
       matchIsFinished AS matchIsFinished,
       try_cast(numberOfViewers AS INTEGER) AS numberOfViewers,
       {_clean('"team1".shortName')} AS team1_shortName,
       {_clean('"team1".teamIconUrl')} AS team1_teamIconUrl,
       "team1".teamId AS team1_teamId,
       {_clean('"team1".teamName')} AS team1_teamName,
       {_clean('"team2".shortName')} AS team2_shortName,
       {_clean('"team2".teamIconUrl')} AS team2_teamIconUrl,
       "team2".teamId AS team2_teamId,
       {_clean('"team2".teamName')} AS team2_teamName,
       {_clean('"location".locationCity')} AS location_locationCity,
       "location".locationID AS location_locationID,
       {_clean('"location".locationStadium')} AS location_locationStadium,
       "group".groupID AS group_groupID,
       {_clean('"group".groupName')} AS group_groupName,
       "group".groupOrderID AS group_groupOrderID,
       goals[1].comment AS goal_comment,
       goals[1].goalGetterID AS goal_goalGetterID,
       goals[1].goalGetterName AS goal_goalGetterName,
       goals[1].goalID AS goal_goalID,
       goals[1].isOvertime AS goal_isOvertime,
       goals[1].isOwnGoal AS goal_isOwnGoal,
       goals[1].isPenalty AS goal_isPenalty,
       goals[1].matchMinute AS goal_matchMinute,
       goals[1].scoreTeam1 AS goal_scoreTeam1,
       goals[1].scoreTeam2 AS goal_scoreTeam2,
       matchResults[1].pointsTeam1 AS result_pointsTeam1,
       matchResults[1].pointsTeam2 AS result_pointsTeam2,
       matchResults[1].resultDescription AS result_resultDescription,
       matchResults[1].resultID AS result_resultID,
       matchResults[1].resultName AS result_resultName,
       matchResults[1].resultOrderID AS result_resultOrderID,
       matchResults[1].resultTypeID AS result_resultTypeID
FROM w WHERE matchID IS NOT NULL AND {_parse('matchDateTimeUTC')} IS NOT NULL
"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH silver AS ({SILVER_MATCHES_SQL}
), sides AS (
  SELECT team1_teamId AS teamID, matchDateTimeUTC AS ts, goal_scoreTeam1 AS gf, goal_scoreTeam2 AS ga FROM silver
  UNION ALL
  SELECT team2_teamId, matchDateTimeUTC, goal_scoreTeam2, goal_scoreTeam1 FROM silver
), rows AS (
  SELECT teamID, CAST(year(ts) AS INTEGER) AS matchYear,
         CASE WHEN gf > ga THEN 'win' WHEN gf < ga THEN 'loss' ELSE 'draw' END AS outcome
  FROM sides
)
SELECT teamID, matchYear, count(*) AS matchesPlayed, count(*) FILTER (WHERE outcome = 'win') AS wins,
       count(*) FILTER (WHERE outcome = 'draw') AS draws, count(*) FILTER (WHERE outcome = 'loss') AS losses,
       CAST(sum(CASE outcome WHEN 'win' THEN 3 WHEN 'draw' THEN 1 ELSE 0 END) AS BIGINT) AS totalPoints
FROM rows GROUP BY ALL
"""

TOP_SCORERS_SQL = SURVIVORS_SQL + """
, scorer_goals AS (
  SELECT league AS leagueShortcut, leagueSeason, unnest(goals) AS g FROM counted
  WHERE league IS NOT NULL AND leagueSeason IS NOT NULL
), per_player AS (
  SELECT leagueShortcut, leagueSeason, g.goalGetterID AS goalGetterID, count(*) AS goals,
         count(*) FILTER (WHERE g.isPenalty) AS penalties
  FROM scorer_goals WHERE g.goalGetterID IS NOT NULL AND NOT coalesce(g.isOwnGoal, false) GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY leagueShortcut, leagueSeason ORDER BY goals DESC) AS INTEGER) AS rank
FROM per_player QUALIFY rank <= 10
"""

HAT_TRICKS_SQL = SURVIVORS_SQL + """
, match_goals AS (SELECT matchID, unnest(goals) AS g FROM counted)
SELECT matchID, g.goalGetterID AS goalGetterID, count(*) AS goals, min(g.matchMinute) AS firstMinute,
       max(g.matchMinute) AS lastMinute
FROM match_goals WHERE g.goalGetterID IS NOT NULL AND NOT coalesce(g.isOwnGoal, false)
GROUP BY ALL HAVING count(*) >= 3
"""

GOAL_TYPE_SUMMARY_SQL = SURVIVORS_SQL + """
SELECT league AS leagueShortcut, leagueSeason, count(*) AS matches, CAST(sum(ng) AS BIGINT) AS goals,
       CAST(sum(len(list_filter(coalesce(goals, []), lambda g: coalesce(g.isPenalty, false)))) AS BIGINT) AS penalties,
       CAST(sum(len(list_filter(coalesce(goals, []), lambda g: coalesce(g.isOwnGoal, false)))) AS BIGINT) AS ownGoals,
       CAST(sum(len(list_filter(coalesce(goals, []), lambda g: coalesce(g.isOvertime, false)))) AS BIGINT) AS overtimeGoals,
       sum(ng) / count(*) AS goalsPerMatch
FROM counted GROUP BY ALL
"""

WEEKDAY_SUMMARY_SQL = SURVIVORS_SQL + """
SELECT CAST(isodow(kickoff) AS INTEGER) AS weekday, count(*) AS matches, avg(finalTeam1 + finalTeam2) AS avgGoals,
       avg(CASE WHEN finalTeam1 > finalTeam2 THEN 1.0 ELSE 0.0 END) AS homeWinRate
FROM counted GROUP BY 1
"""

KICKOFF_SLOT_PROFILE_SQL = SURVIVORS_SQL + f"""
SELECT league AS leagueShortcut, CAST(hour({_parse('matchDateTime')}) AS INTEGER) AS hour, count(*) AS matches,
       avg(finalTeam1 + finalTeam2) AS avgGoals
FROM counted WHERE league IS NOT NULL AND {_parse('matchDateTime')} IS NOT NULL GROUP BY 1, 2
"""

MATCHDAY_CALENDAR_SQL = SURVIVORS_SQL + """
SELECT league AS leagueShortcut, leagueSeason, "group".groupOrderID AS matchday, count(*) AS matches,
       min(kickoff) AS firstKickoff, max(kickoff) AS lastKickoff,
       CAST(floor(date_diff('microsecond', min(kickoff), max(kickoff)) / 3600000000) AS INTEGER) AS spanHours
FROM scored WHERE league IS NOT NULL AND leagueSeason IS NOT NULL AND "group".groupOrderID IS NOT NULL GROUP BY 1, 2, 3
"""

ATTENDANCE_TREND_SQL = f"""
WITH a AS (SELECT teamID, leagueSeason, avgAttendance FROM ({ATTENDANCE_BY_TEAM_SQL}) WHERE avgAttendance IS NOT NULL),
b AS (SELECT *, lag(avgAttendance) OVER (PARTITION BY teamID ORDER BY leagueSeason) AS previousAvg FROM a)
SELECT *, avgAttendance - previousAvg AS change, (avgAttendance - previousAvg) / nullif(previousAvg, 0) AS changePct FROM b
"""

RESULT_FACTS_SQL = SURVIVORS_SQL + f"""
SELECT matchID, CAST(i AS INTEGER) AS position, r.resultID, r.resultTypeID, r.resultOrderID, {_clean('r.resultName')} AS resultName,
       r.pointsTeam1, r.pointsTeam2, r.resultTypeID = 2 AS isFinal
FROM (SELECT matchID, unnest(matchResults) AS r, generate_subscripts(matchResults, 1) - 1 AS i FROM scored)
"""

QUARANTINE_INVALID_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT matchID, lastUpdateDateTime,
         CASE WHEN matchID IS NULL THEN 'null_match_id' WHEN {_parse('matchDateTimeUTC')} IS NULL THEN 'bad_kickoff'
              WHEN team1.teamId IS NULL OR team2.teamId IS NULL THEN 'missing_team'
              WHEN team1.teamId = team2.teamId THEN 'same_team' END AS reason
  FROM match_feed) WHERE reason IS NOT NULL
"""

PARSE_MATCH_TIMES_SQL = f"""
SELECT DISTINCT field, raw, {_parse('raw')} AS parsed FROM (
  SELECT 'matchDateTime' AS field, matchDateTime AS raw FROM match_feed
  UNION ALL SELECT 'matchDateTimeUTC', matchDateTimeUTC FROM match_feed
  UNION ALL SELECT 'lastUpdateDateTime', lastUpdateDateTime FROM match_feed) WHERE raw IS NOT NULL
"""

STALE_UNFINISHED_MATCHES_SQL = SURVIVORS_SQL + """
SELECT matchID, league AS leagueShortcut, leagueSeason, kickoff, lastUpdate,
       CAST(floor(date_diff('microsecond', kickoff, TIMESTAMP '2024-07-01') / 86400000000) AS INTEGER) AS daysSinceKickoff
FROM scored WHERE matchIsFinished IS NOT TRUE AND kickoff < TIMESTAMP '2024-07-01' - INTERVAL 3 DAY
"""

_RESPONSES = """
WITH c AS (
  SELECT *, CASE WHEN httpStatus = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
                 THEN json_array_length(body) END AS n FROM api_responses
)
"""

USABLE_FETCH_PER_SEASON_SQL = _RESPONSES + """
SELECT leagueShortcut, leagueSeason, count(*) AS attempts, count(*) FILTER (WHERE n IS NULL) AS failures,
       arg_max(requestId, (requestedAt, requestId)) FILTER (WHERE n > 0) AS usableRequestId,
       CAST(arg_max(n, (requestedAt, requestId)) FILTER (WHERE n > 0) AS INTEGER) AS matches, max(requestedAt) AS lastAttemptAt
FROM c GROUP BY 1, 2
"""

MISSING_SEASON_FETCHES_SQL = _RESPONSES + """
SELECT leagueId, s.leagueShortcut, s.leagueSeason, count(c.requestId) AS attempts
FROM league_seasons s LEFT JOIN c ON c.leagueShortcut = s.leagueShortcut AND c.leagueSeason = s.leagueSeason
WHERE s.leagueShortcut IN (SELECT leagueShortcut FROM api_responses)
GROUP BY 1, 2, 3 HAVING count(c.n) = 0
"""

MATCH_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT matchID, to_json(f) AS j, {_parse('lastUpdateDateTime')} AS u, matchIsFinished, matchResults FROM match_feed f WHERE matchID IS NOT NULL),
finals AS (
  SELECT matchID, count(DISTINCT (r.pointsTeam1, r.pointsTeam2)) AS n FROM (SELECT matchID, unnest(matchResults) AS r FROM v)
  WHERE r.resultTypeID = 2 AND r.pointsTeam1 IS NOT NULL AND r.pointsTeam2 IS NOT NULL GROUP BY 1
)
SELECT matchID, count(*) AS "rows", count(DISTINCT j) AS versions, min(u) AS firstUpdate, max(u) AS lastUpdate,
       count(DISTINCT j) FILTER (WHERE matchIsFinished) AS finishedVersions, coalesce(any_value(n), 0) AS finalScores
FROM v LEFT JOIN finals USING (matchID) GROUP BY 1
"""

LATE_SCORE_CORRECTIONS_SQL = SURVIVORS_SQL + """
, results AS (
  SELECT matchID, kickoff, lastUpdate, ng, nr, j,
         list_sort(list_transform(list_filter(matchResults, lambda r: r.resultTypeID = 2),
                                  lambda r: {'o': r.resultOrderID, 'p1': r.pointsTeam1, 'p2': r.pointsTeam2}), 'ASC', 'NULLS LAST')[1] AS f
  FROM versions
), late AS (
  SELECT matchID, kickoff, lastUpdate, fin FROM scored WHERE fin IS NOT NULL AND lastUpdate > kickoff + INTERVAL 7 DAY
), previous AS (
  SELECT l.*, r.f FROM late l JOIN results r ON r.matchID = l.matchID AND r.lastUpdate < l.lastUpdate AND r.f IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.matchID ORDER BY r.lastUpdate DESC, ng DESC, nr DESC, j DESC) = 1
)
SELECT matchID, kickoff, lastUpdate AS correctedAt, f.p1 AS previousTeam1, f.p2 AS previousTeam2, fin.p1 AS finalTeam1, fin.p2 AS finalTeam2
FROM previous WHERE f.p1 IS DISTINCT FROM fin.p1 OR f.p2 IS DISTINCT FROM fin.p2
"""

LIVE_VS_FEED_RECONCILIATION_SQL = SURVIVORS_SQL + f"""
, live AS ({STREAM_LIVE_SCORES_SQL})
SELECT s.matchID, coalesce(a.goals, 0) AS liveTeam1, coalesce(b.goals, 0) AS liveTeam2, finalTeam1, finalTeam2
FROM scored s LEFT JOIN live a ON a.matchID = s.matchID AND a.teamId = s.team1.teamId
              LEFT JOIN live b ON b.matchID = s.matchID AND b.teamId = s.team2.teamId
WHERE finalTeam1 IS NOT NULL AND finalTeam2 IS NOT NULL AND team1.teamId <> team2.teamId
  AND s.matchID IN (SELECT matchID FROM live_events)
  AND (coalesce(a.goals, 0) <> finalTeam1 OR coalesce(b.goals, 0) <> finalTeam2)
"""

# Matches of model tables: a season and two different known teams; each match has two rows.
MATCH_SEQUENCES_SQL = SURVIVORS_SQL + """
, model AS (
  SELECT * FROM team_rows WHERE teamID <> opponentID AND leagueSeason IS NOT NULL
), earlier AS (
  SELECT m.matchID, m.isHome, e.matchDateTimeUTC AS t, e.matchID AS other,
         CAST([e.gf, e.ga, e.pts, CAST(e.isHome AS INTEGER),
               floor(date_diff('microsecond', e.matchDateTimeUTC, m.matchDateTimeUTC) / 86400000000), 1] AS DOUBLE[]) AS step
  FROM model m JOIN model e ON e.teamID = m.teamID AND e.matchDateTimeUTC < m.matchDateTimeUTC
  QUALIFY row_number() OVER (PARTITION BY m.matchID, m.isHome ORDER BY e.matchDateTimeUTC DESC, e.matchID DESC) <= 10
), steps AS (
  SELECT matchID, isHome, list(step ORDER BY t, other) AS known FROM earlier GROUP BY ALL
), sequences AS (
  SELECT m.*, list_concat(list_transform(range(10 - coalesce(len(known), 0)), lambda i: CAST([0, 0, 0, 0, 0, 0] AS DOUBLE[])), coalesce(known, [])) AS s
  FROM model m LEFT JOIN steps USING (matchID, isHome)
)
SELECT h.matchID, CASE WHEN h.leagueSeason <= 2019 THEN 'train' ELSE 'test' END AS split,
       h.s AS homeSequence, a.s AS awaySequence, h.outcome AS label
FROM sequences h JOIN sequences a ON a.matchID = h.matchID AND h.isHome AND NOT a.isHome
"""

PREMATCH_FEATURES_SQL = SURVIVORS_SQL + """
, form AS (
  SELECT t.*, s.leagueId, avg(pts) OVER w AS form, avg(gf) OVER w AS attack, avg(ga) OVER w AS defence
  FROM team_rows t JOIN (SELECT matchID, leagueId FROM counted) s USING (matchID) WHERE teamID IS NOT NULL
  WINDOW w AS (PARTITION BY teamID ORDER BY matchDateTimeUTC, t.matchID, isHome ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), model AS (
  SELECT * FROM form WHERE teamID <> opponentID AND leagueSeason IS NOT NULL
), known AS (
  SELECT m.matchID, m.isHome, max(e.matchDateTimeUTC) AS latest, avg(e.pts) FILTER (WHERE e.leagueId = m.leagueId) AS seasonPoints,
         count(*) FILTER (WHERE e.opponentID = m.opponentID) AS meetings,
         avg(e.pts) FILTER (WHERE e.opponentID = m.opponentID) AS meetingPoints
  FROM model m JOIN model e ON e.teamID = m.teamID AND e.matchDateTimeUTC < m.matchDateTimeUTC GROUP BY ALL
), sided AS (
  SELECT m.*, seasonPoints, coalesce(meetings, 0) AS meetings, meetingPoints,
         CAST(floor(date_diff('microsecond', latest, matchDateTimeUTC) / 86400000000) AS INTEGER) AS rest
  FROM model m LEFT JOIN known USING (matchID, isHome)
), features AS (
  SELECT h.matchID, h.leagueSeason, CASE WHEN h.leagueSeason <= 2019 THEN 'train' ELSE 'test' END AS split,
         h.form AS homeForm, h.attack AS homeAttack, h.defence AS homeDefence,
         a.form AS awayForm, a.attack AS awayAttack, a.defence AS awayDefence,
         h.rest AS homeRestDays, a.rest AS awayRestDays, h.seasonPoints AS homeSeasonPoints, a.seasonPoints AS awaySeasonPoints,
         h.meetings, h.meetingPoints, h.outcome AS label
  FROM sided h JOIN sided a ON a.matchID = h.matchID AND h.isHome AND NOT a.isHome
)
SELECT * EXCLUDE (leagueSeason) FROM features
"""

FEATURE_DRIFT_REPORT_SQL = PREMATCH_FEATURES_SQL.replace("SELECT * EXCLUDE (leagueSeason) FROM features", "") + """
, numbers AS (
  SELECT split, leagueSeason, CAST(COLUMNS(* EXCLUDE (matchID, split, leagueSeason, label)) AS DOUBLE) FROM features
), long AS (
  SELECT feature, split, leagueSeason, round(x, 9) AS x
  FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (
    homeForm, homeAttack, homeDefence, awayForm, awayAttack, awayDefence, homeRestDays, awayRestDays,
    homeSeasonPoints, awaySeasonPoints, meetings, meetingPoints))
), points AS (
  SELECT DISTINCT feature, x AS point FROM long WHERE x IS NOT NULL
), training AS (
  SELECT feature, point, count(*) FILTER (WHERE x <= point) / nullif(count(x), 0) AS share
  FROM points JOIN long USING (feature) WHERE split = 'train' GROUP BY ALL
), season AS (
  SELECT feature, leagueSeason, point, count(*) FILTER (WHERE x <= point) / nullif(count(x), 0) AS share
  FROM points JOIN long USING (feature) WHERE split = 'test' GROUP BY ALL
), distances AS (
  SELECT feature, s.leagueSeason, max(abs(s.share - t.share)) AS distance
  FROM season s JOIN training t USING (feature, point) GROUP BY ALL
), trained AS (
  SELECT feature, avg(CAST(x IS NULL AS INTEGER)) AS trainNullShare FROM long WHERE split = 'train' GROUP BY ALL
)
SELECT feature, leagueSeason, count(*) AS matches, avg(CAST(x IS NULL AS INTEGER)) AS nullShare,
       any_value(trainNullShare) AS trainNullShare, any_value(distance) AS distance
FROM long LEFT JOIN distances USING (feature, leagueSeason) LEFT JOIN trained USING (feature)
WHERE split = 'test' GROUP BY feature, leagueSeason
"""

LIVE_WIN_PROBABILITY_SQL = SURVIVORS_SQL + """
, reports AS (
  SELECT e.matchID, eventId, eventType, matchMinute AS reported, e.teamId = s.team1.teamId AS home
  FROM live_events e JOIN scored s ON s.matchID = e.matchID AND s.team1.teamId <> s.team2.teamId AND e.teamId IN (s.team1.teamId, s.team2.teamId)
  WHERE eventType IN ('goal', 'goal_cancelled')
), leads AS (
  SELECT m.matchID, m.minute,
         count(DISTINCT eventId) FILTER (WHERE home AND eventType = 'goal') - count(DISTINCT eventId) FILTER (WHERE home AND eventType <> 'goal')
         - count(DISTINCT eventId) FILTER (WHERE NOT home AND eventType = 'goal') + count(DISTINCT eventId) FILTER (WHERE NOT home AND eventType <> 'goal') AS lead
  FROM (SELECT DISTINCT matchID, reported AS minute FROM reports) m JOIN reports r ON r.matchID = m.matchID AND r.reported <= m.minute
  GROUP BY ALL
), elements AS (
  SELECT matchID, unnest(goals) AS g FROM counted
), numbered AS (
  SELECT matchID, g.matchMinute AS scoredAt, g.scoreTeam1 AS s1, g.scoreTeam2 AS s2,
         row_number() OVER w AS k, lag(g.scoreTeam1) OVER w AS p1, lag(g.scoreTeam2) OVER w AS p2
  FROM elements WINDOW w AS (PARTITION BY matchID ORDER BY g.scoreTeam1 + g.scoreTeam2 NULLS LAST, g.matchMinute NULLS LAST, g.goalID NULLS LAST)
), credited AS (
  SELECT matchID, scoredAt, CASE WHEN s1 = CASE WHEN k = 1 THEN 0 ELSE p1 END + 1 THEN 1
                                 WHEN s2 = CASE WHEN k = 1 THEN 0 ELSE p2 END + 1 THEN -1 ELSE 0 END AS side
  FROM numbered
), history AS (
  SELECT c.matchID, sign(finalTeam1 - finalTeam2) AS outcome
  FROM counted c LEFT JOIN credited g USING (matchID)
  WHERE matchID NOT IN (SELECT matchID FROM live_events)
  GROUP BY c.matchID, finalTeam1, finalTeam2
  HAVING count(*) FILTER (WHERE side = 1) = finalTeam1 AND count(*) FILTER (WHERE side = -1) = finalTeam2
     AND count(side) = count(scoredAt)
), stood AS (
  SELECT minute, h.matchID, outcome, coalesce(sum(side) FILTER (WHERE scoredAt <= minute), 0) AS lead
  FROM (SELECT DISTINCT minute FROM leads) CROSS JOIN history h LEFT JOIN credited g ON g.matchID = h.matchID
  GROUP BY ALL
), shares AS (
  SELECT minute, lead, count(*) AS n, avg(CAST(outcome = 1 AS INTEGER)) AS home, avg(CAST(outcome = 0 AS INTEGER)) AS draw,
         avg(CAST(outcome = -1 AS INTEGER)) AS away
  FROM stood GROUP BY ALL
)
SELECT matchID, minute, lead, coalesce(n, 0) AS comparable, home AS pHome, draw AS pDraw, away AS pAway
FROM leads LEFT JOIN shares USING (minute, lead)
"""

ORACLE_SQL: dict[str, str] = {
    "top_scorers": TOP_SCORERS_SQL,
    "hat_tricks": HAT_TRICKS_SQL,
    "goal_type_summary": GOAL_TYPE_SUMMARY_SQL,
    "silver_matches": SILVER_MATCHES_SQL,
    "team_season_summary": TEAM_SEASON_SUMMARY_SQL,
    "final_score": FINAL_SCORE_SQL,
    "match_team_stats_corrected": MATCH_TEAM_STATS_CORRECTED_SQL,
    "league_season_summary": LEAGUE_SEASON_SUMMARY_SQL,
    "league_standings": LEAGUE_STANDINGS_SQL,
    "head_to_head_summary": HEAD_TO_HEAD_SUMMARY_SQL,
    "home_advantage_by_season": HOME_ADVANTAGE_BY_SEASON_SQL,
    "attendance_by_team": ATTENDANCE_BY_TEAM_SQL,
    "season_completion": SEASON_COMPLETION_SQL,
    "data_quality_scorecard": DATA_QUALITY_SCORECARD_SQL,
    "catalog_reconciliation": CATALOG_RECONCILIATION_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "stream_live_scores": STREAM_LIVE_SCORES_SQL,
    "live_match_status": LIVE_MATCH_STATUS_SQL,
    "event_arrival_windows": EVENT_ARRIVAL_WINDOWS_SQL,
    "fetch_reliability": FETCH_RELIABILITY_SQL,
    "weekday_summary": WEEKDAY_SUMMARY_SQL,
    "kickoff_slot_profile": KICKOFF_SLOT_PROFILE_SQL,
    "matchday_calendar": MATCHDAY_CALENDAR_SQL,
    "attendance_trend": ATTENDANCE_TREND_SQL,
    "result_facts": RESULT_FACTS_SQL,
    "quarantine_invalid_records": QUARANTINE_INVALID_RECORDS_SQL,
    "parse_match_times": PARSE_MATCH_TIMES_SQL,
    "stale_unfinished_matches": STALE_UNFINISHED_MATCHES_SQL,
    "usable_fetch_per_season": USABLE_FETCH_PER_SEASON_SQL,
    "missing_season_fetches": MISSING_SEASON_FETCHES_SQL,
    "match_version_history": MATCH_VERSION_HISTORY_SQL,
    "late_score_corrections": LATE_SCORE_CORRECTIONS_SQL,
    "live_vs_feed_reconciliation": LIVE_VS_FEED_RECONCILIATION_SQL,
    "match_sequences": MATCH_SEQUENCES_SQL,
    "prematch_features": PREMATCH_FEATURES_SQL,
    "feature_drift_report": FEATURE_DRIFT_REPORT_SQL,
    "live_win_probability": LIVE_WIN_PROBABILITY_SQL,
}
