"""Training features of matches: only what was known before each kick-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.times import whole_units_between
from matchlake.operators.standings import with_previous_means

SEQUENCE_STEPS = 10
STEP_VALUES = 6
LAST_TRAINING_SEASON = 2019


def _earlier(*keys: str) -> WindowSpec:
    """Rows of the same keys with a strictly earlier kick-off."""
    return Window.partitionBy(*keys).orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)


def _model_rows(team_rows: DataFrame) -> DataFrame:
    """Both sides of every match that has a season and two different known teams, with the kick-off in microseconds."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    rows = team_rows.where((F.col("teamID") != F.col("opponentID")) & F.col("leagueSeason").isNotNull())
    return rows.withColumn("moment", F.timestamp_diff("MICROSECOND", epoch, F.col("matchDateTimeUTC")))


def _split(last_training_season: int) -> Column:
    return F.when(F.max("leagueSeason") <= last_training_season, F.lit("train")).otherwise(F.lit("test")).alias("split")


def season_features(team_rows: DataFrame, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """One row per match: form, rest, season points and earlier meetings of both teams, with label, split and season.

    Matches that kick off together never see each other's results, except in the form
    means, which go by match id there.  Every window holds the matches of one team.
    """
    rows = _model_rows(with_previous_means(team_rows))
    previous = F.max("matchDateTimeUTC").over(_earlier("teamID"))
    rows = rows.withColumns(
        {
            "restDays": whole_units_between(previous, F.col("matchDateTimeUTC"), "DAY").cast("int"),
            "seasonPoints": F.when(F.col("leagueId").isNotNull(), F.avg("points").over(_earlier("teamID", "leagueId"))),
            "meetings": F.count(F.lit(1)).over(_earlier("teamID", "opponentID")),
            "meetingPoints": F.avg("points").over(_earlier("teamID", "opponentID")),
        }
    )

    def side(home: bool, column: str) -> Column:
        return F.max(F.when(F.col("isHome") == home, F.col(column)))

    def both_sides(prefix: str, home: bool) -> list[Column]:
        named = {"Form": "avgPoints", "Attack": "avgGoalsFor", "Defence": "avgGoalsAgainst"}
        return [side(home, column).alias(prefix + name) for name, column in named.items()]

    return rows.groupBy("matchID").agg(
        F.max("leagueSeason").alias("leagueSeason"),
        _split(last_training_season),
        *both_sides("home", True),
        *both_sides("away", False),
        side(True, "restDays").alias("homeRestDays"),
        side(False, "restDays").alias("awayRestDays"),
        side(True, "seasonPoints").alias("homeSeasonPoints"),
        side(False, "seasonPoints").alias("awaySeasonPoints"),
        side(True, "meetings").alias("meetings"),
        side(True, "meetingPoints").alias("meetingPoints"),
        side(True, "matchOutcome").alias("label"),
    )


def prematch_features(team_rows: DataFrame, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """The training table of match models: :func:`season_features` without the season."""
    return season_features(team_rows, last_training_season).drop("leagueSeason")


def _newest(values: Column, count: int) -> Column:
    """The last ``count`` elements of an array, or all of a shorter one."""
    return F.slice(values, F.greatest(F.size(values) - (count - 1), F.lit(1)), F.lit(count))


def match_sequences(
    team_rows: DataFrame, steps: int = SEQUENCE_STEPS, last_training_season: int = LAST_TRAINING_SEASON
) -> DataFrame:
    """One row per match: the latest earlier matches of both teams as sequences of ``steps`` steps, with label and split.

    A step holds goals for and against, points, 1 at home, whole days until this match, and 1.
    Steps of zeros fill the front.  A team's matches that kick off together share one window
    row, so they never see each other's results, and no window frame holds more than ``steps`` of them.
    """
    step = F.struct("matchID", "moment", "goalsFor", "goalsAgainst", "points", F.col("isHome").cast("int").alias("home"))
    rows = F.struct("matchID", "isHome", "leagueSeason", "matchOutcome")
    moments = _model_rows(team_rows).groupBy("teamID", "moment").agg(
        F.collect_list(rows).alias("rows"), _newest(F.array_sort(F.collect_list(step)), steps).alias("played")
    )
    before = Window.partitionBy("teamID").orderBy("moment").rowsBetween(-steps, -1)
    recent = moments.withColumn("recent", _newest(F.flatten(F.collect_list("played").over(before)), steps))

    def numbers(m: Column) -> Column:
        days = F.floor((F.col("moment") - m["moment"]) / F.lit(86_400_000_000))
        values = [m["goalsFor"], m["goalsAgainst"], m["points"], m["home"], days, F.lit(1)]
        return F.array(*[v.cast("double") for v in values])

    filling = F.array_repeat(F.array(*[F.lit(0.0)] * STEP_VALUES), F.lit(steps) - F.size("recent"))
    sides = recent.select(F.concat(filling, F.transform("recent", numbers)).alias("sequence"), F.inline("rows"))
    return sides.groupBy("matchID").agg(
        _split(last_training_season),
        F.max(F.when(F.col("isHome"), F.col("sequence"))).alias("homeSequence"),
        F.max(F.when(~F.col("isHome"), F.col("sequence"))).alias("awaySequence"),
        F.max(F.when(F.col("isHome"), F.col("matchOutcome"))).alias("label"),
    )
