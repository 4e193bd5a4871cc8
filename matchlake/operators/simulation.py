"""Champions forecast from the halfway point by playing out the rest of each season."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.standings import SEASON_KEYS
from matchlake.session import ensure_checkpoint_dir, ship_by_value

# With 20,000 seasons the standard error of a share is at most 0.0036.
SEASONS = 20_000
SEED = 11
_FORECAST_SCHEMA = "leagueShortcut string, leagueSeason bigint, teamID bigint, points bigint, expectedPoints double, titleShare double"


def _play_out(season: pd.DataFrame) -> pd.DataFrame:
    """The forecast of one league-season from its matches."""
    season = season.sort_values("matchID")
    teams, sides = np.unique(np.concatenate([season["home"], season["away"]]), return_inverse=True)
    home, away = np.split(sides, 2)
    played = season["isPlayed"].to_numpy(bool)
    win, draw = season["homeWin"].iloc[0], season["draw"].iloc[0]
    points = np.zeros(len(teams), np.int64)
    margin = season["margin"].to_numpy()[played]
    np.add.at(points, home[played], np.where(margin > 0, 3, margin == 0))
    np.add.at(points, away[played], np.where(margin < 0, 3, margin == 0))
    expected = points.astype(float)
    np.add.at(expected, home[~played], 3 * win + draw)
    np.add.at(expected, away[~played], 3 * (1 - win - draw) + draw)
    totals = np.repeat(points[:, None], SEASONS, axis=1)
    luck = np.random.default_rng(SEED)
    for h, a in zip(home[~played], away[~played]):
        drawn = luck.random(SEASONS)
        totals[h] += np.where(drawn < win, 3, drawn < win + draw)
        totals[a] += np.where(drawn >= win + draw, 3, drawn >= win)
    first = totals == totals.max(axis=0)
    return pd.DataFrame(
        {
            "leagueShortcut": season["leagueShortcut"].iloc[0],
            "leagueSeason": season["leagueSeason"].iloc[0],
            "teamID": teams,
            "points": points,
            "expectedPoints": expected,
            "titleShare": (first / first.sum(axis=0)).mean(axis=1),
        }
    )


def season_simulation(team_rows: DataFrame) -> DataFrame:
    """Points at half time of the season, expected final points and title chance of every team.

    Matches up to half the last matchday count as played.  The others end as a home win,
    draw or away win with the shares of these among all played matches; without any
    played match there is no forecast.  One task plays out one league-season.
    """
    ensure_checkpoint_dir(team_rows.sparkSession)
    ship_by_value(sys.modules[__name__])
    matches = team_rows.where(
        F.col("isHome")
        & (F.col("teamID") != F.col("opponentID"))
        & F.col("leagueShortcut").isNotNull()
        & F.col("leagueSeason").isNotNull()
        & F.col("matchday").isNotNull()
    )
    last = F.max("matchday").over(Window.partitionBy(*SEASON_KEYS))
    margin = F.col("goalsFor") - F.col("goalsAgainst")
    known = matches.select(
        *SEASON_KEYS,
        "matchID",
        F.col("teamID").alias("home"),
        F.col("opponentID").alias("away"),
        margin.alias("margin"),
        (2 * F.col("matchday") <= last).alias("isPlayed"),
        F.lit(1).alias("one"),
    ).checkpoint()
    shares = known.where("isPlayed").agg(
        F.avg((F.col("margin") > 0).cast("double")).alias("homeWin"), F.avg((F.col("margin") == 0).cast("double")).alias("draw")
    )
    # The shares are one row, joined on a constant.
    shares = shares.where(F.col("draw").isNotNull()).withColumn("one", F.lit(1))
    return known.join(F.broadcast(shares), "one").groupBy(*SEASON_KEYS).applyInPandas(_play_out, _FORECAST_SCHEMA)
