"""Whether the features of a new season are still distributed like the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_FEATURES = [
    "homeForm",
    "homeAttack",
    "homeDefence",
    "awayForm",
    "awayAttack",
    "awayDefence",
    "homeRestDays",
    "awayRestDays",
    "homeSeasonPoints",
    "awaySeasonPoints",
    "meetings",
    "meetingPoints",
]
SAME_VALUE_DECIMALS = 9


def feature_drift_report(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature and test season: null shares, and the distance from the training values.

    ``rows`` are those of ``season_features``.  The distance is the greatest difference between
    the two cumulative distributions (Kolmogorov-Smirnov).  Between two values of the season
    its own share stands still, so the greatest difference lies at one of them or just below it.

    Equal values are counted before anything is sorted: the windows see the different values
    of a feature, not its rows.  Without test rows the result is empty; without training rows
    the training share and the distance are null.
    """
    season = F.when(F.col("split") == "test", F.col("leagueSeason")).alias("leagueSeason")
    long = rows.select(season, *[F.round(F.col(f).cast("double"), SAME_VALUE_DECIMALS).alias(f) for f in features])
    counts = long.unpivot("leagueSeason", list(features), "feature", "value").groupBy("feature", "leagueSeason", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    training = F.col("leagueSeason").isNull()
    counts = counts.withColumns(
        {"known": known, "trained": F.when(training, F.col("n")).otherwise(0), "trainedKnown": F.when(training, known).otherwise(0)}
    )
    of_feature, of_value = Window.partitionBy("feature"), Window.partitionBy("feature", "value")
    of_season = Window.partitionBy("feature", "leagueSeason")
    compared = counts.withColumns(
        {
            "trainedUpTo": F.sum("trainedKnown").over(of_feature.orderBy("value")),
            "trainedHere": F.sum("trainedKnown").over(of_value),
            "allTrained": F.sum("trained").over(of_feature),
            "allTrainedKnown": F.sum("trainedKnown").over(of_feature),
        }
    ).where(~training)
    compared = compared.withColumns(
        {"upTo": F.sum("known").over(of_season.orderBy("value")), "allKnown": F.sum("known").over(of_season)}
    )
    at_value = F.try_divide("upTo", "allKnown") - F.try_divide("trainedUpTo", "allTrainedKnown")
    below = F.try_divide(F.col("upTo") - F.col("known"), "allKnown") - F.try_divide(
        F.col("trainedUpTo") - F.col("trainedHere"), "allTrainedKnown"
    )
    return compared.groupBy("feature", "leagueSeason").agg(
        F.sum("n").alias("matches"),
        (F.sum(F.col("n") - F.col("known")) / F.sum("n")).alias("nullShare"),
        F.max(F.try_divide(F.col("allTrained") - F.col("allTrainedKnown"), "allTrained")).alias("trainNullShare"),
        F.max(F.greatest(F.abs(at_value), F.abs(below))).alias("distance"),
    )
