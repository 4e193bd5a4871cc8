"""Predictive models on team form: outcome probabilities, expected goals, style clusters.

Features of a match use only earlier matches: rolling means of each side's
previous matches (the current one excluded).  Models are Spark ML estimators,
trained and applied as distributed jobs; seasons up to ``TRAIN_LAST_SEASON``
train, later seasons are predicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import ensure_checkpoint_dir
from matchlake.streaming.changelog import work_dir

TRAIN_LAST_SEASON = 2019
FORM_WINDOWS = (5, 20, None)


def form_features(team_rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per match with both sides' form compared, and the feature names.

    Form is the mean points, goal difference and goals over a team's last matches before this
    one, for each length in ``FORM_WINDOWS`` (None takes all).  All lengths share one sort per
    team, and one grouping per match pairs the sides.
    """
    known = F.col("teamID").isNotNull()
    order = [F.col("matchDateTimeUTC").asc(), F.col("matchID").asc(), F.col("isHome").asc()]
    forms, names = [], []
    for n in FORM_WINDOWS:
        start, tag = (Window.unboundedPreceding, "all") if n is None else (-n, str(n))
        earlier = Window.partitionBy("teamID").orderBy(*order).rowsBetween(start, -1)
        for short, column in (("pts", "points"), ("gd", "goalDifference"), ("gf", "goalsFor")):
            forms.append(F.when(known, F.avg(column).over(earlier)).alias(f"{short}{tag}"))
            names.append(f"{short}{tag}")
    outcome = F.when(F.col("matchOutcome") == "win", 0.0).when(F.col("matchOutcome") == "draw", 1.0).otherwise(2.0)
    goals = F.col("totalGoals").cast("double").alias("goals")
    rows = team_rows.select("matchID", "isHome", F.col("leagueSeason"), outcome.alias("label"), goals, *forms)
    side = F.struct("leagueSeason", "label", "goals", *names)
    matches = rows.groupBy("matchID").agg(
        F.max(F.when(F.col("isHome"), side)).alias("home"), F.max(F.when(~F.col("isHome"), side)).alias("away")
    )
    # Goals of both sides add up; points and differences are compared.
    compared = [
        (F.col(f"home.{c}") + F.col(f"away.{c}") if c.startswith("gf") else F.col(f"home.{c}") - F.col(f"away.{c}")).alias(c)
        for c in names
    ]
    return matches.where("home is not null").select("matchID", "home.leagueSeason", "home.label", "home.goals", *compared), names


def _prepared(team_rows: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Training and prediction rows with a ``features`` vector, from one stored feature table; None without training rows."""
    from pyspark.ml.feature import Imputer, VectorAssembler

    data, names = form_features(team_rows)
    path = f"{work_dir(team_rows.sparkSession, 'form-features')}/features"
    data.write.parquet(path)
    data = team_rows.sparkSession.read.schema(data.schema).parquet(path)
    train = data.where(F.col("leagueSeason") <= TRAIN_LAST_SEASON)
    test = data.where(F.col("leagueSeason") > TRAIN_LAST_SEASON)
    if train.isEmpty():
        return None
    # A form that no training row has would leave the imputer without a mean.
    known = train.agg(*(F.count(n).alias(n) for n in names)).first()
    names = [n for n in names if known[n]] or names[:1]
    train, test = (df.fillna(0.0, names) if not known[names[0]] else df for df in (train, test))
    imputer = Imputer(inputCols=names, outputCols=[f"{n}_i" for n in names], strategy="mean").fit(train)
    assembler = VectorAssembler(inputCols=[f"{n}_i" for n in names], outputCol="features")
    return assembler.transform(imputer.transform(train)), assembler.transform(imputer.transform(test))


def outcome_prediction(team_rows: DataFrame) -> DataFrame:
    """Home win, draw and away win probabilities of later matches from both sides' form.

    A multinomial logistic regression on rolling form, trained on earlier seasons.
    Without matches in those seasons there is nothing to learn from, and no row comes back.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    prepared = _prepared(team_rows)
    if prepared is None:
        return team_rows.sparkSession.createDataFrame([], "matchID bigint, pHome double, pDraw double, pAway double")
    train, test = prepared
    model = LogisticRegression(family="multinomial", regParam=0.2, maxIter=100, labelCol="label").fit(train)
    p = vector_to_array(F.col("probability"))
    predicted = model.transform(test)
    total = p[0] + p[1] + p[2]
    return predicted.select(
        "matchID", (p[0] / total).alias("pHome"), (p[1] / total).alias("pDraw"), (p[2] / total).alias("pAway")
    )


def total_goals_forecast(team_rows: DataFrame) -> DataFrame:
    """Expected total goals of later matches from both sides' scoring form (Poisson regression)."""
    from pyspark.ml.regression import GeneralizedLinearRegression

    prepared = _prepared(team_rows)
    if prepared is None:
        return team_rows.sparkSession.createDataFrame([], "matchID bigint, expectedGoals double")
    train, test = prepared
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="goals", regParam=0.01, maxIter=50
    ).fit(train)
    return model.transform(test).select("matchID", F.col("prediction").alias("expectedGoals"))


def team_style_clusters(team_rows: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster team-seasons by scoring, conceding, results and home/away balance (k-means).

    The profiles are stored once, as scaling, fitting and labelling each read them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = team_rows.where(
        F.col("teamID").isNotNull() & F.col("leagueShortcut").isNotNull() & F.col("leagueSeason").isNotNull()
    )
    home = F.col("isHome")
    profile = rows.groupBy("teamID", "leagueShortcut", "leagueSeason").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("goalsFor").alias("goalsForPerMatch"),
        F.avg("goalsAgainst").alias("goalsAgainstPerMatch"),
        F.avg(F.when(F.col("matchOutcome") == "win", 1.0).otherwise(0.0)).alias("winShare"),
        F.avg(F.when(F.col("matchOutcome") == "draw", 1.0).otherwise(0.0)).alias("drawShare"),
        F.coalesce(F.avg(F.when(home, F.col("points"))), F.lit(0.0)).alias("homePointsPerMatch"),
        F.coalesce(F.avg(F.when(~home, F.col("points"))), F.lit(0.0)).alias("awayPointsPerMatch"),
    )
    ensure_checkpoint_dir(team_rows.sparkSession)
    profile = profile.checkpoint()
    cols = ["goalsForPerMatch", "goalsAgainstPerMatch", "winShare", "drawShare", "homePointsPerMatch", "awayPointsPerMatch"]
    if profile.isEmpty():
        return profile.select("teamID", "leagueShortcut", "leagueSeason", F.lit(0).alias("cluster"), "matches", *cols)
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(profile)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "teamID", "leagueShortcut", "leagueSeason", F.col("cluster").cast("int").alias("cluster"), "matches", *cols
    )
