"""API fetches: which responses are usable, landing them as raw lines, and fetch reports.

A response is usable when its HTTP status is 200 and its body is a JSON array
with at least one element.  Bodies are parsed once per row with
``from_json(body, 'array<string>')``, which yields every element as its own
compact JSON text with all fields kept, so a bad body never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.schema import MATCH_SCHEMA

SEASON_KEYS = ["leagueShortcut", "leagueSeason"]

# JSON value types that fit each Spark type of the match record.
_FITTING_TYPE_PREFIX = {"bigint": "BIGINT", "string": "STRING", "boolean": "BOOLEAN", "struct": "OBJECT", "array": "ARRAY"}


def body_elements(body: Column) -> Column:
    """The elements of a JSON array body as JSON texts; null if the whole body is not one JSON array."""
    # The parser stops at the end of the first value; inside brackets, text after it is an error or a second value.
    whole = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    return F.when(whole, F.from_json(body, "array<string>"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``elements`` (parsed body of 200 responses), ``usable`` and ``problem``.

    ``problem`` is ``http_error`` (status not 200), ``unparsable`` (null body,
    invalid JSON, not an array), ``empty`` (an array without elements) or null.
    """
    ok = F.col("httpStatus") == 200
    parsed = responses.withColumn("elements", F.when(ok, body_elements(F.col("body"))))
    problem = (
        F.when(~ok, F.lit("http_error"))
        .when(F.col("elements").isNull(), F.lit("unparsable"))
        .when(F.size("elements") == 0, F.lit("empty"))
    )
    return parsed.withColumn("problem", problem).withColumn("usable", F.col("problem").isNull())


def chosen_responses(classified: DataFrame) -> DataFrame:
    """The usable response of each league-season: latest ``requestedAt``, then greatest ``requestId``.

    One row per league-season with ``requestedAt``, ``requestId`` and ``elements``; a grouped
    ``max`` that is combined map-side.
    """
    best = (
        classified.where("usable")
        .groupBy(*SEASON_KEYS)
        .agg(F.max(F.struct("requestedAt", "requestId", "elements")).alias("best"))
    )
    return best.select(*SEASON_KEYS, "best.*")


def raw_lines(responses: DataFrame) -> DataFrame:
    """One raw JSON line per match of each league-season's usable response."""
    return response_lines(chosen_responses(classify_responses(responses)))


def response_lines(chosen: DataFrame) -> DataFrame:
    """One raw JSON line per match of the chosen responses.

    Columns: ``league``, ``season``, ``requestId``, ``position`` (0-based index
    in the array), ``line`` (the element as compact JSON, unknown fields kept).
    """
    return chosen.select(
        F.col("leagueShortcut").alias("league"),
        F.col("leagueSeason").alias("season"),
        "requestId",
        F.posexplode("elements").alias("position", "line"),
    ).select("league", "season", "requestId", F.col("position").cast("int").alias("position"), "line")


def _with_any_text(data_type: T.DataType) -> T.DataType:
    """The type with every text field replaced by a variant, which remembers its JSON type."""
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _with_any_text(f.dataType)) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_with_any_text(data_type.elementType))
    return T.VariantType() if isinstance(data_type, T.StringType) else data_type


def _only_real_text(value: Column, data_type: T.DataType) -> Column:
    """The value in its own type, where text fields keep JSON strings and nothing else."""
    if isinstance(data_type, T.StructType):
        fields = [_only_real_text(value.getField(f.name), f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, T.ArrayType):
        return F.transform(value, lambda x: _only_real_text(x, data_type.elementType))
    if isinstance(data_type, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    return value


def parse_match_lines(lines: DataFrame, keep: tuple[str, ...] = ("league", "season", "position")) -> DataFrame:
    """Parse raw lines with the fixed 17-column match schema, permissively.

    Unknown fields are ignored, missing ones are null, and a field whose JSON
    value does not fit its type is null while the rest of the row survives.
    """
    parsed = lines.select(*keep, F.from_json("line", _with_any_text(MATCH_SCHEMA)).alias("r"))
    fields = [_only_real_text(F.col("r").getField(f.name), f.dataType).alias(f.name) for f in MATCH_SCHEMA.fields]
    return parsed.select(*keep, *fields)


def bronze_from_responses(responses: DataFrame) -> DataFrame:
    """Bronze rows (league, season, position and the 17 record columns) from API responses."""
    return parse_match_lines(raw_lines(responses))


def fetch_error_report(responses: DataFrame) -> DataFrame:
    """Every fetch whose response cannot be landed, with the kind of problem."""
    return classify_responses(responses).where(~F.col("usable")).select(
        "requestId", "leagueShortcut", "leagueSeason", "requestedAt", "httpStatus", "problem"
    )


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Per league: requests, successes, HTTP errors, empty and unparsable bodies, usable seasons."""
    c = classify_responses(responses)
    ok = F.col("httpStatus") == 200
    return c.groupBy("leagueShortcut").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("ok"),
        F.count_if(~ok).alias("httpErrors"),
        F.count_if(F.col("problem") == "empty").alias("emptyBodies"),
        F.count_if(F.col("problem") == "unparsable").alias("unparsable"),
        F.count_distinct(F.when(F.col("usable"), F.col("leagueSeason"))).alias("seasonsUsable"),
        F.count_distinct("leagueSeason").alias("seasonsRequested"),
    )


def usable_fetch_per_season(responses: DataFrame) -> DataFrame:
    """Per league-season: attempts, failures, the response used and its number of matches."""
    c = classify_responses(responses)
    agg = c.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("usable")).alias("failures"),
        F.max(
            F.when(F.col("usable"), F.struct("requestedAt", "requestId", F.size("elements").alias("n")))
        ).alias("best"),
        F.max("requestedAt").alias("lastAttemptAt"),
    )
    return agg.select(
        *SEASON_KEYS,
        "attempts",
        "failures",
        F.col("best.requestId").alias("usableRequestId"),
        F.col("best.n").cast("int").alias("matches"),
        "lastAttemptAt",
    )


def missing_season_fetches(catalogue: DataFrame, responses: DataFrame) -> DataFrame:
    """Catalogued league-seasons of fetched leagues that still lack a usable response."""
    c = classify_responses(responses)
    per_season = c.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("usable").cast("int")).alias("anyUsable")
    )
    leagues = responses.select("leagueShortcut").distinct()
    wanted = catalogue.join(leagues, "leagueShortcut", "left_semi")
    joined = wanted.join(per_season, SEASON_KEYS, "left")
    return joined.where(F.coalesce(F.col("anyUsable"), F.lit(0)) == 0).select(
        "leagueId",
        "leagueShortcut",
        "leagueSeason",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def _json_kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.LongType):
        return "bigint"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    if isinstance(data_type, T.StructType):
        return "struct"
    if isinstance(data_type, T.ArrayType):
        return "array"
    return "string"


def _fits(field_type: str, json_type: Column) -> Column:
    return json_type.startswith(_FITTING_TYPE_PREFIX[field_type])


def schema_drift_report(responses: DataFrame) -> DataFrame:
    """Unknown, missing and mistyped top-level fields over the records of parsable 200 bodies.

    Each element is parsed into a VARIANT, whose ``schema_of_variant`` tells the
    JSON type of every value.  Counts are grouped by field name; the one-row
    element total is joined back by broadcast.
    """
    c = classify_responses(responses).where((F.col("httpStatus") == 200) & F.col("elements").isNotNull())
    values = c.select(F.explode("elements").alias("line")).select(F.try_parse_json("line").alias("v"))
    objects = values.where(F.schema_of_variant("v").startswith("OBJECT"))
    total = objects.agg(F.count(F.lit(1)).alias("elements"))
    pairs = objects.select(F.explode(F.variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    known_types = {f.name: _json_kind(f.dataType) for f in MATCH_SCHEMA.fields}
    type_name = F.schema_of_variant("value")
    fits = F.lit(True)
    for name, t in known_types.items():
        fits = F.when(F.col("field") == name, _fits(t, type_name)).otherwise(fits)
    mistyped = F.col("field").isin(*known_types) & ~F.is_variant_null("value") & ~fits
    counted = pairs.groupBy("field").agg(F.count(F.lit(1)).alias("present"), F.count_if(mistyped).alias("mistyped"))
    spark = responses.sparkSession
    known = spark.createDataFrame([(n,) for n in known_types], "field string")
    fields = counted.join(known, "field", "full_outer")
    # The element total is one row: joined on a constant key, it is broadcast.
    fields = fields.withColumn("__one", F.lit(1))
    return fields.join(F.broadcast(total.withColumn("__one", F.lit(1))), "__one").select(
        "field",
        F.col("field").isin(*known_types).alias("known"),
        "elements",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        (F.col("elements") - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing"),
        F.coalesce("mistyped", F.lit(0)).cast("bigint").alias("mistyped"),
    )
