"""Acquire: weather-service replies to topic records.

``locations -> fetch -> validate -> retry -> new dt -> icon URL -> encode ->
publish``.  Replies are checked for every field the producer reads; a poll's
attempts are resolved under a budget of three tries; a successful reply gets
the request clock as its ``dt`` and a full image address for its first
condition's icon, with every other field kept as received.

JSON is edited as Spark VARIANT values, so unknown keys and exact numbers
survive and the work stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusline.functions.convert import clock_text
from nimbusline.operators.messages import is_json_object, raw_conditions
from nimbusline.schema import REQUIRED_PATHS
from nimbusline.session import prepare, run_dir
from nimbusline.sources.tables import API_RESPONSES, LOCATIONS, read_table
from nimbusline.sources.topic import publish

# The weather service's current-conditions address, and the image address
# around an icon code.
SERVICE_URL = "http://api.openweathermap.org/data/2.5/weather"
ICON_URL_PREFIX = "https://openweathermap.org/img/wn/"
ICON_URL_SUFFIX = "@2x.png"

# The producer tries a poll this many times in all.
RETRY_ATTEMPTS = 3

NO_BODY = "no_body"
NOT_JSON = "not_json"
MISSING = "missing:"

# Just the fields the producer reads, each as raw text so that any JSON
# value other than null counts as present.
_PRESENCE = T.StructType(
    [
        T.StructField("weather", T.ArrayType(T.StringType())),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.StringType()),
                    T.StructField("humidity", T.StringType()),
                    T.StructField("pressure", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "wind", T.StructType([T.StructField("speed", T.StringType()), T.StructField("deg", T.StringType())])
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.StringType())])),
        T.StructField("visibility", T.StringType()),
    ]
)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, API_RESPONSES)


def _required_value(p: Column, path: str) -> Column:
    if path == "weather[0].icon":
        return F.get_json_object(F.get(p.getField("weather"), 0), "$.icon")
    out = p
    for part in path.split("."):
        out = out.getField(part)
    return out


def with_reply_check(responses: DataFrame, body: str = "body", out: str = "reason") -> DataFrame:
    """Add ``out``: null for a reply the producer can publish, else why not:
    ``no_body``, ``not_json`` or ``missing:<path>`` for the first absent or
    null field.

    The reply is parsed once into a column (only when it is one JSON object),
    and every field is read from that column in the next projection.
    """
    text = F.col(body)
    parsed = responses.withColumn("_presence", F.when(is_json_object(text), F.from_json(text, _PRESENCE)))
    p = F.col("_presence")
    reason = F.when(text.isNull(), F.lit(NO_BODY)).when(p.isNull(), F.lit(NOT_JSON))
    for path in REQUIRED_PATHS:
        reason = reason.when(_required_value(p, path).isNull(), F.lit(MISSING + path))
    return parsed.withColumn(out, reason).drop("_presence")


def valid_observations(responses: DataFrame) -> DataFrame:
    """Each recorded reply marked valid or rejected with the reason."""
    checked = with_reply_check(responses.select("response_id", "body"))
    return checked.select("response_id", F.col("reason").isNull().alias("valid"), "reason")


def valid_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and reject reason of every recorded reply."""
    return valid_observations(_responses(spark, tables_dir))


def failure_text(error: Column, status: Column, reason: Column) -> Column:
    """What went wrong with one attempt, for the retry log."""
    return F.coalesce(
        error,
        F.when(status.isNull(), F.lit("no reply")),
        F.when(status != 200, F.concat(F.lit("http status "), status.cast("string"))),
        reason,
        F.lit("unknown failure"),
    )


def resolve_polls(responses: DataFrame, budget: int = RETRY_ATTEMPTS) -> DataFrame:
    """Per poll: the winning attempt (first valid one within the budget) as a
    struct of attempt, response_id, body and request time, the number of
    attempts considered, and the last considered attempt's failure.

    Attempts numbered above the budget are not considered, but their poll
    still counts: one with no other attempts has tried nothing and fails.  One
    grouped aggregation per poll, reduced map-side.
    """
    tried = with_reply_check(responses).select(
        "poll_id",
        "location_id",
        "attempt",
        "response_id",
        "body",
        "requested_at",
        F.col("reason").isNull().alias("_valid"),
        failure_text(F.col("error"), F.col("http_status"), F.col("reason")).alias("_failure"),
    )
    considered = F.col("attempt") <= budget
    win = F.min(F.when(considered & F.col("_valid"), F.struct("attempt", "response_id", "body", "requested_at", "location_id")))
    return tried.groupBy("poll_id").agg(
        F.min("location_id").alias("location_id"),
        win.alias("win"),
        F.count(F.when(considered, True)).alias("tried"),
        F.coalesce(
            F.max_by(F.col("_failure"), F.when(considered, F.col("attempt"))), F.lit("no attempt within the budget")
        ).alias("last_failure"),
    )


def fetch_with_retry(responses: DataFrame, budget: int = RETRY_ATTEMPTS) -> DataFrame:
    """Resolve each poll's recorded attempts under a budget of tries.

    The first valid attempt within the budget wins; otherwise the poll fails
    with the last considered attempt's failure.
    """
    polls = resolve_polls(responses, budget)
    ok = F.col("win").isNotNull()
    return polls.select(
        "poll_id",
        "location_id",
        F.when(ok, F.col("win.attempt")).otherwise(F.col("tried")).cast("int").alias("attempts"),
        F.col("win.response_id").alias("response_id"),
        F.col("win.body").alias("body"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("last_failure")).alias("error"),
    )


def fetch_with_retry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every recorded poll under the three-try budget."""
    return fetch_with_retry(_responses(spark, tables_dir))


def poll_outcomes(responses: DataFrame, budget: int = RETRY_ATTEMPTS) -> DataFrame:
    """Per location: polls, polls answered at the first try, polls that
    needed a retry and still succeeded, failed polls, and the failed share.

    Tells which places the service answers badly, from the fetch log alone.
    """
    polls = fetch_with_retry(responses, budget)
    ok = F.col("response_id").isNotNull()
    return polls.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count(F.when(ok & (F.col("attempts") == 1), True)).alias("n_first_try"),
        F.count(F.when(ok & (F.col("attempts") > 1), True)).alias("n_retried"),
        F.count(F.when(~ok, True)).alias("n_failed"),
        (F.count(F.when(~ok, True)) / F.count(F.lit(1))).cast("double").alias("failed_share"),
    )


def poll_outcomes_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry and failure counts of every location's recorded polls."""
    return poll_outcomes(_responses(spark, tables_dir))


def repeated_observations(responses: DataFrame, budget: int = RETRY_ATTEMPTS) -> DataFrame:
    """Per location, how many successful polls brought an observation already
    seen, and how old the observations were when they came.

    An observation is known by the reply's own ``dt``; replies where that is no
    JSON integer are left out.  Replies are first counted per observation, so a
    busy location shrinks before it is grouped.  Ages are summed as whole
    microseconds and do not depend on the order of rows.
    """
    win = resolve_polls(responses, budget).where(F.col("win").isNotNull()).select("win.*")
    observed = F.try_variant_get(F.try_parse_json("body"), "$.dt", "variant")
    replies = win.select("location_id", "requested_at", observed.alias("observed")).where(F.schema_of_variant("observed") == "BIGINT")
    dt = F.try_variant_get("observed", "$", "long")
    age = F.unix_micros("requested_at").cast("decimal(38,0)") - dt.cast("decimal(25,0)") * 1_000_000
    seen = replies.groupBy("location_id", dt.alias("dt")).agg(F.count(F.lit(1)).alias("n"), F.sum(age).alias("age"))
    return seen.groupBy("location_id").agg(
        F.sum("n").alias("n_replies"),
        F.count(F.lit(1)).alias("n_observations"),
        (1 - F.count(F.lit(1)) / F.sum("n")).alias("repeated_share"),
        (F.sum("age").cast("double") / F.sum("n") / 1e6).alias("mean_age_seconds"),
    )


def repeated_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often polling each location brought nothing new."""
    return repeated_observations(_responses(spark, tables_dir))


def stamp_ingest_time(responses: DataFrame) -> DataFrame:
    """The request clock as dt text to the second, for every 200 reply."""
    return responses.where(F.col("http_status") == 200).select(
        "response_id", clock_text("requested_at").alias("dt")
    )


def stamp_ingest_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request clock text of every successful reply."""
    return stamp_ingest_time(_responses(spark, tables_dir))


def icon_address(code: Column) -> Column:
    """Full image address of a bare icon code; null stays null."""
    return F.concat(F.lit(ICON_URL_PREFIX), code, F.lit(ICON_URL_SUFFIX))


def icon_urls(responses: DataFrame) -> DataFrame:
    """One row per weather condition of each 200 reply: the first condition's
    icon as an image address, later ones unchanged."""
    # An element that is not an object counts as a condition without a code.
    weather = raw_conditions(F.col("body"))
    ok = responses.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    exploded = ok.select("response_id", F.posexplode_outer(weather).alias("pos", "c")).where(F.col("pos").isNotNull())
    code = F.get_json_object(F.col("c"), "$.icon")
    return exploded.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos") == 0, icon_address(code)).otherwise(code).alias("icon"),
    )


def icon_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewritten icon of every condition of every successful reply."""
    return icon_urls(_responses(spark, tables_dir))


def producer_record(body: Column, dt_text: Column) -> Column:
    """The published JSON text of a reply: ``dt`` replaced, the first
    condition's icon rewritten, every other field kept as received."""
    v = F.try_parse_json(body)
    top = F.try_variant_get(v, "$", "map<string,variant>")
    weather = F.try_variant_get(v, "$.weather", "array<variant>")

    def rewrite_first(elem: Column, i: Column) -> Column:
        fields = F.try_variant_get(elem, "$", "map<string,variant>")
        code = F.try_variant_get(elem, "$.icon", "string")
        edited = F.map_concat(
            F.map_filter(fields, lambda k, _: k != F.lit("icon")),
            F.create_map(F.lit("icon"), icon_address(code).cast("variant")),
        )
        return F.when((i == 0) & fields.isNotNull(), F.to_variant_object(edited)).otherwise(elem)

    new_weather = F.transform(weather, rewrite_first)
    kept = F.map_filter(top, lambda k, _: ~k.isin("dt", "weather"))
    extra = F.create_map(
        F.lit("dt"), dt_text.cast("variant"), F.lit("weather"), F.to_variant_object(new_weather)
    )
    return F.to_json(F.map_concat(kept, F.when(weather.isNotNull(), extra).otherwise(
        F.create_map(F.lit("dt"), dt_text.cast("variant"))
    )))


def acquire_observations(responses: DataFrame, budget: int = RETRY_ATTEMPTS) -> DataFrame:
    """One unkeyed topic record per successful poll."""
    won = resolve_polls(responses, budget).where(F.col("win").isNotNull())
    return won.select(
        "poll_id",
        "location_id",
        F.encode(producer_record(F.col("win.body"), clock_text("win.requested_at")), "UTF-8").alias("value"),
        F.lit(None).cast("binary").alias("msg_key"),
    )


def acquire_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the topic records of the recorded polls to a new folder;
    returns what was published."""
    records = acquire_observations(_responses(spark, tables_dir))
    folder = run_dir(spark, "topic")
    publish(records, folder)
    return spark.read.schema(records.schema).parquet(folder)


def request_url(city: Column) -> Column:
    """The request address for a city, percent-encoded, without the key.

    ``url_encode`` is form encoding: it turns a space into ``+`` and keeps
    ``*``; both are mapped to their percent form.  A ``+`` in the city was
    already encoded as ``%2B``.
    """
    enc = F.replace(F.replace(F.url_encode(city), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    return F.when(city.isNotNull(), F.concat(F.lit(SERVICE_URL + "?q="), enc))


def request_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request address of every location."""
    prepare(spark)
    locations = read_table(spark, tables_dir, LOCATIONS)
    return locations.select("location_id", request_url(F.col("city")).alias("url"))
