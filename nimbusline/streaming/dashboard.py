"""From recorded replies to the dashboard's values, through topic and table."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusline.functions.convert import clock_text
from nimbusline.operators.keyed import last_write_wins
from nimbusline.plans.acquire import producer_record, resolve_polls
from nimbusline.plans.ingest import read_keyed, write_days
from nimbusline.plans.reports import station_dashboard
from nimbusline.schema import keyed_schema
from nimbusline.session import prepare_stream, run_dir
from nimbusline.sources.tables import API_RESPONSES, read_table
from nimbusline.sources.topic import publish, read_file_stream
from nimbusline.streaming.ingest import start_ingest

ARRIVAL = T.DecimalType(38, 0)


def topic_records(responses: DataFrame) -> DataFrame:
    """The records of all successful polls in the order of their requests: by
    time, then by the reply's number."""
    won = resolve_polls(responses).where(F.col("win").isNotNull()).select("win.*")
    seq = F.unix_micros("requested_at").cast(ARRIVAL) * F.lit(Decimal(10**19)) + F.col("response_id")
    return won.select(
        seq.cast(ARRIVAL).alias("seq"),
        F.col("requested_at").alias("msg_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(producer_record(F.col("body"), clock_text("requested_at")), "UTF-8").alias("value"),
    )


def replies_to_dashboard(responses: DataFrame, base: str) -> DataFrame:
    """Publish the replies' records, ingest them as a stream, store one row per
    station and time, and report each station from the stored table.

    Topic, log, checkpoint and table lie below ``base``.  Records that are
    published and ingested again change no row, as the last write of a key
    counts.
    """
    spark = responses.sparkSession
    topic, log, table = (os.path.join(base, name) for name in ("topic", "log", "table"))
    records = topic_records(responses)
    publish(records, topic)
    start_ingest(read_file_stream(spark, topic, records.schema), log, os.path.join(base, "checkpoint"), available_now=True).awaitTermination()
    schema = keyed_schema(ARRIVAL)
    write_days(last_write_wins(read_keyed(spark, log, schema)), table, "overwrite")
    return station_dashboard(read_keyed(spark, table, schema))


def replies_to_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's dashboard values from the recorded replies."""
    prepare_stream(spark)
    return replies_to_dashboard(read_table(spark, tables_dir, API_RESPONSES), run_dir(spark, "dashboard"))
