"""Publishing the producer's records while the fetch log streams in.

A poll's attempts may arrive in different triggers.  A poll is published in the
trigger in which it first has a valid attempt, so it gives one record, and a
failed poll none.  What is remembered of a published poll is its number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nimbusline.functions.convert import clock_text
from nimbusline.plans.acquire import RETRY_ATTEMPTS, producer_record, with_reply_check
from nimbusline.session import prepare_stream, run_dir
from nimbusline.sources.tables import API_RESPONSES, table_path
from nimbusline.sources.topic import publish, read_file_stream
from nimbusline.streaming.ingest import with_trigger
from nimbusline.streaming.log import DAY, TriggerLog, batch_path


PUBLISHED = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField(DAY, T.DateType())])


def successful_polls(responses: DataFrame, budget: int = RETRY_ATTEMPTS) -> DataFrame:
    """poll_id, day, value and msg_key of each poll with a valid attempt within the
    budget, from the earliest one."""
    valid = with_reply_check(responses.where(F.col("attempt") <= budget)).where(F.col("reason").isNull())
    won = valid.groupBy("poll_id").agg(F.min_by(F.struct("body", "requested_at"), F.col("attempt")).alias("won"))
    value = F.encode(producer_record(F.col("won.body"), clock_text("won.requested_at")), "UTF-8")
    return won.select("poll_id", F.to_date("won.requested_at").alias(DAY), value.alias("value"), F.lit(None).cast("binary").alias("msg_key"))


def start_publish(
    responses: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the record of each successful poll to the topic (Kafka) or,
    without a broker, to a folder of its own for each trigger, which a replayed
    trigger overwrites.

    The numbers of the published polls are kept in the checkpoint folder.  A
    trigger compares only with those in the range of its own, whose row groups
    Parquet's statistics find.
    """
    log = TriggerLog(responses.sparkSession, os.path.join(checkpoint, "published"), PUBLISHED, sort_by=("poll_id",))

    def send(batch: DataFrame, batch_id: int) -> None:
        polls = successful_polls(batch).persist()
        try:
            low, high = polls.agg(F.min("poll_id"), F.max("poll_id")).first()
            sent = log.read(before=batch_id).where(F.col("poll_id").between(low, high)).select("poll_id")
            new = polls.join(sent, "poll_id", "left_anti")
            publish(new.select("value", "msg_key"), folder and batch_path(folder, batch_id), bootstrap_servers)
            log.write(new, batch_id)
        finally:
            polls.unpersist()

    writer = responses.writeStream.foreachBatch(send)
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def stream_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records published while the fetch log streams in; returns the folder."""
    prepare_stream(spark)
    path = table_path(tables_dir, API_RESPONSES)
    responses = read_file_stream(spark, path, schema=spark.read.parquet(path).schema)
    base = run_dir(spark, "stream_publish")
    folder = os.path.join(base, "topic")
    start_publish(responses, os.path.join(base, "checkpoint"), folder=folder, available_now=True).awaitTermination()
    return spark.read.schema("value binary, msg_key binary").parquet(folder).select("value", "msg_key")
