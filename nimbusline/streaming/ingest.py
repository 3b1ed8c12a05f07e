"""Streaming ingest: topic records to the observation log, without end.

The same parse, flatten, explode and Celsius steps as the batch ingest run
on each micro-batch.  Rows are appended to a Parquet log
through Spark's exactly-once file sink; the keyed table is that log read
through last write wins, so the highest ``seq`` of a key wins whichever
trigger brought it.  Progress lives in a caller-given checkpoint folder: the
first start reads from the earliest record, a restart resumes after the last
committed batch, and a batch is never written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nimbusline.operators.keyed import last_write_wins
from nimbusline.operators.messages import celsius_rows, quarantine, split_records, with_data, with_reason
from nimbusline.plans.ingest import read_keyed
from nimbusline.schema import DEFAULT_KEYS, FLAT_COLUMNS, keyed_schema
from nimbusline.session import prepare_stream, run_dir
from nimbusline.sources.tables import MESSAGES, table_path
from nimbusline.sources.topic import ARRIVAL, from_kafka, read_file_stream
from nimbusline.streaming.log import Leftovers, TriggerLog, batch_path

# How often a live stream refreshes, as the dashboard did.
REFRESH = "2 seconds"


def with_trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_ingest(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append every flat Celsius row of the stream to the log at
    ``log_path``.

    Each trigger's files hold the few minutes of readings it brought, so the
    files' ``obs_date`` statistics already let date-range readers skip them;
    ``partition_by=("obs_date",)`` adds a folder per day, at the price of one
    file per day and task in a trigger that backfills a long history.
    """
    writer = celsius_rows(stream).writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, available_now, interval).start(log_path)


def read_ingested(spark: SparkSession, log_path: str, keys=DEFAULT_KEYS, seq: T.DataType = T.LongType()) -> DataFrame:
    """The keyed observation table: the streamed log resolved by key.

    ``seq`` is the type of the stream's arrival numbers; a Kafka topic has
    ``sources.topic.ARRIVAL``.
    """
    return last_write_wins(read_keyed(spark, log_path, keyed_schema(seq)), keys=keys)


def start_log(stream: DataFrame, log: TriggerLog, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append every flat Celsius row of the stream to a log that can be
    compacted while the stream runs."""
    writer = celsius_rows(stream).writeStream.foreachBatch(log.write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def start_quarantine(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Divert records that give no flat row, with the reason, to a
    quarantine folder; exactly once per input record."""
    writer = quarantine(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start(path)


def start_ingest_with_quarantine(
    stream: DataFrame, log: str, rejects: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Ingest the stream and set its rejects aside, parsing each record once.

    Every trigger writes a folder of its own below both paths, which a replayed
    trigger overwrites.  In between the parsed records lie in the shared folder,
    where they are read in parts of bounded size, however large the topic's files are.
    """
    spark = stream.sparkSession
    staged = Leftovers(spark, grace=0)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        folder = run_dir(spark, "parsed_records")
        parsed = with_reason(with_data(batch))
        staged.written.add(folder)
        try:
            parsed.write.parquet(folder)
            for part, path in zip(split_records(spark.read.schema(parsed.schema).parquet(folder)), (log, rejects)):
                part.write.mode("overwrite").parquet(batch_path(path, batch_id))
        finally:
            staged.replace([folder])
            staged.remove()

    writer = stream.writeStream.foreachBatch(write_both).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def start_passthrough(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Topic records as read: arrival number, broker time and payload."""
    writer = (
        stream.select("seq", "msg_time", "value")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, None).start(path)


# ----------------------------------------------------------------------- jobs


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_stream(spark)
    return read_file_stream(spark, table_path(tables_dir, MESSAGES))


def stream_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest record."""
    stream = _topic(spark, tables_dir)
    base = run_dir(spark, "topic_copy")
    q = start_passthrough(stream, os.path.join(base, "records"), os.path.join(base, "checkpoint"), available_now=True)
    q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "records")).select("seq", "msg_time", "value")


def stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming ingest run over all available topic records; returns the
    keyed table."""
    stream = _topic(spark, tables_dir)
    base = run_dir(spark, "stream_ingest")
    log = os.path.join(base, "log")
    q = start_ingest(stream, log, os.path.join(base, "checkpoint"), available_now=True)
    q.awaitTermination()
    return read_ingested(spark, log)


def stream_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming ingest with its reject output; returns the quarantine."""
    stream = _topic(spark, tables_dir)
    base = run_dir(spark, "stream_quarantine")
    log, rejects, checkpoint = (os.path.join(base, name) for name in ("log", "quarantine", "checkpoint"))
    start_ingest_with_quarantine(stream, log, rejects, checkpoint, available_now=True).awaitTermination()
    return spark.read.parquet(rejects).select("seq", "msg_partition", "msg_offset", "value", "reason")


def ingest_broker_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming ingest of records as a broker delivers them, which have a
    time, a partition and an offset but no arrival number; returns the keyed table."""
    stored = {"timestamp": "msg_time", "partition": "msg_partition", "offset": "msg_offset", "key": "msg_key", "value": "value"}
    records = _topic(spark, tables_dir).select(*[F.col(column).alias(name) for name, column in stored.items()])
    base = run_dir(spark, "broker_ingest")
    log = os.path.join(base, "log")
    start_ingest(from_kafka(records), log, os.path.join(base, "checkpoint"), available_now=True).awaitTermination()
    return read_ingested(spark, log, seq=ARRIVAL).select(*FLAT_COLUMNS, "event_time", "obs_date")
