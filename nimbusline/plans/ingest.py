"""Batch ingest: topic records to the stored observation table.

``decode -> parse -> flatten -> explode -> Celsius -> key -> store``.  The
steps are the same functions the streaming ingest uses.  Tables are Parquet
folders registered in the session catalog; a keyed table is written already
resolved (one row per key), and the append-only log is resolved on read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusline.operators.keyed import last_write_wins, merge_history, upsert
from nimbusline.operators.messages import (
    REJECT_REASONS,
    celsius_rows,
    classify_messages,
    decode_messages,
    explode_conditions,
    flat_rows,
    flatten_observation,
    parse_observations,
    quarantine,
    rows_with,
    with_celsius,
)
from nimbusline.functions.convert import event_time, utc_date
from nimbusline.schema import DEFAULT_KEYS, FLAT_WITH_ORDER, KEYED_SCHEMA
from nimbusline.session import prepare, run_dir
from nimbusline.sources.tables import MESSAGES, READINGS, read_table

PARTITION_COLUMN = "obs_date"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, MESSAGES)


def _table_name(label: str, path: str) -> str:
    return f"{label}_{os.path.basename(path).rsplit('-', 1)[-1]}"


# -------------------------------------------------------------- table helpers


def ensure_table(spark: SparkSession, name: str, path: str, like: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Create a Parquet table at ``path`` with the columns of ``like``, and the
    namespace that its name may start with, where they do not exist yet."""
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")


def write_days(df: DataFrame, path: str, mode: str) -> None:
    """Write rows below ``path`` with a folder for each ``obs_date``.

    The rows are dealt out by day just before the write, and a day too large
    for one task is split.  In mode ``overwrite`` only the days that ``df``
    holds are replaced, when all their new files are there.
    """
    writer = df.hint("rebalance", PARTITION_COLUMN).write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)


def replace_days(
    spark: SparkSession, path: str, new: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Merge new rows into the table at ``path``, whose keys lie within a day.

    The new rows are computed once, into a scratch table.  Only the days they
    touch are read, merged and replaced; all others stay as they are.
    """
    scratch = run_dir(spark, "new_rows")
    new.write.parquet(scratch)
    new = spark.read.schema(new.schema).parquet(scratch)
    # One entry for each calendar day in the batch.
    days = [r[0] for r in new.select(PARTITION_COLUMN).distinct().collect()]
    dated = F.coalesce(F.col(PARTITION_COLUMN).isin([d for d in days if d is not None]), F.lit(False))
    touched = dated | F.col(PARTITION_COLUMN).isNull() if None in days else dated
    stored = spark.read.schema(new.schema).parquet(path).where(touched).select(*new.columns)
    write_days(merge(stored, new), path, "overwrite")


def read_keyed(spark: SparkSession, path: str, schema: T.StructType = KEYED_SCHEMA) -> DataFrame:
    """The rows of a table or log that ingest wrote, also when it has none."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# ------------------------------------------------------------ per-step views


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic payloads as text with their arrival number."""
    return decode_messages(_messages(spark, tables_dir))


def parse_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic payloads parsed into the nested observation struct; null for a
    payload that is not one complete JSON object."""
    return parse_observations(decode_messages(_messages(spark, tables_dir)))


def flatten_observation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed payloads lifted into 27 columns, conditions still an array."""
    return flatten_observation(decode_messages(_messages(spark, tables_dir)))


def explode_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per weather condition of each payload."""
    return explode_conditions(flatten_observation(decode_messages(_messages(spark, tables_dir))))


def flatten_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat observation rows in stored column order, with seq and pos."""
    return flat_rows(_messages(spark, tables_dir))


def kelvin_to_celsius_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Celsius in double precision for every flat row."""
    flat = with_celsius(flat_rows(_messages(spark, tables_dir)), narrow=False)
    return flat.select("seq", "pos", "temp", "temp_celsius")


def storage_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Celsius narrowed to the stored FLOAT type for every flat row."""
    return with_celsius(flat_rows(_messages(spark, tables_dir))).select("seq", "pos", "temp_celsius")


def encode_observations(parsed: DataFrame) -> DataFrame:
    """Parsed records back to UTF-8 JSON payloads; null fields are left out.

    Records without data are dropped above the parse (``rows_with``).
    """
    rows = rows_with(parsed.select("seq", "data"), "data")
    return rows.select("seq", F.encode(F.to_json(F.col("data")), "UTF-8").alias("value"))


def encode_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed topic record serialised back to a JSON payload."""
    return encode_observations(parse_observations(decode_messages(_messages(spark, tables_dir))))


# ---------------------------------------------------------------- rejections


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected records per reason with their share of all records.

    One global aggregation counts all records and each reason at once (each
    task reduces its records to one row first); the counts are then turned
    into one row per reason that occurs.
    """
    classified = classify_messages(messages).select("reason")
    counts = classified.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col("reason") == r, True)).alias(r) for r in REJECT_REASONS],
    )
    per_reason = F.explode(
        F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REJECT_REASONS])
    ).alias("_r")
    return (
        counts.select(per_reason, "_total")
        .where(F.col("_r.n") > 0)
        .select("_r.reason", "_r.n", (F.col("_r.n") / F.col("_total")).cast("double").alias("share"))
    )


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of rejected topic records per reason."""
    return reject_summary(_messages(spark, tables_dir))


def quarantine_messages(spark: SparkSession, messages: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write the records that give no flat row to a quarantine table and
    return its content."""
    bad = quarantine(messages)
    if name:
        ensure_table(spark, name, path, bad)
    bad.write.mode("append").parquet(path)
    return read_keyed(spark, path, bad.schema)


def quarantine_bad_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records with their reason, written to a quarantine table."""
    messages = _messages(spark, tables_dir)
    path = run_dir(spark, "quarantine")
    return quarantine_messages(spark, messages, path, _table_name("quarantine", path))


# --------------------------------------------------------------------- tables


def ingest_batch(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    name: str | None = None,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Backfill topic records into the keyed observation table.

    The table is created if absent and has a folder for each day; ``keys``
    must hold dt, which fixes the day.  It keeps one row per key: the highest
    ``seq``, then the lowest ``pos``, over the records and what the touched days
    held before.  Returns the table's content afterwards.
    """
    rows = last_write_wins(celsius_rows(messages), keys=keys)
    if name:
        ensure_table(spark, name, path, rows, [PARTITION_COLUMN])
    if _holds_files(spark, path):
        replace_days(spark, path, rows, lambda stored, new: last_write_wins(stored.unionByName(new), keys=keys))
    else:
        write_days(rows, path, "append")
    if name:
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
    return read_keyed(spark, path, rows.schema)


def _holds_files(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))


def ingest_messages_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-topic backfill into the keyed observation table."""
    messages = _messages(spark, tables_dir)
    path = run_dir(spark, "observations")
    return ingest_batch(spark, messages, path, _table_name("observations", path))


def keyed_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows in a table keyed by dt alone, where a later write of the same
    second replaces the earlier one, whichever station sent it."""
    messages = _messages(spark, tables_dir)
    path = run_dir(spark, "dt_keyed")
    return ingest_batch(spark, messages, path, _table_name("dt_keyed", path), keys=("dt",))


def append_flat_log(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Append every flat Celsius row to the date-partitioned log.

    Nothing is keyed or dropped; earlier files are never rewritten.  Readers
    resolve keys with last write wins.
    """
    write_days(celsius_rows(messages), path, "append")


def append_flat_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic appended to a fresh date-partitioned log; returns the log."""
    messages = _messages(spark, tables_dir)
    path = run_dir(spark, "flat_log")
    append_flat_log(spark, messages, path)
    return read_keyed(spark, path)


def with_day(df: DataFrame) -> DataFrame:
    """Add ``obs_date``, the UTC day of dt (null when dt is not a time).

    The day is a function of dt, so a key (station, dt) never spans days.
    """
    return df.withColumn(PARTITION_COLUMN, utc_date(event_time("dt")))


# Names the upsert that wrote a row last; null for a row that none has touched.
WRITTEN_BY = "written_by"


def write_upsert_table(stored: DataFrame, path: str) -> None:
    """Store flat rows as an upsert target: one row per key (last write wins),
    with a folder for each day."""
    keyed = last_write_wins(stored.select(*FLAT_WITH_ORDER))
    write_days(with_day(keyed.withColumn(WRITTEN_BY, F.lit(None).cast("string"))), path, "append")


def upsert_keyed_table(spark: SparkSession, path: str, new_rows: DataFrame) -> DataFrame:
    """Upsert new flat rows into the keyed table at ``path``, a new row winning
    over the stored one of its key (see ``replace_days``).

    Returns the table's content afterwards; ``from_new`` marks the rows that
    this upsert wrote.
    """
    this = os.path.basename(run_dir(spark, "upsert"))
    new = with_day(new_rows.select(*FLAT_WITH_ORDER, F.lit(this).alias(WRITTEN_BY)))
    replace_days(spark, path, new, lambda stored, new: upsert(stored, new, new.columns).drop("from_new"))
    table = read_keyed(spark, path, new.schema)
    return table.select(*FLAT_WITH_ORDER, F.col(WRITTEN_BY).eqNullSafe(F.lit(this)).alias("from_new"))


def upsert_keyed_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New topic rows upserted into a day-partitioned copy of the stored table."""
    prepare(spark)
    path = run_dir(spark, "upserted")
    write_upsert_table(read_table(spark, tables_dir, READINGS), path)
    new = with_celsius(flat_rows(_messages(spark, tables_dir)))
    return upsert_keyed_table(spark, path, new)


def merge_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new topic scan appended to the stored history; history rows win."""
    prepare(spark)
    history = read_table(spark, tables_dir, READINGS)
    new = with_celsius(flat_rows(_messages(spark, tables_dir)))
    return merge_history(history, new, FLAT_WITH_ORDER)
