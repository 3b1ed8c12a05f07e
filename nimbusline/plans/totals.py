"""Dashboard values from day totals that are kept, not from the whole history.

For each station and UTC day one row holds the number of readings, the sum of
their temperatures, the latest reading and the first and last time.  They merge by
addition, least and greatest.  New rows are merged into the keyed table, and only the
station days that they touch are counted again, so a corrected old reading
changes its day's totals and nothing else is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.functions.convert import event_time
from nimbusline.operators.messages import flat_rows, with_celsius
from nimbusline.operators.ordering import join_on_keys
from nimbusline.plans.ingest import PARTITION_COLUMN, read_keyed, replace_days, upsert_keyed_table, with_day, write_days, write_upsert_table
from nimbusline.schema import FLAT_WITH_ORDER
from nimbusline.session import prepare, run_dir, write_once
from nimbusline.sources.tables import MESSAGES, READINGS, read_table
from nimbusline.streaming.state import summary_merge, summary_partial, summary_view

STATION_DAY = ("id", PARTITION_COLUMN)


def day_totals(rows: DataFrame) -> DataFrame:
    """One row for each station and day of rows that hold each key once."""
    return summary_partial(with_day(rows).withColumn("event_time", event_time("dt")), STATION_DAY)


def build_totals(stored: DataFrame, base: str) -> None:
    """Store rows as a keyed table below ``base``, with their day totals beside it."""
    table, totals = os.path.join(base, "table"), os.path.join(base, "totals")
    write_upsert_table(stored, table)
    kept = stored.sparkSession.read.schema(stored.select(*FLAT_WITH_ORDER).schema).parquet(table)
    write_days(day_totals(kept), totals, "append")


def take_in(new_rows: DataFrame, base: str) -> DataFrame:
    """Merge new rows into the table below ``base`` and renew the totals of the
    station days that they touch.

    Returns these station days.  Taking in the same rows again changes nothing; so
    a refresh that broke off is repaired by running it once more.
    """
    spark = new_rows.sparkSession
    table, totals = os.path.join(base, "table"), os.path.join(base, "totals")
    new = write_once(new_rows.select(*FLAT_WITH_ORDER), "new_rows")
    merged = upsert_keyed_table(spark, table, new)
    touched = with_day(new).where(F.col(PARTITION_COLUMN).isNotNull()).select(*STATION_DAY).distinct()
    # one entry for each calendar day of the new rows
    days = [r[0] for r in touched.select(PARTITION_COLUMN).distinct().collect()]
    again = spark.read.schema(with_day(merged).select(*FLAT_WITH_ORDER, PARTITION_COLUMN).schema).parquet(table).where(F.col(PARTITION_COLUMN).isin(days))
    renewed = day_totals(join_on_keys(again, touched, STATION_DAY, "left_semi"))

    def renew(stored: DataFrame, new: DataFrame) -> DataFrame:
        return join_on_keys(stored, new.select(*STATION_DAY), STATION_DAY, "left_anti").unionByName(new)

    replace_days(spark, totals, renewed, renew)
    return touched


def refresh_dashboard(new_rows: DataFrame, base: str) -> DataFrame:
    """Take in new rows and return each station's summary from the kept totals,
    with the number of its days that were counted again."""
    touched = take_in(new_rows, base)
    schema = day_totals(new_rows.select(*FLAT_WITH_ORDER)).schema
    stations = summary_view(summary_merge(read_keyed(new_rows.sparkSession, os.path.join(base, "totals"), schema)))
    renewed = touched.groupBy("id").agg(F.count("*").alias("n_renewed_days"))
    shown = join_on_keys(stations, renewed, ["id"], "left").withColumn("n_renewed_days", F.coalesce("n_renewed_days", F.lit(0)))
    return write_once(shown, "dashboard")  # later refreshes replace the files it is made from


def refresh_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's dashboard values after the topic's rows have come to the
    stored ones."""
    prepare(spark)
    base = run_dir(spark, "dashboard_totals")
    build_totals(read_table(spark, tables_dir, READINGS), base)
    return refresh_dashboard(with_celsius(flat_rows(read_table(spark, tables_dir, MESSAGES))), base)
