"""Compare what the topic should have stored with what the table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.operators.messages import celsius_rows
from nimbusline.schema import DEFAULT_KEYS, FLAT_COLUMNS
from nimbusline.session import prepare
from nimbusline.sources.tables import MESSAGES, READINGS, read_table

COMPARED = sorted(c for c in FLAT_COLUMNS if c not in DEFAULT_KEYS)

MISSING_IN_TABLE = "missing_in_table"
MISSING_IN_TOPIC = "missing_in_topic"
DIFFERS = "differs"


def reconcile(ingested: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys (id, dt) that only one side has, or whose rows differ, with the
    columns that do.

    Both sides hold flat rows with ``seq`` and ``pos``; on each the last write of
    a key counts.  One grouping over both finds the last writes and sets them
    side by side, so no join is needed and a null id is a key like any other.
    Null equals null, and NaN equals NaN.
    """
    columns = ["seq", "pos", *FLAT_COLUMNS]
    both = ingested.select(*columns, F.lit(True).alias("_ingested")).union(stored.select(*columns, F.lit(False).alias("_ingested")))
    row, order = F.struct(*COMPARED), F.struct(F.col("seq"), -F.col("pos"))
    sides = both.groupBy(*DEFAULT_KEYS).agg(
        F.max_by(row, F.when(F.col("_ingested"), order)).alias("topic"),
        F.max_by(row, F.when(~F.col("_ingested"), order)).alias("table"),
    )
    names = [F.when(~F.col(f"topic.{c}").eqNullSafe(F.col(f"table.{c}")), F.lit(c)) for c in COMPARED]
    status = (
        F.when(F.col("table").isNull(), F.lit(MISSING_IN_TABLE))
        .when(F.col("topic").isNull(), F.lit(MISSING_IN_TOPIC))
        .when(F.size("changed") > 0, F.lit(DIFFERS))
    )
    compared = sides.withColumn("changed", F.array_compact(F.array(*names))).withColumn("status", status)
    changed = F.when(F.col("status") == DIFFERS, F.col("changed")).alias("changed")
    return compared.where(F.col("status").isNotNull()).select(*DEFAULT_KEYS, "status", changed)


def reconcile_topic_and_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings missing from the stored table, missing from the topic, or
    different in both."""
    prepare(spark)
    return reconcile(celsius_rows(read_table(spark, tables_dir, MESSAGES)), read_table(spark, tables_dir, READINGS))
