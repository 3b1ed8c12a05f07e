"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.schema import STORED_COLUMNS

LOCATIONS = "locations"
API_RESPONSES = "api_responses"
MESSAGES = "weather_messages"
READINGS = "weather_readings"
SENSORS = "sensor_readings"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open a stored table.  A missing or unreadable table raises; it is never
    mistaken for an empty one."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_scan(spark: SparkSession, tables_dir: str, name: str = READINGS) -> DataFrame:
    """Every row and column of the stored observation log, in stored order.

    Nothing is filtered, keyed or converted, and repeated rows stay.
    """
    return read_table(spark, tables_dir, name).select(*STORED_COLUMNS)


def table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the stored observation log."""
    return table_scan(spark, tables_dir)
