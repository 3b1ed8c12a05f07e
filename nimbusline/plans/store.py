"""Copy the stored observations into a named table of another store."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from nimbusline.operators.keyed import last_write_wins
from nimbusline.schema import DEFAULT_KEYS, STORED_COLUMNS
from nimbusline.session import prepare, run_dir
from nimbusline.sources.tables import READINGS, read_table

NAMESPACE = "weather_data"
TABLE = "weather_info"

#: The observation columns, the station first.
COLUMNS = STORED_COLUMNS[2:]


def cassandra_options(host: str, namespace: str = NAMESPACE, table: str = TABLE) -> dict[str, str]:
    """Connector options for a table that keeps one row per key itself."""
    return {"spark.cassandra.connection.host": host, "keyspace": namespace, "table": table}


def write_to_connector(rows: DataFrame, source: str, options: Mapping[str, str]) -> None:
    """Write to a store whose tables keep one row per key: an appended row
    takes the place of the one with its key."""
    rows.select(*COLUMNS).write.format(source).options(**options).mode("append").save()


def read_from_connector(spark: SparkSession, source: str, options: Mapping[str, str]) -> DataFrame:
    """Read such a table.  A failed read raises; it never gives no rows."""
    return spark.read.format(source).options(**options).load().select(*COLUMNS)


def copy_to_table(
    log: DataFrame,
    namespace: str = NAMESPACE,
    table: str = TABLE,
    source: str = "parquet",
    options: Mapping[str, str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Copy the last write of every key into a catalog table and read it back.

    Namespace and table are created where absent, the namespace at ``location``
    if given.  Files keep no keys, so the rows are merged here: a copied row
    takes the place of the one with its key, and others stay.

    The merged rows are written to a new folder, and only then the table is
    pointed to it.  If the copy breaks off before, the table is as it was; who
    reads it meanwhile goes on in the old folder, which stays.
    """
    spark, name = log.sparkSession, f"{namespace}.{table}"
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{at}")
    rows = last_write_wins(log).select(*COLUMNS)
    exists = spark.catalog.tableExists(name)
    if exists:
        keys = [rows[c].eqNullSafe(spark.table(name)[c]) for c in DEFAULT_KEYS]
        rows = rows.union(spark.table(name).join(rows, keys, "left_anti").select(*COLUMNS))
    folder = f"{spark.catalog.getDatabase(namespace).locationUri}/{table}-{uuid.uuid4().hex[:12]}"
    rows.write.format(source).options(**(options or {})).save(folder)
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        extra = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {source}" + (f" OPTIONS ({extra})" if extra else "") + f" LOCATION '{folder}'")
    return spark.table(name)


def copy_to_named_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored observations copied into a table of a new namespace."""
    prepare(spark)
    folder = run_dir(spark, NAMESPACE)
    namespace = os.path.basename(folder).replace("-", "_")
    return copy_to_table(read_table(spark, tables_dir, READINGS), namespace, location=folder)
