"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_shipped: set[str] = set()


def pin_utc(spark: SparkSession) -> None:
    """Read and write times in UTC, whatever the host zone.

    Stored dt text carries no zone; the jobs treat it as UTC, and the daily
    reports cut days at UTC midnight.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def enable_adaptive(spark: SparkSession) -> None:
    """Let adaptive execution size shuffles, split skewed partitions and turn a
    join into a broadcast only once the small side's measured size is known."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def prepare(spark: SparkSession) -> None:
    """UTC times, adaptive execution, and JSON objects with a repeated key read
    as any reader does: the last value counts."""
    pin_utc(spark)
    enable_adaptive(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def prepare_stream(spark: SparkSession) -> None:
    """As :func:`prepare`, with the state of streaming queries on disk instead
    of in the executors' heap."""
    prepare(spark)
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs keep tables, stream checkpoints and cut lineage there.  The setting is
    read from the session; only a local session without one gets a fresh
    folder of its own, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="nimbusline-")
        sc.setCheckpointDir(path)
        spark.conf.set(CHECKPOINT_KEY, path)
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    if "://" not in base:
        base = base.removeprefix("file:")
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write rows that several steps read to the shared folder, and read them there."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Steps that run Python on the executors pickle functions by reference to
    this package.  A zip of it is written on the machine that starts the
    application and added to it once; Spark sends the file to every executor,
    also to those that join later.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="nimbusline-py-"), "nimbusline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
