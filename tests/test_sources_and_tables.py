"""Topic option maps, table creation and the shared folder."""

from __future__ import annotations

import os

from nimbusline.plans.ingest import ensure_table, ingest_batch
from nimbusline.session import run_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and os.path.dirname(a).endswith(os.path.basename(base.rstrip("/")))


def test_table_created_once_and_refilled(spark, sf0001):
    messages = spark.read.parquet(os.path.join(sf0001, "weather_messages.parquet"))
    path = run_dir(spark, "table-test")
    first = ingest_batch(spark, messages, path, name="observations_table_test")
    n = first.count()
    assert spark.catalog.tableExists("observations_table_test")
    ensure_table(spark, "observations_table_test", path, first)
    again = ingest_batch(spark, messages, path, name="observations_table_test")
    assert again.count() == n
    assert again.groupBy("id", "dt").count().where("count > 1").count() == 0
