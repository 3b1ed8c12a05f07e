"""What the corpus operators share: session settings, scratch tables, words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.session import enable_adaptive, run_dir, ship_package

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rows that one Arrow batch carries to a Python worker; texts can be long.
BATCH_ROWS = 1000
BATCH_BYTES = 32 << 20


def prepare(spark: SparkSession) -> None:
    """Settings for jobs that hand whole texts to Python workers."""
    enable_adaptive(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_package(spark)


def stored(df: DataFrame, label: str, group_bytes: int | None = None) -> DataFrame:
    """Write a frame once into the shared folder and read it back.

    Later steps then read the written rows instead of repeating the work, and
    no lost executor can take them away.  ``group_bytes`` is for rows of megabytes
    each: a reader unpacks thousands of rows at once, but never more than a row
    group, and a writer looks at the size of its row group only now and then.
    """
    path = run_dir(df.sparkSession, label)
    writer = df.write
    if group_bytes:
        writer = writer.option("parquet.block.size", group_bytes).option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; letters outside ASCII stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(*parts: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends on the values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))
