"""Tables that a stream writes trigger by trigger.

Each trigger writes a folder of its own, ``batch_id=<n>``, which the same trigger
overwrites if it runs again.  ``compact`` writes the rows of all triggers so far
into few files a day, ``merged/upto=<n>-<run>``.  Readers take the newest complete merge and
the triggers after it, so they see each row once, before, while and after a
merge is made.  A merge that was interrupted has no ``_SUCCESS`` file and is never read.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbusline.session import run_dir

BATCH_COLUMN = "batch_id"
MERGED = "merged"
DAY = "obs_date"

#: A merged file holds about this much, so that a day has one file at most for
#: each 128 MB.
FILE_BYTES = 256 << 20

#: Triggers after which a log compacts itself.
TRIGGERS_PER_MERGE = 100

#: Seconds after which no reader needs what was replaced.
GRACE = 3600.0


def batch_path(path: str, batch_id: int) -> str:
    """The folder that one trigger writes below ``path``."""
    return os.path.join(path, f"{BATCH_COLUMN}={batch_id}")


def complete_folders(spark: SparkSession, path: str, name: str = BATCH_COLUMN) -> list[tuple[int, str]]:
    """Numbers and paths of the folders ``<name>=<n>`` below ``path`` that are
    fully written, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        match = re.fullmatch(rf"{name}=(\d+)(-\w+)?", status.getPath().getName())
        if match and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(match[1]), os.path.join(path, match[0])))
    return sorted(found)


class Leftovers:
    """Folders that this run wrote and no longer needs.

    They are deleted once no reader can still be busy with them.  Folders of
    earlier runs are left to whoever keeps the storage.
    """

    def __init__(self, spark: SparkSession, grace: float = GRACE):
        self.spark, self.grace = spark, grace
        self.written: set[str] = set()
        self.replaced: list[tuple[float, str]] = []

    def replace(self, folders: list[str]) -> None:
        self.replaced += [(time.monotonic(), f) for f in folders if f in self.written]
        self.written -= set(folders)

    def remove(self) -> list[str]:
        """Delete what was replaced longer than ``grace`` seconds ago."""
        due = [f for since, f in self.replaced if time.monotonic() - since >= self.grace]
        self.replaced = [(since, f) for since, f in self.replaced if f not in due]
        for folder in due:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return due


class TriggerLog:
    """The log at ``path`` whose rows have the given schema.

    With a column ``obs_date`` the merged rows have a folder for each day.
    ``sort_by`` orders them within their files, and the first of these columns gets Bloom
    filters, so that a reader of a single value skips the other row groups.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, sort_by: tuple[str, ...] = ("id", "dt"), grace: float = GRACE):
        self.spark, self.path, self.schema, self.sort_by = spark, path, schema, sort_by
        self.leftovers = Leftovers(spark, grace)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write what one trigger brings, in place of an earlier try of it."""
        folder = batch_path(self.path, batch_id)
        rows.select(*self.schema.names).write.mode("overwrite").parquet(folder)
        self.leftovers.written.add(folder)
        if batch_id % TRIGGERS_PER_MERGE == TRIGGERS_PER_MERGE - 1:
            self.compact()
            self.remove_replaced()

    def _folders(self, before: int | None = None) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """The merge to read, if any, and the triggers after it."""
        merges = complete_folders(self.spark, os.path.join(self.path, MERGED), "upto")
        merge = [m for m in merges if before is None or m[0] < before][-1:]
        last = merge[0][0] if merge else -1
        return merge, [b for b in complete_folders(self.spark, self.path) if b[0] > last and (before is None or b[0] < before)]

    def _read(self, folders: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[path for _, path in folders]).select(*self.schema.names, "_metadata")

    def read(self, before: int | None = None, files: bool = False) -> DataFrame:
        """All rows, or those of the triggers before ``before``.  ``files`` adds
        the column _metadata, which names the file of each row."""
        parts = [self._read(folders) for folders in self._folders(before) if folders]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows if files else rows.drop("_metadata")

    def _deal(self, rows: DataFrame) -> DataFrame:
        """Bring the rows of each file to be written together: a day, or a piece of a
        day that is too large for one file.  Every task gets the list of days with
        their number of pieces, so that the rows move only once and a large day never
        lies in one task."""
        by_file = rows.groupBy(DAY, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).count()
        by_file = by_file.withColumn("bytes", F.col("bytes") * F.col("count") / F.sum("count").over(Window.partitionBy("file")))
        pieces = by_file.groupBy(F.col(DAY).alias("_day")).agg((F.sum("bytes") / FILE_BYTES).cast("int").alias("_more"))
        dealt = rows.drop("_metadata").join(F.broadcast(pieces), F.col(DAY).eqNullSafe(F.col("_day")))
        return dealt.withColumn("_piece", F.pmod(F.xxhash64(self.sort_by[0]), F.col("_more") + 1)).repartition(DAY, "_piece")

    def compact(self) -> None:
        """Merge all rows so far into few files a day; a station's rows of a day
        lie together.  Without new triggers there is nothing to do."""
        merge, batches = self._folders()
        if not batches:
            return
        dealt = self._deal(self.read(files=True))
        folder = os.path.join(self.path, MERGED, f"upto={batches[-1][0]}-{uuid.uuid4().hex[:8]}")
        writer = dealt.select(*self.schema.names).sortWithinPartitions(DAY, *self.sort_by).write.partitionBy(DAY)
        writer.option(f"parquet.bloom.filter.enabled#{self.sort_by[0]}", "true").parquet(folder)
        self.leftovers.written.add(folder)
        self.leftovers.replace([path for _, path in [*merge, *batches]])

    def remove_replaced(self) -> list[str]:
        """Delete folders of this run that a merge has replaced, after the grace
        that running readers get; returns them."""
        return self.leftovers.remove()


def compact_log(log: TriggerLog) -> DataFrame:
    """Compact the log and report on each of its days: rows and stations it has,
    and the data files that held them before and that hold them now."""

    def files_by_day() -> DataFrame:
        return log.read(files=True).groupBy(DAY).agg(F.count("*").alias("n_rows"), F.count_distinct(F.struct("id")).alias("n_stations"), F.count_distinct("_metadata.file_path").alias("files"))

    counted = run_dir(log.spark, "files_before")
    files_by_day().select(F.col(DAY).alias("_day"), F.col("files").alias("files_before")).write.parquet(counted)
    before = log.spark.read.schema("_day date, files_before long").parquet(counted)
    log.compact()
    after = files_by_day().withColumnRenamed("files", "files_after")
    return after.join(before, F.col(DAY).eqNullSafe(F.col("_day"))).select(DAY, "n_rows", "n_stations", "files_before", "files_after")
