"""Order-dependent per-station values without one task per station.

A station can hold a large share of all rows (one is polled every two
seconds).  A window partitioned by station alone would put all of that
station's rows into one task.  These operators first split each station into
ordered buckets, compute within each (station, bucket) window, and carry the
bucket totals forward through a small per-bucket table, so no task ever holds
more than one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 16


def join_on_keys(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns where a null key matches a null key.

    For small derived tables, such as one row per station; adaptive execution
    broadcasts the right side once its measured size is under the broadcast
    threshold and otherwise keeps a shuffled join, whose skewed partitions it
    splits.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, on=cond, how=how).drop(*[f"_r_{c}" for c in on])


def _with_plain_keys(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add columns that name a row's group and are never null themselves.

    Structs are equal also where the values in them are null.  So a window and
    a join by equality on these columns share one shuffle; a join that matches
    nulls would deal all rows out once more.
    """
    names = [f"_g{i}" for i in range(len(group))]
    return df.select("*", *[F.struct(F.col(c)).alias(n) for c, n in zip(group, names)]), names


def bucketed_rank(
    df: DataFrame,
    group: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """1-based position of each row within its group under ``order``.

    ``buckets`` must be monotone in ``order``, nulls last: every row of an
    earlier bucket sorts before every row of a later one.  Rows must be distinct under
    ``order`` within a group, so positions have no ties or gaps.
    """
    bnames = [f"_b{i}" for i in range(len(buckets))]
    tagged, group = _with_plain_keys(df.select("*", *[F.struct(b.isNull(), b).alias(n) for b, n in zip(buckets, bnames)]), group)
    within = Window.partitionBy(*group, *bnames).orderBy(*order)
    tagged = tagged.withColumn("_local", F.row_number().over(within))
    counts = tagged.groupBy(*group, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, *bnames, F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset"))
    joined = tagged.join(offsets, [*group, *bnames])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name))


def _bucket(order_col: str, bucket_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(Decimal(bucket_size))).alias("_bucket")


def even_bucket_size(df: DataFrame, order_col: str, rows: int = ROWS_PER_BUCKET) -> int:
    """A bucket size at which buckets hold about ``rows`` rows.

    It follows from how densely the middle half of the values lies, so that a
    few values far off do not put all others into one bucket.
    """
    n, quartiles = df.agg(F.count(order_col), F.percentile_approx(order_col, [0.25, 0.75])).first()
    return max(1, int(quartiles[1] - quartiles[0]) * 2 * rows // n) if n else 1


def prior_max(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    value_col: str,
    bucket_size: int,
    name: str,
) -> DataFrame:
    """For each row, the greatest ``value_col`` among earlier rows of its group
    (strictly lower integer ``order_col``); null when there are none.

    Rows are bucketed by ``order_col // bucket_size``.  Within a bucket a
    running window gives the earlier rows' maximum; a per-bucket maximum,
    carried forward over the small per-bucket table, gives the maximum of all
    earlier buckets.
    """
    tagged, group = _with_plain_keys(df.select("*", _bucket(order_col, bucket_size)), group)
    within = (
        Window.partitionBy(*group, "_bucket").orderBy(F.col(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    )
    tagged = tagged.withColumn("_in_bucket", F.max(value_col).over(within))
    per_bucket = tagged.groupBy(*group, "_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group, "_bucket", F.max("_bmax").over(earlier).alias("_before"))
    joined = tagged.join(carried, [*group, "_bucket"])
    return joined.select(*df.columns, F.greatest("_in_bucket", "_before").alias(name))


def previous_row(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    values: Sequence[str],
    bucket_size: int,
    name: str,
) -> DataFrame:
    """For each row, ``values`` of the row just before it in its group under
    integer ``order_col`` (unique within a group), as struct ``name``; null
    for a group's first row.

    Inside a bucket of ``order_col // bucket_size`` a lag gives the previous
    row; a bucket's first row takes the last row of the nearest earlier
    bucket, carried forward over the small per-bucket table.
    """
    row = F.struct(*[F.col(v) for v in values])
    tagged, group = _with_plain_keys(df.select("*", _bucket(order_col, bucket_size)), group)
    within = Window.partitionBy(*group, "_bucket").orderBy(F.col(order_col))
    tagged = tagged.withColumn("_lag", F.lag(row).over(within))
    last_of_bucket = tagged.groupBy(*group, "_bucket").agg(F.max_by(row, F.col(order_col)).alias("_last"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_bucket.select(*group, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = tagged.join(carried, [*group, "_bucket"])
    return joined.select(*df.columns, F.coalesce("_lag", "_carried").alias(name))
