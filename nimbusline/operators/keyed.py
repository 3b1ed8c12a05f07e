"""Resolving repeated writes of one key.

The store is an append-only log; a key (by default station ``id`` and ``dt``
text) may be written several times: identical resends, corrections with a
later arrival number ``seq``, and rows stored twice.  These operators pick
one row per key on read.

Every operator is one grouped aggregation: each task first reduces its own
rows per key (map-side partial aggregation), so repeated rows and a hot key
shrink before the shuffle, and a key's rows never have to meet in one
sorted window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbusline.schema import DEFAULT_KEYS

_ROW = "_kept"


def _pick(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str], latest: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in cols])
    chosen = F.max_by(row, order) if latest else F.min_by(row, order)
    return df.groupBy(*keys).agg(chosen.alias(_ROW)).select(*[F.col(f"{_ROW}.{c}").alias(c) for c in cols])


def last_write_wins(
    df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the highest ``seq``, then the lowest ``pos``.

    A null key value is a key like any other.  Rows equal in ``seq`` and
    ``pos`` are copies, so the choice is deterministic.  ``cols`` limits the
    carried columns (default: all), which keeps the shuffle narrow.
    """
    cols = list(cols or df.columns)
    return _pick(df, keys, F.struct(F.col("seq"), -F.col("pos")), cols, latest=True)


def first_seen_wins(
    df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, cols: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the lowest ``seq``, then the lowest ``pos``; later
    repeats and corrections are ignored."""
    cols = list(cols or df.columns)
    return _pick(df, keys, F.struct(F.col("seq"), F.col("pos")), cols, latest=False)


def merge_history(
    history: DataFrame, new: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Append a new scan to a kept history; the history's row wins any key.

    Within one side the lowest ``seq`` then ``pos`` wins.  ``from_history``
    tells which side a row came from.  Merging the result again with the same
    scan changes nothing.
    """
    both = history.select(*cols, F.lit(0).alias("_side")).unionByName(new.select(*cols, F.lit(1).alias("_side")))
    order = F.struct(F.col("_side"), F.col("seq"), F.col("pos"))
    kept = _pick(both, keys, order, [*cols, "_side"], latest=False)
    return kept.select(*cols, (F.col("_side") == 0).alias("from_history"))


def upsert(stored: DataFrame, new: DataFrame, cols: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Upsert: each side resolved by last write wins, and a new row replaces
    the stored row of its key.  ``from_new`` tells which side a row came from."""
    both = stored.select(*cols, F.lit(0).alias("_side")).unionByName(new.select(*cols, F.lit(1).alias("_side")))
    order = F.struct(F.col("_side"), F.col("seq"), -F.col("pos"))
    kept = _pick(both, keys, order, [*cols, "_side"], latest=True)
    return kept.select(*cols, (F.col("_side") == 1).alias("from_new"))
