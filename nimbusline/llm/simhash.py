"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Each text becomes 64 bits, one vote of all its shingles per bit.  Texts whose
fingerprints differ in few bits are linked.  For that, every fingerprint's
Hamming distances to fixed reference fingerprints, the pivots, are laid down in
a table.  Two fingerprints differ in at least as many bits as their distances
to any one pivot do, so a pair is dropped when its largest difference over the
pivots is too large, and only the pairs left are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nimbusline.llm.common import prepare, stored
from nimbusline.llm.components import connected_components
from nimbusline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)

#: Shingles whose bits are counted at once; bounds memory on long texts.
VOTES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    begins = (ends - lengths)[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(begins), VOTES):
        shingles = [line[b:e] for b, e in zip(begins[at : at + VOTES], ends[at : at + VOTES])]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=len(shingles))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(begins), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64), index=texts.index)

    return of


class _Sets:
    """Sets that grow together as their members are linked."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        above = self.above
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    def join(self, x: int, y: int) -> bool:
        """Link two members; False if they were in one set already."""
        x, y = self.top(x), self.top(y)
        self.above[x] = y
        return x != y


def close_pairs(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between fingerprints of the same cell, enough to connect all that
    chains of close pairs connect.  Rows of a cell lie together."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], cells))
    cells, prints, table = cells[order], prints[order], table[order]
    joined, out = _Sets(), []
    left = np.arange(len(prints))
    for step in range(1, len(prints)):
        # in a cell the distances to the first pivot rise, so a row too far from one is too far from all after it
        left = left[left < len(prints) - step]
        right = left + step
        near = (cells[left] == cells[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        if not len(left):
            break
        kept = np.abs(table[left] - table[right]).max(axis=1) <= max_bits
        a, b = prints[left[kept]], prints[right[kept]]
        close = np.bitwise_count(a ^ b) <= max_bits
        out += [(x, y) for x, y in zip(a[close].tolist(), b[close].tolist()) if joined.join(x, y)]
    return out


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one column of distinct fingerprints.  A pair that differs
    in so many bits differs in no more bytes, so all its other bytes are equal.
    Each fingerprint therefore goes to one cell for every choice of bytes left
    out, and each pair meets in a cell.  With two bytes left out a cell can
    hold 65,536 different fingerprints at most, however many documents there
    are, and copies of a text count once.
    """
    cells = [sum(0xFF << 8 * i for i in range(8) if i not in out) for out in combinations(range(8), max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in cells]
    value = F.col(prints.columns[0])
    keyed = prints.select(value.alias("print"), F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "rest"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last cell of a batch may go on in the next
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch])
            starts = ((batch["mask"].diff() != 0) | (batch["rest"] != batch["rest"].shift())).to_numpy()
            last = int(np.flatnonzero(starts)[-1])
            held = batch.iloc[last:]
            yield links_of(starts[:last], batch["print"].to_numpy()[:last])
        if held is not None:
            yield links_of(np.zeros(len(held), dtype=bool), held["print"].to_numpy())

    def links_of(starts: np.ndarray, found: np.ndarray) -> pd.DataFrame:
        cell = np.cumsum(starts)
        shared = np.bincount(cell)[cell] > 1 if len(cell) else starts
        pairs = close_pairs(cell[shared], found[shared].view(np.uint64), max_bits)
        return pd.DataFrame(np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return keyed.repartition("mask", "rest").sortWithinPartitions("mask", "rest").mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns doc_id, text_hash, fingerprint (long) and first, one row for each
    input row.  ``first`` names the group's first row: its doc_id, the smallest
    of the group, and its text_hash.  A group is all that chains of linked
    fingerprints reach.  A text of fewer words than a shingle is one shingle;
    one without words, or null, has fingerprint 0 and is linked like any other.
    Rows without a doc_id come last in their group.
    """
    prints = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _fingerprints(shingle_words)("text").alias("fingerprint")), "fingerprints"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    firsts = stored(prints.groupBy("fingerprint").agg(first), "fingerprints")
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    groups = roots.join(firsts, "fingerprint").groupBy("root").agg(F.min("first").alias("group_first"))
    linked = roots.join(groups, "root").select("fingerprint", "group_first")
    of_print = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return prints.join(of_print, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all
    its columns.  Of rows equal in doc_id and text one stays."""
    firsts = near_duplicate_groups(docs, **settings).select("first.doc_id", "first.text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kept = rows.join(firsts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")


def simhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prepare(spark)
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
