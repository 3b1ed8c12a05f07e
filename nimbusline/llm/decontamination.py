"""Find benchmark passages in documents by a word-wise Wu-Manber search.

Every run of ten words of a benchmark item is a window to look for.  The
search looks at the last two words of where a window could lie.  A shift table
says how far to jump when no window holds that pair near its end, so most
words are never looked at.  Pairs that end a window lead to a bucket of the
windows with that ending, and a direct comparison settles each of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.llm.common import prepare, stored
from nimbusline.sources.tables import read_table

#: Words in a window; a shorter item is a window of its own.
WINDOW = 10

#: Characters of benchmark text that one pass over the documents looks for.
#: It bounds the search tables that the driver and every task hold; a larger
#: benchmark takes more passes.
PASS_CHARS = 2_000_000

#: Lower-cases A-Z and turns ASCII characters that part words into spaces.
_SPLITS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))

FOUND = "begins array<long>, ends array<long>, items array<string>, n_words long"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters outside ASCII, with A-Z in
    lower case.  Null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPLITS).split()


class WindowSearch:
    """Wu-Manber search for windows that all have the same number of words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shifts: dict = {}
        self.buckets: dict = defaultdict(list)

    def blocks(self, text: list[bytes]) -> list:
        """The block that starts at each word."""
        return text if self.block == 1 else list(zip(text, text[1:]))

    def add(self, item: str, text: list[bytes], start: int) -> None:
        """Look for the window of ``text`` at ``start`` in the name of ``item``."""
        blocks = self.blocks(text[start : start + self.length])
        for back, block in enumerate(reversed(blocks)):
            self.shifts[block] = min(back, self.shifts.get(block, back))
        self.buckets[blocks[-1]].append((item, text, start))

    def find(self, text: list[bytes]) -> Iterator[tuple[int, str]]:
        """Start and item of every occurrence."""
        blocks = self.blocks(text)
        jump, furthest, length = self.shifts.get, self.furthest, self.length
        at, end = length - self.block, len(blocks)
        while at < end:
            if step := jump(blocks[at], furthest):
                at += step
                continue
            first = at - length + self.block
            here = text[first : first + length]
            for item, words_of_item, start in self.buckets[blocks[at]]:
                if words_of_item[start] == here[0] and words_of_item[start : start + length] == here:
                    yield first, item
            at += 1


def searches(items: list[tuple[str, str | None]], window: int) -> list[WindowSearch]:
    """One search for each window length among the items."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in dict.fromkeys(items):
        if found := words(text):
            length = min(window, len(found))
            search = by_length.setdefault(length, WindowSearch(length))
            for start in range(len(found) - length + 1):
                search.add(item, found, start)
    return list(by_length.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """Benchmark items in lots of bounded size."""
    lot, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        lot.append(tuple(row))
        size += len(row[1] or "")
        if size >= PASS_CHARS:
            yield lot
            lot, size = [], 0
    yield lot


def _marker(items: list[tuple[str, str | None]], window: int):
    looked_for = searches(items, window)

    @F.pandas_udf(FOUND)
    def mark(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for document in map(words, texts):
            hits = [(start, start + search.length, item) for search in looked_for for start, item in search.find(document)]
            spans = merged([(begin, end) for begin, end, _ in hits])
            rows.append(([b for b, _ in spans], [e for _, e in spans], sorted({item for *_, item in hits}), len(document)))
        return pd.DataFrame(rows, columns=["begins", "ends", "items", "n_words"])

    return mark


def _merged_spans(begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """The spans of each row, from several passes, as disjoint ones."""
    spans = [merged(list(zip(b.tolist(), e.tolist()))) for b, e in zip(begins, ends)]
    return pd.DataFrame({"begins": [[b for b, _ in s] for s in spans], "ends": [[e for _, e in s] for s in spans]})


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns row (a struct of all input columns) and found: the disjoint word
    spans inside any occurring window (begins, ends), the items that own such
    windows, and the number of words.  Every input row gives one row.  A null
    or empty text has no words and no hits, and a null or empty item no
    windows.  Repeated items count once; items without an id share an empty
    name.  An empty benchmark hits nothing.

    A benchmark of several passes is searched for pass by pass.  Each pass
    writes what it found before the next one builds its search tables, so no
    process ever holds those of two passes.
    """
    rows, passes = docs.select(F.struct("*").alias("row")), _passes(benchmark)
    first, second = next(passes), next(passes, None)
    if second is None:
        return rows.select("row", _marker(first, window)("row.text").alias("found"))
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "searched")
    found = stored(rows.select("at", _marker(first, window)("row.text").alias("found")), "hits")
    for items in chain([second], passes):
        hits = rows.select("at", _marker(items, window)("row.text").alias("found"))
        found = found.union(stored(hits.where(F.size("found.items") > 0), "hits"))
    every = [F.flatten(F.collect_list(f"found.{c}")).alias(c) for c in ("begins", "ends", "items")]
    join_spans = F.pandas_udf(_merged_spans, "begins array<long>, ends array<long>")
    found = found.groupBy("at").agg(*every, F.max("found.n_words").alias("n_words")).withColumn("spans", join_spans("begins", "ends"))
    whole = F.struct("spans.begins", "spans.ends", F.array_sort(F.array_distinct("items")).alias("items"), "n_words")
    return rows.join(found.select("at", whole.alias("found")), "at").select("row", "found")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs, all columns kept."""
    return benchmark_hits(docs, benchmark, window).where(F.size("found.items") == 0).select("row.*")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, the words inside benchmark windows, and a digest
    of the items found."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate(F.zip_with("found.begins", "found.ends", lambda b, e: e - b), F.lit(0).cast("long"), lambda total, n: total + n)
    return hits.select(
        "row.doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
