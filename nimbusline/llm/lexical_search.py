"""Rank all documents for each item of a list by the terms that both hold.

The documents are not indexed.  An Aho-Corasick automaton of all item terms
reads every text once and counts how often each of them occurs.  Every term in it has a
blank on both sides, so that it is only found as a whole term.  What the
automaton finds is a row of counts over terms; its product with the table that
says which item holds which term gives the document's scores for all items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusline.llm.common import prepare, stored
from nimbusline.sources.tables import read_table

K = 10

#: Every byte of a term as it is compared (A-Z as a-z), all others as a blank.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Cells of the table of terms and items that one pass over the documents holds.
#: It bounds the memory of the driver and of each task; more items take more passes.
PASS_CELLS = 1 << 23

#: Documents scored at once.
SCORED_ROWS = 256

COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def blanked(text: str | None) -> bytes:
    """The UTF-8 text with a blank for everything that is no part of a term,
    and a blank before and after."""
    return b" " + (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES) + b" "


def count_terms(text: bytes) -> int:
    """The number of terms in a blanked text."""
    blank = np.frombuffer(text, dtype=np.uint8) == 32
    return int((blank[:-1] & ~blank[1:]).sum())


@dataclass(frozen=True)
class Items:
    """The items of one pass: their ids, the different terms, and how often
    each item holds each of them, as (term, item): times."""

    ids: Sequence[int | None]
    terms: Sequence[bytes]
    times: dict[tuple[int, int], int]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def table(self, weights: Sequence[int]) -> np.ndarray:
        """Terms by items; a cell holds the term's weight as often as the item
        holds the term."""
        table = np.zeros((len(self.terms), len(self.ids)), dtype=np.int64)
        for (term, item), times in self.times.items():
            table[term, item] = times * weights[term]
        return table


def passes(items: Iterable[tuple[int | None, Sequence[str]]], cells: int = PASS_CELLS) -> Iterator[Items]:
    """Deal (id, texts) pairs to passes whose tables have at most ``cells``
    cells, or hold a single item."""
    ids, numbers, times = [], {}, {}
    for item_id, texts in items:
        held = Counter(term for text in texts for term in blanked(text).split())
        if ids and (len(ids) + 1) * len(numbers.keys() | held.keys()) > cells:
            yield Items(ids, list(numbers), times)
            ids, numbers, times = [], {}, {}
        for term, n in held.items():
            times[numbers.setdefault(term, len(numbers)), len(ids)] = n
        ids.append(item_id)
    if numbers:
        yield Items(ids, list(numbers), times)


def item_terms_in(docs: DataFrame, items: Items) -> DataFrame:
    """Each document's number of terms, and which item terms it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = items.automaton() if items.terms else None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], map(blanked, batch["text"])):
                found = Counter(number for _, number in automaton.iter(text.decode("latin-1"))) if automaton else {}
                rows.append((doc_id, count_terms(text), np.fromiter(found, np.int32, len(found)), np.fromiter(found.values(), np.int32, len(found))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(count, COUNTED)


def _best(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best rows of each column: scores and document ids, of equal scores
    the lower id first."""
    order = np.lexsort((doc_ids, -scores), axis=0)[:k]
    return np.take_along_axis(scores, order, axis=0), np.take_along_axis(doc_ids, order, axis=0)


def _scored(counted: DataFrame, table: np.ndarray, n_docs: int, n_all: int, k: int) -> DataFrame:
    """The k best documents of each partition for each item."""
    # each term adds less than 1,000,000 times its weight; below 2^53 sums of doubles are exact
    table = table.astype(np.float64) if table.sum(axis=0).max(initial=0) * 1_000_000 < 2**53 else table

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = np.zeros((0, table.shape[1]), dtype=np.int64)
        ids = np.zeros((0, table.shape[1]), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), SCORED_ROWS):
                rows = batch.iloc[start : start + SCORED_ROWS]
                lengths = rows["terms"].map(len).to_numpy()
                tf = np.concatenate([*rows["counts"], np.empty(0, dtype=np.int32)]).astype(np.int64)
                m = 25 + 75 * rows["n_terms"].to_numpy() * n_docs // max(n_all, 1)
                parts = np.zeros((len(rows), len(table)), dtype=table.dtype)
                place = np.repeat(np.arange(len(rows)), lengths), np.concatenate([*rows["terms"], np.empty(0, dtype=np.int32)])
                parts[place] = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(m, lengths))
                new_ids = np.repeat(rows["doc_id"].to_numpy()[:, None], table.shape[1], axis=1)
                scores, ids = _best(np.vstack([scores, (parts @ table).astype(np.int64)]), np.vstack([ids, new_ids]), k)
        rank, item = np.nonzero(scores > 0)
        yield pd.DataFrame({"item": item.astype(np.int32), "doc_id": ids[rank, item], "score": scores[rank, item]})

    return counted.select("doc_id", "n_terms", "terms", "counts").mapInPandas(score, FOUND)


def _one_pass(docs: DataFrame, items: Items, k: int) -> DataFrame:
    counted = stored(item_terms_in(docs, items), "item_terms")
    n_docs, n_all = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # one row for each term of the pass
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [floor(1000 * log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(items.terms))]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = _scored(counted, items.table(weights), n_docs, n_all, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ids = F.from_json(F.lit(str(["null" if i is None else str(i) for i in items.ids]).replace("'", "")), "array<long>")
    return stored(ranked.select(ids[F.col("item")].alias("item_id"), "rank", "doc_id", "score"), "ranked")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The k documents with the highest scores for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Returns item_id, rank (from 1), doc_id and score, which is above 0;
    of equal scores the lower doc_id ranks first.

    Terms are runs of ASCII letters and digits and of all characters outside
    ASCII; A-Z count as a-z.  A rare term weighs more than a common one, a
    repeated term counts for less each time, and for less in a long document.

    Null and empty texts hold no term: such documents are never found, and such
    items find none.  Documents without doc_id take no part.  Repeated documents
    count, and are ranked, as often as they are there.  Item rows with the same
    item_id, null included, are one item that holds the terms of all their
    different texts.
    """
    spark = docs.sparkSession
    texts = items.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    found = [_one_pass(docs, some, k) for some in passes((row["item_id"], row["texts"]) for row in texts.toLocalIterator())]
    empty = spark.range(0).selectExpr("id as item_id", "cast(id as int) as rank", "id as doc_id", "id as score")
    return reduce(DataFrame.union, found, empty)


def lexical_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    prepare(spark)
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
