"""Score documents with n-gram counts of the whole corpus and stupid backoff.

A word's score is the relative frequency of the longest n-gram that ends in it
and was seen often enough; every step to a shorter one costs a fixed factor.

The documents are dealt to shelves of bounded size.  A shelf lists each of its
n-grams once, with its count, and sends every part of the list to the hash
partition that owns it.  A partition adds up what all shelves sent and answers
each in its own order.  So an n-gram weighs one entry a shelf, however often it
occurs, and the sums per document are made where the texts already are.  The
lists are sorted, so only the gaps between hashes are sent, compressed.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nimbusline.llm.common import prepare, word_count
from nimbusline.sources.tables import read_table

#: Longest n-gram.
ORDER = 3

#: Factor for each step to a shorter n-gram.
BACKOFF = 0.4

#: An n-gram seen less often says little beyond its own document.
LEAST_COUNT = 2

#: Bytes of text on a shelf.  It bounds the memory of a task; with larger
#: shelves fewer entries are sent.
SHELF_BYTES = 8 << 20

#: Shelves' worth of n-grams that one hash partition adds up.  With fewer
#: partitions than shelves, fewer and longer lists are sent.
SHELVES_A_PARTITION = 3

#: Bits that tell apart the n-grams of a shelf's worth.  A hash has these and
#: as many more as it takes to number the shelves, 64 at most, so a mix-up
#: stays as unlikely (about one n-gram in 10^8) while the corpus grows.
SHELF_BITS = 48


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^64, compressed byte by byte: all lowest bytes first, and
    so on.  The high bytes of small numbers are alike and take no room."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


class _WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word)
        return found


class Grams:
    """All n-grams of a shelf's texts.

    ``hashes[k]`` holds for each word the (k+1)-gram that ends in it; ``whole``
    says if the text has that many words before.  Hashes have ``bits`` bits.
    """

    def __init__(self, texts: Iterable[str | None], order: int, bits: int = 64):
        known, words, lengths = _WordHashes(), [], []
        for text in texts:
            found = (text or "").encode("utf-8", "surrogatepass").lower().split()
            words.append(np.fromiter(map(known.__getitem__, found), dtype=np.uint64, count=len(found)))
            lengths.append(len(found))
        self.lengths = np.array(lengths, dtype=np.int64)
        single = np.concatenate([*words, np.empty(0, dtype=np.uint64)])
        place = np.arange(len(single)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.hashes, self.whole = [single], [place >= 0]
        for k in range(1, order):
            mixed = np.roll(self.hashes[-1], 1) * np.uint64(0x9E3779B97F4A7C15) + single
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            self.hashes.append(mixed ^ mixed >> np.uint64(32))
            self.whole.append(place >= k)
        self.hashes = [h >> np.uint64(64 - bits) for h in self.hashes]

    def distinct(self, **extras):
        """Each n-gram's hash once, in order."""
        return np.unique(np.concatenate([h[w] for h, w in zip(self.hashes, self.whole)]), **extras)

    def scores(self, totals: np.ndarray, words_in_all: int, least: int, backoff: float) -> np.ndarray:
        """Sum of the logarithmic scores of each text's words, given the corpus
        counts of :meth:`distinct`."""
        _, where = self.distinct(return_inverse=True)
        counts, at = [], 0
        for whole in self.whole:
            count = np.zeros(len(whole))
            count[whole] = totals[where[at : at + whole.sum()]]
            at += whole.sum()
            counts.append(count)
        score = np.log(np.maximum(counts[0], 1) / max(words_in_all, 1))
        for k in range(1, len(counts)):
            seen = counts[k] >= least
            before = np.roll(counts[k - 1], 1)
            score = np.where(seen, np.log(np.where(seen, counts[k], 1) / np.where(seen, before, 1)), score + np.log(backoff) * self.whole[k])
        ends = np.cumsum(self.lengths)
        sums = np.concatenate(([0.0], np.cumsum(score)))
        return sums[ends] - sums[ends - self.lengths]


def backoff_scores(docs: DataFrame, order: int = ORDER, least: int = LEAST_COUNT, backoff: float = BACKOFF) -> DataFrame:
    """The log score of each document under the n-gram counts of all ``docs``.

    Returns doc_id, n_words, log_score (the sum over its words) and mean_score
    (per word), one row for each input row.  Words are parted by white space,
    and A-Z counts as a-z.  Null and empty texts have no words, log_score 0 and
    a null mean.  Repeated rows count as often as they are there.
    """
    size, words_in_all = docs.agg(F.sum(F.octet_length("text")), F.sum(word_count(F.col("text")))).first()
    shelves = max(1, ceil((size or 0) / SHELF_BYTES))
    partitions, bits = ceil(shelves / SHELVES_A_PARTITION), min(64, SHELF_BITS + shelves.bit_length())
    bounds = np.array([(part << bits) // partitions for part in range(partitions)], dtype=np.uint64)
    words_in_all = words_in_all or 0

    def send(shelf: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found, counts = Grams(rows["text"], order, bits).distinct(return_counts=True)
        cuts = np.append(np.searchsorted(found, bounds), len(found))
        parts = [(p, shelf[0], packed(np.diff(found[a:b], prepend=bounds[p])), packed(counts[a:b])) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pd.DataFrame(parts, columns=["part", "shelf", "gaps", "counts"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.cumsum(unpacked(gaps), dtype=np.uint64) for gaps in rows["gaps"]]
        _, where = np.unique(np.concatenate(lists), return_inverse=True)
        totals = np.bincount(where, np.concatenate([unpacked(counts) for counts in rows["counts"]]))[where]
        cuts = np.cumsum([len(grams) for grams in lists])[:-1]
        return pd.DataFrame({"shelf": rows["shelf"], "part": rows["part"], "totals": [packed(t) for t in np.split(totals, cuts)]})

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        totals = np.concatenate([np.empty(0), *map(unpacked, answers.sort_values("part")["totals"])])
        grams = Grams(rows["text"], order, bits)
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "n_words": grams.lengths, "log_score": grams.scores(totals, words_in_all, least, backoff)})

    shelved = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shelves)).cast("int").alias("shelf"))
    sent = shelved.groupBy("shelf").applyInPandas(send, "part int, shelf int, gaps binary, counts binary")
    answers = sent.groupBy("part").applyInPandas(add_up, "shelf int, part int, totals binary")
    scores = shelved.groupBy("shelf").cogroup(answers.groupBy("shelf")).applyInPandas(score, "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the wording of each document is within the whole corpus."""
    prepare(spark)
    return backoff_scores(read_table(spark, tables_dir, "documents"))
