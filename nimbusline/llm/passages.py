"""Find passages that documents repeat from one another, also with changes.

Runs of five words at winnowed places are a text's seeds, and so are fewer runs
of sixteen.  Every seed points to the first document that holds it.  The seeds that a document shares with one
such document are chained: a chain keeps their order in both texts, and gaps
between seeds cost.  The words round each chain are then aligned, which finds
the ends of the passage and how much of it is the same.  A chain with too many
differing words is parted where its gap is widest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nimbusline.llm.common import prepare, stored
from nimbusline.sources.tables import read_table

#: Words in a seed.
SEED_WORDS = 5

#: Of so many neighbouring seeds one is kept at least, the same in every text.
WINDOW = 6

#: Words in a long seed, and of how many neighbouring ones one is kept.  A phrase
#: that many texts use seldom fills one, so it cannot hide who shares a passage.
LONG_SEED_WORDS = 16
LONG_WINDOW = 30

#: Share of a passage's words that must be the same, in order.
LIKENESS = 0.8

#: Words of repeated text in a row that count.  The ends of a changed passage
#: may not align, so passages of fifty words need some room.
LEAST_WORDS = 45

#: What a word between two seeds costs, in each text, and the most words
#: between seeds of one passage.
GAP_COST = 0.1
MOST_GAP = 60

#: Words looked at beyond both ends of a chain.
MARGIN = 64

#: How many equal words a differing one beyond a chain's end takes to outweigh.
#: More would cut changed passages short at a change near their ends.
MISMATCH = 1.5

#: Where the gain has fallen so far below its best, a passage grows no further;
#: else it could reach over other words into the next passage.
MOST_LOSS = 10

#: Most words that a text may have more than the other at one place there.
SKIP = 3
SKIPS = [(p, q) for p in range(SKIP + 1) for q in range(SKIP + 1) if p != q]

PUNCTUATION = bytes(b for b in range(0x80) if not chr(b).isalnum())

Span = tuple[int, int, int, int]

SEEDS = "hashes array<long>, places array<int>"
CHAINED = "array<struct<first_id:long,start:int,end:int,first_start:int,first_end:int>>"
PARTS = ("from", "to", "first_from", "first_to", "likeness")
ALIGNED = "array<struct<from:int,to:int,first_from:int,first_to:int,likeness:double>>"


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit number for each word, the same whatever its case and the
    punctuation at its letters."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    known = {w: xxh64_intdigest(w.translate(None, PUNCTUATION) or w) for w in set(found)}
    return np.fromiter(map(known.__getitem__, found), dtype=np.uint64, count=len(found))


def seeds(codes: np.ndarray, words: int = SEED_WORDS, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds that are smallest in some window."""
    count = len(codes) - words + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(words):
        hashes = (hashes ^ codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    window = min(window, count)
    smallest = sliding_window_view(hashes, window).min(axis=1)
    highest = sliding_window_view(np.pad(smallest, window - 1), window).max(axis=1)
    places = np.flatnonzero(hashes == highest)
    places = places[np.append(True, np.diff(hashes[places]) != 0)]  # a word said over and over gives one seed
    return hashes[places], places


def all_seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of a text's short and long seeds."""
    (short, places), (long, long_places) = seeds(codes), seeds(codes, LONG_SEED_WORDS, LONG_WINDOW)
    return np.concatenate([short, long]), np.concatenate([places, long_places])


class PrefixMaxima:
    """A Fenwick tree of the best (value, owner) up to each rank."""

    def __init__(self, size: int):
        self.best = [(-np.inf, -1)] * (size + 1)

    def put(self, rank: int, entry: tuple[float, int]) -> None:
        while rank < len(self.best):
            self.best[rank] = max(self.best[rank], entry)
            rank += rank & -rank

    def upto(self, rank: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while rank:
            found = max(found, self.best[rank])
            rank &= rank - 1
        return found


def linked(places: Sequence[int], others: Sequence[int]) -> list[list[int]]:
    """Chains of matching seeds, each as the seeds' indexes in order.

    ``places`` rise.  A seed is worth its words and follows the seed before it
    in both texts that leaves most after the cost of the gap.
    """
    rank = {y: r for r, y in enumerate(sorted(set(others)), 1)}
    tree, worth, before = PrefixMaxima(len(rank)), [], []
    for i, (x, y) in enumerate(zip(places, others)):
        value, owner = tree.upto(rank[y] - 1)
        gain = value - GAP_COST * (x + y)
        worth.append(SEED_WORDS + max(0.0, gain))
        before.append(owner if gain > 0 else -1)
        tree.put(rank[y], (worth[i] + GAP_COST * (x + y), i))
    out, used = [], [False] * len(worth)
    for last in sorted(range(len(worth)), key=lambda i: -worth[i]):
        at, chain = last, []
        while at >= 0 and not used[at]:
            used[at] = True
            chain.append(at)
            up = before[at]
            if up < 0 or used[up] or max(places[at] - places[up], others[at] - others[up]) > MOST_GAP:
                out.append(chain[::-1])
                chain = []
            at = up
    return out


def chains(places: Sequence[int], others: Sequence[int]) -> list[Span]:
    """Passages as (start, end, other start, other end) from matching seeds."""
    return [(places[c[0]], places[c[-1]] + SEED_WORDS, others[c[0]], others[c[-1]] + SEED_WORDS) for c in linked(places, others)]


def same_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.  Each bit of one long integer
    stands for a word of ``a``, so a word of ``b`` is one step."""
    if np.array_equal(a, b):
        return len(a)
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full = open_words = (1 << len(a)) - 1
    for y in b.tolist():
        hit = open_words & where.get(y, 0)
        open_words = (open_words + hit | open_words - hit) & full
    return len(a) - open_words.bit_count()


def best_end(a: np.ndarray, b: np.ndarray) -> tuple[int, float]:
    """How many words two texts go on alike, read from here, and what they gain."""
    size = min(len(a), len(b))
    if not size:
        return 0, 0
    gain = np.cumsum(np.where(a[:size] == b[:size], 1, -MISMATCH))
    lost = np.maximum.accumulate(np.maximum(gain, 0)) - gain > MOST_LOSS
    gain = gain[: int(lost.argmax()) or size]
    best = int(gain.argmax())
    return (best + 1, float(gain[best])) if gain[best] > 0 else (0, 0)


def grown(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts go on alike, word by word."""
    return best_end(a, b)[0]


def onward(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many words of each text go on alike, also past words that only one has."""
    i = j = grown(a, b)
    while True:
        best = (0, i, j)
        x, y = a[i : i + SKIP + 2].tolist(), b[j : j + SKIP + 2].tolist()
        for p, q in SKIPS:
            if x[p : p + 2] == y[q : q + 2] != []:
                size, gain = best_end(a[i + p :], b[j + q :])
                best = max(best, (gain - MISMATCH * max(p, q), i + p + size, j + q + size))
        if best[0] <= 0:
            return i, j
        _, i, j = best


def judged(a: np.ndarray, b: np.ndarray, span: Span) -> tuple[Span, float]:
    """A passage grown at both ends, and the share of its words that are the same."""
    start, end, other_start, other_end = span
    before, other_before = onward(a[:start][::-1], b[:other_start][::-1])
    after, other_after = onward(a[end:], b[other_end:])
    start, end, other_start, other_end = start - before, end + after, other_start - other_before, other_end + other_after
    return (start, end, other_start, other_end), same_words(a[start:end], b[other_start:other_end]) / max(end - start, other_end - other_start)


def shared_runs(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Places in two texts of the runs of a seed's length that both hold; a run
    that the second repeats counts where it stands first."""
    if min(len(a), len(b)) < SEED_WORDS:
        return [], []
    where: dict[bytes, int] = {}
    for place, run in enumerate(sliding_window_view(b, SEED_WORDS)):
        where.setdefault(run.tobytes(), place)
    found = [(place, where.get(run.tobytes(), -1)) for place, run in enumerate(sliding_window_view(a, SEED_WORDS))]
    return [x for x, y in found if y >= 0], [y for _, y in found if y >= 0]


def alike(a: np.ndarray, b: np.ndarray, span: Span, likeness: float) -> list[tuple[Span, float]]:
    """The parts of a chain that are alike enough.

    A chain that is not is parted at its widest gap, as two passages may lie
    near each other, and each part is judged by itself.
    """
    whole = judged(a, b, span)
    if whole[1] >= likeness:
        return [whole]
    start, end, other_start, other_end = span
    places, others = shared_runs(a[start:end], b[other_start:other_end])
    out, left = [], linked(places, others)
    while left:
        chain = left.pop()
        x, y = [start + places[i] for i in chain], [other_start + others[i] for i in chain]
        part = judged(a, b, (x[0], x[-1] + SEED_WORDS, y[0], y[-1] + SEED_WORDS))
        if part[1] >= likeness:
            out.append(part)
        elif len(chain) > 1:
            cut = int(np.maximum(np.diff(x), np.diff(y)).argmax()) + 1
            left += [chain[:cut], chain[cut:]]
    return out


def _read(texts: pd.Series) -> pd.Series:
    """Two bytes for each word; a seed's words together still tell it."""
    return pd.Series([word_codes(text).astype("<u2").tobytes() for text in texts], dtype=object)


def _seeds(codes: pd.Series) -> pd.DataFrame:
    found = [all_seeds(np.frombuffer(c, dtype="<u2").astype(np.uint64)) for c in codes]
    return pd.DataFrame([(hashes.view(np.int64), places.astype(np.int32)) for hashes, places in found], columns=["hashes", "places"])


def _chained(ids: pd.Series, places: pd.Series, others: pd.Series) -> pd.Series:
    """The three arrays of each document go by id, then by place."""

    def of(ids: np.ndarray, places: np.ndarray, others: np.ndarray) -> list[dict]:
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        places, others = places.tolist(), others.tolist()
        return [
            {"first_id": int(ids[a]), "start": s, "end": e, "first_start": fs, "first_end": fe}
            for a, b in zip(cuts, cuts[1:])
            for s, e, fs, fe in chains(places[a:b], others[a:b])
        ]

    return pd.Series([of(*row) for row in zip(ids, places, others)], dtype=object)


def _aligned(own: pd.Series, first: pd.Series, lead: pd.Series, size: pd.Series, first_size: pd.Series, likeness: pd.Series) -> pd.Series:
    """Passages of each pair of texts, with places from the chain's start."""

    def of(a: bytes, b: bytes, lead: int, n: int, m: int, likeness: float) -> list[dict]:
        found = alike(np.frombuffer(a, dtype="<u2"), np.frombuffer(b, dtype="<u2"), (lead, lead + n, lead, lead + m), likeness)
        return [dict(zip(PARTS, (*(int(place) - lead for place in span), share))) for span, share in found]

    return pd.Series([of(*row) for row in zip(own, first, lead, size, first_size, likeness)], dtype=object)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, likeness: float = LIKENESS) -> DataFrame:
    """Passages of documents that an earlier document holds too.

    Returns doc_id, start and end (words, end exclusive), first_id, first_start
    and first_end (where the first document with these words has them), and
    likeness, the share of words that are the same in order.  Documents that
    share a passage point to the first of them, so a passage in many documents
    gives about one row for each; all of them are linked through it.  Near the
    ends of a passage a later document may be the first with a seed.  Where
    neighbouring parts of a passage come from different documents, each part is
    a row, and their words count together towards ``least_words``.

    Words are parted by white space.  A-Z counts as a-z, and punctuation counts
    only where a word has nothing else.  Rows without a doc_id take no part; rows that share one count as one document.  Null,
    empty and short texts repeat nothing.
    """
    read, seeds_of = F.pandas_udf(_read, "binary"), F.pandas_udf(_seeds, SEEDS)
    chained_by_document, align = F.pandas_udf(_chained, CHAINED), F.pandas_udf(_aligned, ALIGNED)
    texts = stored(docs.where(F.col("doc_id").isNotNull()).select("doc_id", read("text").alias("codes")), "words")
    found = texts.select("doc_id", seeds_of("codes").alias("seeds")).select("doc_id", F.inline(F.arrays_zip("seeds.hashes", "seeds.places"))).toDF("doc_id", "hash", "place")
    firsts = found.groupBy("hash").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    firsts = firsts.select("hash", F.col("first.doc_id").alias("first_id"), F.col("first.place").alias("first_place"))
    shared = found.join(firsts, "hash").where("doc_id != first_id").groupBy("doc_id")
    matches = shared.agg(F.sort_array(F.collect_set(F.struct("first_id", "place", "first_place"))).alias("m"))
    chained = stored(matches.select("doc_id", F.inline(chained_by_document("m.first_id", "m.place", "m.first_place"))), "chains")

    def words_round(start: str, end: str):
        return F.substr("codes", 2 * (F.col(start) - F.col("lead")) + 1, 2 * (F.col(end) - F.col(start) + F.col("lead") + MARGIN))

    codes = texts.select("doc_id", "codes")
    pairs = chained.withColumn("lead", F.least("start", "first_start", F.lit(MARGIN)))
    pairs = pairs.join(codes, "doc_id").withColumn("own", words_round("start", "end")).drop("codes")
    pairs = pairs.join(codes.withColumnRenamed("doc_id", "first_id"), "first_id").withColumn("first", words_round("first_start", "first_end")).drop("codes")
    aligned = align("own", "first", "lead", F.col("end") - F.col("start"), F.col("first_end") - F.col("first_start"), F.lit(float(likeness)))
    passages = pairs.select("doc_id", "start", "first_id", "first_start", F.inline(aligned)).select(
        "doc_id",
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("start") + F.col("to")).alias("end"),
        "first_id",
        (F.col("first_start") + F.col("first_from")).alias("first_start"),
        (F.col("first_start") + F.col("first_to")).alias("first_end"),
        "likeness",
    )
    passages = passages.distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start", "end", "first_id", "first_start", "first_end")
    apart = F.coalesce(F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stretch = Window.partitionBy("doc_id", "stretch")
    together = passages.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(in_order))
    together = together.withColumn("words", F.max("end").over(stretch) - F.min("start").over(stretch))
    return together.where(F.col("words") >= least_words).drop("apart", "stretch", "words")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that documents repeat from earlier ones."""
    prepare(spark)
    return repeated_passages(read_table(spark, tables_dir, "documents"))
