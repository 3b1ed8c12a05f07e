"""Deal documents to shards of even size and keep linked ones together.

Balanced label propagation: every linked document starts in some shard.  Round
by round it asks for the shard where most of its neighbours are, and moves there
as long as the shard's quota lasts.  A shard that had to refuse many takes no part
in later choices, so that a group too large for one shard fills another.  In the
end the documents without links, and what a shard holds beyond its share, level
the sizes.

Documents with the same links choose alike, so they are first added up into
parts, at most ``SALTS`` for each combination of links however many documents
have it.  All steps are joins and aggregations of built-in functions; only tables
of at most shards times ``LOTS`` rows are broadcast or read by the application.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusline.llm.common import stored
from nimbusline.session import enable_adaptive
from nimbusline.sources.tables import read_table

SHARDS = 8

#: Rounds of moves; fewer if nothing moves any more.
ROUNDS = 6

#: Parts into which the documents with the same links are split.
SALTS = 256

#: Quotas are spent in so many lots for each shard.
LOTS = 512

#: Groups that weigh more than this share of a shard may be split.
LARGE_GROUP = 1 / 16

#: A shard that refuses more than this share of its size is closed to others.
MOST_REFUSED = 1 / 4

#: Rows of a shard that are numbered in one window, on average.
ROWS_NUMBERED = 1 << 16


def _lot(key: str | Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(LOTS)).cast("int")


def _running_total(df: DataFrame, shard: str, *order: str | Column) -> DataFrame:
    """Weight of each lot of a shard together with the lots before it."""
    before = Window.partitionBy(shard).orderBy(*order)
    return df.withColumn("total", F.sum("weight").over(before))


def _linked_parts(docs: DataFrame, capacity: float, shards: int) -> tuple[DataFrame, DataFrame]:
    """The parts that share a link with other documents.

    Gives their links (part, link, n), and their places: part, weight, the key by
    which they move (all parts of a small group have the same), the weight that
    has this key, and the shard in which they start.
    """
    parts = docs.groupBy("part").agg(F.first("kind").alias("kind"), F.first("links").alias("links"), F.sum("size").alias("weight"), F.count("*").alias("n"))
    links = parts.select("part", "kind", "weight", "n", F.explode(F.array_distinct("links")).alias("link"))
    shared = links.groupBy("link").agg(F.sum("n").alias("together"), F.sum("weight").alias("reach")).where("together > 1")
    links = stored(links.join(shared.drop("together"), "link"), "shared_links")
    large = F.max("reach") > capacity * LARGE_GROUP
    places = links.groupBy("part").agg(
        F.first("weight").alias("weight"),
        F.when(large, F.col("part")).otherwise(F.first("kind")).alias("key"),
        F.when(large, F.first("weight")).otherwise(F.max("reach")).alias("reach"),
    )
    return links.select("part", "link", "n"), stored(places.withColumn("shard", F.pmod(F.xxhash64("part"), F.lit(shards)).cast("int")), "places")


def _move(links: DataFrame, places: DataFrame, capacity: float, closed: set[int], seed: int) -> tuple[DataFrame, set[int], bool]:
    """One round: the new places, the shards that had to refuse many parts, and
    whether any part moved."""
    near = links.join(places.select("part", "shard"), "part").groupBy("link", F.col("shard").alias("near")).agg(F.sum("n").alias("votes"))
    votes = links.join(near, "link").groupBy("part", "near").agg(F.sum("votes").alias("votes"), (F.sum("n") - F.first("n")).alias("repeats"))
    # a part counts for its own shard once, not for each of its links
    votes_for = F.col("votes") - F.when(F.col("near") == F.col("shard"), F.col("repeats")).otherwise(0)
    # the last term settles ties, in the same way for all that move by one key
    order = F.struct(votes_for, F.xxhash64("key", "near"))
    allowed = (F.col("near") == F.col("shard")) | ~F.col("near").isin(sorted(closed))
    chosen = votes.join(places, "part").where(allowed).groupBy(*places.columns).agg(F.max_by("near", order).alias("target"))
    chosen = stored(chosen.withColumn("lot", F.when(F.col("target") == F.col("shard"), -1).otherwise(_lot("key", seed))), "chosen")

    asked = chosen.groupBy("target", "lot").agg(F.sum("weight").alias("weight"))
    asked = _running_total(asked, "target", "lot").withColumn("fits", F.col("total") <= capacity)
    moves = F.col("fits") & (F.col("lot") >= 0)
    moved = chosen.join(F.broadcast(asked.select("target", "lot", "fits")), ["target", "lot"])
    moved = moved.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard")))
    asking = asked.where("lot >= 0").groupBy("target").agg(*[F.sum(F.when(c, F.col("weight")).otherwise(0)) for c in (F.col("fits"), ~F.col("fits"))]).collect()
    full = {shard for shard, _, refused in asking if refused > capacity * MOST_REFUSED}
    return stored(moved.select(*places.columns), "places"), full, any(taken for _, taken, _ in asking)


def _deal(cells: list[tuple[int, int]], loads: dict[int, int], shards: int) -> list[int]:
    """The shard for each cell: the heaviest first, to the shard with least."""
    heap = [(loads.get(s, 0), s) for s in range(shards)]
    heapq.heapify(heap)
    given = [0] * (1 + max((cell for cell, _ in cells), default=0))
    for cell, weight in sorted(cells, key=lambda c: (-c[1], c[0])):
        load, shard = heap[0]
        given[cell] = shard
        heapq.heapreplace(heap, (load + weight, shard))
    return given


def _cell(weight: str, key: str) -> Column:
    """Documents of similar weight and the same lot are levelled together."""
    return F.floor(F.log2(F.greatest(F.col(weight), F.lit(1)))).cast("int") * LOTS + _lot(key, -1)


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add the column shard, from 0, to rows with doc_id, size and links.

    ``size`` is a whole number above 0; the shards' sums of it come out nearly
    equal.  Documents that share a value of the array ``links`` are linked; few
    links lead from one shard to another.  Groups up to a sixteenth of a shard stay whole
    unless there is no room, larger ones fill one shard after another.

    Null or empty ``links`` leave a document free to go anywhere.  Rows with the
    same doc_id and links, repeated ones among them, stay together.
    """
    kind = F.xxhash64("links")
    docs = stored(docs.withColumn("kind", kind).withColumn("part", F.xxhash64(kind, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))), "sized")
    capacity = (docs.agg(F.sum("size")).first()[0] or 0) / shards
    links, places = _linked_parts(docs, capacity, shards)
    closed: set[int] = set()
    for seed in range(rounds):
        places, full, moved = _move(links, places, capacity, closed, seed)
        closed |= full
        if not moved:
            break

    lots = places.groupBy("shard", _lot("key", rounds).alias("lot")).agg(F.sum("weight").alias("weight"))
    lots = _running_total(lots, "shard", "lot").withColumn("stays", F.col("total") <= capacity)
    loads = dict(lots.where("stays").groupBy("shard").agg(F.sum("weight")).collect())
    places = places.withColumn("lot", _lot("key", rounds)).join(F.broadcast(lots.select("shard", "lot", "stays")), ["shard", "lot"])
    places = places.select("part", F.when(F.col("stays"), F.col("shard")).alias("own"), _cell("reach", "key").alias("cell"))
    placed = docs.join(places, "part", "left").withColumn("cell", F.coalesce("cell", _cell("size", "part")))
    placed = stored(placed, "placed")
    cells = placed.where("own is null").groupBy("cell").agg(F.sum("size")).collect()
    given = F.split(F.lit(",".join(map(str, _deal([tuple(c) for c in cells], loads, shards)))), ",")
    return placed.withColumn("shard", F.coalesce("own", given[F.col("cell")].cast("int"))).drop("kind", "part", "own", "cell")


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, without gaps, as the column slot.

    The rows are numbered in ranges of hashes, to which the number of rows in the
    ranges before is added.
    """
    ranges = max(64, placed.count() // ROWS_NUMBERED)
    placed = placed.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id")) - 1
    return placed.withColumn("slot", place).join(first, ["shard", "range"]).withColumn("slot", F.col("first") + F.col("slot")).drop("range", "first")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each document and its slot there; equal texts are linked.

    Returns doc_id, size (the text's bytes and one more), text_crc32, shard and
    slot.  Null texts count as empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.array(F.xxhash64(text)).alias("links"))
    return with_slots(balanced_shards(rows, shards)).select("doc_id", "size", "text_crc32", "shard", "slot")


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    enable_adaptive(spark)
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
