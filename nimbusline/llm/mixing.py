"""Mix document sources towards target weights by repeating documents.

The words of each source are summed, a share of the whole is set for each
source as its target, and the ratio of the two is the source's repetition
rate.  A document then goes into the mix floor(rate) times, plus once more
with a probability equal to the rate's fraction, drawn from a seeded hash of
the document, so that a rerun makes the same mix.  A few long documents can take
a small source far from its target; so several seeds are tried, and each source uses
the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusline.llm.common import prepare, stored, unit_hash, word_count
from nimbusline.sources.tables import read_table

#: Weights dealt to the sources in code point order, over and over.
WEIGHT_CYCLE = (5, 2, 1)

#: No source, and so no document, is taken more often than this on average.
MOST_REPEATS = 3

SEED = 20260301

#: Seeds tried for each source.
TRIALS = 32

#: Sources whose rates are sent to every executor; with more of them the
#: rates are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give each source (one row each) the next weight of a repeating cycle.

    Sources go by code point, the null source last.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = F.row_number().over(order) - 1
    weights = F.array(*map(F.lit, cycle))
    return sizes.withColumn("weight", F.element_at(weights, (place % len(cycle) + 1).cast("int")))


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source: source, source_size, weight.  The
    targets share the sum of all sizes by weight.  A target stops at
    ``most_repeats`` times its source's size, and what is over goes to the
    others by weight until no target is above its stop.

    A source that stops early has a small stop for its weight.  In the order
    of that ratio the stopped sources therefore come first, and the first one
    that need not stop gives the words per unit of weight for it and all that
    follow.
    """
    stop = F.col("source_size") * most_repeats
    ratio = F.when(F.col("weight") > 0, stop / F.col("weight")).otherwise(F.lit(0.0))
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = (
        sizes.withColumn("stop", stop)
        .withColumn("ratio", ratio)
        .withColumn("level", F.when(left_weight > 0, left_words / left_weight))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
    )
    target = F.least(F.col("stop").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("stop")))
    return ranked.select("source", "source_size", target.alias("target"))


def repetitions(docs: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE, most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """For each row of ``docs`` its words and how many copies the mix takes.

    Returns row (a struct of all input columns), size, source_size, target
    and copies.  Every input row gives one row.  A null or empty text has
    size 0; rows that are equal in doc_id and text get the same number of
    copies; null is a source of its own.  An empty table gives no rows.
    """
    draw = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(per_source, cycle), most_repeats)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats)))).otherwise(F.lit(1.0))
    targets = targets.withColumn("rate", rate).withColumn("whole", F.floor("rate")).withColumnRenamed("source", "of_source")
    few = per_source.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES

    def small(per_source: DataFrame) -> DataFrame:
        return F.broadcast(per_source) if few else per_source

    def one_more(trial: Column) -> Column:
        return unit_hash("draw", trial, seed=seed) < F.col("rate") - F.col("whole")

    known = F.col("source").eqNullSafe(F.col("of_source"))
    missed = [F.abs(F.sum(F.col("size") * (F.col("whole") + one_more(F.lit(t)).cast("long"))) - F.first("target")) for t in range(TRIALS)]
    nearest = F.array_min(F.array(*[F.struct(m.alias("missed"), F.lit(t).alias("trial")) for t, m in enumerate(missed)]))["trial"]
    trials = sizes.join(small(targets), known).groupBy(F.col("source").alias("of_source")).agg(nearest.alias("trial"))
    targets = stored(targets.join(trials.withColumnRenamed("of_source", "_of"), F.col("of_source").eqNullSafe(F.col("_of"))).drop("_of"), "rates")

    sized = docs.select(F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), draw.alias("draw"))
    copies = (F.col("whole") + one_more(F.col("trial")).cast("long")).alias("copies")
    return sized.join(small(targets), known).select("row", "size", "source_size", "target", copies)


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Returns the columns of ``docs``; see :func:`repetitions` for the rules.
    """
    taken = repetitions(docs, **settings).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words
    that the mix takes from it, repeats counted."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return repetitions(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
