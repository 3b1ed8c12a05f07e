"""Score text quality with a classifier learned from positives and unlabelled text.

Good texts are known by label; what else the web holds is not.  The classifier
is fitted to documents labelled good and to unlabelled documents, given the
share of good ones among all.  The unlabelled texts' risk of being called good
holds a part that good texts cause, which the labelled ones measure; taking it
away leaves the risk on bad texts.  That difference cannot truly be negative,
so wherever a fit makes it so, the step undoes it (non-negative risk).
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.llm.common import prepare
from nimbusline.sources.tables import read_table

#: Rows that the fit uses at most: labelled good texts, and unlabelled texts.
MAX_POSITIVES = 5_000
MAX_UNLABELLED = 8_000

#: Buckets for pairs of neighbouring bytes.
PAIR_BITS = 10
FEATURES = (1 << PAIR_BITS) + 4

#: Share of good texts taken when no labelled row tells it.
USUAL_PRIOR = 0.8


def features(text: str | None) -> np.ndarray:
    """Numbers that describe how a text is written, whatever its length.

    Square roots of the shares of byte pairs, then of words that repeat the
    word before, of different words, of capitals, and the text's shortness.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES, dtype=np.float32)
    if len(raw) > 1:
        data = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
        pairs = (data[:-1] * 256 + data[1:]) * np.uint32(2654435761) >> np.uint32(32 - PAIR_BITS)
        out[:-4] = np.bincount(pairs, minlength=1 << PAIR_BITS) / len(pairs)
    if words := raw.split():
        capitals = sum(map(bytes.isupper, words))
        out[-4:] = sum(map(eq, words, words[1:])) / len(words), len(set(words)) / len(words), capitals / len(words), 1 / len(words)
    return np.sqrt(out)


@dataclass(frozen=True)
class QualityModel:
    """A weight for each feature and one for all texts."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        margins = np.array([features(t) @ self.weights for t in texts], dtype=float) + self.bias
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.03, decay: float = 1e-2) -> QualityModel:
    """Minimise the non-negative risk with logistic loss by Adam steps of
    falling length, then set the boundary by the prior."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + np.float32(0.01)
    good, mixed = ((x - mean) / spread for x in (positives, unlabelled))
    weights, bias = np.zeros(FEATURES, dtype=np.float32), np.log(prior / (1 - prior))
    first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        of_good, of_mixed = (good @ weights + bias).astype(float), (mixed @ weights + bias).astype(float)
        bad_risk = np.logaddexp(0, of_mixed).mean() - prior * np.logaddexp(0, of_good).mean()
        chance_good, chance_mixed = 1 / (1 + np.exp(-of_good)), 1 / (1 + np.exp(-of_mixed))
        counts = bad_risk > 0  # below zero the risk on bad texts adds nothing more
        pull_good = -prior * (1 - chance_good + counts * chance_good) / len(good)
        pull_mixed = counts * chance_mixed / len(mixed)
        slope = np.append(pull_good.astype(np.float32) @ good + pull_mixed.astype(np.float32) @ mixed + decay * weights, pull_good.sum() + pull_mixed.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = rate * (1 - (step - 1) / steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - move[-1]
    weights = weights / spread
    return QualityModel(weights, -boundary(unlabelled @ weights, prior))


def boundary(margins: np.ndarray, prior: float, slack: float = 0.02, smooth: float = 0.003) -> float:
    """Where to part good texts from bad ones: about a share ``prior`` of the
    unlabelled texts lies above, and within ``slack`` of that share the value
    round which they are sparsest."""
    margins = np.sort(margins)
    width = max(1, int(smooth * len(margins)))
    middle, reach = (1 - prior) * len(margins), slack * len(margins)
    low = int(np.clip(middle - reach - width / 2, 0, max(0, len(margins) - width - 1)))
    high = int(np.clip(middle + reach - width / 2, low, max(low, len(margins) - width - 1)))
    gaps = [margins[min(i + width, len(margins) - 1)] - margins[i] for i in range(low, high + 1)]
    at = low + int(np.argmax(gaps))
    return float(margins[at] + margins[min(at + width, len(margins) - 1)]) / 2


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their ids, whose labels are
    kept for measuring and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """At most so many ids, chosen by hash."""
    return ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def _sampled_features(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features of the chosen good and unlabelled documents, a row for each."""

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes(), na_action=None)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", described("text")).collect()
    good, mixed = (np.frombuffer(b"".join(sorted(r[1] for r in rows if r.good == kind)), dtype=np.float32).reshape(-1, FEATURES) for kind in (True, False))
    return good, mixed


def learn(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit the classifier to at most ``MAX_POSITIVES`` documents labelled good
    and ``MAX_UNLABELLED`` documents taken without their labels.

    No held-out document takes part.  Unless given, the prior is the share of
    good ones among all labelled documents that are not held out.  Where no
    good document is labelled, every text scores the prior.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    if prior is None:
        share = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
        prior = float(np.clip(USUAL_PRIOR if share is None else share, 0.02, 0.98))
    open_ids = docs.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = _sample(known.where("quality = 1").select("doc_id"), MAX_POSITIVES).withColumn("good", F.lit(True)).union(
        _sample(open_ids, MAX_UNLABELLED).withColumn("good", F.lit(False))
    )

    good, mixed = _sampled_features(docs, chosen)
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(FEATURES, dtype=np.float32), float(np.log(prior / (1 - prior))))
    return fit(good, mixed, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a text is good; null is scored as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), index=texts.index)

    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose text scores ``least`` or more, all columns kept.
    Repeated rows fare alike; an empty table gives no rows."""
    model = learn(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), quality_score(F.col("text"), model).alias("score"))
    return scored.where(F.col("score") >= least).select("row.*")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
