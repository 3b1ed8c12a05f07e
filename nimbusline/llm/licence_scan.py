"""Find paragraphs that put a document under a known licence.

A logistic regression over single words and word pairs, trained on licence
notices and on the paragraphs of the whole corpus, names the licence family.  How
sure it must be is set on corpus paragraphs and on notices of other licences that
it was not trained on.  A family counts only if the paragraph also holds most of one
of its notices, and no words that name another version or variant.
All of it is made of built-in column functions and Spark's own learner.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.llm.common import stored
from nimbusline.llm.licence_templates import DENIAL, OTHERS, TEMPLATES, VARIANTS
from nimbusline.session import enable_adaptive
from nimbusline.sources.tables import read_table

UNKNOWN = "unknown"

#: A paragraph is judged if it holds one of these; every notice does.
LICENCE_WORDS = r"(?i)licen[cs]|copyright|permission|permitted|redistribut|warrant"

#: Share of a notice's words and word pairs that a paragraph must hold.
CONFIRMED = 0.8

#: Words looked at before and after a line; the longest notice has fewer.
AROUND = 40

#: The corpus paragraphs weigh at most this many times as much as the notices, or
#: the few notices would count for nothing in a large corpus.
BACKGROUND_WEIGHT = 40

#: Share of background paragraphs that may pass for a licence.
FALSE_ALARMS = 0.001

#: The learner need not be surer than this, whatever the others look like.
MOST_SURE = 0.9


def terms(text: Column) -> Column:
    """The different words and word pairs of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.transform(F.array(words), lambda w: F.array_distinct(F.concat(w, pairs(w))))[0]


def _known_terms(notices: DataFrame) -> CountVectorizerModel:
    """Turns terms into features: which of the notices' terms a text has.  Other
    words can't tell licences apart, and so the features of a corpus stay small."""
    known = notices.select(F.explode(terms(F.col("text"))).alias("term")).distinct().collect()
    return CountVectorizerModel.from_vocabulary(sorted(r.term for r in known), "terms", "features", binary=True)


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, the paragraph's place in its document (from 0), its text, and
    around, the text with the words next to it.

    Each line is a paragraph.  As notices are often wrapped over several lines,
    around goes on to the lines before and after it, up to a blank line.
    Only lines with a licence word have it.
    """
    lines = F.split("text", "\n")
    gap = r"\n[ \t\r]*(?=\n)"

    def with_words_around(line: Column, place: Column) -> Column:
        first = F.greatest(place - AROUND, F.lit(0))
        before = F.element_at(F.split(F.concat(F.lit("\n"), F.array_join(F.slice(lines, first + 1, place - first), "\n"), F.lit("\n")), gap), -1)
        after = F.split(F.concat(F.lit("\n"), F.array_join(F.slice(lines, place + 2, AROUND), "\n"), F.lit("\n")), gap)[0]
        before, after = F.split(F.trim(before), r"\s+"), F.split(F.trim(after), r"\s+")
        before = F.slice(before, F.greatest(F.size(before) - AROUND + 1, F.lit(1)), AROUND)
        around = F.concat_ws(" ", before, line, F.slice(after, 1, AROUND))
        return F.struct(line.alias("text"), F.when(line.rlike(LICENCE_WORDS), around).alias("around"))

    return docs.select("doc_id", F.posexplode(F.transform(lines, with_words_around)).alias("paragraph", "line")).select("doc_id", "paragraph", "line.*")


def _table(spark: SparkSession, rows: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of family and notice."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, t in rows])))


@dataclass(frozen=True)
class LicenceModel:
    """The terms it looks at, the trained learner, its families by class number, the
    chance from which a family counts, and the notices to compare with."""

    known: CountVectorizerModel
    learner: LogisticRegressionModel
    families: tuple[str, ...]
    least: float
    templates: Mapping[str, Sequence[str]]

    def judge(self, texts: DataFrame) -> DataFrame:
        """Add family, chance and likeness to rows with the column text."""
        judged = self.learner.transform(self.known.transform(texts.withColumn("terms", terms(F.col("text")))))
        chances = F.slice(vector_to_array("probability"), 2, len(self.families) - 1)
        names = F.array(*map(F.lit, self.families[1:]))
        judged = judged.withColumn("chance", F.array_max(chances)).withColumn("guess", names[F.array_position(chances, F.array_max(chances)).cast("int") - 1])
        notices = _table(texts.sparkSession, [(f, t) for f, notes in self.templates.items() for t in notes])
        notices = notices.groupBy("family").agg(F.collect_list(terms(F.col("text"))).alias("notices")).withColumnRenamed("family", "guess")
        likeness = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("terms"))) / F.size(n)))
        sure = (F.col("chance") >= self.least) & (F.col("likeness") >= CONFIRMED)
        return (
            judged.join(F.broadcast(notices), "guess")
            .withColumn("likeness", likeness)
            .withColumn("family", F.when(sure, F.col("guess")).otherwise(F.lit(UNKNOWN)))
            .select(*texts.columns, "family", "chance", "likeness")
        )


def train(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES) -> LicenceModel:
    """Learn the families from their notices, and what is none of them from every
    paragraph of the documents without a licence word.

    One half of these paragraphs trains the learner, the other half tells how sure
    it must be.
    """
    spark = docs.sparkSession
    families = (UNKNOWN, *sorted(templates))
    half = len(OTHERS) // 2
    notices = _table(spark, [(f, t) for f, notes in templates.items() for t in notes] + [(UNKNOWN, t) for t in OTHERS[:half]])
    known = _known_terms(notices)
    held_out = _table(spark, [(UNKNOWN, t) for t in OTHERS[half:]])
    background = docs.select(F.lit(UNKNOWN).alias("family"), F.explode(F.split("text", "\n")).alias("text")).where(~F.col("text").rlike(LICENCE_WORDS))
    rows = notices.withColumn("trained", F.lit(True)).union(held_out.withColumn("trained", F.lit(False)))
    rows = rows.union(background.withColumn("trained", F.xxhash64("text") % 2 == 0))
    label = (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("label")
    rows = rows.select(label, "trained", F.col("text").rlike(LICENCE_WORDS).alias("speaks"), terms(F.col("text")).alias("terms"))
    # written first, as the learner reads them once for each of its steps
    rows = stored(known.transform(rows).drop("terms"), "licence_features")
    sizes = {r.speaks: r["count"] for r in rows.where("trained").groupBy("speaks").count().collect()}
    weight = min(1.0, BACKGROUND_WEIGHT * sizes[True] / sizes.get(False, 1))
    trained = rows.where("trained").select("label", "features", F.when(F.col("speaks"), 1.0).otherwise(weight).alias("weight"))
    learner = LogisticRegression(maxIter=40, regParam=1e-3, elasticNetParam=0.1, family="multinomial", weightCol="weight").fit(trained)
    chance = F.array_max(F.slice(vector_to_array("probability"), 2, len(families) - 1))
    unseen = learner.transform(rows.where("not trained")).groupBy("speaks").agg(F.percentile_approx(chance, 1 - FALSE_ALARMS)).collect()
    return LicenceModel(known, learner, families, min(MOST_SURE, max([0.5, *(r[1] for r in unseen)])), templates)


def _is_another(family: Column, line: Column, around: Column) -> Column:
    """Whether a notice names another variant of the family, or denies it.  Where
    the line itself names no variant, the words around it count."""
    found = line.rlike(f"(?i){DENIAL}")
    for name, (this, another) in VARIANTS.items():
        named = line.rlike(f"(?i){another}") | (~line.rlike(f"(?i){this}") & around.rlike(f"(?i){another}"))
        found = found | ((family == name) & named)
    return found


def licence_paragraphs(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """The licence family of every paragraph that speaks of a licence.

    Returns doc_id, paragraph (its place, from 0), text, family, chance and
    likeness.  A line that names no licence alone is read with the lines round
    it, so each such line of a wrapped notice has the notice's family.  Where the learner is not sure, or no notice of the family is
    found in the paragraph, the family is ``unknown``.  Null and empty texts
    have no such paragraph; repeated rows give repeated results.
    """
    model = model or train(docs)
    found = ("family", "chance", "likeness")
    alone = model.judge(paragraphs(docs).where(F.col("text").rlike(LICENCE_WORDS)))
    alone = alone.select("doc_id", "paragraph", F.col("text").alias("line"), F.col("around").alias("text"), F.struct(*found).alias("alone"))
    wrapped = (F.col("alone.family") == UNKNOWN) & (F.col("family") != UNKNOWN)
    better = F.when(wrapped, F.struct(*found)).otherwise(F.col("alone"))
    judged = model.judge(alone).select("doc_id", "paragraph", F.col("line").alias("text"), F.col("text").alias("around"), better.alias("better"))
    judged = judged.select("doc_id", "paragraph", "text", "around", "better.*")
    family = F.when(_is_another(F.col("family"), F.col("text"), F.col("around")), UNKNOWN).otherwise(F.col("family"))
    return judged.withColumn("family", family).drop("around")


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in the documents, paragraph by paragraph."""
    enable_adaptive(spark)
    return licence_paragraphs(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
