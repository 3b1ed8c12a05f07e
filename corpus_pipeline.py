"""From crawled documents to a training mix, stage by stage.

Low-quality texts go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, secrets are taken out of the texts,
and the sources are mixed to their target weights.  Every stage is written
before the next one reads it, so a lost executor never repeats a whole chain.

Every stage takes a null text as an empty one, treats repeated rows alike unless
it removes copies, and turns an empty table into an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbusline.llm.common import prepare, stored
from nimbusline.llm.decontamination import without_benchmark
from nimbusline.llm.mixing import mix
from nimbusline.llm.quality import good_documents
from nimbusline.llm.secret_scan import without_secrets
from nimbusline.llm.simhash import without_near_duplicates
from nimbusline.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other; without labels all texts
    score the same.
    """
    prepare(spark)
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the
    smallest doc_id.  Texts without words are one group."""
    prepare(spark)
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents in which benchmark passages occur.  Texts without
    words stay, and an empty benchmark drops nothing."""
    prepare(spark)
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in the texts.  Every row stays; null stays null."""
    prepare(spark)
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents to meet the sources' target weights.

    A null source is a source of its own.  Texts without words weigh nothing
    towards a target.
    """
    prepare(spark)
    return mix(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents, with the columns of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
