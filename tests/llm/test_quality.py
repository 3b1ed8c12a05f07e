"""The classifier on labels it never saw, and odd rows."""

import random
import zlib

from nimbusline.llm.quality import good_documents, learn, quality_job

LABEL_SCHEMA = "doc_id long, quality int"


def made_up(rng, good):
    """An invented text: plain words, or the same shouted between signs."""
    words = [rng.choice(["river", "stone", "walks", "under", "a", "the", "light"]) for _ in range(rng.randint(5, 80))]
    return " ".join(words) + "." if good else " ".join(f"{w.upper()}!!$" for w in words)


def corpus(n=900):
    rng = random.Random(7)
    kinds = [rng.random() < 0.8 for _ in range(n)]
    return [(i, made_up(rng, good)) for i, good in enumerate(kinds)], kinds


def test_held_out_accuracy_on_made_up_texts(documents, spark):
    rows, kinds = corpus()
    # labels of held-out documents are turned round: learning from them would show
    labels = [(i, int(good != (zlib.crc32(str(i).encode()) % 3 == 1))) for i, good in enumerate(kinds) if i % 2]
    kept = {r.doc_id for r in good_documents(documents(*rows), spark.createDataFrame(labels, LABEL_SCHEMA)).collect()}
    assert sum((i in kept) == good for i, good in enumerate(kinds)) >= 0.98 * len(kinds)


def test_held_out_accuracy_on_the_tables(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = quality_job(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([s for s, q in judged if q == k] for k in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) > 0.9


def test_odd_rows(documents, spark):
    rows, kinds = corpus(300)
    docs = documents(*rows, (None, None), (None, None), (1000, ""), (1001, "river " * 100_000), (0, rows[0][1])).selectExpr("*", "1 as score", "2 as good")
    labels = spark.createDataFrame([*enumerate(map(int, kinds)), (1, 1), (None, 1), (5, None), (99999, 1)], LABEL_SCHEMA)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() > 0
    assert good_documents(docs.limit(0), labels).count() == 0
    assert len(set(learn(docs, labels.limit(0)).scores(docs.select("text").toPandas()["text"]))) == 1
