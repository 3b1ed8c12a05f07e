"""Benchmark hits against a search of every position."""

import hashlib
import random
import re

from nimbusline.llm import decontamination
from nimbusline.llm.common import prepare
from nimbusline.llm.decontamination import benchmark_hits, decontamination_job, without_benchmark

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text, items):
    document, hit, names = split(text), set(), set()
    for item, passage in items:
        parts = split(passage)
        length = min(10, len(parts))
        for s in range(len(parts) - length + 1) if parts else ():
            for d in range(len(document) - length + 1):
                if document[d : d + length] == parts[s : s + length]:
                    hit |= set(range(d, d + length))
                    names.add("" if item is None else str(item))
    return len(document), len(hit), sorted(names)


def cases():
    rng = random.Random(3)
    word = lambda: rng.choice(["ab", "b", "C", "d9", "é", "É", "x'y"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 3, 5, 9, 10, 11, 14, 30])))) for i in range(25)]
    items += [(3, items[3][1]), (None, "only here once"), (90, None)]
    texts = [" ".join(word() for _ in range(rng.randint(0, 200))) for _ in range(40)]
    for k in range(20):
        passage = items[rng.randrange(25)][1].upper().replace(" ", " ,\n")
        texts.append(f"{texts[k]} {passage}--{texts[k + 1]}")
    return items, [*texts, None, "", "Only, here\x7fonce!", "long " * 50_000 + items[7][1]]


def found(spark, items, texts):
    prepare(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as found", "2 as items")
    rows = benchmark_hits(docs, spark.createDataFrame(items, ITEM_SCHEMA)).collect()
    return {r.row.doc_id: (r.found.n_words, sum(r.found.ends) - sum(r.found.begins), r.found["items"]) for r in rows}


def test_hits_match_a_search_of_every_position(spark):
    items, texts = cases()
    assert found(spark, items, texts) == {i: by_hand(t, items) for i, t in enumerate(texts)}


def test_a_large_benchmark_is_searched_in_several_passes(spark, monkeypatch):
    items, texts = cases()
    monkeypatch.setattr(decontamination, "PASS_CHARS", 150)
    assert found(spark, items, texts) == {i: by_hand(t, items) for i, t in enumerate(texts)}


def test_clean_documents_stay_whole(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents((1, f"so {passage} so"), (2, passage.replace("six", "6")), (2, passage.replace("six", "6")), (3, None))
    kept = without_benchmark(docs, spark.createDataFrame([(1, passage)], ITEM_SCHEMA))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    nothing = spark.createDataFrame([], ITEM_SCHEMA)
    assert without_benchmark(docs, nothing).count() == 4 and without_benchmark(docs.limit(0), nothing).count() == 0


def test_job_digest(spark, sf0001):
    rows = decontamination_job(spark, sf0001).collect()
    clean = [r for r in rows if not r.contaminated]
    assert 0 < len(clean) < len(rows)
    assert {(r.n_hit, r.n_items, r.items_sha256) for r in clean} == {(0, 0, hashlib.sha256(b"").hexdigest())}
