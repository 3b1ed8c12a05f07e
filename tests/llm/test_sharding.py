"""Balanced shards: even sizes, whole groups, gapless slots, odd rows."""

import random
import zlib
from collections import Counter, defaultdict

from nimbusline.llm.sharding import balanced_shards, shard_documents, with_slots


def loads(rows):
    sums = Counter()
    for r in rows:
        sums[r.shard] += r.size
    return sums


def check(rows, docs):
    """Every document is there once, with its size, checksum and a slot of its own."""
    expected = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_copies_stay_together_and_sizes_are_even(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdef ", k=rng.randrange(10, 400))) for _ in range(1500)]
    docs = list(enumerate(texts + [t for t in texts[:300] for _ in range(rng.randrange(1, 5))]))
    rows = shard_documents(documents(*docs)).collect()
    check(rows, docs)
    sums = loads(rows)
    assert len(sums) == 8 and max(sums.values()) - min(sums.values()) <= 0.005 * sum(sums.values()) / 8
    shards = defaultdict(set)
    for r in rows:
        shards[texts.index(dict(docs)[r.doc_id])].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_a_group_larger_than_a_shard_is_split_into_few(documents):
    rng = random.Random(2)
    docs = [(i, "the same long text" * 3) for i in range(3000)]
    docs += [(3000 + i, "".join(rng.choices("abcdef ", k=54))) for i in range(6000)]
    rows = shard_documents(documents(*docs)).collect()
    check(rows, docs)
    sums = loads(rows)
    assert max(sums.values()) - min(sums.values()) <= 0.01 * sum(sums.values()) / 8
    copies = Counter(r.shard for r in rows if r.doc_id < 3000)
    # a third of all bytes needs at least 2.7 of 8 shards
    assert sum(n for _, n in copies.most_common(4)) >= 0.9 * 3000


def test_neighbours_over_several_links_meet(spark):
    """Clusters in which no two documents need have the same links."""
    rng = random.Random(4)
    rows = [(c * 100 + i, 10, [c * 10 + x for x in rng.sample(range(8), 3)] + [10_000 + rng.randrange(400)]) for c in range(60) for i in range(20)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, size long, links array<long>"), shards=4).collect()
    sums = loads(found)
    assert max(sums.values()) - min(sums.values()) <= 0.02 * 3000
    together = [Counter(r.shard for r in found if r.doc_id // 100 == c).most_common(1)[0][1] for c in range(60)]
    assert sum(together) >= 0.8 * 1200  # by chance about 0.4


def test_odd_rows(spark, documents):
    docs = [(1, None), (2, ""), (3, "é\n"), (3, "é\n"), (None, "x" * 5000), (4, "\x00")]
    check(shard_documents(documents(*docs)).collect(), docs)
    assert shard_documents(documents(*docs).limit(0)).collect() == []
    free = spark.createDataFrame([(i, 1, None if i % 2 else []) for i in range(80)], "doc_id long, size long, links array<long>")
    rows = with_slots(balanced_shards(free)).collect()
    assert max(loads(rows).values()) - min(loads(rows).values()) <= 1
