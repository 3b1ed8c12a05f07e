"""The source mix against a step-by-step share-out and its own rules."""

import pytest

from nimbusline.llm.mixing import MOST_REPEATS, WEIGHT_CYCLE, mix, repetitions


def shared_out(sizes):
    """Share all words by weight; give what is over a stop to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i, s in enumerate(names)}
    stopped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(MOST_REPEATS * sizes[s] for s in stopped)
        free = [s for s in names if s not in stopped]
        unit = rest / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if unit * weight[s] > MOST_REPEATS * sizes[s]}
        if not over:
            return {s: MOST_REPEATS * sizes[s] if s in stopped else unit * weight[s] for s in names}
        stopped |= over


def many(source, docs, words, first):
    return [(first + i, " ".join(["w"] * words), source) for i in range(docs)]


def test_targets_and_taken_words(documents):
    rows = many("a", 400, 5, 0) + many("b", 2000, 5, 1000) + many("é", 30, 5, 5000) + many(None, 500, 5, 6000) + many("c", 50, 5, 7000)
    out = repetitions(documents(*rows)).collect()
    sizes = {}
    for row in rows:
        sizes[row[2]] = sizes.get(row[2], 0) + 5
    targets = shared_out(sizes)
    assert len(out) == len(rows)
    for source in sizes:
        own = [r for r in out if r.row.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.size * r.copies for r in own) == pytest.approx(targets[source], rel=0.15)
        assert max(r.copies for r in own) <= MOST_REPEATS


def test_mix_repeats_whole_rows_and_reruns_agree(documents):
    docs = documents(*many("a", 40, 3, 0), *many("b", 400, 3, 100))
    copies = {r.row.doc_id: r.copies for r in repetitions(docs).collect()}
    once, again = (sorted(r.doc_id for r in mix(docs).collect()) for _ in range(2))
    assert once == again == sorted(i for i, n in copies.items() for _ in range(n))
    assert mix(docs).columns == docs.columns


def test_sources_come_near_their_targets(spark, odd):
    rows = repetitions(spark.read.parquet(f"{odd}/documents.parquet")).collect()
    taken, targets = {}, {}
    for r in rows:
        taken[r.row.source] = taken.get(r.row.source, 0) + r.size * r.copies
        targets[r.row.source] = r.target
    assert all(abs(taken[s] - t) <= 0.1 * t for s, t in targets.items()), [(s, taken[s], t) for s, t in targets.items()]


def test_odd_rows(documents, spark):
    docs = documents((1, None), (None, " \t\n"), (2, "a b", None), (2, "a b", None), (3, "x\u00a0y z" * 50_000, "rate"))
    out = repetitions(docs.selectExpr("*", "1 as size", "'k' as target")).collect()
    assert sorted(r.size for r in out) == [0, 0, 2, 2, 50_001]
    assert repetitions(docs.limit(0)).count() == 0
    assert all(r.target == 0 for r in repetitions(documents((1, None), (2, "", "b"))).collect())
