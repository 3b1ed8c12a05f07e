"""Repeated passages planted in made-up texts, and each step by brute force."""

import random

import numpy as np
import pytest

from nimbusline.llm.passages import GAP_COST, SEED_WORDS, WINDOW, chains, grown, repeated_passages, same_words, seeds, word_codes


def text(rng, n):
    return ["w%d" % rng.randrange(100_000) for _ in range(n)]


def test_a_shared_run_shares_a_seed():
    rng = random.Random(1)
    for _ in range(50):
        run = text(rng, SEED_WORDS + WINDOW - 1)
        own = [set(seeds(word_codes(" ".join(text(rng, rng.randint(0, 60)) + run + text(rng, 40))))[0].tolist()) for _ in range(2)]
        assert own[0] & own[1]
    for n in range(7):
        hashes, places = seeds(word_codes(" ".join(text(rng, n))))
        assert len(hashes) == len(places) == (n >= SEED_WORDS)
    assert len(seeds(word_codes("again " * 500))[0]) == 1


def best_chain(places, others):
    worth = []
    for i in range(len(places)):
        before = [worth[j] - GAP_COST * (places[i] - places[j] + others[i] - others[j]) for j in range(i) if others[j] < others[i]]
        worth.append(SEED_WORDS + max([0.0, *before]))
    return worth


def test_chains_keep_order_and_use_each_seed_once():
    rng = random.Random(2)
    for _ in range(60):
        places = sorted(rng.sample(range(400), 25))
        others = [p + rng.choice([0, 0, 0, 3, 90, -80]) + 100 for p in places]
        found = chains(places, others)
        spots = dict(zip(places, others))
        top = max(range(25), key=lambda i: best_chain(places, others)[i])
        assert any(end == places[top] + SEED_WORDS for _, end, _, _ in found)
        for start, end, other_start, other_end in found:
            assert spots[start] == other_start and spots[end - SEED_WORDS] == other_end - SEED_WORDS
            assert start < end and other_start < other_end
    assert chains([10, 20, 30, 500], [110, 120, 130, 600]) == [(10, 35, 110, 135), (500, 505, 600, 605)]


def test_same_words_is_the_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(100):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(0, 30))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = step(row, x, b)
        assert same_words(np.array(a, dtype="<u2"), np.array(b, dtype="<u2")) == row[-1]
    assert grown(np.array([1, 2, 9, 4]), np.array([1, 2, 3, 4, 5])) == 2
    assert grown(np.array([1]), np.array([2])) == grown(np.array([]), np.array([2])) == 0


def step(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
    return new


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(4)
    passage, other = text(rng, 55), text(rng, 60)
    changed = list(other)
    changed[20], changed[41] = "new", "words here"
    short = text(rng, 25)
    rows = {i: " ".join(text(rng, rng.randint(5, 300))) for i in range(40)}
    place = lambda words: " ".join(text(rng, rng.randint(0, 90)) + words + text(rng, rng.randint(0, 90)))
    rows |= {i: place(passage) for i in range(50, 60)}
    rows |= {60: place(other), 61: place(changed), 62: place(short), 63: place(short), 64: place(text(rng, 2) + short)}
    whole = text(rng, 2000)
    rows |= {70: " ".join(whole), 71: " ".join(whole).upper(), 72: " ".join(whole[:900] + ["x"] * 30 + whole[900:])}
    rows |= {80: place(short + other[:28]), 90: None, 91: ""}
    return rows, passage


def test_planted_passages_are_found_and_clean_texts_left_alone(documents, planted):
    rows, passage = planted
    found = repeated_passages(documents(*rows.items()).selectExpr("*", "1 as start", "2 as codes")).collect()
    pairs = {(r.doc_id, r.first_id) for r in found}
    wanted = {(i, 50) for i in range(51, 60)} | {(61, 60), (71, 70), (72, 70), (80, 60), (80, 62)}
    assert wanted <= pairs
    # near the ends of a passage a later document may be the first to keep a seed
    assert pairs - wanted <= {(i, j) for i in range(50, 60) for j in range(50, i)} | {(72, 71), (80, 61), (80, 63), (80, 64)}
    for r in found:
        if r.first_id == 50:
            assert rows[r.doc_id].split()[r.start : r.end] == passage == rows[50].split()[r.first_start : r.first_end]
    # thirty words put in between do not part a long passage
    assert [(r.start, r.end, r.likeness) for r in found if (r.doc_id, r.first_id) == (72, 70)] == [(0, 2030, 2000 / 2030)]


def test_two_passages_near_each_other_are_both_found(documents):
    rng = random.Random(9)
    rows = {}
    for i, gap in enumerate([20, 30, 35, 40, 45, 50, 60] * 5):
        one, two = text(rng, 55), text(rng, 55)
        rows |= {2 * i + k: " ".join(text(rng, 80) + one + text(rng, gap) + two + text(rng, 80)) for k in range(2)}
    found = repeated_passages(documents(*rows.items())).collect()
    for i, gap in enumerate([20, 30, 35, 40, 45, 50, 60] * 5):
        held = {w for r in found if r.doc_id == 2 * i + 1 for w in range(r.start, r.end)}
        assert held >= {*range(80, 135), *range(135 + gap, 190 + gap)}


def test_changed_passages_are_found(documents):
    rng, rows, kinds = random.Random(10), {}, ["eighth", "put in"] * 15
    for i, kind in enumerate(kinds):
        one = text(rng, 50 if kind == "eighth" else 100)
        other = [text(rng, 1)[0] if k % 8 == 7 else w for k, w in enumerate(one)]
        if kind == "put in":
            other = [v for k, w in enumerate(one) for v in ([w, *text(rng, 1)] if k % 12 == 11 else [w])]
        rows |= {2 * i: " ".join(text(rng, 70) + one + text(rng, 70)), 2 * i + 1: " ".join(text(rng, 90) + other + text(rng, 70))}
    found = {(r.doc_id, r.first_id) for r in repeated_passages(documents(*rows.items())).collect()}
    assert found == {(2 * i + 1, 2 * i) for i in range(len(kinds))}


def test_nine_in_ten_short_passages_with_random_changes_are_found(documents):
    rng, rows, pairs = random.Random(12), {}, 200
    for i in range(pairs):
        one = text(rng, 50)
        other = list(one)
        for k in rng.sample(range(50), 5):
            other[k] = rng.choice([text(rng, 1)[0], f"{one[k]} {text(rng, 1)[0]}", ""])
        rows |= {2 * i: " ".join(text(rng, 70) + one + text(rng, 70)), 2 * i + 1: " ".join(text(rng, 90) + other + text(rng, 70))}
    found = {(r.doc_id, r.first_id) for r in repeated_passages(documents(*rows.items())).collect()}
    assert found <= {(2 * i + 1, 2 * i) for i in range(pairs)}
    assert len(found) >= 0.9 * pairs


def test_common_phrases_do_not_hide_a_shared_passage(documents):
    rng = random.Random(11)
    passage = text(rng, 52)
    phrases = {i: " ".join(text(rng, 20) + passage[i : i + 9] + text(rng, 20)) for i in range(0, 44)}
    place = lambda: " ".join(text(rng, 60) + passage + text(rng, 60))
    found = repeated_passages(documents(*phrases.items(), (100, place()), (101, place()))).collect()
    assert (101, 100, 60, 112) in {(r.doc_id, r.first_id, r.start, r.end) for r in found}


def test_cells_of_a_table_count_with_their_bars(documents):
    cells = " | ".join(text(random.Random(6), 30))
    found = repeated_passages(documents((1, cells), (2, f"(so) {cells.upper()}."), (3, "| " * 40))).collect()
    assert [(r.doc_id, r.first_id, r.start, r.end) for r in found] == [(2, 1, 1, 60)]


def test_odd_rows(documents):
    rng = random.Random(5)
    long = " ".join(text(rng, 60))
    rows = repeated_passages(documents((None, long), (None, long), (5, long), (5, long), (6, long), (7, "again " * 80_000))).collect()
    assert [(r.doc_id, r.first_id, r.likeness) for r in rows] == [(6, 5, 1.0)]
    assert repeated_passages(documents((1, None)).limit(0)).count() == 0
