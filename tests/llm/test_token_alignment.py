"""Token alignment: against whole texts encoded and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from nimbusline.llm import token_alignment
from nimbusline.llm.token_alignment import PAIR, Rows, TokenizerPair, align, aligned_documents, linked_ids

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

ODD_TEXTS = [
    "Plain words, twice. Plain words, twice.", "  two  blanks   here  ", "tab\t next\n \n line \r\n end ", "a\xa0 b 　c", "x<|endoftext|>y <s> z",
    "中文字符 and 😀😀 emoji", "it's they'll 12 345", "\x00 \x01", "=" * 300, "ﬁne ½ ①", "é é", "​ zero  line", "aaaa aaaa  aaaaa", " ", "\n",
]


@pytest.fixture(scope="module")
def tokenizers():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return TokenizerPair(a.read(), b.read())


def plain(tokenizers, docs):
    """Expected rows by doc_id, and links by id pair, from whole texts."""
    found, counts = {}, Counter()
    for doc_id, text in docs:
        a, b = tokenizers.a.encode(f" {text}", add_special_tokens=False).ids, tokenizers.b.encode(text or "")
        spans = []
        for ids, entries in ((a, tokenizers.a_entries), (b, tokenizers.b_entries)):
            end, own = 0, []
            for i in ids:
                own.append((i, end, end := end + len(entries[i])))
            spans.append(own)
        whole = all(b"".join(map(e.__getitem__, ids)) == f" {text}".encode() for ids, e in ((a, tokenizers.a_entries), (b, tokenizers.b_entries)))
        if not text or not whole:
            found[doc_id] = ([], [], "", 0, 0)
            continue
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [["," .join(str(i) for i, s, e in own if start <= s < end) for own in spans] for start, end in zip([0, *cuts], cuts)]
        counts.update(links)
        found[doc_id] = (links, groups, ";".join("|".join(g) for g in groups), len(a), len(b))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(highest.get(j, 0), n)
    rows = {
        (d, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), text)
        for d, (links, groups, text, n_a, n_b) in found.items()
    }
    return rows, counts


def test_whole_texts_give_the_same(tokenizers, documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 300)
    rng = random.Random(3)
    parts = [p for t in ODD_TEXTS[:-2] for p in t.split(" ")[:4]] + ["", "\n", "\t", "▁"]
    docs = [*enumerate(ODD_TEXTS), (90, ""), (91, None)]
    docs += [(100 + i, " ".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(60)]
    expected, counts = plain(tokenizers, docs)
    blocks = align(documents(*docs), *FILES)
    assert blocks.count() > 3
    assert {tuple(r) for r in aligned_documents(blocks).collect()} == expected
    assert {(r.a_id, r.b_id): r.links for r in linked_ids(blocks).collect() if r.links} == counts


def test_shared_groups_count_token_pairs(tokenizers, documents):
    """Every pair of tokens of one group counts, also where they share no byte."""
    docs = [(1, "中文字符 and 😀😀 emoji"), (2, "unbelievable antidisestablishmentarianism"), (3, "中文字符")]
    expected = Counter()
    for row in aligned_documents(align(documents(*docs), *FILES)).collect():
        for group in row.groups.split(";"):
            a, b = (side.split(",") for side in group.split("|"))
            expected.update((int(i), int(j)) for i in a for j in b)
    found = {(r.a_id, r.b_id): r.shared_groups for r in linked_ids(align(documents(*docs), *FILES)).collect()}
    assert found == expected


def test_hashes_repeated_rows_and_empty_tables(documents):
    docs = documents((1, "some text"), (1, "some text"), (None, "some text"), (2, ""))
    plain_rows = {r.doc_id: r for r in aligned_documents(align(docs, *FILES)).collect()}
    hashed = aligned_documents(align(docs, *FILES, hashed=True)).collect()
    assert [r.doc_id for r in sorted(hashed)] == [1, 1, 2]
    assert {r.doc_id: r.groups for r in hashed} == {1: hashlib.sha256(plain_rows[1].groups.encode()).hexdigest(), 2: ""}
    assert aligned_documents(align(docs.limit(0), *FILES)).collect() == []


def test_blocks_are_read_a_few_at_a_time(documents, monkeypatch):
    """However many blocks a task writes, no row group holds many of them."""
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 100)
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", 4000)
    blocks = align(documents(*[(i, f"some text of its own {i} " * 5) for i in range(60)]).coalesce(1), *FILES)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in blocks.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == blocks.count() == 60
    assert max(groups) < 10
    assert aligned_documents(blocks).count() == 60


def test_products_match_dense_matrices():
    rng = np.random.default_rng(1)
    for _ in range(30):
        n, k, m = rng.integers(1, 8, 3)
        left, right = rng.integers(0, 3, (n, k)), rng.integers(0, 3, (k, m))
        a, b = (Rows.of(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in (left, right))
        dense = np.zeros((n, m), dtype=int)
        product = a @ b
        dense[product.row_numbers(), product.columns] = product.values
        assert (dense == left @ right).all()
        assert (b.times(np.arange(m)) == right @ np.arange(m)).all()
        assert (a.transposed().columns == np.nonzero(left.T)[1]).all()
    assert PAIR > 50_257
