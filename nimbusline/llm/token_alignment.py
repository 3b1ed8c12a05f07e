"""Align the tokens of two tokenizers over the same texts.

A token covers bytes of its text, so the tokens of one tokenizer are a sparse
matrix of tokens by bytes, A, and those of the other one are B.  The product of
A and B transposed holds the pairs of tokens that share a byte, the links.
Where tokens of both end at the same byte, the text is cut into groups; products
of the matrices of token ids by groups hold the ids that share a group.

Texts are taken apart at blanks that no token of either vocabulary crosses.
Each different piece that a task meets is then encoded and aligned once.
How often each document holds each piece is a third matrix; its product with the
links of the pieces says which ids are linked how often in the document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nimbusline.llm.common import prepare, stored
from nimbusline.sources.tables import read_table

#: Characters of text in a block.  It bounds the memory of a task.
BLOCK_CHARS = 2 << 20

#: Bytes of aligned blocks that are written, and later read, together.
GROUP_BYTES = 8 << 20

#: Pieces that a task remembers before it starts anew.
MOST_PIECES = 400_000

#: Pieces that are encoded at once; the tokenizer's own results are large.
ENCODED_AT_ONCE = 4096

#: A blank after a character that is neither white space nor read as a blank.
BREAK = re.compile(r"(?<=[^\s▁]) (?=.)", re.DOTALL)
CROSSING = re.compile(r"[^\s▁] ")

#: An id pair as one number: the first id times this, plus the second.
PAIR = 1 << 32

BLOCKS = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
    "starts array<int>, columns array<int>, times array<int>, pairs array<long>, links array<long>, shared_groups array<long>"
)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@dataclass(frozen=True)
class Rows:
    """A sparse matrix in compressed rows.

    Row i has the columns ``columns[starts[i]:starts[i + 1]]``, in order and each
    once, and the values beside them.
    """

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Rows:
        """From single entries; those of the same place are added up."""
        keys = rows.astype(np.int64) * width + columns
        if (np.diff(keys) < 0).any():
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], values[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        sums = np.add.reduceat(values, first) if len(first) else values
        rows, columns = np.divmod(keys[first], width)
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, sums, width)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def entries_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of the given rows are, and how many each has."""
        lengths = np.diff(self.starts)[rows]
        before = np.cumsum(lengths) - lengths
        return np.repeat(self.starts[rows] - before, lengths) + np.arange(lengths.sum()), lengths

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.row_numbers(), self.values, self.width, len(self.starts) - 1)

    def __matmul__(self, other: Rows) -> Rows:
        """Gustavson's product: row i is the sum of the other matrix's rows that
        the columns of row i name, each times the value there."""
        at, lengths = other.entries_of(self.columns)
        values = np.repeat(self.values, lengths) * other.values[at]
        return Rows.of(np.repeat(self.row_numbers(), lengths), other.columns[at], values, len(self.starts) - 1, other.width)

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(self.values * vector[self.columns])))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def _byte_signs() -> dict[str, int]:
    """The sign by which byte-level vocabularies write each byte: printable
    ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        signs = _byte_signs()
        vocabulary = self.a.get_vocab()
        self.a_entries = [b""] * (1 + max(vocabulary.values()))
        for entry, i in vocabulary.items():
            self.a_entries[i] = bytes(signs[c] for c in entry)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(len(self.b))]
        self.b_entries = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.crosses_blanks = any(CROSSING.search(e.decode("utf-8", "replace")) for e in self.a_entries + self.b_entries)

    def cut(self, text: str) -> list[str]:
        """Pieces that both tokenizers encode alone as they do within the text;
        the blank between two pieces is left out."""
        return [text] if self.crosses_blanks else BREAK.split(text)

    def encode(self, pieces: Sequence[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each piece with a blank before it."""
        a: list[list[int]] = []
        for start in range(0, len(pieces), ENCODED_AT_ONCE):
            some = [f" {p}" for p in pieces[start : start + ENCODED_AT_ONCE]]
            a += [e.ids for e in self.a.encode_batch_fast(some, add_special_tokens=False)]
        return a, self.b.encode(list(pieces), num_threads=1)


class Tokens:
    """One tokenizer's tokens of all pieces in a row: their ids, how many each
    piece has, and the matrix of tokens by bytes."""

    def __init__(self, by_piece: Sequence[Sequence[int]], entries: Sequence[bytes]):
        self.counts = np.fromiter(map(len, by_piece), np.int64, len(by_piece))
        self.ids = np.fromiter(chain.from_iterable(by_piece), np.int64, self.counts.sum())
        ends = np.cumsum(np.fromiter(map(len, entries), np.int64, len(entries))[self.ids])
        n = int(ends[-1]) if len(ends) else 0
        self.by_bytes = Rows(np.concatenate(([0], ends)), np.arange(n), np.ones(n, dtype=np.int64), max(n, 1))

    def kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """The different ids of each piece, as piece * PAIR + id in order, and for
        each token the place of its own."""
        return np.unique(np.repeat(np.arange(len(self.counts)), self.counts) * PAIR + self.ids, return_inverse=True)


def _given_back(by_piece: Sequence[Sequence[int]], entries: Sequence[bytes], raw: Sequence[bytes]) -> list[bool]:
    """Which pieces their tokens spell out byte by byte."""
    return [b"".join(map(entries.__getitem__, ids)) == r for ids, r in zip(by_piece, raw)]


@lru_cache(maxsize=1)
def _tokenizers(a_json: str, b_model: bytes) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return TokenizerPair(a_json, b_model)


class Alignment:
    """The aligned tokens of a list of pieces.

    ``whole`` tells which pieces both tokenizers give back byte by byte; the
    others have no tokens.  ``numbers`` holds n_a, n_b, n_groups and n_links of
    each piece, ``groups`` the ids of its groups as text, and ``shared`` the id
    pairs that share a group: pieces by pairs, with the number of token pairs.
    ``links`` says how many of these share a byte.
    """

    def __init__(self, tokenizers: TokenizerPair, pieces: Sequence[str]):
        a, b = tokenizers.encode(pieces)
        raw = [b" " + p.encode("utf-8", "surrogatepass") for p in pieces]
        self.whole = np.logical_and(_given_back(a, tokenizers.a_entries, raw), _given_back(b, tokenizers.b_entries, raw))
        if not self.whole.all():
            a, b = ([x if ok else [] for x, ok in zip(ids, self.whole)] for ids in (a, b))
        self.a, self.b = Tokens(a, tokenizers.a_entries), Tokens(b, tokenizers.b_entries)
        a_piece = np.repeat(np.arange(len(pieces)), self.a.counts)
        overlaps = self.a.by_bytes @ self.b.by_bytes.transposed()
        linked = overlaps.row_numbers()

        a_ends, b_ends = self.a.by_bytes.starts[1:], self.b.by_bytes.starts[1:]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.a_group, self.b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        group_piece = np.zeros(len(cuts), dtype=np.int64)
        group_piece[self.a_group] = a_piece
        counts = [np.bincount(x, minlength=len(pieces)) for x in (group_piece, a_piece[linked])]
        self.numbers = np.stack([self.a.counts, self.b.counts, *counts])
        self.groups = self._as_text()

        (a_kinds, a_kind), (b_kinds, b_kind) = self.a.kinds(), self.b.kinds()
        ones, n_groups, n_kinds = np.ones(len(a_kind) + len(b_kind), dtype=np.int64), max(len(cuts), 1), max(len(b_kinds), 1)
        in_groups = Rows.of(a_kind, self.a_group, ones[: len(a_kind)], len(a_kinds), n_groups)
        shared = in_groups @ Rows.of(self.b_group, b_kind, ones[: len(b_kind)], n_groups, n_kinds)
        by_kind = shared.row_numbers()
        piece, a_id = np.divmod(a_kinds[by_kind], PAIR)
        self.shared = Rows(np.searchsorted(piece, np.arange(len(pieces) + 1)), a_id * PAIR + b_kinds[shared.columns] % PAIR, shared.values, PAIR)
        place = np.searchsorted(by_kind * n_kinds + shared.columns, a_kind[linked] * n_kinds + b_kind[overlaps.columns])
        self.links = np.bincount(place, minlength=len(by_kind))

    def _as_text(self) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each piece."""
        a_mark = np.where(np.diff(self.a_group, prepend=-1) > 0, ";", ",").astype(object)
        b_mark = np.where(np.diff(self.b_group, prepend=-1) > 0, "|", ",").astype(object)
        marked = np.concatenate([a_mark, b_mark]) + np.array([*map(str, self.a.ids.tolist()), *map(str, self.b.ids.tolist())], dtype=object)
        order = np.argsort(np.concatenate([2 * self.a_group, 2 * self.b_group + 1]), kind="stable")
        signs, ends = marked[order].tolist(), np.cumsum(self.a.counts + self.b.counts).tolist()
        return ["".join(signs[start:end])[1:] for start, end in zip([0, *ends], ends)]


class Pieces(dict):
    """Numbers the pieces in the order in which they are first asked for, and
    keeps the alignments of those that ``learn`` has seen."""

    def __init__(self, tokenizers: TokenizerPair):
        super().__init__()
        self.tokenizers, self.groups = tokenizers, []
        self.whole, self.numbers, self.links = np.empty(0, dtype=bool), np.empty((4, 0), dtype=np.int64), np.empty(0, dtype=np.int64)
        self.shared = Rows(np.zeros(1, dtype=np.int64), self.links, self.links, PAIR)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number

    def learn(self) -> None:
        """Align the pieces that have come since the last time."""
        new = Alignment(self.tokenizers, list(islice(self, len(self.groups), None)))
        self.groups += new.groups
        self.whole, self.links = np.append(self.whole, new.whole), np.append(self.links, new.links)
        self.numbers = np.hstack([self.numbers, new.numbers])
        starts = np.append(self.shared.starts, new.shared.starts[1:] + self.shared.starts[-1])
        self.shared = Rows(starts, np.append(self.shared.columns, new.shared.columns), np.append(self.shared.values, new.shared.values), PAIR)


def align_block(known: Pieces, doc_ids: Sequence[int], texts: Sequence[str | None], hashed: bool) -> dict[str, object]:
    """The aligned documents of one block, as a row of ``BLOCKS`` without its number."""
    held = [np.fromiter(map(known.__getitem__, known.tokenizers.cut(text) if text else ()), dtype=np.int64) for text in texts]
    known.learn()
    held = [h if known.whole[h].all() else h[:0] for h in held]
    rows = np.repeat(np.arange(len(held)), list(map(len, held)))
    used, place = np.unique(np.concatenate([*held, np.empty(0, dtype=np.int64)]), return_inverse=True)
    by_piece = Rows.of(rows, place, np.ones(len(rows), dtype=np.int64), len(held), max(len(used), 1))

    at, lengths = known.shared.entries_of(used)
    pairs, pair = np.unique(known.shared.columns[at], return_inverse=True)
    shared = np.bincount(pair, known.shared.values[at] * np.repeat(np.bincount(place, minlength=len(used)), lengths), minlength=len(pairs))
    linked = known.links[at] > 0
    links = Rows.of(np.repeat(np.arange(len(used)), lengths)[linked], pair[linked], known.links[at][linked], max(len(used), 1), max(len(pairs), 1))
    by_pair = by_piece @ links

    groups = (";".join(map(known.groups.__getitem__, h.tolist())) for h in held)
    if hashed:
        groups = (hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups)
    return {
        "doc_ids": doc_ids,
        **{name: by_piece.times(numbers[used]) for name, numbers in zip(("n_a", "n_b", "n_groups", "n_links"), known.numbers)},
        "groups": list(groups),
        "starts": by_pair.starts,
        "columns": by_pair.columns,
        "times": by_pair.values,
        "pairs": pairs,
        "links": np.bincount(by_pair.columns, by_pair.values, minlength=len(pairs)).astype(np.int64),
        "shared_groups": shared.astype(np.int64),
    }


def align(docs: DataFrame, a_file: str, b_file: str, hashed: bool = False) -> DataFrame:
    """Encode and align all documents, in blocks that are written once.

    ``docs`` has doc_id and text.  ``a_file`` is a byte-level BPE tokenizer as
    JSON, ``b_file`` a SentencePiece model; both are read where the application
    runs and sent to the executors.  With ``hashed`` the groups' text, which is
    longer than the document's, is replaced by its SHA-256.  Read the result with
    ``aligned_documents`` and ``linked_ids``.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        load = partial(_tokenizers, a.read(), b.read())

    def in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ids, texts, size = Pieces(load()), [], [], 0

        def block() -> pd.DataFrame:
            return pd.DataFrame([{"block": None, **align_block(known, ids, texts, hashed)}])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 1
                if size >= BLOCK_CHARS:
                    yield block()
                    ids, texts, size = [], [], 0
                    if len(known) > MOST_PIECES:
                        known = Pieces(known.tokenizers)
        if ids:
            yield block()

    blocks = docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(in_blocks, BLOCKS)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "aligned", GROUP_BYTES)


def linked_ids(blocks: DataFrame) -> DataFrame:
    """Which ids of the two vocabularies stand for the same text: a_id, b_id,
    links (pairs of their tokens that share a byte) and shared_groups (pairs that
    share a group), over all documents."""
    pairs = blocks.select(F.inline(F.arrays_zip("pairs", "links", "shared_groups"))).withColumnRenamed("pairs", "pair").groupBy("pair").agg(F.sum("links").alias("links"), F.sum("shared_groups").alias("shared_groups")).where("shared_groups > 0")
    return pairs.select(F.shiftright("pair", 32).alias("a_id"), (F.col("pair") % PAIR).alias("b_id"), "links", "shared_groups")


def aligned_documents(blocks: DataFrame) -> DataFrame:
    """One row for each document: doc_id, its tokens n_a and n_b, n_groups,
    n_links, groups, and how its links fare in the whole corpus.

    ``groups`` is text like ``a1,a2|b1;a3|b2,b3``, or its hash.  A link counts as
    often as its two ids are linked in all documents: ``count_sum`` adds that up,
    and ``n_best`` is the number of links whose count no other id of A has with
    the same id of B.

    Null and empty texts have no tokens; nor have texts that one of the tokenizers
    doesn't give back unchanged.  Documents without doc_id take no part; repeated ones count as
    often as they are there.
    """
    of_b = Window.partitionBy("b_id")
    counts = linked_ids(blocks).where("links > 0").withColumn("best", (F.col("links") == F.max("links").over(of_b)).cast("long"))
    counts = counts.select((F.col("a_id") * PAIR + F.col("b_id")).alias("pair"), F.col("links").alias("count"), "best")
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                by_pair = Rows(row.starts, row.columns, row.times.astype(np.int64), row.n_pairs)
                of_pairs = np.zeros((2, row.n_pairs), dtype=np.int64)
                of_pairs[:, row.places.astype(np.int64)] = row.bests, row.counts
                n_best, count_sum = map(by_pair.times, of_pairs)
                yield pd.DataFrame({"doc_id": row.doc_ids, "n_a": row.n_a, "n_b": row.n_b, "n_groups": row.n_groups, "n_links": row.n_links, "n_best": n_best, "count_sum": count_sum, "groups": row.groups})

    no_longs = F.array().cast("array<long>")
    found = [F.coalesce(F.col(f"answers.{c}").cast("array<long>"), no_longs).alias(f"{c}s") for c in ("place", "count", "best")]
    joined = blocks.join(answers, "block", "left").select(*[c for c in blocks.columns if c not in ("block", "pairs", "links", "shared_groups")], F.size("pairs").alias("n_pairs"), *found)
    return joined.mapInPandas(finish, ALIGNED)


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers meet in each document.

    ``tokenizers`` is the folder with their files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    prepare(spark)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a_file, b_file = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_documents(align(read_table(spark, tables_dir, "documents"), a_file, b_file, hashed=True))
    return aligned.withColumnRenamed("groups", "groups_sha256")
