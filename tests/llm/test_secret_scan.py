"""Secret spans against Python's own expressions.  All keys here are made up."""

import hashlib
import random
import re

import pytest

from nimbusline.llm.secret_scan import RULES, SecretRule, secret_scan_job, secret_spans, without_secrets
from nimbusline.llm.trigrams import trigram_query

HEX = "0123456789abcdef" * 3


def by_hand(text, rules=RULES):
    found = []
    for place, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.A):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), place, m.end(), rule.kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def texts():
    rng = random.Random(9)
    bits = ["token", "Secret", "API_KEY", "apikey", "pass", "word", "passwd", " = ", ":", "=", '"', "'", " ", "  ", "é", "\n", "abcdefgh", "12345678", "a.b", "AKIA", "ABCDEFGH1234", "0f" * 8, "𝛼", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9]
    made = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    made += [None, "", "ſecret = abcdefgh1", "toKen = abcdefgh1", "token:secret:abcdefgh", f"é token = '{HEX}' x", "token=ab " * 3000 + "token=abcdefgh"]
    return made + ["plain words " * 50_000 + "password: hunter2hunter2"]


def test_spans_match_python_expressions(documents):
    rows = texts()
    docs = documents(*enumerate(rows)).selectExpr("*", "1 as spans", "2 as key", "3 as kinds")
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_spans(docs).collect()}
    assert found == {i: by_hand(text) for i, text in enumerate(rows)}


def test_redacted_texts_hold_no_secrets(documents):
    rows = texts()
    docs = documents(*enumerate(rows)).selectExpr("*", "1 as hex", "2 as row")
    clean = without_secrets(docs)
    assert clean.columns == docs.columns
    out = {r.doc_id: r for r in clean.collect()}
    assert len(out) == len(rows)
    for i, text in enumerate(rows):
        assert not by_hand(out[i].text)
        if not by_hand(text):
            assert out[i].text == text
    assert out[len(rows) - 3].text == "é <REDACTED>' x"


def test_repeated_rows_and_empty_tables(documents):
    docs = documents((1, "token=abcdefgh"), (1, "token=abcdefgh"), (1, "x"), (None, None), (None, None))
    assert sorted(len(r.spans) for r in secret_spans(docs).collect()) == [0, 0, 0, 1, 1]
    assert secret_spans(docs.limit(0)).count() == without_secrets(docs.limit(0)).count() == 0
    only_hex = [SecretRule("hex", "[0-9a-f]{32,}")]
    assert [len(r.spans) for r in secret_spans(documents((1, HEX)), only_hex).collect()] == [1]


@pytest.mark.parametrize(
    "pattern,query",
    [("AKIA[A-Z]+", [{"aki", "kia"}]), ("[0-9a-f]+", []), ("(cat|dogs?)x", [{"cat", "atx"}, {"dog", "ogx"}, {"dog", "ogs", "gsx"}]), ("ab.cde", [{"cde"}]), ("(abc)?d", []), ("(abc)+", [{"abc"}])],
)
def test_trigram_queries(pattern, query):
    assert sorted(map(sorted, trigram_query(pattern))) == sorted(map(sorted, query))


def test_job_digests_base_kinds(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = secret_scan_job(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.n_assign for r in rows)
    for r in rows:
        spans = by_hand(texts[r.doc_id], RULES[:3])
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
