"""Find secrets in documents with a trigram index that picks what to scan.

Most expressions can only match in a text that holds certain trigrams.  The
index lists the documents that hold each of those trigrams; intersecting its
lists gives the few documents in which an expression has to be tried.
Expressions without such trigrams are tried everywhere.  All of it is made of
built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.llm.trigrams import trigram_query
from nimbusline.session import enable_adaptive
from nimbusline.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """An expression, valid in Java and Python, and the least length that one
    of its groups must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Assigned values, cloud access keys and long hexadecimal numbers.
BASE_RULES = (
    SecretRule("assign", ASSIGNED, group=2, least=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

#: Private keys in PEM form and access tokens of code hosts.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

RULES = BASE_RULES + MORE_RULES

#: What stands in a text where a secret was.
REMOVED = "<REDACTED>"

#: Terms of a running sum that are added up one by one.
SUM_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for all its uses in an expression."""
    return F.transform(F.array(value), body)[0]


def _running_sums(terms: Column) -> Column:
    """Sums of an array's terms up to each of them.  Whole blocks are summed
    first, so that long arrays do not take quadratic time."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(terms) / SUM_BLOCK).cast("int")), lambda k: total(F.slice(terms, k * SUM_BLOCK + 1, SUM_BLOCK)))
    before = _let(blocks, lambda sums: F.transform(sums, lambda _, k: total(F.slice(sums, 1, k))))

    def sums(before: Column) -> Column:
        def upto(_, i: Column) -> Column:
            block = F.floor(i / SUM_BLOCK).cast("int")
            return before[block] + total(F.slice(terms, block * SUM_BLOCK + 1, i % SUM_BLOCK + 1))

        return F.transform(terms, upto)

    return _let(before, sums)


def _matches(text: Column, rule: SecretRule) -> tuple[Column, Column, Column]:
    """The rule's matches in a text, the parts between them, and their values."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    return found, F.split(text, rule.pattern, -1), values


def _spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Start and end of each secret, in code points."""

    def located(m: Column) -> Column:
        steps = F.transform(m["found"], lambda match, i: F.length(match) + F.length(m["parts"][i]))
        ends = _let(steps, _running_sums)
        spans = F.zip_with(
            ends,
            F.arrays_zip(m["found"].alias("found"), m["found_values"].alias("value")),
            lambda end, match: F.struct(
                (end - F.length(match["found"])).alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"), (F.length(match["value"]) >= rule.least).alias("kept")
            ),
        )
        return F.filter(spans, lambda s: s["kept"])

    found, parts, values = _matches(text, rule)
    return _let(F.struct(found.alias("found"), parts.alias("parts"), values.alias("found_values")), located)


def _redacted(text: Column, rule: SecretRule) -> Column:
    """The text with the rule's secrets taken out."""

    def joined(m: Column) -> Column:
        kept = lambda i: F.when(F.length(m["found_values"][i]) >= rule.least, F.lit(REMOVED)).otherwise(m["found"][i])
        return F.array_join(F.transform(m["parts"], lambda part, i: F.concat(part, F.when(i < F.size(m["found"]), kept(i)).otherwise(F.lit("")))), "")

    found, parts, values = _matches(text, rule)
    return _let(F.struct(found.alias("found"), parts.alias("parts"), values.alias("found_values")), joined)


def trigram_index(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Which texts hold which trigrams: a row (trigram, key) for each posting.
    ``texts`` has the columns key and text."""
    low = texts.select("key", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select(F.explode(held).alias("trigram"), "key")


def candidates(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """For each text that may match a rule with mandatory trigrams: key and the
    kinds of such rules."""
    terms = [
        F.struct(F.lit(trigram).alias("trigram"), F.lit(rule.kind).alias("kind"), F.lit(n).alias("clause"), F.lit(1 << bit).alias("bit"), F.lit((1 << len(clause)) - 1).alias("all_bits"))
        for rule in rules
        for n, clause in enumerate(trigram_query(rule.pattern))
        for bit, trigram in enumerate(sorted(clause))
    ]
    query = texts.sparkSession.range(1).select(F.inline(F.array(*terms)))
    index = trigram_index(texts, sorted({t for rule in rules for clause in trigram_query(rule.pattern) for t in clause}))
    # a text is on all lists of a clause if their bits are complete
    met = index.join(F.broadcast(query), "trigram").groupBy("key", "kind", "clause", "all_bits").agg(F.bit_or("bit").alias("bits")).where("bits = all_bits")
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _to_scan(docs: DataFrame, rules: Sequence[SecretRule]) -> tuple[DataFrame, Callable[[SecretRule], Column]]:
    """Rows with their texts, and whether a rule has to be tried on a row."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    if indexed:
        rows = rows.join(candidates(rows.select("key", F.col("row.text").alias("text")), indexed), "key", "left")
    return rows, lambda rule: F.array_contains("kinds", rule.kind) if rule in indexed else F.col("row.text").rlike(rule.pattern)


def secret_spans(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """The secrets of each document.

    Returns row (a struct of all input columns) and spans, an array of structs
    with kind, start and end (code points, end exclusive) by start, then by
    the order of the rules.  Every input row gives one row.  The matches of a
    rule do not overlap; those of different rules may.  A null or empty text
    has none, and an empty table gives no rows.
    """
    rows, tried = _to_scan(docs, rules)
    none = "array<struct<start:int,place:int,end:int,kind:string,kept:boolean>>"
    found = [F.when(tried(rule), _spans(F.col("row.text"), rule, i)).otherwise(F.array().cast(none)) for i, rule in enumerate(rules)]
    return rows.select("row", F.array_sort(F.concat(*found)).alias("spans"))


def without_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """All documents with their secrets replaced by ``<REDACTED>``; other texts
    and all other columns stay as they are."""
    rows, tried = _to_scan(docs, rules)
    clean = rows.select("row", "row.text", F.struct(*[tried(rule).alias(rule.kind) for rule in rules]).alias("tried"))
    for rule in rules:
        clean = clean.withColumn("text", F.when(F.col("tried")[rule.kind], _redacted(F.col("text"), rule)).otherwise(F.col("text")))
    return clean.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of them,
    and all spans found."""
    enable_adaptive(spark)
    found = secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "row.doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
