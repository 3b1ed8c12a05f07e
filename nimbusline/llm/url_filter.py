"""Judge URLs by many glob rules at once with a bit-parallel automaton.

All globs are laid out one after another in the bits of a few machine words.
Bit ``i`` of a glob says that its first ``i`` tokens match what was read so
far.  Reading one character moves every bit of every glob in three steps on
whole words: shift, mask by the character, and keep the bits that a wildcard
lets wait.  The URLs of a batch advance side by side, one character a step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbusline.llm.common import ascii_lower, prepare
from nimbusline.sources.tables import read_table

WORD_BITS = 64

#: URLs that advance together; bounds the automaton's memory.
BLOCK = 4096


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, ...]:
        return f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"


#: Which parts of the web to take.
SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Pages to leave out wherever no site rule speaks: shops for pills and
#: casinos, log-in and basket pages.
BLOCKED_PAGES = ("*-pills.**", "*casino*/**", "*/**/login", "*/login", "*/**/cart", "*/cart")


class GlobAutomaton:
    """Finds which globs match whole strings.

    ``*`` stands for any characters but ``/``, ``**`` for any characters at
    all; every other character stands for itself.
    """

    def __init__(self, globs: Sequence[str]):
        tokens, waits, starts, ends = [], [], [], []
        for glob in globs:
            starts.append(len(tokens))
            tokens.append(None)  # the state in which nothing is read yet
            waits.append("")
            i = 0
            while i < len(glob):
                if glob[i] == "*":
                    deep = glob[i : i + 2] == "**"
                    waits[-1] = "**" if deep or waits[-1] == "**" else "*"
                    i += 2 if deep else 1
                else:
                    tokens.append(glob[i])
                    waits.append("")
                    i += 1
            ends.append(len(tokens) - 1)
        self.words = -(-len(tokens) // WORD_BITS)
        self.ends = np.array(ends, dtype=np.int64)
        letters = sorted({t for t in tokens if t} | {"/"})
        self.letters = np.array([ord(t) for t in letters], dtype=np.uint32)
        # one row of masks for each letter that a glob names, and a last one for all others
        self.steps = np.array([self._pack(t == letter for t in tokens) for letter in [*letters, ""]])
        self.keeps = np.array([self._pack(w == "**" or w == "*" and letter != "/" for w in waits) for letter in [*letters, ""]])
        self.first = self._pack(i in set(starts) for i in range(len(tokens)))

    def _pack(self, bits) -> np.ndarray:
        flags = np.zeros(self.words * WORD_BITS, dtype=np.uint8)
        flags[[i for i, bit in enumerate(bits) if bit]] = 1
        return np.packbits(flags, bitorder="little").view("<u8")

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text and a column for each glob: does it match?"""
        out = np.zeros((len(texts), len(self.ends)), dtype=bool)
        by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for at in range(0, len(texts), BLOCK):
            rows = by_length[at : at + BLOCK]
            out[rows] = self._run([texts[i] for i in rows])
        return out

    def _run(self, texts: list[str]) -> np.ndarray:
        """``texts`` come longest first, so those still being read lie in front."""
        lengths = np.array([len(t) for t in texts])
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        place = np.searchsorted(self.letters, chars).clip(max=len(self.letters) - 1)
        kinds = np.where(self.letters[place] == chars, place, len(self.letters))
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        state = np.tile(self.first, (len(texts), 1))
        going = len(texts)
        for k in range(int(lengths[0]) if len(texts) else 0):
            while going and lengths[going - 1] <= k:
                going -= 1
            now, kind = state[:going], kinds[begins[:going] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD_BITS - 1)
            state[:going] = (moved & self.steps[kind]) | (now & self.keeps[kind])
        ended = state[:, self.ends // WORD_BITS] >> (self.ends % WORD_BITS).astype(np.uint64)
        return (ended & np.uint64(1)).astype(bool)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#``
    or the end, with A-Z in lower case; empty for a null or a url without it."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_verdicts(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_PAGES) -> DataFrame:
    """Judge the url of every page.

    Returns page_id, host, path, rule and verdict, one row for each input row,
    repeated rows included.  Of the site rules that fit, the longest decides
    (the earlier one of two equally long), and ``rule`` names it.  Where none
    fits, ``rule`` is null and the page is blocked if one of the ``blocked``
    globs matches host and path, else allowed; so a null, empty or malformed
    url is allowed.  An empty table gives no rows.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    owners = [i for i, rule in enumerate(ranked) for _ in rule.globs]
    globs = [glob for rule in ranked for glob in rule.globs] + list(blocked)
    automaton = GlobAutomaton(globs) if globs else None

    @F.pandas_udf("int")
    def deciding_glob(urls: pd.Series) -> pd.Series:
        """Place of the first glob that matches, or -1."""
        if automaton is None or urls.empty:
            return pd.Series(-1, index=urls.index, dtype="int32")
        hit = automaton.matches(urls.tolist())
        return pd.Series(np.where(hit.any(axis=1), hit.argmax(axis=1), -1).astype("int32"), index=urls.index)

    names = F.array(*[F.lit(ranked[i].name) for i in owners], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(ranked[i].verdict) for i in owners], *[F.lit("block") for _ in blocked], F.lit("allow"))
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return parts.withColumn("glob", deciding_glob(F.concat("host", "path"))).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("glob").between(0, len(owners) - 1), F.get(names, F.col("glob"))).alias("rule"),
        F.when(F.col("glob") < 0, F.lit("allow")).otherwise(F.get(verdicts, F.col("glob"))).alias("verdict"),
    )


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every crawled page."""
    prepare(spark)
    return url_verdicts(read_table(spark, tables_dir, "pages"))
