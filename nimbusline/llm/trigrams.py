"""Trigrams that a text must hold for a regular expression to match in it."""

from __future__ import annotations

from re import _constants as kinds
from re import _parser

#: Stands for characters that an expression leaves open.
GAP = "\0"

#: Literal readings of an expression that are followed at most.
MOST_READINGS = 64


def _readings(tree) -> set[str]:
    """What a parsed expression can match, with gaps where it is open."""
    found = {""}
    for kind, detail in tree:
        if kind is kinds.LITERAL:
            more = {chr(detail)}
        elif kind is kinds.BRANCH:
            more = set().union(*map(_readings, detail[1]))
        elif kind is kinds.SUBPATTERN:
            more = _readings(detail[-1])
        elif kind is kinds.MAX_REPEAT and tuple(detail[:2]) == (0, 1):
            more = {""} | _readings(detail[2])
        elif kind is kinds.MAX_REPEAT and detail[0] > 0:
            more = {GAP + reading + GAP for reading in _readings(detail[2])}
        else:
            more = {GAP}
        found = {a + b for a in found for b in more}
        if len(found) > MOST_READINGS:
            found = {GAP}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds whole.

    Empty if some match may hold no trigram for sure; such an expression can
    only be tried on every text.
    """
    sets = set()
    for reading in _readings(_parser.parse(pattern)):
        parts = reading.lower().split(GAP)
        sets.add(frozenset(part[i : i + 3] for part in parts for i in range(len(part) - 2)))
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)
