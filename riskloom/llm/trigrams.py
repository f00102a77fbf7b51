"""Boolean trigram queries of regular expressions.

A query is a set of alternatives, each a set of trigrams that must all occur
in a text before the expression can match it. An alternative without trigrams
means that any text may match. Queries are in lower case, for texts in lower
case.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser

Query = frozenset[frozenset[str]]

#: Any text may match.
ANY: Query = frozenset([frozenset()])
#: Strings followed side by side before they are turned into trigrams.
_MOST_STRINGS = 64


def _simplest(query: set[frozenset[str]]) -> Query:
    """Without the alternatives that another one already covers."""
    return frozenset(a for a in query if not any(b < a for b in query))


def _both(left: Query, right: Query) -> Query:
    return _simplest({a | b for a in left for b in right})


def _of_strings(strings: set[str]) -> Query:
    return _simplest({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _walk(items) -> tuple[set[str] | None, Query]:
    """All strings that ``items`` can match, or None, and what they ask for besides."""
    strings, query, whole = {""}, ANY, True
    for op, arg in items:
        more, asked = _item(op, arg)
        if more is None or len(strings) * len(more) > _MOST_STRINGS:
            query = _both(_both(query, _of_strings(strings)), asked)
            strings, whole = more or {""}, False
        else:
            strings, query = {a + b for a in strings for b in more}, _both(query, asked)
    if whole:
        return strings, query
    return None, _both(query, _of_strings(strings))


def _item(op, arg) -> tuple[set[str] | None, Query]:
    if op is kind.LITERAL:
        return {chr(arg).lower()}, ANY
    if op is kind.IN and all(o is kind.LITERAL for o, _ in arg):
        return {chr(c).lower() for _, c in arg}, ANY
    if op is kind.SUBPATTERN:
        return _walk(arg[-1])
    if op is kind.BRANCH:
        parts = [_walk(branch) for branch in arg[1]]
        if all(s is not None and q == ANY for s, q in parts):
            return set().union(*(s for s, _ in parts)), ANY
        return None, _simplest({a for s, q in parts
                                for a in (q if s is None else _both(q, _of_strings(s)))})
    if op in (kind.MAX_REPEAT, kind.MIN_REPEAT):
        least, most, inner = arg
        strings, query = _walk(inner)
        if most == 1 and strings is not None and query == ANY:
            return strings | ({""} if least == 0 else set()), ANY
        if least == 0:
            return None, ANY
        return None, query if strings is None else _both(query, _of_strings(strings))
    return None, ANY


def trigram_query(pattern: str) -> Query:
    """The alternatives of trigrams without which ``pattern`` can't match."""
    strings, query = _walk(_parser.parse(pattern))
    return query if strings is None else _both(query, _of_strings(strings))
