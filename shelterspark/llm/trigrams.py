"""Trigram queries: what any match of a regular expression must contain."""

from __future__ import annotations

from re import _parser as regex_parser

# Spellings followed at once before a part of a pattern counts as too varied.
MAX_SPELLINGS = 64

Clause = frozenset[frozenset[str]]


def _spellings(tree) -> set[str] | None:
    """Every string that a parsed pattern matches, or None if they are too many."""
    texts = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            options = {chr(arg)}
        elif name == "SUBPATTERN":
            options = _spellings(arg[3])
        elif name == "BRANCH":
            each = [_spellings(branch) for branch in arg[1]]
            options = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and tuple(arg[:2]) == (0, 1):
            inner = _spellings(arg[2])
            options = None if inner is None else inner | {""}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            options = {chr(c) for _, c in arg}
        else:
            options = None
        if options is None or len(texts) * len(options) > MAX_SPELLINGS:
            return None
        texts = {a + b for a in texts for b in options}
    return texts


def _clause(texts: set[str]) -> Clause | None:
    """One of ``texts`` occurs: alternatives of trigrams that occur together."""
    if min(map(len, texts)) < 3:
        return None
    sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
    return frozenset(s for s in sets if not any(other < s for other in sets))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for a text with a match; each lists alternatives.

    An alternative is a set of trigrams, in lower case, that all occur in the
    lower-cased text.  An empty list means that the pattern demands no trigram,
    so that every text has to be read.
    """
    clauses, texts = [], {""}
    for item in regex_parser.parse(pattern.lower()):
        options = _spellings([item])
        if options is None or len(texts) * len(options) > MAX_SPELLINGS:
            clauses.append(_clause(texts))
            texts = options or {""}
        else:
            texts = {a + b for a in texts for b in options}
    clauses.append(_clause(texts))
    return [c for c in clauses if c]
