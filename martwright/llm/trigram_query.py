"""Derive the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The pattern is parsed with
Python's regex parser. When a subpattern expands to only a few literals, any match contains one of
them and therefore all of its trigrams. Unsupported syntax adds no constraints, so the query may
produce false positives but never false negatives. Trigrams are lowercase ASCII.
"""

import re
from collections.abc import Iterable
from re import _constants as codes
from re import _parser as parser
from typing import NamedTuple

_MAX_SPELLINGS, _MAX_CLASS = 16, 8
_REPEAT_OPCODES = codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT
# Spark and Python differ on nested and intersected classes, comments and Unicode case folding.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z]*[xuU]|\\v")


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern, or return ``MATCH_ALL`` if no trigram is required."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _query_from_sequence(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*parts))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        Query(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _query_from_literals(literals: set[str]) -> Query:
    trigram_sets = (
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )
    return _any_of(Query(True, trigrams) for trigrams in trigram_sets)


def _query_from_sequence(nodes: Iterable[tuple]) -> Query:
    clauses, literals = [], {""}
    for node in _flatten_subpatterns(nodes):
        node_literals = _enumerate_literals(node)
        if node_literals is None:
            clauses += [_query_from_literals(literals), _query_from_node(node)]
            literals = {""}
            continue
        if len(literals) * len(node_literals) > _MAX_SPELLINGS:
            clauses.append(_query_from_literals(literals))
            literals = {""}
        literals = {prefix + suffix for prefix in literals for suffix in node_literals}
    return _all_of([*clauses, _query_from_literals(literals)])


def _query_from_node(node: tuple) -> Query:
    opcode, argument = node
    if opcode is codes.BRANCH:
        return _any_of(map(_query_from_sequence, argument[1]))
    if opcode in _REPEAT_OPCODES and argument[0] > 0:
        return _query_from_sequence(list(argument[2]) * min(argument[0], 3))
    return MATCH_ALL


def _flatten_subpatterns(nodes: Iterable[tuple]) -> Iterable[tuple]:
    for opcode, argument in nodes:
        if opcode is codes.SUBPATTERN:
            yield from _flatten_subpatterns(argument[3])
        else:
            yield opcode, argument


def _enumerate_literals(node: tuple) -> set[str] | None:
    """Return all strings a node matches, or None if it does not expand to a small set."""
    opcode, argument = node
    if opcode is codes.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return {""}
    if opcode is codes.RANGE and argument[1] - argument[0] < _MAX_CLASS:
        alternatives = [
            [(codes.LITERAL, codepoint)]
            for codepoint in range(argument[0], argument[1] + 1)
        ]
    elif opcode is codes.IN:
        alternatives = [[member] for member in argument]
    elif opcode is codes.BRANCH:
        alternatives = argument[1]
    elif opcode in _REPEAT_OPCODES and argument[1] <= 3:
        alternatives = [
            list(argument[2]) * repeats
            for repeats in range(argument[0], argument[1] + 1)
        ]
    else:
        return None
    all_literals = set()
    for nodes in alternatives:
        literals = {""}
        for node_literals in map(_enumerate_literals, _flatten_subpatterns(nodes)):
            if (
                node_literals is None
                or len(all_literals) + len(literals) * len(node_literals)
                > _MAX_SPELLINGS
            ):
                return None
            literals = {
                prefix + suffix for prefix in literals for suffix in node_literals
            }
        all_literals |= literals
    return all_literals
