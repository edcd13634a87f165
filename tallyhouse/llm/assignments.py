"""Lex assignments in source code and configuration, and trace literals to their targets.

The lexer is heuristic and language-agnostic. It matches an assignment target anywhere, including
inside strings and prose, and then parses a right-hand side of literals and identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_TEXT_TYPES = "str|string|bytes|text|final"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      \#define [ \t]++ ({_NAME}) [ \t]++                      # C
    | < ({_NAME}) > (?=[^<\s]++</)                            # XML
    | (?<![\w.-]) -{{0,2}} ({_NAME}) ["']? \]? [ \t]*+        # a name, flag, key or subscript
      (?: :? [ \t]*+ &? (?i:{_TEXT_TYPES}) [ \t]*+ (?==) )?   # its declared type
      (?: := | => | <- | =(?!=) | :(?![:/]) ) [ \t]*+
    | \b set_? ([A-Za-z]\w*+) \( [ \t]*+                      # a setter
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
      [rbuf@]{0,2} (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
    | [rbuf@]{0,2} (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&?<>()\[\]{}])++) (?P<call>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ \t]*+["'$])|\|\|)\s*+|[ \t]++(?=["'])"""
)
_PLACEHOLDER = re.compile(
    r"\$?\{\{? ?([\w.]++) ?\}\}?|\$([A-Za-z_]\w*+)|%\((\w++)\)s", re.ASCII
)


class Literal(NamedTuple):
    """A literal's span and the most sensitive target whose value includes that literal."""

    start: int
    end: int
    quoted: bool
    target: str
    sensitivity: float
    value_length: int


@dataclass(eq=False)
class _Assignment:
    name: str
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    constants: list[_Assignment] = field(default_factory=list)
    length: int = 0


def find_sensitive_literals(
    text: str, get_sensitivity: Callable[[str], float]
) -> list[Literal]:
    """Find literals assigned, directly or via constants, to a name with positive sensitivity."""
    propagated: dict[_Assignment, tuple[float, int, str]] = {}
    literals = []
    # Constants are defined before use, so one reverse pass resolves every reference chain.
    for assignment in reversed(list(_parse_assignments(text))):
        direct = (get_sensitivity(assignment.name), assignment.length, assignment.name)
        sensitivity, length, target = most_sensitive = max(
            direct, propagated.pop(assignment, direct)
        )
        if sensitivity > 0:
            literals += [
                Literal(*span, target, sensitivity, length)
                for span in assignment.literals
            ]
            for constant in assignment.constants:
                propagated[constant] = max(
                    most_sensitive, propagated.get(constant, most_sensitive)
                )
    return sorted(literals)


def _parse_assignments(text: str) -> Iterator[_Assignment]:
    constants: dict[str, _Assignment] = {}
    previous = _Assignment("")
    position = 0
    last_term_end = 0
    while target_match := _ASSIGNMENT_TARGET.search(text, position):
        assignment = _Assignment(target_match[target_match.lastindex])
        position = target_match.end()
        if (
            assignment.name == "value"
            and previous.name in ("name", "key")
            and previous.literals
        ):
            start, end, _ = previous.literals[0]
            assignment.name = text[start:end]
        for term in _parse_terms(text, target_match.end()):
            if not term["call"]:
                _add_term(assignment, term, constants)
            # A value such as a connection string may contain nested assignments. Rescan it only
            # once to avoid quadratic time on input like a=a=a=...
            position = term.end() if term.end() == last_term_end else term.start()
            last_term_end = term.end()
        assignment.length = min(assignment.length, len(text))
        constants[assignment.name] = previous = assignment
        yield assignment


def _parse_terms(text: str, position: int) -> Iterator[re.Match]:
    """Yield the concatenated strings, unquoted tokens and calls starting at ``position``."""
    while term := _TERM.match(text, position):
        yield term
        operator_match = _CONCAT_OPERATOR.match(text, term.end())
        if not operator_match:
            return
        position = operator_match.end()


def _add_term(
    assignment: _Assignment, term: re.Match, constants: dict[str, _Assignment]
) -> None:
    """Record constants a term references or interpolates, and its span if literal text remains."""
    body = term[term.lastgroup]
    quoted = term.lastgroup != "bare"
    names, literal_length = body.split("+"), 0
    if quoted or not all(name in constants for name in names):
        placeholders = [
            match
            for match in _PLACEHOLDER.finditer(body)
            if match[match.lastindex] in constants
        ]
        names = [match[match.lastindex] for match in placeholders]
        literal_length = len(body) - sum(len(match[0]) for match in placeholders)
    if literal_length:
        assignment.literals.append((*term.span(term.lastgroup), quoted))
    assignment.constants += [constants[name] for name in names]
    assignment.length += literal_length + sum(constants[name].length for name in names)
