"""Estimate the guesses needed to crack a value using common password patterns (based on Wheeler, 2016).

The value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Costs are
log10 guess counts, so they are additive, and dynamic programming finds the minimum-cost segmentation. Runtime
is linear in the value's length, and memory use is a few bytes per character.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from array import array
from collections.abc import Iterator, Mapping
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 24

PATTERNS = ("brute", "word", "date", "repeat", "walk")

_BRUTE_FORCE_COST = 1.0
_NEW_PATTERN_COST = math.log10(4)
_VARIANT_COST = math.log10(2)
_MAX_REPEAT_UNIT_LENGTH = 16

# Map leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57", "aaeiosst")

# QWERTY keyboard rows as (unshifted keys, shifted keys, indent in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, column + indent)
    for row, (*layers, indent) in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"
# Date formats, each with its number of possible values.
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))"), 200),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./_]?[0-9]{{2}}))"), 100 * 366),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-./_]?{_YEAR}))"), 200 * 366),
    (re.compile(f"(?=({_YEAR}[-./_]?{_MONTH}[-./_]?{_DAY}))"), 200 * 366),
)
_REPEAT_PATTERNS = tuple(
    re.compile(rf"(.{{{unit}}})\1+", re.DOTALL)
    for unit in range(1, _MAX_REPEAT_UNIT_LENGTH + 1)
)


class PatternMatch(NamedTuple):
    """A matched span of a value, with its pattern type and guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


def find_min_cost_matches(
    value: str, word_costs: Mapping[str, float]
) -> list[PatternMatch]:
    """Return the minimum-cost sequence of matches that covers ``value``. ``word_costs`` keys must be lowercase."""
    # Indexed by prefix length: the minimum cost, and the start and pattern of that segmentation's last match.
    costs = array("d", [0])
    starts = array("i", [0])
    patterns = bytearray(1)
    candidates = find_pattern_matches(value, word_costs)
    match = next(candidates, None)
    for end in range(1, len(value) + 1):
        costs.append(costs[-1] + _BRUTE_FORCE_COST)
        starts.append(end - 1 if patterns[-1] else starts[-1])
        patterns.append(0)
        while match and match.end == end:
            if (cost := costs[match.start] + match.cost) < costs[end]:
                costs[end], starts[end], patterns[end] = (
                    cost,
                    match.start,
                    PATTERNS.index(match.pattern),
                )
            match = next(candidates, None)
    matches, end = [], len(value)
    while end:
        matches.append(
            PatternMatch(
                PATTERNS[patterns[end]],
                starts[end],
                end,
                costs[end] - costs[starts[end]],
            )
        )
        end = starts[end]
    return matches[::-1]


def find_pattern_matches(
    value: str, word_costs: Mapping[str, float]
) -> Iterator[PatternMatch]:
    """Yield all pattern matches, ordered by end position. Each cost includes the penalty for choosing a pattern."""
    dates = (
        _match_dates(value, pattern, cardinality)
        for pattern, cardinality in _DATE_PATTERNS
    )
    repeats = (_match_repeats(value, pattern) for pattern in _REPEAT_PATTERNS)
    for match in heapq.merge(
        _match_words(value, word_costs),
        *dates,
        *repeats,
        _match_walks(value),
        key=lambda m: m.end,
    ):
        yield match._replace(cost=match.cost + _NEW_PATTERN_COST)


def _match_words(value: str, word_costs: Mapping[str, float]) -> Iterator[PatternMatch]:
    lowercased = "".join(character.lower()[0] for character in value)
    normalised = lowercased.translate(_LEET_SUBSTITUTIONS)
    for end in range(SHORTEST_WORD, len(value) + 1):
        for start in range(max(end - LONGEST_WORD, 0), end - SHORTEST_WORD + 1):
            if (word := normalised[start:end]) in word_costs:
                original = value[start:end]
                capitals = 1 if original.isupper() else sum(map(str.isupper, original))
                substitutions = sum(map(str.__ne__, lowercased[start:end], word))
                yield PatternMatch(
                    "word",
                    start,
                    end,
                    word_costs[word] + (capitals + substitutions) * _VARIANT_COST,
                )


def _match_dates(
    value: str, pattern: re.Pattern, cardinality: int
) -> Iterator[PatternMatch]:
    return (
        PatternMatch("date", *match.span(1), math.log10(cardinality))
        for match in pattern.finditer(value)
    )


def _match_repeats(value: str, pattern: re.Pattern) -> Iterator[PatternMatch]:
    """Match consecutive repeats of a substring, excluding the first occurrence, which is scored separately."""
    return (
        PatternMatch("repeat", match.end(1), match.end(), math.log10(len(match[0])))
        for match in pattern.finditer(value)
    )


def _match_walks(value: str) -> Iterator[PatternMatch]:
    """Match keyboard walks and alphabetic sequences of three or more characters. Each direction change adds cost."""
    start, turns, prev_direction = 0, 0, None
    for end in range(2, len(value) + 1):
        direction = _get_step_direction(value[end - 2], value[end - 1], prev_direction)
        if direction is None:
            start, turns = end - 1, 0
        else:
            turns += direction != prev_direction
            if end - start >= 3:
                yield PatternMatch(
                    "walk",
                    start,
                    end,
                    math.log10(len(_KEY_POSITIONS) / 2 * (end - start))
                    + turns * math.log10(4),
                )
        prev_direction = direction


def _get_step_direction(
    prev_char: str, char: str, prev_direction: tuple | None
) -> tuple | None:
    """Return the direction between two characters, or None if not adjacent. Prefer ``prev_direction`` if ambiguous."""
    directions = []
    if prev_char in _KEY_POSITIONS and char in _KEY_POSITIONS:
        dy, dx = (
            end - start
            for start, end in zip(
                _KEY_POSITIONS[prev_char], _KEY_POSITIONS[char], strict=True
            )
        )
        if 0 < max(abs(dy), abs(dx)) <= 1:
            directions.append((dy, dx > 0))
    if prev_char in string.ascii_letters and abs(ord(char) - ord(prev_char)) == 1:
        directions.append(("alphabet", char > prev_char))
    return (
        prev_direction if prev_direction in directions else next(iter(directions), None)
    )
