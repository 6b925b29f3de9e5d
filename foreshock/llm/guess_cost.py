"""Estimate how many guesses an attacker needs to crack a value, following Wheeler (2016).

An attacker tries words, dates, repeats and keyboard walks before brute force. The guess cost of a value is the minimum
over all segmentations into these patterns, measured in bits (log2 of the number of guesses).
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import accumulate, chain, groupby, pairwise
from typing import NamedTuple

# The cost of guessing which kind of segment comes next.
SEGMENT_PENALTY_BITS = 2.0
MIN_PATTERN_LENGTH = 3
DATE_LENGTHS = range(4, 11)

# Repeats and keyboard walks can be any length. Either end may be trimmed by up to this much for an adjacent segment.
MAX_TRIM_CHARS = 24

# Repeats with a longer period are detected by looking up an earlier occurrence of a substring of this length.
SHORT_PERIOD = 8

LEET_SUBSTITUTIONS = "4@31!05$7", "aaeiiosst"
LEET_TRANSLATION_TABLE = str.maketrans(*LEET_SUBSTITUTIONS)
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
OTHER_ALPHABET_SIZE = 100

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
DATE_PATTERN = re.compile(
    rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}|{_MONTH}([-/._]?){_DAY}\2{_YEAR}|{_YEAR}([-/._]?){_MONTH}\3{_DAY}"
)
YEAR_PATTERN = re.compile(r"(?:19|20)\d\d")
NUM_LIKELY_YEARS = 128

# US keyboard layout. Each row has its unshifted keys, shifted keys and indent in key widths.
KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
KEY_POSITIONS = {
    key: complex(indent + column, row)
    for row, (unshifted, shifted, indent) in enumerate(KEYBOARD_LAYOUT)
    for column, key_pair in enumerate(zip(unshifted, shifted))
    for key in key_pair
}
SHIFTED_KEYS = set("".join(shifted for _, shifted, _ in KEYBOARD_LAYOUT))
ADJACENT_KEY_OFFSETS = {1, -1, 0.5 + 1j, 0.5 - 1j, -0.5 + 1j, -0.5 - 1j}

# A pattern match within a value: (start, end, bits, kind).
Match = tuple[int, int, float, str]


class Dictionary:
    """Lowercase words and their frequency ``ranks``, where 1 is the most common."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self.ranks = ranks
        self.openings = {
            word[:end]
            for word in ranks
            for end in range(MIN_PATTERN_LENGTH, len(word) + 1)
        }


class Segment(NamedTuple):
    kind: str
    text: str


def brute_force_bits_per_char(value: str) -> float:
    """Return the brute-force cost of one character, based on the character classes used in ``value``."""
    chars = set(value)
    alphabet_size = sum(
        len(alphabet) for alphabet in ALPHABETS if chars.intersection(alphabet)
    )
    alphabet_size += 0 if value.isascii() else OTHER_ALPHABET_SIZE
    return math.log2(
        max(
            2,
            (
                min(alphabet_size, 16)
                if chars <= set("0123456789abcdef")
                else alphabet_size
            ),
        )
    )


def match_patterns(value: str, dictionary: Dictionary) -> Iterator[Match]:
    return chain(
        _match_dictionary_words(value, dictionary),
        _match_dates(value),
        _match_keyboard_walks(value),
        _match_repeats(value, dictionary),
    )


def _match_dictionary_words(value: str, dictionary: Dictionary) -> Iterator[Match]:
    # Some characters lowercase to several code points. Keep only the first to preserve offsets.
    lowered = "".join(character.lower()[0] for character in value)
    for spelling, leet_bits in (
        (lowered, 0),
        (lowered.translate(LEET_TRANSLATION_TABLE), 2),
    ):
        for start in range(len(value)):
            end = start + MIN_PATTERN_LENGTH
            while (
                end <= len(value)
                and (word := spelling[start:end]) in dictionary.openings
            ):
                if word in dictionary.ranks:
                    bits = (
                        math.log2(dictionary.ranks[word])
                        + leet_bits
                        + _case_bits(value[start:end])
                    )
                    yield start, end, bits, "word"
                end += 1


def _case_bits(word: str) -> int:
    return (
        0
        if word == word.lower()
        else 1 if word in (word.capitalize(), word.upper()) else len(word)
    )


def _match_dates(value: str) -> Iterator[Match]:
    for digits in re.finditer(r"\d[-/._\d]{3,}", value):
        for start in range(*digits.span()):
            for end in (
                start + length
                for length in DATE_LENGTHS
                if start + length <= digits.end()
            ):
                if YEAR_PATTERN.fullmatch(value, start, end):
                    yield start, end, math.log2(NUM_LIKELY_YEARS), "date"
                elif DATE_PATTERN.fullmatch(value, start, end):
                    yield start, end, math.log2(365 * NUM_LIKELY_YEARS), "date"


def _match_keyboard_walks(value: str) -> Iterator[Match]:
    moves = [
        KEY_POSITIONS.get(key, math.inf) - KEY_POSITIONS.get(prev_key, -math.inf)
        for prev_key, key in pairwise(value)
    ]
    turns = [0, *accumulate(move != prev_move for prev_move, move in pairwise(moves))]
    shifts = [
        0,
        *accumulate(
            (key in SHIFTED_KEYS) != (prev_key in SHIFTED_KEYS)
            for prev_key, key in pairwise(value)
        ),
    ]
    run_start = 0
    for is_walk, run in groupby(moves, ADJACENT_KEY_OFFSETS.__contains__):
        run_end = run_start + sum(1 for _ in run)
        for start, end in (
            _iter_trimmed_spans(run_start, run_end + 1) if is_walk else ()
        ):
            num_straight_runs = 1 + turns[end - 2] - turns[start]
            path_bits = math.log2(
                len(KEY_POSITIONS) / 2
            ) + num_straight_runs * math.log2(
                len(ADJACENT_KEY_OFFSETS) * (end - start) / num_straight_runs
            )
            yield start, end, path_bits + (value[start] in SHIFTED_KEYS) + shifts[
                end - 1
            ] - shifts[start], "walk"
        run_start = run_end


def _match_repeats(value: str, dictionary: Dictionary) -> Iterator[Match]:
    @cache
    def estimate_unit_bits(unit: str) -> float:
        matches = chain(
            _match_dictionary_words(unit, dictionary),
            _match_dates(unit),
            _match_keyboard_walks(unit),
        )
        full_match_bits = [
            bits for start, end, bits, _ in matches if end - start == len(unit)
        ]
        return min([len(unit) * brute_force_bits_per_char(unit), *full_match_bits])

    for run_start, run_end, period in _find_periodic_runs(value):
        for start, end in _iter_trimmed_spans(run_start, run_end):
            if (
                repeat_count := (end - start) // period
            ) > 1 and repeat_count * period >= MIN_PATTERN_LENGTH:
                bits = estimate_unit_bits(value[start : start + period]) + math.log2(
                    repeat_count
                )
                yield start, start + repeat_count * period, bits, "repeat"


def _find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, minimal period) for each maximal run spanning at least two periods, in a single pass."""
    last_seen: dict[str, int] = {}
    run_end_by_period: dict[int, int] = defaultdict(int)
    for pos in range(len(value)):
        ngram = value[pos : pos + SHORT_PERIOD]
        periods = {
            *range(1, min(pos, SHORT_PERIOD) + 1),
            pos - last_seen.get(ngram, pos),
        } - {0}
        last_seen[ngram] = pos
        for period in (
            candidate
            for candidate in periods
            if value[pos] == value[pos - candidate]
            and pos >= run_end_by_period[candidate]
        ):
            start, end = pos - period, pos
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            while start and value[start - 1] == value[start - 1 + period]:
                start -= 1
            run_end_by_period[period] = end
            if (
                end - start >= 2 * period
                and value.find(value[start : start + period], start + 1)
                == start + period
            ):
                yield start, end, period


def _iter_trimmed_spans(run_start: int, run_end: int) -> Iterator[tuple[int, int]]:
    for start in range(run_start, min(run_start + MAX_TRIM_CHARS + 1, run_end)):
        for end in range(
            max(run_end - MAX_TRIM_CHARS, start + MIN_PATTERN_LENGTH), run_end + 1
        ):
            yield start, end


def estimate_guess_cost(
    value: str, dictionary: Dictionary
) -> tuple[float, list[Segment]]:
    """Return the minimum guess cost of ``value`` in bits and the corresponding segments, in roughly linear time."""
    bits_per_char = brute_force_bits_per_char(value)
    matches_by_end = defaultdict(set)
    for start, end, bits, kind in match_patterns(value, dictionary):
        matches_by_end[end].add((start, bits, kind))
    # Dynamic programming table: each prefix's minimum cost, and the start and kind of its last segment.
    best = [(0.0, 0, "")]
    # The minimum cost of the prefix if it ends in a brute-force segment, and the start of that segment.
    best_brute_force = (math.inf, 0)
    for end in range(1, len(value) + 1):
        cost, start = min(
            best_brute_force, (best[-1][0] + SEGMENT_PENALTY_BITS, end - 1)
        )
        best_brute_force = (cost + bits_per_char, start)
        pattern_candidates = [
            (best[start][0] + SEGMENT_PENALTY_BITS + bits, start, kind)
            for start, bits, kind in matches_by_end.get(end, ())
        ]
        best.append(min([(*best_brute_force, "brute_force"), *pattern_candidates]))

    segments, end = [], len(value)
    while end:
        _, start, kind = best[end]
        segments.append(Segment(kind, value[start:end]))
        end = start
    return best[-1][0], segments[::-1]
