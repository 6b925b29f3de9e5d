"""Count and locate units (characters or tokens) in UTF-8 text, eight bytes at a time and without decoding.

The bytes are viewed as little-endian 64-bit words. SWAR (SIMD within a register) arithmetic sets the high bit of every
byte that ends a unit. These marks support two queries (Vigna, 2008): the number of units that end before a byte offset
(*rank*), and the byte offset at which a given number of units ends (*select*).
"""

from __future__ import annotations

import numpy as np

WORD_BYTES = 8


def _repeat_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


ONES = _repeat_byte(1)
TOP_BITS = _repeat_byte(0x80)


def as_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into 64-bit words, zero-padded so that the offset just past the last byte is also in bounds."""
    words = np.zeros(len(data) // WORD_BYTES + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def character_ends(words: np.ndarray) -> np.ndarray:
    """Mark the last byte of each character, that is, any byte not followed by a continuation byte (``10xxxxxx``)."""
    return ~_shift_from_next_byte(words & ~(words << 1)) & TOP_BITS


def token_ends(words: np.ndarray) -> np.ndarray:
    """Mark unit ends like :func:`character_ends`, but treat a run of ASCII letters as one unit."""
    # Clearing each byte's high bit prevents carries between bytes; a carry into that bit then acts as a comparison.
    lowercased = (words | _repeat_byte(0x20)) & ~TOP_BITS
    at_least_a = lowercased + _repeat_byte(0x80 - ord("a"))
    above_z = lowercased + _repeat_byte(0x7F - ord("z"))
    letter_mask = at_least_a & ~above_z & ~words
    return character_ends(words) & ~(letter_mask & _shift_from_next_byte(letter_mask))


def _shift_from_next_byte(marks: np.ndarray) -> np.ndarray:
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted


class UnitIndex:
    """Rank/select index over the ``marks`` of concatenated texts. Units never cross a boundary in ``text_ends``."""

    def __init__(self, marks: np.ndarray, text_ends: np.ndarray) -> None:
        self._marks = marks.astype("<u8")
        self._marks.view(np.uint8)[text_ends[text_ends > 0] - 1] = 0x80
        self._before = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(self._marks), dtype=np.int64, out=self._before[1:])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of units that end before each byte offset in ``positions``."""
        word_index, byte_index = np.divmod(positions, WORD_BYTES)
        prefix_mask = (np.uint64(1) << (8 * byte_index).astype(np.uint64)) - np.uint64(
            1
        )
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & prefix_mask
        )

    def select(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the byte length of the first ``n`` units for each ``n`` in ``unit_counts``."""
        word_index = np.searchsorted(self._before[1:], unit_counts)
        target_rank = (unit_counts - self._before[word_index]).astype(np.uint64)
        # The product holds a per-byte prefix sum of the marks. Bytes whose sum is below the rank precede the target.
        prefix_sums = (self._marks[word_index] >> 7) * ONES
        below_target = ~((prefix_sums | TOP_BITS) - target_rank * ONES) & TOP_BITS
        return (
            WORD_BYTES * word_index + np.bitwise_count(below_target) + (unit_counts > 0)
        )
