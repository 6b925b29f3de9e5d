"""Executor-side lookups over the segments connected to one cell of one sequence memory.

A segment is packed into one integer: its two source sites and the run of columns that it predicts. Sorting makes a
state's runs contiguous, so a single range search finds them. Their number is bounded by the encoder.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = 2048
ACTIVE_COLUMNS = 40
ACTIVATION_THRESHOLD = 12

# Runs start at every fourth column, so four adjacent columns always behave identically and are stored as one *tile*.
TILE = 4
BANK_TILES = COLUMNS // 2 // TILE
RUN_TILES = ACTIVE_COLUMNS // 2 // TILE

# Two runs overlap enough to activate a segment if they start at most this many tiles apart.
MATCH_RADIUS = (ACTIVE_COLUMNS - ACTIVATION_THRESHOLD) // 2 // TILE

# Stride of each bank's site in a packed segment key. No run starts in the last tiles of a bank, so an offset past the
# end of one state's sites or runs never collides with those of the next state.
STRIDE_B = 2 * BANK_TILES
STRIDE_A = BANK_TILES * STRIDE_B

# Approximate number of segments and readings that a task processes at a time.
SEGMENTS_PER_BAND = 2**15
READINGS_PER_SLICE = 2**13


def covered_tiles(
    segments: pa.Table, state: np.ndarray, time: np.ndarray, *sites: np.ndarray
) -> pa.Array:
    """Return a bitmask per reading of the active tiles in each bank that ``state`` predicted before ``time``."""
    covered = np.zeros(len(state), np.int32)
    margin = RUN_TILES - 1
    full_mask = 2**RUN_TILES - 1
    for row_indices, segment_index in _iter_band_slices(segments, state):
        for bank, site in enumerate(sites):
            start_keys = (
                state[row_indices] + bank * BANK_TILES + site[row_indices] - margin
            )
            offsets, is_predicted = _runs(
                *segment_index, start_keys, 2 * margin + 1, time[row_indices]
            )
            tile_masks = (
                (full_mask << offsets * is_predicted) >> margin & full_mask
            ) * is_predicted
            covered[row_indices] |= (
                np.bitwise_or.reduce(tile_masks, axis=1) << bank * RUN_TILES
            )
    return pa.array(covered)


def middle_site(segments: pa.Table, state: np.ndarray, time: np.ndarray) -> pa.Array:
    """Return, per reading, the median first-bank site that ``state`` predicted before ``time``, or null if none."""
    medians = np.full(len(state), -1, np.int32)
    for row_indices, segment_index in _iter_band_slices(segments, state):
        sites, is_predicted = _runs(
            *segment_index, state[row_indices], BANK_TILES, time[row_indices]
        )
        running_counts = is_predicted.cumsum(axis=1)
        median_indices = (2 * running_counts >= running_counts[:, -1:]).argmax(axis=1)
        medians[row_indices] = np.where(
            running_counts[:, -1] > 0,
            sites[np.arange(len(row_indices)), median_indices],
            -1,
        )
    return pa.array(medians, mask=medians < 0)


def _iter_band_slices(
    segments: pa.Table, state: np.ndarray
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Yield batches of row indices per band of first-bank sites, each with that band's expanded segments."""
    keys, learned_at = (segments[name].to_numpy() for name in ("segment", "since"))
    band_width = max(1, BANK_TILES * SEGMENTS_PER_BAND // max(len(keys), 1))
    source_sites = keys // STRIDE_A
    bands = state // STRIDE_A // band_width
    for band in np.unique(bands):
        is_in_range = (source_sites >= band * band_width - MATCH_RADIUS) & (
            source_sites < (band + 1) * band_width + MATCH_RADIUS
        )
        segment_index = _expand_segments(keys[is_in_range], learned_at[is_in_range])
        row_indices = np.flatnonzero(bands == band)
        for start in range(0, len(row_indices), READINGS_PER_SLICE):
            yield row_indices[start : start + READINGS_PER_SLICE], segment_index


def _expand_segments(
    keys: np.ndarray, learned_at: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand segments to every state within ``MATCH_RADIUS``.

    Returns the sorted, deduplicated keys and the earliest ``learned_at`` of each, both ending in a sentinel.
    """
    for stride in (STRIDE_B, STRIDE_A):
        shifted_keys = (
            stride * np.arange(-MATCH_RADIUS, MATCH_RADIUS + 1)[:, None] + keys
        ).ravel()
        order = shifted_keys.argsort(kind="stable")
        shifted_keys = shifted_keys[order]
        group_starts = np.flatnonzero(
            np.diff(shifted_keys, prepend=shifted_keys[:1] - 1)
        )
        keys = shifted_keys[group_starts]
        learned_at = np.minimum.reduceat(
            np.tile(learned_at, 2 * MATCH_RADIUS + 1)[order], group_starts
        )
    return np.append(keys, 2 * BANK_TILES * STRIDE_A), np.append(learned_at, 0)


def _runs(
    keys: np.ndarray,
    learned_at: np.ndarray,
    start_keys: np.ndarray,
    width: int,
    time: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate keys' offsets from ``start_keys`` and a validity mask, with one row per reading.

    A candidate is valid if its offset is less than ``width`` and it was learned before ``time``.
    """
    low = np.searchsorted(keys, start_keys)
    high = np.searchsorted(keys, start_keys + width)
    indices = np.minimum(
        low[:, None] + np.arange((high - low).max(initial=1)), len(keys) - 1
    )
    offsets = keys[indices] - start_keys[:, None]
    return offsets, (offsets < width) & (learned_at[indices] < time[:, None])
