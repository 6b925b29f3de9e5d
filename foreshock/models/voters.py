"""NumPy routines that run in a task on one series' counts to compute probability tables and their mixture weights.

A *level* is the load rounded to a whole percent. Counts and tables are indexed by trend, current level and future
level, so their size depends on the encoder and not on the length of the series.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

from foreshock.functions.encoding import PERCENT_ENCODER

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = PERCENT_ENCODER.last_bucket + 1
LEVELS = 101
BUCKET_TO_LEVEL = np.rint(np.arange(BUCKETS) * (LEVELS - 1) / (BUCKETS - 1)).astype(int)
LEVEL_CENTRES = np.floor(np.arange(LEVELS) * (BUCKETS - 1) / (LEVELS - 1) + 0.5).astype(
    int
)

# Indexed by current and future level: the fraction of shared active bits, and the level change as a zero-based index.
OVERLAP_MATRIX = np.maximum(
    1 - np.abs(LEVEL_CENTRES - LEVEL_CENTRES[:, None]) / PERCENT_ENCODER.active_bits, 0
)
CHANGE_INDEX = np.arange(LEVELS) - np.arange(LEVELS)[:, None] + LEVELS - 1

VOTERS = (
    "same level",
    "shared bits",
    "shared bits, same change",
    "any level, same change",
    "usual level",
    "guess",
)
EM_ITERATIONS = 40


def build_count_table(
    cells: pa.StructArray, num_folds: int, num_trends: int
) -> np.ndarray:
    """Convert pair counts by fold, trend, bucket and future bucket to a dense table by level. Length-1 axes are pooled."""
    fold, trend, bucket, future_bucket, pair_counts = map(np.asarray, cells.flatten())
    counts = np.zeros((num_folds, num_trends, LEVELS, LEVELS))
    np.add.at(
        counts,
        (
            fold % num_folds,
            trend % num_trends,
            BUCKET_TO_LEVEL[bucket],
            BUCKET_TO_LEVEL[future_bucket],
        ),
        pair_counts,
    )
    return counts


def compute_voter_probabilities(
    counts: np.ndarray,
    step: int,
    trend: np.ndarray,
    level: np.ndarray,
    *future_level: np.ndarray,
) -> list[np.ndarray]:
    """Compute the probabilities for each of ``VOTERS``. Voters with sparse counts back off to a more general one.

    Only the given ``trend`` and ``level`` pairs are evaluated, each at one ``future_level``, or at all if it is omitted.
    """

    def smooth(
        table: np.ndarray, prior: np.ndarray | float, prior_weight: float = 1
    ) -> np.ndarray:
        row_index = (trend, level)[3 - table.ndim :]
        row_totals = table.sum(axis=-1, keepdims=not future_level)[row_index]
        return (table[row_index + future_level] + prior_weight * prior) / (
            row_totals + prior_weight
        )

    def smooth_by_trend(table: np.ndarray, prior: np.ndarray) -> np.ndarray:
        pooled = smooth(table.sum(axis=0), prior)
        return (
            pooled
            if len(table) == 1
            else smooth(table, pooled, prior_weight=len(table))
        )

    nonzero_indices = np.flatnonzero(counts > 0)
    (trends, starts, ends), pair_counts = (
        np.unravel_index(nonzero_indices, counts.shape),
        counts.ravel()[nonzero_indices],
    )
    change_counts = _scatter_add(
        (len(counts), 2 * LEVELS - 1),
        trends * (2 * LEVELS - 1) + CHANGE_INDEX[starts, ends],
        pair_counts,
    )
    prior_probs = smooth(
        _to_transition_weights(
            1 / (1 + (np.arange(1 - LEVELS, LEVELS) / (1 + step / 2)) ** 2)
        ),
        0,
        0,
    )
    change_probs = smooth_by_trend(_to_transition_weights(change_counts), prior_probs)

    # Each active bit of the current load contributes the transitions of the records that share that bit.
    overlap_counts = OVERLAP_MATRIX @ counts
    offsets = np.flatnonzero(OVERLAP_MATRIX[LEVELS // 2])[:, None] - LEVELS // 2
    in_bounds = (np.minimum(starts, ends) >= offsets) & (
        np.maximum(starts, ends) - offsets < LEVELS
    )
    weighted_counts = OVERLAP_MATRIX[LEVELS // 2, LEVELS // 2 + offsets] * pair_counts
    shifted_counts = _scatter_add(
        counts.shape,
        (nonzero_indices - offsets * (LEVELS + 1))[in_bounds],
        weighted_counts[in_bounds],
    )
    overlap_probs = smooth_by_trend(overlap_counts, change_probs)
    shifted_probs = smooth_by_trend(shifted_counts, change_probs)
    marginal = counts.sum(axis=(0, 1)) @ OVERLAP_MATRIX
    scaled_marginal = overlap_counts.sum(axis=(0, 2))[:, None] * (
        (marginal + 1 / LEVELS) / (marginal.sum() + 1)
    )
    return [
        smooth(counts, overlap_probs),
        overlap_probs,
        shifted_probs,
        change_probs,
        smooth(scaled_marginal, prior_probs),
        prior_probs,
    ]


def fit_weights(folds: np.ndarray, step: int) -> np.ndarray:
    """Fit mixture weights by expectation maximisation, maximising the likelihood of each fold given the others."""
    total_counts = folds.sum(axis=0)
    held_out = [
        np.stack(
            compute_voter_probabilities(
                total_counts - fold, step, *np.nonzero(fold > 0)
            ),
            axis=1,
        ).T
        for fold in folds
    ]
    probs = np.concatenate(held_out, axis=1)
    counts = folds[folds > 0]
    weights = np.full(len(VOTERS), 1 / len(VOTERS))
    for _ in range(EM_ITERATIONS):
        # Add one pseudocount per voter so that no voter gets zero weight and no level gets zero probability.
        weights = (weights * (probs @ (counts / (weights @ probs))) + 1) / (
            counts.sum() + len(VOTERS)
        )
    return weights


def distinct_states(
    trend: np.ndarray, level: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the distinct ``trend`` and ``level`` pairs, and each record's index into them."""
    states, inverse = np.unique(trend * LEVELS + level, return_inverse=True)
    return np.divmod(states, LEVELS), inverse


def probabilities(
    cells: pa.StructArray,
    num_trends: int,
    step: int,
    weights: Sequence[float],
    trend: np.ndarray,
    level: np.ndarray,
) -> np.ndarray:
    """Return the bucket probabilities for each ``trend`` and ``level``. They are all positive and sum to 1."""
    tables = compute_voter_probabilities(
        build_count_table(cells, 1, num_trends)[0], step, trend, level
    )
    mixture = sum(weight * table for weight, table in zip(weights, tables))
    return mixture[:, BUCKET_TO_LEVEL] * _bucket_shares_within_levels(
        np.asarray(cells.field("later")), np.asarray(cells.field("pairs"))
    )


def summarize_distributions(
    probs: np.ndarray, coverage: float, overload_bucket: int
) -> tuple[np.ndarray, ...]:
    """Return each row's mode and central interval, each with its probability, and P(bucket >= ``overload_bucket``)."""
    cdf = probs.cumsum(axis=1)
    tail_prob = (1 - coverage) / 2
    rows = np.arange(len(probs))
    low = (cdf <= tail_prob).sum(axis=1)
    high = (cdf[:, :-1] < 1 - tail_prob).sum(axis=1)
    interval_prob = cdf[rows, high] - cdf[rows, low] + probs[rows, low]
    return (
        probs.argmax(axis=1),
        probs.max(axis=1),
        low,
        high,
        interval_prob,
        probs[:, overload_bucket:].sum(axis=1),
    )


def baseline_probabilities(
    cells: pa.StructArray, bucket: np.ndarray, future_bucket: np.ndarray
) -> np.ndarray:
    """Return the empirical P(``future_bucket`` | ``bucket``), smoothed with one pseudocount spread over all buckets."""
    starts, ends, pair_counts = map(np.asarray, cells.flatten()[2:])
    joint_counts = np.bincount(starts * BUCKETS + ends, pair_counts, BUCKETS**2)[
        bucket * BUCKETS + future_bucket
    ]
    return (joint_counts + 1 / BUCKETS) / (
        np.bincount(starts, pair_counts, BUCKETS)[bucket] + 1
    )


def _bucket_shares_within_levels(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return P(bucket | level). A host that reports whole percents is assumed to do so at unseen levels too."""
    observed = np.bincount(buckets, counts, BUCKETS)
    prior = np.full(
        BUCKETS,
        (observed.sum() - observed[LEVEL_CENTRES].sum() + 1) / (BUCKETS - LEVELS),
    )
    prior[LEVEL_CENTRES] = (observed[LEVEL_CENTRES].sum() + 1) / LEVELS
    posterior = observed + prior / np.bincount(BUCKET_TO_LEVEL, prior)[BUCKET_TO_LEVEL]
    return posterior / np.bincount(BUCKET_TO_LEVEL, posterior)[BUCKET_TO_LEVEL]


def _scatter_add(
    shape: tuple[int, ...], flat_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` at ``flat_indices`` into a new array of the given ``shape``."""
    return np.bincount(flat_indices, values, np.prod(shape)).reshape(shape)


def _to_transition_weights(change_weights: np.ndarray) -> np.ndarray:
    """Convert weights by level change to weights by current and future level, clipping out-of-range levels."""
    cumulative = change_weights.cumsum(axis=-1)
    weights = sliding_window_view(
        np.diff(cumulative, prepend=0, axis=-1), LEVELS, axis=-1
    )[..., ::-1, :].copy()
    weights[..., 0] = cumulative[..., CHANGE_INDEX[:, 0]]
    weights[..., -1] = cumulative[..., -1:] - cumulative[..., CHANGE_INDEX[:, -2]]
    return weights
