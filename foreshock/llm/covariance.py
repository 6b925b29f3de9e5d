"""Minimum covariance determinant (MCD) estimates of location and covariance for many groups of points at once.

Each estimate uses the subset of a group whose covariance has the smallest determinant, so outliers cannot inflate
it and mask each other. The subset is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): keep
the points nearest to the current estimate, re-estimate from them, and repeat until the determinant stops decreasing.

Each step is one pass over all points. Moments are pre-aggregated into narrow distance bins (the ``ring`` column)
before the shuffle, so a group of any size is reduced to a few hundred rows and its points are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    hypot,
    lit,
    log1p,
    min_by,
    octet_length,
    pmod,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from foreshock.operators.joins import LookupTable, union_all
from foreshock.sources.workspace import materialize

SUPPORT_FRACTION = 0.75
REWEIGHTING_LEVEL = 0.975
NUM_RANDOM_STARTS = 7
TOLERANCE = 0.01
RINGS_PER_UNIT = 64
CELLS_PER_FLOOR = 2

ESTIMATE_SCHEMA = (
    "group string, start int, n_points bigint, centre array<double>, whitening array<double>, "
    "log_determinant double, gain double"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` with ``dof`` degrees of freedom.

    This is the probability that a ``dof``-dimensional normal point has a squared Mahalanobis distance below ``value``.
    """
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1)
        for k in range(int(value) + 50)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class MinimumCovariance:
    """MCD estimator for points with one dimension per entry in ``floors``.

    ``floors`` are positive standard deviations that regularize every estimate, keeping the covariance invertible when
    a coordinate is constant across most of a group. ``support`` is the fraction of points used for the estimate.
    """

    floors: Sequence[float]
    support: float = SUPPORT_FRACTION

    @property
    def dimensions(self) -> int:
        return len(self.floors)

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``point`` using the ``centre`` and ``whitening`` columns."""
        n_dims = self.dimensions
        whitened_exprs = [
            " + ".join(
                f"whitening[{i * n_dims + j}] * (point[{j}] - centre[{j}])"
                for j in range(i + 1)
            )
            for i in range(n_dims)
        ]
        return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))

    def fit(self, points: DataFrame) -> LookupTable:
        """Fit one estimate (see ``ESTIMATE_SCHEMA``) per ``group`` from a materialized table of ``point`` arrays.

        Runs two C-steps from each of several initial estimates, then iterates on the one with the smallest determinant.
        Converged groups are excluded from later iterations. A final reweighting step re-estimates from all inliers,
        which is more accurate than using the support alone.
        """
        candidates = self._step(
            points, self._stored(self._step(points, self._starts(points)))
        )
        best = min_by(
            struct(*candidates.columns), struct("log_determinant", "start")
        ).alias("best")
        current = materialize(candidates.groupBy("group").agg(best).select("best.*"))
        converged = []
        while (
            unconverged := self._stored(current.where(col("gain") >= TOLERANCE))
        ).count:
            converged.append(current.where(col("gain") < TOLERANCE))
            current = materialize(self._step(points, unconverged))
        return self._stored(
            self._step(
                points, self._stored(union_all(current, *converged)), reweighting=True
            )
        )

    def _stored(self, estimates: DataFrame) -> LookupTable:
        return LookupTable(
            estimates, octet_length("group") + 8 * (self.dimensions + 3) ** 2
        )

    def _quartiles(self, points: DataFrame) -> DataFrame:
        """Compute each group's ``n_points`` and per-axis ``quartiles`` from histogram bins narrower than ``floors``."""
        widths = lit([floor / CELLS_PER_FLOOR for floor in self.floors])[col("axis")]
        coordinates = points.select("group", posexplode("point").alias("axis", "value"))
        bins = coordinates.groupBy(
            "group", "axis", (rint(col("value") / widths) * widths).alias("cell")
        ).count()
        window = Window.partitionBy("group", "axis")
        cdf = bins.withColumn(
            "share",
            F.sum("count").over(window.orderBy("cell")) / F.sum("count").over(window),
        )
        quartiles = array(
            *[F.min(when(col("share") >= q, col("cell"))) for q in (0.25, 0.5, 0.75)]
        )
        axis_stats = cdf.groupBy("group", "axis").agg(
            F.sum("count").alias("count"), quartiles.alias("quartiles")
        )
        quartiles_by_axis = sort_array(collect_list(struct("axis", "quartiles")))[
            "quartiles"
        ].alias("quartiles")
        return axis_stats.groupBy("group").agg(
            F.max("count").alias("n_points"), quartiles_by_axis
        )

    def _starts(self, points: DataFrame) -> LookupTable:
        """Build initial estimates from medians and interquartile ranges, and from small hash-sampled subsets.

        Several subsets are sampled so that some are likely to be free of outliers.
        """
        axes = range(self.dimensions)
        group_stats = self._stored(self._quartiles(points))

        def inverse_scale(axis: int) -> Column:
            q1, q3 = (col("quartiles")[axis][quartile] for quartile in (0, 2))
            return 1 / hypot(
                (q3 - q1) / (2 * NormalDist().inv_cdf(0.75)), lit(self.floors[axis])
            )

        median_estimates = group_stats.rows.select(
            "group",
            lit(-1).alias("start"),
            transform("quartiles", lambda quartiles: quartiles[1]).alias("centre"),
            array(
                *[inverse_scale(j) if i == j else lit(0.0) for i in axes for j in axes]
            ).alias("whitening"),
            lit(math.inf).alias("log_determinant"),
        )
        subset_id = pmod(
            xxhash64("point"), ceil(col("n_points") / (self.dimensions + 2))
        )
        sampled = group_stats.join_to(points, ["group"], ["point"]).where(
            subset_id < NUM_RANDOM_STARTS
        )
        subsets = sampled.withColumns(
            {
                "start": subset_id.cast("int"),
                "ring": lit(0),
                "log_determinant": lit(math.inf),
            }
        )
        return self._stored(union_all(median_estimates, self._estimate(subsets)))

    def _step(
        self, points: DataFrame, estimates: LookupTable, reweighting: bool = False
    ) -> DataFrame:
        joined = estimates.join_to(points, ["group"], ["point"], "inner")
        distance_bin = F.floor(RINGS_PER_UNIT * log1p(self.squared_distance()))
        return self._estimate(joined.withColumn("ring", distance_bin), reweighting)

    def _estimate(self, points: DataFrame, reweighting: bool = False) -> DataFrame:
        """Compute an estimate per ``group`` and ``start`` from the points in the nearest distance bins."""
        n_dims = self.dimensions
        support = self.support
        tril_indices = np.tril_indices(self.dimensions)
        level = REWEIGHTING_LEVEL if reweighting else support
        cutoff = chi_square_quantile(level, n_dims)
        # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
        consistency_factor = chi_square_cdf(cutoff, n_dims + 2) / level
        ridge = np.diag(np.square(self.floors))

        def estimate_from_bins(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("ring")
            counts = pdf["count"].to_numpy()
            support_size = support * counts.sum()
            if reweighting:
                support_size = max(
                    support_size,
                    counts[pdf["ring"] < RINGS_PER_UNIT * math.log1p(cutoff)].sum(),
                )
            # Give the boundary bin a fractional weight so that tied points share the remaining support equally.
            weights = np.clip((support_size - counts.cumsum() + counts) / counts, 0, 1)
            moments = weights @ np.stack(pdf["moments"]) / support_size
            centre = moments[:n_dims]
            second_moments = np.zeros((n_dims, n_dims))
            second_moments[tril_indices] = second_moments.T[tril_indices] = moments[
                n_dims:
            ]
            cholesky = np.linalg.cholesky(
                (second_moments - np.outer(centre, centre)) / consistency_factor + ridge
            )
            group, start, prev_log_det = (
                pdf[name].iloc[0] for name in ("group", "start", "log_determinant")
            )
            log_det = 2 * np.log(np.diag(cholesky)).sum()
            whitening = np.linalg.inv(cholesky).ravel()
            return pd.DataFrame(
                [
                    (
                        group,
                        start,
                        counts.sum(),
                        centre,
                        whitening,
                        log_det,
                        prev_log_det - log_det,
                    )
                ]
            )

        terms = [f"point[{i}]" for i in range(n_dims)] + [
            f"point[{i}] * point[{j}]" for i, j in zip(*tril_indices)
        ]
        moments = array(*[F.expr(f"sum({term})") for term in terms]).alias("moments")
        bins = points.groupBy("group", "start", "log_determinant", "ring").agg(
            count("*").alias("count"), moments
        )
        return bins.groupBy("group", "start").applyInPandas(
            estimate_from_bins, ESTIMATE_SCHEMA
        )
