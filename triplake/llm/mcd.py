"""Minimum covariance determinant (MCD) estimates for any number of groups of any size (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the subset of a group's points with the smallest covariance determinant.
It is found by concentration steps (C-steps): select the points nearest to the current estimate and refit on them.
Groups are hash-partitioned into blocks of bounded size, and the best of several initialisations is chosen on one
block. Multi-block groups then run C-steps over all their points, with tasks returning sums per narrow distance bin.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import find_run_offsets
from triplake.llm.frames import Batches, left_join_results, map_batches
from triplake.sources.scratch import stage_and_measure, staged

ESTIMATE_SCHEMA = "group string, size long, center array<double>, scatter array<double>, moving boolean"
RANDOM_STARTS, MAX_STEPS = 10, 30
# A group has converged when its log-determinant changes by no more than this.
CONVERGENCE_TOLERANCE = 0.005
# Squared distances within a bin differ by about 3%.
BINS_PER_LOG_UNIT = 32

# A center and a scatter matrix.
Estimate = tuple[np.ndarray, np.ndarray]


def fit_robust_estimates(
    points: DataFrame, floors: Sequence[float], support: float, block_rows: int = 4_096
) -> DataFrame:
    """Fit an MCD estimate per group from rows with a string `group` and a `features` array.

    Returns `group`, `size`, `center` and the flattened `scatter`. Points are deduplicated so that duplicates can't
    bias the estimate. `floors` are per-feature standard deviations whose squares are added to the diagonal of every
    scatter matrix, which keeps it invertible when a feature is nearly constant.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    estimator = _Method(np.array(floors, float), support)
    points = staged(points.select("group", "features").distinct())
    with_sizes = left_join_results(
        points,
        F.col("group"),
        points.groupBy("group").agg(F.count("*").alias("size")),
        _estimate_row_bytes(1),
    )
    block_id = F.pmod(F.xxhash64("features"), F.ceil(F.col("size") / block_rows))
    blocks = with_sizes.groupBy("group", "size", block_id.alias("block"))
    blocks = staged(
        blocks.agg(F.flatten(F.array_sort(F.collect_list("features"))).alias("points"))
    )

    initial_estimates = map_batches(
        blocks.filter("block = 0"),
        partial(estimator.start, block_rows),
        ESTIMATE_SCHEMA,
    )
    estimates, metrics = stage_and_measure(
        initial_estimates, moving=F.count_if("moving")
    )
    for _ in range(MAX_STEPS):
        if not metrics["moving"]:
            break
        updated = _run_concentration_step(
            blocks, estimates.filter("moving"), estimator
        ).unionByName(estimates.filter("NOT moving"))
        estimates, metrics = stage_and_measure(updated, moving=F.count_if("moving"))
    return estimates.drop("moving")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    powers = (dof / 2 + term for term in range(int(value) + 60))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _estimate_row_bytes(n_values: int) -> Column:
    return F.octet_length("group") + 64 + 8 * n_values


def _run_concentration_step(
    blocks: DataFrame, estimates: DataFrame, estimator: "_Method"
) -> DataFrame:
    """Run one distributed C-step over all points of the groups in `estimates`."""
    augmented_dim = len(estimator.floors) + 1
    current = estimates.select("group", "center", "scatter")
    blocks = left_join_results(
        blocks, F.col("group"), current, _estimate_row_bytes(augmented_dim**2)
    ).filter("center IS NOT NULL")
    sums = map_batches(
        blocks, estimator.sum_by_band, "group string, band int, sums array<double>"
    )
    elementwise_sum = F.array(
        *[
            F.sum(F.col("sums")[i])
            for i in range(augmented_dim * (augmented_dim + 1) // 2)
        ]
    )
    sums = sums.groupBy("group", "band").agg(elementwise_sum.alias("sums"))
    sorted_bins = F.array_sort(F.collect_list(F.struct("band", "sums")))
    sums = sums.groupBy("group").agg(F.flatten(sorted_bins["sums"]).alias("sums"))
    return map_batches(sums.join(estimates, "group"), estimator.step, ESTIMATE_SCHEMA)


class _Method:
    """Executor-side MCD routines. Points get a leading 1, so one Gram matrix holds their count, sums and cross products."""

    def __init__(self, floors: np.ndarray, support: float):
        self.floors, self.support = floors, support
        # Consistency correction: the central subset of a normal sample underestimates the covariance by this factor.
        self.consistency = support / chi_square_cdf(
            chi_square_quantile(support, len(floors)), len(floors) + 2
        )
        self.upper = np.triu_indices(len(floors) + 1)

    def start(self, block_rows: int, batches: Batches) -> Iterator[list]:
        for group, size, values in _iter_rows(batches, "group", "size", "points"):
            points, rng = values.reshape(-1, len(self.floors)), np.random.default_rng(0)
            median = np.median(points, axis=0)
            mad_scatter = np.diag(
                (1.4826 * np.median(abs(points - median), axis=0)) ** 2 + self.floors**2
            )
            subsets = (
                rng.choice(points, len(self.floors) + 1) for _ in range(RANDOM_STARTS)
            )
            candidates = [
                (median, mad_scatter),
                *(
                    self._estimate(self._products(subset).sum(axis=0))
                    for subset in subsets
                ),
            ]
            best = min(
                (
                    self._iterate(points, *candidate, steps=2)
                    for candidate in candidates
                ),
                key=lambda fit: _log_det(fit[1]),
            )
            center, scatter = self._iterate(points, *best, steps=MAX_STEPS)
            yield [[group], [size], [center], [scatter.ravel()], [size > block_rows]]

    def sum_by_band(self, batches: Batches) -> Iterator[list]:
        for group, center, scatter, values in _iter_rows(
            batches, "group", "center", "scatter", "points"
        ):
            points = values.reshape(-1, len(center))
            bins = (
                BINS_PER_LOG_UNIT
                * np.log(1e-3 + _squared_mahalanobis(points, center, scatter))
            ).astype(np.int32)
            order = np.argsort(bins, kind="stable")
            bin_starts = find_run_offsets(bins[order])[:-1]
            sums = np.add.reduceat(self._products(points[order]), bin_starts)
            yield [[group] * len(sums), bins[order][bin_starts], list(sums)]

    def step(self, batches: Batches) -> Iterator[list]:
        for group, size, prev_scatter, sums in _iter_rows(
            batches, "group", "size", "scatter", "sums"
        ):
            sums = sums.reshape(-1, len(self.upper[0]))
            counts = sums[:, 0]
            # The bin that contains the support cutoff gets a fractional weight.
            bin_weights = (
                (self.support * size - (np.cumsum(counts) - counts)) / counts
            ).clip(0, 1)
            center, scatter = self._estimate(bin_weights @ sums)
            log_det_change = _log_det(prev_scatter.reshape(scatter.shape)) - _log_det(
                scatter
            )
            yield [
                [group],
                [size],
                [center],
                [scatter.ravel()],
                [abs(log_det_change) > CONVERGENCE_TOLERANCE],
            ]

    def _iterate(
        self, points: np.ndarray, center: np.ndarray, scatter: np.ndarray, steps: int
    ) -> Estimate:
        for _ in range(steps):
            nearest = np.argsort(
                _squared_mahalanobis(points, center, scatter), kind="stable"
            )[: ceil(self.support * len(points))]
            prev_scatter, (center, scatter) = scatter, self._estimate(
                self._products(points[nearest]).sum(axis=0)
            )
            if np.allclose(prev_scatter, scatter, rtol=1e-9, atol=0):
                break
        return center, scatter

    def _products(self, points: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(points)), points])
        return augmented[:, self.upper[0]] * augmented[:, self.upper[1]]

    def _estimate(self, sums: np.ndarray) -> Estimate:
        moments = np.zeros((len(self.floors) + 1,) * 2)
        moments[self.upper] = moments.T[self.upper] = sums / sums[0]
        center = moments[0, 1:]
        return center, self.consistency * (
            moments[1:, 1:] - np.outer(center, center)
        ) + np.diag(self.floors**2)


def _squared_mahalanobis(
    points: np.ndarray, center: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    deviations = points - center
    return (
        deviations @ np.linalg.inv(scatter.reshape(len(center), -1)) * deviations
    ).sum(axis=1)


def _log_det(scatter: np.ndarray) -> float:
    return float(np.linalg.slogdet(scatter)[1])


def _iter_rows(batches: Batches, *columns: str) -> Iterator[list]:
    """Yield the selected columns of each row, converting lists to NumPy arrays."""
    for batch in batches:
        for row in zip(*batch.select(columns).columns):
            yield [
                (
                    value.values.to_numpy()
                    if isinstance(value, pa.ListScalar)
                    else value.as_py()
                )
                for value in row
            ]
