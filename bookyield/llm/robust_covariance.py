"""Minimum covariance determinant (MCD) estimator of location and scatter (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the fixed-size subset with the smallest covariance determinant, which makes
it robust to arbitrary outliers among the other points. A `ridge` term on the diagonal keeps the covariance invertible
when a feature is constant across most points.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np

_RANDOM_STARTS = 20
_NUM_BEST_CANDIDATES = 3
_MAX_ITERATIONS = 100
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    half_value, shape = value / 2, degrees / 2
    powers = (shape + term for term in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


@cache
def chi_square_quantile(share: float, degrees: int) -> float:
    """Return the squared Mahalanobis distance that encloses probability mass `share` of a normal distribution."""
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


class CovarianceEstimate(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls, points: np.ndarray, ridge: float, share: float = 1.0
    ) -> CovarianceEstimate:
        """Estimate a normal distribution's mean and covariance, treating `points` as its central fraction `share`."""
        mean = points.mean(axis=0)
        num_features = points.shape[1]
        consistency_factor = (
            share
            / chi_square_cdf(chi_square_quantile(share, num_features), num_features + 2)
            if share < 1
            else 1.0
        )
        centred = points - mean
        return cls(
            mean,
            consistency_factor * centred.T @ centred / len(points)
            + ridge * np.eye(num_features),
        )

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        centred = points - self.mean
        return np.einsum("ij,ij->i", centred @ np.linalg.inv(self.covariance), centred)

    def log_determinant(self) -> float:
        return np.linalg.slogdet(self.covariance)[1]

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        return points[
            np.argpartition(self.squared_distances(points), count - 1)[:count]
        ]


def _run_c_steps(
    points: np.ndarray,
    start: CovarianceEstimate,
    subset_size: int,
    ridge: float,
    max_steps: int,
) -> CovarianceEstimate:
    """Refit on the `subset_size` nearest points until the determinant stops decreasing or `max_steps` is reached."""
    estimate = CovarianceEstimate.of(start.nearest(points, subset_size), ridge)
    for _ in range(max_steps):
        refitted = CovarianceEstimate.of(estimate.nearest(points, subset_size), ridge)
        if refitted.log_determinant() > estimate.log_determinant() - 1e-9:
            break
        estimate = refitted
    return estimate


def find_mcd_subset(points: np.ndarray, subset_size: int, ridge: float) -> np.ndarray:
    """Return the subset with the smallest covariance determinant found by C-steps from the median and random starts."""
    num_features = points.shape[1]
    rng = np.random.default_rng(0)
    starts = [CovarianceEstimate(np.median(points, axis=0), np.eye(num_features))]
    starts += [
        CovarianceEstimate.of(rng.choice(points, num_features + 1), ridge)
        for _ in range(_RANDOM_STARTS)
    ]
    candidates = sorted(
        (_run_c_steps(points, start, subset_size, ridge, 2) for start in starts),
        key=CovarianceEstimate.log_determinant,
    )
    refined = (
        _run_c_steps(points, start, subset_size, ridge, _MAX_ITERATIONS)
        for start in candidates[:_NUM_BEST_CANDIDATES]
    )
    return min(refined, key=CovarianceEstimate.log_determinant).nearest(
        points, subset_size
    )


def fit_robust_covariance(
    points: np.ndarray, support_fraction: float, ridge: float
) -> CovarianceEstimate:
    """Fit a raw MCD estimate on `support_fraction` of the points, then reweight it by refitting on all inliers."""
    subset_size = math.ceil(support_fraction * len(points))
    raw_estimate = CovarianceEstimate.of(
        find_mcd_subset(points, subset_size, ridge), ridge, subset_size / len(points)
    )
    is_inlier = raw_estimate.squared_distances(points) <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, points.shape[1]
    )
    return CovarianceEstimate.of(points[is_inlier], ridge, _REWEIGHTING_QUANTILE)
