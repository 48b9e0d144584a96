"""Moments of sets of rows that can be added up, fitted and used to measure a fit.

Count, means and covariances say all that least squares needs to know of a set of rows. A job that fits many
overlapping sets (months so far, all folds but one) aggregates each part once in Spark and adds the parts up here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tabfit.operators.least_squares import solve_moments_batch


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariances of the features and, last, the label."""

    features: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    @classmethod
    def of(cls, row: pd.Series, features: list[str]) -> Moments:
        """From a row of ``moment_columns``, which must count at least one row."""
        k = len(features)
        cov = np.empty((k + 1, k + 1))
        for i in range(k):
            for j in range(i, k):
                cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
            cov[i, k] = cov[k, i] = row[f"cy_{i}"]
        cov[k, k] = row["v_y"]
        mean = np.array([*(row[f"m_{i}"] for i in range(k)), row["m_y"]], float)
        return cls(tuple(features), int(row["n"]), mean, cov)

    def __add__(self, other: Moments) -> Moments:
        """Those of both sets of rows taken together."""
        n = self.n + other.n
        apart = other.mean - self.mean
        cov = (self.n * self.cov + other.n * other.cov) / n + np.outer(apart, apart) * (self.n * other.n / n**2)
        return Moments(self.features, n, self.mean + apart * (other.n / n), cov)

    def fit(self) -> pd.Series:
        """The least-squares model of these rows: status, reason, intercept and ``coef_<feature>``."""
        k = len(self.features)
        row = {"n": self.n, "bad_labels": 0, "m_y": self.mean[k], "v_y": self.cov[k, k]}
        row |= {f"m_{i}": self.mean[i] for i in range(k)} | {f"cy_{i}": self.cov[i, k] for i in range(k)}
        row |= {f"c_{i}_{j}": self.cov[i, j] for i in range(k) for j in range(i, k)}
        return solve_moments_batch(pd.DataFrame([row]), [], list(self.features)).iloc[0]

    def error(self, model: pd.Series) -> tuple[float, float | None]:
        """Root mean squared error and R^2 of ``model`` on these rows; R^2 is None when all labels are equal."""
        slope = np.append([-model[f"coef_{f}"] for f in self.features], 1.0)
        error = max(slope @ self.cov @ slope, 0.0) + (slope @ self.mean - model["intercept"]) ** 2
        spread = self.cov[-1, -1]
        return float(np.sqrt(error)), float(1 - error / spread) if spread > 0 else None
