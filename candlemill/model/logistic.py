"""The arithmetic of class-balanced, L2-regularised logistic regression, run inside tasks.

A model minimises the weighted sum of logistic losses plus half the sum of squared
coefficients; the intercept, the last entry of a point, is not penalised. The problem is strictly
convex, so Newton's method reaches its one optimum in a handful of passes over the rows.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Tasks receive this module with their closures, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Newton's error squares with each step, so the point after a step this small is exact to ~1e-9.
STEP_TOLERANCE = 3e-5
SUMMATION_TOLERANCE = 1e-12


class Scaling(NamedTuple):
    """Per input: the value for nulls, the mean and the deviation. NaN for a dropped input."""

    fill_value: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Scaling:
        """The scaling of a small matrix that has one row per input and NaN for null."""
        kept = ~np.isnan(values).all(axis=1)
        medians = np.full(len(values), np.nan)
        medians[kept] = 2 * np.nanmedian(values[kept] / 2, axis=1)
        # Halves keep the differences finite, and dividing by the greatest keeps their squares so.
        offsets = np.nan_to_num(values / 2 - medians[:, None] / 2)
        unit = np.abs(offsets).max(axis=1)
        offsets /= np.where(unit > 0, unit, 1.0)[:, None]
        center = 2 * (medians / 2 + unit * offsets.mean(axis=1))
        spread = np.where(unit > 0, 2 * (unit * offsets.std(axis=1)), 1.0)
        return cls(medians, center, np.where(kept, spread, np.nan))

    def design(self, values: np.ndarray) -> np.ndarray:
        """Standardised inputs over a row of ones. A dropped input is 0 and so gets no weight."""
        design = np.ones((len(values) + 1, values.shape[1]))
        scaled = design[:-1]
        np.subtract(values, self.center[:, None], out=scaled)
        scaled /= self.spread[:, None]
        for_nulls = np.nan_to_num((self.fill_value - self.center) / self.spread)
        np.copyto(scaled, for_nulls[:, None], where=np.isnan(scaled))
        return design


def loss_sums(
    design: np.ndarray, target: np.ndarray, positive_rate: float, point: np.ndarray
) -> np.ndarray:
    """Loss, gradient and Hessian of some rows as one vector, which adds up over row batches."""
    weight = np.where(target == 1, 0.5 / positive_rate, 0.5 / (1 - positive_rate))
    log_odds = point @ design
    tail = np.exp(-np.abs(log_odds))
    probability = np.where(log_odds >= 0, 1.0, tail) / (1 + tail)
    loss = weight @ (np.log1p(tail) + np.maximum(log_odds, 0) - target * log_odds)
    gradient = design @ (weight * (probability - target))
    rooted = design * (np.sqrt(weight * tail) / (1 + tail))
    return np.concatenate([[loss], gradient, (rooted @ rooted.T).ravel()])


class NewtonSolver:
    """The search for one model. The caller supplies the :func:`loss_sums` at ``point``.

    A search has ``failed`` once those were not finite, and its point is then of no use.
    """

    def __init__(self, inputs: int, max_iterations: int) -> None:
        self.point = np.zeros(inputs + 1)
        self.objective = np.inf
        self.iterations = 0
        self.converged = False
        self.failed = False
        self._best = self.point
        self._penalty = np.append(np.ones(inputs), 0.0)
        self._max_iterations = max_iterations

    @property
    def finished(self) -> bool:
        """Whether the search is over: at the optimum, at the limit of its steps, or failed."""
        return self.converged or self.failed or self.iterations >= self._max_iterations

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or go halfway back if the last one overshot."""
        self.iterations += 1
        width = len(self.point)
        objective = sums[0] + self._penalty @ self.point**2 / 2
        if not np.isfinite(sums).all():
            self.failed = True
        elif objective <= self.objective * (1 + SUMMATION_TOLERANCE):
            gradient = sums[1 : width + 1] + self._penalty * self.point
            hessian = sums[width + 1 :].reshape(width, width) + np.diag(self._penalty)
            step = np.linalg.solve(hessian, gradient)
            self._best, self.objective = self.point, objective
            self.point = self.point - step
            self.converged = bool(np.abs(step).max() < STEP_TOLERANCE)
        else:
            self.point = (self.point + self._best) / 2
        if self.finished and not self.converged:
            self.point = self._best
