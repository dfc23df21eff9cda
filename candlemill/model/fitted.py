"""A fitted classifier as plain values, storable as a row and applied via column expressions."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark import cloudpickle

from candlemill.model.logistic import NewtonSolver, Scaling

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Term:
    """Fitted parameters for one feature. Only the name is set if it had no training values."""

    feature: str
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None
    coefficient: float | None = None


@dataclass(frozen=True)
class Model:
    """A linear model on standardized features, with its training metadata."""

    terms: Sequence[Term]
    intercept: float
    as_of_date: date | None = None
    train_rows: int | None = None
    positives: int | None = None
    objective: float | None = None
    iterations: int | None = None

    @classmethod
    def found_by(
        cls,
        solver: NewtonSolver,
        scaling: Scaling,
        inputs: Sequence[str],
        **metadata: Any,
    ) -> Model:
        """Build a model from a finished solver; ``objective`` is its minimum per training row."""
        terms = [
            Term(name) if math.isnan(params[0]) else Term(name, *map(float, params))
            for name, *params in zip(inputs, *scaling, solver.point)
        ]
        return cls(
            terms,
            intercept=float(solver.point[-1]),
            objective=float(solver.objective) / metadata["train_rows"],
            iterations=solver.iterations,
            **metadata,
        )

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Model:
        """Deserialize a model from its stored row."""
        return cls(**{**row, "terms": [Term(**term) for term in row["terms"]]})

    def strongest_inputs(self, top_n: int = 3) -> str:
        """Format the features with the largest absolute coefficients, e.g. 'gap (+0.123); ...'."""
        terms = [term for term in self.terms if term.coefficient is not None]
        # Duplicate features tie up to floating-point noise; round to keep their order stable.
        terms.sort(key=lambda term: -round(abs(term.coefficient), 9))
        return "; ".join(
            f"{term.feature} ({term.coefficient:+.3f})" for term in terms[:top_n]
        )
