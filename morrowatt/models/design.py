"""Design matrix terms for linear models.

A term expands one column into one or more variables. It has two implementations: a matrix built inside the training
task, and a Spark expression for prediction. This way the wide design matrix is never shuffled or stored.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions.numbers import split_codegen


@dataclass(frozen=True)
class LinearTerm:
    """A numeric feature with a single coefficient."""

    column: str

    @property
    def variables(self) -> list[str]:
        return [self.column]

    def matrix(self, values: np.ndarray) -> np.ndarray:
        return values[:, None]

    def effect(self, coefficients: Column, offset: int) -> Column:
        return coefficients[offset] * F.col(self.column)


@dataclass(frozen=True)
class CategoricalTerm:
    """A one-hot encoding of a range of integer levels. Values outside the range contribute 0."""

    column: str
    levels: range
    label: str | None = None

    @property
    def variables(self) -> list[str]:
        return [f"{self.label or self.column}_{level}" for level in self.levels]

    def matrix(self, values: np.ndarray) -> np.ndarray:
        return values[:, None] == np.array(self.levels)

    def effect(self, coefficients: Column, offset: int) -> Column:
        index = F.col(self.column) - self.levels.start
        return F.when(
            index.between(0, len(self.levels) - 1), F.get(coefficients, index + offset)
        ).otherwise(0.0)


@dataclass(frozen=True)
class FourierTerm:
    """Sines and cosines of the first ``order`` harmonics of a phase, measured in cycles. A null phase contributes 0."""

    column: str
    order: int

    @property
    def variables(self) -> list[str]:
        return [
            f"{self.column}_{func_name}_{k}"
            for func_name in ("sin", "cos")
            for k in range(1, self.order + 1)
        ]

    def matrix(self, values: np.ndarray) -> np.ndarray:
        phases, phase_indices = np.unique(values, return_inverse=True)
        angles = 2 * math.pi * np.outer(phases, np.arange(1, self.order + 1))
        return np.nan_to_num(np.hstack([np.sin(angles), np.cos(angles)])).take(
            phase_indices, axis=0
        )

    def effect(self, coefficients: Column, offset: int) -> Column:
        phase = F.col(self.column)
        harmonics = [
            func(phase * (2 * math.pi * k))
            for func in (F.sin, F.cos)
            for k in range(1, self.order + 1)
        ]
        total = sum(
            coefficients[offset + index] * harmonic
            for index, harmonic in enumerate(harmonics)
        )
        return F.when(phase.isNotNull(), total).otherwise(0.0)


Term = LinearTerm | CategoricalTerm | FourierTerm


@dataclass(frozen=True)
class Design:
    """Named groups of terms. Coefficient 0 is the intercept, which is fixed at 0 when ``intercept`` is False."""

    groups: Mapping[str, Sequence[Term]]
    intercept: bool = True

    @property
    def terms(self) -> list[Term]:
        return [term for group in self.groups.values() for term in group]

    @property
    def columns(self) -> list[str]:
        return [term.column for term in self.terms]

    @property
    def variables(self) -> list[str]:
        return [
            "intercept",
            *(variable for term in self.terms for variable in term.variables),
        ]

    def offset(self, term: Term) -> int:
        """Return the index of the term's first coefficient."""
        return 1 + sum(
            len(preceding_term.variables)
            for preceding_term in self.terms[: self.terms.index(term)]
        )

    def positions(self, *groups: str) -> list[int]:
        """Return the coefficient indices of the given groups."""
        terms = [term for group in groups for term in self.groups[group]]
        return [
            self.offset(term) + index
            for term in terms
            for index in range(len(term.variables))
        ]

    def matrix(self, table: pa.Table) -> np.ndarray:
        """Build the design matrix, with one column for each of :attr:`variables`."""
        blocks = [term.matrix(table[term.column].to_numpy()) for term in self.terms]
        return np.hstack([np.ones((table.num_rows, 1)), *blocks])

    def effect(self, group: str, coefficients: Column) -> Column:
        """Return one group's contribution to the prediction."""
        return sum(
            (
                term.effect(coefficients, self.offset(term))
                for term in self.groups[group]
            ),
            F.lit(0.0),
        )

    def constant(self, coefficients: Column) -> Column:
        """Return the intercept, the initial value of the prediction sum.

        Fourier terms make that sum too large to compile as one unit, so codegen is split when any are present.
        """
        has_fourier_terms = any(isinstance(term, FourierTerm) for term in self.terms)
        return split_codegen(coefficients[0]) if has_fourier_terms else coefficients[0]

    def prediction(self, coefficients: Column) -> Column:
        return sum(
            (self.effect(group, coefficients) for group in self.groups),
            self.constant(coefficients),
        )
