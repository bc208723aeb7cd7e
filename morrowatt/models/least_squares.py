"""Distributed least-squares regression, with one fit per series.

Each year of a series' hourly rows ``[1, X, y]`` is reduced to its triangular QR factor, a square matrix
with the same Gram matrix. Factors are merged by stacking them and factorising again (Demmel et al.,
"Communication-optimal parallel and sequential QR and LU factorizations", 2012). No task therefore holds
more than a year of a series, and unlike the normal equations this does not square the condition number.

Full one-hot encodings are collinear, so the solution is not unique. The minimum-norm solution is used,
which makes the coefficients unique and leaves unseen levels at 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.functions.numbers import is_finite
from morrowatt.functions.times import month_start, year_of
from morrowatt.models.design import Design, LinearTerm
from morrowatt.operators.groups import apply_to_groups, join_summary
from morrowatt.operators.parcels import repartition_packed, unpack_doubles, pack_doubles
from morrowatt.workspace import materialize

# Relative threshold below which a singular value or centred column norm is treated as rounding error.
RANK_TOLERANCE = 1e-11
PARAMETERS_SCHEMA = "n_train bigint, coefficients array<double>"


def compute_gram_factor(matrix: np.ndarray) -> np.ndarray:
    """Return a factor with the same Gram matrix as ``matrix`` and at most as many rows as columns."""
    nonzero_mask = matrix.any(axis=0)
    r_factor = np.linalg.qr(matrix[:, nonzero_mask], mode="r")
    factor = np.zeros((len(r_factor), matrix.shape[1]))
    factor[:, nonzero_mask] = r_factor
    return factor


def merge_factors(blocks: pa.Table, design: Design) -> np.ndarray:
    """Merge factors from :func:`block_factors` into a single factor covering all their input rows."""
    return compute_gram_factor(
        pc.list_flatten(blocks["factor"])
        .to_numpy()
        .reshape(-1, len(design.variables) + 1)
    )


def row_count(blocks: pa.Table) -> int:
    return pc.sum(blocks["n"]).as_py() or 0


def solve(
    factor: np.ndarray, intercept: bool = True, positions: Sequence[int] | None = None
) -> np.ndarray:
    """Return the minimum-norm least-squares fit for a factor of ``[1, X, y]``, using only ``positions`` if given."""
    intercept_col = factor[:, 0]
    means = (
        intercept_col @ factor / (intercept_col @ intercept_col)
        if intercept
        else np.zeros(factor.shape[1])
    )
    centred = factor - np.outer(intercept_col, means)
    norms = np.linalg.norm(centred, axis=0)
    has_variance = norms > RANK_TOLERANCE * np.linalg.norm(factor, axis=0)

    coefficients = np.zeros(factor.shape[1] - 1)
    active = [
        i
        for i in (range(1, len(coefficients)) if positions is None else positions)
        if has_variance[i]
    ]
    if active and has_variance[-1]:
        # Determine the rank on normalised columns, but minimise the coefficient norm in the original units.
        u, singular_values, vt = np.linalg.svd(centred[:, active] / norms[active])
        rank = int(np.sum(singular_values > RANK_TOLERANCE * singular_values[0]))
        basis = vt.T / norms[active, None]
        solution = basis[:, :rank] @ (
            u[:, :rank].T @ centred[:, -1] / singular_values[:rank]
        )
        null_space = np.linalg.qr(basis[:, rank:])[0]
        coefficients[active] = solution - null_space @ (null_space.T @ solution)
    coefficients[0] = means[-1] - means[:-1] @ coefficients
    return coefficients


def squared_error(factor: np.ndarray, coefficients: np.ndarray) -> float:
    """Return the residual sum of squares over the rows summarised by ``factor``."""
    return float(np.sum((factor[:, -1] - factor[:, :-1] @ coefficients) ** 2))


def filter_complete_rows(df: DataFrame, design: Design) -> DataFrame:
    """Keep rows with a finite value for every linear term in the design."""
    for term in design.terms:
        if isinstance(term, LinearTerm):
            df = df.where(is_finite(term.column))
    return df


def block_factors(df: DataFrame, design: Design, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, n, factor)`` for each group and year of hourly rows."""

    def factorise(packed_rows: pa.Table) -> dict[str, list]:
        rows = unpack_doubles(packed_rows, [*design.columns, "y"])
        matrix = np.column_stack([design.matrix(rows), rows["y"].to_numpy()])
        return {"n": [rows.num_rows], "factor": [compute_gram_factor(matrix).ravel()]}

    valid_df = (
        filter_complete_rows(df, design)
        .where(is_finite("y"))
        .select(*keys, year_of().alias("_year"), *design.columns, "y")
    )
    block_keys = [*keys, "_year"]
    packed_df = repartition_packed(
        pack_doubles(valid_df, block_keys, [*design.columns, "y"]), block_keys
    )
    return apply_to_groups(
        packed_df, block_keys, factorise, "n bigint, factor array<double>"
    ).drop("_year")


@dataclass(frozen=True)
class LinearModel:
    """A design and its fitted ``parameters``, a table of ``(keys, n_train, coefficients)``."""

    design: Design
    keys: Sequence[str]
    parameters: DataFrame

    def _with_coefficients(self, df: DataFrame) -> DataFrame:
        return join_summary(
            df, self.parameters.select(*self.keys, "coefficients"), self.keys
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the rows of fitted series with ``yhat`` added. A null input gives a null ``yhat``."""
        prediction = self.design.prediction(F.col("coefficients"))
        return (
            self._with_coefficients(df)
            .withColumn("yhat", prediction)
            .drop("coefficients")
        )

    def score(self, df: DataFrame) -> DataFrame:
        return self.predict(filter_complete_rows(df, self.design))

    def explain(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, but also add ``intercept`` and a ``<group>_effect`` per group, which sum to ``yhat``."""
        coefficients = F.col("coefficients")
        effects = {"intercept": self.design.constant(coefficients)}
        effects |= {
            f"{group}_effect": self.design.effect(group, coefficients)
            for group in self.design.groups
        }
        effects_df = self._with_coefficients(
            filter_complete_rows(df, self.design)
        ).withColumns(effects)
        return effects_df.withColumn("yhat", sum(map(F.col, effects))).drop(
            "coefficients"
        )

    def coefficient_table(self) -> DataFrame:
        """Return ``(keys, variable, coefficient)`` rows, excluding the intercept."""
        coefficient_map = F.map_from_arrays(
            F.lit(self.design.variables), "coefficients"
        )
        exploded_df = self.parameters.select(
            *self.keys, F.explode(coefficient_map).alias("variable", "coefficient")
        )
        return exploded_df.where(F.col("variable") != "intercept")


def rank_coefficients(
    coefficients_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``coefficient_rank``, where 1 is a series' largest coefficient. Ties are broken by variable name."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("coefficient"), "variable")
    return coefficients_df.withColumn(
        "coefficient_rank", F.row_number().over(rank_window)
    )


def _fit_series(blocks: pa.Table, design: Design) -> dict[str, list]:
    return {
        "n_train": [row_count(blocks)],
        "coefficients": [solve(merge_factors(blocks, design), design.intercept)],
    }


def fit_least_squares(
    train_df: DataFrame, design: Design, keys: Sequence[str] = SERIES_KEYS
) -> LinearModel:
    """Fit ``y`` on the design's columns for every series, without regularisation."""
    factors_df = block_factors(train_df, design, keys)
    parameters_df = apply_to_groups(
        factors_df, keys, partial(_fit_series, design=design), PARAMETERS_SCHEMA
    )
    return LinearModel(design, keys, materialize(parameters_df))


def fit_monthly_refits(
    df: DataFrame, design: Design, min_rows: int, keys: Sequence[str] = SERIES_KEYS
) -> LinearModel:
    """Fit a model per series and ``month_start`` on all earlier rows, if there are at least ``min_rows``.

    Each month is factorised once. Each refit only merges one more factor into the cumulative factor.
    """

    def fit_expanding_window(blocks: pa.Table) -> dict[str, list]:
        fits = {"month_start": [], "n_train": [], "coefficients": []}
        train_factor = np.empty((0, len(design.variables) + 1))
        n_rows = 0
        blocks = blocks.sort_by("month_start")
        for index, month in enumerate(blocks["month_start"].to_pylist()):
            if n_rows >= max(min_rows, 1):
                fits["month_start"].append(month)
                fits["n_train"].append(n_rows)
                fits["coefficients"].append(solve(train_factor, design.intercept))
            block = blocks.slice(index, 1)
            train_factor = compute_gram_factor(
                np.vstack([train_factor, merge_factors(block, design)])
            )
            n_rows = n_rows + row_count(block)
        return fits

    monthly_keys = [*keys, "month_start"]
    factors_df = block_factors(
        df.withColumn("month_start", month_start()), design, monthly_keys
    )
    parameters_df = apply_to_groups(
        factors_df, keys, fit_expanding_window, f"month_start date, {PARAMETERS_SCHEMA}"
    )
    return LinearModel(design, monthly_keys, materialize(parameters_df))
