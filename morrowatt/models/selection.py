"""Forward selection of feature groups.

The rows are read once and reduced to a training factor and a test factor per series. Each candidate model is
then fitted on a column subset of the first and evaluated on the second, without another pass over the data.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from morrowatt.defaults import MIN_TRAINING_HOURS, SERIES_KEYS
from morrowatt.models.design import Design, LinearTerm
from morrowatt.models.least_squares import (
    block_factors,
    merge_factors,
    row_count,
    solve,
    squared_error,
)
from morrowatt.models.linear import WEEKDAY_DESIGN
from morrowatt.operators.groups import apply_to_groups

CANDIDATE_DESIGN = Design(
    {
        **WEEKDAY_DESIGN.groups,
        "holiday": [LinearTerm("is_holiday")],
        "lag_1d": [LinearTerm("y_lag_1d")],
        "lag_1w": [LinearTerm("y_lag_1w")],
    }
)

# Minimum absolute RMSE improvement in MW, and the relative tolerance within which errors count as tied.
DEFAULT_MIN_GAIN = 1e-6
TIE_TOLERANCE = 1e-10


def forward_selection(
    df: DataFrame,
    design: Design = CANDIDATE_DESIGN,
    min_gain: float = 0.01,
    min_rows: int = MIN_TRAINING_HOURS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return ``(keys, round_no, feature_group, test_rmse)`` per round, starting from the intercept-only model.

    Each round adds the group that lowers the test RMSE most, breaking ties by name. Selection continues
    while the relative improvement exceeds ``min_gain``.
    """
    positions = {group: design.positions(group) for group in sorted(design.groups)}

    def select_features(blocks: pa.Table) -> dict[str, Sequence]:
        train, test = (
            blocks.filter(pc.equal(blocks["split"], split))
            for split in ("train", "test")
        )
        if row_count(train) < max(min_rows, 1) or not row_count(test):
            return {"round_no": [], "feature_group": [], "test_rmse": []}
        train_factor = merge_factors(train, design)
        test_factor = merge_factors(test, design)
        n_test = row_count(test)

        def evaluate_rmse(groups: Sequence[str]) -> float:
            coefficients = solve(
                train_factor,
                design.intercept,
                [i for group in groups for i in positions[group]],
            )
            return math.sqrt(squared_error(test_factor, coefficients) / n_test)

        selected, errors = [], [evaluate_rmse([])]
        while candidates := {
            group: evaluate_rmse([*selected, group])
            for group in positions
            if group not in selected
        }:
            tie_threshold = min(candidates.values()) + TIE_TOLERANCE * errors[-1]
            best_group = next(
                group for group, error in candidates.items() if error <= tie_threshold
            )
            if errors[-1] - candidates[best_group] <= max(
                min_gain * errors[-1], DEFAULT_MIN_GAIN
            ):
                break
            selected.append(best_group)
            errors.append(candidates[best_group])
        return {
            "round_no": range(len(errors)),
            "feature_group": ["intercept", *selected],
            "test_rmse": errors,
        }

    factors_df = block_factors(df, design, [*keys, "split"])
    return apply_to_groups(
        factors_df,
        keys,
        select_features,
        "round_no int, feature_group string, test_rmse double",
    )
