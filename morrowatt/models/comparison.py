"""Compare models on the same split and select the best one for each series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.defaults import SERIES_KEYS
from morrowatt.models.baselines import expert_forecast, persistence_forecast
from morrowatt.models.cohorts import CohortModel
from morrowatt.models.least_squares import LinearModel
from morrowatt.models.linear import fit_linear, add_linear_features
from morrowatt.models.pooling import FeatureSet
from morrowatt.models.trees import TreeModel, fit_boosted, fit_forest
from morrowatt.operators.filters import drop_missing
from morrowatt.operators.groups import join_summary
from morrowatt.workspace import run_concurrently


@dataclass(frozen=True)
class RuleModel:
    """A rule-based model that needs no training."""

    forecast: Callable[[DataFrame], DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        return drop_missing(self.forecast(df), ["yhat"])


# Every model's ``score`` adds ``yhat`` and drops the rows that it cannot predict.
Model = RuleModel | LinearModel | TreeModel | CohortModel

RULE_MODELS = {
    "persistence": RuleModel(persistence_forecast),
    "expert": RuleModel(expert_forecast),
}
LEARNERS: dict[str, Callable[[DataFrame, FeatureSet], Model]] = {
    "linear": lambda train_df, features: fit_linear(train_df),
    "forest": fit_forest,
    "boosted": fit_boosted,
}
MODELS = (*RULE_MODELS, *LEARNERS)
FALLBACK_MODEL = "persistence"


def validate_model_names(model_names: Sequence[str]) -> None:
    if not model_names or len(set(model_names) & set(MODELS)) < len(model_names):
        raise ValueError(f"choose models from {', '.join(MODELS)}, each at most once")


def fit_models(
    train_df: DataFrame, model_names: Sequence[str], features: FeatureSet
) -> dict[str, Model]:
    """Fit each named model on its usable rows of a materialized ``train_df``. Only tree models use ``features``."""

    def fit(name: str) -> Model:
        return (
            RULE_MODELS[name]
            if name in RULE_MODELS
            else LEARNERS[name](train_df, features)
        )

    validate_model_names(model_names)
    return dict(
        zip(
            model_names,
            run_concurrently(
                train_df.sparkSession, [partial(fit, name) for name in model_names]
            ),
        )
    )


def common_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return the rows that every model can predict, with one prediction column per model."""
    # Chaining the models gives the intersection of their rows without a join.
    scored_df = add_linear_features(df)
    for name, model in models.items():
        scored_df = model.score(scored_df).withColumnRenamed("yhat", name)
    return scored_df.select(*df.columns, *models)


def select_best_models(metrics: DataFrame) -> DataFrame:
    """Return ``(series_id, validation_mape, model_name)`` for the lowest ``mape`` per series, breaking ties by name."""
    best = F.min(F.struct(F.col("mape").alias("validation_mape"), "model_name")).alias(
        "best"
    )
    return (
        drop_missing(metrics, ["mape"])
        .groupBy(*SERIES_KEYS)
        .agg(best)
        .select(*SERIES_KEYS, "best.*")
    )


def apply_model_selection(
    predictions: DataFrame, model_names: Sequence[str], best_models: DataFrame
) -> DataFrame:
    """Add each series' selected model and its ``yhat`` to the output of :func:`common_predictions`.

    Series without a selection use :data:`FALLBACK_MODEL`.
    """
    joined_df = join_summary(predictions, best_models, SERIES_KEYS, "left").fillna(
        {"model_name": FALLBACK_MODEL}
    )
    return joined_df.withColumn(
        "yhat",
        F.map_from_arrays(F.lit(list(model_names)), F.array(*model_names))[
            F.col("model_name")
        ],
    )
