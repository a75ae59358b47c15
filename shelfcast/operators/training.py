"""Training data selection, model fitting and prediction intervals for the demand model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, lit, log1p, percentile_approx, when

from shelfcast.config import OUTLIER_CATEGORY, TEST_CUTOFF, TRAIN_CUTOFF
from shelfcast.functions.dates import is_before_cutoff
from shelfcast.operators.boosting import (
    DEFAULT_TREE_PARAMS,
    DemandModel,
    TrainingSet,
    TreeParams,
)
from shelfcast.operators.classification import with_demand_type
from shelfcast.operators.cleaning import exclude_category
from shelfcast.operators.features import (
    build_feature_table,
    log_target,
    filter_modelled_types,
    training_rows,
)


def build_production_features(
    monthly: DataFrame, excluded_category: str | None = OUTLIER_CATEGORY
) -> DataFrame:
    """Build production features, dropping the excluded category before classification and lags."""
    return build_feature_table(
        filter_modelled_types(
            with_demand_type(exclude_category(monthly, excluded_category))
        )
    )


def filter_model_selection_rows(
    features: DataFrame, excluded_category: str | None = OUTLIER_CATEGORY
) -> DataFrame:
    """Filter features for model selection, reusing the other methods' demand types and lags."""
    return filter_modelled_types(exclude_category(features, excluded_category))


def train(
    rows: DataFrame,
    cutoff: date | None = TEST_CUTOFF,
    settings: TreeParams = DEFAULT_TREE_PARAMS,
) -> DemandModel:
    """Train a model on the rows before the cutoff that have the minimum history."""
    return TrainingSet(training_rows(rows, cutoff)).fit(settings)


def forecast_with_train_count(model: DemandModel, rows: DataFrame) -> DataFrame:
    """Add the model's ``forecast`` and its training row count as ``train_rows``."""
    return model.forecast(
        rows.withColumn("train_rows", lit(model.train_rows).cast("long"))
    )


def forecast_with_intervals(
    rows: DataFrame,
    coverage: float = 0.95,
    calibration_start: date = TRAIN_CUTOFF,
    cutoff: date = TEST_CUTOFF,
    settings: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Forecast rows on or after the cutoff, with split conformal prediction intervals.

    The model is trained on the months before ``calibration_start``. Its log-scale residuals on the
    held-out months from there to the cutoff determine the interval bounds. If either period is
    empty, the other is used for both training and calibration.
    """
    history = rows.filter(is_before_cutoff(cutoff))
    training = history.filter(is_before_cutoff(calibration_start))
    calibration = history.filter(~is_before_cutoff(calibration_start))
    if training.isEmpty() or calibration.isEmpty():
        training = calibration = history
    model = TrainingSet(training).fit(settings)

    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual = log_target() - log1p("forecast")
    quantiles = percentile_approx(residual, quantile_levels, accuracy=1000)
    lower_offset, upper_offset = model.forecast(calibration).agg(quantiles).head()[
        0
    ] or (0, 0)

    def shift_forecast(log_offset: float) -> Column:
        units = expm1(log1p("forecast") + log_offset)
        return when(units < 0, 0.0).otherwise(units)

    return model.forecast(rows.filter(~is_before_cutoff(cutoff))).withColumns(
        {
            "lower_bound": shift_forecast(min(lower_offset, 0)),
            "upper_bound": shift_forecast(max(upper_offset, 0)),
            "forecast": shift_forecast(0),
        }
    )
