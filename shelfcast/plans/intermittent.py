"""Jobs that fit and validate Croston forecasts for intermittent series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import FOLD_MONTHS, TEST_CUTOFF, TRAIN_CUTOFF
from shelfcast.operators import croston
from shelfcast.operators.classification import with_demand_type
from shelfcast.operators.features import build_feature_table
from shelfcast.plans import stages
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import publish


def croston_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = TEST_CUTOFF,
) -> DataFrame:
    """Fit and write a bias-corrected Croston forecast for each intermittent series."""
    forecasts = croston.forecasts(
        stages.load_classified_demand(spark, data_dir), cutoff
    )
    return publish(
        forecasts, resolve_output_folder(spark, out_dir) / "croston_forecasts"
    )


def croston_fixed_smoothing(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 0.1,
    beta: float = 0.1,
    cutoff: date = TEST_CUTOFF,
) -> DataFrame:
    """Forecast with fixed smoothing parameters, both with and without inter-demand intervals."""
    return croston.fixed_smoothing(
        _load_calendar_histories(spark, data_dir, cutoff), alpha, beta
    )


def croston_calendar_fit(
    spark: SparkSession, data_dir: str, *, cutoff: date = TEST_CUTOFF
) -> DataFrame:
    """Fit on the actual inter-demand intervals to estimate a demand rate per calendar month."""
    return croston.fit(_load_calendar_histories(spark, data_dir, cutoff))


def croston_refined_fit(
    spark: SparkSession, data_dir: str, *, cutoff: date = TEST_CUTOFF
) -> DataFrame:
    """Refine each series' grid-searched smoothing parameters until its training loss converges."""
    histories = croston.observed_histories(
        stages.load_classified_demand(spark, data_dir), cutoff
    )
    return croston.fit_refined(histories)


def croston_cv(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_CUTOFF,
    folds: Sequence[date] = FOLD_MONTHS,
) -> DataFrame:
    """Validate Croston forecasts on the monthly folds, weighting each series and fold equally."""
    fold_metrics = croston.fold_cases(
        stages.load_classified_demand(spark, data_dir), cutoff, folds
    )
    return croston.case_summary(fold_metrics)


def croston_holdout(
    spark: SparkSession, data_dir: str, *, cutoff: date = TEST_CUTOFF
) -> DataFrame:
    """Evaluate Croston forecasts on the holdout months, weighting each series equally."""
    return croston.case_summary(
        croston.holdout_cases(stages.load_classified_demand(spark, data_dir), cutoff)
    )


def croston_vs_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date = TRAIN_CUTOFF,
    test_cutoff: date = TEST_CUTOFF,
) -> DataFrame:
    """Compare Croston with the rolling mean baseline on the same rows."""
    intermittent_df = croston.intermittent(
        stages.load_classified_demand(spark, data_dir)
    )
    return croston.versus_baseline(
        build_feature_table(intermittent_df, train_cutoff, test_cutoff)
    )


def _load_calendar_histories(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    monthly = stages.load_monthly_demand(spark, data_dir)
    first_month = monthly.agg(F.min("month_start")).scalar()
    return croston.calendar_histories(with_demand_type(monthly), first_month, cutoff)
