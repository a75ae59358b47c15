"""Jobs for the feature table, its quality checks and the naive baselines derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import (
    DEFAULT_EXPERIMENT_CONFIG,
    TEST_CUTOFF,
    TRAIN_CUTOFF,
    ExperimentConfig,
)
from shelfcast.functions.dates import is_before_cutoff
from shelfcast.operators import evaluation, features
from shelfcast.operators.classification import with_demand_type
from shelfcast.plans import stages
from shelfcast.schemas import MODEL_FEATURES, MONTHLY_KEY
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import publish


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_cutoff: date = TRAIN_CUTOFF,
    test_cutoff: date = TEST_CUTOFF,
) -> DataFrame:
    """Write the feature table: monthly demand with class, time split and the 22 model features."""
    table = features.build_feature_table(
        stages.load_classified_demand(spark, data_dir), train_cutoff, test_cutoff
    )
    return publish(table, resolve_output_folder(spark, out_dir) / "feature_table")


def split_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Report the month range and row count of the training, validation and test splits."""
    monthly = stages.load_monthly_demand(spark, data_dir)
    return features.split_summary(monthly, design.train_cutoff, design.test_cutoff)


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Return the training rows for candidate models, with features and log-transformed target."""
    train_df = features.training_rows(
        stages.load_model_selection_features(spark, data_dir, design),
        design.train_cutoff,
    )
    return train_df.select(
        *MONTHLY_KEY, *MODEL_FEATURES, features.log_target().alias("target")
    )


def feature_null_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Count nulls per feature in the rows used for training and evaluation."""
    is_train_or_eval = features.has_min_history() | ~is_before_cutoff(
        design.train_cutoff
    )
    return features.null_audit(
        stages.load_model_selection_features(spark, data_dir, design).filter(
            is_train_or_eval
        )
    )


def next_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' features for the month after the latest month with orders."""
    monthly = stages.load_monthly_demand(spark, data_dir)
    return features.features_for_month(
        with_demand_type(monthly), features.next_month(monthly)
    )


def baseline_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Generate the two naive baseline forecasts for the validation and test months."""
    eval_df = stages.features(spark, data_dir).filter(
        ~is_before_cutoff(design.train_cutoff)
    )
    return evaluation.baseline_forecasts(eval_df)


def baseline_fold_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Evaluate both baselines on each validation fold, per demand class and overall."""
    return evaluation.baseline_fold_metrics(
        stages.features(spark, data_dir), design.folds
    )


def baseline_cv_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Compute the benchmark errors: mean and standard deviation across folds for each baseline."""
    fold_metrics = baseline_fold_metrics(spark, data_dir, design=design)
    return evaluation.aggregate_fold_metrics(
        fold_metrics, ["baseline", "segment"]
    ).drop("row_count")


def baseline_look_backs(
    spark: SparkSession,
    data_dir: str,
    *,
    design: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Rank lags and rolling means as alternative baselines on the validation months."""
    is_validation = ~is_before_cutoff(design.train_cutoff) & is_before_cutoff(
        design.test_cutoff
    )
    return evaluation.rank_lookback_baselines(
        stages.features(spark, data_dir).filter(is_validation)
    )
