"""Lazily evaluated pipeline stages from order history to feature table, shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_EXPERIMENT_CONFIG, MODELLED_TYPES, ExperimentConfig
from shelfcast.operators.classification import with_demand_type
from shelfcast.operators.cleaning import clean_lines, monthly_demand
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.training import filter_model_selection_rows
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import read_input
from shelfcast.stores.demand import (
    live_monthly_demand,
    merged_monthly_demand,
    rebuilt_monthly_demand,
)


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order lines."""
    return read_input(spark, data_dir, "order_lines")


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines that have a valid quantity."""
    return clean_lines(load_raw_lines(spark, data_dir))


def load_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load demand aggregated by product, warehouse, category and month.

    If ``data_dir`` is the output folder of a job that materializes a monthly table, that table is
    read instead, so downstream jobs avoid rescanning the order lines.
    """
    folder = Folder(spark, data_dir)
    if "order_lines.parquet" not in folder.names():
        for get_table in (
            live_monthly_demand,
            merged_monthly_demand,
            rebuilt_monthly_demand,
        ):
            if get_table(folder).exists():
                return get_table(folder).read()
    return monthly_demand(load_raw_lines(spark, data_dir))


def load_classified_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly demand, labelling each row with the demand type of its series."""
    return with_demand_type(load_monthly_demand(spark, data_dir))


def features(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
) -> DataFrame:
    """Build the feature table: classified monthly demand with split labels and model features."""
    return build_feature_table(
        load_classified_demand(spark, data_dir), config.train_cutoff, config.test_cutoff
    )


def load_model_selection_features(
    spark: SparkSession,
    data_dir: str,
    config: ExperimentConfig = DEFAULT_EXPERIMENT_CONFIG,
    demand_types: Sequence[str] = MODELLED_TYPES,
) -> DataFrame:
    """Load the features for model selection, filtering by demand type before computing lags."""
    demand_df = load_classified_demand(spark, data_dir).filter(
        col("demand_type").isin(*demand_types)
    )
    features_df = build_feature_table(
        demand_df, config.train_cutoff, config.test_cutoff
    )
    return filter_model_selection_rows(features_df, config.excluded_category)
