"""Demand classification jobs. The class of a series determines its planning method."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ADI_THRESHOLD, CV2_THRESHOLD, TRAIN_CUTOFF
from shelfcast.operators import classification
from shelfcast.plans import stages
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import publish


def demand_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    adi_limit: float = ADI_THRESHOLD,
    cv2_limit: float = CV2_THRESHOLD,
) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy, and write the result."""
    monthly = stages.load_monthly_demand(spark, data_dir)
    classes = classification.classify(monthly, adi_limit=adi_limit, cv2_limit=cv2_limit)
    return publish(classes, resolve_output_folder(spark, out_dir) / "demand_classes")


def class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of series across the four demand classes."""
    return classification.class_distribution(
        classification.classify(stages.load_monthly_demand(spark, data_dir))
    )


def class_limit_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    adi_limits: Sequence[float] = (1.2, ADI_THRESHOLD, 1.5),
    cv2_limits: Sequence[float] = (0.4, CV2_THRESHOLD, 0.6),
) -> DataFrame:
    """Count the series that would change class and planning method under other thresholds."""
    classes = classification.classify(stages.load_monthly_demand(spark, data_dir))
    return classification.threshold_sensitivity(classes, adi_limits, cv2_limits)


def class_migration(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Flag the series whose class, and therefore planning method, has changed since the cutoff."""
    return classification.class_migration(
        stages.load_monthly_demand(spark, data_dir), cutoff
    )
