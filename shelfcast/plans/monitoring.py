"""Monitoring and maintenance jobs for the prediction log.

``data_dir`` can be a directory with an exported ``prediction_log.parquet``, the ``out_dir`` where
the serving jobs write their log, or a repaired copy of a log written by a maintenance job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.config import (
    LEAD_TIME_MONTHS,
    MAX_MAE,
    MAX_MEAN_LAG1,
    OUTLIER_CATEGORY,
    TEST_CUTOFF,
    Z_BY_SERVICE_LEVEL,
)
from shelfcast.operators import cleaning, drift, inventory, log_upkeep, monitoring
from shelfcast.operators.features import filter_modelled_types, training_rows
from shelfcast.operators.training import build_production_features
from shelfcast.plans import stages
from shelfcast.runtime import checkpoint
from shelfcast.schemas import PREDICTION_LOG, SERIES_KEY
from shelfcast.sources.folders import CommitLog, Folder, resolve_output_folder
from shelfcast.sources.inputs import read_input
from shelfcast.sources.tables import publish, publish_all, read_published
from shelfcast.stores.prediction_log import PredictionLog
from shelfcast.stores.releases import release_in_service


def import_prediction_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch: str = "import",
) -> DataFrame:
    """Append an exported log to the typed log and return the full log. Idempotent per ``batch``."""
    log = PredictionLog(resolve_output_folder(spark, out_dir)).create()
    log.append(read_input(spark, data_dir, "prediction_log"), batch)
    return log.read()


def monitoring_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute volume, forecast error and input drift per month, and write dashboard tables."""
    log = _read_typed_log(spark, data_dir)
    metrics = checkpoint(monitoring.monthly_signals(log))
    monthly_metrics = monitoring.drop_unknown_month(metrics)
    total = monitoring.total_predictions(metrics)
    dashboard_tables = {
        "monthly_error": monthly_metrics.select(
            "month_start", "scored", "mae"
        ).dropna(),
        "monthly_drift": monthly_metrics.select(
            "month_start", "lag_rows", "mean_lag1"
        ).dropna(),
        "total_predictions": total,
        "recent_predictions": monitoring.recent_predictions(log),
    }
    publish_all(dashboard_tables, resolve_output_folder(spark, out_dir) / "monitoring")
    return monthly_metrics.withColumn("total_predictions", total.scalar())


def recent_predictions(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the latest logged predictions with their actuals."""
    return monitoring.recent_predictions(_read_typed_log(spark, data_dir), count)


def monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_mae: float = MAX_MAE,
    max_mean_lag1: float = MAX_MEAN_LAG1,
) -> DataFrame:
    """Flag months where error or drift exceeds its threshold, for investigation or retraining."""
    metrics = monitoring.monthly_signals(_read_typed_log(spark, data_dir))
    return monitoring.find_alerts(metrics, max_mae, max_mean_lag1)


def alert_contributors(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    max_mae: float = MAX_MAE,
    max_mean_lag1: float = MAX_MEAN_LAG1,
) -> DataFrame:
    """List each alert's top contributing series, to separate one-off orders from broad shifts."""
    alerts = monitor_alerts(
        spark, data_dir, max_mae=max_mae, max_mean_lag1=max_mean_lag1
    )
    return monitoring.top_alert_contributors(
        _read_typed_log(spark, data_dir), alerts, count
    )


def logged_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down logged errors by class and warehouse, as an overall metric hides differences."""
    return monitoring.error_breakdown(_read_typed_log(spark, data_dir))


def trailing_window_monitor(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Compute daily forecast error and input drift over a trailing window."""
    return monitoring.rolling_signals(_read_typed_log(spark, data_dir), window_days)


def training_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = TEST_CUTOFF,
    excluded_category: str = OUTLIER_CATEGORY,
) -> DataFrame:
    """Compare each served month's lag features with the training data, to show when to retrain."""
    production_features = build_production_features(
        stages.load_monthly_demand(spark, data_dir), excluded_category
    )
    served_features = release_in_service(spark, data_dir, out_dir).features
    return drift.input_drift(
        training_rows(production_features, cutoff),
        filter_modelled_types(served_features),
    )


def forecast_safety_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    z: float = Z_BY_SERVICE_LEVEL["95%"],
    lead_months: float = LEAD_TIME_MONTHS,
) -> DataFrame:
    """Write safety stock and reorder point for each forecast series, based on its logged errors."""
    stock_levels = inventory.forecast_stock(
        _read_typed_log(spark, data_dir), z, lead_months
    )
    return publish(
        stock_levels, resolve_output_folder(spark, out_dir) / "forecast_safety_stock"
    )


def log_actuals_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill actuals for live predictions in completed months, so error metrics include them.

    Writes the full log to the ``backfilled_log`` table. Orders before the log's first month cannot
    affect the result, so they are filtered out at the scan.
    """
    log = _read_log(spark, data_dir)
    month = monitoring.log_month(monitoring.log_time(log))
    first_month = log.agg(F.min(month).cast("string")).head()[0]
    date_filter = col("order_date") >= lit(first_month).cast("date")
    orders = stages.load_raw_lines(spark, data_dir).filter(date_filter)
    backfilled = log_upkeep.backfill_actuals(
        log, month, cleaning.monthly_demand(orders)
    )
    published = publish(
        backfilled, resolve_output_folder(spark, out_dir) / "backfilled_log"
    )
    return published.select(
        "log_id", *SERIES_KEY, "month_start", "forecast", "actual", "filled"
    )


def log_replay_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows from repeated backtests to avoid double counting, and write the log."""
    deduplicated = log_upkeep.deduplicate_replayed(_read_log(spark, data_dir))
    return publish(
        deduplicated, resolve_output_folder(spark, out_dir) / "deduplicated_log"
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = Folder(spark, data_dir)
    if CommitLog(folder).latest() is not None:
        return read_published(spark, data_dir).select(PREDICTION_LOG.names)
    store = PredictionLog(folder)
    return (
        store.read()
        if store.folder.exists()
        else read_input(spark, data_dir, "prediction_log")
    )


def _read_typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.normalise_log(_read_log(spark, data_dir))
