"""Volume, forecast error and feature drift metrics from the prediction log.

The operators expect a normalised log: ``logged_at`` is a timestamp (null if unparseable) and all
numbers are finite or null. Rows are assigned to UTC months by event time, even if they arrive late.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    try_divide,
)
from pyspark.sql.types import StringType

from shelfcast.config import MAX_MAE, MAX_MEAN_LAG1
from shelfcast.functions.dates import month_label, month_start, utc_date
from shelfcast.functions.numbers import error_metric_aggs, sum_or_zero
from shelfcast.functions.parsing import parse_utc_time
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import top_n
from shelfcast.operators.reshape import (
    ALL,
    explode_dimensions,
    null_non_finite,
    unpivot,
)
from shelfcast.schemas import SERIES_KEY

UNKNOWN_MONTH = "unknown"


def log_time(log: DataFrame) -> Column:
    """Return ``logged_at`` as a timestamp, parsing it if it is stored as a string."""
    is_string = isinstance(log.schema["logged_at"].dataType, StringType)
    return parse_utc_time(col("logged_at")) if is_string else col("logged_at")


def log_month(timestamp: Column | str = "logged_at") -> Column:
    """Return the first day of the UTC month in which a row was logged."""
    return month_start(utc_date(timestamp))


def normalise_log(log: DataFrame) -> DataFrame:
    """Parse timestamps and null non-finite values in an exported or stored log, keeping all rows."""
    return null_non_finite(log).withColumn("logged_at", log_time(log))


def monthly_signals(log: DataFrame) -> DataFrame:
    """Aggregate prediction count, MAE and mean lag-1 demand per month.

    Supports batch and streaming input. Rows without a timestamp are grouped under a null month.
    """
    return log.groupBy(log_month().alias("month_start")).agg(
        count("*").alias("predictions"),
        count(_absolute_error()).alias("scored"),
        avg(_absolute_error()).alias("mae"),
        count("demand_lag1").alias("lag_rows"),
        avg("demand_lag1").alias("mean_lag1"),
    )


def drop_unknown_month(signals: DataFrame) -> DataFrame:
    """Drop the monthly signals row for predictions without a timestamp."""
    return signals.filter(isnotnull("month_start"))


def with_month_label(signals: DataFrame) -> DataFrame:
    """Replace ``month_start`` with a ``log_month`` label, using ``unknown`` for a null month."""
    label = coalesce(month_label("month_start"), lit(UNKNOWN_MONTH))
    return signals.withColumn("month_start", label).withColumnRenamed(
        "month_start", "log_month"
    )


def total_predictions(signals: DataFrame) -> DataFrame:
    """Return one row with the total number of logged predictions."""
    return signals.agg(sum_or_zero("predictions").alias("total_predictions"))


def find_alerts(
    signals: DataFrame, max_mae: float = MAX_MAE, max_mean_lag1: float = MAX_MEAN_LAG1
) -> DataFrame:
    """Return the months in which MAE or mean lag-1 demand exceeds its threshold."""
    flags = {
        "error_alert": coalesce(col("mae") > max_mae, lit(False)),
        "drift_alert": coalesce(col("mean_lag1") > max_mean_lag1, lit(False)),
    }
    flagged = (
        drop_unknown_month(signals)
        .select("month_start", "mae", "mean_lag1")
        .withColumns(flags)
    )
    return flagged.filter(col("error_alert") | col("drift_alert"))


def top_alert_contributors(
    log: DataFrame, alerts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top contributing series for each month and ``signal`` that triggered an alert."""
    signal_exprs = {"error": _absolute_error(), "drift": col("demand_lag1")}
    series_totals = (
        unpivot(
            log.withColumn("month_start", log_month()), signal_exprs, "signal", "amount"
        )
        .groupBy("month_start", "signal", *SERIES_KEY)
        .agg(count("*").alias("row_count"), F.sum("amount").alias("units"))
    )
    flags = {signal: col(f"{signal}_alert") for signal in signal_exprs}
    alert_keys = (
        unpivot(alerts, flags, "signal", "flag")
        .filter("flag")
        .select("month_start", "signal")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task gets a whole month.
    window = Window.partitionBy(alert_keys.columns).orderBy(
        F.round("units", 3).desc(), *SERIES_KEY
    )
    return (
        Lookup(alert_keys, alert_keys.columns)
        .join(series_totals)
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= limit)
    )


def recent_predictions(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest timestamped predictions with their actuals."""
    timestamped = log.filter(isnotnull("logged_at")).select(
        "log_id", "logged_at", "forecast", "actual"
    )
    return top_n(timestamped, [desc("logged_at"), desc("log_id")], limit)


def error_breakdown(log: DataFrame) -> DataFrame:
    """Compute error metrics for positive actuals: overall, by demand type and by warehouse."""
    scored = log.filter(isnotnull("forecast") & (col("actual") > 0))
    return (
        explode_dimensions(scored, (ALL, "demand_type", "warehouse"))
        .groupBy("dimension", "code")
        .agg(
            count("*").alias("row_count"),
            *error_metric_aggs(actual="actual"),
            avg(_absolute_error() / col("actual")).alias("mape"),
        )
    )


def rolling_signals(log: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute MAE and mean lag-1 demand over a trailing window for each day with predictions.

    The log is pre-aggregated by day, then each day is exploded into the windows that contain it.
    """
    daily_aggs = {
        "scored": count(_absolute_error()),
        "errors": F.sum(_absolute_error()),
        "lag_rows": count("demand_lag1"),
        "lags": F.sum("demand_lag1"),
    }
    daily = log.groupBy(utc_date("logged_at").alias("day")).agg(
        *(agg_expr.alias(name) for name, agg_expr in daily_aggs.items())
    )
    window_totals = (
        daily.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", "age").alias("log_date"))
        .agg(
            F.max("day").alias("last_day"),
            *(F.sum(name).alias(name) for name in daily_aggs),
        )
    )
    return window_totals.filter(col("last_day") == col("log_date")).select(
        "log_date",
        "scored",
        try_divide("errors", "scored").alias("mae"),
        "lag_rows",
        try_divide("lags", "lag_rows").alias("mean_lag1"),
    )


def _absolute_error() -> Column:
    return F.abs(col("forecast") - col("actual"))
