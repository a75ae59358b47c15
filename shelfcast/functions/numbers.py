"""Column expressions for missing values and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, when

ERROR_METRICS = ("rmse", "mae", "bias")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def mean_absolute_error(forecast: str, actual: str) -> Column:
    """Compute the mean absolute error over rows where both values are non-null."""
    return avg(F.abs(col(forecast) - col(actual)))


def error_metric_aggs(
    forecast: str = "forecast", actual: str = "demand"
) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``bias`` aggregates. Positive bias means over-forecasting."""
    error = col(forecast) - col(actual)
    return [
        sqrt(avg(error * error)).alias("rmse"),
        mean_absolute_error(forecast, actual).alias("mae"),
        avg(error).alias("bias"),
    ]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
