"""Model features: calendar fields, lags, rolling statistics and one-hot encodings.

Lookbacks count rows in a series, not calendar months: months without demand are not gap-filled.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    log1p,
    quarter,
    row_number,
    when,
    year,
)

from shelfcast.config import (
    DEMAND_TYPES,
    LAGS,
    MODELLED_TYPES,
    ROLLING_WINDOWS,
    SPLITS,
    TEST_CUTOFF,
    TRAIN_CUTOFF,
    WAREHOUSES,
)
from shelfcast.functions.dates import is_before_cutoff
from shelfcast.operators.reshape import add_missing_labels
from shelfcast.schemas import (
    CODE_COLUMNS,
    HISTORY_FEATURES,
    MODEL_FEATURES,
    MONTHLY_KEY,
    SERIES_KEY,
    TIME_ORDER_COLUMNS,
)

_MAX_LOOKBACK = max(*LAGS, *ROLLING_WINDOWS)


def build_feature_table(
    classified: DataFrame,
    train_cutoff: date = TRAIN_CUTOFF,
    test_cutoff: date = TEST_CUTOFF,
) -> DataFrame:
    """Build the split label and features for each classified monthly row, using only prior demand."""
    feature_exprs = _calendar_features() | _history_features() | _one_hot_features()
    return _with_lookback_columns(classified, nearest=1).select(
        *MONTHLY_KEY,
        "demand",
        "demand_type",
        time_split(train_cutoff, test_cutoff).alias("split"),
        *(feature_exprs[name].alias(name) for name in MODEL_FEATURES),
    )


def latest_history(monthly: DataFrame) -> DataFrame:
    """Return the latest row of each series, with lag and rolling features for the next period."""
    window = _series_window()
    history_exprs = _history_features()
    return (
        _with_lookback_columns(monthly, nearest=0)
        .withColumns(
            {
                "observations": row_number().over(window),
                "_next": lead("demand").over(window),
            }
        )
        .filter(isnull("_next"))
        .select(
            *monthly.columns,
            "observations",
            *(history_exprs[name].alias(name) for name in HISTORY_FEATURES),
        )
        .withColumnRenamed("month_start", "last_month")
        .drop("demand")
    )


def next_month(monthly: DataFrame) -> Column:
    """Return the first day of the month after the latest ``month_start``, as a scalar subquery."""
    return monthly.agg(add_months(F.max("month_start"), 1)).scalar()


def features_for_month(classified: DataFrame, month: Column) -> DataFrame:
    """Build one feature row per series for ``month``, which must be later than all its history."""
    return (
        latest_history(classified)
        .withColumn("month_start", month)
        .withColumns(_calendar_features() | _one_hot_features())
        .select(
            *CODE_COLUMNS, "demand_type", "last_month", "month_start", *MODEL_FEATURES
        )
    )


def series_features(monthly: DataFrame) -> DataFrame:
    """Return each series' observation count, last month and current lag and rolling features."""
    return latest_history(monthly).select(
        *SERIES_KEY, "observations", "last_month", *HISTORY_FEATURES
    )


def time_split(
    train_cutoff: date = TRAIN_CUTOFF, test_cutoff: date = TEST_CUTOFF
) -> Column:
    """Assign each row to the training, validation or test split based on its month."""
    train, valid, test = SPLITS
    return (
        when(is_before_cutoff(train_cutoff), train)
        .when(is_before_cutoff(test_cutoff), valid)
        .otherwise(test)
    )


def split_summary(
    monthly: DataFrame,
    train_cutoff: date = TRAIN_CUTOFF,
    test_cutoff: date = TEST_CUTOFF,
) -> DataFrame:
    """Return the month range and row count of each split."""
    return monthly.groupBy(time_split(train_cutoff, test_cutoff).alias("split")).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        count("*").alias("row_count"),
    )


def filter_modelled_types(df: DataFrame) -> DataFrame:
    """Filter to the demand types that the tree model forecasts."""
    return df.filter(col("demand_type").isin(*MODELLED_TYPES))


def has_min_history() -> Column:
    """Check that a row has lags 1-3, and therefore the three-row rolling mean and stddev."""
    return isnotnull("demand_lag3")


def training_rows(features: DataFrame, cutoff: date | None) -> DataFrame:
    """Return rows before the cutoff that have the minimum history. Longer lookbacks may be null."""
    return features.filter(is_before_cutoff(cutoff) & has_min_history())


def log_target() -> Column:
    """Return the training target, ln(1 + demand), which reduces the skew of order volumes."""
    return log1p("demand")


def null_audit(features: DataFrame) -> DataFrame:
    """Count nulls per split and feature, ranking features by null count within each split."""
    counts = features.groupBy("split").agg(
        count("*").alias("row_count"),
        *(count_if(isnull(name)).alias(name) for name in MODEL_FEATURES),
    )
    split_window = Window.partitionBy("split")
    return (
        add_missing_labels(counts, "split", SPLITS)
        .unpivot(["split", "row_count"], MODEL_FEATURES, "feature", "null_rows")
        .fillna(0)
        .select(
            "split",
            "feature",
            row_number()
            .over(split_window.orderBy(desc("null_rows"), "feature"))
            .alias("place"),
            "row_count",
            "null_rows",
            F.sum("null_rows").over(split_window).alias("split_nulls"),
        )
    )


def one_hot(column: str, levels: Iterable[str]) -> dict[str, Column]:
    """One-hot encode ``column`` using fixed ``levels``, so the schema never depends on the data."""
    value = col(column)
    return {
        f"{column}_{level.lower()}": value.eqNullSafe(level).cast("int")
        for level in levels
    }


def _series_window() -> WindowSpec:
    return Window.partitionBy(SERIES_KEY).orderBy(TIME_ORDER_COLUMNS)


def _with_lookback_columns(monthly: DataFrame, nearest: int) -> DataFrame:
    """Add lagged demand columns ``_back1``, ``_back2``, ..., starting at lag offset ``nearest``."""
    demand = col("demand").cast("double")
    window = _series_window()
    return monthly.withColumns(
        {
            f"_back{k + 1}": F.lag(demand, nearest + k).over(window)
            for k in range(_MAX_LOOKBACK)
        }
    )


def _history_features() -> dict[str, Column]:
    """Build lag and rolling features as arithmetic expressions over the lookback columns.

    This is cheaper than sliding window frames, which Spark re-aggregates for every row. Null
    propagation also makes a feature null when there is not enough history.
    """
    sql_exprs = {f"demand_lag{lag}": f"_back{lag}" for lag in LAGS}
    for window_size in ROLLING_WINDOWS:
        lag_columns = [f"_back{k + 1}" for k in range(window_size)]
        mean = f"({' + '.join(lag_columns)}) / {window_size}"
        sum_squares = " + ".join(f"pow({column} - {mean}, 2)" for column in lag_columns)
        sql_exprs[f"demand_rolling_mean_{window_size}m"] = mean
        sql_exprs[f"demand_rolling_std_{window_size}m"] = (
            f"sqrt(({sum_squares}) / {window_size - 1})"
        )
    return {name: expr(sql_expr) for name, sql_expr in sql_exprs.items()}


def _calendar_features() -> dict[str, Column]:
    month = col("month_start")
    return {
        "cal_month": F.month(month),
        "cal_quarter": quarter(month),
        "cal_year": year(month),
    }


def _one_hot_features() -> dict[str, Column]:
    return one_hot("warehouse", WAREHOUSES) | one_hot("demand_type", DEMAND_TYPES)
