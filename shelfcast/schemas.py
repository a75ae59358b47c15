"""Key columns, model feature names and explicit schemas for all input and persisted tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfcast.config import (
    DEMAND_TYPES,
    LAGS,
    MAIN_BASELINE,
    ROLLING_WINDOWS,
    WAREHOUSES,
)

SERIES_KEY = ["product_code", "warehouse"]
CODE_COLUMNS = [*SERIES_KEY, "product_category"]
MONTHLY_KEY = [*CODE_COLUMNS, "month_start"]

# Sort order within a series. A series that changes category can have multiple rows per month.
TIME_ORDER_COLUMNS = ["month_start", "product_category"]

CALENDAR_FEATURES = ["cal_month", "cal_quarter", "cal_year"]
HISTORY_FEATURES = [
    *(f"demand_lag{lag}" for lag in LAGS),
    *(
        f"demand_rolling_{stat}_{window}m"
        for window in ROLLING_WINDOWS
        for stat in ("mean", "std")
    ),
]
INDICATOR_FEATURES = [
    *(f"warehouse_{warehouse.lower()}" for warehouse in WAREHOUSES),
    *(f"demand_type_{demand_type}" for demand_type in DEMAND_TYPES),
]
MODEL_FEATURES = [*CALENDAR_FEATURES, *HISTORY_FEATURES, *INDICATOR_FEATURES]

# History features that estimate a series' level and dispersion, most informative first.
LEVEL_FEATURES = [
    *(f"demand_rolling_mean_{window}m" for window in reversed(ROLLING_WINDOWS)),
    *(f"demand_lag{lag}" for lag in LAGS),
]
DISPERSION_FEATURES = [
    f"demand_rolling_std_{window}m" for window in reversed(ROLLING_WINDOWS)
]

# A serving response holds either a forecast or the three stock policy values for a series.
POLICY_COLUMNS = ["mean_demand", "safety_stock", "reorder_point"]
RESPONSE_COLUMNS = ["demand_type", "forecast", *POLICY_COLUMNS]


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_SERIES_FIELDS = _make_fields(StringType(), *SERIES_KEY)
_CODE_FIELDS = _make_fields(StringType(), *CODE_COLUMNS)
_ROW_NO_FIELDS = _make_fields(LongType(), "row_no")
_DEMAND_TYPE_FIELDS = _make_fields(StringType(), "demand_type")
_MONTH_DEMAND_FIELDS = _make_fields(DateType(), "month_start") + _make_fields(
    LongType(), "demand"
)
_RESPONSE_FIELDS = _DEMAND_TYPE_FIELDS + _make_fields(
    DoubleType(), "forecast", *POLICY_COLUMNS
)
_LOG_VALUE_FIELDS = (
    _SERIES_FIELDS
    + _RESPONSE_FIELDS
    + _make_fields(DoubleType(), "actual", "demand_lag1")
)

ORDER_LINES = StructType(
    _CODE_FIELDS
    + _make_fields(DateType(), "order_date")
    + _make_fields(StringType(), "order_demand")
)
ORDER_CSV_LINES = StructType(
    _make_fields(StringType(), "file_name")
    + _make_fields(LongType(), "line_no")
    + _make_fields(StringType(), "line_text")
)
ORDER_HISTORY_CSV = StructType(
    _make_fields(LongType(), "line_id")
    + _make_fields(StringType(), "file_name", "line_text")
)
MONTHLY_DEMAND = StructType(_CODE_FIELDS + _MONTH_DEMAND_FIELDS)
SERIES_FEATURES = StructType(
    _SERIES_FIELDS
    + _make_fields(IntegerType(), "observations")
    + _make_fields(DateType(), "last_month")
    + _make_fields(DoubleType(), *HISTORY_FEATURES)
)
STOCK_POLICY = StructType(
    _SERIES_FIELDS
    + _make_fields(
        DoubleType(), "mean_demand", "sigma", "safety_stock", "reorder_point"
    )
)
FORECASTS_WITH_TRAIN_COUNT = StructType(
    _CODE_FIELDS
    + _make_fields(DateType(), "month_start")
    + _DEMAND_TYPE_FIELDS
    + _make_fields(LongType(), "demand", "train_rows")
    + _make_fields(DoubleType(), MAIN_BASELINE, "forecast")
)
DEMAND_PLAN = StructType(
    _SERIES_FIELDS
    + _make_fields(DateType(), "plan_month")
    + _make_fields(StringType(), "method")
    + _RESPONSE_FIELDS
)

SERVED_FEATURES = StructType(
    _ROW_NO_FIELDS
    + _SERIES_FIELDS
    + _DEMAND_TYPE_FIELDS
    + _MONTH_DEMAND_FIELDS
    + _make_fields(IntegerType(), *CALENDAR_FEATURES)
    + _make_fields(DoubleType(), *HISTORY_FEATURES)
    + _make_fields(IntegerType(), *INDICATOR_FEATURES)
)
SERVED_POLICY = StructType(_ROW_NO_FIELDS + STOCK_POLICY.fields)
SERVED_CROSTON = StructType(
    _ROW_NO_FIELDS + _SERIES_FIELDS + _make_fields(DoubleType(), "forecast")
)
INTERMITTENT_ACTUALS = StructType(
    _ROW_NO_FIELDS + _SERIES_FIELDS + _MONTH_DEMAND_FIELDS + _DEMAND_TYPE_FIELDS
)

FORECAST_REQUESTS = StructType(
    _make_fields(LongType(), "request_id")
    + _make_fields(TimestampType(), "received_at")
    + _SERIES_FIELDS
)
REJECTED_REQUESTS = StructType(
    FORECAST_REQUESTS.fields + _make_fields(StringType(), "reason")
)

# Exported logs store timestamps as ISO strings; the library's own log uses TimestampType.
EXPORTED_LOG = StructType(
    _make_fields(LongType(), "log_id")
    + _make_fields(StringType(), "logged_at")
    + _LOG_VALUE_FIELDS
)
PREDICTION_LOG = StructType(
    _make_fields(LongType(), "log_id")
    + _make_fields(TimestampType(), "logged_at")
    + _LOG_VALUE_FIELDS
)
MONITOR = StructType(
    _make_fields(StringType(), "log_month")
    + _make_fields(LongType(), "predictions", "scored")
    + _make_fields(DoubleType(), "mae")
    + _make_fields(LongType(), "lag_rows")
    + _make_fields(DoubleType(), "mean_lag1")
)

SERVING_TABLES = (
    "served_features",
    "served_policy",
    "served_croston",
    "intermittent_actuals",
)

INPUT_TABLES = {
    "order_lines": ORDER_LINES,
    "order_csv_lines": ORDER_CSV_LINES,
    "served_features": SERVED_FEATURES,
    "served_policy": SERVED_POLICY,
    "served_croston": SERVED_CROSTON,
    "intermittent_actuals": INTERMITTENT_ACTUALS,
    "forecast_requests": FORECAST_REQUESTS,
    "prediction_log": EXPORTED_LOG,
    "order_history_csv": ORDER_HISTORY_CSV,
    "manual_forecasts": SERVED_CROSTON,
}

# CSV headers that differ from their column names.
_CSV_HEADERS = {
    "product_code": "Product_Code",
    "warehouse": "Warehouse",
    "product_category": "Product_Category",
    "order_date": "Date",
    "month_start": "Date",
    "order_demand": "Order_Demand",
    "demand": "Order_Demand",
    "safety_stock": "SS",
    "reorder_point": "ROP",
    "cal_month": "month",
    "cal_quarter": "quarter",
    "cal_year": "year",
    **{f"warehouse_{code.lower()}": f"Warehouse_{code}" for code in WAREHOUSES},
}


def get_csv_header(column: str) -> str:
    """Return the CSV header for a column."""
    return _CSV_HEADERS.get(column, column)
