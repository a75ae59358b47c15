"""Route each series to a forecasting method and build responses to forecast requests.

A series is routed to the first serving table that contains it, regardless of its values there.
The precedence is stock policy, then Croston forecasts, then model features. Each table is
deduplicated by aggregation, which benefits from map-side combining and therefore handles skew
from heavily duplicated series.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shelfcast.config import TEST_CUTOFF
from shelfcast.functions.dates import is_before_cutoff
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.classification import method_for
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.reshape import null_non_finite
from shelfcast.schemas import (
    RESPONSE_COLUMNS,
    FORECAST_REQUESTS,
    POLICY_COLUMNS,
    SERIES_KEY,
)

ROUTES = ("policy", "croston", "model")


def get_first_entries(df: DataFrame) -> DataFrame:
    """Return the row with the lowest ``row_no`` for each series in a policy or Croston table."""
    return _get_top_row_per_key(df, SERIES_KEY, bitwise_not("row_no"))


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return each series' latest feature row. Null months rank last; highest ``row_no`` wins ties."""
    return _get_top_row_per_key(features, SERIES_KEY, struct("month_start", "row_no"))


def deduplicate_monthly_features(features: DataFrame) -> DataFrame:
    """Keep the feature row with the highest ``row_no`` for each series and month."""
    return _get_top_row_per_key(features, [*SERIES_KEY, "month_start"], col("row_no"))


def resolve_routes(
    policy: DataFrame, croston: DataFrame, latest_features: DataFrame
) -> DataFrame:
    """Return one row per served series with the route and values of its highest-priority entry.

    ``latest_features`` comes from ``get_latest_features``. Its ``forecast`` is kept, if present.
    """
    common_columns = [*SERIES_KEY, "row_no", "rows_listing"]
    forecast_columns = ["forecast"] if "forecast" in latest_features.columns else []
    policy_routes = get_first_entries(policy).select(
        *common_columns,
        lit("policy").alias("route"),
        lit("lumpy").alias("demand_type"),
        *POLICY_COLUMNS,
    )
    croston_routes = get_first_entries(croston).select(
        *common_columns,
        lit("croston").alias("route"),
        lit("intermittent").alias("demand_type"),
        "forecast",
    )
    model_routes = latest_features.select(
        *common_columns,
        lit("model").alias("route"),
        "demand_type",
        col("month_start").alias("feature_month"),
        *forecast_columns,
    )
    candidates = policy_routes.unionByName(croston_routes, True).unionByName(
        model_routes, True
    )

    fields = ["route", "row_no", *RESPONSE_COLUMNS, "feature_month"]
    priority = array_position(lit(list(ROUTES)), col("route"))
    resolved = candidates.groupBy(SERIES_KEY).agg(
        min_by(struct(*fields, "rows_listing"), priority).alias("entry"),
        count("*").cast("int").alias("tables_listing"),
    )
    return resolved.select(
        *SERIES_KEY,
        *(f"entry.{name}" for name in fields),
        "tables_listing",
        "entry.rows_listing",
    )


def build_response_lookup(routes: DataFrame) -> Lookup:
    """Build a lookup of responses by served series, for joining to requests or actuals."""
    return Lookup(routes.select(*SERIES_KEY, "route", *RESPONSE_COLUMNS), SERIES_KEY)


def route_requests(requests: DataFrame, response_lookup: Lookup) -> DataFrame:
    """Deduplicate requests and join their responses. ``route`` is null for unmatched requests.

    Redelivered requests are exact duplicate rows, so ``distinct()`` is enough to remove them.
    """
    routed = response_lookup.join(requests.distinct(), "left")
    response_columns = [
        name for name in routed.columns if name not in FORECAST_REQUESTS.names
    ]
    return routed.select(*FORECAST_REQUESTS.names, *response_columns)


def filter_answered(routed: DataFrame) -> DataFrame:
    """Return the requests that matched a route."""
    return routed.filter(isnotnull("route"))


def filter_rejected(routed: DataFrame) -> DataFrame:
    """Return unmatched requests with a reason: ``invalid`` (null key) or ``unknown`` (no route)."""
    has_null_key = isnull("product_code") | isnull("warehouse")
    reason = when(has_null_key, "invalid").otherwise("unknown").alias("reason")
    return routed.filter(isnull("route")).select(*FORECAST_REQUESTS.names, reason)


def route_coverage(
    classified: DataFrame, routes: DataFrame, since: date = TEST_CUTOFF
) -> DataFrame:
    """Count series and recent units by current demand type and route, and flag if the two match."""
    series = classified.groupBy(*SERIES_KEY, "demand_type").agg(
        F.sum(when(~is_before_cutoff(since), col("demand"))).alias("units")
    )
    return (
        series.join(routes.select(*SERIES_KEY, "route"), SERIES_KEY, "left")
        .fillna({"route": "none"})
        .groupBy("demand_type", "route")
        .agg(count("*").alias("series"), sum_or_zero("units").alias("recent_units"))
        .withColumn("route_fits", col("route") == method_for(col("demand_type")))
    )


def _get_top_row_per_key(df: DataFrame, key: list[str], sort_key: Column) -> DataFrame:
    """Return the row with the highest ``sort_key`` per key, dropping rows with a null key column.

    ``rows_listing`` holds the key's row count before deduplication.
    """
    values = struct(*(name for name in df.columns if name not in key))
    top_rows = (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
        .groupBy(key)
        .agg(max_by(values, sort_key).alias("picked"), count("*").alias("rows_listing"))
    )
    return null_non_finite(top_rows.select(*key, "picked.*", "rows_listing"))
