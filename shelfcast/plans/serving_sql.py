"""DuckDB reference queries for the ``serving`` outputs that do not depend on the tree model."""

from shelfcast.plans.classes_sql import CLASSIFIED_MONTHLY_DEMAND
from shelfcast.schemas import HISTORY_FEATURES


def build_finite_columns_sql(*columns: str) -> str:
    """Build a SELECT list that replaces NaN and infinity with null in the given columns."""
    return ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in columns
    )


def build_first_per_series_sql(table: str, order: str = "row_no") -> str:
    """Build a query for the first row and row count of each series, excluding null series keys."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY product_code, warehouse) AS rows_listing
    FROM {table} WHERE product_code IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code, warehouse ORDER BY {order}) = 1
    """


_LATEST = build_first_per_series_sql(
    "served_features", "month_start DESC NULLS LAST, row_no DESC"
)

LATEST_FEATURES = f"""
SELECT product_code, warehouse,
       * EXCLUDE (product_code, warehouse, rows_listing) REPLACE ({build_finite_columns_sql(*HISTORY_FEATURES)})
FROM ({_LATEST})
"""

SERVING_TABLE = f"""
WITH entries AS (
    SELECT product_code, warehouse, row_no, rows_listing, 1 AS priority, 'policy' AS route,
           'lumpy' AS demand_type, mean_demand, safety_stock, reorder_point
    FROM ({build_first_per_series_sql("served_policy")})
    UNION ALL BY NAME
    SELECT *, 2 AS priority, 'croston' AS route, 'intermittent' AS demand_type
    FROM ({build_first_per_series_sql("served_croston")})
    UNION ALL BY NAME
    SELECT product_code, warehouse, row_no, rows_listing, 3 AS priority, 'model' AS route,
           demand_type, month_start AS feature_month
    FROM ({_LATEST})
)
SELECT product_code, warehouse, route, row_no, demand_type,
       {build_finite_columns_sql("forecast", "mean_demand", "safety_stock", "reorder_point")}, feature_month,
       (count(*) OVER series)::INT AS tables_listing, rows_listing
FROM entries WINDOW series AS (PARTITION BY product_code, warehouse)
QUALIFY priority = min(priority) OVER series
"""

REJECTED_REQUESTS = f"""
SELECT DISTINCT request_id, received_at, product_code, warehouse,
       if(product_code IS NULL OR warehouse IS NULL, 'invalid', 'unknown') AS reason
FROM forecast_requests ANTI JOIN ({SERVING_TABLE}) USING (product_code, warehouse)
"""

SERVING_COVERAGE = f"""
WITH routed AS (
    SELECT product_code, warehouse, c.demand_type, coalesce(route, 'none') AS route,
           sum(if(month_start >= '2016-07-01', demand, 0)) AS units
    FROM ({CLASSIFIED_MONTHLY_DEMAND}) c LEFT JOIN ({SERVING_TABLE}) s USING (product_code, warehouse)
    GROUP BY ALL
)
SELECT demand_type, route, count(*) AS series, sum(units)::BIGINT AS recent_units,
       route || ' ' || demand_type IN (
           'model smooth', 'model erratic', 'croston intermittent', 'policy lumpy'
       ) AS route_fits
FROM routed GROUP BY demand_type, route
"""

HOLDOUT_ACTUALS = f"""
SELECT 'features' AS source, row_no, product_code, warehouse, month_start, demand, demand_type,
       {build_finite_columns_sql("demand_lag1")}
FROM served_features
UNION ALL
SELECT 'intermittent', row_no, product_code, warehouse, month_start, demand, demand_type, NULL
FROM intermittent_actuals
"""

RESPONSES_WITHOUT_MODEL = f"""
SELECT DISTINCT request_id, received_at, product_code, warehouse, route, demand_type, forecast,
       mean_demand, safety_stock, reorder_point
FROM forecast_requests JOIN ({SERVING_TABLE}) USING (product_code, warehouse)
"""

BACKTEST_WITHOUT_MODEL = f"""
SELECT source, a.row_no, month_start::TIMESTAMP AS logged_at, product_code, warehouse, route,
       s.demand_type, forecast, mean_demand, safety_stock, reorder_point,
       demand::DOUBLE AS actual, demand_lag1
FROM ({HOLDOUT_ACTUALS}) a JOIN ({SERVING_TABLE}) s USING (product_code, warehouse)
WHERE month_start IS NOT NULL
"""

POINT_IN_TIME_WITHOUT_MODEL = f"""
SELECT source, row_no, product_code, warehouse, logged_at::DATE AS month_start, route,
       (SELECT max(f.row_no) FROM served_features f
        WHERE route = 'model' AND f.product_code = b.product_code AND f.warehouse = b.warehouse
          AND f.month_start = b.logged_at::DATE) AS feature_row_no,
       forecast, actual
FROM ({BACKTEST_WITHOUT_MODEL}) b
"""
