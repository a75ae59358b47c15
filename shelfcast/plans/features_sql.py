"""DuckDB reference queries for ``features``."""

from shelfcast.plans.classes_sql import CLASSIFIED_MONTHLY_DEMAND
from shelfcast.plans.orders_sql import MONTHLY_DEMAND
from shelfcast.schemas import LEVEL_FEATURES, MODEL_FEATURES

_FEATURE_COLUMNS_SQL = ", ".join(MODEL_FEATURES)
_SPLIT = """
    CASE WHEN month_start < '2016-01-01' THEN 'train'
         WHEN month_start < '2016-07-01' THEN 'valid' ELSE 'test' END
"""
_MODEL_SELECTION_FILTER = (
    "demand_type IN ('smooth', 'erratic') AND product_category <> 'Category_019'"
)

_LAGS = ", ".join(
    f"(lag(demand, {k}) OVER w)::DOUBLE AS demand_lag{k}" for k in (1, 2, 3, 6, 12)
)
_ROLLING = ", ".join(
    f"""CASE WHEN row_number() OVER w > {window_size}
             THEN {agg_func}(demand) OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)
        END AS demand_rolling_{stat_name}_{window_size}m"""
    for window_size in (3, 6, 12)
    for agg_func, stat_name in (("avg", "mean"), ("stddev_samp", "std"))
)


def build_features_sql(classified_sql: str) -> str:
    """Build SQL that adds the split and model features to a classified monthly demand query."""
    return f"""
    SELECT *, {_SPLIT} AS split, month(month_start)::INT AS cal_month,
           quarter(month_start)::INT AS cal_quarter, year(month_start)::INT AS cal_year,
           {_LAGS}, {_ROLLING},
           (warehouse = 'Whse_A')::INT AS warehouse_whse_a,
           (warehouse = 'Whse_C')::INT AS warehouse_whse_c,
           (warehouse = 'Whse_J')::INT AS warehouse_whse_j,
           (warehouse = 'Whse_S')::INT AS warehouse_whse_s,
           (demand_type = 'erratic')::INT AS demand_type_erratic,
           (demand_type = 'intermittent')::INT AS demand_type_intermittent,
           (demand_type = 'lumpy')::INT AS demand_type_lumpy,
           (demand_type = 'smooth')::INT AS demand_type_smooth
    FROM ({classified_sql})
    WINDOW w AS (PARTITION BY product_code, warehouse ORDER BY month_start, product_category)
    """


FEATURE_TABLE = build_features_sql(CLASSIFIED_MONTHLY_DEMAND)

SPLIT_SUMMARY = f"""
SELECT {_SPLIT} AS split, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*) AS row_count
FROM ({MONTHLY_DEMAND}) GROUP BY ALL
"""

TRAINING_MATRIX = f"""
SELECT product_code, warehouse, product_category, month_start, {_FEATURE_COLUMNS_SQL}, ln(1 + demand) AS target
FROM ({FEATURE_TABLE})
WHERE split = 'train' AND {_MODEL_SELECTION_FILTER} AND demand_lag1 + demand_lag2 + demand_lag3
      + demand_rolling_mean_3m + demand_rolling_std_3m IS NOT NULL
"""

FEATURE_NULL_AUDIT = f"""
WITH audited AS (
    SELECT 'train' AS split, [{_FEATURE_COLUMNS_SQL}] AS inputs FROM ({TRAINING_MATRIX})
    UNION ALL
    SELECT split, [{_FEATURE_COLUMNS_SQL}] FROM ({FEATURE_TABLE}) WHERE split <> 'train' AND {_MODEL_SELECTION_FILTER}
), cells AS (
    SELECT split, unnest({MODEL_FEATURES}) AS feature, unnest(inputs) AS input, 1 AS cell FROM audited
), wanted AS (
    SELECT split, unnest({MODEL_FEATURES}) AS feature
    FROM (VALUES ('train'), ('valid'), ('test')) s(split)
), counted AS (
    SELECT split, feature, count(cell) AS row_count, count(cell) - count(input) AS null_rows
    FROM wanted LEFT JOIN cells USING (split, feature) GROUP BY ALL
)
SELECT split, feature,
       (row_number() OVER (PARTITION BY split ORDER BY null_rows DESC, feature))::INT AS place,
       row_count, null_rows, (sum(null_rows) OVER (PARTITION BY split))::BIGINT AS split_nulls
FROM counted
"""

_WITH_NEXT_MONTH_ROW = f"""
WITH history AS ({CLASSIFIED_MONTHLY_DEMAND})
SELECT *, NULL::DATE AS last_month FROM history
UNION ALL
SELECT product_code, warehouse, last(product_category ORDER BY month_start, product_category),
       (SELECT (max(month_start) + INTERVAL 1 MONTH)::DATE FROM history), NULL, demand_type,
       max(month_start)
FROM history GROUP BY product_code, warehouse, demand_type
"""

NEXT_MONTH_FEATURES = f"""
SELECT product_code, warehouse, product_category, demand_type, last_month, month_start, {_FEATURE_COLUMNS_SQL}
FROM ({build_features_sql(_WITH_NEXT_MONTH_ROW)}) WHERE demand IS NULL
"""

BASELINE_FORECASTS = f"""
WITH naive AS (
    SELECT *, unnest(['demand_lag1', 'demand_rolling_mean_3m']) AS baseline,
           unnest([demand_lag1, demand_rolling_mean_3m]) AS forecast
    FROM ({FEATURE_TABLE}) WHERE month_start >= '2016-01-01'
)
SELECT product_code, warehouse, product_category, month_start, baseline, demand_type, demand,
       forecast, forecast - demand AS error
FROM naive WHERE forecast IS NOT NULL
"""

BASELINE_FOLD_METRICS = f"""
SELECT baseline, month_start AS fold, coalesce(demand_type, 'all') AS segment,
       count(*) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM ({BASELINE_FORECASTS}) WHERE month_start < '2016-04-01'
GROUP BY baseline, month_start, ROLLUP (demand_type)
"""

BASELINE_CV_SUMMARY = f"""
SELECT baseline, segment, count(*)::INT AS folds, avg(rmse) AS rmse_mean,
       stddev_samp(rmse) AS rmse_std, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std
FROM ({BASELINE_FOLD_METRICS}) GROUP BY ALL
"""

BASELINE_LOOK_BACKS = f"""
WITH errors AS (
    SELECT demand_type, unnest({LEVEL_FEATURES}) AS baseline,
           unnest([{", ".join(LEVEL_FEATURES)}]) - demand AS e
    FROM ({FEATURE_TABLE}) WHERE split = 'valid' AND demand_lag12 IS NOT NULL
), measured AS (
    SELECT baseline, coalesce(demand_type, 'all') AS segment, count(*) AS row_count,
           sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias
    FROM errors GROUP BY baseline, ROLLUP (demand_type)
)
SELECT *, (row_number() OVER (PARTITION BY segment ORDER BY round(mae, 6), baseline))::INT AS place
FROM measured
"""
