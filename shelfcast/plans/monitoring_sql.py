"""DuckDB reference queries for the ``monitoring`` jobs."""

from shelfcast.plans.orders_sql import MONTHLY_DEMAND
from shelfcast.plans.serving_sql import build_finite_columns_sql
from shelfcast.plans.training_sql import PRODUCTION_FEATURES

_NUMERIC_COLUMNS = (
    "forecast",
    "mean_demand",
    "safety_stock",
    "reorder_point",
    "actual",
    "demand_lag1",
)
_ISO_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

FINITE_LOG = f"SELECT * REPLACE ({build_finite_columns_sql(*_NUMERIC_COLUMNS)}) FROM prediction_log"

LOG_TIME = f"""
CASE WHEN regexp_full_match(logged_at, '{_ISO_TIMESTAMP_PATTERN}') AND logged_at NOT LIKE '0000%'
     THEN try_cast(logged_at AS TIMESTAMP) END
"""

TYPED_LOG = f"SELECT * REPLACE ({LOG_TIME} AS logged_at) FROM ({FINITE_LOG})"

MONITORING_METRICS = """
count(forecast - actual) AS scored, avg(abs(forecast - actual)) AS mae,
count(demand_lag1) AS lag_rows, avg(demand_lag1) AS mean_lag1
"""

MONITORING_REPORT = f"""
SELECT date_trunc('month', logged_at)::DATE AS month_start, count(*) AS predictions, {MONITORING_METRICS},
       (SELECT count(*) FROM prediction_log) AS total_predictions
FROM ({TYPED_LOG}) WHERE logged_at IS NOT NULL GROUP BY month_start
"""

RECENT_PREDICTIONS = f"""
SELECT (row_number() OVER (ORDER BY logged_at DESC, log_id DESC))::INT AS place,
       log_id, logged_at, forecast, actual
FROM ({TYPED_LOG}) WHERE logged_at IS NOT NULL QUALIFY place <= 20
"""

MONITOR_ALERTS = f"""
SELECT month_start, mae, mean_lag1, coalesce(mae > 15000, false) AS error_alert,
       coalesce(mean_lag1 > 30000, false) AS drift_alert
FROM ({MONITORING_REPORT}) WHERE mae > 15000 OR mean_lag1 > 30000
"""

ALERT_CONTRIBUTORS = f"""
WITH amounts AS (
    SELECT date_trunc('month', logged_at)::DATE AS month_start, product_code, warehouse,
           unnest(['error', 'drift']) AS signal,
           unnest([abs(forecast - actual), demand_lag1]) AS amount
    FROM ({TYPED_LOG})
), per_series AS (
    SELECT month_start, signal, product_code, warehouse, count(*) AS row_count, sum(amount) AS units
    FROM amounts JOIN ({MONITOR_ALERTS}) USING (month_start)
    WHERE amount IS NOT NULL AND if(signal = 'error', error_alert, drift_alert) GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY month_start, signal
    ORDER BY round(units, 3) DESC, product_code NULLS FIRST, warehouse NULLS FIRST
))::INT AS place
FROM per_series QUALIFY place <= 10
"""

LOGGED_ERROR_METRICS = f"""
WITH errors AS (
    SELECT unnest(['all', 'demand_type', 'warehouse']) AS dimension,
           unnest(['all', demand_type, warehouse]) AS code, forecast - actual AS e, actual
    FROM ({FINITE_LOG}) WHERE forecast IS NOT NULL AND actual > 0
)
SELECT dimension, code, count(*) AS row_count, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(e) AS bias, avg(abs(e) / actual) AS mape
FROM errors WHERE code IS NOT NULL GROUP BY ALL
"""

TRAILING_WINDOW_MONITOR = f"""
WITH dated AS (SELECT *, logged_at::DATE AS day FROM ({TYPED_LOG}) WHERE logged_at IS NOT NULL)
SELECT log_date, {MONITORING_METRICS}
FROM (SELECT DISTINCT day AS log_date FROM dated)
JOIN dated ON day BETWEEN log_date - 29 AND log_date GROUP BY log_date
"""

BACKFILLED_ACTUALS = f"""
WITH monthly AS ({MONTHLY_DEMAND}), closed AS (
    SELECT product_code, warehouse, month_start, sum(demand)::DOUBLE AS demand FROM monthly
    WHERE month_start < (SELECT max(month_start) FROM monthly) GROUP BY ALL
)
SELECT log_id, product_code, warehouse, month_start, forecast, coalesce(l.actual, demand) AS actual,
       l.actual IS NULL AND demand IS NOT NULL AS filled
FROM (SELECT *, date_trunc('month', logged_at)::DATE AS month_start FROM ({TYPED_LOG})) l
LEFT JOIN closed USING (product_code, warehouse, month_start)
"""

DEDUPLICATED_LOG = f"""
SELECT *, count(*) OVER same AS copies FROM ({FINITE_LOG})
WINDOW same AS (
    PARTITION BY logged_at, product_code, warehouse, demand_type, {", ".join(_NUMERIC_COLUMNS)},
                 if(actual IS NULL, log_id, NULL)
)
QUALIFY log_id = min(log_id) OVER same
"""

FORECAST_STOCK = f"""
WITH used AS (
    SELECT * FROM ({TYPED_LOG})
    WHERE logged_at IS NOT NULL AND forecast IS NOT NULL
      AND product_code IS NOT NULL AND warehouse IS NOT NULL
), errors AS (
    SELECT product_code, warehouse, forecast - actual AS error FROM used WHERE actual IS NOT NULL
    QUALIFY log_id = max(log_id) OVER (
        PARTITION BY product_code, warehouse, date_trunc('month', logged_at))
), spread AS (
    SELECT product_code, warehouse, count(*)::INT AS observations, avg(error) AS bias,
           sqrt(avg(error * error)) AS sigma
    FROM errors GROUP BY ALL
)
SELECT product_code, warehouse, demand_type, observations, bias, sigma, forecast,
       1.65 * sigma AS safety_stock, greatest(forecast, 0) + 1.65 * sigma AS reorder_point
FROM spread JOIN used USING (product_code, warehouse)
QUALIFY row_number() OVER (
    PARTITION BY product_code, warehouse ORDER BY logged_at DESC, log_id DESC) = 1
"""

_LAG_VALUES = """
unnest(['demand_lag1', 'demand_lag2', 'demand_lag3', 'demand_lag6', 'demand_lag12']) AS feature,
unnest([demand_lag1, demand_lag2, demand_lag3, demand_lag6, demand_lag12]) AS x
"""

TRAINING_DRIFT = f"""
WITH trained AS (
    SELECT feature, list(x ORDER BY x) AS t
    FROM (
        SELECT {_LAG_VALUES} FROM ({PRODUCTION_FEATURES})
        WHERE month_start < '2016-07-01' AND demand_lag3 IS NOT NULL
    ) WHERE x IS NOT NULL GROUP BY feature
), served AS (
    SELECT month_start, feature, count(*) AS all_values, list(x) FILTER (isfinite(x)) AS s
    FROM (
        SELECT month_start, {_LAG_VALUES} FROM served_features
        WHERE month_start IS NOT NULL AND demand_type IN ('smooth', 'erratic')
    ) GROUP BY ALL
), bins AS (
    SELECT *, if(k = 0, '-inf'::DOUBLE, t[(k * len(t) + 9) // 10]) AS low,
           if(k = 9, 'inf'::DOUBLE, t[((k + 1) * len(t) + 9) // 10]) AS high
    FROM (SELECT *, unnest(range(10)) AS k FROM served LEFT JOIN trained USING (feature))
), shares AS (
    SELECT *, (len(list_filter(s, lambda x: x > low AND x <= high)) + 0.5) / (len(s) + 5) AS a,
           (len(list_filter(t, lambda x: x > low AND x <= high)) + 0.5) / (len(t) + 5) AS b,
           t[-1] AS largest
    FROM bins
)
SELECT month_start, feature, coalesce(len(t), 0) AS train_values,
       coalesce(len(s), 0) AS served_values, all_values - coalesce(len(s), 0) AS missing_values,
       list_avg(t) AS train_mean, list_avg(s) AS served_mean,
       coalesce(len(list_filter(s, lambda x: x > largest)), 0) AS above_range,
       sum((a - b) * ln(a / b)) OVER (PARTITION BY month_start, feature) AS psi
FROM shares QUALIFY k = 0
"""
