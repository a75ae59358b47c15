"""DuckDB reference queries for ``intermittent``."""

from shelfcast.plans.classes_sql import CLASSIFIED_MONTHLY_DEMAND
from shelfcast.plans.features_sql import FEATURE_TABLE
from shelfcast.plans.orders_sql import MONTHLY_DEMAND

_CALENDAR_STEPS = f"""
WITH classified AS ({CLASSIFIED_MONTHLY_DEMAND}), totals AS (
    SELECT product_code, warehouse, month_start, sum(demand)::DOUBLE AS y FROM classified
    WHERE demand_type = 'intermittent' AND month_start < '2016-07-01' GROUP BY ALL
), positions AS (
    SELECT *, datediff('month', (SELECT min(month_start) FROM classified), month_start) + 1 AS place
    FROM totals
)
SELECT product_code, warehouse, row_number() OVER w AS t, y,
       (place - lag(place, 1, 0) OVER w)::DOUBLE AS q
FROM positions WINDOW w AS (PARTITION BY product_code, warehouse ORDER BY month_start)
"""


def _build_observed_steps_sql(cutoff: str) -> str:
    return f"""
    SELECT product_code, warehouse, demand::DOUBLE AS y, 1::DOUBLE AS q, row_number() OVER (
               PARTITION BY product_code, warehouse ORDER BY month_start, product_category) AS t
    FROM ({CLASSIFIED_MONTHLY_DEMAND}) WHERE demand_type = 'intermittent' AND month_start < '{cutoff}'
    """


def _build_smoothing_sql(steps_sql: str, grid_tenths: str) -> str:
    """Build SQL for each series' final smoothing state per (alpha, beta) pair, given in tenths."""
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED ({steps_sql}), state AS (
        SELECT product_code, warehouse, t, alpha, unnest({grid_tenths}) / 10 AS beta,
               y AS z, q AS p, 0::DOUBLE AS loss
        FROM (SELECT *, unnest({grid_tenths}) / 10 AS alpha FROM steps WHERE t = 1)
        UNION ALL
        SELECT s.product_code, s.warehouse, n.t, alpha, beta, z + alpha * (y - z),
               p + beta * (q - p),
               loss + (abs(y - (1 - beta / 2) * z / p) + (q - 1) * ((1 - beta / 2) * z / p))
        FROM state s JOIN steps n
          ON n.product_code = s.product_code AND n.warehouse = s.warehouse AND n.t = s.t + 1
    )
    SELECT *, (1 - beta / 2) * z / p AS forecast FROM state
    JOIN (SELECT product_code, warehouse, max(t) AS t FROM steps GROUP BY ALL HAVING max(t) >= 2)
    USING (product_code, warehouse, t)
    """


def _build_grid_fit_sql(steps_sql: str) -> str:
    return f"""
    SELECT product_code, warehouse, t::INT AS observations, alpha, beta, loss, forecast
    FROM ({_build_smoothing_sql(steps_sql, "range(11)")})
    QUALIFY row_number() OVER (
        PARTITION BY product_code, warehouse ORDER BY round(loss, 6), alpha, beta) = 1
    """


def _build_error_summary_sql(
    forecasts_sql: str, month_filter: str, group_keys: str
) -> str:
    return f"""
    WITH cases AS (
        SELECT sqrt(avg(pow(forecast - demand, 2))) AS rmse, avg(abs(forecast - demand)) AS mae,
               avg(forecast - demand) AS bias
        FROM ({forecasts_sql}) JOIN ({MONTHLY_DEMAND}) USING (product_code, warehouse)
        WHERE month_start {month_filter} GROUP BY {group_keys}
    )
    SELECT 'intermittent' AS segment, count(*) AS cases,
           avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std, avg(mae) AS mae_mean,
           stddev_samp(mae) AS mae_std, avg(bias) AS bias_mean, stddev_samp(bias) AS bias_std
    FROM cases
    """


def build_croston_forecasts_sql(cutoff: str) -> str:
    """Build SQL that fits each intermittent series by grid search on pre-cutoff observations."""
    return _build_grid_fit_sql(_build_observed_steps_sql(cutoff))


CROSTON_FORECASTS = build_croston_forecasts_sql("2016-07-01")

_VALIDATION_FORECASTS = build_croston_forecasts_sql("2016-01-01")

CROSTON_CALENDAR_FIT = _build_grid_fit_sql(_CALENDAR_STEPS)

CROSTON_FIXED_SMOOTHING = f"""
SELECT product_code, warehouse, unnest(['observed', 'calendar']) AS gaps, z AS size_level,
       unnest([1, p]) AS gap_level, unnest([0.95 * z, forecast]) AS forecast
FROM ({_build_smoothing_sql(_CALENDAR_STEPS, "[1]")})
"""

CROSTON_CV = _build_error_summary_sql(
    _VALIDATION_FORECASTS,
    "BETWEEN '2016-01-01' AND '2016-03-01'",
    "product_code, warehouse, month_start",
)

CROSTON_HOLDOUT = _build_error_summary_sql(
    CROSTON_FORECASTS, ">= '2016-07-01'", "product_code, warehouse"
)

CROSTON_VS_BASELINE = f"""
WITH fitted AS (
    SELECT *, 'valid' AS split FROM ({_VALIDATION_FORECASTS})
    UNION ALL SELECT *, 'test' FROM ({CROSTON_FORECASTS})
), paired AS (
    SELECT split, demand, forecast, demand_rolling_mean_3m AS naive
    FROM ({FEATURE_TABLE}) JOIN fitted USING (product_code, warehouse, split)
    WHERE demand_rolling_mean_3m IS NOT NULL
), errors AS (
    SELECT split, count(demand) AS row_count, avg(abs(forecast - demand)) AS croston_mae,
           avg(abs(naive - demand)) AS baseline_mae
    FROM (VALUES ('valid'), ('test')) s(split) LEFT JOIN paired USING (split) GROUP BY split
)
SELECT *, 1 - croston_mae / nullif(baseline_mae, 0) AS improvement,
       CASE WHEN croston_mae < baseline_mae THEN 'croston' ELSE 'baseline' END AS preferred
FROM errors
"""
