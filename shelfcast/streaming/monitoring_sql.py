"""DuckDB reference query for the final monitor table produced by the prediction log stream."""

from shelfcast.plans.monitoring_sql import MONITORING_METRICS, TYPED_LOG

LIVE_MONITOR = f"""
SELECT coalesce(strftime(logged_at, '%Y-%m'), 'unknown') AS log_month, count(*) AS predictions,
       {MONITORING_METRICS}
FROM ({TYPED_LOG}) GROUP BY log_month
"""
