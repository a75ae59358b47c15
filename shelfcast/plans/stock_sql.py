"""DuckDB reference queries for the ``stock`` jobs."""

from shelfcast.plans.classes_sql import CLASSIFIED_MONTHLY_DEMAND
from shelfcast.plans.orders_sql import MONTHLY_DEMAND
from shelfcast.plans.serving_sql import (
    build_finite_columns_sql,
    build_first_per_series_sql,
)

LUMPY_POLICY = f"""
WITH history AS (
    SELECT product_code, warehouse, count(*)::INT AS observations, avg(demand) AS mean_demand,
           coalesce(stddev_samp(demand), 0) AS sigma
    FROM ({CLASSIFIED_MONTHLY_DEMAND}) WHERE demand_type = 'lumpy' AND month_start < '2016-01-01'
    GROUP BY ALL
)
SELECT *, 2.33 * sigma AS safety_stock, mean_demand + 2.33 * sigma AS reorder_point FROM history
"""

POLICY_SUMMARY = f"""
WITH measured AS (
    SELECT unnest(['safety_stock', 'reorder_point']) AS measure,
           unnest([safety_stock, reorder_point]) AS v
    FROM ({LUMPY_POLICY})
    UNION ALL SELECT unnest(['safety_stock', 'reorder_point']), NULL
)
SELECT measure, count(v) AS series, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, max(v) AS maximum
FROM measured GROUP BY measure
"""

POLICY_SERVICE_LEVEL = f"""
WITH later AS (
    SELECT product_code, warehouse, month_start, sum(demand) AS demand
    FROM ({MONTHLY_DEMAND}) WHERE month_start >= '2016-01-01' GROUP BY ALL
), judged AS (
    SELECT product_code, warehouse, reorder_point, count(demand)::INT AS demand_months,
           coalesce(sum(demand), 0)::BIGINT AS units,
           (count(*) FILTER (demand - reorder_point > 1e-6))::INT AS short_months,
           coalesce(sum(demand - reorder_point) FILTER (demand - reorder_point > 1e-6), 0)
               AS short_units
    FROM ({LUMPY_POLICY}) LEFT JOIN later USING (product_code, warehouse) GROUP BY ALL
)
SELECT *, 1 - short_months / nullif(demand_months, 0) AS service_level FROM judged
"""

POLICY_SENSITIVITY = f"""
WITH policy AS ({LUMPY_POLICY}), scenarios AS (
    SELECT service_level, unnest([1, 2, 3]) AS lead_months, z::DOUBLE AS z
    FROM (VALUES ('95%', 1.65), ('97.5%', 1.96), ('99%', 2.33)) levels(service_level, z)
)
SELECT *, (SELECT count(*) FROM policy) AS series,
       (SELECT coalesce(sum(z * sigma * sqrt(lead_months)), 0) FROM policy) AS total_safety_stock,
       (SELECT coalesce(sum(mean_demand * lead_months + z * sigma * sqrt(lead_months)), 0)
        FROM policy) AS total_reorder_point
FROM scenarios
"""

POLICY_CHANGES = f"""
WITH in_force AS (
    SELECT product_code, warehouse, row_no, {build_finite_columns_sql("safety_stock", "reorder_point")}
    FROM ({build_first_per_series_sql("served_policy")})
)
SELECT product_code, warehouse, o.safety_stock AS old_safety_stock,
       o.reorder_point AS old_reorder_point, n.safety_stock, n.reorder_point,
       CASE WHEN o.row_no IS NULL THEN 'inserted' WHEN n.observations IS NULL THEN 'deleted'
            WHEN abs(o.safety_stock - n.safety_stock) <= 0.001
             AND abs(o.reorder_point - n.reorder_point) <= 0.001 THEN 'unchanged'
            ELSE 'updated' END AS change
FROM in_force o FULL JOIN ({LUMPY_POLICY}) n USING (product_code, warehouse)
"""
