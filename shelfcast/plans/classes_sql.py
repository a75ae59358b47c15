"""DuckDB reference queries for ``classes``."""

from shelfcast.plans.orders_sql import MONTHLY_DEMAND

_MONTH_SPAN = "SELECT datediff('month', min(month_start), max(month_start)) FROM months"


def build_demand_classes_sql(monthly: str, span: str = _MONTH_SPAN) -> str:
    """Build SQL that classifies each series in the ``monthly`` query over ``span`` months."""
    return f"""
    WITH months AS (
        SELECT product_code, warehouse, month_start, sum(demand) AS demand
        FROM ({monthly}) GROUP BY ALL
    ), statistics AS (
        SELECT product_code, warehouse, ({span})::INT AS total_months,
               count(*)::INT AS nonzero_months, avg(demand) AS mean_demand,
               coalesce(stddev_samp(demand), 0) AS std_demand
        FROM months GROUP BY product_code, warehouse
    ), measured AS (
        SELECT *, total_months / nonzero_months AS adi, pow(std_demand / mean_demand, 2) AS cv2
        FROM statistics
    )
    SELECT *, CASE WHEN adi < 1.32 AND cv2 <= 0.490000000001 THEN 'smooth'
                   WHEN adi < 1.32 THEN 'erratic'
                   WHEN cv2 <= 0.490000000001 THEN 'intermittent' ELSE 'lumpy' END AS demand_type
    FROM measured
    """


DEMAND_CLASSES = build_demand_classes_sql(MONTHLY_DEMAND)

CLASSIFIED_MONTHLY_DEMAND = f"""
SELECT m.*, demand_type
FROM ({MONTHLY_DEMAND}) m JOIN ({DEMAND_CLASSES}) c USING (product_code, warehouse)
"""

CLASS_MIX = f"""
SELECT demand_type, count(*) AS series, count(*) / sum(count(*)) OVER () AS share
FROM ({DEMAND_CLASSES}) GROUP BY demand_type
"""

CLASS_THRESHOLD_SENSITIVITY = f"""
WITH scenarios AS (
    SELECT *, unnest([0.4, 0.49, 0.6])::DOUBLE AS cv2_limit
    FROM (SELECT *, unnest([1.2, 1.32, 1.5])::DOUBLE AS adi_limit FROM ({DEMAND_CLASSES}))
), reclassified AS (
    SELECT *, CASE WHEN adi < adi_limit THEN if(cv2 <= cv2_limit + 1e-12, 'smooth', 'erratic')
                   ELSE if(cv2 <= cv2_limit + 1e-12, 'intermittent', 'lumpy') END AS moved_to
    FROM scenarios
)
SELECT adi_limit, cv2_limit, moved_to AS demand_type, count(*) AS series,
       count(*) FILTER (moved_to <> r.demand_type AND adi >= least(1.32, adi_limit))
           AS rerouted_series
FROM reclassified r GROUP BY adi_limit, cv2_limit, moved_to
"""

_EARLIER_CLASSES = build_demand_classes_sql(
    f"SELECT * FROM ({MONTHLY_DEMAND}) WHERE month_start < '2016-01-01'"
)

CLASS_MIGRATION = f"""
SELECT product_code, warehouse, e.adi AS earlier_adi, e.cv2 AS earlier_cv2,
       e.demand_type AS earlier_type, c.demand_type AS current_type,
       coalesce(e.demand_type <> c.demand_type, false) AS changed
FROM ({DEMAND_CLASSES}) c LEFT JOIN ({_EARLIER_CLASSES}) e USING (product_code, warehouse)
"""
