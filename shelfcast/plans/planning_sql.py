"""DuckDB reference queries for the ``planning`` outputs that do not depend on the tree model."""

from shelfcast.plans.classes_sql import CLASSIFIED_MONTHLY_DEMAND
from shelfcast.plans.features_sql import NEXT_MONTH_FEATURES
from shelfcast.plans.intermittent_sql import (
    CROSTON_FORECASTS,
    build_croston_forecasts_sql,
)
from shelfcast.plans.stock_sql import LUMPY_POLICY

RELEASE_CONTENTS = f"""
SELECT if(demand_type = 'intermittent', 'actuals', 'features') AS table_name,
       product_code, warehouse, demand_type, month_start, demand::DOUBLE AS amount
FROM ({CLASSIFIED_MONTHLY_DEMAND})
WHERE month_start >= '2016-07-01' AND (demand_type = 'intermittent'
      OR demand_type IN ('smooth', 'erratic') AND product_category <> 'Category_019')
UNION ALL
SELECT 'policy', product_code, warehouse, 'lumpy', NULL, reorder_point FROM ({LUMPY_POLICY})
UNION ALL
SELECT 'croston', product_code, warehouse, 'intermittent', NULL, forecast FROM ({CROSTON_FORECASTS})
"""

PLAN_WITHOUT_MODEL = f"""
WITH policy AS (
    SELECT product_code, warehouse, avg(demand) AS mean_demand,
           2.33 * coalesce(stddev_samp(demand), 0) AS safety_stock
    FROM ({CLASSIFIED_MONTHLY_DEMAND}) WHERE demand_type = 'lumpy' GROUP BY ALL
)
SELECT product_code, warehouse, month_start AS plan_month,
       CASE WHEN demand_type = 'lumpy' THEN 'policy' WHEN forecast IS NOT NULL THEN 'croston'
            WHEN demand_type <> 'intermittent' AND product_category <> 'Category_019' THEN 'model'
            ELSE 'none' END AS method,
       demand_type, forecast, mean_demand, safety_stock, mean_demand + safety_stock AS reorder_point
FROM ({NEXT_MONTH_FEATURES})
LEFT JOIN policy USING (product_code, warehouse)
LEFT JOIN ({build_croston_forecasts_sql("infinity")}) USING (product_code, warehouse)
"""
