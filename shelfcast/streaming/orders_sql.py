"""DuckDB reference query for the final feature table produced by the order stream."""

from shelfcast.plans.features_sql import NEXT_MONTH_FEATURES
from shelfcast.plans.orders_sql import MONTHLY_DEMAND
from shelfcast.schemas import HISTORY_FEATURES

SERIES_FEATURES = f"""
SELECT product_code, warehouse, observations, last_month, {", ".join(HISTORY_FEATURES)}
FROM ({NEXT_MONTH_FEATURES})
JOIN (
    SELECT product_code, warehouse, count(*)::INT AS observations
    FROM ({MONTHLY_DEMAND}) GROUP BY ALL
) USING (product_code, warehouse)
"""
