"""DuckDB reference queries for the features that ``training`` and ``study`` train and score on."""

from shelfcast.plans.classes_sql import build_demand_classes_sql
from shelfcast.plans.features_sql import FEATURE_TABLE, build_features_sql
from shelfcast.plans.orders_sql import MONTHLY_DEMAND

_FILTERED_MONTHLY_DEMAND = (
    f"SELECT * FROM ({MONTHLY_DEMAND}) WHERE product_category <> 'Category_019'"
)

PRODUCTION_FEATURES = build_features_sql(f"""
SELECT m.*, demand_type
FROM ({_FILTERED_MONTHLY_DEMAND}) m JOIN ({build_demand_classes_sql(_FILTERED_MONTHLY_DEMAND)}) USING (product_code, warehouse)
WHERE demand_type IN ('smooth', 'erratic')
""")

MODEL_SELECTION_ROWS = f"""
SELECT * FROM ({FEATURE_TABLE})
WHERE demand_type IN ('smooth', 'erratic') AND product_category <> 'Category_019'
"""
