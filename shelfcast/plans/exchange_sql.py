"""DuckDB reference queries for ``exchange``."""

from shelfcast.plans.orders_sql import CSV_FIELD_PATTERN, IS_CANCELLED, IS_QUANTITY

_TIME_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

IMPORTED_HISTORY = f"""
WITH numbered AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM order_history_csv
), unmarked AS (
    SELECT *, if(is_header, ltrim(line_text, chr(65279)), line_text) AS text FROM numbered
), split AS (
    SELECT file_name, is_header, list_transform(
               regexp_extract_all(text || ',', '{CSV_FIELD_PATTERN},', 1), lambda x:
               CASE WHEN x IN ('', 'NA', '""', '"NA"') THEN NULL
                    WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM unmarked WHERE regexp_full_match(text, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*')
), named AS (
    SELECT file_name, r.f[list_position(h.f, 'Product_Code')] AS product_code,
           r.f[list_position(h.f, 'Warehouse')] AS warehouse,
           r.f[list_position(h.f, 'Product_Category')] AS product_category,
           r.f[list_position(h.f, 'Date')] AS day,
           r.f[list_position(h.f, 'Order_Demand')] AS order_demand
    FROM split r JOIN split h USING (file_name)
    WHERE h.is_header AND len(r.f) = len(h.f) AND list_has_all(
        h.f, ['Product_Code', 'Warehouse', 'Product_Category', 'Date', 'Order_Demand'])
)
SELECT file_name, product_code, warehouse, product_category,
       CASE WHEN day LIKE '0000%' THEN NULL
            WHEN regexp_full_match(day, '[0-9]{{4}}/[0-9][0-9]?/[0-9][0-9]?')
                THEN try_strptime(day, '%Y/%m/%d')::DATE
            WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]({_TIME_PATTERN})?')
                THEN try_strptime(day[:10], '%Y-%m-%d')::DATE END AS order_date,
       order_demand
FROM named WHERE (day IS NULL OR order_date IS NOT NULL) AND ({IS_QUANTITY} OR {IS_CANCELLED})
"""

SERVED_CONTENTS = """
SELECT 'features' AS table_name, product_code, warehouse, demand_type, month_start,
       demand::DOUBLE AS amount
FROM served_features
UNION ALL
SELECT 'policy', product_code, warehouse, 'lumpy', NULL, reorder_point FROM served_policy
UNION ALL
SELECT 'croston', product_code, warehouse, 'intermittent', NULL, forecast FROM served_croston
UNION ALL
SELECT 'actuals', product_code, warehouse, demand_type, month_start, demand
FROM intermittent_actuals
UNION ALL
SELECT 'manual', product_code, warehouse, NULL, NULL, forecast FROM manual_forecasts
"""
