"""DuckDB reference queries for the ``orders`` jobs, run on views named after the input tables."""

IS_QUANTITY = "coalesce(regexp_full_match(order_demand, ' *[+-]?[0-9]{1,18} *'), false)"
IS_CANCELLED = "coalesce(contains(order_demand, '('), false)"

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = ",".join([CSV_FIELD_PATTERN] * 5)


def _build_clean_lines_sql(source: str) -> str:
    return f"""
    SELECT product_code, warehouse, product_category, order_date,
           try_cast(trim(order_demand) AS BIGINT) AS quantity
    FROM {source} WHERE {IS_QUANTITY}
    """


def _build_monthly_demand_sql(source: str) -> str:
    return f"""
    SELECT product_code, warehouse, product_category,
           date_trunc('month', order_date)::DATE AS month_start, sum(quantity)::BIGINT AS demand
    FROM ({_build_clean_lines_sql(source)})
    WHERE product_code IS NOT NULL AND warehouse IS NOT NULL
      AND product_category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL HAVING sum(quantity) > 0
    """


CLEAN_ORDER_LINES = _build_clean_lines_sql("order_lines")

MONTHLY_DEMAND = _build_monthly_demand_sql("order_lines")

VALIDATED_LINES = f"""
WITH split AS (
    SELECT file_name, line_text, regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_CSV_RECORD_PATTERN}$', ['a', 'b', 'c', 'd', 'e']) AS r
    FROM order_csv_lines
), unquoted AS (
    SELECT *, list_transform([r.a, r.b, r.c, r.d, r.e], lambda x:
               CASE WHEN x IN ('', 'NA', '""', '"NA"') THEN NULL
                    WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM split
), typed AS (
    SELECT file_name, line_text, well_formed, f[1] AS product_code, f[2] AS warehouse,
           f[3] AS product_category, f[4] AS date_text, f[5] AS order_demand,
           CASE WHEN f[4] LIKE '0000%' THEN NULL
                WHEN regexp_full_match(f[4], '[0-9]{{4}}/[0-9][0-9]?/[0-9][0-9]?')
                    THEN try_strptime(f[4], '%Y/%m/%d')::DATE
                WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
                    THEN try_strptime(f[4], '%Y-%m-%d')::DATE END AS order_date
    FROM unquoted
)
SELECT *, CASE
    WHEN line_text IN ('', 'Product_Code,Warehouse,Product_Category,Date,Order_Demand')
        THEN 'skipped'
    WHEN NOT well_formed THEN 'fields'
    WHEN date_text IS NOT NULL AND order_date IS NULL THEN 'date'
    WHEN NOT {IS_QUANTITY} AND NOT {IS_CANCELLED} THEN 'quantity'
    ELSE 'accepted' END AS verdict
FROM typed
"""

ACCEPTED_ORDERS = f"""
SELECT file_name, product_code, warehouse, product_category, order_date, order_demand
FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'
"""

ORDER_FILE_AUDIT = f"""
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'fields') AS bad_fields,
       count(*) FILTER (verdict = 'date') AS bad_date,
       count(*) FILTER (verdict = 'quantity') AS bad_quantity,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'accepted' AND {IS_CANCELLED}) AS cancelled,
       count(*) FILTER (verdict = 'accepted' AND order_date IS NULL) AS undated,
       min(order_date) FILTER (verdict = 'accepted') AS first_date,
       max(order_date) FILTER (verdict = 'accepted') AS last_date
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

CLEANING_AUDIT = f"""
WITH kept AS ({CLEAN_ORDER_LINES}),
summed AS (
    SELECT * FROM kept WHERE order_date IS NOT NULL AND product_code IS NOT NULL
      AND warehouse IS NOT NULL AND product_category IS NOT NULL
), months AS (
    SELECT sum(quantity) AS net FROM summed
    GROUP BY product_code, warehouse, product_category, date_trunc('month', order_date)
)
SELECT (SELECT count(*) FROM order_lines) AS raw_lines,
       (SELECT count(*) FROM order_lines WHERE {IS_CANCELLED}) AS cancelled_lines,
       (SELECT count(*) FROM order_lines WHERE NOT {IS_CANCELLED} AND NOT {IS_QUANTITY})
           AS malformed_lines,
       (SELECT count(*) FROM kept) AS kept_lines,
       (SELECT count(*) FROM kept WHERE order_date IS NULL) AS undated_lines,
       (SELECT count(order_date) FROM kept) - (SELECT count(*) FROM summed) AS codeless_lines,
       (SELECT count(*) FROM summed) AS summed_lines,
       (SELECT count(*) FROM months WHERE net > 0) AS monthly_rows,
       (SELECT count(*) FROM months WHERE net <= 0) AS dropped_months
"""

MONTHLY_CHANGES = f"""
WITH together AS (
    SELECT * FROM order_lines UNION ALL SELECT * EXCLUDE (file_name) FROM ({ACCEPTED_ORDERS})
)
SELECT product_code, warehouse, product_category, month_start,
       earlier.demand AS old_demand, later.demand,
       CASE WHEN earlier.demand IS NULL THEN 'inserted' WHEN later.demand IS NULL THEN 'deleted'
            WHEN earlier.demand = later.demand THEN 'unchanged' ELSE 'updated' END AS change
FROM ({MONTHLY_DEMAND}) earlier
FULL JOIN ({_build_monthly_demand_sql("together")}) later
    USING (product_code, warehouse, product_category, month_start)
"""
