"""DuckDB reference queries for the ``profiling`` jobs."""

from shelfcast.plans.classes_sql import build_demand_classes_sql
from shelfcast.plans.orders_sql import CLEAN_ORDER_LINES, IS_QUANTITY, MONTHLY_DEMAND
from shelfcast.schemas import ORDER_LINES

_SKEWNESS = (
    "CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END"
)

_LINES_BY_CODE = f"""
SELECT * FROM (
    SELECT unnest(['all', 'product_code', 'warehouse', 'product_category']) AS dimension,
           unnest(['all', product_code, warehouse, product_category]) AS code, order_date, quantity
    FROM ({CLEAN_ORDER_LINES})
) WHERE code IS NOT NULL
"""

_LINE_GROUPS = f"""
SELECT * FROM ({_LINES_BY_CODE}) WHERE dimension IN ('warehouse', 'product_category')
"""

_PRODUCT_TOTALS = f"""
SELECT product_code, sum(quantity)::BIGINT AS total_units
FROM ({CLEAN_ORDER_LINES}) WHERE product_code IS NOT NULL GROUP BY ALL
"""


def _histogram(
    source: str, value_col: str, group_cols: str, bins: int, count_alias: str
) -> str:
    return f"""
    WITH scaled AS (
        SELECT *, 'raw' AS scale, {value_col}::DOUBLE AS v FROM ({source})
        UNION ALL
        SELECT *, 'log', ln(1 + {value_col}) FROM ({source}) WHERE {value_col} >= 0
    ), ranges AS (
        SELECT {group_cols}, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
               max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM scaled GROUP BY {group_cols}
    ), binned AS (
        SELECT {group_cols}, v, least({bins - 1}, floor({bins} * (v - lo) / (hi - lo) + 1e-9)) AS bin
        FROM scaled JOIN ranges USING ({group_cols})
    )
    SELECT {group_cols}, bin::INT AS bin, lo + bin * (hi - lo) / {bins} AS lower_edge,
           lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge, count(v) AS {count_alias}
    FROM (SELECT *, unnest(range({bins})) AS bin FROM ranges)
    LEFT JOIN binned USING ({group_cols}, bin) GROUP BY ALL
    """


NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS raw_nulls,
               count(*) FILTER ({IS_QUANTITY}) AS kept_nulls
        FROM order_lines WHERE {name} IS NULL""" for name in ORDER_LINES.names
)

FILLER_CODES = f"""
SELECT dimension AS column_name, code, count(*) AS line_count FROM ({_LINES_BY_CODE})
WHERE dimension = 'warehouse' OR (dimension = 'product_code' AND NOT contains(code, 'Product'))
   OR (dimension = 'product_category' AND NOT contains(code, 'Category'))
GROUP BY ALL
"""

UNDATED_LINES_BY_CODE = f"""
SELECT dimension, code, count(*) - count(order_date) AS undated_lines, count(*) AS line_count,
       undated_lines / line_count AS undated_share
FROM ({_LINES_BY_CODE}) WHERE dimension <> 'all' GROUP BY dimension, code HAVING undated_lines > 0
"""

CODE_CARDINALITIES = f"""
SELECT count(DISTINCT product_code) AS products, count(DISTINCT warehouse) AS warehouses,
       count(DISTINCT product_category) AS categories
FROM ({CLEAN_ORDER_LINES})
"""

PRODUCT_DATE_COVERAGE = f"""
SELECT product_code, min(order_date) AS first_date, max(order_date) AS last_date,
       (max(order_date) - min(order_date))::INT AS days_active
FROM ({CLEAN_ORDER_LINES}) WHERE product_code IS NOT NULL GROUP BY ALL
"""

SINGLE_DAY_PRODUCTS = (
    f"SELECT * FROM ({PRODUCT_DATE_COVERAGE}) WHERE first_date = last_date"
)

SINGLE_DAY_PRODUCT_ORDERS = f"""
WITH kept AS ({CLEAN_ORDER_LINES})
SELECT * FROM kept WHERE product_code IN (
    SELECT product_code FROM kept GROUP BY ALL HAVING count(DISTINCT order_date) = 1
)
"""

MONTHLY_TREND = f"""
SELECT dimension, code, date_trunc('month', order_date)::DATE AS month_start,
       sum(quantity)::BIGINT AS units
FROM ({_LINES_BY_CODE}) WHERE dimension <> 'product_code' AND order_date IS NOT NULL GROUP BY ALL
"""

SEASONALITY_PROFILE = f"""
SELECT dimension, code, month(month_start)::INT AS cal_month, count(*)::INT AS year_count,
       avg(units) AS mean_units
FROM ({MONTHLY_TREND}) GROUP BY ALL
"""

TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY sum(mean_units) DESC, code))::INT AS place,
       code AS product_category, sum(mean_units) AS typical_year_units
FROM ({SEASONALITY_PROFILE}) WHERE dimension = 'product_category' GROUP BY code QUALIFY place <= 5
"""

PRODUCT_DISTRIBUTION = f"""
WITH totals AS ({_PRODUCT_TOTALS}), measured AS (
    SELECT unnest(['total_units', 'log_total_units', 'days_active']) AS measure, NULL::DOUBLE AS v
    UNION ALL SELECT 'total_units', total_units FROM totals
    UNION ALL SELECT 'log_total_units', ln(1 + total_units) FROM totals WHERE total_units >= 0
    UNION ALL SELECT 'days_active', days_active FROM ({PRODUCT_DATE_COVERAGE})
)
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS maximum, {_SKEWNESS} AS skewness
FROM measured GROUP BY measure
"""

PRODUCT_TOTAL_HISTOGRAM = _histogram(
    _PRODUCT_TOTALS, "total_units", "scale", 100, "products"
)

CUMULATIVE_DEMAND_CURVE = f"""
SELECT product_code, row_number() OVER w AS place, total_units,
       (sum(total_units) OVER w)::BIGINT AS cumulative_units,
       CASE WHEN sum(total_units) OVER () > 0
            THEN sum(total_units) OVER w / sum(total_units) OVER () END AS cumulative_share
FROM ({_PRODUCT_TOTALS}) WINDOW w AS (ORDER BY total_units, product_code)
"""

PARETO_PRODUCTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER w AS place, sum(total_units) OVER w AS so_far,
           sum(total_units) OVER () AS overall
    FROM ({_PRODUCT_TOTALS}) WINDOW w AS (ORDER BY total_units DESC, product_code)
)
SELECT product_code, place, total_units, if(overall > 0, total_units / overall, NULL) AS share,
       if(overall > 0, so_far / overall, NULL) AS cumulative_share,
       overall > 0 AND so_far * 5 <= overall * 4 AS in_head
FROM ranked
"""

PARETO_SUMMARY = f"""
SELECT count(*) FILTER (in_head) AS head_products, count(*) FILTER (NOT in_head) AS tail_products,
       avg(in_head::INT) AS head_product_share,
       coalesce(sum(total_units) FILTER (in_head), 0)::BIGINT AS head_units,
       coalesce(sum(total_units) FILTER (NOT in_head), 0)::BIGINT AS tail_units
FROM ({PARETO_PRODUCTS})
"""

TOP_PRODUCTS = f"""
SELECT product_code, place::INT AS place, total_units, share, cumulative_share
FROM ({PARETO_PRODUCTS}) WHERE in_head AND place <= 5
"""

LINE_QUANTITY_HISTOGRAMS = _histogram(
    _LINE_GROUPS, "quantity", "dimension, code, scale", 80, "line_count"
)

LINE_QUANTITY_STATS = f"""
SELECT dimension, code, count(*) AS line_count, round_even(avg(quantity), 0) AS mean,
       round_even(median(quantity), 0) AS median, round_even(stddev_samp(quantity), 0) AS std,
       min(quantity) AS minimum, max(quantity) AS maximum
FROM ({_LINE_GROUPS}) GROUP BY dimension, code
"""

CATEGORY_PROFILE = f"""
SELECT product_category, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.99) AS p99, max(v) AS maximum,
       quantile_cont(v, 0.99) / quantile_cont(v, 0.5) AS p99_to_median, {_SKEWNESS} AS skewness
FROM (SELECT product_category, demand AS v FROM ({MONTHLY_DEMAND})) GROUP BY product_category
"""

_LINE_CLASSES = build_demand_classes_sql(
    monthly="""
    SELECT product_code, warehouse, date_trunc('month', order_date) AS month_start,
           sum(quantity) AS demand
    FROM kept WHERE product_code IS NOT NULL AND warehouse IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL HAVING demand > 0
    """,
    span="""
    SELECT max(n) FROM (
        SELECT *, unnest(range(datediff('month', earliest, latest) + 1)) AS n
        FROM (SELECT min(order_date) AS earliest, max(order_date) AS latest FROM kept)
    ) WHERE earliest + to_months(n::INT) <= latest
    """,
)

PROFILE_FINDINGS = f"""
WITH kept AS ({CLEAN_ORDER_LINES}), classes AS ({_LINE_CLASSES})
SELECT (SELECT count(*) FROM order_lines) AS raw_lines, count(*) AS kept_lines,
       count(*) - count(order_date) AS undated_lines, count(DISTINCT product_code) AS products,
       count(DISTINCT warehouse) AS warehouses, count(DISTINCT product_category) AS categories,
       (SELECT count(*) FROM ({SINGLE_DAY_PRODUCTS})) AS single_day_products,
       (SELECT count(*) FROM ({PARETO_PRODUCTS}) WHERE in_head) AS head_products,
       (SELECT count(*) FROM classes WHERE demand_type = 'smooth') AS smooth_series,
       (SELECT count(*) FROM classes WHERE demand_type = 'erratic') AS erratic_series,
       (SELECT count(*) FROM classes WHERE demand_type = 'intermittent') AS intermittent_series,
       (SELECT count(*) FROM classes WHERE demand_type = 'lumpy') AS lumpy_series,
       (SELECT cal_month FROM ({SEASONALITY_PROFILE}) WHERE dimension = 'all'
        ORDER BY mean_units DESC, cal_month LIMIT 1) AS peak_month
FROM kept
"""
