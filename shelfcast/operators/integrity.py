"""Data quality checks for order history: nulls, placeholder codes, undated lines and date coverage.

Most operators take pre-aggregated statistics of the cleaned lines, so they can share a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.functions.parsing import is_quantity
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.reshape import explode_dimensions
from shelfcast.schemas import CODE_COLUMNS

# Substring that every valid code in the column contains. Warehouse codes have no such marker.
CODE_MARKERS = {"product_code": "Product", "product_category": "Category"}


def aggregate_line_stats(
    lines: DataFrame, by: Sequence[str] = tuple(CODE_COLUMNS)
) -> DataFrame:
    """Aggregate cleaned lines into line count, undated count, units and date range per group."""
    return lines.groupBy(*by).agg(
        count("*").alias("line_count"),
        count_if(isnull("order_date")).alias("undated_lines"),
        F.sum("quantity").alias("units"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def preaggregate_raw_lines(raw: DataFrame) -> DataFrame:
    """Aggregate all raw lines by codes, month and flags for valid and missing quantities."""
    raw_demand = col("order_demand")
    flags = {"kept": is_quantity(raw_demand), "lacks_demand": raw_demand.isNull()}
    lines = raw.withColumns({**flags, "month_start": month_start("order_date")})
    quantity = when(col("kept"), raw_demand.try_cast("long"))
    return aggregate_line_stats(
        lines.withColumn("quantity", quantity), [*CODE_COLUMNS, "month_start", *flags]
    )


def get_clean_line_stats(preaggregated: DataFrame) -> DataFrame:
    """Roll up pre-aggregated lines to match ``aggregate_line_stats`` on the cleaned lines."""
    sum_aggs = [
        F.sum(name).alias(name) for name in ("line_count", "undated_lines", "units")
    ]
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return preaggregated.filter("kept").groupBy(CODE_COLUMNS).agg(*sum_aggs, *date_aggs)


def to_monthly_lines(preaggregated: DataFrame) -> DataFrame:
    """Return one cleaned line per code combination and month, preserving monthly totals."""
    renames = {"first_date": "order_date", "units": "quantity"}
    return (
        preaggregated.filter("kept")
        .select(*CODE_COLUMNS, *renames)
        .withColumnsRenamed(renames)
    )


def incomplete_lines(raw: DataFrame) -> DataFrame:
    """Return lines with any null. Predicate pushdown skips Parquet row groups without nulls."""
    return raw.filter(" OR ".join(f"{name} IS NULL" for name in raw.columns))


def null_counts(preaggregated: DataFrame) -> DataFrame:
    """Count nulls per column in the order lines, before and after cleaning."""

    def count_lines(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("line_count")))

    null_checks = {name: isnull(name) for name in CODE_COLUMNS}
    null_checks |= {
        "order_date": isnull("month_start"),
        "order_demand": col("lacks_demand"),
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_lines(is_null).alias("raw_nulls"),
            count_lines(is_null & col("kept")).alias("kept_nulls"),
        )
        for name, is_null in null_checks.items()
    ]
    return preaggregated.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def find_placeholder_codes(line_stats: DataFrame) -> DataFrame:
    """List codes to review: products and categories missing their marker, and all warehouses."""
    suspect_codes = {
        name: when(~col(name).contains(marker), col(name))
        for name, marker in CODE_MARKERS.items()
    }
    return (
        explode_dimensions(line_stats.withColumns(suspect_codes), CODE_COLUMNS)
        .groupBy(col("dimension").alias("column_name"), "code")
        .agg(F.sum("line_count").alias("line_count"))
    )


def undated_by_code(line_stats: DataFrame) -> DataFrame:
    """Return the count and share of undated lines for each code that has any."""
    return (
        explode_dimensions(line_stats, CODE_COLUMNS)
        .groupBy("dimension", "code")
        .agg(
            F.sum("undated_lines").alias("undated_lines"),
            F.sum("line_count").alias("line_count"),
        )
        .filter(col("undated_lines") > 0)
        .withColumn("undated_share", col("undated_lines") / col("line_count"))
    )


def cardinalities(line_stats: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of products, warehouses and categories."""
    aliases = zip(CODE_COLUMNS, ("products", "warehouses", "categories"))
    return (
        explode_dimensions(line_stats, CODE_COLUMNS)
        .select("dimension", "code")
        .distinct()
        .agg(
            *(
                count_if(col("dimension") == column).alias(name)
                for column, name in aliases
            )
        )
    )


def date_coverage(line_stats: DataFrame) -> DataFrame:
    """Return each product's first and last order dates and the number of days between them."""
    return (
        line_stats.filter(isnotnull("product_code"))
        .groupBy("product_code")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("days_active", datediff("last_date", "first_date"))
    )


def single_day_products(coverage: DataFrame) -> DataFrame:
    """Return products whose dated orders all fall on the same day."""
    return coverage.filter(col("days_active") == 0)


def filter_lines_by_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Filter order lines to the given products."""
    return Lookup(products.select("product_code"), ["product_code"]).join(
        lines, "left_semi"
    )
