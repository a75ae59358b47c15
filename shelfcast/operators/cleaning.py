"""Clean raw order lines and aggregate them into monthly demand.

Each line is cancelled, malformed or valid. Cancellations are dropped, never netted against orders.
Identical lines are separate orders and are not deduplicated. Codes are not normalized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from shelfcast.config import OUTLIER_CATEGORY
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.functions.parsing import is_cancellation, is_malformed, is_quantity
from shelfcast.schemas import CODE_COLUMNS, MONTHLY_KEY
from shelfcast.sources.sizing import LINE_BYTES_PER_TASK, repartition_scan_by_size


def clean_lines(raw: DataFrame) -> DataFrame:
    """Keep lines with a valid quantity and cast it to long. Null dates and codes are retained."""
    raw_quantity = col("order_demand")
    quantity = raw_quantity.try_cast("long").alias("quantity")
    return raw.filter(is_quantity(raw_quantity)).select(
        *CODE_COLUMNS, "order_date", quantity
    )


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Return the lines to quarantine, whose quantity is neither a number nor a cancellation."""
    return raw.filter(is_malformed(col("order_demand")))


def monthly_net_units(raw: DataFrame) -> DataFrame:
    """Sum net units per product, warehouse, category and month, including non-positive totals.

    Unlike monthly demand, these balances are additive across batches. The partition key includes
    the month to reduce skew, so a high-volume series is aggregated by many tasks.
    """
    complete_lines = clean_lines(raw)
    for column in (*CODE_COLUMNS, "order_date"):
        complete_lines = complete_lines.filter(col(column).isNotNull())
    lines = complete_lines.select(
        *CODE_COLUMNS, month_start("order_date").alias("month_start"), "quantity"
    )
    partitioned = repartition_scan_by_size(
        lines, *MONTHLY_KEY, bytes_per_task=LINE_BYTES_PER_TASK
    )
    return partitioned.groupBy(MONTHLY_KEY).agg(F.sum("quantity").alias("demand"))


def add_balances(balances: DataFrame) -> DataFrame:
    """Sum the balances of several batches into one row per key."""
    return balances.groupBy(MONTHLY_KEY).agg(F.sum("demand").alias("demand"))


def filter_positive_months(balances: DataFrame) -> DataFrame:
    """Keep months with positive demand. Series are sparse: other months have no row."""
    return balances.filter(col("demand") > 0)


def monthly_demand(raw: DataFrame) -> DataFrame:
    """Return units ordered per product, warehouse, category and month, where demand is positive."""
    return filter_positive_months(monthly_net_units(raw))


def pair_demand_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Combine two monthly table snapshots into one row per key with ``old_demand`` and ``demand``.

    Uses a hash aggregation because a full outer join would sort both tables.
    """
    return (
        before.withColumnRenamed("demand", "old_demand")
        .unionByName(after, allowMissingColumns=True)
        .groupBy(MONTHLY_KEY)
        .agg(F.max("old_demand").alias("old_demand"), F.max("demand").alias("demand"))
    )


def with_change_type(paired: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each row as inserted, deleted, updated or unchanged."""
    change_type = (
        when(isnull("old_demand"), "inserted")
        .when(isnull("demand"), "deleted")
        .when(col("demand") != col("old_demand"), "updated")
        .otherwise("unchanged")
    )
    return paired.withColumn("change", change_type)


def exclude_category(
    df: DataFrame, category: str | None = OUTLIER_CATEGORY
) -> DataFrame:
    """Drop the rows of one category; ``None`` drops nothing."""
    if category is None:
        return df
    return df.filter(~col("product_category").eqNullSafe(category))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row of counts reconciling raw lines with the monthly table, in a single scan.

    Keys of excluded lines are set to null before grouping, so each exclusion reason is one group.
    """
    raw_quantity = col("order_demand")
    has_codes = isnotnull("product_code") & isnotnull("warehouse")
    status = (
        when(is_cancellation(raw_quantity), "cancelled")
        .when(~is_quantity(raw_quantity), "malformed")
        .when(isnull("order_date"), "undated")
        .when(~has_codes | isnull("product_category"), "codeless")
        .otherwise("summed")
    )
    is_included = col("fate") == "summed"
    groups = (
        raw.withColumns({"fate": status, "month_start": month_start("order_date")})
        .groupBy(
            "fate", *(when(is_included, col(name)).alias(name) for name in MONTHLY_KEY)
        )
        .agg(
            count("*").alias("lines"),
            F.sum(when(is_included, raw_quantity.try_cast("long"))).alias("net"),
        )
    )

    def count_lines(*statuses: str) -> Column:
        return sum_or_zero(when(col("fate").isin(*statuses), col("lines")))

    return groups.agg(
        sum_or_zero("lines").alias("raw_lines"),
        count_lines("cancelled").alias("cancelled_lines"),
        count_lines("malformed").alias("malformed_lines"),
        count_lines("undated", "codeless", "summed").alias("kept_lines"),
        count_lines("undated").alias("undated_lines"),
        count_lines("codeless").alias("codeless_lines"),
        count_lines("summed").alias("summed_lines"),
        count_if(col("net") > 0).alias("monthly_rows"),
        count_if(col("net") <= 0).alias("dropped_months"),
    )
