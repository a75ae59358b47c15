"""Demand distribution across products, warehouses and categories."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bround,
    col,
    count_if,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    log1p,
    map_from_arrays,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.config import HEAD_SHARE
from shelfcast.functions.dates import month_label, month_start
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators.distribution import (
    describe,
    describe_columns,
    histogram,
    value_counts,
)
from shelfcast.operators.ranking import running_totals, top_n
from shelfcast.operators.reshape import ALL, explode_dimensions, grand_total, with_share

LINE_DIMENSIONS = ("warehouse", "product_category")
_LINE_GROUP_KEYS = ["dimension", "code"]

# Sketch sizes: a rank error of about 0.0004 at 99% confidence, and a count error of about 0.8%.
_QUANTILE_SKETCH_K = 8192
_DISTINCT_SKETCH_LG_K = 14
_MERGE_BRANCHES = 256


def compute_product_totals(line_aggregates: DataFrame) -> DataFrame:
    """Compute total units (including undated lines) and days active per product."""
    return (
        line_aggregates.filter(isnotnull("product_code"))
        .groupBy("product_code")
        .agg(
            F.sum("units").alias("total_units"),
            datediff(F.max("last_date"), F.min("first_date")).alias("days_active"),
        )
    )


def compute_product_distribution(totals: DataFrame) -> DataFrame:
    """Compute summary statistics for product totals, log totals and days active."""
    total = col("total_units")
    measures = {
        "total_units": total,
        "log_total_units": when(total >= 0, log1p(total)),
        "days_active": col("days_active"),
    }
    return describe_columns(totals, measures, {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def compute_product_histogram(totals: DataFrame, bins: int = 100) -> DataFrame:
    """Count products per bin of total units, on raw and log scales."""
    counts = value_counts(totals, [], "total_units")
    return histogram(counts, [], bins).withColumnRenamed("frequency", "products")


def compute_cumulative_curve(totals: DataFrame) -> DataFrame:
    """Compute cumulative demand over products in ascending order of total units."""
    return _rank_products(totals, asc("total_units")).select(
        "product_code",
        "place",
        "total_units",
        "cumulative_units",
        _share_of_total("cumulative_units").alias("cumulative_share"),
    )


def compute_pareto_ranking(
    totals: DataFrame, head_share: float = HEAD_SHARE
) -> DataFrame:
    """Rank products by descending demand. The head excludes the one that crosses ``head_share``."""
    return _with_pareto_shares(_rank_products(totals, desc("total_units")), head_share)


def summarize_pareto(ranked: DataFrame) -> DataFrame:
    """Return one row with product counts and unit totals for the Pareto head and tail."""
    in_head = col("in_head")
    units = col("total_units")
    return ranked.agg(
        count_if(in_head).alias("head_products"),
        count_if(~in_head).alias("tail_products"),
        try_divide(count_if(in_head), F.count("*")).alias("head_product_share"),
        sum_or_zero(when(in_head, units)).alias("head_units"),
        sum_or_zero(when(~in_head, units)).alias("tail_units"),
    )


def get_top_products(
    totals: DataFrame, count: int = 5, head_share: float = HEAD_SHARE
) -> DataFrame:
    """Return up to ``count`` top products in the Pareto head, without ranking all products."""
    top_products = top_n(
        totals, [desc("total_units"), asc("product_code")], count
    ).withColumns(
        {
            "cumulative_units": F.sum("total_units").over(Window.orderBy("place")),
            "all_units": grand_total(totals, "total_units"),
        }
    )
    return (
        _with_pareto_shares(top_products, head_share).filter("in_head").drop("in_head")
    )


def count_quantity_values(lines: DataFrame) -> DataFrame:
    """Compute value counts of order line quantity per warehouse and per category."""
    return (
        explode_dimensions(
            value_counts(lines, LINE_DIMENSIONS, "quantity"), LINE_DIMENSIONS
        )
        .groupBy(*_LINE_GROUP_KEYS, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )


def compute_quantity_histograms(counts: DataFrame, bins: int = 80) -> DataFrame:
    """Count order lines per quantity bin for each warehouse and category, on raw and log scales."""
    return histogram(counts, _LINE_GROUP_KEYS, bins).withColumnRenamed(
        "frequency", "line_count"
    )


def compute_quantity_stats(counts: DataFrame) -> DataFrame:
    """Compute quantity statistics per warehouse and category, rounded half-even to whole units."""
    return describe(counts, _LINE_GROUP_KEYS, {"median": 0.5}).select(
        *_LINE_GROUP_KEYS,
        col("n").alias("line_count"),
        *(bround(name).alias(name) for name in ("mean", "median", "std")),
        "minimum",
        "maximum",
    )


def approx_quantity_quantiles(
    lines: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of order line quantity per warehouse and category using KLL sketches.

    Each scan task produces one sketch per group. Sketches are merged in two stages so that no
    single task has to read all of a group's sketches.
    """
    partial_sketches = (
        explode_dimensions(lines, LINE_DIMENSIONS)
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy(*_LINE_GROUP_KEYS, "branch")
        .agg(kll_sketch_agg_bigint("quantity", _QUANTILE_SKETCH_K).alias("sketch"))
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint(col("sketch"), probabilities)
    exploded_quantiles = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    line_count = kll_sketch_get_n_bigint("sketch").alias("line_count")
    return (
        partial_sketches.groupBy(_LINE_GROUP_KEYS)
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_K).alias("sketch"))
        .select("*", exploded_quantiles.alias("percent", "quantity"))
        .select(*_LINE_GROUP_KEYS, "percent", line_count, "quantity")
    )


def approx_active_products(lines: DataFrame) -> DataFrame:
    """Estimate distinct products per warehouse, monthly and overall, using HyperLogLog sketches."""
    # Hash the codes first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("product_code"), _DISTINCT_SKETCH_LG_K)
    monthly_sketches = (
        lines.filter(isnotnull("product_code") & isnotnull("warehouse"))
        .groupBy("warehouse", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("line_count"), sketch.alias("sketch"))
    )
    periods = array_compact(array(lit(ALL), month_label("month_start")))
    return (
        monthly_sketches.withColumn("span", explode(periods))
        .groupBy("warehouse", "span")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("products"),
        )
    )


def profile_categories(monthly: DataFrame) -> DataFrame:
    """Profile monthly demand volume and skew per category, to show which need a separate model."""
    group_keys = ["product_category"]
    stats = describe(
        value_counts(monthly, group_keys, "demand"),
        group_keys,
        {"median": 0.5, "p99": 0.99},
    )
    return with_share(stats, "n", "row_share").select(
        *group_keys,
        col("n").alias("row_count"),
        "row_share",
        "median",
        "p99",
        "maximum",
        (col("p99") / col("median")).alias("p99_to_median"),
        "skewness",
    )


def _rank_products(totals: DataFrame, sort_order: Column) -> DataFrame:
    measures = {"products": lit(1), "demand": col("total_units")}
    ranked = running_totals(
        totals.select("product_code", "total_units"),
        [sort_order, asc("product_code")],
        measures,
    )
    return ranked.withColumnsRenamed(
        {
            "running_products": "place",
            "running_demand": "cumulative_units",
            "total_demand": "all_units",
        }
    )


def _share_of_total(units_col: str) -> Column:
    return when(col("all_units") > 0, col(units_col) / col("all_units"))


def _with_pareto_shares(ranked: DataFrame, head_share: float) -> DataFrame:
    # Compare with integer arithmetic so that a product exactly at the threshold stays in the head.
    threshold = Fraction(str(head_share))
    cumulative = col("cumulative_units").cast("decimal(20,0)")
    total = col("all_units").cast("decimal(20,0)")
    return ranked.select(
        "product_code",
        "place",
        "total_units",
        _share_of_total("total_units").alias("share"),
        _share_of_total("cumulative_units").alias("cumulative_share"),
        (
            (total > 0)
            & (cumulative * threshold.denominator <= total * threshold.numerator)
        ).alias("in_head"),
    )
