"""Data profiling reports for exploring the order history before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.config import HEAD_SHARE
from shelfcast.functions.dates import whole_months_between
from shelfcast.functions.numbers import sum_or_zero
from shelfcast.operators import classification, integrity, seasonality, volume
from shelfcast.operators.reshape import combine_single_rows
from shelfcast.plans import stages
from shelfcast.runtime import checkpoint_all
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import publish, publish_all


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the order lines, before and after cleaning."""
    incomplete_df = integrity.incomplete_lines(stages.load_raw_lines(spark, data_dir))
    return integrity.null_counts(integrity.preaggregate_raw_lines(incomplete_df))


def filler_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product and category codes that look like placeholders, and all warehouse codes."""
    return integrity.find_placeholder_codes(_load_line_aggregates(spark, data_dir))


def undated_lines_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of null order dates by warehouse, category and product."""
    return integrity.undated_by_code(_load_line_aggregates(spark, data_dir))


def code_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of products, warehouses and categories."""
    return integrity.cardinalities(_load_line_aggregates(spark, data_dir))


def product_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first and last order date, to identify partial histories."""
    return integrity.date_coverage(_load_product_aggregates(spark, data_dir))


def single_day_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that were ordered on one day only."""
    return integrity.single_day_products(product_date_coverage(spark, data_dir))


def single_day_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines of products ordered on one day only, for data quality review."""
    products_df = single_day_products(spark, data_dir)
    return integrity.filter_lines_by_products(
        stages.load_clean_lines(spark, data_dir), products_df
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ordered units per calendar month: overall, by warehouse and by category."""
    return seasonality.compute_monthly_trend(stages.load_clean_lines(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the units by month of the year: overall, by warehouse and by category."""
    return seasonality.compute_seasonality(monthly_trend(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top ``count`` categories by demand in a typical year."""
    trend_df = seasonality.compute_monthly_trend(
        stages.load_clean_lines(spark, data_dir), ("product_category",)
    )
    return seasonality.get_top_categories(
        seasonality.compute_seasonality(trend_df), count
    )


def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and skewness of per-product demand, log demand and active days."""
    return volume.compute_product_distribution(_load_product_totals(spark, data_dir))


def product_total_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Bin the products by total demand, on a raw and a log scale."""
    return volume.compute_product_histogram(_load_product_totals(spark, data_dir), bins)


def cumulative_demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative demand by ascending product total, to show the long tail's share."""
    return volume.compute_cumulative_curve(_load_product_totals(spark, data_dir))


def pareto_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    head_share: float = HEAD_SHARE,
) -> DataFrame:
    """Rank all products by demand and flag those whose cumulative share is within ``head_share``.

    Also writes the head and tail sizes to the ``pareto_summary`` table.
    """
    ranked_df = volume.compute_pareto_ranking(
        _load_product_totals(spark, data_dir), head_share
    )
    publish(
        volume.summarize_pareto(ranked_df),
        resolve_output_folder(spark, out_dir) / "pareto_summary",
    )
    return ranked_df


def pareto_summary(
    spark: SparkSession, data_dir: str, *, head_share: float = HEAD_SHARE
) -> DataFrame:
    """Count the products in the head and tail of the Pareto ranking."""
    return volume.summarize_pareto(
        volume.compute_pareto_ranking(_load_product_totals(spark, data_dir), head_share)
    )


def top_products(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by demand within the Pareto head."""
    return volume.get_top_products(_load_product_totals(spark, data_dir), count)


def line_quantity_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 80
) -> DataFrame:
    """Bin the line quantities of each warehouse and category, on a raw and a log scale."""
    return volume.compute_quantity_histograms(
        volume.count_quantity_values(stages.load_clean_lines(spark, data_dir)), bins
    )


def line_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, stddev and range of line quantity per warehouse and category."""
    return volume.compute_quantity_stats(
        volume.count_quantity_values(stages.load_clean_lines(spark, data_dir))
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the 99th percentile of line quantity per warehouse and category."""
    return volume.approx_quantity_quantiles(stages.load_clean_lines(spark, data_dir))


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct products each warehouse handles, per month and overall."""
    return volume.approx_active_products(stages.load_clean_lines(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile monthly demand to find categories too large or too skewed for the shared model."""
    return volume.profile_categories(stages.load_monthly_demand(spark, data_dir))


def order_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all profiling tables to the ``profile`` folder and return a single-row summary.

    The order lines are scanned twice, producing two aggregates from which all tables are derived.
    """
    preaggregated_df, quantity_counts_df = checkpoint_all(
        integrity.preaggregate_raw_lines(stages.load_raw_lines(spark, data_dir)),
        volume.count_quantity_values(stages.load_clean_lines(spark, data_dir)),
    )
    monthly_lines_df = integrity.to_monthly_lines(preaggregated_df)
    line_stats_df, trend_df = checkpoint_all(
        integrity.get_clean_line_stats(preaggregated_df),
        seasonality.compute_monthly_trend(monthly_lines_df),
    )
    product_totals_df = volume.compute_product_totals(line_stats_df)
    span_months = line_stats_df.agg(
        whole_months_between(F.min("first_date"), F.max("last_date"))
    ).scalar()
    report_builders = {
        "demand_classes": lambda: classification.classify_lines(
            monthly_lines_df, span_months
        ),
        "null_counts": lambda: integrity.null_counts(preaggregated_df),
        "filler_codes": lambda: integrity.find_placeholder_codes(line_stats_df),
        "undated_lines": lambda: integrity.undated_by_code(line_stats_df),
        "date_coverage": lambda: integrity.date_coverage(line_stats_df),
        "product_totals": lambda: product_totals_df,
        "product_distribution": lambda: volume.compute_product_distribution(
            product_totals_df
        ),
        "product_histogram": lambda: volume.compute_product_histogram(
            product_totals_df
        ),
        "pareto_curve": lambda: volume.compute_pareto_ranking(product_totals_df),
        "quantity_histograms": lambda: volume.compute_quantity_histograms(
            quantity_counts_df
        ),
        "quantity_stats": lambda: volume.compute_quantity_stats(quantity_counts_df),
        "monthly_trend": lambda: trend_df,
        "seasonality": lambda: seasonality.compute_seasonality(trend_df),
    }
    folder = resolve_output_folder(spark, out_dir) / "profile"
    reports = publish_all(report_builders, folder)
    class_distribution_df = publish(
        classification.class_distribution(reports["demand_classes"]),
        folder / "class_mix",
    )
    return _summarize_findings(
        preaggregated_df, line_stats_df, class_distribution_df, reports
    )


def _summarize_findings(
    preaggregated_df: DataFrame,
    line_stats_df: DataFrame,
    class_distribution_df: DataFrame,
    reports: dict[str, DataFrame],
) -> DataFrame:
    series_count_exprs = [
        sum_or_zero(when(col("demand_type") == demand_type, col("series"))).alias(
            f"{demand_type}_series"
        )
        for demand_type in ("smooth", "erratic", "intermittent", "lumpy")
    ]
    single_day_df = integrity.single_day_products(reports["date_coverage"])
    return combine_single_rows(
        preaggregated_df.agg(sum_or_zero("line_count").alias("raw_lines")),
        line_stats_df.agg(
            sum_or_zero("line_count").alias("kept_lines"),
            sum_or_zero("undated_lines").alias("undated_lines"),
        ),
        integrity.cardinalities(line_stats_df),
        single_day_df.agg(F.count("*").alias("single_day_products")),
        volume.summarize_pareto(reports["pareto_curve"]).select("head_products"),
        class_distribution_df.agg(*series_count_exprs),
        seasonality.peak_month(reports["seasonality"]),
    )


def _load_line_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.aggregate_line_stats(stages.load_clean_lines(spark, data_dir))


def _load_product_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.aggregate_line_stats(
        stages.load_clean_lines(spark, data_dir), ["product_code"]
    )


def _load_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.compute_product_totals(_load_product_aggregates(spark, data_dir))
