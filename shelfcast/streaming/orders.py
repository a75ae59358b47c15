"""Monthly demand and series features from a live stream of order lines.

State lives in the persisted tables. Each micro-batch is aggregated map-side before it is shuffled
and merged, so a series with many order lines does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.cleaning import malformed_lines, monthly_net_units
from shelfcast.runtime import run_concurrently
from shelfcast.schemas import ORDER_LINES
from shelfcast.sources.folders import Folder, resolve_output_folder
from shelfcast.sources.tables import AppendTable
from shelfcast.stores.demand import DEFAULT_BUCKETS, FeatureStore, live_monthly_demand
from shelfcast.streaming.feeds import (
    DEFAULT_PACE,
    Pace,
    batch_writer,
    catch_up,
    stream_input,
)


def live_series_features(out: Folder, buckets: int = DEFAULT_BUCKETS) -> FeatureStore:
    """Return the feature store maintained by the order stream."""
    return FeatureStore(out / "live_series_features", buckets)


def get_quarantine_table(out: Folder) -> AppendTable:
    """Return the table of streamed order lines with unparseable quantities."""
    return AppendTable(out / "live_malformed_lines", ORDER_LINES)


def build_monthly_demand_writer(
    order_lines_df: DataFrame, out: Folder
) -> DataStreamWriter:
    """Build a writer that merges order lines into monthly demand and quarantines malformed ones."""
    monthly_store = live_monthly_demand(out.held())
    quarantine_table = get_quarantine_table(out.held())

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            out.spark,
            [
                lambda: monthly_store.merge(monthly_net_units(batch_df), batch_label),
                lambda: quarantine_table.append(malformed_lines(batch_df), batch_label),
            ],
        )

    return batch_writer(order_lines_df, out, "monthly_demand", process_batch)


def build_series_features_writer(
    order_lines_df: DataFrame, out: Folder, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Build a writer that recomputes lag and rolling features for the series in each batch."""
    feature_store = live_series_features(out.held(), buckets)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        feature_store.merge(monthly_net_units(batch_df), batch_label)

    return batch_writer(order_lines_df, out, "series_features", process_batch)


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_PACE,
) -> DataFrame:
    """Update the monthly demand table from the order stream and return it."""
    out = resolve_output_folder(spark, out_dir)
    catch_up(
        build_monthly_demand_writer(
            stream_input(data_dir, "order_lines", out, pace), out
        )
    )
    return live_monthly_demand(out).read()


def stream_series_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_PACE,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update each series' lag and rolling features from the order stream and return them."""
    out = resolve_output_folder(spark, out_dir)
    order_lines_df = stream_input(data_dir, "order_lines", out, pace)
    catch_up(build_series_features_writer(order_lines_df, out, buckets))
    return live_series_features(out).read()
