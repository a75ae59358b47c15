"""Streaming monitoring of the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.monitoring import (
    with_month_label,
    monthly_signals,
    normalise_log,
)
from shelfcast.schemas import MONITOR, PREDICTION_LOG
from shelfcast.sources.folders import Folder, resolve_output_folder
from shelfcast.sources.tables import SnapshotTable
from shelfcast.stores.prediction_log import PredictionLog
from shelfcast.streaming.feeds import (
    DEFAULT_PACE,
    Pace,
    batch_writer,
    catch_up,
    stream_folder,
    stream_input,
)


def get_monitor_table(out: Folder) -> SnapshotTable:
    """Return the table of monthly prediction counts, error and drift as of the latest batch."""
    return SnapshotTable(out / "live_monitor", MONITOR)


def build_monitor_writer(log_df: DataFrame, out: Folder) -> DataStreamWriter:
    """Build a writer that replaces the monitor table after each micro-batch.

    The state is one row per month, so a low ``spark.sql.shuffle.partitions`` suits this stream.
    """
    metrics_df = with_month_label(monthly_signals(normalise_log(log_df)))
    table = get_monitor_table(out.held())
    writer = batch_writer(
        metrics_df, out, "monitor", lambda batch_df, _: table.write(batch_df)
    )
    return writer.outputMode("complete")


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_PACE,
) -> DataFrame:
    """Stream the prediction log and return updated monthly prediction counts, error and drift."""
    out = resolve_output_folder(spark, out_dir)
    log_folder = PredictionLog(Folder(spark, data_dir)).folder
    if log_folder.exists():
        log_df = stream_folder(log_folder, PREDICTION_LOG, pace)
    else:
        log_df = stream_input(data_dir, "prediction_log", out, pace)
    catch_up(build_monitor_writer(log_df, out))
    return get_monitor_table(out).read()
