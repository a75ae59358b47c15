"""Jobs that import CSV files as typed tables and export the active release as CSV."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shelfcast.operators.csv_records import extract_headers, judge_records
from shelfcast.operators.order_files import (
    ACCEPTED,
    SKIPPED,
    is_rejected,
    with_rejected_text,
)
from shelfcast.operators.planning import release_contents
from shelfcast.runtime import checkpoint, run_concurrently
from shelfcast.schemas import INPUT_TABLES, ORDER_LINES
from shelfcast.sources.csv_files import read_headers, read_lines, write_csv_table
from shelfcast.sources.folders import CommitLog, Folder, resolve_output_folder
from shelfcast.sources.inputs import read_input
from shelfcast.sources.tables import publish, read_published
from shelfcast.stores.orders import OrderStore
from shelfcast.stores.releases import Releases


def imported_history(out: Folder) -> OrderStore:
    """Return the store for imported order history and its quarantined records."""
    return OrderStore(out, "imported_history")


def import_order_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import order history from an external system's CSV export and return the orders.

    Reads the ``order_history`` directory if it exists, falling back to the ``order_history_csv``
    table, which has one row per raw line. Each file is parsed using its own header, and large files
    are split across tasks. Records that cannot be parsed exactly are quarantined with a reason, and
    the ``history_audit`` table accounts for every line. Previously loaded files are skipped.
    """
    out = resolve_output_folder(spark, out_dir)
    history_folder = Folder(spark, data_dir) / "order_history"
    if history_folder.exists():
        lines = read_lines(spark, history_folder.path)
        headers = read_headers(spark, history_folder.path)
    else:
        lines = read_input(spark, data_dir, "order_history_csv")
        lines = lines.withColumnRenamed("line_id", "line_no")
        headers = extract_headers(lines)
    store = imported_history(out)
    store.load(lines, partial(judge_records, headers=headers, schema=ORDER_LINES))
    publish(store.audit(), out / "history_audit")
    return store.orders()


def import_csv_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Convert each ``<input table>.csv`` to Parquet so that any job can use ``out_dir`` as input.

    Returns accepted, rejected and skipped line counts per table. The ``judged_records/<name>``
    table stores each line's validation status and the raw text of rejected lines. Previously
    imported tables are left unchanged. Set ``multi_line`` if quoted fields can contain line breaks;
    each file is then read by a single task. Order lines are always read line by line.
    """
    source = Folder(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    typed_tables = [
        name for name, schema in INPUT_TABLES.items() if "line_text" not in schema.names
    ]
    table_names = [name for name in typed_tables if f"{name}.csv" in source.names()]
    if not table_names:
        raise FileNotFoundError(f"{data_dir} has no CSV file named for an input table.")

    def import_table(name: str) -> DataFrame:
        audit_folder = out / "judged_records" / name
        if f"{name}.parquet" not in out.names():
            validated = _read_and_validate_csv(
                source, name, multi_line and name != "order_lines"
            )
            published = publish(with_rejected_text(validated), audit_folder)
            with out.staged(f"{name}.parquet") as staging_folder:
                _select_accepted_rows(published, name).write.parquet(
                    staging_folder.path
                )
        return read_published(spark, audit_folder.path).agg(
            lit(name).alias("table_name"),
            count_if(col("verdict") == ACCEPTED).alias(ACCEPTED),
            count_if(is_rejected()).alias("rejected"),
            count_if(col("verdict") == SKIPPED).alias(SKIPPED),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(import_table, name) for name in table_names]),
    )


def export_serving_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the active release as CSV and return its rows as read back from those files.

    Includes the planners' ``manual_forecasts`` if present in ``data_dir``. The round trip is
    lossless: null, the empty string and "NA" remain distinct, and numbers keep full precision.
    """
    out = resolve_output_folder(spark, out_dir)
    tables = Releases(out).current(data_dir).tables()
    export_log = CommitLog(out / "serving_csv")
    if "manual_forecasts.parquet" in Folder(spark, data_dir).names():
        tables["manual_forecasts"] = read_input(spark, data_dir, "manual_forecasts")

    def write_and_verify(folder: Folder, name: str) -> DataFrame:
        write_csv_table(tables[name], (folder / f"{name}.csv").path, name)
        validated = checkpoint(_read_and_validate_csv(folder, name, multi_line=True))
        if rejected_row := validated.filter(is_rejected()).head():
            raise ValueError(
                f"A row of {name} does not read back: {rejected_row.line_text!r}"
            )
        return _select_accepted_rows(validated, name)

    with export_log.begin("export") as export:
        tasks = [partial(write_and_verify, export.folder, name) for name in tables]
        exported_tables = dict(zip(tables, run_concurrently(spark, tasks)))
    return release_contents(exported_tables)


def _read_and_validate_csv(folder: Folder, name: str, multi_line: bool) -> DataFrame:
    spark = folder.spark
    path = (folder / f"{name}.csv").path
    lines = read_lines(spark, path, multi_line)
    return judge_records(lines, read_headers(spark, path), INPUT_TABLES[name])


def _select_accepted_rows(validated: DataFrame, name: str) -> DataFrame:
    return validated.filter(col("verdict") == ACCEPTED).select(INPUT_TABLES[name].names)
