"""Test helpers for building input tables and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.operators.boosting import TreeParams
from shelfcast.schemas import INPUT_TABLES

# For tests of training data selection and model persistence, where accuracy does not matter.
FAST_TREE_SETTINGS = TreeParams(rounds=3)


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def month(index: int, year: int = 2015) -> date:
    """Return the first day of the month ``index`` months after January of ``year``."""
    return date(year + index // 12, index % 12 + 1, 1)


def make_series_lines(
    product, demands, warehouse="Whse_J", category="Category_001", year=2015
):
    """Build one order line per month, starting in January of ``year``; ``None`` skips a month."""
    return [
        (product, warehouse, category, month(index, year), str(demand))
        for index, demand in enumerate(demands)
        if demand is not None
    ]


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with an input table's schema from tuples or (partial) dicts."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final AQE plan once ``df`` is collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC."""
    columns = [column.to_pylist() for column in _normalize_table(table).columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows(table: DataFrame | pa.Table, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match ``expected`` in any order, comparing floats with a tolerance."""
    actual = to_sorted_tuples(table)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]}"
    for row, expected_row in zip(actual, expected):
        matches = all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"found {row}, expected {expected_row}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_sorted_tuples(expected))


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sort_key(row: tuple):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=100 * tolerance
        )
    return a == b
