"""Strict parsing of CSV with headers against a schema. No value is rounded, padded or inferred."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from shelfcast.functions import parsing
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.order_files import ACCEPTED, NULL_TEXT, SKIPPED
from shelfcast.schemas import ORDER_LINES, get_csv_header

_BYTE_ORDER_MARK = "\ufeff"

# Optional column that defaults to the record's position when a file omits it.
_POSITION = "row_no"


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its first line (lowest ``line_no``) as ``header``."""
    return lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header")
    )


def judge_records(
    lines: DataFrame, headers: DataFrame, schema: StructType
) -> DataFrame:
    """Parse each ``line_text`` using its file's header and add a validation status, ``verdict``.

    Columns are matched by name in any order; extra columns are ignored. Blank lines and headers are
    ``skipped``. A record is rejected for the first reason below that applies, or else ``accepted``:

    * ``header``: the file is missing a required column.
    * ``fields``: the quoting is malformed, or the field count differs from the header's.
    * ``date``, ``number``: a non-null value cannot be parsed exactly as its column's type.
    * ``quantity``: an order's quantity is neither an integer nor a cancellation.

    Empty fields are null, as is NA in non-string columns. Order systems also use both for missing
    strings. In other tables, string columns keep NA as a literal and read "" as an empty string.
    """
    is_orders = schema == ORDER_LINES
    line_text = col("line_text")
    column_positions = col("places")

    def extract_field(index: int) -> Column:
        field = get("record", column_positions[index])
        value = parsing.unquoted(field)
        keep_literal = isinstance(schema[index].dataType, StringType) and not is_orders
        return when(field != "" if keep_literal else ~value.isin("", NULL_TEXT), value)

    raw_cols = {
        f"{name}_text": extract_field(index) for index, name in enumerate(schema.names)
    }
    parsed_cols = {
        field.name: _parse_as_type(col(name), field.dataType)
        for name, field in zip(raw_cols, schema)
    }
    status = (
        when((line_text == "") | (_strip_bom(line_text) == col("header")), SKIPPED)
        .when(~col("is_complete"), "header")
        .when(~array_size("record").eqNullSafe(col("width")), "fields")
    )
    for name, field in zip(raw_cols, schema):
        if not isinstance(field.dataType, StringType):
            reason = "number" if isinstance(field.dataType, NumericType) else "date"
            status = status.when(isnotnull(name) & isnull(field.name), reason)
    if is_orders:
        status = status.when(parsing.is_malformed(col("order_demand")), "quantity")
    if _POSITION in parsed_cols:
        has_row_no = column_positions[schema.names.index(_POSITION)] >= 0
        default_row_no = monotonically_increasing_id()
        parsed_cols[_POSITION] = when(has_row_no, parsed_cols[_POSITION]).otherwise(
            default_row_no
        )

    return (
        Lookup(_resolve_column_positions(headers, schema), ["file_name"])
        .join(lines)
        .withColumn("record", parsing.split_csv_fields(line_text))
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .select(
            *lines.columns, *schema.names, status.otherwise(ACCEPTED).alias("verdict")
        )
    )


def _resolve_column_positions(headers: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's field count and the index of each schema column (-1 if missing)."""
    header = _strip_bom(col("header"))
    positions = {
        name: (array_position("headings", get_csv_header(name)) - 1).cast("int")
        for name in schema.names
    }
    required_positions = array(
        *(position for name, position in positions.items() if name != _POSITION)
    )
    header_names = transform(parsing.split_csv_fields(header), parsing.unquoted)
    return headers.withColumn("headings", header_names).select(
        "file_name",
        header.alias("header"),
        array_size("headings").alias("width"),
        array(*positions.values()).alias("places"),
        coalesce(array_min(required_positions) >= 0, lit(False)).alias("is_complete"),
    )


def _strip_bom(text: Column) -> Column:
    return ltrim(text, lit(_BYTE_ORDER_MARK))


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parsing.parse_exported_date(text)
    if isinstance(data_type, IntegralType):
        return parsing.parse_whole_number(text).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return parsing.parse_number(text)
    return parsing.parse_exported_time(text)
