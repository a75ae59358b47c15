"""Strict parsers for quantities, dates and timestamps in string columns.

Spark's casts accept more than the feeds allow (tabs, partial dates, zone suffixes), so a regex
validates the format first and the cast only rejects out-of-range values. These parsers never raise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    translate,
    when,
)
from pyspark.sql.types import TimestampType

_QUANTITY = r"\A *[+-]?[0-9]{1,18} *\z"
_ORDER_DATE = r"\A(?!0000)[0-9]{4}(/[0-9]{1,2}/[0-9]{1,2}|-[0-9]{2}-[0-9]{2})\z"
_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
_ZONED_TIME = _ISO_TIME.replace(r"\z", r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
_WHOLE_NUMBER = r"\A *([+-]?[0-9]+)(\.0*)? *\z"
_NUMBER = (
    r"(?i)\A *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *\z"
)

# A field is unquoted or quoted. Possessive quantifiers keep matching linear on very long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def is_quantity(text: Column) -> Column:
    """Check whether the text is an integer of up to 18 digits, with optional sign and padding."""
    return text.isNotNull() & text.rlike(_QUANTITY)


def is_cancellation(text: Column) -> Column:
    """Check whether the text marks a cancelled order, e.g. ``(300)``."""
    return text.isNotNull() & text.contains("(")


def is_malformed(text: Column) -> Column:
    """Check whether the text is neither a quantity nor a cancellation. Null is malformed."""
    return ~(is_quantity(text) | is_cancellation(text))


def parse_order_date(text: Column) -> Column:
    """Parse a date formatted like ``2017/2/9`` or ``2017-02-09``. Return null if invalid."""
    return when(text.rlike(_ORDER_DATE), translate(text, "/", "-").try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone as UTC. Return null if invalid."""
    return when(text.rlike(_ISO_TIME), concat(text, lit("Z")).try_cast(TimestampType()))


def parse_exported_time(text: Column) -> Column:
    """Parse a space- or T-separated ISO timestamp, defaulting to UTC. Return null if invalid."""
    iso_text = translate(text, " ", "T")
    zoned_timestamp = when(
        iso_text.rlike(_ZONED_TIME), iso_text.try_cast(TimestampType())
    )
    return coalesce(parse_utc_time(iso_text), zoned_timestamp)


def parse_exported_date(text: Column) -> Column:
    """Parse an order date or the date part of a valid timestamp like ``2017-02-09 00:00:00``.

    Return null if invalid.
    """
    is_timestamp = parse_utc_time(translate(text, " ", "T")).isNotNull()
    return coalesce(
        parse_order_date(text), when(is_timestamp, text.substr(1, 10).try_cast("date"))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer like ``12``, or ``12.0`` as other tools export it in columns with nulls."""
    return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("long")


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or infinity. Return null if invalid."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def split_csv_fields(text: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if the quoting is malformed.

    ``from_csv`` is too permissive for validation: it pads short records, repairs stray quotes and
    drops some characters from quoted fields.
    """
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_CSV_FIELD}),"))
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_CSV_RECORD), raw_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed CSV field and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
