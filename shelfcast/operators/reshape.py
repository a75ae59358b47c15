"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, try_divide
from pyspark.sql.types import DoubleType

from shelfcast.functions.numbers import finite_or_null

ALL = "all"


def unpivot(
    df: DataFrame, values: Mapping[str, Column], name_column: str, value_column: str
) -> DataFrame:
    """Unpivot ``values`` into one name/value row per non-null value, keeping all input columns."""
    pairs = [
        struct(lit(key).alias(name_column), values[key].alias(value_column))
        for key in values
    ]
    return df.select("*", inline(array(*pairs))).filter(col(value_column).isNotNull())


def explode_dimensions(df: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Explode rows into ``dimension``/``code`` pairs so that one groupBy covers all dimensions.

    The ``ALL`` dimension includes every row. Pre-aggregate large inputs, as this multiplies rows.
    """
    codes = {name: lit(ALL) if name == ALL else col(name) for name in dimensions}
    return unpivot(df, codes, "dimension", "code")


def add_missing_labels(
    report: DataFrame, column: str, labels: Iterable[str]
) -> DataFrame:
    """Return one report row per expected label, with nulls for labels that have no data."""
    expected = explode(lit(list(labels))).alias(column)
    return (
        report.sparkSession.range(1, numPartitions=1)
        .select(expected)
        .join(report, column, "left")
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_columns})


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over all rows, as a scalar subquery usable in any expression."""
    return df.agg(F.sum(column)).scalar()


def with_share(df: DataFrame, column: str, output_column: str = "share") -> DataFrame:
    """Add each row's fraction of the column's total."""
    return df.withColumn(output_column, try_divide(column, grand_total(df, column)))
