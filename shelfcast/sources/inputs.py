"""Input tables, stored as Parquet files or folders named ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import INPUT_TABLES


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its explicit schema, avoiding inference from Parquet footers."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )
