"""Read named Parquet tables from a data folder with their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from .. import schema
from .batches import read_landing


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``; known tables get their fixed schema.

    The landing table is spread over all cores when it has fewer splits.
    """
    if name == "batches":
        return read_landing(spark, table_path(data_dir, name))
    reader = spark.read
    fixed = schema.TABLE_SCHEMAS.get(name)
    if fixed is not None:
        reader = reader.schema(fixed)
    return reader.parquet(table_path(data_dir, name))
