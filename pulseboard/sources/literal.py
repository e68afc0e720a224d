"""Small literal tables built from JVM expressions.

``spark.createDataFrame`` on Python rows plans a Python-backed scan and starts
Python workers; a literal array exploded on a one-row range stays in the JVM.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_df(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in ``schema`` order) with exactly ``schema``."""
    if not rows:
        return empty_df(spark, schema)
    structs = [
        F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def empty_df(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
