"""Read the input tables with their declared schemas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.sources import storage
from tenderlake.sources.table import Table

# Compressed bytes per core below which an input is repartitioned, and the target bytes per task.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_BYTES_PER_TASK = 256 << 10


def read_collection(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all rows of the ``Table`` or plain Parquet at ``path``. Raises if it does not exist."""
    table = Table(spark, path)
    if table.latest():
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table for expensive per-row work, such as parsing JSON.

    Spark splits its input by compressed size, which leaves most cores idle on a small table of
    JSON. Only small tables are repartitioned; large ones are read without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = storage.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, math.ceil(size_bytes / _BYTES_PER_TASK))
    if n_partitions < 2 or size_bytes > n_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(n_partitions, df.columns[0])
