"""Bucketed Parquet directories, and joins that avoid shuffling the bucketed side.

Spark only supports bucketing through its catalog. A directory is registered as an external table just
for the duration of a write or scan planning, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, substring_index
from pyspark.sql.types import StructType

from tenderlake.operators.joins import LookupTable, join_on
from tenderlake.session import configured

BUCKET = "_bucket"


def bucket_id_from_file_name() -> Column:
    """Extract the bucket ID from a row's source file name. Filtering on it prunes files."""
    file_stem = substring_index("_metadata.file_name", ".", 1)
    return substring_index(file_stem, "_", -1).cast("int")


def is_in_buckets(bucket_ids: Collection[int]) -> Column:
    """Test whether ``BUCKET`` is in ``bucket_ids``. Uses SQL so thousands of IDs take one JVM call."""
    return expr(
        f"{BUCKET} IN ({', '.join(map(str, sorted(bucket_ids)))})"
        if bucket_ids
        else "false"
    )


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tenderlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketLayout:
    key: str
    count: int

    def of_key(self) -> Column:
        return pmod(F.hash(self.key), lit(self.count))

    def deal(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket. Unlike a repartition, this splits partitions skewed by hot keys."""
        return df.hint("rebalance", self.count, self.key) if self.count > 1 else df

    def write(self, df: DataFrame, directory: str) -> None:
        """Write bucketed Parquet without a shuffle. Each task writes one file per bucket it holds."""
        spark = df.sparkSession
        bucketed_scan_conf = {
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
        }
        with _temp_external_table(spark) as table_name, configured(
            spark, bucketed_scan_conf
        ):
            writer = df.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(table_name, "parquet", path=directory)

    def scan(
        self, spark: SparkSession, path_glob: str, schema: StructType
    ) -> DataFrame:
        """Read all directories matching ``path_glob`` as a single bucketed relation."""
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) INTO {self.count} BUCKETS LOCATION :folders",
                {"folders": path_glob},
            )
            return spark.table(table_name)


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table's rows that share a physical layout, and therefore a join strategy.

    If ``is_even``, buckets are bounded in size and each task joins a whole bucket to the keys
    shuffled to it. Buckets skewed by hot keys (``crowded``) are read by many tasks, and only the keys
    in those buckets are broadcast. Slices without ``buckets`` use a regular join.
    """

    rows: DataFrame
    buckets: BucketLayout | None = None
    crowded: Collection[int] = ()

    @property
    def is_even(self) -> bool:
        return self.buckets is not None and not self.crowded

    def within(self, bucket_ids: Collection[int]) -> TableSlice:
        """Prune the slice to the given buckets, skipping the files of all others."""
        if self.buckets is None or len(bucket_ids) == self.buckets.count:
            return self
        return replace(self, rows=self.rows.where(is_in_buckets(bucket_ids)))

    def join(
        self, lookup: LookupTable, how: str, where: Column | None = None
    ) -> TableSlice:
        """Join like ``LookupTable.join``, for a lookup table whose join key is the bucket key."""
        if self.is_even and not lookup.is_small:
            hinted_df = lookup.table.hint("shuffle_hash")
            return replace(
                self, rows=join_on(self.rows, hinted_df, lookup.keys, how, where)
            )
        if self.crowded and not lookup.is_small:
            with_bucket_df = lookup.table.withColumn(BUCKET, self.buckets.of_key())
            lookup = LookupTable(
                with_bucket_df.where(is_in_buckets(self.crowded)).drop(BUCKET),
                lookup.keys,
            )
        return replace(self, rows=lookup.join(self.rows, how, where=where))
