"""Skew-resistant joins using broadcasting and key salting."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tenderlake.session import checkpoint, checkpoint_with_metrics, limit

# Per-row overhead of a broadcast table, in addition to its values.
_ROW_OVERHEAD_BYTES = 48
# Hot keys are hashed into this many slots, which bounds the broadcast size for any number of keys.
# A key that collides with a hot key is also salted, which only replicates its lookup table rows.
_NUM_HASH_SLOTS = 1 << 18


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value within a row, in bytes."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
            lit(0),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, (ArrayType, MapType, VariantType)):
        payload_bytes = octet_length(to_json(value))
    else:
        return lit(8)
    return zeroifnull(payload_bytes).cast("long") + 8


def _hash_slot(key: Column) -> Column:
    return pmod(xxhash64(key), lit(_NUM_HASH_SLOTS))


def estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``table`` in bytes."""
    row_bytes = sum(
        (_estimate_value_bytes(col(f"`{f.name}`"), f.dataType) for f in table.schema),
        lit(0),
    )
    return zeroifnull(F.sum(row_bytes + _ROW_OVERHEAD_BYTES))


def join_on(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, with ``where`` as an optional extra join condition."""
    if where is None:
        return df.join(table, list(keys), how)
    right_aliases = {key: f"_their_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    return df.join(
        table.withColumnsRenamed(right_aliases), [*key_conditions, where], how
    ).drop(*right_aliases.values())


class LookupTable:
    """The right side of a join, with few rows per key, checkpointed and measured once.

    A small table is broadcast to avoid a shuffle. Otherwise both sides are shuffled, and hot keys
    are salted to spread them over several tasks. With ``fans_out`` the table may have many rows
    per key, and hot keys are detected by their join output size. Extra aggregates passed as
    ``metrics`` are exposed in ``measured``. Passing the known ``size`` of a stored table skips
    the checkpoint and the metrics.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        fans_out: bool = False,
        size: int | None = None,
        **metrics: Column,
    ):
        self.keys, self.fans_out = list(keys), fans_out
        self.table, self.measured = table, {"size": size}
        if size is None:
            self.table, self.measured = checkpoint_with_metrics(
                table, size=estimate_table_bytes(table), **metrics
            )
        self.is_small = self.measured["size"] <= limit(
            table.sparkSession, "broadcastBytes"
        )

    def narrowed(
        self, table: DataFrame, keys: Sequence[str] | None = None
    ) -> LookupTable:
        """Return a lookup over a subset of this table, reusing its metrics as upper bounds."""
        lookup = copy.copy(self)
        lookup.table, lookup.keys = table, list(keys or self.keys)
        return lookup

    def join(
        self,
        df: DataFrame,
        how: str,
        *,
        unique: bool = False,
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` (left side) to the lookup table. Null keys never match.

        ``how`` is inner, left, left_semi or left_anti. Set ``unique`` if ``df`` has one row per
        key, to skip hot key detection. ``where`` is an extra join condition.
        """
        if self.is_small:
            joined = join_on(df, broadcast(self.table), self.keys, how, where)
        elif unique:
            joined = join_on(df, self.table, self.keys, how, where)
        else:
            joined = self._salted_join(df, how, where)
        added_columns = [name for name in joined.columns if name not in df.columns]
        return joined.select(*df.columns, *added_columns)

    def _salted_join(self, df: DataFrame, how: str, where: Column | None) -> DataFrame:
        rows_per_task = limit(df.sparkSession, "rowsPerTask")
        # Cast to the left side's key types: equal values only hash equally if their types match.
        key_fields = df.select(*self.keys).schema
        join_key = struct(
            *(col(f.name).try_cast(f.dataType).alias(f.name) for f in key_fields)
        )
        key_counts = (
            df.groupBy(join_key.alias("_hot")).count().withColumn("_load", col("count"))
        )
        if self.fans_out:
            right_counts = self.table.groupBy(join_key.alias("_hot")).agg(
                count("*").alias("_partners")
            )
            key_counts = key_counts.join(right_counts, "_hot").withColumn(
                "_load", expr("count * _partners")
            )
        hot_slots = checkpoint(
            key_counts.where(col("_load") > rows_per_task)
            .groupBy(_hash_slot(col("_hot")).alias("_slot"))
            .agg(
                F.max(least("count", ceil(col("_load") / rows_per_task))).alias(
                    "_shares"
                )
            )
        )

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            joined = side_df.join(
                broadcast(hot_slots), _hash_slot(join_key) == col("_slot"), "left"
            )
            return joined.withColumn("_shares", coalesce("_shares", lit(1))).drop(
                "_slot"
            )

        # The salt must be deterministic across task retries, so use a hash, not a random number.
        # Including the partition ID spreads out exact duplicate rows.
        hashable_columns = [
            name
            for name, dtype in df.dtypes
            if not ("variant" in dtype or "map<" in dtype)
        ]
        salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), "_shares")
        left = with_salt_count(df).withColumn("_salt", salt).drop("_shares")
        all_salts = explode(sequence(lit(0), col("_shares") - 1))
        right = (
            with_salt_count(self.table).withColumn("_salt", all_salts).drop("_shares")
        )
        return join_on(left, right, [*self.keys, "_salt"], how, where).drop("_salt")
