"""Deduplication and upserts by business key. Keys are compared exactly.

Deduplication uses aggregation rather than window functions, so that hot keys benefit from map-side
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tenderlake.operators.joins import LookupTable
from tenderlake.schemas import DOC_ID, KEY


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    non_key_values = struct(*[f"`{name}`" for name in df.columns if name not in keys])
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    return (
        df.groupBy(*keys)
        .agg(agg_func(non_key_values, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. All columns are shuffled, so prune first."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(df, keys, order_by, min_by)


def latest_notices(stored: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the key, ``doc_id`` and ``columns`` of the latest copy of each notice with a key.

    All columns are returned if ``columns`` is empty.
    """
    keyed = stored.where(isnotnull(KEY))
    projected = keyed.select(KEY, DOC_ID, *columns) if columns else keyed
    return latest_per_key(projected, [KEY], [DOC_ID])


def find_duplicate_keys(documents: DataFrame, key: str = KEY) -> DataFrame:
    """Return each duplicate key with its document count, batch count and ``doc_id`` range."""
    return (
        documents.where(isnotnull(key))
        .groupBy(key)
        .agg(
            count(lit(1)).alias("n_copies"),
            count_distinct("batch_id").alias("n_batches"),
            F.min(DOC_ID).alias("first_doc_id"),
            F.max(DOC_ID).alias("last_doc_id"),
        )
        .where(col("n_copies") > 1)
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ValueError if ``df`` contains duplicate keys."""
    duplicates = df.groupBy(*keys).count().where(col("count") > 1).take(1)
    if duplicates:
        raise ValueError(f"{list(keys)} is not unique: {duplicates[0].asDict()}")


def count_inserted(documents: DataFrame, key: str = KEY) -> DataFrame:
    """Count inserted documents per batch, broken down into new, duplicate and null keys."""
    batch_counts = documents.groupBy("batch_id").agg(
        F.min("ingested_at").alias("loaded_at"),
        count(lit(1)).alias("n_inserted"),
        count(key).alias("n_keyed"),
    )
    new_key_counts = (
        documents.where(isnotnull(key))
        .groupBy(key)
        .agg(min_by("batch_id", DOC_ID).alias("batch_id"))
        .groupBy("batch_id")
        .count()
    )
    n_new = coalesce("count", lit(0))
    return batch_counts.join(new_key_counts, "batch_id", "left").select(
        "batch_id",
        "loaded_at",
        "n_inserted",
        n_new.alias("n_new"),
        (col("n_keyed") - n_new).alias("n_repeated"),
        (col("n_inserted") - col("n_keyed")).alias("n_no_key"),
    )


def split_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    replaced_agg: Column,
    *,
    unique: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split an upsert into the unchanged stored rows and the incoming rows to write.

    ``incoming`` must have one row per key. Each row gets a ``replaced`` column: ``replaced_agg``
    over the stored rows with the same key, or null if there are none. The aggregate itself must
    never be null. Unchanged rows are not shuffled as long as the incoming keys can be broadcast.
    Set ``unique`` if ``stored`` has one row per key.
    """
    incoming_keys = LookupTable(incoming.select(*keys), keys)
    matched = incoming_keys.join(stored, "left_semi", unique=unique)
    replaced_by_key = matched.groupBy(*keys).agg(replaced_agg.alias("replaced"))
    unchanged = incoming_keys.join(stored, "left_anti", unique=unique)
    return unchanged, incoming.join(replaced_by_key, list(keys), "left")


def upsert_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, setting ``action`` to kept, updated or inserted.

    For each key, the last incoming row by ``order_by`` fully replaces all stored rows. Incoming
    rows with a null key are dropped, so the upsert is idempotent apart from ``action``.
    """
    latest_incoming = latest_per_key(incoming.dropna(subset=list(keys)), keys, order_by)
    unchanged, upserted = split_upsert(stored, latest_incoming, keys, count(lit(1)))
    action = when(isnull("replaced"), "inserted").otherwise("updated")
    columns = [name for name in stored.columns if name != "action"]
    return unchanged.select(*columns, lit("kept").alias("action")).unionByName(
        upserted.select(*columns, action.alias("action"))
    )
