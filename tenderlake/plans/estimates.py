"""Approximate aggregations using fixed-size sketches that are built map-side and then merged."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators.key_summary import (
    add_to_bloom_filter,
    build_bloom_filter,
    with_maybe_stored,
)
from tenderlake.operators.keyed import latest_notices
from tenderlake.operators.payloads import select_accepted, unwrap_envelope
from tenderlake.schemas import CNPJ, KEY, MODALITY, STATE, VALUE
from tenderlake.session import checkpoint
from tenderlake.sources.table import Table

# 2^14 registers give a standard error below 1%.
_HLL_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Pre-merge sketches in this many groups so that no single task merges the output of all map tasks.
_MERGE_GROUPS = 64


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")


def distinct_counts(stored_df: DataFrame) -> DataFrame:
    """Count documents and estimate distinct keys and agencies, per state and overall."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS)

    def build_rollup_columns(level: str) -> list[Column]:
        return [
            lit(level).alias("level"),
            zeroifnull(F.sum("n_docs")).alias("n_docs"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("approx_notices"),
            hll_sketch_estimate(hll_union_agg("agencies")).alias("approx_agencies"),
        ]

    sketches_df = checkpoint(
        stored_df.select(col(STATE).alias("uf"), KEY, CNPJ, _merge_group())
        .groupBy("uf", "merge_group")
        .agg(
            count(lit(1)).alias("n_docs"),
            build_hll_sketch(KEY).alias("keys"),
            build_hll_sketch("cnpj").alias("agencies"),
        )
    )
    per_state_df = sketches_df.groupBy("uf").agg(*build_rollup_columns("state"))
    return per_state_df.unionByName(
        sketches_df.agg(*build_rollup_columns("all")), allowMissingColumns=True
    ).select("level", "uf", "n_docs", "approx_notices", "approx_agencies")


def value_quantiles(stored_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the latest notice values per modality."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(VALUE, list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        latest_notices(stored_df, MODALITY, VALUE)
        .where(isnotnull(VALUE))
        .groupBy(MODALITY)
        .agg(count(lit(1)).alias("n_values"), estimates.alias("estimates"))
        .select(
            MODALITY,
            "n_values",
            *[get("estimates", i).alias(name) for i, name in enumerate(quantiles)],
        )
    )


def frequent_agencies(stored_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every agency with at least ``min_share`` of the documents (heavy hitters).

    Agencies with less than half that share are never returned. The count error is at most
    ``min_share / 5`` of the total number of documents.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"share must be between 0.001 and 1, got {min_share}")
    max_items_tracked = math.ceil(30 / min_share)
    top_k = expr(f"approx_top_k(cnpj, {max_items_tracked}, {max_items_tracked})")
    # Sum the top-k lists of the merge groups manually, because Spark's function for combining these
    # sketches fails on an empty partition.
    return (
        stored_df.select(CNPJ, _merge_group())
        .where(isnotnull("cnpj"))
        .groupBy("merge_group")
        .agg(top_k.alias("leaders"), count("cnpj").alias("n"))
        .agg(
            flatten(collect_list("leaders")).alias("leaders"),
            F.sum("n").alias("n_total"),
        )
        .select(inline("leaders"), "n_total")
        .groupBy(col("item").alias("cnpj"))
        .agg(F.sum("count").alias("approx_docs"), F.max("n_total").alias("n_total"))
        .where(col("approx_docs") >= col("n_total") * (min_share * 0.75))
    )


def save_bloom_filter(
    stored_df: DataFrame, bloom_table: Table, headroom: float = 1.25
) -> int:
    """Save a Bloom filter of the stored keys for later loads, with spare capacity for growth."""
    capacity = math.ceil(stored_df.count() * headroom)
    return bloom_table.replace(
        build_bloom_filter(stored_df.where(isnotnull(KEY)), [KEY], capacity)
    )


def _landed_keys(pages_df: DataFrame) -> DataFrame:
    key = J.get_nested_field("record", KEY, schemas.STRING).alias(KEY)
    return select_accepted(unwrap_envelope(pages_df)).select(key).dropna()


def extend_bloom_filter(pages_df: DataFrame, bloom_table: Table) -> int:
    """Add the keys of loaded pages to the Bloom filter without rescanning the collection."""
    return bloom_table.replace(
        add_to_bloom_filter(bloom_table.read(), _landed_keys(pages_df), [KEY])
    )


def prescreen_keys(pages_df: DataFrame, bloom_table: Table) -> DataFrame:
    """Return each landed key with its record count and whether it may already be stored."""
    key_counts_df = (
        _landed_keys(pages_df).groupBy(KEY).agg(count(lit(1)).alias("n_records"))
    )
    return with_maybe_stored(key_counts_df, [KEY], bloom_table.read())
