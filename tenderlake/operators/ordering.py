"""Skew-resistant row numbers, running totals and lag/lead for groups of any size.

A regular window processes a whole group in one task. Here the rows are first range-partitioned into
evenly sized slices, so that a large group spans many tasks. Window functions run within each slice,
and a small amount of state is then carried across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tenderlake.session import checkpoint, checkpoint_with_metrics

# Up to this rank, Spark pushes the per-group limit down to the map tasks, before the shuffle.
MAX_PUSHED_RANK = 1000
# Up to this position, merging each task's top rows is cheaper than a global sort.
_MAX_MERGED_ROWS = 10_000
# A monotonically increasing ID is the partition ID followed by this many bits of row index.
_ROW_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` should have no ties."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint(ordered.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return indexed.withColumn(
        output_col,
        partition_offset + col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1),
    )


def rows_between(
    df: DataFrame,
    order_by: Sequence[Column | str],
    first: int,
    last: int,
    output_col: str,
) -> DataFrame:
    """Return rows ``first`` to ``last`` inclusive, with their row number in ``output_col``."""
    if last > _MAX_MERGED_ROWS:
        return with_global_row_number(df, order_by, output_col).where(
            col(output_col).between(first, last)
        )
    top_rows = df.orderBy(*order_by).limit(last)
    row_number = F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return top_rows.withColumn(output_col, row_number.cast("long")).where(
        col(output_col) >= first
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``output_col``.

    Up to ``MAX_PUSHED_RANK``, each map task shuffles at most ``n`` rows per group. For larger
    ``n``, rows are ranked with ``with_window_columns``.
    """
    if n < 1:
        raise ValueError(f"n must be positive, got {n}")
    if n <= MAX_PUSHED_RANK:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, rank).where(col(output_col) <= n)
    grouped = df.withColumn("_group", struct(*keys))
    ranked = with_window_columns(
        grouped, ["_group"], order_by, running={output_col: lit(1)}
    ).drop("_group")
    return ranked.where(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    running: dict[str, Column] | None = None,
    total: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    following: dict[str, Column] | None = None,
    latest: dict[str, Column] | None = None,
    peak: dict[str, Column] | None = None,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys``. Null is treated as a regular key.

    ``order_by`` should have no ties. Each keyword argument maps output column names to input
    expressions. ``running`` is the cumulative sum including the current row, ``total`` is the group
    sum, and ``peak`` is the maximum cumulative sum before the current row, floored at 0. The rest
    require an ascending order: ``previous`` and ``following`` are lag and lead, and ``latest`` is
    the last non-null value before the current row.
    """
    running, total, previous, following, latest, peak = (
        x or {} for x in (running, total, previous, following, latest, peak)
    )
    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced, metrics = checkpoint_with_metrics(
        partitioned.withColumn("_slice", spark_partition_id()),
        last_slice=F.max("_slice"),
    )

    slice_window = Window.partitionBy("_slice", *keys)
    ordered_slice_window = slice_window.orderBy(*order_by)
    group_window = Window.partitionBy(*keys)
    ordered_group_window = group_window.orderBy("_slice")
    preceding_rows = ordered_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = ordered_group_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = ordered_slice_window.rowsBetween(Window.unboundedPreceding, 0)
    sort_key = struct(*order_by)

    # For each output column, build its per-slice aggregate, cross-slice carry and final expression.
    slice_aggs = []
    offsets = {}
    carry_columns = []
    results = {}
    for name, amount in running.items():
        slice_aggs.append(F.sum(amount).alias(name))
        carry_columns.append(F.sum(name).over(preceding_slices).alias(name))
        results[name] = F.sum(amount).over(cumulative_window) + zeroifnull(
            col("_carried")[name]
        )
    for name, amount in peak.items():
        sliced = sliced.withColumn(
            f"{name}_level", F.sum(amount).over(cumulative_window)
        )
        slice_aggs += [
            F.sum(amount).alias(f"{name}_sum"),
            F.max(f"{name}_level").alias(name),
        ]
        offsets[f"{name}_start"] = zeroifnull(
            F.sum(f"{name}_sum").over(preceding_slices)
        )
        preceding_peak = F.max(col(f"{name}_start") + col(name)).over(preceding_slices)
        carry_columns += [col(f"{name}_start"), preceding_peak.alias(name)]
        local_value = F.max(f"{name}_level").over(preceding_rows)
        adjusted_peak = local_value + zeroifnull(col("_carried")[f"{name}_start"])
        results[name] = greatest(adjusted_peak, col("_carried")[name], lit(0))
    for name, value in latest.items():
        slice_aggs.append(max_by(value, when(value.isNotNull(), sort_key)).alias(name))
        carry_columns.append(
            F.last(name, ignorenulls=True).over(preceding_slices).alias(name)
        )
        local_value = F.last(value, ignorenulls=True).over(preceding_rows)
        results[name] = coalesce(local_value, col("_carried")[name])
    for name, amount in total.items():
        slice_aggs.append(F.sum(amount).alias(name))
        carry_columns.append(F.sum(name).over(group_window).alias(name))
        results[name] = coalesce(
            col("_carried")[name], F.sum(amount).over(slice_window)
        )
    for expressions, boundary_agg, shift_func in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, value in expressions.items():
            wrapped = struct(value.alias("value"))
            slice_aggs.append(boundary_agg(wrapped, sort_key).alias(name))
            carry_columns.append(
                shift_func(name).over(ordered_group_window).alias(name)
            )
            shifted = coalesce(
                shift_func(wrapped).over(ordered_slice_window), col("_carried")[name]
            )
            results[name] = shifted["value"]

    # Each slice boundary splits at most one group, so this has at most two rows per slice.
    join_key = struct("_slice", *keys)
    split_groups = (
        sliced.groupBy("_slice", *keys)
        .agg(*slice_aggs)
        .withColumns(offsets)
        .select(
            join_key.alias("_piece"),
            struct(*carry_columns).alias("_carried"),
            count(lit(1)).over(group_window).alias("_pieces"),
        )
        .where(col("_pieces") > 1)
    )
    if not metrics["last_slice"]:
        # A single slice has no boundaries; limit(0) lets the optimizer eliminate the join.
        split_groups = split_groups.limit(0)
    joined = sliced.join(broadcast(split_groups), join_key == col("_piece"), "left")
    return joined.select(
        *df.columns, *[column.alias(name) for name, column in results.items()]
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute exact per-group percentiles of a non-null column without buffering whole groups.

    ``percentiles`` maps each output column to a percentage p. Uses the nearest-rank method: the
    value at rank ceil(p * n / 100) among the group's n values.
    """
    value_counts = df.groupBy(*keys, value_col).count()
    n = col("count")
    ranked = with_window_columns(
        value_counts, keys, [value_col], running={"_rank": n}, total={"_size": n}
    )
    rank_conditions = {
        name: col("_rank") * 100 >= col("_size") * percent
        for name, percent in percentiles.items()
    }
    return ranked.groupBy(*keys).agg(
        *[
            F.min(when(condition, col(value_col))).alias(name)
            for name, condition in rank_conditions.items()
        ]
    )
