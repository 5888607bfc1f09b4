"""Key-based reads and writes whose cost scales with the size of the change, not the table.

Rows are bucketed by key. A change set is joined to the matching buckets without shuffling them,
then appends its new rows along with tombstones for the rows it deletes. The table is compacted once
the accumulated changes exceed its size.

Pre-existing data is not bucketed. It is left in place while changes are small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, row_number, zeroifnull
from pyspark.sql.types import StructType

from tenderlake.operators.joins import LookupTable, estimate_table_bytes
from tenderlake.operators.ordering import top_per_group
from tenderlake.session import (
    checkpoint,
    checkpoint_with_metrics,
    limit,
    run_concurrently,
)
from tenderlake.sources.buckets import (
    BUCKET,
    BucketLayout,
    TableSlice,
    bucket_id_from_file_name,
)
from tenderlake.sources.table import (
    KEYLESS_RETIRED,
    RETIRED,
    ROWS,
    PendingVersion,
    Table,
    WriteConflict,
)

# Metadata keys for the row count at the last full rewrite, and the rows added or deleted since.
_SETTLED = "settled_rows"
_CHANGED = "changed_rows"
_MIN_ROWS_PER_TASK = 25_000


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


class KeyedTable:
    """A job's snapshot of ``table``, pinned to the current version.

    All reads use that version, and the commit fails if another job has committed first. Given a
    ``schema``, a table that was never written reads as empty. ``order_col`` orders the rows of a
    key when keys are not unique. Every version records the high-water mark of each column in
    ``counter_cols``. ``derive_columns`` adds the hidden columns that are stored with the rows.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        schema: StructType | None = None,
        order_col: str | None = None,
        counter_cols: Sequence[str] = (),
        derive_columns: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.table = table.pinned()
        self.key = key
        self.schema = schema
        self.order = order_col
        self.counters = list(counter_cols)
        self.derive = derive_columns
        self._rows_per_bucket = limit(table.spark, "rowsPerTask")
        self._scanned: dict[str, int] | None = None

    @property
    def buckets(self) -> BucketLayout | None:
        """The bucket layout of the oldest live rows, which later writes reuse."""
        live = [] if self.table.reads_initial() else self.table.live_rows()
        return live[0][0].buckets if live else None

    @property
    def marks(self) -> dict[str, int]:
        """The row count and counter values. Scans the table only if no version recorded them."""
        recorded = self.table.marks()
        if ROWS in recorded:
            return recorded
        if self._scanned is None:
            max_exprs = [F.max(name).alias(name) for name in self.counters]
            stats = self.read().agg(count(lit(1)).alias(ROWS), *max_exprs).collect()[0]
            counters = {
                name: max(stats[name] or 0, recorded.get(name, 0))
                for name in self.counters
            }
            self._scanned = counters | {
                ROWS: stats[ROWS],
                _SETTLED: stats[ROWS],
                _CHANGED: 0,
            }
        return self._scanned

    @property
    def is_due_to_fold(self) -> bool:
        """Whether enough changes have accumulated to amortize the cost of compaction."""
        return self.marks[_CHANGED] > max(self.marks[_SETTLED], self._rows_per_bucket)

    def read(self, hidden: bool = False) -> DataFrame:
        """Read the current rows. Spark prunes to one bucket when filtering on a single key."""
        if not hidden:
            return self.table.read(self.schema)
        return _union(
            self.derive(s.rows.drop(BUCKET)) for s in self._shares(hidden=True)
        )

    def keyed(self, table: DataFrame, **metrics: Column) -> LookupTable:
        """Materialize a DataFrame with the key column for joining, and collect its bucket ids."""
        if self.buckets:
            metrics[BUCKET] = collect_set(self.buckets.of_key())
        return LookupTable(table, [self.key], **metrics)

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in the single-column ``keys_df``."""
        if not self.buckets:
            return self.read()
        matched_slices = self._joined(
            self.keyed(keys_df.toDF(self.key).distinct()), "left_semi"
        )
        return _union(s.rows for s in matched_slices)

    def earliest(self, limits_df: DataFrame, *columns: Column | str) -> DataFrame:
        """Return key, order and ``columns`` of at least the first ``n`` rows per ``(key, n)``."""
        if not self.buckets:
            return self.read().select(self.key, self.order, *columns)
        lookup = self.keyed(limits_df.toDF(self.key, "_wanted"), most=F.max("_wanted"))
        key_window = Window.partitionBy(self.key).orderBy(self.order)

        def take_first_per_key(table_slice: TableSlice) -> DataFrame:
            rows = table_slice.rows.select(self.key, self.order, *columns, "_wanted")
            if table_slice.is_even:
                rows = rows.withColumn("_copy", row_number().over(key_window))
            else:
                max_limit = lookup.measured["most"] or 1
                rows = top_per_group(rows, [self.key], [self.order], max_limit, "_copy")
            return rows.where("_copy <= _wanted").drop("_copy", "_wanted")

        return checkpoint(
            _union(map(take_first_per_key, self._joined(lookup, "inner")))
        )

    def summaries(self, keys_df: DataFrame, first_expr: Column) -> DataFrame:
        """Return one row per stored key in ``keys_df``, with the minimum of ``first_expr``.

        The keys must be distinct. Passing a result row to ``change`` deletes all rows of its key.
        """

        def aggregate_by_key(
            rows: DataFrame, value_expr: Column, n: Column
        ) -> DataFrame:
            max_order = [F.max(self.order).alias(self.order)] if self.order else []
            return rows.groupBy(self.key).agg(
                F.min(value_expr).alias("first"), n.alias("n"), *max_order
            )

        slices = self._joined(self.keyed(keys_df.toDF(self.key)), "left_semi")
        partial_df = checkpoint(
            _union(aggregate_by_key(s.rows, first_expr, count("*")) for s in slices)
        )
        return (
            partial_df
            if len(slices) == 1
            else aggregate_by_key(partial_df, col("first"), F.sum("n"))
        )

    def join(self, changes: LookupTable, where: Column | None = None) -> DataFrame:
        """Inner-join to a ``keyed`` lookup table, returning rows to update through ``change``."""
        return self._in_buckets(self._joined(changes, "inner", where), self.buckets)

    def change(
        self,
        pending: PendingVersion,
        tombstones: DataFrame | None = None,
        new: DataFrame | None = None,
        updated: DataFrame | None = None,
    ) -> int:
        """Write changes to a pending append, and return the table's resulting row count.

        Each row of ``tombstones`` holds a key, the order value up to which its stored rows are
        deleted, and their count ``n``; a delete writes only tombstones. ``new`` rows are shuffled
        into their buckets, while ``updated`` rows from ``join`` are written without a shuffle.
        """
        marks, buckets = dict(self._marks_of(pending)), self.buckets
        is_initial_load = (
            new is not None
            and not self.table.reads_initial()
            and not self.table.live_rows()
        )
        if is_initial_load:
            buckets = self._buckets_for(new.count())
        bucketed_df = buckets.deal(new) if buckets and new is not None else new
        added_dfs = [df for df in (bucketed_df, updated) if df is not None]
        n_deleted, n_added = run_concurrently(
            self.table.spark,
            lambda: 0 if tombstones is None else self._retire(pending, tombstones),
            lambda: (
                self._write(pending, _union(added_dfs), buckets, marks)
                if added_dfs
                else 0
            ),
        )
        count_key = _SETTLED if is_initial_load else _CHANGED
        pending.marks[count_key] = marks[count_key] + n_added + n_deleted
        pending.marks[ROWS] = marks[ROWS] + n_added - n_deleted
        return pending.marks[ROWS]

    def add(self, pending: PendingVersion, rows: DataFrame) -> None:
        self.change(pending, new=rows)

    def retire_keyless(self, pending: PendingVersion, n: int) -> None:
        """Delete the ``n`` stored null-key rows, which no join matches. Call after ``change``."""
        pending.marks[KEYLESS_RETIRED] = {"key": self.key, "version": pending.number}
        pending.marks[ROWS] -= n
        pending.marks[_CHANGED] += n

    def counts(self, pending: PendingVersion) -> dict[str, int]:
        """Return the row count of each report of a change, and of the whole table after it."""
        report_counts = {
            part: n for part, n in pending.counts.items() if part != RETIRED
        }
        return report_counts | {ROWS: pending.marks[ROWS]}

    def lay_out(
        self,
        pending: PendingVersion,
        rows: DataFrame,
        n_rows: int | None = None,
        min_buckets: int = 1,
    ) -> None:
        """Write rows to a pending overwrite, bucketed for ``n_rows`` or the current row count."""
        buckets = self._buckets_for(
            self.marks[ROWS] if n_rows is None else n_rows, min_buckets
        )
        self._settle(pending, buckets.deal(rows), buckets)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table, and return the number of rows written."""
        rows, metrics = checkpoint_with_metrics(rows, n=count(lit(1)))
        with self.table.replacing() as pending:
            self.lay_out(pending, rows, metrics["n"])
        return pending.counts[ROWS]

    def fold(self, min_buckets: int = 1) -> int:
        """Compact the table into one version without deleted rows, and return the row count.

        The existing buckets are reused to avoid a shuffle, unless their count is below
        ``min_buckets`` or off by more than a factor of two.
        """
        buckets = self._buckets_for(self.marks[ROWS], min_buckets)
        current_buckets = self.buckets
        if (
            current_buckets
            and max(buckets.count / 2, min_buckets)
            <= current_buckets.count
            <= 2 * buckets.count
        ):
            buckets = current_buckets
        with self.table.replacing() as pending:
            self._settle(pending, self._in_buckets(self._shares(), buckets), buckets)
        return pending.counts[ROWS]

    def fold_if_due(self, keys_df: DataFrame | None = None) -> None:
        """Compact if enough changes have accumulated, or if changing ``keys_df`` needs buckets."""
        should_compact = self.is_due_to_fold
        if (
            not should_compact
            and not self.buckets
            and self.marks[ROWS] > self._rows_per_bucket
        ):
            lookup = (
                None
                if keys_df is None
                else self.keyed(keys_df.toDF(self.key).distinct())
            )
            should_compact = not all(
                side.is_small for side in (lookup, self.table.retired()) if side
            )
        if should_compact:
            self.fold()

    def _shares(self, hidden: bool = False) -> list[TableSlice]:
        return self.table.shares(self.schema, hidden=hidden)

    def _joined(
        self, lookup: LookupTable, how: str, where: Column | None = None
    ) -> list[TableSlice]:
        slices = self._shares()
        if BUCKET in lookup.measured:
            slices = [s.within(lookup.measured[BUCKET]) for s in slices]
        joined = (s.join(lookup, how, where) for s in slices)
        return [TableSlice(s.rows.drop(BUCKET), s.buckets, s.crowded) for s in joined]

    def _in_buckets(
        self, slices: list[TableSlice], buckets: BucketLayout | None
    ) -> DataFrame:
        """Union the slices, repartitioning only those that are not already in this layout."""
        dfs = (
            s.rows if buckets in (None, s.buckets) else buckets.deal(s.rows)
            for s in slices
        )
        return _union(df.drop(BUCKET) for df in dfs)

    def _buckets_for(self, n_rows: int, min_buckets: int = 1) -> BucketLayout:
        """Choose a bucket count. A task reads a whole bucket, so large tables get one per core."""
        parallelism = min(
            self.table.spark.sparkContext.defaultParallelism,
            n_rows // _MIN_ROWS_PER_TASK,
        )
        return BucketLayout(
            self.key,
            max(min_buckets, parallelism, math.ceil(n_rows / self._rows_per_bucket)),
        )

    def _marks_of(self, pending: PendingVersion) -> dict[str, int]:
        if pending.number != self.table.next_number():
            raise WriteConflict(self.table.path)
        if ROWS not in pending.marks:
            pending.marks |= self.marks
        return pending.marks

    def _settle(
        self, pending: PendingVersion, rows: DataFrame, buckets: BucketLayout
    ) -> None:
        n_written = self._write(pending, rows, buckets, dict(self._marks_of(pending)))
        pending.marks |= {ROWS: n_written, _SETTLED: n_written, _CHANGED: 0}

    def _retire(self, pending: PendingVersion, tombstones: DataFrame) -> int:
        columns = [self.key, self.order] if self.order else [self.key]
        observation = Observation()
        size_expr = estimate_table_bytes(tombstones.select(*columns)).alias("bytes")
        observed_df = tombstones.observe(
            observation, zeroifnull(F.sum("n")).alias("n"), size_expr
        )
        pending.write(observed_df.select(*columns), RETIRED)
        pending.parts[RETIRED]["bytes"] = observation.get["bytes"]
        return observation.get["n"]

    def _write(
        self,
        pending: PendingVersion,
        rows: DataFrame,
        buckets: BucketLayout | None,
        marks: dict,
    ) -> int:
        rows = self.derive(rows)
        observation = Observation()
        if self.counters:
            rows = rows.observe(
                observation, *[F.max(name).alias(name) for name in self.counters]
            )
        pending.write(rows, buckets=buckets)
        pending.marks.update(
            {
                name: max(marks[name], observation.get[name] or 0)
                for name in self.counters
            }
        )
        if buckets and pending.counts[ROWS] > 2 * self._rows_per_bucket:
            pending.parts[ROWS]["crowded"] = self._crowded(pending, buckets)
        return pending.counts[ROWS]

    def _crowded(self, pending: PendingVersion, buckets: BucketLayout) -> list[int]:
        """Return the ids of skewed buckets, with over twice the expected rows. Reads no columns."""
        expected_rows = max(self._rows_per_bucket, pending.counts[ROWS] / buckets.count)
        written_df = self.table.spark.read.schema(f"`{self.key}` string").parquet(
            pending.folder(ROWS)
        )
        counts_df = written_df.groupBy(bucket_id_from_file_name()).count()
        return sorted(
            bucket_id
            for bucket_id, _ in counts_df.where(
                col("count") > 2 * expected_rows
            ).collect()
        )
