"""Merge-on-read tables, whose update cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.table import ROWS, Table

_MAX_UNMERGED_BATCHES = 100


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table where batches append deltas and ``merge`` reduces them to one row per key.

    Rewriting a large table for every micro-batch would be too slow. It is compacted only when the
    deltas reach half the base row count or span ``_MAX_UNMERGED_BATCHES`` batches; until then, they
    are merged at read time. ``merge`` must be associative and commutative. If ``key`` is set,
    compaction buckets the table by it.
    """

    table: Table
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    key: str | None = None

    def _sizes(self) -> list[int]:
        return [
            row_count
            for v in self.table.live_versions()
            if (row_count := v.counts.get(ROWS))
        ]

    def read(self) -> DataFrame:
        df = self.table.read(self.schema)
        return self.merge(df) if len(self._sizes()) > 1 else df

    def rewrite_if_due(self) -> None:
        base_count, *delta_counts = self._sizes() or [0]
        if delta_counts and (
            2 * sum(delta_counts) >= base_count
            or len(delta_counts) >= _MAX_UNMERGED_BATCHES
        ):
            with self.table.replacing() as pending:
                if self.key:
                    KeyedTable(self.table, self.key).lay_out(pending, self.read())
                else:
                    pending.write(self.read())
