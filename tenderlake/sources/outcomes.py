"""A log of request outcomes, stored with the table to make request processing idempotent.

The log is append-only, so a run must avoid a full scan. Each version records the id range, count
and checksum of its requests. That metadata is enough to identify new requests and to detect a
restart that exactly replays the latest versions. In all other cases, a run reads only the outcome
files whose id range overlaps its requests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.functions.dates import ntz_to_micros
from tenderlake.session import checkpoint_with_metrics
from tenderlake.sources.table import Conditions, PendingVersion, Table, Version


@dataclass(frozen=True)
class OutcomeLog:
    """Stores ``columns`` in the table's ``part``, for requests that have an id and a timestamp."""

    part: str
    columns: Sequence[str]
    id: str = "request_id"
    time: str = "requested_at"

    def write(
        self,
        pending: PendingVersion,
        outcomes: DataFrame,
        count_by: Conditions | None = None,
    ) -> dict[str, int]:
        """Write one row per request, and return the row count per condition in ``count_by``."""
        observation = Observation()
        observed_df = outcomes.observe(
            observation,
            F.min(self.id).alias("first"),
            F.max(self.id).alias("last"),
            zeroifnull(F.max(ntz_to_micros(self.time))).alias("newest"),
            *self._checksum(lit(True)),
        )
        sorted_df = observed_df.select(*self.columns).sortWithinPartitions(self.id)
        counts, stats = pending.write(sorted_df, self.part, count_by=count_by), dict(
            observation.get
        )
        if stats["count"]:
            # "highest" and "newest" are high-water marks for the whole log up to this version.
            stats["highest"] = stats["last"]
            previous_stats = pending.marks.get(self.part, stats)
            stats |= {
                name: max(stats[name], previous_stats[name])
                for name in ("highest", "newest")
            }
            pending.marks[self.part] = stats | {"version": pending.number}
        return counts

    def pending(self, table: Table, requests: DataFrame) -> DataFrame | None:
        """Return the requests with no outcome yet, or ``None`` if all were already processed.

        A request with a null id is always pending.
        """
        log_stats = table.marks().get(self.part)
        request_id = col(self.id)
        if log_stats is None:
            return requests
        candidate_id = when(request_id <= log_stats["highest"], request_id)
        is_within_watermark = coalesce(
            ntz_to_micros(self.time) <= log_stats["newest"], lit(False)
        )
        is_historical = request_id.isNotNull() & is_within_watermark
        [batch_stats] = (
            requests.select(self.id, self.time)
            .distinct()
            .agg(
                F.min(candidate_id).alias("first"),
                F.max(candidate_id).alias("last"),
                count_if(~is_historical).alias("n_later"),
                count_if(~is_historical & candidate_id.isNotNull()).alias("n_unsure"),
                *self._checksum(is_historical),
            )
            .collect()
        )
        if batch_stats["first"] is None:
            return requests if batch_stats["count"] + batch_stats["n_later"] else None
        if self._repeats_the_log(table, batch_stats):
            return requests.where(~is_historical) if batch_stats["n_later"] else None

        processed_ids = self.read(
            table, batch_stats["first"], batch_stats["last"]
        ).select(self.id)
        unprocessed_df, metrics = checkpoint_with_metrics(
            requests.distinct().join(processed_ids, self.id, "left_anti"),
            n=F.count(lit(1)),
        )
        return unprocessed_df if metrics["n"] else None

    def read(self, table: Table, min_id: int, max_id: int) -> DataFrame:
        """Read the outcomes from ``min_id`` to ``max_id``, skipping versions outside that range."""
        version_stats = self._spans(table, min_id)
        versions = [
            v
            for v, stats in version_stats
            if stats["first"] <= max_id and stats["last"] >= min_id
        ]
        if versions:
            outcomes = table.read_log(self.part, versions=versions)
            return outcomes.where(col(self.id).between(min_id, max_id))
        if self.part not in table.marks():
            raise FileNotFoundError(f"no {self.part} have been written to {table.path}")
        return table.version(table.marks()[self.part]["version"]).empty(self.part)

    def _spans(self, table: Table, min_id: int) -> Iterator[tuple[Version, dict]]:
        """Yield versions with outcome stats, newest first, until all ids are below ``min_id``."""
        stats = table.marks().get(self.part)
        while stats and stats["highest"] >= min_id:
            yield table.version(stats["version"]), stats
            stats = stats["version"] > 1 and table.version(
                stats["version"] - 1
            ).marks.get(self.part)

    def _repeats_the_log(self, table: Table, batch_stats: dict) -> bool:
        """Check if the historical requests exactly replay all versions that may hold a batch id."""
        count = checksum = 0
        for _, stats in self._spans(table, batch_stats["first"]):
            if (count, checksum) == (
                batch_stats["count"],
                batch_stats["checksum"],
            ) and not batch_stats["n_unsure"]:
                break
            count = count + stats["count"]
            checksum = checksum ^ stats["checksum"]
        return (count, checksum) == (batch_stats["count"], batch_stats["checksum"])

    def _checksum(self, condition: Column) -> list[Column]:
        id_hash = when(
            condition & isnotnull(self.id), xxhash64(col(self.id).cast("long"))
        )
        return [
            F.count(id_hash).alias("count"),
            zeroifnull(bit_xor(id_hash)).alias("checksum"),
        ]
