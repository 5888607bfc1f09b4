"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes its contents first, and a failed append can leave partial
output. Each write therefore goes to a new directory, and readers only use directories that have a
commit marker::

    notices/
      version=00000001.3f9a61c2/part=rows/...
      version=00000002.b41e09d5/part=rows/...
      version=00000002.b41e09d5/part=rejects/...
      _done/00000001/version.json
      _done/00000002/version.json
      _labels/day-7/00000002

A version appends rows, overwrites the table, or overwrites some of its partitions. Its other parts,
such as rejects and request outcomes, are committed atomically with its rows. The ``retired`` part
holds tombstones: keys whose earlier rows are filtered out on read. A label is an idempotency key
that lets a restarted job skip committed work. If two writers try to commit the same version number,
one fails. Old versions are retained, but a commit neither lists nor reads them.
"""

from __future__ import annotations

import copy
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, replace
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, substring_index
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.operators.joins import LookupTable
from tenderlake.session import create_empty_df, new_scratch_path
from tenderlake.sources import storage
from tenderlake.sources.buckets import (
    BUCKET,
    BucketLayout,
    TableSlice,
    bucket_id_from_file_name,
    is_in_buckets,
)

log = logging.getLogger(__name__)

PART = "part"
ROWS = "rows"
REJECTS = "rejects"
RETIRED = "retired"
KEYLESS_RETIRED = "keyless_retired"
_VERSION_METADATA_FILE = "version.json"
_VERSION = "_version"

Conditions = dict[str, Column]
Result = TypeVar("Result")


class WriteConflict(RuntimeError):
    """The table changed after the job read it. No data from the rejected write is visible."""

    def __init__(self, path: str):
        super().__init__(f"another job wrote to {path} in the meantime")


def retry_on_conflict(job: Callable[[], Result], retries: int) -> Result:
    """Run a job, retrying up to ``retries`` times on a write conflict."""
    for _ in range(retries):
        try:
            return job()
        except WriteConflict as conflict:
            log.warning("%s; starting over", conflict)
    return job()


def _version_from_file_path() -> Column:
    return (
        substring_index("_metadata.file_path", "/version=", -1)
        .substr(1, 8)
        .cast("long")
    )


def _observe_counts(
    df: DataFrame, conditions: Conditions
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.observe(observation, *counts), observation


class Version:
    """The directory and commit metadata of a single write.

    ``base`` is the number of the last version that overwrote any rows, and ``kept`` lists the
    partitions this version retained from earlier versions. ``marks`` holds table properties that
    each version inherits and may update.
    """

    def __init__(self, table: Table, record: dict):
        self.table, self.record = table, record
        self.name = record["name"]
        self.number = record["number"]
        self.label = record["label"]
        self.base = record["base"]
        self.kept = record["kept"]
        self.parts = record["parts"]
        self.marks = record["marks"]
        self.path = f"{table.path}/{self.name}"

    @property
    def counts(self) -> dict[str, int]:
        """The number of rows in each part."""
        return {name: part["count"] for name, part in list(self.parts.items())}

    @property
    def buckets(self) -> BucketLayout | None:
        layout = self.parts[ROWS].get("buckets")
        return layout and BucketLayout(**layout)

    def folder(self, part: str, partition: str = "") -> str:
        return f"{self.path}/{PART}={part}/{partition}".rstrip("/")

    def read(self, part: str = ROWS) -> DataFrame:
        return self.table.read_log(part, versions=[self])

    def empty(self, part: str) -> DataFrame:
        return create_empty_df(
            self.table.spark, StructType.fromJson(self.parts[part]["schema"])
        )


class PendingVersion(Version):
    """An uncommitted version, visible only to its writer."""

    def write(
        self,
        df: DataFrame,
        part: str = ROWS,
        partition_by: Sequence[str] = (),
        count_by: Conditions | None = None,
        buckets: BucketLayout | None = None,
    ) -> dict[str, int]:
        """Write one part, partitioned or bucketed, and return a count per ``count_by`` condition.

        Columns whose names start with ``_`` are hidden: ``Table.read`` does not return them.
        """
        observed_df, observation = _observe_counts(
            df, {PART: lit(True)} | (count_by or {})
        )
        if buckets:
            buckets.write(
                observed_df, storage.qualify_path(df.sparkSession, self.folder(part))
            )
        else:
            observed_df.write.partitionBy(*partition_by).parquet(self.folder(part))
        counts = dict(observation.get)
        self._record(part, df.schema, partition_by, counts.pop(PART))
        self.parts[part]["buckets"] = buckets and asdict(buckets)
        return counts

    def write_split(
        self,
        df: DataFrame,
        columns_by_part: dict[str, Sequence[str]],
        partition_by: Sequence[str] = (),
        count_by: Conditions | None = None,
    ) -> dict[str, int]:
        """Write several parts in one pass over ``df``, routing each row by its ``part`` column.

        ``columns_by_part`` lists the columns of each part. Returns counts as ``write`` does.
        """
        output_columns = dict.fromkeys(
            n for names in (*columns_by_part.values(), partition_by) for n in names
        )
        part_conditions = {part: col(PART) == part for part in columns_by_part}
        observed_df, observation = _observe_counts(
            df.select(PART, *output_columns), part_conditions | (count_by or {})
        )
        observed_df.write.mode("append").partitionBy(PART, *partition_by).parquet(
            self.path
        )
        counts = dict(observation.get)
        for part, names in columns_by_part.items():
            schema = StructType([df.schema[name] for name in names])
            self._record(part, schema, partition_by, counts.pop(part))
        return counts

    def _record(
        self, part: str, schema: StructType, partition_by: Sequence[str], n: int
    ) -> None:
        fields = [
            f for f in schema if not (f.name in partition_by and f.name.startswith("_"))
        ]
        if part == ROWS:
            # Invalidate the stored row count; it is stale unless the writer sets it again.
            self.marks.pop(ROWS, None)
        self.parts[part] = {
            "schema": StructType(fields).toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "partitions": (
                self._partitions(len(partition_by)) if part == ROWS and n else [""]
            ),
            "count": n,
        }

    def _partitions(self, depth: int) -> list[str]:
        partitions = [""]
        for _ in range(depth):
            partitions = [
                f"{parent}/{name}".removeprefix("/")
                for parent in partitions
                for name in storage.list_dir(
                    self.table.spark, self.folder(ROWS, parent)
                )
                if "=" in name
            ]
        return partitions


class Table:
    """A versioned table stored at ``path``.

    Pass ``initial`` to use existing data as the starting snapshot without copying it. Reads return
    that DataFrame with later changes applied, so the table must be opened with it until the first
    overwrite.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.initial = initial
        self._known: dict[int, Version] = {}
        self._pin: int | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, purpose: str, initial: DataFrame | None = None
    ) -> Table:
        """Create a table in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose), initial)

    def pinned(self) -> Table:
        """Return a snapshot pinned to the current version, for read-modify-write jobs.

        The job sees no later commits except its own. Its writes must directly follow the pinned
        version, so they raise ``WriteConflict`` if another job has committed since.
        """
        return self.as_of(self.next_number() - 1) if self._pin is None else self

    def as_of(self, version_number: int) -> Table:
        """Return a snapshot as of a version, readable for as long as its files are retained."""
        snapshot = copy.copy(self)
        snapshot._pin = version_number
        return snapshot

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def marks(self) -> dict:
        latest = self.latest()
        return latest.marks if latest else {}

    def version(self, version_number: int) -> Version:
        if version_number not in self._known:
            metadata_json = storage.read_file(
                self.spark, f"{self._marker(version_number)}/{_VERSION_METADATA_FILE}"
            )
            self._known[version_number] = Version(self, json.loads(metadata_json))
        return self._known[version_number]

    def latest(self) -> Version | None:
        """Return the latest committed version, using binary search since numbers are contiguous."""
        if self._pin is not None:
            return self.version(self._pin) if self._pin else None
        low, step = max(self._known, default=0), 1
        while storage.exists(self.spark, self._marker(low + step)):
            low, step = low + step, step * 2
        while (step := step // 2) > 0:
            if storage.exists(self.spark, self._marker(low + step)):
                low += step
        return self.version(low) if low else None

    def versions(self, after: int = 0) -> list[Version]:
        """Return the committed versions newer than ``after``, oldest first."""
        return [self.version(number) for number in range(after + 1, self.next_number())]

    def live_versions(self) -> list[Version]:
        """Return the last version that overwrote any rows, and all later versions."""
        latest = self.latest()
        numbers = range(latest.base or 1, latest.number + 1) if latest else []
        return [self.version(number) for number in numbers]

    def live_rows(self) -> list[tuple[Version, list[str]]]:
        """Return each version that contains current rows, paired with its live partitions."""
        live_versions = self.live_versions()
        retained = [
            (self.version(int(n)), names)
            for v in live_versions[:1]
            for n, names in v.kept.items()
        ]
        return retained + [
            (v, v.parts[ROWS]["partitions"])
            for v in live_versions
            if v.counts.get(ROWS)
        ]

    def reads_initial(self) -> bool:
        latest = self.latest()
        if latest and latest.base:
            return False
        if latest and latest.record.get("adopts") and self.initial is None:
            raise ValueError(
                f"{self.path} holds only changes to adopted data, which must be given"
            )
        return self.initial is not None

    def find(self, label: str) -> Version | None:
        attempted = storage.list_dir(self.spark, f"{self.path}/_labels/{label}")
        committed = (
            int(n)
            for n in attempted
            if storage.exists(self.spark, self._marker(int(n)))
        )
        return next((v for v in map(self.version, committed) if v.label == label), None)

    def read(
        self,
        default_schema: StructType | None = None,
        partitions: Sequence[str] | None = None,
        after: int | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions`` such as ``a=1/b=2``.

        With ``after``, read only rows written by later versions. Reading a table that was never
        written raises an error unless ``default_schema`` is given.
        """
        slices = self.shares(default_schema, partitions, after=after)
        dfs = (table_slice.rows.drop(BUCKET) for table_slice in slices)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

    def shares(
        self,
        default_schema: StructType | None = None,
        partitions: Sequence[str] | None = None,
        hidden: bool = False,
        after: int | None = None,
    ) -> list[TableSlice]:
        """Return the rows of ``read`` split by physical layout, with hidden columns if ``hidden``."""
        live_partitions = [
            (v, names if v.number > (after or 0) else [])
            for v, names in self.live_rows()
        ]
        if partitions is not None:
            requested = set(partitions)
            live_partitions = [
                (version, [n for n in names if n in requested])
                for version, names in live_partitions
            ]
        if after is None and self.reads_initial():
            initial_slice = TableSlice(self.initial.withColumn(_VERSION, lit(0)))
            slices = [
                initial_slice,
                *(
                    self._scan(live_partitions, ROWS, None, hidden)
                    if live_partitions
                    else []
                ),
            ]
        else:
            empty_versions = [
                (v, []) for v in self.live_versions() if v.counts.get(ROWS) == 0
            ]
            slices = self._scan(
                empty_versions + live_partitions, ROWS, default_schema, hidden
            )

        if tombstones := self.retired(after or 0):
            key, *bound_columns = tombstones.table.columns
            upper_bounds = tombstones.narrowed(
                tombstones.table.toDF(key, *(f"_last{name}" for name in bound_columns))
            )
            is_deleted = expr(
                " AND ".join(f"`{name}` <= `_last{name}`" for name in bound_columns)
            )
            slices = [
                table_slice.join(upper_bounds, "left_anti", is_deleted)
                for table_slice in slices
            ]
        if null_key_tombstone := self.keyless_retired(after or 0):
            is_live = isnotnull(null_key_tombstone["key"]) | (
                col(_VERSION) >= null_key_tombstone["version"]
            )
            slices = [
                replace(table_slice, rows=table_slice.rows.where(is_live))
                for table_slice in slices
            ]
        return [
            replace(table_slice, rows=table_slice.rows.drop(_VERSION))
            for table_slice in slices
        ]

    def keyless_retired(self, after: int = 0) -> dict | None:
        """Return the live null-key tombstone newer than ``after``, if any.

        It deletes all rows that were written before its ``version`` and whose ``key`` is null.
        """
        tombstone = self.marks().get(KEYLESS_RETIRED)
        return (
            tombstone
            if tombstone and tombstone["version"] > max(after, self.latest().base)
            else None
        )

    def retired(self, after: int = 0) -> LookupTable | None:
        """Return the live tombstones, each consisting of a key and inclusive upper bounds.

        A row is deleted if it matches the key and exceeds none of the bounds.
        """
        tombstone_versions = [
            v
            for v in self.live_versions()
            if v.number > after and v.counts.get(RETIRED)
        ]
        if not tombstone_versions:
            return None
        [tombstone_slice] = self._scan(
            [(version, [""]) for version in tombstone_versions], RETIRED
        )
        tombstones_df = tombstone_slice.rows.withColumn(_VERSION, col(_VERSION) - 1)
        size_bytes = sum(
            version.parts[RETIRED]["bytes"] for version in tombstone_versions
        )
        return LookupTable(tombstones_df, tombstones_df.columns[:1], size=size_bytes)

    def read_log(
        self,
        part: str,
        default_schema: StructType | None = None,
        versions: Sequence[Version] | None = None,
    ) -> DataFrame:
        """Read one part from ``versions`` (all by default), including overwritten versions."""
        version_partitions = [
            (v, [""]) for v in (self.versions() if versions is None else versions)
        ]
        slices = self._scan(version_partitions, part, default_schema)
        return reduce(
            DataFrame.union,
            (table_slice.rows.drop(_VERSION, BUCKET) for table_slice in slices),
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records from all writes to this table."""
        return self.read_log(REJECTS, schemas.REJECTS)

    def obsolete_folders(self) -> list[str]:
        """List directories of overwritten rows and failed writes, which new reads no longer use.

        They are not deleted here because a query that started earlier may still be reading them.
        """
        versions = self.versions()
        live_partitions = {
            (version.number, name)
            for version, names in self.live_rows()
            for name in names
        }
        overwritten_paths = [
            version.folder(ROWS, name)
            for version in versions
            if version.counts.get(ROWS)
            for name in version.parts[ROWS]["partitions"]
            if (version.number, name) not in live_partitions
        ]
        uncommitted_dirs = set(storage.list_dir(self.spark, self.path)) - {
            v.name for v in versions
        }
        matches = {
            name: re.match(r"version=(\d+)\.", name)
            for name in sorted(uncommitted_dirs)
        }
        orphaned_dirs = [
            name
            for name, match in matches.items()
            if match and int(match[1]) <= len(versions)
        ]
        return overwritten_paths + [f"{self.path}/{name}" for name in orphaned_dirs]

    def appending(
        self, label: str = "", keep_empty: bool = False
    ) -> AbstractContextManager[PendingVersion]:
        """Open an append transaction that commits if the block exits without an error.

        An empty version is discarded unless it has a label or ``keep_empty`` is set.
        """
        return self._drafting(label, None, keep_empty)

    def replacing(self, label: str = "") -> AbstractContextManager[PendingVersion]:
        """Open an overwrite transaction that commits if the block exits without an error."""
        return self._drafting(label, lambda: {})

    def rewriting(
        self, partitions: Sequence[str], label: str = ""
    ) -> AbstractContextManager[PendingVersion]:
        """Open a transaction that overwrites ``partitions`` and retains all other files."""
        if self.reads_initial():
            raise ValueError(
                "adopted data has no partitions; replace it as a whole first"
            )
        overwritten = set(partitions)

        def get_retained_partitions() -> dict[int, list[str]]:
            retained = {
                v.number: sorted(set(names) - overwritten)
                for v, names in self.live_rows()
            }
            return {number: names for number, names in retained.items() if names}

        return self._drafting(label, get_retained_partitions)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append rows atomically and return the number written."""
        with self.appending(label) as pending:
            pending.write(df)
        return pending.counts[ROWS]

    def replace(self, df: DataFrame, label: str = "") -> int:
        """Overwrite all rows and return the new row count. ``df`` may be derived from this table."""
        with self.replacing(label) as pending:
            pending.write(df)
        return pending.counts[ROWS]

    def publish(self, pending: PendingVersion) -> None:
        """Commit a pending version by renaming its commit marker into place.

        The marker is a directory because no file system lets a rename replace a non-empty
        directory. The commit has therefore succeeded if the writer reads back its own metadata.
        """
        staging_path = f"{pending.path}/_marker"
        marker_path = self._marker(pending.number)
        storage.create_file(
            self.spark,
            f"{staging_path}/{_VERSION_METADATA_FILE}",
            json.dumps(pending.record),
        )
        if pending.label:
            storage.make_dir(
                self.spark, f"{self.path}/_labels/{pending.label}/{pending.number:08d}"
            )
        storage.make_dir(self.spark, f"{self.path}/_done")
        storage.rename(self.spark, staging_path, marker_path)
        if self.version(pending.number).name != pending.name:
            raise WriteConflict(self.path)
        log.info("wrote %s: %s", pending.path, pending.counts)

    def _marker(self, version_number: int) -> str:
        return f"{self.path}/_done/{version_number:08d}"

    def _scan(
        self,
        version_partitions: list[tuple[Version, list[str]]],
        part: str,
        default_schema: StructType | None = None,
        hidden: bool = False,
    ) -> list[TableSlice]:
        """Scan the given partitions of one part, merging the schemas of their versions."""
        versions_with_part = [
            (version, names)
            for version, names in version_partitions
            if part in version.parts
        ]
        if not versions_with_part and default_schema is None:
            raise FileNotFoundError(f"no {part} have been written to {self.path}")
        fields = {
            f["name"]: f
            for v, _ in versions_with_part
            for f in v.parts[part]["schema"]["fields"]
        }
        visible_columns = [name for name in fields if not name.startswith("_")]

        def build_schema(names: Sequence[str]) -> StructType:
            return StructType.fromJson({"fields": [fields[name] for name in names]})

        partitions_by_layout: dict[tuple, list[tuple[Version, str]]] = {}
        for version, names in versions_with_part:
            part_metadata = version.parts[part]
            if part_metadata["count"] and names:
                version_columns = [
                    f["name"] for f in part_metadata["schema"]["fields"] if hidden
                ]
                columns = tuple(dict.fromkeys(visible_columns + version_columns))
                layout = (
                    columns,
                    part == ROWS and version.buckets,
                    *part_metadata["partition_by"],
                )
                names = [""] if names == part_metadata["partitions"] else names
                partitions_by_layout.setdefault(layout, []).extend(
                    (version, name) for name in names
                )
        if not partitions_by_layout:
            empty_df = create_empty_df(
                self.spark,
                build_schema(visible_columns) if versions_with_part else default_schema,
            )
            return [TableSlice(empty_df.withColumn(_VERSION, lit(0)))]
        return [
            table_slice
            for (
                columns,
                buckets,
                *_,
            ), layout_partitions in partitions_by_layout.items()
            for table_slice in self._scan_alike(
                layout_partitions, part, build_schema(columns), buckets
            )
        ]

    def _scan_alike(
        self,
        version_partitions: list[tuple[Version, str]],
        part: str,
        schema: StructType,
        buckets: BucketLayout,
    ) -> list[TableSlice]:
        columns = [
            *(f"`{name}`" for name in schema.names),
            _version_from_file_path().alias(_VERSION),
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [version.folder(part, name) for version, name in version_partitions]
        if not buckets:
            return [TableSlice(reader.parquet(*paths).select(*columns))]

        columns.append(bucket_id_from_file_name().alias(BUCKET))
        version_dirs = ",".join(version.name for version, _ in version_partitions)
        path_glob = f"{storage.qualify_path(self.spark, self.path)}/{{{version_dirs}}}/{PART}={part}"
        bucketed_df = buckets.scan(self.spark, path_glob, schema).select(*columns)
        skewed_buckets = {
            n
            for version, _ in version_partitions
            for n in version.parts[part].get("crowded", [])
        }
        if not skewed_buckets:
            return [TableSlice(bucketed_df, buckets)]
        is_skewed = is_in_buckets(skewed_buckets)
        # Always true, but combined with an equality filter on the key it prunes files by name.
        bucket_matches_key = col(BUCKET) == buckets.of_key()
        skewed_df = (
            reader.parquet(*paths)
            .select(*columns)
            .where(is_skewed & bucket_matches_key)
        )
        return [
            TableSlice(bucketed_df.where(~is_skewed), buckets),
            TableSlice(skewed_df, buckets, skewed_buckets),
        ]

    @contextmanager
    def _drafting(
        self,
        label: str,
        get_retained_partitions: Callable[[], dict] | None,
        keep_empty: bool = True,
    ) -> Iterator[PendingVersion]:
        """Yield a pending version and commit it on success.

        ``get_retained_partitions`` returns the partitions that an overwrite leaves in place. If it
        is ``None``, the write is an append.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-', not {label!r}"
            )
        latest = self.latest()
        latest_number, base, properties = (
            (latest.number, latest.base, latest.marks) if latest else (0, 0, {})
        )
        version_number = latest_number + 1
        if self._pin is not None and storage.exists(
            self.spark, self._marker(version_number)
        ):
            raise WriteConflict(self.path)
        metadata = {
            "name": f"version={version_number:08d}.{uuid.uuid4().hex[:12]}",
            "number": version_number,
            "label": label,
            "base": version_number if get_retained_partitions else base,
            "adopts": self.initial is not None
            or bool(latest and latest.record.get("adopts")),
            "kept": get_retained_partitions() if get_retained_partitions else {},
            "parts": {},
            "marks": dict(properties),
        }
        pending = PendingVersion(self, metadata)
        yield pending
        if keep_empty or label or any(pending.counts.values()):
            self.publish(pending)
            if self._pin is not None:
                self._pin = version_number
        else:
            storage.remove_dir(self.spark, pending.path)
