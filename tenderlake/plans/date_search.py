"""Keep notices in one table by publication month, and serve paged searches of a date range.

A search lists and reads only the folders of its months. Within a file the notices are sorted by
modality and time, so Parquet skips most of the rest. Dates are compared as text, and one that does
not start with a month may still sort into a range: those lie in a folder that every search reads.
The layout therefore never changes a result.

The table can follow the collection. A changed document is then appended to its new month, and a
short row in its old month withdraws it there. That row has the fields that a search tests, so both
sides of the join that leaves it out are pruned and filtered alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, substring, when

from tenderlake import schemas
from tenderlake.functions.dates import to_iso_date
from tenderlake.operators import paging
from tenderlake.operators.filters import NoticeSearch, publication_order
from tenderlake.operators.joins import join_on
from tenderlake.operators.ordering import with_global_row_number
from tenderlake.operators.payloads import unwrap_envelope
from tenderlake.plans.collection import with_content
from tenderlake.plans.following import SYNC_POSITION, IncrementalSync
from tenderlake.plans.loads import DEFAULT_PAGE_SIZE, SOURCE
from tenderlake.schemas import DOC_ID, MODALITY, PUBLISHED
from tenderlake.session import run_concurrently
from tenderlake.sources.table import PART, REJECTS, ROWS, PendingVersion, Table

PARTITION_MONTH = "published_month"
# Partitions for dates without a month prefix and for null dates. Null dates never match a search.
MALFORMED, MISSING = "malformed", "missing"
ORIGIN_FIELDS = {
    "source": schemas.STRING,
    "source_id": schemas.LONG,
    "pos": schemas.INT,
}
SEARCH_ORDER = publication_order(*ORIGIN_FIELDS)
# Names both the tombstone part and the metadata entry mapping months to versions with tombstones.
TOMBSTONES = "withdrawn"
# The table version that copied a row from the collection or tombstoned its earlier copies.
_REVISION = "revision"
_SEARCH_COLUMNS = [
    PUBLISHED,
    MODALITY,
    schemas.DISPUTE_MODE,
    "unidadeOrgao",
    schemas.MUNICIPALITY,
]

_FIELDS = {
    field.name: field.dataType
    for field in schemas.STORED_NOTICES
    if field.name != DOC_ID
}
DATED_NOTICES = schemas.build_struct(
    ORIGIN_FIELDS | _FIELDS | {PARTITION_MONTH: schemas.STRING}
)


def append_stored(stored_df: DataFrame, target: Table) -> dict[str, int]:
    """Append stored documents, using ``doc_id`` as ``source_id``, and return the row counts."""
    if SYNC_POSITION in target.marks():
        raise ValueError(
            f"{target.path} gets its stored documents by following a collection"
        )
    with target.appending() as pending_version:
        pending_version.write(
            _partition_by_month(_from_stored_documents(stored_df)),
            partition_by=[PARTITION_MONTH],
        )
    return pending_version.counts


def sync_from_collection(collection: Table, target: Table) -> dict[str, int]:
    """Sync the table's stored notices with the current collection and return the row counts.

    Landed notices are preserved. Only changed documents are written, and nothing if there are none.
    A full refresh happens on the first run and after the collection is compacted or replaced.
    """
    sync = IncrementalSync(collection, target)
    if sync.is_current:
        return {}
    table, changes = sync.table, sync.unseen()

    def with_revision(documents_df: DataFrame) -> DataFrame:
        revision = lit(table.next_number()).cast("long")
        return _from_stored_documents(documents_df).withColumn(_REVISION, revision)

    if changes is None:
        existing_df = table.read(
            DATED_NOTICES, _partition_dirs(_count_month_fragments(table))
        )
        landed_df = existing_df.where(col("source") != "stored").drop(PARTITION_MONTH)
        notices_df = with_revision(sync.source.read()).unionByName(
            landed_df, allowMissingColumns=True
        )
        with table.replacing() as pending_version:
            pending_version.write(
                _partition_by_month(notices_df), partition_by=[PARTITION_MONTH]
            )
            pending_version.marks.pop(TOMBSTONES, None)
            sync.record(pending_version)
        return pending_version.counts

    added_df = with_revision(changes.added)
    removed_df = with_revision(changes.removed)
    with table.appending(keep_empty=True) as pending_version:
        run_concurrently(
            table.spark,
            lambda: pending_version.write(
                _partition_by_month(added_df), partition_by=[PARTITION_MONTH]
            ),
            lambda: _write_tombstones(pending_version, removed_df),
        )
        sync.record(pending_version)
    return pending_version.counts


def append_landed(
    pages_df: DataFrame, target: Table, label: str = ""
) -> dict[str, int]:
    """Append the pages' valid records, write the rest as rejects, and return the row counts.

    The pages are parsed once, and existing table data is neither read nor rewritten.
    """
    is_record = isnull("reason")
    metadata_columns = {
        PART: when(is_record, ROWS).otherwise(REJECTS),
        "source": when(is_record, "landed").otherwise(SOURCE),
        "source_id": col("page_id"),
        "batch_id": lit(None).cast("long"),
        "ingested_at": col("fetched_at"),
    }
    records_df = with_content(unwrap_envelope(pages_df, keep_text=True)).withColumns(
        metadata_columns
    )
    records_df = _partition_by_month(
        records_df.select(PART, *ORIGIN_FIELDS, *_FIELDS, "reason", "content"), PART
    )
    columns_by_part = {ROWS: DATED_NOTICES.names, REJECTS: schemas.REJECTS.names}
    with target.appending(label) as pending_version:
        pending_version.write_split(records_df, columns_by_part, [PARTITION_MONTH])
    return pending_version.counts


def compact_month_partitions(table: Table, max_appends: int = 8) -> dict[str, int]:
    """Compact only the month partitions that have more than ``max_appends`` fragments.

    Frequent appends leave recent partitions with many small files. Tombstone writes count as
    fragments and are applied during compaction. Returns the partition and row counts.
    """
    table = table.pinned()
    tombstone_versions = table.marks().get(TOMBSTONES, {})
    fragment_counts = _count_month_fragments(table) + Counter(
        {month: len(versions) for month, versions in tombstone_versions.items()}
    )
    fragmented_months = [
        month for month, n in fragment_counts.items() if n > max_appends
    ]
    if not fragmented_months:
        return {"months": 0, ROWS: 0}
    with table.rewriting(_partition_dirs(fragmented_months)) as pending_version:
        pending_version.write(
            _partition_by_month(
                _read_live_notices(table, fragmented_months, lit(True))
            ),
            partition_by=[PARTITION_MONTH],
        )
        pending_version.marks[TOMBSTONES] = {
            m: versions
            for m, versions in tombstone_versions.items()
            if m not in fragmented_months
        }
    return {"months": len(fragmented_months)} | pending_version.counts


def find_matches(table: Table, search: NoticeSearch) -> DataFrame:
    """Return all notices that match a search, in no particular order."""
    table = table.pinned()
    return _read_matches(table, search, _list_search_months(table, search))


def paginate_matches(
    table: Table, search: NoticeSearch, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return every match with its row number (``row_no``) and page number (``pagina``)."""
    if size < 1:
        raise ValueError(f"the page size counts from 1, got {size}")
    numbered_df = with_global_row_number(
        find_matches(table, search), paging.sort_keys(SEARCH_ORDER), paging.ROW_NO
    )
    return numbered_df.withColumn(
        "pagina", expr(f"({paging.ROW_NO} - 1) div {size} + 1")
    )


def search_page(
    table: Table, search: NoticeSearch, page: int = 1, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of search results by page number, including ``row_no``."""
    if page == 1:
        return next_page(table, search, None, size)
    return paging.select_page(find_matches(table, search), SEARCH_ORDER, page, size)


def next_page(
    table: Table,
    search: NoticeSearch,
    cursor: paging.Cursor | None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page after ``cursor``, a row with the ``SEARCH_ORDER`` columns and ``row_no``.

    Starts at the cursor's month and doubles the number of months scanned until the page is full,
    so the cost does not grow with the page offset or the length of the date range.
    """
    table = table.pinned()
    months = [
        m
        for m in _list_search_months(table, search)
        if cursor is None or m >= cursor[PUBLISHED][:7]
    ]
    n_months = 1
    while n_months < len(months):
        candidates_df = _read_matches(table, search, months[:n_months]).where(
            col(PUBLISHED) < months[n_months]
        )
        if (
            len(
                candidates_df.where(paging.is_after_cursor(SEARCH_ORDER, cursor))
                .select()
                .take(size)
            )
            == size
        ):
            return paging.page_after(candidates_df, SEARCH_ORDER, cursor, size)
        n_months *= 2
    return paging.page_after(
        _read_matches(table, search, months), SEARCH_ORDER, cursor, size
    )


def _from_stored_documents(documents_df: DataFrame) -> DataFrame:
    origin_columns = {"source": lit("stored"), "source_id": col(DOC_ID), "pos": lit(0)}
    return documents_df.withColumns(origin_columns).select(*ORIGIN_FIELDS, *_FIELDS)


def _write_tombstones(pending_version: PendingVersion, notices_df: DataFrame) -> None:
    tombstones_df = _partition_by_month(
        notices_df.select("source_id", _REVISION, *_SEARCH_COLUMNS)
    )
    observation = Observation()
    pending_version.write(
        tombstones_df.observe(
            observation, collect_set(PARTITION_MONTH).alias(PARTITION_MONTH)
        ),
        TOMBSTONES,
        [PARTITION_MONTH],
    )
    if pending_version.counts[TOMBSTONES]:
        existing_versions = pending_version.marks.get(TOMBSTONES, {})
        updated_versions = {
            month: [*existing_versions.get(month, []), pending_version.number]
            for month in observation.get[PARTITION_MONTH]
        }
        pending_version.marks[TOMBSTONES] = existing_versions | updated_versions


def _partition_by_month(df: DataFrame, *leading_sort_columns: str) -> DataFrame:
    """Add the month column and repartition by it. The rebalance hint splits skewed months."""
    published = col(PUBLISHED)
    month = (
        when(published.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])"), substring(published, 1, 7))
        .when(published.isNotNull(), MALFORMED)
        .otherwise(MISSING)
    )
    rebalanced_df = df.withColumn(PARTITION_MONTH, month).hint(
        "rebalance", PARTITION_MONTH
    )
    return rebalanced_df.sortWithinPartitions(
        *leading_sort_columns, PARTITION_MONTH, MODALITY, PUBLISHED
    )


def _partition_dirs(months: Iterable[str]) -> list[str]:
    return [f"{PARTITION_MONTH}={month}" for month in months]


def _count_month_fragments(table: Table) -> Counter[str]:
    """Count the table versions that have rows in each month partition."""
    fragment_counts = Counter(
        name.removeprefix(f"{PARTITION_MONTH}=")
        for _, dir_names in table.live_rows()
        for name in dir_names
    )
    if "" in fragment_counts or table.reads_initial():
        raise ValueError(f"{table.path} is not laid out by publication month")
    return fragment_counts


def _list_search_months(table: Table, search: NoticeSearch) -> list[str]:
    """Return the non-empty month partitions in the search's date range, in ascending order."""
    start_month = to_iso_date(search.start)[:7]
    end_month = to_iso_date(search.end)[:7]
    return sorted(
        month
        for month in _count_month_fragments(table)
        if start_month <= month <= end_month
    )


def _read_matches(
    table: Table, search: NoticeSearch, months: Sequence[str]
) -> DataFrame:
    return _read_live_notices(table, [*months, MALFORMED], search.condition()).drop(
        PARTITION_MONTH, _REVISION
    )


def _read_live_notices(
    table: Table, months: Sequence[str], condition: Column
) -> DataFrame:
    """Read the non-tombstoned notices in ``months`` matching a condition on ``_SEARCH_COLUMNS``."""
    predicate = col(PARTITION_MONTH).isin(list(months)) & condition
    notices_df = table.read(DATED_NOTICES, _partition_dirs(months)).where(predicate)
    tombstone_versions = table.marks().get(TOMBSTONES, {})
    tombstone_paths = [
        table.version(version_number).folder(TOMBSTONES, partition_dir)
        for month, partition_dir in zip(months, _partition_dirs(months))
        for version_number in tombstone_versions.get(month, [])
    ]
    if not tombstone_paths:
        return notices_df
    reader = table.spark.read.schema(
        notices_df.select("source_id", _REVISION, *_SEARCH_COLUMNS).schema
    )
    tombstones_df = reader.parquet(*tombstone_paths).where(condition)
    deleted_ids_df = tombstones_df.select("source_id", col(_REVISION).alias("_until"))
    return join_on(
        notices_df,
        deleted_ids_df,
        ["source_id"],
        "left_anti",
        col(_REVISION) < col("_until"),
    )
