"""Load landed pages into the raw layer (complete records) and the refined layer (flattened).

These loads are append-only and do not deduplicate; see ``merges`` for upserts. Each load parses its
pages once and needs no shuffle. Rows and rejects are committed atomically, and a failed write fails
the run.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, percentile_approx

from tenderlake import schemas
from tenderlake.operators.filters import NoticeSearch, publication_order
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.paging import select_page
from tenderlake.operators.payloads import (
    select_accepted,
    normalize_payloads,
    unwrap_envelope,
    with_typed_fields,
)
from tenderlake.operators.refine import refine_notices
from tenderlake.session import checkpoint_with_metrics
from tenderlake.sources.sinks import DOCUMENT_ID, append_documents, write_records
from tenderlake.sources.table import PendingVersion, Table

DEFAULT_SEARCH = NoticeSearch("20250101", "20251231", modality=6, state="PE")
DEFAULT_PAGE_SIZE = 50

SOURCE = "notice_pages"
LOADED_PAGES = "loaded_pages"

_LINEAGE_FIELDS = {
    DOCUMENT_ID: schemas.STRING,
    "page_id": schemas.LONG,
    "pos": schemas.INT,
}
REFINED_TABLE_SCHEMA = schemas.build_struct(
    _LINEAGE_FIELDS | schemas.get_field_types(schemas.REFINED)
)
RAW_TABLE_SCHEMA = schemas.build_struct(
    _LINEAGE_FIELDS
    | schemas.get_field_types(schemas.NOTICE)
    | {"record_json": schemas.STRING}
)


def parse_page_notices(pages: DataFrame) -> DataFrame:
    """Explode page payloads into records and parse the typed notice fields of each."""
    return with_typed_fields(unwrap_envelope(pages), schemas.NOTICE)


def _write_refined(
    pending: PendingVersion, pages: DataFrame, search: NoticeSearch | None
) -> None:
    rows = parse_page_notices(pages)
    if search is not None:
        rows = rows.where(isnotnull("reason") | search.condition())
    refined = refine_notices(rows, "page_id", "pos", "reason", "content")
    write_records(pending, refined, schemas.REFINED.names, SOURCE, "page_id")


def load_refined(
    pages: DataFrame, target: Table, search: NoticeSearch | None = None, label: str = ""
) -> dict[str, int]:
    """Append refined notices, optionally filtered by ``search``, and return the row counts."""
    with target.appending(label) as pending:
        _write_refined(pending, pages, search)
    return pending.counts


def load_refined_page(
    pages: DataFrame,
    target: Table,
    search: NoticeSearch = DEFAULT_SEARCH,
    page: int = 1,
    size: int = DEFAULT_PAGE_SIZE,
) -> int:
    """Append one page of refined search results, with ``row_no``, and return the row count."""
    matches = select_accepted(parse_page_notices(pages)).where(search.condition())
    notices = matches.select("page_id", "pos", *schemas.NOTICE.names)
    page_rows = select_page(notices, publication_order("page_id", "pos"), page, size)
    refined = refine_notices(page_rows, "row_no", "page_id", "pos")
    return append_documents(refined, target, ["page_id", "pos"])


def load_raw(pages: DataFrame, target: Table) -> dict[str, int]:
    """Append each record's typed fields and raw JSON (``record_json``). Returns the row counts."""
    rows = with_typed_fields(normalize_payloads(pages, keep_text=True), schemas.NOTICE)
    with target.appending() as pending:
        write_records(
            pending, rows, [*schemas.NOTICE.names, "record_json"], SOURCE, "page_id"
        )
    return pending.counts


def backfill_refined(
    pages: DataFrame, target: Table, pages_per_batch: int
) -> list[dict]:
    """Load the pages missing from ``target`` in batches, and return the row counts of each batch.

    Each batch commits its page ids atomically with its rows and rejects. That log is enough to
    resume after a restart, even if the batch size has changed or new pages have landed.
    """
    if pages_per_batch < 1:
        raise ValueError(f"an increment needs at least one page, got {pages_per_batch}")
    target = target.pinned()
    loaded_ids = target.read_log(
        LOADED_PAGES, schemas.build_struct({"page_id": schemas.LONG})
    )
    missing_ids, metrics = checkpoint_with_metrics(
        pages.select("page_id").join(loaded_ids, "page_id", "left_anti"),
        n=count(lit(1)),
    )
    if not metrics["n"]:
        return []

    # Batch by evenly sized id ranges so that each batch reads only the files in its range.
    n_batches = math.ceil(metrics["n"] / pages_per_batch)
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        missing_ids.agg(percentile_approx("page_id", quantiles)).first()[0]
        if quantiles
        else []
    )
    counts = []
    for lower, upper in pairwise([None, *sorted(set(bounds)), None]):
        above_lower = lit(True) if lower is None else col("page_id") > lower
        in_range = (
            above_lower if upper is None else above_lower & (col("page_id") <= upper)
        )
        loaded_lookup = LookupTable(loaded_ids.where(in_range), ["page_id"])
        batch = loaded_lookup.join(pages.where(in_range), "left_anti", unique=True)
        with target.appending() as pending:
            _write_refined(pending, batch, None)
            pending.write(missing_ids.where(in_range), LOADED_PAGES)
        counts.append(pending.counts)
    return counts


def rebuild_refined(stored: DataFrame, target: Table) -> int:
    """Overwrite ``target`` with the refined form of every stored document."""
    return target.replace(refine_notices(stored, schemas.DOC_ID))
