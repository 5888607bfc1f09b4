"""Run one job from the command line: ``python -m tenderlake <job> ...``.

Each job prints its counts as one line of JSON and exits with a non-zero status on any error.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tenderlake import schemas
from tenderlake.operators.filters import NoticeSearch
from tenderlake.operators.paging import ROW_NO
from tenderlake.plans import (
    changes,
    collection,
    date_search,
    extraction,
    following,
    journal,
    loads,
    merges,
    nightly,
    publishing,
    upload_changes,
)
from tenderlake.plans import universities as directory
from tenderlake.plans import uploads as bulk
from tenderlake.session import build_session
from tenderlake.sources.files import read_notice_pages, read_universities
from tenderlake.sources.http import Service
from tenderlake.sources.landed import read_collection
from tenderlake.sources.table import Table, retry_on_conflict

Job = Callable[[SparkSession, Namespace], object]

_SEARCH_ARGS = [
    "--start",
    "--end",
    "--modality",
    "--dispute-mode",
    "--state",
    "--municipality",
]
_SERVICE_ARGS = ["url", "--connections", "--keep-errors"]
_ARGUMENT_SPECS = {
    "url": {"help": "address of the service, without a query string"},
    "pages": {"help": "landed answers of the notice service"},
    "responses": {"help": "landed answers of the directory service"},
    "uploads": {"help": "table of upload payloads"},
    "patches": {"help": "table of update requests"},
    "deletions": {"help": "table of deletion requests"},
    "requests": {"help": "table of updates and deletions that name their collection"},
    "filters": {"help": "table of saved filters"},
    "label": {"help": "name of this delivery; give it again to get the same ids"},
    "store": {"help": "the uploaded collections"},
    "collection": {"help": "the stored notices"},
    "target": {"help": "table to write; created if absent"},
    "dated": {"help": "the notices by publication month"},
    "db_name": {"help": "database that the uploads named"},
    "collection_name": {"help": "collection that the uploads named"},
    "quarantine": {"help": "table for what cannot be loaded"},
    "folder": {"help": "new folder to write"},
    "database": {"help": "catalog database, created if absent; or a JDBC URL"},
    "table": {"help": "relational table; created if absent"},
    "run": {"help": "name of this night; give it again to resume"},
    "countries": {"nargs": "+", "help": "English names of countries"},
    "log": {"choices": ["patches", "deletions"]},
    "first_id": {"type": int, "help": "the lowest request id"},
    "last_id": {"type": int, "help": "the highest request id"},
    "run_id": {"type": int, "help": "number under which the search is landed"},
    "--as-files": {
        "action": "store_true",
        "help": "answers are files named <id>[@<time>].json",
    },
    "--adopt": {
        "metavar": "PARQUET",
        "help": "existing data that a new collection starts from",
    },
    "--start": {"metavar": "YYYYMMDD", "default": loads.DEFAULT_SEARCH.start},
    "--end": {"metavar": "YYYYMMDD", "default": loads.DEFAULT_SEARCH.end},
    "--modality": {"type": int, "default": loads.DEFAULT_SEARCH.modality},
    "--dispute-mode": {"type": int},
    "--state": {"help": "two-letter abbreviation"},
    "--municipality": {"help": "seven-digit code"},
    "--country": {"help": "load only this country"},
    "--page": {"type": int, "default": 1},
    "--last-page": {"type": int, "help": "default: the same as --page"},
    "--size": {
        "type": int,
        "default": loads.DEFAULT_PAGE_SIZE,
        "help": "records per page",
    },
    "--increment": {
        "type": int,
        "default": 1_000_000,
        "help": "pages or requests per commit",
    },
    "--connections": {"type": int, "default": Service.connections},
    "--keep-errors": {
        "action": "store_true",
        "help": "land failed attempts instead of failing",
    },
    "--where": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "dotted paths and their values",
    },
    "--limit": {"type": int, "default": 0, "help": "0 means all"},
    "--after": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "the 'last' of the page before",
    },
    "--after-id": {"type": int, "help": "the last doc_id of the read before"},
    "--watch": {
        "nargs": "+",
        "default": journal.WATCHED,
        "help": "fields that the journal shows",
    },
    "--since": {
        "type": int,
        "default": 0,
        "help": "the last version that was read before",
    },
    "--buckets": {"type": int, "default": 1, "help": "at least this many"},
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(*arg_names: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job.__name__.replace("_", "-")] = job, arg_names
        return job

    return register


def _build_notice_search(args: Namespace) -> NoticeSearch:
    return NoticeSearch(
        args.start,
        args.end,
        args.modality,
        args.dispute_mode,
        args.state,
        args.municipality,
    )


def _service(args: Namespace) -> Service:
    return Service(args.url, args.connections, raise_errors=not args.keep_errors)


def _pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_notice_pages(spark, args.pages, args.as_files)


def _requests(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return (
        read_collection(spark, args.patches, schemas.NOTICE_PATCHES),
        read_collection(spark, args.deletions, schemas.NOTICE_DELETIONS),
    )


def _open_collection(spark: SparkSession, args: Namespace) -> Table:
    """Open the collection, initializing it from ``--adopt`` if it is new.

    That data is copied into buckets immediately, so later commands can omit the option.
    """
    if args.adopt and not Table(spark, args.collection).latest():
        initial_df = read_collection(spark, args.adopt, schemas.STORED_NOTICES)
        collection.open_keyed_table(Table(spark, args.collection, initial_df)).fold()
    return Table(spark, args.collection)


def _open_readable_collection(spark: SparkSession, args: Namespace) -> Table:
    """Open the collection for reading, falling back to plain Parquet."""
    table = Table(spark, args.collection)
    if table.latest():
        return table
    return Table(spark, args.collection, read_collection(spark, args.collection))


@_register_job(
    *_SERVICE_ARGS, "run_id", "target", *_SEARCH_ARGS, "--page", "--last-page", "--size"
)
def fetch_pages(spark: SparkSession, args: Namespace) -> object:
    """Fetch a page range of a notice search and write the responses to the landing table."""
    page_bounds = args.page, args.last_page or args.page
    ranges_df = extraction.build_page_range(
        spark, args.run_id, _build_notice_search(args), *page_bounds, args.size
    )
    return extraction.land_notice_pages(
        ranges_df, _service(args), Table(spark, args.target)
    )


@_register_job(*_SERVICE_ARGS, "target")
def fetch_missing(spark: SparkSession, args: Namespace) -> object:
    """Fetch the missing pages of the searches in the landing table."""
    landing_table = Table(spark, args.target)
    ranges_df = extraction.ranges_to_resume(landing_table.read())
    return extraction.land_notice_pages(ranges_df, _service(args), landing_table)


@_register_job(*_SERVICE_ARGS, "countries", "target")
def fetch_universities(spark: SparkSession, args: Namespace) -> object:
    """Fetch university lists by country and write the responses to the landing table."""
    countries_df = spark.createDataFrame(
        [(name,) for name in args.countries], "asked_country string"
    )
    return extraction.land_university_lists(
        countries_df, _service(args), Table(spark, args.target)
    )


@_register_job("pages", "target", "--as-files", *_SEARCH_ARGS)
def load_refined(spark: SparkSession, args: Namespace) -> object:
    """Append the landed notices that match a search to the refined table."""
    return loads.load_refined(
        _pages(spark, args), Table(spark, args.target), _build_notice_search(args)
    )


@_register_job("pages", "target", "--as-files", *_SEARCH_ARGS, "--page", "--size")
def load_page(spark: SparkSession, args: Namespace) -> object:
    """Append one page of search results to the refined table."""
    pages_df = _pages(spark, args)
    target = Table(spark, args.target)
    return loads.load_refined_page(
        pages_df, target, _build_notice_search(args), args.page, args.size
    )


@_register_job("pages", "target", "--as-files")
def load_raw(spark: SparkSession, args: Namespace) -> object:
    """Append every landed record to the raw table, with all of its fields."""
    return loads.load_raw(_pages(spark, args), Table(spark, args.target))


@_register_job("pages", "target", "--as-files", "--increment")
def backfill(spark: SparkSession, args: Namespace) -> object:
    """Backfill pages missing from the refined table in batches; safe to stop and restart."""
    return loads.backfill_refined(
        _pages(spark, args), Table(spark, args.target), args.increment
    )


@_register_job(
    "responses", "database", "table", "quarantine", "--as-files", "--country"
)
def load_universities(spark: SparkSession, args: Namespace) -> object:
    """Append landed university lists to a relational table."""
    responses_df = read_universities(spark, args.responses, args.as_files)
    quarantine = Table(spark, args.quarantine)
    return directory.load_universities(
        responses_df, args.database, args.table, quarantine, args.country
    )


@_register_job("uploads", "target")
def upload(spark: SparkSession, args: Namespace) -> object:
    """Insert the records of each upload into its target collection."""
    uploads_df = read_collection(spark, args.uploads, schemas.UPLOAD_PAYLOADS)
    return bulk.store_uploads(uploads_df, Table(spark, args.target))


@_register_job("requests", "store")
def change_uploads(spark: SparkSession, args: Namespace) -> object:
    """Update and delete uploaded documents in each request's target collection."""
    requests_df = read_collection(spark, args.requests, schemas.COLLECTION_CHANGES)
    return upload_changes.apply_changes(Table(spark, args.store), requests_df)


@_register_job("pages", "collection", "--as-files", "--adopt")
def insert(spark: SparkSession, args: Namespace) -> object:
    """Append every landed record to the collection without deduplicating."""
    return collection.insert_notices(_open_collection(spark, args), _pages(spark, args))


@_register_job("label", "pages", "collection", "target", "--as-files", "--adopt")
def insert_once(spark: SparkSession, args: Namespace) -> object:
    """Idempotently insert a labelled batch and write its ids to a table."""
    ids_df = collection.insert_idempotent(
        _open_collection(spark, args), _pages(spark, args), args.label
    )
    return Table(spark, args.target).replace(ids_df)


@_register_job("collection", "target", "--where", "--limit", "--after-id")
def find(spark: SparkSession, args: Namespace) -> object:
    """Write the documents that match a filter to a table."""
    matches_df = collection.find(
        _open_readable_collection(spark, args),
        args.where,
        args.limit,
        after=args.after_id,
    )
    return Table(spark, args.target).replace(matches_df)


@_register_job("filters", "collection", "target")
def find_many(spark: SparkSession, args: Namespace) -> object:
    """Evaluate a table of saved filters and write the matches to a table."""
    filters_df = read_collection(spark, args.filters, schemas.SAVED_FILTERS)
    matches_df = collection.find_by_saved_filters(
        _open_readable_collection(spark, args), filters_df
    )
    return Table(spark, args.target).replace(matches_df)


@_register_job("store", "db_name", "collection_name", "target", "--where", "--limit")
def find_uploaded(spark: SparkSession, args: Namespace) -> object:
    """Write the documents of an uploaded collection that match a filter to a table."""
    collection_ref = Table(spark, args.store), args.db_name, args.collection_name
    matches_df = bulk.find_uploaded(*collection_ref, args.where, args.limit)
    return Table(spark, args.target).replace(matches_df.drop(schemas.MEMBERS))


@_register_job("collection", "dated")
def date_stored(spark: SparkSession, args: Namespace) -> object:
    """Append the stored notices to the table by publication month."""
    stored_df = read_collection(spark, args.collection, schemas.STORED_NOTICES)
    return date_search.append_stored(stored_df, Table(spark, args.dated))


@_register_job("pages", "dated", "--as-files")
def date_landed(spark: SparkSession, args: Namespace) -> object:
    """Append every landed record to the table by publication month."""
    return date_search.append_landed(_pages(spark, args), Table(spark, args.dated))


@_register_job("collection", "dated")
def follow_dates(spark: SparkSession, args: Namespace) -> object:
    """Carry the collection's changes into the table by publication month."""
    return date_search.sync_from_collection(
        Table(spark, args.collection), Table(spark, args.dated)
    )


@_register_job("collection", "target")
def follow_refined(spark: SparkSession, args: Namespace) -> object:
    """Sync the collection's changes to a refined table with one row per notice."""
    return following.follow_refined(
        Table(spark, args.collection), Table(spark, args.target)
    )


@_register_job("collection", "target", "--since")
def diff(spark: SparkSession, args: Namespace) -> object:
    """Write the documents changed since a given version and print the current version."""
    snapshot = Table(spark, args.collection).pinned()
    changed_df = following.changes_since(snapshot, args.since).per_document()
    n_rows = Table(spark, args.target).replace(changed_df)
    return {"rows": n_rows, "version": snapshot.next_number() - 1}


@_register_job("dated")
def gather_months(spark: SparkSession, args: Namespace) -> object:
    """Compact month partitions that have accumulated small files from repeated appends."""
    return date_search.compact_month_partitions(Table(spark, args.dated))


@_register_job("dated", "target", *_SEARCH_ARGS, "--page", "--size", "--after")
def search(spark: SparkSession, args: Namespace) -> object:
    """Write one page of a date search to a table, selected by page number or keyset cursor."""
    search_args = (Table(spark, args.dated), _build_notice_search(args))
    target = Table(spark, args.target)
    if args.after:
        n_rows = target.replace(
            date_search.next_page(*search_args, args.after, args.size)
        )
    else:
        n_rows = target.replace(
            date_search.search_page(*search_args, args.page, args.size)
        )
    last_row = (
        target.read()
        .select(ROW_NO, *date_search.SEARCH_ORDER)
        .orderBy(ROW_NO, ascending=False)
        .first()
    )
    return {"rows": n_rows, "last": last_row and last_row.asDict()}


@_register_job("patches", "collection", "--adopt")
def update(spark: SparkSession, args: Namespace) -> object:
    """Apply a log of partial updates."""
    patches_df = read_collection(spark, args.patches, schemas.NOTICE_PATCHES)
    return changes.apply_updates(_open_collection(spark, args), patches_df)


@_register_job("deletions", "collection", "--adopt")
def delete(spark: SparkSession, args: Namespace) -> object:
    """Apply a log of deletions."""
    deletions_df = read_collection(spark, args.deletions, schemas.NOTICE_DELETIONS)
    return changes.apply_deletions(_open_collection(spark, args), deletions_df)


@_register_job("patches", "deletions", "collection", "--adopt")
def replay(spark: SparkSession, args: Namespace) -> object:
    """Apply updates and deletions together, in request order."""
    return changes.apply_change_log(
        _open_collection(spark, args), *_requests(spark, args)
    )


@_register_job(
    "pages",
    "patches",
    "deletions",
    "collection",
    "--as-files",
    "--adopt",
    "--increment",
    "--watch",
)
def apply_events(spark: SparkSession, args: Namespace) -> object:
    """Apply inserts, updates and deletions in event-time order, and journal every change."""
    event_dfs = _pages(spark, args), *_requests(spark, args)
    table = _open_collection(spark, args)
    return journal.apply_events(table, *event_dfs, args.increment, watched=args.watch)


@_register_job("collection", "target", "--since")
def read_journal(spark: SparkSession, args: Namespace) -> object:
    """Write the changes since a given version to a table and print the last version included."""
    snapshot = Table(spark, args.collection).pinned()
    n_rows = Table(spark, args.target).replace(
        journal.read_journal(snapshot, args.since)
    )
    return {"rows": n_rows, "version": snapshot.next_number() - 1}


@_register_job("collection", "log", "first_id", "last_id", "target")
def outcomes(spark: SparkSession, args: Namespace) -> object:
    """Write the outcomes of the requests in an id range to a table."""
    request_log = changes.PATCH_LOG if args.log == "patches" else changes.DELETION_LOG
    outcomes_df = request_log.read(
        Table(spark, args.collection), args.first_id, args.last_id
    )
    return Table(spark, args.target).replace(outcomes_df)


@_register_job("collection", "--adopt", "--buckets")
def fold(spark: SparkSession, args: Namespace) -> object:
    """Compact all changes into the collection's buckets, so that reads open fewer files."""
    return collection.open_keyed_table(_open_collection(spark, args)).fold(args.buckets)


@_register_job("pages", "collection", "--as-files", "--adopt")
def merge(spark: SparkSession, args: Namespace) -> object:
    """Upsert landed pages into the collection by business key."""
    return merges.merge_raw(_open_collection(spark, args), _pages(spark, args))


@_register_job("collection", "--adopt")
def compact(spark: SparkSession, args: Namespace) -> object:
    """Deduplicate the collection by business key."""
    return merges.compact(_open_collection(spark, args))


@_register_job(
    "run",
    "pages",
    "patches",
    "deletions",
    "collection",
    "target",
    "--as-files",
    "--adopt",
)
def refresh(spark: SparkSession, args: Namespace) -> object:
    """Run the nightly pipeline: merge, update, delete, and publish the refined table."""
    tables = _open_collection(spark, args), Table(spark, args.target)
    return nightly.run_nightly(
        args.run, *tables, _pages(spark, args), *_requests(spark, args)
    )


@_register_job("collection", "folder")
def export(spark: SparkSession, args: Namespace) -> object:
    """Export the collection as JSON Lines."""
    return publishing.export_documents(
        read_collection(spark, args.collection), args.folder
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tenderlake", description=__doc__)
    parser.add_argument(
        "--retries",
        type=int,
        default=0,
        help="start over this often if another job wrote first",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tenderlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    report = retry_on_conflict(lambda: args.job(spark, args), args.retries)
    print(json.dumps({"rows": report} if isinstance(report, int) else report))
