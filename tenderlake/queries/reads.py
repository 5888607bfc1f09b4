"""Filtered and limited reads of the stored collection and the university directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, desc, isnull

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.operators import filters, paging
from tenderlake.operators.filters import NoticeSearch, read_documents
from tenderlake.operators.refine import flatten_notices, flatten_universities
from tenderlake.operators.saved_filters import evaluate_filters, rejected_filters
from tenderlake.plans import collection, dashboards, date_search, quality
from tenderlake.plans.loads import DEFAULT_SEARCH
from tenderlake.queries.changes import create_bucketed_collection
from tenderlake.schemas import DOC_ID, EXTRA, KEY, PUBLISHED, STATE, STATUS, VALUE
from tenderlake.sources.landed import read_table_repartitioned, read_table
from tenderlake.sources.table import Table

_LISTING_COLUMNS = [DOC_ID, KEY, STATE, PUBLISHED, VALUE]
_SEARCH_RESULT_COLUMNS = [*date_search.ORIGIN_FIELDS, KEY, PUBLISHED, STATUS, VALUE]


def _read_stored_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_notices")


def read_whole_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every stored document with all its fields, without a filter or limit."""
    documents_df = read_documents(_read_stored_notices(spark, data_dir))
    return flatten_notices(documents_df, *collection.IDENTITY_COLUMNS, last=(EXTRA,))


def look_up_notice_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the collection by key, then read all copies of one notice from only its bucket."""
    criteria = {KEY: "00900100000180-1-000000000/2024"}
    matches_df = collection.find(create_bucketed_collection(spark, data_dir), criteria)
    return flatten_notices(matches_df, *collection.IDENTITY_COLUMNS, last=(EXTRA,))


def read_notices_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents of one agency by filtering on its nested tax ID (CNPJ) field."""
    matches_df = read_documents(
        _read_stored_notices(spark, data_dir), {schemas.CNPJ: "00900100000180"}
    )
    return flatten_notices(matches_df, *collection.IDENTITY_COLUMNS, last=(EXTRA,))


def limit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 suspended notices in insertion order."""
    return read_documents(
        _read_stored_notices(spark, data_dir), {STATUS: "Suspensa"}, 100
    ).select(*_LISTING_COLUMNS)


def filter_dispute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2025 notices with modality 6 and dispute mode 0 (a valid code, not "unset")."""
    search = NoticeSearch("20250101", "20251231", modality=6, dispute_mode=0)
    return filters.search_notices(_read_stored_notices(spark, data_dir), search).select(
        *_LISTING_COLUMNS
    )


def filter_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2025 notices with modality 8 in one municipality."""
    search = NoticeSearch(
        "20250101", "20251231", modality=8, state="PE", municipality="2690001"
    )
    matches_df = filters.search_notices(_read_stored_notices(spark, data_dir), search)
    return matches_df.select(*_LISTING_COLUMNS, schemas.DISPUTE_MODE)


def select_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 of the 2025 notices with modality 6, using the default page size."""
    search = NoticeSearch("20250101", "20251231", modality=6)
    matches_df = filters.search_notices(
        _read_stored_notices(spark, data_dir), search
    ).select(*_LISTING_COLUMNS)
    page_df = paging.select_page(matches_df, filters.publication_order(DOC_ID), page=3)
    return page_df.select("row_no", *matches_df.columns)


def _build_date_search_table(spark: SparkSession, data_dir: str) -> Table:
    table = Table.scratch(spark, "dated-notices")
    date_search.append_stored(_read_stored_notices(spark, data_dir), table)
    date_search.append_landed(
        read_table_repartitioned(spark, data_dir, "notice_pages"), table
    )
    return table


def serve_date_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition stored and landed notices by month, then paginate all default search results."""
    matches_df = date_search.paginate_matches(
        _build_date_search_table(spark, data_dir), DEFAULT_SEARCH
    )
    return matches_df.select("row_no", "pagina", *_SEARCH_RESULT_COLUMNS)


def search_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return March 2025 notices with modality 6, using partition pruning to skip other months."""
    search = NoticeSearch("20250301", "20250331", modality=6)
    return date_search.find_matches(
        _build_date_search_table(spark, data_dir), search
    ).select(*_SEARCH_RESULT_COLUMNS)


def continue_date_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the middle page of a two-year modality 6 search, then return the next page."""
    table = _build_date_search_table(spark, data_dir)
    search = NoticeSearch("20240101", "20251231", modality=6)
    middle_page = date_search.find_matches(table, search).count() // 100 + 1
    last_row = (
        date_search.search_page(table, search, middle_page, size=50)
        .orderBy(desc("row_no"))
        .first()
    )
    return date_search.next_page(table, search, last_row, size=50).select(
        "row_no", *_SEARCH_RESULT_COLUMNS
    )


def filter_compound_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active mid-value notices in three states that lack a link or are price registrations."""
    matches_df = filters.filter_documents(
        _read_stored_notices(spark, data_dir),
        (col(VALUE) >= 100_000) & (col(VALUE) < 5_000_000),
        col(STATE).isin("PE", "BA", "SP"),
        filters.not_in_or_null(STATUS, "Anulada", "Revogada"),
        isnull(schemas.LINK) | col(schemas.DESCRIPTION).rlike(r"(?i)\Aregistro de "),
    )
    return matches_df.select(*_LISTING_COLUMNS, STATUS)


def find_by_untyped_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter documents on two untyped JSON fields."""
    stored_df = read_table_repartitioned(spark, data_dir, "stored_notices")
    matches_df = read_documents(stored_df, {"srp": True, "amparoLegal.codigo": 18})
    fields = {"processo": J.get_nested_field("extra", "processo", schemas.STRING)}
    return quality.promote_fields(matches_df, fields, DOC_ID, KEY)


def find_by_stored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the collection with its untyped fields parsed, then query them without reparsing."""
    criteria = {"srp": False, "amparoLegal.codigo": 18, "orgaoSubRogado": None}
    promoted_types = {"processo": schemas.STRING, "anoCompra": schemas.LONG}
    matches_df = collection.find(
        create_bucketed_collection(spark, data_dir), criteria, promoted=promoted_types
    )
    return matches_df.select(DOC_ID, KEY, *promoted_types)


def filter_array_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that use funding source 2 or are tagged as urgent."""
    funding_sources = J.get_path("extra", "fontesOrcamentarias")
    tags = J.get_path("extra", "etiquetas")
    fields = {
        "n_matching_funds": filters.count_elements(funding_sources, 2, "codigo"),
        "is_urgent": filters.count_elements(tags, "urgente") > 0,
    }
    stored_df = read_table_repartitioned(spark, data_dir, "stored_notices")
    promoted_df = quality.promote_fields(stored_df, fields, DOC_ID, KEY)
    return filters.filter_documents(
        promoted_df, (col("n_matching_funds") > 0) | col("is_urgent")
    )


def extract_untyped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract seven typed columns from the untyped JSON fields of every document."""
    funding_sources = J.get_path("extra", "fontesOrcamentarias")
    fields = {
        "processo": J.get_nested_field("extra", "processo", schemas.STRING),
        "srp": J.get_nested_field("extra", "srp", schemas.BOOLEAN),
        "valor_homologado": J.get_nested_field(
            "extra", "valorTotalHomologado", schemas.DOUBLE
        ),
        "amparo_codigo": J.get_nested_field(
            "extra", "amparoLegal.codigo", schemas.LONG
        ),
        "subrogado_unidade": J.get_nested_field(
            "extra", "orgaoSubRogado.unidade.codigo", schemas.LONG
        ),
        "primeira_fonte": J.as_text(
            J.get_path("extra", "fontesOrcamentarias", 0, "nome")
        ),
        "n_fontes": array_size(J.as_array(funding_sources)),
    }
    return quality.promote_fields(
        read_table_repartitioned(spark, data_dir, "stored_notices"), fields, DOC_ID
    )


def answer_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents matching each saved filter and write rejected filters to a table."""
    saved_filters_df = read_table(spark, data_dir, "saved_filters")
    Table.scratch(spark, "refused-filters").replace(rejected_filters(saved_filters_df))
    return evaluate_filters(
        read_table_repartitioned(spark, data_dir, "stored_notices"), saved_filters_df
    )


def answer_filters_from_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the collection with its untyped fields parsed, then evaluate all saved filters."""
    saved_filters_df = read_table(spark, data_dir, "saved_filters")
    return collection.find_by_saved_filters(
        create_bucketed_collection(spark, data_dir), saved_filters_df
    )


def search_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search current notices for school purchases by keyword, ignoring case and accents."""
    stored_df = read_table_repartitioned(spark, data_dir, "stored_notices")
    return dashboards.search_text(stored_df, "Aquisição escolar")


def filter_universities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Brazilian universities as flattened rows."""
    universities_df = read_table(spark, data_dir, "universities")
    return flatten_universities(filters.filter_country(universities_df, "Brazil"))
