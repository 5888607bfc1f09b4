"""Fetch and land responses from the two services, and detect invalid or missing pages.

A response is *valid* if it has status 200 and its body is an envelope whose ``data`` is an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.functions.text import build_query_string
from tenderlake.operators.filters import NoticeSearch
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import with_window_columns, with_global_row_number
from tenderlake.operators.payloads import (
    count_records,
    envelope,
    parse_payloads,
    with_typed_fields,
)
from tenderlake.plans.loads import SOURCE
from tenderlake.schemas import KEY
from tenderlake.sources.http import Service, fetch
from tenderlake.sources.table import PART, REJECTS, ROWS, Table

# Maps the notice service's query parameters, in the order they are sent, to column names.
PAGE_PARAMETERS = {
    "dataInicial": "data_inicial",
    "dataFinal": "data_final",
    "codigoModalidadeContratacao": "codigo_modalidade",
    "pagina": "pagina",
    "tamanhoPagina": "tamanho_pagina",
    "codigoModoDisputa": "codigo_modo_disputa",
    "uf": "uf",
    "codigoMunicipioIbge": "codigo_municipio_ibge",
}
SEARCH_COLUMNS = [column for column in PAGE_PARAMETERS.values() if column != "pagina"]
DIRECTORY_PARAMETERS = {"country": "asked_country"}


def build_page_range(
    spark: SparkSession,
    run_id: int,
    search: NoticeSearch,
    first_page: int = 1,
    last_page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Build a single-row page range for one search, as input for ``land_notice_pages``."""
    if not 1 <= first_page <= last_page or page_size < 1:
        raise ValueError(
            f"no such pages: {first_page} to {last_page}, of size {page_size}"
        )
    values = {
        "run_id": run_id,
        "data_inicial": search.start,
        "data_final": search.end,
        "codigo_modalidade": search.modality,
        "codigo_modo_disputa": search.dispute_mode,
        "uf": search.state,
        "codigo_municipio_ibge": search.municipality,
        "tamanho_pagina": page_size,
        "first_page": first_page,
        "last_page": last_page,
    }
    field_types = schemas.get_field_types(schemas.NOTICE_PAGES)
    columns = [
        lit(v).cast(field_types.get(name, schemas.INT)).alias(name)
        for name, v in values.items()
    ]
    return spark.range(1).select(*columns)


def _fetch_and_land(
    requests_df: DataFrame,
    parameters: dict,
    service: Service,
    landing_table: Table,
    schema: StructType,
) -> int:
    id_column = schema.names[0]
    last_id = landing_table.read(schema).agg(F.max(id_column)).first()[0] or 0
    numbered_df = with_global_row_number(requests_df, requests_df.columns, "_number")
    n_requests = numbered_df.count()
    batch_size = service.answers_per_commit
    for offset in range(0, n_requests, batch_size):
        batch_df = numbered_df.where(
            col("_number").between(offset + 1, offset + batch_size)
        ).select((col("_number") + last_id).alias(id_column), *requests_df.columns)
        landing_table.append(
            fetch(batch_df, build_query_string(parameters), service).select(
                *schema.names
            )
        )
    return n_requests


def land_notice_pages(
    ranges_df: DataFrame, service: Service, landing_table: Table
) -> int:
    """Fetch pages, append the responses to ``landing_table``, and return the response count.

    ``ranges_df`` has ``run_id``, the ``SEARCH_COLUMNS``, ``first_page`` and ``last_page``. The
    pages of a long range are distributed across all connections.
    """
    page_numbers = explode(
        sequence("first_page", "last_page", lit(1)).cast("array<int>")
    )
    requests_df = ranges_df.select(
        "run_id", *SEARCH_COLUMNS, page_numbers.alias("pagina")
    )
    return _fetch_and_land(
        requests_df, PAGE_PARAMETERS, service, landing_table, schemas.NOTICE_PAGES
    )


def land_university_lists(
    countries_df: DataFrame, service: Service, landing_table: Table
) -> int:
    """Fetch each distinct ``asked_country``'s university list and append it to ``landing_table``."""
    requests_df = countries_df.select("asked_country").dropna().distinct()
    return _fetch_and_land(
        requests_df,
        DIRECTORY_PARAMETERS,
        service,
        landing_table,
        schemas.UNIVERSITY_RESPONSES,
    )


def _data_array(body: Column) -> Column:
    return try_variant_get(body, "$.data", "array<variant>")


def _parse_attempts(pages_df: DataFrame) -> DataFrame:
    return parse_payloads(pages_df, _data_array).withColumn("is_good", isnull("reason"))


def _declared_total(field_name: str) -> Column:
    return when(col("is_good"), J.get_nested_field("body", field_name, schemas.LONG))


def check_pages(pages_df: DataFrame, report_table: Table) -> dict[str, int]:
    """Write each response's validation result and record counts, plus any rejected payloads."""
    n_elements = coalesce(array_size("elements"), lit(0))
    verdict = coalesce("reason", when(n_elements == 0, "empty"), lit("ok"))
    mistyped_records = F.filter(
        "elements", lambda record: J.has_type_mismatch(record, schemas.NOTICE)
    )
    is_rejected = isnotnull("reason")
    validated_df = parse_payloads(pages_df, envelope).select(
        "page_id",
        verdict.alias("verdict"),
        count_records("elements").alias("n_records"),
        (n_elements - col("n_records")).alias("n_bad_elements"),
        zeroifnull(array_size(mistyped_records)).cast("long").alias("n_mistyped"),
        lit(SOURCE).alias("source"),
        col("page_id").alias("source_id"),
        lit(None).cast("int").alias("pos"),
        "reason",
        when(is_rejected, col("payload")).alias("content"),
        explode(when(is_rejected, lit([ROWS, REJECTS])).otherwise(lit([ROWS]))).alias(
            PART
        ),
    )
    report_columns = ["page_id", "verdict", "n_records", "n_bad_elements", "n_mistyped"]
    with report_table.replacing() as pending_version:
        pending_version.write_split(
            validated_df, {ROWS: report_columns, REJECTS: schemas.REJECTS.names}
        )
    return pending_version.counts


def summarize_responses(responses_df: DataFrame, report_table: Table) -> dict[str, int]:
    """Write each response's size, totals and first key, plus the raw payload if it was rejected."""
    envelope_schema = schemas.build_envelope_schema(
        schemas.build_struct({KEY: schemas.STRING})
    )
    is_rejected = isnotnull("reason")
    summary_df = with_typed_fields(
        parse_payloads(responses_df, envelope), envelope_schema, "body"
    ).select(
        "page_id",
        octet_length("payload").cast("long").alias("n_bytes"),
        when(~is_rejected, count_records("elements")).alias("n_records"),
        J.get_nested_field(get("elements", 0), KEY, schemas.STRING).alias("first_key"),
        *envelope_schema.names[1:],
        "reason",
        when(is_rejected, col("payload")).alias("unreadable_text"),
    )
    with report_table.replacing() as pending_version:
        rejected_counts = pending_version.write(
            summary_df, count_by={"unreadable": is_rejected}
        )
    return pending_version.counts | rejected_counts


def missing_pages(pages_df: DataFrame) -> DataFrame:
    """Return each run's page ranges (``first_page`` to ``last_page``) that lack a valid response.

    A run is expected to reach the highest page attempted or declared by a valid response. Gaps end
    just before a valid page or at the end of the run, so missing pages are never enumerated.
    """
    page = col("pagina").cast("long")
    valid_page = when(col("is_good") & (page >= 1), page)
    gap_ends = array(
        struct(valid_page.alias("good_page"), (valid_page - 1).alias("last_page")),
        struct(
            lit(None).cast("long").alias("good_page"),
            greatest(page, _declared_total("totalPaginas")).alias("last_page"),
        ),
    )
    boundaries_df = (
        _parse_attempts(pages_df)
        .select("run_id", inline(gap_ends))
        .groupBy("run_id", "good_page")
        .agg(F.max("last_page").alias("last_page"))
    )
    lagged_df = with_window_columns(
        boundaries_df, ["run_id"], ["last_page"], previous={"after": col("good_page")}
    )
    return lagged_df.select(
        "run_id", (zeroifnull("after") + 1).alias("first_page"), "last_page"
    ).where(col("first_page") <= col("last_page"))


def ranges_to_resume(pages_df: DataFrame) -> DataFrame:
    """Join ``missing_pages`` with each run's parameters, as input for ``land_notice_pages``."""
    latest_search = max_by(struct(*SEARCH_COLUMNS), struct("fetched_at", "page_id"))
    searches_df = (
        pages_df.groupBy("run_id")
        .agg(latest_search.alias("search"))
        .select("run_id", "search.*")
    )
    return LookupTable(searches_df, ["run_id"]).join(missing_pages(pages_df), "inner")


def requests_to_retry(pages_df: DataFrame) -> DataFrame:
    """Return the query strings of attempted requests that got no valid response in any run."""
    return (
        _parse_attempts(pages_df)
        .groupBy(*PAGE_PARAMETERS.values())
        .agg(
            bool_or("is_good").alias("answered"),
            count(lit(1)).alias("n_attempts"),
            max_by("http_status", struct("fetched_at", "page_id")).alias("last_status"),
        )
        .where(~col("answered"))
        .select(
            build_query_string(PAGE_PARAMETERS).alias("request"),
            "n_attempts",
            "last_status",
        )
    )


def audit_runs(pages_df: DataFrame) -> DataFrame:
    """Report each run's failed attempts, keys that shifted between pages, and completeness."""
    is_first = zeroifnull("pos") == 0
    per_key_df = (
        _parse_attempts(pages_df)
        .withColumn("declared", _declared_total("totalRegistros"))
        .select(
            "run_id",
            "pagina",
            "is_good",
            "declared",
            posexplode_outer("elements").alias("pos", "record"),
        )
        .groupBy("run_id", J.get_nested_field("record", KEY, schemas.STRING).alias(KEY))
        .agg(
            count_if(is_first).alias("n_attempts"),
            count_if(~col("is_good")).alias("n_failed"),
            count_if(J.is_object("record")).alias("n_records"),
            (F.min("pagina") < F.max("pagina")).alias("moved"),
            F.max("declared").alias("declared"),
        )
    )
    per_run_df = per_key_df.groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in ("n_attempts", "n_failed", "n_records")],
        count(KEY).alias("n_keys"),
        count_if(isnotnull(KEY) & col("moved")).alias("n_shifted"),
        F.max("declared").alias("declared_total"),
    )
    is_complete = coalesce(col("n_keys") >= col("declared_total"), lit(False))
    return per_run_df.withColumn("is_complete", is_complete)
