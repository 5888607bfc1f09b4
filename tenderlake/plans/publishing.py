"""Export the collection as JSON documents, paginated JSON for a front end, or relational tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    element_at,
    expr,
    isnotnull,
    length,
    lit,
    map_filter,
    max_by,
    replace,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.functions.text import is_blank
from tenderlake.operators.filters import publication_order
from tenderlake.operators.keyed import latest_notices
from tenderlake.operators.ordering import with_global_row_number
from tenderlake.operators.paging import sort_keys
from tenderlake.schemas import CNPJ, DOC_ID, EXTRA, KEY, NOTICE
from tenderlake.sources.table import Table

AGENCIES = "agencies"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_EXPORT_COLUMNS = [DOC_ID, *NOTICE.names]


def export_documents(stored: DataFrame, folder: str) -> int:
    """Write complete documents to a new folder as JSON Lines, and return the document count.

    Fields in ``extra_json`` are restored to the top level, unless they collide with a column name.
    """
    collision_schema = schemas.build_struct(
        dict.fromkeys(_EXPORT_COLUMNS, schemas.STRING)
    )
    parsed = J.with_json(stored, EXTRA, "extra")
    with_collisions = J.with_column_once(
        parsed, "namesakes", J.unpack_variant("extra", collision_schema)
    )
    has_collision = isnotnull(
        coalesce(*[f"namesakes.{name}" for name in _EXPORT_COLUMNS])
    )
    non_colliding = map_filter(
        J.as_map("extra"), lambda name, _: ~name.isin(_EXPORT_COLUMNS)
    )
    # Reuse the stored JSON text unless a colliding field has to be dropped. Stripping line breaks
    # is safe because in valid JSON they can only be whitespace.
    single_line = replace(replace(EXTRA, lit("\r")), lit("\n"))
    untyped_json = when(has_collision, to_json(non_colliding)).otherwise(
        btrim(single_line, lit(" \t"))
    )
    serialized = with_collisions.select(
        to_json(struct(*_EXPORT_COLUMNS), _KEEP_NULLS_OPTIONS).alias("typed"),
        when(isnotnull("namesakes"), untyped_json).alias("untyped"),
    )

    def strip_braces(column: str) -> Column:
        return substring(column, 2, length(column) - 2)

    has_untyped_fields = ~is_blank(strip_braces("untyped"))
    json_body = concat_ws(
        ",", strip_braces("typed"), when(has_untyped_fields, strip_braces("untyped"))
    )
    observation = Observation()
    lines = serialized.select(concat(lit("{"), json_body, lit("}")))
    lines.observe(observation, count(lit(1)).alias("n")).write.text(folder)
    return observation.get["n"]


def read_export(spark: SparkSession, folder: str, *variant_fields: str) -> DataFrame:
    """Read an export as typed columns plus ``variant_fields``. Fails on malformed lines."""
    schema = StructType([schemas.STORED_NOTICES[name] for name in _EXPORT_COLUMNS])
    for name in variant_fields:
        schema.add(name, "variant")
    return spark.read.schema(schema).json(folder, mode="FAILFAST", lineSep="\n")


def write_pages(stored: DataFrame, folder: str, size: int = 50) -> int:
    """Write current notices to a new folder, one page envelope per line. Returns the notice count.

    Only keys and timestamps are sorted; the full rows are joined to their row numbers afterwards.
    """
    if size < 1:
        raise ValueError(f"a page needs room for a notice, got size {size}")
    ordered = with_global_row_number(
        latest_notices(stored, schemas.PUBLISHED),
        sort_keys(publication_order()),
        "row_no",
    )
    n_notices = ordered.count()
    page_number = expr(f"(row_no - 1) DIV {size} + 1")
    numbered_notice = struct("row_no", struct(*NOTICE.names).alias("notice"))
    envelopes = (
        stored.join(ordered.select(DOC_ID, "row_no"), DOC_ID)
        .groupBy(page_number.alias("numeroPagina"))
        .agg(sort_array(collect_list(numbered_notice))["notice"].alias("data"))
        .select(
            "data",
            lit(n_notices).alias("totalRegistros"),
            lit(-(-n_notices // size)).alias("totalPaginas"),
            "numeroPagina",
        )
    )
    envelopes.write.options(**_KEEP_NULLS_OPTIONS).json(folder)
    return n_notices


def read_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page number, size, and first and last key of each page from ``write_pages``."""
    pages = spark.read.schema(
        f"numeroPagina long, data array<struct<{KEY}:string>>"
    ).json(folder, mode="FAILFAST", lineSep="\n")
    return pages.select(
        col("numeroPagina").alias("pagina"),
        array_size("data").alias("n_records"),
        element_at("data", 1)[KEY].alias("first_key"),
        element_at("data", -1)[KEY].alias("last_key"),
    )


def agency_table(stored: DataFrame) -> DataFrame:
    """Build the agency dimension: one row per CNPJ (tax id), with its latest non-null name."""
    doc_id_if_named = when(isnotnull("razaoSocial"), col(DOC_ID))
    return (
        stored.select(DOC_ID, KEY, CNPJ, schemas.AGENCY_NAME)
        .where(isnotnull("cnpj"))
        .groupBy("cnpj")
        .agg(
            max_by("razaoSocial", doc_id_if_named).alias("razaoSocial"),
            count_distinct("razaoSocial").alias("n_names"),
            count_distinct(KEY).alias("n_notices"),
            count(lit(1)).alias("n_docs"),
        )
    )


def write_relational(stored: DataFrame, target: Table) -> dict[str, int]:
    """Write flattened notices and the ``agencies`` part that their ``cnpj`` foreign key references.

    Both are committed atomically, after a referential integrity check. Returns the row counts.
    """
    leaf_paths = [
        path for path in schemas.get_leaf_paths(NOTICE) if path != schemas.AGENCY_NAME
    ]
    with target.replacing() as pending:
        pending.write(agency_table(stored), AGENCIES)
        pending.write(
            stored.select(DOC_ID, "batch_id", "ingested_at", *leaf_paths, EXTRA)
        )
        foreign_keys = pending.read().select("cnpj").dropna().distinct()
        orphan = foreign_keys.join(pending.read(AGENCIES), "cnpj", "left_anti").first()
        if orphan:
            raise ValueError(f"notices refer to the unknown agency {orphan.cnpj!r}")
    return pending.counts
