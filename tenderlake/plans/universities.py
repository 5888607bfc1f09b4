"""Load, refresh and analyse the university directory.

An *institution* is a distinct pair of non-null country and name. Its domains are collected from
all of its rows, trimmed and lowercased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    zeroifnull,
)

from tenderlake import schemas
from tenderlake.functions.text import normalize_domains, normalize_text
from tenderlake.operators.components import connected_components
from tenderlake.operators.filters import filter_country
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.keyed import latest_notices, upsert_by_key
from tenderlake.operators.payloads import (
    select_accepted,
    bare_array,
    select_rejected,
    explode_payloads,
    with_typed_fields,
)
from tenderlake.operators.refine import flatten_universities
from tenderlake.plans.merges import deduplicate_with_rejects, write_merge
from tenderlake.schemas import AGENCY_NAME, CNPJ, VALUE
from tenderlake.session import checkpoint, checkpoint_with_metrics
from tenderlake.sources.relational import append_table, with_row_ids
from tenderlake.sources.table import REJECTS, ROWS, Table

SOURCE = "university_responses"
INSTITUTION_KEY = ["country", "name"]
_ARRIVAL_ORDER = ["fetched_at", "response_id", "pos"]


def append_universities(universities: DataFrame, database: str, table: str) -> None:
    """Flatten directory entries and append them to a relational table without deduplicating."""
    append_table(with_row_ids(flatten_universities(universities)), database, table)


def load_universities(
    responses: DataFrame,
    database: str,
    table: str,
    quarantine: Table,
    country: str | None = None,
) -> int:
    """Append the records from landed responses to a relational table and return the row count.

    ``database`` is the name of a catalog database, or the JDBC URL of an external one.
    """
    records = with_typed_fields(
        explode_payloads(responses, bare_array), schemas.UNIVERSITY_RECORD
    )
    flattened = flatten_universities(records, "response_id", "pos", "reason", "content")
    should_load = isnull("reason") & (
        lit(True) if country is None else col("country") == country
    )
    parsed, metrics = checkpoint_with_metrics(flattened, n=count_if(should_load))
    with quarantine.appending() as txn:
        txn.write(select_rejected(parsed, SOURCE, "response_id"), REJECTS)
        append_table(
            with_row_ids(filter_country(select_accepted(parsed), country)),
            database,
            table,
        )
    return metrics["n"]


def merge_universities(table: Table, responses: DataFrame) -> dict[str, int]:
    """Upsert landed responses into a flat table by country and name, and return the counts."""
    key_schema = schemas.build_struct(dict.fromkeys(INSTITUTION_KEY, schemas.STRING))
    records = with_typed_fields(explode_payloads(responses, bare_array), key_schema)
    deduplicated, rejects = deduplicate_with_rejects(
        records, INSTITUTION_KEY, _ARRIVAL_ORDER, SOURCE
    )
    incoming = flatten_universities(
        with_typed_fields(deduplicated, schemas.UNIVERSITY_RECORD), *_ARRIVAL_ORDER
    )
    table = table.pinned()
    merged = checkpoint(
        upsert_by_key(table.read(), incoming, INSTITUTION_KEY, _ARRIVAL_ORDER)
    )
    actions = merged.where(col("action") != "kept").select(*INSTITUTION_KEY, "action")
    with table.replacing() as txn:

        def write_rows() -> int:
            txn.write(merged.drop("action"))
            return txn.counts[ROWS]

        return write_merge(txn, write_rows, actions, rejects, "inserted", "updated")


def _explode_domains(universities: DataFrame) -> DataFrame:
    """Return distinct institution-domain pairs. Rows without domains yield a null domain."""
    with_valid_key = universities.dropna(subset=INSTITUTION_KEY)
    domain = explode_outer(normalize_domains("domains")).alias("domain")
    return checkpoint(with_valid_key.select(domain, *INSTITUTION_KEY).distinct())


def domain_index(universities: DataFrame) -> DataFrame:
    """Return each domain-institution pair with the number of institutions sharing the domain."""
    institution_domains = _explode_domains(universities).where(isnotnull("domain"))
    shared_domains = (
        institution_domains.groupBy("domain").count().where(col("count") > 1)
    )
    return (
        LookupTable(shared_domains, ["domain"])
        .join(institution_domains, "left")
        .select(
            "domain",
            *INSTITUTION_KEY,
            coalesce("count", lit(1)).alias("n_institutions"),
        )
    )


def region_counts(universities: DataFrame) -> DataFrame:
    """Count rows, distinct names and distinct domains by unnormalized country and state."""
    domains = posexplode_outer(normalize_domains("domains")).alias("pos", "domain")
    return (
        universities.select("country", "state_province", "name", domains)
        .groupBy("country", "state_province")
        .agg(
            count_if(zeroifnull("pos") == 0).alias("n_rows"),
            count_distinct("name").alias("n_universities"),
            count_distinct("domain").alias("n_domains"),
        )
    )


def universities_as_buyers(
    universities: DataFrame, notices: DataFrame, country: str
) -> DataFrame:
    """Aggregate the current notices per university, matching agencies on normalized name."""
    names = filter_country(universities, country).select("name").dropna().distinct()
    # Pre-aggregate by raw name and agency so that fewer names need to be normalized.
    buyers = (
        latest_notices(notices, AGENCY_NAME, CNPJ, VALUE)
        .groupBy("razaoSocial", "cnpj")
        .agg(count(lit(1)).alias("n"), F.sum(VALUE).alias("valor"))
        .withColumn("folded", normalize_text("razaoSocial"))
        .where(col("folded") != "")
        .groupBy("folded")
        .agg(
            F.sum("n").alias("n_notices"),
            count_distinct("cnpj").alias("n_agencies"),
            F.sum("valor").alias("total_valor"),
        )
    )
    joined = LookupTable(buyers, ["folded"]).join(
        names.withColumn("folded", normalize_text("name")), "left"
    )
    return joined.drop("folded").fillna(0)


def group_by_shared_domains(universities: DataFrame) -> DataFrame:
    """Group institutions that are connected, directly or transitively, by shared domains.

    The graph is bipartite, with institutions and domains as vertices, so a widely shared domain
    adds one edge per institution rather than one per pair of institutions.
    """
    vertex = to_json(struct(*INSTITUTION_KEY))
    institution_domains = _explode_domains(universities)
    edges = institution_domains.select(
        vertex.alias("a"), concat(lit("@"), "domain").alias("b")
    )
    institutions = institution_domains.groupBy(*INSTITUTION_KEY).agg(
        F.min("domain").alias("domain")
    )
    with_components = checkpoint(
        institutions.withColumn("vertex", vertex)
        .join(connected_components(edges), "vertex", "left")
        .drop("vertex")
    )
    groups = (
        with_components.where(isnotnull("component"))
        .groupBy("component")
        .agg(F.min("domain").alias("smallest"), count(lit(1)).alias("size"))
        .where(col("size") > 1)
    )
    return (
        LookupTable(groups, ["component"])
        .join(with_components, "left")
        .select(
            *INSTITUTION_KEY,
            coalesce("smallest", "domain").alias("group_domain"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
