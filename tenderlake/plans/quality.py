"""Data profiling and data quality checks for notices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    find_in_set,
    isnotnull,
    isnull,
    lit,
    month,
    octet_length,
    sha2,
    split,
    unhex,
    when,
    year,
)

from tenderlake import schemas
from tenderlake.functions import json_values as J
from tenderlake.functions.dates import parse_date
from tenderlake.functions.text import normalize_text, is_blank, is_full_match
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.keyed import latest_notices
from tenderlake.operators.ordering import exact_percentiles
from tenderlake.operators.paths import count_paths
from tenderlake.operators.payloads import fetch_failure_reason
from tenderlake.operators.refine import refined_columns
from tenderlake.schemas import CNPJ, DESCRIPTION, DOC_ID, EXTRA, KEY, MODALITY, VALUE
from tenderlake.session import checkpoint
from tenderlake.sources.table import PART, ROWS, Table

QUARANTINED = "quarantined"
# Strings at least as long as a SHA-256 hex digest are compared by hash to reduce shuffle size.
_DIGEST_LENGTH = 64


def _rule_violation_conditions() -> dict[str, Column]:
    return {
        "key": ~is_full_match(KEY, r"\d{14}-\d-\d+/\d{4}"),
        "cnpj": ~is_full_match(CNPJ, r"\d{14}"),
        "uf": ~is_full_match(schemas.STATE, r"[A-Z]{2}"),
        "date": isnull(parse_date(schemas.PUBLISHED)),
        "value": col(VALUE) < 0,
    }


def check_notices(stored: DataFrame, target: Table) -> dict[str, int]:
    """Write valid documents as the table's rows and invalid ones to the ``quarantined`` part.

    Returns both row counts and the number of documents that violate each rule.
    """
    rules = _rule_violation_conditions()
    violated_rules = concat_ws(
        ",", *[when(condition, rule) for rule, condition in rules.items()]
    )
    routed = stored.withColumn("broken_rules", violated_rules).withColumn(
        PART, when(col("broken_rules") == "", ROWS).otherwise(QUARANTINED)
    )
    columns_by_part = {
        ROWS: stored.columns,
        QUARANTINED: [*stored.columns, "broken_rules"],
    }
    violation_flags = {
        rule: find_in_set(lit(rule), "broken_rules") > 0 for rule in rules
    }
    with target.replacing() as pending:
        violation_counts = pending.write_split(
            routed, columns_by_part, count_by=violation_flags
        )
    return pending.counts | violation_counts


def read_violations(target: Table) -> DataFrame:
    """Return one row per document and violated ``rule`` from the last ``check_notices`` run."""
    quarantined = target.latest().read(QUARANTINED)
    return quarantined.select(DOC_ID, explode(split("broken_rules", ",")).alias("rule"))


def profile_paths(pages: DataFrame) -> DataFrame:
    """Count the values and records for each path and JSON type in the landed records."""
    return count_paths(
        pages.where(fetch_failure_reason(pages).isNull()).select("payload")
    )


def schema_drift(stored: DataFrame) -> DataFrame:
    """Report when each untyped field was first and last ingested, per JSON type.

    ``is_new`` flags those that first appeared after the collection's first month.
    """

    def month_index(timestamp_col: str) -> Column:
        return year(timestamp_col) * 12 + month(timestamp_col)

    first_month = stored.agg(F.min(month_index("ingested_at"))).scalar()
    is_non_null_type = (col("json_type") != "null").cast("int")
    n_other_types = (
        F.sum(is_non_null_type).over(Window.partitionBy("member")) - is_non_null_type
    )
    return (
        J.with_json(stored, EXTRA, "extra")
        .select("ingested_at", explode(J.as_map("extra")).alias("member", "value"))
        .groupBy("member", J.json_type("value").alias("json_type"))
        .agg(
            count(lit(1)).alias("n_docs"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn("is_new", month_index("first_seen") > first_month)
        .withColumn("has_other_type", n_other_types > 0)
    )


def promote_fields(
    stored: DataFrame, fields: Mapping[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Extract typed columns from ``extra_json``, using expressions on the variant ``extra``."""
    parsed = J.with_json(stored, EXTRA, "extra")
    return parsed.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in fields.items()]
    )


def field_completeness(stored: DataFrame) -> DataFrame:
    """Return the null, blank and distinct counts for each refined column."""
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    string_columns = refined_columns() | {"valor": (col(VALUE) + 0.0).cast("string")}
    unpivoted = stored.select(
        *[column.alias(name) for name, column in string_columns.items()]
    ).unpivot([], list(string_columns), "field", "text")
    is_long = octet_length("text") >= _DIGEST_LENGTH
    value_key = when(is_long, sha2("text", 256)).otherwise(col("text"))
    counts = (
        unpivoted.groupBy(
            "field", value_key.alias("value"), is_blank("text").alias("is_blank")
        )
        .count()
        .groupBy("field")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("value"), col("count"))).alias("n_null"),
            F.sum(when(col("is_blank"), col("count"))).alias("n_blank"),
            count("value").alias("n_distinct"),
        )
    )
    fields = stored.sparkSession.range(1).select(
        explode(lit(list(string_columns))).alias("field")
    )
    return fields.join(counts, "field", "left").fillna(0)


def republished_notices(stored: DataFrame) -> DataFrame:
    """Find current notices with the same agency, value and normalized description as another.

    Each duplicate is labelled with its group's smallest key and size, which avoids a pairwise join.
    """
    match_keys = ["cnpj", VALUE, "digest"]
    normalized = stored.select(
        KEY, DOC_ID, CNPJ, VALUE, normalize_text(DESCRIPTION).alias("text")
    )
    digest = when(col("text") != "", unhex(sha2("text", 256)))
    notices = checkpoint(
        latest_notices(normalized, "cnpj", VALUE, digest.alias("digest")).dropna()
    )
    duplicate_groups = (
        notices.groupBy(*match_keys)
        .agg(F.min(KEY).alias("group_key"), count(lit(1)).alias("group_size"))
        .where(col("group_size") > 1)
    )
    return (
        LookupTable(duplicate_groups, match_keys)
        .join(notices, "inner")
        .select(KEY, "group_key", "group_size")
    )


def value_outliers(stored: DataFrame) -> DataFrame:
    """Return current notices whose value exceeds the exact 99th percentile of their modality."""
    current = latest_notices(stored, MODALITY, col(VALUE).alias("valor"))
    positive_values = checkpoint(
        current.where(isnotnull(MODALITY) & (col("valor") > 0)).drop(DOC_ID)
    )
    percentiles = exact_percentiles(
        positive_values, [MODALITY], "valor", {"median_valor": 50, "p99_valor": 99}
    )
    joined = LookupTable(percentiles, [MODALITY]).join(positive_values, "inner")
    return joined.where(col("valor") > col("p99_valor"))
