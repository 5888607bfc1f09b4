"""Totals, rankings and feeds over the current notices (the latest stored copy of each key).

Values are grouped without normalization, and null forms its own group. Sums ignore nulls and
default to 0 when there are no values.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    asc,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    date_diff,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from tenderlake import schemas
from tenderlake.functions.dates import parse_date, format_month
from tenderlake.functions.money import money_sum
from tenderlake.functions.text import extract_host, words
from tenderlake.operators.keyed import latest_notices, earliest_per_key
from tenderlake.operators.ordering import top_per_group
from tenderlake.operators.refine import refined_columns
from tenderlake.schemas import CNPJ, DOC_ID, KEY, MUNICIPALITY, PUBLISHED, STATE, VALUE
from tenderlake.session import checkpoint_with_metrics


def _uf() -> Column:
    return col(STATE).alias("uf")


def _n_notices() -> Column:
    return count(KEY).alias("n_notices")


def _n_agencies() -> Column:
    return count_distinct("cnpj").alias("n_agencies")


def _total_value() -> Column:
    return zeroifnull(F.sum(VALUE)).alias("total_valor")


def state_month_totals(documents: DataFrame) -> DataFrame:
    """Aggregate notice count, agency count and total value by state and publication month."""
    month = format_month(parse_date(PUBLISHED)).alias("month")
    return (
        latest_notices(documents, _uf(), month, CNPJ, VALUE)
        .groupBy("uf", "month")
        .agg(
            _n_notices(), count(VALUE).alias("n_valued"), _n_agencies(), _total_value()
        )
    )


def place_rollup(documents: DataFrame) -> DataFrame:
    """Roll up totals by municipality, state and country, with the granularity in ``level``."""
    current = latest_notices(documents, _uf(), MUNICIPALITY, CNPJ, VALUE)
    # A rollup of empty input returns no rows. An all-null row, which the aggregates ignore,
    # guarantees a grand total.
    padded = current.unionByName(
        documents.sparkSession.range(1).select(), allowMissingColumns=True
    )
    level = get(lit(["municipality", "state", "", "all"]), grouping_id().cast("int"))
    return (
        padded.rollup("uf", MUNICIPALITY)
        .agg(level.alias("level"), _n_notices(), _n_agencies(), _total_value())
        .where((col("n_notices") > 0) | (col("level") == "all"))
        .select("level", "uf", MUNICIPALITY, "n_notices", "n_agencies", "total_valor")
    )


def modality_status_totals(documents: DataFrame) -> DataFrame:
    """Return a cube of totals by modality and status, with each row's share of all notices."""
    dimensions = [
        col("modalidadeNome").alias("modalidade"),
        col(schemas.STATUS).alias("status"),
    ]
    base_totals, metrics = checkpoint_with_metrics(
        latest_notices(documents, *dimensions, VALUE)
        .groupBy("modalidade", "status")
        .agg(_n_notices(), F.sum(VALUE).alias(VALUE)),
        n_all=F.sum("n_notices"),
    )
    level = get(lit(["both", "modalidade", "status", "all"]), grouping_id().cast("int"))
    share = col("n_notices") / (metrics["n_all"] or 1)
    return (
        base_totals.cube("modalidade", "status")
        .agg(
            level.alias("level"), F.sum("n_notices").alias("n_notices"), _total_value()
        )
        .select(
            "level",
            "modalidade",
            "status",
            "n_notices",
            "total_valor",
            share.alias("share"),
        )
    )


def top_agencies(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` agencies by total value in each state, with their latest name."""
    agencies = (
        latest_notices(documents, _uf(), CNPJ, schemas.AGENCY_NAME, VALUE)
        .dropna(subset=["uf", "cnpj", VALUE])
        .groupBy("uf", "cnpj")
        .agg(
            max_by("razaoSocial", DOC_ID).alias("entidade"),
            _n_notices(),
            money_sum(col(VALUE)).alias("total_valor"),
        )
    )
    order = [desc(F.round("total_valor", 2)), asc("cnpj")]
    return top_per_group(agencies, ["uf"], order, n, "rank").select(
        "uf", "rank", "cnpj", "entidade", "n_notices", "total_valor"
    )


def newest_per_municipality(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently published notices per municipality, in the refined schema."""
    refined = [
        value.alias(name) for name, value in refined_columns().items() if name != "id"
    ]
    eligible = latest_notices(documents, MUNICIPALITY, PUBLISHED, *refined).where(
        isnotnull(MUNICIPALITY) & isnotnull(parse_date(PUBLISHED))
    )
    ranked = top_per_group(
        eligible, [MUNICIPALITY], [desc(PUBLISHED), asc(KEY)], n, "rank"
    )
    return ranked.withColumnRenamed(KEY, "id").select(
        MUNICIPALITY, "rank", *schemas.REFINED.names
    )


def daily_trend(documents: DataFrame, year: int) -> DataFrame:
    """Return daily, rolling 7-day and year-to-date totals for every day of ``year``.

    Only states that published in that year are included.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    lookback_start = year_start - timedelta(days=6)
    daily_totals = (
        latest_notices(documents, _uf(), parse_date(PUBLISHED).alias("day"), VALUE)
        .where(isnotnull("uf") & col("day").between(lookback_start, year_end))
        .groupBy("uf", "day")
        .agg(_n_notices(), _total_value())
    )
    # Each state now has at most one row per calendar day, so the collected map stays small.
    totals_by_day = map_from_entries(
        collect_list(struct("day", struct("n_notices", "total_valor")))
    )
    date_spine = explode(sequence(lit(lookback_start), lit(year_end))).alias("day")
    day_totals = try_element_at("by_day", "day")
    in_year = col("day") >= year_start
    state_window = Window.partitionBy("uf").orderBy("day")
    return (
        daily_totals.groupBy("uf")
        .agg(totals_by_day.alias("by_day"), bool_or(in_year).alias("is_active"))
        .where("is_active")
        .select("uf", "by_day", date_spine)
        .select(
            "uf",
            "day",
            zeroifnull(day_totals["n_notices"]).alias("n_notices"),
            zeroifnull(when(in_year, day_totals["total_valor"])).alias("valor"),
        )
        .select(
            "uf",
            "day",
            "n_notices",
            F.sum("n_notices")
            .over(state_window.rowsBetween(-6, 0))
            .alias("n_last_7_days"),
            F.sum("valor").over(state_window).alias("valor_year_to_date"),
        )
        .where(in_year)
    )


def source_system_totals(documents: DataFrame) -> DataFrame:
    """Aggregate notice count, agency count and total value by the source system link's host."""
    current = latest_notices(
        documents, extract_host(schemas.LINK).alias("host"), CNPJ, VALUE
    )
    return current.groupBy("host").agg(_n_notices(), _n_agencies(), _total_value())


def load_delay(documents: DataFrame) -> DataFrame:
    """Summarize the days from publication to first ingestion, by publication month."""
    copies = documents.where(isnotnull(KEY)).select(
        KEY,
        DOC_ID,
        parse_date(PUBLISHED).alias("day"),
        to_date("ingested_at").alias("stored"),
    )
    # Each month's histogram has one row per distinct delay in days, regardless of notice volume.
    histogram = (
        earliest_per_key(copies, [KEY], [DOC_ID])
        .where(isnotnull("day"))
        .groupBy(
            format_month("day").alias("month"), date_diff("stored", "day").alias("days")
        )
        .agg(count(lit(1)).alias("n"))
    )
    month_window = Window.partitionBy("month")
    reaches_median = F.sum("n").over(month_window.orderBy("days")) * 2 >= F.sum(
        "n"
    ).over(month_window)
    return (
        histogram.withColumn("past_middle", reaches_median)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_notices"),
            (F.sum(col("n") * col("days")) / F.sum("n")).alias("mean_days"),
            F.min(when(col("past_middle"), col("days"))).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def search_text(documents: DataFrame, query: str) -> DataFrame:
    """Return current notices whose description has every query term, ignoring case and accents.

    Every copy is matched before deduplication, so only the text of matching rows is shuffled.
    """
    terms = documents.sparkSession.range(1).select(words(lit(query))).first()[0]
    if not terms:
        raise ValueError(f"{query!r} has no word to search for")
    missing_terms = array_except(lit(terms), words(schemas.DESCRIPTION))
    result_fields = struct(
        _uf(), col(schemas.DESCRIPTION).alias("descricao"), col(VALUE).alias("valor")
    )
    candidates = documents.select(
        KEY, DOC_ID, when(array_size(missing_terms) == 0, result_fields).alias("match")
    )
    return latest_notices(candidates).where(isnotnull("match")).select(KEY, "match.*")
