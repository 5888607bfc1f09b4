"""Column expressions for strings and string arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    trim,
    url_encode,
    when,
)

_WORD = r"[\p{L}\p{N}]+"


def join_list(items: Column | str) -> Column:
    """Join the non-null elements with a comma and a space. A null array gives an empty string."""
    return concat_ws(", ", items)


def _lower_without_accents(text: Column | str) -> Column:
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    is_ascii = coalesce(octet_length(text) == length(text), lit(True))
    text_col = col(text) if isinstance(text, str) else text
    return lower(
        when(is_ascii, text_col).otherwise(regexp_replace(decomposed, r"\p{M}+", ""))
    )


def normalize_text(text: Column | str) -> Column:
    """Strip accents, convert to lowercase, collapse whitespace and trim.

    Spark has no Unicode decomposition function, so non-ASCII text goes through the ICU library that
    Spark bundles for collations. Spark only allows such a call in a projection or filter, so alias
    the result in a ``select`` before using it as a grouping or join key.
    """
    return trim(
        regexp_replace(_lower_without_accents(text), r"[ \t\r\n]{2,}|[\t\r\n]", " ")
    )


def words(text: Column | str) -> Column:
    """Extract the alphanumeric tokens in order, normalized as in ``normalize_text``."""
    return regexp_extract_all(_lower_without_accents(text), lit(_WORD), 0)


def is_blank(text: Column | str) -> Column:
    return rlike(text, lit(r"\A[ \t\r\n]*+\z"))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches, including any trailing newline. Null gives false."""
    return coalesce(rlike(text, lit(rf"\A(?:{pattern})\z")), lit(False))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of an HTTP(S) URL without ``www.``, or null for other input."""
    host = regexp_extract(lower(trim(url)), r"\Ahttps?://(?:www\.)?+([^/:?#]*)", 1)
    return nullif(host, lit(""))


def form_encode(value: Column | str) -> Column:
    """URL-encode a query string value: ``+`` for a space, ``%XX`` for reserved bytes."""
    encoded = url_encode(value)
    return replace(replace(encoded, lit("*"), lit("%2A")), lit("%7E"), lit("~"))


def build_query_string(param_columns: dict[str, str]) -> Column:
    """Build ``name=value`` pairs from columns, omitting nulls but keeping 0 and empty strings."""
    pairs = [
        concat(lit(f"{name}="), form_encode(col(column).cast("string")))
        for name, column in param_columns.items()
    ]
    return concat_ws("&", *pairs)


def normalize_domains(domains: Column | str) -> Column:
    """Trim, lowercase and deduplicate an array of domains, dropping null and empty entries."""
    normalized = transform(domains, lambda domain: lower(trim(domain)))
    return array_distinct(F.filter(normalized, lambda domain: domain != ""))
