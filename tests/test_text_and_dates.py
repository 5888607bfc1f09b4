import re
import unicodedata
from datetime import date
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col

from tenderlake.functions.dates import (
    parse_date,
    date_prefix,
    to_iso_date,
    date_prefix_between,
)
from tenderlake.functions.money import money_sum
from tenderlake.functions.text import normalize_text, form_encode, join_list, words

SAMPLE_TEXTS = [
    "Aquisição  ESCOLAR",
    " Ação\t\r\nİß ",
    "ΟΔΟΣ Ёж",
    "한국 大学",
    "a b",
    "*~%7E+& /",
    "",
]


def evaluate_expression(spark, values, expression, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_normalize_text_matches_unicodedata(spark):
    def normalize(text):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        )
        return re.sub(r"[ \t\r\n]+", " ", "".join(base_chars).lower()).strip(" ")

    assert evaluate_expression(
        spark, [*SAMPLE_TEXTS, None], normalize_text("value")
    ) == [*map(normalize, SAMPLE_TEXTS), None]


def test_words_returns_alphanumeric_tokens(spark):
    assert evaluate_expression(spark, ["Pré-escolar_2ª, 大学!"], words("value")) == [
        ["pre", "escolar", "2ª", "大学"]
    ]


def test_form_encode_matches_quote_plus(spark):
    assert evaluate_expression(spark, SAMPLE_TEXTS, form_encode("value")) == [
        *map(quote_plus, SAMPLE_TEXTS)
    ]


def test_join_list_preserves_order_duplicates_and_empty_strings(spark):
    lists = [["b", "a", "b"], ["a", None, ""], [], None]
    assert evaluate_expression(spark, lists, join_list("value"), "array<string>") == [
        "b, a, b",
        "a, ",
        "",
        "",
    ]


def test_date_parsing_ignores_timezone_offset(spark):
    timestamps = [
        "2025-12-31T23:30:00-03:00",
        "2025-03",
        "2025-02-30",
        "0000-01-01",
        "2025-1-1 1",
        None,
    ]
    prefixes = ["2025-12-31", "2025-03", "2025-02-30", "0000-01-01", "2025-1-1 1", None]
    assert evaluate_expression(spark, timestamps, date_prefix("value")) == prefixes
    assert (
        evaluate_expression(spark, timestamps, parse_date("value"))
        == [date(2025, 12, 31)] + [None] * 5
    )


def test_date_prefix_between_matches_prefix_comparison(spark):
    timestamps = [
        "2025-01-08T23",
        "2025-01-09",
        "2025-01-19T23:59",
        "2025-01-19\U0001f600",
        "2025-01-1:",
        "2025-01-2",
        "2025-01-1",
    ]
    expected = [
        "2025-01-09" <= timestamp[:10] <= "2025-01-19" for timestamp in timestamps
    ]
    assert (
        evaluate_expression(
            spark,
            timestamps,
            date_prefix_between(col("value"), "2025-01-09", "2025-01-19"),
        )
        == expected
    )


@pytest.mark.parametrize(
    "text", ["2025-01-01", "20250230", "2025011", "２０２５０１０１"]
)
def test_to_iso_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        to_iso_date(text)


def test_money_sums_are_exact_in_any_order(spark):
    assert evaluate_expression(
        spark, [0.1, 1e300, 0.2, None, -1e300], money_sum(col("value")), "double"
    ) == [0.3]
