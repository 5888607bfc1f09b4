"""Tests for filters, limits, pagination and their query plans. Malformed JSON is synthetic."""

import json
import re

import pytest
from pyspark.sql.functions import isnotnull, spark_partition_id

from tenderlake import schemas
from tenderlake.operators import filters, paging, saved_filters
from tenderlake.operators.filters import NoticeSearch
from tenderlake.plans import dashboards, loads
from tenderlake.queries import reads, reports
from tenderlake.sources.landed import read_table
from tests.support import make_document, make_input_df, get_formatted_plan


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        make_document(
            1,
            "a",
            orgaoEntidade={"cnpj": "0180"},
            unidadeOrgao={"ufSigla": "PE"},
            dataPublicacaoPncp="2025-12-31T23:30:00-03:00",
            codigoModalidadeContratacao=6,
            codigoModoDisputa=0,
            codigoMunicipioIbge="1",
            extra_json='{"n":18.0,"big":9007199254740993,"a\\"b":true}',
        ),
        make_document(
            2, "b", codigoModoDisputa=1, extra_json='{"n":"18","big":9007199254740992}'
        ),
        make_document(3, None, orgaoEntidade={"cnpj": "180"}, extra_json="broken"),
    ]
    return make_input_df(spark, "stored_notices", rows)


def ids(df) -> list[int]:
    return sorted(row.doc_id for row in df.collect())


@pytest.mark.parametrize(
    ("equals", "expected"),
    [
        (None, [1, 2, 3]),
        ({}, [1, 2, 3]),
        ({"orgaoEntidade.cnpj": "0180"}, [1]),
        ({"orgaoEntidade.cnpj": None}, [2]),
        ({"orgaoEntidade": None}, [2]),
        ({"codigoModoDisputa": 0.0}, [1]),
        ({"n": 18}, [1]),
        ({"n": "18"}, [2]),
        ({"n": None}, [3]),
        ({"big": 9007199254740993}, [1]),
        ({'a"b': True}, [1]),
        ({"OrgaoEntidade.cnpj": "0180"}, []),
        ({"n": 18, "codigoModoDisputa": 1}, []),
    ],
    ids=str,
)
def test_read_documents_applies_equality_filters(stored, equals, expected):
    result_df = filters.read_documents(stored, equals)
    assert ids(result_df) == expected
    assert result_df.columns == stored.columns


@pytest.mark.parametrize(
    "equals",
    [
        {"orgaoEntidade.cnpj": 180},
        {"codigoModoDisputa": "0"},
        {"codigoModoDisputa": False},
        {"codigoModoDisputa": 0.5},
        {"n": [18]},
    ],
    ids=str,
)
def test_find_documents_rejects_type_mismatch(stored, equals):
    with pytest.raises(TypeError):
        filters.find_documents(stored, equals)


def test_optional_filters_are_skipped_when_none(stored):
    for filter_fn, value in [
        (filters.filter_dispute_mode, 0),
        (filters.filter_state, "PE"),
        (filters.filter_municipality, "1"),
    ]:
        assert [ids(filter_fn(stored, None)), ids(filter_fn(stored, value))] == [
            [1, 2, 3],
            [1],
        ]
    assert ids(filters.filter_modality(stored, 6)) == [1]
    assert ids(filters.filter_publication_range(stored, "20251231", "20251231")) == [1]


def test_notice_search_validates_arguments_on_init():
    with pytest.raises(ValueError):
        NoticeSearch("20251231", "20250101", 6)
    with pytest.raises(TypeError):
        NoticeSearch("20250101", "20251231", 6, municipality=2690001)


def test_zero_limit_returns_all_rows_and_negative_limit_raises(stored):
    assert [ids(filters.limit_documents(stored, n)) for n in (0, 2, 10**6)] == [
        [1, 2, 3],
        [1, 2],
        [1, 2, 3],
    ]
    with pytest.raises(ValueError):
        filters.limit_documents(stored, -1)


def test_pagination_is_one_based_and_defaults_to_first_ten_rows(spark):
    assert sorted(
        row.id for row in paging.select_page(spark.range(25), ["id"]).collect()
    ) == list(range(10))
    for invalid_kwargs in ({"page": 0}, {"size": 0}):
        with pytest.raises(ValueError):
            paging.select_page(spark.range(25), ["id"], **invalid_kwargs)


def make_saved_filters_df(spark, *filter_specs):
    rows = [
        {"filter_id": n, "filter_json": text, "max_rows": limit}
        for n, (text, limit) in enumerate(filter_specs)
    ]
    return make_input_df(spark, "saved_filters", rows)


def test_rejected_filters_are_reported_with_reason(spark, stored):
    invalid_filters_df = make_saved_filters_df(
        spark, ("{}", -1), ("[]", 0), ("{", 0), ('{"n":[18]}', 0)
    )
    reasons = [
        row.reason
        for row in saved_filters.rejected_filters(invalid_filters_df)
        .orderBy("filter_id")
        .collect()
    ]
    assert reasons == [
        "negative_limit",
        "not_an_object",
        "not_an_object",
        "nested_value",
    ]
    assert saved_filters.evaluate_filters(stored, invalid_filters_df).count() == 0


def test_thousands_of_filter_path_sets_use_single_scan(spark, tmp_path):
    rows = [
        make_document(n, "k", extra_json=json.dumps({f"p{n}": {"q": n}, "r": 1}))
        for n in range(50)
    ]
    make_input_df(spark, "stored_notices", rows).write.parquet(str(tmp_path / "stored"))
    filter_texts = [
        json.dumps({f"p{n}.q": n, f"absent{n}": None, "r": n % 2}) for n in range(3000)
    ]
    matches_df = saved_filters.evaluate_filters(
        spark.read.parquet(str(tmp_path / "stored")),
        make_saved_filters_df(spark, *[(text, 0) for text in filter_texts]),
    )
    assert get_formatted_plan(matches_df).count("Location: ") == 1
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (n, n) for n in range(1, 50, 2)
    ]


def test_identical_filters_are_distributed_across_partitions(spark):
    documents_df = make_input_df(
        spark, "stored_notices", [make_document(n, "k") for n in range(40)]
    ).coalesce(1)
    matches_df = saved_filters.evaluate_filters(
        documents_df, make_saved_filters_df(spark, *[("{}", 30)] * 200)
    )
    partition_sizes = [
        row["count"]
        for row in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3000


def test_saved_filters_with_different_path_sets(spark, stored):
    filter_texts = [
        '{"n":18}',
        '{"big":9007199254740992}',
        '{"a\\"b":true}',
        '{"numeroControlePNCP":null}',
        "{}",
    ]
    matches_df = saved_filters.evaluate_filters(
        stored, make_saved_filters_df(spark, *[(text, 1) for text in filter_texts])
    )
    assert sorted((row.filter_id, row.doc_id) for row in matches_df.collect()) == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 1),
    ]


def test_embedded_delimiters_do_not_cause_false_matches(spark):
    members = [{"a": 'x","y', "b": "z"}, {"a": "x", "b": 'y","z'}]
    rows = [
        make_document(n, "k", extra_json=json.dumps(extra))
        for n, extra in enumerate(members)
    ]
    filters_df = make_saved_filters_df(
        spark, *[(json.dumps(extra), 0) for extra in members]
    )
    matches_df = saved_filters.evaluate_filters(
        make_input_df(spark, "stored_notices", rows), filters_df
    )
    assert sorted((row.filter_id, row.doc_id) for row in matches_df.collect()) == [
        (0, 0),
        (1, 1),
    ]


def test_search_text_requires_at_least_one_keyword(stored):
    with pytest.raises(ValueError):
        dashboards.search_text(stored, " ?! ")


def test_search_predicates_are_pushed_down_to_parquet_scan(spark, sample_dir):
    [pushed_filters] = [
        line
        for line in get_formatted_plan(
            reads.filter_municipality(spark, sample_dir)
        ).splitlines()
        if "PushedFilters" in line
    ]
    for predicate in (
        "LessThan(dataPublicacaoPncp,2025-12-32)",
        "EqualTo(unidadeOrgao.ufSigla,PE)",
        "EqualTo(codigoModalidadeContratacao,8)",
    ):
        assert predicate in pushed_filters


def test_dashboards_prune_unused_nested_columns(spark, sample_dir):
    [read_schema] = [
        line
        for line in get_formatted_plan(
            reports.rollup_by_place(spark, sample_dir)
        ).splitlines()
        if "ReadSchema" in line
    ]
    assert "orgaoEntidade:struct<cnpj:string>" in read_schema
    assert schemas.DESCRIPTION not in read_schema


def test_filtered_load_parses_each_page_once_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    parsed_df = loads.parse_page_notices(read_table(spark, sample_dir, "notice_pages"))
    plan = get_formatted_plan(
        parsed_df.where(isnotnull("reason") | loads.DEFAULT_SEARCH.condition())
    )
    # Fallback parses all use lambdas and are guarded by a failed initial parse and a size check.
    parse_calls = [
        call.partition("end of text")[0] for call in plan.split("parseJson")[1:]
    ]
    assert sum("lambda" not in text for text in parse_calls) == 1
    for line in plan.splitlines():
        if "parseJson" in line and "lambda" in line:
            guard_pattern = r"> 8388608|coalesce\(.*parseJson.*CASE WHEN .*>= 1000"
            assert re.search(guard_pattern, line.partition("lambda")[0])
    assert "Exchange" not in plan
    assert "Python" not in plan
