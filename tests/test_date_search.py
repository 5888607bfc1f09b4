"""The table by publication month, and pages by number and cursor. The dirty dates are made up."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from tenderlake.operators import paging
from tenderlake.operators.filters import NoticeSearch, search_notices
from tenderlake.plans import date_search
from tenderlake.schemas import KEY, MODALITY, PUBLISHED
from tenderlake.sources.table import Table
from tests.support import (
    make_document,
    make_input_df,
    page,
    get_formatted_plan,
    capture_physical_plans,
)

DIRTY_DATES = [
    None,
    "",
    "2025",
    "2025-0",
    "2025-03",
    "2025-02-30",
    "2025-1",
    "2025-13-01",
    "2025-00-10",
    "20/03/2025",
    " 2025-03-05",
    "2025-03-31T23:59:59-03:00",
    "2025-03x",
    "2025-0a",
    "2025/03/01",
]
MONTHS = [f"{2024 + n // 12}-{n % 12 + 1:02d}" for n in range(26)]
DATES = DIRTY_DATES + [
    f"{month}-{day}T08:00:00" for month in MONTHS for day in (10, 20)
]
FULL_YEAR_SEARCH = NoticeSearch("20250101", "20251231", modality=6)


@pytest.fixture(scope="module")
def dated(spark):
    table = Table.scratch(spark, "dated")
    notices = [
        {KEY: key, PUBLISHED: day, MODALITY: 6} for day in DATES for key in ("a", None)
    ]
    stored = [make_document(n, None) | notice for n, notice in enumerate(notices)]
    date_search.append_stored(make_input_df(spark, "stored_notices", stored), table)
    pages = [page(1, [*notices[::3], {"x": 1}, 7]), page(2, notices, http_status=500)]
    date_search.append_landed(make_input_df(spark, "notice_pages", pages), table)
    return table


def get_scanned_months(df):
    return sorted(
        {re.search(r"published_month=([^/]*)", path)[1] for path in df.inputFiles()}
    )


def collect_ordered(df):
    return sorted(df.collect(), key=lambda row: row.row_no)


def test_append_keeps_all_notices_without_rewriting_existing_rows(dated):
    n_stored = 2 * len(DATES)
    n_landed = len(range(0, 2 * len(DATES), 3)) + 1
    write_counts = [version.counts for version in dated.versions()]
    assert write_counts == [{"rows": n_stored}, {"rows": n_landed, "rejects": 2}]
    assert dated.read().count() == n_stored + n_landed
    assert dated.read().where(col("extra_json") == '{"x": 1}').count() == 1
    assert sorted(
        (r.source, r.source_id, r.reason) for r in dated.rejects().collect()
    ) == [("notice_pages", 1, "not_an_object"), ("notice_pages", 2, "http_error")]


def test_single_month_search_prunes_other_month_partitions(dated):
    matches_df = date_search.find_matches(
        dated, NoticeSearch("20250301", "20250331", modality=6)
    )
    assert get_scanned_months(matches_df) == ["2025-03", "malformed"]
    pruning_pattern = r"PartitionFilters: \[published_month\S* IN \(2025-03,malformed\)"
    assert re.search(pruning_pattern, get_formatted_plan(matches_df))


@pytest.mark.parametrize(
    "start, end",
    [
        ("20250101", "20251231"),
        ("20250215", "20250301"),
        ("20241231", "20260101"),
        ("19990101", "19990101"),
    ],
)
def test_partition_pruning_matches_full_scan(dated, start, end):
    search = NoticeSearch(start, end, modality=6)
    pruned_df = date_search.find_matches(dated, search)
    full_scan_df = search_notices(dated.read(), search)
    assert set(pruned_df.collect()) == set(
        full_scan_df.drop(date_search.PARTITION_MONTH).collect()
    )


def test_cursor_pagination_matches_offset_pagination(dated):
    all_rows = collect_ordered(
        date_search.paginate_matches(dated, FULL_YEAR_SEARCH, size=17)
    )
    cursor = None
    for page_number in range(1, all_rows[-1].pagina + 2):
        expected = [tuple(row)[:-1] for row in all_rows if row.pagina == page_number]
        page_rows = collect_ordered(
            date_search.next_page(dated, FULL_YEAR_SEARCH, cursor, size=17)
        )
        assert (
            page_rows
            == collect_ordered(
                date_search.search_page(dated, FULL_YEAR_SEARCH, page_number, 17)
            )
            == expected
        )
        cursor = page_rows[-1] if page_rows else None
    assert page_number > 5


def test_deep_cursor_page_uses_predicate_pushdown_and_top_k_within_its_month(dated):
    all_rows = collect_ordered(date_search.paginate_matches(dated, FULL_YEAR_SEARCH))
    cursor = next(row for row in all_rows if row[PUBLISHED] > "2025-11")
    next_page_df = date_search.next_page(dated, FULL_YEAR_SEARCH, cursor, size=2)
    plan = get_formatted_plan(next_page_df)
    assert get_scanned_months(next_page_df) == ["2025-11", "malformed"]
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert re.search(
        rf"PushedFilters: .*GreaterThan\({PUBLISHED},{cursor[PUBLISHED]}\)", plan
    )


def test_only_fragmented_month_partitions_are_compacted(spark, table):
    for n, days in enumerate(
        [["2025-01-05", "2025-02-05"], ["2025-02-06"], ["2025-02-07"]]
    ):
        rows = [make_document(n, "a", **{PUBLISHED: day, MODALITY: 6}) for day in days]
        date_search.append_stored(make_input_df(spark, "stored_notices", rows), table)
    rows_before = collect_ordered(date_search.paginate_matches(table, FULL_YEAR_SEARCH))
    files_before = table.read().inputFiles()
    assert date_search.compact_month_partitions(table, max_appends=2) == {
        "months": 1,
        "rows": 3,
    }
    assert date_search.compact_month_partitions(table, max_appends=1) == {
        "months": 0,
        "rows": 0,
    }
    assert [path in files_before for path in sorted(table.read().inputFiles())] == [
        True,
        False,
    ]
    assert collect_ordered(date_search.search_page(table, FULL_YEAR_SEARCH)) == [
        row[:-1] for row in rows_before
    ]


def test_rejects_table_not_partitioned_by_month(spark, table):
    table.append(make_input_df(spark, "stored_notices", [make_document(1, "a")]))
    with pytest.raises(ValueError, match="publication month"):
        date_search.find_matches(table, FULL_YEAR_SEARCH)


@pytest.fixture(scope="module")
def many(spark):
    group = when(col("id") % 7 > 0, col("id") % 3)
    df = spark.range(60_000).withColumns(
        {"group": group, "name": F.hex(F.hash("id") % 999)}
    )
    return df, df.orderBy(desc_nulls_last("group"), "name", "id").collect()


@pytest.mark.parametrize("number", [502, 3000, 5500, 6000, 6001])
def test_deep_page_is_selected_without_global_sort(many, number):
    df, sorted_rows = many
    actual = []
    plans = capture_physical_plans(
        lambda: actual.extend(
            collect_ordered(paging.select_page(df, ["-group", "name", "id"], number))
        )
    )
    offset = (number - 1) * 10
    assert actual == [
        (*row, n) for n, row in enumerate(sorted_rows[offset : offset + 10], offset + 1)
    ]
    assert not any("rangepartitioning" in plan for plan in plans)


def test_page_seek_converges_with_small_samples_and_terminates_on_ties(many):
    df, _ = many
    with mock.patch.multiple(paging, _NEAR=20, _SAMPLE_ROWS=100):
        page_rows = collect_ordered(paging.select_page(df, ["id"], 20_001, 2))
        assert [row.id for row in page_rows] == [40_000, 40_001]
        tied_rows = collect_ordered(paging.select_page(df, ["group"], 10_000, 2))
        assert [row.group for row in tied_rows] == [1, 1]
