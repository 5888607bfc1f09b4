"""Keyset and offset pagination without a global sort.

Keyset pagination is a filter, pushed down to the Parquet scan, followed by a top-k. For a high page
number, a cursor is located first by sampling pivot rows and counting the rows that precede them.

``order_by`` is a list of string or numeric column names and should have no ties. A leading ``-``
sorts descending. Nulls sort last in both directions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc_nulls_last, lit

from tenderlake.operators.ordering import rows_between

ROW_NO = "row_no"
# Maximum number of rows to skip between a cursor and the start of the requested page.
_NEAR = 5000
_SAMPLE_ROWS, _PIVOTS = 10_000, 16

Cursor = Row | Mapping[str, object]


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(n[1:]) if n[0] == "-" else asc_nulls_last(n) for n in order_by
    ]


def is_after_cursor(order_by: Sequence[str], last: Cursor | None) -> Column:
    """Return a predicate for rows that sort after the cursor ``last``. ``None`` matches all."""
    if last is None:
        return lit(True)
    predicate = lit(False)
    for name in reversed(order_by):
        column = col(name.removeprefix("-"))
        value = last[name.removeprefix("-")]
        if value is None:
            predicate = column.isNull() & predicate
        else:
            sorts_after = column < value if name[0] == "-" else column > value
            predicate = column.isNull() | sorts_after | ((column == value) & predicate)
    return predicate


def page_after(
    df: DataFrame,
    order_by: Sequence[str],
    last: Cursor | None = None,
    size: int = 10,
    offset: int = 0,
) -> DataFrame:
    """Return ``size`` rows with ``row_no``, starting ``offset`` rows after the cursor ``last``.

    ``last`` must contain the sort columns but need not still exist in ``df``. Numbering continues
    from its ``row_no``, if present.
    """
    if size < 1:
        raise ValueError(f"the page size counts from 1, got {size}")
    remaining = df.where(is_after_cursor(order_by, last))
    page = rows_between(
        remaining, sort_keys(order_by), offset + 1, offset + size, ROW_NO
    )
    cursor_row_no = last[ROW_NO] if last is not None and ROW_NO in last else 0
    return page.withColumn(ROW_NO, col(ROW_NO) + cursor_row_no)


def select_page(
    df: DataFrame, order_by: Sequence[str], page: int = 1, size: int = 10
) -> DataFrame:
    """Return a page by its 1-based number, with each row's global position as ``row_no``."""
    if page < 1 or size < 1:
        raise ValueError(
            f"page number and size count from 1, got page {page} of size {size}"
        )
    offset = (page - 1) * size
    if offset <= _NEAR:
        return page_after(df, order_by, None, size, offset)
    keys_df = df.select(*(name.removeprefix("-") for name in order_by))
    if (n_rows := keys_df.count()) <= offset:
        return page_after(df.limit(0), order_by)
    cursor = _seek_cursor(keys_df, order_by, n_rows, offset)
    return page_after(
        df, order_by, cursor, size, offset - (cursor[ROW_NO] if cursor else 0)
    )


def _seek_cursor(
    keys_df: DataFrame, order_by: Sequence[str], n_rows: int, position: int
) -> Cursor | None:
    """Find a cursor at or shortly before ``position``, including its ``row_no``.

    Each iteration samples the candidate rows and ranks a few pivots around the estimated position.
    This shrinks the search range roughly a hundredfold, using two scans and no shuffle.
    """
    cursor, start, end = None, 0, n_rows
    while position - start > _NEAR:
        sample_df = keys_df.sample(min(1.0, _SAMPLE_ROWS / (end - start)), seed=start)
        sample = (
            sample_df.orderBy(*sort_keys(order_by)).limit(2 * _SAMPLE_ROWS).collect()
        )
        estimated_index = len(sample) * (position - start) // (end - start)
        margin = 2 * math.isqrt(len(sample))
        pivots = sample[
            max(estimated_index - margin, 0) : estimated_index
            + margin : 2 * margin // _PIVOTS
            + 1
        ]
        counts = keys_df.agg(
            *(count_if(~is_after_cursor(order_by, row)) for row in pivots)
        ).collect()[0]
        ranked_pivots = [
            row.asDict() | {ROW_NO: start + n} for row, n in zip(pivots, counts)
        ]

        n_candidates = end - start
        if lower_pivots := [row for row in ranked_pivots if row[ROW_NO] <= position]:
            cursor, start = lower_pivots[-1], lower_pivots[-1][ROW_NO]
            keys_df = keys_df.where(is_after_cursor(order_by, cursor))
        if upper_pivots := ranked_pivots[len(lower_pivots) :]:
            keys_df = keys_df.where(~is_after_cursor(order_by, upper_pivots[0]))
            end = upper_pivots[0][ROW_NO]
        if end - start == n_candidates:
            # Only ties remain, so no pivot can narrow the range further.
            break
    return cursor
