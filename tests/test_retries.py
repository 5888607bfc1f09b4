"""Task retries after a partial failure do not affect output rows or counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tenderlake.plans import changes, loads, merges
from tenderlake.session import register_pickle_by_value
from tenderlake.sources.landed import read_table
from tenderlake.sources.table import Table
from tests.support import assert_same_rows, collect_rows

register_pickle_by_value(__name__)


def flaky(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits them."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (lambda table, pages: loads.load_raw(pages, table), ["notice_pages"]),
        (merges.merge_raw, ["notice_pages"]),
        (changes.apply_change_log, ["notice_patches", "notice_deletions"]),
    ],
    ids=["load", "merge", "replay"],
)
def test_task_retries_do_not_change_job_results(
    spark, awkward_dir, tmp_path, job, inputs
):
    def run_job(name, transform):
        stored_df, *input_dfs = (
            transform(read_table(spark, awkward_dir, table))
            for table in ["stored_notices", *inputs]
        )
        table = Table(spark, str(tmp_path / name), stored_df)
        counts = job(table, *input_dfs)
        return (
            counts,
            collect_rows(table.latest().read()),
            collect_rows(table.rejects()),
        )

    counts, rows, rejects = run_job("disturbed", flaky)
    expected_counts, expected_rows, expected_rejects = run_job("calm", lambda df: df)
    assert counts == expected_counts
    assert_same_rows(rows, expected_rows)
    assert_same_rows(rejects, expected_rejects)
