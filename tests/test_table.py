import os
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tenderlake import schemas
from tenderlake.session import get_shared_dir
from tenderlake.sources import storage
from tenderlake.sources.landed import read_collection
from tenderlake.sources.table import Table


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def make_failing_df(spark):
    """Return a DataFrame whose last task fails, simulating a partially completed write."""
    return spark.range(0, 40, numPartitions=4).withColumn(
        "id", when(col("id") < 39, col("id")).otherwise(raise_error("made-up failure"))
    )


def test_appends_accumulate_and_replace_can_read_from_same_table(spark, table):
    assert [table.append(spark.range(2)), table.append(spark.range(1))] == [2, 1]
    assert ids(table) == [0, 0, 1]
    assert table.replace(table.read().distinct()) == 2
    table.append(spark.range(5, 6))
    assert ids(Table(spark, table.path)) == [0, 1, 5]
    assert table.versions()[0].read().count() == 2


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_raises_and_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, make_failing_df(spark))
    assert ids(table) == [0, 1, 2]
    table.append(spark.range(3, 4))
    assert ids(table) == [0, 1, 2, 3]


def test_multi_part_commit_is_atomic(spark, table):
    with pytest.raises(Exception, match="made-up failure"), table.appending(
        "first"
    ) as draft:
        draft.write(spark.range(3))
        draft.write(make_failing_df(spark), "outcomes")
    assert table.versions() == []
    assert table.find("first") is None


def test_empty_append_leaves_no_files(spark, table):
    assert table.append(spark.range(0)) == 0
    assert os.listdir(table.path) == []


def test_replace_with_empty_df_truncates_table(spark, table):
    table.append(spark.range(3))
    table.replace(spark.range(0))
    assert table.read().columns == ["id"]
    assert ids(table) == []


def test_initial_data_is_read_until_it_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path / "adopted"), initial=spark.range(2))
    table.append(spark.range(7, 8))
    assert ids(table) == [0, 1, 7]
    table.replace(spark.range(1))
    assert ids(table) == [0]


def test_append_supports_schema_evolution(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", lit("new")))
    assert sorted(map(tuple, table.read().collect())) == [(0, None), (1, "new")]


def test_versions_can_use_different_partitioning(spark, table):
    df = spark.range(2).withColumn("group", lit("007"))
    table.append(df)
    with table.appending() as draft:
        draft.write(df, partition_by=["group"])
    assert [row.group for row in table.read().collect()] == ["007"] * 4


def test_obsolete_folders_lists_only_replaced_rows_and_failed_writes(spark, table):
    with table.appending() as first_draft:
        first_draft.write(spark.range(1))
        first_draft.write(spark.range(1), "outcomes")
    with pytest.raises(OSError), table.replacing() as failed_draft:
        failed_draft.write(spark.range(2))
        raise OSError
    table.replace(spark.range(3))
    with table.appending() as active_draft:
        active_draft.write(spark.range(1))
        assert table.obsolete_folders() == [
            f"{first_draft.path}/part=rows",
            failed_draft.path,
        ]


def test_conflicting_concurrent_write_is_rejected(spark, table):
    with pytest.raises(RuntimeError, match="another job"), table.replacing() as draft:
        draft.write(spark.range(1))
        Table(spark, table.path).append(spark.range(5, 6))
    assert ids(table) == [5]


def test_commit_marker_race_rejects_one_writer(spark, table):
    other_writer = Table(spark, table.path)
    original_rename = storage.rename

    def rename_after_concurrent_commit(*args):
        with mock.patch.object(storage, "rename", original_rename):
            other_writer.append(spark.range(5, 6), "other")
        original_rename(*args)

    with mock.patch.object(storage, "rename", rename_after_concurrent_commit):
        with pytest.raises(RuntimeError, match="another job"):
            table.replace(spark.range(1), "own")
    assert ids(table) == ids(Table(spark, table.path)) == [5]
    assert table.find("own") is None and table.find("other").number == 1


def test_commit_does_not_scan_version_history(spark, table):
    for n in range(70):
        with table.appending(f"batch-{n}") as draft:
            draft.marks["last"] = n
    reopened_table = Table(spark, table.path)
    with mock.patch.object(
        storage, "_resolve", wraps=storage._resolve
    ) as file_operations:
        assert reopened_table.find("batch-70") is None
        with reopened_table.appending("batch-70") as draft:
            assert (draft.number, draft.marks) == (71, {"last": 69})
    assert file_operations.call_count < 30
    assert [reopened_table.find(f"batch-{n}").number for n in (0, 70)] == [1, 71]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    def write_partitioned(draft, row_ids):
        df = spark.createDataFrame([(n, n % 3) for n in row_ids], "id long, _third int")
        draft.write(df, partition_by=["_third"])

    for row_ids in (range(6), [6, 7]):
        with table.appending() as draft:
            write_partitioned(draft, row_ids)
    with table.rewriting(["_third=0", "_third=2"]) as draft:
        write_partitioned(draft, [30])
    assert table.read().columns == ["id"]
    assert ids(Table(spark, table.path)) == [1, 4, 7, 30]
    assert [path.rpartition("/")[2] for path in table.obsolete_folders()] == [
        "_third=0",
        "_third=2",
        "_third=0",
    ]
    with table.rewriting(["_third=1"]) as draft:
        write_partitioned(draft, [])
    assert ids(table) == [30]


def test_reading_a_missing_collection_fails(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_collection(spark, table.path, schemas.STORED_NOTICES)


def test_read_collection_supports_tables_and_plain_parquet(spark, table, tmp_path):
    table.append(spark.range(3))
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    assert [
        read_collection(spark, path).count()
        for path in (table.path, str(tmp_path / "plain"))
    ] == [3, 2]


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
