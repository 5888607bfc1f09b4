"""Skew-aware operators match standard results while distributing hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tenderlake.operators.components import connected_components
from tenderlake.operators.joins import LookupTable
from tenderlake.operators.ordering import (
    exact_percentiles,
    rows_between,
    with_window_columns,
    top_per_group,
    with_global_row_number,
)
from tenderlake.plans.quality import value_outliers
from tenderlake.session import configured
from tests.support import (
    assert_same_rows,
    make_document,
    make_input_df,
    get_formatted_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("crowded")


@pytest.fixture
def skewed(spark):
    """Return 600 rows: 300 with one hot key, 100 with a null key and 200 across many rare keys."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{rng.randrange(60)}" for _ in range(200)]
    rng.shuffle(keys)
    rows = [(key, n, rng.choice([None, 1, 2, 3])) for n, key in enumerate(keys)]
    return spark.createDataFrame(rows, "key string, n long, value long")


@pytest.mark.parametrize("slices", ["1", "4", "23"])
def test_window_columns_match_native_window_functions(spark, skewed, slices):
    window = Window.partitionBy("key").orderBy("n")
    value = col("value")
    weight = col("n") % 3
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    delta = F.hash("n") % 4
    expected_df = skewed.select(
        "*",
        F.sum(weight).over(window).alias("so_far"),
        F.sum(weight).over(Window.partitionBy("key")).alias("in_all"),
        lag(value).over(window).alias("before"),
        lead(value).over(window).alias("after"),
        F.last(value, ignorenulls=True).over(preceding).alias("last_set"),
        F.sum(delta).over(window).alias("highest"),
    ).withColumn("highest", greatest(F.max("highest").over(preceding), lit(0)))
    with configured(spark, {"spark.sql.shuffle.partitions": slices}):
        actual_df = with_window_columns(
            skewed,
            ["key"],
            ["n"],
            running={"so_far": weight},
            total={"in_all": weight},
            previous={"before": value},
            following={"after": value},
            latest={"last_set": value},
            peak={"highest": delta},
        )
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def count_partitions_with_hot_key(df) -> int:
    return len(
        {
            row.task
            for row in df.withColumn("task", spark_partition_id()).collect()
            if row.key == "hot"
        }
    )


def test_window_columns_spread_hot_key_across_partitions(spark, skewed):
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            count_partitions_with_hot_key(
                with_window_columns(skewed, ["key"], ["n"], running={"rank": lit(1)})
            )
            > 3
        )


def test_lookup_join_spreads_many_hot_keys_across_partitions(spark):
    df = spark.range(150_000).select((col("id") % 1500).alias("key"), "id")
    lookup = LookupTable(
        spark.range(3000).selectExpr("int(id) AS key", "-id AS n"), ["key"]
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup.join(df, "left").withColumn("task", spark_partition_id())
        counts = (
            joined_df.groupBy("key", "n")
            .agg(count("*"), count_distinct("task"))
            .collect()
        )
    assert sorted(row[:3] for row in counts) == [
        (key, -key, 100) for key in range(1500)
    ]
    assert min(row[3] for row in counts) > 1


def test_global_row_numbers_are_consecutive_even_with_empty_partitions(spark, skewed):
    with configured(spark, {"spark.sql.shuffle.partitions": "9"}):
        for df in (skewed, skewed.where("n < 3"), skewed.where("n < 0")):
            numbered = with_global_row_number(df, [desc("n")], "position").collect()
            assert all(row.position == len(numbered) - row.n for row in numbered)
            assert len(numbered) == df.count()


@pytest.mark.parametrize(
    ("first", "last"), [(1, 3), (9_999, 10_000), (10_000, 10_002), (19_999, 30_000)]
)
def test_pagination_handles_small_and_large_offsets(spark, first, last):
    page_df = rows_between(spark.range(1, 20_001), ["id"], first, last, "position")
    assert sorted(map(tuple, page_df.collect())) == [
        (n, n) for n in range(first, min(last, 20_000) + 1)
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["n"], 3, "rank")
    assert "row_number(), 3, Partial" in get_formatted_plan(top_df)
    with pytest.raises(ValueError):
        top_per_group(skewed, ["key"], ["n"], 0, "rank")


def test_exact_percentiles_use_nearest_rank(skewed):
    values_df = skewed.select("key", (col("n") % 97).alias("value"))
    groups = {}
    for key, value in values_df.collect():
        groups.setdefault(key, []).append(value)
    expected = [
        {
            "key": key,
            "p50": sorted(values)[-(-len(values) // 2) - 1],
            "p99": sorted(values)[-(-99 * len(values) // 100) - 1],
        }
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            exact_percentiles(values_df, ["key"], "value", {"p50": 50, "p99": 99})
        ),
        expected,
    )


def test_outlier_detection_requires_100_values_per_group(spark):
    rows = [
        make_document(
            1000 * size + n,
            f"{size}-{n}",
            codigoModalidadeContratacao=size,
            valorTotalEstimado=float(n),
        )
        for size in (99, 100)
        for n in range(-1, size + 1)
    ]
    outliers_df = value_outliers(make_input_df(spark, "stored_notices", rows))
    assert [tuple(row) for row in outliers_df.collect()] == [
        ("100-100", 100, 100.0, 50.0, 99.0)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k3", 2), ("absent", 3), (None, 4)], "key string, x int"
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(
        collect_rows(lookup.join(skewed, how)),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_composite_key_lookup_matches_native_join(spark, skewed, how, key_type):
    df = skewed.withColumn("n", col("n") % 40)
    keys_df = df.where("n % 7 = 0").select("key", col("n").cast(key_type)).distinct()
    lookup_df = keys_df.withColumn("text", lit("x" * 500))
    with configured(spark, {"spark.tenderlake.broadcastBytes": "2000"}):
        lookup = LookupTable(lookup_df, ["key", "n"])
    assert not lookup.is_small
    assert_same_rows(
        collect_rows(lookup.join(df, how)),
        collect_rows(df.join(lookup_df, ["key", "n"], how)),
    )


def test_fan_out_join_spreads_hot_key_across_partitions(spark, crowded):
    df = spark.range(15).withColumn("key", lit("hot"))
    lookup_df = spark.range(50).select(
        lit("hot").alias("key"), col("id").alias("partner")
    )
    joined_df = LookupTable(lookup_df, ["key"], fans_out=True).join(df, "inner")
    assert joined_df.distinct().count() == joined_df.count() == 750
    assert count_partitions_with_hot_key(joined_df) > 2


def test_top_per_group_supports_large_limits(spark, crowded):
    df = spark.range(4000).withColumn("key", when(col("id") % 2 == 0, "even"))
    top_df = top_per_group(df, ["key"], [desc("id")], 1500, "rank")
    assert sorted(row[::2] for row in top_df.collect()) == [
        (n, 2000 - n // 2) for n in range(1000, 4000)
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, x int")
    assert (
        count_partitions_with_hot_key(
            LookupTable(lookup_df, ["key"]).join(skewed, "left")
        )
        > 2
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    narrow_df = spark.createDataFrame([("hot", "x")], "key string, text string")
    wide_df = narrow_df.withColumn("text", repeat("text", 5000))
    with configured(spark, {"spark.tenderlake.broadcastBytes": "1000"}):
        assert LookupTable(narrow_df, ["key"]).is_small
        assert not LookupTable(wide_df, ["key"]).is_small
    assert "Broadcast" not in get_formatted_plan(
        LookupTable(narrow_df, ["key"]).join(skewed, "left", unique=True)
    )


def test_connected_components_finds_long_chain_star_and_disjoint_pairs(spark):
    rng = random.Random(5)
    chain = [f"c{n}" for n in rng.sample(range(400), 400)]
    groups = [
        chain,
        ["hub"] + [f"h{n}" for n in range(200)],
        ["x\x00a", "y"],
        ["x\x00b", "z"],
    ]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, group[0]) for group in groups[1:] for leaf in group[1:]],
    ]
    components = {}
    for vertex, component in connected_components(
        spark.createDataFrame(edges * 2, "a string, b string")
    ).collect():
        components.setdefault(component, []).append(vertex)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, groups))
