import math

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm import queries, queries_sql, vector_search
from tenderlake.llm.vector_search import build_index, quantize, search
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(df, "vector", "score", "pivot"))


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        i: [math.floor(1024 * x) for x in vector] for i, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        dot_products = {
            i: sum(a * b for a, b in zip(quantized[query_id], v))
            for i, v in quantized.items()
        }
        scores = [(-product, i) for i, product in dot_products.items() if i != query_id]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("cell_rows", [40, 5000])
def test_search_matches_brute_force(spark, cell_rows):
    rng = np.random.default_rng(3)
    clustered = rng.normal(size=(6, 5))[rng.integers(6, size=600)] + rng.normal(
        0, 0.1, (600, 5)
    )
    rows = [
        *(clustered * rng.uniform(0.2, 2, (600, 1))).tolist(),
        *[[2.5, -2, 0, 1, 3]] * 300,
    ]
    rows += [[0] * 5, [], [1], [3e5, 1e-3, 3e5, 0, 0], [3e5, 2e-3, 3e5, 0, 0]]
    vectors = {i - 50: list(map(float, row)) for i, row in enumerate(rows)}
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0]]
    input_rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 2000),
        (None, [9.0]),
        (0, vectors[0]),
    ]
    query_ids = [i for i in vectors if i % 25 == 0 or i >= 850]
    df = make_embeddings_df(spark, input_rows)
    result_df = search(
        build_index(df, cell_rows), df.where(df.vec_id.isin([*query_ids, 2000]))
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, query_ids, 10
    )


def test_searches_large_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [
        [1, 0, 0],
        [0.5, 0.5, 0],
        [3e6, 0, 0],
        [-4e12, 4e12, 0],
        [0.25, 0, 1e300],
        [0, 0, 1],
    ]
    vectors = {i: list(map(float, row)) for i, row in enumerate(rows)}
    df = make_embeddings_df(spark, list(vectors.items()))
    index = build_index(df)
    result_df = search(index, df.where("vec_id < 3"), k=4)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(3), 4
    )
    with pytest.raises(Exception, match="score of 5 and 4 does not fit"):
        search(index, df.where("vec_id = 5"), k=1).collect()


def test_prunes_distant_annuli():
    scanned_counts = []

    class SpyArray(np.ndarray):
        def astype(self, dtype):
            scanned_counts.append(len(self))
            return np.asarray(self).astype(dtype)

    angles = np.linspace(0, np.pi, 5000)
    vectors = np.round(1e5 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    query_args = np.array([1000]), vectors[1000], np.array([np.iinfo(np.int64).min])
    results = vector_search._search_cell(
        vectors[0], 2, *query_args, distances, np.arange(5000), vectors.view(SpyArray)
    )
    assert len(results) == 2 and 0 < sum(scanned_counts) < 1000


def test_splits_skewed_pivot_by_distance_and_prunes_distant_cells(spark):
    vectors = {
        i: [100 * math.cos(i / 1000), 100 * math.sin(i / 1000)] for i in range(1600)
    }
    df = make_embeddings_df(spark, list(vectors.items()))
    index = build_index(df, cell_rows=50, max_pivots=1)
    [bands] = index.pivots.bands
    assert [band.shares for band in bands] == [range(n, n + 2) for n in range(0, 32, 2)]
    assert all(near.outer <= far.inner for near, far in zip(bands, bands[1:]))

    expected = brute_force_top_k(vectors, [300], 10)
    query_df = df.where("vec_id = 300")
    assert sorted(map(tuple, search(index, query_df).collect())) == expected
    bounded_query = query_df.toArrow().append_column(
        "floor", pa.array([expected[-1][-1]])
    )
    assert (
        0
        < len(
            list(
                vector_search._route_queries(
                    bounded_query.to_batches(), index.pivots, False
                )
            )
        )
        <= 3
    )


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    df = make_embeddings_df(spark, [(0, [1.0]), (1, [-1.0])])
    assert search(build_index(df), df.where("vec_id = 0")).collect() == [
        (0, 1, 1, -(1024**2))
    ]
    assert search(build_index(df), df.limit(0)).collect() == []
    assert search(build_index(df.limit(0)), df).collect() == []


def test_query_matches_sql_reference(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(
        result_df, queries_sql.NEAREST_BY_INNER_PRODUCT, sample_dir, "embeddings"
    )
