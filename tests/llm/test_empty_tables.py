import pyarrow.parquet as pq
import pytest

from tenderlake.llm import queries

QUERIES = [
    queries.archived_pages,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.languages,
    queries.near_duplicates,
    queries.nearest_vectors,
    queries.personal_data,
    queries.simhash_groups,
    queries.token_ids,
    queries.tokenizer_alignment,
    queries.toxicity_scores,
    queries.url_verdicts,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, query):
    for table in ("documents", "embeddings", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).count() == 0
