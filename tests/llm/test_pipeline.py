"""The languages and the email address in these tests are synthetic."""

import pytest

import corpus_pipeline
from tenderlake.llm.bpe import decode_documents
from tenderlake.llm.subwords import default_tokenizer_file
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_LANGUAGE_SYLLABLES = "zhö wrin gux ёл pfä"
UNKNOWN_LANGUAGE_SYLLABLES = "κα λο θη ψυ ξε"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = documents(spark, [generate_text(900, 25), None]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_applies_each_stage_and_preserves_clean_documents(spark, data_dir, tmp_path):
    clean_rows = [(i, generate_text(i, 80), "aa") for i in range(15)]
    clean_rows += [
        (i, generate_text(i, 80, OTHER_LANGUAGE_SYLLABLES), "bb") for i in range(15, 30)
    ]
    clean_rows += [
        (30, generate_text(30, 40_000), None),
        (
            31,
            f"{generate_text(31, 50)} {generate_text(31, 50, OTHER_LANGUAGE_SYLLABLES)}",
            None,
        ),
    ]
    dropped_by_stage = {
        "language_id": [
            (40, None, "aa"),
            (41, "", None),
            (42, generate_text(42, 100, UNKNOWN_LANGUAGE_SYLLABLES), None),
        ],
        "near_duplicates": [
            (50, generate_text(1, 80), "aa"),
            (51, f"{generate_text(2, 80)} mi", "aa"),
        ],
        "decontamination": [
            (60, f"{generate_text(60, 300)} {generate_text(900, 25)}", "aa")
        ],
    }
    pii_row = (70, f"{generate_text(70, 60)} me@example.org", "aa")
    rows = [
        *clean_rows,
        clean_rows[3],
        pii_row,
        (None, generate_text(80, 50), "aa"),
        *sum(dropped_by_stage.values(), []),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)
    docs = with_conflicting_columns(
        docs, "confidence", "component_id", "item_id", "_spans", "ids", "count"
    )

    remaining_ids = {row[0] for row in rows} - {None}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= {row[0] for row in dropped_by_stage.get(name, [])}
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    expected = [row[:2] for row in clean_rows] + [
        (70, f"{generate_text(70, 60)} <EMAIL>")
    ]
    decoded_df = decode_documents(encoded_df, default_tokenizer_file())
    assert sorted(map(tuple, decoded_df.collect())) == expected


@pytest.mark.parametrize(
    "rows, kept", [([], []), ([(1, None), (2, "some words"), (3, "4")], [2])]
)
def test_handles_empty_or_unlabelled_input(spark, data_dir, monkeypatch, rows, kept):
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", data_dir, f"{data_dir}/ids"])
    corpus_pipeline.main()
    assert [
        row.doc_id for row in spark.read.parquet(f"{data_dir}/ids").collect()
    ] == kept


def test_keeps_only_requested_languages(spark, data_dir):
    rows = [(i, generate_text(i, 60), "aa") for i in range(10)]
    rows += [
        (i, generate_text(i, 60, OTHER_LANGUAGE_SYLLABLES), "bb" if i < 20 else None)
        for i in range(10, 22)
    ]
    docs = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir, ["bb"])
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10, 22))
    with pytest.raises(ValueError, match="cc"):
        corpus_pipeline.keep_known_languages(spark, docs, data_dir, ["bb", "cc"])


def test_decontamination_ignores_common_word_benchmark_items(spark, tmp_path, caplog):
    benchmark = documents(spark, ["The", "zyx wvu", generate_text(900, 25)]).toDF(
        "item_id", "text"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [f"the {generate_text(i, 30)}" for i in range(20)]
    texts += [
        "the zyx wvu",
        *(f"{generate_text(i, 9)} {generate_text(900, 25)}" for i in range(10)),
    ]
    filtered_df = corpus_pipeline.drop_benchmark_leaks(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(20))
    assert "item 0 is set aside: 21 documents" in caplog.text
