"""Corpus preprocessing: language filtering, deduplication, decontamination, PII masking, encoding.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return the columns of ``docs``. ``run`` materializes each result as Parquet in the
shared directory and reads it back, so losing an executor recomputes at most part of one stage.

Usage: ``spark-submit corpus_pipeline.py <data directory> <new output directory>``.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tenderlake.llm import bpe, decontamination, jaccard_join, language_id, pii
from tenderlake.llm.queries import read
from tenderlake.llm.subwords import default_tokenizer_file
from tenderlake.operators.joins import LookupTable
from tenderlake.session import build_session, checkpoint, new_scratch_path

log = logging.getLogger(__name__)

MIN_LANGUAGE_CONFIDENCE = 0.6


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Rows with a null id cannot be checked, so they are dropped too."""
    rejected_ids = LookupTable(rejected_df.select("doc_id").distinct(), ["doc_id"])
    return rejected_ids.join(
        docs.where(col("doc_id").isNotNull()), "left_anti", unique=True
    )


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` with at least ``MIN_LANGUAGE_CONFIDENCE``.

    By default, any known language is accepted. Null texts, texts without letters and texts in an
    unknown script are dropped. A text that mixes known languages is assigned its dominant one. The
    model is trained on the documents with a ``lang`` label; if there are none, only texts without
    letters are dropped. Requesting a language the model was not trained on raises ValueError.

    Texts are not truncated, duplicate rows get the same result, and other columns are unchanged.
    """
    model = language_id.fit_language_model(docs)
    if unknown_languages := set(languages or ()) - set(model.languages):
        raise ValueError(f"no document is labelled as {sorted(unknown_languages)}")
    if not model.languages:
        return docs.where(col("doc_id").isNotNull() & col("text").rlike(r"\p{L}"))
    is_target_language = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    is_low_confidence = col("confidence") < MIN_LANGUAGE_CONFIDENCE
    return _exclude_rejected(
        docs,
        language_id.identify_languages(docs, model).where(
            is_low_confidence | ~is_target_language
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Texts without words are not considered duplicates of each other. Rows that share an id are
    deduplicated to one. Texts are compared in full, and other columns are unchanged.
    """
    clusters_df = jaccard_join.cluster_documents(docs, count_links=False)
    canonical_df = _exclude_rejected(
        docs, clusters_df.where(col("doc_id") != col("component_id"))
    )
    # Only rows with a duplicate id need to be shuffled.
    duplicate_ids = LookupTable(
        docs.groupBy("doc_id").count().where("count > 1").drop("count"), ["doc_id"]
    )
    if duplicate_ids.table.isEmpty():
        return canonical_df
    deduplicated_df = duplicate_ids.join(canonical_df, "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return duplicate_ids.join(canonical_df, "left_anti").unionByName(deduplicated_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Items that are just common phrases are logged and ignored. Null and empty texts are kept. Texts
    are searched in full, duplicate rows get the same result, and other columns are unchanged.
    """
    benchmark_df = read(spark, data_dir, "benchmark")
    matches_df = checkpoint(decontamination.find_contamination(docs, benchmark_df))
    common_phrases = LookupTable(
        decontamination.find_common_phrases(matches_df, docs.count()), ["item_id"]
    )
    for item_id, n_documents in common_phrases.table.toLocalIterator():
        log.warning(
            "benchmark item %s is set aside: %d documents have it", item_id, n_documents
        )
    return _exclude_rejected(docs, common_phrases.join(matches_df, "left_anti"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    No rows are dropped, null texts stay null, long texts are masked in full, and other columns are
    unchanged.
    """
    masked_df = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, ``n_tokens`` and the packed token ``ids``.

    Null and empty texts have no tokens. Texts are not truncated, and other columns are ignored.
    """
    return bpe.encode_documents(
        docs, bpe.compile_lexicon(docs, default_tokenizer_file())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession, data_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``. Empty input yields no rows."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        options = {"languages": languages} if stage is keep_known_languages else {}
        stage(spark, docs, data_dir, **options).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    parser.add_argument(
        "--languages", nargs="+", help="keep only these; default: all learned"
    )
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    run(spark, args.data, args.languages).write.parquet(args.output)


if __name__ == "__main__":
    main()
