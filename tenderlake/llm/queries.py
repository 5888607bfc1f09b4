"""Queries that run each operator over a full table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tenderlake.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    page_outcomes,
    pii,
    simhash,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from tenderlake.llm.batches import in_fold
from tenderlake.llm.pieces import default_piece_file
from tenderlake.llm.subwords import default_tokenizer_file
from tenderlake.session import new_scratch_path

TOXICITY_THRESHOLD = 0.7
URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seeds, and all its PII spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    seeds = F.filter("spans", lambda s: s["seed"])
    return pii.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.SEED_PATTERNS),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seeds)).cast("long").alias("n_discovered"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, paired with that item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return jaccard_join.cluster_documents(
        read(spark, data_dir, "documents"), count_links=False
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    return _with_held_out_flag(
        lm_scoring.fit_and_score(docs, ~held_out, default_tokenizer_file()), held_out
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents")
    lexicon = bpe.compile_lexicon(docs, default_tokenizer_file())
    return bpe.encode_documents(docs, lexicon, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on three quarters of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.fit_language_model(docs.where(~held_out))
    return _with_held_out_flag(language_id.identify_languages(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    lexicon = toxicity.fit_lexicon(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", "score", predicted, "n_hits"
    )
    return _with_held_out_flag(scores, held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return one payload index row per page."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    return warc.index_payloads(warc.read_archives(spark, archive_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth vector, excluding itself."""
    embeddings = read(spark, data_dir, "embeddings")
    index = vector_search.build_index(vector_search.quantize(embeddings))
    return vector_search.search(
        index, vector_search.quantize(embeddings.where("vec_id % 100 = 0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages, docs, labels = (
        read(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    outcomes = page_outcomes.label_pages(
        pages, page_outcomes.fit_page_classifier(docs, labels), TOXICITY_THRESHOLD
    )
    reputation = url_filter.fit_reputation(outcomes)
    return url_filter.classify_urls(pages, reputation, URL_RULES)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score by corpus frequency."""
    docs = read(spark, data_dir, "documents")
    aligned = token_alignment.align_texts(
        docs, default_tokenizer_file(), default_piece_file()
    )
    support = token_alignment.score_links(aligned, token_alignment.count_pairs(aligned))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    groups = token_alignment.format_groups(aligned).withColumn("groups_sha256", digest)
    per_text = groups.join(support.hint("merge"), "text_key").select(
        *token_alignment.TEXT_COLUMNS,
        *token_alignment.SIZE_COLUMNS,
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    return token_alignment.per_document(docs, per_text)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component at Hamming radius 4."""
    fingerprints = simhash.fingerprint_documents(read(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.group_fingerprints(fingerprints).withColumn(
        "fingerprint", hex_fingerprint
    )


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
