"""Label web pages as good or bad from their text, for a crawl that has no reviewed outcomes.

Two models are trained on labelled documents: a toxicity lexicon (see ``toxicity``), and a logistic
regression that predicts low quality from character-class frequencies. The URL is never used as a
feature, so a host's reputation depends on its content rather than its name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from tenderlake.llm.batches import uniform, select_text_columns
from tenderlake.llm.toxicity import Lexicon, fit_lexicon, score_toxicity

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<[^<>]*+>"
# Symbols, punctuation, uppercase letters, digits, and standalone symbols or punctuation.
# Each count is normalized by the number of non-whitespace characters.
_FEATURE_PATTERNS = r"\p{S}", r"\p{P}", r"\p{Lu}", r"\p{N}", r" [\p{S}\p{P}]++ "
# Named HTML entities that decode to ASCII symbols.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class PageClassifier:
    """A toxicity lexicon and the low-quality model's weights: the intercept, then one per feature."""

    lexicon: Lexicon
    weights: Sequence[float]


def fit_page_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> PageClassifier:
    """Train on the documents with 0/1 ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Each model uses at most ``max_examples`` labelled rows, sampled by id hash and not truncated.
    Null labels are ignored, and the quality model also skips blank texts. Unless both quality
    classes are present, no page is classified as low quality; unless both toxicity classes are
    present, the default lexicon is used.
    """
    quality_labels = labels.where(isnotnull("quality")).select("doc_id", "quality")
    fraction = max_examples / max(quality_labels.count(), 1)
    sampled = (
        quality_labels.where(uniform("doc_id") < fraction)
        .orderBy(uniform("doc_id"))
        .limit(max_examples)
    )
    examples = (
        select_text_columns(docs)
        .join(broadcast(sampled), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    training_df = _with_length(examples).select(
        (col("quality") == 0).cast("double"), *_quality_features()
    )
    rows = np.array(sorted(training_df.dropna().collect()), float).reshape(
        -1, len(_FEATURE_PATTERNS) + 1
    )
    return PageClassifier(
        fit_lexicon(docs, labels, max_examples=max_examples),
        _fit_logistic_regression(rows),
    )


def label_pages(
    pages: DataFrame, classifier: PageClassifier, toxicity_threshold: float = 0.7
) -> DataFrame:
    """Return ``url`` and ``bad``: whether the text of ``html`` is toxic or predicted low quality.

    Pages with no HTML or no visible text get a null label, and a low-quality probability of exactly
    0.5 counts as good. Pages are not truncated. Each input row yields one output row, including
    duplicates and rows with a null URL. Other columns are ignored, and empty input yields no rows.
    """
    null_id = lit(None).cast("long").alias("doc_id")
    texts = _with_length(
        pages.select(null_id, "url", extract_visible_text(col("html")).alias("text"))
    )
    intercept, *weights = classifier.weights
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, _quality_features())),
        lit(intercept),
    )
    scored = score_toxicity(
        texts.withColumn("poor", log_odds > 0), classifier.lexicon, "url", "poor"
    )
    is_bad = col("poor") | (col("score") >= toxicity_threshold)
    return scored.select("url", when(isnotnull("poor"), is_bad).alias("bad"))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's visible text, replacing tags and unsupported HTML entities with spaces."""
    supported_entities = "|".join(entity[1:] for entity in _HTML_ENTITIES)
    text = regexp_replace(
        html, rf"{_MARKUP_PATTERN}|&(?!{supported_entities})#?\w{{1,8}};", " "
    )
    for entity, char in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(char))
    return text


def _with_length(texts: DataFrame) -> DataFrame:
    return texts.withColumn("length", length(regexp_replace("text", r"\s+", "")))


def _quality_features() -> list[Column]:
    """Return the quality feature columns, which are null for blank text."""
    return [
        try_divide(regexp_count("text", lit(pattern)), "length").alias(f"trait_{i}")
        for i, pattern in enumerate(_FEATURE_PATTERNS)
    ]


def _fit_logistic_regression(rows: np.ndarray) -> list[float]:
    """Fit L2-regularized weights to ``(label, *features)`` rows using Newton's method."""
    labels = rows[:, 0]
    design = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    weights = np.zeros(design.shape[1])
    penalty = _L2_PENALTY * np.eye(design.shape[1])
    for _ in range(30 if 0 < labels.sum() < len(rows) else 0):
        p = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights.tolist()
