"""Score toxicity with a weighted lexicon, matched by Aho-Corasick on normalized text.

Normalization reverses common obfuscations: Unicode compatibility forms, homoglyphs, accents,
invisible characters and leetspeak. A text's weighted hits are divided by its length, and a logistic
function converts that density to a probability.

The lexicon is seeded with a few common insults. Labeled documents are used to learn more toxic
words and stems, in any language, and to fit the logistic coefficients.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    exp,
    flatten,
    length,
    log,
    size,
    zeroifnull,
)

from tenderlake.llm.batches import slice_batches, uniform, select_text_columns
from tenderlake.session import checkpoint_with_metrics

# Common English insults. A trailing * makes the term a prefix match.
_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "moron",
    "morons",
    "scum",
    "scumbag*",
    "shit",
    "stupid",
)
SEED_TERMS = dict.fromkeys(_INSULTS, 1.0)
# Allowlist of harmless phrases that contain a potentially toxic word.
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "clown fish",
    "idiot proof",
    "no stupid questions",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Cyrillic and Greek homoglyphs, mapped to their Latin equivalents.
_HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁαβεικνορτυχ", "abekmhopctyxsijdabeikvoptux"))
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
_HOMOGLYPHS |= dict(zip("ΖΗΜΝΥ", "zhmny"))
# The digit 1 can mean i or l. Normalized text is lowercase, so a capital is a safe placeholder.
_I_OR_L = "I"
_SUBSTITUTIONS = str.maketrans("0134578@$!", f"o{_I_OR_L}eastbasi")
# Substitute digits next to a letter, symbols only before a letter, and ! only inside a word.
_SUBSTITUTION_PATTERN = regex.compile(
    r"[0134578@$!](?:(?<=\p{L}\d)\d*|[0134578@$!]{0,3}+(?=\p{L})(?<!(?<!\p{L})!))"
)
_STEM_LENGTHS = range(4, 9)
# Thresholds for a learned term: toxic documents, newly covered documents and log-likelihood ratio.
_MIN_DOCUMENTS = 3
_MIN_NEW_DOCUMENTS = 2.5
_MIN_EVIDENCE = 6.0
# Smoothing added to every word count, so that a single hit does not flag a short text.
_LENGTH_PRIOR = 100
# Density of a text with no hits, which keeps the log density finite.
_MIN_DENSITY = 1e-3

Batches = Iterator[pa.RecordBatch]


class _TranslationTable(dict):
    """Lazy ``str.translate`` table: lowercases, strips marks and maps punctuation to spaces."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if unicodedata.category(char) in ("Cf", "Mn"):
            self[code] = ""
        elif char.isalnum() or char in "@$!":
            self[code] = _HOMOGLYPHS.get(char) or _HOMOGLYPHS.get(
                char.lower(), char.lower()
            )
        else:
            self[code] = " "
        return self[code]


class TextNormalizer:
    """Normalizes text into a list of plain lowercase words."""

    def __init__(self):
        self._letters = _TranslationTable()

    def __call__(self, text: str) -> list[str]:
        return self._spaced(text).replace(_I_OR_L, "i").split()

    def undecided(self, text: str) -> list[str]:
        """Return normalized words, keeping ``_I_OR_L`` where a digit could be either letter."""
        return self._spaced(text).split()

    def _spaced(self, text: str) -> str:
        text = unicodedata.normalize("NFKD", text).translate(self._letters)
        text = _SUBSTITUTION_PATTERN.sub(
            lambda match: match[0].translate(_SUBSTITUTIONS), text
        )
        return text.replace("@", " ").replace("$", " ").replace("!", " ")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases, and logistic coefficients for the log hit density."""

    terms: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    slope: float = 3.0
    intercept: float = 16.0


def _to_skeleton(normalized: str) -> str:
    return normalized.replace(_I_OR_L, "i").replace("l", "i")


class _TermMatcher:
    """Finds candidate matches on skeletons, which conflate i and l, then verifies each one."""

    def __init__(self, lexicon: Lexicon):
        self.fold = TextNormalizer()
        self.automaton = ahocorasick.Automaton()
        for term, weight in [
            *lexicon.terms.items(),
            *((e, None) for e in lexicon.exceptions),
        ]:
            if words := self.fold(term):
                key = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                entries = self.automaton.get(_to_skeleton(key), [])
                self.automaton.add_word(
                    _to_skeleton(key), [*entries, (key, term, weight)]
                )
        self.automaton.make_automaton()

    def hits(self, text: str) -> tuple[list[tuple[float, str]], int]:
        """Return the ``(weight, term)`` of each hit, and the text's word count.

        If several terms start at the same word, keep the highest weight, then the last in
        lexicographic order.
        """
        words = self.fold.undecided(text)
        padded = f" {' '.join(words)} "
        best_hits = {}
        excluded = set()
        for end, entries in (
            self.automaton.iter(_to_skeleton(padded)) if len(self.automaton) else ()
        ):
            for key, term, weight in entries:
                start = end - len(key) + 1
                if any(
                    actual not in (expected, _I_OR_L)
                    for expected, actual in zip(key, padded[start : end + 1])
                ):
                    continue
                if weight is None:
                    excluded.update(range(start, end))
                else:
                    best_hits[start] = max(
                        best_hits.get(start, (0.0, "")), (weight, term)
                    )
        return [hit for start, hit in best_hits.items() if start not in excluded], len(
            words
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), *extra_columns: str
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_hits``, ``density`` and distinct ``terms`` found.

    If several terms match at one word, keep the highest weight, then the last lexicographically.

    Texts with no hits, including null or empty ones, get the minimum score. Texts are not
    truncated. Each input row produces one output row, including duplicates and rows with a null id.
    Other columns are dropped unless listed in ``extra_columns``, and empty input returns no rows.
    """
    hits_df = _with_term_hits(select_text_columns(docs, *extra_columns), lexicon)
    logit = lexicon.intercept + lexicon.slope * log("density")
    score = (1 / (1 + exp(-logit))).alias("score")
    return hits_df.select("doc_id", score, "n_hits", "density", "terms", *extra_columns)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 20_000,
) -> Lexicon:
    """Extend ``base_lexicon`` by training on ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples at most ``max_examples`` labeled rows by id hash and evaluates every term associated
    with the toxic class. Null labels are ignored and texts are deduplicated. If either class is
    missing, ``base_lexicon`` is returned unchanged.
    """
    labeled = labels.where(col("toxic").isNotNull()).select(
        "doc_id", col("toxic").cast("int")
    )
    fraction = max_examples / max(labeled.count(), 1)
    sampled = (
        labeled.where(uniform("doc_id") < fraction)
        .orderBy(uniform("doc_id"))
        .limit(max_examples)
    )
    examples, class_counts = checkpoint_with_metrics(
        select_text_columns(docs)
        .join(broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")),
        toxic=count_if(col("toxic") == 1),
        clean=count_if(col("toxic") == 0),
    )
    if not class_counts["toxic"] or not class_counts["clean"]:
        return base_lexicon
    candidates = _rank_candidate_terms(
        examples, class_counts["toxic"], class_counts["clean"]
    )
    lexicon = replace(
        base_lexicon,
        terms=_select_covering_terms(candidates) | dict(base_lexicon.terms),
    )
    points = _with_term_hits(examples, lexicon).select("density", "toxic").toArrow()
    intercept, slope = _fit_logistic_regression(
        np.log(points["density"]), points["toxic"].to_numpy(), base_lexicon
    )
    return replace(lexicon, intercept=intercept, slope=slope)


def _with_term_hits(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``n_hits``, ``density`` and ``terms``, keeping the other columns."""
    passthrough_schema = texts.drop("text").schema

    def match_batches(batches: Batches) -> Batches:
        matcher = _TermMatcher(lexicon)
        for batch in slice_batches(batches):
            doc_hits, lengths = zip(*map(matcher.hits, batch["text"].to_pylist()))
            weights = np.array(
                [sum(weight for weight, _ in hits) for hits in doc_hits], float
            )
            terms = [sorted({term for _, term in hits}) for hits in doc_hits]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "n_hits": pa.array(map(len, doc_hits), pa.int64()),
                    "density": _MIN_DENSITY
                    + weights / (np.array(lengths) + _LENGTH_PRIOR),
                    "terms": pa.array(terms, pa.list_(pa.string())),
                }
            )

    schema = f"{passthrough_schema.toDDL()}, n_hits long, density double, terms array<string>"
    return texts.mapInArrow(match_batches, schema)


def _extract_terms(words: list[str]) -> set[str]:
    distinct = set(words)
    return distinct.union(
        *({w[:n] + "*" for w in distinct if len(w) >= n} for n in _STEM_LENGTHS)
    )


def _rank_candidate_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Return each ``term`` associated with the toxic class, by descending log-likelihood ratio.

    ``holders`` lists the ids of toxic documents containing the term, and ``clean`` counts the
    non-toxic documents containing it.
    """

    def count_terms(batches: Batches) -> Batches:
        normalize = TextNormalizer()
        for batch in slice_batches(batches):
            toxic_ids, clean_counts = defaultdict(list), Counter()
            for row in batch.to_pylist():
                terms = _extract_terms(normalize(row["text"]))
                if row["toxic"] == 1:
                    for term in terms:
                        toxic_ids[term].append(row["doc_id"])
                else:
                    clean_counts.update(terms)
            terms = list(toxic_ids.keys() | clean_counts.keys())
            yield pa.record_batch(
                {
                    "term": pa.array(terms, pa.string()),
                    "holders": pa.array(
                        [toxic_ids.get(t, ()) for t in terms], pa.list_(pa.int64())
                    ),
                    "clean": pa.array([clean_counts[t] for t in terms], pa.int64()),
                }
            )

    toxic = size("holders")
    clean = col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    term_rate = toxic / (toxic + clean)
    # Log-likelihood ratio of the counts under the term's own toxic rate versus the base rate.
    llr = toxic * log(term_rate / base_rate) + zeroifnull(
        clean * log((1 - term_rate) / (1 - base_rate))
    )
    return (
        examples.mapInArrow(count_terms, "term string, holders array<long>, clean long")
        .groupBy("term")
        .agg(
            flatten(collect_list("holders")).alias("holders"),
            F.sum("clean").alias("clean"),
        )
        .where((toxic >= _MIN_DOCUMENTS) & (llr >= _MIN_EVIDENCE))
        .where(term_rate >= base_rate + (1 - base_rate) / 3)
        .orderBy(llr.desc(), col("term").endswith("*"), length("term").desc(), "term")
    )


def _select_covering_terms(candidates: DataFrame) -> dict[str, float]:
    """Greedily select and weight terms that cover toxic documents missed by higher-ranked terms.

    A document's contribution halves with each selected term that covers it. This drops ordinary
    words from near-duplicate toxic texts, and stems that are redundant with a full word. It also
    yields fewer terms than there are toxic documents, regardless of the number of candidates.
    Candidates are streamed to the driver one partition at a time.
    """
    coverage = Counter()
    weights = {}
    seen_sets = set()
    for term, toxic_ids, n_clean in candidates.toLocalIterator(prefetchPartitions=True):
        docs = frozenset(toxic_ids)
        if (
            docs not in seen_sets
            and sum(0.5 ** coverage[doc] for doc in docs) >= _MIN_NEW_DOCUMENTS
        ):
            weights[term] = len(toxic_ids) / (len(toxic_ids) + n_clean + 1)
            coverage.update(docs)
            seen_sets.add(docs)
    return weights


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, prior: Lexicon
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, with weak L2 regularization toward ``prior``."""
    design = np.stack([np.ones_like(x), x], axis=1)
    prior_coef = np.array([prior.intercept, prior.slope])
    coef, penalty = np.zeros(2), np.diag([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coef))
        gradient = design.T @ (p - y) + penalty @ (coef - prior_coef)
        coef -= np.linalg.solve(
            design.T @ (design * (p * (1 - p))[:, None]) + penalty, gradient
        )
    return (
        (float(coef[0]), float(coef[1]))
        if coef[1] > 0
        else (prior.intercept, prior.slope)
    )
