"""Text models that predict a notice's modality, typical value and topic from its description.

Each model is an MLlib pipeline that uses feature hashing, so no word is dropped however large the
vocabulary grows. Models are saved so that later loads can apply them without retraining. The two
supervised models are evaluated on a time-based holdout: notices published after the training data.
"""

from __future__ import annotations

import json
import logging
from datetime import date

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    percentile_approx,
    regexp_replace,
    size,
    when,
)

from tenderlake import schemas
from tenderlake.functions.dates import parse_date
from tenderlake.functions.text import words
from tenderlake.operators.keyed import latest_notices
from tenderlake.operators.ordering import top_per_group
from tenderlake.schemas import DESCRIPTION, KEY, MODALITY, VALUE
from tenderlake.session import checkpoint_with_metrics
from tenderlake.sources import storage

log = logging.getLogger(__name__)

_N_FEATURES = 1 << 15
# Relative document frequency at which a word's IDF weight is halved. Rarer words are damped more.
_HALF_WEIGHT_SHARE = 0.002
# Values are binned on a log scale at several resolutions, given as bins per power of ten.
_BANDS_PER_DECADE = (1, 2, 4, 10)


def _description_terms() -> Column:
    """Tokenize the description into distinct words, zeroing all but a number's first digit."""
    normalized = regexp_replace(DESCRIPTION, r"(?<=\d)\d", "0")
    return array_distinct(coalesce(words(normalized), array()))


def _log_value(column: str) -> Column:
    return log10(when(col(column) > 0, col(column)))


def _with_modality_terms(notices: DataFrame) -> DataFrame:
    value_bins = [
        concat_ws(":", lit(f"band{n}"), floor(_log_value(VALUE) * n))
        for n in _BANDS_PER_DECADE
    ]
    return notices.withColumn("terms", concat(_description_terms(), array(*value_bins)))


def _with_value_terms(notices: DataFrame) -> DataFrame:
    modality = concat_ws(":", lit("modality"), MODALITY)
    return notices.withColumn("terms", concat(_description_terms(), array(modality)))


def _vectorizer() -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="counts", numFeatures=_N_FEATURES)


def _load_examples(stored: DataFrame) -> DataFrame:
    return latest_notices(
        stored, DESCRIPTION, VALUE, MODALITY, parse_date(schemas.PUBLISHED).alias("day")
    )


def _split_by_cutoff(
    notices: DataFrame, label_col: str, is_usable: Column, cutoff: date
) -> tuple[DataFrame | None, DataFrame]:
    """Split notices into a training set and a holdout set with all remaining notices.

    The training set has the usable notices published before ``cutoff``, and is ``None`` if empty.
    """
    is_training = coalesce(is_usable & (col("day") < cutoff), lit(False))
    projected = notices.select(
        KEY, col(label_col).alias("actual"), "terms", is_training.alias("is_training")
    )
    examples, metrics = checkpoint_with_metrics(projected, n=count_if("is_training"))
    training = examples.where("is_training") if metrics["n"] else None
    return training, examples.where(~col("is_training"))


def _save_model(
    model: PipelineModel, folder: str, scored: DataFrame, **metrics: Column
) -> None:
    report = (
        scored.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict()
    )
    log.info("model in %s: %s", folder, report)
    model.save(f"{folder}/model")
    storage.create_file(
        scored.sparkSession, f"{folder}/report.json", json.dumps(report)
    )


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/model")


def _predict_code(model: PipelineModel, examples: DataFrame) -> DataFrame:
    codes = lit([int(label) for label in model.stages[0].labels])
    predicted = get(codes, col("prediction").cast("int"))
    scored = PipelineModel(model.stages[1:]).transform(examples)
    return scored.select(*examples.columns, predicted.alias("predicted"))


def learn_modality(stored: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train a modality classifier on current notices published before ``cutoff``; score the rest.

    Saves the model to the new ``folder``, with a report comparing its accuracy to a majority-class
    baseline.
    """
    training, holdout = _split_by_cutoff(
        _with_modality_terms(_load_examples(stored)),
        MODALITY,
        isnotnull(MODALITY),
        cutoff,
    )
    if training is None:
        return holdout.select(KEY, "actual", lit(None).cast("int").alias("predicted"))
    stages = [
        StringIndexer(inputCol="actual", outputCol="label"),
        _vectorizer(),
        NaiveBayes(featuresCol="counts", smoothing=0.05),
    ]
    model = Pipeline(stages=stages).fit(training)
    scored = _predict_code(model, holdout).select(KEY, "actual", "predicted")
    majority_class = int(model.stages[0].labels[0])
    _save_model(
        model,
        folder,
        scored,
        n_scored=count("actual"),
        accuracy=avg((col("actual") == col("predicted")).cast("int")),
        baseline_accuracy=avg((col("actual") == majority_class).cast("int")),
    )
    return scored


def predict_modality(notices: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, the modality code inferred from the description and value."""
    return _predict_code(model, _with_modality_terms(notices)).drop("terms")


def _predict_value(model: PipelineModel, examples: DataFrame) -> DataFrame:
    exponent = least(greatest("prediction", lit(-300.0)), lit(300.0))
    predicted = F.pow(10.0, exponent).alias("predicted")
    return model.transform(examples).select(*examples.columns, predicted)


def learn_value(stored: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train a regressor on positive values published before ``cutoff``; score all other notices.

    Saves the model to the new ``folder``, with a report comparing its mean absolute error on a
    log10 scale to a baseline that always predicts the median.
    """
    training, holdout = _split_by_cutoff(
        _with_value_terms(_load_examples(stored)), VALUE, col(VALUE) > 0, cutoff
    )
    if training is None:
        return holdout.select(
            KEY, "actual", lit(None).cast("double").alias("predicted")
        )
    training = training.withColumn("label", log10("actual"))
    stages = [
        _vectorizer(),
        LinearRegression(
            featuresCol="counts", regParam=0.002, standardization=False, maxIter=25
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    scored = _predict_value(model, holdout).select(KEY, "actual", "predicted")
    median = training.agg(percentile_approx("label", 0.5)).first()[0]
    _save_model(
        model,
        folder,
        scored,
        n_scored=count(_log_value("actual")),
        error=avg(F.abs(log10("predicted") - _log_value("actual"))),
        baseline_error=avg(F.abs(median - _log_value("actual"))),
    )
    return scored


def estimate_value(notices: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, the typical value for the description and modality."""
    return _predict_value(model, _with_value_terms(notices)).drop("terms")


def _with_topic_terms(
    notices: DataFrame, leading_words: int, leading_weight: int
) -> DataFrame:
    """Add the ``terms`` used for topic clustering, repeating leading words to boost their weight.

    Topics describe what is purchased, so numbers, short words and the buyer's municipality are
    filtered out. If that leaves no tokens, the unfiltered tokens are used instead.
    """
    tokenized = notices.withColumns(
        {"terms": words(DESCRIPTION), "_town": words("municipioNome")}
    )

    def is_informative(word: Column) -> Column:
        in_municipality_name = coalesce(array_contains("_town", word), lit(False))
        return word.rlike(r"\A\p{L}{3}") & ~in_municipality_name

    informative_terms = when(
        exists("terms", is_informative), F.filter("terms", is_informative)
    )
    filtered = tokenized.withColumn(
        "terms", coalesce(informative_terms, "terms", array())
    )
    boosted_terms = flatten(
        array_repeat(F.slice("terms", 1, leading_words), leading_weight - 1)
    )
    return filtered.withColumn(
        "terms", concat(boosted_terms, array_distinct("terms"))
    ).drop("_town")


def _damped_idf_weights(examples: DataFrame) -> np.ndarray:
    """Compute IDF weights, damped so that a single rare word cannot dominate the feature vector."""
    idf_model = IDF(inputCol="counts", outputCol="weights").fit(
        _vectorizer().transform(examples)
    )
    doc_freq = np.array(idf_model.docFreq) + 1
    return (
        idf_model.idf.toArray()
        * doc_freq
        / (doc_freq + _HALF_WEIGHT_SHARE * idf_model.numDocs)
    )


def _top_words_per_topic(clustered: DataFrame, n_topics: int) -> list[str]:
    """Return each topic's top five words, favoring those frequent in it and rare elsewhere."""
    occurrences = clustered.select("prediction", explode("terms").alias("word"))
    counts = occurrences.groupBy("prediction", "word").count()
    # Window partitions stay small: a word has at most one row per topic.
    score = col("count") ** 2 / F.sum("count").over(Window.partitionBy("word"))
    top_words = top_per_group(
        counts.withColumn("merit", score),
        ["prediction"],
        [desc("merit"), "word"],
        5,
        "rank",
    )
    ranked_rows = sorted(top_words.select("prediction", "rank", "word").collect())
    return [
        ", ".join(word for cluster, _, word in ranked_rows if cluster == topic)
        for topic in range(n_topics)
    ]


def _label_topics(model: PipelineModel, examples: DataFrame) -> DataFrame:
    has_terms = size("terms") > 0
    return model.transform(examples).select(
        KEY,
        when(has_terms, col("prediction")).alias("topic"),
        when(has_terms, col("typical_words")).alias("typical_words"),
    )


def train_topic_model(
    stored: DataFrame,
    folder: str,
    n_topics: int = 40,
    seed: int = 1,
    leading_words: int = 5,
    leading_weight: int = 4,
) -> DataFrame:
    """Cluster the current notices by description, and save the model to the new ``folder``.

    Returns each notice's ``topic`` and that topic's ``typical_words``; both are null only when the
    description has no words. Descriptions state the purchase before the buyer and the contract
    terms, so the first ``leading_words`` words are weighted by ``leading_weight``.
    """
    current = latest_notices(stored, DESCRIPTION, "unidadeOrgao.municipioNome")
    examples, metrics = checkpoint_with_metrics(
        _with_topic_terms(current, leading_words, leading_weight).select(KEY, "terms"),
        n=count_if(size("terms") > 0),
    )
    if not metrics["n"]:
        return examples.selectExpr(
            KEY, "int(NULL) AS topic", "string(NULL) AS typical_words"
        )
    training = examples.where(size("terms") > 0)
    stages = [
        _vectorizer(),
        ElementwiseProduct(
            scalingVec=_damped_idf_weights(training),
            inputCol="counts",
            outputCol="weights",
        ),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(k=n_topics, seed=seed, maxIter=10),
    ]
    cluster_model = Pipeline(stages=stages).fit(training)
    topic_labels = _top_words_per_topic(cluster_model.transform(training), n_topics)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="typical_words", labels=topic_labels
    )
    model = PipelineModel([*cluster_model.stages, label_converter])
    topics = _label_topics(model, examples)
    _save_model(
        model,
        folder,
        topics,
        n_described=count("topic"),
        n_topics=count_distinct("topic"),
    )
    return topics


def assign_topics(
    notices: DataFrame,
    model: PipelineModel,
    leading_words: int = 5,
    leading_weight: int = 4,
) -> DataFrame:
    """Apply a saved topic model and return each notice's key, ``topic`` and ``typical_words``."""
    descriptions = notices.select(KEY, DESCRIPTION, "unidadeOrgao.municipioNome")
    return _label_topics(
        model, _with_topic_terms(descriptions, leading_words, leading_weight)
    )
