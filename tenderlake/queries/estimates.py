"""Approximate queries and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlake.plans import estimates, models
from tenderlake.session import new_scratch_path
from tenderlake.sources.landed import read_table_repartitioned, read_table
from tenderlake.sources.table import Table

TRAINING_CUTOFF = date(2025, 10, 1)


def _read_stored_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_notices")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct notices and agencies, per state and overall."""
    return estimates.distinct_counts(_read_stored_notices(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of notice value per modality."""
    return estimates.value_quantiles(_read_stored_notices(spark, data_dir))


def approx_frequent_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agencies that account for at least 1% of the collection."""
    return estimates.frequent_agencies(_read_stored_notices(spark, data_dir))


def prescreen_incoming_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored keys and test each landed key against it."""
    bloom_filter_table = Table.scratch(spark, "key-summary")
    estimates.save_bloom_filter(
        _read_stored_notices(spark, data_dir), bloom_filter_table
    )
    return estimates.prescreen_keys(
        read_table_repartitioned(spark, data_dir, "notice_pages"), bloom_filter_table
    )


def predict_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the modality of each current notice not used for training."""
    model_dir = new_scratch_path(spark, "modality-model")
    return models.learn_modality(
        _read_stored_notices(spark, data_dir), TRAINING_CUTOFF, model_dir
    )


def estimate_notice_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the typical value of each current notice not used for training."""
    model_dir = new_scratch_path(spark, "value-model")
    return models.learn_value(
        _read_stored_notices(spark, data_dir), TRAINING_CUTOFF, model_dir
    )


def group_description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic model and return each current notice's purchase category and its top terms."""
    return models.train_topic_model(
        _read_stored_notices(spark, data_dir), new_scratch_path(spark, "topic-model")
    )
