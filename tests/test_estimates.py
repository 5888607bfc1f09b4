"""Check approximate aggregates against exact results and evaluate models on held-out notices."""

import itertools
import json
import math
import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, struct

from tenderlake.operators.key_summary import (
    add_to_bloom_filter,
    build_bloom_filter,
    with_maybe_stored,
)
from tenderlake.plans import estimates, models
from tenderlake.queries import estimates as queries
from tenderlake.schemas import DESCRIPTION, KEY, MODALITY, PUBLISHED, VALUE
from tenderlake.sources.landed import read_table
from tests import brute_force
from tests.support import make_document, make_input_df, read_table_rows

CUTOFF = date(2025, 10, 1)
# Synthetic purchases as (description, modality, typical value).
PURCHASES = [
    ("pneus de caminhão", 6, 1e5),
    ("merenda escolar", 8, 1e3),
    ("ponte de concreto", 4, 1e7),
]


def cnpj(row: dict) -> str | None:
    return (row["orgaoEntidade"] or {}).get("cnpj")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = {}
    for row in read_table_rows(data_dir, "stored_notices"):
        for group in [
            ("state", (row["unidadeOrgao"] or {}).get("ufSigla")),
            ("all", None),
        ]:
            groups.setdefault(group, []).append(row)
    actual = {
        (row.level, row.uf): row
        for row in queries.approx_distinct_counts(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for group, rows in groups.items():
        assert actual[group].n_docs == len(rows)
        assert actual[group].approx_notices == pytest.approx(
            len({r[KEY] for r in rows} - {None}), rel=0.05
        )
        assert actual[group].approx_agencies == pytest.approx(
            len(set(map(cnpj, rows)) - {None}), rel=0.05
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values_by_modality = {}
    for row in brute_force.get_latest_records(
        read_table_rows(data_dir, "stored_notices")
    ):
        if row[VALUE] is not None:
            values_by_modality.setdefault(row[MODALITY], []).append(row[VALUE])
    actual = {
        row[MODALITY]: row
        for row in queries.approx_value_quantiles(spark, data_dir).collect()
    }
    assert {code: row.n_values for code, row in actual.items()} == {
        code: len(v) for code, v in values_by_modality.items()
    }
    for code, values in values_by_modality.items():
        values.sort()
        for name, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)))
            assert values[min_rank - 1] <= actual[code][name] <= values[max_rank - 1]


def assert_frequent(result_df, exact_counts: Counter):
    total = exact_counts.total()
    reported = {row.cnpj: row for row in result_df.collect()}
    assert {
        agency for agency, n in exact_counts.items() if n >= total / 100
    } <= reported.keys()
    for agency, row in reported.items():
        assert exact_counts[agency] >= total / 200
        assert abs(row.approx_docs - exact_counts[agency]) <= math.ceil(total / 200)
        assert row.n_total == total


def test_frequent_agencies(spark, data_dir):
    agencies = map(cnpj, read_table_rows(data_dir, "stored_notices"))
    assert_frequent(
        queries.approx_frequent_agencies(spark, data_dir),
        Counter(a for a in agencies if a is not None),
    )


def test_frequent_agencies_when_cardinality_exceeds_sketch_capacity(spark):
    agency = expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 66 = 1 THEN 1 WHEN id % 210 = 2 THEN 2 ELSE id END"
    )
    stored_df = spark.range(200_000).select(
        struct(agency.cast("string").alias("cnpj")).alias("orgaoEntidade")
    )
    exact_counts = Counter(
        dict(stored_df.groupBy("orgaoEntidade.cnpj").count().collect())
    )
    assert_frequent(estimates.frequent_agencies(stored_df), exact_counts)


def test_prescreening_has_no_false_negatives(spark, data_dir):
    records = brute_force.extract_page_records(
        read_table_rows(data_dir, "notice_pages")
    )
    landed_counts = Counter(
        record[KEY] for _, _, record in records if isinstance(record.get(KEY), str)
    )
    stored_keys = {row[KEY] for row in read_table_rows(data_dir, "stored_notices")}
    actual = queries.prescreen_incoming_keys(spark, data_dir).collect()
    assert {row[KEY]: row.n_records for row in actual} == landed_counts
    assert all(row.maybe_stored for row in actual if row[KEY] in stored_keys)
    new_key_flags = [row.maybe_stored for row in actual if row[KEY] not in stored_keys]
    assert sum(new_key_flags) <= len(new_key_flags) * 0.02 + 3


def test_extending_saved_bloom_filter_adds_loaded_keys(spark, awkward_dir, table):
    pages_df = read_table(spark, awkward_dir, "notice_pages")
    estimates.save_bloom_filter(read_table(spark, awkward_dir, "stored_notices"), table)
    assert not all(
        row.maybe_stored for row in estimates.prescreen_keys(pages_df, table).collect()
    )
    estimates.extend_bloom_filter(pages_df, table)
    assert all(
        row.maybe_stored for row in estimates.prescreen_keys(pages_df, table).collect()
    )


def test_bloom_filter_false_positive_rate_is_below_one_percent_at_capacity(spark):
    def make_keys_df(start, end):
        return spark.range(start, end).select(col("id").cast("string").alias("key"))

    bloom_filter = add_to_bloom_filter(
        build_bloom_filter(make_keys_df(0, 30_000), ["key"], 50_000),
        make_keys_df(30_000, 50_000),
        ["key"],
    )
    assert (
        with_maybe_stored(make_keys_df(0, 50_000), ["key"], bloom_filter)
        .where("NOT maybe_stored")
        .count()
        == 0
    )
    assert (
        with_maybe_stored(make_keys_df(50_000, 100_000), ["key"], bloom_filter)
        .where("maybe_stored")
        .count()
        < 500
    )


def make_synthetic_notices(n: int = 300) -> list[dict]:
    rng, rows = random.Random(4), []
    for i in range(n):
        purchase, modality, value = PURCHASES[i % 3]
        description = rng.choice([purchase, purchase.upper()])
        fields = {
            DESCRIPTION: f"{description} para o setor {rng.randrange(99)}",
            MODALITY: modality,
            VALUE: value * rng.uniform(0.5, 2),
            PUBLISHED: "2025-09-30T23:59:00" if i < n * 0.8 else "2025-10-01T00:00:00",
        }
        rows.append(make_document(i, f"k{i}", **fields))
    edge_cases = [
        {},
        {DESCRIPTION: " ", VALUE: -1.0, PUBLISHED: "2025-02-30"},
        {DESCRIPTION: "9" * 400, VALUE: 0.0},
    ]
    return rows + [
        make_document(n + i, f"odd{i}", **fields) for i, fields in enumerate(edge_cases)
    ]


def test_modality_model_beats_majority_class_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    predictions = models.learn_modality(
        read_table(spark, sample_dir, "stored_notices"), CUTOFF, str(tmp_path)
    ).collect()
    accuracy = statistics.mean(
        row.actual == row.predicted for row in predictions if row.actual is not None
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= report["baseline_accuracy"] + 0.2


def test_value_model_beats_median_baseline_on_holdout(spark, sample_dir, tmp_path):
    predictions = models.learn_value(
        read_table(spark, sample_dir, "stored_notices"), CUTOFF, str(tmp_path)
    ).collect()
    error = statistics.mean(
        abs(math.log10(row.predicted / row.actual))
        for row in predictions
        if (row.actual or 0) > 0
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["error"] == pytest.approx(error)
    assert error <= report["baseline_error"] * 0.7


@pytest.mark.parametrize(
    ("learn", "predict", "target", "wrong"),
    [
        (models.learn_modality, models.predict_modality, MODALITY, 99),
        (models.learn_value, models.estimate_value, VALUE, 1e-9),
    ],
    ids=["modality", "value"],
)
def test_holdout_labels_do_not_leak_and_saved_model_reproduces_predictions(
    spark, tmp_path, learn, predict, target, wrong
):
    rows = make_synthetic_notices()
    stored_df = make_input_df(spark, "stored_notices", rows)
    predictions = {
        row[KEY]: row.predicted
        for row in learn(stored_df, CUTOFF, str(tmp_path / "a")).collect()
    }
    assert predictions.keys() == {row[KEY] for row in rows[240:]}
    assert all(0 < value < math.inf for value in predictions.values())
    assert all(1 / 3 < predictions[row[KEY]] / row[target] < 3 for row in rows[240:300])

    mislabeled_df = make_input_df(
        spark,
        "stored_notices",
        rows[:240] + [row | {target: wrong} for row in rows[240:]],
    )
    retrained = learn(mislabeled_df, CUTOFF, str(tmp_path / "b")).collect()
    assert {row[KEY]: row.predicted for row in retrained} == pytest.approx(predictions)
    reloaded = predict(
        stored_df.where("doc_id >= 240"), models.load_model(str(tmp_path / "a"))
    ).collect()
    assert {row[KEY]: row.predicted for row in reloaded} == pytest.approx(predictions)


@pytest.mark.parametrize(
    "learn", [models.learn_modality, models.learn_value], ids=["modality", "value"]
)
def test_predictions_are_null_only_without_training_rows(spark, tmp_path, learn):
    holdout_row = make_document(1, "later")
    training_row = make_document(
        2, "bare", **{MODALITY: 6, VALUE: 6.0, PUBLISHED: "2025-01-01"}
    )
    assert (
        learn(
            make_input_df(spark, "stored_notices", [holdout_row]), CUTOFF, str(tmp_path)
        )
        .first()
        .predicted
        is None
    )
    assert learn(
        make_input_df(spark, "stored_notices", [holdout_row, training_row]),
        CUTOFF,
        str(tmp_path),
    ).first().predicted == pytest.approx(6)


def test_topic_model_recovers_purchase_categories_for_unseen_notices(spark, tmp_path):
    stored_df = make_input_df(spark, "stored_notices", make_synthetic_notices())
    training_topics = models.train_topic_model(
        stored_df.where("doc_id >= 60"), str(tmp_path), n_topics=3
    ).collect()
    assert {row[KEY] for row in training_topics if row.topic is None} == {
        "odd0",
        "odd1",
    }
    holdout_topics = models.assign_topics(
        stored_df.where("doc_id < 60"), models.load_model(str(tmp_path))
    ).collect()
    assert len({row.topic for row in holdout_topics}) == 3
    for row in holdout_topics:
        assert PURCHASES[int(row[KEY][1:]) % 3][0].split()[
            0
        ] in row.typical_words.split(", ")


def test_every_description_with_a_word_gets_a_topic(spark, tmp_path):
    unique_words = map("".join, itertools.product("abcdefghi", repeat=3))
    rows = [
        make_document(n, word, objetoCompra=word) for n, word in enumerate(unique_words)
    ]
    rows += [
        make_document(-1, "number", objetoCompra="12"),
        make_document(-2, "none", objetoCompra=" - "),
    ]
    topics = models.train_topic_model(
        make_input_df(spark, "stored_notices", rows), str(tmp_path)
    ).collect()
    assert len(topics) == len(rows)
    assert [
        row[KEY] for row in topics if not row.typical_words or row.topic is None
    ] == ["none"]
