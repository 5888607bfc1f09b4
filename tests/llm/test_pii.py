"""All addresses, numbers and secrets in these tests are synthetic."""

import hashlib
import random
import re

from tenderlake.llm import queries
from tenderlake.llm.pii import BootstrapConfig, find_personal_data, mask_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, sample
from tests.support import get_formatted_plan

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBERS = [
    "4111 1111 1111 1111",
    "5500-0000-0000-0004",
    "340000000000009",
    "6011000000000004",
]


def is_valid(kind, value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    passes_luhn = (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn
    return kind == "email" or 10 <= len(digits) <= 15


def plain_search(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(row, is_seed):
    return [
        (span.kind, span.start, span.end) for span in row.spans if span.seed == is_seed
    ]


def test_seed_spans_match_regex_reference(spark, crowded):
    rng = random.Random(1)
    parts = [
        *CARD_NUMBERS,
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        ".256",
        "+1 (017) 555-7713",
        *"😀é -+7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(300)),
    ]
    results = collect_by_id(
        find_personal_data(documents(spark, texts, "spans", "_id", "kind", "start"))
    )
    assert [spans(results[i], True) for i in range(len(texts))] == list(
        map(plain_search, texts)
    )


def test_scans_long_texts_and_runs_without_truncation(spark):
    runs = [
        "a" * 300_000,
        "1 " * 150_000,
        "1" * 300_000,
        "x@y" + ".z" * 50_000,
        "1.2.3.4, " * 3000,
    ]
    results = collect_by_id(
        find_personal_data(documents(spark, [f"{run}; me@example.org" for run in runs]))
    )
    for i, run in enumerate(runs):
        assert spans(results[i], True)[-1] == ("email", len(run) + 2, len(run) + 16)
    assert len(results[4].spans) == 3001


def test_bootstrapping_iteratively_discovers_unseen_identifiers(spark):
    unseen_ids = ["AC-100001", "AC-100002", "AC-100003"]
    seed_texts = [
        f"pay by card {card} now"
        for card in [*CARD_NUMBERS, *("0" * n for n in range(14, 20))]
    ]
    first_iteration_texts = [
        f"pay by card {value} and bill to {value}" for value in unseen_ids
    ]
    extra_seed_texts = [
        f"pay by card {'0' * n}18 and bill to {'0' * n}18" for n in range(12, 18)
    ]
    texts = [
        *seed_texts,
        *first_iteration_texts,
        *extra_seed_texts,
        "we bill to ZX-99881",
        "see page 123456 or 654321",
    ]
    docs = documents(spark, texts)

    def discover_identifiers(iterations):
        results = collect_by_id(find_personal_data(docs, BootstrapConfig(iterations)))
        return {
            texts[i][start:end]: kind
            for i, row in results.items()
            for kind, start, end in spans(row, False)
        }

    assert discover_identifiers(0) == {}
    assert discover_identifiers(1) == dict.fromkeys(unseen_ids, "likely_card")
    assert discover_identifiers(3) == dict.fromkeys(
        [*unseen_ids, "ZX-99881"], "likely_card"
    )


def test_duplicates_of_one_seed_do_not_create_a_pattern(spark):
    texts = ["ship to 10.0.0.1"] * 50 + ["ship to order-2291"]
    assert collect_by_id(find_personal_data(documents(spark, texts)))[50].spans == []


def test_masking_preserves_rows_and_other_columns(spark, tmp_path):
    rows = [
        (1, "é a@b.co, +4111111111111111 or +49 340000000000009."),
        (2, None),
        (3, 'token = "f3ef4d6b27"'),
        (3, 'token = "f3ef4d6b27"'),
        (3, "other text 10.0.0.1"),
        (None, "+340000000000009!"),
    ]
    # Round-trip through Parquet: a DataFrame built from local rows would itself add "Python" to the plan.
    documents(spark, rows, "_spans", "_original", "row", "_id").write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    masked_df = mask_personal_data(docs)
    assert masked_df.dtypes == docs.dtypes
    assert sorted(
        (row.doc_id or 0, row.text or "", row._spans) for row in masked_df.collect()
    ) == [
        (0, "<PHONE>!", "clash"),
        # The last number fails card validation because of the preceding digits, but is a seed in another row.
        (1, "é <EMAIL>, +<CARD> or +49 <LIKELY_CARD>.", "clash"),
        (2, "", "clash"),
        (3, "other text <IP>", "clash"),
        (3, 'token = "<LIKELY_SECRET>"', "clash"),
        (3, 'token = "<LIKELY_SECRET>"', "clash"),
    ]
    assert "Python" not in get_formatted_plan(
        masked_df
    ) and "Arrow" not in get_formatted_plan(masked_df)


def test_detects_secret_separated_from_keyword_by_long_gap(spark):
    [row] = find_personal_data(
        documents(spark, [f"api key {'. ' * 200}= f3ef4d6b27"])
    ).collect()
    assert [span.kind for span in row.spans] == ["likely_secret"]


def test_masks_long_text_with_many_spans(spark):
    text = (
        "".join(f"\ufeffé😀 user{n}@example.org" for n in range(40_000)) + "\ufeff end"
    )
    [row] = mask_personal_data(
        documents(spark, [text]), BootstrapConfig(iterations=0)
    ).collect()
    assert row.text == "\ufeffé😀 <EMAIL>" * 40_000 + "\ufeff end"


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_personal_data_query_on_sample_data(spark, sample_dir):
    results = collect_by_id(queries.personal_data(spark, sample_dir))
    for doc in sample(sample_dir, "documents"):
        row, expected = results[doc["doc_id"]], plain_search(doc["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{k}"] for k in PII_PATTERNS] == [
            sum(s[0] == k for s in expected) for k in PII_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
