"""All pages, hosts and insults in these tests are synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit

from tenderlake.llm.page_outcomes import (
    fit_page_classifier,
    label_pages,
    extract_visible_text,
)
from tenderlake.llm.queries import read
from tenderlake.llm.url_filter import fit_reputation, classify_urls
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
PAGE_SCHEMA = "page_id long, url string, html string"


def junk(seed):
    return generate_text(seed, 40).replace(" ", "$$$ ")


def rude(seed):
    return f"{generate_text(seed, 40)} grobnik"


@pytest.fixture(scope="module")
def judge(spark):
    texts = [
        *(generate_text(i, 40) for i in range(60)),
        *map(junk, range(20)),
        *map(rude, range(70, 90)),
    ]
    labels = [(i, int(not 60 <= i < 80), int(i >= 80)) for i in range(100)] + [
        (100, None, None)
    ]
    return fit_page_classifier(
        documents(spark, [*texts, None]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_blocks_hosts_by_content_not_hostname(spark, judge):
    generators = {
        "flowers.org": junk,
        "kittens.com": rude,
        "casino-spam.com": lambda i: generate_text(i, 40),
    }
    rows = [
        (i, f"http://{h}/", f"<p>{make_text(i)}</p>")
        for h, make_text in generators.items()
        for i in range(30)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    results = classify_urls(
        pages, fit_reputation(label_pages(pages, judge)), {}
    ).collect()
    assert {(row.host, row.verdict) for row in results} == {
        ("flowers.org", "block"),
        ("kittens.com", "block"),
        ("casino-spam.com", "allow"),
    }


def test_handles_edge_case_pages(spark, judge):
    cases = [
        (None, None),
        ("<p> </p><style>unclosed $$$", None),
        (f"<script>a$$$ | grobnik</script>{generate_text(1, 30)} &amp; more", False),
        (f"<p>{generate_text(2, 50)}</p>" * 2000 + f"<p>{junk(3)}</p>" * 20_000, True),
        *[(rude(4), True)] * 2,
    ]
    pages = spark.createDataFrame(
        [(None, None, html) for html, _ in cases], PAGE_SCHEMA
    )
    pages = with_conflicting_columns(
        pages, "text", "doc_id", "poor", "score", "length", "bad"
    )
    assert label_pages(pages, judge).collect() == [
        (None, is_bad) for _, is_bad in cases
    ]
    assert label_pages(pages.limit(0), judge).collect() == []
    visible_text = (
        spark.range(1)
        .select(extract_visible_text(lit("a<br>&lt;b&gt;&copy;&amp;lt;")))
        .first()[0]
    )
    assert visible_text == "a <b> &lt;"


def test_held_out_recall_on_sample_data(spark, sample_dir):
    docs, labels = (read(spark, sample_dir, name) for name in ("documents", "labels"))
    classifier = fit_page_classifier(docs, labels.where("doc_id % 3 != 0"))
    true_label = expr("string(quality = 0 OR toxic = 1)").alias("url")
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    predictions = label_pages(
        held_out.select(true_label, col("text").alias("html")), classifier
    ).collect()
    for label in (True, False):
        correct = [
            row.bad == label for row in predictions if row.url == str(label).lower()
        ]
        assert sum(correct) > 0.85 * len(correct) > 0
