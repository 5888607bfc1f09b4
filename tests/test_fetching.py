"""Test the fetch jobs against a fake transport that echoes each request. No port is opened."""

import io
import json
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests
from requests.adapters import BaseAdapter

from tenderlake.operators.filters import NoticeSearch
from tenderlake.plans import extraction
from tenderlake.session import register_pickle_by_value
from tenderlake.sources.http import Service, retrying_session

register_pickle_by_value(__name__)

SEARCH = NoticeSearch("20250101", "20251231", 6, dispute_mode=0)


class FakeSession(BaseAdapter):
    """Fake adapter reporting five pages. When unhealthy, page 2 returns 503 and page 3 times out."""

    def __init__(self, is_healthy: bool):
        super().__init__()
        self.is_well = is_healthy

    def send(self, request, timeout, **_):
        query = urlsplit(request.url).query
        page = None if self.is_well else dict(parse_qsl(query)).get("pagina")
        if page == "3":
            raise requests.Timeout
        response = requests.Response()
        response.url, response.status_code = request.url, 503 if page == "2" else 200
        body = {
            "data": [],
            "totalPaginas": 5,
            "query": query,
            "timeout": timeout,
            "text": "ação",
        }
        response.raw = io.BytesIO(json.dumps(body, ensure_ascii=False).encode())
        return response

    def close(self):
        pass


def make_fake_service(is_healthy: bool = True, **options) -> Service:
    def open_session():
        session = requests.Session()
        session.mount("https://", FakeSession(is_healthy))
        return session

    return Service(
        "https://service.invalid/search",
        connections=3,
        open_session=open_session,
        **options,
    )


def test_requests_send_only_specified_parameters_and_set_timeout(spark, table):
    assert (
        extraction.land_notice_pages(
            extraction.build_page_range(spark, 7, SEARCH, 2, 4, 50),
            make_fake_service(),
            table,
        )
        == 3
    )
    for row in table.read().collect():
        payload = json.loads(row.payload)
        assert payload["query"] == (
            "dataInicial=20250101&dataFinal=20251231&codigoModalidadeContratacao=6"
            f"&pagina={row.pagina}&tamanhoPagina=50&codigoModoDisputa=0"
        )
        assert (payload["timeout"], payload["text"], row.run_id, row.http_status) == (
            30,
            "ação",
            7,
            200,
        )


@pytest.mark.parametrize(("page", "error"), [(2, "HTTPError"), (3, "Timeout")])
def test_request_errors_fail_job_without_committing(spark, table, page, error):
    with pytest.raises(Exception, match=error):
        extraction.land_notice_pages(
            extraction.build_page_range(spark, 1, SEARCH, page, page),
            make_fake_service(False),
            table,
        )
    assert table.versions() == []


def test_failed_job_keeps_committed_pages(spark, table):
    ranges_df = extraction.build_page_range(spark, 1, SEARCH, 1, 5)
    with pytest.raises(Exception, match="HTTPError"):
        extraction.land_notice_pages(
            ranges_df, make_fake_service(False, answers_per_commit=1), table
        )
    remaining_df = extraction.ranges_to_resume(table.read())
    assert (
        extraction.land_notice_pages(
            remaining_df, make_fake_service(answers_per_commit=3), table
        )
        == 4
    )
    assert sorted((row.page_id, row.pagina) for row in table.read().collect()) == [
        (n, n) for n in range(1, 6)
    ]


def test_failed_pages_are_recorded_and_refetched(spark, table):
    initial_ranges_df = extraction.build_page_range(spark, 1, SEARCH, 1, 4)
    extraction.land_notice_pages(
        initial_ranges_df, make_fake_service(False, raise_errors=False), table
    )
    assert {row.pagina: row.http_status for row in table.read().collect()} == {
        1: 200,
        2: 503,
        3: None,
        4: 200,
    }
    assert (
        extraction.land_notice_pages(
            extraction.ranges_to_resume(table.read()), make_fake_service(), table
        )
        == 3
    )
    assert extraction.missing_pages(table.read()).count() == 0
    assert sorted(row.page_id for row in table.read().collect()) == list(range(1, 8))


def test_country_requests_are_deduplicated_and_url_encoded(spark, table):
    countries_df = spark.createDataFrame(
        [("Côte d'Ivoire",), ("A & B",), ("A & B",), (None,)], "asked_country string"
    )
    assert (
        extraction.land_university_lists(countries_df, make_fake_service(), table) == 2
    )
    queries = {json.loads(row.payload)["query"] for row in table.read().collect()}
    assert queries == {"country=C%C3%B4te+d%27Ivoire", "country=A+%26+B"}


def test_rejects_reversed_page_range(spark):
    with pytest.raises(ValueError):
        extraction.build_page_range(spark, 1, SEARCH, 3, 2)


def test_default_session_retries_when_rate_limited():
    assert (
        retrying_session()
        .get_adapter("https://service.invalid")
        .max_retries.is_retry("GET", 429)
    )
