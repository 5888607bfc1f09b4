"""Send a DataFrame of GET requests from the executors over a bounded number of connections."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import requests
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from requests.adapters import HTTPAdapter
from urllib3.util import Retry

from tenderlake import schemas
from tenderlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RESPONSES_PER_BATCH = 64
_RESPONSE_SCHEMA = schemas.build_struct(
    {
        "fetched_at": schemas.TIMESTAMP_NTZ,
        "http_status": schemas.INT,
        "payload": schemas.STRING,
    }
)


def retrying_session() -> requests.Session:
    """Create an HTTP session that retries with backoff on rate limiting and transient errors."""
    retry = Retry(
        total=3,
        backoff_factor=1,
        status_forcelist=(429, 502, 503, 504),
        raise_on_status=False,
    )
    session = requests.Session()
    for scheme in ("http://", "https://"):
        session.mount(scheme, HTTPAdapter(max_retries=retry))
    return session


@dataclass(frozen=True)
class Service:
    """A remote HTTP endpoint with its connection and error-handling settings.

    By default, a timeout or an error status fails the job. With ``raise_errors=False``, the failure
    is landed like any other response so that the request can be retried later. Responses committed
    before a job fails are retained.
    """

    url: str
    connections: int = 8
    timeout: float = 30
    raise_errors: bool = True
    answers_per_commit: int = 100_000
    open_session: Callable[[], requests.Session] = retrying_session

    def get(
        self, session: requests.Session, query: str
    ) -> tuple[datetime, int | None, str | None]:
        sent_at = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            response = session.get(f"{self.url}?{query}", timeout=self.timeout)
        except requests.RequestException:
            if self.raise_errors:
                raise
            return sent_at, None, None
        if self.raise_errors:
            response.raise_for_status()
        return (
            sent_at,
            response.status_code,
            response.content.decode("utf-8-sig", "replace"),
        )


def fetch(requests_df: DataFrame, query: Column, service: Service) -> DataFrame:
    """Send one request per row and append ``fetched_at``, ``http_status`` and ``payload``.

    Every action on the result resends the requests, so write it out before using it. The first
    column should be unique: it is the partition key that distributes rows across connections.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with service.open_session() as session:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    responses = [
                        service.get(session, query)
                        for query in chunk["_query"].to_pylist()
                    ]
                    timestamps, statuses, payloads = zip(*responses)
                    yield (
                        chunk.drop_columns("_query")
                        .append_column(
                            "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                        )
                        .append_column("http_status", pa.array(statuses, pa.int32()))
                        .append_column("payload", pa.array(payloads, pa.string()))
                    )

    partitioned_df = requests_df.withColumn("_query", query).repartition(
        service.connections, requests_df.columns[0]
    )
    return partitioned_df.mapInArrow(
        fetch_partition,
        StructType([*requests_df.schema.toNullable(), *_RESPONSE_SCHEMA]),
    )
