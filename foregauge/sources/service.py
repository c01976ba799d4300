"""Requests to the forecast service, sent from the executors."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from foregauge.operators.cities import build_forecast_requests
from foregauge.operators.selection import deduplicate
from foregauge.schemas import (
    INT,
    LONG,
    REQUEST_COORDINATES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from foregauge.session import checkpoint_dataframe

# Takes query parameters and returns the HTTP status and body; raises if no response is received.
Transport = Callable[[Mapping[str, str]], tuple[int, str]]

RESPONSE_SCHEMA = struct_of(
    collector_id=LONG,
    request_no=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
    location_count=LONG,
    attempts=INT,
    error=STRING,
)
MAX_ATTEMPTS = 3
RETRYABLE_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})


@dataclass(frozen=True)
class LiveService:
    """A forecast service client that sends requests through a transport for a single job run."""

    transport: Transport
    run_at: datetime
    connections: int = 8
    first_pause_s: float = 1.0

    def replies(self, requests: DataFrame) -> DataFrame:
        return send_requests(
            requests,
            self.transport,
            self.run_at,
            self.connections,
            first_pause_s=self.first_pause_s,
        )

    def answers(self, entries: DataFrame) -> DataFrame:
        """Return the response for each distinct point, requested separately to isolate failures."""
        points = deduplicate(entries, REQUEST_COORDINATES, ["entry_id"]).withColumn(
            "collector_id", F.col("entry_id")
        )
        responses = self.replies(build_forecast_requests(points))
        joined = responses.join(
            points.select("collector_id", *REQUEST_COORDINATES), "collector_id"
        )
        return joined.withColumnsRenamed(
            {"collector_id": "answer_id", "fetched_at": "asked_at"}
        )


def http_transport(url: str, timeout_s: float = 30.0) -> Transport:
    """Return a transport that sends GET requests to ``url``."""

    def get(parameters: Mapping[str, str]) -> tuple[int, str]:
        separator = "&" if "?" in url else "?"
        request_url = url + separator + urllib.parse.urlencode(parameters, safe=",")
        try:
            with urllib.request.urlopen(request_url, timeout=timeout_s) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")

    return get


def send_requests(
    requests: DataFrame,
    transport: Transport,
    run_at: datetime,
    connections: int,
    max_attempts: int = MAX_ATTEMPTS,
    first_pause_s: float = 1.0,
) -> DataFrame:
    """Send the requests and return one row per request with its final response or error.

    At most ``connections`` requests run concurrently. Timeouts and transient errors are retried
    with exponential backoff. All rows use the run's start time (``run_at``, naive UTC) as
    ``fetched_at``, so a run that crosses an hour boundary still belongs to one fetch hour. The
    responses are checkpointed, so downstream actions never resend a request.
    """
    arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)

    def send_with_retries(request: dict) -> dict:
        parameters = {
            "latitude": ",".join(map(str, request["latitudes"])),
            "longitude": ",".join(map(str, request["longitudes"])),
            "hourly": ",".join(request["hourly"]),
            "forecast_days": str(request["forecast_days"]),
        }
        for attempt in range(1, max_attempts + 1):
            status = body = error = None
            try:
                status, body = transport(parameters)
            except (OSError, HTTPException) as exc:
                error = f"{type(exc).__name__}: {exc}"
            if status not in RETRYABLE_STATUSES or attempt == max_attempts:
                break
            time.sleep(first_pause_s * 2 ** (attempt - 1))
        return {
            "http_status": status,
            "body": body,
            "attempts": attempt,
            "error": error,
        }

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                row = {**request, "fetched_at": run_at, **send_with_retries(request)}
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

    repartitioned = requests.repartition(
        connections, "collector_id", "latitudes", "longitudes"
    )
    return checkpoint_dataframe(
        repartitioned.mapInArrow(send_partition, RESPONSE_SCHEMA)
    )
