"""Download resources from a provider in parallel on the executors.

Python only fetches response bodies and retries those that are not complete JSON. Requests are built
and responses are parsed by Spark expressions.
"""

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.session import register_module_by_value

register_module_by_value(__name__)

Transport = Callable[[Any], str]

_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class HttpTransport:
    """Fetch ``base_url + resource``, adding ``secrets`` to the query so no table stores them."""

    base_url: str
    secrets: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 10.0

    def __call__(self, resource: str) -> str:
        url = self.base_url + resource
        if self.secrets:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(self.secrets)
        request = urllib.request.Request(url, headers={"User-Agent": "quoteloom"})
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


@dataclass(frozen=True)
class Provider:
    """A provider's transport, concurrency limit and retry policy.

    An attempt fails if the transport raises or the response is not one complete JSON value, such as
    an error page or a truncated body. Retries use exponential backoff.
    """

    transport: Transport
    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 1.0

    def get(self, resource: Any) -> tuple[str | None, int, str | None]:
        """Return the body, the attempt count, and the last error type if all attempts failed."""
        for attempt in range(1, self.attempts + 1):
            try:
                body = self.transport(resource)
                json.loads(body, parse_constant=_reject_json_constant)
                return body, attempt, None
            except Exception as error:
                # Discard the error message, which may contain the URL and its secrets.
                last_error = (
                    f"{type(error).__name__} {getattr(error, 'code', '')}".strip()
                )
            if attempt < self.attempts:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        return None, self.attempts, last_error


def download(requests: DataFrame, provider: Provider) -> DataFrame:
    """Fetch each request's ``resource`` and add ``body``, ``attempts`` and ``error`` columns.

    Failed requests are retried individually, without retrying the Spark task. Every action on the
    result calls the provider, so materialize it before reading it twice.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                responses = map(provider.get, chunk["resource"].to_pylist())
                bodies, attempts, errors = zip(*responses, strict=True)
                yield (
                    chunk.append_column("body", pa.array(bodies, pa.string()))
                    .append_column("attempts", pa.array(attempts, pa.int32()))
                    .append_column("error", pa.array(errors, pa.string()))
                )

    schema = f"{requests.schema.toDDL()}, body string, attempts int, error string"
    repartitioned = requests.repartition(provider.connections, *requests.columns)
    return repartitioned.mapInArrow(fetch_batches, schema)


def _reject_json_constant(name: str) -> None:
    raise json.JSONDecodeError("NaN and Infinity are not JSON", name, 0)
