"""Fetching entity arrays from a JSON API with retries, distributed over executors.

The retry policy: up to three attempts per request, a 30 s timeout on each,
waits of 1 s and 2 s before the second and third attempts; every failure (no
response, any non-2xx status, a body that is not a JSON array) is retried and
the last one is reported. Requests are spread over tasks, so the number of
partitions of the request table sets the request concurrency.

``transport(url, timeout) -> (status, body)`` and ``sleep(seconds)`` are
injectable: the default transport uses the standard library's HTTP client; a
replay transport can serve recorded responses.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame

MAX_ATTEMPTS = 3
TIMEOUT_SECONDS = 30.0

Transport = Callable[[str, float], tuple]

FETCH_SCHEMA = (
    "batch_id bigint, entity string, url string, attempts int, succeeded boolean, "
    "wait_seconds bigint, http_status int, error string, payload string"
)


def urllib_transport(url: str, timeout: float) -> tuple:
    """GET ``url``; returns ``(status, body)``; raises ``OSError`` when no response arrives."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _is_array(body) -> bool:
    try:
        return isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False


def fetch_with_retry(url: str, transport: Transport = urllib_transport, sleep=time.sleep,
                     max_attempts: int = MAX_ATTEMPTS, timeout: float = TIMEOUT_SECONDS) -> dict:
    """Run the retry policy for one URL; returns the outcome instead of raising.

    Keys: ``attempts``, ``succeeded``, ``wait_seconds``, ``http_status``,
    ``error`` and ``payload`` (the JSON array text on success).
    """
    waited = 0
    status, error, body = None, None, None
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(url, timeout)
            error = None
        except (OSError, HTTPException, UnicodeDecodeError) as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if status is not None and 200 <= status <= 299 and _is_array(body):
            return {"attempts": attempt, "succeeded": True, "wait_seconds": waited,
                    "http_status": status, "error": None, "payload": body}
        if error is None:
            error = f"HTTP {status}" if not (status is not None and 200 <= status <= 299) else "unparsable payload"
        if attempt < max_attempts:
            wait = 2 ** (attempt - 1)
            sleep(wait)
            waited += wait
    return {"attempts": max_attempts, "succeeded": False, "wait_seconds": waited,
            "http_status": status, "error": error, "payload": None}


def fetch_requests(requests: DataFrame, transport_factory: Callable[[], Transport] = lambda: urllib_transport,
                   sleep=time.sleep) -> DataFrame:
    """Fetch every ``(batch_id, entity, url)`` row of ``requests`` on the executors.

    ``transport_factory`` is called once per task, so a transport can hold a
    connection pool; both it and ``sleep`` must be picklable.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        names = [f.split()[0] for f in FETCH_SCHEMA.split(", ")]
        for batch in batches:
            for r in batch.itertuples(index=False):
                row = {"batch_id": r.batch_id, "entity": r.entity, "url": r.url, **fetch_with_retry(r.url, transport, sleep)}
                yield pd.DataFrame([row], columns=names)

    return requests.select("batch_id", "entity", "url").mapInPandas(fetch_partition, FETCH_SCHEMA)
