"""Fetching JSON documents over HTTP as a distributed job.

Each row of a request table is one GET. Requests run inside Spark tasks
(``mapInPandas``), so they spread over the cluster; the transport is injected,
which keeps credentials and hosts out of the code and lets tests use a fake.
A retried task repeats its requests, so raw responses should be stored before
they are transformed.
"""

from __future__ import annotations

import time
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_FIELDS = [
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
]

Transport = Callable[[str], "tuple[int, str | None]"]


def urllib_transport(timeout: float = 10.0) -> Transport:
    """A transport doing a plain GET with the standard library."""

    def get(url: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")

    return get


def _retryable(status: int) -> bool:
    return status == 429 or status >= 500


def fetch_json(requests: DataFrame, transport: Transport, url_col: str = "url", max_attempts: int = 3,
               backoff_seconds: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """One GET per request row: the ``keep`` columns, then ``url, status,
    body, error, attempts``.

    Status 429 and 5xx responses and transport errors are retried up to
    ``max_attempts`` times with exponential backoff; the last answer is kept.
    """
    kept = requests.select(*keep, url_col)
    schema = T.StructType([kept.schema[c] for c in keep] + FETCH_FIELDS)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                url = getattr(row, url_col)
                status, body, error, attempt = None, None, None, 0
                for attempt in range(1, max_attempts + 1):
                    try:
                        status, body = transport(url)
                        error = None
                        if not _retryable(status):
                            break
                    except Exception as exc:
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if attempt < max_attempts:
                        time.sleep(backoff_seconds * 2 ** (attempt - 1))
                out.append((*[getattr(row, c) for c in keep], url, status, body, error, attempt))
            frame = pd.DataFrame(out, columns=[*keep, "url", "status", "body", "error", "attempts"])
            yield frame.astype({"status": "Int32", "attempts": "Int32"})

    return kept.mapInPandas(fetch, schema)


def templated_urls(df: DataFrame, template: str, placeholder: str, col: str) -> Column:
    """A URL per row: ``template`` with ``placeholder`` replaced by the
    URL-encoded value of ``col`` (hosts and keys come with the template)."""
    return F.replace(F.lit(template), F.lit(placeholder), F.url_encode(F.col(col)))
