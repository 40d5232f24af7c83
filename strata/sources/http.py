"""Fetching API pages over HTTP from Spark tasks.

Requests are a DataFrame (endpoint, page, url). They are spread over
``concurrency`` partitions, which caps how many calls run at once against the
API; each task sends its requests one by one with a timeout. A failed call is
not an exception: it becomes a row with a null status and the error text (so does a
response whose bytes are not UTF-8), or
the HTTP status and body of an error response, for the status gate to judge.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Ship this module's code with each task so executors need not have the package
# installed (on a cluster it may also be distributed with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = ("endpoint STRING, url STRING, page INT, fetched_ts TIMESTAMP_NTZ, status INT, "
                   "error STRING, body STRING")


def _fetch(timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error
        import urllib.request
        for pdf in batches:
            out = []
            for endpoint, page, url in zip(pdf["endpoint"], pdf["page"], pdf["url"]):
                status = body = error = None
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        body = resp.read().decode("utf-8")
                        status = getattr(resp, "status", None) or 200
                except urllib.error.HTTPError as e:  # the body of an error is kept for people to read
                    status, body = e.code, e.read().decode("utf-8", errors="replace")
                except Exception as e:  # transport failures become rows, judged by the status gate
                    error = f"{type(e).__name__}: {e}"
                out.append((endpoint, url, page, fetched, status, error, body))
            if out:
                yield pd.DataFrame(out, columns=["endpoint", "url", "page", "fetched_ts", "status", "error", "body"])
    return fetch


def http_transport(timeout: float = 30.0, concurrency: int = 4):
    """A transport for ``bronze.api_ingest``: requests (endpoint, page, url) to
    responses with a ``response_id`` per call."""
    def send(requests: DataFrame) -> DataFrame:
        fetched = (requests.select("endpoint", F.col("page").cast("int").alias("page"), "url")
                           .repartition(concurrency).mapInPandas(_fetch(timeout), RESPONSE_SCHEMA))
        return fetched.withColumn("response_id", F.xxhash64("url", "fetched_ts"))
    return send
