"""Request current conditions for many targets in parallel, on the executors.

One row per request comes back whatever happens: status and body when a reply arrived,
the transport error text when none did. Nothing is raised for a failed request, so one
bad target never stops a run. The transport is a plain function, so tests and other
services can replace HTTP.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F

# The Python that runs on executors is shipped with each task, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# (q) -> (status or None, body or None, error or None)
Transport = Callable[[str], tuple]

FETCH_SCHEMA = "seq bigint, target_id bigint, q string, requested_at timestamp, status int, body string, error string"


def http_transport(base_url: str, api_key: str | None = None, timeout: float = 10.0, retries: int = 1,
                   backoff: float = 1.0, key_header: str = "key", headers: dict[str, str] | None = None) -> Transport:
    """GET `base_url?q=<q>` with the key in a header and `headers` beside it; bounded retries on transport errors only."""

    def call(q: str) -> tuple:
        url = base_url + ("&" if "?" in base_url else "?") + urllib.parse.urlencode({"q": q})
        sent = (headers or {}) | ({key_header: api_key} if api_key else {})
        last_error = None
        for attempt in range(retries + 1):
            try:
                req = urllib.request.Request(url, headers=sent)
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as e:
                # A reply with an error status is still a reply: keep its body.
                return e.code, e.read().decode("utf-8", errors="replace"), None
            except Exception as e:
                last_error = f"{type(e).__name__}: {e}"
                if attempt < retries:
                    time.sleep(backoff * (attempt + 1))
        return None, None, last_error

    return call


def unconfigured_transport(q: str) -> tuple:
    """Transport used when no service URL is configured: every request fails as transport."""
    return None, None, "no weather service URL configured"


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """Fetch one reply per request row.

    `requests` holds `seq bigint, target_id bigint, q string`. The rows are spread over
    `partitions` tasks (default: the current number) so requests run in parallel on the
    executors; each task makes its calls one after another, which keeps the request rate
    per task bounded.
    """
    if partitions:
        requests = requests.repartition(partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for seq, target_id, q in zip(pdf["seq"], pdf["target_id"], pdf["q"]):
                at = datetime.now(timezone.utc)
                try:
                    status, body, error = transport(q)
                except Exception as e:
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                out.append((seq, target_id, q, pd.Timestamp(at), status, body, error))
            yield pd.DataFrame(out, columns=["seq", "target_id", "q", "requested_at", "status", "body", "error"]).astype(
                {"status": "Int32"}
            )

    return requests.select("seq", "target_id", "q").mapInPandas(fetch, FETCH_SCHEMA)


def requests_for_targets(targets: DataFrame, active_only: bool = True, run_seq_base: int | None = None) -> DataFrame:
    """One request per target; `seq` numbers the requests of this run after `run_seq_base`.

    By default it follows the clock, so that a later run numbers its requests higher and all of them land.
    """
    if run_seq_base is None:
        run_seq_base = time.time_ns() // 10**9 * 10**9
    if active_only:
        targets = targets.where(F.col("active"))
    return targets.select(
        (F.lit(run_seq_base) + F.col("target_id")).cast("bigint").alias("seq"),
        F.col("target_id"),
        F.col("q"),
    )
