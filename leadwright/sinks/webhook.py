"""Deliver payload chunks to a webhook.

Each chunk is POSTed by the executor task that holds it (no payload passes
through the Spark driver). A non-2xx answer is a failure; a failed chunk is
retried after ``retry_delay`` seconds, ``attempts`` times in all (default: 2
attempts, 5 minutes apart). Delivery is at least once: a retried task or a
rerun can post a chunk again, so every POST carries an idempotency key built
from the run id and chunk number that the receiver can use to drop repeats.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from ..functions.shipping import ship_by_value

STATUS_SCHEMA = "chunk_no int, row_count bigint, attempts int, ok boolean, error string"


class DeliveryError(RuntimeError):
    """A chunk could not be delivered."""


@dataclass(frozen=True)
class HttpTransport:
    """POST JSON to ``url``; raises DeliveryError on a non-2xx status or a network error."""

    url: str
    timeout_s: float = 60.0

    def post(self, body: str, key: str) -> None:
        request = urllib.request.Request(
            self.url,
            data=body.encode("utf-8"),
            method="POST",
            headers={"Content-Type": "application/json", "Idempotency-Key": key},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                if not 200 <= response.status < 300:
                    raise DeliveryError(f"{self.url} answered {response.status}")
        except urllib.error.HTTPError as err:
            answer = err.read().decode("utf-8", "replace").strip()
            raise DeliveryError(f"{self.url} answered {err.code} {err.reason}" + (answer and f": {answer}")) from err
        except urllib.error.URLError as err:
            raise DeliveryError(f"{self.url} cannot be reached: {err.reason}") from err


@dataclass(frozen=True)
class FolderTransport:
    """Write each payload to ``<folder>/<key>.json``: a receiver for dry runs and
    tests, on a folder every executor can reach, named by a path or a URI.
    Re-posting a key rewrites the same file, so repeats are harmless."""

    folder: str

    def post(self, body: str, key: str) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        partial = f"{folder}/.{key}.{uuid.uuid4().hex}.tmp"
        with store.open_output_stream(partial) as file:
            file.write(body.encode("utf-8"))
        store.move(partial, f"{folder}/{key}.json")


def post_with_retry(transport, body: str, key: str, attempts: int, retry_delay_s: float) -> tuple[int, str | None]:
    """Post once, then retry after a delay; returns (attempts used, last error or None)."""
    error = None
    for attempt in range(1, attempts + 1):
        try:
            transport.post(body, key)
            return attempt, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt < attempts:
                time.sleep(retry_delay_s)
    return attempts, error


def deliver_payloads(
    payloads: DataFrame,
    transport,
    run_id: str,
    attempts: int = 2,
    retry_delay_s: float = 300.0,
) -> DataFrame:
    """POST every chunk from the executors; returns one status row per chunk.

    The result is lazy: evaluate it once (see ``deliver``) so chunks are not
    posted twice.
    """
    if transport is None:
        raise ValueError("no delivery target is set")
    if attempts < 1:
        raise ValueError("attempts must be at least 1")

    ship_by_value(post_with_retry, transport)

    def send(batches):
        for batch in batches:
            out = []
            for chunk_no, row_count, payload in zip(batch["chunk_no"], batch["row_count"], batch["payload"]):
                key = f"{run_id}-chunk-{int(chunk_no):05d}"
                used, error = post_with_retry(transport, payload, key, attempts, retry_delay_s)
                out.append((int(chunk_no), int(row_count), used, error is None, error))
            yield pd.DataFrame(out, columns=["chunk_no", "row_count", "attempts", "ok", "error"])

    return payloads.mapInPandas(send, STATUS_SCHEMA)


def deliver(
    payloads: DataFrame,
    transport,
    run_id: str,
    attempts: int = 2,
    retry_delay_s: float = 300.0,
) -> list:
    """Deliver all chunks and fail if any chunk failed on every attempt.

    Only the per-chunk status rows (one per chunk) come back to the driver.
    """
    statuses = deliver_payloads(payloads, transport, run_id, attempts, retry_delay_s).collect()
    failed = [s for s in statuses if not s["ok"]]
    if failed:
        first = failed[0]
        raise DeliveryError(
            f"{len(failed)} of {len(statuses)} chunk(s) failed; chunk {first['chunk_no']}: {first['error']}"
        )
    return statuses
