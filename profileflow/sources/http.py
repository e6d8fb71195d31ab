"""Fetching profile documents from an HTTP endpoint as a Spark data source.

``spark.read.format("profile_http")`` issues one GET per request number in
``[first, first + count)``. The range is split into ``partitions`` slices, each
fetched by one task on an executor; with ``threads`` a task keeps that many
requests in flight, so ``partitions * threads`` bounds the load on the
endpoint. Every request yields one row, including failed ones: a
transport failure gives a null body and the error text, an HTTP error status
gives the status and the body as sent. Nothing is dropped here; the
producer's checks decide what to keep.

``spark.readStream.format("profile_http")`` offers ``per_batch`` new requests
per micro-batch until ``max_requests`` have been offered or
``deadline_seconds`` have passed since the stream started. An endpoint that
returns a different document per request cannot replay a batch, so the rows a
stream fetches should be landed once (see
:func:`profileflow.streaming.fetch.run_fetch_stream`) before anything else
reads them.

The transport is pluggable: the ``transport`` option names a function
``module:function`` that executors import. It receives the request numbers of
one slice and the source options and yields one row per request.
"""

from __future__ import annotations

import datetime
import importlib
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FORMAT = "profile_http"

FETCH_SCHEMA = (
    "request_id bigint, requested_at timestamp, received_at timestamp, "
    "http_status int, body string, error string, elapsed_ms int"
)

DEFAULT_TRANSPORT = "profileflow.sources.http:http_get"
DEFAULT_TIMEOUT_SECONDS = 10.0
DEFAULT_PARTITIONS = 4
DEFAULT_PER_BATCH = 100


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def http_get(request_ids: Iterable[int], options: dict) -> Iterator[tuple]:
    """One GET of ``options["url"]`` per request, with a timeout and no retry."""
    url = options["url"]
    timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
    for request_id in request_ids:
        started = _now()
        clock = time.monotonic()
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                status, body, error = response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            status, body, error = exc.code, exc.read().decode("utf-8", "replace"), None
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        elapsed = int((time.monotonic() - clock) * 1000)
        received = _now() if error is None else None
        yield (request_id, started, received, status, body, error, elapsed if error is None else None)


def load_transport(spec: str):
    """The function named ``module:function``."""
    module, _, attr = spec.partition(":")
    if not module or not attr:
        raise ValueError(f"transport must be 'module:function', not {spec!r}")
    return getattr(importlib.import_module(module), attr)


class RequestRange(InputPartition):
    """Request numbers ``[start, end)`` fetched by one task."""

    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


def split_range(start: int, end: int, parts: int) -> list[RequestRange]:
    """`[start, end)` in at most `parts` contiguous, nearly equal slices."""
    total = max(0, end - start)
    parts = max(1, min(parts, total)) if total else 0
    out = []
    for i in range(parts):
        lo = start + total * i // parts
        hi = start + total * (i + 1) // parts
        out.append(RequestRange(lo, hi))
    return out


# Rows per Arrow batch handed from a fetch task to Spark.
ARROW_BATCH_ROWS = 1024

_FETCH_FIELDS = [f.strip().split(" ")[0] for f in FETCH_SCHEMA.split(",")]


def _arrow_schema():
    import pyarrow as pa

    ts = pa.timestamp("us", tz="UTC")
    return pa.schema(
        [
            ("request_id", pa.int64()),
            ("requested_at", ts),
            ("received_at", ts),
            ("http_status", pa.int32()),
            ("body", pa.string()),
            ("error", pa.string()),
            ("elapsed_ms", pa.int32()),
        ]
    )


def _rows(partition: RequestRange, options: dict) -> Iterator[tuple]:
    """One row per request of the slice, in request order.

    With ``threads`` above 1 the slice is fetched in windows of ``threads``
    sub-ranges at a time, each on its own thread, so that many requests are
    in flight per task while memory stays bounded by one window.
    """
    transport = load_transport(options.get("transport", DEFAULT_TRANSPORT))
    threads = max(1, int(options.get("threads", 1)))
    if threads == 1:
        yield from transport(range(partition.start, partition.end), options)
        return
    from concurrent.futures import ThreadPoolExecutor

    step = max(1, min(ARROW_BATCH_ROWS, (partition.end - partition.start + threads - 1) // threads))
    window = step * threads
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for lo in range(partition.start, partition.end, window):
            hi = min(partition.end, lo + window)
            chunks = [range(a, min(hi, a + step)) for a in range(lo, hi, step)]
            for rows in pool.map(lambda ids: list(transport(ids, options)), chunks):
                yield from rows


def _fetch(partition: RequestRange, options: dict):
    """Rows of one slice as Arrow record batches of up to ARROW_BATCH_ROWS rows."""
    import pyarrow as pa

    schema = _arrow_schema()
    chunk: list[tuple] = []
    for row in _rows(partition, options):
        chunk.append(row)
        if len(chunk) >= ARROW_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(_FETCH_FIELDS, r)) for r in chunk], schema=schema)
            chunk = []
    if chunk:
        yield pa.RecordBatch.from_pylist([dict(zip(_FETCH_FIELDS, r)) for r in chunk], schema=schema)


class HttpBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.first = int(self.options.get("first", 0))
        if "count" not in self.options:
            raise ValueError("the profile_http batch source needs the 'count' option")
        self.count = int(self.options["count"])
        self.parts = int(self.options.get("partitions", DEFAULT_PARTITIONS))

    def partitions(self):
        return split_range(self.first, self.first + self.count, self.parts)

    def read(self, partition):
        yield from _fetch(partition, self.options)


class HttpStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.first = int(self.options.get("first", 0))
        self.per_batch = int(self.options.get("per_batch", DEFAULT_PER_BATCH))
        budget = self.options.get("max_requests")
        self.limit = self.first + int(budget) if budget is not None else None
        deadline = self.options.get("deadline_seconds")
        self.deadline = time.monotonic() + float(deadline) if deadline is not None else None
        self.parts = int(self.options.get("partitions", DEFAULT_PARTITIONS))
        self.offered = self.first

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        if self.deadline is not None and time.monotonic() >= self.deadline:
            return {"next": self.offered}
        end = self.offered + self.per_batch
        if self.limit is not None:
            end = min(end, self.limit)
        self.offered = max(self.offered, end)
        return {"next": self.offered}

    def partitions(self, start: dict, end: dict):
        self.offered = max(self.offered, int(end["next"]))
        return split_range(int(start["next"]), int(end["next"]), self.parts)

    def read(self, partition):
        yield from _fetch(partition, self.options)

    def commit(self, end: dict) -> None:
        return None


class ProfileHttpDataSource(DataSource):
    """Profile documents fetched over HTTP, one row per request."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return HttpBatchReader(self.options)

    def streamReader(self, schema):
        return HttpStreamReader(self.options)


def register(spark, transport: str = DEFAULT_TRANSPORT) -> None:
    """Make ``format("profile_http")`` available in this session.

    The source's package and the transport's top-level package are shipped to
    executors, which import them to fetch, and the source's classes are
    pickled by value for the process that plans a stream.
    """
    import sys

    from pyspark import cloudpickle

    from profileflow.session import ship_package

    ship_package(spark, __name__.split(".")[0])
    ship_package(spark, transport.partition(":")[0].split(".")[0])
    # The stream source is planned in a Python process that gets no shipped
    # files, so this module's classes travel with the plan instead.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ProfileHttpDataSource)


def fetch_records(spark, url: str, count: int, first: int = 0, partitions: int = DEFAULT_PARTITIONS, **options):
    """A batch of `count` requests to `url` as a DataFrame (request_id, ..., body, error)."""
    register(spark, str(options.get("transport", DEFAULT_TRANSPORT)))
    opts = {"url": url, "count": str(count), "first": str(first), "partitions": str(partitions)}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.format(FORMAT).options(**opts).load()


def fetch_stream(spark, url: str, first: int = 0, partitions: int = DEFAULT_PARTITIONS, **options):
    """Requests to `url` as a stream, paced by ``per_batch`` and bounded by a budget or deadline."""
    register(spark, str(options.get("transport", DEFAULT_TRANSPORT)))
    opts = {"url": url, "first": str(first), "partitions": str(partitions)}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.readStream.format(FORMAT).options(**opts).load()
