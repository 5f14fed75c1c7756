"""Fetch a DataFrame of URLs in parallel on the executors."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityvane.operators.joins import join_summary
from cityvane.session import materialize, new_scratch_path

Request = Mapping[str, Any]
"""A request row, containing at least ``url`` and the 1-based ``attempt`` number."""

Transport = Callable[[Request], tuple[int, str | None]]
"""Sends a request and returns the HTTP status and response text. May raise."""

FileTransport = Callable[[Request], tuple[int, Iterable[bytes]]]
"""Sends a request and returns the HTTP status and byte chunks of any size. May raise, including mid-stream."""

BlockPartitioner = Callable[[Request, Iterable[bytes]], Iterable[tuple[int, bytes]]]
"""Assigns a file's line-aligned blocks to part files, yielding ``(part number, block)`` pairs."""

_FETCH_RESULT_DDL = "attempts int, http_status int, body {}, error string"
_MAX_BUFFERED_RESPONSES = 256
_BLOCK_BYTES = 1 << 20
_BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: at most ``attempts`` tries in total, with exponential backoff starting at ``pause`` seconds.

    Exceptions are always retried; non-200 responses are retried only if ``after_refusal`` is set.
    """

    attempts: int = 3
    pause: float = 1.0
    after_refusal: bool = True

    def turns(self) -> Iterator[int]:
        """Yield 1-based attempt numbers, sleeping for the backoff delay between attempts."""
        for attempt in range(1, self.attempts + 1):
            time.sleep(self.pause * (2**attempt // 4))
            yield attempt


def _open(request: Request, timeout: float, user_agent: str):
    """Open the request URL. Links come from untrusted pages, so only HTTP and HTTPS are allowed."""
    if not request["url"].lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP address")
    http_request = urllib.request.Request(
        request["url"], headers={"User-Agent": user_agent}
    )
    try:
        return urllib.request.urlopen(http_request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        return error_response


def http_transport(timeout: float = 10.0, user_agent: str = "cityvane") -> Transport:
    """Create a transport that sends a GET request and decodes the response body."""

    def get(request: Request) -> tuple[int, str | None]:
        with _open(request, timeout, user_agent) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )

    return get


def make_http_file_transport(
    timeout: float = 60.0, user_agent: str = "cityvane"
) -> FileTransport:
    """Create a transport that sends a GET request and streams the response body."""

    def iter_chunks(response) -> Iterator[bytes]:
        with response:
            yield from iter(lambda: response.read(_BLOCK_BYTES), b"")
            if response.length:
                raise ConnectionError(
                    f"the last {response.length} bytes did not arrive"
                )

    def get(request: Request) -> tuple[int, Iterable[bytes]]:
        response = _open(request, timeout, user_agent)
        return response.status, iter_chunks(response)

    return get


def _error_result(error: Exception) -> dict[str, str]:
    return {"error": f"{type(error).__name__}: {error}"}


def _result_schema(
    requests_df: DataFrame, key: Sequence[str], columns_ddl: str
) -> StructType:
    return StructType(
        [*requests_df.select(*key).schema, *StructType.fromDDL(columns_ddl)]
    )


def _repartition_requests(
    requests_df: DataFrame, key: Sequence[str], tasks: int | None
) -> DataFrame:
    deduplicated_df = requests_df.where(col("url").isNotNull()).dropDuplicates(
        list(key)
    )
    return deduplicated_df.repartition(
        tasks or requests_df.sparkSession.sparkContext.defaultParallelism, *key
    )


def fetch_urls(
    requests_df: DataFrame,
    transport: Transport,
    retry_policy: RetryPolicy = RetryPolicy(attempts=1),
    key: Sequence[str] = ("url",),
    tasks: int | None = None,
    threads: int = 4,
) -> DataFrame:
    """Fetch the ``url`` of each distinct ``key``; return the key columns and ``attempts, http_status, body, error``.

    A request that raises on its final attempt gets a null status and the error message, without affecting other
    requests. At most ``tasks * threads`` requests run concurrently. Responses are checkpointed, so reusing the
    result or losing an executor afterwards does not resend any requests.
    """
    result_schema = _result_schema(requests_df, key, _FETCH_RESULT_DDL.format("string"))
    arrow_schema = to_arrow_schema(result_schema)

    def fetch_with_retries(request: dict[str, Any]) -> dict[str, Any]:
        for attempt in retry_policy.turns():
            try:
                status, body = transport(request | {"attempt": attempt})
            except Exception as error:
                result = _error_result(error)
                continue
            result = {"http_status": status, "body": body}
            if status == HTTPStatus.OK or not retry_policy.after_refusal:
                break
        return {name: request[name] for name in key} | result | {"attempts": attempt}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    responses = pool.map(
                        fetch_with_retries,
                        batch.slice(start, _MAX_BUFFERED_RESPONSES).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    return materialize(
        _repartition_requests(requests_df, key, tasks).mapInArrow(
            fetch_partition, result_schema
        )
    )


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup byte chunks into line-aligned blocks, each without its trailing newline."""
    buffer = bytearray()
    for segment in (
        chunk[i : i + _BLOCK_BYTES]
        for chunk in chunks
        for i in range(0, len(chunk), _BLOCK_BYTES)
    ):
        if len(buffer) >= _BLOCK_BYTES and buffer.find(b"\n", -_BLOCK_BYTES) >= 0:
            block, _, buffer = buffer.rpartition(b"\n")
            yield bytes(block)
        buffer += segment
    if buffer:
        yield bytes(buffer.removesuffix(b"\n"))


def _single_partition(
    request: Request, blocks: Iterable[bytes]
) -> Iterator[tuple[int, bytes]]:
    return ((0, block) for block in blocks)


def download_files(
    requests_df: DataFrame,
    transport: FileTransport,
    output_dir: str,
    key: Sequence[str],
    retry_policy: RetryPolicy = RetryPolicy(),
    divide: BlockPartitioner | None = None,
) -> DataFrame:
    """Download the text file at each ``url``, without decoding it, to a new ``output_dir`` partitioned by ``key``.

    Files are streamed block by block, so they can be any size, and only complete downloads are written.
    If given, ``divide`` splits each file into part files so that no downstream task has to read all of it.
    Returns the key columns and ``attempts, http_status, error`` for each request.
    """
    result_schema = _result_schema(
        requests_df, key, _FETCH_RESULT_DDL.format("binary") + ", part long, block long"
    )
    arrow_schema = to_arrow_schema(result_schema)

    def iter_download_events(request: dict[str, Any]) -> Iterator[dict[str, Any]]:
        for attempt in retry_policy.turns():
            try:
                status, chunks = transport(request | {"attempt": attempt})
                blocks = _iter_line_blocks(chunks if status == HTTPStatus.OK else ())
                for block_index, (part, block) in enumerate(
                    (divide or _single_partition)(request, blocks)
                ):
                    yield {
                        "attempts": attempt,
                        "part": part,
                        "block": block_index,
                        "body": block,
                    }
            except Exception as error:
                result = _error_result(error)
                continue
            result = {"http_status": status}
            if status == HTTPStatus.OK or not retry_policy.after_refusal:
                break
        yield result | {"attempts": attempt}

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            for event in iter_download_events(request):
                yield pa.RecordBatch.from_pylist(
                    [{name: request[name] for name in key} | event], arrow_schema
                )

    # Stage as small files: unlike a checkpoint, they can be read with more parallelism than they were written with.
    temp_dir = new_scratch_path(requests_df.sparkSession, "rows")
    urls_df = _repartition_requests(requests_df, key, None)
    writer = urls_df.mapInArrow(download_partition, result_schema).write.option(
        "maxRecordsPerFile", _BLOCKS_PER_TASK
    )
    writer.parquet(temp_dir, compression="zstd")
    log_df = requests_df.sparkSession.read.schema(result_schema).parquet(temp_dir)
    results_df = log_df.where(col("block").isNull()).drop("part", "block", "body")
    ok_df = results_df.where(col("http_status") == HTTPStatus.OK.value)
    blocks_df = join_summary(
        log_df.where(isnotnull("block")),
        ok_df,
        [*key, "attempts"],
        "left_semi",
        ok_df.count(),
    )
    block_count, max_part = log_df.agg(
        count("block"), zeroifnull(F.max("part"))
    ).first()
    # Assign each part of a file to a different partition so that it is written as a separate file.
    tasks = 1 + max(max_part, block_count // _BLOCKS_PER_TASK)
    partition_id = (pmod(xxhash64(*key), tasks) + col("part")) % tasks
    sorted_df = blocks_df.repartitionById(
        tasks, partition_id.cast("int")
    ).sortWithinPartitions(*key, "block")
    sorted_df.select(*key, col("body").cast("string")).write.partitionBy(*key).text(
        output_dir
    )
    return results_df
