"""Run per-row storage operations for a DataFrame on the executors."""

import math
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FILES_PER_TASK = 4000
BYTES_PER_TASK = 1 << 30

# Minimum fraction of the per-task targets above that justifies the task startup overhead.
_MIN_TASK_SHARE = 1 / 128
_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 << 20
# Calls that transfer more bytes than this always justify the threading overhead.
_SMALL_CALL_BYTES = 1 << 20

Item = TypeVar("Item")
Result = TypeVar("Result")
RowAction = Callable[..., Iterable[tuple]]


@dataclass(frozen=True)
class MemoryLimit:
    """Throttles in-flight calls to ``limit`` bytes; ``needed`` estimates the bytes per call."""

    limit: float = math.inf
    needed: Callable[[Any], int] = lambda _: 0


def compute_task_count(spark: SparkSession, files: int, total_bytes: int = 0) -> int:
    """Return a task count that uses all cores and limits recomputation after executor loss."""
    full_tasks = files / FILES_PER_TASK + total_bytes / BYTES_PER_TASK
    cores = spark.sparkContext.defaultParallelism
    target_tasks = max(full_tasks, min(cores, full_tasks / _MIN_TASK_SHARE))
    return max(1, math.ceil(target_tasks))


def threads_per_task(spark: SparkSession, tasks: int, concurrency: int) -> int:
    """Divide the cluster-wide concurrency limit among the running tasks."""
    return max(1, concurrency // min(tasks, spark.sparkContext.defaultParallelism))


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to one partition per core.

    Spark would otherwise pack rows that are small but slow to process into only a few tasks.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def for_each_row(
    rows: DataFrame,
    action: RowAction,
    schema: str,
    threads: int = 1,
    memory: MemoryLimit = MemoryLimit(),
    patience: float = 0,
) -> DataFrame:
    """Call ``action(**row)`` per row and return the yielded tuples as a DataFrame with ``schema``.

    Each task runs up to ``threads`` calls concurrently to hide remote storage latency.
    See ``map_concurrently`` for ``patience``.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        results = map_concurrently(
            lambda row: _prefetch(action(**row)), input_rows, threads, memory, patience
        )
        for chunk in _iter_chunks(chain.from_iterable(results)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return rows.mapInArrow(process_batches, result_schema)


def run_for_each_row(
    rows: DataFrame, action: Callable[..., None], threads: int = 1
) -> None:
    """Eagerly call ``action(**row)`` on every row for its side effects."""

    def apply_action(**row: object) -> tuple:
        action(**row)
        return ()

    result_df = for_each_row(rows, apply_action, "unused int", threads)
    result_df.write.save(format="noop", mode="append")


def map_concurrently(
    function: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int,
    memory: MemoryLimit = MemoryLimit(),
    patience: float = 0,
) -> Iterator[Result]:
    """Like ``map``, with up to ``threads`` calls running and ``2 * threads`` outstanding in total.

    Threads only help I/O-bound calls; CPU-bound calls just contend for the GIL. If ``patience`` is
    set, small calls run sequentially until their total wait time exceeds their CPU time by that
    many seconds. After that, or from the first large call, all remaining calls use the thread pool.
    """
    if threads == 1:
        yield from map(function, items)
        return
    with ThreadPoolExecutor(threads) as pool:
        in_flight: deque[tuple[Future, int]] = deque()
        reserved_bytes = 0
        for item in items:
            item_bytes = memory.needed(item)
            if patience > 0 and item_bytes <= _SMALL_CALL_BYTES and not in_flight:
                result, cpu_seconds, wait_seconds = _time_call(function, item)
                patience += cpu_seconds - wait_seconds
                yield result
                continue
            while in_flight and (
                len(in_flight) >= 2 * threads
                or reserved_bytes + item_bytes > memory.limit
            ):
                future, freed_bytes = in_flight.popleft()
                reserved_bytes -= freed_bytes
                yield future.result()
            in_flight.append((pool.submit(function, item), item_bytes))
            reserved_bytes += item_bytes
        while in_flight:
            yield in_flight.popleft()[0].result()


def _time_call(
    function: Callable[[Item], Result], item: Item
) -> tuple[Result, float, float]:
    """Call ``function(item)`` and return its result, CPU time and wait time in seconds."""
    wall_start = time.perf_counter()
    cpu_start = time.thread_time()
    result = function(item)
    cpu_seconds = time.thread_time() - cpu_start
    return result, cpu_seconds, time.perf_counter() - wall_start - cpu_seconds


def _prefetch(results: Iterable[tuple]) -> Iterator[tuple]:
    """Fetch the first chunk of results eagerly and the rest lazily to bound memory usage."""
    remaining = iter(results)
    return chain(next(_iter_chunks(remaining), ()), remaining)


def _iter_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(chunk) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
