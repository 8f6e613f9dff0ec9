"""Helpers for operators that process Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

VECTOR_PART_SCHEMA = "start bigint, numbers binary"
# Cap the batch size, since a Python worker retains its peak batch memory until it exits.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_CHUNK_BYTES = 1 << 20
_VALUES_PER_PART = 1024


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into index ranges whose total size exceeds ``limit`` by at most one row."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def text_ranges(
    texts: pa.Array, max_bytes: int = _CHUNK_BYTES, max_rows: int = 4096
) -> Iterator[tuple[int, int]]:
    """Return row ranges that limit a task's memory use without splitting any text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), max_bytes // max_rows)
    return chunk_ranges(sizes, max_bytes)


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for start, stop in text_ranges(batch["text"], max_bytes):
            yield batch[start:stop]


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column, **limits: int
) -> Column:
    """Apply ``func`` as an Arrow UDF over ``text_ranges`` chunks. ``text`` must be non-null."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        ranges = text_ranges(texts, **limits)
        return pa.concat_arrays([func(texts[start:stop]) for start, stop in ranges])

    return arrow_udf(apply_in_chunks, return_type)(text)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named fields."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, along with their offsets."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int32 if texts.type in (pa.string(), pa.binary()) else np.int64
    offsets = np.frombuffer(offsets or bytes(8), offset_dtype)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def split_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into ``VECTOR_PART_SCHEMA`` rows for ``sum_vectors``."""
    starts = np.arange(0, len(vector), _VALUES_PER_PART)
    values = to_binary_array(
        vector.astype(np.float64).tobytes(), 8 * np.append(starts, len(vector))
    )
    return pa.record_batch({"start": starts, "numbers": values})


def sum_vectors(parts: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors by part on the executors and collect only the result."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["numbers"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_py())
        if sums:
            totals = [total.tobytes() for total in sums.values()]
            yield pa.record_batch({"start": list(sums), "numbers": totals})

    vector = np.zeros(length)
    for start, values in (
        parts.repartition("start")
        .mapInArrow(sum_partition, VECTOR_PART_SCHEMA)
        .collect()
    ):
        vector[start : start + _VALUES_PER_PART] = np.frombuffer(values)
    return vector


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
