"""Byte-level BPE that shuffles distinct words globally so that each is encoded only once.

1. Documents are split into pre-tokens ("words") in size-bounded blocks. Each block is dictionary
   encoded: a *slot* is a word's dictionary index, and the *layout* lists the slot at each position.
2. Distinct words are hash-partitioned into buckets. Even a word that makes up a third of the corpus
   is shuffled only once per block and encoded once, by its bucket's task.
3. The token ids are joined back to the layouts and reassembled by position.

Words and ids are shuffled as one compressed packet per block and bucket, so the total shuffle size
is smaller than the input text.
"""

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from tableferry.llm.batches import (
    SMALL_BATCH_CONF,
    flatten_bytes,
    chunk_ranges,
    to_binary_array,
    sizes_to_offsets,
    text_chunks,
)
from tableferry.llm.columns import sanitize_text
from tableferry.llm.pre_tokens import character_classes, pre_tokenize
from tableferry.session import apply_default_settings

# ``route`` is the partition key. Layouts use the block id and hold per-document word counts and
# per-position slots. Word packets use a negative bucket key and hold word lengths, slots and bytes.
_PACKET_SCHEMA = (
    "route bigint not null, block bigint not null, doc_ids array<bigint>, sizes binary, "
    "slots binary, content binary"
)
_ENCODED_PACKET_SCHEMA = (
    "block bigint not null, sizes binary, slots binary, content binary"
)

_MAX_DEFAULT_BUCKETS = 4096
_WORDS_PER_BUCKET = 1 << 20
_WORDS_PER_BATCH = 1 << 18
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table from token id to bytes, with nulls for unused ids."""

    tokens: pa.Array

    @classmethod
    def read(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Load a rank file from ``folder`` (default: TOKENIZER_DIR). Only the driver needs it."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        by_id = {
            int(id_): base64.b64decode(token) for token, id_ in map(bytes.split, lines)
        }
        return cls(
            pa.array([by_id.get(id_) for id_ in range(max(by_id) + 1)], pa.binary())
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        data, token_offsets = flatten_bytes(tokens)
        n_unknown = np.diff(sizes_to_offsets(tokens.is_null().to_numpy(False))[offsets])
        is_decodable = ids.is_valid().to_numpy(False) & (n_unknown == 0)
        return pc.if_else(
            is_decodable, to_binary_array(data, token_offsets[offsets]), None
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 8 << 20,
    buckets: int | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids``, matching tiktoken without special tokens.

    Null or empty text produces no tokens. Null ``doc_id`` values and duplicate rows are kept, and
    other columns are ignored. A text longer than ``block_bytes`` enlarges its block. Set
    ``buckets`` above the shuffle partition count if each would get over a million distinct words;
    beyond that, words evicted from the cache are re-encoded.

    ``with_decoded`` adds the output of ``decode`` as a ``decoded`` column, without starting a
    second Python worker per task.
    """
    apply_default_settings(docs.sparkSession, SMALL_BATCH_CONF)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    build_packets = partial(
        _build_packets,
        classes=character_classes(),
        block_bytes=block_bytes,
        n_buckets=buckets or min(n_partitions, _MAX_DEFAULT_BUCKETS),
    )
    # Sort so that a retried task builds the same blocks. Both consumers reuse one shuffle.
    packets = (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_packets, _PACKET_SCHEMA)
        .repartition(n_partitions, "route")
    )
    encoded_packets = (
        packets.sortWithinPartitions("route")
        .mapInArrow(
            partial(_encode_words, vocabulary=vocabulary), _ENCODED_PACKET_SCHEMA
        )
        .groupBy(col("block").alias("route"))
        .agg(collect_list(struct("sizes", "slots", "content")).alias("answers"))
    )
    joined = packets.join(encoded_packets.hint("merge"), "route", "left")
    schema = "doc_id bigint, ids array<int>"
    if not with_decoded:
        return joined.mapInArrow(_reassemble, schema)

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble(batches):
            yield batch.append_column("decoded", vocabulary.spell(batch["ids"]))

    return joined.mapInArrow(reassemble_and_decode, f"{schema}, decoded binary")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, or to null if it is null or contains an unknown id.

    The vocabulary is bounded in size, so it is sent to every task for an order-preserving lookup.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ranges = chunk_ranges(
            id_lists.value_lengths().fill_null(0).to_numpy(), _WORDS_PER_BATCH
        )
        return pa.concat_arrays(
            [vocabulary.spell(id_lists[start:stop]) for start, stop in ranges]
        )

    return arrow_udf(decode_batch, "binary")(ids.cast("array<int>"))


def _compress_ints(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes, least significant first, and compress with zstd."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.stack(list(planes), axis=1).ravel().view("<i4")


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group rows into blocks by cumulative size, independent of Arrow batch boundaries."""

    def assign_blocks() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
            )
            block_indices, starts = np.unique(
                offsets[:-1] // block_bytes, return_index=True
            )
            for block_index, start, stop in zip(
                block_indices, starts, [*starts[1:], len(batch)]
            ):
                yield block_index, batch[start:stop]
            total_bytes = offsets[-1]

    for _, parts in groupby(assign_blocks(), key=lambda part: part[0]):
        yield [batch for _, batch in parts]


def _build_packets(
    batches: Iterator[pa.RecordBatch],
    classes: np.ndarray,
    block_bytes: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    for block_index, block in enumerate(_iter_blocks(batches, block_bytes)):
        words, sizes = zip(
            *[pre_tokenize(chunk["text"], classes) for chunk in text_chunks(block)]
        )
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        doc_ids = [doc_id for batch in block for doc_id in batch["doc_id"].to_pylist()]
        layout = _compress_ints(np.concatenate(sizes)), _compress_ints(
            dict_encoded.indices.to_numpy()
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(False)),
            np.uint64,
        )
        # Hash both words and position into the block id, so a layout never joins other words' ids.
        position = TaskContext.get().partitionId() << 32 | block_index
        block_id = xxhash.xxh3_64_intdigest(hashes.tobytes(), seed=position) >> 1
        packets = [(block_id, block_id, doc_ids, *layout, b"")]

        bucket_ids = (hashes % n_buckets).astype(np.int32)
        order = np.argsort(bucket_ids, kind="stable")
        buckets, starts = np.unique(bucket_ids[order], return_index=True)
        for bucket, slots in zip(buckets.tolist(), np.split(order, starts[1:])):
            data, offsets = flatten_bytes(dict_encoded.dictionary.take(slots))
            compressed = _compress_ints(np.diff(offsets)), _compress_ints(
                np.diff(slots, prepend=0)
            )
            packets.append(
                (-1 - bucket, block_id, None, *compressed, zstandard.compress(data))
            )
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3]
        names = ["route", "block", "doc_ids", "sizes", "slots", "content"]
        yield pa.record_batch(list(zip(*packets)), schema=pa.schema(zip(names, types)))


def _rows(batches: Iterator[pa.RecordBatch], layouts: bool) -> Iterator[dict]:
    """Yield layout rows one at a time if ``layouts`` is true, otherwise word packets."""
    for batch in batches:
        for index in np.flatnonzero((batch["route"].to_numpy() >= 0) == layouts):
            yield from batch[index : index + 1].to_pylist()


def _encode_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for _, packets in groupby(
        _rows(batches, layouts=False), key=lambda packet: packet["route"]
    ):
        encoder = encoder or _build_bpe_encoder(vocabulary)

        @lru_cache(_WORDS_PER_BUCKET)
        def encode_word(word: bytes) -> bytes:
            return array("i", encoder.encode_ordinary(word.decode())).tobytes()

        for packet in packets:
            data = zstandard.decompress(packet["content"])
            sizes = _decompress_ints(packet["sizes"])
            ids = list(
                map(
                    encode_word,
                    to_binary_array(data, sizes_to_offsets(sizes)).to_numpy(False),
                )
            )
            encoded_packet = {
                "block": packet["block"],
                "sizes": _compress_ints(np.fromiter(map(len, ids), np.int64) // 4),
                "slots": packet["slots"],
                "content": _compress_ints(np.frombuffer(b"".join(ids), np.int32)),
            }
            yield pa.RecordBatch.from_pylist([encoded_packet])


def _build_bpe_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Build an encoder that applies BPE merges to a single word without splitting it further."""
    ranks = {
        token: id_
        for id_, token in enumerate(vocabulary.tokens.to_numpy(False))
        if token
    }
    return tiktoken.Encoding(
        "", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for layout in _rows(batches, layouts=True):
        n_words = _decompress_ints(layout["sizes"])
        slots = _decompress_ints(layout["slots"])
        ids_by_slot = _ids_by_slot(
            layout["answers"] or [], n_slots=slots.max(initial=-1) + 1
        )
        doc_ids = pa.array(layout["doc_ids"], pa.int64())
        offsets = sizes_to_offsets(n_words)
        for start, stop in chunk_ranges(n_words, _WORDS_PER_BATCH):
            ids_per_word = ids_by_slot.take(slots[offsets[start] : offsets[stop]])
            doc_offsets = ids_per_word.offsets.take(
                offsets[start : stop + 1] - offsets[start]
            )
            ids = pa.ListArray.from_arrays(doc_offsets, ids_per_word.values)
            yield pa.record_batch({"doc_id": doc_ids[start:stop], "ids": ids})


def _ids_by_slot(packets: list[dict], n_slots: int) -> pa.ListArray:
    empty = np.zeros(0, np.int32)
    slots = np.concatenate(
        [empty, *[np.cumsum(_decompress_ints(packet["slots"])) for packet in packets]]
    )
    sizes = np.concatenate(
        [empty, *[_decompress_ints(packet["sizes"]) for packet in packets]]
    )
    ids = np.concatenate(
        [empty, *[_decompress_ints(packet["content"]) for packet in packets]]
    )
    unique_slots, indices = np.unique(slots, return_index=True)
    if len(unique_slots) != n_slots:
        raise RuntimeError(
            "words of a block are missing: the input changed while it was encoded"
        )
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids).take(indices)
