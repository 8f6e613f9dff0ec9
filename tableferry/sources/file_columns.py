"""Read selected columns from listed Parquet or ORC files, isolating failures per file.

Spark's built-in reader needs all paths on the driver, and can only fail on a corrupt file or skip
it silently. Here, tasks read files from a DataFrame of locations and report any read errors.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, inline, lit, sequence
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import for_each_row, map_concurrently

FILE_FORMATS = ("parquet", "orc")
BYTES_PER_PART = 256 << 20

_VALUES_PER_BATCH = 1 << 16
_READ_ERRORS = (OSError, ValueError, pa.ArrowException)


@dataclass(frozen=True)
class ColumnReader:
    """Reads only footers and requested columns, which detects missing, empty and truncated files.

    With ``decode_all``, every column is decoded to detect corruption anywhere in a file.
    """

    store: FileStore
    file_format: str = "parquet"
    decode_all: bool = False

    def read(
        self, files: DataFrame, data_types: list[DataType], tasks: int
    ) -> DataFrame:
        """Read rows from ``files``, which has ``location, length`` and the requested ``columns``.

        Adds ``value_0``, ``value_1``, etc. of the given types, ``n_rows`` (rows with those values),
        ``n_found`` (requested columns present in the file) and ``error`` (set if it is unreadable).
        Column names are case-insensitive, and missing columns are null. Every file yields at least
        one row, with ``n_rows`` 0 if nothing was read, as for a null location. Large files are
        split across tasks.
        """
        fields = [
            StructField(f"value_{i}", data_type)
            for i, data_type in enumerate(data_types)
        ]
        values_schema = StructType(
            [*fields, StructField("n_rows", LongType())]
        ).toNullable()
        arrow_type = to_arrow_type(values_schema)
        passthrough_columns = files.columns

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                splits = batch.select(
                    ["location", "columns", "part", "n_parts"]
                ).to_pylist()
                prefetched = map_concurrently(
                    lambda split: _prefetch(self._pieces(arrow_type, **split)),
                    splits,
                    self.store.threads,
                )
                chunks = (
                    (i, *chunk)
                    for i, split_chunks in enumerate(prefetched)
                    for chunk in split_chunks
                )
                yield from _to_record_batches(batch.select(passthrough_columns), chunks)

        result_fields = [
            ("values", ArrayType(values_schema)),
            ("n_found", LongType()),
            ("error", StringType()),
        ]
        n_parts = floor(greatest("length", lit(0)) / BYTES_PER_PART) + 1
        return (
            files.withColumn("n_parts", n_parts)
            .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
            .repartition(tasks, "location", "part")
            .mapInArrow(
                read_partition,
                StructType(
                    [*files.schema, *(StructField(*field) for field in result_fields)]
                ),
            )
            .select(*passthrough_columns, inline("values"), "n_found", "error")
        )

    def fields(self, files: DataFrame, tasks: int) -> DataFrame:
        """Return ``root, name, type`` per column in each footer; ``type`` is a type name or JSON."""

        def read_footer_fields(root: str, location: str) -> Iterator[tuple]:
            try:
                with self.store.open(location) as stream:
                    is_orc = self.file_format == "orc"
                    schema = (
                        orc.ORCFile(stream).schema
                        if is_orc
                        else parquet.read_schema(stream)
                    )
            except _READ_ERRORS:
                return
            for field in schema:
                try:
                    data_type = from_arrow_type(
                        field.type, prefer_timestamp_ntz=True
                    ).jsonValue()
                except TypeError:
                    data_type = "string"
                yield root, field.name, (
                    data_type if isinstance(data_type, str) else json.dumps(data_type)
                )

        repartitioned_df = files.select("root", "location").repartition(
            tasks, "location"
        )
        schema = "root string, name string, type string"
        return for_each_row(
            repartitioned_df, read_footer_fields, schema, self.store.threads
        )

    def _pieces(
        self,
        kind: pa.StructType,
        location: str | None,
        columns: list,
        part: int,
        n_parts: int,
    ) -> Iterator[tuple]:
        """Yield ``values, n_found, error`` from every ``n_parts``-th row group, starting at ``part``."""
        is_empty, error = True, None
        try:
            for batch, names in (
                self._batches(location, columns, part, n_parts) if location else ()
            ):
                is_empty = False
                yield _values(batch, names, kind), sum(map(bool, names)), None
        except _READ_ERRORS as exc:
            error = f"{location}: {exc}"
        if is_empty or error:
            yield pa.array([{"n_rows": 0}], kind), 0, error

    def _batches(
        self, location: str, columns: list, part: int, n_parts: int
    ) -> Iterator[tuple]:
        with self.store.open(location) as stream:
            if self.file_format == "parquet":
                file = parquet.ParquetFile(stream, page_checksum_verification=True)
                names = _resolve_column_names(file.schema_arrow, columns)
                row_groups = range(part, file.num_row_groups, n_parts)
                projection = self._decoded(names)
                batches = file.iter_batches(
                    row_groups=row_groups, columns=projection, use_threads=False
                )
            else:
                file = orc.ORCFile(stream)
                names = _resolve_column_names(file.schema, columns)
                stripes = range(part, file.nstripes, n_parts)
                batches = (
                    file.read_stripe(i, self._decoded(names) or None) for i in stripes
                )
            yield from ((batch, names) for batch in batches if batch.num_rows)

    def _decoded(self, names: list[str | None]) -> list[str] | None:
        return None if self.decode_all else sorted(set(filter(None, names)))


def _resolve_column_names(
    schema: pa.Schema, columns: list[str | None]
) -> list[str | None]:
    name_lookup = {name.lower(): name for name in schema.names} | {
        name: name for name in schema.names
    }
    return [
        name and name_lookup.get(name, name_lookup.get(name.lower()))
        for name in columns
    ]


def _values(
    batch: pa.RecordBatch, names: list[str | None], kind: pa.StructType
) -> pa.StructArray:
    """Convert a batch to structs, pre-aggregating counts for zero columns or one non-nested column."""
    arrays_by_name = {name: batch[name] for name in names if name}
    counts = pa.array([batch.num_rows])
    if len(arrays_by_name) == 1 and not pa.types.is_nested(
        batch[min(arrays_by_name)].type
    ):
        arrays_by_name[min(arrays_by_name)], counts = (
            batch[min(arrays_by_name)].value_counts().flatten()
        )
    elif arrays_by_name:
        counts = pa.repeat(1, batch.num_rows)
    columns = [
        (
            arrays_by_name[name].cast(field.type, safe=False)
            if name
            else pa.nulls(len(counts), field.type)
        )
        for name, field in zip(names, kind)
    ]
    return pa.StructArray.from_arrays([*columns, counts], fields=list(kind))


def _prefetch(chunks: Iterator[tuple]) -> Iterator[tuple]:
    """Read the first two chunks eagerly and the rest lazily to bound memory usage."""
    return chain(list(islice(chunks, 2)), chunks)


def _to_record_batches(
    files: pa.RecordBatch, chunks: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        row_indices, values, n_found, errors = zip(*buffer)
        value_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, values)]), pa.concat_arrays(values)
        )
        columns = [
            *files.take(list(row_indices)).columns,
            value_lists,
            pa.array(n_found),
            pa.array(errors, "string"),
        ]
        return pa.record_batch(
            columns, [*files.column_names, "values", "n_found", "error"]
        )

    buffer, n_buffered_values = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered_values += len(chunk[1])
        if n_buffered_values >= _VALUES_PER_BATCH:
            yield build_batch()
            buffer, n_buffered_values = [], 0
    if buffer:
        yield build_batch()
