"""Streaming jobs produce the same table regardless of arrival order, batching and restarts."""

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from tableferry.operators.specs import TransferSpec, accepted_routes, create_specs_df
from tableferry.queries import duckdb_statement
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tableferry.sources.partitioned_table import PARTITION, PartitionedTable
from tableferry.streaming import file_sync, incidents, status
from tests.support.awkward_inventory import write_table
from tests.support.stores import EARLY, read_file_contents
from tests.support.tables import assert_same_rows, run_duckdb, to_sorted_tuples

NUM_PARTS = 3


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, table, monkeypatch):
    """Return a runner that streams randomly ordered rows in three parts, restarting for each.

    Each part crashes on its first attempt: the first just after the table is updated, the second
    just before, and the third while the update is pending.
    """
    input_dir = tmp_path / "inbox"

    def write_part(name: str, part: int) -> None:
        rows = parquet.read_table(Path(awkward_dir) / f"{name}.parquet")
        order = random.Random(name).sample(range(rows.num_rows), rows.num_rows)
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        parquet.write_table(
            rows.take(order[part::NUM_PARTS]),
            input_dir / f"{name}.parquet/{part}.parquet",
        )

    def run(names: list[str], start_query) -> None:
        original_change = table._change
        for part, method_name in enumerate(("_change", "_change", "_complete_pending")):
            for name in names:
                write_part(name, part)
            streams = [Inventory(spark, str(input_dir)).stream(name) for name in names]

            def crash(*args, after_change=part == 0):
                if after_change:
                    original_change(*args)
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(table, method_name, crash)
                start_query(*streams).awaitTermination()
            start_query(*streams).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("query", "job", "inputs"),
    [
        (
            "stream_group_reconcile",
            status.reconcile_groups,
            ["source_rows", "destination_rows"],
        ),
        (
            "stream_commit_match",
            status.match_commits,
            ["source_history", "destination_history"],
        ),
        ("stream_sync_progress", status.track_progress, ["copy_attempts"]),
    ],
)
def test_status_table_recovers_from_crashes(
    spark, feed, table, awkward_dir, query, job, inputs
):
    feed(inputs, lambda *streams: job(*streams, table))
    actual_df = spark.read.parquet(table.folder.path).drop(PARTITION)
    assert_same_rows(actual_df, run_duckdb(awkward_dir, duckdb_statement(query)))
    assert (
        "RocksDBStateStoreProvider"
        in Path(table.folder.path, "_checkpoint/offsets/2").read_text()
    )


def test_incident_detection_recovers_from_crashes(feed, table, awkward_dir):
    feed(
        ["copy_attempts"], lambda attempts: incidents.detect_incidents(attempts, table)
    )
    expected = run_duckdb(awkward_dir, duckdb_statement("stream_failure_bursts"))
    assert_same_rows(table.read(), expected)


def test_file_sync_recovers_from_crashes(spark, feed, table, awkward_dir, tmp_path):
    routes = accepted_routes(Inventory(spark, awkward_dir).table("folder_specs"))
    store = FileStore(str(tmp_path / "store"))
    feed(
        ["stored_files"],
        lambda files: file_sync.sync_files(files, routes, store, table),
    )

    source_by_destination = dict(
        to_sorted_tuples(table.read().select("location", "source_location"))
    )
    on_disk = [
        (
            location,
            source_by_destination.pop(location),
            len(content),
            hashlib.md5(content).hexdigest(),
        )
        for location, content in read_file_contents(tmp_path / "store").items()
    ]
    assert not source_by_destination
    assert_same_rows(
        on_disk, run_duckdb(awkward_dir, duckdb_statement("stream_file_sync"))
    )


def test_invalid_destination_is_recorded_without_stopping_the_stream(
    spark, table, tmp_path
):
    file_row = {"location": "srcstorageaccount/c/t/f", "mtime": EARLY, "content": b"1"}
    write_table(tmp_path / "stored_files.parquet", [file_row])
    specs = create_specs_df(
        spark, [TransferSpec("c", "t", "c", path) for path in ("../out", "in")]
    )
    file_stream = Inventory(spark, str(tmp_path)).stream("stored_files")
    store = FileStore(str(tmp_path / "store"))
    file_sync.sync_files(
        file_stream, accepted_routes(specs), store, table
    ).awaitTermination()

    assert read_file_contents(tmp_path / "store") == {"dststorageaccount/c/in/f": b"1"}
    failed_df = table.read().filter("error IS NOT NULL").select("location")
    assert to_sorted_tuples(failed_df) == [("dststorageaccount/c/../out/f",)]


def test_late_failure_merges_incident_with_burst_below_threshold(
    spark, table, tmp_path
):
    def at_minute(minute: int) -> datetime:
        return EARLY + timedelta(minutes=minute)

    def process_failures(*minutes: int) -> list[tuple]:
        failure = {"pair_id": 1, "rel_path": "f", "status": "failed"}
        rows = [
            {**failure, "attempt_id": minute, "started_at": at_minute(minute)}
            for minute in minutes
        ]
        write_table(tmp_path / "draft", rows)
        (tmp_path / "draft").rename(input_dir / f"{minutes[0]}.parquet")
        query.processAllAvailable()
        return sorted(
            to_sorted_tuples(
                table.read().select("first_failure", "last_failure", "n_failures")
            )
        )

    input_dir = tmp_path / "copy_attempts.parquet"
    input_dir.mkdir()
    attempts = Inventory(spark, str(tmp_path)).stream("copy_attempts")
    query = incidents.detect_incidents(attempts, table, every="100 milliseconds")
    try:
        separate_incident = (at_minute(71), at_minute(73), 3)
        assert process_failures(0, 10, 20, 30, 50, 60, 71, 72, 73) == [
            (at_minute(0), at_minute(30), 4),
            separate_incident,
        ]
        assert process_failures(40, 0) == [
            (at_minute(0), at_minute(60), 7),
            separate_incident,
        ]
    finally:
        query.stop()
