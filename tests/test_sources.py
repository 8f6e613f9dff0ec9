"""Test file listing, file I/O and workspace folders."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tableferry.sources import file_store, file_tasks
from tableferry.sources.file_store import FileStore, Staging
from tableferry.sources.file_tasks import for_each_row
from tableferry.sources.listing import list_files
from tableferry.sources.workspace import (
    Folder,
    materialize,
    scratch_folder,
    temporary_intermediates,
)
from tests.support.stores import EARLY, File, read_file_contents, create_file_store
from tests.support.tables import assert_same_rows


def test_listing_is_complete_when_tree_exceeds_folders_per_walk(spark, tmp_path):
    names = [
        f"{a}/_{b}/.{c} [%41]" for a in range(4) for b in range(4) for c in range(2)
    ]
    files = {f"a/c/t/{name}": File(b"12") for name in names} | {
        "a/c/t_old/f": File(b"")
    }
    roots = [
        "a/c/t",
        "a/c/t",
        "a/c/absent",
        "a/c/t_old/f",
        "a/c//t",
        "a/c/" + "x" * 300,
    ]
    listing = list_files(
        create_file_store(tmp_path, files),
        spark.createDataFrame([(root,) for root in roots], "root string"),
        folders_per_walk=2,
    )
    expected = [("a/c/t", f"a/c/t/{name}", name, 2, EARLY) for name in names]
    assert_same_rows(listing.complete().files, expected)


@pytest.mark.parametrize(("folders_per_core", "tasks_per_core"), [(25, 1), (200, 2)])
def test_listing_task_count_scales_with_folder_count(
    spark, tmp_path, monkeypatch, folders_per_core, tasks_per_core
):
    monkeypatch.setattr(file_tasks, "FILES_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    names = [f"day={day}/part" for day in range(folders_per_core * cores)]
    store = create_file_store(tmp_path, {f"a/c/t/{name}": File(b"") for name in names})
    (tmp_path / "a/c/t/empty").mkdir()
    roots = spark.createDataFrame(
        [("a/c/t",), ("a/c/t",), ("a/c/absent",)], "root string"
    )

    files_df = list_files(store, roots, folders_per_walk=16).complete().files
    assert_same_rows(files_df.select("rel_path"), [(name,) for name in names])
    # Each listing pass writes to a separate folder, with one file per task.
    tasks_per_pass = Counter(Path(file).parent for file in files_df.inputFiles())
    assert max(tasks_per_pass.values()) == tasks_per_core * cores


def test_files_are_copied_unchanged_in_bounded_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(file_store, "BLOCK_BYTES", 4)
    store = create_file_store(tmp_path, {"a/c/from/f.gz": File(b"0123456789")})
    assert list(store.blocks("a/c/from/f.gz")) == [b"0123", b"4567", b"89"]
    store.write("a/c/to/f.gz", store.blocks("a/c/from/f.gz"))
    assert (tmp_path / "a/c/to/f.gz").read_bytes() == b"0123456789"


def test_prefetched_blocks_are_returned_in_order(tmp_path, monkeypatch):
    monkeypatch.setattr(file_store, "BLOCK_BYTES", 3)
    create_file_store(
        tmp_path, {"a/c/f": File(bytes(range(200))), "a/c/empty": File(b"")}
    )
    store = FileStore(str(tmp_path), threads=8)
    assert b"".join(store.blocks("a/c/f")) == bytes(range(200))
    assert list(store.blocks("a/c/empty")) == []


@pytest.mark.parametrize("threads", [1, 3])
def test_for_each_row_output_can_span_multiple_batches(spark, threads):
    def generate_rows(n: int):
        yield from ((number,) for number in range(n))

    input_df = spark.createDataFrame([(25_000,), (0,), (3,)], "n int").coalesce(1)
    result = for_each_row(input_df, generate_rows, "number int", threads)
    assert_same_rows(result, [(number,) for number in (*range(25_000), 0, 1, 2)])


def test_failed_write_preserves_existing_file(tmp_path):
    def failing_blocks():
        yield b"half"
        raise OSError("connection lost")

    staging = Staging(create_file_store(tmp_path, {"a/c/t/f": File(b"old")}), "run")
    with pytest.raises(OSError, match="connection lost"):
        staging.land("a/c/t", "a/c/t/f", failing_blocks())
    staging.clear("a/c/t")
    assert read_file_contents(tmp_path) == {"a/c/t/f": b"old"}


def test_non_local_store_supports_listing_staged_writes_and_cleanup():
    # The "mock" scheme is PyArrow's in-memory filesystem.
    staging = Staging(FileStore("mock:///{account}/{container}"), "run")
    staging.land("a/c/t", "a/c/t/_log/f %41", [b"12", b"3"])
    staging.clear("a/c/t")

    store = staging.store
    assert [(entry.name, entry.is_folder) for entry in store.entries("a/c/t")] == [
        ("_log", True)
    ]
    assert [(entry.name, entry.length) for entry in store.entries("a/c/t/_log")] == [
        ("f %41", 3)
    ]
    assert list(store.blocks("a/c/t/_log/f %41")) == [b"123"]
    assert not list(store.entries("a/c/absent"))


def test_only_staging_folders_can_be_removed(tmp_path):
    with pytest.raises(PermissionError):
        create_file_store(tmp_path, {"a/c/t/f": File(b"")}).remove_staging_folder(
            "a/c/t"
        )


def test_staging_rejects_writes_outside_root(tmp_path):
    with pytest.raises(PermissionError):
        Staging(FileStore(str(tmp_path)), "run").land("a/c/t", "a/c/t_old/f", [b""])


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.names() == ["note"]
    assert folder.read_text("note") == "première"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_temporary_intermediates_are_deleted(spark):
    def materialize_to_file(df) -> Path:
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    persistent_file = materialize_to_file(spark.range(1))
    with temporary_intermediates(spark):
        temporary_file = materialize_to_file(spark.range(1))
        assert temporary_file.exists()
    assert (persistent_file.exists(), temporary_file.exists()) == (True, False)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
