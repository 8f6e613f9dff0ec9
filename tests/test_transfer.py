"""Test the copy job against a sequential reference implementation and verify its storage guarantees."""

import logging
import os
import random
import sys
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle

from tableferry.operators import relays
from tableferry.operators.attempts import summarize_runs
from tableferry.operators.specs import Accounts, TransferSpec, create_specs_df
from tableferry.plans import file_copier
from tableferry.plans.outcome import PairsFailed
from tableferry.plans.transfer import CopyOptions, preview_transfer
from tableferry.plans.transfer import transfer as transfer_with_state
from tableferry.queries import folders
from tableferry.sources.file_store import STAGING_PREFIX, FileStore
from tableferry.sources.inventory import ATTEMPT_SCHEMA
from tableferry.sources.workspace import run_folder
from tests.support.stores import (
    EARLY,
    LATE,
    File,
    read_archived_files,
    get_files_under,
    get_file_contents,
    read_file_contents,
    copy_sequentially,
    read_files,
    create_file_store,
    get_root_paths,
)
from tests.support.tables import assert_same_rows, read_rows, to_sorted_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPORT_COLUMNS = (
    "pair_id",
    "status",
    "files_copied",
    "bytes_copied",
    "files_skipped",
    "files_extra",
)
FIRST_COMMIT_PATH = f"_delta_log/{0:020d}.json"


class SimulatedCrash(Exception):
    pass


class PermissionDeniedStore(FileStore):
    def entries(self, folder):
        if folder.endswith("/locked"):
            raise PermissionError(13, "Permission denied", folder)
        return super().entries(folder)


class ConcurrentModificationStore(FileStore):
    def blocks(self, location):
        yield from super().blocks(location)
        Path(self.address, location).write_bytes(b"rewritten while it was being read")


class ThrottledStore(FileStore):
    """Rejects the first two writes of each task with a 503 error."""

    n_writes = 0

    def write(self, location, blocks):
        self.n_writes += 1
        if self.n_writes <= 2:
            raise OSError("503 the server is busy")
        super().write(location, blocks)


class CrashingStore(FileStore):
    """On each task's first attempt, commits two files and kills the worker midway through the third."""

    n_writes = n_landed = 0

    def write(self, location, blocks):
        self.n_writes += 1
        if self.n_writes == 3 and TaskContext.get().attemptNumber() == 0:
            super().write(location, [b"half"])
            # A task copies files concurrently, so the first two may still be in flight.
            deadline = time.monotonic() + 30
            while self.n_landed < 2 and time.monotonic() < deadline:
                time.sleep(0.001)
            os._exit(1)
        super().write(location, blocks)

    def move(self, location, target):
        super().move(location, target)
        self.n_landed += 1


class SlowStore(FileStore):
    def write(self, location, blocks):
        time.sleep(2)
        super().write(location, blocks)


class RenameLoggingStore(FileStore):
    """Records renames of Delta log files and fails to read files whose content is "lost"."""

    def blocks(self, location):
        for block in super().blocks(location):
            if block == b"lost":
                raise PermissionError(13, "Permission denied", location)
            yield block

    def move(self, location, target):
        super().move(location, target)
        if "/_delta_log/" in target:
            with open(f"{self.address}.renames", "a") as rename_log:
                print(target.rpartition("/")[2], file=rename_log)


@pytest.fixture
def lake(tmp_path) -> Path:
    return tmp_path / "lake"


def run_transfer_job(specs, *args, **options):
    """Run the transfer job, using a new state directory unless one is given."""
    options.setdefault("state_dir", run_folder(specs.sparkSession, "state").path)
    return transfer_with_state(specs, *args, **options)


def routes(spark, *paths: str):
    """Build a single-container specs DataFrame from ``source>destination`` strings."""
    path_pairs = (path.split(">") for path in paths)
    return create_specs_df(
        spark, [TransferSpec("c", src, "c", dst, "a", "a") for src, dst in path_pairs]
    )


def make_table_files(path: str, n_files: int = 3) -> dict[str, File]:
    names = [
        FIRST_COMMIT_PATH,
        "_SUCCESS",
        *[f"d={n} %3A/part.parquet" for n in range(n_files)],
    ]
    return {f"a/c/{path}/{name}": File(f"{path}/{name}".encode()) for name in names}


def run_and_compare(specs, lake: Path, files: dict[str, File], **options):
    report = run_transfer_job(specs, FileStore(str(lake)), **options)
    expected = copy_sequentially([row.asDict() for row in specs.collect()], files)
    assert_same_rows(report.summary.select(*REPORT_COLUMNS), expected)
    assert read_file_contents(lake) == get_file_contents(files)
    return report


def crash_after_steps(monkeypatch, steps: int) -> None:
    original = file_copier.FileCopier._on_executors
    calls = []

    def run_or_crash(*args):
        calls.append(args)
        if len(calls) > steps:
            raise SimulatedCrash
        return original(*args)

    monkeypatch.setattr(file_copier.FileCopier, "_on_executors", run_or_crash)


def test_transfer_run_matches_sequential_copy(spark, data_dir):
    expected = copy_sequentially(
        read_rows(data_dir, "folder_specs"), read_archived_files(data_dir)
    )
    assert_same_rows(
        folders.transfer_run(spark, data_dir).select(*REPORT_COLUMNS), expected
    )


def test_length_comparison_also_copies_truncated_files(spark, data_dir):
    specs = read_rows(data_dir, "folder_specs")
    expected = copy_sequentially(
        specs, read_archived_files(data_dir), compare_lengths=True
    )
    assert expected != copy_sequentially(specs, read_archived_files(data_dir))
    assert_same_rows(
        folders.transfer_by_length(spark, data_dir).select(*REPORT_COLUMNS), expected
    )


def test_preview_counts_match_sequential_copy(spark, sample_dir):
    expected = copy_sequentially(
        read_rows(sample_dir, "folder_specs"), read_archived_files(sample_dir)
    )
    preview_df = folders.transfer_preview(spark, sample_dir).selectExpr(
        "pair_id", "files_to_add + files_to_replace", "bytes_to_copy", "files_to_skip"
    )
    assert_same_rows(
        preview_df, [(pair_id, *counts[:3]) for pair_id, _, *counts in expected]
    )


def test_preview_modifies_no_files_and_is_not_treated_as_interrupted_run(
    spark, lake, tmp_path
):
    files = make_table_files("from") | {
        "a/c/to/_SUCCESS": File(b"old", EARLY - timedelta(1))
    }
    specs = routes(spark, "from>to")
    state_dir = str(tmp_path / "state")
    preview_df = preview_transfer(
        specs, create_file_store(lake, files), output_dir=state_dir
    )
    assert to_sorted_tuples(preview_df.drop("bytes_to_copy")) == [(1, "ready", 4, 1, 0)]
    assert read_files(lake) == files

    files["a/c/from/later"] = File(b"came after the preview")
    create_file_store(lake, files)
    run_and_compare(specs, lake, files, state_dir=state_dir)


def test_file_record_totals_match_sequential_copy(spark, sample_dir):
    expected = copy_sequentially(
        read_rows(sample_dir, "folder_specs"), read_archived_files(sample_dir)
    )
    copied_df = folders.sync_apply(spark, sample_dir).filter("status = 'copied'")
    assert_same_rows(
        copied_df.groupBy("pair_id").agg({"length": "sum"}),
        [
            (pair_id, n_bytes)
            for pair_id, _, n_files, n_bytes, *_ in expected
            if n_files
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_overlapping_specs_match_sequential_copy_on_run_and_rerun(spark, lake, seed):
    rng = random.Random(seed)
    roots = ["p", "q", "r", "s", "t", "p/in", "q/in"]
    files = {
        f"a/c/{root}/{name}": File(
            rng.randbytes(rng.randrange(99)), EARLY + timedelta(days)
        )
        for root in roots
        for name, days in zip(
            rng.sample(["f", "g", "h", FIRST_COMMIT_PATH], 2),
            rng.choices(range(3), k=2),
        )
    }
    specs = routes(spark, *[">".join(rng.choices(roots, k=2)) for _ in range(12)])
    create_file_store(lake, files)
    run_and_compare(specs, lake, files)

    # Files written by the same pair commit in any order. All others must match the sequential order.
    on_disk = read_files(lake)
    for source, destination in (
        get_root_paths(row.asDict()) for row in specs.collect()
    ):
        for path in (
            get_files_under(files, source).keys()
            & get_files_under(files, destination).keys()
        ):
            src_path = f"{source}/{path}"
            dst_path = f"{destination}/{path}"
            if files[src_path].mtime != files[dst_path].mtime:
                needs_copy = files[src_path].mtime > files[dst_path].mtime
                assert (
                    on_disk[src_path].mtime > on_disk[dst_path].mtime
                ) == needs_copy, (src_path, dst_path)
    run_and_compare(specs, lake, on_disk)


def test_rerun_copies_only_missing_or_stale_files(spark, lake, tmp_path):
    files = make_table_files("from") | {"a/c/to/own": File(b"kept")}
    specs = routes(spark, "from>to")
    state_dir = str(tmp_path / "state")
    create_file_store(lake, files)
    run_and_compare(specs, lake, files, state_dir=state_dir)

    changes = {
        "a/c/from/new": File(b"new"),
        "a/c/to/_SUCCESS": File(b"old", EARLY - timedelta(1)),
    }
    create_file_store(lake, changes)
    report = run_and_compare(specs, lake, files | changes, state_dir=state_dir)
    copied_df = report.files.filter("status = 'copied'").select("rel_path")
    assert to_sorted_tuples(copied_df) == [("_SUCCESS",), ("new",)]

    attempts_df = report.attempts(run_id=9)
    assert attempts_df.dtypes == spark.createDataFrame([], ATTEMPT_SCHEMA).dtypes
    run_summary_df = summarize_runs(attempts_df).select(
        "run_id", "files_copied", "final_status"
    )
    assert to_sorted_tuples(run_summary_df) == [(9, 2, "Completed")]


def test_delta_logs_are_written_after_all_data_including_nested_tables(spark, lake):
    store = create_file_store(
        lake, make_table_files("from", 20) | make_table_files("from/nested", 20)
    )
    run_transfer_job(routes(spark, "from>to"), FileStore(store.address, threads=4))
    mtimes = {
        p: p.stat().st_mtime_ns for p in (lake / "a/c/to").rglob("*") if p.is_file()
    }
    log_mtimes = [mtime for path, mtime in mtimes.items() if "_delta_log" in path.parts]
    data_mtimes = [
        mtime for path, mtime in mtimes.items() if "_delta_log" not in path.parts
    ]
    assert len(log_mtimes) == 2
    assert min(log_mtimes) > max(data_mtimes)


def test_refused_spec_fails_job_only_after_other_pairs_are_copied(spark, lake):
    store = create_file_store(lake, {"old/c/t/f": File(b"1")})
    specs = create_specs_df(
        spark, [TransferSpec("c", "t"), TransferSpec("c", "t", "d")]
    )
    with pytest.raises(PairsFailed) as exc_info:
        run_transfer_job(specs, store, accounts=Accounts("old", "new"))
    summary_df = exc_info.value.folder.read_table("summary").select(*REPORT_COLUMNS)
    assert to_sorted_tuples(summary_df) == [
        (1, "refused", 0, 0, 0, 0),
        (2, "completed", 1, 1, 0, 0),
    ]
    assert (lake / "new/d/t/f").read_bytes() == b"1"


def test_failed_data_file_blocks_delta_log_for_its_pair_only(spark, lake, caplog):
    conflicting_files = {
        "a/c/blocked/d=1 %3A": File(b"a file where a folder is needed")
    }
    store = create_file_store(lake, make_table_files("from") | conflicting_files)
    with caplog.at_level(logging.INFO):
        report = run_transfer_job(
            routes(spark, "from>blocked", "from>free"), store, on_failure="report"
        )

    summary_df = report.summary.select(
        "pair_id", "status", "files_copied", "files_failed"
    )
    assert to_sorted_tuples(summary_df) == [(1, "failed", 3, 2), (2, "completed", 5, 0)]
    assert not (lake / "a/c/blocked" / FIRST_COMMIT_PATH).exists()
    assert (lake / "a/c/free" / FIRST_COMMIT_PATH).exists()
    assert not list(lake.rglob(f"{STAGING_PREFIX}*"))
    assert {r.levelname for r in caplog.records if r.name == "tableferry"} == {"ERROR"}


def test_prevents_path_traversal_outside_root(spark, lake, tmp_path):
    files = make_table_files("from")
    specs = routes(
        spark, "from>../../../out", "from>to/../other", "to/../from>copy", "from>/abs"
    )
    report = run_transfer_job(
        specs, create_file_store(lake, files), on_failure="report"
    )
    assert [
        status
        for _, status in to_sorted_tuples(report.summary.select("pair_id", "status"))
    ] == [*("failed", "failed", "completed", "failed")]
    assert read_file_contents(tmp_path) == {
        f"lake/{k}": v for k, v in get_file_contents(files).items()
    }


def test_folder_listing_error_fails_its_pair(spark, lake):
    create_file_store(
        lake,
        make_table_files("one")
        | make_table_files("one/locked")
        | make_table_files("two"),
    )
    specs = routes(spark, "one>x", "two>y")
    report = run_transfer_job(
        specs, PermissionDeniedStore(str(lake)), on_failure="report"
    )
    summary_df = report.summary.select("pair_id", "status", "files_copied")
    assert to_sorted_tuples(summary_df) == [(1, "failed", 0), (2, "completed", 5)]


def test_file_modified_during_read_is_not_committed(spark, lake):
    create_file_store(lake, {"a/c/from/f": File(b"first")})
    with pytest.raises(PairsFailed):
        run_transfer_job(
            routes(spark, "from>to"), ConcurrentModificationStore(str(lake))
        )
    assert list(read_file_contents(lake)) == ["a/c/from/f"]


@pytest.mark.parametrize(("max_tries", "status"), [(2, "failed"), (3, "copied")])
def test_retries_transient_errors(spark, lake, max_tries, status):
    create_file_store(lake, {"a/c/from/f": File(b"1")})
    store = ThrottledStore(str(lake))
    options = CopyOptions(max_tries=max_tries)
    report = run_transfer_job(
        routes(spark, "from>to"), store, options, on_failure="report"
    )
    assert to_sorted_tuples(report.files.select("status", "tries")) == [
        (status, max_tries)
    ]


def test_crashed_tasks_are_retried_without_duplicate_copies(spark, lake):
    files = make_table_files("from", 80)
    specs = routes(spark, "from>to")
    create_file_store(lake, files)
    report = run_transfer_job(specs, CrashingStore(str(lake)))

    expected = copy_sequentially([specs.first().asDict()], files)
    assert_same_rows(report.summary.select(*REPORT_COLUMNS), expected)
    assert read_file_contents(lake) == get_file_contents(files)
    assert report.files.filter("resumed").count() >= 2


def test_large_and_small_files_are_all_copied_once(spark, lake, monkeypatch):
    monkeypatch.setattr(file_copier, "LARGE_FILE_BYTES", 10)
    files = {f"a/c/from/{size}": File(bytes(size)) for size in range(20)}
    create_file_store(lake, files)
    assert run_and_compare(routes(spark, "from>to"), lake, files).files.count() == 20


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the number of rows checkpointed by each pass of the relay planner."""
    original, row_counts = relays.checkpoint, []

    def checkpoint_and_count(df):
        checkpointed_df = original(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(relays, "checkpoint", checkpoint_and_count)
    return row_counts


def test_pass_count_scales_with_hops_not_specs_sharing_a_folder(spark, lake, passes):
    files = {
        f"a/c/in{n}/{name}": File(bytes(n))
        for n in range(40)
        for name in ("same", n % 5)
    }
    specs = routes(
        spark, *[f"in{n}>hub" for n in range(40)], *[f"hub>out{n}" for n in range(40)]
    )
    create_file_store(lake, files)
    run_and_compare(specs, lake, files)
    assert len(passes) == 2


def test_long_chain_does_not_reprocess_shared_folder_on_every_hop(spark, lake, passes):
    files = make_table_files("big", 300) | {"a/c/hop0/f": File(b"1")}
    chain = [f"hop{n}>hop{n + 1}" for n in range(12)]
    create_file_store(lake, files)
    run_and_compare(
        routes(spark, "big>hub", "other>hub", "hub>out", *chain), lake, files
    )
    assert passes == [303, 303, *[1] * 10]


def test_file_records_track_origin_and_superseded_copies(spark, lake):
    files = {"a/c/old/f": File(b"1"), "a/c/new/f": File(b"22", LATE)}
    specs = routes(spark, "old>hub", "new>way", "way>hub", "old>hub", "hub>out")
    report = run_transfer_job(specs, create_file_store(lake, files))
    assert to_sorted_tuples(
        report.files["pair_id", "status", "was_present", "superseded", "origin"]
    ) == [
        (1, "copied", False, True, "a/c/old/f"),
        (2, "copied", False, False, "a/c/new/f"),
        (3, "copied", True, False, "a/c/new/f"),
        (4, "skipped", True, False, "a/c/old/f"),
        (5, "copied", False, False, "a/c/new/f"),
    ]


@pytest.mark.parametrize(("file_bytes", "in_flight"), [(10, 24), (100_000, 10)])
def test_in_flight_transfers_are_bounded_by_concurrency_and_memory(
    spark, lake, file_bytes, in_flight
):
    create_file_store(
        lake, {f"a/c/from/{n}": File(bytes(file_bytes)) for n in range(in_flight + 5)}
    )
    options = CopyOptions(concurrency=24, buffer_mb=1)
    report = run_transfer_job(routes(spark, "from>to"), SlowStore(str(lake)), options)
    intervals = to_sorted_tuples(report.files["started_at", "finished_at"])
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        == in_flight
    )


@pytest.mark.parametrize("lost", [None, 1])
def test_log_files_are_committed_in_order_until_first_failure(spark, lake, lost):
    names = [f"{version:020d}.json" for version in range(12)]
    names[11:] = f"{10:020d}.checkpoint.parquet", names[11], "_last_checkpoint"
    log_files = {
        name: b"lost" if index == lost else b"{}" for index, name in enumerate(names)
    }
    create_file_store(
        lake,
        {
            f"a/c/from/_delta_log/{name}": File(content)
            for name, content in log_files.items()
        },
    )
    report = run_transfer_job(
        routes(spark, "from>to"), RenameLoggingStore(str(lake)), on_failure="report"
    )

    assert lake.with_suffix(".renames").read_text().split() == names[:lost]
    assert sorted(read_file_contents(lake / "a/c/to")) == sorted(
        f"_delta_log/{n}" for n in names[:lost]
    )
    assert report.summary.first().files_failed == len(names) - len(names[:lost])


def test_concurrency_of_one_copies_one_file_at_a_time(spark, lake):
    create_file_store(lake, make_table_files("from", 30))
    store = FileStore(str(lake), threads=8)
    report = run_transfer_job(
        routes(spark, "from>to"), store, CopyOptions(concurrency=1)
    )
    intervals = sorted(
        to_sorted_tuples(report.files.select("started_at", "finished_at"))
    )
    assert all(
        end <= next_start for (_, end), (next_start, _) in zip(intervals, intervals[1:])
    )


@pytest.mark.parametrize("steps", [1, 3])
def test_resumed_run_matches_uninterrupted_run(
    spark, lake, tmp_path, monkeypatch, steps
):
    """Replanning after the crash would incorrectly propagate the second pair's files downstream."""
    files = make_table_files("b") | {
        location: File(b"newer", LATE) for location in make_table_files("z", 5)
    }
    specs = routes(spark, "b>c", "z>b", "c>d")
    state_dir = tmp_path / "state"
    store = create_file_store(lake, files)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_steps(patch, steps)
        run_transfer_job(specs, store, state_dir=str(state_dir))
    (staging_dir,) = (lake / "a/c/c").glob(f"{STAGING_PREFIX}*")
    (staging_dir / "half-written").write_bytes(b"ne")
    part_stats = {path: path.stat() for path in lake.rglob("part.parquet")}
    copied_inodes = {
        path: stat.st_ino for path, stat in part_stats.items() if stat.st_mtime > 1.75e9
    }

    report = run_and_compare(specs, lake, files, state_dir=str(state_dir))
    assert {path: path.stat().st_ino for path in copied_inodes} == copied_inodes
    assert report.files.filter("resumed AND rel_path LIKE '%.parquet'").count() == len(
        copied_inodes
    )
    assert bool(copied_inodes) == (steps > 1)


def test_resume_rejects_different_specs(spark, lake, tmp_path, monkeypatch):
    store = create_file_store(lake, make_table_files("from"))
    state_dir = str(tmp_path / "state")
    crash_after_steps(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        run_transfer_job(routes(spark, "from>to"), store, state_dir=state_dir)
    with pytest.raises(ValueError, match="other specs"):
        run_transfer_job(routes(spark, "from>elsewhere"), store, state_dir=state_dir)


def test_resume_overwrites_externally_written_file(spark, lake, tmp_path, monkeypatch):
    store = create_file_store(lake, {"a/c/from/f": File(b"ours")})
    state_dir = str(tmp_path / "state")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_steps(patch, 0)
        run_transfer_job(routes(spark, "from>to"), store, state_dir=state_dir)
    create_file_store(lake, {"a/c/to/f": File(b"else", LATE)})
    run_transfer_job(routes(spark, "from>to"), store, state_dir=state_dir)
    assert (lake / "a/c/to/f").read_bytes() == b"ours"


def test_staged_files_from_another_run_are_counted_but_not_copied_or_deleted(
    spark, lake
):
    staged_path = f"a/c/from/{STAGING_PREFIX}0123456789abcdef/draft"
    files = {"a/c/from/f": File(b"1"), staged_path: File(b"2")}
    report = run_transfer_job(routes(spark, "from>to"), create_file_store(lake, files))
    assert read_file_contents(lake) == get_file_contents(files) | {"a/c/to/f": b"1"}
    assert report.summary.first().drafts_ignored == 1


def test_paths_that_only_resemble_a_staging_folder_are_copied(spark, lake):
    staging_name = f"{STAGING_PREFIX}0123456789abcdef"
    names = (
        f"s/{STAGING_PREFIX}notes.txt",
        f"s/{STAGING_PREFIX}x/f",
        f"s/{staging_name}",
        f"{staging_name}/t/f",
    )
    files = {f"a/c/{name}": File(b"1") for name in names}
    create_file_store(lake, files)
    run_and_compare(routes(spark, "s>one", f"{staging_name}/t>two"), lake, files)
