"""Check that copies switch to a thread pool only when they are I/O-bound or large."""

import sys
import threading
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tableferry.operators.specs import TransferSpec, create_specs_df
from tableferry.plans.transfer import transfer
from tableferry.sources import file_tasks
from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import MemoryLimit, map_concurrently
from tests.support.stores import File, read_file_contents, create_file_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Simulated calls as (CPU seconds, I/O wait seconds, bytes of memory).
QUICK = (2, 1, 10)
SLOW = (1, 7, 10)
LARGE = (2, 1, 8 << 20)


class ThreadLoggingStore(FileStore):
    def write(self, location, blocks):
        super().write(location, blocks)
        is_main_thread = threading.current_thread() is threading.main_thread()
        with open(f"{self.address}.threads", "a") as log_file:
            log_file.write("task\n" if is_main_thread else "pool\n")


@pytest.fixture
def spent(monkeypatch) -> SimpleNamespace:
    """Mock the CPU and wall clocks so they advance only when a test updates them."""
    elapsed = SimpleNamespace(working=0, waiting=0)
    fake_time = SimpleNamespace(
        thread_time=lambda: elapsed.working,
        perf_counter=lambda: elapsed.working + elapsed.waiting,
    )
    monkeypatch.setitem(vars(file_tasks), "time", fake_time)
    return elapsed


@pytest.mark.parametrize(
    ("calls", "patience", "n_own"),
    [
        ([], 10, 0),
        ([QUICK] * 30, 10, 30),
        ([QUICK] * 30, 0, 0),
        ([SLOW, SLOW, *[QUICK] * 30], 10, 2),
        ([*[QUICK] * 6, SLOW] * 5, 10, 35),
        ([QUICK, LARGE, *[QUICK] * 30], 10, 1),
    ],
)
def test_switches_to_thread_pool_for_io_bound_or_large_calls(
    spent, calls, patience, n_own
):
    def simulate_call(index: int) -> tuple[int, int]:
        spent.working += calls[index][0]
        spent.waiting += calls[index][1]
        return index, threading.get_ident()

    indices = range(len(calls))
    memory_limit = MemoryLimit(needed=lambda index: calls[index][2])
    results = map_concurrently(simulate_call, indices, 4, memory_limit, patience)
    assert [
        (index, thread_id == threading.get_ident()) for index, thread_id in results
    ] == [(index, index < n_own) for index in indices]


@pytest.mark.parametrize(("threads", "writer"), [(1, "task"), (16, "pool")])
def test_fast_local_copy_uses_thread_pool_only_when_configured(
    spark, tmp_path, spent, threads, writer
):
    lake_dir = tmp_path / "lake"
    files = {f"{size} %41": bytes(size) for size in range(9)}
    create_file_store(
        lake_dir / "a/c/from", {name: File(content) for name, content in files.items()}
    )
    specs_df = create_specs_df(spark, [TransferSpec("c", "from", "c", "to", "a", "a")])
    transfer(
        specs_df,
        ThreadLoggingStore(str(lake_dir), threads),
        state_dir=str(tmp_path / "state"),
    )
    assert read_file_contents(lake_dir / "a/c/to") == files
    assert lake_dir.with_suffix(".threads").read_text().split() == [writer] * len(files)
