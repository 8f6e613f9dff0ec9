"""Test jobs that read tables via their Delta logs against a single-table reference reader."""

import json

import pytest

from tableferry.operators.specs import TransferSpec, create_specs_df
from tableferry.plans import cloning
from tableferry.plans.outcome import PairsFailed
from tableferry.plans.snapshot_checks import validate_snapshots
from tableferry.queries import snapshots
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tests.support import logged_tables as plain
from tests.support.stores import (
    File,
    read_archived_files,
    read_files,
    create_file_store,
    get_root_paths,
)
from tests.support.tables import assert_same_rows, read_rows, to_sorted_tuples


class SimulatedCrash(Exception):
    pass


def read_specs_and_files(data_dir: str) -> tuple[list[dict], dict[str, File]]:
    return read_rows(data_dir, "snapshot_specs"), read_archived_files(
        data_dir, "snapshot_files"
    )


def test_validation_results_match_reference_reader(spark, data_dir):
    specs, files = read_specs_and_files(data_dir)
    expected = [plain.expected_snapshot_validation(spec, files) for spec in specs]
    assert {status for _, status, *_ in expected} == {
        "passed",
        "failed",
        "missing",
        "unreadable",
    }
    assert_same_rows(snapshots.validate_snapshots(spark, data_dir), expected)


def test_external_references_match_reference_reader(spark, data_dir):
    specs, files = read_specs_and_files(data_dir)
    expected = [
        row for spec in specs for row in plain.find_external_references(spec, files)
    ]
    assert expected
    assert_same_rows(snapshots.outside_references(spark, data_dir), expected)


def test_clone_metrics_match_reference_reader(spark, sample_dir):
    specs, files = read_specs_and_files(sample_dir)
    expected = [plain.expected_clone(spec, files) for spec in specs]
    assert_same_rows(snapshots.snapshot_clone(spark, sample_dir), expected)


def test_restarted_clones_contain_exactly_the_live_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    specs, files = read_specs_and_files(awkward_dir)
    store = create_file_store(tmp_path / "lake", files)
    target = tmp_path / "clones"
    inputs = (
        Inventory(spark, awkward_dir).table("snapshot_specs"),
        store,
        FileStore(str(target)),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(cloning, "_write_commits", crash)
        cloning.clone_snapshots(*inputs)
    uncommitted_files = read_files(target)
    assert uncommitted_files and not any(
        "_delta_log" in location for location in uncommitted_files
    )

    summary = cloning.clone_snapshots(*inputs, on_failure="report")
    assert_same_rows(
        summary.drop("clone", "error"), [plain.expected_clone(s, files) for s in specs]
    )
    cloned_files = read_files(target)
    folders = dict(to_sorted_tuples(summary["pair_id", "clone"]))
    expected_paths = set()
    for spec in (spec for spec in specs if folders[spec["pair_id"]]):
        log = plain.read_log(cloned_files, folders[spec["pair_id"]])
        source_rows = plain.read_snapshot_rows(
            files, plain.read_log(files, get_root_paths(spec)[0])
        )
        assert sorted(plain.read_snapshot_rows(cloned_files, log), key=repr) == sorted(
            source_rows, key=repr
        )
        expected_paths |= {
            *log.live,
            f"{folders[spec['pair_id']]}/_delta_log/{0:020d}.json",
        }
    assert set(cloned_files) == expected_paths
    assert uncommitted_files.items() <= cloned_files.items()
    assert read_files(tmp_path / "lake") == files


def test_commit_comparison_ignores_only_the_top_level_timestamp(spark, tmp_path):
    source = {
        "timestamp": 1,
        "userName": "ann",
        "job": {"a": 1, "timestamp": 2},
        "note": None,
    }
    variants = {
        "reordered": {
            "job": {"timestamp": 2, "a": 1},
            "userName": "ann",
            "timestamp": 9,
        },
        "renamed": source | {"userName": "bob"},
        "nested": source | {"job": {"a": 1, "timestamp": 3}},
        "retyped": source | {"job": {"a": "1", "timestamp": 2}},
    }
    schema = {
        "type": "struct",
        "fields": [{"name": "date", "type": "date", "nullable": True}],
    }
    metadata = json.dumps({"metaData": {"schemaString": json.dumps(schema)}})
    files = {
        f"{account}storageaccount/c/{name}/_delta_log/{0:020d}.json": File(
            f"{json.dumps({'commitInfo': info})}\n{metadata}".encode()
        )
        for name, variant in variants.items()
        for account, info in (("src", source), ("dst", variant))
    }
    specs = create_specs_df(spark, [TransferSpec("c", name) for name in variants])
    with pytest.raises(PairsFailed) as exc_info:
        validate_snapshots(specs, create_file_store(tmp_path, files))
    read_output = exc_info.value.folder.read_table
    assert to_sorted_tuples(read_output("verdicts"))[0] == (
        1,
        "passed",
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    )
    assert to_sorted_tuples(read_output("unmatched_commits")["pair_id", "version"]) == [
        (2, 0),
        (3, 0),
        (4, 0),
    ]
