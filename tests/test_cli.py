"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from tableferry.cli import main
from tableferry.queries import catalog
from tests.support.awkward_inventory import to_parquet_bytes
from tests.support.stores import File, create_file_store

SPEC = {"pair_id": 1, "src_container": "c", "src_path": "t", "dst_container": "d"}


@pytest.fixture
def pair_options(spark, tmp_path) -> list[str]:
    table_files = {
        "old/c/t/part.parquet": File(to_parquet_bytes([{"record_id": 1}])),
        f"old/c/t/_delta_log/{0:020d}.json": File(b"{}"),
    }
    store = create_file_store(tmp_path / "lake", table_files)
    (tmp_path / "specs.jsonl").write_text(json.dumps(SPEC))
    account_args = ["--src-account", "old", "--dst-account", "new"]
    return [
        "--specs",
        str(tmp_path / "specs.jsonl"),
        "--store",
        store.address,
        *account_args,
    ]


def test_validation_fails_before_transfer_and_passes_after(
    pair_options, tmp_path, capsys
):
    validate_args = [
        "validate",
        *pair_options,
        "--output-dir",
        str(tmp_path / "reports"),
        "--deep",
    ]
    assert main(validate_args) == 1
    assert "missing" in capsys.readouterr().out
    assert (
        main(["transfer", *pair_options, "--state-dir", str(tmp_path / "state")]) == 0
    )
    assert main(validate_args) == 0
    assert len(list(tmp_path.glob("reports/validation-*/verdicts"))) == 2


def test_migration_and_manifest(spark, pair_options, tmp_path):
    assert main(["migrate", *pair_options, "--state-dir", str(tmp_path / "state")]) == 0
    assert (
        main(["manifest", *pair_options, "--output-dir", str(tmp_path / "lists")]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/lists/*/manifest").count() == 4


def test_clone_and_snapshot_validation_fail_when_log_has_no_schema(
    pair_options, tmp_path, capsys
):
    options = [*pair_options, "--output-dir", str(tmp_path / "reports")]
    assert main(["clone", *options, "--target", str(tmp_path / "clones")]) == 1
    assert "unreadable" in capsys.readouterr().out
    assert main(["validate-snapshots", *options]) == 1
    assert main(["outside-references", *options]) == 0


def test_dry_run_copies_nothing_and_inventory_is_queryable(
    pair_options, tmp_path, capsys
):
    assert (
        main(
            ["transfer", *pair_options, "--state-dir", f"{tmp_path}/state", "--dry-run"]
        )
        == 0
    )
    assert main(["inventory", *pair_options, "--output-dir", f"{tmp_path}/stock"]) == 0
    (data_dir,) = tmp_path.glob("stock/inventory-*")
    assert str(data_dir) in capsys.readouterr().out
    assert main(["query", "sync_plan", "--data-dir", str(data_dir)]) == 0
    assert capsys.readouterr().out.count("copy_missing") == 2


@pytest.mark.parametrize(
    ("option", "code"), [("--report-only", 0), ("--legacy-rules", 1)]
)
def test_scan_validation_fails_unless_report_only(
    spark, awkward_dir, tmp_path, option, code
):
    dir_args = ["--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
    assert main(["validate-scans", *dir_args, option]) == code
    assert len(list(tmp_path.glob("*/verdicts"))) == 1


def test_rejects_specs_with_duplicate_pair_id(pair_options, tmp_path):
    (tmp_path / "specs.jsonl").write_text(f"{json.dumps(SPEC)}\n" * 2)
    with pytest.raises(ValueError, match="pair_id"):
        main(["transfer", *pair_options, "--state-dir", str(tmp_path / "state")])


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())

    output = str(tmp_path / "totals")
    assert (
        main(
            ["query", "total_rows_check", "--data-dir", awkward_dir, "--output", output]
        )
        == 0
    )
    assert "is_match" in spark.read.parquet(output).columns
