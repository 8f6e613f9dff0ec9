"""Test the validation jobs' results, diff tables and failure handling."""

import io
import json
from datetime import date

import pyarrow as pa
import pytest
from pyarrow import parquet

from tableferry.operators.specs import TransferSpec, create_specs_df
from tableferry.plans.folder_validation import CheckOptions, validate_folders
from tableferry.plans.migration import migrate
from tableferry.plans.outcome import PairsFailed
from tableferry.plans.scan_validation import (
    validate_scans,
    validate_waves_by_legacy_rules,
)
from tableferry.queries import duckdb_statement, folders
from tableferry.sources import file_columns
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tests.support.awkward_inventory import to_parquet_bytes
from tests.support.stores import (
    File,
    read_archived_files,
    expected_pair_validation,
    copy_sequentially,
    create_file_store,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    run_duckdb,
    to_sorted_tuples,
)

SOURCE = "srcstorageaccount/c"
DESTINATION = "dststorageaccount/c"


def make_commit_file(
    root: str, version: int = 0, **commit_fields: str
) -> dict[str, File]:
    line = json.dumps({"commitInfo": {"operation": "WRITE", **commit_fields}})
    return {f"{root}/_delta_log/{version:020d}.json": File(line.encode())}


def table(root: str, *days: int) -> dict[str, File]:
    rows = [{"date": date(2024, 1, day), "note": f"note {day}"} for day in days]
    return make_commit_file(root) | {
        f"{root}/part.parquet": File(to_parquet_bytes(rows))
    }


def load_validation_inputs(spark, data_dir):
    inventory = Inventory(spark, data_dir)
    return (
        inventory.table("transfer_specs"),
        inventory.sides("rows"),
        inventory.sides("history"),
    )


def test_folder_validation_matches_per_pair_reference(spark, data_dir):
    files = read_archived_files(data_dir)
    expected = [
        expected_pair_validation(spec, files)
        for spec in read_rows(data_dir, "folder_specs")
    ]
    assert_same_rows(folders.validate_folders(spark, data_dir), expected)


def test_migration_validates_post_copy_storage_state(spark, data_dir):
    specs = read_rows(data_dir, "folder_specs")
    files = read_archived_files(data_dir)
    copy_results = {
        pair_id: (status, n)
        for pair_id, status, n, *_ in copy_sequentially(specs, files)
    }
    validation_results = [expected_pair_validation(spec, files) for spec in specs]
    expected = [
        (pair_id, *copy_results[pair_id], *result[:3])
        for pair_id, *result in validation_results
    ]
    assert_same_rows(folders.transfer_and_validate(spark, data_dir), expected)


def test_folder_validation_writes_diff_tables_before_raising(spark, tmp_path):
    files = (
        table(f"{SOURCE}/t", 1, 2)
        | make_commit_file(f"{SOURCE}/t", 1)
        | table(f"{DESTINATION}/t", 1, 3)
    )
    with pytest.raises(PairsFailed) as exc_info:
        validate_folders(
            create_specs_df(spark, [TransferSpec("c", "t")]),
            create_file_store(tmp_path, files),
        )
    read_table = exc_info.value.folder.read_table
    assert to_sorted_tuples(read_table("verdicts")) == [
        (1, "failed", 2, 2, False, False, None, None)
    ]
    assert to_sorted_tuples(read_table("differing_groups")) == [
        (1, "2024-01-02", 1, None),
        (1, "2024-01-03", None, 1),
    ]
    assert to_sorted_tuples(read_table("unmatched_commits")) == [
        (1, "source_only", 1, "WRITE", None, None)
    ]


@pytest.mark.parametrize(
    ("decode_all", "status"), [(True, "unreadable"), (False, "passed")]
)
def test_detecting_corruption_outside_grouping_column_requires_decode_all(
    spark, tmp_path, decode_all, status
):
    files = table(f"{SOURCE}/t", 1, 2) | table(f"{DESTINATION}/t", 1, 2)
    valid_bytes = files[f"{DESTINATION}/t/part.parquet"].content
    offset = valid_bytes.index(b"note 1")
    # Simulate corruption by overwriting the first page header of the note column.
    files[f"{DESTINATION}/t/part.parquet"] = File(
        valid_bytes[: offset - 16] + b"\xff" * 16 + valid_bytes[offset:]
    )
    specs = create_specs_df(spark, [TransferSpec("c", "t")])
    store = create_file_store(tmp_path, files)
    options = CheckOptions(decode_all=decode_all)
    report = validate_folders(specs, store, options, on_failure="report")
    assert report.verdicts.first().status == status


@pytest.mark.parametrize(
    ("table_format", "grouping"), [("orc", "id"), ("json", "id"), ("parquet", "id % 2")]
)
def test_supports_other_formats_and_grouping_expressions(
    spark, tmp_path, table_format, grouping
):
    tables = {"same": (range(4), range(4)), "shifted": (range(3), range(1, 4))}
    for name, id_ranges in tables.items():
        for container, ids in zip((SOURCE, DESTINATION), id_ranges):
            df = spark.range(ids.start, ids.stop, numPartitions=1)
            df.write.save(str(tmp_path / container / name), table_format)
            create_file_store(tmp_path, make_commit_file(f"{container}/{name}"))
    # Simulate a data file whose content is invalid for its format.
    corrupt_files = {f"{SOURCE}/bad/part.{table_format}": File(b"junk")}
    store = create_file_store(
        tmp_path,
        corrupt_files
        | make_commit_file(f"{SOURCE}/bad")
        | make_commit_file(f"{DESTINATION}/bad"),
    )
    specs = [
        TransferSpec("c", name, group_column=grouping)
        for name in (*tables, "bad", "absent")
    ]

    options = CheckOptions(table_format, groupings=[grouping])
    report = validate_folders(
        create_specs_df(spark, specs), store, options, on_failure="report"
    )
    assert to_sorted_tuples(
        report.verdicts.select("pair_id", "status", "source_count", "groups_match")
    ) == [
        (1, "passed", 4, True),
        (2, "failed", 3, False),
        (3, "unreadable", None, None),
        (4, "missing", None, None),
    ]


def verdicts(
    spark, store, grouping_by_path: dict[str, str | None], **options
) -> list[tuple]:
    specs = [
        TransferSpec("c", path, group_column=grouping)
        for path, grouping in grouping_by_path.items()
    ]
    inputs = create_specs_df(spark, specs), store, CheckOptions(**options)
    report = validate_folders(*inputs, on_failure="report")
    return [
        row[1:]
        for row in to_sorted_tuples(report.verdicts["pair_id", "status", "warning"])
    ]


def test_unused_grouping_expression_does_not_affect_results(spark, tmp_path):
    files = {}
    for root in (f"{SOURCE}/t", f"{DESTINATION}/t"):
        files |= (
            table(root, 1, 2)
            | table(f"{root}/in/side", 3)
            | {f"{root}/README.txt": File(b"")}
        )
    store = create_file_store(tmp_path, files)
    groupings = ["date", "year(date)"]
    assert verdicts(spark, store, {"t": None}, groupings=groupings) == [
        ("passed", None)
    ]


def test_supports_per_spec_grouping_columns_and_expressions(spark, tmp_path):
    store = create_file_store(
        tmp_path, table(f"{SOURCE}/t", 1, 2) | table(f"{DESTINATION}/t", 3, 4)
    )
    grouping_by_path = {
        "t": "YEAR(date)",
        "t/": "note",
        "t//": "day(date) % 2 + length(note)",
        "t///": "x + 1",
    }
    statuses = [
        status for status, _ in verdicts(spark, store, grouping_by_path, groupings=None)
    ]
    assert statuses == ["passed", "failed", "passed", "failed"]


def test_column_names_are_case_insensitive(spark, tmp_path):
    files = {}
    for root, day in ((f"{SOURCE}/t", 1), (f"{DESTINATION}/t", 9)):
        content = to_parquet_bytes([{"Date": date(2024, 1, day)}])
        files |= make_commit_file(root) | {f"{root}/part.parquet": File(content)}
    assert verdicts(spark, create_file_store(tmp_path, files), {"t": None}) == [
        ("failed", None)
    ]


def test_partition_columns_are_read_when_enabled_and_otherwise_reported_missing(
    spark, tmp_path
):
    files = {}
    for root, day in (
        (f"{SOURCE}/t", "2024-01-01"),
        (f"{DESTINATION}/t", "2024-01-09"),
    ):
        files |= make_commit_file(root) | {
            f"{root}/date={day}/p.parquet": File(to_parquet_bytes([{"note": ""}]))
        }
    store = create_file_store(tmp_path, files)
    grouping_by_path = {"t": None, "t/": "month(date)"}
    assert verdicts(spark, store, {"t": None}) == [
        ("passed", "no data file has a column for date")
    ]
    assert verdicts(
        spark, store, grouping_by_path, groupings=None, partition_folders=True
    ) == [
        ("failed", None),
        ("passed", None),
    ]


def test_extra_commit_fields_are_compared_only_when_configured(spark, tmp_path):
    files = make_commit_file(f"{SOURCE}/t", userName="ann") | make_commit_file(
        f"{DESTINATION}/t", userName="bob"
    )
    store = create_file_store(tmp_path, files)
    assert verdicts(spark, store, {"t": None}) == [("passed", None)]
    assert verdicts(spark, store, {"t": None}, commit_members=["userName"]) == [
        ("failed", None)
    ]


def test_large_file_rows_are_counted_across_splits(spark, tmp_path, monkeypatch):
    def make_parquet_table(root: str, rows_per_group: int) -> dict[str, File]:
        buffer = io.BytesIO()
        arrow_table = pa.table({"date": [date(2024, 1, n % 3 + 1) for n in range(100)]})
        parquet.write_table(arrow_table, buffer, row_group_size=rows_per_group)
        return make_commit_file(root) | {
            f"{root}/part.parquet": File(buffer.getvalue())
        }

    monkeypatch.setattr(file_columns, "BYTES_PER_PART", 400)
    store = create_file_store(
        tmp_path,
        make_parquet_table(f"{SOURCE}/t", 7)
        | make_parquet_table(f"{DESTINATION}/t", 100),
    )
    report = validate_folders(create_specs_df(spark, [TransferSpec("c", "t")]), store)
    assert to_sorted_tuples(report.verdicts) == [
        (1, "passed", 100, 100, True, True, None, None)
    ]


def test_migration_passes_for_successful_copy_and_fails_for_refused_spec(
    spark, tmp_path
):
    create_file_store(tmp_path, table("c@srcstorageaccount/t", 1, 1, 2))
    store = FileStore(f"{tmp_path}/{{container}}@{{account}}")
    state_dir = f"{tmp_path}/state"
    report = migrate(
        create_specs_df(spark, [TransferSpec("c", "t", "c")]),
        store,
        state_dir=state_dir,
    )
    assert to_sorted_tuples(report.verdicts) == [(1, "completed", 2, "passed", 3, 3)]

    with pytest.raises(PairsFailed) as exc_info:
        migrate(
            create_specs_df(spark, [TransferSpec("c", "t")]), store, state_dir=state_dir
        )
    assert to_sorted_tuples(exc_info.value.failures) == [
        (1, "refused", 0, "passed", 3, 3)
    ]


def test_table_passes_validation_against_itself(spark, awkward_dir):
    specs, (rows_df, _), (history_df, _) = load_validation_inputs(spark, awkward_dir)
    date_grouped_specs = specs.filter("group_column IS NULL")
    report = validate_scans(
        date_grouped_specs,
        (rows_df, rows_df),
        (history_df, history_df),
        on_failure="raise",
    )
    assert report.verdicts.count() == 3 * date_grouped_specs.count()
    assert report.differing_groups.isEmpty()
    assert report.unmatched_commits.isEmpty()


def test_legacy_validation_raises_and_writes_diffs_for_failed_pairs_only(
    spark, awkward_dir
):
    with pytest.raises(PairsFailed) as exc_info:
        validate_waves_by_legacy_rules(*load_validation_inputs(spark, awkward_dir))
    failed_pair_ids = {
        pair_id
        for (pair_id,) in to_sorted_tuples(exc_info.value.failures.select("pair_id"))
    }
    diff_queries = {
        "differing_groups": "rows_per_group",
        "unmatched_commits": "history_diff",
    }
    for name, query in diff_queries.items():
        all_rows = to_sorted_tuples(
            run_duckdb(awkward_dir, duckdb_statement(f"{query}_compat"))
        )
        expected = [row for row in all_rows if row[0] in failed_pair_ids]
        assert_same_rows(exc_info.value.folder.read_table(name), expected)
