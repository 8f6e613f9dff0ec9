"""Row-level loads are restartable and idempotent, and quarantine rejected or removed rows."""

from collections import Counter
from itertools import count

import pytest

from tableferry.operators.lookup import Lookup
from tableferry.operators.merges import repeat_rows
from tableferry.plans import loads
from tableferry.plans.table_copy import TableCopy, copy_tables
from tableferry.plans.table_edits import RECORD_CLUSTERS, replace_rows
from tableferry.queries import duckdb_statement
from tableferry.sources.inventory import Inventory
from tableferry.sources.partitioned_table import PARTITION, PartitionedTable
from tableferry.sources.workspace import Folder, escape_glob
from tests.support.tables import assert_same_rows, run_duckdb, to_sorted_tuples


class SimulatedCrash(Exception):
    pass


def crash_at_rename(monkeypatch, rename_index: int) -> None:
    original_move_to = Folder.move_to
    rename_counter = count()

    def move_or_crash(*folders: Folder) -> None:
        if next(rename_counter) == rename_index:
            raise SimulatedCrash
        original_move_to(*folders)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)


def read_raw_parquet(table: PartitionedTable):
    return table.spark.read.parquet(escape_glob(table.folder.path)).drop(PARTITION)


@pytest.fixture
def inventory(spark, awkward_dir) -> Inventory:
    return Inventory(spark, awkward_dir)


@pytest.fixture
def table(spark, inventory, tmp_path) -> PartitionedTable:
    destination = PartitionedTable(
        spark, str(tmp_path / "stored [table]"), n_partitions=5
    )
    destination.prepare(inventory.table("destination_rows").schema, RECORD_CLUSTERS)
    destination.append(inventory.table("destination_rows"))
    return destination


@pytest.mark.parametrize(
    "query",
    [
        "incremental_append",
        "incremental_upsert",
        "repair_failed_groups",
        "destination_dedup",
    ],
)
def test_load_recovers_from_crashes_and_is_idempotent(
    inventory, table, monkeypatch, query
):
    source = inventory.table("source_rows")
    specs = inventory.table("transfer_specs")
    job = {
        "incremental_append": lambda: loads.append_absent(source, table),
        "incremental_upsert": lambda: loads.merge_later(source, table),
        "repair_failed_groups": lambda: loads.repair_groups(specs, source, table),
        "destination_dedup": lambda: loads.remove_excess_duplicates(source, table),
    }[query]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_rename(patch, 0)
        job()
    assert_same_rows(read_raw_parquet(table), inventory.table("destination_rows"))
    for rename_index in (2, 1):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_at_rename(patch, rename_index)
            job()
    with pytest.raises(OSError, match="being changed"):
        table.read()

    job()
    files = sorted(table.read().inputFiles())
    job()
    assert sorted(table.read().inputFiles()) == files
    assert_same_rows(
        read_raw_parquet(table), run_duckdb(inventory.data_dir, duckdb_statement(query))
    )


@pytest.mark.parametrize("job", [loads.append_absent, loads.merge_later])
def test_rows_with_null_keys_are_quarantined(inventory, table, job):
    source = inventory.table("source_rows")
    quarantined_df = job(source, table).read_table("keyless_rows")
    assert_same_rows(quarantined_df, source.filter("record_id IS NULL"))


def test_deduplicated_and_removed_rows_add_up_to_original_table(inventory, table):
    folder = loads.remove_excess_duplicates(inventory.table("source_rows"), table)
    combined_df = table.read().union(folder.read_table("removed_rows"))
    assert_same_rows(combined_df, inventory.table("destination_rows"))


def test_watermark_row_counts_match_written_rows(inventory):
    folder = loads.extract_increment(*inventory.sides("rows"))
    watermarks = folder.read_table("marks")
    for name, column in (
        ("increment", "increment_rows"),
        ("missed_rows", "missed_rows"),
    ):
        row_counts = folder.read_table(name).groupBy("pair_id").count()
        assert_same_rows(
            row_counts, watermarks.filter(f"{column} > 0").select("pair_id", column)
        )


def test_watermark_is_not_saved_if_increment_write_fails(inventory, tmp_path):
    source, destination = inventory.sides("rows")
    unreadable_df = source.selectExpr(
        "* EXCEPT (note)", "string(raise_error('lost')) note"
    )
    with pytest.raises(Exception, match="lost"):
        loads.extract_increment(unreadable_df, destination, str(tmp_path))
    assert not list(tmp_path.glob("*/marks"))


def test_repeat_rows_is_exact_for_large_counts(spark):
    counts = {"none": 0, "one": 1, "chunk": 10_000, "many": 35_001}
    df = spark.createDataFrame(list(counts.items()), "name string, n bigint")
    assert Counter(
        name for (name,) in to_sorted_tuples(repeat_rows(df, "n"))
    ) == Counter(counts)


def test_small_upsert_rewrites_only_the_affected_partition(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "id % 3 pair_id", "id record_id", "0 updated_at"
    )
    table = PartitionedTable(spark, str(tmp_path), n_partitions=32)
    loads.merge_later(df, table)
    assert len(table.partitions_of(df.filter("pair_id = 0"))) > 1
    files_before = set(table.read().inputFiles())

    updates_df = df.filter("pair_id = 0 AND record_id < 600").replace(
        0, 1, "updated_at"
    )
    loads.merge_later(updates_df, table)
    changed_files = files_before ^ set(table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in changed_files}) == 1
    assert to_sorted_tuples(read_raw_parquet(table).groupBy("updated_at").count()) == [
        (0, 299_800),
        (1, 200),
    ]


def test_replacing_rows_can_match_null_keys(spark, tmp_path):
    schema = "key int, value string"
    table = PartitionedTable(spark, str(tmp_path), 1)
    table.prepare(schema, "key")
    table.append(spark.createDataFrame([(None, "old"), (2, "neighbour")], schema))
    updates_df = spark.createDataFrame([(None, "new")], schema)
    replace_rows(table, Lookup(updates_df, "key", match_nulls=True), updates_df)
    assert to_sorted_tuples(table.read()) == [(2, "neighbour"), (None, "new")]


def test_folders_with_unmanaged_files_are_rejected(spark, tmp_path):
    spark.range(1).write.parquet(unmanaged_path := str(tmp_path / "foreign"))
    with pytest.raises(FileExistsError):
        PartitionedTable(spark, unmanaged_path).prepare("id bigint", "id")
    with pytest.raises(FileExistsError):
        copy_tables(spark, [TableCopy("t", unmanaged_path, unmanaged_path, "id")])


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1))


def test_table_copy_preserves_types_and_syncs_source_changes(spark, tmp_path):
    source_path = str(tmp_path / "source")
    destination_path = str(tmp_path / "copy")
    df = spark.range(4).selectExpr(
        "id count", "struct(id % 2 AS odd) n", "map('k', 1.50) m"
    )
    tables = [TableCopy("t", source_path, destination_path, "n.odd")]
    df.write.parquet(source_path)

    copy_tables(spark, tables)
    files = sorted(spark.read.parquet(destination_path).inputFiles())
    assert to_sorted_tuples(copy_tables(spark, tables)) == [
        ("t", "0", 2, 2, True),
        ("t", "1", 2, 2, True),
    ]
    assert sorted(spark.read.parquet(destination_path).inputFiles()) == files

    df.write.mode("append").parquet(source_path)
    assert to_sorted_tuples(copy_tables(spark, tables)) == [
        ("t", "0", 4, 4, True),
        ("t", "1", 4, 4, True),
    ]
    assert spark.read.parquet(destination_path).dtypes == df.dtypes
    assert_same_rows(spark.read.parquet(destination_path), df.union(df))
