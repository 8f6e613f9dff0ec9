"""Row-level loads and repairs, run against a sandbox copy of the destination rows."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans import loads
from tableferry.plans.table_copy import TableCopy, copy_tables
from tableferry.plans.table_edits import RECORD_CLUSTERS
from tableferry.sources.inventory import Inventory
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.sources.workspace import run_folder

# Warehouse tables to copy in full, mapped to the grouping expression for their row count checks.
WAREHOUSE_GROUPS = {
    "orders": "CAST(o_orderdate AS DATE)",
    "lineitem": "l_returnflag",
    "customer": "c_mktsegment",
    "events": "CAST(ts AS DATE)",
    "embeddings": "label",
}


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing records twice and return the destination. The second append is a no-op."""
    source, table = _prepare_source_and_destination(spark, data_dir)
    loads.append_absent(source, table)
    loads.append_absent(source, table)
    return table.read()


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and more recently updated source records and return the destination."""
    source, table = _prepare_source_and_destination(spark, data_dir)
    loads.merge_later(source, table)
    return table.read()


def repair_failed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite only the groups with mismatched row counts and return the destination."""
    source, table = _prepare_source_and_destination(spark, data_dir)
    loads.repair_groups(
        Inventory(spark, data_dir).table("transfer_specs"), source, table
    )
    return table.read()


def destination_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination with repeated loads deduplicated, keeping the source's duplicates."""
    source, table = _prepare_source_and_destination(spark, data_dir)
    loads.remove_excess_duplicates(source, table)
    return table.read()


def high_water_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's next batch by update-time high-water mark, and late records it misses."""
    return loads.extract_increment(
        *Inventory(spark, data_dir).sides("rows")
    ).read_table("marks")


def table_copy_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse tables and compare each copy's row counts per group with its source."""
    inventory = Inventory(spark, data_dir)
    output_folder = run_folder(spark, "table-copies")
    tables = [
        TableCopy(name, inventory.path(name), output_folder.child(name).path, group_by)
        for name, group_by in WAREHOUSE_GROUPS.items()
    ]
    return copy_tables(spark, tables)


def _prepare_source_and_destination(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PartitionedTable]:
    source, destination = Inventory(spark, data_dir).sides("rows")
    table = PartitionedTable(spark, run_folder(spark, "destination").path)
    table.prepare(destination.schema, RECORD_CLUSTERS)
    table.append(destination)
    return source, table
