"""Row-level load and repair jobs for a stored table of records.

Each job makes a single change, computed from the table's current state, so reruns and restarts
are idempotent. Rejected or removed rows are written to the folder that the job returns.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tableferry.operators import merges
from tableferry.operators.counts import (
    GROUP_COLUMNS,
    PairGrouper,
    differing_groups,
    is_failed_group,
)
from tableferry.operators.lookup import Lookup
from tableferry.operators.merges import UPDATE_TIME_COLUMN
from tableferry.operators.records import RECORD_KEY, filter_keyless_rows
from tableferry.operators.sides import union_tables
from tableferry.plans.outcome import raise_on_failures
from tableferry.plans.table_edits import RECORD_CLUSTERS, replace_rows
from tableferry.sources.partitioned_table import PartitionedTable
from tableferry.sources.workspace import Folder, run_folder, temporary_intermediates


def append_absent(
    source: DataFrame, table: PartitionedTable, output_dir: str | None = None
) -> Folder:
    """Append the latest source row for each key not in the table; existing rows are unchanged.

    Source rows without a ``record_id`` are written to ``keyless_rows``.
    """
    with _load_context("append", source, table, output_dir) as folder:
        folder.write_table("keyless_rows", filter_keyless_rows(source))
        missing_keys = Lookup(
            merges.find_missing_keys(source, table.read()), *RECORD_KEY
        )
        if not missing_keys.is_empty():
            table.append(
                merges.get_latest_records(missing_keys.join(source, "left_semi"))
            )
    return folder


def merge_later(
    source: DataFrame, table: PartitionedTable, output_dir: str | None = None
) -> Folder:
    """Upsert records: insert new keys and replace a key's rows if the source is strictly newer.

    Source rows without a ``record_id`` are written to ``keyless_rows``.
    """
    with _load_context("merge", source, table, output_dir) as folder:
        folder.write_table("keyless_rows", filter_keyless_rows(source))
        upsert_keys = Lookup(
            merges.find_new_or_updated_keys(source, table.read()), *RECORD_KEY
        )
        if not upsert_keys.is_empty():
            replace_rows(
                table,
                upsert_keys,
                merges.get_latest_records(upsert_keys.join(source, "left_semi")),
            )
    return folder


def repair_groups(
    specs: DataFrame,
    source: DataFrame,
    table: PartitionedTable,
    groupings: Sequence[str] = GROUP_COLUMNS,
    output_dir: str | None = None,
) -> Folder:
    """Reload each group with mismatched row counts from the source, then recount.

    Writes ``repaired_groups`` and ``remaining_groups``, and raises if the latter is not empty.
    """
    with _load_context("repair", source, table, output_dir) as folder:
        grouper = PairGrouper(specs, groupings)
        counts_before = grouper.count(source, table.read())
        failed_groups = Lookup(
            counts_before.filter(is_failed_group()), *grouper.key, match_nulls=True
        )
        folder.write_table("repaired_groups", differing_groups(failed_groups.table))
        if not failed_groups.is_empty():
            replacements = failed_groups.join(
                grouper.assign(source), "left_semi"
            ).select(*source.columns)
            replace_rows(table, failed_groups, replacements, derive_keys=grouper.assign)
        counts_after = grouper.count(source, table.read())
        remaining_groups = folder.write_table(
            "remaining_groups", differing_groups(counts_after)
        )
    raise_on_failures(
        remaining_groups, "still differ after the repair", folder, "raise"
    )
    return folder


def remove_excess_duplicates(
    source: DataFrame, table: PartitionedTable, output_dir: str | None = None
) -> Folder:
    """Deduplicate each stored row down to its count in the source, keeping at least one copy.

    Excess copies are written to ``removed_rows`` before they are deleted from the table.
    """
    with _load_context("dedup", source, table, output_dir) as folder:
        existing_rows = table.read()
        duplicates = Lookup(
            merges.find_excess_duplicates(source, existing_rows),
            *existing_rows.columns,
            match_nulls=True,
        )
        removed_rows = merges.repeat_rows(duplicates.table.drop("n_kept"), "n_surplus")
        folder.write_table("removed_rows", removed_rows)
        if not duplicates.is_empty():
            retained_rows = merges.repeat_rows(
                duplicates.table.drop("n_surplus"), "n_kept"
            )
            replace_rows(table, duplicates, retained_rows)
    return folder


def extract_increment(
    source: DataFrame, destination: DataFrame, output_dir: str | None = None
) -> Folder:
    """Extract each pair's next batch, using its destination's latest update time as the watermark.

    Writes ``increment``, then ``missed_rows`` (late-arriving records that the watermark would skip
    permanently), and finally ``marks``, so a stored watermark is never ahead of the written rows.
    The source is scanned once for each of the two row outputs, and once for its keys.
    """
    folder = run_folder(source.sparkSession, "increment", output_dir)
    with temporary_intermediates(folder.spark):
        max_update_time = F.max(UPDATE_TIME_COLUMN).alias("old_mark")
        old_watermarks = Lookup(
            destination.groupBy("pair_id").agg(max_update_time), "pair_id"
        )
        source_with_watermark = old_watermarks.join(source, "left")
        is_after_watermark = expr(
            f"old_mark IS NULL OR ({UPDATE_TIME_COLUMN} > old_mark) IS TRUE"
        )
        increment = folder.write_table(
            "increment",
            source_with_watermark.filter(is_after_watermark).drop("old_mark"),
        )

        covered_keys = destination.select(*RECORD_KEY).union(
            increment.select(*RECORD_KEY)
        )
        missing_keys = Lookup(
            merges.find_missing_keys_and_pairs(source, covered_keys), *RECORD_KEY
        )
        missed_rows = folder.write_table(
            "missed_rows", missing_keys.join(source, "left_semi")
        )

        watermarks = (
            union_tables(
                old_watermarks.join(
                    missing_keys.table.select("pair_id").distinct(), "left"
                ),
                increment.select(
                    "pair_id", UPDATE_TIME_COLUMN, lit(True).alias("in_increment")
                ),
                missed_rows.select("pair_id", lit(True).alias("is_missed")),
            )
            .groupBy("pair_id")
            .agg(
                F.max("old_mark").alias("old_mark"),
                F.max(coalesce("old_mark", UPDATE_TIME_COLUMN)).alias("new_mark"),
                count("in_increment").alias("increment_rows"),
                count("is_missed").alias("missed_rows"),
            )
        )
        folder.write_table("marks", watermarks)
    return folder


@contextmanager
def _load_context(
    job: str, source: DataFrame, table: PartitionedTable, output_dir: str | None
) -> Iterator[Folder]:
    """Prepare the table and yield the run folder, cleaning up intermediate tables on exit."""
    table.prepare(source.schema, RECORD_CLUSTERS)
    with temporary_intermediates(table.spark):
        yield run_folder(table.spark, job, output_dir)
