"""Snapshot validation: reads tables through the commit log and checks only their live files."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    map_entries,
    transform,
    when,
    zip_with,
)

from tableferry.functions.aggregates import max_if
from tableferry.functions.paths import is_under_root, join_path, relative_to
from tableferry.functions.text import lower_name
from tableferry.operators.counts import differing_groups, resolve_group_column
from tableferry.operators.sides import (
    SIDES,
    counts_differ,
    join_sides,
    side_sums,
    split_sides,
    union_tables,
)
from tableferry.operators.specs import Accounts, complete_specs, unpivot_roots
from tableferry.plans.outcome import OnFailure, raise_on_failures
from tableferry.plans.scan_validation import ValidationReport
from tableferry.sources import data_files
from tableferry.sources.file_columns import ColumnReader
from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import for_each_row
from tableferry.sources.snapshots import Snapshots, read_snapshots
from tableferry.sources.workspace import (
    materialize_all,
    run_folder,
    temporary_intermediates,
)


def validate_snapshots(
    specs: DataFrame,
    store: FileStore,
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
    on_failure: OnFailure = "raise",
) -> ValidationReport:
    """Compare each pair's live row counts per group and all commit fields except the timestamp.

    A spec's ``group_column`` may be any column, partition column, nested field or SQL expression.
    It is evaluated as is, so the specs must be trusted. If it does not resolve in both schemas, the
    pair fails with no group metrics. A pair is *missing* if a side has no log, and *unreadable* if
    a log is corrupt or a live file is missing or corrupt; none of these affect other pairs.

    Raises after writing the report unless all pairs passed or ``on_failure`` is "report".
    """
    folder = run_folder(specs.sparkSession, "snapshot-validation", output_dir)
    pairs = complete_specs(specs, accounts).withColumn(
        "grouping", resolve_group_column(None)
    )
    sides = unpivot_roots(pairs, "grouping")
    with temporary_intermediates(folder.spark):
        snapshots = read_snapshots(store, sides, all_commits=True)
        table_counts = data_files.count_groups(
            ColumnReader(store), _files_to_count(sides, snapshots)
        )
        commits = split_sides(sides.join(snapshots.commits, "root"))
        group_counts, unmatched_commits = materialize_all(
            data_files.counts_per_pair(sides, table_counts),
            join_sides(*commits, ("pair_id", "version"), "left")
            .filter("source_info IS DISTINCT FROM destination_info")
            .select("pair_id", "version", "source_info", "destination_info"),
        )
        verdicts = folder.write_table(
            "verdicts",
            _build_verdicts(sides, snapshots, group_counts, unmatched_commits),
        )
        mismatch_tables = folder.write_tables(
            differing_groups=differing_groups(group_counts).join(
                verdicts.filter("groups_differing > 0"), "pair_id", "left_semi"
            ),
            unmatched_commits=unmatched_commits.join(
                verdicts.filter("commits_unmatched > 0"), "pair_id", "left_semi"
            ),
        )
    raise_on_failures(
        verdicts.filter("status != 'passed'"), "did not pass", folder, on_failure
    )
    return ValidationReport(folder, verdicts, **mismatch_tables)


def find_external_references(
    specs: DataFrame,
    store: FileStore,
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return each destination's live files that are located outside its folder.

    A copied log keeps its absolute paths, so a copy can pass every check and still read the old
    storage. ``kind`` is source_table or elsewhere, and ``length`` is null for a missing file.
    For a source table file, ``local_copy`` says whether the destination's file at the same relative
    path is absent, identical or different. Destinations with a corrupt log produce no rows.
    """

    def get_file_length(location: str) -> int | None:
        file_stat = store.stat(location)
        return file_stat and file_stat.length

    def classify_reference(
        pair_id: int, location: str, own: str | None
    ) -> Iterator[tuple]:
        length = get_file_length(location)
        if own is None:
            yield pair_id, location, "elsewhere", length, None
        elif (local_length := get_file_length(own)) is None:
            yield pair_id, location, "source_table", length, "absent"
        else:
            is_identical = length == local_length and store.have_same_bytes(
                location, own
            )
            yield pair_id, location, "source_table", length, (
                "identical" if is_identical else "different"
            )

    folder = run_folder(specs.sparkSession, "outside-references", output_dir)
    pairs = complete_specs(specs, accounts).withColumnRenamed(
        "destination_root", "root"
    )
    location = col("location")
    source_root = col("source_root")
    local_copy_path = when(
        is_under_root(location, source_root),
        join_path("root", relative_to(location, source_root)),
    )
    with temporary_intermediates(folder.spark):
        snapshots = read_snapshots(store, pairs)
        external_files = (
            snapshots.live_files.filter(~is_under_root(location, col("root")))
            .join(snapshots.tables.filter("error IS NULL").join(pairs, "root"), "root")
            .select("pair_id", location, local_copy_path.alias("own"))
            .repartition(snapshots.tasks, "pair_id", "location")
        )
        schema = "pair_id bigint, location string, kind string, length bigint, local_copy string"
        return folder.write_table(
            "files",
            for_each_row(external_files, classify_reference, schema, store.threads),
        )


def _files_to_count(sides: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return one row per live file and grouping, plus a null-location row for the table itself."""
    fields = from_json("metaData.schemaString", f"fields {data_files.FIELDS_SCHEMA}")[
        "fields"
    ]
    partition_columns = transform("metaData.partitionColumns", lower_name)

    def null_if_partition_column(name: Column) -> Column:
        is_partition = array_contains(partition_columns, lower_name(name))
        return when(~is_partition.eqNullSafe(True), name)

    tables = (
        sides.select("root", "grouping")
        .distinct()
        .join(snapshots.tables.filter("error IS NULL"), "root")
        .withColumn(
            "inputs",
            F.filter(
                fields,
                lambda field: data_files.is_referenced_in_grouping(field["name"]),
            ),
        )
        .select(
            "root",
            "grouping",
            "inputs",
            transform("inputs.name", null_if_partition_column).alias("columns"),
        )
    )
    partition_values = data_files.values_by_name(
        map_entries("add.partitionValues"), col("inputs.name")
    )
    constants = zip_with(
        "columns", partition_values, lambda name, value: when(name.isNull(), value)
    )
    files = union_tables(snapshots.live_files, snapshots.tables.select("root"))
    return files.join(tables, "root").select(
        *("root", "grouping", "inputs", "columns", "location"),
        col("grouping").alias("expression"),
        col("add.size").alias("length"),
        constants.alias("constants"),
    )


def _build_verdicts(
    sides: DataFrame,
    snapshots: Snapshots,
    group_counts: DataFrame,
    unmatched_commits: DataFrame,
) -> DataFrame:
    log_metrics = (
        sides.join(snapshots.tables.withColumn("has_log", lit(True)), "root", "left")
        .groupBy("pair_id")
        .agg(
            *[
                max_if(col("side") == side, "version").alias(f"{side}_version")
                for side in SIDES
            ],
            count("has_log").alias("n_logs"),
            F.min("error").alias("log_error"),
        )
    )
    has_rows = col("source_count") + col("destination_count") > 0
    row_metrics = group_counts.groupBy("pair_id").agg(
        *side_sums(),
        when(bool_and("usable"), count_if(has_rows)).alias("n_groups"),
        when(bool_and("usable"), count_if(counts_differ())).alias("groups_differing"),
        F.min("error").alias("file_error"),
    )
    history_metrics = unmatched_commits.groupBy("pair_id").agg(
        count("*").alias("commits_unmatched")
    )
    error = coalesce("log_error", "file_error")
    problem = when(col("n_logs") < 2, "missing").when(error.isNotNull(), "unreadable")
    verdict = expr(
        "IF(groups_differing = 0 AND commits_unmatched = 0, 'passed', 'failed')"
    )
    metric_columns = [
        f"{side}_{metric}" for metric in ("version", "count") for side in SIDES
    ]
    metric_columns += ["n_groups", "groups_differing", "commits_unmatched"]
    return (
        log_metrics.join(row_metrics, "pair_id", "left")
        .join(history_metrics, "pair_id", "left")
        .fillna({"commits_unmatched": 0})
        .select(
            "pair_id",
            coalesce(problem, verdict).alias("status"),
            *[when(problem.isNull(), col(name)).alias(name) for name in metric_columns],
            error.alias("error"),
        )
    )
