"""Validates a destination against the add and remove file actions in the source's commits.

A file is *live* at a version if its latest action up to that version is an add.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tableferry.functions.aggregates import max_if
from tableferry.functions.json_text import parse_object
from tableferry.functions.paths import is_hidden
from tableferry.operators.history import COMMIT_KEY
from tableferry.operators.lookup import Lookup
from tableferry.operators.manifests import FILE_KEY
from tableferry.operators.replication import get_latest_versions
from tableferry.operators.running import with_running_aggregates

_MAX_LOGGED_ROWS = 10**12 - 1


def get_latest_actions(actions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``version``, ``live`` flag and ``extra_columns`` of each file's latest action."""
    latest = F.max(struct("version", _is_add().alias("live"), *extra_columns))
    return (
        actions.groupBy(*FILE_KEY).agg(latest.alias("last")).select(*FILE_KEY, "last.*")
    )


def find_missing_live_files(
    actions: DataFrame, destination_manifest: DataFrame, destination_history: DataFrame
) -> DataFrame:
    """Return live files that are missing or have the wrong length at the destination.

    ``commit_copied`` is true if the commit that added the file has been copied, in which case
    reads of the destination may already fail.
    """
    copied_commits = destination_history.select(*COMMIT_KEY, lit(True).alias("copied"))
    problem = when(isnull("found_length"), "absent").otherwise("wrong_length")
    live_files = _with_manifest_length(
        get_latest_actions(actions, "length").filter("live"), destination_manifest
    )
    return (
        Lookup(copied_commits, *COMMIT_KEY)
        .join(live_files.filter(~_is_fully_copied()), "left")
        .select(
            *FILE_KEY,
            problem.alias("problem"),
            col("version").alias("added_version"),
            col("length").alias("expected_length"),
            "found_length",
            isnotnull("copied").alias("commit_copied"),
        )
    )


def find_orphan_files(
    actions: DataFrame, source_manifest: DataFrame, destination_manifest: DataFrame
) -> DataFrame:
    """Return non-hidden destination files that are not live: either removed or never logged."""
    source_files = source_manifest.select(*FILE_KEY, lit(True).alias("at_source"))
    return (
        destination_manifest.filter(~is_hidden(col("rel_path")))
        .join(get_latest_actions(actions), list(FILE_KEY), "left")
        .filter(~col("live").eqNullSafe(True))
        .join(source_files, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            "length",
            when(isnull("version"), "unknown_to_log")
            .otherwise("removed")
            .alias("reason"),
            col("version").alias("removed_version"),
            isnotnull("at_source").alias("still_at_source"),
        )
    )


def get_latest_complete_version(
    source_history: DataFrame, actions: DataFrame, destination_manifest: DataFrame
) -> DataFrame:
    """Return each pair's latest source version whose live files are all fully copied.

    Avoids building a file snapshot per version. Each action changes the number of missing or
    wrong-length live files by at most one, and a version is complete when the running sum of
    these changes is 0.
    """
    is_incomplete = (_is_add() & ~_is_fully_copied()).cast("int")
    file_states = with_running_aggregates(
        _with_manifest_length(actions, destination_manifest).select(
            *FILE_KEY, "version", is_incomplete.alias("broken")
        ),
        FILE_KEY,
        ["version"],
        maxima={"previous": struct("version", "broken")},
        include_current=False,
    )
    change = col("broken") - zeroifnull("previous.broken")
    versions = (
        file_states.select(*COMMIT_KEY, change.alias("change"))
        .filter(col("change") != 0)
        .unionByName(
            source_history.select(*COMMIT_KEY, lit(True).alias("listed")),
            allowMissingColumns=True,
        )
        .groupBy(*COMMIT_KEY)
        .agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
    )
    is_complete = col("n_broken") == 0
    return (
        with_running_aggregates(
            versions, ["pair_id"], ["version"], sums={"n_broken": col("change")}
        )
        .filter("listed")
        .groupBy("pair_id")
        .agg(
            F.max("version").alias("newest_version"),
            max_if(is_complete, "version").alias("complete_version"),
            count_if(is_complete).alias("n_complete"),
        )
    )


def check_logged_counts(
    actions: DataFrame, destination_history: DataFrame, destination_rows: DataFrame
) -> DataFrame:
    """Compare each destination's row count with the source log's stats at the copied version.

    Source rows are not read, so the check stays valid under concurrent writes to the source.
    """
    copied_versions = get_latest_versions(destination_history, "copied_version")
    logged_count = parse_object(col("stats"), "numRecords: bigint")["numRecords"]
    joined = copied_versions.join(
        actions.select(*FILE_KEY, "version", "action", logged_count.alias("n_rows"))
    )
    valid_count = when(col("n_rows").between(0, _MAX_LOGGED_ROWS), col("n_rows"))
    file_stats = (
        get_latest_actions(
            joined.filter(col("version") <= col("copied_version")), "n_rows"
        )
        .filter("live")
        .groupBy("pair_id")
        .agg(
            count("*").alias("live_files"),
            count_if(valid_count.isNull()).alias("unknown_files"),
            F.sum(valid_count).alias("logged_rows"),
        )
    )
    actual_counts = destination_rows.groupBy("pair_id").agg(
        count("*").alias("destination_count")
    )
    count_diff = col("destination_count") - col("logged_rows")
    verdict = (
        when(count_diff < 0, "mismatch")
        .when(col("unknown_files") > 0, "unknown")
        .when(count_diff == 0, "match")
        .otherwise("mismatch")
    )
    return (
        copied_versions.table.join(file_stats, "pair_id", "left")
        .join(actual_counts, "pair_id", "left")
        .fillna(0, ["live_files", "unknown_files", "logged_rows", "destination_count"])
        .withColumn("verdict", verdict)
    )


def _is_add() -> Column:
    return col("action") == "add"


def _with_manifest_length(files: DataFrame, manifest: DataFrame) -> DataFrame:
    manifest_lengths = manifest.select(*FILE_KEY, col("length").alias("found_length"))
    return files.join(manifest_lengths, list(FILE_KEY), "left")


def _is_fully_copied() -> Column:
    """Check whether the file is listed with the action's length, or any length if that is null."""
    found_length = col("found_length")
    return found_length.isNotNull() & (coalesce("length", found_length) == found_length)
