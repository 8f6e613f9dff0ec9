"""Jobs that build manifest and inventory tables from the stored folders, as input for reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tableferry.functions.times import floor_to_second
from tableferry.operators.sides import SIDES, split_sides
from tableferry.operators.specs import (
    Accounts,
    accepted_routes,
    complete_specs,
    unpivot_roots,
)
from tableferry.sources import commit_log
from tableferry.sources.file_store import FileStore
from tableferry.sources.inventory import Inventory
from tableferry.sources.listing import list_files
from tableferry.sources.workspace import (
    materialize_and_measure,
    run_folder,
    temporary_intermediates,
)


def write_manifest(
    specs: DataFrame,
    store: FileStore,
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
) -> DataFrame:
    """List both sides of every accepted spec: ``pair_id, side, rel_path, length, mtime``.

    Timestamps are truncated to whole seconds, as many stores have no finer precision.
    """
    folder = run_folder(specs.sparkSession, "manifest", output_dir)
    roots = unpivot_roots(accepted_routes(specs, accounts))
    with temporary_intermediates(folder.spark):
        files = list_files(store, roots).complete().files.join(roots, "root")
        mtime = floor_to_second(col("mtime")).alias("mtime")
        manifest = files.select("pair_id", "side", "rel_path", "length", mtime)
        return folder.write_table("manifest", manifest)


def write_inventory(
    specs: DataFrame,
    store: FileStore,
    *,
    accounts: Accounts = Accounts(),
    output_dir: str | None = None,
) -> Inventory:
    """Write all specs, plus the manifests, histories and file actions of the accepted specs.

    These tables cover all queries on specs, files and histories. Only listings and commit
    files are read, so the cost does not depend on the size of the data.
    """
    spark = specs.sparkSession
    inventory = Inventory(spark, run_folder(spark, "inventory", output_dir).path)
    with temporary_intermediates(spark):
        inventory.write(**_build_inventory_tables(specs, store, accounts))
    return inventory


def _build_inventory_tables(
    specs: DataFrame, store: FileStore, accounts: Accounts
) -> dict[str, DataFrame]:
    roots = unpivot_roots(accepted_routes(specs, accounts))
    listing = list_files(store, roots).complete()
    commits, metrics = materialize_and_measure(
        commit_log.read_commits(store, listing), error=F.min("error")
    )
    if metrics["error"]:
        raise OSError(f"a commit file could not be read: {metrics['error']}")

    files = listing.finished_files().withColumn("content_md5", lit(None).cast("string"))
    actions = commit_log.read_file_actions(store, listing)
    source_actions, _ = split_sides(actions.join(roots, "root"))
    resolved_accounts = complete_specs(specs, accounts).select(
        "pair_id", "src_account", "dst_account"
    )
    tables = {
        "transfer_specs": specs.drop("src_account", "dst_account").join(
            resolved_accounts, "pair_id"
        ),
        "file_actions": source_actions,
    }
    for kind, df in (("manifest", files), ("history", commits)):
        tables |= zip(
            (f"{side}_{kind}" for side in SIDES), split_sides(df.join(roots, "root"))
        )
    return tables
