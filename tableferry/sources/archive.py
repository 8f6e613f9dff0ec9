"""Archive tables, which store one file per row as ``location, mtime, content``."""

from datetime import datetime

from pyspark.sql import DataFrame

from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import repartition_across_cores, run_for_each_row
from tableferry.sources.workspace import run_folder


def unpack(archive_df: DataFrame, store: FileStore, keep_times: bool = True) -> None:
    """Extract an archive into an empty store. ``keep_times`` requires a local or mounted store."""

    def restore_file(location: str, mtime: datetime, content: bytes) -> None:
        store.write(location, [content])
        if keep_times:
            store.set_mtime(location, mtime)

    files_df = archive_df.select("location", "mtime", "content")
    run_for_each_row(
        repartition_across_cores(files_df, "location"), restore_file, store.threads
    )


def create_sandbox_store(archive_df: DataFrame, keep_times: bool = True) -> FileStore:
    """Extract an archive into a new store in the scratch directory, for trial migrations."""
    store = FileStore(run_folder(archive_df.sparkSession, "store").uri())
    unpack(archive_df, store, keep_times)
    return store
