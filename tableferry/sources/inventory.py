"""Migration inventory: a folder of Parquet tables describing the source and destination."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from tableferry.sources.workspace import Folder, escape_glob

SPEC_SCHEMA = (
    "pair_id bigint, wave_id bigint, src_container string, dst_container string, "
    "src_path string, dst_path string, src_account string, dst_account string, "
    "group_column string"
)
ROW_SCHEMA = (
    "pair_id bigint, record_id bigint, date date, market string, status string, quantity int, "
    "amount decimal(18,2), note string, updated_at timestamp_ntz"
)
HISTORY_SCHEMA = (
    "pair_id bigint, version bigint, commit_time timestamp_ntz, operation string, "
    "operation_parameters map<string,string>, operation_metrics map<string,string>, "
    "read_version bigint, isolation_level string, is_blind_append boolean, "
    "user_metadata string, engine_info string"
)
MANIFEST_SCHEMA = "pair_id bigint, rel_path string, length bigint, mtime timestamp_ntz, content_md5 string"
ACTION_SCHEMA = "pair_id bigint, version bigint, action string, rel_path string, length bigint, stats string"
ATTEMPT_SCHEMA = (
    "attempt_id bigint, run_id bigint, pair_id bigint, rel_path string, length bigint, "
    "tier string, concurrency int, status string, error_code int, started_at timestamp_ntz, "
    "finished_at timestamp_ntz"
)
RUN_LOG_SCHEMA = "log_name string, content string"
ARCHIVE_SCHEMA = "location string, mtime timestamp_ntz, content binary"

SCHEMAS = {
    "transfer_specs": SPEC_SCHEMA,
    "folder_specs": SPEC_SCHEMA,
    "source_rows": ROW_SCHEMA,
    "destination_rows": ROW_SCHEMA,
    "source_history": HISTORY_SCHEMA,
    "destination_history": HISTORY_SCHEMA,
    "source_manifest": MANIFEST_SCHEMA,
    "destination_manifest": MANIFEST_SCHEMA,
    "file_actions": ACTION_SCHEMA,
    "copy_attempts": ATTEMPT_SCHEMA,
    "run_logs": RUN_LOG_SCHEMA,
    "stored_files": ARCHIVE_SCHEMA,
    "snapshot_specs": SPEC_SCHEMA.replace("group_column", "group_by"),
    "snapshot_files": ARCHIVE_SCHEMA,
}


def read_specs(spark: SparkSession, path: str) -> DataFrame:
    """Read specs from Parquet, or from JSON Lines if the path ends in .json or .jsonl.

    Optional columns may be omitted. Raises ``ValueError`` if any ``pair_id`` is null or duplicated.
    """
    file_format = "json" if path.endswith((".json", ".jsonl")) else "parquet"
    specs = spark.read.load(
        escape_glob(path), file_format, SPEC_SCHEMA, mode="FAILFAST"
    )
    n_specs, n_ids = specs.agg(count("*"), count_distinct("pair_id")).first()
    if n_specs != n_ids:
        raise ValueError(f"every spec in {path} needs a pair_id of its own")
    return specs


@dataclass(frozen=True)
class Inventory:
    """Reads ``NAME.parquet``, a file or a folder of files, with the table's declared schema."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self.path(name))
        )

    def sides(self, kind: str) -> tuple[DataFrame, DataFrame]:
        """Return the source and destination tables for ``kind``: rows, history or manifest."""
        return self.table(f"source_{kind}"), self.table(f"destination_{kind}")

    def write(self, **tables: DataFrame) -> None:
        """Write tables with only their declared columns. The tables must not already exist."""
        projected_tables = {
            f"{name}.parquet": table.select(*StructType.fromDDL(SCHEMAS[name]).names)
            for name, table in tables.items()
        }
        Folder(self.spark, self.data_dir).write_tables(**projected_tables)

    def stream(self, name: str, batch_bytes: int = 256 << 30) -> DataFrame:
        """Read the table as a stream that picks up new files in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxBytesPerTrigger=batch_bytes
        )
        # The file stream source requires a literal path to be a folder, but a glob can match a file.
        return reader.parquet(
            f"{escape_glob(self.data_dir.rstrip('/'))}/{{{name}.parquet}}"
        )
