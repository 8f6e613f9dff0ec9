"""Plain partitioned Parquet tables that support partition-level updates."""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tableferry.sources.workspace import Folder, empty_table, escape_glob

PARTITION = "part"

_LAYOUT = "_layout.json"
_PENDING = "_pending"
_REPLACED = "_replaced"
_OUTDATED = "outdated"


class PartitionedTable:
    """A table of ``part=N`` partitions, in which any Parquet reader sees exactly the current rows.

    A change is staged, renamed to ``_pending`` once fully written, and then renamed into place.
    If a job is interrupted, the next one completes the pending change. Nothing is deleted: replaced
    partitions move under ``_replaced``, which readers ignore and a lifecycle policy may clean up.

    Requires a single writer at a time and a file system with atomic folder renames.
    ``n_partitions`` only applies at table creation and defaults to the number of cores.
    """

    def __init__(self, spark: SparkSession, path: str, n_partitions: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._n_partitions = n_partitions or spark.sparkContext.defaultParallelism

    def side_table(self, name: str) -> PartitionedTable:
        """Return an auxiliary table hidden in this table's folder, e.g. for rejected rows."""
        folder = self.folder.child("_side_tables").child(name)
        return PartitionedTable(self.spark, folder.path, self._n_partitions)

    def prepare(self, schema: StructType | str, cluster_by: str) -> None:
        """Create the table if it does not exist; otherwise complete any pending change.

        Rows are hash-partitioned by the SQL expressions in ``cluster_by``. Choose expressions that
        co-locate rows updated together but still split the largest key to avoid skew.
        """
        if not self.folder.holds(_LAYOUT):
            if any(not name.startswith(("_", ".")) for name in self.folder.names()):
                raise FileExistsError(
                    f"{self.folder.path} holds files of something else"
                )
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            partition_expr = f"int(pmod(xxhash64({cluster_by}), {self._n_partitions}))"
            layout = {
                "schema": parsed_schema.toNullable().jsonValue(),
                PARTITION: partition_expr,
            }
            self.folder.write_text(_LAYOUT, json.dumps(layout))
        elif self.folder.holds(_PENDING):
            self._complete_pending()

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._partitions()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition names that the rows map to, based on ``cluster_by``."""
        partition_ids = df.selectExpr(self._layout[PARTITION]).distinct().collect()
        return {f"{PARTITION}={partition_id}" for (partition_id,) in partition_ids}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions. The result is only valid until the table changes."""
        if self.folder.holds(_PENDING):
            raise OSError(
                f"{self.folder.path} is being changed; if the job stopped, run it again"
            )
        names = (
            self._partitions()
            if partitions is None
            else self._partitions() & set(partitions)
        )
        if not names:
            return empty_table(self.spark, self._schema)
        paths = [escape_glob(self.folder.child(name).path) for name in sorted(names)]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def append(self, df: DataFrame, once_as: str | None = None) -> None:
        """Append rows, unless the idempotency key ``once_as`` has already been committed."""
        if not (once_as and self.folder.child(_REPLACED).holds(once_as)):
            self._change(set(), self._gathered(df), once_as)

    def replace(
        self, partitions: Collection[str], retained_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``retained_df`` and append ``new_df``.

        The new rows may belong to any partition.
        """
        df = self._placed(retained_df).union(self._gathered(new_df))
        self._change(self._partitions() & set(partitions), df, None)

    @cached_property
    def _layout(self) -> dict:
        return json.loads(self.folder.read_text(_LAYOUT))

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout["schema"])

    def _partitions(self) -> set[str]:
        return set(_list_partitions(self.folder))

    def _placed(self, df: DataFrame) -> DataFrame:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self._schema
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"rows of {df.dtypes} do not fit a table of {expected_types}"
            )
        return df.to(self._schema).withColumn(PARTITION, expr(self._layout[PARTITION]))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split large partitions across tasks."""
        return self._placed(df).hint("rebalance", PARTITION)

    def _change(
        self, outdated_partitions: set[str], df: DataFrame, name: str | None
    ) -> None:
        staging = self.folder.child(_REPLACED).fresh("change")
        df.write.parquet(staging.child("new").path, partitionBy=PARTITION)
        staging.child(_OUTDATED).make()
        change = {
            "name": name or staging.path.rpartition("/")[2],
            _OUTDATED: sorted(outdated_partitions),
        }
        staging.write_text("change.json", json.dumps(change))
        staging.move_to(self.folder.child(_PENDING))
        self._complete_pending()

    def _complete_pending(self) -> None:
        """Commit the pending change. Safe to retry, since completed renames are skipped."""
        pending = self.folder.child(_PENDING)
        change = json.loads(pending.read_text("change.json"))
        archive = pending.child(_OUTDATED)
        to_archive = set(change[_OUTDATED]) - set(archive.names())
        to_publish = set(_list_partitions(pending.child("new")))
        retained = self._partitions() - to_archive
        for partition in sorted(to_archive | to_publish):
            target = self.folder.child(partition)
            staged = pending.child("new").child(partition)
            if partition in to_archive:
                target.move_to(archive.child(partition))
            if partition in retained:
                for name in staged.names():
                    staged.child(name).move_to(target.child(name))
            elif partition in to_publish:
                staged.move_to(target)
        self.folder.child(_REPLACED).make()
        pending.move_to(self.folder.child(_REPLACED).child(change["name"]))


def _list_partitions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(f"{PARTITION}=")]
