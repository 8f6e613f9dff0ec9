"""Built-in reports and sandboxed job runs over a migration inventory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame;
``data_dir`` contains the tables described in ``sources.inventory``. The inventory is read-only.
Jobs that modify storage run against a copy in the scratch folder.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tableferry.queries import (
    files,
    folders,
    histories,
    loads,
    rows,
    runs,
    snapshots,
    specs,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (
        folders,
        snapshots,
        validation,
        specs,
        histories,
        rows,
        files,
        loads,
        runs,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_statement(name: str) -> str | None:
    """Return the reference DuckDB SQL used to test a query, or None if it has no SQL equivalent."""
    file = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return file.read_text(encoding="utf-8") if file.is_file() else None
