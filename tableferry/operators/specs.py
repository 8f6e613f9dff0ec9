"""Transfer specs, which define what to copy and validate, and their defaults."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    format_string,
    lit,
    nullif,
    rtrim,
    translate,
    when,
)

from tableferry.functions.paths import ancestors, join_path, relative_to
from tableferry.operators.lookup import Lookup
from tableferry.sources.inventory import SPEC_SCHEMA

# Format strings for table URIs (for reading), folder URLs (for copying) and log name prefixes.
TABLE_URI = "abfss://%s@%s.dfs.core.windows.net/%s"
FOLDER_URL = "https://%s.blob.core.windows.net/%s/%s"
LOG_PREFIX = "logs-%s-%s"


@dataclass(frozen=True)
class Accounts:
    """Default storage accounts for specs that do not set their own."""

    source: str = "srcstorageaccount"
    destination: str = "dststorageaccount"


@dataclass(frozen=True)
class TransferSpec:
    """One folder to copy or validate.

    ``dst_path`` defaults to the source path. If ``dst_container`` is unset, validation uses the
    source container and copying is rejected. Row counts are grouped by ``group_column``, which
    defaults to ``date``.
    """

    src_container: str
    src_path: str
    dst_container: str | None = None
    dst_path: str | None = None
    src_account: str | None = None
    dst_account: str | None = None
    group_column: str | None = None
    wave_id: int = 1


def create_specs_df(spark: SparkSession, specs: Iterable[TransferSpec]) -> DataFrame:
    """Create a DataFrame from manually defined specs, numbering ``pair_id`` from 1."""
    rows = [
        {"pair_id": pair_id, **asdict(spec)}
        for pair_id, spec in enumerate(specs, start=1)
    ]
    return spark.createDataFrame(rows, SPEC_SCHEMA)


def complete_specs(specs: DataFrame, accounts: Accounts = Accounts()) -> DataFrame:
    """Fill in the defaults and add ``accepted``, ``source_root`` and ``destination_root``.

    A spec is accepted for copying if it sets its destination container and none of its accounts,
    containers or paths is empty. A root is ``account/container/path`` without trailing slashes.
    """
    with_defaults = specs.withColumns(
        {
            "src_account": _or_default("src_account", accounts.source),
            "dst_account": _or_default("dst_account", accounts.destination),
            "dst_path": coalesce("dst_path", "src_path"),
        }
    )
    required_fields = *_address_fields("src"), *_address_fields("dst")
    all_non_empty = " AND ".join(
        f"coalesce({field}, '') != ''" for field in required_fields
    )
    return with_defaults.withColumns(
        {
            "accepted": expr(all_non_empty),
            "dst_container": coalesce("dst_container", "src_container"),
        }
    ).withColumns(
        {"source_root": _root_path("src"), "destination_root": _root_path("dst")}
    )


def accepted_routes(specs: DataFrame, accounts: Accounts = Accounts()) -> DataFrame:
    """Return specs accepted for copying as ``pair_id, wave_id, source_root, destination_root``."""
    accepted = complete_specs(specs, accounts).filter("accepted")
    return accepted.select("pair_id", "wave_id", "source_root", "destination_root")


def unpivot_roots(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each route into two rows of ``pair_id, side, root`` plus ``extra_columns``."""
    stack_expr = "stack(2, 'source', source_root, 'destination', destination_root) AS (side, root)"
    return routes.selectExpr("pair_id", stack_expr, *extra_columns)


def join_files_to_roots(files: DataFrame, roots: Lookup) -> DataFrame:
    """Join each file to the lookup rows whose ``root`` is an ancestor of its ``location``.

    Adds ``rel_path``. A file has only one ancestor per path segment, which allows an equi-join.
    """
    candidates = files.withColumn("root", explode(ancestors(col("location"))))
    rel_path = relative_to(col("location"), col("root"))
    return roots.join(candidates).withColumn("rel_path", rel_path)


def resolve_addresses(specs: DataFrame, accounts: Accounts = Accounts()) -> DataFrame:
    """Return each spec's table URIs and, if it is accepted, its copy URLs and log prefix."""
    accepted = col("accepted")

    def build_table_uri(side: str) -> Column:
        account, container, path = _address_fields(side)
        return format_string(TABLE_URI, container, account, path)

    return complete_specs(specs, accounts).select(
        "pair_id",
        build_table_uri("src").alias("source_uri"),
        build_table_uri("dst").alias("destination_uri"),
        accepted,
        when(accepted, format_string(FOLDER_URL, *_address_fields("src"))).alias(
            "source_url"
        ),
        when(accepted, format_string(f"{FOLDER_URL}/", *_address_fields("dst"))).alias(
            "destination_url"
        ),
        when(accepted, log_prefix()).alias("log_prefix"),
    )


def log_prefix() -> Column:
    """Return the file name prefix of a spec's run logs."""
    return format_string(LOG_PREFIX, "src_container", translate("src_path", "/", "_"))


def _address_fields(side: str) -> tuple[str, str, str]:
    return f"{side}_account", f"{side}_container", f"{side}_path"


def _or_default(column: str, default: str) -> Column:
    return coalesce(nullif(col(column), lit("")), lit(default))


def _root_path(side: str) -> Column:
    return rtrim(join_path(*_address_fields(side)), lit("/"))
