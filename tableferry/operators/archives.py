"""Integrity and coverage checks for whole-file archives (``location, mtime, content``)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    md5,
    octet_length,
    pandas_udf,
    sha2,
)
from pyspark.sql.types import LongType

from tableferry.functions.paths import join_path, parent_folder
from tableferry.operators.lookup import Lookup
from tableferry.operators.manifests import FILE_KEY
from tableferry.operators.sides import SIDES, join_sides, split_sides
from tableferry.operators.specs import (
    Accounts,
    complete_specs,
    join_files_to_roots,
    unpivot_roots,
)
from tableferry.sources.workspace import materialize


def verify_contents(routes: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare files present under both roots of a route and find the first mismatched byte.

    Files are hashed during the scan, so only digests are shuffled. Contents are joined only for
    files whose SHA-256 differs, once per file pair regardless of how many specs cover it.
    """
    digests = archive.select(
        "location", md5("content").alias("md5"), sha2("content", 256).alias("sha")
    )
    covered_files = materialize(
        join_files_to_roots(digests, Lookup(unpivot_roots(routes), "root")).drop("root")
    )
    file_pairs = join_sides(*split_sides(covered_files), FILE_KEY, "inner").withColumn(
        "identical", col("source_sha") == col("destination_sha")
    )

    location_cols = [f"{side}_location" for side in SIDES]
    mismatched = materialize(
        file_pairs.where(~col("identical")).select(*location_cols).distinct()
    )
    contents = [
        archive.select(col("location").alias(location_col), "content").join(
            mismatched, location_col
        )
        for location_col in location_cols
    ]
    offset = pandas_udf(_first_mismatch_offsets, LongType())(
        "source_content", "destination_content"
    )
    offsets = join_sides(
        contents[0], contents[1].hint("merge"), location_cols, "inner"
    ).select(*location_cols, offset.alias("first_difference"))
    return file_pairs.join(offsets, location_cols, "left").select(
        *FILE_KEY, "source_md5", "destination_md5", "identical", "first_difference"
    )


def _first_mismatch_offsets(sources: pd.Series, destinations: pd.Series) -> pd.Series:
    def find_first_mismatch(source: bytes, destination: bytes) -> int:
        min_length = min(len(source), len(destination))
        mismatches = np.frombuffer(source, np.uint8, min_length) != np.frombuffer(
            destination, np.uint8, min_length
        )
        return int(mismatches.argmax()) if mismatches.any() else min_length

    return pd.Series(map(find_first_mismatch, sources, destinations), dtype="int64")


def find_uncovered_folders(
    specs: DataFrame, archive: DataFrame, accounts: Accounts = Accounts()
) -> DataFrame:
    """Aggregate by folder the files in the specs' source containers that no accepted spec covers."""
    completed_specs = complete_specs(specs, accounts)
    containers = completed_specs.select(
        join_path("src_account", "src_container").alias("root"),
        lit(False).alias("covers"),
    )
    accepted_roots = unpivot_roots(completed_specs.where("accepted")).select(
        "root", lit(True)
    )
    files = archive.select("location", "mtime", octet_length("content").alias("length"))
    return (
        join_files_to_roots(
            files, Lookup(containers.union(accepted_roots).distinct(), "root")
        )
        .groupBy(*files.columns)
        .agg(bool_or("covers").alias("covered"))
        .where(~col("covered"))
        .groupBy(parent_folder(col("location")).alias("folder"))
        .agg(
            count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.max("mtime").alias("newest_mtime"),
        )
    )
