"""Read a corpus stored as a directory of Parquet tables.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (0 or 1), for a subset of the documents
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.lookup import Lookup
from tableferry.sources.workspace import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))


def with_corpus_flags(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag all documents as ``is_raw`` and those labelled ``quality = 1`` as ``is_trusted``."""
    trusted = (
        labels.filter("quality = 1")
        .selectExpr("doc_id", "true AS is_trusted")
        .distinct()
    )
    return Lookup(trusted, "doc_id").join(
        docs.selectExpr("doc_id", "text", "true AS is_raw"), "left"
    )
