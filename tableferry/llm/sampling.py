"""Deterministic, bounded-size sampling for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number, shiftrightunsigned, xxhash64

from tableferry.operators.lookup import Lookup

_OVERSAMPLING_FACTOR = 2


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by row hash.

    The scan prefilters to about twice that many rows, which bounds the input of downstream tasks.
    """
    candidates = df.filter(
        _uniform_hash(df) * df.count() < _OVERSAMPLING_FACTOR * max_rows
    )
    return candidates.distinct().orderBy(_uniform_hash(df)).limit(max_rows)


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample like ``bounded_sample``, splitting ``max_rows`` equally across non-null labels."""
    class_counts = Lookup(
        df.dropna(subset=label_col).groupBy(label_col).agg(count("*").alias("_n")),
        label_col,
    )
    if class_counts.n_rows > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot cover {class_counts.n_rows} labels"
        )
    rows_per_class = max_rows // max(class_counts.n_rows, 1)
    return (
        class_counts.join(df)
        .filter(_uniform_hash(df) * col("_n") < _OVERSAMPLING_FACTOR * rows_per_class)
        .distinct()
        .withColumn(
            "_n",
            row_number().over(Window.partitionBy(label_col).orderBy(_uniform_hash(df))),
        )
        .filter(col("_n") <= rows_per_class)
        .drop("_n")
    )


def _uniform_hash(df: DataFrame) -> Column:
    """Hash each row to a uniform value in [0, 1). Identical rows get the same value."""
    return shiftrightunsigned(xxhash64(*df.columns), 11) / float(1 << 53)
