"""Compute grouped row counts for many stored tables, isolating failures per table.

The ``count_`` functions return ``COUNT_SCHEMA`` rows, which ``counts_per_pair`` aggregates.
``usable`` is false if the grouping is invalid for the table, ``found`` is true if a grouping column
was present, and read failures produce a row with an ``error``.
"""

import json
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    equal_null,
    exists,
    explode,
    expr,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    StructType,
    TimestampType,
)

from tableferry.functions.aggregates import sum_if
from tableferry.functions.paths import is_hidden, parent_folder, percent_decode
from tableferry.functions.text import lower_name
from tableferry.operators.sides import SIDES
from tableferry.session import run_concurrently
from tableferry.sources.file_columns import ColumnReader
from tableferry.sources.file_store import FileStore
from tableferry.sources.file_tasks import compute_task_count
from tableferry.sources.listing import Listing
from tableferry.sources.workspace import (
    checkpoint,
    empty_table,
    escape_glob,
    run_folder,
)

COUNT_SCHEMA = (
    "root string, grouping string, group_key string, n_rows bigint, usable boolean, found boolean, "
    "error string"
)
# Column names and types. Each type is a type name or JSON string, as in Spark's JSON schema format.
FIELDS_SCHEMA = "array<struct<name: string, type: string>>"

_IDENTIFIER_PATTERN = r"\A[\p{L}_][\p{L}\p{N}_]*\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BRANCHES_PER_JOB = 64


def is_referenced_in_grouping(name: Column) -> Column:
    """Check whether the row's ``grouping`` contains ``name`` as a whole word, ignoring case."""
    escaped_name = regexp_replace(lower_name(name), r"[\p{Punct}]", r"\\$0")
    return regexp_like(
        lower_name(col("grouping")), format_string(r"(?<!\w)%s(?!\w)", escaped_name)
    )


def values_by_name(entries: Column, names: Column) -> Column:
    """Look up the last matching value for each name, ignoring case. Empty strings become null."""

    def lookup_value(name: Column) -> Column:
        matches = F.filter(
            entries, lambda entry: lower_name(entry["key"]) == lower_name(name)
        )
        return nullif(try_element_at(matches, lit(-1))["value"], lit(""))

    return transform(names, lookup_value)


def count_groups(reader: ColumnReader, files_df: DataFrame) -> DataFrame:
    """Count the rows in the listed files, grouped by each file's SQL ``expression``.

    Besides the columns the reader requires, ``files_df`` has ``root``, ``grouping``, the
    expression's ``inputs`` as ``FIELDS_SCHEMA``, and ``constants``: the string values of inputs not
    stored in the file. Tables with the same query shape (expression and inputs) share a branch of
    the plan, so plan size scales with the number of distinct expressions rather than tables.
    """
    shape = sha2(to_json(struct("expression", "inputs")), 256)
    files_df, spark = (
        checkpoint(files_df.withColumn("shape", shape)),
        files_df.sparkSession,
    )
    size_aggs = count("*").alias("n_files"), F.sum(greatest("length", lit(0.0))).alias(
        "n_bytes"
    )

    def build_branch(shapes: list[Row], input_schema: StructType | None) -> DataFrame:
        branch_files_df = files_df.filter(
            col("shape").isin([shape.shape for shape in shapes])
        )
        columns = (
            col("columns")
            if input_schema
            else lit([]).cast("array<string>").alias("columns")
        )
        rows_df = reader.read(
            branch_files_df.select(
                "root", "grouping", "constants", "location", "length", columns
            ),
            [field.dataType for field in input_schema or ()],
            compute_task_count(
                spark, sum(s.n_files for s in shapes), sum(s.n_bytes for s in shapes)
            ),
        )
        return _with_group_key(rows_df, input_schema, shapes[0].expression)

    branches, invalid_shapes = [], []
    for shape in (
        files_df.groupBy("shape", "expression", "inputs").agg(*size_aggs).collect()
    ):
        if (input_schema := _resolve_input_schema(spark, shape)) is None:
            invalid_shapes.append(shape)
        else:
            branches.append(build_branch([shape], input_schema))
    if invalid_shapes:
        branches.append(build_branch(invalid_shapes, None))
    while len(branches) > _BRANCHES_PER_JOB:
        partial_counts_df = _sum_counts(
            reduce(DataFrame.union, branches[:_BRANCHES_PER_JOB])
        )
        branches = [*branches[_BRANCHES_PER_JOB:], checkpoint(partial_counts_df)]
    return _sum_counts(
        reduce(DataFrame.union, branches, empty_table(spark, COUNT_SCHEMA))
    )


def count_by_file(
    reader: ColumnReader, listing: Listing, tables_df: DataFrame, infer_partitions: bool
) -> DataFrame:
    """Count rows for each ``root, grouping`` in ``tables_df`` by reading all listed data files.

    Data files are non-hidden files with the format's extension. A column missing from a file is
    null or, with ``infer_partitions``, taken from a ``name=value`` partition directory. Columns are
    compared as strings, while expressions use the column types from the file footers.
    """
    rel_path = col("rel_path")
    grouping = col("grouping")
    files_df = (
        listing.files.filter(
            rel_path.endswith(f".{reader.file_format}") & ~is_hidden(rel_path)
        )
        .join(tables_df, "root")
        .withColumn(
            "folders",
            _parse_partition_values(rel_path if infer_partitions else lit("")),
        )
    )
    is_expression = (~grouping.rlike(_IDENTIFIER_PATTERN)).eqNullSafe(True)
    read_specs_df = files_df.filter(~is_expression).withColumns(
        {
            "inputs": expr("array(struct('value' AS name, 'string' AS type))"),
            "columns": array(grouping),
            "expression": lit("value"),
        }
    )
    if not tables_df.filter(is_expression).isEmpty():
        expression_files_df = _with_input_columns(
            files_df.filter(is_expression), reader, listing.tasks
        )
        read_specs_df = read_specs_df.unionByName(
            expression_files_df.withColumns(
                {"columns": col("inputs.name"), "expression": grouping}
            )
        )
    constants = values_by_name(col("folders"), col("columns"))
    return count_groups(
        reader, read_specs_df.withColumn("constants", constants).drop("folders")
    )


def count_by_table(
    store: FileStore, tables_df: DataFrame, table_format: str
) -> DataFrame:
    """Count each table's rows using a Spark data source, such as the ``delta`` connector.

    A connector loads one table at a time, so this starts one Spark job per table. The grouping may
    be any SQL expression.
    """
    spark = tables_df.sparkSession
    output_dir = run_folder(spark, "table-counts")

    def count_table(table: Row) -> str:
        group_key = expr(table.grouping or "NULL").cast("string").alias("group_key")
        try:
            rows_df = spark.read.format(table_format).load(
                escape_glob(store.uri(table.root))
            )
            return write_counts(
                table, rows_df.groupBy(group_key).agg(count("*").alias("n_rows")), None
            )
        except (PySparkException, Py4JJavaError) as error:
            placeholder_df = spark.createDataFrame(
                [(None, None)], "group_key string, n_rows bigint"
            )
            return write_counts(
                table, placeholder_df, " ".join(str(error).splitlines()[:2])
            )

    def write_counts(table: Row, counts_df: DataFrame, error: str | None) -> str:
        constants = {"root": table.root, "grouping": table.grouping, "error": error}
        path = output_dir.fresh("table").path
        columns = {name: lit(value).cast("string") for name, value in constants.items()}
        counts_df.withColumns(
            columns | {"usable": lit(True), "found": lit(True)}
        ).write.parquet(path)
        return escape_glob(path)

    paths = run_concurrently(spark, count_table, tables_df.toLocalIterator())
    return spark.read.schema(COUNT_SCHEMA).parquet(*paths)


def counts_per_pair(sides_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Sum each side's counts by pair and group; ``sides_df`` has ``pair_id, side, root, grouping``."""
    return (
        counts_df.withColumnRenamed("grouping", "counted_by")
        .join(sides_df, "root")
        .filter(equal_null("grouping", "counted_by"))
        .groupBy("pair_id", "grouping", "group_key")
        .agg(
            *[
                sum_if(col("side") == side, "n_rows").alias(f"{side}_count")
                for side in SIDES
            ],
            *_status_aggregates(),
        )
    )


def _status_aggregates() -> list[Column]:
    return [
        bool_and("usable").alias("usable"),
        bool_or("found").alias("found"),
        F.min("error").alias("error"),
    ]


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    n_rows = F.sum("n_rows").alias("n_rows")
    return counts_df.groupBy("root", "grouping", "group_key").agg(
        n_rows, *_status_aggregates()
    )


def _resolve_input_schema(spark: SparkSession, shape: Row) -> StructType | None:
    """Return the input schema if the expression resolves to one value per row, otherwise None."""
    try:
        fields = [
            {
                "name": name,
                "type": (
                    json.loads(data_type) if data_type.startswith("{") else data_type
                ),
            }
            for name, data_type in shape.inputs or ()
        ]
        input_schema = StructType.fromJson({"fields": fields})
        # A filter rejects aggregates, window functions and generators. The two dummy columns make
        # star expansion fail as well.
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in input_schema
        ]
        probe_df = spark.sql("SELECT 0 AS ` `, 0 AS `  `").select("*", *null_columns)
        probe_df.filter(isnull(expr(shape.expression)))
    except (AnalysisException, ValueError):
        return None
    return input_schema


def _with_group_key(
    rows_df: DataFrame, input_schema: StructType | None, expression: str
) -> DataFrame:
    """Add ``group_key`` by evaluating the expression with only its named inputs in scope."""
    found = (col("n_found") > 0) | exists("constants", isnotnull).eqNullSafe(True)
    metadata = struct(
        "root", "grouping", "n_rows", found.alias("found"), "error"
    ).alias("_about")
    input_columns = [
        coalesce(f"value_{i}", _get_constant(i, field.dataType)).alias(field.name)
        for i, field in enumerate(input_schema or ())
    ]
    usable = input_schema is not None
    key = expr(expression if usable else "NULL").alias("key")
    keyed_df = rows_df.select(metadata, *input_columns).select("_about.*", key)
    return keyed_df.select(
        *(
            "root",
            "grouping",
            _key_to_string(keyed_df.schema["key"].dataType).alias("group_key"),
        ),
        *("n_rows", lit(usable).alias("usable"), "found", "error"),
    )


def _get_constant(index: int, data_type: DataType) -> Column:
    return (
        get("constants", index).try_cast(data_type)
        if isinstance(data_type, AtomicType)
        else lit(None)
    )


def _key_to_string(data_type: DataType) -> Column:
    """Convert ``key`` to a canonical string, so strings match exactly when the keys are equal."""
    key = col("key")
    if isinstance(data_type, TimestampType):
        return date_format(key, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    if isinstance(data_type, (FloatType, DoubleType)):
        key = when(key == 0, F.abs(key)).otherwise(key)
    return (F.hex(key) if isinstance(data_type, BinaryType) else key).cast("string")


def _parse_partition_values(rel_path: Column) -> Column:
    """Parse a path's Hive-style ``name=value`` partition directories into ``key, value`` structs."""

    def parse_segment(segment: Column) -> Column:
        key, value = (percent_decode(split(segment, "=", 2)[i]) for i in range(2))
        return struct(
            key.alias("key"), nullif(value, lit(_HIVE_DEFAULT_PARTITION)).alias("value")
        )

    segments = split(parent_folder(rel_path), "/")
    return transform(
        F.filter(segments, lambda segment: segment.contains("=")), parse_segment
    )


def _with_input_columns(
    files_df: DataFrame, reader: ColumnReader, n_tasks: int
) -> DataFrame:
    """Add ``inputs``: the columns of the table's merged schema that ``grouping`` references."""
    partition_fields_df = files_df.select("root", explode("folders.key"), lit(None))
    merged_field = struct(
        F.min("name").alias("name"),
        coalesce(F.min("type"), lit("string")).alias("type"),
    )
    table_fields_df = (
        reader.fields(files_df, n_tasks)
        .union(partition_fields_df)
        .groupBy("root", lower_name(col("name")))
        .agg(merged_field.alias("field"))
        .groupBy("root")
        .agg(sort_array(collect_list("field")).alias("inputs"))
    )
    referenced_fields = F.filter(
        "inputs", lambda field: is_referenced_in_grouping(field["name"])
    )
    return files_df.join(table_fields_df, "root", "left").withColumn(
        "inputs", referenced_fields
    )
