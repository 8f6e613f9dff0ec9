"""Comparison of the table schemas declared in commit logs."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    map_from_arrays,
    map_zip_with,
    max_by,
    sha2,
    when,
)

from tableferry.functions.aggregates import max_if
from tableferry.operators.sides import SIDES
from tableferry.operators.specs import unpivot_roots
from tableferry.sources.workspace import materialize

_FLAT_FIELDS = "array<struct<path: string, type: string, nullable: boolean>>"


def get_latest_schemas(schema_texts: DataFrame) -> DataFrame:
    """Return each table's latest valid schema, flattened, as ``root, fields``.

    The same few schemas recur many times, so each distinct schema string is parsed only once.
    """

    def flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fields = batch["schema_text"].map(flatten_schema)
            yield pd.DataFrame({"digest": batch["digest"], "fields": fields}).dropna()

    schemas = materialize(
        schema_texts.groupBy(col("table_root").alias("root"), "schema_text")
        .agg(F.max(F.struct("version", "line")).alias("place"))
        .withColumn("digest", sha2("schema_text", 256))
    )
    deduped = schemas.select("digest", "schema_text").distinct()
    return (
        schemas.join(
            deduped.mapInPandas(
                flatten_batches, f"digest string, fields {_FLAT_FIELDS}"
            ),
            "digest",
        )
        .groupBy("root")
        .agg(max_by("fields", "place").alias("fields"))
    )


def diff_schema_fields(pairs: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return fields that are missing on one side of a pair or differ in type or nullability.

    ``pairs`` needs the roots from ``specs.complete_specs``. Pairs missing a schema are skipped.
    """
    mismatched_pairs = (
        unpivot_roots(pairs)
        .join(schemas, "root")
        .groupBy("pair_id")
        .agg(*[max_if(col("side") == side, "fields").alias(side) for side in SIDES])
        .where(col("source") != col("destination"))
    )
    fields_by_path = map_zip_with(
        *[map_from_arrays(f"{side}.path", side) for side in SIDES],
        lambda _, before, after: F.struct(before.alias("before"), after.alias("after")),
    )
    before = col("field.before")
    after = col("field.after")
    change = (
        when(after.isNull(), "source_only")
        .when(before.isNull(), "destination_only")
        .when(before["type"] != after["type"], "type")
        .when(~before["nullable"].eqNullSafe(after["nullable"]), "nullability")
    )
    return (
        mismatched_pairs.select(
            "pair_id", explode(fields_by_path).alias("field_path", "field")
        )
        .select(
            "pair_id",
            "field_path",
            change.alias("change"),
            before["type"].alias("source_type"),
            after["type"].alias("destination_type"),
        )
        .where(isnotnull("change"))
    )


def flatten_schema(text: str) -> list[tuple] | None:
    """Flatten a JSON schema to ``(path, type, nullable)`` tuples, or return None if malformed.

    Recurses into structs but not arrays or maps. Keeps the first field for a duplicate path.
    """
    fields: dict[str, tuple] = {}
    try:
        for field in _flatten_fields(json.loads(text), ""):
            fields.setdefault(field[0], field)
    except (ValueError, RecursionError):
        return None
    return list(fields.values())


def _flatten_fields(struct: object, prefix: str) -> Iterator[tuple]:
    match struct:
        case {"type": "struct", "fields": list(fields)}:
            pass
        case _:
            raise ValueError("not a struct")
    for field in fields:
        match field:
            case {"name": str(name), "type": str(data_type) | {"type": str(data_type)}}:
                nullable = field.get("nullable")
                yield prefix + name, data_type, (
                    nullable if isinstance(nullable, bool) else None
                )
                if data_type == "struct" and isinstance(field["type"], dict):
                    yield from _flatten_fields(field["type"], f"{prefix}{name}.")
            case _:
                raise ValueError("not a field")
