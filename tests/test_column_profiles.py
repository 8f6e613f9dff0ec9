"""Tests for column profiles: boundary values of each data type and shuffle row width."""

import re

import pytest

from tableferry.operators.columns import compare_profiles
from tableferry.sources.inventory import ROW_SCHEMA
from tests.support.tables import assert_same_rows, settings

# Three values per type in ascending order, formatted as they appear in a profile.
ASCENDING_VALUES_BY_TYPE = {
    "tinyint": ("-128", "9", "127"),
    "bigint": ("-9223372036854775808", "9223372036854775806", "9223372036854775807"),
    "decimal(18,0)": (
        "-999999999999999999",
        "999999999999999998",
        "999999999999999999",
    ),
    "decimal(18,2)": (
        "-9999999999999999.99",
        "9999999999999999.98",
        "9999999999999999.99",
    ),
    "decimal(18,18)": (
        "-0.999999999999999999",
        "0.999999999999999998",
        "0.999999999999999999",
    ),
    "decimal(5,2)": ("0.00", "9.00", "10.50"),
    "decimal(19,0)": ("-9999999999999999999", "0", "9999999999999999999"),
    "date": ("0001-01-01", "1969-12-31", "9999-12-31"),
    "timestamp_ntz": (
        "0001-01-01 00:00:00.000001",
        "+294000-12-31 23:59:59.999998",
        "+294000-12-31 23:59:59.999999",
    ),
    "timestamp": tuple(f"2024-01-01 00:00:00.00000{n}" for n in range(3)),
    "double": ("-Infinity", "0.5", "NaN"),
    "string": ("", "10", "9"),
}


def create_typed_df(spark, data_types, rows):
    """Create a DataFrame with ``pair_id`` and one ``cN`` column per type, cast from strings."""
    column_types = {f"c{n}": data_type for n, data_type in enumerate(data_types)}
    schema = ", ".join(["pair_id bigint", *[f"{name} string" for name in column_types]])
    casts = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]
    return spark.createDataFrame(rows, schema).selectExpr("pair_id", *casts)


def test_numeric_and_temporal_columns_share_one_grouping_key(spark, capsys):
    df = spark.createDataFrame([], ROW_SCHEMA)
    compare_profiles(df, df).explain()
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out
    )
    assert sorted(len(columns.split(", ")) for columns in shuffle_keys) == [2, 4]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_preserves_order_and_format_of_boundary_values(spark, ansi):
    min_row, mid_row, max_row = (
        (1, *row) for row in zip(*ASCENDING_VALUES_BY_TYPE.values())
    )
    null_row = (1, *[None] * len(ASCENDING_VALUES_BY_TYPE))
    expected = [
        (1, f"c{n}", 2, 0, 3, 1, min_value, mid_value, max_value, mid_value, False)
        for n, (min_value, mid_value, max_value) in enumerate(
            ASCENDING_VALUES_BY_TYPE.values()
        )
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        source_df = create_typed_df(
            spark,
            ASCENDING_VALUES_BY_TYPE,
            [max_row, null_row, min_row, mid_row, max_row, null_row],
        )
        assert_same_rows(
            compare_profiles(
                source_df, create_typed_df(spark, ASCENDING_VALUES_BY_TYPE, [mid_row])
            ),
            expected,
        )


def test_timestamps_in_dst_gap_remain_distinct(spark):
    in_gap = "2024-03-10 02:30:00.000000"
    after_gap = "2024-03-10 03:30:00.000000"
    df = create_typed_df(spark, ["timestamp_ntz"], [(1, in_gap), (1, after_gap)])
    expected = [(1, "c0", 0, 0, 2, 2, in_gap, in_gap, after_gap, after_gap, True)]
    assert_same_rows(compare_profiles(df, df), expected)


def test_profiles_null_pair_ids_null_columns_and_empty_inputs(spark):
    df = create_typed_df(
        spark,
        ["date", "string"],
        [(None, None, "a"), (None, None, "a"), (1, None, None)],
    )
    assert_same_rows(
        compare_profiles(df.limit(0), df),
        [
            (None, "c0", 0, 2, 0, 0, None, None, None, None, False),
            (None, "c1", 0, 0, 0, 1, None, "a", None, "a", False),
            (1, "c0", 0, 1, 0, 0, None, None, None, None, False),
            (1, "c1", 0, 1, 0, 0, None, None, None, None, False),
        ],
    )
    assert compare_profiles(df.limit(0), df.limit(0)).isEmpty()
