"""Check that numeric literals in commit maps are preserved verbatim, using synthetic commits."""

import json
from datetime import datetime

from tableferry.sources.commit_log import scan_commits


def scan_history_with_metrics(spark, metrics: list[str]) -> list:
    """Return the history of a table with one commit per JSON string in ``metrics``."""
    lines = [
        '{"commitInfo":{"readVersion":3,"operationMetrics":' + payload + "}}"
        for payload in metrics
    ]
    files = [
        (f"a/c/t/_delta_log/{version:020}.json", datetime(2024, 1, 1), line.encode())
        for version, line in enumerate(lines)
    ]
    files_df = spark.createDataFrame(
        files, "location string, mtime timestamp_ntz, content binary"
    )
    return scan_commits(files_df).orderBy("version").collect()


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1.10", "1e3", "-0", "-0.0", "2.50E-07", "0", "-12", str(10**30), "true"]
    history = scan_history_with_metrics(
        spark, [f'{{"a":{number},"b" : {number} }}' for number in numbers]
    )
    assert [row.operation_metrics for row in history] == [
        {"a": n, "b": n} for n in numbers
    ]
    assert {(row.read_version, row.bad_lines) for row in history} == {(3, 0)}


def test_numbers_inside_strings_are_unchanged(spark):
    strings = ['{"x":1.10}', 'a\\":1.5,', "\\", ":1e3}" * 50_000, '"' * 50_000]
    history = scan_history_with_metrics(
        spark, [f'{{"a":{json.dumps(s)},"b":1.50}}' for s in strings]
    )
    assert [row.operation_metrics for row in history] == [
        {"a": s, "b": "1.50"} for s in strings
    ]


def test_malformed_numbers_count_as_bad_lines(spark):
    malformed = [
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1e}',
        '{"a":.5}',
        '{"a":1.5.5}',
        "{1.5:2}",
    ]
    assert [row.bad_lines for row in scan_history_with_metrics(spark, malformed)] == [
        1
    ] * len(malformed)
