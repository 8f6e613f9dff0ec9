"""Test error template extraction. The log lines here are synthetic."""

import re

from tableferry.operators.run_logs import error_templates
from tableferry.queries import runs
from tableferry.sources.inventory import RUN_LOG_SCHEMA
from tests.support.tables import read_rows, to_sorted_tuples


def collect_error_templates(spark, *logs: list[str]) -> list[tuple]:
    rows = [
        (f"run{n}", "\r\n".join(f"ERROR: {e}" for e in log))
        for n, log in enumerate(logs)
    ]
    return to_sorted_tuples(
        error_templates(spark.createDataFrame(rows, RUN_LOG_SCHEMA)).drop("example")
    )


def test_every_error_line_maps_to_one_of_a_few_templates(spark, data_dir):
    logs = [row["content"] for row in read_rows(data_dir, "run_logs")]
    errors = [
        line
        for log in logs
        for line in re.split("[\r\n]", log)
        if line.startswith("ERROR:")
    ]
    templates = runs.log_error_templates(spark, data_dir).collect()
    assert sum(row.n_lines for row in templates) == len(errors)
    assert len(templates) == len({line[:10] for line in errors})
    assert not any(re.search(r"[\d/]", row.template) for row in templates)


def test_counts_distinct_runs_per_template(spark):
    assert collect_error_templates(
        spark, ["503 wait 1 ms", "503 wait 2.5 ms"], ["503 wait 30 ms"], []
    ) == [(503, "wait <num> ms", 2, 3)]


def test_ids_in_different_formats_share_one_template(spark):
    ids = ("3f2a9c01", "deadbeef", "12345678", "123e4567-e89b-12d3-a456-426614174000")
    assert collect_error_templates(
        spark, [f"lease {lease} is held" for lease in ids]
    ) == [(None, "lease <id> is held", 1, 4)]


def test_paths_with_spaces_share_one_template(spark):
    paths = [
        "a/b.json",
        "_SUCCESS",
        "p-1.parquet",
        "https://host.example/t",
        "f=a b%3A1/p",
    ]
    paths += ["t/stock levels", "old stock/p", "a/one two three/b"]
    assert collect_error_templates(
        spark, [f"404 cannot read {path}, giving up" for path in paths]
    ) == [(404, "cannot read <path>, giving up", 1, 8)]


def test_different_codes_and_messages_get_separate_templates(spark):
    lines = ["403 cannot read a/b", "404 cannot read a/b", "404 cannot write a/b"]
    assert len(collect_error_templates(spark, lines)) == 3
