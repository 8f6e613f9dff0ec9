"""Incremental extraction finds every source pair without an extra scan."""

from datetime import datetime

from tableferry.plans.loads import extract_increment
from tests.support.tables import assert_same_rows

SCHEMA = "pair_id bigint, record_id bigint, updated_at timestamp_ntz"
EARLY, MARK, LATE = (datetime(2024, 1, day) for day in (1, 2, 3))


def test_source_is_scanned_three_times(spark):
    source_rows = [
        (1, 1, MARK),
        (1, 2, EARLY),
        (1, 3, LATE),
        (2, 1, MARK),
        (3, None, EARLY),
        (4, 1, None),
    ]
    destination_rows = [(1, 1, MARK), (2, 1, MARK), (3, 1, MARK), (5, 1, MARK)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = spark.createDataFrame(source_rows, SCHEMA).mapInArrow(count_rows, SCHEMA)
    folder = extract_increment(source, spark.createDataFrame(destination_rows, SCHEMA))

    assert_same_rows(
        folder.read_table("marks"),
        [
            (1, MARK, LATE, 1, 1),
            (2, MARK, MARK, 0, 0),
            (3, MARK, MARK, 0, 0),
            (4, None, None, 1, 0),
        ],
    )
    assert_same_rows(folder.read_table("missed_rows"), [(1, 2, EARLY)])
    assert rows_read.value == 3 * len(source_rows)
