"""Check that every query handles empty inventory tables, as seen before a migration starts."""

from pathlib import Path

from pyarrow import parquet

from tableferry.queries import catalog
from tableferry.session import run_concurrently


def test_all_queries_return_no_rows(spark, awkward_dir, tmp_path):
    for path in Path(awkward_dir).glob("*.parquet"):
        parquet.write_table(
            parquet.read_schema(path).empty_table(), tmp_path / path.name
        )

    def try_count_rows(query) -> int | Exception:
        try:
            return query(spark, str(tmp_path)).count()
        except Exception as error:
            return error

    results = zip(
        catalog(), run_concurrently(spark, try_count_rows, catalog().values())
    )
    assert not {name: str(result)[:200] for name, result in results if result != 0}
