"""Check exact queries that are hard to express in SQL against plain Python implementations."""

import hashlib
import json
import os
import re
from collections import Counter, defaultdict
from urllib.parse import unquote

from tableferry.queries import files, folders, rows
from tests.support import stores
from tests.support.tables import assert_same_rows, read_rows, to_sorted_tuples

SIDES = ("source", "destination")


def test_history_scan(spark, data_dir):
    def format_map(entries: dict) -> str:
        return ",".join(
            k if v is None else f"{k}={v}" for k, v in sorted(entries.items())
        )

    expected = []
    for location, file in stores.read_archived_files(data_dir).items():
        if match := re.fullmatch(r"(.*)/_delta_log/(\d{20})\.json", location):
            fields = stores.parse_commit_fields(file.content)
            formatted = [
                format_map(value) if isinstance(value, dict) else value
                for value in fields
            ]
            bad_lines = stores.parse_json_lines(file.content).count(None)
            expected.append(
                (match[1], int(match[2]), file.mtime, *formatted, bad_lines)
            )
    assert_same_rows(folders.history_scan(spark, data_dir), expected)


def test_schema_diff(spark, data_dir):
    archive = stores.read_archived_files(data_dir)

    def flatten_schema(struct: dict, prefix: str, flattened: dict) -> dict:
        for field in struct["fields"]:
            path = prefix + field["name"]
            data_type = field["type"]
            type_name = data_type if isinstance(data_type, str) else data_type["type"]
            flattened.setdefault(path, (type_name, field["nullable"]))
            if type_name == "struct":
                flatten_schema(data_type, path + ".", flattened)
        return flattened

    def get_latest_schema(root: str) -> dict | None:
        log = b"\n".join(stores.get_commit_files(archive, root).values())
        for action in reversed(stores.parse_json_lines(log)):
            try:
                return flatten_schema(
                    json.loads(action["metaData"]["schemaString"]), "", {}
                )
            except (KeyError, TypeError, ValueError):
                continue
        return None

    expected = []
    for spec in read_rows(data_dir, "folder_specs"):
        source, destination = map(get_latest_schema, stores.get_root_paths(spec))
        if source is None or destination is None:
            continue
        for path in {path for path, _ in source.items() ^ destination.items()}:
            src_type, dst_type = (
                schema.get(path, (None,))[0] for schema in (source, destination)
            )
            change = "nullability" if src_type == dst_type else "type"
            change = (
                "source_only"
                if not dst_type
                else "destination_only" if not src_type else change
            )
            expected.append((spec["pair_id"], path, change, src_type, dst_type))
    assert_same_rows(folders.schema_diff(spark, data_dir), expected)


def test_file_content_verify(spark, data_dir):
    archive = stores.read_archived_files(data_dir)
    expected = []
    for spec in filter(stores.is_accepted, read_rows(data_dir, "folder_specs")):
        source, destination = (
            stores.get_files_under(archive, root)
            for root in stores.get_root_paths(spec)
        )
        for path in source.keys() & destination.keys():
            contents = source[path].content, destination[path].content
            digests = [hashlib.md5(content).hexdigest() for content in contents]
            offset = (
                None
                if contents[0] == contents[1]
                else len(os.path.commonprefix(contents))
            )
            expected.append((spec["pair_id"], path, *digests, offset is None, offset))
    assert_same_rows(folders.file_content_verify(spark, data_dir), expected)


def test_partition_file_diff(spark, data_dir):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for index, side in enumerate(SIDES):
        for file in read_rows(data_dir, f"{side}_manifest"):
            if file["rel_path"].startswith("_delta_log/"):
                continue
            partitions = [
                name.split("=", 1)
                for name in file["rel_path"].split("/")[:-1]
                if "=" in name
            ]
            for column, value in {
                (column, unquote(value)) for column, value in partitions
            }:
                value = None if value == "__HIVE_DEFAULT_PARTITION__" else value
                totals[file["pair_id"], column, value][index] += 1
                totals[file["pair_id"], column, value][index + 2] += file["length"]
    expected = [(*key, *n) for key, n in totals.items() if (n[0], n[2]) != (n[1], n[3])]
    assert_same_rows(files.partition_file_diff(spark, data_dir), expected)


def count_rows_by(data_dir: str, column: str) -> dict[tuple, tuple[Counter, Counter]]:
    row_counts = defaultdict(lambda: (Counter(), Counter()))
    for index, side in enumerate(SIDES):
        for row in read_rows(data_dir, f"{side}_rows"):
            row_counts[row["pair_id"], row[column]][index][tuple(row.values())] += 1
    return row_counts


def test_group_content_diff(spark, data_dir):
    expected = []
    for key, (source, destination) in count_rows_by(data_dir, "date").items():
        verdict = "equal" if source == destination else "content_differs"
        verdict = verdict if source.total() == destination.total() else "count_differs"
        expected.append((*key, source.total(), destination.total(), verdict))

    actual = to_sorted_tuples(rows.group_content_diff(spark, data_dir))
    assert_same_rows([row[:5] for row in actual], expected)
    for (
        *_,
        n_source,
        n_destination,
        verdict,
        source_digest,
        destination_digest,
    ) in actual:
        assert (source_digest == destination_digest) == (verdict == "equal")
        assert (source_digest is None) == (not n_source)
        assert (destination_digest is None) == (not n_destination)


def test_sampled_record_check(spark, data_dir):
    row_counts = {
        key: counts
        for key, counts in count_rows_by(data_dir, "record_id").items()
        if key[1] is not None
    }
    sample = to_sorted_tuples(rows.sampled_record_check(spark, data_dir))
    for pair_id, record_id, *actual in sample:
        source, destination = row_counts[pair_id, record_id]
        verdict = "equal" if source == destination else "different"
        verdict = "missing" if not destination else "extra" if not source else verdict
        assert actual == [source.total(), destination.total(), verdict]

    key_counts = Counter(pair_id for pair_id, _ in row_counts)
    sample_counts = Counter(row[0] for row in sample)
    for n_keys, n_sampled in [
        (len(row_counts), len(sample)),
        *[(key_counts[p], sample_counts[p]) for p in key_counts],
    ]:
        assert abs(n_sampled - 0.05 * n_keys) <= 5 + 1.2 * n_keys**0.5
