"""Test building inventories from storage and parsing file actions from commit files."""

import json
import re
from urllib.parse import unquote

from tableferry.operators.specs import Accounts, TransferSpec, create_specs_df
from tableferry.plans.stocktaking import write_inventory
from tableferry.queries import files, folders, histories, specs
from tableferry.sources import file_store
from tests.support import stores
from tests.support.stores import EARLY, File
from tests.support.tables import assert_same_rows, read_rows, to_sorted_tuples


def file_actions(content: bytes) -> dict[str, tuple]:
    """Map each path to ``(action, length, stats)``. Within a commit, an add overrides a remove."""
    lines = [line for line in stores.parse_json_lines(content) if line]
    return {
        unquote(line[action]["path"]): (
            action,
            line[action].get("size"),
            line[action].get("stats"),
        )
        for action in ("remove", "add")
        for line in lines
        if line.get(action)
    }


def test_file_actions_scan(spark, data_dir):
    expected = [
        (match[1], int(match[2]), action, path, length, stats)
        for location, file in stores.read_archived_files(data_dir).items()
        if (match := re.fullmatch(r"(.*)/_delta_log/(\d{20})\.json", location))
        for path, (action, length, stats) in file_actions(file.content).items()
    ]
    assert expected
    assert_same_rows(folders.file_actions_scan(spark, data_dir), expected)


def test_folder_missing_files(spark, data_dir):
    archive = stores.read_archived_files(data_dir)
    expected = []
    for spec in filter(stores.is_accepted, read_rows(data_dir, "folder_specs")):
        source, destination = stores.get_root_paths(spec)
        destination_commits = stores.get_commit_files(archive, destination)
        destination_files = stores.get_files_under(archive, destination)
        latest_actions = {
            path: (version, *action)
            for version, content in stores.get_commit_files(archive, source).items()
            for path, action in file_actions(content).items()
        }
        for path, (version, action, length, _) in latest_actions.items():
            actual_length = (
                len(destination_files[path].content)
                if path in destination_files
                else None
            )
            if action == "add" and (
                actual_length is None or length not in (None, actual_length)
            ):
                problem = "absent" if actual_length is None else "wrong_length"
                details = version, length, actual_length, version in destination_commits
                expected.append((spec["pair_id"], path, problem, *details))
    assert expected
    assert_same_rows(folders.folder_missing_files(spark, data_dir), expected)


def test_queries_run_on_inventory_of_commits_spanning_multiple_blocks(
    spark, tmp_path, monkeypatch
):
    def make_commit(*actions: dict) -> File:
        return File("\r\n".join(map(json.dumps, actions)).encode())

    adds = [{"add": {"path": f"d=a%20b/{n}.parquet", "size": 1}} for n in range(3)]
    write_commit = make_commit(*adds, {"commitInfo": {"operation": "WRITE"}})
    delete_commit = make_commit(
        {"commitInfo": {"operation": "DELETE"}}, {"remove": adds[0]["add"]}
    )
    stored_files = {
        f"old/c/t/_delta_log/{0:020d}.json": write_commit,
        f"old/c/t/_delta_log/{1:020d}.json": delete_commit,
        f"new/c/t/_delta_log/{0:020d}.json": write_commit,
        "new/c/t/d=a b/0.parquet": File(b"0"),
        "new/c/t/d=a b/1.parquet": File(b"1"),
    }
    monkeypatch.setattr(file_store, "BLOCK_BYTES", 30)
    specs_df = create_specs_df(spark, [TransferSpec("c", "t", "c")])
    store = stores.create_file_store(tmp_path, stored_files)
    data_dir = write_inventory(
        specs_df, store, accounts=Accounts("old", "new")
    ).data_dir

    assert to_sorted_tuples(histories.replication_state(spark, data_dir)) == [
        (1, "behind", 1, 0, None, 1, EARLY)
    ]
    assert to_sorted_tuples(files.missing_live_files(spark, data_dir)) == [
        (1, "d=a b/2.parquet", "absent", 0, 1, None, True)
    ]
    assert to_sorted_tuples(files.orphan_files(spark, data_dir)) == [
        (1, "d=a b/0.parquet", 1, "removed", 1, False)
    ]
    assert (
        specs.resolve_spec(spark, data_dir)
        .first()
        .source_uri.startswith("abfss://c@old.")
    )
