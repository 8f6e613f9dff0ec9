"""Sequential reference implementations of the storage jobs, used to verify the Spark jobs."""

import json
import os
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyarrow import parquet

from tableferry.sources.file_store import FileStore
from tests.support.tables import read_rows

COMMIT_INFO_FIELDS = (
    *("operation", "operationParameters", "operationMetrics", "readVersion"),
    *("isolationLevel", "isBlindAppend", "userMetadata", "engineInfo"),
)
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)


class File(NamedTuple):
    content: bytes
    mtime: datetime = EARLY


def read_archived_files(data_dir: str, table: str = "stored_files") -> dict[str, File]:
    rows = read_rows(data_dir, table)
    return {row["location"]: File(row["content"], row["mtime"]) for row in rows}


def create_file_store(root_dir: Path, files: dict[str, File]) -> FileStore:
    for location, file in files.items():
        path = root_dir / location
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
        mtime_ns = (
            (file.mtime - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
        )
        os.utime(path, ns=(mtime_ns, mtime_ns))
    return FileStore(str(root_dir))


def read_files(root_dir: Path) -> dict[str, File]:
    def read_file(path: Path) -> File:
        since_epoch = timedelta(microseconds=path.stat().st_mtime_ns // 1000)
        return File(path.read_bytes(), datetime(1970, 1, 1) + since_epoch)

    return {
        str(p.relative_to(root_dir)): read_file(p)
        for p in root_dir.rglob("*")
        if p.is_file()
    }


def read_file_contents(root_dir: Path) -> dict[str, bytes]:
    return get_file_contents(read_files(root_dir))


def get_file_contents(files: dict[str, File]) -> dict[str, bytes]:
    return {location: file.content for location, file in files.items()}


def get_root_paths(spec: dict) -> tuple[str, str]:
    container = (
        spec["src_container"]
        if spec["dst_container"] is None
        else spec["dst_container"]
    )
    path = spec["src_path"] if spec["dst_path"] is None else spec["dst_path"]
    source = (
        spec["src_account"] or "srcstorageaccount",
        spec["src_container"],
        spec["src_path"],
    )
    destination = (spec["dst_account"] or "dststorageaccount", container, path)
    return "/".join(source).rstrip("/"), "/".join(destination).rstrip("/")


def is_accepted(spec: dict) -> bool:
    has_required_fields = (
        spec["src_container"] and spec["dst_container"] and spec["src_path"]
    )
    return bool(has_required_fields) and spec["dst_path"] != ""


def get_files_under(files: dict[str, File], root: str) -> dict[str, File]:
    prefix = root + "/"
    return {
        path.removeprefix(prefix): f
        for path, f in files.items()
        if path.startswith(prefix)
    }


def copy_sequentially(
    specs: list[dict], files: dict[str, File], compare_lengths: bool = False
) -> list[tuple]:
    """Run the specs in order, mutating ``files``; return each spec's status and copy metrics."""
    start_time = max((file.mtime for file in files.values()), default=EARLY)

    def needs_copy(src: File, dst: File | None) -> bool:
        if dst is None or dst.mtime < src.mtime:
            return True
        return (
            compare_lengths
            and dst.mtime <= start_time
            and len(dst.content) != len(src.content)
        )

    results = []
    for spec in sorted(specs, key=lambda spec: spec["pair_id"]):
        if not is_accepted(spec):
            results.append((spec["pair_id"], "refused", 0, 0, 0, 0))
            continue
        now = max((file.mtime for file in files.values()), default=EARLY) + timedelta(
            seconds=1
        )
        source, destination = (
            get_files_under(files, root) for root in get_root_paths(spec)
        )
        to_copy = [
            path for path in source if needs_copy(source[path], destination.get(path))
        ]
        files.update(
            {
                f"{get_root_paths(spec)[1]}/{p}": File(source[p].content, now)
                for p in to_copy
            }
        )
        n_bytes = sum(len(source[path].content) for path in to_copy)
        metrics = (
            len(to_copy),
            n_bytes,
            len(source) - len(to_copy),
            len(destination.keys() - source.keys()),
        )
        results.append((spec["pair_id"], "completed", *metrics))
    return results


def parse_json_lines(content: bytes) -> list[dict | None]:
    """Parse each non-blank line, returning None for any that is not a valid JSON object."""

    def parse_line(line: bytes) -> dict | None:
        try:
            value = json.loads(line.decode())
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return [parse_line(line) for line in content.split(b"\n") if line.strip()]


def parse_commit_fields(content: bytes) -> tuple:
    def stringify(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    commit_infos = (
        action.get("commitInfo") for action in parse_json_lines(content) if action
    )
    commit_info = next((info for info in commit_infos if info is not None), {})
    values = (commit_info.get(field) for field in COMMIT_INFO_FIELDS)
    return tuple(
        {k: stringify(v[k]) for k in v} if isinstance(v, dict) else v for v in values
    )


def get_commit_files(files: dict[str, File], root: str) -> dict[int, bytes]:
    """Return the contents of the table's commit files, keyed by version in ascending order."""
    log_files = sorted(get_files_under(files, f"{root}/_delta_log").items())
    return {
        int(name[:20]): f.content
        for name, f in log_files
        if re.fullmatch(r"\d{20}\.json", name)
    }


def expected_pair_validation(spec: dict, files: dict[str, File]) -> tuple:
    """Return the pair's status, both row counts, and whether group counts and history match."""
    logs = [get_commit_files(files, root) for root in get_root_paths(spec)]
    if not all(logs):
        return spec["pair_id"], "missing", None, None, None, None
    column = "date" if spec["group_column"] is None else spec["group_column"].lower()
    try:
        source, destination = (
            _count_rows_by_group(files, root, column) for root in get_root_paths(spec)
        )
    except pa.ArrowException:
        return spec["pair_id"], "unreadable", None, None, None, None
    groups_match = (
        column in ("date", "market", "status", "quantity") and source == destination
    )
    history_matches = all(
        version in logs[1]
        and parse_commit_fields(content) == parse_commit_fields(logs[1][version])
        for version, content in logs[0].items()
    )
    status = "passed" if groups_match and history_matches else "failed"
    return (
        spec["pair_id"],
        status,
        source.total(),
        destination.total(),
        groups_match,
        history_matches,
    )


def _count_rows_by_group(files: dict[str, File], root: str, column: str) -> Counter:
    return Counter(
        row.get(column)
        for path, file in get_files_under(files, root).items()
        if path.endswith(".parquet")
        and not any(name[0] in "_." for name in path.split("/"))
        for row in parquet.read_table(pa.BufferReader(file.content)).to_pylist()
    )
