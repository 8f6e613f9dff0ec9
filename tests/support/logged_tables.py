"""Random Delta table generators and a Python reference reader for verifying job output.

All data is synthetic, including the corrupted files.
"""

import io
import json
import random
import re
from collections import Counter
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import parquet

from tests.support.stores import (
    File,
    get_files_under,
    get_commit_files,
    parse_json_lines,
    get_root_paths,
)

# Maps each grouping expression to its input column and a Python equivalent for non-null values.
GROUPING_EXPRESSIONS = {
    "level % 4": ("level", lambda level: level % 4 if level >= 0 else -(-level % 4)),
    "to_date(taken_at)": ("taken_at", lambda timestamp: timestamp.date()),
    "origin.channel": ("origin", lambda origin: origin["channel"]),
    "amount >= 100": ("amount", lambda amount: amount >= 100),
    "month(date)": ("date", lambda day: day.month),
    "upper(trim(status))": ("status", lambda status: status.strip(" ").upper()),
    "coalesce(feed, 'none')": ("feed", lambda feed: None if feed == "none" else feed),
}

_ABFSS_URI_PATTERN = r"\Aabfss://([^@/]+)@([^/]+)\.dfs\.core\.windows\.net/"
_ORIGIN_TYPE = {
    "type": "struct",
    "fields": [{"name": "channel", "type": "string", "nullable": True}],
}
_COLUMN_TYPES = {
    "Date": "date",
    "level": "integer",
    "origin": _ORIGIN_TYPE,
    "feed": "string",
}
_ROW_SCHEMA = pa.schema(
    {"level": pa.int32(), "origin": pa.struct({"channel": pa.string()})}
)
_ADD_ACTION_TYPE = pa.struct(
    {"path": pa.string(), "partitionValues": pa.map_(pa.string(), pa.string())}
)
_METADATA_TYPE = pa.struct(
    {"schemaString": pa.string(), "partitionColumns": pa.list_(pa.string())}
)


class DeltaLogState(NamedTuple):
    version: int
    live: dict[str, dict]
    metadata: dict | None


def read_log(files: dict[str, File], root: str) -> DeltaLogState | None:
    """Replay the Delta log, or return None if absent. ``metadata`` is None if the log is corrupt."""
    commits = get_commit_files(files, root)
    checkpoints = {}
    for name, file in get_files_under(files, f"{root}/_delta_log").items():
        if re.fullmatch(r"\d{20}\.checkpoint\.parquet", name):
            checkpoints[int(name[:20])] = _rows(file)
    if not (commits or checkpoints):
        return None
    version = max([*commits, *checkpoints])
    checkpoint_version = max(
        (n for n, rows in checkpoints.items() if rows is not None), default=-1
    )
    replay_versions = range(checkpoint_version + 1, version + 1)
    if not all(n in commits for n in replay_versions):
        return DeltaLogState(version, {}, None)
    active_files, metadata = {}, None
    for entries in (
        checkpoints.get(checkpoint_version, []),
        *[parse_json_lines(commits[n]) for n in replay_versions],
    ):
        for action_type in ("remove", "add", "metaData"):
            for action in filter(
                None, (entry and entry.get(action_type) for entry in entries)
            ):
                if action_type == "metaData":
                    metadata = action
                elif action.get("path"):
                    active_files[_resolve_location(root, action["path"])] = (
                        action if action_type == "add" else None
                    )
    return DeltaLogState(
        version,
        {location: add for location, add in active_files.items() if add},
        metadata,
    )


def read_snapshot_rows(files: dict[str, File], log: DeltaLogState) -> list[dict] | None:
    """Return the snapshot's rows keyed by lowercase column name, or None if it is unreadable."""
    if not log.metadata:
        return None
    column_types = _get_column_types(log)
    snapshot_rows = []
    for location, add in log.live.items():
        if (rows := _rows(files.get(location))) is None:
            return None
        raw_partition_values = dict(add.get("partitionValues") or {})
        partition_values = {
            name.lower(): raw_partition_values.get(name) or None
            for name in log.metadata["partitionColumns"]
        }
        for name, value in partition_values.items():
            partition_values[name] = (
                date.fromisoformat(value)
                if value and column_types[name] == "date"
                else value
            )
        for row in rows:
            row = {name.lower(): val for name, val in row.items()} | partition_values
            snapshot_rows.append({name: row.get(name) for name in column_types})
    return snapshot_rows


def expected_snapshot_validation(spec: dict, files: dict[str, File]) -> tuple:
    logs = [read_log(files, root) for root in get_root_paths(spec)]
    if not all(logs):
        return spec["pair_id"], "missing", *[None] * 7
    snapshots = [read_snapshot_rows(files, log) for log in logs]
    if None in snapshots:
        return spec["pair_id"], "unreadable", *[None] * 7
    group_expr = "date" if spec["group_by"] is None else spec["group_by"].lower()
    column, key_func = GROUPING_EXPRESSIONS.get(
        group_expr, (group_expr, lambda value: value)
    )
    n_groups = n_mismatched_groups = None
    if all(column in _get_column_types(log) for log in logs):
        src, dst = (
            Counter(None if r[column] is None else key_func(r[column]) for r in rows)
            for rows in snapshots
        )
        n_groups = len(src | dst)
        n_mismatched_groups = sum(src[k] != dst[k] for k in src | dst)
    src, dst = (
        {n: _parse_commit_info(c) for n, c in get_commit_files(files, root).items()}
        for root in get_root_paths(spec)
    )
    n_unmatched_commits = sum(dst.get(version) != info for version, info in src.items())
    status = "passed" if n_mismatched_groups == n_unmatched_commits == 0 else "failed"
    versions = [log.version for log in logs]
    row_counts = map(len, snapshots)
    return (
        spec["pair_id"],
        status,
        *versions,
        *row_counts,
        n_groups,
        n_mismatched_groups,
        n_unmatched_commits,
    )


def expected_clone(spec: dict, files: dict[str, File]) -> tuple:
    root = get_root_paths(spec)[0]
    if not (log := read_log(files, root)):
        return spec["pair_id"], "missing", *[None] * 5
    if (rows := read_snapshot_rows(files, log)) is None:
        return spec["pair_id"], "unreadable", *[None] * 5
    n_bytes = sum(len(files[location].content) for location in log.live)
    n_external_files = sum(not location.startswith(f"{root}/") for location in log.live)
    return (
        spec["pair_id"],
        "cloned",
        log.version,
        len(log.live),
        n_bytes,
        n_external_files,
        len(rows),
    )


def find_external_references(spec: dict, files: dict[str, File]) -> list[tuple]:
    src_root, dst_root = get_root_paths(spec)
    log, references = read_log(files, dst_root), []
    for location in log.live if log and log.metadata else ():
        file = files.get(location)
        row = spec["pair_id"], location, "elsewhere", file and len(file.content), None
        if location.startswith(f"{src_root}/"):
            dst_file = files.get(dst_root + location.removeprefix(src_root))
            is_identical = dst_file and file and dst_file.content == file.content
            copy_status = (
                "identical" if is_identical else "different" if dst_file else "absent"
            )
            row = *row[:2], "source_table", row[3], copy_status
        if not location.startswith(f"{dst_root}/"):
            references.append(row)
    return references


def generate_table_pairs(rng: random.Random) -> tuple[list[tuple], dict[str, bytes]]:
    """Return each pair's path and grouping expression, plus all source and destination files."""
    group_exprs = (
        None,
        "DATE",
        "feed",
        "level % 4",
        "origin.channel",
        "month(date)",
        "level",
    )
    group_exprs += (
        "",
        "year(",
        "*",
        "count(level)",
        "explode(array(level))",
        "unknown",
    )
    pairs, files = [], {}
    for table_index in range(40):
        table_files = _generate_table(rng, f"t{table_index}")
        for account in ("srcstorageaccount", "dststorageaccount"):
            replica = dict(table_files) if rng.random() < 0.95 else {}
            for name in rng.sample(
                sorted(replica), rng.choice((0, 0, 0, 1)) if replica else 0
            ):
                replica[name] = rng.choice(
                    (None, replica[name][:-9], replica[name].replace(b"ann", b"bob"))
                )
            files |= {
                f"{account}/c/t{table_index}{name}": c
                for name, c in replica.items()
                if c is not None
            }
        pairs.append((f"t{table_index}", group_exprs[table_index % len(group_exprs)]))
    return [*pairs, ("t0/", "level"), ("absent", None)], files


def _generate_table(rng: random.Random, path: str) -> dict[str, bytes]:
    files = {}
    active_files = {}
    table_uri = f"abfss://c@srcstorageaccount.dfs.core.windows.net/{path}"
    for version in range(rng.randrange(1, 5)):
        fields = [
            {"name": n, "type": t, "nullable": True} for n, t in _COLUMN_TYPES.items()
        ][: 3 + version]
        schema = json.dumps({"type": "struct", "fields": fields})
        metadata = {"metaData": {"schemaString": schema, "partitionColumns": ["Date"]}}
        actions = [
            {"commitInfo": {"userName": "ann", "job": {"a": 1}}},
            metadata,
            {"add": {"path": ""}},
        ]
        for name in rng.sample(
            sorted(active_files), min(len(active_files), rng.randrange(2))
        ):
            actions.append(
                {"remove": {"path": active_files.pop(name)["path"].replace("+", "%2b")}}
            )
        for file_index in range(rng.randrange(3)):
            root_suffix = rng.choice(("", "", "", "_base"))
            name = f"{root_suffix}/Date=1999-01-01/é +{version}{file_index}%.parquet"
            encoded_path = quote(name, safe="/+=")
            encoded_path = (
                encoded_path[1:]
                if name[0] == "/" and rng.random() < 0.7
                else table_uri + encoded_path
            )
            partition_date = rng.choice((None, "", "2024-01-01", "2024-02-01"))
            active_files[name] = {
                "path": encoded_path,
                "partitionValues": {"Date": partition_date},
            }
            actions += [
                {"add": active_files[name]},
                *[{"remove": active_files[name]}][: rng.randrange(2)],
            ]
            origins = (None, {"channel": None}, {"channel": "web"})
            rows = [
                {"level": level, "origin": rng.choice(origins)}
                for level in (None, -5, 3, 7)
            ]
            files[name] = _to_parquet_bytes(
                rng.sample(rows, rng.randrange(5)), _ROW_SCHEMA
            )
        commit_text = "\n".join(
            [*map(json.dumps, actions), "", '{"add":{"path":"torn"']
        )
        files[f"/_delta_log/{version:020d}.json"] = commit_text.encode()
        if rng.random() < 0.3:
            rows = [metadata, *[{"add": add} for add in active_files.values()]]
            schema = pa.schema({"add": _ADD_ACTION_TYPE, "metaData": _METADATA_TYPE})
            files[f"/_delta_log/{version:020d}.checkpoint.parquet"] = _to_parquet_bytes(
                rows, schema
            )
            files.pop(f"/_delta_log/{rng.randrange(3):020d}.json", None)
    return files


def _to_parquet_bytes(rows: list[dict], schema: pa.Schema) -> bytes:
    buffer = io.BytesIO()
    parquet.write_table(pa.Table.from_pylist(rows, schema), buffer)
    return buffer.getvalue()


def _rows(file: File | None) -> list[dict] | None:
    try:
        return (
            file
            and parquet.ParquetFile(pa.BufferReader(file.content)).read().to_pylist()
        )
    except (pa.ArrowException, OSError):
        return None


def _resolve_location(root: str, encoded_path: str) -> str:
    path, is_absolute_uri = re.subn(
        _ABFSS_URI_PATTERN, r"\2/\1/", unquote(encoded_path)
    )
    return path if is_absolute_uri else f"{root}/{path}"


def _get_column_types(log: DeltaLogState) -> dict:
    return {
        f["name"].lower(): f["type"]
        for f in json.loads(log.metadata["schemaString"])["fields"]
    }


def _parse_commit_info(content: bytes) -> dict:
    commit_infos = (
        entry.get("commitInfo") for entry in parse_json_lines(content) if entry
    )
    info = next((info for info in commit_infos if info is not None), {})
    return {
        name: value
        for name, value in info.items()
        if value is not None and name != "timestamp"
    }
