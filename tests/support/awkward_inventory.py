"""Generate a small random inventory that covers as many edge cases as possible.

All data is synthetic, including the corrupted files and log lines. Values are sampled from small
pools so that ties, duplicates and overlaps are common. Timestamps cluster around the New York
daylight saving time (DST) gap on 2024-03-10.
"""

import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from tests.support.logged_tables import generate_table_pairs

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us")
_STRING_MAP_TYPE = pa.map_(_TEXT, _TEXT)
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("pair_id", "wave_id", "record_id", "version", "read_version"), _LONG
    ),
    **dict.fromkeys(("length", "attempt_id", "run_id"), _LONG),
    **dict.fromkeys(("quantity", "concurrency", "error_code", "label"), _INT),
    **dict.fromkeys(
        ("updated_at", "commit_time", "mtime", "started_at", "finished_at"), _TIME
    ),
    **dict.fromkeys(("o_orderdate", "ts"), _TIME),
    **dict.fromkeys(("operation_parameters", "operation_metrics"), _STRING_MAP_TYPE),
    "date": pa.date32(),
    "amount": pa.decimal128(18, 2),
    "is_blind_append": pa.bool_(),
    "embedding": pa.list_(pa.float32()),
}

_START_TIME = datetime(2024, 3, 10, 1, 50)
_PAIR_IDS = range(1, 31)
_TEXTS = (None, "", " ", "null", "café", "café", "CAFÉ", " café ", "￿", "😀", "a=b,c")
_TIMESTAMPS = [
    _START_TIME + timedelta(seconds=s)
    for s in (0, 0.000001, 0.5, 1800, 1800.25, 90000, -200000)
]
_ROW_VALUES = {
    "record_id": (
        None,
        -(2**63),
        -1,
        65535,
        65536,
        2**53,
        2**53 + 1,
        2**63 - 1,
        *range(25),
    ),
    "date": (
        None,
        date(1969, 12, 31),
        date(2023, 12, 31),
        *[date(2024, 3, d) for d in (1, 2, 10)],
    ),
    "market": _TEXTS,
    "status": (None, "open", "Open"),
    "quantity": (None, -1, 0, 9, 10),
    "amount": (
        None,
        *map(Decimal, ("0.00", "-0.05", "9.50", "10.00", "9999999999999999.99")),
    ),
    "note": _TEXTS,
    "updated_at": (None, *_TIMESTAMPS),
}
_METRIC_NAMES = (
    "numOutputRows",
    "numTargetRowsInserted",
    "numTargetRowsDeleted",
    "numDeletedRows",
    "é",
)
_METRIC_VALUES = (
    None,
    "",
    "1",
    "2",
    "007",
    "-3",
    "1.5",
    "4\n",
    "٣",
    "1234567890123",
    "x,y=z",
)
_STATS = (
    *[
        None,
        "",
        "{}",
        "null",
        "[1]",
        '{"numRecords":3',
        '{"numRecords":3} x',
        "{'numRecords':3}",
    ],
    *[
        '{"numRecords":"3"}',
        '{"numRecords":3.5}',
        '{"numRecords":-3}',
        '{"a":{"numRecords":3}}',
    ],
    *['{"numRecords":1234567890123}', '{"numrecords":3}', '[{"numRecords":3}]'],
    *['{"numRecords":0}', ' { "x": [1], "numRecords": 2 } '] * 12,
)
_FOLDERS = (
    "",
    "",
    "a/",
    "a/b/",
    "_delta_log/",
    "a/.tmp/",
    "d=1/",
    "d=1/d=%31/",
    "=/",
    "d=a=b/",
)
_URL_ENCODED_NAMES = (
    "x+y",
    "a b%3A1",
    "caf%C3%A9",
    "100%",
    "%zz%2",
    "%25%34",
    "%C3",
    "%ED%A0%80",
    "%F0%9F",
)
_GROUP_COLUMNS = (
    None,
    None,
    "date",
    "DATE",
    "Market",
    "status",
    "quantity",
    "",
    "note",
    " date",
)
_LOG_LINES = (
    *[
        "",
        "Final Job Status: Completed ",
        "x Final Job Status:Final Job Status: \tFailed",
    ],
    *["Final Job Status:  ", "final job status: no", "Elapsed Time (Minutes): 1.25"],
    *[
        "Elapsed Time (Minutes):7 ",
        "Elapsed Time (Minutes): 1,5",
        "Elapsed Time (Minutes): 2.",
    ],
    *[
        "ERROR: 404 a/b.parquet vanished",
        " ERROR: indented",
        "ERROR:",
        "error: lower\x0bERROR:",
    ],
)
_LOG_NAME_SUFFIXES = (
    *[
        "-2024-03-10_02-30-00.log",
        "-2024-02-29_23-59-59.log",
        "-2023-02-29_00-00-00.log",
    ],
    *[
        "-2024-01-01_24-00-00.log",
        "-2024-01-01_10-00-60.log",
        "-2024-01-01_10-00-00.log.1",
    ],
    *[
        "-2024-01-01_10-00-00.log\n",
        "-2024-1-1_10-00-00.log",
        "_2024-01-01_10-00-00.log",
    ],
)
_MALFORMED_COMMIT_LINES = (
    '{"commitInfo":{"operation":"CUT"}',
    "[1]",
    "null",
    "7",
    '{"add":{}} x',
    "{'a':1}",
)
_OPERATIONS = (None, "WRITE", "write", "MERGE", "DELETE", "STREAMING UPDATE")
_TABLE_PATHS = (
    "t",
    "t/in",
    "t/in/deep",
    "t_old",
    "u v",
    "w%20[1]#é",
    "_hidden/t",
    "x",
    "y",
    "z",
)


def write_table(path: Path, rows: list[dict]) -> None:
    """Write rows to Parquet, looking up column types by name and inferring the rest from values."""
    parquet.write_table(_to_arrow_table(rows), path)


def to_parquet_bytes(rows: list[dict]) -> bytes:
    """Serialize rows to Parquet bytes."""
    buffer = io.BytesIO()
    parquet.write_table(_to_arrow_table(rows), buffer)
    return buffer.getvalue()


def write_edge_case_inventory(output_dir: Path, seed: int) -> None:
    """Generate all inventory tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    tables = {
        "transfer_specs": _generate_transfer_specs(rng),
        "folder_specs": _generate_folder_specs(rng),
    }
    for kind, generate in (
        ("rows", _rows),
        ("history", _generate_histories),
        ("manifest", _generate_manifests),
    ):
        tables[f"source_{kind}"], tables[f"destination_{kind}"] = generate(rng)
    tables["file_actions"] = _generate_file_actions(rng, tables["source_manifest"])
    tables["copy_attempts"] = _generate_copy_attempts(rng, tables["source_manifest"])
    tables["run_logs"] = _generate_run_logs(rng, tables["transfer_specs"])
    tables["stored_files"] = _generate_stored_files(rng)
    tables["snapshot_specs"], tables["snapshot_files"] = _generate_snapshot_tables(rng)
    tables["orders"] = [
        {"o_orderdate": timestamp} for timestamp in (None, *_TIMESTAMPS)
    ]
    tables["events"] = [{"ts": timestamp} for timestamp in (None, None, *_TIMESTAMPS)]
    tables["lineitem"] = [{"l_returnflag": text} for text in _TEXTS * 2]
    tables["customer"] = [{"c_mktsegment": text} for text in _TEXTS]
    tables["embeddings"] = [
        {"label": label, "embedding": [0.5, None]} for label in (None, 1, 1)
    ]
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", rows)


def _to_arrow_table(rows: list[dict]) -> pa.Table:
    def build_column(name: str) -> pa.Array:
        values = pa.array([row[name] for row in rows], _COLUMN_TYPES.get(name))
        return values.cast(_TEXT) if values.type == pa.null() else values

    return pa.table({name: build_column(name) for name in rows[0]})


def _sample_fields(rng: random.Random, pools: dict) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _generate_snapshot_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    pairs, files = generate_table_pairs(rng)
    null_fields = dict.fromkeys(
        ("dst_container", "dst_path", "src_account", "dst_account")
    )
    specs = [
        {
            "pair_id": n,
            "wave_id": 1,
            "src_container": "c",
            "src_path": path,
            "group_by": group_by,
        }
        | null_fields
        for n, (path, group_by) in enumerate(pairs)
    ]
    return specs, [
        {"location": k, "mtime": _START_TIME, "content": v} for k, v in files.items()
    ]


def _generate_transfer_specs(rng: random.Random) -> list[dict]:
    paths = [
        f"{root}{suffix}"
        for root in "pqrstuv"
        for suffix in ("", "//", "/a", "/a/b", "/c", "_v2")
    ]
    pools = {
        "wave_id": range(1, 25),
        "src_container": ("c",) * 12 + ("", " "),
        "dst_container": ("c",) * 12 + ("", None, "d"),
        "src_path": (*paths, ""),
        "dst_path": (*paths, "", None, None),
        "src_account": ("lake", "lake", "lake", None, ""),
        "dst_account": ("lake", "lake", "srcstorageaccount", None, ""),
        "group_column": _GROUP_COLUMNS,
    }
    return [
        {"pair_id": pair_id, **_sample_fields(rng, pools)} for pair_id in range(3, 60)
    ]


def _rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    source, destination = [], []
    for pair_id in _PAIR_IDS:
        pools = dict(_ROW_VALUES)
        if pair_id % 4 == 0:
            pools = {name: pool[1:] for name, pool in pools.items()}
        if pair_id % 13 == 0:
            pools["updated_at"] = pools["amount"] = (None,)
        rows = [
            {"pair_id": pair_id, **_sample_fields(rng, pools)}
            for _ in range(rng.choice((1, 8, 40)))
        ]
        rows += rng.choices(rows, k=len(rows) // 4)
        corruption_rate = rng.choice((0, 0, 0.1, 0.5))
        source += [] if pair_id % 11 == 0 else rows
        for row in [] if pair_id % 9 == 0 else rows:
            column = rng.choice(list(pools))
            dst_row = (
                {**row, column: rng.choice(pools[column])}
                if rng.random() < corruption_rate
                else row
            )
            destination += [dst_row] * (
                rng.choice((0, 0, 2, 3)) if rng.random() < corruption_rate else 1
            )
    return source, destination


def _generate_histories(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def generate_map_entries() -> list | None:
        keys = rng.sample(_METRIC_NAMES, rng.randint(0, len(_METRIC_NAMES)))
        return (
            None
            if rng.random() < 0.15
            else [(key, rng.choice(_METRIC_VALUES)) for key in keys]
        )

    def generate_commit_fields() -> dict:
        return {
            "commit_time": rng.choice(_TIMESTAMPS),
            "operation": rng.choice(_OPERATIONS),
            "operation_parameters": generate_map_entries(),
            "operation_metrics": generate_map_entries(),
            "read_version": rng.choice((None, 0, 1)),
            "isolation_level": rng.choice((None, "Serializable")),
            "is_blind_append": rng.choice((None, True, False)),
            "user_metadata": rng.choice(_TEXTS),
            "engine_info": rng.choice((None, "")),
        }

    source, destination = [], []
    for pair_id in _PAIR_IDS:
        corruption_rate = rng.choice((0, 0, 0.1, 0.4))
        for version in sorted(rng.sample([*range(14), 10**12], rng.choice((0, 2, 12)))):
            commit = {
                "pair_id": pair_id,
                "version": version,
                **generate_commit_fields(),
            }
            dst_commit = {**commit, "commit_time": rng.choice(_TIMESTAMPS)}
            if rng.random() < corruption_rate:
                dst_commit.update([rng.choice(list(generate_commit_fields().items()))])
            if rng.random() < corruption_rate and dst_commit["operation_metrics"]:
                dst_commit["operation_metrics"] = dst_commit["operation_metrics"][::-1]
            source += [commit] * (pair_id % 7 != 0 and rng.random() >= corruption_rate)
            is_lagging = pair_id % 5 == 0 and version > pair_id - 10
            destination += [dst_commit] * (
                not is_lagging and rng.random() >= corruption_rate
            )
    return source, destination


def _generate_manifests(rng: random.Random) -> tuple[list[dict], list[dict]]:
    folders = [
        *_FOLDERS,
        "d=__HIVE_DEFAULT_PARTITION__/",
        *[f"f={text}/" for text in _URL_ENCODED_NAMES],
    ]
    paths = sorted(
        {folder + name for folder in folders for name in ("p", "P", "_s", "n=1")}
    )
    pools = {
        "length": (0, 5, 5, 5, 3 << 30),
        "mtime": _TIMESTAMPS,
        "content_md5": (None, "", "ab", "AB", "cd"),
    }
    source, destination = [], []
    for pair_id in _PAIR_IDS:
        corruption_rate = rng.choice((0, 0.05, 0.3))
        for path in rng.sample(paths, rng.choice((0, 3, 30))):
            file = {"pair_id": pair_id, "rel_path": path, **_sample_fields(rng, pools)}
            dst_file = (
                {**file, **_sample_fields(rng, pools)}
                if rng.random() < 2 * corruption_rate
                else file
            )
            source += [file] * (rng.random() >= corruption_rate)
            destination += [dst_file] * (rng.random() >= corruption_rate)
    return source, destination


def _generate_file_actions(rng: random.Random, files: list[dict]) -> list[dict]:
    return [
        {
            "pair_id": file["pair_id"],
            "version": version,
            "action": rng.choice(("add", "add", "remove", "ADD")),
            "rel_path": file["rel_path"],
            "length": rng.choice((None, 1, *[file["length"]] * 20)),
            "stats": rng.choice(_STATS),
        }
        for file in files
        for version in rng.sample(range(16), rng.choice((0, 1, 4)))
    ]


def _generate_copy_attempts(rng: random.Random, files: list[dict]) -> list[dict]:
    file_keys = [(file["pair_id"], file["rel_path"]) for file in files[:40]] + [
        (99, "gone")
    ] * 4
    pools = {
        "run_id": range(1, 15),
        "length": (0, 7, 5 << 30),
        "tier": (None, "", "cold"),
        "concurrency": (0, 4000),
        "status": (
            None,
            "copied",
            "copied",
            "skipped",
            "failed",
            "failed",
            "failed",
            "Copied",
        ),
        "error_code": (None, None, 404, 503),
    }
    attempts = []
    for attempt_id in range(400):
        pair_id, path = rng.choice(file_keys)
        base_time = rng.choice((_START_TIME, _START_TIME, datetime(2024, 12, 17, 23)))
        start = base_time + timedelta(minutes=5 * rng.randrange(40))
        start += timedelta(seconds=rng.choice((0, 0, 1e-6, 59.5)))
        duration_seconds = rng.choice(
            (None, -1, 0, 0.5, 60, 300, 700.25, 86400, 86400.000001)
        )
        end = (
            None
            if duration_seconds is None
            else start + timedelta(seconds=duration_seconds)
        )
        key_fields = {"attempt_id": attempt_id, "pair_id": pair_id, "rel_path": path}
        attempts.append(
            {
                **key_fields,
                **_sample_fields(rng, pools),
                "started_at": start,
                "finished_at": end,
            }
        )
    return attempts + rng.sample(attempts, 80)


def _generate_run_logs(rng: random.Random, specs: list[dict]) -> list[dict]:
    prefixes = {
        f"logs-{s['src_container']}-{s['src_path'].replace('/', '_')}" for s in specs
    }
    return [
        {
            "log_name": prefix + suffix,
            "content": rng.choice(("\n", "\r", "\r\n")).join(
                rng.choices(_LOG_LINES, k=rng.randrange(7))
            ),
        }
        for prefix in [*sorted(prefixes), "", "logs-nobody"]
        for suffix in rng.sample(_LOG_NAME_SUFFIXES, 4)
    ]


def _generate_folder_specs(rng: random.Random) -> list[dict]:
    paths = (*_TABLE_PATHS, "t/", "absent")
    pools = {
        "wave_id": (1,),
        "src_container": ("c",),
        "dst_container": ("c",) * 8 + (None, ""),
        "src_path": paths,
        "dst_path": (*paths, *[None] * 12, "", "new", "new/in"),
        "src_account": (None, "", None, "dststorageaccount"),
        "dst_account": (None, "", None, "srcstorageaccount"),
        "group_column": _GROUP_COLUMNS,
    }
    return [
        {"pair_id": pair_id, **_sample_fields(rng, pools)}
        for pair_id in range(101, 131)
    ]


def _generate_stored_files(rng: random.Random) -> list[dict]:
    files = []
    for path in _TABLE_PATHS:
        corruption_rate = rng.choice((0, 0, 0.15, 0.5))
        src_files = _generate_table_files(rng)
        alternate_files = _generate_table_files(rng)
        for name, content in src_files.items():
            dst_content = content
            if rng.random() < corruption_rate:
                dst_content = rng.choice(
                    (
                        None,
                        alternate_files[name],
                        alternate_files[name],
                        content[: len(content) // 2],
                    )
                )
            for account, stored_content in (
                ("srcstorageaccount", content),
                ("dststorageaccount", dst_content),
            ):
                if stored_content is not None:
                    location = f"{account}/c/{path}/{name}"
                    mtime = rng.choice(_TIMESTAMPS)
                    files.append(
                        {
                            "location": location,
                            "mtime": mtime,
                            "content": stored_content,
                        }
                    )
    unrelated_locations = (
        "srcstorageaccount/c/loose.txt",
        "srcstorageaccount/c2/f",
        "elsewhere/c/t/f",
    )
    return files + [
        {"location": loc, "mtime": _START_TIME, "content": b"stray"}
        for loc in unrelated_locations
    ]


def _generate_table_files(rng: random.Random) -> dict[str, bytes]:
    def generate_data_file() -> bytes:
        columns = rng.sample(
            ["date", "market", "status", "quantity"], rng.randint(3, 4)
        )
        pools = {name: _ROW_VALUES[name] for name in ("record_id", *columns)}
        return to_parquet_bytes([_sample_fields(rng, pools) for _ in range(3)])

    files = {
        name: generate_data_file()
        for name in ("p.parquet", "date=x:y/q+ r.parquet", "_tmp/p.parquet")
    }
    files |= {
        f"_delta_log/{version:020d}.json": _generate_commit_file(rng)
        for version in (0, 1, 12)
    }
    files |= {
        f"_delta_log/.tmp/{2:020d}.json": b"{}",
        "_delta_log/1.json": b"{}",
        "_SUCCESS": b"",
    }
    return files | {".p.parquet": b"not parquet", "notes.gz": rng.randbytes(20)}


def _generate_commit_file(rng: random.Random) -> bytes:
    def generate_schema(depth: int) -> dict:
        data_types = ["long", "Long", {"type": "array", "elementType": "long"}]
        fields = [
            {
                "name": rng.choice(("a", "A", "b", "a.b")),
                "type": (
                    generate_schema(depth - 1)
                    if depth and rng.random() < 0.4
                    else rng.choice(data_types)
                ),
                "nullable": rng.random() < 0.7,
            }
            for _ in range(rng.randrange(5))
        ]
        return {"type": "struct", "fields": fields}

    def generate_commit_info() -> dict:
        maps = (
            None,
            {},
            {"b": 1, "a": True},
            {"a": "true", "b": "1"},
            {"é": None, "Z": "x,y"},
        )
        pools = {
            "timestamp": range(10),
            "operation": ("WRITE", "é\n"),
            "operationParameters": maps,
            "operationMetrics": maps,
            "readVersion": (None, 2**60),
            "isBlindAppend": (True, False),
            "userMetadata": _TEXTS,
            "unknown": ([1], {"commitInfo": 1}),
        }
        return {
            name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.7
        }

    schema_json = json.dumps(generate_schema(3))
    log_entries = [
        {"commitInfo": generate_commit_info()},
        {"commitInfo": generate_commit_info()},
        {"commitInfo": None},
    ]
    log_entries += [
        {"metaData": {"schemaString": s}}
        for s in (schema_json, schema_json, schema_json[:-1], "[]", None)
    ]
    lines = [json.dumps(entry, ensure_ascii=False) for entry in log_entries] * 2
    lines += ["", "  ", "{}", *_MALFORMED_COMMIT_LINES]
    file_actions = [
        json.dumps(
            {action: {"path": path, "size": rng.choice((None, 3)), "stats": "{}"}}
        )
        for action in ("add", "remove")
        for path in ("p.parquet", "date=x%3Ay/q+%20r.parquet", "lost%2541.parquet")
    ]
    sampled_lines = rng.sample(lines, rng.randrange(9)) + rng.sample(
        file_actions, rng.randrange(4)
    )
    return (
        rng.choice(("\n", "\r\n"))
        .join(rng.sample(sampled_lines, len(sampled_lines)))
        .encode()
    )
