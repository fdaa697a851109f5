"""Edge-case rows to append to the test tables. All names, numbers and corrupt text are synthetic."""

from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ringledger.functions.charsets import SOURCE_CHARSETS
from ringledger.schema import CALL_KEY_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS

MARKERS = ["", " ", "NA", " NA", "NULL", "null", "#N/A", "\u3000nan\x1f", "\u200b"]
DATES = [
    "2026-12-28",
    " 2027-1-3\t",
    "2026-03-29",
    "2025-12-29",
    "2026-02-30",
    "1677-12-31",
]
DATES += [
    "1678-01-01",
    "2262-01-01",
    "02/09/2026",
    "13/9/2026",
    "9/13/2026",
    "2026/9/2",
    "26-1-1",
]
TIMES = [
    "02:30:00",
    "9:5",
    "23:59:59",
    "24:00",
    "1:60",
    "1:2:3:4",
    "12:00:00.5",
    "\xa07:07",
]
NUMBERS = [
    "007",
    "+8",
    "-3.",
    ".0",
    "1e3",
    "150E-1",
    "0e999999999",
    "9007199254740993",
    " 12\t",
]
NUMBERS += [
    str(2**63 - 1),
    str(-(2**63)),
    "1,5",
    "0x10",
    "5d",
    "NaN",
    "٣",
    "-",
    ".",
    "1e",
]
INVALID_INTEGERS = [
    "3.5",
    " -inf",
    "Infinity",
    str(2**63),
    "1e19",
    "1e-999999999",
    "1." + "0" * 40 + "1",
]
PHONES = ["+000 12-34", "0001234", "(000) 1234", "12.0", "anonyme", "١٢²", "\U0001d7d9"]
TEXTS = [
    "dépôt €",
    'a "b", c',
    "one\ntwo\r\nthree",
    "back\\slash",
    " x ",
    "#1",
    "a\x0bb",
]
TEXTS += ["～", "\U0001f600", "�\x01a", '"', "nul\x00"]

CELLS = dict.fromkeys(RAW_COLUMNS, TEXTS) | dict.fromkeys(INTEGER_COLUMNS, NUMBERS)
CELLS |= {"date_appel": DATES, "heure_appel": TIMES, "numero_telephone": PHONES}

FOLDERS = ["/odd/a", "/odd/A", "/odd/[a]*", "/odd/a/sub.csv", "/odd/b%20c"]
DAYS = [date(2026, 12, 25) + timedelta(days) for days in range(12)]
NAMES = [f"{day}_odd.csv" for day in DAYS] + [
    "2026-02-30_odd.csv",
    "X.CSV",
    "x.csv",
    "x.csv ",
]
NAMES += [
    ".hidden.csv",
    "_x=1.csv",
    "notes.txt",
    "～.csv",
    "\U0001f600.csv",
    "a,'b\n\".csv",
    "",
]
TIMESTAMPS = [
    datetime(2026, 3, 29, 2, 30),
    datetime(2027, 1, 1),
    datetime(2027, 1, 1, 0, 0, 0, 1),
]

_PADDING = b"agent\n" + b"x" * 9_993
CONTENTS = [
    None,
    b"",
    b"\xef\xbb\xbf",
    b' \n\t\r\n""\n',
    b"\n\nagent\rA\r",
    b"agent",
    b'agent\n"open',
    b'"agent"x\nA',
    b"agent\nA\\",
    b'agent\n"A"B"\n',
    b"agent,agent, Agent,,\n1,2,3",
    b"COMMENTAIRE,agent\nc,A",
    b"COMMENTAIRE\nc\nd,e",
    b"Commentaire*,agent\nc,A",
    b"\nagent,COMMENTAIRE\nA,c",
    b"agent\n\x81\x80\n",
    b"\xef\xbb\xbfagent\n\xe9",
    b"agent,indice\nA,1.5,extra\nB,2,\n,\nC",
    _PADDING + "€".encode() + b"\n\xe9\xed\xa0\x80\xf0\x9f",
    _PADDING + b"y" * 10_000 + "é�".encode() + b"\xff",
]


def random_file(rng: Random, rows: int = 6) -> bytes:
    """Generate a CSV file with random columns, header style, quoting, line endings and charset."""
    columns = rng.sample(RAW_COLUMNS, rng.randint(2, len(RAW_COLUMNS)))
    format_header = rng.choice([str.upper, str.upper, str.title, _padded_with_hyphens])
    lines = [",".join(map(format_header, columns))]
    for _ in range(rows):
        cells = [rng.choice(CELLS[name] * 2 + MARKERS) for name in columns]
        cells = rng.choice(
            [cells] * 4 + [cells[:-1], [*cells, ""], [*cells, "more"], []]
        )
        lines.append(",".join(_quoted(cell, rng) for cell in cells))
    if rng.random() < 0.1:
        lines.append(",".join([rng.choice(INVALID_INTEGERS)] * len(columns)))
    text = rng.choice(["\n", "\r\n", "\r"]).join(lines + rng.choice([[], [""]]))
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "cp1252"]), "replace")


def write_with_edge_case_rows(source: Path, target: Path) -> None:
    rng = Random(1)
    files = _landing_files(rng)
    rows_by_table = {
        "landing_files": files,
        "feeds": _feeds(),
        "ingest_requests": _ingest_requests(rng, [file["path"] for file in files]),
        "raw_calls": _raw_calls(rng),
        "bulk_lines": _bulk_lines(rng),
        "call_logs": _call_logs(rng),
        "imported_files": [
            {"file_name": name, "imported_at": rng.choice(TIMESTAMPS)}
            for name in NAMES[::3]
        ],
        "export_requests": _export_requests(),
        "charset_samples": [
            {"content": b"", "held_out": held_out} for held_out in (True, False)
        ],
        "file_blocks": _file_blocks(Random(2)),
        "file_locks": _file_locks(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        key_column = table.column_names[0]
        keyed_rows = [
            {key_column: 10**12 + index**3, **row} for index, row in enumerate(rows)
        ]
        rng.shuffle(keyed_rows)
        edge_cases = pa.Table.from_pylist(keyed_rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )


def _padded_with_hyphens(name: str) -> str:
    return " " + name.replace("_", "-")


def _quoted(cell: str, rng: Random) -> str:
    if not set(cell) & set(',"\r\n') and rng.random() < 0.8:
        return cell
    return '"' + cell.replace('"', rng.choice(['""', '""', '\\"'])) + '"'


def _landing_files(rng: Random) -> list[dict]:
    contents = {
        f"{FOLDERS[0]}/case{n}.csv": content for n, content in enumerate(CONTENTS * 3)
    }
    contents["no_folder.csv"] = random_file(rng)
    for path in (f"{folder}/{name}" for folder in FOLDERS for name in NAMES):
        if rng.random() < 0.7:
            contents[path] = rng.choice([random_file(rng)] * 40 + CONTENTS)
    return [
        {
            "path": path,
            "channel": ("local", "remote", "upload")[index % 3],
            "modified_at": rng.choice(TIMESTAMPS),
            "content": content,
        }
        for index, (path, content) in enumerate(contents.items())
    ]


def _feeds() -> list[dict]:
    return [
        {"channel": channel, "folder": folder, "file_suffix": "_odd.csv"}
        for folder in ["/odd/silent", *FOLDERS, FOLDERS[0], "/odd/silent"]
        for channel in ("local", "remote")
    ]


def _ingest_requests(rng: Random, paths: list[str]) -> list[dict]:
    edge_case_targets = [
        *FOLDERS,
        FOLDERS[0],
        "",
        "/odd",
        "/odd/none.csv",
        f"/none/{NAMES[0]}",
    ]
    requests = [
        {"route": route, "target": target, "requested_at": TIMESTAMPS[0]}
        for route in ("path", "monthly", "remote")
        for target in edge_case_targets + rng.choices(paths, k=80)
    ]
    return rng.sample(requests, len(requests))


def _raw_calls(rng: Random) -> list[dict]:
    rows = [
        {name: rng.choice([*CELLS[name], *MARKERS, None]) for name in RAW_COLUMNS}
        for _ in range(600)
    ]
    rows += (
        [
            {"indice": value, "duree_appel": INVALID_INTEGERS[0]}
            for value in INVALID_INTEGERS
        ]
        + [{}]
        + rows[:20]
    )
    return [
        {"file_name": rng.choice(NAMES), "received_at": rng.choice(TIMESTAMPS), **row}
        for row in rows
    ]


def _bulk_lines(rng: Random) -> list[dict]:
    contents = [*CONTENTS[3:], *(random_file(rng, rows=300) for _ in range(6))]
    names = [*NAMES, *(f"bulk{index}.csv" for index in range(len(contents)))]
    return [
        {"file_name": name, "line": line}
        for name, content in zip(names, contents)
        for line in content.decode("utf-8-sig", "replace").split("\n")
    ]


def _call_logs(rng: Random) -> list[dict]:
    end_of_day = datetime(2026, 12, 27, 23, 59, 59, 999_999)
    timestamps = [*TIMESTAMPS, end_of_day, datetime(2026, 12, 31), datetime(1678, 1, 1)]
    values = dict.fromkeys(CALL_KEY_COLUMNS, TEXTS + MARKERS)
    values |= dict.fromkeys(INTEGER_COLUMNS, [0, -5, 2**53 + 1, 2**63 - 1, -(2**63)])
    values |= {
        "date_appel": timestamps,
        "datetime_appel": timestamps,
        "semaine": [-1, 0, 1, 19, 52, 100],
    }
    calls = [
        {name: rng.choice([*values[name], None]) for name in values} for _ in range(300)
    ]
    rows = [
        {"ingest_file": rng.choice(NAMES), **call}
        for call in calls + calls[:12] + [{}] * 3
    ]

    chained_files = [f"chain{index}.csv" for index in rng.sample(range(40), 40)]
    for index, pair in enumerate(zip(chained_files, chained_files[1:])):
        shared_call = {
            "datetime_appel": TIMESTAMPS[1],
            "numero_telephone_clean": str(index),
        }
        rows += [{"ingest_file": name, **shared_call} for name in pair]
    return rows


def _export_requests() -> list[dict]:
    requests = [
        ("date_range", "0001-01-01", "9999-12-31"),
        ("date_range", "2027-01-01", "2025-01-01"),
        ("day", "2026-1-1", None),
        ("day", "2026-12-27 ", None),
        ("week", "", None),
        ("week", "1_2", None),
        ("week", "../1", None),
        ("week_range", "", "\U0001f600"),
        ("week_range", "-", "1"),
        ("ALL", None, None),
    ]
    return [
        {
            "kind": kind,
            "lower_bound": lower,
            "upper_bound": upper,
            "requested_at": TIMESTAMPS[1],
        }
        for kind, lower, upper in requests
    ]


def _file_blocks(rng: Random) -> list[dict]:
    files = [(content, None) for content in CONTENTS[1:]]
    for charset in (*SOURCE_CHARSETS, "UTF-8"):
        text = random_file(rng).decode("utf-8", "ignore")
        files.append(
            (text.encode(charset, "replace") + rng.choice([b"", b"\x81"]), charset)
        )
    blocks = []
    for index, (content, charset) in enumerate(files * 2):
        split_offsets = sorted(rng.choices(range(len(content) + 1), k=4))
        channel = ("local", "remote")[index >= len(files)]
        file = {
            "path": f"/odd/blocks/{index}",
            "channel": channel,
            "stated_charset": charset,
        }
        blocks += [
            {**file, "byte_offset": start, "content": content[start:stop]}
            for start, stop in pairwise([0, *split_offsets, len(content)])
        ]
    invalid_offsets = {
        "gap": (0, 7),
        "overlap": (0, 5),
        "repeat": (0, 0),
        "late": (1, 7),
        "early": (-6, 0),
    }
    return blocks + [
        {
            "path": f"/odd/{name}",
            "channel": "local",
            "byte_offset": offset,
            "content": b"agent\n",
        }
        for name, offsets in invalid_offsets.items()
        for offset in offsets
    ]


def _file_locks() -> list[dict]:
    start = datetime(2027, 1, 5, 7, 42)
    minute = timedelta(minutes=1)
    microsecond = timedelta.resolution
    intervals = [
        (0, start, start + 20 * minute),
        (1, start - minute, start + 20 * minute + microsecond),
        (1, start + 25 * minute, start + 45 * minute),
        (1, start + 80 * minute, None),
        (2, start + microsecond, None),
        (2, start + minute, start - minute),
        (3, start, start + minute),
        (3, start + 20 * minute, None),
        (4, datetime(1900, 1, 1), datetime(2027, 3, 28, 2, 10)),
    ]
    return [
        {
            "path": f"{FOLDERS[folder_index]}/2027-01-04_odd.csv",
            "locked_from": locked_from,
            "locked_until": locked_until,
        }
        for folder_index, locked_from, locked_until in intervals * 2
    ]
