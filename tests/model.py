"""Brute-force reference model for parsing, cleaning and loading, one character and file at a time."""

import codecs
import re
from dataclasses import dataclass, field, replace
from datetime import datetime
from decimal import Decimal

from pandas.io.parsers.readers import STR_NA_VALUES

from ringledger.functions.charsets import SOURCE_CHARSETS
from ringledger.schema import CALL_KEY_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS


@dataclass(frozen=True)
class ModelDialect:
    remote: bool = False
    sample: int | None = None
    keeps_comments: bool = False
    drops_overlong: bool = False


LOCAL = ModelDialect()
REMOTE = ModelDialect(
    remote=True, sample=20_000, keeps_comments=True, drops_overlong=True
)
WITH_COMMENTS = ModelDialect(keeps_comments=True, drops_overlong=True)
QUARANTINING = ModelDialect(keeps_comments=True, sample=10_000)


def dialect_for_file(file) -> ModelDialect:
    return REMOTE if file.channel == "remote" else LOCAL


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def parent_folder(path: str) -> str:
    return path.rpartition("/")[0]


def is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def column_name(cell: str) -> str:
    normalized = cell.strip().lower().replace(" ", "_").replace("-", "_")
    return "".join(
        char for char in normalized if char == "_" or char.isascii() and char.isalnum()
    )


def detect_charset(content: bytes, sample_size: int | None = None) -> str:
    sample = content[:sample_size]
    # A truncated sample is valid UTF-8 if continuation bytes could complete its last character.
    suffixes = [b""]
    if sample != content:
        suffixes += [byte * count for byte in (b"\x80", b"\xbf") for count in (1, 2, 3)]
    return (
        "utf-8"
        if any(can_decode(sample + suffix, "utf-8") for suffix in suffixes)
        else "windows-1252"
    )


def can_decode(content: bytes, charset: str) -> bool:
    try:
        content.decode(charset)
    except UnicodeDecodeError:
        return False
    return True


def decode(content: bytes, charset: str, errors: str = "strict") -> str:
    bom = "\ufeff".encode(charset) if charset.startswith("utf") else b""
    return codecs.decode(content.removeprefix(bom), charset, errors)


def parse(text: str, remote: bool = False) -> tuple[list[list[str]], bool]:
    """Return the CSV records before the first quoting error, and whether an error was found."""
    records = []
    fields = [""]
    state = "start"
    start = 0
    is_escaped = False
    for position, char in enumerate([*text, None]):
        if char is None and (is_escaped or state == "quoted"):
            return records, True
        if is_escaped:
            fields[-1] += char
            is_escaped = False
        elif char == "\\" and not remote and state != "closed":
            is_escaped = True
            state = "quoted" if state == "quoted" else "plain"
        elif state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "start"
        elif char in ("\r", "\n", None):
            if (
                text[start:position].strip(" \t")
                if remote
                else ",".join(fields).strip()
            ):
                records.append(fields)
            fields, state, start = [""], "start", position + 1
        elif state == "closed" and not remote:
            return records, True
        else:
            fields[-1] += char
            state = "plain"
    return records, False


def truncate_at_comment(text: str) -> str:
    lines = [line.split(",") for line in text.splitlines()]
    comment_index = (
        lines[0].index("COMMENTAIRE") if lines and "COMMENTAIRE" in lines[0] else None
    )
    return "\n".join(",".join(fields[:comment_index]) for fields in lines)


def parse_integer(cell: str | None) -> tuple[int | None, str | None]:
    """Parse a cell as a 64-bit integer and return ``(value, error_type)``."""
    text = (cell or "").strip()
    if re.fullmatch(r"(?ai)[+-]?inf(inity)?", text):
        return None, "infinite"
    if not re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None, None
    number = Decimal(text)
    if number != number.to_integral_value():
        return None, "fraction"
    return (int(number), None) if -(2**63) <= number < 2**63 else (None, "out_of_range")


def parse_timestamp(day: str | None, time: str | None) -> datetime | None:
    pattern = r"(?a)(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?)(?::(\d\d?))?"
    match = re.fullmatch(pattern, f"{day} {time}")
    if not match or not 1678 <= int(match[1]) <= 2261:
        return None
    try:
        return datetime(*map(int, match.groups("0")))
    except ValueError:
        return None


def clean(row: dict[str, str | None]) -> tuple:
    """Clean a row into the call table's columns after ``ingest_file``.

    Null markers must already have been replaced with ``None``.
    """
    call = {name: (row[name] or "").strip() or None for name in RAW_COLUMNS}
    call |= {name: parse_integer(call[name])[0] for name in INTEGER_COLUMNS}
    day = parse_timestamp(call["date_appel"], "0:0")
    digits = "".join(filter(str.isdecimal, call["numero_telephone"] or ""))
    call |= {
        "date_appel": day,
        "datetime_appel": parse_timestamp(call["date_appel"], call["heure_appel"]),
        "semaine": day and day.isocalendar().week,
        "numero_telephone_clean": digits or None,
    }
    return tuple(call[name] for name in CALL_KEY_COLUMNS)


@dataclass(frozen=True)
class ParsedFile:
    """A file parsed with one dialect. ``records`` and ``rows`` exclude any the dialect drops."""

    verdict: str
    charset: str | None = None
    header: list[str] | None = None
    records: list[list[str]] = field(default_factory=list)
    rows: list[dict[str, str | None]] = field(default_factory=list)

    @property
    def is_intact(self) -> bool:
        return self.verdict not in ("unreadable", "broken_quoting", "no_header")

    @property
    def calls(self) -> list[tuple]:
        return [clean(row) for row in self.rows]


def read(
    content: bytes | None, dialect: ModelDialect, charset: str | None = None
) -> ParsedFile:
    if content is None:
        return ParsedFile("unreadable")
    charset = charset or detect_charset(content, dialect.sample)
    text = decode(content, charset, "ignore" if dialect.remote else "replace")
    records, is_malformed = parse(
        truncate_at_comment(text) if dialect.remote else text, dialect.remote
    )
    if is_malformed or not records:
        verdict = "broken_quoting" if is_malformed else "no_header"
        return ParsedFile(verdict, charset, records[0] if records else None)

    header, *records = records
    if dialect.drops_overlong:
        records = [record for record in records if len(record) <= len(header)]
    rows = [_cells(header, record, dialect) for record in records]
    parsed = ParsedFile("sound", charset, header, records, rows)
    column_names = set(map(column_name, header))
    if len(column_names) < len(header):
        return replace(parsed, verdict="repeated_column")
    if not column_names <= set(RAW_COLUMNS):
        return replace(parsed, verdict="unknown_column")
    if any(parse_integer(row[name])[1] for row in rows for name in INTEGER_COLUMNS):
        return replace(parsed, verdict="integer_fault")
    return parsed


def _cells(
    header: list[str], record: list[str], dialect: ModelDialect
) -> dict[str, str | None]:
    null_markers = STR_NA_VALUES if dialect.remote else ("", "NA", "NULL")
    cells = {}
    for raw_name, cell in zip(header, record):
        if dialect.keeps_comments or raw_name.strip().upper() != "COMMENTAIRE":
            cells.setdefault(
                column_name(raw_name), None if cell in null_markers else cell
            )
    return {name: cells.get(name) for name in RAW_COLUMNS}


@dataclass
class ArchivedFile:
    path: str
    channel: str
    charset: str | None
    content: bytes | None = b""


def assemble_archived_files(blocks) -> list[ArchivedFile]:
    """Reassemble blocks into files, ordered by path, keeping each declared charset if supported."""
    files = {}
    for block in sorted(blocks, key=lambda b: (b.path, b.byte_offset, b.block_id)):
        charset = (
            block.stated_charset if block.stated_charset in SOURCE_CHARSETS else None
        )
        file = files.setdefault(
            block.path, ArchivedFile(block.path, block.channel, charset)
        )
        is_contiguous = file.content is not None and block.byte_offset == len(
            file.content
        )
        file.content = file.content + block.content if is_contiguous else None
    return list(files.values())


@dataclass(frozen=True)
class Outcome:
    status: str
    row_count: int | None = None
    charset: str | None = None


class Loader:
    """Reference loader that processes load attempts sequentially."""

    def __init__(self, files, ledger):
        self.files = {file.path: file for file in files}
        self.known_names = {entry.file_name for entry in ledger}
        self.loaded: dict[str, ParsedFile] = {}

    def attempt(
        self, path: str, dialect: ModelDialect | None = None, if_absent: str = "error"
    ) -> Outcome:
        name = base_name(path)
        if name in self.known_names or name in self.loaded:
            return Outcome("skipped")
        if path not in self.files:
            return Outcome(if_absent)
        file = self.files[path]
        parsed = read(
            file.content,
            dialect or dialect_for_file(file),
            getattr(file, "charset", None),
        )
        if parsed.verdict != "sound":
            return Outcome("error")
        self.loaded[name] = parsed
        return Outcome("success", len(parsed.rows), parsed.charset)

    def sweep(self, files, dialect: ModelDialect | None = None) -> None:
        for file in files:
            if is_csv(file.path):
                self.attempt(file.path, dialect)

    def calls(self) -> list[tuple]:
        return [
            (name, *call)
            for name, parsed in self.loaded.items()
            for call in parsed.calls
        ]
