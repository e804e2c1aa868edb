"""Pure Python reference implementations of rules that cannot be expressed in SQL."""

import base64
import binascii
import json
import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal

SQL_VERBS = ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE")
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def trim(value):
    return value.strip(WHITESPACE) if isinstance(value, str) else value


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def repaired(raw: bytes | None) -> tuple[str, str | None]:
    if raw is None:
        return "missing", None
    for name, codec in (("utf8", "utf-8"), ("shift_jis", "cp932")):
        try:
            return name, raw.decode(codec)
        except UnicodeDecodeError:
            continue
    return "invalid", None


def decode_decimal(field: dict) -> str | None:
    try:
        data = base64.b64decode(field.get("value") or "", validate=True)
    except binascii.Error:
        return None
    if not data or type(field.get("scale")) is not int:
        return None
    return f"{Decimal(f'{int.from_bytes(data, signed=True)}E{-field["scale"]}'):f}"


def parse_csv_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (state == "quoted")
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += char * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else fields


def parse_csv_number(text: str, as_int: bool) -> int | float | None:
    if set(text) - set("0123456789+-.eE"):
        return None
    try:
        number = int(text) if as_int else float(text)
    except ValueError:
        return None
    return (
        number
        if (-(2**63) <= number < 2**63 if as_int else math.isfinite(number))
        else None
    )


def parse_orders(lines: Iterable[dict]) -> Iterator[tuple]:
    """Yield each order's line_id, its 14 typed fields and its count of invalid numeric fields."""
    for line in lines:
        fields = (
            parse_csv_fields(line["line_text"])
            if line["file_name"].endswith(".csv")
            else None
        )
        if fields and len(fields) == 14:
            numbers = {
                i: parse_csv_number(fields[i], i < 9) for i in (6, 8, 9, 10, 11, 12, 13)
            }
            for i, number in numbers.items():
                fields[i] = (0 if i < 9 else 0.0) if number is None else number
            yield line["line_id"], *fields, list(numbers.values()).count(None)


def substitute_placeholders(statement: str, pattern: str, resolve_value) -> str:
    def replace_match(match: re.Match) -> str:
        return match[0] if match[0].startswith("'") else resolve_value(match[0])

    return re.sub(f"'[^']*'|{pattern}", replace_match, statement, flags=re.ASCII)


def inline_parameters(statement: str, detail: str) -> tuple[str, int, int]:
    entries = re.findall(r"\$(\d+) = (NULL|'(?:[^']|'')*')", detail)
    values = {int(position): value for position, value in entries}
    resolved = []

    def resolve_value(placeholder: str) -> str:
        resolved.append(values.get(int(placeholder[1:])))
        return resolved[-1] or "NULL"

    return (
        substitute_placeholders(statement, r"\$\d+", resolve_value),
        len(resolved),
        resolved.count(None),
    )


def format_bind_literal(value: str) -> str:
    if value in ("", "NULL"):
        return "NULL"
    if match := re.fullmatch(
        r"(\d\d-[A-Z]{3}-\d\d [\d.]{9}\d{3})\d{3,6}( [AP]M)", value
    ):
        try:
            timestamp = datetime.strptime(
                match[1] + match[2], "%d-%b-%y %I.%M.%S.%f %p"
            )
        except ValueError:
            return f"'{value}'"
        value = timestamp.isoformat(" ", "milliseconds").rstrip("0").rstrip(".")
    return value if len(value) > 1 and value[0] == value[-1] == "'" else f"'{value}'"


def inline_binds(statement: str, binds: str | None) -> str:
    parts = re.split(r"#(\d+)\(\d+\):", binds or "")
    values = {
        int(k): format_bind_literal(trim(v))
        for k, v in zip(parts[1::2], parts[2::2], strict=True)
    }
    positions = {}
    return substitute_placeholders(
        statement,
        r":(?:[A-Za-z_]\w*|\d+)",
        lambda placeholder: values.get(
            positions.setdefault(placeholder, len(positions) + 1), placeholder
        ),
    )


def expected_audit_feed(rows: Iterable[dict]) -> list[tuple]:
    columns = (
        "audit_ts",
        "userhost",
        "username",
        "action_name",
        "scn",
        "sql_text",
        "sql_bind",
    )
    distinct_rows = {
        tuple(row[column] for column in columns)
        for row in rows
        if row["obj_owner"] == "SHOP" and row["action_name"] in SQL_VERBS[:4]
        if row["sql_text"] is not None
        and not re.search(r"(?i)v\$|dba_", row["sql_text"])
    }
    return [
        (*metadata, inline_binds(text, binds))
        for *metadata, text, binds in distinct_rows
    ]


def parse_log_entries(lines: Iterable[dict]) -> Iterator[dict]:
    """Yield JSON entries in line order, adding line metadata, ``statement`` and ``logged_at``."""
    prefix = (
        r"(?i)^\s*duration:\s*\d+\.\d+\s*ms\s*(bind|execute|parse)\s*(<unnamed>|S_\d+):"
    )
    for line in sorted(lines, key=lambda line: line["line_id"]):
        if (entry := parse_json_object(line["line_text"])) is None or entry.get(
            "message"
        ) is None:
            continue
        try:
            aware_ts = datetime.strptime(
                f"{entry.get('timestamp')}00", "%Y-%m-%d %H:%M:%S.%f %z"
            )
            logged_at = (aware_ts - aware_ts.utcoffset()).replace(tzinfo=None)
        except ValueError:
            logged_at = None
        statement = trim(re.sub(prefix, "", entry["message"]))
        yield entry | line | {"statement": statement, "logged_at": logged_at}


def expected_duplicate_verdicts(
    lines: Iterable[tuple], dedup_window
) -> Iterator[tuple[int, str, int]]:
    """Classify (group, line_id, phase, time) tuples as kept or duplicate, in input order."""
    last_kept = {}
    for group, line_id, phase, time in lines:
        kept_id, kept_phase, kept_time = last_kept.get(group, (None, None, None))
        if kept_phase == "BIND":
            yield line_id, "after_bind", kept_id
        elif (
            kept_phase == phase
            and None not in (time, kept_time)
            and time - kept_time < dedup_window
        ):
            yield line_id, "too_soon", kept_id
        else:
            last_kept[group] = line_id, phase, time
            yield line_id, "kept", line_id


def expected_log_verdicts(entries: Iterable[dict]) -> Iterator[tuple[int, str, int]]:
    group_keys = ("server_name", "session_id", "pid", "vxid", "statement")
    lines = [
        (
            tuple(map(entry.get, group_keys)),
            entry["line_id"],
            entry["ps"],
            entry["logged_at"],
        )
        for entry in entries
        if entry.get("ps") in ("BIND", *SQL_VERBS)
    ]
    return expected_duplicate_verdicts(lines, timedelta(milliseconds=100))


def expected_statement_feed(lines: Iterable[dict]) -> Iterator[tuple]:
    entries = [
        entry
        for entry in parse_log_entries(lines)
        if entry.get("application_name") == "PostgreSQL JDBC Driver"
        if entry["statement"].upper().startswith(SQL_VERBS)
        and "pg_" not in entry["statement"].lower()
    ]
    kept_ids = {
        line_id
        for line_id, verdict, _ in expected_log_verdicts(entries)
        if verdict == "kept"
    }
    for entry in entries:
        if entry["line_id"] in kept_ids:
            host = entry.get("remote_host")
            detail = entry.get("detail")
            text = entry["statement"]
            is_error = entry.get("error_severity") in ("ERROR", "FATAL", "PANIC")
            yield (
                entry["line_id"],
                entry["logged_at"],
                host and host.lower(),
                as_text(entry.get("user")),
                entry["ps"],
                inline_parameters(text, detail)[0] if detail else text,
                entry["message"] if is_error else None,
            )


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
