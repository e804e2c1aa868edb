"""Small edge-case tables. All rows, including the malformed ones, are synthetic test data."""

import base64
import json
import math
import random
import unicodedata
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ABSENT = object()
# Falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "a",
        " a",
        "a\u3000",
        "\xa0a\t",
        "A",
        "a\u200b",
        "\x1fa",
        "é",
        "e\u0301",
    ],
    *[
        "NULL",
        "\\N",
        '"\\N"',
        "<nil>",
        "a,b",
        'say "hi"',
        '"',
        "it's",
        "back\\",
        "#x",
        "a|b",
    ],
    *[
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "😀 wide",
        "\uff5e",
        "x" * 61,
        'long, "text"\n' * 3000,
    ],
]


class FuzzRandom(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def json_text(self, value) -> str:
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        corrupted = [
            text[: len(text) // 2],
            text + " x",
            text + text,
            f"[{text}]",
            "",
            "null",
            "7",
        ]
        return (
            text
            if self.random() < 0.9
            else self.pick(*corrupted, f" {text}\t", "{'op': 'c'}")
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)


def drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def generate_product(rng: FuzzRandom, product_id: int) -> dict:
    return {
        "product_id": product_id,
        "barcode": rng.mostly(
            str(rng.randrange(200)), None, "", " 7", "7\u3000", "😀", "\uff5e"
        ),
        "shop_id": rng.pick(None, 1, 1, 2, -3),
        "parent_id": rng.mostly(
            product_id - 1, None, product_id, product_id + 1, 5, 9999
        ),
        "product_name": rng.mostly(f"item {product_id}", *EDGE_CASE_STRINGS),
        "size_class": rng.pick(None, "", "small", "Small"),
        "price": rng.mostly(
            Decimal(rng.randrange(-600, 600)) / 100, None, Decimal("99999999.99")
        ),
        "stock_qty": rng.mostly(5, None, 0, -32768, -32769, 32767, 32768),
        "weight_kg": rng.pick(
            None, math.nan, math.inf, 0.0, -0.0, 0.5, 0.5000005, 0.500002
        ),
        "tax_rate": rng.pick(
            None, math.nan, -math.inf, 0.1, 0.1 + 5e-10, 0.1 + 5e-9, 1e300
        ),
        "on_sale": rng.mostly(True, False, None),
        "release_date": rng.pick(
            None, date(1500, 2, 28), date(2024, 2, 29), date(9999, 12, 31)
        ),
        "updated_at": rng.pick(
            None,
            DST_GAP_TIMESTAMP,
            DST_GAP_TIMESTAMP + timedelta(microseconds=1),
            datetime(2025, 3, 3),
            datetime(1969, 12, 31, 23, 59, 59, 120000),
        ),
        "update_user_id": rng.pick(None, "u1", "U1"),
        "category_json": rng.pick(
            None,
            "{}",
            '"a"',
            rng.json_text(
                rng.choices(["a", " b", None, 1, True, {"z": 1, "a": []}], k=3)
            ),
            rng.json_text([]),
        ),
        "note": rng.choice(EDGE_CASE_STRINGS),
        "label_raw": rng.pick(
            None,
            b"",
            "棚 1".encode(),
            "①表示ｶﾅ".encode("cp932"),
            b"\x83",
            "\ufffd".encode(),
        ),
    }


def generate_product_tables(rng: FuzzRandom) -> dict[str, list[dict]]:
    source = [
        generate_product(rng, product_id) for product_id in [*range(-120, 150), 2**62]
    ]
    target = [generate_product(rng, product_id) for product_id in (-500, 151, 152, 400)]
    for row in source:
        variant = generate_product(rng, row["product_id"])
        for _ in range(rng.mostly(1, 0, 0, 2)):
            mutated_columns = rng.sample(sorted(variant), rng.pick(0, 0, 1, 3))
            target.append(row | {name: variant[name] for name in mutated_columns})
    return {
        "product_source": source,
        "product_target": [row | {"loaded_at": DST_GAP_TIMESTAMP} for row in target],
    }


def generate_decimal_field(rng: FuzzRandom, unscaled: int, scale: int) -> object:
    num_bytes = unscaled.bit_length() // 8 + rng.mostly(1, 2, 8, 9)
    value = base64.b64encode(unscaled.to_bytes(num_bytes, "big", signed=True)).decode()
    field = drop_absent_fields(
        scale=rng.mostly(scale, scale, scale, 1, "0", 0.5, None, ABSENT),
        value=rng.mostly(value, value, value, "", "*?*", "AQ", "A===", None, ABSENT),
    )
    return rng.mostly(field, field, None, 5, ABSENT)


def sync_messages(rng: FuzzRandom) -> Iterator[dict]:
    def generate_image() -> dict | None:
        product_id = rng.pick(
            1, 1, 1, -1, 128, -(2**63), 2**62, rng.randrange(-130, 160)
        )
        price = rng.pick(0, 5, -5, 123456, 2**63, -(2**63), 10**45, -(10**45) - 1)
        fields = drop_absent_fields(
            ID=generate_decimal_field(rng, product_id, 0),
            NAME=rng.pick(f"item {product_id} ", "other", "", None, ABSENT),
            PRICE=generate_decimal_field(rng, price, rng.pick(0, 2, -2, 30, 60)),
        )
        return rng.mostly(fields, fields, None)

    for offset in rng.sample(range(20_000), 400):
        op = rng.mostly(rng.choice("cuud"), "r", "C", None, ABSENT)
        envelope = {
            "schema": {},
            "payload": drop_absent_fields(
                before=generate_image(), after=generate_image(), op=op
            ),
        }
        yield {
            "msg_offset": offset,
            "msg_ts": DST_GAP_TIMESTAMP + timedelta(minutes=rng.randrange(-3000, 90)),
            "msg_value": rng.mostly(
                rng.json_text(envelope), None, "{}", '{"payload": 3}'
            ),
        }


def generate_change_image(rng: FuzzRandom, uppercase: bool) -> object:
    fields = drop_absent_fields(
        status=rng.pick("NEW", "NEW", " NEW ", "", None),
        amount=rng.pick(5, "5", 5, 1.5, ABSENT),
        memo=rng.mostly(
            "red apple pie", "red maple pie", " ", "a\nb=c|d", "赤い林檎", None
        ),
        dock=rng.mostly(ABSENT, {"z": 1, "a": [True, None]}, []),
        update_user_id=rng.pick("U1", "u2", " u1", "", None, 7, ABSENT),
        delete_user_id=rng.pick("u3", "", None, ABSENT),
        update_datetime=rng.mostly(
            1741487400000001,
            0,
            -1,
            2147483647000000,
            2147483647000001,
            "1700",
            1700.75,
            True,
            None,
        ),
    )
    fields = {
        name.upper() if uppercase else name: value for name, value in fields.items()
    }
    mixed_case = {"Status": "OLD", "Update_User_Id": "u2"}
    return rng.mostly(
        fields, mixed_case | fields, fields | mixed_case, {}, None, ABSENT
    )


def change_messages(rng: FuzzRandom) -> Iterator[dict]:
    for offset in rng.sample(range(20_000), 900):
        is_oracle = rng.pick(True, False)
        source = drop_absent_fields(
            connector=rng.mostly(
                *["oracle" if is_oracle else "postgresql"] * 4, "mysql", ABSENT
            ),
            schema="SHOP",
            table=rng.mostly("SLIP" if is_oracle else "slip", "Other", "", None),
            ts_ms=rng.mostly(
                64_000 * 27_210_740 + 500 * rng.randrange(-30, 30), -1, "9", 2**62
            ),
            scn=rng.mostly(str(rng.randrange(6)), 3, "x", "2.0", ABSENT),
            txId=[offset % 9, str(offset % 9), "", 1.5, True, None, ABSENT][offset % 7],
        )
        body = drop_absent_fields(
            before=generate_change_image(rng, is_oracle),
            after=generate_change_image(rng, is_oracle),
            source=rng.mostly(source, source, source, None, ABSENT),
            op=rng.mostly(rng.choice("cuuud"), "r", "t", ABSENT),
            status=["END", "END", "BEGIN"][offset % 3],
            id=[str(offset % 11), str(offset % 11), offset % 11, ABSENT][offset % 4],
            event_count=[1, 2, offset % 20, "3", ABSENT][offset % 5],
        )
        key = {
            "ID" if is_oracle else "id": rng.pick(1, 1, 1, "1", rng.randrange(20), None)
        }
        topic = "oracle.SHOP.SLIP" if is_oracle else "postgres.public.slip"
        other_topics = [
            "oracle.SHOP.tmp_a",
            "oracle.TMP_B",
            "oracle.SHOP.L$_A",
            "Oracle.SHOP.A",
            "",
            "棚",
        ]
        yield {
            "topic": rng.mostly(
                topic, "postgres.PUBLICITY.a", "postgres.transaction", *other_topics
            ),
            "msg_offset": offset,
            "msg_ts": DST_GAP_TIMESTAMP + timedelta(minutes=30 * rng.randrange(-60, 4)),
            "msg_key": rng.mostly(json.dumps(key), json.dumps(key), None, "{"),
            "msg_value": rng.mostly(*[rng.json_text(body)] * 3, None),
        }


def generate_log_lines(rng: FuzzRandom) -> Iterator[dict]:
    statements = [
        "select '$1', $12, $1, $01, a$, 'it''s $2' from t\nwhere b = $2 ",
        "UPDATE t SET a = 'open $1",
        "SELECT * FROM PG_catalog.x",
        "truncate t",
        "WITH é1 AS (SELECT 1) SELECT $3",
        "",
    ]
    prefixes = [
        "",
        " ",
        "statement: ",
        "DURATION:1.5MS BIND S_3:",
        "duration: 2.0 ms execute a/b: ",
    ]
    details = [
        "Parameters: $1 = '$2 = NULL', $2 = 'it''s', $12 = NULL, $1 = '\\1 $0'",
        "Parameters: $2 = ''",
        "Parameters:",
        "no parameters here",
        "",
    ]
    for line_no in range(900):
        logged_at = DST_GAP_TIMESTAMP + timedelta(
            milliseconds=20 * (line_no + rng.mostly(0, -9, 4, 10**5))
        )
        timestamp_text = logged_at.isoformat(" ", "milliseconds")
        prefix = rng.mostly(
            f"duration: {rng.random():.3f} ms  execute <unnamed>: ", *prefixes
        )
        entry = drop_absent_fields(
            timestamp=rng.mostly(
                f"{timestamp_text} +00",
                f"{timestamp_text} -07",
                f"{timestamp_text} UTC",
                "2025-02-30 01:00:00.000 +00",
                ABSENT,
            ),
            user=rng.mostly("app", "app", None, 5, ["app"]),
            pid=rng.mostly(7, None, ABSENT),
            line_num=rng.mostly(line_no, "1", 1.5, 2**63, -(2**63), True),
            remote_host=rng.pick("WS-1", "ws-1", "ws-2", "", None),
            session_id=rng.mostly("s1", "s2", None),
            vxid=rng.mostly(f"3/{line_no // 30}", None),
            ps=rng.mostly("SELECT", "BIND", "UPDATE", "PARSE", ABSENT),
            error_severity=rng.mostly("LOG", "ERROR", "PANIC", "error", ABSENT),
            message=rng.mostly(
                *[prefix + rng.mostly("SELECT $1", *statements)] * 4, None
            ),
            detail=rng.pick(*details, ABSENT),
            application_name=rng.mostly(
                "PostgreSQL JDBC Driver", "A Debezium", "debezium", ABSENT
            ),
        )
        yield {
            "server_name": rng.mostly("db-1", "db-2", "db-3"),
            "file_name": rng.pick(
                "postgresql-a.json.json", "postgresql-b.json.json", "z.json.json"
            ),
            "file_modified": DST_GAP_TIMESTAMP + timedelta(hours=rng.randrange(2)),
            "line_text": rng.json_text(entry),
        }


def generate_audit_rows(rng: FuzzRandom) -> Iterator[dict]:
    statements = [
        "SELECT :a, :b, :a, '12:30 :c', :1x, a::b, :_z FROM t",
        "UPDATE t SET a = 'open :a",
        "select :1",
        "select * from V$X",
        "select * from Dba_x",
        "",
        None,
    ]
    bind_values = [
        *[
            "",
            " NULL ",
            "null",
            ":b",
            "it's",
            "'quoted'",
            "a\nb",
            "$1 \\1",
            "\u3000wide\u3000",
        ],
        *["09-MAR-25 02.30.00.370900 AM", "04-DEC-69 12.00.00.000000000 AM"],
        *["29-FEB-68 12.59.59.999999 PM", "31-FEB-25 01.00.00.000000 PM"],
        *["04-MAR-25 13.00.00.000000 PM", "04-MAR-25 01.00.00.000 PM"],
    ]
    for entry_id in range(700):
        binds = [
            f" #{rng.randint(1, 5)}(3):{rng.choice(bind_values)}" for _ in range(4)
        ]
        yield {
            "entry_id": entry_id,
            "session_id": rng.randrange(5),
            "audit_ts": rng.pick(
                DST_GAP_TIMESTAMP,
                datetime(2025, 3, 6, 3),
                datetime(2025, 3, 6, 2, 59, 59),
            ),
            "userhost": rng.mostly(rng.pick("WS-1", "ws-1"), "ws-2 ", "", None),
            "username": rng.pick("APP", None),
            "action_name": rng.pick(
                "SELECT", "INSERT", "UPDATE", "DELETE", "LOGON", None
            ),
            "obj_owner": rng.mostly("SHOP", "shop", None),
            "obj_name": rng.mostly("SLIP", "Other", None),
            "sql_text": rng.pick(statements[0], statements[0], *statements),
            "sql_bind": rng.pick("".join(binds), "".join(binds), "", None),
            "scn": rng.pick(None, -1, 0, 2, 3),
        }


def generate_catalog_tables(rng: FuzzRandom) -> dict[str, list[dict]]:
    names = ["Mixed", "MIXED", *[f"T{index}" for index in range(10)]]
    types = {
        "source": [
            "NUMBER",
            "number",
            "VARCHAR2",
            "CHAR",
            "CLOB",
            "RAW",
            "DATE ",
            "XMLTYPE",
        ],
        "target": ["numeric", "smallint", "character varying", "text", "TEXT"],
    }
    columns, keys = [], []
    for schema_id, side, name in [
        (s, d, n) for s in range(4) for d in types for n in names
    ]:
        apply_case = str.lower if side == "target" else str
        table = {"schema_id": schema_id, "side": side, "table_name": apply_case(name)}
        if (side, name) == ("target", "MIXED"):
            table["table_name"] = name
        for column in rng.sample(
            ["ID", "Id", "a", "SEQ_NO", "B"], rng.mostly(5, 0, 2, 4)
        ):
            columns.append(
                table
                | {
                    "column_name": column,
                    "ordinal_no": rng.randint(1, 4),
                    "data_type": rng.mostly(types[side][0], *types[side]),
                    "data_length": rng.pick(None, 0, 10),
                    "data_precision": rng.mostly(None, 4, 5, 9, 10, 18, 19),
                    "data_scale": rng.pick(None, 0, -1, 2),
                    "not_null": rng.mostly(column == "ID", True, False),
                    "parent_table": "whole" if rng.random() < 0.03 else None,
                }
            )
        for kind, key_name in rng.sample(
            [(k, n) for k in "IPUR" for n in ("K1", "k1")], 4
        ):
            suffix = rng.mostly("_idx", "") if (kind, side) == ("I", "target") else ""
            ref_table = apply_case(
                rng.mostly(names[names.index(name) - 1], "GONE", *names)
            )
            for position in range(1, rng.pick(2, 2, 3)):
                keys.append(
                    table
                    | {
                        "key_kind": kind,
                        "key_name": key_name + suffix,
                        "key_position": position,
                        "column_name": rng.pick("ID", "id", "SEQ_NO", "lost"),
                        "ref_table": (
                            rng.mostly(ref_table, None) if kind == "R" else None
                        ),
                        "ref_key_name": rng.mostly("K1", None) if kind == "R" else None,
                    }
                )
    return {"catalog_columns": columns, "catalog_keys": keys}


def landing_lines(rng: FuzzRandom) -> Iterator[dict]:
    texts = [
        "",
        " pad ",
        '"a,b"',
        '"12"" disc"',
        '""',
        "back\\",
        "棚",
        '"' + 'x""' * 9000 + '"',
    ]
    numbers = [
        "",
        " 1",
        "+7",
        "-0",
        "1.",
        ".5",
        "1e3",
        "1e999",
        "NaN",
        "1d",
        "１",
        '"8"',
        "0x1",
    ]
    numbers += [str(2**63 - 1), str(2**63), "0" * 30 + "4"]
    for _ in range(300):
        fields = [rng.mostly("north", *texts) for _ in range(6)]
        fields += [rng.mostly(str(rng.randrange(40)), *numbers), "1/2/2025"]
        fields += [rng.mostly("12", *numbers) for _ in range(rng.mostly(6, 5, 6, 7))]
        fields[2] = rng.mostly(
            fields[2], '"open', 'mid"dle', '"shut"x', ' "late"', "fine"
        )
        yield {
            "file_name": rng.mostly("a.csv", "b.csv", "c.CSV"),
            "line_text": ",".join(fields),
        }
    for page_no in range(60):
        books = [
            drop_absent_fields(
                id=rng.pick(str(page_no), page_no, None),
                name=rng.choice(EDGE_CASE_STRINGS),
                jan=jan,
            )
            for jan in rng.choices(
                ["49", {"b": 1, "a": [2]}, False, ABSENT], k=rng.randrange(11)
            )
        ]
        page = rng.mostly(books, [*books, None], [*books, 1], [{}], {"error": "busy"})
        yield {"file_name": "books.json", "line_text": rng.json_text(page)}


def generate_workbook_tables(rng: FuzzRandom) -> dict[str, list[dict]]:
    phrases = [
        "Đăng nhập",
        "ĐĂNG NHẬP",
        "Đăng nhập ",
        'Lưu "a"',
        "Lưu 「a",
        "café",
        "über",
        "Ỹ",
        "",
    ]
    phrases += [
        unicodedata.normalize("NFD", "Lưu"),
        *[f"Bước {number}" for number in range(20)],
    ]
    translations = [
        None,
        "",
        '"',
        " 「保存」\u3000",
        '「"保存"」',
        '"「保存」"',
        '"" 保存 ""',
        "「a」「b」",
    ]
    cells = [
        {
            "cell_id": cell_id,
            "workbook": rng.pick("a.xlsx", "a.xlsx.xlsx", "axlsx", "b.XLSX"),
            "sheet_name": "one",
            "row_no": cell_id + 1,
            "col_no": 1,
            "cell_text": rng.pick(*phrases, None, "\u3000"),
            "lang_label": rng.pick("vi", "vi", "VI", None),
        }
        for cell_id in range(80)
    ]
    glossary = [
        {
            "entry_id": entry_id,
            "source_text": rng.choice(phrases),
            "translated_text": rng.choice(translations),
            "usage_count": rng.pick(None, 0, 1, 2**31 - 1),
        }
        for entry_id in range(50)
    ]
    return {"sheet_cells": cells, "glossary": glossary}


def generate_sales_tables(rng: FuzzRandom) -> dict[str, list[dict]]:
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.mostly(key % 40, None),
            "o_orderstatus": rng.pick("F", "", None),
            "o_totalprice": rng.pick(None, 0.1 + 0.2, 1e21, -5.0),
            "o_orderdate": rng.pick(
                None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP + timedelta(microseconds=7)
            ),
        }
        for key in range(120)
    ]
    customer = [
        {"c_custkey": key, "c_name": name} for key, name in enumerate(EDGE_CASE_STRINGS)
    ]
    lineitem = [
        {
            "l_orderkey": key,
            "l_linenumber": key % 2 or None,
            "l_extendedprice": float(key % 3),
        }
        for key in [*range(60), *[7] * 30, -(2**63), 2**63 - 1]
    ]
    return {"orders": orders, "customer": customer, "lineitem": lineitem}


def generate_all_tables(seed: int = 1) -> dict[str, list[dict]]:
    def add_line_ids(lines: list[dict]) -> list[dict]:
        return [line | {"line_id": 13 * index} for index, line in enumerate(lines)]

    rng = FuzzRandom(seed)
    watch_names = ["u1", "U1", "u2", "", "nobody", "WS-1", "ws-1", "ws-2"]
    subscriptions = [
        (feed, name) for feed in ("changes", "statements") for name in watch_names
    ]
    tables = {
        **generate_product_tables(rng),
        **generate_catalog_tables(rng),
        **generate_workbook_tables(rng),
        **generate_sales_tables(rng),
        "sync_messages": rng.with_copies(list(sync_messages(rng))),
        "change_messages": rng.with_copies(list(change_messages(rng))),
        "audit_trail": rng.with_copies(list(generate_audit_rows(rng))),
        "pg_log_lines": add_line_ids(rng.with_copies(list(generate_log_lines(rng)))),
        "landing_lines": add_line_ids(rng.with_copies(list(landing_lines(rng)))),
        "feed_subscribers": [
            {"subscriber_id": subscriber_id, "feed": feed, "watch_name": name}
            for subscriber_id, (feed, name) in enumerate(subscriptions)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_all_tables(schema_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write all tables as Parquet, using the schemas of the matching files in ``schema_dir``."""
    return _write_tables(generate_all_tables(seed), schema_dir, output_dir)


def write_empty_tables(schema_dir: str, output_dir: Path) -> str:
    return _write_tables(
        {name: [] for name in generate_all_tables()}, schema_dir, output_dir
    )


def _write_tables(
    tables: dict[str, list[dict]], schema_dir: str, output_dir: Path
) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
