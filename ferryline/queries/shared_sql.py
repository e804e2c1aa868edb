"""DuckDB SQL fragments shared by multiple queries."""


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def json_of_type(expr: str, json_type: str = "OBJECT") -> str:
    """Return SQL that casts ``expr`` to JSON, yielding null if invalid or not of ``json_type``."""
    parsed = f"try_cast({expr} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = '{json_type}' THEN {parsed} END"


# Defines sync_changes: deduplicated product change events from the replication topic.
SYNC_CHANGES_CTE = f"""
sync_payloads AS (
    SELECT msg_offset, msg_ts, {json_of_type("msg_value")} -> 'payload' AS payload,
           payload ->> 'op' AS op,
           CASE op WHEN 'd' THEN payload -> '$.before.ID' ELSE payload -> '$.after.ID' END AS id,
           try(from_base64(id ->> 'value')) AS id_bytes
    FROM (SELECT DISTINCT * FROM sync_messages)
),
sync_changes AS (
    SELECT msg_offset, msg_ts, op, payload ->> '$.after.NAME' AS product_name,
           try((('0x' || hex(id_bytes))::UBIGINT::HUGEINT
                - if(hex(id_bytes) >= '8', 1::HUGEINT << (8 * octet_length(id_bytes)), 0))::BIGINT)
               AS product_id
    FROM sync_payloads
    WHERE op IN ('c', 'u', 'd') AND (id -> 'scale')::VARCHAR = '0'
      AND octet_length(id_bytes) BETWEEN 1 AND 8
)"""
