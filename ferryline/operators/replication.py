"""Decode and apply one table's CDC events from a replication topic.

Messages use ``{"schema": ..., "payload": ...}`` envelopes. Numbers are variable-scale decimals,
``{"scale": 2, "value": "AeJA"}``, whose value is a base64 big-endian two's-complement integer.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import exact_col
from ferryline.functions.numbers import (
    decode_base64,
    format_scaled_decimal,
    decode_big_integer,
    decode_signed_long,
)
from ferryline.operators.change_events import IS_EVENT
from ferryline.operators.json_rows import with_parsed_json
from ferryline.operators.rows import (
    align_to_schema,
    repartition_small_scan,
    with_column_once,
)
from ferryline.operators.sequences import KeyedSequence
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

# The column holding the net action of a key's changes, and its possible values.
ACTION_COLUMN = "ferryline_action"
REMOVE, UPDATE, REPLACE = range(3)

_DECIMAL_SCHEMA = "struct<scale: int, value: string>"


@dataclass(frozen=True)
class ReplicatedTable:
    """Maps a table's integer key and string columns to the topic's row image fields."""

    key: str
    key_field: str
    text_fields: Mapping[str, str]

    @classmethod
    def from_pairs(cls, pairs: Sequence[tuple[str, str]]) -> "ReplicatedTable":
        """Build the mapping from (column, image field) pairs, with the key first."""
        (key, key_field), *text_fields = pairs
        return cls(key, key_field, dict(text_fields))

    @property
    def columns(self) -> list[str]:
        """The table's columns, key first."""
        return [self.key, *self.text_fields]

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return ", ".join(
            [f"`{self.key}` bigint", *[f"`{name}` string" for name in self.text_fields]]
        )


def decode_messages(messages_df: DataFrame, table: ReplicatedTable) -> DataFrame:
    """Add ``op``, the table's columns and a ``problem`` code if a message cannot be applied."""
    text_fields_ddl = "".join(
        f", `{field}`: string" for field in table.text_fields.values()
    )
    payload_df = _with_payload(
        messages_df, f"`{table.key_field}`: {_DECIMAL_SCHEMA}{text_fields_ddl}"
    )
    encoded_key = F.expr("IF(op = 'd', before, after)")[table.key_field]
    key_bytes = F.when(encoded_key["scale"] == 0, decode_base64(encoded_key["value"]))
    keyed_df = with_column_once(
        payload_df.withColumn("data", key_bytes),
        "id",
        decode_signed_long(F.col("data")),
    )
    return keyed_df.selectExpr(
        "msg_offset",
        "msg_ts",
        "msg_value",
        "op",
        f"id AS `{table.key}`",
        *[
            f"after.`{field}` AS `{column}`"
            for column, field in table.text_fields.items()
        ],
        f"""CASE WHEN envelope IS NULL THEN IF(msg_value IS NULL, 'tombstone', 'unreadable')
                 WHEN ({IS_EVENT}) IS NOT TRUE THEN 'unknown_op'
                 WHEN id IS NULL THEN 'bad_id' END AS problem""",
    )


def filter_applicable_changes(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that change a row, including duplicates."""
    return decoded_df.filter("problem IS NULL").drop("problem", "msg_value")


def get_latest_changes(changes_df: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest offset for each key.

    Deletes are retained so that they supersede late-arriving older changes.
    """
    value_struct = F.struct(*changes_df.drop(key).columns)
    latest_df = changes_df.groupBy(key).agg(
        F.max_by(value_struct, "msg_offset").alias("latest")
    )
    return latest_df.select(key, "latest.*")


def get_live_rows(latest_df: DataFrame, table: ReplicatedTable) -> DataFrame:
    """Return the non-deleted rows, each with the ``last_offset`` that modified it."""
    return latest_df.filter("op <> 'd'").selectExpr(
        *table.columns, "msg_offset AS last_offset"
    )


def apply_latest_changes(
    snapshot_df: DataFrame, latest_df: DataFrame, table: ReplicatedTable
) -> DataFrame:
    """Apply each key's latest change to a table snapshot as an upsert or delete."""
    existing_df = snapshot_df.select(*table.columns)
    changed_keys_df = latest_df.select(table.key)
    unchanged_df = skew_safe_join(
        existing_df, changed_keys_df, [table.key], table.columns, "left_anti"
    )
    return unchanged_df.unionByName(get_live_rows(latest_df, table).drop("last_offset"))


def flag_conflicts(
    changes_df: DataFrame,
    existing_keys_df: DataFrame,
    table: ReplicatedTable,
    upsert: bool = False,
) -> DataFrame:
    """Add ``was_present`` (the key already existed) and ``is_conflict`` to deduplicated changes.

    ``existing_keys_df`` holds the keys that exist before their first change. After that, the
    latest insert or delete alone determines existence, since it leaves the key present or absent
    even if it is a conflict.
    """
    determines_presence = F.lit(upsert) | (F.col("op") != "u")
    presence_state = F.when(
        determines_presence, F.expr("struct(msg_offset, op <> 'd' AS is_present)")
    )
    sequence = KeyedSequence.of(changes_df, [table.key], "msg_offset").with_earlier_max(
        told=presence_state
    )
    initial_state_df = existing_keys_df.withColumn("at_first", F.lit(True))
    return (
        skew_safe_join(sequence.rows(), initial_state_df, [table.key], ["msg_offset"])
        .withColumn("was_present", F.expr("coalesce(told.is_present, at_first, false)"))
        .withColumn(
            "is_conflict", F.lit(not upsert) & F.expr("(op = 'c') = was_present")
        )
        .drop("told", "at_first")
    )


def compute_net_effects(flagged_df: DataFrame, table: ReplicatedTable) -> DataFrame:
    """Reduce :func:`flag_conflicts` output to each key's string values and ``ACTION_COLUMN``."""
    action = f"CASE WHEN op = 'd' THEN {REMOVE} WHEN was_present THEN {UPDATE} ELSE {REPLACE} END"
    return _collapse_actions(
        flagged_df.filter("NOT is_conflict").withColumn(ACTION_COLUMN, F.expr(action)),
        table,
    )


def apply_net_effects(
    target_df: DataFrame, effects_df: DataFrame, table: ReplicatedTable
) -> DataFrame:
    """Merge batches of :func:`compute_net_effects` output into a table in ``msg_offset`` order."""
    net_df = materialize(_collapse_actions(effects_df, table))
    effect_structs_df = net_df.select(
        table.key, F.struct(ACTION_COLUMN, *table.text_fields).alias("_effect")
    )
    effect = F.col("_effect")
    updated_columns = {
        name: F.when(effect.isNull(), exact_col(name)).otherwise(effect[name])
        for name in table.text_fields
    }
    retained_df = (
        skew_safe_join(target_df, effect_structs_df, [table.key])
        .filter(effect.isNull() | (effect[ACTION_COLUMN] == UPDATE))
        .withColumns(updated_columns)
    )
    return align_to_schema(retained_df, target_df).union(
        align_to_schema(net_df.filter(net_df[ACTION_COLUMN] == REPLACE), target_df)
    )


def build_row_history(messages_df: DataFrame, table: ReplicatedTable) -> DataFrame:
    """Build SCD Type 2 history: each version runs from its insert or update to the next change."""
    changes_df = materialize(
        filter_applicable_changes(decode_messages(messages_df, table)).distinct()
    )
    return (
        KeyedSequence.of(changes_df, [table.key], "msg_offset")
        .with_running_sum("version_no", F.expr("int(op <> 'd')"))
        .with_next("closing", F.struct("msg_offset", "msg_ts", "op"))
        .rows()
        .filter("op <> 'd'")
        .selectExpr(
            table.key,
            "version_no",
            *table.text_fields,
            "msg_offset AS from_offset",
            "closing.msg_offset AS to_offset",
            "msg_ts AS valid_from",
            "closing.msg_ts AS valid_to",
            "closing.op AS closed_by",
        )
    )


def get_rows_as_of(history_df: DataFrame, offset: int) -> DataFrame:
    """Return the :func:`build_row_history` versions that were current after applying ``offset``."""
    not_yet_closed = F.col("to_offset").isNull() | (F.col("to_offset") > offset)
    return history_df.filter((F.col("from_offset") <= offset) & not_yet_closed)


def decode_decimals(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a row per message, image and decimal field, with its exact ``number_text`` or null."""
    decimal_structs = ", ".join(
        f"struct('{image}' AS image, '{field}' AS field_name, {image}.`{field}` AS number)"
        for image in ("before", "after")
        for field in fields
    )
    id_columns = ["msg_offset", "image", "field_name"]
    return (
        _with_payload(
            messages_df, ", ".join(f"`{field}`: {_DECIMAL_SCHEMA}" for field in fields)
        )
        .select("msg_offset", "before", "after")
        .distinct()
        .selectExpr("msg_offset", f"inline(array({decimal_structs}))")
        .filter("number IS NOT NULL")
        .withColumn("data", decode_base64(F.col("number.value")))
        .withColumn("unscaled", decode_big_integer(F.col("data")))
        .select(
            *id_columns,
            format_scaled_decimal(F.col("unscaled"), F.col("number.scale")).alias(
                "number_text"
            ),
        )
    )


def _collapse_actions(actions_df: DataFrame, table: ReplicatedTable) -> DataFrame:
    """Return each key's last action, collapsing an insert followed by updates into ``REPLACE``."""
    last_change = F.max_by(
        F.struct(ACTION_COLUMN, *table.text_fields), "msg_offset"
    ).alias("last")
    only_updates = F.bool_and(F.col(ACTION_COLUMN) == UPDATE).alias("only_updates")
    action = f"IF(last.{ACTION_COLUMN} = {REMOVE} OR only_updates, last.{ACTION_COLUMN}, {REPLACE}) AS {ACTION_COLUMN}"
    text_columns = [f"last.`{name}`" for name in table.text_fields]
    return (
        actions_df.groupBy(table.key)
        .agg(last_change, only_updates)
        .selectExpr(table.key, *text_columns, action)
    )


def _with_payload(messages_df: DataFrame, image_schema: str) -> DataFrame:
    payload_schema = f"struct<op: string, before: struct<{image_schema}>, after: struct<{image_schema}>>"
    parsed_df = with_parsed_json(
        repartition_small_scan(messages_df),
        "envelope",
        "msg_value",
        f"struct<payload: {payload_schema}>",
    )
    return parsed_df.select("*", "envelope.payload.*")
