"""Derive row validation rules for target tables from the constraints in the catalog."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ferryline.functions.basics import collect_list_ordered, exact_col
from ferryline.operators.catalog import (
    IS_TARGET,
    TABLE_KEY,
    Catalog,
    pair_foreign_key_columns,
)
from ferryline.operators.rejects import Check, ForeignKeyRule, Rule, UniqueRule

# Reject outcomes in priority order; a row with several violations gets the first that applies.
OUTCOMES = ("null_value", "too_long", "out_of_range", "parent_missing", "key_taken")

_COLUMN_RULES = """stack(4,
    'not_null', int(NULL),
    'max_length', IF(data_type IN ('character', 'character varying'), data_length, NULL),
    'integer_bits', map('smallint', 16, 'integer', 32, 'bigint', 64)[data_type],
    'integer_digits', IF(data_type = 'numeric', data_precision - zeroifnull(data_scale), NULL)
) AS (rule_kind, limit_value)"""
_MAX_DECIMAL_PRECISION = 38


def extract_load_rules(catalog: Catalog) -> DataFrame:
    """Return one row per target table rule, with ``rule_kind``, ``rule_name`` and ``rule_columns``.

    Length and numeric rules have a ``limit_value``. Foreign keys have ``ref_table`` and
    ``ref_columns``, which are null if the referenced key is missing.
    """
    column_rules = (
        catalog.columns.filter(IS_TARGET)
        .selectExpr("*", _COLUMN_RULES)
        .filter("IF(rule_kind = 'not_null', not_null, limit_value IS NOT NULL)")
        .selectExpr(
            *TABLE_KEY,
            "rule_kind",
            "column_name AS rule_name",
            "array(column_name) AS rule_columns",
            "bigint(limit_value) AS limit_value",
        )
    )
    name = F.col("key_name").alias("rule_name")
    position = F.col("key_position")
    columns = collect_list_ordered(F.col("column_name"), position).alias("rule_columns")
    kind = F.expr("IF(key_kind = 'P', 'primary_key', 'unique') AS rule_kind")
    unique_columns = catalog.keys_of_kind("P", "U").filter(IS_TARGET)
    unique_rules = unique_columns.groupBy(*TABLE_KEY, kind, name).agg(columns)
    ref_columns = F.when(
        F.every(F.isnotnull("ref_column")),
        collect_list_ordered(F.col("ref_column"), position),
    )
    foreign_key_rules = (
        pair_foreign_key_columns(catalog)
        .filter(IS_TARGET)
        .groupBy(*TABLE_KEY, F.lit("foreign_key").alias("rule_kind"), name)
        .agg(
            columns,
            F.min("ref_table").alias("ref_table"),
            ref_columns.alias("ref_columns"),
        )
    )
    key_rules = foreign_key_rules.unionByName(unique_rules, allowMissingColumns=True)
    return column_rules.unionByName(key_rules, allowMissingColumns=True)


def collect_rules_by_table(
    rules: DataFrame, schema_id: int, tables: Sequence[str]
) -> dict[str, list[Row]]:
    """Collect :func:`extract_load_rules` rows for ``tables``, skipping unresolved foreign keys."""
    table_rules = rules.filter(
        (F.col("schema_id") == schema_id) & F.col("table_name").isin(list(tables))
    )
    valid_rules = table_rules.filter(
        "rule_kind <> 'foreign_key' OR ref_columns IS NOT NULL"
    ).collect()
    valid_rules.sort(key=lambda rule: (rule.rule_kind, rule.rule_name))
    return {
        table: [rule for rule in valid_rules if rule.table_name == table]
        for table in tables
    }


def build_reject_rules(
    load_rules: Sequence[Row], read_parents: Callable[[str], DataFrame]
) -> list[Rule]:
    """Convert one table's load rules to row checks, each with a reason like ``too_long:name``."""
    rules: list[Rule] = []
    for rule in load_rules:
        name, columns, limit = rule.rule_name, rule.rule_columns, rule.limit_value
        if rule.rule_kind in ("not_null", "primary_key"):
            rules += [
                Check.not_null(f"null_value:{column}", column) for column in columns
            ]
        match rule.rule_kind:
            case "max_length":
                rules.append(Check.max_length(f"too_long:{name}", name, limit))
            case "integer_bits":
                signed_bound = 2 ** (limit - 1)
                rules.append(
                    Check.between(
                        f"out_of_range:{name}", name, -signed_bound, signed_bound - 1
                    )
                )
            case "integer_digits":
                numeric_type = Decimal if abs(limit) < _MAX_DECIMAL_PRECISION else float
                bound = numeric_type(f"1e{limit}")
                is_out_of_range = (exact_col(name) <= -bound) | (
                    exact_col(name) >= bound
                )
                rules.append(Check(f"out_of_range:{name}", is_out_of_range))
            case "foreign_key":
                parent_keys = read_parents(rule.ref_table).select(
                    *map(exact_col, rule.ref_columns)
                )
                rules.append(
                    ForeignKeyRule(f"parent_missing:{name}", columns, parent_keys)
                )
            case "primary_key" | "unique":
                rules.append(UniqueRule(f"key_taken:{name}", columns))
    return rules


def outcome_from_reasons(reasons: Column) -> Column:
    """Return the highest-priority outcome among a row's reasons from :func:`build_reject_rules`."""
    return F.coalesce(
        *[F.when(reasons.rlike(f"(?:^|,){name}:"), name) for name in OUTCOMES]
    )
