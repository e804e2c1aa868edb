"""Compare the schema of each source table with that of its migrated target table.

A single shuffle collects both sides of each table into one row. Every check is an expression on
that row's arrays, which stay small because databases limit the number of columns per table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import evaluate_once
from ferryline.functions.column_types import is_sized
from ferryline.operators.catalog import (
    IS_SOURCE,
    TABLE_KEY,
    Catalog,
    expected_target_type,
)

INDEX_SUFFIX = "_IDX"
CHECKS = ("columns", "not_null", "indexes", "foreign_keys", "primary_key")

_SIDES = ("source", "target")


def diff_columns(catalog: Catalog) -> DataFrame:
    """Find columns that exist on only one side or have the wrong target ``type`` or ``length``."""
    return _pair_tables(catalog).select(*TABLE_KEY, F.inline(_column_findings()))


def diff_not_null(catalog: Catalog) -> DataFrame:
    """Find columns that are NOT NULL on one side and nullable or missing on the other."""
    return (
        _pair_tables(catalog)
        .select(*TABLE_KEY, F.inline(_not_null_findings()))
        .drop("finding")
    )


def list_index_columns(catalog: Catalog) -> DataFrame:
    """List the indexes of each source table and its target, with uppercase ``columns`` in order."""
    return _pair_tables(catalog, "I").select(
        *TABLE_KEY, F.inline(F.concat(*map(_indexes, _SIDES)))
    )


def diff_indexes(catalog: Catalog, suffix: str = INDEX_SUFFIX) -> DataFrame:
    """Find indexes that are unmatched or whose columns differ. Target names end in ``suffix``."""
    return _pair_tables(catalog, "I").select(
        *TABLE_KEY, F.inline(_index_findings(suffix))
    )


def diff_foreign_keys(catalog: Catalog) -> DataFrame:
    """Find foreign keys on only one side, matching by columns and referenced table, not by name.

    The finding is ``other_table`` if the same columns reference a different table on the other
    side, ``other_columns`` if different columns reference the same table, and ``missing`` otherwise.
    """
    return _pair_tables(catalog, "R").select(
        *TABLE_KEY, F.inline(_foreign_key_findings())
    )


def compare_primary_keys(catalog: Catalog) -> DataFrame:
    """Compare each table's source and target primary keys by column count, then by position."""
    comparison_df = _pair_tables(catalog, "P").select(
        *TABLE_KEY, F.inline(_primary_key_comparison())
    )
    return comparison_df.withColumnRenamed("finding", "status").fillna(
        "match", "status"
    )


def diff_schemas(catalog: Catalog) -> DataFrame:
    """Return each source table's ``findings`` array: ``check``, ``finding``, JSON ``details``."""
    findings_per_check = (
        _column_findings(),
        _not_null_findings(),
        _index_findings(INDEX_SUFFIX),
        _foreign_key_findings(),
        _filter_findings(_primary_key_comparison()),
    )

    def normalize_findings(check: str, findings: Column) -> Column:
        return F.transform(
            findings,
            lambda result: _named_struct(
                check=F.lit(check),
                finding=result["finding"],
                details=F.to_json(result.dropFields("finding")),
            ),
        )

    findings = F.concat(*map(normalize_findings, CHECKS, findings_per_check)).alias(
        "findings"
    )
    return _pair_tables(catalog, "I", "P", "R").select(*TABLE_KEY, findings)


def explode_findings(diff_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`diff_schemas` into one row per finding."""
    return diff_df.select(*TABLE_KEY, F.inline("findings"))


def summarize_checks(diff_df: DataFrame) -> DataFrame:
    """Report which checks passed for each source table, with ``status`` OK if all passed."""
    return diff_df.select(
        *TABLE_KEY,
        *[
            (~F.array_contains("findings.check", check)).alias(f"{check}_ok")
            for check in CHECKS
        ],
        F.when(F.size("findings") == 0, "OK").otherwise("ERROR").alias("status"),
    )


def _pair_tables(catalog: Catalog, *key_kinds: str) -> DataFrame:
    """Collect ``source_`` and ``target_`` arrays of ``columns`` and ``keys`` per selected table.

    Each source table is paired with the target table in the same schema with its lowercased name.
    """
    length = F.zeroifnull("data_length")
    column = _named_struct(
        name=F.lower("column_name"),
        stored=F.col("column_name"),
        type=F.when(F.expr(IS_SOURCE), expected_target_type()).otherwise(
            F.col("data_type")
        ),
        length=F.when(~F.expr(IS_SOURCE) | is_sized(F.col("data_type")), length),
        required=F.col("not_null"),
        in_partition=F.col("parent_table").isNotNull(),
    )
    key = F.struct(
        "key_position",
        F.upper("column_name").alias("name"),
        "key_kind",
        "key_name",
        "ref_table",
    )
    keys_df = catalog.keys_of_kind(*set(key_kinds) - {"R"})
    if "R" in key_kinds:
        foreign_keys_df = catalog.declared_foreign_keys(ends=["ref_table"])
        keys_df = keys_df.unionByName(foreign_keys_df.filter("ref_table IS NOT NULL"))
    entries_df = catalog.columns.select(
        *TABLE_KEY, "side", column.alias("columns")
    ).unionByName(
        keys_df.select(*TABLE_KEY, "side", key.alias("keys")), allowMissingColumns=True
    )
    source_table_name = F.expr(
        f"IF({IS_SOURCE} AND columns IS NOT NULL, table_name, NULL)"
    )
    tables_df = (
        entries_df.groupBy("schema_id", F.lower("table_name").alias("partner"))
        .agg(
            F.collect_list(F.struct("side", "table_name", "columns", "keys")).alias(
                "entries"
            ),
            F.collect_set(source_table_name).alias("sources"),
        )
        .withColumn("table_name", F.explode("sources"))
        .filter(F.col("table_name").ilike(catalog.table_pattern))
    )
    array_exprs = [
        f"filter(entries, e -> e.side = '{side}' AND e.table_name = {name}"
        f" AND e.{kind} IS NOT NULL).{kind} AS {side}_{kind}"
        for side, name in zip(_SIDES, ("table_name", "partner"), strict=True)
        for kind in ("columns", "keys")
    ]
    return tables_df.selectExpr(*TABLE_KEY, *array_exprs)


def _column_findings() -> Column:
    def compare_columns(source: Column, target: Column) -> Column:
        findings = F.array(
            F.when(target["stored"].isNull(), "source_only"),
            F.when(source["stored"].isNull(), "target_only"),
            F.when(source["type"] != target["type"], "type"),
            F.when(source["length"] != target["length"], "length"),
        )
        names = {"source_column": source["stored"], "target_column": target["stored"]}
        return F.transform(
            F.array_compact(findings),
            lambda finding: _named_struct(**names, finding=finding),
        )

    return F.flatten(
        _full_join_arrays(
            F.col("source_columns"), F.col("target_columns"), compare_columns
        )
    )


def _not_null_findings() -> Column:
    def get_not_null_columns(side: str) -> Column:
        return F.filter(f"{side}_columns", lambda column: column["required"])["name"]

    def find_mismatches(side: str, other_side: str) -> Column:
        return F.transform(
            F.array_except(
                get_not_null_columns(side), get_not_null_columns(other_side)
            ),
            lambda name: _named_struct(
                column_name=name,
                required_in=F.lit(side),
                other_side=F.when(
                    F.exists(f"{other_side}_columns.name", name.eqNullSafe), "nullable"
                ).otherwise("absent"),
                finding=F.lit(f"required_in_{side}"),
            ),
        )

    return F.concat(
        find_mismatches("source", "target"), find_mismatches("target", "source")
    )


def _indexes(side: str) -> Column:
    index_rows = _key_rows(side, "I")
    return F.transform(
        F.array_distinct(index_rows["key_name"]),
        lambda name: _named_struct(
            side=F.lit(side),
            key_name=name,
            columns=_names_in_order(
                F.filter(index_rows, lambda row: row["key_name"].eqNullSafe(name))
            ),
        ),
    )


def _index_findings(suffix: str) -> Column:
    def get_indexes_with_join_key(side: str, name_suffix: str) -> Column:
        return F.transform(
            _indexes(side),
            lambda index: index.withField(
                "name", F.lower(F.concat(index["key_name"], F.lit(name_suffix)))
            ),
        )

    def compare_indexes(source: Column, target: Column) -> Column:
        source_columns = source["columns"]
        target_columns = target["columns"]
        return _named_struct(
            source_index=source["key_name"],
            target_index=target["key_name"],
            finding=F.when(target_columns.isNull(), "source_only")
            .when(source_columns.isNull(), "target_only")
            .when(
                _to_sorted_set(source_columns) != _to_sorted_set(target_columns),
                "columns",
            ),
            source_columns=F.array_join(source_columns, ","),
            target_columns=F.array_join(target_columns, ","),
        )

    return _filter_findings(
        _full_join_arrays(
            get_indexes_with_join_key("source", suffix),
            get_indexes_with_join_key("target", ""),
            compare_indexes,
        )
    )


def _foreign_key_findings() -> Column:
    def get_foreign_keys(side: str) -> Column:
        def get_constraint_id(row: Column) -> Column:
            return _named_struct(name=row["key_name"], table=row["ref_table"])

        def build_key_struct(row: Column) -> Column:
            names = F.filter(
                fk_rows,
                lambda other: get_constraint_id(other) == get_constraint_id(row),
            )["name"]
            return _named_struct(
                side=F.lit(side),
                key_columns=F.array_join(_to_sorted_set(names), ","),
                ref_table=F.upper(row["ref_table"]),
            )

        fk_rows = _key_rows(side, "R")
        is_partition = F.array_contains(f"{side}_columns.in_partition", True)
        declared_keys = F.array_distinct(F.transform(fk_rows, build_key_struct))
        return F.when(is_partition, F.array()).otherwise(declared_keys)

    def add_finding(key: Column, all_keys: Column) -> Column:
        other_side_keys = F.filter(all_keys, lambda other: other["side"] != key["side"])
        return key.withField(
            "finding",
            F.when(
                F.exists(
                    other_side_keys,
                    lambda other: other.withField("side", key["side"]) == key,
                ),
                None,
            )
            .when(
                F.array_contains(other_side_keys["key_columns"], key["key_columns"]),
                "other_table",
            )
            .when(
                F.array_contains(other_side_keys["ref_table"], key["ref_table"]),
                "other_columns",
            )
            .otherwise("missing"),
        )

    return evaluate_once(
        F.concat(*map(get_foreign_keys, _SIDES)),
        lambda all_keys: _filter_findings(
            F.transform(all_keys, lambda key: add_finding(key, all_keys))
        ),
    )


def _primary_key_comparison() -> Column:
    def compare_keys(source: Column, target: Column) -> Column:
        matches = F.zip_with(
            source, target, lambda source_name, target_name: source_name == target_name
        )
        same_length = F.size(source) == F.size(target)
        first_difference = F.when(
            same_length, F.nullifzero(F.array_position(matches, False)).cast("int")
        )
        return _named_struct(
            source_key=F.array_join(source, ","),
            target_key=F.array_join(target, ","),
            finding=F.when(~same_length, "length").when(source != target, "position"),
            first_difference=first_difference,
        )

    return F.zip_with(
        *[F.array(_names_in_order(_key_rows(side, "P"))) for side in _SIDES],
        compare_keys,
    )


def _full_join_arrays(
    source: Column, target: Column, compare: Callable[[Column, Column], Column]
) -> Column:
    """Full outer join two arrays on ``name`` and ``compare`` each pair; a missing side is null."""

    def pair_with_matches(left: Column) -> Column:
        matches = F.filter(target, lambda right: right["name"] == left["name"])
        return F.zip_with(
            F.array(left),
            matches,
            lambda _, right: _named_struct(one=left, other=right),
        )

    def is_unmatched(right: Column) -> Column:
        return ~F.array_contains(source["name"], right["name"]).eqNullSafe(True)

    unmatched = F.filter(target, is_unmatched)
    pairs = F.concat(
        F.flatten(F.transform(source, pair_with_matches)),
        F.transform(
            unmatched, lambda right: _named_struct(one=F.lit(None), other=right)
        ),
    )
    return F.transform(pairs, lambda pair: compare(pair["one"], pair["other"]))


def _key_rows(side: str, kind: str) -> Column:
    return F.filter(f"{side}_keys", lambda row: row["key_kind"] == kind)


def _names_in_order(key_rows: Column) -> Column:
    return F.array_compact(F.sort_array(key_rows)["name"])


def _to_sorted_set(names: Column) -> Column:
    return F.sort_array(F.array_distinct(names))


def _filter_findings(results: Column) -> Column:
    return F.filter(results, lambda result: result["finding"].isNotNull())


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
