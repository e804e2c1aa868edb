"""Source and target catalog metadata, and the migration plans derived from it.

Lists are only collected per table or per key. Databases limit both to a few thousand columns, so
the lists stay bounded regardless of schema size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions import column_types
from ferryline.functions.basics import collect_list_ordered
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

COLUMNS_SCHEMA = (
    "schema_id bigint, side string, table_name string, column_name string, ordinal_no int, "
    "data_type string, data_length int, data_precision int, data_scale int, not_null boolean, "
    "parent_table string"
)
KEYS_SCHEMA = (
    "schema_id bigint, side string, table_name string, key_kind string, key_name string, "
    "key_position int, column_name string, ref_table string, ref_key_name string"
)
TABLE_KEY = ["schema_id", "table_name"]
IS_SOURCE = "side = 'source'"
IS_TARGET = "side = 'target'"


@dataclass(frozen=True)
class Catalog:
    """Source and target column and key metadata for any number of migrated schemas.

    ``side`` is 'source' or 'target'; ``key_kind`` is I (index), P (primary key), U (unique key) or
    R (foreign key); ``parent_table`` is set for partitions. ``table_pattern`` is a case-insensitive
    SQL LIKE pattern that selects the source tables.
    """

    columns: DataFrame
    keys: DataFrame
    table_pattern: str = "%"

    def pinned(self) -> "Catalog":
        """Return a materialized snapshot so that checks do not each re-query the databases."""
        return replace(
            self, columns=materialize(self.columns), keys=materialize(self.keys)
        )

    def source_columns(self) -> DataFrame:
        """Return the columns of the source tables matching ``table_pattern``."""
        return self.columns.filter(IS_SOURCE).filter(
            F.col("table_name").ilike(self.table_pattern)
        )

    def source_tables(self) -> DataFrame:
        """Return one row per source table matching ``table_pattern``."""
        return self.source_columns().select(*TABLE_KEY).distinct()

    def keys_of_kind(self, *kinds: str) -> DataFrame:
        """Return the source and target key columns of the given kinds."""
        return self.keys.filter(F.col("key_kind").isin(*kinds))

    def under_source_name(self, df: DataFrame) -> DataFrame:
        """Return the rows for each source table and its target table, keyed by the source name.

        The target table is matched on schema and lowercased source table name.
        """
        name_mapping = self.source_tables().selectExpr(
            *TABLE_KEY,
            "stack(2, 'source', table_name, 'target', lower(table_name)) AS (side, stored_name)",
        )
        renamed = df.withColumnRenamed("table_name", "stored_name")
        join_keys = ["schema_id", "side", "stored_name"]
        return skew_safe_join(
            renamed, name_mapping, join_keys, ["column_name"], "inner"
        ).drop("stored_name")

    def declared_foreign_keys(
        self, ends: Sequence[str] = ("table_name", "ref_table")
    ) -> DataFrame:
        """Return foreign-key columns, excluding inherited copies on or referencing partitions."""
        partition_metadata = self.columns.filter("parent_table IS NOT NULL")
        partitions = partition_metadata.select("side", *TABLE_KEY).distinct()
        fk_df = self.keys_of_kind("R")
        for table_col in ends:
            join_keys = ["side", "schema_id", table_col]
            fk_df = skew_safe_join(
                fk_df,
                partitions.toDF(*join_keys),
                join_keys,
                fk_df.columns,
                "left_anti",
            )
        return fk_df


def expected_target_type() -> Column:
    """Return the target type for a source column, using the fallback for unmapped types."""
    return F.coalesce(_known_target_type(), F.lit(column_types.FALLBACK_TYPE))


def map_types(catalog: Catalog) -> DataFrame:
    """Map each source column to its target type and length, and flag fallback types."""
    length = F.when(column_types.is_sized(F.col("data_type")), F.col("data_length"))
    return catalog.source_columns().select(
        *TABLE_KEY,
        "column_name",
        expected_target_type().alias("target_type"),
        length.alias("target_length"),
        _known_target_type().isNull().alias("is_fallback"),
    )


def pair_foreign_key_columns(catalog: Catalog) -> DataFrame:
    """Resolve each foreign-key column to its ``ref_column``, or null if that column is missing."""
    join_keys = ["schema_id", "side", "ref_table", "ref_key_name", "key_position"]
    referenced_keys = (
        catalog.keys_of_kind("P", "U")
        .groupBy("schema_id", "side", "table_name", "key_name", "key_position")
        .agg(F.min_by("column_name", "key_kind"))
        .toDF(*join_keys, "ref_column")
    )
    joined = skew_safe_join(
        catalog.declared_foreign_keys(), referenced_keys, join_keys, ["table_name"]
    )
    id_cols = ["schema_id", "side", "table_name", "key_name", "key_position"]
    return joined.select(*id_cols, "column_name", "ref_table", "ref_column")


def plan_comparisons(catalog: Catalog, ignore_cols: Sequence[str] = ()) -> DataFrame:
    """Return the columns to compare for each source table and whether it has a usable key.

    Uses the columns common to both sides, minus ``ignore_cols``, plus the source primary key.
    """
    name = F.lower("column_name").alias("name")
    table_columns = catalog.under_source_name(catalog.columns).select(
        *TABLE_KEY, name, "side"
    )
    pk_columns = (
        catalog.keys_of_kind("P")
        .filter(IS_SOURCE)
        .select(*TABLE_KEY, name, F.lit("key"))
    )
    column_flags = (
        table_columns.union(pk_columns)
        .groupBy(*TABLE_KEY, "name")
        .agg(
            F.expr(f"bool_or({IS_SOURCE}) AS in_source"),
            F.expr(f"bool_or({IS_SOURCE}) AND bool_or({IS_TARGET}) AS common"),
            F.expr("bool_or(side = 'key') AS in_key"),
        )
    )
    is_ignored = F.col("name").isin([column.lower() for column in ignore_cols])
    compare_name = F.when(
        F.col("in_key") | (F.col("common") & ~is_ignored), F.col("name")
    )
    return (
        column_flags.groupBy(*TABLE_KEY)
        .agg(
            F.expr("int(count_if(common)) AS common_count"),
            F.array_join(F.sort_array(F.collect_list(compare_name)), ",").alias(
                "compare_columns"
            ),
            F.expr("bool_or(in_key) AND bool_and(common OR NOT in_key) AS comparable"),
            F.bool_or("in_source").alias("is_table"),
        )
        .filter("is_table")
        .drop("is_table")
    )


def plan_batches(catalog: Catalog) -> DataFrame:
    """Return the column list, large-text flag and safe insert batch size for each source table."""
    column_names = collect_list_ordered(F.lower("column_name"), F.col("ordinal_no"))
    batch_size = column_types.insert_batch_size(
        F.col("column_count"), F.col("has_large_text")
    )
    return (
        catalog.source_columns()
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").cast("int").alias("column_count"),
            F.array_join(column_names, ",").alias("column_list"),
            F.bool_or(column_types.is_large_text(F.col("data_type"))).alias(
                "has_large_text"
            ),
        )
        .withColumn("batch_size", batch_size)
    )


def _known_target_type() -> Column:
    return column_types.known_target_type(
        F.col("data_type"), F.col("data_precision"), F.col("data_scale")
    )
