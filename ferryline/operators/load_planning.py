"""Order and group the tables of a migration by their foreign keys, all schemas at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.operators.catalog import IS_SOURCE, TABLE_KEY, Catalog
from ferryline.operators.graphs import connected_components, longest_paths
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize


def get_table_references(catalog: Catalog) -> DataFrame:
    """Return the distinct references between known source tables, excluding self-references."""
    tables = catalog.source_tables()
    references = (
        catalog.keys_of_kind("R")
        .filter(f"{IS_SOURCE} AND ref_table <> table_name")
        .select(*TABLE_KEY, "ref_table")
        .distinct()
    )
    for table_column in ("table_name", "ref_table"):
        join_keys = ["schema_id", table_column]
        references = skew_safe_join(
            references,
            tables.toDF(*join_keys),
            join_keys,
            references.columns,
            "left_semi",
        )
    return references


def plan_load_waves(catalog: Catalog) -> DataFrame:
    """Return each source table's number of ``parents`` and the first ``load_wave`` after all of them.

    The wave is null for a table that is in or depends on a cycle, which can only be loaded with
    constraints disabled.
    """
    edges = _build_edges(catalog)
    parent_counts = edges.groupBy("node").count().select("node.*", "count")
    return (
        catalog.source_tables()
        .join(parent_counts, TABLE_KEY, "left")
        .join(longest_paths(edges).select("node.*", "depth"), TABLE_KEY, "left")
        .selectExpr(
            *TABLE_KEY,
            "int(zeroifnull(count)) AS parents",
            "int(IF(count IS NULL, 0, depth)) AS load_wave",
        )
    )


def find_migration_groups(catalog: Catalog) -> DataFrame:
    """Group source tables connected by foreign keys, naming each group after the table that sorts first."""
    components = connected_components(_build_edges(catalog)).select(
        "node.*", "component"
    )
    members = materialize(
        catalog.source_tables()
        .join(components, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            F.coalesce("component.table_name", "table_name").alias("group_name"),
        )
    )
    group_key = ["schema_id", "group_name"]
    sizes = members.groupBy(*group_key).agg(F.count("*").alias("group_size"))
    return skew_safe_join(members, sizes, group_key, TABLE_KEY).select(
        *TABLE_KEY, "group_name", "group_size"
    )


def _build_edges(catalog: Catalog) -> DataFrame:
    edges = get_table_references(catalog).selectExpr(
        "struct(schema_id, table_name) AS node",
        "struct(schema_id, ref_table AS table_name) AS parent",
    )
    return materialize(edges, plain=True)
