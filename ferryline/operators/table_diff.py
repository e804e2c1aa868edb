"""Compare two tables by key, column by column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField

from ferryline.errors import ConfigurationError, require_non_blank
from ferryline.functions.basics import exact_col, quote_identifier
from ferryline.functions.values import (
    NESTED_TYPES,
    TIMESTAMP_TYPES,
    TOLERANCES,
    to_text,
    digest,
    trim_if_string,
)
from ferryline.operators.rows import rename_columns, create_report_df, with_column_once
from ferryline.sources.scratch import materialize

STATUSES = ("target_only", "source_only", "repeated", "changed")

# The hash prefilter tracks candidate keys in this many buckets, which bounds the broadcast size.
_SCREEN_BUCKETS = 2**22
_CELL_SCHEMA = (
    "struct<column_name: string, source_text: string, target_text: string, "
    "source_number: double, target_number: double>"
)
_WIDENING_FAMILIES = (NumericType, (DateType, *TIMESTAMP_TYPES))


@dataclass(frozen=True)
class TableDiff:
    """The result of :func:`compare_tables`, with methods to build reports from it."""

    keys: Sequence[str]
    fields: Sequence[StructField]
    compared: DataFrame
    sizes: DataFrame
    has_identical_keys: bool

    @property
    def differences(self) -> DataFrame:
        """The mismatched keys, with their source and target rows."""
        return self.compared.filter("status IS NOT NULL")

    def pinned(self, with_values: bool = True) -> "TableDiff":
        """Materialize the diff so that later reports do not rescan either table."""
        drop_cols = [] if with_values else ["source", "target"]
        if not self.has_identical_keys:
            return replace(
                self, compared=materialize(self.differences.drop(*drop_cols))
            )
        observation = Observation()
        count_cols = self.sizes.columns
        totals = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
        observed_diff = replace(
            self, compared=self.compared.observe(observation, *totals)
        )
        differences_df = materialize(observed_diff.differences.drop(*drop_cols))
        counts = [[observation.get[name] for name in count_cols]]
        sizes_df = create_report_df(
            differences_df.sparkSession, counts, self.sizes.schema.toDDL()
        )
        return replace(
            self, compared=differences_df, sizes=sizes_df, has_identical_keys=False
        )

    def rows(self) -> DataFrame:
        """Return the status, differing columns and row counts of each mismatched key."""
        diff_fields = F.when(
            F.col("status") == "changed", F.array_join("differing", ",")
        )
        return self.differences.select(
            "key.*",
            "status",
            diff_fields.alias("diff_fields"),
            "source_rows",
            "target_rows",
        )

    def summary(self) -> DataFrame:
        """Return one row with both row counts, the key count per status, and ``is_identical``."""
        count_cols = [f"{status}_ids" for status in STATUSES]
        status_counts_df = self.differences.selectExpr(
            *[f"count_if(status = '{status}') AS {status}_ids" for status in STATUSES],
            "-sum(source_rows) AS equal_ids",
        )
        sizes_df = self.sizes.withColumn("equal_ids", F.col("source_rows"))
        return (
            _merge_partial_counts(sizes_df, status_counts_df)
            .select("source_rows", "target_rows", *count_cols, "equal_ids")
            .withColumn("is_identical", F.greatest(*count_cols) == 0)
        )

    def values(self) -> DataFrame:
        """Return both values of each differing cell: floats as numbers, other types as strings."""
        source = F.col("source")
        target = F.col("target")
        differing = F.col("differing")
        null_texts, null_numbers = (
            [F.lit(None).cast(data_type)] * 2 for data_type in ("string", "double")
        )

        def build_cell_diff(field: StructField) -> Column:
            value_pair = source[field.name], target[field.name]
            if field.dataType in TOLERANCES:
                output_cols = [*null_texts, *value_pair]
            else:
                output_cols = [
                    *[to_text(value, field.dataType) for value in value_pair],
                    *null_numbers,
                ]
            name = F.lit(field.name)
            return F.when(
                F.array_contains(differing, name),
                F.struct(name, *output_cols).cast(_CELL_SCHEMA),
            )

        require_non_blank(compared_columns=self.fields)
        cell_diffs = F.array_compact(F.array(*map(build_cell_diff, self.fields)))
        return self.differences.filter("status = 'changed'").select(
            "key.*", F.inline(cell_diffs)
        )

    def by_column(self) -> DataFrame:
        """Count the values lost (null in target), filled (null in source) or altered per column."""
        require_non_blank(compared_columns=self.fields)
        source_null = "source_text IS NULL AND source_number IS NULL"
        target_null = "target_text IS NULL AND target_number IS NULL"
        diff_counts_df = self.values().selectExpr(
            "column_name",
            "1L AS differing",
            f"bigint({target_null}) AS lost",
            f"bigint({source_null}) AS filled",
        )
        unpaired_df = self.differences.filter("status <> 'changed'").selectExpr(
            "-sum(source_rows)"
        )
        column_name = F.explode(F.lit([field.name for field in self.fields]))
        compared_counts_df = (
            self.sizes.selectExpr("source_rows AS compared")
            .union(unpaired_df)
            .select(column_name.alias("column_name"), "compared")
        )
        return _merge_partial_counts(
            compared_counts_df, diff_counts_df, "column_name"
        ).withColumn("altered", F.expr("differing - lost - filled"))


def compare_tables(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    where: str | None = None,
    compare: Sequence[str] = (),
    ignore: Sequence[str] = (),
    screen: bool = False,
) -> TableDiff:
    """Compare the rows matching ``where`` by ``keys``. Column names are case-insensitive.

    Compares the ``compare`` columns (all shared columns by default), excluding ``ignore``. Strings
    are trimmed, including keys; equality is null-safe; floats are compared with a small tolerance.
    Keys duplicated on either side are reported but not compared, so they never cause fan-out.

    ``screen`` enables a hash prefilter that shuffles only two 64-bit hashes per row and treats rows
    with matching hashes as equal. It risks hash collisions and scans both tables twice, but pays
    off when rows are wide and no more than about a million keys differ.
    """
    keys = _normalise_names(keys)
    require_non_blank(keys=keys)
    if where:
        source_df, target_df = source_df.filter(where), target_df.filter(where)
    source_df, target_df = rename_columns(source_df, str.lower), rename_columns(
        target_df, str.lower
    )
    value_cols = resolve_compare_columns(
        source_df.columns, target_df.columns, keys, compare, ignore
    )

    union_df = union_sides(
        *_align_for_comparison(source_df, target_df, [*keys, *value_cols])
    )
    keyed_df = union_df.select(
        "is_source",
        trimmed_struct(union_df, keys).alias("key"),
        trimmed_struct(union_df, value_cols).alias("row"),
    )
    candidates_df = _find_diff_candidates(keyed_df) if screen else keyed_df
    pairs_df = candidates_df.groupBy("key").agg(
        *side_counts(),
        F.expr("first(IF(is_source, row, NULL), true) AS source"),
        F.expr("first(IF(is_source, NULL, row), true) AS target"),
    )
    differing = _differing_columns(
        {
            name: max(
                TOLERANCES.get(df.schema[name].dataType, 0)
                for df in (source_df, target_df)
            )
            for name in value_cols
        }
    )
    status = F.expr("""CASE WHEN source_rows = 0 THEN 'target_only'
                WHEN target_rows = 0 THEN 'source_only'
                WHEN source_rows > 1 OR target_rows > 1 THEN 'repeated'
                WHEN size(differing) > 0 THEN 'changed' END""")
    classified_df = with_column_once(pairs_df, "differing", differing).withColumn(
        "status", status
    )
    fields = keyed_df.schema["row"].dataType.fields
    return TableDiff(
        keys, fields, classified_df, keyed_df.agg(*side_counts()), not screen
    )


def resolve_compare_columns(
    source_columns: Sequence[str],
    target_columns: Sequence[str],
    keys: Sequence[str],
    compare: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> list[str]:
    """Return the sorted, lowercase names of the non-key columns to compare."""
    shared_cols = set(_normalise_names(source_columns)) & set(
        _normalise_names(target_columns)
    )
    missing_cols = set(_normalise_names([*keys, *compare])) - shared_cols
    if missing_cols:
        raise ConfigurationError(
            f"not in both tables: {', '.join(sorted(missing_cols))}"
        )
    return sorted(
        (set(_normalise_names(compare)) or shared_cols)
        - set(_normalise_names([*keys, *ignore]))
    )


def union_sides(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Union source and target by column position, adding an ``is_source`` flag."""
    flagged_source_df = source_df.withColumn("is_source", F.lit(True))
    return flagged_source_df.union(target_df.withColumn("is_source", F.lit(False)))


def side_counts(suffix: str = "rows") -> list[Column]:
    """Return aggregates that count the source and target rows from :func:`union_sides`."""
    return [
        F.expr(f"count_if(is_source) AS source_{suffix}"),
        F.expr(f"count_if(NOT is_source) AS target_{suffix}"),
    ]


def trimmed_struct(df: DataFrame, names: Sequence[str]) -> Column:
    """Pack the named columns into a struct for null-safe comparison, trimming strings."""
    fields = {field.name.lower(): field for field in df.schema}
    return F.struct(*[trim_if_string(fields[name]).alias(name) for name in names])


def _normalise_names(names: Sequence[str]) -> list[str]:
    return [name.strip().lower() for name in names if name.strip()]


def _align_for_comparison(
    source_df: DataFrame, target_df: DataFrame, names: Sequence[str]
) -> list[DataFrame]:
    """Select ``names`` from both tables, converting nested or incompatible types to strings."""

    def is_directly_comparable(name: str) -> bool:
        source_type = source_df.schema[name].dataType
        target_type = target_df.schema[name].dataType
        if source_type == target_type:
            return not isinstance(source_type, NESTED_TYPES)
        return any(
            isinstance(source_type, family) and isinstance(target_type, family)
            for family in _WIDENING_FAMILIES
        )

    cols_to_cast = [name for name in names if not is_directly_comparable(name)]
    return [
        df.selectExpr(*map(quote_identifier, names)).withColumns(
            {
                name: to_text(exact_col(name), df.schema[name].dataType)
                for name in cols_to_cast
            }
        )
        for df in (source_df, target_df)
    ]


def _differing_columns(tolerances: Mapping[str, float]) -> Column:
    """Return the fields where the ``source`` and ``target`` structs differ beyond tolerance."""
    diff_exprs = []
    for index, (name, tolerance) in enumerate(tolerances.items()):
        source_col = f"source.{quote_identifier(name)}"
        target_col = f"target.{quote_identifier(name)}"
        tolerance_clause = (
            f" OR abs(double({source_col}) - double({target_col})) <= {tolerance}"
            if tolerance
            else ""
        )
        diff_exprs.append(
            f"IF({source_col} <=> {target_col}{tolerance_clause}, NULL, {index})"
        )
    diff_indices = F.expr(
        f"array_compact(CAST(array({', '.join(diff_exprs)}) AS array<int>))"
    )
    names = F.lit(list(tolerances)).cast("array<string>")
    return F.transform(diff_indices, lambda index: names[index])


def _find_diff_candidates(keyed_df: DataFrame) -> DataFrame:
    """Return the rows of all keys that may differ, plus other keys in the same hash buckets."""
    key_hash = F.xxhash64("key")
    structs = keyed_df.select("key", "row").schema
    columns = [
        F.col(struct.name)[name] for struct in structs for name in struct.dataType.names
    ]
    candidate_buckets_df = materialize(
        keyed_df.select(
            "is_source", key_hash.alias("key_hash"), digest(columns).alias("digest")
        )
        .groupBy("key_hash")
        .agg(*side_counts(), (F.min("digest") == F.max("digest")).alias("alike"))
        .filter("NOT (alike AND source_rows = 1 AND target_rows = 1)")
        .select(F.pmod("key_hash", F.lit(_SCREEN_BUCKETS)).alias("bucket"))
        .distinct()
    )
    is_candidate = (
        F.pmod(key_hash, F.lit(_SCREEN_BUCKETS)) == candidate_buckets_df["bucket"]
    )
    return keyed_df.join(F.broadcast(candidate_buckets_df), is_candidate, "left_semi")


def _merge_partial_counts(
    left_df: DataFrame, right_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum two sets of partial counts, treating a column missing from either one as 0."""
    partials_df = left_df.unionByName(right_df, allowMissingColumns=True)
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in partials_df.columns
        if name not in group_cols
    ]
    return partials_df.groupBy(*group_cols).agg(*sums)
