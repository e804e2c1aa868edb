"""Find rows that violate a target's constraints before they cause a batch to fail."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions.basics import any_of, join_matching_labels, exact_col
from ferryline.functions.text import null_if_empty
from ferryline.operators.graphs import find_roots
from ferryline.operators.skew import is_hot_key, measured, salted_join, skew_safe_join
from ferryline.sources.parquet import write_partitioned_table
from ferryline.sources.scratch import materialize_and_check, new_scratch_path

# A pending row is valid so far, but another task may hold a duplicate with a lower key.
_VERDICTS = _GOOD, _REJECTED, _PENDING = "good", "rejected", "pending"


@dataclass(frozen=True)
class Check:
    """Check constraint that rejects rows where ``fails`` is true. As in SQL, null passes."""

    reason: str
    fails: Column

    @classmethod
    def not_null(cls, reason: str, column: str) -> "Check":
        """Require the column to be non-null."""
        return cls(reason, exact_col(column).isNull())

    @classmethod
    def max_length(cls, reason: str, column: str, length: int) -> "Check":
        """Require the column to contain at most ``length`` code points."""
        return cls(reason, F.length(exact_col(column)) > length)

    @classmethod
    def between(
        cls, reason: str, column: str, lower_bound: object, upper_bound: object
    ) -> "Check":
        """Require the column to be within the inclusive bounds."""
        return cls(reason, ~exact_col(column).between(lower_bound, upper_bound))

    @classmethod
    def fits_type(cls, reason: str, column: str, data_type: str) -> "Check":
        """Require the column to be castable to the target type."""
        return cls(
            reason,
            exact_col(column).isNotNull()
            & exact_col(column).try_cast(data_type).isNull(),
        )


@dataclass(frozen=True)
class ForeignKeyRule:
    """Rejects rows whose ``columns`` are all non-null and have no match in ``parents``."""

    reason: str
    columns: Sequence[str]
    parents: DataFrame


@dataclass(frozen=True)
class UniqueRule:
    """Deduplicates otherwise valid rows on non-null ``columns``, keeping the lowest key."""

    reason: str
    columns: Sequence[str]


Rule = Check | ForeignKeyRule | UniqueRule


def find_rejects(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Return each rejected row's unique ``key`` and its sorted, comma-separated ``reasons``."""
    return split_rejects(df, key, rules)[1].select(exact_col(key), "reasons")


def split_rejects(
    df: DataFrame, key: str, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the full rejected rows with their ``reasons``.

    Full rows are validated and written once, partitioned by verdict, so neither output needs a
    join back to the input or scans the other's files. They are shuffled only if a unique rule
    finds duplicates or the missing parent keys are too large to broadcast.
    """
    validated_df = _apply_rules(df, key, rules)
    valid_df = validated_df.filter(F.col("_verdict") == _GOOD).select(
        *map(exact_col, df.columns)
    )
    ordered_columns = sorted(df.columns, key=lambda name: name.lower() != key.lower())
    rejected_df = validated_df.filter(F.col("_verdict") == _REJECTED)
    return valid_df, rejected_df.select(
        *map(exact_col, ordered_columns), F.col("_reasons").alias("reasons")
    )


def cascade_rejects(
    df: DataFrame, key: str, parent_key: str, checks: Sequence[Check] = ()
) -> DataFrame:
    """Cascade rejections along the self-referencing foreign key from ``parent_key`` to ``key``.

    A row is rejected directly by the first check it fails, or as ``parent_missing`` if it is an
    orphan. All of its descendants are rejected too. ``cause_id`` is the nearest directly rejected
    ancestor (or the row itself), ``cause`` is that row's reason and ``depth`` the distance to it.
    """
    parent_rule = ForeignKeyRule("parent_missing", [parent_key], df.select(key))
    reasons = [F.when(check.fails, check.reason) for check in checks]
    cause = F.coalesce(*reasons, F.when(F.col("_orphaned"), parent_rule.reason))
    validated_df = measured(
        skew_safe_join(
            df,
            _find_dangling_references(df, parent_rule, "_orphaned"),
            [parent_key],
            [key],
        )
        .select(
            exact_col(key).alias("node"),
            exact_col(parent_key).alias("parent"),
            cause.alias("cause"),
        )
        .filter("cause IS NOT NULL OR parent IS NOT NULL")
    )
    edges_df = validated_df.selectExpr(
        "node", "IF(cause IS NULL, parent, NULL) AS parent", "1 AS length"
    )
    causes_df = validated_df.filter("cause IS NOT NULL").selectExpr(
        "node AS root", "cause"
    )
    return skew_safe_join(
        find_roots(edges_df), causes_df, ["root"], ["node"], "inner"
    ).select(
        F.col("node").alias(key),
        F.col("root").alias("cause_id"),
        "cause",
        F.col("depth").cast("int").alias("depth"),
    )


def _apply_rules(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_verdict`` and any ``_reasons``. The result can be read without a shuffle."""
    failures = {rule.reason: rule.fails for rule in rules if isinstance(rule, Check)}
    fk_rules = {
        f"_dangling_{index}": rule
        for index, rule in enumerate(rules)
        if isinstance(rule, ForeignKeyRule)
    }
    failures |= {rule.reason: F.col(flag) for flag, rule in fk_rules.items()}
    output_columns = [
        *map(exact_col, df.columns),
        null_if_empty(join_matching_labels(failures)).alias("_reasons"),
    ]
    violated_unique_rules = [
        rule
        for rule in rules
        if isinstance(rule, UniqueRule) and _has_duplicates(df, rule)
    ]

    # A foreign key contained in a unique key (e.g. order line to order) shares that key's shuffle.
    first_unique_key = set(
        violated_unique_rules[0].columns if violated_unique_rules else ()
    )
    shared_fk_flag = next(
        (
            flag
            for flag, rule in fk_rules.items()
            if set(rule.columns) <= first_unique_key
        ),
        None,
    )
    validated_df = df
    for flag, rule in fk_rules.items():
        if flag != shared_fk_flag:
            validated_df = skew_safe_join(
                validated_df,
                _find_dangling_references(df, rule, flag),
                rule.columns,
                [key],
            )
    if shared_fk_flag:
        rule = fk_rules[shared_fk_flag]
        is_hot = is_hot_key(df, rule.columns)
        validated_df = salted_join(
            validated_df,
            _find_dangling_references(df, rule, shared_fk_flag),
            rule.columns,
            is_hot,
            [key],
        )
        validated_df = _reject_duplicates(
            validated_df.select(*output_columns, "_salt"),
            key,
            violated_unique_rules.pop(0),
            is_hot,
        )
    else:
        validated_df = (
            validated_df.select(*output_columns)
            if violated_unique_rules
            else _pin_by_verdict(validated_df.select(*output_columns))
        )
    for rule in violated_unique_rules:
        is_hot = is_hot_key(df, rule.columns)
        salted_df = validated_df.withColumn("_salt", F.when(is_hot, exact_col(key)))
        validated_df = _reject_duplicates(salted_df, key, rule, is_hot)
    return validated_df


def _with_verdict(df: DataFrame, is_pending: Column | bool = False) -> DataFrame:
    verdict = F.when(F.isnotnull("_reasons"), _REJECTED).when(
        F.lit(is_pending), _PENDING
    )
    return df.withColumn("_verdict", verdict.otherwise(_GOOD))


def _pin_by_verdict(df: DataFrame, is_pending: Column | bool = False) -> DataFrame:
    """Materialize the rows partitioned by ``_verdict`` to enable partition pruning."""
    path = new_scratch_path(df.sparkSession, "judged")
    return write_partitioned_table(
        _with_verdict(df, is_pending), path, "_verdict", len(_VERDICTS)
    )


def _find_dangling_references(
    df: DataFrame, rule: ForeignKeyRule, flag: str
) -> DataFrame:
    """Return the distinct foreign key values that have no parent, with ``flag`` set to true."""
    child_keys_df = df.select(*rule.columns).dropna().distinct()
    # Force a sort-merge join: size estimates based on a compressed table can make millions of keys
    # look small enough to broadcast.
    parent_keys_df = (
        rule.parents.toDF(*rule.columns).withColumn(flag, F.lit(False)).hint("merge")
    )
    # Spark would push an anti join below the distinct, sending all children of a key to one task.
    missing_keys_df = (
        child_keys_df.join(parent_keys_df, list(rule.columns), "left")
        .filter(F.isnull(flag))
        .drop(flag)
    )
    return measured(missing_keys_df).withColumn(flag, F.lit(True))


def _has_duplicates(df: DataFrame, rule: UniqueRule) -> bool:
    grouped = df.dropna(subset=list(rule.columns)).groupBy(*rule.columns)
    return (
        not grouped.agg(F.count("*").alias("_claims")).filter("_claims > 1").isEmpty()
    )


def _reject_duplicates(
    df: DataFrame, key: str, rule: UniqueRule, is_hot: Column
) -> DataFrame:
    """Shuffle by the unique columns and materialize, rejecting all but the lowest key per value.

    Rows matching ``is_hot`` are distributed by ``_salt``, then deduplicated in a later join.
    """
    column_types = df.select(*rule.columns).dtypes
    missing_conditions = [exact_col(name).isNull() for name, _ in column_types]
    missing_conditions += [
        F.isnan(exact_col(name))
        for name, dtype in column_types
        if dtype in ("float", "double")
    ]
    eligible_key = F.when(
        F.col("_reasons").isNull() & ~any_of(missing_conditions), exact_col(key)
    )

    def flag_duplicates(candidates_df: DataFrame, survivor_key: Column) -> DataFrame:
        duplicate_reason = F.when(eligible_key != survivor_key, rule.reason)
        return candidates_df.withColumn(
            "_reasons", F.coalesce("_reasons", duplicate_reason)
        )

    dedup_window = Window.partitionBy(*rule.columns, "_salt")
    df = flag_duplicates(df, F.min(eligible_key).over(dedup_window)).drop("_salt")
    df = _pin_by_verdict(df, is_pending=is_hot & eligible_key.isNotNull())
    pending_df = df.filter(F.col("_verdict") == _PENDING)
    survivors_df, has_duplicates = materialize_and_check(
        pending_df.groupBy(*rule.columns)
        .agg(
            F.min(eligible_key).alias("_owner"), F.count(eligible_key).alias("_claims")
        )
        .filter("_claims > 1"),
        "true",
    )
    if has_duplicates:
        joined_df = skew_safe_join(pending_df, survivors_df, rule.columns, [key])
        pending_df = flag_duplicates(joined_df, F.col("_owner")).drop(
            "_owner", "_claims"
        )
    return df.filter(F.col("_verdict") != _PENDING).unionByName(
        _with_verdict(pending_df)
    )
