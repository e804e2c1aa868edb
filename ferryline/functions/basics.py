"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def exact_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or spaces."""
    return F.col(quote_identifier(name))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are no conditions."""
    operands = list(conditions) or [F.lit(False)]
    # Build a balanced tree to keep the expression shallow when there are many conditions.
    return (
        operands[0]
        if len(operands) == 1
        else any_of(operands[::2]) | any_of(operands[1::2])
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division rounding toward negative infinity, exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def bisect_right(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` using binary search; return null for a null array."""
    steps = F.lit(
        [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.when(sorted_array.isNotNull(), F.aggregate(steps, F.lit(0), advance))


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, sorted alphabetically and comma-separated."""
    return F.concat_ws(
        ",", *[F.when(conditions[label], label) for label in sorted(conditions)]
    )


def collect_list_ordered(value: Column, position: Column) -> Column:
    """Collect values into an array sorted by position, then value. Use only on bounded groups."""
    pairs = F.collect_list(F.struct(position.alias("position"), value.alias("value")))
    return F.sort_array(pairs)["value"]
