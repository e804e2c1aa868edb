"""Equal-width and equal-frequency key ranges for partitioning parallel reads."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from ferryline.errors import require_at_least
from ferryline.functions.basics import bisect_right, exact_col

Number = int | float | Decimal


@dataclass(frozen=True)
class KeyRanges:
    """``count`` equal-width key ranges from ``lowest`` to ``highest``.

    Both bounds are ``None`` if all keys are null. The last range includes any remainder, and null
    keys are assigned to range 0.
    """

    column: str
    count: int
    lowest: int | None
    highest: int | None

    @classmethod
    def spanning(
        cls, column: str, count: int, min_key: Number | None, max_key: Number | None
    ) -> "KeyRanges":
        """Build ranges from a column's minimum and maximum, which may be of any numeric type."""
        require_at_least(1, range_count=count)
        if min_key is None or max_key is None:
            return cls(column, count, None, None)
        return cls(column, count, math.floor(min_key), math.ceil(max_key))

    def bounds(self) -> list[tuple[int | None, int | None]]:
        """Return the inclusive lower and upper bounds of each range."""
        if self.lowest is None:
            return [(None, None)] * self.count
        starts = [self.lowest + i * self._width for i in range(self.count)]
        return list(
            zip(
                starts,
                [*(start - 1 for start in starts[1:]), self.highest],
                strict=True,
            )
        )

    def range_no(self) -> Column:
        """Return a column expression for each row's range index."""
        if self.lowest is None:
            return F.lit(0)
        key = F.floor(exact_col(self.column)).cast("decimal(38,0)")
        index = F.call_function(
            "div", key - Decimal(self.lowest), F.lit(Decimal(self._width))
        )
        return F.least(F.greatest(index, F.lit(0)), F.lit(self.count - 1)).cast("int")

    def predicates(self, quoted_column: str) -> list[str]:
        """Return one SQL predicate per range.

        The first and last ranges are open-ended, so every row matches exactly one predicate.
        """
        return build_range_predicates(quoted_column, self.cuts)

    @property
    def cuts(self) -> list[int]:
        """The split points: the lower bound of every range except the first."""
        return [lower for lower, _ in self.bounds()[1:] if lower is not None]

    @property
    def _width(self) -> int:
        return max(1, (self.highest - self.lowest + 1) // self.count)


@dataclass(frozen=True)
class BalancedKeyRanges:
    """Key ranges with roughly equal row counts, regardless of gaps between keys.

    ``cuts`` holds the split points as strings: the lower bound of every range except the first.
    Null keys are assigned to range 0. Rows with the same key always share a range, so a heavily
    skewed key leaves some ranges empty.
    """

    column: str
    cuts: Sequence[str]

    def range_no(self, df: DataFrame) -> Column:
        """Return a column expression for the range index of each row in ``df``."""
        key = exact_col(self.column)
        key_type = df.select(key).schema[0].dataType
        bounds = F.array(*[F.lit(bound).cast(key_type) for bound in self.cuts])
        return (
            bisect_right(bounds, key, len(self.cuts))
            if self.cuts
            else F.lit(0).cast("int")
        )

    def is_from(self, df: DataFrame, start_range: int) -> Column:
        """Return a non-null predicate matching rows whose range index is at least ``start_range``.

        Integral and decimal keys are compared directly with the split point to allow predicate
        pushdown. Other keys are evaluated in Spark, as a database may sort them differently.
        """
        if not 0 < start_range <= len(self.cuts):
            return F.lit(start_range <= 0)
        key = exact_col(self.column)
        key_type = df.select(key).schema[0].dataType
        if not isinstance(key_type, (IntegralType, DecimalType)):
            return self.range_no(df) >= start_range
        return key.isNotNull() & (
            key >= F.lit(self.cuts[start_range - 1]).cast(key_type)
        )


def compute_split_positions(row_count: int, range_count: int) -> list[int]:
    """Return the zero-based row positions that split sorted rows into equal-frequency ranges.

    Each position is the start of a range; the first range is omitted.
    """
    require_at_least(1, range_count=range_count)
    return [row_count * i // range_count for i in range(1, range_count) if row_count]


def build_range_predicates(key: str, bounds: Sequence[object]) -> list[str]:
    """Build SQL range predicates from ascending literals. The first also matches null keys."""
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [f"{key} < {bounds[0]} OR {key} IS NULL", *inner, f"{key} >= {bounds[-1]}"]
