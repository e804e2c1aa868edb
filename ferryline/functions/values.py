"""Compare, serialize and hash values according to their Spark data type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from ferryline.functions.basics import exact_col
from ferryline.functions.text import quote, trim_whitespace
from ferryline.functions.times import format_timestamp_micros, format_rfc3339

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

# Maximum difference at which two floating-point values are considered equal.
TOLERANCES = {FloatType(): 1e-6, DoubleType(): 1e-9}


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value losslessly to a string: binary as hex, nested as JSON. Null stays null."""
    if isinstance(data_type, TIMESTAMP_TYPES):
        return format_timestamp_micros(value)
    if isinstance(data_type, BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(value)))
    if isinstance(data_type, NESTED_TYPES):
        return F.to_json(value)
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Deserialize a string produced by :func:`to_text`."""
    if isinstance(data_type, BinaryType):
        return F.unhex(F.substr(text, F.lit(3)))
    if isinstance(data_type, NESTED_TYPES):
        return F.from_json(text, data_type)
    return text.cast(data_type)


def trim_if_string(field: StructField) -> Column:
    """Return the field's column, trimmed if it is a string column."""
    value = exact_col(field.name)
    return trim_whitespace(value) if isinstance(field.dataType, StringType) else value


def to_sql_literal(field: StructField) -> Column:
    """Format the field's column as a SQL literal."""
    value = exact_col(field.name)
    text = to_text(value, field.dataType)
    if isinstance(field.dataType, TIMESTAMP_TYPES):
        literal = F.concat(
            F.lit("TO_TIMESTAMP('"), text, F.lit("', 'YYYY-MM-DD HH24:MI:SS.FF6')")
        )
    elif field.dataType in TOLERANCES:
        literal = F.when(F.abs(value) < float("inf"), text).otherwise(quote(text, "'"))
    elif isinstance(field.dataType, NumericType):
        literal = text
    else:
        literal = quote(text, "'")
    return F.coalesce(literal, F.lit("NULL"))


def digest(values: Sequence[Column], seed: int = 0) -> Column:
    """Compute a fast 64-bit hash that, unlike plain ``xxhash64``, depends on null positions."""
    return F.xxhash64(F.lit(seed), *values, *[value.isNull() for value in values])


def row_digest(schema: StructType, seed: int = 0) -> Column:
    """Compute the :func:`digest` of an entire row, including nested columns."""

    def to_hashable(field: StructField) -> Column:
        value = exact_col(field.name)
        return F.to_json(value) if isinstance(field.dataType, NESTED_TYPES) else value

    return digest(list(map(to_hashable, schema)), seed)


def fingerprint(*columns: str) -> Column:
    """Hash the columns into a compact 16-byte key. Nulls compare equal."""
    string_cols = [exact_col(name).cast("string") for name in columns]
    lengths = [F.coalesce(F.octet_length(col), F.lit(-1)) for col in string_cols]
    return F.unhex(F.sha2(F.concat_ws(":", *lengths, *string_cols), 256).substr(1, 32))


def portable_row_hash(fields: Sequence[StructField]) -> Column:
    """Return the hex SHA-256 of the ``|``-delimited values, easy to reproduce in any system."""
    return F.sha2(_join_with_pipes([_to_portable_text(field) for field in fields]), 256)


def portable_row_key(fields: Sequence[StructField]) -> Column:
    """Join the values with ``|``, hex-encoding strings so they cannot contain the delimiter."""
    return _join_with_pipes(
        [
            (
                F.lower(F.hex(trim_if_string(field)))
                if isinstance(field.dataType, StringType)
                else _to_portable_text(field)
            )
            for field in fields
        ]
    )


def _to_portable_text(field: StructField) -> Column:
    if isinstance(field.dataType, TIMESTAMP_TYPES):
        return format_rfc3339(exact_col(field.name))
    return to_text(trim_if_string(field), field.dataType)


def _join_with_pipes(string_cols: Sequence[Column]) -> Column:
    return F.array_join(F.array(*string_cols), "|", "NULL")
