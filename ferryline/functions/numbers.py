"""Column expressions for parsing, decoding and rounding numbers."""

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.basics import floor_div

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]++={0,2}\z"
_LONG_BYTES = 8
_HEX_DIGITS = "0123456789ABCDEF"
# Sized so that a decimal digit group times 16**_HEX_STEP just fits in a signed 64-bit integer.
_GROUP_DIGITS, _HEX_STEP = 11, 6
_DIGIT_GROUP_BASE = 10**_GROUP_DIGITS


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation as a double; null if invalid or not finite."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) <= sys.float_info.max, number)


def cash_round(price: Column) -> Column:
    """Round a price to the nearest five cents; negative prices round toward zero."""
    cents = (price * 100).cast("bigint")
    adjusted = F.when(cents >= 0, cents + 2).otherwise(cents)
    return ((adjusted - adjusted % 5) * F.lit(Decimal("0.01"))).cast("decimal(12,2)")


def decode_base64(text: Column) -> Column:
    """Decode non-empty, padded standard base64 to bytes; return null for any other input."""
    return F.unbase64(
        F.when(text.rlike(_BASE64_PATTERN) & (F.length(text) % 4 == 0), text)
    )


def decode_signed_long(data: Column) -> Column:
    """Decode one to eight bytes as a big-endian two's-complement integer; otherwise return null."""
    hex_digits = F.hex(data)
    sign_fill = F.when(hex_digits >= "8", "F").otherwise("0")
    signed = F.conv(F.lpad(hex_digits, 2 * _LONG_BYTES, sign_fill), 16, -10)
    return F.when(F.length(data).between(1, _LONG_BYTES), signed.cast("bigint"))


def decode_big_integer(data: Column) -> Column:
    """Decode a big-endian two's-complement integer of any length to a decimal string.

    Spark has no arbitrary-precision integer type, so values longer than eight bytes are converted
    by long multiplication, three bytes at a time, into groups of eleven decimal digits.
    """

    def multiply_add(groups: Column, chunk: Column) -> Column:
        def propagate_carry(acc: Column, group: Column) -> Column:
            total = group * 16**_HEX_STEP + acc["carry"]
            processed = F.array_append(acc["done"], total % _DIGIT_GROUP_BASE)
            return F.struct(
                floor_div(total, _DIGIT_GROUP_BASE).alias("carry"),
                processed.alias("done"),
            )

        def append_final_carry(acc: Column) -> Column:
            with_carry = F.array_append(acc["done"], acc["carry"])
            return F.when(acc["carry"] > 0, with_carry).otherwise(acc["done"])

        initial = F.struct(chunk.alias("carry"), empty_groups.alias("done"))
        return F.aggregate(groups, initial, propagate_carry, append_final_carry)

    empty_groups = F.array().cast("array<bigint>")
    hex_digits = F.hex(data)
    is_negative = hex_digits >= "8"
    # A negative number's magnitude is its complement plus one; the one is added to the last chunk.
    complement = F.translate(hex_digits, _HEX_DIGITS, _HEX_DIGITS[::-1])
    num_chunks = F.ceil(F.length(hex_digits) / _HEX_STEP).cast("int")
    padded = F.lpad(
        F.when(is_negative, complement).otherwise(hex_digits),
        num_chunks * _HEX_STEP,
        "0",
    )
    chunks = F.transform(
        F.regexp_extract_all(padded, F.lit(f".{{{_HEX_STEP}}}"), 0),
        lambda hex_chunk, index: F.conv(hex_chunk, 16, 10).cast("bigint")
        + (is_negative & (index == num_chunks - 1)).cast("int"),
    )
    group_strings = F.transform(
        F.reverse(F.aggregate(chunks, empty_groups, multiply_add)),
        lambda group, index: F.when(
            index > 0, F.lpad(group, _GROUP_DIGITS, "0")
        ).otherwise(group.cast("string")),
    )
    decimal_text = F.concat_ws("", F.when(is_negative, "-"), group_strings)
    return F.when(
        F.length(data) > _LONG_BYTES, F.regexp_replace(decimal_text, r"\A\z", "0")
    ).otherwise(decode_signed_long(data).cast("string"))


def format_scaled_decimal(integer_text: Column, scale: Column) -> Column:
    """Format an unscaled integer times ``10**-scale`` exactly, without scientific notation."""
    sign = F.when(integer_text.startswith("-"), "-").otherwise("")
    digits = F.ltrim(integer_text, F.lit("-"))
    padded = F.lpad(digits, F.greatest(F.length(digits), scale + 1), "0")
    integer_part = F.left(padded, F.length(padded) - scale)
    trailing_zeros = F.repeat(F.lit("0"), F.when(digits == "0", 0).otherwise(-scale))
    return F.when(
        scale > 0, F.concat(sign, integer_part, F.lit("."), F.right(padded, scale))
    ).when(scale <= 0, F.concat(integer_text, trailing_zeros))
