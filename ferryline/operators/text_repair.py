"""Decode a binary column containing a mix of UTF-8 and legacy Shift-JIS values."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import exact_col
from ferryline.session import temporary_conf

_LEGACY_CHARSET = "windows-31j"
# No Windows-31J character decodes to this one, so it appears only for invalid bytes.
_REPLACEMENT_CHARACTER = "�"
# ``decode`` reads these settings once, at analysis time. They allow any JVM charset and replace
# invalid bytes instead of raising an error.
_DECODE_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_DECODE_SETTINGS_LOCK = threading.Lock()


def with_repaired_text(df: DataFrame, raw_column: str, text_column: str) -> DataFrame:
    """Decode ``raw_column`` into ``text_column`` as UTF-8, falling back to Shift-JIS, then null.

    The raw column is kept so that undecodable values are not lost.
    """
    raw_bytes = exact_col(raw_column).cast("binary")
    legacy_text = F.decode(raw_bytes, _LEGACY_CHARSET)
    text = F.coalesce(
        F.try_validate_utf8(raw_bytes.cast("string")),
        F.when(~legacy_text.contains(_REPLACEMENT_CHARACTER), legacy_text),
    )
    with _DECODE_SETTINGS_LOCK, temporary_conf(df.sparkSession, _DECODE_SETTINGS):
        return df.withColumn(text_column, text)


def summarize_encodings(
    df: DataFrame, raw_column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row counts and decoded text sizes per group and detected encoding."""
    raw_bytes = exact_col(raw_column)
    text = F.col("_text")
    encoding = (
        F.when(raw_bytes.isNull(), "missing")
        .when(F.is_valid_utf8(raw_bytes.cast("string")), "utf8")
        .when(text.isNotNull(), "shift_jis")
        .otherwise("invalid")
    )
    return (
        with_repaired_text(df, raw_column, "_text")
        .groupBy(*group_cols, encoding.alias("text_encoding"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.length(text)).alias("total_chars"),
            F.max(F.octet_length(text)).alias("max_utf8_bytes"),
        )
    )
