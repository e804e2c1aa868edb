"""Read and write CSV exports with RFC 4180 quoting, preserving every character of each value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ferryline.functions.basics import exact_col
from ferryline.functions.values import to_text

# By default, Spark escapes with a backslash, trims values on write and auto-detects line endings.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    output_dir: str,
    header: bool = False,
    null_value: str = "",
    single_file: bool = False,
) -> None:
    """Write a DataFrame as CSV to a new directory, with an optional lowercase header.

    ``single_file`` coalesces to one partition, so use it only for small exports.
    """
    column_names = [name.lower() for name in df.columns]
    positional_df = df.toDF(*map(str, range(len(column_names))))
    string_df = positional_df.select(
        *[
            to_text(exact_col(field.name), field.dataType)
            for field in positional_df.schema
        ]
    ).toDF(*column_names)
    if single_file:
        string_df = string_df.coalesce(1)
    string_df.write.options(**_CSV_OPTIONS, header=header, nullValue=null_value).csv(
        output_dir
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = False
) -> DataFrame:
    """Read CSV columns by position as strings. Empty fields become '', never null."""
    reader = spark.read.schema(", ".join(f"`{name}` string" for name in columns))
    return (
        reader.options(**_CSV_OPTIONS, header=header, multiLine=True)
        .csv(path)
        .fillna("")
    )
