"""Read and write bulk-load files for ``COPY ... WITH (FORMAT csv, HEADER, NULL '\\N')``.

In this CSV dialect, an unquoted ``\\N`` is null and a quoted one is a string. Spark's CSV source
cannot preserve that distinction, so records are serialized and parsed with column expressions.
Records may span multiple lines, so each file must be read whole; the writer keeps files small.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ferryline.functions.basics import exact_col
from ferryline.functions.csv_text import split_raw_fields, split_records, unquote
from ferryline.functions.text import quote
from ferryline.functions.values import NESTED_TYPES, to_text, from_text

NULL_MARKER = "\\N"
DEFAULT_FILE_BYTES = 16 << 20
MAX_FILE_BYTES = 256 << 20

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_SCALAR_BYTES = 16


def write_load_files(
    df: DataFrame, output_dir: str, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> int:
    """Write files of about ``target_file_bytes``, each with a header, and return the row count."""
    records = df.select(
        F.concat_ws(",", *map(_format_field, df.schema)).alias("record")
    )
    row_bytes = sum(map(_estimate_field_bytes, df.schema))
    row_count, avg_bytes, max_bytes = df.agg(
        F.count("*"), F.avg(row_bytes), F.max(row_bytes)
    ).first()
    rows_per_file = (
        max(1, int(min(target_file_bytes / avg_bytes, MAX_FILE_BYTES / max_bytes)))
        if row_count
        else 1
    )

    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_TASK % rows_per_file == 0
    )
    lines = records.select(
        F.concat_ws("\n", F.when(is_first_in_file, header), "record")
    )
    lines.write.option("maxRecordsPerFile", rows_per_file).text(
        output_dir, lineSep="\n"
    )
    return row_count


def read_load_files(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read a directory of load files, mapping fields to ``schema`` by position."""
    files = spark.read.text(input_dir, wholetext=True)
    records = files.select(
        F.posexplode(split_records(F.col("value"))).alias("place", "record")
    )
    fields = records.filter("place > 0").select(
        split_raw_fields(F.col("record")).alias("fields")
    )
    return fields.select(
        *[_value(fields["fields"][index], field) for index, field in enumerate(schema)]
    )


def _format_field(field: StructField) -> Column:
    text = to_text(exact_col(field.name), field.dataType)
    if isinstance(field.dataType, (StringType, *NESTED_TYPES)):
        text = quote(text, '"')
    return F.coalesce(text, F.lit(NULL_MARKER))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's serialized size without formatting numbers, timestamps or strings."""
    value = exact_col(field.name)
    if isinstance(field.dataType, BinaryType):
        return 2 * F.zeroifnull(F.octet_length(value)).cast("bigint") + 3
    if isinstance(field.dataType, (StringType, *NESTED_TYPES)):
        return (
            F.zeroifnull(F.octet_length(to_text(value, field.dataType))).cast("bigint")
            + 3
        )
    return F.lit(_SCALAR_BYTES)


def _value(raw: Column, field: StructField) -> Column:
    return from_text(F.when(raw != NULL_MARKER, unquote(raw)), field.dataType).alias(
        field.name
    )
