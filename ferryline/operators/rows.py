"""Small DataFrame helpers shared across operators."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ferryline.functions.basics import exact_col
from ferryline.functions.text import null_if_empty


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated once per row.

    With ``withColumn``, the optimizer would inline the expression into every downstream filter on
    it. Filters are not pushed through a generator, and this one yields exactly one row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing, only if the scan has few splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename``, such as ``str.lower``, to every column name."""
    return df.toDF(*map(rename, df.columns))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace '' with null in every string column, matching databases that treat '' as null."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: null_if_empty(exact_col(name)) for name in string_columns}
    )


def align_to_schema(
    df: DataFrame, target_df: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Align ``df`` to the schema of ``target_df``; missing columns get a default or null."""
    return df.withColumns(dict(defaults or {})).to(target_df.schema.toNullable())


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small report DataFrame from rows computed on the driver."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
