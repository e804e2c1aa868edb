"""Persist the glossary across runs as headerless CSV: source text, translation, usage count."""

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators.rows import create_report_df
from ferryline.operators.translation import ENTRY_COLUMNS
from ferryline.sources import folders
from ferryline.sources.csv_files import read_csv, write_csv
from ferryline.sources.versioned import VersionStore

_SCHEMA = (
    "entry_id bigint, source_text string, translated_text string, usage_count bigint"
)


def read_glossary(spark: SparkSession, path: str) -> DataFrame:
    """Read a glossary from Parquet, CSV or the output of :func:`write_glossary`.

    Return an empty DataFrame if there is no glossary at ``path``.
    """
    if not folders.has_content(spark, path):
        return create_report_df(spark, [], _SCHEMA)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv(
        spark, VersionStore(spark, path).current() or path, ENTRY_COLUMNS
    ).selectExpr(
        "monotonically_increasing_id() AS entry_id",
        "source_text",
        "translated_text",
        "try_cast(usage_count AS bigint) AS usage_count",
    )


def write_glossary(entries_df: DataFrame, directory: str) -> None:
    """Replace the glossary with a new version. ``entries_df`` may read from the same directory."""
    VersionStore(entries_df.sparkSession, directory).add(
        lambda path: write_csv(entries_df.select(*ENTRY_COLUMNS), path)
    )
