"""Translate workbook cells using a glossary, and keep the glossary up to date.

Cells have cell_id, workbook, sheet_name, row_no, col_no and cell_text. A glossary has entry_id,
source_text, translated_text and usage_count; a later entry replaces an earlier one.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.phrases import (
    clean_translation,
    looks_vietnamese,
    translated_workbook_name,
)
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

ENTRY_COLUMNS = ["source_text", "translated_text", "usage_count"]
MIN_USAGE_COUNT = 2

# Returns one translation per phrase, in input order, or ``None`` where none is available.
Translator = Callable[[Sequence[str]], Sequence[str | None]]


def get_latest_translations(glossary_df: DataFrame) -> DataFrame:
    """Return the latest entry with a non-null translation for each source text."""
    latest_entry = F.max_by(F.struct("translated_text", "usage_count"), "entry_id")
    return (
        glossary_df.where("translated_text IS NOT NULL")
        .groupBy("source_text")
        .agg(latest_entry.alias("winner"))
        .selectExpr(
            "source_text",
            "winner.translated_text",
            "bigint(zeroifnull(winner.usage_count)) AS usage_count",
        )
    )


def clean_entries(glossary_df: DataFrame) -> DataFrame:
    """Strip translator artifacts from each entry and flag the entries that changed."""
    cleaned_text = clean_translation(F.col("translated_text"), F.col("source_text"))
    return glossary_df.withColumn("cleaned_text", cleaned_text).selectExpr(
        "entry_id",
        "cleaned_text",
        "NOT cleaned_text <=> translated_text AS was_changed",
    )


def translate_cells(cells_df: DataFrame, glossary_df: DataFrame) -> DataFrame:
    """Return all cells with ``result_text`` and an ``outcome`` of translated, missing or skipped."""
    text = F.col("cell_text")
    keyed_df = cells_df.withColumn("source_text", F.when(looks_vietnamese(text), text))
    joined_df = skew_safe_join(
        keyed_df, get_latest_translations(glossary_df), ["source_text"], ["cell_id"]
    )
    return joined_df.select(
        "cell_id",
        translated_workbook_name(F.col("workbook")).alias("output_workbook"),
        "sheet_name",
        "row_no",
        "col_no",
        F.expr(
            "CASE WHEN source_text IS NULL THEN 'skipped' WHEN translated_text IS NULL "
            "THEN 'missing' ELSE 'translated' END AS outcome"
        ),
        F.coalesce("translated_text", text).alias("result_text"),
    )


def update_usage_counts(
    cells_df: DataFrame, glossary_df: DataFrame, min_usage_count: int = MIN_USAGE_COUNT
) -> DataFrame:
    """Add cell ``hits`` to each entry's usage count and drop entries below ``min_usage_count``."""
    hits_df = (
        _extract_phrases(cells_df)
        .groupBy("source_text")
        .agg(F.count("*").alias("hits"))
    )
    return (
        get_latest_translations(glossary_df)
        .join(hits_df, "source_text", "left")
        .fillna(0, "hits")
        .selectExpr(
            "source_text",
            "translated_text",
            "hits",
            "usage_count + hits AS usage_count",
        )
        .where(F.col("usage_count") >= min_usage_count)
    )


def find_missing_phrases(cells_df: DataFrame, glossary_df: DataFrame) -> DataFrame:
    """Return each untranslated Vietnamese phrase with its cell and workbook counts."""
    usage_df = (
        _extract_phrases(cells_df)
        .groupBy("source_text")
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("workbook").alias("workbooks"),
            F.min("cell_id").alias("first_cell_id"),
        )
    )
    missing_df = usage_df.join(
        get_latest_translations(glossary_df), "source_text", "left_anti"
    )
    return missing_df.withColumnRenamed("source_text", "cell_text")


def translate_phrases(
    phrases_df: DataFrame,
    translate: Translator,
    max_concurrency: int = 8,
    batch_size: int = 50,
) -> DataFrame:
    """Translate :func:`find_missing_phrases` output through a service and clean the responses.

    At most ``max_concurrency`` tasks call the service at once. Responses are materialized to avoid
    repeat calls. ``translated_text`` is null if the response is empty or equals the source phrase.
    """

    def translate_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            batches = batched(pdf["source_text"], batch_size)
            yield pdf.assign(
                answer=[response for batch in batches for response in translate(batch)]
            )

    requests_df = phrases_df.selectExpr(
        "cell_text AS source_text", "cells AS usage_count"
    )
    schema = "source_text string, usage_count bigint, answer string"
    responses_df = materialize(
        requests_df.repartition(max_concurrency, "source_text").mapInPandas(
            translate_partition, schema
        )
    )
    source_text = F.col("source_text")
    cleaned_text = clean_translation(F.col("answer"), source_text)
    is_translated = (cleaned_text != "") & (
        cleaned_text != clean_translation(source_text, source_text)
    )
    return responses_df.withColumn(
        "translated_text", F.when(is_translated, cleaned_text)
    ).select(*ENTRY_COLUMNS)


def _extract_phrases(cells_df: DataFrame) -> DataFrame:
    vietnamese_df = cells_df.where(looks_vietnamese(F.col("cell_text")))
    return vietnamese_df.withColumnRenamed("cell_text", "source_text")
