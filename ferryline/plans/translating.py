"""Batch jobs for translating workbook cells."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ferryline.functions.phrases import translated_workbook_name
from ferryline.operators import language_model, translation
from ferryline.sources.glossaries import read_glossary, write_glossary
from ferryline.sources.parquet import write_table
from ferryline.sources.scratch import materialize
from ferryline.sources.workbooks import (
    list_workbooks,
    read_cells,
    write_edited_workbooks,
)

_log = logging.getLogger(__name__)


def translate_workbooks(
    cells_df: DataFrame, glossary_path: str, output_dir: str
) -> DataFrame:
    """Translate cells with a glossary match and write all cells with their output workbook name."""
    glossary_df = read_glossary(cells_df.sparkSession, glossary_path)
    translated_df = translation.translate_cells(cells_df, glossary_df)
    sort_columns = ["output_workbook", "sheet_name", "row_no", "col_no"]
    return write_table(translated_df.sortWithinPartitions(*sort_columns), output_dir)


def translate_files(
    spark: SparkSession,
    input_dir: str,
    glossary_path: str,
    output_dir: str,
    suffix: str = ".xlsx",
) -> DataFrame:
    """Save a translated copy of each workbook in the new directory ``output_dir``.

    Only text cells with a glossary match are modified. Returns the original cells.
    """
    files_df = list_workbooks(spark, input_dir, suffix)
    cells_df = read_cells(files_df)
    glossary_df = read_glossary(spark, glossary_path)
    results_df = translation.translate_cells(cells_df.filter("is_text"), glossary_df)
    edits_df = results_df.filter("outcome = 'translated'").withColumnRenamed(
        "result_text", "cell_text"
    )
    renamed_files_df = files_df.withColumn(
        "workbook", translated_workbook_name(files_df.workbook)
    )
    write_edited_workbooks(renamed_files_df, edits_df, output_dir)
    return cells_df


def refresh_glossary(
    cells_df: DataFrame, glossary_path: str, output_dir: str
) -> DataFrame:
    """Add cell matches to the usage counts and write the glossary without rarely used entries."""
    entries_df = materialize(
        translation.update_usage_counts(
            cells_df, read_glossary(cells_df.sparkSession, glossary_path)
        )
    )
    write_glossary(entries_df, output_dir)
    return entries_df


def extend_glossary(
    cells_df: DataFrame,
    glossary_path: str,
    translator: translation.Translator,
    output_dir: str,
    parallelism: int = 8,
) -> DataFrame:
    """Call the translation service once per missing phrase and write the extended glossary.

    Returns all requested phrases; those with a null ``translated_text`` were not added.
    """
    glossary_df = read_glossary(cells_df.sparkSession, glossary_path)
    missing_phrases_df = translation.find_missing_phrases(cells_df, glossary_df)
    translations_df = translation.translate_phrases(
        missing_phrases_df, translator, parallelism
    )
    new_entries_df = translations_df.filter("translated_text IS NOT NULL")
    write_glossary(
        translation.get_latest_translations(glossary_df).unionByName(new_entries_df),
        output_dir,
    )
    return translations_df


def train_language_model(cells_df: DataFrame, output_dir: str) -> DataFrame:
    """Train on the labelled cells, write ``model`` and ``accuracy``, and return ``predictions``."""
    split_df = language_model.split_train_test(
        cells_df.select("cell_id", "cell_text", "lang_label")
    )
    model = language_model.train_model(split_df.filter("data_split = 'train'"))
    model.save(f"{output_dir}/model")
    scored_df = language_model.predict_language(model, split_df).drop("cell_text")
    predictions_df = write_table(scored_df, f"{output_dir}/predictions")
    accuracy_df = write_table(
        language_model.evaluate_accuracy(predictions_df), f"{output_dir}/accuracy"
    )
    for label, test_cell_count, accuracy in accuracy_df.collect():
        _log.info(
            "%s: accuracy %.3f on %d cells", label or "all", accuracy, test_cell_count
        )
    return predictions_df


def detect_languages(cells_df: DataFrame, artifact_dir: str) -> DataFrame:
    """Predict the language of new cells using the model saved by :func:`train_language_model`."""
    model = PipelineModel.load(f"{artifact_dir}/model")
    return language_model.predict_language(model, cells_df)
