"""Detect the language of a cell from its spelling, including Vietnamese without diacritics.

The model is naive Bayes on hashed character n-grams. Its size is fixed, and training is a single
aggregation of integer counts, so it is deterministic.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.text import trim_whitespace
from ferryline.operators.skew import skew_safe_join

# Ties resolve to the first language, so a model trained without labels predicts it.
LANGUAGES = ["other", "en", "ja", "vi"]

_NUM_FEATURES = 1 << 16
_NGRAM_LENGTHS = (1, 2, 3)
_SMOOTHING = 0.1
_TEST_SPLIT_MODULUS = 5


def split_train_test(cells: DataFrame) -> DataFrame:
    """Return non-blank cells with ``data_split``: train, test (every fifth id) or unlabelled."""
    labelled_split = F.when(
        F.col("cell_id") % _TEST_SPLIT_MODULUS == 0, "test"
    ).otherwise("train")
    split = F.when(F.col("lang_label").isin(LANGUAGES), labelled_split).otherwise(
        "unlabelled"
    )
    return cells.filter(trim_whitespace(F.col("cell_text")) != "").withColumn(
        "data_split", split
    )


def train_model(labelled_cells: DataFrame) -> PipelineModel:
    """Train the language classifier on cells with ``cell_text`` and ``lang_label``."""
    label = F.array_position(F.lit(LANGUAGES), F.col("lang_label")) - 1
    text_counts = labelled_cells.groupBy("cell_text", label.alias("label")).count()
    # One empty example per language keeps label indices stable, even if no cell has that label.
    languages = labelled_cells.sparkSession.range(0, len(LANGUAGES), 1, 1)
    examples = (
        _with_ngrams(text_counts)
        .select("label", "grams", "count")
        .union(languages.select("id", F.array(), F.lit(1)))
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    classifier = NaiveBayes(smoothing=_SMOOTHING, weightCol="count").fit(
        hashing_tf.transform(examples)
    )
    return PipelineModel([hashing_tf, classifier])


def predict_language(model: PipelineModel, cells: DataFrame) -> DataFrame:
    """Add ``predicted_lang`` and its ``confidence``. Each distinct text is scored once."""
    distinct_texts = cells.select("cell_text").dropna().distinct()
    predictions = model.transform(_with_ngrams(distinct_texts)).select(
        "cell_text",
        F.get(F.lit(LANGUAGES), F.col("prediction").cast("int")).alias(
            "predicted_lang"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    scored_cells = skew_safe_join(cells, predictions, ["cell_text"], ["cell_id"])
    return scored_cells.select(*cells.columns, "predicted_lang", "confidence")


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test set accuracy per label, plus an overall row with a null label."""
    return (
        predictions.filter("data_split = 'test'")
        .selectExpr("lang_label", "int(predicted_lang = lang_label) AS hit")
        .rollup("lang_label")
        .agg(F.count("*").alias("test_cells"), F.avg("hit").alias("accuracy"))
    )


def _with_ngrams(cells: DataFrame) -> DataFrame:
    padded = F.concat(
        F.lit(" "), F.lower(trim_whitespace(F.col("cell_text"))), F.lit(" ")
    )
    ngram_patterns = [f"(?s)(?=(.{{{length}}}))." for length in _NGRAM_LENGTHS]
    ngrams = [
        F.regexp_extract_all("padded", F.lit(pattern)) for pattern in ngram_patterns
    ]
    return cells.withColumn("padded", padded).withColumn("grams", F.concat(*ngrams))
