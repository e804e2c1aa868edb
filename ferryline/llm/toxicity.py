"""Score text toxicity with a CNN and flag documents using per-language thresholds.

Scores depend only on the text. Label counts, and therefore score confidence, vary by language, so
each language's threshold is calibrated separately on all of its labelled rows. The model is
overconfident on its training texts, so calibration uses out-of-fold scores for those rows.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.samples import SampleLimits, collect_labelled_sample
from ferryline.llm.text_cnn import CnnSettings, TextCnn, fit_text_cnn
from ferryline.llm.texts import hash_strings, map_text_blocks
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3
# Thresholds are quantized to multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """The full ``network``, its training text hashes (``seen``), and one model per fold.

    ``without_fold[i]`` is trained with fold ``i`` held out. Identical texts share a fold.
    """

    network: TextCnn
    seen: np.ndarray
    without_fold: list[TextCnn]

    def scores(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the full-model and out-of-fold toxicity probabilities for each text."""
        scores = self.network.probabilities(texts)
        fold_ids = _assign_folds(texts, len(self.without_fold))
        oof_scores = scores.copy()
        is_seen = np.isin(hash_strings(texts), self.seen)
        for fold in np.unique(fold_ids[is_seen]):
            fold_mask = is_seen & (fold_ids == fold)
            oof_scores[fold_mask] = self.without_fold[fold].probabilities(
                texts.filter(fold_mask)
            )
        return pa.StructArray.from_arrays(
            [scores, oof_scores], ["score", "out_of_fold"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleLimits = SampleLimits(),
    settings: CnnSettings = CnnSettings(),
    num_folds: int = 3,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the full and per-fold models, one per task, on a bounded sample of labelled texts."""
    require_at_least(2, folds=num_folds)
    texts, targets = collect_labelled_sample(
        docs, labels, label_col, sample_limits, doc_id_col, text_col
    )

    @F.arrow_udf("binary")
    def fit_fold_weights(held_out_folds: pa.Array) -> pa.Array:
        train_masks = (
            _assign_folds(texts, num_folds) != fold
            for fold in held_out_folds.to_pylist()
        )
        models = (
            fit_text_cnn(texts.filter(mask), targets[mask], settings)
            for mask in train_masks
        )
        return pa.array(
            [pickle.dumps(list(vars(model).values())[1:]) for model in models]
        )

    weights_df = docs.sparkSession.range(0, num_folds + 1, 1, num_folds + 1).select(
        fit_fold_weights("id")
    )
    *fold_models, full_model = (
        TextCnn(settings, *pickle.loads(blob)) for (blob,) in weights_df.collect()
    )
    return ToxicityModel(full_model, hash_strings(texts), fold_models)


def score_toxicity(
    docs: DataFrame, model: TextCnn, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Add ``score_col`` with each text's toxicity probability, without truncating long texts.

    Null texts are treated as empty, and empty texts are scored on the end-of-text marker alone.
    Identical texts get identical scores. All rows and columns are preserved, except that an existing
    ``score_col`` is overwritten. Empty input gives empty output. No shuffle is required.
    """
    return docs.withColumn(
        score_col,
        map_text_blocks(
            lambda texts: pa.array(model.probabilities(texts)), "double", text_col
        ),
    )


def score_for_calibration(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Like :func:`score_toxicity`, but add a struct with ``score`` and ``out_of_fold`` fields."""
    scores = map_text_blocks(
        model.scores, "struct<score: double, out_of_fold: double>", text_col
    )
    return docs.withColumn(output_col, scores)


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    doc_id_col: str = "doc_id",
    language_col: str = "lang",
    score_col: str = "score",
) -> DataFrame:
    """Find the ``threshold`` that maximises ``f1`` for each ``language`` that has both classes.

    The threshold is the midpoint of the scores it separates; ties go to the lowest threshold.
    Rows with a null id, language or score, or a label other than 0 or 1, are ignored.
    Only the per-language score histogram is sorted.
    """
    ground_truth = (
        labels.select(
            exact_col(doc_id_col).alias("id"),
            exact_col(label_col).try_cast("int").alias("toxic"),
        )
        .filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    histogram = (
        scored.select(
            exact_col(doc_id_col).alias("id"),
            exact_col(language_col).alias("language"),
            F.floor(exact_col(score_col) * _THRESHOLD_STEPS).alias("step"),
        )
        .dropna()
        .join(ground_truth, "id")
        .groupBy("language", "step")
        .agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic"))
    )
    language_window = Window.partitionBy("language")
    desc_window = language_window.orderBy(F.desc("step"))
    candidates = histogram.select(
        "language",
        (
            F.ceil((F.col("step") + F.lead("step", 1, -1).over(desc_window)) / 2)
            / _THRESHOLD_STEPS
        ).alias("cut"),
        F.sum("rows").over(desc_window).alias("flagged"),
        F.sum("toxic").over(desc_window).alias("caught"),
        F.sum("rows").over(language_window).alias("all_rows"),
        F.sum("toxic").over(language_window).alias("all_toxic"),
    )
    return materialize(
        candidates.filter("all_toxic BETWEEN 1 AND all_rows - 1")
        .withColumn("f1", F.expr("2 * caught / (flagged + all_toxic)"))
        .groupBy("language")
        .agg(
            F.expr("max_by(cut, struct(f1, -cut)) AS threshold"),
            F.max("f1").alias("f1"),
        )
    )


def flag_toxic(
    scored: DataFrame,
    thresholds: DataFrame,
    language_col: str = "lang",
    score_col: str = "score",
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add the per-language ``threshold`` and a ``flagged`` column for scores at or above it.

    Null languages and languages without a threshold use ``default_threshold``. Existing
    ``threshold`` and ``flagged`` columns are overwritten.
    """
    wrapped = scored.select(
        F.struct("*").alias("row"), exact_col(language_col).alias("language")
    )
    joined = skew_safe_join(
        wrapped, thresholds.select("language", "threshold"), ["language"]
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    with_threshold = joined.select(
        F.col("row").withField("threshold", threshold).alias("row")
    )
    return with_threshold.select("row.*").withColumn(
        "flagged", exact_col(score_col) >= F.col("threshold")
    )


def _assign_folds(texts: pa.StringArray, count: int) -> np.ndarray:
    return hash_strings(texts) % np.uint64(count)
