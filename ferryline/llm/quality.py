"""A quality classifier on supervised subword embeddings, based on Joulin et al., "Bag of Tricks".

A word vector is the mean of the word's own embedding and its character n-gram embeddings. A
document vector is the mean of its word vectors and word bigram embeddings. All embeddings are
looked up by feature hashing and trained jointly with a softmax layer by SGD.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ferryline.llm.samples import SampleLimits, collect_labelled_sample
from ferryline.llm.texts import Words, code_points, map_text_blocks, to_buckets

# The 64-bit FNV prime.
_HASH_MULTIPLIER = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class QualitySettings:
    """Model architecture and training hyperparameters."""

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=16 * 2**20)
    bucket_bits: int = 18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    steps: int = 20_000
    embedding_rate: float = 40.0
    output_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """``embeddings`` has a row per bucket; ``output`` and ``bias`` have a column per label."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on labelled texts, capped by ``settings.sample``. With no data, all scores are 0.5."""
    texts, targets = collect_labelled_sample(
        docs_df, labels_df, label_col, settings.sample, id_col, text_col
    )
    return fit_quality_model(texts, targets, settings)


def score_quality(
    docs_df: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col``, the probability of label 1 for each full text, without a shuffle.

    Null text is treated as empty, and empty text is scored on its end-of-text token alone.
    Identical texts get identical scores. All rows and columns are preserved, except that an
    existing ``score_col`` is overwritten. Empty input produces empty output.
    """
    # Averaging and the output layer are both linear, so tasks only need one scalar per bucket.
    log_odds = (model.embeddings @ (model.output[:, 1] - model.output[:, 0])).astype(
        float
    )
    prior = float(model.bias[1] - model.bias[0])
    settings = model.settings

    def score_block(texts: pa.StringArray) -> pa.Array:
        words = Words.of(texts)
        buckets, word_ids = _subword_buckets(words, settings)
        word_log_odds = np.bincount(word_ids, log_odds[buckets]) / np.bincount(word_ids)
        sums = words.sum_per_text(
            word_log_odds[words.codes] + log_odds[_bigram_buckets(words, settings)]
        )
        return pa.array(
            np.exp(-np.logaddexp(0, -prior - sums / (2 * np.diff(words.bounds))))
        )

    return docs_df.withColumn(
        score_col, map_text_blocks(score_block, "double", text_col)
    )


def fit_quality_model(
    texts: pa.StringArray, targets: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Fit the model by SGD, one text per step, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    # Buckets not seen during training stay at zero, so they contribute nothing to the logits.
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2))
    bias = np.zeros(2)
    bags = [bag_of_buckets(texts[i : i + 1], settings) for i in range(len(texts))]
    for step, i in enumerate(
        rng.permutation(settings.steps) % len(bags) if bags else []
    ):
        buckets, weights = bags[i]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        logits = doc_vector @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[targets[i]] -= 1
        error *= 1 - step / settings.steps
        embedding_update = (settings.embedding_rate * output @ error).astype(np.float32)
        embeddings[buckets] = vectors - np.outer(weights, embedding_update)
        output -= settings.output_rate * np.outer(doc_vector, error)
        bias -= settings.output_rate * error
    return QualityModel(settings, embeddings, output, bias)


def bag_of_buckets(
    text: pa.StringArray, settings: QualitySettings
) -> tuple[np.ndarray, ...]:
    """Return the distinct buckets of one text and their weights in the document vector."""
    words = Words.of(text)
    subword_buckets, word_ids = _subword_buckets(words, settings)
    weights = (np.bincount(words.codes) / np.bincount(word_ids))[word_ids]
    buckets, inverse = np.unique(
        np.append(subword_buckets, _bigram_buckets(words, settings)),
        return_inverse=True,
    )
    totals = np.bincount(inverse, np.append(weights, np.ones(len(words.codes))))
    return buckets, (totals / totals.sum()).astype(np.float32)


def _subword_buckets(
    words: Words, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the distinct words and their n-grams, with the word id of each."""
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(" ", words.distinct, " ", "")
    )
    char_word_ids = np.repeat(
        np.arange(len(words.distinct), dtype=np.int32), np.diff(offsets)
    )
    buckets = [to_buckets(words.hashes, settings.bucket_bits)]
    word_ids = [np.arange(len(words.distinct))]
    hashes = codepoints.astype(np.uint64)
    for length in range(1, max(settings.gram_lengths) + 1):
        if length in settings.gram_lengths:
            ngram_starts = np.flatnonzero(
                char_word_ids[: len(hashes)] == char_word_ids[length - 1 :]
            )
            buckets.append(to_buckets(hashes[ngram_starts], settings.bucket_bits))
            word_ids.append(char_word_ids[ngram_starts])
        hashes = hashes[:-1] * _HASH_MULTIPLIER + codepoints[length:]
    return np.concatenate(buckets), np.concatenate(word_ids)


def _bigram_buckets(words: Words, settings: QualitySettings) -> np.ndarray:
    """Return the bucket of the bigram formed by each word and its predecessor.

    The predecessor of a text's first word is an end-of-text token. Bigrams are bucketed by the
    difference of their word hashes, so all bigrams of two identical words share a bucket. Without
    this, mean pooling could not detect repetition of out-of-vocabulary words.
    """
    hashes = words.hashes[words.codes]
    return to_buckets(hashes - np.roll(hashes, 1), settings.bucket_bits)
