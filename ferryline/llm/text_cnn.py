"""The toxicity classifier's network, based on Kim, "CNNs for Sentence Classification".

Hashed word embeddings pass through convolutional filters of several widths. Max-over-time pooling
feeds a logistic output layer, so a few words can drive the score regardless of text length. A word
vector is the sum of a surface-form embedding and a stem embedding shared by the word's inflections.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ferryline.llm.texts import (
    Words,
    offsets_from_sizes,
    from_bytes,
    hash_strings,
    concat_ranges,
    raw_bytes,
    to_buckets,
)

# Windows per row of the padded text layout, and rows per convolution batch.
_ROW, _ROWS_AT_ONCE = 16, 256
# The embedding table and the word vector tables all end with a zero row for padding.
_PADDING_INDEX = -1
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation to trim from both ends of a word.
_NON_ASCII_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—"
# Smoothing pseudo-count and scale for the target encoding (the label-1 rate minus the base rate).
_NEUTRAL_TEXTS, _LEANING_SCALE = 4, 4


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    bucket_bits: int = 28
    stem_length: int = 4
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    # Minimum document frequency for a bucket to get an embedding; rarer ones would only overfit.
    least_texts: int = 2
    # Each epoch visits every full text once, one per batch if there are fewer texts than batches.
    passes: int = 8
    batches_per_pass: int = 256
    rate: float = 0.1
    embedding_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """A trained text CNN.

    ``embeddings`` has a row for each entry in ``buckets``, plus a final zero row for unknown
    buckets. ``filters`` has a column per filter, zero-padded beyond the filter's width.
    """

    settings: CnnSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words, buckets = _hash_words(texts, self.settings)
        vectors = self.vectors(self.rows(buckets))
        windows, row_offsets = self.windows(words.codes, words.bounds)
        row_maxima = []
        for start in range(0, len(windows), _ROW * _ROWS_AT_ONCE):
            batch = windows[start : start + _ROW * _ROWS_AT_ONCE]
            transposed = (
                batch.reshape(-1, _ROW, batch.shape[1])
                .swapaxes(0, 1)
                .reshape(batch.shape)
            )
            responses = self.responses(vectors, transposed)
            row_maxima.append(
                responses.reshape(_ROW, -1, responses.shape[1]).max(axis=0)
            )
        return self.classify(
            np.maximum.reduceat(np.concatenate(row_maxima), row_offsets[:-1])
        )[1]

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's row index in ``embeddings``, or the padding index if unknown."""
        indices = pc.index_in(pa.array(buckets.ravel()), pa.array(self.buckets))
        return indices.fill_null(_PADDING_INDEX).to_numpy().reshape(buckets.shape)

    def vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Sum each word's surface-form and stem embeddings, and append a zero padding vector."""
        surface_ids, stem_ids = np.append(
            embedding_ids, [[_PADDING_INDEX, _PADDING_INDEX]], axis=0
        ).T
        return self.embeddings.take(surface_ids, axis=0) + self.embeddings.take(
            stem_ids, axis=0
        )

    def windows(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over the words, padded between texts, and per-text row offsets."""
        width = max(self.settings.widths)
        lengths = np.diff(offsets)
        row_offsets = offsets_from_sizes(-(-(lengths + width - 1) // _ROW))
        padded = np.full(row_offsets[-1] * _ROW + width - 1, _PADDING_INDEX)
        padded[concat_ranges(row_offsets[:-1] * _ROW, lengths)] = word_ids
        return sliding_window_view(padded, width), row_offsets

    def responses(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Apply each filter to each window, masking windows that start in padding with -inf."""
        responses = (
            vectors.take(windows, axis=0).reshape(len(windows), -1) @ self.filters
        )
        responses[windows[:, 0] == _PADDING_INDEX] = -np.inf
        return responses

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and the probabilities for max-pooled filter responses."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features * self.output).sum(axis=1) + self.output_bias
        return features, np.exp(-np.logaddexp(0, -logits))

    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def slopes(
        self, vectors: np.ndarray, offsets: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Compute gradients of the summed log loss.

        Gradients flow only to the windows selected by max pooling. ``vectors`` has a row for each
        word occurrence, in text order. Returns the word positions in the selected windows, their
        per-window gradients, and the gradients of the dense weights.
        """
        windows, row_offsets = self.windows(np.arange(offsets[-1]), offsets)
        responses = self.responses(vectors, windows)
        text_ranges = pairwise(row_offsets * _ROW)
        max_indices = np.array(
            [start + responses[start:end].argmax(axis=0) for start, end in text_ranges]
        )
        features, predicted = self.classify(
            np.take_along_axis(responses, max_indices, axis=0)
        )
        error = predicted - targets
        pooled_grads = np.outer(error, self.output) * (features > 0)

        inputs = vectors[windows[max_indices]].reshape(*max_indices.shape, -1)
        filter_grads = np.einsum("tf,tfi->if", pooled_grads, inputs) * _filter_masks(
            self.settings
        )
        word_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, self.settings.dimensions
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            error @ features,
            error.sum(keepdims=True),
        ]
        positions = windows[max_indices].ravel()
        return (
            positions[positions != _PADDING_INDEX],
            word_grads[positions != _PADDING_INDEX],
            dense_grads,
        )


def fit_text_cnn(
    texts: pa.StringArray, targets: np.ndarray, settings: CnnSettings
) -> TextCnn:
    """Minimise the log loss with mini-batch AdaGrad. With no training data, all scores are 0.1."""
    rng = np.random.default_rng(settings.seed)
    words, buckets = _hash_words(texts, settings)
    target_encoding = _Leanings.of(words, buckets, targets, settings)
    network = _init_network(target_encoding, settings, rng)
    embedding_ids = network.rows(buckets)
    lengths = np.diff(words.bounds)
    accumulators = [np.full_like(weight, 0.1) for weight in network.dense_weights()]
    embedding_accumulator = np.full(len(network.embeddings), 0.1)
    for batch in _iter_minibatches(len(lengths), settings, rng):
        input_ids = embedding_ids.take(
            words.codes[concat_ranges(words.bounds[batch], lengths[batch])], axis=0
        )
        vectors = network.vectors(input_ids)
        vectors[:-1, :2] -= target_encoding.own_part[
            input_ids, targets[batch].repeat(lengths[batch])[:, None]
        ]
        positions, word_grads, dense_grads = network.slopes(
            vectors, offsets_from_sizes(lengths[batch]), targets[batch]
        )

        for weight, accumulator, grad in zip(
            network.dense_weights(), accumulators, dense_grads, strict=True
        ):
            accumulator += grad**2
            weight -= settings.rate * grad / np.sqrt(accumulator)
        active_ids, inverse = np.unique(
            input_ids[positions].ravel(), return_inverse=True
        )
        embedding_grads = np.column_stack(
            [np.bincount(inverse, dim_grads.repeat(2)) for dim_grads in word_grads.T]
        )
        embedding_accumulator[active_ids] += (embedding_grads**2).sum(axis=1)
        step_sizes = (
            settings.embedding_rate
            / np.sqrt(embedding_accumulator[active_ids])
            * (active_ids != _PADDING_INDEX)
        )
        network.embeddings[active_ids] -= step_sizes[:, None] * embedding_grads
    return network


def _iter_minibatches(
    num_texts: int, settings: CnnSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    for _ in range(settings.passes if num_texts else 0):
        yield from np.array_split(
            rng.permutation(num_texts), min(num_texts, settings.batches_per_pass)
        )


@dataclass(frozen=True)
class _Leanings:
    """Smoothed target encoding of each bucket, used to initialise its embedding.

    Max pooling passes a gradient to only one window per filter. With random initialisation, a rare
    but predictive word is seldom selected, so a small training set is not enough to learn it.
    ``own_part`` is the contribution of one text of either label to the encoding. Training subtracts
    it (leave-one-out) to prevent target leakage.
    """

    buckets: np.ndarray
    usual: float
    leaning: np.ndarray
    own_part: np.ndarray

    @classmethod
    def of(
        cls,
        words: Words,
        buckets: np.ndarray,
        targets: np.ndarray,
        settings: CnnSettings,
    ) -> "_Leanings":
        distinct_buckets, inverse = np.unique(buckets, return_inverse=True)
        counts = np.zeros((2, len(distinct_buckets)))
        for target, (start, end) in zip(targets, pairwise(words.bounds), strict=True):
            counts[target, inverse[words.codes[start:end]]] += 1
        base_rate = (counts[1].sum() + 1) / (counts.sum() + 10)
        is_frequent = counts.sum(axis=0) >= settings.least_texts
        doc_counts = counts.sum(axis=0)[is_frequent]
        positive_counts = counts[1, is_frequent]

        def target_encode(
            doc_counts: np.ndarray, positive_counts: np.ndarray
        ) -> np.ndarray:
            excess_rate = (positive_counts - doc_counts * base_rate) / (
                doc_counts + _NEUTRAL_TEXTS
            )
            return _LEANING_SCALE * excess_rate * (doc_counts >= settings.least_texts)

        encoding = target_encode(doc_counts, positive_counts)
        contributions = [
            np.append(
                encoding - target_encode(doc_counts - 1, positive_counts - label), 0
            )
            for label in (0, 1)
        ]
        return cls(
            distinct_buckets[is_frequent],
            base_rate,
            encoding,
            np.column_stack(contributions),
        )


def _init_network(
    target_encoding: _Leanings, settings: CnnSettings, rng: np.random.Generator
) -> TextCnn:
    """Initialise the network with small random weights.

    The target encoding goes in embedding dimension 0 for surface forms and dimension 1 for stems.
    """
    embeddings = rng.normal(
        0, 0.02, (len(target_encoding.buckets) + 1, settings.dimensions)
    )
    embeddings[np.arange(len(target_encoding.buckets)), target_encoding.buckets % 2] = (
        target_encoding.leaning
    )
    embeddings[_PADDING_INDEX] = 0
    masks = _filter_masks(settings)
    return TextCnn(
        settings,
        target_encoding.buckets,
        embeddings.astype(np.float32),
        (rng.normal(0, 0.3, masks.shape) * masks).astype(np.float32),
        np.zeros(masks.shape[1]),
        rng.normal(0, 0.01, masks.shape[1]),
        np.array([np.log(target_encoding.usual / (1 - target_encoding.usual))]),
    )


def _filter_masks(settings: CnnSettings) -> np.ndarray:
    """Return a mask of the window inputs within each filter's receptive field."""
    input_sizes = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.dimensions
    )
    return np.arange(input_sizes.max())[:, None] < input_sizes


def _hash_words(
    texts: pa.StringArray, settings: CnnSettings
) -> tuple[Words, np.ndarray]:
    """Tokenize the texts and hash each distinct word to a surface-form bucket and a stem bucket.

    Surface-form buckets are even and stem buckets are odd. Case and punctuation are ignored.
    """
    data, offsets = raw_bytes(texts)
    cleaned_data = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = Words.of(from_bytes(cleaned_data, offsets, pa.string()))
    surface_forms = pc.utf8_lower(pc.utf8_trim(words.distinct, _NON_ASCII_PUNCTUATION))
    forms = surface_forms, pc.utf8_slice_codeunits(
        surface_forms, 0, settings.stem_length
    )
    form_buckets = [
        to_buckets(hash_strings(form), settings.bucket_bits - 1) for form in forms
    ]
    return words, 2 * np.column_stack(form_buckets) + np.arange(2, dtype=np.int32)
