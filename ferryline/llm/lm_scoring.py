"""Text scoring with a hidden Markov language model trained on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each
frequent word has its own symbol, and all other words are hashed into buckets by suffix. A word's
emission probability is that of its symbol times the word's add-one smoothed frequency within the
symbol. This keeps the model size fixed, while the full word counts stay in a distributed DataFrame.
If tasks have enough memory, every word in the corpus can have its own symbol instead.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.hmm import HiddenMarkovModel
from ferryline.llm.texts import (
    BLOCK_BYTES,
    blocks,
    offsets_from_sizes,
    from_bytes,
    map_text_blocks,
    raw_bytes,
    to_buckets,
    sanitized_text_col,
    split_into_words,
)
from ferryline.sources.scratch import materialize, scratch_scope

_SUFFIX_BYTES = 3
# Larger blocks improve word count pre-aggregation and vectorize each HMM step over more texts.
_LARGE_BLOCK_BYTES = 4 * BLOCK_BYTES


@dataclass(frozen=True)
class HmmSettings:
    """Model size and number of Baum-Welch passes over the training corpus.

    The top ``frequent_words`` words seen at least ``least_count`` times get their own emission
    probabilities. ``None`` removes the cap, at about 40 bytes per word and state in every task.
    Words seen once are best left in the suffix buckets, so that the buckets learn the probability
    of unseen words.
    """

    states: int = 8
    passes: int = 4
    frequent_words: int | None = 60_000
    least_count: int = 2
    ending_bits: int = 11
    seed: int = 0


@dataclass(frozen=True)
class Alphabet:
    """Maps words to symbol IDs: ``frequent`` words from 0, then suffix hash buckets for the rest."""

    frequent: pa.StringArray
    ending_bits: int

    def __len__(self) -> int:
        return len(self.frequent) + 2**self.ending_bits

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(len(self))

    def symbols(self, words: pa.StringArray) -> np.ndarray:
        vocab_indices = pc.index_in(words, self.frequent)
        symbols = vocab_indices.fill_null(0).to_numpy().astype(self.dtype)
        rare_indices = pc.indices_nonzero(vocab_indices.is_null()).to_numpy()
        data, offsets = raw_bytes(words)
        starts = offsets[:-1][rare_indices]
        ends = offsets[1:][rare_indices]
        suffixes = np.zeros(len(rare_indices), np.uint64)
        for lookback in range(1, _SUFFIX_BYTES + 1):
            in_word = ends - lookback >= starts
            suffixes[in_word] = (
                suffixes[in_word] << np.uint64(8) | data[ends[in_word] - lookback]
            )
        symbols[rare_indices] = len(self.frequent) + to_buckets(
            suffixes, self.ending_bits
        )
        return symbols


@dataclass(frozen=True)
class HmmLanguageModel:
    """``word_counts`` holds each training ``word`` and its ``count``; the end token is ``""``.

    ``tokens`` and ``words`` hold the total and distinct training token counts per symbol.
    """

    word_counts: DataFrame
    alphabet: Alphabet
    tokens: np.ndarray
    words: np.ndarray
    hmm: HiddenMarkovModel


def train_hmm_language_model(
    docs: DataFrame, settings: HmmSettings = HmmSettings(), text_col: str = "text"
) -> HmmLanguageModel:
    """Count words and run Baum-Welch over every full text, treating nulls as empty.

    In each pass, expected counts are summed per partition and then aggregated across the cluster.
    """
    require_at_least(1, states=settings.states, ending_bits=settings.ending_bits)
    require_at_least(
        0, passes=settings.passes, frequent_words=settings.frequent_words or 0
    )
    texts = docs.select(sanitized_text_col(text_col).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    alphabet = Alphabet(
        _select_frequent_words(word_counts, settings), settings.ending_bits
    )
    tokens, words = _sum_batch_matrices(
        word_counts, partial(_count_symbols, alphabet), (len(alphabet), 2)
    ).T

    unigram_probs = (tokens + 1) / (tokens + 1).sum()
    hmm = HiddenMarkovModel.first_guess(unigram_probs, settings.states, settings.seed)
    shape = (1 + settings.states + len(alphabet), settings.states)
    with scratch_scope(docs.sparkSession):
        symbols = map_text_blocks(partial(_encode, alphabet), "binary", text_col)
        encoded_docs = materialize(docs.select(symbols.alias("symbols")))
        for _ in range(settings.passes):
            counts = _sum_batch_matrices(
                encoded_docs, partial(_expected_counts, hmm, alphabet.dtype), shape
            )
            hmm = HiddenMarkovModel.from_counts(counts, unigram_probs)
    return HmmLanguageModel(word_counts, alphabet, tokens, words, hmm)


def score_likelihood(
    docs: DataFrame,
    model: HmmLanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), ``base_score`` under an add-one smoothed unigram model, and ``score`` under the HMM.
    A null or empty text consists of the end token only. Each row is scored independently, even if
    its ID is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    symbol_scores = map_text_blocks(
        partial(_score_symbols, model.alphabet, model.tokens, model.words, model.hmm),
        "struct<n_tokens: bigint, known: bigint, log_counts: double, score: double, rare: string>",
        text_col,
        _LARGE_BLOCK_BYTES,
    )
    # Materialize so that both sides of the join below see the same generated row IDs.
    scored = materialize(
        docs.select(
            exact_col(id_col).alias("doc_id"), symbol_scores.alias("sums")
        ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*")
    )
    # Only rare words are shuffled, which avoids skew on the join key.
    rare_sums = (
        scored.filter("rare <> ''")
        .select("row", F.explode(F.split("rare", " ")).alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(count + 1)) AS rare_log_counts"),
        )
    )
    log_total = float(np.log10(model.tokens.sum() + model.words.sum() + 1))
    rare_log_counts = F.zeroifnull("rare_log_counts")
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("log_counts") + rare_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + rare_log_counts).alias("score"),
    )


def _select_frequent_words(
    word_counts: DataFrame, settings: HmmSettings
) -> pa.StringArray:
    """Return the end token followed by the most frequent words in lexicographic order."""
    frequent = word_counts.filter("word <> ''").filter(
        F.col("count") >= settings.least_count
    )
    if settings.frequent_words is not None:
        # N tokens have under sqrt(2N) distinct counts, so collect the histogram to find the cutoff.
        histogram = sorted(
            frequent.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        ranks = accumulate(n_words for _, n_words in histogram)
        cutoffs = (
            row[0]
            for row, rank in zip(histogram, ranks)
            if rank >= settings.frequent_words
        )
        ranked = frequent.filter(F.col("count") >= next(cutoffs, 0)).orderBy(
            F.desc("count"), "word"
        )
        frequent = ranked.limit(settings.frequent_words)
    return pa.array(["", *sorted(frequent.toArrow()["word"].to_pylist())])


def _sum_batch_matrices(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a fixed-shape matrix over all batches, aggregating by row index across the cluster."""
    columns = [f"column_{index}" for index in range(shape[1])]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_matrix, batches), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(total[nonzero_rows].T)],
            ["row", *columns],
        )

    schema = ", ".join(["row bigint", *[f"{name} double" for name in columns]])
    sums = df.mapInArrow(sum_partition, schema).groupBy("row").sum(*columns).toArrow()
    total = np.zeros(shape)
    total[sums["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_counts = [
            pa.Table.from_struct_array(
                split_into_words(pc.ascii_lower(texts)).values.value_counts()
            )
            for texts in blocks(batch["text"], _LARGE_BLOCK_BYTES)
        ]
        by_word = pa.concat_tables(block_counts).group_by("values", use_threads=False)
        counts = by_word.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        yield from counts.rename_columns(["word", "count"]).to_batches()


def _count_symbols(alphabet: Alphabet, counts: pa.RecordBatch) -> np.ndarray:
    symbols = alphabet.symbols(counts["word"].cast(pa.string()))
    weightings = (counts["count"].to_numpy(), None)
    return np.column_stack(
        [np.bincount(symbols, weights, len(alphabet)) for weights in weightings]
    )


def _encode(alphabet: Alphabet, texts: pa.StringArray) -> pa.Array:
    tokenized = split_into_words(pc.ascii_lower(texts))
    byte_offsets = tokenized.offsets.to_numpy() * alphabet.dtype.itemsize
    return from_bytes(alphabet.symbols(tokenized.values), byte_offsets, pa.binary())


def _expected_counts(
    hmm: HiddenMarkovModel, symbol: np.dtype, coded: pa.RecordBatch
) -> np.ndarray:
    data, byte_offsets = raw_bytes(coded["symbols"].cast(pa.binary()))
    return hmm.expected_counts(data.view(symbol), byte_offsets // symbol.itemsize)


def _score_symbols(
    alphabet: Alphabet,
    tokens: np.ndarray,
    words: np.ndarray,
    hmm: HiddenMarkovModel,
    texts: pa.StringArray,
) -> pa.StructArray:
    """Return each text's rare words and the partial sums that do not depend on their counts."""
    tokenized = split_into_words(pc.ascii_lower(texts))
    symbols = alphabet.symbols(tokenized.values)
    offsets = tokenized.offsets.to_numpy()
    is_suffix = np.arange(len(alphabet)) >= len(alphabet.frequent)

    def sum_per_document(symbol_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(symbol_values.take(symbols), offsets[:-1])

    # Normalize each suffix bucket with add-one smoothing over its known words plus one unknown.
    log_normalizer = sum_per_document(is_suffix * np.log10(tokens + words + 1))
    rare_offsets = offsets_from_sizes(sum_per_document(is_suffix)).astype(np.int32)
    rare_words = pa.ListArray.from_arrays(
        rare_offsets, tokenized.values.filter(is_suffix.take(symbols))
    )
    sums = {
        "n_tokens": np.diff(offsets).astype(np.int64),
        "known": sum_per_document(~is_suffix & (tokens > 0)),
        "log_counts": sum_per_document(~is_suffix * np.log10(tokens + 1)),
        "score": hmm.log10_likelihoods(symbols, offsets) - log_normalizer,
        "rare": pc.binary_join(rare_words, " "),
    }
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))
