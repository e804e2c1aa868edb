"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

In a run of period q and length m, m - q consecutive words equal the word q positions later. Probing
each period on a grid just fine enough for its shortest run therefore hits every run, with a
harmonic number of probes per word. A run-length grammar extends each hit to its exact boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ferryline.errors import require_at_least
from ferryline.llm.recompression import Grammar
from ferryline.llm.texts import (
    BLOCK_BYTES,
    Words,
    offsets_from_sizes,
    map_text_blocks,
    concat_ranges,
    spans,
)

_RESULT_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_PROBE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class PeriodicRunSettings:
    """Thresholds for a run: at least ``least_words`` words and ``least_repeats`` full periods."""

    least_words: int = 6
    least_repeats: int = 4

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.least_words, self.least_repeats * periods)


def find_periodic_runs(
    df: DataFrame,
    settings: PeriodicRunSettings = PeriodicRunSettings(),
    text_col: str = "text",
    output_col: str = "periodic",
) -> DataFrame:
    """Add a struct column ``output_col`` with each document's ``runs`` and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a ``start``, a ``length`` and its smallest ``period``. Runs may overlap and are sorted
    by start, then period. The collapsed text drops every word that lies within a run but after its
    first period, and joins the remaining words with single spaces.

    Null or blank text has no runs and collapses to ''. All rows, including duplicates, and all
    columns are preserved, except that an existing ``output_col`` is overwritten. Empty input gives
    empty output. No shuffle is needed, and task memory is proportional to the task's longest text.
    """
    require_at_least(2, **vars(settings))
    process_block = partial(_find_and_collapse_runs, settings=settings)
    return df.withColumn(
        output_col,
        map_text_blocks(process_block, _RESULT_TYPE, text_col, BLOCK_BYTES // 2),
    )


def _find_and_collapse_runs(
    texts: pa.StringArray, settings: PeriodicRunSettings
) -> pa.StructArray:
    words = Words.of(texts)
    starts, lengths, periods = _find_runs(words, settings)
    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    count_by_position = partial(np.bincount, minlength=len(words.codes))
    keep_mask = (
        np.cumsum(
            count_by_position(starts + periods) - count_by_position(starts + lengths)
        )
        == 0
    )
    keep_mask[words.bounds[1:] - 1] = False
    collapsed_words = _to_list_array(
        offsets_from_sizes(keep_mask)[words.bounds],
        words.distinct.take(words.codes[keep_mask]),
    )
    return pa.StructArray.from_arrays(
        [_to_list_array(run_offsets, runs), pc.binary_join(collapsed_words, " ")],
        ["runs", "collapsed"],
    )


def _find_runs(words: Words, settings: PeriodicRunSettings) -> np.ndarray:
    """Return the starts, lengths and periods of a block's runs, sorted by start, then period."""
    # Unique sentinels at the block start and after each text stop runs from crossing boundaries.
    symbols = np.insert(words.codes, 0, 0)
    symbols[words.bounds] = len(words.distinct) + np.arange(len(words.bounds))
    grammar = Grammar.of(symbols)

    run_batches = [np.empty((3, 0), np.int64)]
    for positions, periods in _iter_grid_matches(words, settings):
        right_lengths = grammar.extensions(positions + 1, positions + 1 + periods, 1)
        left_lengths = grammar.extensions(positions, positions + periods, -1)
        lengths = left_lengths + right_lengths + periods
        min_lengths = settings.shortest(periods)
        is_first_hit = (lengths >= min_lengths) & (left_lengths < min_lengths - periods)
        run_batches.append(
            np.stack([positions - left_lengths, lengths, periods])[:, is_first_hit]
        )

    # A run also matches at multiples of its period, so deduplicate by start and length.
    runs = np.hstack(run_batches)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _iter_grid_matches(
    words: Words, settings: PeriodicRunSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (positions, periods) for grid probes whose word repeats one period later."""
    word_counts = np.diff(words.bounds) - 1
    max_periods = word_counts // settings.least_repeats
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    strides = settings.shortest(periods) - periods
    origins = np.repeat(words.bounds[:-1] - 1, max_periods)
    probe_counts = (np.repeat(word_counts, max_periods) - periods) // strides
    for span in spans(probe_counts, _PROBE_BATCH_SIZE):
        repeat = partial(np.repeat, repeats=probe_counts[span])
        steps = concat_ranges(np.ones_like(probe_counts[span]), probe_counts[span])
        positions = repeat(origins[span]) + steps * repeat(strides[span])
        probe_periods = repeat(periods[span])
        is_hit = words.codes.take(positions) == words.codes.take(
            positions + probe_periods
        )
        yield positions[is_hit], probe_periods[is_hit]


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
