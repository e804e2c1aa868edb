"""Working on blocks of texts inside a task, with Arrow and NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.basics import exact_col

# A task's working memory is a fixed multiple of this, or of its longest text if that is longer.
BLOCK_BYTES = 2**21
# What a text weighs besides its bytes, so that a block of empty texts is bounded too.
_PER_TEXT_OVERHEAD_BYTES = 64


def sanitized_text_col(name: str) -> Column:
    """A text column with null as empty, and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(exact_col(name).cast("string"), F.lit("")))


def map_text_blocks(
    work: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    name: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """One value for each text of a column, computed by ``work`` from blocks of whole texts."""

    def over_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch, block_bytes):
                yield work(block)

    # Otherwise the optimizer would repeat the call inside every filter on its result.
    return F.arrow_udf(over_blocks, result_type).asNondeterministic()(
        sanitized_text_col(name)
    )


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.StringArray]:
    """Consecutive slices of at most ``block_bytes``; a longer text is a slice by itself."""
    for span in spans(
        pc.binary_length(texts).to_numpy() + _PER_TEXT_OVERHEAD_BYTES, block_bytes
    ):
        yield texts[span].cast(pa.string())


def spans(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes add up to at most ``budget``, or of one item."""
    bounds = offsets_from_sizes(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when items of these sizes lie end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and sizes, one after another."""
    bounds = offsets_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def raw_bytes(values: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, without a copy, and the bounds of each value in them."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The string or binary values that lie between the bounds; undoes :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and the bounds of each text in them."""
    joined = str(raw_bytes(texts)[0], "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, offsets_from_sizes(pc.utf8_length(texts).to_numpy())


def split_into_words(texts: pa.StringArray) -> pa.ListArray:
    """Each text's words, split at ASCII white space, and then the empty word as its end."""
    spaced = pc.binary_join_element_wise(texts, "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(spaced))


@dataclass(frozen=True)
class Words:
    """The :func:`word_lists` of a block, coded so that costly work is done once per word."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        lists = split_into_words(texts)
        coded = lists.values.dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), lists.offsets.to_numpy())

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return hash_strings(self.distinct)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Add up values, one for each entry of ``codes``, by text."""
        return np.add.reduceat(values, self.bounds[:-1])


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit numbers over ``2 ** bits`` buckets, by Fibonacci hashing."""
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(
        np.int32
    )
