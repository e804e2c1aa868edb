"""Pack tokenized documents into full training sequences with balanced compute cost.

With attention restricted to each piece of a sequence, the cost of an n-token piece has a linear and
a quadratic term. One long piece therefore costs more than several short ones, and each training
step is bottlenecked by its most expensive sequence.

Each task packs its own partition, one window of tokens at a time, so tokens are never shuffled.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.byte_bpe import ByteBpe
from ferryline.llm.texts import (
    BLOCK_BYTES,
    blocks,
    offsets_from_sizes,
    from_bytes,
    sanitized_text_col,
)

_TOKEN_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " cost double, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    ``quadratic_cost`` is the attention coefficient: about 1 / (6 * hidden size) for a transformer.
    Tasks pack windows of ``window_tokens`` or slightly more, with under a sequence of padding each.
    """

    capacity: int = 1024
    end_id: int = 0
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 768)
    window_tokens: int = 2**22

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length * (self.linear_cost + self.quadratic_cost * length)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    settings: PackingSettings = PackingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id``; ``start``, ``length`` and ``doc_tokens`` within the
    document; ``sequence_id`` and ``offset`` within the sequence; ``cost``; and token ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and null ids, and ends with ``settings.end_id``. Null
    or empty text produces only that token. Text of any length is split to fit. Ties go to the
    smaller id and the earlier sequence. Other columns are ignored, and empty input gives no pieces.
    """
    require_at_least(
        1, capacity=settings.capacity, window_tokens=settings.window_tokens
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_seq_id = 0
        for doc_ids, token_lists in _iter_token_windows(
            batches, tokenizer, settings.window_tokens
        ):
            pieces = _pack_window(doc_ids, token_lists, next_seq_id, settings)
            next_seq_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    text_df = docs.select(
        exact_col(id_col).alias("doc_id"), sanitized_text_col(text_col).alias("text")
    )
    schema = StructType([text_df.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])
    # Sort so that a retried task produces the same sequences regardless of input row order.
    pieces = text_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )
    partition_offset = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return pieces.withColumn("sequence_id", partition_offset + F.col("sequence_id"))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` (padded to ``capacity``), ``piece_lengths`` and ``cost``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_TOKEN_DTYPE.itemsize, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.rpad(token_ids, capacity * _TOKEN_DTYPE.itemsize, padding).alias("ids"),
        sorted_pieces["length"].alias("piece_lengths"),
        F.sum("cost").alias("cost"),
    )


def plan_pieces(
    lengths: Sequence[int], settings: PackingSettings
) -> list[tuple[int, ...]]:
    """Bin-pack documents of the given lengths into the minimum number of sequences.

    Documents are assigned longest first, each to the lowest-cost sequence it fits in. If it fits in
    none, it fills the sequence with the most free space and the remainder is requeued. Returns
    sorted (sequence id, offset, document index, start, length) tuples.
    """
    num_sequences = -(-sum(lengths) // settings.capacity)
    queue = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(queue)
    # Sequences that can fit the next document are keyed by cost, the others by tokens used.
    cost_heap: list[tuple[float, int, int]] = []
    usage_heap = [(0, 0.0, seq_id) for seq_id in range(num_sequences)]
    pieces = []
    while queue:
        remaining, doc_idx, start = heapq.heappop(queue)
        remaining = -remaining
        while usage_heap and usage_heap[0][0] + remaining <= settings.capacity:
            used, cost, seq_id = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (cost, seq_id, used))
        if cost_heap:
            cost, seq_id, used = heapq.heappop(cost_heap)
        else:
            used, cost, seq_id = heapq.heappop(usage_heap)
        length = min(remaining, settings.capacity - used)
        pieces.append((seq_id, used, doc_idx, start, length))
        if length < remaining:
            heapq.heappush(queue, (length - remaining, doc_idx, start + length))
        elif used + length < settings.capacity:
            heapq.heappush(
                usage_heap, (used + length, cost + settings.cost(length), seq_id)
            )
    return sorted(pieces)


def _iter_token_windows(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, window_tokens: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield ids and token lists of consecutive documents in windows of about ``window_tokens``."""
    doc_ids, token_lists, buffered_tokens = [], [], 0
    for batch in batches:
        offset = 0
        for texts in blocks(batch["text"], min(2 * BLOCK_BYTES, window_tokens)):
            doc_ids.append(batch["doc_id"].take(np.arange(offset, offset + len(texts))))
            token_lists.append(tokenizer.encode(texts))
            offset += len(texts)
            buffered_tokens += len(texts) + len(token_lists[-1].values)
            if buffered_tokens >= window_tokens:
                yield pa.concat_arrays(doc_ids), pa.concat_arrays(token_lists)
                doc_ids, token_lists, buffered_tokens = [], [], 0
    if buffered_tokens:
        yield pa.concat_arrays(doc_ids), pa.concat_arrays(token_lists)


def _pack_window(
    doc_ids: pa.Array,
    token_lists: pa.ListArray,
    first_seq_id: int,
    settings: PackingSettings,
) -> pa.RecordBatch:
    bounds = token_lists.offsets.to_numpy()
    tokens = np.insert(
        token_lists.values.to_numpy().astype(_TOKEN_DTYPE), bounds[1:], settings.end_id
    )
    doc_tokens = np.diff(bounds).astype(np.int64) + 1
    plan = np.array(plan_pieces(doc_tokens.tolist(), settings))
    seq_id, offset, doc_idx, start, length = np.ascontiguousarray(plan.T)
    positions = offsets_from_sizes(doc_tokens)[doc_idx] + start
    ids = np.concatenate(
        [tokens[i : i + size] for i, size in zip(positions, length, strict=True)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_seq_id + seq_id,
            "offset": offset,
            "cost": settings.cost(length.astype(float)),
            "ids": from_bytes(
                ids, offsets_from_sizes(length) * _TOKEN_DTYPE.itemsize, pa.binary()
            ),
        }
    )
