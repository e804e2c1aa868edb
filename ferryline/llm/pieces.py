"""SentencePiece encoding and decoding for BPE models, using a prefix table.

Two pieces are *compatible* if applying BPE to their concatenation returns the same two pieces. A
sequence of pieces is the encoding of its text if and only if all adjacent pairs are compatible. So
of all pieces matching the end of a prefix, only one can follow the last piece of the preceding
text. An Aho-Corasick automaton finds the candidates, a table stores the compatible one for each
prefix, and the ids are recovered by backtracking. Runtime is linear in the text length.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import exact_col
from ferryline.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from ferryline.llm.texts import (
    BLOCK_BYTES,
    offsets_from_sizes,
    map_text_blocks,
    raw_bytes,
    spans,
)
from ferryline.llm.word_memo import CachedWordEncoder

# Prefix table sentinel for the empty prefix or one ending in an out-of-vocabulary character.
_NO_PIECE = -1
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 2**18


def encode_pieces(
    df: DataFrame, model: PieceModel, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add ``output_col`` with each document's piece ids, without BOS or EOS. No shuffle is needed.

    Null or empty text produces no ids. All rows, including duplicates, and all columns are
    preserved, except that an existing ``output_col`` is overwritten. Empty input gives empty
    output.
    """
    encode = PrefixTableEncoder(model).encode
    return df.withColumn(
        output_col, map_text_blocks(encode, "array<int>", text_col, 2 * BLOCK_BYTES)
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode each id list into ``output_col``, preserving rows and columns as in ``encode_pieces``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are treated as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = PieceDecoder(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            for span in spans(sizes, BLOCK_BYTES // 4):
                yield decoder.decode(batch[span])

    return df.withColumn(output_col, F.arrow_udf(decode, "string")(exact_col(ids_col)))


def encode_and_decode(
    df: DataFrame, model: PieceModel, text_col: str = "text", output_col: str = "pieces"
) -> DataFrame:
    """Encode and decode in one Python worker, adding a struct of ``ids`` and ``decoded`` text."""
    encoder = PrefixTableEncoder(model)
    decoder = PieceDecoder(model)

    def round_trip(texts: pa.StringArray) -> pa.StructArray:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    schema = "struct<ids: array<int>, decoded: string>"
    return df.withColumn(
        output_col, map_text_blocks(round_trip, schema, text_col, 2 * BLOCK_BYTES)
    )


class MergeRules:
    """Checks whether two pieces can be adjacent in a BPE encoding."""

    def __init__(self, model: PieceModel) -> None:
        self._pieces = model.pieces
        self._scores = {
            model.pieces[piece_id]: model.scores[piece_id]
            for piece_id in model.ids_of_kind(NORMAL)
        }
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges in order and check that no cross-boundary merge has priority.

        Ties in score are broken in favour of the leftmost merge.
        """
        right_history = self._history(right_id)
        if not right_history or left_id == _NO_PIECE:
            return bool(right_history)
        left_history = self._history(left_id)
        left_step = right_step = 0
        while True:
            _, left_suffix, left_score = left_history[left_step]
            right_prefix, _, right_score = right_history[right_step]
            boundary_score = self._scores.get(
                left_suffix + right_prefix, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        if piece_id not in self._histories:
            self._histories[piece_id] = self._merge_steps(self._pieces[piece_id])
        return self._histories[piece_id]

    def _merge_steps(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the merge steps that build a piece from its characters, or [] if unreachable.

        Each step is a tuple of (first symbol, last symbol, score of the next merge).
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE_SCORE:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (piece, piece, _NO_MERGE_SCORE)]


class PrefixTableEncoder:
    """Encodes blocks of texts. The automaton is built lazily in the task that uses it."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._byte_ids = model.byte_ids()
        self._memo = CachedWordEncoder()
        # Lookup table of valid word boundaries, indexed by [previous byte, current byte].
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        pieces = (model.pieces[piece_id] for piece_id in model.ids_of_kind(NORMAL))
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self._may_cut[left.encode()[-1], right.encode()[0]] = False

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.adds_space:
            dummy_prefix = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(dummy_prefix, texts, "")
        return self._memo.encode(texts, self._find_cuts, self._encode_words)

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        No merge can span two characters that are never adjacent within a piece.
        """
        return self._may_cut.ravel()[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        pieces = self._model.pieces
        iter_matches = self._automaton.iter
        is_compatible = self._may_follow
        for word in words:
            prefix_table = [_NO_PIECE] * (len(word) + 1)
            for pos, (piece_id, length) in iter_matches(word):
                end = pos + 1
                if prefix_table[end] == _NO_PIECE and is_compatible(
                    prefix_table[end - length], piece_id
                ):
                    prefix_table[end] = piece_id
            ids, end = [], len(word)
            while end:
                if prefix_table[end] == _NO_PIECE:
                    ids += [
                        self._byte_ids[byte]
                        for byte in reversed(word[end - 1].encode())
                    ]
                    end -= 1
                else:
                    ids.append(prefix_table[end])
                    end -= len(pieces[prefix_table[end]])
            yield ids[::-1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece_id in self._model.ids_of_kind(NORMAL):
            piece = self._model.pieces[piece_id]
            automaton.add_word(piece, (piece_id, len(piece)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self) -> Callable[[int, int], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(MergeRules(self._model).compatible)


class PieceDecoder:
    """Decodes blocks of id lists."""

    # These bytes never occur in valid UTF-8, so they serve as sentinels: one for a control piece,
    # which emits no text but terminates a byte sequence, and one for a space that is never stripped.
    _CONTROL, _FIRM_SPACE = b"\xff", b"\xfe"
    _STRAY_BYTES = dict.fromkeys(range(0xDC80, 0xDCFE), "�") | {0xDCFE: " ", 0xDCFF: ""}

    def __init__(self, model: PieceModel) -> None:
        piece_bytes = [piece.encode() for piece in model.pieces]
        piece_bytes.append(model.unknown_text.encode().replace(b" ", self._FIRM_SPACE))
        replacements = {0x20: self._FIRM_SPACE, 0xFE: "�".encode(), 0xFF: "�".encode()}
        for byte, piece_id in model.byte_ids().items():
            piece_bytes[piece_id] = replacements.get(byte, bytes([byte]))
        for piece_id in model.ids_of_kind(CONTROL):
            piece_bytes[piece_id] = self._CONTROL
        for piece_id in model.ids_of_kind(UNKNOWN):
            piece_bytes[piece_id] = piece_bytes[-1]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._added = b" " if model.adds_space else b""

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        piece_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, piece_offsets = raw_bytes(piece_bytes)
        text_offsets = piece_offsets[
            offsets_from_sizes(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            self._to_text(data[start:end].tobytes())
            for start, end in pairwise(text_offsets)
        ]
        return pa.array(texts, pa.string())

    def _to_text(self, text_bytes: bytes) -> str:
        text_bytes = text_bytes.lstrip(self._CONTROL).removeprefix(self._added)
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return text_bytes.decode(errors="surrogateescape").translate(
                self._STRAY_BYTES
            )
