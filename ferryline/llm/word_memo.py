"""A per-task tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferryline.llm.texts import from_bytes, raw_bytes, spans

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CHUNK_BYTES = 2**16
# Longer words, such as whole texts in scripts without spaces, are unlikely to repeat.
_MAX_CACHED_WORD_LENGTH = 64
# Per-entry overhead beyond the word's bytes and token ids: two offsets plus validity bits.
_ENTRY_OVERHEAD_BYTES = 9


class CachedWordEncoder:
    """Encodes texts word by word, caching short words up to a total of ``capacity`` bytes."""

    def __init__(self, capacity: int = 2**24) -> None:
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    @property
    def held_bytes(self) -> int:
        """The size in bytes of the cached words and their token ids."""
        return self._words.nbytes + self._ids.nbytes

    def encode(
        self,
        texts: pa.StringArray,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[list[int]]],
    ) -> pa.ListArray:
        """Return the token ids of each text.

        ``find_boundaries`` maps UTF-8 bytes to a mask of word starts, where splitting does not
        change the tokenization. ``encode_words`` returns the token ids of each word in a list.
        """
        data, text_offsets = raw_bytes(texts)
        is_boundary = np.append(find_boundaries(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        words = from_bytes(data, word_offsets, pa.string())
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        id_chunks = [self._ids]
        word_bytes = pc.binary_length(dict_encoded.dictionary).to_numpy()
        for span in spans(word_bytes[num_cached:], _CHUNK_BYTES):
            uncached_words = dict_encoded.dictionary[num_cached:][span].to_numpy(
                zero_copy_only=False
            )
            id_chunks.append(
                pa.array(list(encode_words(uncached_words.tolist())), _TOKEN_IDS_TYPE)
            )
        ids = pa.concat_arrays(id_chunks)

        is_short = word_bytes <= _MAX_CACHED_WORD_LENGTH
        cum_bytes = np.cumsum(
            is_short
            * (word_bytes + 4 * ids.value_lengths().to_numpy() + _ENTRY_OVERHEAD_BYTES)
        )
        should_cache = pa.array(is_short & (cum_bytes <= self._capacity))
        self._words, self._ids = dict_encoded.dictionary.filter(
            should_cache
        ), ids.filter(should_cache)

        ids_per_word = ids.take(dict_encoded.indices[num_cached:])
        token_offsets = ids_per_word.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids_per_word.values)
