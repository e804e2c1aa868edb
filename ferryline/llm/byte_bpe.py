"""Byte-level BPE encoding using a ``tokenizers`` file, with results cached per distinct word."""

import re
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from ferryline.errors import ConfigurationError
from ferryline.llm.word_memo import CachedWordEncoder

# Possible UTF-8 leading bytes of an ASCII or Unicode whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER_RUN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")
# The vocabulary maps visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class ByteBpe:
    """Encoder matching the ``tokenizers`` output for full texts, without adding special tokens.

    As in ``tokenizers``, a special token that appears literally in the text is encoded as its ID.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._memo = CachedWordEncoder()
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        token_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(b"|".join(token_patterns) or b"(?!)")

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token IDs for each text."""
        return self._memo.encode(texts, self._find_cuts, self._encode_words)

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark where the pre-tokenizer always splits: after letters and before a word's space."""
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_indices[~_MAY_BE_WHITESPACE[data[space_indices + 1]]]] = True
        for match in self._added.finditer(data):
            is_boundary[max(match.start() - 1, 0) : match.end()] = False
        return is_boundary

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            # Pre-tokenization dominates the encoding cost, so skip it for a plain run of letters.
            if _LETTER_RUN_PATTERN.fullmatch(word):
                byte_chars, _ = charmap_decode(
                    word.encode(), "strict", _BYTE_TO_UNICODE
                )
                yield [token.id for token in tokenize(byte_chars)]
            else:
                yield self._tokenizer.encode(word, add_special_tokens=False).ids


def read_byte_bpe(path: str) -> ByteBpe:
    """Load a ``tokenizer.json``, rejecting any without standard byte-level pre-tokenization."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or tokenizer.normalizer is not None
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or any(_LETTER_RUN_PATTERN.fullmatch(token.content) for token in added_tokens)
    ):
        raise ConfigurationError(
            f"{path} does not split texts in the plain byte-level way"
        )
    return ByteBpe(tokenizer)
