"""Language identification using Ziv-Merhav cross-parsing.

Each language has a reference text, stored as a suffix automaton. An input is greedily parsed into
phrases, each the longest prefix of the remaining text that occurs in the reference. A phrase costs
the bits needed to encode a position in the reference plus one symbol, which makes references of
different lengths comparable. The total cost estimates the cross-entropy, and the language with the
lowest cost is predicted.

Only letters are used, lowercased; each run of other characters collapses to one word separator.
"""

import sys
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.samples import sample_prefilter, hash_fraction
from ferryline.llm.texts import (
    offsets_from_sizes,
    code_points,
    map_text_blocks,
    sanitized_text_col,
)
from ferryline.operators.skew import top_n_per_group

UNDETERMINED = "und"

# Reserved symbol IDs before the letters: padding, word separator and out-of-vocabulary letter.
_FILL, _GAP, _STRANGE, _FIRST_LETTER = range(4)
# Cost of a phrase's literal symbol, the same for every script.
_MAX_BITS_PER_SYMBOL = 6
# Texts are parsed in parallel segments of this length; phrases can span segment boundaries.
_SEGMENT_LENGTH = 256
# Above this many phrases per symbol, a text more likely belongs to none of the known languages.
_BASELINE_PHRASE_RATE = 2 / 3


@dataclass(frozen=True)
class ReferenceLimits:
    """Per-language limits on the texts and passages sampled for training.

    An automaton takes about 50 bytes per reference character, or 100 for a large alphabet.
    """

    texts: int = 400
    passages: int = 160
    passage_chars: int = 200


@dataclass(frozen=True)
class PhraseCounter:
    """Suffix automaton of one reference, as a sparse transition table keyed by state and symbol.

    Each state has just enough contiguous slots to index its symbols by their low bits without
    collisions. A slot stores the full symbol and the target state's slot offset and bit mask. The
    root state (the empty phrase) comes first, with one slot per symbol. Unused slots lead to a dead
    state.
    """

    symbols: np.ndarray
    firsts: np.ndarray
    masks: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, reference: np.ndarray, alphabet_size: int) -> "PhraseCounter":
        states = _build_suffix_automaton(reference.tolist())
        masks = np.array(
            [
                _min_distinguishing_mask(range(alphabet_size)),
                *map(_min_distinguishing_mask, states[1:]),
            ]
        )
        offsets = offsets_from_sizes(masks + 1)
        transitions = [
            (state, *edge)
            for state, edges in enumerate(states)
            for edge in edges.items()
        ]
        state, symbol, target = np.array(transitions).T
        slots = np.zeros((3, offsets[-1]), np.int32)
        slots[0] = -1
        slots[:, offsets[state] + (symbol & masks[state])] = (
            symbol,
            offsets[target],
            masks[target],
        )
        return cls(*slots, float(np.log2(len(reference)) + _MAX_BITS_PER_SYMBOL))

    def count(self, symbols: np.ndarray) -> np.ndarray:
        """Count phrases plus padding symbols per column, where columns are consecutive segments.

        Parses of a segment converge quickly, so a parse from any state almost always predicts the
        next segment's start state. Segments with a mispredicted start state are parsed again.
        """
        _, predicted_ends = self._parse_together(
            symbols, np.zeros(symbols.shape[1], np.int32)
        )
        # A text's last segment ends in padding, which resets the automaton for the next text.
        starts = np.roll(predicted_ends, 1)
        phrase_counts, ends = self._parse_together(symbols, starts)
        for index in np.flatnonzero(np.roll(ends, 1) != starts).tolist():
            while index < len(starts) and starts[index] != ends[index - 1]:
                starts[index] = ends[index - 1]
                phrase_counts[index], ends[index] = self._parse_alone(
                    symbols[:, index], starts.item(index)
                )
                index += 1
        return phrase_counts

    def _parse_together(
        self, symbols: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(slots)
        for step_symbols in symbols:
            slots = self.firsts.take(slots) + (self.masks.take(slots) & step_symbols)
            starts_phrase = self.symbols.take(slots) != step_symbols
            slots += starts_phrase * (step_symbols - slots)
            phrase_counts += starts_phrase
        return phrase_counts, slots

    def _parse_alone(self, symbols: np.ndarray, slot: int) -> tuple[int, int]:
        phrase_count = 0
        for symbol in symbols.tolist():
            slot = self.firsts.item(slot) + (self.masks.item(slot) & symbol)
            if self.symbols.item(slot) != symbol:
                slot, phrase_count = symbol, phrase_count + 1
        return phrase_count, slot


@dataclass(frozen=True)
class LanguageModel:
    """``letters`` maps code points to symbol IDs; ``counters`` is sorted by language."""

    letters: np.ndarray
    counters: dict[str, PhraseCounter]

    @classmethod
    def of(cls, references: dict[str, str]) -> "LanguageModel":
        """Build a model from reference texts, skipping languages whose reference has no letters."""
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        is_letter = np.strings.isalpha(characters)
        reference_chars = set().union(*references.values())
        alphabet = sorted({char.lower() for char in reference_chars if char.isalpha()})
        symbol_ids = {
            char: symbol_id for symbol_id, char in enumerate(alphabet, _FIRST_LETTER)
        }
        symbol_lookup = np.full(
            len(characters), _GAP, np.min_scalar_type(_FIRST_LETTER + len(alphabet))
        )
        symbol_lookup[is_letter] = [
            symbol_ids.get(char.lower(), _STRANGE)
            for char in characters[is_letter].tolist()
        ]
        counters = {}
        for language in sorted(references):
            encoded, _ = _encode_letters(
                pa.array([references[language]]), symbol_lookup
            )
            if len(encoded):
                counters[language] = PhraseCounter.of(
                    encoded, _FIRST_LETTER + len(alphabet)
                )
        return cls(symbol_lookup, counters)

    def phrases(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase counts by language and text, and each text's length in symbols."""
        encoded, lengths = _encode_letters(texts, self.letters)
        offsets = offsets_from_sizes(lengths // _SEGMENT_LENGTH + 1)
        segment_lengths = np.full(offsets[-1], _SEGMENT_LENGTH)
        segment_lengths[offsets[1:] - 1] = lengths % _SEGMENT_LENGTH
        segments = np.full((offsets[-1], _SEGMENT_LENGTH), _FILL, encoded.dtype)
        segments[np.arange(_SEGMENT_LENGTH) < segment_lengths[:, None]] = encoded
        segments = np.ascontiguousarray(segments.T, np.int32)
        padding_lengths = _SEGMENT_LENGTH - lengths % _SEGMENT_LENGTH
        counts = [
            np.add.reduceat(counter.count(segments), offsets[:-1]) - padding_lengths
            for counter in self.counters.values()
        ]
        return np.reshape(counts, (len(counts), len(texts))), lengths

    def identify(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's lowest-cost language and its probability, allowing for no match."""
        phrase_counts, lengths = self.phrases(texts)
        bits_per_phrase = np.array(
            [counter.bits_per_phrase for counter in self.counters.values()]
        )
        bits = np.vstack(
            [np.where(lengths > 0, np.inf, 0), phrase_counts * bits_per_phrase[:, None]]
        )
        best = bits.argmin(axis=0)
        bits[0] = lengths * _BASELINE_PHRASE_RATE * np.append(0, bits_per_phrase)[best]
        odds = np.exp2(bits.min(axis=0) - bits)
        score = np.where(
            best > 0, odds[best, np.arange(len(texts))] / odds.sum(axis=0), 0
        )
        names = pa.array([UNDETERMINED, *self.counters])
        return pa.StructArray.from_arrays([names.take(best), score], ["name", "score"])


def train_language_model(
    docs: DataFrame,
    limits: ReferenceLimits = ReferenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Build per-language references from hash-sampled passages of the labelled documents."""
    require_at_least(1, **vars(limits))
    labelled = docs.select(
        exact_col(id_col).alias("id"),
        exact_col(language_col).cast("string").alias("language"),
        sanitized_text_col(text_col).alias("text"),
    ).filter("language IS NOT NULL")
    language_counts = labelled.groupBy("language").count().collect()
    if not language_counts:
        return LanguageModel.of({})

    group_size = F.create_map(
        *[F.lit(value) for row in language_counts for value in row]
    )[F.col("language")]
    sample_key = F.struct("id", "text")
    prefiltered = labelled.filter(
        sample_prefilter(sample_key, limits.texts, group_size)
        & F.col("text").rlike(r"\p{L}")
    )
    texts = top_n_per_group(
        prefiltered, ["language"], [hash_fraction(sample_key)], limits.texts
    )
    chunks = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{limits.passage_chars}}}"), 0
    )
    passages = texts.select("language", F.explode(chunks).alias("text")).distinct()
    references = (
        top_n_per_group(
            passages, ["language"], [hash_fraction(F.col("text"))], limits.passages
        )
        .groupBy("language")
        .agg(F.array_join(F.sort_array(F.collect_list("text")), " "))
    )
    return LanguageModel.of(dict(references.collect()))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column ``output_col`` with the language ``name`` and ``score`` of each full text.

    The score is near 0 if the text matches none of the languages. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    by language name in ascending order. All rows and columns are preserved, except that an existing
    ``output_col`` is replaced. Empty input gives empty output. No shuffle is needed.
    """
    prediction = map_text_blocks(
        model.identify, "struct<name: string, score: double>", text_col
    )
    return docs.withColumn(output_col, prediction)


def _encode_letters(
    texts: pa.StringArray, symbol_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened symbol IDs, with at most one separator after each word, and text lengths."""
    codepoints, offsets = code_points(texts)
    encoded = np.append(symbol_lookup.take(codepoints), symbol_lookup[ord(" ")])
    is_letter = encoded != _GAP
    follows_letter = np.roll(is_letter, 1)
    follows_letter[offsets] = False
    kept_indices = np.flatnonzero(is_letter | follows_letter)
    return encoded.take(kept_indices), np.diff(np.searchsorted(kept_indices, offsets))


def _min_distinguishing_mask(symbols: Collection[int]) -> int:
    """Return the smallest low-bit mask under which no two symbols collide."""
    mask = 0
    while len({symbol & mask for symbol in symbols}) < len(symbols):
        mask = 2 * mask + 1
    return mask


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the per-state transitions of the suffix automaton of ``symbols`` (Blumer et al.)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
