"""Compute the character-level diff between two strings."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.basics import evaluate_once
from ferryline.session import register_pickle_by_value

_SPANS_TYPE = (
    "array<struct<span_no: int, change: string, start: int, span_text: string>>"
)
# A token is a word in an alphabetic script or any other single character, plus trailing spaces.
_TOKEN_PATTERN = re.compile(r"(?:[0-9A-Za-z\u00c0-\u1fff]+|.) *", re.DOTALL)

register_pickle_by_value(__name__)


class _Edit(NamedTuple):
    """A character range in the old text and the range in the new text that replaces it."""

    old_from: int
    old_to: int
    new_from: int
    new_to: int

    def size(self) -> int:
        return self.old_to - self.old_from + self.new_to - self.new_from


def diff_spans(old: Column, new: Column) -> Column:
    """Return the spans ``removed`` from ``old`` and ``added`` in ``new``, in reading order.

    The old text minus its removed spans equals the new text minus its added spans. Whole words
    are aligned first, so that coincidental single-character matches do not fragment a span.
    """
    return F.udf(_compute_spans, _SPANS_TYPE, useArrow=True)(old, new)


def common_affix_lengths(old: Column, new: Column) -> Column:
    """Return the lengths of the common prefix (``head``) and non-overlapping suffix (``tail``)."""
    steps = F.lit([2**power for power in reversed(range(30))])
    min_length = F.least(F.length(old), F.length(new))

    def find_affix_length(
        get_affix: Callable[[Column, Column], Column], max_length: Column
    ) -> Column:
        def extend(length: Column, step: Column) -> Column:
            candidate = length + step
            is_match = (candidate <= max_length) & (
                get_affix(old, candidate) == get_affix(new, candidate)
            )
            return F.when(is_match, candidate).otherwise(length)

        return F.aggregate(steps, F.lit(0), extend)

    def build_result(max_length: Column) -> Column:
        return evaluate_once(
            find_affix_length(F.left, max_length),
            lambda prefix_len: F.struct(
                prefix_len.alias("head"),
                find_affix_length(F.right, max_length - prefix_len).alias("tail"),
            ),
        )

    return evaluate_once(min_length, build_result)


def _compute_spans(old: str, new: str) -> list[tuple[int, str, int, str]]:
    edits: list[_Edit] = []
    for token_edit in _iter_token_edits(old, new):
        edits.append(_trim_common_affixes(old, new, token_edit))
        if len(edits) > 1:
            # Next to a repeated word, a single replacement may have been aligned as two edits.
            previous, current = edits[-2:]
            combined = previous._replace(old_to=current.old_to, new_to=current.new_to)
            merged = _trim_common_affixes(old, new, combined)
            if merged.size() <= previous.size() + current.size():
                edits[-2:] = [merged]
    spans = []
    for edit in edits:
        removed = "removed", edit.old_from + 1, old[edit.old_from : edit.old_to]
        added = "added", edit.new_from + 1, new[edit.new_from : edit.new_to]
        spans += [span for span in (removed, added) if span[-1]]
    return [(span_no, *span) for span_no, span in enumerate(spans, 1)]


def _trim_common_affixes(old: str, new: str, edit: _Edit) -> _Edit:
    """Shrink an edit to exclude the common prefix and suffix of its removed and added text."""
    removed = old[edit.old_from : edit.old_to]
    added = new[edit.new_from : edit.new_to]
    prefix_len = len(commonprefix([removed, added]))
    suffix_len = len(
        commonprefix([removed[prefix_len:][::-1], added[prefix_len:][::-1]])
    )
    return _Edit(
        edit.old_from + prefix_len,
        edit.old_to - suffix_len,
        edit.new_from + prefix_len,
        edit.new_to - suffix_len,
    )


def _iter_token_edits(old: str, new: str) -> Iterator[_Edit]:
    old_tokens = _TOKEN_PATTERN.findall(old)
    new_tokens = _TOKEN_PATTERN.findall(new)
    old_offsets = list(accumulate(map(len, old_tokens), initial=0))
    new_offsets = list(accumulate(map(len, new_tokens), initial=0))
    old_from = new_from = 0
    end_positions = len(old_tokens), len(new_tokens)
    for old_to, new_to in [*_lcs_positions(old_tokens, new_tokens), end_positions]:
        if (old_from, new_from) != (old_to, new_to):
            yield _Edit(
                old_offsets[old_from],
                old_offsets[old_to],
                new_offsets[new_from],
                new_offsets[new_to],
            )
        old_from, new_from = old_to + 1, new_to + 1


def _lcs_positions(
    old: list[str], new: list[str], old_offset: int = 0, new_offset: int = 0
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a longest common subsequence using Hirschberg's algorithm."""
    if old == new:
        yield from ((old_offset + i, new_offset + i) for i in range(len(old)))
    elif len(old) == 1 and old[0] in new:
        yield old_offset, new_offset + new.index(old[0])
    elif len(old) > 1 and new:
        mid = len(old) // 2
        forward_lengths = _lcs_lengths(old[:mid], new)
        backward_lengths = _lcs_lengths(old[mid:][::-1], new[::-1])[::-1]
        split = max(
            range(len(new) + 1), key=lambda i: forward_lengths[i] + backward_lengths[i]
        )
        yield from _lcs_positions(old[:mid], new[:split], old_offset, new_offset)
        yield from _lcs_positions(
            old[mid:], new[split:], old_offset + mid, new_offset + split
        )


def _lcs_lengths(old: list[str], new: list[str]) -> list[int]:
    """Return the longest common subsequence length of ``old`` and each prefix of ``new``.

    Uses Hyyrö's bit-parallel algorithm: one integer encodes a DP table row, one bit per column.
    """
    match_masks = defaultdict(int)
    for i, token in enumerate(new):
        match_masks[token] |= 1 << i
    row = all_ones = (1 << len(new)) - 1
    for token in old:
        matches = row & match_masks[token]
        row = ((row + matches) | (row - matches)) & all_ones
    return list(
        accumulate((bit == "0" for bit in reversed(f"{row:0{len(new)}b}")), initial=0)
    )
