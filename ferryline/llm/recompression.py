"""Run-length grammars built by recompression (Jeż), with longest common extension (LCE) queries.

Block compression replaces each maximal run of a symbol with a nonterminal. Pair compression
partitions the alphabet into left and right sets and replaces each adjacent left-right pair with a
nonterminal. The two alternate, and every round shortens the string by about a quarter. Both depend
only on the symbols themselves, so equal substrings are parsed identically except for one node per
level at either end. An LCE query therefore takes one step per level up the parse tree and one per
level down, and compares symbol ids, never hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class _Level:
    """One parse tree level: a string and the grouping of its symbols under parent nodes."""

    symbols: np.ndarray
    parents: np.ndarray
    bounds: np.ndarray
    is_of_blocks: bool

    def entrance(self, nodes: np.ndarray, step: int) -> np.ndarray:
        """Return each node's first child when traversing in the direction of ``step``."""
        return self.bounds[nodes] if step > 0 else self.bounds[nodes + 1] - 1

    def widths(self, nodes: np.ndarray) -> np.ndarray:
        return self.bounds[nodes + 1] - self.bounds[nodes]


@dataclass(frozen=True)
class Grammar:
    """The parse tree of a string, from the leaves up to a start rule with no repeated symbols."""

    levels: list[_Level]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "Grammar":
        """Build a grammar from non-negative 32-bit symbols. The first and last must be unique."""
        rng = np.random.default_rng(0)
        levels: list[_Level] = []
        while (symbol_counts := np.bincount(symbols)).max() > 1:
            is_block_level = len(levels) % 2 == 0
            if is_block_level:
                merges_with_next = symbols[1:] == symbols[:-1]
            else:
                is_left = rng.integers(2, size=len(symbol_counts), dtype=bool).take(
                    symbols
                )
                merges_with_next = is_left[:-1] > is_left[1:]
            is_node_start = np.concatenate([[True], ~merges_with_next, [True]])
            parents = np.cumsum(is_node_start[:-1], dtype=np.int32) - 1
            offsets = np.flatnonzero(is_node_start).astype(np.int32)
            levels.append(_Level(symbols, parents, offsets, is_block_level))
            symbols = _assign_node_symbols(levels[-1], symbol_counts > 0)
        return cls(levels)

    def extensions(
        self, first: np.ndarray, second: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions.

        ``step`` is 1 to scan forwards and -1 to scan backwards.
        """
        positions = np.stack([first, second])
        active_pairs = np.arange(len(first))
        ascent_stack = []
        for level in self.levels:
            active_pairs = active_pairs[
                np.equal(*level.symbols[positions[:, active_pairs]])
            ]
            if not len(active_pairs):
                break
            children = positions[:, active_pairs]
            nodes = level.parents[children]
            child_offsets = (children - level.entrance(nodes, step)) * step
            remaining = level.widths(nodes) - child_offsets
            # A pair ascends if both sides start their nodes or have equally many children left.
            is_mid_node = child_offsets.any(axis=0)
            should_ascend = ~is_mid_node | np.equal(*remaining)
            next_positions = children + step * remaining.min(axis=0)
            positions[:, active_pairs] = np.where(
                should_ascend, nodes + step * is_mid_node, next_positions
            )
            active_pairs = active_pairs[should_ascend]
            ascent_stack.append((level, active_pairs))

        # Every pair now points to mismatched nodes, which share at most their leading children.
        for level, ascended_pairs in reversed(ascent_stack):
            nodes = positions[:, ascended_pairs]
            children = level.entrance(nodes, step)
            match_lengths = level.widths(nodes).min(axis=0) if level.is_of_blocks else 1
            positions[:, ascended_pairs] = children + step * match_lengths * np.equal(
                *level.symbols[children]
            )
        return (positions[0] - first) * step


def _assign_node_symbols(level: _Level, is_used: np.ndarray) -> np.ndarray:
    """Return the next level's string with renumbered symbols. Identical rules share a symbol."""
    symbol_ranks = np.cumsum(is_used, dtype=np.int32)
    node_symbols = symbol_ranks.take(level.symbols.take(level.bounds[:-1])) - 1
    rule_nodes = np.flatnonzero(np.diff(level.bounds) > 1)
    rule_suffixes = (
        level.widths(rule_nodes)
        if level.is_of_blocks
        else level.symbols[level.bounds[rule_nodes] + 1]
    )
    rules = pa.array(
        node_symbols[rule_nodes].astype(np.int64) << 32 | rule_suffixes
    ).dictionary_encode()
    node_symbols[rule_nodes] = symbol_ranks[-1] + rules.indices.to_numpy()
    return node_symbols
