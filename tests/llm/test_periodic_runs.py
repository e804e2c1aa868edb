import random
import re
from itertools import groupby

import numpy as np
import pytest

from ferryline.errors import ConfigurationError
from ferryline.llm.periodic_runs import PeriodicRunSettings, find_periodic_runs
from ferryline.llm.recompression import Grammar
from ferryline.operators.rows import create_report_df
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS
from tests.support.rows import get_physical_plan


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(words, least_words=6, least_repeats=4):
    """Find runs by brute force, comparing words[i] with words[i + period] for every period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // least_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long = ends - starts + period >= max(least_words, least_repeats * period)
        for start, end in zip(
            starts[is_long].tolist(), ends[is_long].tolist(), strict=True
        ):
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    parts = (generate_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 3)))
    return [word for part in parts for word in part * rng.choice([1, 1, 2, 4, 5])]


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return list(word[:length])


def assert_matches_reference(rows, **settings):
    for row in rows:
        words = split_words(row.text)
        runs = reference_find_runs(words, **settings)
        assert list(map(tuple, row.periodic.runs)) == runs
        assert row.periodic.collapsed == reference_collapse_runs(words, runs)


def collect_periodic_runs(spark, texts, settings=PeriodicRunSettings()):
    docs_df = create_report_df(spark, [(text,) for text in texts], "text string")
    return find_periodic_runs(docs_df, settings).collect()


@pytest.mark.parametrize("seed", range(12))
def test_longest_common_extensions_match_brute_force(seed):
    rng = random.Random(seed)
    letters = (
        fibonacci_word(300) if seed == 0 else generate_nested_repeats(rng, 4)[:300]
    )
    symbols = np.array([0, *map(ord, letters), 1], np.int32)
    left_indices, right_indices = np.triu_indices(len(symbols), 1)
    for step in (1, -1):
        match_lengths = np.zeros((len(symbols), len(symbols)), int)
        for i in range(1, len(symbols) - 1)[::-step]:
            next_lengths = np.roll(match_lengths[i + step], -step)
            match_lengths[i] = (symbols == symbols[i]) * (1 + next_lengths)
        actual = Grammar.of(symbols).extensions(left_indices, right_indices, step)
        assert (actual == match_lengths[left_indices, right_indices]).all()


def test_grammar_has_alternating_levels_and_logarithmic_height():
    grammar = Grammar.of(np.array([0, *map(ord, fibonacci_word(200_000)), 1], np.int32))
    assert len(list(groupby(level.is_of_blocks for level in grammar.levels))) == len(
        grammar.levels
    )
    assert len(grammar.levels) < 150


def test_runs_match_known_examples(spark):
    cases = {
        "go go go go go": ([], "go go go go go"),
        "so go go go go go go on": ([(1, 6, 1)], "so go on"),
        "a b a b a b a": ([], "a b a b a b a"),
        "a b\na b\ta b  a b a": ([(0, 9, 2)], "a b"),
        "a b a b a b a b b b b b b": ([(0, 8, 2), (7, 6, 1)], "a b"),
        "go Go go go go go": ([], "go Go go go go go"),
    }
    for row in collect_periodic_runs(spark, cases):
        assert (list(map(tuple, row.periodic.runs)), row.periodic.collapsed) == cases[
            row.text
        ]


def test_runs_do_not_cross_document_boundaries(spark):
    docs_df = create_report_df(spark, [("go go go",)] * 40, "text string").coalesce(1)
    assert not any(row.periodic.runs for row in find_periodic_runs(docs_df).collect())


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (2, 2), (20, 3)])
def test_nested_and_overlapping_runs_match_brute_force(
    spark, least_words, least_repeats
):
    rng = random.Random(least_words)
    texts = [
        " ".join(generate_nested_repeats(rng, rng.randint(1, 4))) for _ in range(300)
    ]
    texts += [" ".join(fibonacci_word(1000)), "a " * 3000]
    settings = PeriodicRunSettings(least_words, least_repeats)
    assert_matches_reference(
        collect_periodic_runs(spark, texts, settings), **vars(settings)
    )


def test_detects_million_word_repetition_as_single_run(spark):
    (row,) = collect_periodic_runs(
        spark, ["first " + "round and round again " * 250_000 + "last"]
    )
    assert list(map(tuple, row.periodic.runs)) == [(1, 1_000_000, 4)]
    assert row.periodic.collapsed == "first round and round again last"


def test_preserves_input_columns_for_edge_case_rows(odd_docs):
    result_df = find_periodic_runs(odd_docs.withColumn("periodic", odd_docs.lang))
    assert result_df.columns == [*odd_docs.columns, "periodic"]
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and {row.start for row in rows} == {
        "own start"
    }
    assert_matches_reference(rows)


def test_empty_input_returns_no_rows_without_shuffle(no_docs):
    result_df = find_periodic_runs(no_docs)
    assert result_df.count() == 0 and "Exchange" not in get_physical_plan(result_df)


def test_rejects_minimum_repeats_below_two(no_docs):
    with pytest.raises(ConfigurationError):
        find_periodic_runs(no_docs, PeriodicRunSettings(least_repeats=1))
