"""Tests that duplicate classification matches the reference implementation for any group size."""

import random

import pytest

from ferryline.operators.duplicates import classify_duplicates
from ferryline.operators.rows import create_report_df
from tests.support.models import expected_duplicate_verdicts
from tests.support.rows import assert_same_rows
from tests.support.streams import count_spark_jobs


def get_duplicate_verdicts(spark, lines, **settings):
    df = create_report_df(
        spark, lines, "group_id int, line_id bigint, ps string, logged_ms bigint"
    )
    return classify_duplicates(df, **settings).select(
        "line_id", "verdict", "kept_line_id"
    )


def test_dropped_lines_do_not_update_dedup_state(spark):
    lines = [(1, 1, "SELECT", 0), (1, 2, "SELECT", 60), (1, 3, "SELECT", 120)]
    lines += [(1, 4, "BIND", 121), (1, 5, "BIND", 9000), (1, 6, "SELECT", None)]
    expected = [(1, "kept", 1), (2, "too_soon", 1), (3, "kept", 3)]
    expected += [(4, "kept", 4), (5, "after_bind", 4), (6, "after_bind", 4)]
    assert_same_rows(get_duplicate_verdicts(spark, lines), expected)


@pytest.mark.parametrize("block_rows", [7, None])
def test_matches_reference_for_mixed_group_sizes(spark, block_rows):
    rng = random.Random(5)
    lines = []
    clock_ms = -20_000
    for line_id in range(0, 30_000, 3):
        group_id = rng.choice([0, 0, 1, 2, rng.randrange(3, 500)])
        clock_ms += rng.choice([0, 1, 5, 20, 33, 50])
        is_typical = group_id == 0 or rng.random() < 0.97
        phase = (
            "SELECT"
            if is_typical
            else rng.choice(["UPDATE", "BIND" if group_id > 1 else "SELECT"])
        )
        logged_ms = (
            clock_ms - rng.choice([0, 0, 0, 150])
            if is_typical
            else rng.choice([None, clock_ms + 300])
        )
        lines.append((group_id, line_id, phase, logged_ms))
    expected = expected_duplicate_verdicts(lines, 100)
    assert_same_rows(
        get_duplicate_verdicts(spark, lines, block_rows=block_rows), expected
    )


def test_large_group_with_all_gaps_within_dedup_window(spark):
    lines = [(1, line_id, "SELECT", 60 * line_id) for line_id in range(9000)]
    assert_same_rows(
        get_duplicate_verdicts(spark, lines), expected_duplicate_verdicts(lines, 100)
    )


def test_job_count_is_bounded_for_skewed_group(spark):
    lines_df = spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS group_id",
        "id AS line_id",
        "'SELECT' AS ps",
        "id * 50 logged_ms",
    )
    assert count_spark_jobs(spark, lambda: classify_duplicates(lines_df).count()) <= 30
