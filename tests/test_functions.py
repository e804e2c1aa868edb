"""Unit tests for column expressions on selected inputs."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ferryline.functions import numbers, phrases, sql_text, times
from ferryline.functions.text_spans import common_affix_lengths, diff_spans
from ferryline.operators.json_rows import with_parsed_json
from ferryline.operators.rows import create_report_df
from tests.support.rows import get_physical_plan

BOUNDARY_BYTE_PAIRS = [
    (b"\x00", b"\x00"),
    (b"\xff", b"\xff"),
    (b"\x80", b"\x00"),
    (b"\x7f", b"\xff"),
]


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases."""

    def assert_cases(func, input_types, *cases):
        schema = ", ".join(
            f"argument_{index} {dtype}" for index, dtype in enumerate(input_types)
        )
        df = create_report_df(spark, [case[:-1] for case in cases], schema)
        results = df.select(func(*map(F.col, df.columns))).collect()
        assert [result[0] for result in results] == [case[-1] for case in cases]

    return assert_cases


def test_cash_rounding(check):
    cases = [
        ("3.32", "3.30"),
        ("3.33", "3.35"),
        ("-3.34", "-3.30"),
        ("99999999.99", "1e8"),
    ]
    check(
        numbers.cash_round,
        ["decimal(10,2)"],
        *[tuple(map(Decimal, case)) for case in cases],
    )


def test_decodes_variable_scale_decimals(check):
    def decode_decimal(value, scale):
        return numbers.format_scaled_decimal(
            numbers.decode_big_integer(numbers.decode_base64(value)), scale
        )

    check(
        decode_decimal,
        ["string", "int"],
        ("AeJA", 2, "1234.56"),
        ("AeJA", -2, "12345600"),
        ("/w==", 3, "-0.001"),
        ("AA==", -2, "0"),
        ("/wAAAAAAAAAA", 0, str(-(2**64))),
        ("AeJ", 0, None),
    )


def test_formats_epoch_microseconds(check):
    check(
        times.format_epoch_micros,
        ["bigint"],
        (1700000000123456, "2023-11-14 22:13:20.123.456"),
        (1741487400000000, "2025-03-09 02:30:00.000.000"),
        (0, ""),
    )


def test_parameter_substitution_is_not_recursive(check):
    check(
        sql_text.inline_parameters,
        ["string", "string"],
        (
            "$1 $2 $12",
            "Parameters: $1 = '$2', $2 = 'it''s'",
            ("'$2' 'it''s' NULL", 3, 1),
        ),
        ("'$1' $1 $0", "Parameters: $1 = 'a', $1 = NULL", ("'$1' NULL NULL", 2, 1)),
        ("$0 $99999999999 $", "Parameters: $1 = 'a'", ("NULL NULL $", 2, 2)),
    )


def test_inlines_bind_variables(check):
    check(
        sql_text.inline_binds,
        ["string", "string"],
        (":b :a :b ':a' :c", " #1(2)::a #2(0):", "':a' NULL ':a' ':a' :c"),
        (":1", "#1(28):04-MAR-25 07.27.45.370900 PM", "'2025-03-04 19:27:45.37'"),
        (":1", None, ":1"),
    )


def test_clean_translation_preserves_quotes_present_in_source(check):
    check(
        phrases.clean_translation,
        ["string", "string"],
        (' 「"a"」 ', "b", "a"),
        ('"a"', 'say "b"', '"a"'),
        ("「a」", "b」", "「a」"),
    )


def test_decodes_arbitrary_width_integers_without_python_udf(spark):
    rng = random.Random(7)
    widths = [*range(1, 20), 64, 300]
    values = [rng.randbytes(width) for width in widths * 4]
    values += [
        first + fill * width for width in widths for first, fill in BOUNDARY_BYTE_PAIRS
    ]
    df = create_report_df(
        spark, [(value,) for value in values], "data binary"
    ).repartition(2)
    decoded_df = df.select("data", numbers.decode_big_integer(df.data))
    assert "Python" not in get_physical_plan(decoded_df)
    assert dict(decoded_df.collect()) == {
        value: str(int.from_bytes(value, signed=True)) for value in values
    }


def test_common_prefix_and_suffix_do_not_overlap(check):
    check(
        common_affix_lengths,
        ["string", "string"],
        ("75.70", "75.90", (3, 1)),
        ("aaa", "aaaaa", (3, 0)),
        ("", "new", (0, 0)),
        (" 😀 pie", "😀 pie", (0, 5)),
    )


def test_diff_spans(check):
    check(
        diff_spans,
        ["string", "string"],
        ("same", "same", []),
        ("", "new", [(1, "added", 1, "new")]),
        ("75.70", "75.90", [(1, "removed", 4, "7"), (2, "added", 4, "9")]),
        ("a red pie", "red pie 😀", [(1, "removed", 1, "a "), (2, "added", 8, " 😀")]),
    )


def test_diff_spans_finds_all_small_edits_in_long_text(spark):
    words = random.Random(6).choices([f"w{index}" for index in range(40)], k=6000)
    edited = ["X" if index % 100 == 50 else word for index, word in enumerate(words)]
    df = create_report_df(
        spark, [(" ".join(words), " ".join(edited))], "old string, new string"
    )
    (spans,) = df.select(diff_spans(df.old, df.new)).first()
    assert [span.span_text for span in spans if span.change == "added"] == ["X"] * 60
    assert [span.span_text for span in spans if span.change == "removed"] == words[
        50::100
    ]


def test_json_parsing_requires_single_value_but_allows_field_type_mismatches(spark):
    # The invalid inputs are synthetic test data.
    invalid = [
        '{"n": 1} x',
        "{},{}",
        "{}]",
        "[{}]",
        "{'n': 1}",
        '{"n": 1,}',
        '{"n": tru}',
        "",
        "7",
    ]
    type_mismatches = [
        '{"n": "1", "s": 2}',
        '{"n": [{"n": 1}], "s": "2"}',
        '{"n": 1.5, "s": "2"}',
    ]
    df = create_report_df(
        spark, [(text,) for text in invalid + type_mismatches], "text string"
    )
    parsed = dict(
        with_parsed_json(df, "value", "text", "struct<n: bigint, s: string>").collect()
    )
    assert parsed == dict.fromkeys(invalid) | dict.fromkeys(
        type_mismatches, (None, "2")
    )
