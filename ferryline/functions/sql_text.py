"""Parse and normalize SQL statements from server logs and audit trails."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.basics import evaluate_once
from ferryline.functions.text import trim_whitespace
from ferryline.functions.times import parse_bind_time

ROW_VERBS = ("SELECT", "INSERT", "UPDATE", "DELETE")
DATA_VERBS = (*ROW_VERBS, "TRUNCATE")

# Formats of statements and parameters in PostgreSQL logs, and of bind values in Oracle audits.
_PHASE_PREFIX_PATTERN = r"(?i)\A\s*duration:\s*\d+\.\d+\s*ms\s*(?:bind|execute|parse)\s*(?:<unnamed>|S_\d+)\s*:"
_EXECUTION_PATTERN = r"(?s)\Aduration: +(\d+\.\d+) +ms +execute +[^ :]+: +"
_PARAMETER_ENTRY_PATTERN = r"\$0*(\d+)\s*=\s*(NULL|'(?:[^']++|'')*+')"
_BIND_HEADER_PATTERN = r"#0*(\d+)\(\d+\):"
_LITERAL_OR_PLACEHOLDER_PATTERN = r"'[^']*'|[$:]\w+|(?<!\w)\d+(?!\w)"

# One match per placeholder: (preceding text, skipping over string literals)(placeholder).
_NEXT_PARAMETER_PATTERN = r"((?:[^'$]++|'[^']*+'|'|\$(?!\d))*+)(?:\$0*(\d+)|\z)"
_NEXT_BIND_PATTERN = r"((?:[^':]++|'[^']*+'|'|:(?!\w))*+)(:(?:\d+|\w+)|\z)"


def strip_phase_prefix(message: Column) -> Column:
    """Return the trimmed statement from a message like ``duration: 0.4 ms  bind S_3: SQL``."""
    return trim_whitespace(F.regexp_replace(message, _PHASE_PREFIX_PATTERN, ""))


def strip_first_label(message: Column) -> Column:
    """Return the trimmed text after the first ``': '``, or the message unchanged if it has none."""
    position = F.instr(message, ": ")
    return F.when(
        position > 0, trim_whitespace(F.substr(message, position + 2))
    ).otherwise(message)


def extract_execution_millis(message: Column) -> Column:
    """Extract the duration from ``duration: 0.4 ms  execute NAME: SQL``; otherwise return null."""
    duration = F.regexp_extract(message, _EXECUTION_PATTERN, 1)
    return F.when(duration != "", duration).cast("double")


def extract_executed_statement(message: Column) -> Column:
    """Extract the trimmed statement from a message matched by :func:`extract_execution_millis`."""
    return trim_whitespace(F.regexp_extract(message, _EXECUTION_PATTERN + "(.*)", 2))


def classify_statement(statement: Column, verbs: Sequence[str] = DATA_VERBS) -> Column:
    """Return the leading verb in uppercase, or null if it is not in ``verbs`` (ignoring case)."""
    return F.upper(F.regexp_substr(statement, F.lit(rf"(?i)\A(?:{'|'.join(verbs)})")))


def normalize_statement(statement: Column) -> Column:
    """Normalize case, whitespace, literals and placeholders for comparison across engines."""
    masked = F.regexp_replace(F.lower(statement), _LITERAL_OR_PLACEHOLDER_PATTERN, "?")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def inline_parameters(statement: Column, detail: Column) -> Column:
    """Replace placeholders with the values from ``Parameters: $1 = 'x', $2 = NULL``.

    Returns a struct of ``sql_text``, ``markers`` and ``missing_markers``; a placeholder without a
    value becomes NULL. The statement is split only once, so neither string literals nor inserted
    values can be mistaken for placeholders. If a parameter number repeats, its last value is used.
    """

    def substitute(fragments: Column, placeholders: Column, lookup: Column) -> Column:
        values = F.transform(
            F.array_remove(placeholders, ""),
            lambda number: _lookup_parameter(lookup, number),
        )
        return evaluate_once(values, lambda resolved: build_result(fragments, resolved))

    def build_result(fragments: Column, values: Column) -> Column:
        sql_text = _interleave(
            fragments, F.transform(values, lambda v: F.coalesce(v, F.lit("NULL")))
        )
        placeholder_count = F.array_size(values)
        missing_count = placeholder_count - F.array_size(F.array_compact(values))
        return F.struct(
            sql_text.alias("sql_text"),
            placeholder_count.alias("markers"),
            missing_count.alias("missing_markers"),
        )

    parameters = _build_parameter_lookup(
        *_extract_both_groups(detail, _PARAMETER_ENTRY_PATTERN)
    )
    return evaluate_once(
        parameters,
        lambda lookup: substitute(
            *_extract_both_groups(statement, _NEXT_PARAMETER_PATTERN), lookup
        ),
    )


def inline_binds(statement: Column, binds: Column) -> Column:
    """Replace ``:name`` and ``:1`` placeholders with the values from ``#1(3):abc #2(0):``.

    Every occurrence of the k-th distinct placeholder gets bind value k. Placeholders without a
    value are left unchanged.
    """

    def resolve_values(names: Column, lookup: Column) -> Column:
        def build_entry(name: Column, index: Column) -> Column:
            value = _lookup_parameter(lookup, (index + 1).cast("string"))
            return F.struct(
                name.alias("marker"), F.coalesce(value, name).alias("value")
            )

        values_by_name = F.map_from_entries(
            F.transform(F.array_distinct(names), build_entry)
        )
        return evaluate_once(
            values_by_name,
            lambda mapping: F.transform(names, lambda name: mapping[name]),
        )

    fragments, placeholders = _extract_both_groups(statement, _NEXT_BIND_PATTERN)
    numbers = F.regexp_extract_all(binds, F.lit(_BIND_HEADER_PATTERN), 1)
    raw_values = F.filter(
        F.split(binds, _BIND_HEADER_PATTERN), lambda _, index: index > 0
    )
    parameters = _build_parameter_lookup(
        numbers, F.transform(F.transform(raw_values, trim_whitespace), _bind_literal)
    )
    values = evaluate_once(
        F.array_remove(placeholders, ""),
        lambda names: evaluate_once(
            parameters, lambda lookup: resolve_values(names, lookup)
        ),
    )
    return _interleave(fragments, values)


def _extract_both_groups(text: Column, pattern: str) -> tuple[Column, Column]:
    first, second = (
        F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)
    )
    return first, second


def _interleave(fragments: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(fragments, values, lambda fragment, v: F.concat_ws("", fragment, v)),
        "",
    )


def _build_parameter_lookup(numbers: Column, values: Column) -> Column:
    """Build a struct of parameter numbers and values, flagging the usual 1, 2, 3, ... numbering."""

    def build_struct(param_numbers: Column) -> Column:
        out_of_order = F.filter(
            param_numbers, lambda number, index: number != (index + 1).cast("string")
        )
        in_order = F.array_size(out_of_order) == 0
        return F.struct(
            param_numbers.alias("numbers"),
            values.alias("values"),
            in_order.alias("in_order"),
        )

    return evaluate_once(numbers, build_struct)


def _lookup_parameter(lookup: Column, number: Column) -> Column:
    """Return the last value for ``number``, avoiding a scan if possible as there may be 1,000."""
    numbers = lookup["numbers"]
    values = lookup["values"]
    last_match_index = F.array_size(numbers) - F.array_position(
        F.reverse(numbers), number
    ).cast("int")
    index = F.when(lookup["in_order"], number.try_cast("int") - 1).otherwise(
        last_match_index
    )
    return F.get(values, index)


def _bind_literal(value: Column) -> Column:
    normalized = F.coalesce(parse_bind_time(value).cast("string"), value)
    return (
        F.when(value.isin("", "NULL"), "NULL")
        .when(value.like("'%'"), value)
        .otherwise(F.concat(F.lit("'"), normalized, F.lit("'")))
    )
