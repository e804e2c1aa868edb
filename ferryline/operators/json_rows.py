"""Strict parsing of a column of JSON text.

Plain ``from_json`` returns partial results for a truncated document, accepts an array in place of an
object and ignores anything after the first value. Parsing the text as the first of two array
elements turns all of these into errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import evaluate_once
from ferryline.operators.rows import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def with_parsed_json(
    df: DataFrame,
    output_column: str,
    text_column: str,
    schema: str,
    exact_types: bool = False,
) -> DataFrame:
    """Add the text parsed as ``schema``, or null unless it is exactly one such JSON value.

    A ``string`` in the schema accepts any value: strings are unquoted, everything else becomes compact
    JSON. Any other type mismatch in an object's field nulls that field or, with ``exact_types``, the
    whole value.
    """

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["broken"].isNull()
        if not exact_types:
            # Type mismatches look like syntax errors; reparse only on failure to tell them apart.
            is_valid |= _parse_wrapped_json(text_column, "string")["broken"].isNull()
        return F.when(
            F.size(parsed["items"]).eqNullSafe(2) & is_valid, parsed["items"][0]
        )

    return with_column_once(
        df,
        output_column,
        evaluate_once(_parse_wrapped_json(text_column, schema), extract_if_valid),
    )


def _parse_wrapped_json(text_column: str, schema: str) -> Column:
    wrapped = F.concat(F.lit('{"items":['), text_column, F.lit(",null]}"))
    return F.from_json(
        wrapped, f"items array<{schema}>, broken string", _STRICT_JSON_OPTIONS
    )
