"""Parse the members of a JSON object as strings and detect their JSON types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches what ``from_json`` returns when it reads a non-string value as a string.
_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\z)"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_FLOAT_HINT_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
# Group 2 is the next unquoted number with a fraction or exponent; group 1 is the text before it.
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)
# The key starts with a noncharacter, which Unicode reserves for internal use.
_FLOAT_WRAPPER_PREFIX = '{"\ufdd0number":"'


def wrap_floats(json_text: Column) -> Column:
    """Wrap floats in sentinel objects so the parser cannot round or reformat them as doubles."""
    wrapped = F.regexp_replace(
        json_text, _NEXT_FLOAT_PATTERN, f'$1{_FLOAT_WRAPPER_PREFIX}$2"}}'
    )
    return F.when(json_text.rlike(_FLOAT_HINT_PATTERN), wrapped).otherwise(json_text)


def unwrap_floats(parsed: Column) -> Column:
    """Restore the original number literals in a string parsed after :func:`wrap_floats`."""
    unwrapped = F.regexp_replace(
        parsed, rf'\Q{_FLOAT_WRAPPER_PREFIX}\E([^"]*+)"\}}', "$1"
    )
    return F.when(parsed.contains(_FLOAT_WRAPPER_PREFIX), unwrapped).otherwise(parsed)


def parse_members(json_object: Column) -> Column:
    """Parse a JSON object into a map of strings, preserving key order.

    Strings are unquoted, nulls stay null and other values become compact JSON. Numbers keep their
    original precision and formatting.
    """
    parsed = F.from_json(wrap_floats(json_object), "map<string,string>")
    return F.transform_values(parsed, lambda _, value: unwrap_floats(value))


def parse_non_string_members(json_object: Column) -> Column:
    """Parse a JSON object into an ordered map, blanking string values so 5 differs from "5"."""
    blanked = F.regexp_replace(
        json_object,
        rf'("{_STRING_BODY_PATTERN}"\s*+:)|"{_STRING_BODY_PATTERN}(")',
        "$1$2$2",
    )
    return F.from_json(blanked, "map<string,string>")


def parse_variant_members(json_object: Column) -> Column:
    """Parse a JSON object into a map of variants, which keep types but are several times slower."""
    return F.from_json(json_object, "map<string,variant>")


def may_be_non_string(text: Column) -> Column:
    """Check whether a member's text could be a non-string JSON value, such as 5 but not abc."""
    return text.rlike(_NON_STRING_PATTERN)


def is_string_member(json_object: Column, name: Column | str) -> Column:
    """Check whether a member is a JSON string. Parses the object, so run a cheaper check first."""
    return F.schema_of_variant(parse_variant_members(json_object)[name]) == "STRING"
