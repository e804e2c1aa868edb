"""Strict RFC 4180 parsing, for cases where Spark's CSV reader is too permissive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.text import strip_first_and_last

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)*+)\n'


def split_records(content: Column) -> Column:
    """Split file content into records, each terminated by an unquoted LF or the end of the file.

    A file that ends inside quotes is treated as truncated and fails the job.
    """
    is_terminated = content.endswith("\n") | (content == "")
    terminated = F.when(is_terminated, content).otherwise(
        F.concat(content, F.lit("\n"))
    )
    quote_count = F.octet_length(content) - F.octet_length(
        F.replace(content, F.lit('"'))
    )
    return F.when(
        quote_count % 2 == 1, F.raise_error("a CSV file ends inside quotes")
    ).otherwise(F.regexp_extract_all(terminated, F.lit(_RECORD_PATTERN), 1))


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes; return null if the quoting is malformed."""
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes, if any, and unescape the doubled quotes inside."""
    unescaped = F.replace(strip_first_and_last(field), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
