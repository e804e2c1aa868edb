"""Column expressions for trimming, searching and quoting strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.basics import any_of

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace; Spark's built-in ``trim`` removes only the ASCII space."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null; whitespace-only strings are kept."""
    return F.nullif(text, F.lit(""))


def contains_any(text: Column, *words: str) -> Column:
    """Check whether the text contains any of the words, ignoring case."""
    lowered = F.lower(text)
    return any_of(lowered.contains(word.lower()) for word in words)


def quote(text: Column, quote_char: str) -> Column:
    """Enclose the text in ``quote_char``, escaping embedded occurrences by doubling them."""
    return F.concat(
        F.lit(quote_char),
        F.replace(text, F.lit(quote_char), F.lit(quote_char * 2)),
        F.lit(quote_char),
    )


def strip_first_and_last(text: Column) -> Column:
    """Remove the first and last characters of the text."""
    return F.substring(text, 2, F.length(text) - 2)
