"""Detect Vietnamese text and clean up translator output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions.text import trim_whitespace, strip_first_and_last

# Precomposed lowercase Vietnamese letters outside basic Latin, in alphabetical order.
VIETNAMESE_LETTERS = (
    "àảãáạăằẳẵắặâầẩẫấậđèẻẽéẹêềểễếệìỉĩíịòỏõóọôồổỗốộơờởỡớợùủũúụưừửữứựỳỷỹýỵ"
)


def looks_vietnamese(text: Column) -> Column:
    """Check whether the text contains a Vietnamese letter, ignoring case; false for null."""
    return text.isNotNull() & F.lower(text).rlike(f"[{VIETNAMESE_LETTERS}]")


def clean_translation(translation: Column, original: Column) -> Column:
    """Trim a translation and strip enclosing quotes that do not appear in the original."""
    text = trim_whitespace(translation)
    has_added_brackets = (
        text.startswith("「") & text.endswith("」") & ~original.rlike("[「」]")
    )
    text = F.when(has_added_brackets, strip_first_and_last(text)).otherwise(text)
    has_added_quotes = (
        text.startswith('"') & text.endswith('"') & ~original.contains('"')
    )
    return F.when(has_added_quotes, F.btrim(text, F.lit('"'))).otherwise(text)


def translated_workbook_name(workbook: Column, suffix: str = "_JP") -> Column:
    """Insert ``suffix`` before the first ``.xlsx`` in the workbook name, if there is one."""
    return F.array_join(F.split(workbook, r"\.xlsx", 2), f"{suffix}.xlsx")
