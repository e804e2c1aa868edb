"""Parse order and book files from a landing folder. A *line* has line_id, file_name and line_text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import floor_div
from ferryline.functions.csv_text import split_raw_fields, unquote
from ferryline.functions.numbers import parse_finite, parse_integer
from ferryline.operators.json_rows import with_parsed_json
from ferryline.operators.numbering import number_rows
from ferryline.operators.rows import repartition_small_scan, with_column_once

# The fields of an order record by position; numeric fields map to their parser.
ORDER_FIELDS = {
    "region": None,
    "country": None,
    "item_type": None,
    "sale_channel": None,
    "order_priority": None,
    "order_date": None,
    "order_id": parse_integer,
    "ship_date": None,
    "unit_sold": parse_integer,
    "unit_price": parse_finite,
    "unit_cost": parse_finite,
    "total_revenue": parse_finite,
    "total_cost": parse_finite,
    "total_profit": parse_finite,
}
BOOK_SORT_COLUMNS = ["line_id", "position"]
BOOK_COLUMNS = ["book_id", "book_name", "jan", "publisher"]

_BOOK_PAGE_SCHEMA = (
    "array<struct<id: string, name: string, jan: string, publisher: string>>"
)


def parse_orders(lines: DataFrame, numeric_default: int | None = 0) -> DataFrame:
    """Parse the lines of CSV files into typed order fields.

    ``is_readable`` is false for a line with malformed quoting or the wrong number of fields. An
    unparseable number is replaced with ``numeric_default`` and counted in ``bad_numbers``.
    """
    csv_lines = repartition_small_scan(
        lines.filter(F.col("file_name").endswith(".csv"))
    )
    split_lines = with_column_once(
        csv_lines, "fields", split_raw_fields(F.col("line_text"))
    )
    raw_orders = split_lines.select(
        *lines.columns,
        F.array_size("fields").eqNullSafe(len(ORDER_FIELDS)).alias("is_readable"),
        *[
            unquote(F.get("fields", index)).alias(name)
            for index, name in enumerate(ORDER_FIELDS)
        ],
    )
    numeric_columns = {
        name: parse(F.col(name)) for name, parse in ORDER_FIELDS.items() if parse
    }
    return (
        raw_orders.withColumns(numeric_columns)
        .withColumn(
            "bad_numbers",
            F.expr(" + ".join(f"int({name} IS NULL)" for name in numeric_columns)),
        )
        .withColumns(
            {name: F.coalesce(name, F.lit(numeric_default)) for name in numeric_columns}
        )
    )


def order_to_json() -> Column:
    """Serialize a parsed order as a single-line JSON object."""
    return F.to_json(F.struct(*ORDER_FIELDS))


def get_latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return each key's row with the highest ``order_by``, with the key's row count in ``records``."""
    latest_row = F.max_by(F.struct(*df.drop(key).columns), order_by)
    grouped = df.groupBy(key).agg(
        latest_row.alias("winner"), F.count("*").alias("records")
    )
    return grouped.select(key, "winner.*", "records")


def parse_book_pages(lines: DataFrame) -> DataFrame:
    """Parse the lines of JSON files as pages; ``books`` is null unless it is an array of objects."""
    pages = repartition_small_scan(lines.filter(F.col("file_name").endswith(".json")))
    parsed = with_parsed_json(
        pages, "items", "line_text", _BOOK_PAGE_SCHEMA, exact_types=True
    )
    books = F.when(F.forall("items", lambda book: book.isNotNull()), F.col("items"))
    return parsed.select("line_id", books.alias("books"))


def explode_books(pages: DataFrame) -> DataFrame:
    """Return one row per book, with its page's line_id and its ``position`` in the page."""
    books = pages.select("line_id", F.posexplode("books").alias("position", "book"))
    return books.select(*BOOK_SORT_COLUMNS, "book.*").toDF(
        *BOOK_SORT_COLUMNS, *BOOK_COLUMNS
    )


def assign_book_blocks(pages: DataFrame, block_size: int) -> DataFrame:
    """Assign each book a consecutive, zero-based ``row_index`` and the corresponding ``block_no``."""
    numbered, _ = number_rows(explode_books(pages), BOOK_SORT_COLUMNS)
    index = F.col("row_no") - 1
    return numbered.select(
        index.alias("row_index"),
        floor_div(index, block_size).alias("block_no"),
        "line_id",
        *BOOK_COLUMNS,
    )
