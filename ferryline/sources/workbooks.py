"""Read cells from Office Open XML (.xlsx) workbooks and write edited copies.

A workbook is a ZIP archive of XML parts. Each part is streamed by a single task, so the sheets of a
large workbook are read in parallel, and shared strings are resolved with a join. Each cell records
its byte range within its part. Edits replace only those ranges, which preserves formulas,
formatting and any content this module does not parse. File I/O goes through PyArrow.
"""

import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, is_zipfile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferryline.errors import ConfigurationError
from ferryline.operators.rows import create_report_df
from ferryline.operators.skew import skew_safe_join
from ferryline.session import register_pickle_by_value, get_shuffle_partitions
from ferryline.sources import folders
from ferryline.sources.scratch import materialize

_PART_SCHEMA = "path string, part string, sheet_name string"
_ITEM_SCHEMA = (
    f"{_PART_SCHEMA}, row_no int, col_no int, cell_text string, is_text boolean, shared_no bigint, "
    "tag string, style string, first_byte bigint, end_byte bigint"
)
# Prefix of the lock files that spreadsheet applications create while a workbook is open.
_LOCK_FILE_PREFIX = "~$"
_ARROW_BATCH_ROWS = 10_000
_CHUNK_BYTES = 2**16
_LARGE_PART_BYTES = 2**29
# OOXML uses _xHHHH_ for characters XML cannot store and for underscores that look like an escape.
_ESCAPE_SEQUENCE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    "[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_CELL_REF_PATTERN = re.compile(r"([A-Z]+)(\d+)")

register_pickle_by_value(__name__)


def list_workbooks(
    spark: SparkSession, folder: str, suffix: str = ".xlsx"
) -> DataFrame:
    """List the name (``workbook``) and ``path`` of each file in ``folder`` ending in ``suffix``."""
    file_system, root = _resolve_path(folder)
    names = [
        info.base_name
        for info in file_system.get_file_info(FileSelector(root))
        if info.is_file
    ]
    workbook_names = [
        name
        for name in names
        if name.lower().endswith(suffix) and not name.startswith(_LOCK_FILE_PREFIX)
    ]
    files = [(name, f"{folder}/{name}") for name in workbook_names]
    return create_report_df(spark, files, "workbook string, path string")


def read_cells(workbooks: DataFrame) -> DataFrame:
    """Read all non-empty cells, each with a ``cell_id`` for :func:`write_edited_workbooks`.

    ``cell_text`` is the stored value. ``is_text`` is true unless the cell contains a number,
    boolean, error or formula.
    """
    num_partitions = get_shuffle_partitions(workbooks.sparkSession)
    parts = _flat_map(
        workbooks.select("path").repartition(num_partitions), _parts, _PART_SCHEMA
    )
    items = materialize(
        _flat_map(parts.repartition(num_partitions), _read_items, _ITEM_SCHEMA)
    )
    shared_strings = items.where("sheet_name IS NULL").selectExpr(
        "path", "shared_no", "cell_text shared"
    )
    cells = skew_safe_join(
        items.where("sheet_name IS NOT NULL"), shared_strings, ["path", "shared_no"]
    )
    return cells.selectExpr(
        "struct(path, part, first_byte, end_byte, tag, style, row_no, col_no) AS cell_id",
        "substring_index(path, '/', -1) AS workbook",
        *[
            "sheet_name",
            "row_no",
            "col_no",
            "coalesce(shared, cell_text) AS cell_text",
            "is_text",
        ],
    ).where("cell_text <> ''")


def write_edited_workbooks(
    workbooks: DataFrame, changes: DataFrame, folder: str
) -> None:
    """Copy each file to a new directory under its ``workbook`` name, applying the cell changes.

    ``changes`` must contain the ``cell_id`` and the new ``cell_text``.
    """
    spark = workbooks.sparkSession
    if folders.exists(spark, folder):
        raise ConfigurationError(f"{folder} exists already")
    folders.make_dir(spark, folder)
    cells = changes.select("cell_id.*", "cell_text")
    edits = cells.unionByName(workbooks, allowMissingColumns=True)
    partitioned_edits = edits.repartition(get_shuffle_partitions(spark), "path")
    sorted_edits = partitioned_edits.sortWithinPartitions("path", "part", "first_byte")
    _flat_map(sorted_edits, partial(_copy_workbooks, folder), "workbook string").count()


def build_inline_string(text: str, prefix: str = "") -> str:
    """Build the inline string XML for ``text``. ``prefix`` is the part's namespace prefix."""
    escaped = escape(
        _NEEDS_ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
    )
    return f'<{prefix}is><{prefix}t xml:space="preserve">{escaped}</{prefix}t></{prefix}is>'


def format_cell_ref(row_no: int, col_no: int) -> str:
    """Return an A1-style cell reference, such as ``AB12``."""
    letters = ""
    while col_no:
        col_no, letter_index = divmod(col_no - 1, 26)
        letters = chr(ord("A") + letter_index) + letters
    return f"{letters}{row_no}"


@contextmanager
def create_archive(path: str) -> Iterator[ZipFile]:
    """Stage a ZIP file and move it into place once complete, so tasks can be retried safely."""
    file_system, resolved_path = _resolve_path(path)
    staging_dir = posixpath.join(posixpath.dirname(resolved_path), "_drafts")
    staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
    file_system.create_dir(staging_dir)
    with (
        file_system.open_output_stream(staging_path) as stream,
        ZipFile(stream, "w", ZIP_DEFLATED) as archive,
    ):
        yield archive
    file_system.move(staging_path, resolved_path)


def _flat_map(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for output_rows in batched(partition_fn(input_rows), _ARROW_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _parts(files: Iterator[dict]) -> Iterator[dict]:
    """Yield each file's worksheet parts and shared strings part (which has no ``sheet_name``)."""
    for file in files:
        with _open_archive(file["path"]) as archive:
            (workbook_part,) = _read_relationships(
                archive, "", "officeDocument"
            ).values()
            sheet_parts = _read_relationships(archive, workbook_part, "worksheet")
            for sheet in ElementTree.fromstring(archive.read(workbook_part)).iterfind(
                "{*}sheets/{*}sheet"
            ):
                rel_ids = (
                    value for name, value in sheet.items() if name.endswith("}id")
                )
                if part := sheet_parts.get(next(rel_ids, None)):
                    yield {**file, "part": part, "sheet_name": sheet.get("name")}
            for part in _read_relationships(
                archive, workbook_part, "sharedStrings"
            ).values():
                yield {**file, "part": part}


def _read_relationships(archive: ZipFile, part: str, rel_type: str) -> dict[str, str]:
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in rels
        if rel.get("Type").endswith(f"/{rel_type}")
    }


def _read_items(parts: Iterator[dict]) -> Iterator[dict]:
    for part in parts:
        with (
            _open_archive(part["path"]) as archive,
            archive.open(part["part"]) as stream,
        ):
            yield from (part | item for item in _ItemReader().read(stream))


class _ItemReader:
    """Streaming XML parser for worksheet cells and shared string table entries."""

    def __init__(self) -> None:
        self._parser = expat.ParserCreate()
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            self._start,
            self._end,
        )
        self._parser.CharacterDataHandler = self._text
        self._open_tags = []
        self._texts = []
        self._found = []
        self._row_no = self._col_no = self._shared_count = 0
        self._cell, self._type = {}, ""

    def read(self, stream: IO[bytes]) -> Iterator[dict]:
        for chunk in chain(iter(partial(stream.read, _CHUNK_BYTES), b""), [b""]):
            self._parser.Parse(chunk, not chunk)
            yield from self._found
            self._found.clear()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        self._open_tags.append(tag.rpartition(":")[2])
        match self._open_tags[1:]:
            case ["sheetData", "row"]:
                self._row_no, self._col_no = (
                    int(attributes.get("r", self._row_no + 1)),
                    0,
                )
            case ["sheetData", "row", "c"]:
                self._col_no += 1
                if cell_ref := _CELL_REF_PATTERN.fullmatch(attributes.get("r", "")):
                    digits = (
                        ord(letter) - ord("A") + 1 for letter in reversed(cell_ref[1])
                    )
                    self._col_no = sum(
                        digit * 26**power for power, digit in enumerate(digits)
                    )
                    self._row_no = int(cell_ref[2])
                self._type, first_byte = (
                    attributes.get("t", "n"),
                    self._parser.CurrentByteIndex,
                )
                self._cell = {
                    "tag": tag,
                    "style": attributes.get("s"),
                    "first_byte": first_byte,
                }
                self._cell["is_text"] = self._type in ("s", "str", "inlineStr")
            case ["sheetData", "row", "c", "f"]:
                self._cell["is_text"] = False

    def _text(self, text: str) -> None:
        # Skip phonetic runs (rPh), which are pronunciation hints rather than cell text.
        if self._open_tags[-1] in ("t", "v") and "rPh" not in self._open_tags:
            self._texts.append(text)

    def _end(self, _: str) -> None:
        match self._open_tags[1:]:
            case ["si"]:
                self._found.append(
                    {"shared_no": self._shared_count, "cell_text": self._value()}
                )
                self._shared_count += 1
            case ["sheetData", "row", "c"] if value := self._value():
                content = (
                    {"shared_no": int(value)}
                    if self._type == "s"
                    else {"cell_text": value}
                )
                position = {"row_no": self._row_no, "col_no": self._col_no}
                end_offset = {"end_byte": self._parser.CurrentByteIndex}
                self._found.append(self._cell | content | position | end_offset)
        self._open_tags.pop()

    def _value(self) -> str:
        text, self._texts = "".join(self._texts), []
        code_units = _ESCAPE_SEQUENCE_PATTERN.sub(
            lambda match: chr(int(match[1], 16)), text
        )
        return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _copy_workbooks(folder: str, edits: Iterator[dict]) -> Iterator[dict]:
    """Copy workbooks, streaming their edits. Each workbook's row must sort before its edits."""
    for path, rows in groupby(edits, itemgetter("path")):
        name = next(rows)["workbook"]
        with (
            _open_archive(path) as source_zip,
            create_archive(f"{folder}/{name}") as target_zip,
        ):
            unchanged_parts = dict.fromkeys(source_zip.namelist())
            for part, cells in groupby(rows, itemgetter("part")):
                del unchanged_parts[part]
                _copy_part(source_zip, target_zip, part, cells)
            for part in unchanged_parts:
                _copy_part(source_zip, target_zip, part, ())
        yield {"workbook": name}


def _copy_part(
    source_zip: ZipFile, target_zip: ZipFile, part: str, cells: Iterable[dict]
) -> None:
    is_large = source_zip.getinfo(part).file_size > _LARGE_PART_BYTES
    with (
        source_zip.open(part) as source,
        target_zip.open(part, "w", force_zip64=is_large) as target,
    ):
        for cell in cells:
            while bytes_to_copy := cell["first_byte"] - source.tell():
                target.write(chunk := source.read(min(bytes_to_copy, _CHUNK_BYTES)))
                if not chunk:
                    raise OSError(f"{part} has changed since its cells were read")
            # Skip the original cell but keep its closing tag.
            source.read(cell["end_byte"] - cell["first_byte"])
            cell_ref, tag = format_cell_ref(cell["row_no"], cell["col_no"]), cell["tag"]
            style = f' s="{int(cell["style"])}"' if cell["style"] else ""
            content = build_inline_string(
                cell["cell_text"], prefix=tag.removesuffix("c")
            )
            target.write(
                f'<{tag} r="{cell_ref}"{style} t="inlineStr">{content}'.encode()
            )
        shutil.copyfileobj(source, target)


@contextmanager
def _open_archive(path: str) -> Iterator[ZipFile]:
    file_system, resolved_path = _resolve_path(path)
    with file_system.open_input_file(resolved_path) as file:
        if not is_zipfile(file):
            raise OSError(f"{path} is no .xlsx file")
        with ZipFile(file) as archive:
            yield archive


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    # Parse only the directory as a URI, since the file name may contain any character.
    folder, name = posixpath.split(path)
    is_uri = ":/" in folder
    file_system, root = (
        FileSystem.from_uri(folder) if is_uri else (LocalFileSystem(), folder)
    )
    return file_system, posixpath.join(root, name)
