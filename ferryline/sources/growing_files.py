"""Streaming source that tails text files across rotations, such as a server's active log.

Spark's built-in file source reads each file once. This source tracks each file's size as its offset
and assigns a line to the byte range containing its line feed. A partially written line is therefore
read only once it is complete, even across restarts. Files are accessed through PyArrow.

Files are identified by content rather than by name: along with the size, the offset stores a digest
of the first and last bytes up to that size. A file in the same directory that matches this
fingerprint resumes from the stored size; all other files are read from the start. This handles
rotation by rename, replace, truncate and copytruncate.

A file is still tailed after rotation appends a suffix such as ``.1`` to its name. As long as its
content is a prefix of the unsuffixed file, it is treated as a copy whose original has not been
truncated yet, and is skipped up to the position already read from that original.
"""

import hashlib
import json
import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ferryline.session import register_pickle_by_value
from ferryline.sources.versioned import HighWaterMark

# The numeric or date suffix that log rotation tools append to a file name.
ROTATION_SUFFIX_PATTERN = r"(?:[.-]\d+)+"

_LOOKBACK_BYTES = 2**16
_FINGERPRINT_BYTES = 2**12
_MAX_LISTING_ATTEMPTS = 4
_SCHEMA = (
    "file_path string, server_name string, file_name string, file_modified timestamp_ntz, "
    "split_start bigint, line_text string, byte_offset bigint"
)

_log = logging.getLogger(__name__)
register_pickle_by_value(__name__)


def tail_lines(
    spark: SparkSession,
    directory: str,
    prefix: str = "",
    suffix: str = "",
    from_end: HighWaterMark | None = None,
    split_bytes: int = 2**25,
    rotation_mark: str = ROTATION_SUFFIX_PATTERN,
) -> DataFrame:
    """Stream complete lines from matching files, each with its starting ``byte_offset``.

    The other columns match :func:`ferryline.sources.text_files.stream_lines`. If ``from_end`` is
    given, lines completed before the first run are skipped and the initial offset is saved in that
    high-water mark. Each task reads about ``split_bytes``. A renamed file is read to the end if its
    new name still matches, either as is or after stripping the ``rotation_mark`` suffix pattern.
    """
    reader = TailStreamReader(directory, prefix, suffix, split_bytes, {}, rotation_mark)
    if from_end:
        if from_end.load() is None:
            from_end.save([json.dumps(reader.latestOffset())])
        reader.skipped = json.loads(*from_end.load())
    spark.dataSource.register(_TailDataSource)
    return spark.readStream.load(
        format=_TailDataSource.name(), tail=json.dumps(asdict(reader))
    )


class _TailDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return _SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return TailStreamReader(**json.loads(self.options["tail"]))


class _FileState(NamedTuple):
    """Snapshot of a file's size, fingerprint and mtime, plus the original's size for a copy."""

    size: int
    digest: str
    modified: int
    original_size: int = 0

    def is_in(self, file: pa.NativeFile) -> bool:
        return (
            file.size() >= self.size
            and _fingerprint_file(file, self.size) == self.digest
        )


@dataclass
class _FileSplit(InputPartition):
    path: str
    content: _FileState
    start: int
    end: int


@dataclass
class TailStreamReader(DataSourceStreamReader):
    """Stream reader for :func:`tail_lines`. An offset maps each path to its observed file state."""

    folder: str
    prefix: str
    suffix: str
    split_bytes: int
    skipped: dict
    rotation_mark: str = ROTATION_SUFFIX_PATTERN

    def __post_init__(self) -> None:
        is_uri = ":/" in self.folder
        resolved = (
            FileSystem.from_uri(self.folder)
            if is_uri
            else (LocalFileSystem(), self.folder)
        )
        self._file_system, self._root = resolved
        self._latest: dict[str, _FileState] = {}

    def initialOffset(self) -> dict:
        return self.skipped

    def latestOffset(self) -> dict:
        # A file rotated mid-listing could be missed under both names and later be treated as new.
        files = self._followed_files()
        for _ in range(_MAX_LISTING_ATTEMPTS):
            self._latest = self._contents(files)
            files = self._followed_files()
            if [file.path for file in files] == list(self._latest):
                break
        return self._latest

    def partitions(self, start: dict, end: dict) -> list[_FileSplit]:
        start_by_dir, splits = _group_by_dir(start), []
        for directory, states in _group_by_dir(end).items():
            bytes_read = self._bytes_done(start_by_dir[directory], states)
            splits += [
                _FileSplit(
                    path, state, begin, min(begin + self.split_bytes, state.size)
                )
                for path, state in states.items()
                if not state.original_size
                for begin in range(
                    bytes_read.get(path, 0), state.size, self.split_bytes
                )
            ]
        return splits

    def read(self, split: _FileSplit) -> Iterator[pa.RecordBatch]:
        if (file := self._open(split.path, split.content)) is None:
            _log.warning(
                "%s was overwritten before byte %d was read", split.path, split.start
            )
            return
        with file:
            begin = _find_line_start(file, split.start)
            *lines, _ = file.read_at(split.end - begin, begin).split(b"\n")
            if not split.content.is_in(file):
                raise OSError(f"{split.path} was truncated while it was read")
        *_, server_name, file_name = f"/{split.path}".split("/")
        split_metadata = {
            "file_path": split.path,
            "server_name": server_name,
            "file_name": file_name,
            "file_modified": pa.scalar(
                split.content.modified // 1000, pa.timestamp("us")
            ),
            "split_start": split.start,
        }
        columns = {
            name: pa.repeat(value, len(lines)) for name, value in split_metadata.items()
        }
        texts = pa.array([line.decode(errors="replace") for line in lines], pa.string())
        offsets = pa.array(
            accumulate((len(line) + 1 for line in lines), initial=begin), pa.int64()
        )
        yield pa.record_batch(
            {**columns, "line_text": texts, "byte_offset": offsets[:-1]}
        )

    def _followed_files(self) -> list[FileInfo]:
        files = self._file_system.get_file_info(
            FileSelector(self._root, recursive=True)
        )
        return [
            file
            for file in sorted(files, key=lambda file: file.path)
            if file.is_file
            and file.size > 0
            and file.base_name.startswith(self.prefix)
            and any(
                path.endswith(self.suffix)
                for path in (file.path, self._unmarked(file.path))
            )
        ]

    def _unmarked(self, path: str) -> str:
        directory, name = posixpath.split(path)
        return posixpath.join(
            directory, re.sub(rf"(?:{self.rotation_mark})\Z", "", name)
        )

    def _contents(self, files: list[FileInfo]) -> dict[str, _FileState]:
        """Return each file's state, opening only copies and files changed since the last poll.

        ``files`` must be sorted by path so that an original precedes its copies.
        """
        states = {}
        for file_info in files:
            cached = self._latest.get(file_info.path)
            if cached and cached == _FileState(
                file_info.size, cached.digest, file_info.mtime_ns
            ):
                states[file_info.path] = cached
                continue
            with (
                suppress(FileNotFoundError),
                self._file_system.open_input_file(file_info.path) as file,
            ):
                size = file.size()
                state = _FileState(
                    size, _fingerprint_file(file, size), file_info.mtime_ns
                )
                states[file_info.path] = self._beside_original(
                    file_info.path, state, states
                )
        return states

    def _beside_original(
        self, path: str, state: _FileState, seen: dict[str, _FileState]
    ) -> _FileState:
        """Return the common prefix's state for a copy of a file in ``seen``, else ``state``."""
        original = self._unmarked(path)
        if (
            original in seen
            and (file := self._open(original, seen[original])) is not None
        ):
            with file:
                if state.is_in(file):
                    return min(state, seen[original])._replace(
                        original_size=seen[original].size
                    )
        return state

    def _bytes_done(
        self, previous: dict[str, _FileState], current: dict[str, _FileState]
    ) -> dict[str, int]:
        """Return the number of bytes already read per file in a directory, accounting for renames.

        Each previous state matches at most one file, preferring the file at the same path.
        """
        unmatched, bytes_read = dict(previous), {}

        def match_previous_state(path: str, candidates: list[str]) -> None:
            matches = [
                name for name in candidates if unmatched[name][:2] == current[path][:2]
            ]
            shorter = [
                name for name in candidates if unmatched[name].size < current[path].size
            ]
            if (
                shorter
                and not matches
                and (file := self._open(path, current[path])) is not None
            ):
                with file:
                    matches = [name for name in shorter if unmatched[name].is_in(file)]
            if matches:
                best_match = unmatched.pop(max(matches, key=unmatched.get))
                bytes_read[path] = max(best_match.size, best_match.original_size)

        for path in sorted(current.keys() & previous.keys()):
            match_previous_state(path, [path])
        for path in sorted(current.keys() - bytes_read.keys()):
            match_previous_state(path, sorted(unmatched))
        return bytes_read

    def _open(self, path: str, state: _FileState) -> pa.NativeFile | None:
        """Open the file matching ``state``, even if renamed. Return ``None`` if there is none."""

        def iter_candidate_paths() -> Iterator[str]:
            yield path
            selector = FileSelector(posixpath.dirname(path), allow_not_found=True)
            yield from (
                f.path for f in self._file_system.get_file_info(selector) if f.is_file
            )

        for candidate in iter_candidate_paths():
            with suppress(FileNotFoundError):
                if state.is_in(file := self._file_system.open_input_file(candidate)):
                    return file
                file.close()
        return None


def _group_by_dir(offset: dict) -> dict[str, dict[str, _FileState]]:
    states_by_dir = defaultdict(dict)
    for path, state in offset.items():
        states_by_dir[posixpath.dirname(path)][path] = _FileState(*state)
    return states_by_dir


def _fingerprint_file(file: pa.NativeFile, size: int) -> str:
    length = min(size, _FINGERPRINT_BYTES)
    head_and_tail = file.read_at(length, 0) + file.read_at(length, size - length)
    return hashlib.blake2b(head_and_tail, digest_size=12).hexdigest()


def _find_line_start(file: pa.NativeFile, byte_offset: int) -> int:
    for end in range(byte_offset, 0, -_LOOKBACK_BYTES):
        begin = max(end - _LOOKBACK_BYTES, 0)
        if (newline_index := file.read_at(end - begin, begin).rfind(b"\n")) >= 0:
            return begin + newline_index + 1
    return 0
