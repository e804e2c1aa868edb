"""Every line of a rotating log is read exactly once. All log lines here are synthetic."""

import json
import os
import random
import shutil
from itertools import count

import pytest

from ferryline.sources.growing_files import ROTATION_SUFFIX_PATTERN, TailStreamReader
from ferryline.streaming.statements import (
    collect_log,
    get_last_batch_id,
    open_collected_log,
)
from tests.support.plans import capture_job_ids
from tests.support.rows import assert_same_rows


class RestartingTailDriver:
    """Drives the reader as Spark does, but recreates it at every step to simulate a restart."""

    def __init__(
        self, log_dir, split_bytes=64, suffix="", mark=ROTATION_SUFFIX_PATTERN
    ):
        self.settings = (str(log_dir), "log", suffix, split_bytes, {}, mark)
        self.offset = {}

    def look(self):
        return json.loads(json.dumps(TailStreamReader(*self.settings).latestOffset()))

    def plan(self, end_offset=None):
        start_offset, self.offset = self.offset, end_offset or self.look()
        return TailStreamReader(*self.settings).partitions(start_offset, self.offset)

    def read(self, splits=None):
        splits = self.plan() if splits is None else splits
        batches = [
            batch
            for split in splits
            for batch in TailStreamReader(*self.settings).read(split)
        ]
        return [line for batch in batches for line in batch["line_text"].to_pylist()]


class ContinuousTailDriver(RestartingTailDriver):
    """Polls offsets through a single reader instance, as a long-running job does."""

    def __init__(self, log_dir):
        super().__init__(log_dir)
        self.reader = TailStreamReader(*self.settings)

    def look(self):
        return json.loads(json.dumps(self.reader.latestOffset()))


def append(path, text):
    with path.open("a") as file:
        file.write(text)


def rotate_by_rename(live):
    for index in reversed(range(1, len(list(live.parent.iterdir())))):
        live.with_name(f"log.{index}").rename(live.with_name(f"log.{index + 1}"))
    live.rename(live.with_name("log.1"))
    live.touch()


def rotate_by_copytruncate(live):
    shutil.copy(live, live.with_name(f"log.{len(list(live.parent.iterdir()))}"))
    os.truncate(live, 0)


def rotate_by_replace(live):
    live.with_name("next").touch()
    live.with_name("next").replace(live)


def rotate_by_truncate(live):
    os.truncate(live, 0)


@pytest.mark.parametrize(
    "rotate",
    [rotate_by_rename, rotate_by_copytruncate, rotate_by_replace, rotate_by_truncate],
)
@pytest.mark.parametrize(
    "new", [["new1"], ["new1", "new2"], ["new1", "new2", "new3"]], ids=len
)
def test_detects_rotation_regardless_of_new_file_size(tmp_path, rotate, new):
    live = tmp_path / "log"
    driver = RestartingTailDriver(tmp_path)
    append(live, "old1\nold2\n")
    assert driver.read() == ["old1", "old2"]
    rotate(live)
    append(live, "".join(f"{line}\n" for line in new))
    assert driver.read() == new
    assert driver.read() == []


def test_resumes_partial_line_in_renamed_file(tmp_path):
    live = tmp_path / "log"
    driver = RestartingTailDriver(tmp_path)
    append(live, "one\ntw")
    assert driver.read() == ["one"]
    append(live, "o\n")
    rotate_by_rename(live)
    append(live, "three\n")
    assert sorted(driver.read()) == ["three", "two"]


@pytest.mark.parametrize("mark", [".1", "-20250303", ".2025-03-03"])
def test_keeps_tailing_file_after_rotation_suffix_is_added(tmp_path, mark):
    live = tmp_path / "log.json"
    rotated = tmp_path / f"log.json{mark}"
    driver = RestartingTailDriver(tmp_path, suffix=".json")
    append(live, "one\n")
    assert driver.read() == ["one"]
    append(live, "two\n")
    live.rename(rotated)
    assert driver.read() == ["two"]
    append(rotated, "three\n")
    append(live, "four\n")
    assert driver.read() == ["four", "three"]


def test_only_rotation_pattern_may_follow_file_suffix(tmp_path):
    for name in (
        "log.json",
        "log.json.1",
        "log.json.2.gz",
        "log.json.old",
        "log.csv.1",
    ):
        append(tmp_path / name, f"{name}\n")
    for pattern, rotated_names in (
        (ROTATION_SUFFIX_PATTERN, ["log.json.1"]),
        (r"\.old", ["log.json.old"]),
        ("", []),
    ):
        assert RestartingTailDriver(tmp_path, suffix=".json", mark=pattern).read() == [
            "log.json",
            *rotated_names,
        ]


@pytest.mark.parametrize("follow", [RestartingTailDriver, ContinuousTailDriver])
@pytest.mark.parametrize(
    "seen, copied", [(2, 4), (4, 4), (2, 8), (8, 8), (6, 14), (8, 14)]
)
def test_copy_discovered_before_truncation_produces_no_duplicates(
    tmp_path, follow, seen, copied
):
    live = tmp_path / "log"
    copy = tmp_path / "log.1"
    driver = follow(tmp_path)
    append(live, "one\ntwo\n")
    copy.write_bytes(live.read_bytes()[:seen])
    assert (driver.read(), driver.read()) == (["one", "two"], [])
    append(live, "three\n")
    copy.write_bytes(live.read_bytes()[:copied])
    rotate_by_truncate(live)
    append(live, "four\n")
    assert driver.read() == ["four", *copy.read_text().split()[2:]]
    rotate_by_rename(live)
    assert driver.read() == []


def test_planned_splits_are_read_from_copy_after_truncation(tmp_path):
    live = tmp_path / "log"
    driver = RestartingTailDriver(tmp_path)
    append(live, "one\ntwo\n")
    shutil.copy(live, tmp_path / "log.1")
    splits = driver.plan()
    rotate_by_truncate(live)
    assert (driver.read(splits), driver.read()) == (["one", "two"], [])


def test_distinguishes_files_with_identical_leading_bytes(tmp_path):
    banner = "server starting " * 1000
    driver = RestartingTailDriver(tmp_path, split_bytes=2**16)
    for server in "ab":
        (tmp_path / server).mkdir()
    append(tmp_path / "a" / "log", f"{banner}\nfirst\n")
    assert driver.read() == [banner, "first"]
    (tmp_path / "a" / "log").write_text(f"{banner}\nsecond\n")
    append(tmp_path / "b" / "log", f"{banner}\nfirst\n")
    assert driver.read() == [banner, "second", banner, "first"]
    append(tmp_path / "b" / "log.twin", f"{banner}\nfirst\n")
    assert driver.read() == [banner, "first"]


def test_planned_batch_locates_its_file_after_rotation(tmp_path):
    live = tmp_path / "log"
    driver = RestartingTailDriver(tmp_path)
    append(live, "one\n")
    checkpointed_offset = driver.look()
    rotate_by_rename(live)
    append(live, "two\n")
    splits = driver.plan(checkpointed_offset)
    rotate_by_rename(live)
    assert driver.read(splits) == ["one"]
    assert driver.read() == ["two"]


def test_lines_overwritten_before_read_are_reported_and_skipped(tmp_path, caplog):
    live = tmp_path / "log"
    driver = RestartingTailDriver(tmp_path)
    append(live, "one\n")
    splits = driver.plan()
    live.write_text("two\nthree\n")
    assert driver.read(splits) == [] and "overwritten" in caplog.text
    assert driver.read() == ["two", "three"]


@pytest.mark.parametrize("seed", range(20))
def test_lines_are_read_exactly_once_under_random_writes_and_rotations(tmp_path, seed):
    rng, line_ids = random.Random(seed), count()
    live = tmp_path / "log"
    driver = RestartingTailDriver(tmp_path)
    lines_read = []
    for _ in range(40):
        text = "".join(f"line {next(line_ids)}\n" for _ in range(rng.randrange(6)))
        split_index = rng.randint(0, len(text))
        append(live, text[:split_index])
        lines_read += driver.read() if rng.random() < 0.4 else []
        append(live, text[split_index:])
        rotate = rng.choice(
            [
                rotate_by_rename,
                rotate_by_copytruncate,
                rotate_by_replace,
                rotate_by_truncate,
                id,
                id,
            ]
        )
        lines_read += (
            driver.read() if rotate in (rotate_by_replace, rotate_by_truncate) else []
        )
        rotate(live)
    assert sorted(lines_read + driver.read()) == sorted(
        f"line {i}" for i in range(next(line_ids))
    )


def test_collector_handles_rotations_across_restarts(spark, tmp_path):
    live = tmp_path / "logs" / "db1" / "log"
    job_dir = str(tmp_path / "job")
    live.parent.mkdir(parents=True)

    def write_and_collect(text):
        append(live, text)
        collect_log(spark, str(tmp_path / "logs"), job_dir, prefix="log", suffix="")

    write_and_collect("a\n")
    append(live, "b\n")
    rotate_by_rename(live)
    write_and_collect("c\n")
    rotate_by_replace(live)
    write_and_collect("d\n\n")
    rotate_by_truncate(live)
    write_and_collect("e\ne\n")
    lines_df = open_collected_log(spark, job_dir)
    stored_df = lines_df.select("batch_id", "file_name", "byte_offset", "line_text")
    expected = [
        (0, "log", 0, "a"),
        (1, "log.1", 2, "b"),
        (1, "log", 0, "c"),
        (2, "log", 0, "d"),
    ]
    assert_same_rows(
        stored_df,
        [*expected, (2, "log", 2, ""), (3, "log", 0, "e"), (3, "log", 2, "e")],
    )


def test_get_last_batch_id_triggers_no_spark_jobs(spark, tmp_path):
    live = tmp_path / "logs" / "db1" / "log"
    job_dir = str(tmp_path / "job")
    live.parent.mkdir(parents=True)
    (tmp_path / "job" / "lines.parquet").mkdir(parents=True)
    assert get_last_batch_id(open_collected_log(spark, job_dir)) is None
    spark.range(1).write.parquet(f"{job_dir}/lines.parquet/_draft-of-a-stopped-run")
    for text, expected_batch_id in (("a\n\n", 0), ("", 0), ("a", 1), ("\n", 2)):
        append(live, text)
        collect_log(spark, str(tmp_path / "logs"), job_dir, prefix="log", suffix="")
        with capture_job_ids(spark) as job_ids:
            assert (
                get_last_batch_id(open_collected_log(spark, job_dir))
                == expected_batch_id
            )
        assert job_ids == []
    stored_df = open_collected_log(spark, job_dir).select("batch_id", "line_text")
    assert_same_rows(stored_df, [(0, "a"), (0, ""), (2, "a")])
