"""Tests for ingesting files from disk. The malformed inputs are synthetic."""

import gzip
import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from basketry.operators.csv_files import inspect_files, read_record_parts
from basketry.plans import bronze, explore
from basketry.sources.drops import list_inbound_files, read_lines, route_files
from basketry.sources.files import FileSystem
from basketry.sources.scratch import materialize
from basketry.sources.store import Batch
from basketry.sources.warehouse import Warehouse, bronze_table_name
from basketry.streaming.drops import stream_inbound_files
from tests.comparison import assert_same_rows, get_physical_plan


class LoaderEnvironment:
    """An inbound directory and the warehouse it is loaded into."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbound = base_dir / "in [bound]"
        self.root = base_dir / "warehouse"
        self.inbound.mkdir()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.root))

    def drop(self, day: int, name: str, text: str) -> None:
        path = self.inbound / f"202601{day:02d}_010000" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())

    def load(self) -> None:
        bronze.load_bronze(str(self.inbound), self.warehouse)

    def stream(self) -> None:
        stream_inbound_files(str(self.inbound), self.warehouse)

    def log(self, *columns: str) -> list:
        log_df = bronze.file_log(self.warehouse)
        return (
            log_df.orderBy("dropped_at", "file_name", "batch_no")
            .select(*columns)
            .collect()
        )

    def table(self, name: str, *columns: str) -> list:
        return (
            self.warehouse.bronze.read(bronze_table_name(name))
            .select(*columns)
            .collect()
        )

    def waiting(self) -> list[str]:
        paths = [*self.inbound.rglob("*"), *self.root.glob("processing/**/*")]
        return [path.name for path in paths if path.is_file()]


@pytest.fixture
def site(spark, tmp_path) -> LoaderEnvironment:
    return LoaderEnvironment(spark, tmp_path)


@pytest.fixture(params=["load", "stream"])
def run(request, site):
    return getattr(site, request.param)


def test_empty_inbound_directory_creates_no_tables(site, run):
    run()
    assert site.warehouse.bronze.tables() == []


def test_valid_files_are_loaded_and_archived_and_invalid_files_are_quarantined(
    site, run
):
    malformed_csv = 'id,name\n1,fine\n\n2,"open\n3,x,y\n'
    site.drop(1, "things.csv", '﻿id,name\r\n01,"12"" pan, big"\r\n\r\n2\r\nid,name\r\n')
    site.drop(1, "things.CSV", "id\n1\n")
    site.drop(2, "things.csv", "\n  \nname,id\nNA,3")
    site.drop(3, "things.csv", malformed_csv)
    site.drop(4, "things.csv", "id\n1,2\n")
    site.drop(5, "things.csv", "id,colour\n1,red\n")
    site.drop(6, "things.csv", "")
    site.drop(7, "things.csv", "id\n")
    run()

    assert site.log("status", "rows_loaded", "reason", "bad_lines", "first_bad_line")[
        -7:
    ] == [
        ("loaded", 3, None, 0, None),
        ("loaded", 1, None, 0, None),
        ("failed", 0, "broken_quoting", 2, 4),
        ("failed", 0, "too_many_fields", 1, 2),
        ("failed", 0, "unknown_column", 0, None),
        ("failed", 0, "no_header", 0, None),
        ("loaded", 0, None, 0, None),
    ]
    first_file, second_file = (
        (f"things_2026010{day}_010000.csv", datetime(2026, 1, day, 1)) for day in (1, 2)
    )
    expected = [
        ("01", '12" pan, big', *first_file),
        ("2", None, *first_file),
        ("id", "name", *first_file),
        ("3", None, *second_file),
    ]
    assert_same_rows(site.table("things", "*"), expected)
    assert site.waiting() == ["things.CSV"]
    assert sorted(os.listdir(site.root / "archive")) == [
        first_file[0],
        second_file[0],
        "things_20260107_010000.csv",
    ]
    error_dir = site.root / "error" / "20260103_010000_000000"
    assert (error_dir / "things.csv").read_text() == malformed_csv
    assert (
        json.loads((error_dir / "things.csv.error").read_text())["reason"]
        == "broken_quoting"
    )


def test_later_runs_load_only_new_files_and_enforce_initial_schema(site, run):
    site.drop(1, "things.csv", "id,name\n1,a\n")
    run()
    run()
    site.drop(2, "things.csv", "id,name\n1,a\n")
    site.drop(3, "things.csv", "id,colour\n2,red\n")
    run()

    assert site.table("things", "id", "name") == [("1", "a")] * 2
    assert site.log("reason") == [(None,), (None,), ("unknown_column",)]


@pytest.mark.parametrize(
    "owner, step, calls",
    [(Batch, "append", 1), (FileSystem, "move", 2), (bronze, "_file_away", 1)],
)
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    site, run, monkeypatch, owner, step, calls
):
    for day in (1, 2, 3):
        site.drop(day, "things.csv", f"id\n{day}\n")
    allowed_calls = iter(range(calls))
    original_step = getattr(owner, step)

    def failing_step(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise OSError("connection lost")
        return original_step(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="connection lost"
    ):
        patch.setattr(owner, step, failing_step)
        run()
    run()

    assert_same_rows(site.table("things", "id"), [("1",), ("2",), ("3",)])
    assert site.log("status") == [("loaded",)] * 3
    assert site.waiting() == []


def test_glob_characters_in_file_names_are_treated_literally(site, run):
    site.drop(1, "things.csv", "id\n1\n")
    site.drop(1, "things[1].csv", "id\n2\n")
    run()

    assert site.log("table_name", "rows_loaded") == [("things", 1), ("things[1]", 1)]


def test_top_level_file_is_timestamped_by_modification_time(site, run):
    path = site.inbound / "things.csv"
    path.write_text("id\n1\n")
    os.utime(path, (86_400, 86_400))
    run()

    assert site.table("things", "*") == [
        ("1", "things_19700102_000000.csv", datetime(1970, 1, 2))
    ]


def test_lines_are_numbered_across_splits_and_part_files(site, run, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    records = [f"{record_id},text\n" for record_id in range(3000)]
    for name, bad_line in (("good.csv", ""), ("bad.csv", "1,2,3\n")):
        site.drop(
            1, f"{name}/part-0.csv", "\n" * 2500 + "id,name\n" + "".join(records[:1000])
        )
        site.drop(
            1,
            f"{name}/part-1.csv",
            "".join(records[1000:2500]) + bad_line + "".join(records[2500:]),
        )
    run()

    assert site.log("file_name", "rows_loaded", "first_bad_line") == [
        ("bad.csv", 0, 5002),
        ("good.csv", 3000, None),
    ]
    assert_same_rows(
        site.table("good", "id"), [(str(record_id),) for record_id in range(3000)]
    )


def test_partially_written_file_is_deferred_without_blocking_other_files(
    site, run, monkeypatch
):
    site.drop(1, "things.csv", "id\n1\n")
    site.drop(2, "things.csv", "id\n3\n")
    original_append = Batch.append
    remaining_lines = ["2\n"]

    def append_with_concurrent_write(*args):
        result = original_append(*args)
        source_file.write(remaining_lines.pop() if remaining_lines else "")
        return result

    with monkeypatch.context() as patch, next(site.inbound.glob("20260101*/*")).open(
        "a", buffering=1
    ) as source_file:
        patch.setattr(Batch, "append", append_with_concurrent_write)
        run()
    assert site.table("things", "id") == [("3",)]
    run()

    assert_same_rows(site.table("things", "id"), [("1",), ("2",), ("3",)])
    assert (
        site.log("status") == [("unreadable",), ("loaded",), ("loaded",)]
        and site.waiting() == []
    )


def test_top_level_file_with_reused_name_is_loaded_each_time(site, run):
    for day in (1, 2, 3):
        path = site.inbound / "things.csv"
        path.write_text(f"id\n{day % 2}\n")
        os.utime(path, (day * 86_400, day * 86_400))
        run()
        assert len(site.table("things", "id")) == day and site.waiting() == []


def test_redelivered_files_are_deduplicated_by_content(site, run):
    for contents in (
        ("id\n1\n", "id\n1,2\n", "id\n5\n"),
        ("id\n2\n", "id\n3\n", "id\n5\n"),
    ):
        for name, content in zip(
            ("changed.csv", "repaired.csv", "same.csv"), contents, strict=True
        ):
            site.drop(1, name, content)
        run()

    versions = [
        ("1", "changed_20260101_010000.csv"),
        ("2", "changed_20260101_010000_2.csv"),
    ]
    assert_same_rows(site.table("changed", "id", "_source_file_name"), versions)
    assert all(
        (site.root / "archive" / name).read_text() == f"id\n{value}\n"
        for value, name in versions
    )
    assert (site.table("repaired", "id"), site.table("same", "id"), site.waiting()) == (
        [("3",)],
        [("5",)],
        [],
    )


def test_unreadable_files_and_unrecognized_entries_are_logged_without_failing_the_run(
    site, run
):
    site.drop(1, "things.csv/part-0.gz", "garbled")
    site.drop(2, "things.csv", "id\n2\n")
    site.drop(3, "more things.csv/part-0.gz", "garbled")
    site.drop(32, "things.csv", "id\n32\n")
    run()
    assert site.table("things", "id") == [("2",)]
    for corrupt_file in site.root.parent.rglob("part-0.gz"):
        corrupt_file.write_bytes(gzip.compress(b"id\n1\n"))
    run()
    run()

    attempts = [
        (row.file_name, row.status, "EOFException" in (row.reason or ""))
        for row in site.log("*")
    ]
    outcomes = [("unreadable", True), ("loaded", False)]
    recovered = [
        (name, *outcome)
        for name in ("things.csv", "more things.csv")
        for outcome in outcomes
    ]
    assert_same_rows(
        attempts,
        [
            *recovered,
            ("things.csv", "loaded", False),
            ("20260132_010000", "ignored", False),
        ],
    )
    assert_same_rows(site.table("things", "id"), [("1",), ("2",)])


def test_csv_files_with_underscore_or_dot_prefix_are_loaded(site, run):
    for name in ("_c.csv", ".d.csv", "_SUCCESS"):
        site.drop(1, name, "id\n1\n")
    run()

    assert site.log("file_name", "rows_loaded") == [
        (".d.csv", 1),
        ("_SUCCESS", 0),
        ("_c.csv", 1),
    ]
    assert site.table("_c", "id") == site.table(".d", "id") == [("1",)]


def test_stream_source_reads_each_line_once(site):
    for day in (1, 2):
        site.drop(day, "things.csv", "id\n1\n2\n")
        site.drop(day, "others [1].csv", "id\n3\n")
        progress = stream_inbound_files(
            str(site.inbound), site.warehouse
        ).recentProgress
        assert sum(batch.numInputRows for batch in progress) == 5


def test_backlog_is_loaded_in_batches_oldest_first(site, monkeypatch):
    monkeypatch.setattr(bronze, "FILES_PER_BATCH", 1)
    site.drop(2, "things.csv", "id,colour\n2,red\n")
    site.drop(1, "things.csv", "id\n1\n")
    site.load()

    assert site.log("reason") == [(None,), ("unknown_column",)]


def test_ambiguous_column_names_are_disambiguated(site):
    site.drop(1, "file_log.csv", "ID,id,,a.b,_source_file_name,id\n1,2,3,4,5,6\n")
    site.load()

    (row,) = site.table("file_log", "*")
    fields = list(row.asDict().items())[:5]
    assert fields == [
        ("ID_", "1"),
        ("id", "2"),
        ("_", "3"),
        ("a.b", "4"),
        ("_source_file_name_", "5"),
    ]


def test_explore_infers_schema_from_all_files_without_moving_them(spark, site):
    site.drop(1, "things.csv", "id,weight,a.b,nothing\n 1,2,7,\n2,NA,1d,\n")
    site.drop(2, "things.csv", 'weight,id\n.5,"+3"\n')
    site.drop(3, "things.csv", "id\nx,y\n")
    site.drop(3, "notes.txt", "hello")
    inbound_dir = str(site.inbound)

    inferred_df = explore.read_inferred_csv(spark, inbound_dir, "things")
    assert inferred_df.dtypes[:4] == [
        ("id", "bigint"),
        ("weight", "double"),
        ("a.b", "string"),
        ("nothing", "string"),
    ]
    expected = [(1, 2.0, "7", None), (2, None, "1d", None), (3, 0.5, None, None)]
    assert_same_rows((row[:4] for row in inferred_df.collect()), expected)
    raw_df = explore.read_raw_csv(spark, inbound_dir, "things", ["id"])
    assert sorted(row.id for row in raw_df.collect()) == [" 1", "+3", "2"]

    profile_df = explore.profile_inputs(spark, inbound_dir).orderBy(
        "dropped_at", "column_no"
    )
    first_file_profile = [
        ("integer", 2, 2),
        ("integer", 2, 1),
        ("text", 2, 2),
        ("empty", 2, 0),
    ]
    assert [row[4:] for row in profile_df.collect()] == [
        *first_file_profile,
        ("float", 1, 1),
        ("integer", 1, 1),
    ]
    assert ("notes.txt", datetime(2026, 1, 3, 1), None, 5) in route_files(
        spark, inbound_dir
    ).collect()
    assert len(site.waiting()) == 4


def test_schema_inference_uses_first_duplicate_column_and_keeps_oversized_ids_as_strings(
    spark, site
):
    site.drop(1, "things.csv", f"id,id,code\n1,x,{10**19 + 1}\n2,y,{10**19 + 2}\n")
    inferred_df = explore.read_inferred_csv(spark, str(site.inbound), "things")
    assert_same_rows(
        (row[:2] for row in inferred_df.collect()),
        [(1, str(10**19 + 1)), (2, str(10**19 + 2))],
    )


def test_typical_records_are_parsed_in_one_scan_without_shuffle(spark, site):
    site.drop(1, "things.csv", "id\n1\n")
    lines = read_lines(spark, list_inbound_files(spark, str(site.inbound)))
    plan = get_physical_plan(
        read_record_parts(lines, materialize(inspect_files(lines)), ["id"])[0]
    )
    assert plan.count(") Scan text") == 1 and "hashpartitioning" not in plan
