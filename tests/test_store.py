"""Tests for the table store and scratch storage."""

import random
from pathlib import Path

import pytest

from basketry.session import create_local_df
from basketry.sources import store as store_module
from basketry.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from basketry.sources.store import Store
from tests.comparison import assert_same_rows, get_physical_plan

SCHEMA = "id bigint, value string"


def rows(store, *values):
    return create_local_df(store.spark, values, SCHEMA).coalesce(1)


def read_stored_rows(store, table="t"):
    return Store(store.spark, store.root).read(table).collect()


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert store.read("t", SCHEMA).collect() == []
    with pytest.raises(LookupError):
        store.read("t")


def test_append_then_replace_preserves_reader_snapshot(store):
    for value in "ab":
        with store.batch() as batch:
            batch.append("t", rows(store, (1, value)))
    snapshot_df = store.read("t")
    old_folders = store.folders("t")
    with store.batch() as batch:
        batch.replace("t", rows(store, (2, "c")))

    assert read_stored_rows(store) == [(2, "c")]
    assert_same_rows(snapshot_df.collect(), [(1, "a"), (1, "b")])
    assert sorted(store.unused_folders()) == sorted(old_folders)


def test_failed_batch_publishes_nothing_and_can_be_retried(store):
    with pytest.raises(ZeroDivisionError), store.batch("first") as batch:
        batch.append("t", rows(store, (1, "a")))
        batch.append("u", rows(store, (1 // 0, "b")))
    reopened_store = Store(store.spark, store.root)
    assert reopened_store.tables() == [] and not reopened_store.has_batch("first")

    with reopened_store.batch("first") as batch:
        batch.append("t", rows(store, (1, "a")))
    assert read_stored_rows(store) == [(1, "a")]
    with pytest.raises(ValueError, match="already published"), reopened_store.batch(
        "first"
    ):
        pass


def test_rejects_write_from_stale_snapshot(store):
    stale_store = Store(store.spark, store.root)
    with store.batch() as batch:
        batch.append("t", rows(store, (1, "a")))
    with pytest.raises(RuntimeError, match="another job"), stale_store.batch() as batch:
        batch.append("t", rows(store, (2, "b")))
    assert read_stored_rows(store) == [(1, "a")]


def test_append_rejects_schema_mismatch(store):
    with pytest.raises(ValueError, match="do not fit"), store.batch() as batch:
        batch.append("t", rows(store, (1, "a")))
        batch.append("t", rows(store, (1, "a")).drop("value"))


@pytest.mark.parametrize(
    "first_rows", [3, 3000], ids=["changes outgrow the table", "changes stay small"]
)
def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    store, monkeypatch, first_rows
):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 3)
    rng = random.Random(2)
    expected = {key: f"first {rng.random()}" for key in range(first_rows)}
    with store.batch() as batch:
        batch.upsert("t", rows(store, *expected.items()), ["id"])
    for step in range(7):
        *updated_keys, deleted_key = rng.sample(range(8), 3)
        updates_df = rows(store, *((key, f"step {step}") for key in updated_keys))
        with store.batch() as batch:
            batch.upsert(
                "t",
                updates_df,
                ["id"],
                (
                    updates_df.union(rows(store, (deleted_key, None)))
                    if step % 2
                    else None
                ),
            )
        expected |= dict.fromkeys(updated_keys, f"step {step}")
        if step % 2:
            expected.pop(deleted_key, None)

    assert_same_rows(read_stored_rows(store), expected.items())
    assert len(store.folders("t")) <= 3
    matched_df = store.read("t", matching=updates_df.select("id"))
    assert_same_rows(matched_df.collect(), updates_df.collect())


def test_compacting_appends_preserves_duplicates(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 2)
    for _ in range(5):
        with store.batch() as batch:
            batch.append("t", rows(store, (1, "a")))

    assert read_stored_rows(store) == [(1, "a")] * 5
    assert len(store.folders("t")) <= 2


def test_large_table_lookup_pushes_down_key_filters_to_every_scan(store, monkeypatch):
    monkeypatch.setattr(store_module, "MIN_PRUNED_BYTES", 0)
    for values in (
        [(key, "old") for key in (-(2**63), *range(1000), 2**63 - 1)],
        [(7, "new"), (8, "new")],
    ):
        with store.batch() as batch:
            batch.upsert("t", rows(store, *values), ["id"])

    def read_by_keys(*keys):
        return store.read(
            "t", matching=rows(store, *((key, None) for key in keys)).select("id")
        )

    assert_same_rows(
        read_by_keys(7, 900, None, 5000).collect(), [(7, "new"), (900, "old")]
    )
    plan = get_physical_plan(read_by_keys(7, 900))
    assert (
        plan.count("And(GreaterThanOrEqual(id,900),LessThanOrEqual(id,900))")
        == plan.count(") Scan parquet")
        >= 3
    )
    assert (
        len(read_by_keys(-(2**63), 2**63 - 1).collect()) == 2
        and read_by_keys().collect() == []
    )


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()

    assert unscoped_file.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert unscoped_file.exists() and not scoped_file.exists()
