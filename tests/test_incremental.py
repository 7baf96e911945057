"""Tests that incremental and streaming jobs match a full rebuild regardless of input batching and order."""

import itertools
import os
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date

from basketry.dataset import open_dataset, open_text_tables
from basketry.operators.time_joins import join_latest_within
from basketry.plans import incremental, silver
from basketry.queries import all_queries, get_reference_sql, streams
from basketry.schemas import LOADED_AT
from basketry.session import create_local_df
from basketry.sources.scratch import OPEN_WRITERS_SETTING
from basketry.sources.store import MAX_SEGMENTS, Store
from basketry.sources.tables import TableFolder
from basketry.streaming import runner
from basketry.streaming.lines import stream_first_deliveries
from tests.awkward_data import day
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    group_values_by_key,
    get_physical_plan,
)


def apply_out_of_order_with_retries(store: Store, step, *inputs) -> Store:
    """Apply three batches split by hash, not load time. The second fails once after writing; the first is replayed."""

    def failing_step(*arguments):
        step(*arguments)
        raise OSError("connection lost")

    def apply_batch(batch_id: int, step_fn) -> None:
        batch_dfs = [
            df.filter(pmod(F.hash(*df.columns), lit(3)) == batch_id) for df in inputs
        ]
        incremental.apply_once(
            Store(store.spark, store.root), f"batch {batch_id}", step_fn, *batch_dfs
        )

    apply_batch(0, step)
    with pytest.raises(OSError, match="connection lost"):
        apply_batch(1, failing_step)
    for batch_id in (1, 0, 2):
        apply_batch(batch_id, step)
    return Store(store.spark, store.root)


def test_upsert_orders_matches_full_rebuild(spark, store, awkward_dir):
    headers = open_dataset(spark, awkward_dir).headers
    store = apply_out_of_order_with_retries(store, incremental.upsert_orders, headers)
    incremental.apply_once(
        store, "everything again", incremental.upsert_orders, headers
    )
    assert_matches_sql(
        store.read("orders"), awkward_dir, get_reference_sql("orders_upsert")
    )


def test_update_order_items_matches_full_rebuild(spark, store, awkward_dir):
    dataset = open_dataset(spark, awkward_dir)
    store = apply_out_of_order_with_retries(
        store, incremental.update_order_items, dataset.headers, dataset.lines
    )

    fact_df = store.read("fact_order_items").drop(LOADED_AT)
    assert_matches_sql(
        fact_df, awkward_dir, get_reference_sql("order_items_incremental")
    )
    assert (
        store.read("pending_lines").count()
        == dataset.lines.join(dataset.headers, "order_id", "left_anti").count()
    )


def test_pair_counts_handle_baskets_growing_past_width_limit(spark, store, awkward_dir):
    step = partial(incremental.update_pair_counts, width=5)
    store = apply_out_of_order_with_retries(
        store, step, open_dataset(spark, awkward_dir).lines
    )
    assert_matches_sql(
        incremental.read_market_basket(store),
        awkward_dir,
        get_reference_sql("fact_market_basket"),
    )


def test_upsert_products_is_idempotent(spark, store, awkward_dir):
    exports = open_text_tables(spark, awkward_dir)["products"]
    incremental.apply_once(store, "first", incremental.upsert_products, exports)
    initial_rows = store.read("products").collect()
    reasons = {row.reason for row in store.read("products_quarantine").collect()}
    incremental.apply_once(store, "second", incremental.upsert_products, exports)

    assert_same_rows(store.read("products").collect(), initial_rows)
    assert {row.change_type for row in store.read("product_changes").collect()} == {
        "unchanged"
    }
    assert {"missing product_id", "invalid aisle_id"} <= reasons


def test_new_rows_are_processed_exactly_once_as_input_grows(spark, store, awkward_dir):
    lines = open_dataset(spark, awkward_dir).lines
    batches = []
    early_df = lines.filter(col(LOADED_AT).cast("date") < day(20).date())
    for df in (early_df, early_df, lines, lines):
        incremental.process_new_rows(
            Store(spark, store.root),
            lambda store, batch, new_df: batches.append(new_df.collect()),
            df,
        )

    assert len(batches) == 6
    assert_same_rows(itertools.chain(*batches), lines.collect())


def test_single_scan_reads_all_batches_including_nulls_and_duplicates(
    spark, store, tmp_path, monkeypatch
):
    early_rows = [
        (1, 10, day(0)),
        (1, 10, day(0)),
        (None, 10, day(0)),
        (1, None, day(1)),
    ]
    late_rows = [(1, 10, day(8)), (None, None, day(9))]
    source_dir = str(tmp_path / "lines")
    schema = f"order_id bigint, product_id bigint, {LOADED_AT} timestamp_ntz"
    create_local_df(spark, early_rows + late_rows, schema).coalesce(1).write.parquet(
        source_dir
    )
    lines = spark.read.parquet(source_dir)
    batches = []
    reads_source = []
    original_write = DataFrameWriter.parquet
    original_max_writers = spark.conf.get(OPEN_WRITERS_SETTING)

    def spy_write(writer, path):
        reads_source.append(any(source_dir in name for name in writer._df.inputFiles()))
        original_write(writer, path)

    def step(store, batch, new_df, empty_df):
        batches.append(new_df.collect())
        assert empty_df.isEmpty() and new_df.dtypes == empty_df.dtypes == lines.dtypes

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    incremental.process_new_rows(store, step, lines, create_local_df(spark, [], schema))

    for rows, expected in zip(batches, [early_rows, [], late_rows], strict=True):
        assert_same_rows(rows, expected)
    # The source is scanned twice: once to count the rows per load, and once to read them.
    assert sum(reads_source) == 2
    assert spark.conf.get(OPEN_WRITERS_SETTING) == original_max_writers


@pytest.mark.parametrize(
    "name, statement",
    [
        ("orders_upsert", "orders_upsert"),
        ("order_items_incremental", "order_items_incremental"),
        ("market_basket_incremental", "fact_market_basket"),
        ("silver_incremental", "silver_incremental"),
    ],
)
def test_resumed_job_picks_up_backdated_loads_and_late_rows(
    spark, store, awkward_dir, tmp_path, name, statement
):
    """In the first run, the oldest loads are missing, headers lag behind lines, and every load is incomplete."""
    for source in Path(awkward_dir).glob("*.parquet"):
        table = pq.read_table(source)
        if "order" in source.stem:
            cutoff = day(30 if source.stem == "order_headers" else 99)
            table = table.slice(len(table) // 5).filter(
                (pc.field(LOADED_AT) > day(1)) & (pc.field(LOADED_AT) < cutoff)
            )
        pq.write_table(table, tmp_path / source.name)
    query = all_queries()[name]
    query(spark, str(tmp_path), store.root)
    query(spark, awkward_dir, store.root)
    batches = Store(spark, store.root).batches()

    assert_matches_sql(
        query(spark, awkward_dir, store.root), awkward_dir, get_reference_sql(statement)
    )
    assert Store(spark, store.root).batches() == batches


def test_silver_processes_backdated_load_without_rewriting_existing_data(
    spark, store, awkward_dir
):
    bronze = open_text_tables(spark, awkward_dir)
    is_on_time = to_date(LOADED_AT) > day(0).date()
    silver.update_silver(
        {name: df.filter(is_on_time) for name, df in bronze.items()}, store
    )
    (initial_segment,) = store.folders("order_products")
    silver.update_silver(bronze, store)

    assert store.folders("order_products")[0] == initial_segment
    assert_matches_sql(
        silver.summarise_loads(store),
        awkward_dir,
        get_reference_sql("silver_incremental"),
    )


def test_pair_deltas_are_appended_then_compacted_when_larger_than_base(spark, store):
    segment_counts = []
    for batch_id in range(5):
        lines = [
            (3 * batch_id + order, product) for order in range(3) for product in (1, 2)
        ]
        batch_df = create_local_df(spark, lines, "order_id bigint, product_id bigint")
        incremental.apply_once(
            store, str(batch_id), incremental.update_pair_counts, batch_df
        )
        segment_counts.append(len(store.folders("pair_counts")))

    assert segment_counts[:2] == [1, 2] and 1 in segment_counts[2:]
    assert_same_rows(
        incremental.read_market_basket(store).collect(), [(1, 2, 15), (2, 1, 15)]
    )


def test_single_batch_materializes_one_row_per_basket_and_skips_reaggregation(
    spark, store, monkeypatch
):
    lines = create_local_df(
        spark,
        itertools.product(range(12), range(5)),
        "order_id bigint, product_id bigint",
    )
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writes.append((path, writer._df))
        or original_write(writer, path),
    )
    with store.batch() as batch:
        incremental.update_pair_counts(store, batch, lines)
    pairs = incremental.read_market_basket(store)

    assert [df.count() for path, df in writes if not path.startswith(store.root)] == [
        12
    ]
    assert "Exchange" not in get_physical_plan(pairs)
    assert_same_rows(
        pairs.collect(), [(*pair, 12) for pair in itertools.permutations(range(5), 2)]
    )


def test_pair_deltas_are_still_aggregated_after_store_compaction(spark, store):
    for _ in range(MAX_SEGMENTS + 1):
        with store.batch() as batch:
            batch.append(
                "pair_counts",
                create_local_df(
                    spark, [(1, 2, 1)], "a bigint, b bigint, shared bigint"
                ),
            )

    assert len(store.folders("pair_counts")) == 1
    expected = [(1, 2, MAX_SEGMENTS + 1), (2, 1, MAX_SEGMENTS + 1)]
    assert_same_rows(incremental.read_market_basket(store).collect(), expected)


def test_pair_counts_are_correct_after_each_batch_with_null_duplicate_and_late_lines(
    spark, store
):
    """Baskets grow up to and beyond the width limit of three. Some exceed it in their first batch."""
    step, all_lines = partial(incremental.update_pair_counts, width=3), []
    batches = [
        (0, []),
        (11, [1, 1, None]),
        (12, [1, 2]),
        (12, [2]),
        (13, [3]),
        (6, [3, 4]),
        (20, [1, 4, 5, 6]),
    ]
    for batch_id, (num_orders, products) in enumerate(batches):
        lines = list(itertools.product([None, *range(num_orders)], products))
        incremental.apply_once(
            store,
            str(batch_id),
            step,
            create_local_df(spark, lines, "order_id long, product_id long"),
        )
        all_lines += lines
        counts = Counter(
            pair
            for basket in group_values_by_key(all_lines).values()
            for pair in itertools.permutations(basket, 2)
        )

        expected = [(*pair, count) for pair, count in counts.items() if count > 10]
        assert_same_rows(incremental.read_market_basket(store).collect(), expected)
        assert_same_rows(
            store.read("basket_members").collect(),
            {line for line in all_lines if None not in line},
        )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_silver_lines,
        streams.stream_line_dedup,
        streams.stream_order_items,
        streams.stream_department_weeks,
        streams.stream_order_trend,
        streams.stream_user_profiles,
    ],
)
def test_stream_handles_late_files_and_replayed_batch(
    spark, store, awkward_dir, tmp_path, monkeypatch, query
):
    incremental_tables = (
        "order_headers",
        "order_products",
        "bronze_order_products_prior",
        "bronze_order_products_train",
    )
    for run_index in range(3):
        for source in Path(awkward_dir).glob("*.parquet"):
            table = pq.read_table(source)
            table_dir = tmp_path / source.name
            table_dir.mkdir(exist_ok=True)
            if source.stem in incremental_tables:
                pq.write_table(
                    table.take(list(range(run_index, len(table), 3))),
                    table_dir / f"{run_index}.parquet",
                )
                backdate(
                    table_dir / f"{run_index}.parquet", timedelta(days=30 * run_index)
                )
            elif run_index == 0:
                pq.write_table(table, table_dir / "all.parquet")
        if run_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="connection lost"
            ):
                patch.setattr(runner, "apply_once", publish_then_fail)
                query(spark, str(tmp_path), store.root)
        result = query(spark, str(tmp_path), store.root)

    assert_matches_sql(result, awkward_dir, get_reference_sql(query.__name__))


def test_stream_deduplication_does_not_use_state_store(spark, store, awkward_dir):
    lines = TableFolder(spark, awkward_dir, streaming=True).typed_table(
        "order_products"
    )
    stream = stream_first_deliveries(lines, store)
    stream.awaitTermination()

    assert stream.recentProgress and not any(
        progress.stateOperators for progress in stream.recentProgress
    )
    assert_matches_sql(
        store.read("first_deliveries"),
        awkward_dir,
        get_reference_sql("stream_line_dedup"),
    )


def backdate(path: Path, offset: timedelta) -> None:
    mtime = path.stat().st_mtime - offset.total_seconds()
    os.utime(path, (mtime, mtime))


def publish_then_fail(*arguments) -> None:
    """Fail after the store commits the batch but before Spark checkpoints it, so Spark replays the batch."""
    incremental.apply_once(*arguments)
    raise OSError("connection lost")


def test_join_latest_within_matches_brute_force(spark):
    tolerance = timedelta(days=3)
    microsecond = timedelta(microseconds=1)
    events = [(1, day(offset), offset) for offset in (-30_000, 0, 1, 9, 30, 30)] + [
        (2, day(5), 5)
    ]
    times = [
        day(offset) + delta * microsecond
        for offset in (-30_003, *range(-4, 35))
        for delta in (-1, 0, 1)
    ]
    rows = [(key, time) for key in (1, 1, 3, None) for time in times]

    def find_latest_match(key, time):
        matches = [
            event[1:]
            for event in events
            if event[0] == key and abs(event[1] - time) <= tolerance
        ]
        return max(matches, default=(None, None))

    left_df = create_local_df(spark, rows, "key int, time timestamp_ntz")
    right_df = create_local_df(
        spark, events, "key int, event_time timestamp_ntz, value int"
    )
    joined_df = join_latest_within(
        left_df, right_df, "key", "time", "event_time", tolerance
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *find_latest_match(*row)) for row in rows]
    )
