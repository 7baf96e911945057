"""Tests that task count scales with table size so that task size stays bounded."""

import pytest

from basketry import session
from basketry.queries import all_queries
from basketry.sources.files import FileSystem

PARTITIONS = 13
QUERIES = [
    "category_hourly_performance",
    "item_deep_dive",
    "product_repurchase_interval",
    "related_items",
    "next_order_rules",
    "product_substitutes",
    "product_retention",
    "cart_position_audit",
    "approx_heavy_pairs",
    "basket_size_distribution",
]


@pytest.fixture
def own_session(spark):
    """Yield a session with isolated config and too few shuffle partitions for a large table."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    yield isolated_session
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_limit_task_size_only_tunes_large_tables_and_preserves_user_overrides(
    own_session,
):
    overridden_key, *other_keys = session.TASK_SIZE_SETTINGS
    own_session.conf.set(overridden_key, "77m")
    original_conf = own_session.conf.getAll
    session.limit_task_size(own_session, session.TABLE_BYTES_PER_PARTITION)
    assert own_session.conf.getAll == original_conf

    for num_partitions in (500, 40):
        session.limit_task_size(
            own_session, num_partitions * session.TABLE_BYTES_PER_PARTITION
        )
    assert session.get_initial_partitions(own_session) == 500
    assert own_session.conf.get(overridden_key) == "77m"
    assert [own_session.conf.get(key) for key in other_keys] == [
        session.TASK_SIZE_SETTINGS[key] for key in other_keys
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_task_count_scales_with_table_size(own_session, sample_dir, monkeypatch, name):
    monkeypatch.setattr(
        FileSystem, "size", lambda *_: PARTITIONS * session.TABLE_BYTES_PER_PARTITION
    )
    own_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    monkeypatch.setitem(
        session.TASK_SIZE_SETTINGS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "1b",
    )
    own_session.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    assert all_queries()[name](own_session, sample_dir).collect()

    tracker = own_session.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(name)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert PARTITIONS in {stage.numTasks for stage in stages}
