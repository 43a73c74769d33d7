"""Tests for scratch tables, pinned tables, shuffle partition sizing and concurrent jobs."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from deckwash import workspace
from deckwash.concurrency import map_concurrently, run_concurrently
from deckwash.operators import joins
from deckwash.queries import corrections, whole_job
from deckwash.session import (
    SHUFFLE_PARTITIONS_KEY,
    configure_shuffle_partitions,
    increase_shuffle_partitions,
)
from deckwash.sources.files import read_table
from tests.helpers import physical_plan, values


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session(master, {}))


def test_shared_folder_has_default_in_local_mode():
    assert "deckwash-" in workspace.shared_folder(make_fake_session("local[2]", {}))


def test_staged_table_is_read_from_shared_folder(spark):
    staged_df = workspace.stage(spark.range(10))
    assert sorted(values(staged_df)) == list(range(10))
    assert all(
        workspace.shared_folder(spark).split(":")[-1] in f
        for f in staged_df.inputFiles()
    )


@pytest.mark.parametrize("limit", ["MAX_PINNED_ROWS", "MAX_PINNED_BYTES"])
def test_pin_collects_only_small_tables_and_does_not_truncate(
    spark, monkeypatch, limit
):
    assert workspace.is_small(workspace.pin(spark.range(100)).filter("id > 5"))
    monkeypatch.setattr(workspace, limit, 50)
    pinned_df = workspace.pin(spark.range(100))
    assert not workspace.is_small(pinned_df)
    assert pinned_df.count() == 100


def test_pin_checks_size_before_collecting(spark, monkeypatch):
    long_keys_df = spark.range(20).selectExpr("repeat(string(id), 1000000) AS key")
    collected_tables = []
    original_to_arrow = type(long_keys_df).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(long_keys_df), "toArrow", to_arrow_spy)
    pinned_df = workspace.pin(long_keys_df)
    assert not workspace.is_small(pinned_df) and pinned_df.count() == 20
    assert sum(table.nbytes for table in collected_tables) < 1_000


def test_exploded_local_table_is_not_broadcast_or_coalesced(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000_000)
    local_df = table("n bigint", range(1_000))
    exploded_df = local_df.selectExpr(
        "explode(sequence(n * 100, n * 100 + 99)) AS id", "n"
    )
    assert workspace.is_small(local_df) and not workspace.is_small(exploded_df)
    assert "Coalesce" not in physical_plan(workspace.coalesce_if_small(exploded_df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "Broadcast" not in physical_plan(
            joins.join_lookup(spark.range(9), exploded_df, ["id"])
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def new_scratch(tmp_path, monkeypatch):
    """Use an isolated shared folder and return a function that lists its scratch tables."""
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return lambda: list(tmp_path.glob("deckwash-scratch-*"))


def test_tidy_keeps_only_scratch_tables_referenced_by_result(spark, new_scratch):
    @workspace.tidy
    def job():
        first_df, _ = map_concurrently(
            spark, workspace.stage, [spark.range(3), spark.range(4)]
        )
        return first_df.filter("id > 0")

    assert sorted(values(job())) == [1, 2] and len(new_scratch()) == 1
    workspace.tidy(lambda: job().count())()
    assert len(new_scratch()) == 1


def test_failed_write_leaves_no_scratch_table(spark, new_scratch):
    with pytest.raises(PySparkException):
        workspace.stage(spark.range(1).selectExpr("string(raise_error(string(id)))"))
    assert not new_scratch()


def test_release_does_not_delete_non_scratch_tables(spark, out):
    spark.range(3).write.parquet(out)
    workspace.release_scratch_tables(spark.read.parquet(out))
    assert spark.read.parquet(out).count() == 3


@pytest.mark.parametrize(
    ("query", "needed"),
    [(whole_job.preprocess_each_file, 0), (corrections.refresh_after_upsert, 1)],
)
def test_jobs_release_their_scratch_tables(
    spark, small_data, new_scratch, query, needed
):
    assert query(spark, small_data).count() > 0 and len(new_scratch()) == needed


def test_shuffle_partitions_scale_with_input_size_unless_already_set(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    configure_shuffle_partitions(session, 1024**4)
    configure_shuffle_partitions(session, 0)
    assert session.conf.get(conf_key) == "8192"


def test_shuffle_partitions_only_increase_and_respect_user_setting(spark):
    session, partition_counts = spark.newSession(), []
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    for gigabytes in (1, 100, 1024, 100, 100 * 1024):
        increase_shuffle_partitions(session, gigabytes * 1024**3)
        partition_counts.append(int(session.conf.get(SHUFFLE_PARTITIONS_KEY)))
    assert partition_counts == [200, 800, 8192, 8192, 100_000]
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "7")
    increase_shuffle_partitions(session, 1024**4)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "7"


def test_reading_large_table_increases_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("deckwash.session.INPUT_BYTES_PER_SHUFFLE_PARTITION", 10)
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    session.range(2000).write.parquet(f"{tmp_path}/numbers.parquet")
    assert read_table(session, str(tmp_path), "numbers").count() == 2000
    size_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("numbers.parquet/part-*")
    )
    assert int(session.conf.get(SHUFFLE_PARTITIONS_KEY)) == size_bytes // 10 > 200


def test_concurrent_jobs_preserve_result_order_and_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = map_concurrently(
            spark, lambda x: (x, sc.getLocalProperty("spark.jobGroup.id")), "ab"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [("a", "nightly"), ("b", "nightly")]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
