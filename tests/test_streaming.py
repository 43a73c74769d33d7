"""Test streaming jobs against reference SQL with out-of-order input and pre-checkpoint failures."""

import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deckwash.plans.passengers import FEED_SCHEMA, PASSENGER_SCHEMA
from deckwash.queries import streams, streams_sql
from deckwash.sources import incremental
from deckwash.streaming.features import FeatureUpdates
from deckwash.streaming.ingest import CsvIngest, DistinctRecords, RegisterUpdates
from deckwash.streaming.job import read_file_stream
from deckwash.streaming.routing import CleanAndRoute
from deckwash.streaming.statistics import (
    DailyMissing,
    RunningGroupSizes,
    RunningScalers,
)
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    make_message,
    passenger,
)

JOBS = [
    (streams.stream_drop_duplicates, DistinctRecords, streams_sql.DISTINCT_RECORDS_SQL),
    (streams.stream_daily_missing, DailyMissing, streams_sql.DAILY_MISSING_SQL),
    (streams.stream_clean_and_route, CleanAndRoute, streams_sql.ROUTED_MESSAGES_SQL),
    (
        streams.stream_ticket_groups,
        RunningGroupSizes,
        streams_sql.TICKET_GROUP_SIZES_SQL,
    ),
    (streams.stream_scaler_parameters, RunningScalers, streams_sql.MESSAGE_SCALERS_SQL),
    (streams.stream_upsert_latest, RegisterUpdates, streams_sql.LATEST_RECORDS_SQL),
    (streams.stream_refresh_features, FeatureUpdates, streams_sql.CURRENT_FEATURES_SQL),
]


def fail_before_checkpoint(job_class, run):
    """Fail after a batch is written but before it is checkpointed, so the next run replays it."""
    original_store = job_class.store

    def store_and_fail(job, batch_df, batch_id):
        original_store(job, batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job_class, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run()


@pytest.mark.parametrize(
    ("query", "job_class", "sql"), JOBS, ids=[j[1].__name__ for j in JOBS]
)
def test_results_are_independent_of_order_batching_and_restarts(
    spark, small_data, tmp_path, out, query, job_class, sql
):
    landing_dir = tmp_path / "passenger_feed.parquet"
    landing_dir.mkdir()
    (tmp_path / "passengers.parquet").symlink_to(
        Path(small_data, "passengers.parquet").resolve()
    )
    feed = pq.read_table(f"{small_data}/passenger_feed.parquet")
    first, second, third = np.array_split(
        np.random.default_rng(1).permutation(len(feed)), 3
    )

    def run():
        return query(spark, str(tmp_path), out)

    pq.write_table(feed.take(first), landing_dir / "first.parquet")
    run()
    pq.write_table(
        feed.take(np.append(second, first[:50])), landing_dir / "second.parquet"
    )
    fail_before_checkpoint(job_class, run)
    pq.write_table(
        feed.take(np.append(third, second[:50])), landing_dir / "third.parquet"
    )
    assert_same_table(
        run().toArrow(), connect_duckdb(small_data).sql(sql).to_arrow_table()
    )


def test_finding_updates_avoids_full_scan_of_initial_table(
    table, out, rows_read, monkeypatch
):
    size, updates = 5_000, []
    batch_df = table(
        FEED_SCHEMA,
        [make_message(1, passenger(7)), make_message(2, passenger(size), day=None)],
    )
    job = FeatureUpdates(
        batch_df, out, table(PASSENGER_SCHEMA, map(passenger, range(size)))
    )
    monkeypatch.setattr(incremental, "MAX_PUSHED_KEYS", 0)
    monkeypatch.setattr(
        job.features, "refresh", lambda df: updates.extend(df.collect())
    )
    assert 0 < rows_read(lambda: job.store(batch_df, 0)) < size / 10
    assert sorted(row.passenger_id for row in updates) == [7, size]


def test_upsert_preserves_precedence_with_null_versions_or_ids(table, out):
    first_batch = [
        make_message(10, passenger(1), day=None),
        make_message(None, passenger(2), day=3),
    ] * 2
    first_batch += [make_message(11, passenger(None))]
    second_batch = [
        make_message(9, passenger(1), day=None),
        make_message(12, passenger(2), day=2),
    ]
    second_batch += [
        make_message(None, passenger(n, fare=0.0), day=None) for n in (3, 4)
    ]
    initial_df = table(PASSENGER_SCHEMA, map(passenger, (1, 2, 3, 3)))
    job = FeatureUpdates(table(FEED_SCHEMA, []), out, initial_df)
    for batch_id, batch in enumerate([first_batch, second_batch]):
        job.store(table(FEED_SCHEMA, batch), batch_id)
    assert_same_rows(
        job.features.read().select("passenger_id", "fare", "feed_id").collect(),
        [(1, 11.0, 10), (2, 12.0, None), (3, 13.0, None), (4, 0.0, None)],
    )
    assert [row.feed_id for row in job.unidentified.read().collect()] == [11]


def test_deduplication_state_stores_only_digests_and_defaults_to_rocksdb(
    spark, small_data, out
):
    session = spark.newSession()
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    records_df = streams.stream_drop_duplicates(session, small_data, out)
    assert "RocksDB" in Path(out, "checkpoint", "offsets", "0").read_text()
    state_df = session.read.format("statestore").load(f"{out}/checkpoint")
    assert [dtype for _, dtype in state_df.select("key.*", "value.*").dtypes] == [
        "binary",
        "void",
    ]
    assert state_df.count() == records_df.count()


def test_running_stream_updates_sizes_when_members_change_groups(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    schema = "member bigint, team string, version bigint"
    stream = read_file_stream(spark, str(landing_dir), "csv", schema, files_per_batch=1)
    job = RunningGroupSizes(stream, out, "member", "team", ["version"])
    job.sizes.compact_every = job.members.compact_every = 2
    batches = {
        "1,a,5\n2,a,5\n3,b,5\n,b,5": {"a": 2, "b": 1},
        "3,a,6\n1,b,4": {"a": 3},
        "2,,6\n4,b,": {"a": 2, "b": 1},
        "2,a,5\n4,c,1": {"a": 2, "c": 1},
    }
    query = job.start(interval="100 milliseconds")
    try:
        for batch_id, (csv_text, expected_sizes) in enumerate(batches.items()):
            (tmp_path / "incoming").write_text(csv_text)
            (tmp_path / "incoming").rename(landing_dir / f"{batch_id}.csv")
            deadline = time.monotonic() + 120
            while (
                job.members.next_batch_id() <= batch_id and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            query.processAllAvailable()
            assert dict(job.sizes.read().collect()) == expected_sizes
    finally:
        query.stop()


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run():
        return streams.build_ingestion_report(
            *streams.ingest_passenger_files(spark, str(landing_dir), out)
        )

    assert run().isEmpty()
    # Synthetic CSV exports with deliberately malformed lines.
    (landing_dir / "a.csv").write_text(
        "header\n1,0,3,A,male,30,0,0,T,8.5,C1,S\n\n2\nx\n"
    )
    fail_before_checkpoint(CsvIngest, run)
    (landing_dir / "b.csv").write_text('header\n"\n')
    (landing_dir / "only header.csv").write_text("header\n")
    actual = [(Path(name).name, *counts) for name, *counts in run().collect()]
    assert_same_rows(actual, [("a.csv", 2, 1, 11, 8.5), ("b.csv", 0, 1, 0, None)])
    quarantine_df = spark.read.parquet(f"{out}/quarantine").select("line_no", "reason")
    assert_same_rows(quarantine_df.collect(), [(5, "bad_number"), (2, "bad_quoting")])
