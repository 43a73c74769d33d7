"""Shared fixtures: Spark session, sample data paths, DataFrame factory and Spark metrics."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame, SparkSession

from deckwash import build_session, workspace
from deckwash.operators import joins
from deckwash.workspace import create_local_table

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema, rows) -> DataFrame:
        return create_local_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(
    params=["kept in the plan", "stored and broadcast", "too large to broadcast"]
)
def any_table_size(request, monkeypatch) -> None:
    """Run a test once for each size-dependent strategy for joining a statistics table."""
    if request.param != "kept in the plan":
        monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 1)
    if request.param == "too large to broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def shuffled_bytes(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Disable auto-broadcast joins and yield a function returning total shuffle bytes written."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield get_shuffle_write_bytes
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def rows_read(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and counts the input records its tasks read."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = spark_context.statusStore().stageList(
            [], False, False, no_quantiles, []
        )
        return (stages_desc.apply(index) for index in range(stages_desc.size()))

    def count_input_records(action: Callable[[], object]) -> int:
        last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
        action()
        new_stages = takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages()
        )
        return sum(stage.inputRecords() for stage in new_stages)

    return count_input_records


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")
