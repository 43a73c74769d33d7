"""Tests for encoding high-cardinality categorical columns with over 10,000 levels in total."""

import pyarrow.parquet as pq
import pytest

from deckwash.plans.passengers import PASSENGER_SCHEMA
from deckwash.queries import encoding
from tests.helpers import passenger

NUM_ROWS = 2_525
CATEGORIES = ("pclass", "sex", "embarked", "deck")


def make_unique_levels(n):
    """Return synthetic category levels that are unique to passenger n and sort in order of n."""
    return 10_000 + n, f"s{n:04}", f"p{n:04}", chr(0x4E00 + n)


@pytest.fixture(scope="module")
def data_dir(table, tmp_path_factory):
    folder = tmp_path_factory.mktemp("levels")
    columns = ("pclass", "sex", "embarked", "cabin")
    records = [
        passenger(n, **dict(zip(columns, make_unique_levels(n))))
        for n in range(NUM_ROWS)
    ]
    for name in ("passengers", "new_passengers"):
        pq.write_table(
            table(PASSENGER_SCHEMA, records).toArrow(), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_one_column_per_level(path):
    for n in (0, NUM_ROWS - 1):
        names = [
            f"{name}_{level}" for name, level in zip(CATEGORIES, make_unique_levels(n))
        ]
        ids, *indicators = (
            pq.read_table(path, columns=["passenger_id", *names]).to_pandas().T.values
        )
        assert [ids[indicator == 1].tolist() for indicator in indicators] == [
            [n]
        ] * len(names)


def test_one_hot_encode_assigns_index_to_every_level(spark, data_dir, out):
    rows = encoding.one_hot_encode(spark, data_dir, out).collect()
    assert len(rows) == NUM_ROWS and {row.indicator_count for row in rows} == {
        4 * NUM_ROWS
    }
    for n, _, names, positions in rows:
        assert names == [
            f"{name}_{level}" for name, level in zip(CATEGORIES, make_unique_levels(n))
        ]
        assert positions == [
            n + 1 + category_index * NUM_ROWS for category_index in range(4)
        ]
    assert_one_column_per_level(f"{out}/encoded")


def test_model_table_includes_every_level(spark, data_dir, out):
    model_table = encoding.encode_and_standardize(spark, data_dir, out)
    for row in model_table.where("passenger_id % 500 = 1").collect():
        n, title_offset = row.passenger_id, 3 * NUM_ROWS
        active_indices = [
            index for index, indicator in enumerate(row.indicators) if indicator
        ]
        assert active_indices == [
            n,
            NUM_ROWS + n,
            2 * NUM_ROWS + n,
            title_offset,
            title_offset + 2 + n,
        ]
    assert_one_column_per_level(f"{out}/model")
