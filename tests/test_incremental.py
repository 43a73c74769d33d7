"""Tests for incrementally updated tables: MergeTable, PassengerRegister and FeatureTable."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import LongType, StringType, StructType

from deckwash import PASSENGER_RECIPE, GroupSize, Recipe, prepare
from deckwash.operators import joins
from deckwash.plans.feature_table import FeatureTable
from deckwash.plans.passengers import FEED_SCHEMA, PASSENGER_SCHEMA
from deckwash.plans.register import PassengerRegister
from deckwash.sources.incremental import AppendTable, MergeTable
from tests.helpers import NAN, assert_same_rows, make_message, passenger, values

COUNTS_SCHEMA = StructType().add("key", StringType()).add("n", LongType())


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_batch_replay_is_idempotent_across_snapshots(spark, table, out):
    totals = MergeTable(spark, out, COUNTS_SCHEMA, ["key"], add_up, compact_every=2)
    assert totals.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3):
        totals.merge(
            table(COUNTS_SCHEMA, [("all", 1), (f"only {batch_id}", 1)]), batch_id
        )
    assert dict(totals.read().collect()) == {"all": 4} | {
        f"only {n}": 1 for n in range(4)
    }
    assert dict(totals.read(before=2).collect())["all"] == 2
    assert totals.superseded_folders() == [
        f"{out}/snapshots/batch=0",
        f"{out}/changes/batch=1",
    ]
    with pytest.raises(ValueError, match="already past batch 0"):
        totals.merge(table(COUNTS_SCHEMA, []), 0)


def test_small_changes_are_compacted_and_superseded_folders_are_not_needed(
    spark, table, out
):
    def open_totals():
        return MergeTable(spark, out, COUNTS_SCHEMA, ["key"], add_up, compact_every=2)

    open_totals().start_from(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "1L AS n")
    )
    for batch_id in (1, 2, 2, 3, 4, 5):
        open_totals().merge(table(COUNTS_SCHEMA, [("all", 1)]), batch_id)
    assert (open_totals().snapshots.batch_ids(), open_totals().folds.batch_ids()) == (
        [0],
        [2, 4],
    )
    assert len(superseded := open_totals().superseded_folders()) == 3
    for folder in superseded:
        Path(folder, "_SUCCESS").unlink()
    assert open_totals().read().agg(count("*"), F.max("n")).first() == (20_001, 5)
    with pytest.raises(ValueError, match="lacks the batches"):
        open_totals().merge(table(COUNTS_SCHEMA, []), 7)


@pytest.mark.parametrize("wanted", [1, 12])
def test_key_lookup_scans_small_fraction_of_table(spark, table, out, wanted):
    num_rows = 400_000
    totals = MergeTable(spark, out, COUNTS_SCHEMA, ["key"], add_up)
    totals.start_from(
        spark.range(0, num_rows, numPartitions=2).selectExpr("string(id) key", "1L n")
    )
    keys = table(COUNTS_SCHEMA, [(str(30_001 * n), 1) for n in range(wanted)])
    totals.merge(keys)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        matched_df = totals.read_keys(keys)
        assert [row.n for row in matched_df.collect()] == [2] * wanted
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < num_rows / 8


def test_read_shuffles_only_changed_rows(spark, table, out, shuffled_bytes):
    totals = MergeTable(spark, out, COUNTS_SCHEMA, ["key"], add_up)
    totals.start_from(spark.range(50_000).selectExpr("string(id) AS key", "1L AS n"))
    totals.merge(table(COUNTS_SCHEMA, [("7", 1), ("new", 5)]))
    bytes_before = shuffled_bytes()
    assert sorted(values(totals.read(), "n")) == [1] * 49_999 + [2, 5]
    assert 0 < shuffled_bytes() - bytes_before < 10_000


def test_uncommitted_batch_is_ignored_until_rewritten(spark, table, out):
    log = AppendTable(spark, out, COUNTS_SCHEMA)
    log.append(table(COUNTS_SCHEMA, [("a", 0)]), 0)
    log.append(table(COUNTS_SCHEMA, [("cut off", 1)]), 1)
    Path(log.folder(1), "_SUCCESS").unlink()
    assert values(log.read()) == ["a"]
    log.append(table(COUNTS_SCHEMA, [("b", 1)]), 1)
    assert sorted(values(log.read())) == ["a", "b"]
    with pytest.raises(ValueError, match="already past batch 0"):
        log.append(table(COUNTS_SCHEMA, []), 0)


def test_register_handles_out_of_order_and_duplicate_messages(spark, table, out):
    newer = [
        make_message(11, passenger(1, cabin=None, age=NAN), day=5),
        make_message(13, passenger(3), day=2),
        make_message(14, passenger(None)),
        make_message(15, passenger(4, fare=0.0), day=None),
    ]
    older = [
        make_message(20, passenger(1), day=4),
        make_message(12, passenger(3, fare=1.0), day=2),
    ]
    initial_rows = [passenger(1, cabin="A1"), passenger(2), passenger(2), passenger(4)]
    register = PassengerRegister(spark, out)
    for batch in (newer, older, newer):
        register.start_from(table(PASSENGER_SCHEMA, initial_rows))
        register.merge(table(FEED_SCHEMA, batch))
    assert_same_rows(
        register.current().collect(),
        [
            (*passenger(1, cabin=None, age=None), 11),
            (*passenger(2), None),
            (*passenger(3), 13),
            (*passenger(4, fare=0.0), 15),
        ],
    )
    assert values(register.unidentified.read()) == [14]


def test_incremental_refresh_matches_full_rebuild(spark, table, out):
    current = {
        n: passenger(n, pclass=1, sex="male", name=None, age=30.0) for n in range(2, 8)
    }
    current[8] = passenger(8, pclass=1, sex="male", name=None, age=None)
    features = FeatureTable(spark, out, PASSENGER_SCHEMA, PASSENGER_RECIPE)
    features.build(table(PASSENGER_SCHEMA, current.values()))

    def refresh_and_verify(changes):
        rows = [
            passenger(n, pclass=1, sex="male", name=None, **c)
            for n, c in changes.items()
        ]
        current.update({row[0]: row for row in rows})
        changed = features.refresh(table(PASSENGER_SCHEMA, rows))
        rebuilt = prepare(
            table(PASSENGER_SCHEMA, current.values()), PASSENGER_RECIPE
        ).featured
        assert_same_rows(features.read().collect(), rebuilt.collect())
        return dict(changed.select("passenger_id", "change_kind").collect())

    # Passenger 6's nulled age is imputed to its old value, so it changes only when the median does.
    upserts = {
        2: {"age": 30.0, "ticket": "T2"},
        6: {"age": None},
        20: {"age": 30.0, "ticket": None},
    }
    refitted = dict.fromkeys([3, 4, 5], "refitted")
    assert refresh_and_verify(upserts) == {2: "corrected", 20: "inserted"} | refitted
    age_updates = {n: {"age": 60.0} for n in (3, 4, 5, 7)}
    assert refresh_and_verify(age_updates) == dict.fromkeys(
        age_updates, "corrected"
    ) | {6: "refitted", 8: "refitted"}


def test_refresh_shuffles_only_potentially_affected_rows(
    spark, table, out, shuffled_bytes, monkeypatch
):
    rows = table(
        PASSENGER_SCHEMA, [passenger(n, ticket=f"T{n // 50}") for n in range(5_000)]
    )
    features = FeatureTable(spark, out, PASSENGER_SCHEMA, PASSENGER_RECIPE)
    features.build(rows.withColumn("name", expr("sha2(string(passenger_id), 512)")))
    monkeypatch.setattr(joins, "is_small", lambda _: False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    bytes_before = shuffled_bytes()
    changed = features.refresh(table(PASSENGER_SCHEMA, [passenger(1, ticket="T1")]))
    assert sorted(values(changed)) == list(range(100))
    assert 0 < shuffled_bytes() - bytes_before < 200_000


def test_first_refresh_takes_at_most_four_scans_and_next_at_most_five(
    spark, table, out, rows_read
):
    num_rows = 5_000
    features = FeatureTable(spark, out, PASSENGER_SCHEMA, PASSENGER_RECIPE)
    features.build(table(PASSENGER_SCHEMA, map(passenger, range(num_rows))))
    corrections = table(
        PASSENGER_SCHEMA, [passenger(1, ticket="T7"), passenger(num_rows)]
    )
    assert num_rows <= rows_read(lambda: features.refresh(corrections)) < 4.5 * num_rows
    assert num_rows <= rows_read(lambda: features.refresh(corrections)) < 5.5 * num_rows


def test_refresh_handles_filter_false_positives_and_edge_cases(
    spark, table, out, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    monkeypatch.setattr(joins, "FILTER_BITS_PER_KEY", 1)
    schema = StructType.fromDDL("id bigint, team string, score double, note string")
    team_size = GroupSize("team", "members")
    recipe = Recipe(
        id_column="id", group_size=team_size, median_fills={"score": ()}, features=()
    )
    unchanged = [(n, f"team {n // 2}", 1.0, None) for n in range(100, 400)]
    unchanged += [(None, "b", 1.0, None), (9, "c", 1.0, "twice"), (9, "c", None, "")]
    replaced = [
        (1, "a", 1.0, ""),
        (2, None, 1.0, ""),
        (3, "c", None, None),
        (4, "", 1.0, ""),
    ]
    corrections = [
        (1, None, 1.0, ""),
        (2, "b", 1.0, ""),
        (3, "c", NAN, None),
        (4, "", 1.0, None),
    ]
    corrections += [(5, None, None, None)]
    features = FeatureTable(spark, out, schema, recipe)
    features.build(table(schema, unchanged + replaced))

    changed = features.refresh(table(schema, corrections)).select(
        "id", "members", "change_kind"
    )
    corrected = [(1, None, "corrected"), (2, 2, "corrected"), (4, 1, "corrected")]
    assert_same_rows(
        changed.collect(), [*corrected, (5, None, "inserted"), (None, 2, "refitted")]
    )
    rebuilt = prepare(table(schema, unchanged + corrections), recipe).featured
    assert_same_rows(features.read().collect(), rebuilt.collect())
    assert features.refresh(table(schema, [])).isEmpty()
