"""Tests for recipe stages, saved rules, the train/test split and per-source runs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, stddev_pop

from deckwash import (
    PASSENGER_RECIPE,
    Duplicates,
    FittedRules,
    Recipe,
    prepare,
    prepare_each,
)
from deckwash.operators.checks import enforce, run_checks
from deckwash.operators.reshape import union_with_labels
from deckwash.plans import stages
from deckwash.plans.passengers import PASSENGER_SCHEMA
from deckwash.plans.quarantine import clean_and_quarantine
from deckwash.plans.rules import read_fitted_values
from tests.helpers import NAN, assert_same_rows, passenger, values

TYPICAL_RECORDS = [passenger(n) for n in range(1, 41)]
EDGE_CASE_RECORDS = [
    *[passenger(41, age=None, embarked=None)] * 2,
    passenger(41, age=NAN, embarked=None),
    passenger(42, fare=5_000.0, cabin="P1", ticket="T0"),
    passenger(43, age=None, sex=None, name=None),
    passenger(44, age=999.0, ticket=None),
    passenger(-45, sex="fe|male", fare=NAN),
]


@pytest.fixture(scope="module")
def raw(table):
    return table(PASSENGER_SCHEMA, TYPICAL_RECORDS + EDGE_CASE_RECORDS)


@pytest.fixture(scope="module")
def prepared(raw):
    return prepare(raw, PASSENGER_RECIPE)


def test_every_record_is_either_kept_or_removed(prepared):
    removed = dict(
        prepared.screening.removed.select("passenger_id", "outlier_reason").collect()
    )
    assert removed == {42: "fare", 44: "age"}
    assert sorted([*values(prepared.cleaned), *removed]) == [-45, *range(1, 45)]


def test_outliers_count_toward_group_sizes_but_not_encoder_levels(prepared):
    assert values(prepared.cleaned.filter("passenger_id = 1"), "ticket_group_size") == [
        2
    ]
    assert prepared.encoder.levels["deck"] == ["C", "Unknown"]


def test_scaled_columns_have_zero_mean_and_unit_stddev(prepared):
    scaled = PASSENGER_RECIPE.scaled
    stats = prepared.model_table.agg(
        *map(avg, scaled), *map(stddev_pop, scaled)
    ).first()
    assert list(stats) == pytest.approx([0] * len(scaled) + [1] * len(scaled), abs=1e-9)


def test_individual_stages_match_pipeline_without_writing(raw, prepared, monkeypatch):
    expected = prepared.model_table.collect()
    monkeypatch.setattr(
        type(raw), "write", property(lambda _: pytest.fail("a stage wrote"))
    )
    features_df, _ = stages.build_features(raw, PASSENGER_RECIPE)
    inliers_df = stages.screen_outliers(features_df, PASSENGER_RECIPE).kept
    cleaned_df = stages.select_features(inliers_df, PASSENGER_RECIPE)
    model_table, _ = stages.encode_and_standardize(cleaned_df, PASSENGER_RECIPE)
    assert_same_rows(model_table.collect(), expected)


def test_optimizations_and_repartitioning_do_not_change_results(raw, prepared):
    recipe = replace(PASSENGER_RECIPE, duplicates=Duplicates.SAME_ID, tally_fills=False)
    optimized = prepare(raw.repartition(7), recipe, recipe.cleaned_columns)
    assert_same_rows(optimized.model_table.collect(), prepared.model_table.collect())


def test_saved_rules_reproduce_the_model_table(spark, raw, prepared, out):
    prepared.rules.save(spark, out)
    transformed_df = FittedRules.load(spark, out, PASSENGER_RECIPE).apply(raw)
    assert sorted(values(transformed_df.filter("is_outlier"))) == [42, 44]
    inliers_df = transformed_df.filter("NOT is_outlier").drop("is_outlier")
    assert_same_rows(inliers_df.collect(), prepared.model_table.collect())


def test_load_rejects_missing_rules_and_mismatched_recipe(spark, prepared, out):
    with pytest.raises(FileNotFoundError):
        FittedRules.load(spark, out, PASSENGER_RECIPE)
    prepared.rules.save(spark, out)
    with pytest.raises(ValueError, match="another recipe"):
        FittedRules.load(spark, out, replace(PASSENGER_RECIPE, scaled=("age",)))


def test_all_null_columns_save_no_statistics_and_transform_to_null(
    spark, table, raw, out
):
    rows = [passenger(n, age=None, embarked=None) for n in range(5)]
    prepare(table(PASSENGER_SCHEMA, rows), PASSENGER_RECIPE).rules.save(spark, out)
    assert not {"age", "embarked"} & set(
        values(read_fitted_values(spark, out), "feature")
    )
    transformed_df = FittedRules.load(spark, out, PASSENGER_RECIPE).apply(
        raw.drop("survived")
    )
    assert set(values(transformed_df, "age")) == {None}


def test_custom_recipe_supports_special_column_names_and_other_types(spark, table, out):
    rows = [
        ("a", 1, True),
        ("b", 2, True),
        ("c", None, None),
        ("d", 4, False),
        ("e", 3, True),
    ]
    raw = table("id string, n int, flag boolean", rows).toDF(
        "the id", "a.count", "is `set`"
    )
    recipe = Recipe(
        id_column="the id",
        median_fills={"a.count": ()},
        mode_fills=("is `set`",),
        screened=("a.count",),
        features=("a.count", "is `set`"),
        categories=("is `set`",),
        scaled=("a.count",),
    )
    prepare(raw, recipe).rules.save(spark, out)
    transformed_df = FittedRules.load(spark, out, recipe).apply(raw).drop("is_outlier")
    z_scores = {"a": -1.5, "b": -0.5, "c": 0.0, "d": 1.5, "e": 0.5}
    expected = [
        (name, z, [1, 0] if name == "d" else [0, 1]) for name, z in z_scores.items()
    ]
    assert_same_rows(transformed_df.collect(), expected)


def test_sources_are_processed_independently(table, raw, prepared, any_table_size):
    expected = prepared.cleaned.collect()
    sources = {
        "odd": raw,
        "tidy": table(PASSENGER_SCHEMA, TYPICAL_RECORDS[:10]),
        "ageless": table(PASSENGER_SCHEMA, [passenger(1, age=None, embarked=None)]),
        "two versions": table(
            PASSENGER_SCHEMA, [passenger(1), passenger(1, fare=12.0)]
        ),
    }
    run = prepare_each(union_with_labels(sources, "source"), PASSENGER_RECIPE, "source")
    assert_same_rows(
        run.cleaned.filter("source = 'odd'").drop("source").collect(), expected
    )
    summary = run.summary().select(
        "source", "duplicate_rows_found", "final_columns", "run_valid"
    )
    assert_same_rows(
        summary.collect(),
        [
            ("odd", 2, 23, False),
            ("tidy", 0, 21, True),
            ("ageless", 0, 15, False),
            ("two versions", 0, 16, False),
        ],
    )


def test_invalid_records_are_quarantined_and_the_rest_pass_checks(table):
    invalid = [passenger(1, fare=12.0), passenger(None), passenger(50, fare=None)]
    valid = [passenger(2), passenger(3, fare=5_000.0), passenger(51, sex=None)]
    rows = [(*row, line) for line, row in enumerate(TYPICAL_RECORDS + invalid + valid)]
    schema = f"{PASSENGER_SCHEMA.toDDL()}, line bigint"
    result = clean_and_quarantine(table(schema, rows), PASSENGER_RECIPE, trace="line")
    assert_same_rows(
        result.failing.select("first_line", "missing_columns", "repeated_id").collect(),
        [
            (0, [], True),
            (40, [], True),
            (41, ["passenger_id"], False),
            (42, ["fare", "fare_per_person"], False),
        ],
    )
    model_table, _ = stages.encode_and_standardize(result.passing, PASSENGER_RECIPE)
    enforce(run_checks(model_table, "passenger_id"))


@pytest.mark.parametrize(
    "roles",
    [{"scaled": ("other",)}, {"scaled": ("x",), "categories": ("x",)}, {"target": "x"}],
)
def test_recipe_rejects_inconsistent_column_roles(roles):
    with pytest.raises(ValueError):
        Recipe(id_column="id", features=("x",), **roles)
