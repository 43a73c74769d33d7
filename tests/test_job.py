"""End-to-end tests for the preprocessing job and CLI, using synthetic passenger data."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from deckwash import (
    PASSENGER_RECIPE,
    PreprocessingJob,
    Recipe,
    ValidationError,
    workspace,
)
from deckwash.cli import main
from deckwash.plans import reports, stages
from deckwash.plans.job import CSV_OUTPUTS
from deckwash.plans.passengers import PASSENGER_COLUMNS, PASSENGER_SCHEMA
from deckwash.plans.run_status import is_complete
from tests.helpers import NAN, assert_same_rows, passenger, read_csv_rows, values

RECORDS = [
    *map(passenger, range(1, 31)),
    passenger(1),
    passenger(31, age=None, fare=900.0),
]


def read_summary(output_dir):
    (part,) = Path(output_dir, "summary").glob("*.json")
    return json.loads(part.read_text())


def write_export(path, records):
    with path.open("w", newline="") as handle:
        csv.writer(handle).writerows([PASSENGER_COLUMNS, *records])
    return str(path)


@pytest.fixture(scope="module")
def unbroken(table, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("unbroken"))
    PreprocessingJob(
        table(PASSENGER_SCHEMA, RECORDS), PASSENGER_RECIPE, output_dir
    ).run().enforce()
    return output_dir


def test_summary_accounts_for_every_row(unbroken):
    summary = read_summary(unbroken)
    count_keys = [
        "input_rows",
        "duplicate_rows_found",
        "extreme_outlier_rows_removed",
        "final_rows",
    ]
    assert [summary[name] for name in count_keys] == [32, 1, 1, 30]
    assert summary["missing_values_before"]["age"] == 1
    assert summary["selected_outlier_bounds"]["fare"] == {"lower": -2.5, "upper": 32.5}
    assert summary["imputation_details"]["embarked_imputation"] == "Mode (S)"
    assert summary["output_feature_columns"] == read_csv_rows(f"{unbroken}/model")[0]


@pytest.mark.parametrize("stop_at", ["quality_before", "cleaned"])
def test_resumed_run_matches_uninterrupted_run(
    spark, table, unbroken, out, monkeypatch, stop_at
):
    raw = table(PASSENGER_SCHEMA, RECORDS)
    initial_writes = []
    resumed_writes = []

    def interrupt(name):
        initial_writes.append(name)
        if name == stop_at:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        PreprocessingJob(
            raw, PASSENGER_RECIPE, out, run_id="a", on_written=interrupt
        ).run()
    assert not is_complete(spark, out)

    if stop_at == "cleaned":
        for module, func_name in [(stages, "fit_fills"), (reports, "fit_levels")]:
            monkeypatch.setattr(
                module, func_name, lambda *_: pytest.fail("saved rules were refitted")
            )
    PreprocessingJob(
        raw, PASSENGER_RECIPE, out, run_id="a", on_written=resumed_writes.append
    ).run()
    assert is_complete(spark, out)
    assert "summary" in resumed_writes and not set(initial_writes) & set(resumed_writes)
    assert read_summary(out) == read_summary(unbroken)
    for name in CSV_OUTPUTS:
        assert_same_rows(
            read_csv_rows(f"{out}/{name}"), read_csv_rows(f"{unbroken}/{name}")
        )


def test_new_run_overwrites_outputs_and_reports_validation_failure(spark, table, out):
    recipe = Recipe(id_column="id", features=("x",), scaled=("x",))
    schema = "id bigint, x double"
    assert (
        PreprocessingJob(table(schema, [(1, 1.0), (2, 3.0)]), recipe, out).run().valid
    )
    Path(out, "model", "part-left-by-a-crash.csv").write_text("id,x\n9,9\n")

    result = PreprocessingJob(table(schema, [(5, 2.0), (5, None)]), recipe, out).run()
    assert_same_rows(
        read_csv_rows(f"{out}/model"), [("id", "x"), (5.0, 0.0), (5.0, "")]
    )
    with pytest.raises(ValidationError, match="no_missing.*unique_id"):
        result.enforce()


def stop_after_model(name):
    if name == "model":
        raise InterruptedError


@pytest.mark.parametrize(
    ("last", "scaled", "expected"), [(0.0, ("x",), [1.0, -1.0]), (3.0, (), [1.0, 3.0])]
)
def test_interrupted_run_restarts_when_input_or_recipe_changes(
    table, out, last, scaled, expected
):
    def make_job(rows, recipe, **options):
        raw = table("id bigint, x double", rows)
        return PreprocessingJob(raw, recipe, out, run_id="a", **options)

    recipe = Recipe(id_column="id", features=("x",), scaled=("x",))
    with pytest.raises(InterruptedError):
        make_job([(1, 1.0), (2, 3.0)], recipe, on_written=stop_after_model).run()
    result = make_job([(1, 1.0), (2, last)], replace(recipe, scaled=scaled)).run()
    assert values(result.model_table.orderBy("id"), "x") == expected


def test_validation_runs_against_stored_table(table, out):
    raw = table("id bigint, x double", [(1, 1.0)])
    recipe = Recipe(id_column="id", features=("x",))
    with pytest.raises(InterruptedError):
        PreprocessingJob(
            raw, recipe, out, run_id="a", on_written=stop_after_model
        ).run()
    Path(out, "model", "part-added-by-hand.csv").write_text("id,x\n1,\n")
    result = PreprocessingJob(raw, recipe, out, run_id="a").run()
    assert result.failures == {"no_missing": 1, "unique_id": 1}


def test_stale_reports_are_cleared(table, out):
    raw = table("id bigint, y bigint, x double", [(1, 0, 1.0), (2, 1, 3.0)])
    recipe = Recipe(id_column="id", target="y", screened=("x",), features=("x",))
    names = [
        "charts/class_balance",
        "charts/boxplots",
        "charts/scaling",
        "outlier_summary",
    ]
    PreprocessingJob(raw, recipe, out).run()
    assert all(read_csv_rows(f"{out}/{name}")[1:] for name in names)
    PreprocessingJob(raw.drop("y"), replace(recipe, screened=()), out).run()
    assert not any(read_csv_rows(f"{out}/{name}")[1:] for name in names)


def test_outputs_match_when_value_counts_exceed_local_limit(
    table, unbroken, out, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 5)
    PreprocessingJob(table(PASSENGER_SCHEMA, RECORDS), PASSENGER_RECIPE, out).run()
    assert read_summary(out) == read_summary(unbroken)
    for name in (
        *CSV_OUTPUTS,
        "charts/boxplots",
        "charts/scaling",
        "charts/class_balance",
    ):
        assert_same_rows(
            read_csv_rows(f"{out}/{name}"), read_csv_rows(f"{unbroken}/{name}")
        )


def test_imputation_is_fitted_without_rescanning_fare_counts(
    table, rows_read, monkeypatch
):
    num_rows = 5_000
    raw = table(PASSENGER_SCHEMA, [passenger(n, fare=n / 8) for n in range(num_rows)])
    monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 1_000)
    prepared = reports.FullReport(raw, PASSENGER_RECIPE).prepared
    counts_df, weight_col = prepared.fill_evidence
    assert sum(values(counts_df, weight_col)) == num_rows
    assert rows_read(lambda: prepared.fills) < num_rows


def test_single_column_value_counts_are_read_without_full_scan(spark, rows_read):
    num_rows, actual = 300_000, []
    df = spark.range(num_rows).selectExpr(
        "nullif(id % 2, 0) AS label", "id / 8 AS price"
    )
    label_counts = reports.QualityStats.of(df, None, df.columns).values(["label"])
    assert 0 < rows_read(lambda: actual.extend(label_counts.collect())) < num_rows / 4
    assert dict(actual) == {None: num_rows / 2, 1: num_rows / 2}


def test_stored_value_counts_match_direct_computation_on_dirty_data(table, monkeypatch):
    rows = [(n, n % 2, "a", n % 3 + 0.5, n / 8) for n in range(60)] * 2
    rows += [
        (1, None, None, None, NAN),
        (None, 1, "", NAN, None),
        (None, 0, "a", None, 900.0),
    ]
    raw = table("id bigint, y bigint, kind string, age double, price double", rows)
    monkeypatch.setattr(workspace, "MAX_PINNED_ROWS", 20)
    recipe = Recipe(
        id_column="id",
        target="y",
        median_fills={"age": ("kind",)},
        mode_fills=("kind",),
        tally_fills=True,
        screened=("age", "price"),
        features=("kind", "age", "price"),
        categories=("kind",),
    )
    from_counts = reports.FullReport(raw, recipe)
    from_rows = reports.RunReport(raw, recipe)
    assert from_counts.summary("list").collect() == from_rows.summary("list").collect()
    assert_same_rows(from_counts.boxplots.collect(), from_rows.boxplots.collect())
    assert_same_rows(
        from_counts.prepared.cleaned.collect(), from_rows.prepared.cleaned.collect()
    )


def test_job_succeeds_on_empty_input(table, out):
    result = PreprocessingJob(table(PASSENGER_SCHEMA, []), PASSENGER_RECIPE, out).run()
    assert result.valid
    assert (result.summary["final_rows"], result.summary["final_columns"]) == (0, 11)


def test_prepare_reads_csv_and_exits_with_validation_status(
    spark, tmp_path, unbroken, out
):
    csv_path = write_export(tmp_path / "a.csv", [*RECORDS, passenger(40, fare="seven")])
    assert main(["prepare", "--input", csv_path, "--output", out], spark) == 0
    assert_same_rows(read_csv_rows(f"{out}/model"), read_csv_rows(f"{unbroken}/model"))
    assert values(spark.read.parquet(f"{out}/rejected"), "line_no") == [34]

    with pytest.raises(FileNotFoundError):
        main(["prepare", "--input", f"{tmp_path}/mistyped", "--output", out], spark)
    assert is_complete(spark, out)

    write_export(tmp_path / "b.csv", [passenger(2, age=30.0)])
    assert (
        main(["prepare", "--input", f"{tmp_path}/*.csv", "--output", out], spark) == 1
    )


def test_reusing_completed_run_id_with_corrected_input_overwrites_outputs(
    spark, tmp_path, out
):
    command = [
        "prepare",
        "--input",
        f"{tmp_path}/a.csv",
        "--output",
        out,
        "--run-id",
        "2025-03",
    ]
    write_export(tmp_path / "a.csv", [*RECORDS, passenger(2, age=30.0)])
    assert main(command, spark) == 1
    old_part_files = {part.name for part in Path(out).rglob("part-*")}
    write_export(tmp_path / "a.csv", map(passenger, range(1, 51)))
    assert main(command, spark) == 0
    assert sorted(row[0] for row in read_csv_rows(f"{out}/model")[1:]) == list(
        range(1, 51)
    )
    assert old_part_files.isdisjoint(part.name for part in Path(out).rglob("part-*"))


@pytest.mark.parametrize("input_format", ["csv", "csv-multiline"])
def test_columns_are_resolved_by_header_name(
    spark, tmp_path, unbroken, out, input_format
):
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Port of call"
    with (tmp_path / "a.csv").open("w", newline="", encoding="utf-8-sig") as handle:
        csv.writer(handle).writerows(
            [*row[::-1], "x"] for row in [header.split(","), *RECORDS]
        )
    (tmp_path / "b.csv").write_text("passenger_id,fare\n99,1\n")
    options = ["--format", input_format, "--column", "port OF call", "embarked"]
    assert (
        main(
            ["prepare", "--input", f"{tmp_path}/*.csv", "--output", out, *options],
            spark,
        )
        == 0
    )
    assert_same_rows(read_csv_rows(f"{out}/model"), read_csv_rows(f"{unbroken}/model"))
    assert set(values(spark.read.parquet(f"{out}/rejected"), "reason")) == {
        "missing_column"
    }


@pytest.mark.parametrize("input_format", ["csv", "csv-multiline"])
def test_profile_handles_arbitrary_csv(spark, tmp_path, out, input_format):
    text = 'shop,"a ""b""",n\n"x, ""y""",1e7,030\nNA,-0.0,30\n\nz,0,+4\n'
    (tmp_path / "sales.csv").write_text(text)
    (tmp_path / "cut.csv").write_text('a\n"')
    command = [
        "profile",
        "--input",
        f"{tmp_path}/*.csv",
        "--format",
        input_format,
        "--output",
        out,
    ]
    assert main(command, spark) == 1
    assert [row[2:] for row in read_csv_rows(f"{out}/quality")[1:]] == [
        ["shop", "string", 3, 2, 1, 33.33, 2, 'x, "y"'],
        ['a "b"', "double", 3, 3, 0, 0, 2, 1e7],
        ["n", "bigint", 3, 3, 0, 0, 2, 30],
    ]
    assert values(spark.read.parquet(f"{out}/unreadable"), "fault") == ["bad_quoting"]


def test_train_apply_and_score(spark, tmp_path, out):
    fitted_dir = str(tmp_path / "fitted")
    labelled_csv = write_export(tmp_path / "a.csv", RECORDS)
    with (tmp_path / "b.csv").open("w", newline="") as handle:
        csv.writer(handle).writerows(
            [row[0], *row[2:]] for row in [PASSENGER_COLUMNS, *RECORDS]
        )
    inference_args = [
        "--input",
        f"{tmp_path}/b.csv",
        "--fitted",
        fitted_dir,
        "--output",
        out,
    ]
    assert (
        main(
            ["train", "--input", labelled_csv, "--by-position", "--output", fitted_dir],
            spark,
        )
        == 0
    )
    assert main(["apply", *inference_args], spark) == 0
    assert main(["score", *inference_args, "--format", "csv-multiline"], spark) == 0
    for name in ("transformed", "scores"):
        assert sorted(values(spark.read.parquet(f"{out}/{name}"))) == list(range(1, 32))


def test_resume_after_raw_reports_does_not_repeat_large_shuffles(
    table, out, monkeypatch
):
    raw = table(PASSENGER_SCHEMA, RECORDS)
    stats_calls = []
    prepare_calls = []
    original_stats = reports.QualityStats.of
    original_prepare = reports.prepare

    def spy_on_stats(df, *args):
        stats_calls.append(df.columns)
        return original_stats(df, *args)

    def spy_on_prepare(df, *args, **kwargs):
        prepare_calls.append(df)
        return original_prepare(df, *args, **kwargs)

    def interrupt(name):
        if name == "quality_before":
            raise InterruptedError

    monkeypatch.setattr(reports.QualityStats, "of", spy_on_stats)
    monkeypatch.setattr(reports, "prepare", spy_on_prepare)
    with pytest.raises(InterruptedError):
        PreprocessingJob(
            raw, PASSENGER_RECIPE, out, run_id="a", on_written=interrupt
        ).run()
    assert PreprocessingJob(raw, PASSENGER_RECIPE, out, run_id="a").run().valid
    assert (stats_calls.count(raw.columns), len(prepare_calls)) == (1, 1)
