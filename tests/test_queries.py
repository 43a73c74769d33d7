"""Every ready-made job whose result SQL can state, against DuckDB on the sample tables."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from datetime import datetime
from inspect import signature

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deckwash.concurrency import map_concurrently
from deckwash.queries import (
    cleaning,
    cleaning_sql,
    corrections,
    corrections_sql,
    encoding,
    encoding_sql,
    ingestion,
    ingestion_sql,
    profiling,
    profiling_sql,
    screening,
    screening_sql,
    single_steps,
    single_steps_sql,
    streams,
    streams_sql,
    whole_job,
    whole_job_sql,
)
from deckwash.queries.common_sql import (
    MESSAGES,
    NEW_PASSENGERS,
    PASSENGERS,
    RAW_COLUMNS,
    SCALED_COLUMNS,
    listed,
    union_all_sql,
)
from deckwash.streaming.routing import ROUTES
from tests.helpers import (
    as_csv_cell,
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    physical_plan,
    arrow_to_rows,
    read_csv_rows,
)

EXPECTED_SQL = {
    ingestion.csv_scan: ingestion_sql.ACCEPTED_LINES_SQL,
    ingestion.csv_rejected_lines: ingestion_sql.REJECTED_LINES_SQL,
    ingestion.csv_infer_types: ingestion_sql.INFERRED_TYPES_SQL,
    ingestion.profile_any_csv: ingestion_sql.FILE_PROFILES_SQL,
    ingestion.csv_read_by_header: ingestion_sql.RECORDS_BY_HEADER_SQL,
    ingestion.csv_unreadable_files: ingestion_sql.UNREADABLE_FILES_SQL,
    ingestion.csv_write_round_trip: ingestion_sql.EXPORTED_PASSENGERS_SQL,
    profiling.inspect_raw_table: profiling_sql.RAW_INSPECTION_SQL,
    profiling.quality_report_before: profiling_sql.RAW_QUALITY_SQL,
    profiling.quality_report_after: profiling_sql.CLEANED_QUALITY_SQL,
    profiling.quality_by_file: profiling_sql.QUALITY_BY_FILE_SQL,
    profiling.missing_values_report: profiling_sql.MISSING_BY_STAGE_SQL,
    profiling.missing_ranked: profiling_sql.INCOMPLETE_COLUMNS_SQL,
    profiling.class_balance: profiling_sql.CLASS_BALANCE_SQL,
    profiling.boxplot_stats: profiling_sql.BOXPLOTS_SQL,
    profiling.scaling_histograms: profiling_sql.SCALING_HISTOGRAMS_SQL,
    profiling.survival_by_level: profiling_sql.SURVIVAL_BY_LEVEL_SQL,
    cleaning.build_features: cleaning_sql.FEATURED_SQL,
    cleaning.preview_rows: cleaning_sql.FEATURED_PREVIEW_SQL,
    cleaning.drop_duplicate_records: cleaning_sql.RECORD_COPIES_SQL,
    cleaning.repeated_id_report: cleaning_sql.REPEATED_IDS_SQL,
    cleaning.title_audit: cleaning_sql.RAW_TITLE_COUNTS_SQL,
    cleaning.row_features: cleaning_sql.ROW_FEATURES_SQL,
    cleaning.ticket_group_fares: cleaning_sql.TICKET_GROUP_FARES_SQL,
    cleaning.impute_fare_by_ticket: cleaning_sql.FARES_FILLED_BY_TICKET_SQL,
    cleaning.impute_modes: cleaning_sql.MODE_FILLED_SQL,
    cleaning.imputation_details: cleaning_sql.IMPUTATION_DETAILS_SQL,
    cleaning.age_imputation_audit: cleaning_sql.AGE_FILL_AUDIT_SQL,
    cleaning.age_imputation_backtest: cleaning_sql.AGE_FILL_BACKTEST_SQL,
    screening.cleaned_features: screening_sql.CLEANED_SQL,
    screening.removed_outliers: screening_sql.REMOVED_SQL,
    screening.outlier_summary: screening_sql.OUTLIER_SUMMARY_SQL,
    screening.outlier_flags: screening_sql.OUTLIER_FLAGS_SQL,
    screening.outlier_policy_impact: screening_sql.POLICY_IMPACT_SQL,
    screening.outlier_impact_by_segment: screening_sql.SEGMENT_IMPACT_SQL,
    screening.fences_by_class: screening_sql.CLASS_FENCES_SQL,
    screening.trim_outliers_until_stable: screening_sql.TRIMMING_HISTORY_SQL,
    screening.lineitem_outlier_summary: screening_sql.LINEITEM_FENCES_SQL,
    encoding.encode_and_standardize: encoding_sql.MODEL_TABLE_SQL,
    encoding.scaler_parameters: encoding_sql.SCALER_PARAMETERS_SQL,
    encoding.one_hot_encode: encoding_sql.ONE_HOT_INDICATORS_SQL,
    encoding.feature_correlations: encoding_sql.FEATURE_CORRELATIONS_SQL,
    encoding.standardize_lineitem: encoding_sql.LINEITEM_Z_SCORES_SQL,
    encoding.fit_parameters: encoding_sql.FITTED_VALUES_SQL,
    encoding.apply_fitted_to_new: encoding_sql.TRANSFORMED_NEW_PASSENGERS_SQL,
    encoding.fit_train_apply_test: encoding_sql.TRAIN_AND_TEST_SQL,
    encoding.leakage_gap: encoding_sql.LEAKAGE_GAP_SQL,
    encoding.unseen_levels: encoding_sql.UNSEEN_LEVELS_SQL,
    encoding.new_list_drift: encoding_sql.DRIFT_SQL,
    whole_job.preprocess_csv_to_model_table: whole_job_sql.CSV_MODEL_TABLE_SQL,
    whole_job.preprocess_csv_by_header: whole_job_sql.HEADER_MODEL_TABLE_SQL,
    whole_job.trace_input_lines: whole_job_sql.LINE_OUTCOMES_SQL,
    whole_job.preprocess_each_file: whole_job_sql.RUNS_PER_FILE_SQL,
    whole_job.preprocess_events: whole_job_sql.EVENT_MODEL_TABLE_SQL,
    whole_job.run_summary: whole_job_sql.RUN_SUMMARY_SQL,
    whole_job.rerun_after_stop: whole_job_sql.OUTPUT_SHAPES_SQL,
    whole_job.staged_walkthrough: whole_job_sql.STAGE_SHAPES_SQL,
    whole_job.validate_model_table: whole_job_sql.CHECK_RESULTS_SQL,
    whole_job.validation_quarantine: whole_job_sql.FAILING_RECORDS_SQL,
    corrections.upsert_feed: corrections_sql.CURRENT_PASSENGERS_SQL,
    corrections.refresh_after_upsert: corrections_sql.CHANGED_FEATURES_SQL,
    streams.stream_drop_duplicates: streams_sql.DISTINCT_RECORDS_SQL,
    streams.stream_daily_missing: streams_sql.DAILY_MISSING_SQL,
    streams.stream_clean_and_route: streams_sql.ROUTED_MESSAGES_SQL,
    streams.stream_ticket_groups: streams_sql.TICKET_GROUP_SIZES_SQL,
    streams.stream_scaler_parameters: streams_sql.MESSAGE_SCALERS_SQL,
    streams.stream_upsert_latest: streams_sql.LATEST_RECORDS_SQL,
    streams.stream_refresh_features: streams_sql.CURRENT_FEATURES_SQL,
    single_steps.export_new_list: single_steps_sql.EXPORTED_NEW_PASSENGERS_SQL,
    single_steps.export_messages: single_steps_sql.EXPORTED_MESSAGES_SQL,
    single_steps.feed_overview: single_steps_sql.FEED_OVERVIEW_SQL,
    single_steps.first_new_passengers: single_steps_sql.FIRST_NEW_PASSENGERS_SQL,
    single_steps.new_list_quality: single_steps_sql.NEW_PASSENGERS_QUALITY_SQL,
    single_steps.feed_missing_values: single_steps_sql.FEED_MISSING_VALUES_SQL,
    single_steps.feed_missing_total: single_steps_sql.FEED_MISSING_TOTAL_SQL,
    single_steps.feed_duplicate_count: single_steps_sql.FEED_DUPLICATE_COUNT_SQL,
    single_steps.feed_distinct_records: single_steps_sql.FEED_DISTINCT_RECORDS_SQL,
    single_steps.feed_survival_rate: single_steps_sql.FEED_SURVIVAL_RATE_SQL,
    single_steps.new_list_is_complete: single_steps_sql.NEW_PASSENGERS_COMPLETENESS_CHECK_SQL,
    single_steps.new_list_ids_are_unique: single_steps_sql.NEW_PASSENGERS_UNIQUE_ID_CHECK_SQL,
    single_steps.new_list_histograms: single_steps_sql.NEW_PASSENGERS_HISTOGRAMS_SQL,
    single_steps.new_list_fences: single_steps_sql.NEW_PASSENGERS_FENCES_SQL,
    single_steps.new_list_without_outliers: single_steps_sql.NEW_PASSENGERS_WITHOUT_OUTLIERS_SQL,
    single_steps.new_list_outliers: single_steps_sql.NEW_PASSENGERS_OUTLIERS_SQL,
    single_steps.new_list_features: single_steps_sql.NEW_PASSENGERS_FEATURES_SQL,
    single_steps.messages_per_ticket: single_steps_sql.MESSAGES_PER_TICKET_SQL,
    single_steps.title_spellings: single_steps_sql.RAW_TITLES_SQL,
    single_steps.recoded_titles: single_steps_sql.RECODED_TITLES_SQL,
    single_steps.collapsed_titles: single_steps_sql.COLLAPSED_TITLES_SQL,
    single_steps.family_sizes: single_steps_sql.FAMILY_SIZES_SQL,
    single_steps.lone_travellers: single_steps_sql.LONE_TRAVELLERS_SQL,
    single_steps.fares_per_family_member: single_steps_sql.FARES_PER_FAMILY_MEMBER_SQL,
    single_steps.known_cabins: single_steps_sql.KNOWN_CABINS_SQL,
    single_steps.cabin_decks: single_steps_sql.CABIN_DECKS_SQL,
    single_steps.filled_decks: single_steps_sql.FILLED_DECKS_SQL,
    single_steps.class_labels: single_steps_sql.CLASS_LABELS_SQL,
    single_steps.group_filled_ages: single_steps_sql.GROUP_FILLED_AGES_SQL,
    single_steps.median_filled_numbers: single_steps_sql.MEDIAN_FILLED_NUMBERS_SQL,
    single_steps.mode_filled_ports: single_steps_sql.MODE_FILLED_PORTS_SQL,
    single_steps.encoded_messages: single_steps_sql.ENCODED_MESSAGES_SQL,
    single_steps.standardized_messages: single_steps_sql.STANDARDIZED_MESSAGES_SQL,
}

RESULT_SQL = "FROM result"
RUN_MODEL_SQL = "SELECT * EXCLUDE (run_valid) FROM result"
NULL_ID_MESSAGES_SQL = f"SELECT DISTINCT * FROM ({MESSAGES}) WHERE passenger_id IS NULL"


def filter_result_sql(name: str, value: str) -> str:
    return f"SELECT * EXCLUDE ({name}) FROM result WHERE {name} = '{value}'"


# What each job writes under its output folder, as SQL over the tables and the job's result. A pair
# is a query on the stored files, called `stored`, and a query that must give the same rows.
EXPECTED_OUTPUTS = {
    ingestion.csv_scan: {"rejected": ingestion_sql.REJECTED_LINES_SQL},
    ingestion.csv_rejected_lines: {"rejected": RESULT_SQL},
    ingestion.profile_any_csv: {"quality": RESULT_SQL},
    ingestion.csv_read_by_header: {
        "unreadable": f"SELECT file_id, fault FROM ({ingestion_sql.UNREADABLE_FILES_SQL})"
    },
    ingestion.csv_write_round_trip: {"passengers": PASSENGERS},
    profiling.quality_report_before: {"quality_before": RESULT_SQL},
    profiling.quality_report_after: {"quality_after": RESULT_SQL},
    profiling.missing_values_report: {
        f"missing_{stage}": filter_result_sql("stage", stage)
        for stage in ("before", "after")
    },
    screening.cleaned_features: {"cleaned": RESULT_SQL},
    screening.removed_outliers: {"removed": RESULT_SQL},
    screening.outlier_summary: {"outlier_summary": RESULT_SQL},
    screening.trim_outliers_until_stable: {
        "trimmed": ("SELECT count(*) FROM stored", "SELECT min(rows_in) FROM result")
    },
    encoding.encode_and_standardize: {
        "model": RESULT_SQL,
        "scaler_parameters": encoding_sql.SCALER_PARAMETERS_SQL,
    },
    encoding.scaler_parameters: {"scaler_parameters": RESULT_SQL},
    encoding.one_hot_encode: {
        "encoded": """SELECT passenger_id,
            [(n IN hot_positions)::INT FOR n IN range(1, indicator_count + 1)] FROM result"""
    },
    encoding.standardize_lineitem: {
        "scaler_parameters": union_all_sql(
            lambda name: f"""SELECT '{name}', avg({name}), stddev_pop({name}) FROM lineitem
                WHERE isfinite({name})""",
            encoding.LINEITEM_MEASURES,
        )
    },
    encoding.fit_parameters: {
        "rules": ("SELECT #1, #2, #3, #4 FROM stored", RESULT_SQL)
    },
    encoding.apply_fitted_to_new: {"transformed": RESULT_SQL},
    encoding.fit_train_apply_test: {
        s: filter_result_sql("side", s) for s in ("train", "test")
    },
    whole_job.preprocess_csv_to_model_table: {
        "model": RUN_MODEL_SQL,
        "rejected": ingestion_sql.REJECTED_LINES_SQL,
    },
    whole_job.preprocess_csv_by_header: {"model": RUN_MODEL_SQL},
    whole_job.preprocess_each_file: {
        name: (
            "SELECT file_name, count(*) FROM stored GROUP BY ALL",
            f"SELECT file_name, {rows} FROM result WHERE {rows} > 0",
        )
        for name, rows in {
            "cleaned": "final_rows",
            "removed": "rows_removed",
            "summary": 1,
        }.items()
    },
    whole_job.preprocess_events: {"model": RESULT_SQL},
    whole_job.run_summary: {
        "summary": tuple(
            f"SELECT final_rows, input_rows FROM {t}" for t in ("stored", "result")
        )
    },
    whole_job.rerun_after_stop: {
        "cleaned": screening_sql.CLEANED_SQL,
        "removed": screening_sql.REMOVED_SQL,
        "model": encoding_sql.MODEL_TABLE_SQL,
        "outlier_summary": screening_sql.OUTLIER_SUMMARY_SQL,
        "scaler_parameters": encoding_sql.SCALER_PARAMETERS_SQL,
        "quality_before": profiling_sql.RAW_QUALITY_SQL,
        "quality_after": profiling_sql.CLEANED_QUALITY_SQL,
        "missing_after": f"""SELECT * EXCLUDE (stage, ordinal)
            FROM ({profiling_sql.MISSING_BY_STAGE_SQL}) WHERE stage = 'after'""",
        "charts/boxplots": profiling_sql.BOXPLOTS_SQL,
        "charts/class_balance": profiling_sql.CLASS_BALANCE_SQL,
        "charts/scaling": profiling_sql.SCALING_HISTOGRAMS_SQL,
    },
    whole_job.validation_quarantine: {
        "quarantine": tuple(
            f"SELECT first_feed_id FROM {t}" for t in ("stored", "result")
        )
    },
    corrections.upsert_feed: {"unidentified": NULL_ID_MESSAGES_SQL},
    corrections.refresh_after_upsert: {
        "changes": (
            "SELECT passenger_id, age FROM stored SEMI JOIN result USING (passenger_id)",
            "SELECT passenger_id, age FROM result",
        )
    },
    streams.stream_drop_duplicates: {"records": RESULT_SQL},
    streams.stream_daily_missing: {"report": RESULT_SQL},
    streams.stream_clean_and_route: {
        name: filter_result_sql("route", name) for name in ROUTES
    },
    streams.stream_ticket_groups: {"sizes": RESULT_SQL},
    streams.stream_scaler_parameters: {
        "parameters": ("SELECT #1, #2, #7, #8 FROM stored", RESULT_SQL)
    },
    streams.stream_upsert_latest: {
        "records": ("SELECT * EXCLUDE (recorded_at) FROM stored", RESULT_SQL),
        "unidentified": NULL_ID_MESSAGES_SQL,
    },
    streams.stream_refresh_features: {"unidentified": NULL_ID_MESSAGES_SQL},
    single_steps.export_new_list: {
        "new_passengers": f"SELECT DISTINCT * FROM ({NEW_PASSENGERS})"
    },
    single_steps.export_messages: {
        "messages": (
            f"SELECT feed_id, {listed(RAW_COLUMNS, 'passenger.{0}')} FROM stored",
            RESULT_SQL,
        )
    },
}

# Steps that would not scale: all pairs of rows, or rows passed to Python one by one.
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def data_dir(data_root, small_data):
    """The copy of the tables with nulls in every column, where there is one."""
    odd = f"{data_root}/odd"
    return odd if os.path.isdir(odd) else small_data


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, tmp_path_factory):
    """The selected jobs, started a few at a time, since each alone leaves most cores idle.

    Each gives its rows, its output folder, and the plans of its result and of all that it stored.
    """
    plans = ContextVar("plans")
    frame = type(spark.range(0))
    writer_of = frame.write.fget

    def recording_writer(df):
        plans.get([]).append(physical_plan(df))
        return writer_of(df)

    def run(query, folder):
        plans.set([])
        result = query(spark, data_dir, *[str(folder)] * (query in EXPECTED_OUTPUTS))
        return result.toArrow(), folder, [*plans.get(), physical_plan(result)]

    tests = (test_result_matches_sql, test_written_files_hold_what_the_job_promises)
    items = [item for item in request.session.items if item.function in tests]
    selected = dict.fromkeys(item.callspec.params["query"] for item in items)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame, "write", property(recording_writer))
        pool = ThreadPoolExecutor(4)
        yield {
            q: pool.submit(run, q, tmp_path_factory.mktemp(q.__name__))
            for q in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(runs, data_dir, query):
    rows, _, plans = runs[query].result()
    assert_same_table(
        rows, connect_duckdb(data_dir).sql(EXPECTED_SQL[query]).to_arrow_table()
    )
    assert not [
        step for step in FORBIDDEN_PLAN_OPERATORS for plan in plans if step in plan
    ]


def test_every_job_that_takes_an_output_has_its_files_checked():
    assert {
        query for query in EXPECTED_SQL if "output" in signature(query).parameters
    } == set(EXPECTED_OUTPUTS)


@pytest.mark.parametrize("query", EXPECTED_OUTPUTS, ids=lambda query: query.__name__)
def test_written_files_hold_what_the_job_promises(runs, data_dir, query):
    rows, folder, _ = runs[query].result()
    database = connect_duckdb(data_dir)
    database.register("result", rows)
    for name, sql in EXPECTED_OUTPUTS[query].items():
        view, wanted = sql if isinstance(sql, tuple) else ("FROM stored", sql)
        found = read_files(database, folder / name, view)
        expected = arrow_to_rows(database.sql(wanted).to_arrow_table())
        assert_same_rows(map(flat_cells, found), map(flat_cells, expected))


def read_files(database, folder, view):
    """The rows of a CSV output, or of a query on a JSON or Parquet one, read without Spark."""
    if any(folder.glob("*.csv")):
        return read_csv_rows(folder)[1:]
    if lines := [
        line
        for part in folder.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]:
        database.register("stored", pa.Table.from_pylist([*map(json.loads, lines)]))
    else:
        database.register("stored", pq.read_table(folder, partitioning=None))
    return arrow_to_rows(database.sql(view).to_arrow_table())


def flat_cells(value) -> list:
    """The cells of a nested row, so that a list of indicators equals a column for each."""
    if isinstance(value, dict | list | tuple):
        parts = value.values() if isinstance(value, dict) else value
        return [cell for part in parts for cell in flat_cells(part)]
    return [
        as_csv_cell(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
        )
    ]


def test_the_overview_reads_no_column(spark, data_dir):
    assert "ReadSchema: struct<>" in physical_plan(
        single_steps.feed_overview(spark, data_dir)
    )


def test_tables_of_any_schema_are_profiled(spark, data_dir):
    database = connect_duckdb(data_dir)
    report = profiling.profile_shared_tables(spark, data_dir).collect()
    assert_same_rows(
        [(row.table_name, row.column_name) for row in report],
        [
            (name, c)
            for name in profiling.SHARED_TABLES
            for c in database.table(name).columns
        ],
    )
    for row in report:
        value = (
            f"nullif({row.column_name}, 'NaN')"
            if row.dtype == "double"
            else row.column_name
        )
        expected = database.execute(
            f"""SELECT count(*), count({value}), count(DISTINCT {value}),
                bool_or({value} = cast_to_type(?, {value})) FROM {row.table_name}""",
            [row.example_value],
        ).fetchone()
        assert (row.row_count, row.non_null_count, row.unique_values, True) == expected


def test_the_model_table_restores_to_the_cleaned_table(spark, data_dir):
    as_restored = (
        f"pclass::VARCHAR AS pclass, {listed(SCALED_COLUMNS, '{0}::DOUBLE AS {0}')}"
    )
    sql = f"SELECT * REPLACE ({as_restored}) FROM ({screening_sql.CLEANED_SQL})"
    restored = encoding.restore_model_table(spark, data_dir)
    assert_same_table(
        restored.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def test_reports_of_a_fixed_size_keep_it_for_empty_lists(spark, small_data, tmp_path):
    for name in ("passengers.parquet", "new_passengers.parquet"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}").slice(0, 0), tmp_path / name
        )
    sizes = {
        profiling.boxplot_stats: 4,
        profiling.class_balance: 4,
        screening.outlier_summary: 4,
        screening.outlier_policy_impact: 2,
        screening.trim_outliers_until_stable: 1,
        encoding.leakage_gap: 7,
        encoding.new_list_drift: 4,
        whole_job.run_summary: 1,
    }
    found = map_concurrently(
        spark, lambda query: len(query(spark, str(tmp_path)).collect()), sizes
    )
    assert found == list(sizes.values())
