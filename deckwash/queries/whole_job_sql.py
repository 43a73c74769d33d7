"""DuckDB SQL equivalents of the queries in ``whole_job``."""

from deckwash.queries.common_sql import (
    CLEANED_COLUMNS,
    FEATURED_COLUMNS,
    MESSAGE_RECORDS,
    MESSAGES,
    NUMERIC_COLUMNS,
    PREPARED_CTES,
    RAW_COLUMNS,
    round_four_places,
    listed,
    null_count_sql,
    outside_fences,
    rate,
    recipe,
    union_all_sql,
)
from deckwash.queries.encoding_sql import Z_SCORE_TEMPLATE
from deckwash.queries.ingestion_sql import PARSED_BY_HEADER_CTES, PARSED_LINES_CTES

_FENCE_COLUMNS = ["age_lower", "age_upper", "fare_lower", "fare_upper"]
_MODEL_COLUMN_COUNT = "(SELECT 11 + count(*) FROM levels)"
_IS_VALID_EXPR = (
    f"{null_count_sql(NUMERIC_COLUMNS)} = 0 AND count(DISTINCT passenger_id) = count(*)"
)

CSV_MODEL_TABLE_SQL = f"""
WITH {PARSED_LINES_CTES}, {recipe(f"SELECT {listed(RAW_COLUMNS)} FROM accepted")}
SELECT {listed(NUMERIC_COLUMNS)}, indicators, (SELECT {_IS_VALID_EXPR} FROM model) AS run_valid FROM model
"""

HEADER_MODEL_TABLE_SQL = f"""
WITH {PARSED_BY_HEADER_CTES}, {recipe("SELECT * FROM listed")}
SELECT {listed(NUMERIC_COLUMNS)}, indicators, (SELECT {_IS_VALID_EXPR} FROM model) AS run_valid FROM model
"""

_FIRST_OCCURRENCES = """SELECT *, age IS NULL AS lacked_age, embarked IS NULL AS lacked_embarked
    FROM copies WHERE file_name = first_file_name AND line_no = first_line_no"""
_IMPUTED_COLUMN_EXPRS = listed(
    ["age", "embarked"], "CASE WHEN lacked_{0} AND {0} IS NOT NULL THEN '{0}' END"
)
_OUTLIER_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {outside_fences(name)} THEN '{name}' END" for name in ("age", "fare")
)

LINE_OUTCOMES_SQL = f"""
WITH {PARSED_LINES_CTES},
copies AS (
    SELECT *, first(file_name) OVER record AS first_file_name,
        first(line_no) OVER record AS first_line_no
    FROM accepted WINDOW record AS (PARTITION BY {listed(RAW_COLUMNS)} ORDER BY file_name, line_no)),
{recipe(_FIRST_OCCURRENCES)},
outcomes AS (
    SELECT passenger_id, first_file_name, first_line_no,
        [c FOR c IN [{_IMPUTED_COLUMN_EXPRS}] IF c IS NOT NULL] AS filled_columns,
        nullif(concat_ws(', ', {_OUTLIER_COLUMN_EXPRS}), '') AS outlier_reason
    FROM flagged)
SELECT file_name, line_no,
    CASE WHEN parsed.line_id IS NULL THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected'
         WHEN file_name <> first_file_name OR line_no <> first_line_no THEN 'duplicate'
         WHEN outlier_reason IS NOT NULL THEN 'outlier' ELSE 'kept' END AS fate,
    outcomes.*
FROM manifest_lines LEFT JOIN parsed USING (file_name, line_no)
LEFT JOIN copies USING (file_name, line_no)
LEFT JOIN outcomes USING (first_file_name, first_line_no)
"""

RUNS_PER_FILE_SQL = f"""
WITH {PARSED_LINES_CTES}, {recipe("SELECT * EXCLUDE (line_no) FROM accepted", scope="file_name")}
SELECT scope AS file_name, input_rows, input_rows - records AS duplicate_rows_found,
    {listed(_FENCE_COLUMNS)}, records - final_rows AS rows_removed, final_rows,
    11 + len(names) AS final_columns, age_mean, age_scale, survival_rate_after, run_valid
FROM (SELECT scope, count(*) AS input_rows FROM raw GROUP BY scope)
JOIN (SELECT scope, count(*) AS records FROM derived GROUP BY scope) USING (scope)
JOIN (SELECT scope, count(*) AS final_rows, avg(survived) AS survival_rate_after,
          {_IS_VALID_EXPR} AS run_valid FROM model GROUP BY scope) USING (scope)
JOIN fences USING (scope) JOIN scalers USING (scope) JOIN layout USING (scope)
"""

EVENT_MODEL_TABLE_SQL = f"""
WITH records AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM events),
group_filled AS (
    SELECT event_id, event_type,
        CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id) END AS user_events,
        coalesce(value, CASE WHEN event_type IS NOT NULL
            THEN median(value) OVER (PARTITION BY event_type) END) AS value
    FROM records),
filled AS (
    SELECT event_id, user_events, coalesce(value, median(value) OVER ()) AS value,
        coalesce(event_type, (SELECT event_type FROM records WHERE event_type IS NOT NULL
            GROUP BY event_type ORDER BY count(*) DESC, event_type LIMIT 1)) AS event_type
    FROM group_filled),
kept AS (
    SELECT *, list_sort(list(DISTINCT event_type) OVER ()) AS levels
    FROM (SELECT *, quantile_cont(value, 0.25) OVER () AS value_q1,
              quantile_cont(value, 0.75) OVER () AS value_q3 FROM filled)
    WHERE NOT {outside_fences("value")})
SELECT event_id, {listed(["value", "user_events"], Z_SCORE_TEMPLATE + "_z")},
    [(level = event_type)::BIGINT FOR level IN levels IF level IS NOT NULL] AS indicators
FROM kept
"""

RUN_SUMMARY_SQL = f"""
WITH {PREPARED_CTES}
SELECT input_rows, 12::BIGINT AS input_columns, input_rows - records AS duplicate_rows_found,
    records AS rows_after_duplicate_removal, {listed(_FENCE_COLUMNS, round_four_places("{0}") + " AS {0}")},
    records - final_rows AS extreme_outlier_rows_removed, final_rows,
    11 + len(names) AS final_columns, missing_values_before, missing_values_after_total,
    survival_rate_before, survival_rate_after,
    [{listed(NUMERIC_COLUMNS, "'{0}'")}] || names AS output_feature_columns
FROM (SELECT scope, count(*) AS input_rows, {rate()} AS survival_rate_before,
          [{listed(RAW_COLUMNS, "count(*) - count({0})")}] AS missing_values_before FROM raw GROUP BY scope)
JOIN (SELECT scope, count(*) AS records FROM derived GROUP BY scope) USING (scope)
JOIN (SELECT scope, count(*) AS final_rows, {rate()} AS survival_rate_after,
          {null_count_sql(NUMERIC_COLUMNS)} AS missing_values_after_total FROM model GROUP BY scope)
    USING (scope)
JOIN fences USING (scope) JOIN layout USING (scope)
"""

OUTPUT_SHAPES_SQL = f"""
WITH {PREPARED_CTES}
SELECT 'cleaned' AS output_name, count(*) AS row_count, 16::BIGINT AS column_count FROM kept
UNION ALL SELECT 'model', count(*), {_MODEL_COLUMN_COUNT} FROM model
UNION ALL SELECT 'removed', count(*), 20 FROM flagged WHERE is_outlier
UNION ALL SELECT 'missing_after', {_MODEL_COLUMN_COUNT}, 3
UNION ALL VALUES ('outlier_summary', 4, 9), ('scaler_parameters', 7, 3), ('quality_before', 12, 8),
    ('quality_after', 16, 8), ('missing_before', 12, 3), ('summary', 1, NULL)
"""

STAGE_SHAPES_SQL = f"WITH {PREPARED_CTES} " + union_all_sql(
    lambda stage: f"""SELECT '{stage[0]}' AS stage, count(*) AS row_count,
        {stage[1]}::BIGINT AS column_count, {null_count_sql(stage[2])} AS missing_cells
        FROM {stage[3]}""",
    [
        ("raw", 12, RAW_COLUMNS, "raw"),
        ("featured", 19, FEATURED_COLUMNS, "featured"),
        ("removed", 20, FEATURED_COLUMNS, "flagged WHERE is_outlier"),
        ("filtered", 19, FEATURED_COLUMNS, "kept"),
        ("readable", 16, CLEANED_COLUMNS, "kept"),
        ("processed", _MODEL_COLUMN_COUNT, NUMERIC_COLUMNS, "model"),
    ],
)


def _checks_sql(source: str, stage: str, table: str, columns: list[str]) -> str:
    return f"""
    SELECT '{source}' AS source_table, '{stage}' AS stage, 'no_missing' AS check_name,
        {null_count_sql(columns)} AS violations FROM {table}
    UNION ALL SELECT '{source}', '{stage}', 'unique_id', count(*)
    FROM (SELECT 1 FROM {table} GROUP BY passenger_id HAVING count(*) > 1)"""


CHECK_RESULTS_SQL = f"""
WITH {PREPARED_CTES}, {recipe(MESSAGE_RECORDS, "feed_")}
SELECT *, violations = 0 AS passed FROM (
    {_checks_sql("passengers", "raw", "raw", RAW_COLUMNS)}
    UNION ALL {_checks_sql("passengers", "processed", "model", NUMERIC_COLUMNS)}
    UNION ALL {_checks_sql("passenger_feed", "raw", "feed_raw", RAW_COLUMNS)}
    UNION ALL {_checks_sql("passenger_feed", "processed", "feed_model", NUMERIC_COLUMNS)})
"""

_RECORDS_WITH_FIRST_FEED_ID = f"SELECT min(feed_id) AS first_feed_id, {listed(RAW_COLUMNS)} FROM ({MESSAGES}) GROUP BY ALL"

FAILING_RECORDS_SQL = f"""
WITH {recipe(_RECORDS_WITH_FIRST_FEED_ID)}
SELECT first_feed_id, passenger_id,
    [c FOR c IN [{listed(NUMERIC_COLUMNS, "CASE WHEN {0} IS NULL THEN '{0}' END")}] IF c IS NOT NULL]
        AS missing_columns,
    count(*) OVER (PARTITION BY passenger_id) > 1 AS repeated_id
FROM kept QUALIFY repeated_id OR len(missing_columns) > 0
"""
