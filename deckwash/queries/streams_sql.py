"""DuckDB reference queries for the jobs in ``streams``, after all messages are processed."""

from deckwash.queries.common_sql import (
    FEATURED_COLUMNS,
    LATEST_MESSAGES,
    MESSAGE_RECORDS,
    MESSAGES,
    NUMERIC_COLUMNS,
    PREPARED_CTES,
    RAW_COLUMNS,
    ROW_FEATURE_EXPRS,
    listed,
    recipe,
    scale,
    union_all_sql,
    transform,
)
from deckwash.queries.corrections_sql import CURRENT_PASSENGERS_SQL

_DEDUPLICATED_MESSAGES_CTE = f"messages AS (SELECT *, {ROW_FEATURE_EXPRS} FROM (SELECT DISTINCT * FROM ({MESSAGES})))"

DISTINCT_RECORDS_SQL = f"SELECT DISTINCT * FROM ({MESSAGE_RECORDS})"

DAILY_MISSING_SQL = f"WITH {_DEDUPLICATED_MESSAGES_CTE} " + union_all_sql(
    lambda column: f"""
        SELECT make_timestamp(epoch_us(coalesce(recorded_at, received_at)))::DATE AS record_day,
            '{column}' AS column_name, count(*) AS message_count,
            count(*) - count({column}) AS missing_count,
            missing_count / message_count AS missing_share
        FROM messages GROUP BY record_day""",
    RAW_COLUMNS,
)

ROUTED_MESSAGES_SQL = f"""
WITH {PREPARED_CTES}, {_DEDUPLICATED_MESSAGES_CTE},
sized AS (
    SELECT 0 AS scope, messages.*,
        CASE WHEN ticket IS NOT NULL THEN coalesce(known, 1) END AS ticket_group_size,
        fare / ticket_group_size AS fare_per_person
    FROM messages LEFT JOIN (SELECT ticket, count(*) AS known FROM derived GROUP BY ticket)
    USING (ticket))
SELECT feed_id, {listed(NUMERIC_COLUMNS)}, indicators,
    CASE WHEN is_outlier THEN 'outlier'
         WHEN {listed(NUMERIC_COLUMNS, "{0} IS NULL", " OR ")} THEN 'incomplete' ELSE 'clean' END AS route
FROM ({transform("sized")})
"""

TICKET_GROUP_SIZES_SQL = f"""
SELECT ticket, count(*) AS ticket_group_size FROM ({LATEST_MESSAGES})
WHERE ticket IS NOT NULL GROUP BY ticket
"""

MESSAGE_SCALERS_SQL = f"WITH {_DEDUPLICATED_MESSAGES_CTE} " + union_all_sql(
    lambda column: f"""SELECT '{column}' AS feature, count({column}) AS value_count,
        avg({column}) AS mean_used_by_scaler, {scale(column)} AS scale_used_by_scaler FROM messages""",
    ["age", "sibsp", "parch", "fare", "family_size"],
)

LATEST_RECORDS_SQL = LATEST_MESSAGES

CURRENT_FEATURES_SQL = f"""
WITH {recipe(CURRENT_PASSENGERS_SQL)} SELECT {listed(FEATURED_COLUMNS)}, last_feed_id FROM featured
"""
