"""DuckDB reference queries for the jobs in ``single_steps``."""

from deckwash.queries.common_sql import (
    CLEANED_COLUMNS,
    COLUMN_TYPES,
    MESSAGE_RECORDS,
    MESSAGES,
    NEW_PASSENGERS,
    RAW_COLUMNS,
    ROW_FEATURE_EXPRS,
    RAW_TITLE_EXPR,
    TITLE_EXPR,
    UNLABELLED_COLUMNS,
    derive_features_sql,
    listed,
    null_count_sql,
    outside_fences,
    quartiles,
    rate,
    recipe,
    union_all_sql,
)
from deckwash.queries.encoding_sql import Z_SCORE_TEMPLATE
from deckwash.queries.ingestion_sql import TOKENS_AS_NULL
from deckwash.queries.profiling_sql import (
    histogram_sql,
    missing_counts_sql,
    quality_report_sql,
)
from deckwash.queries.screening_sql import OUTLIER_REASON_EXPR, fence_report_sql

_NUMERIC_FEATURES = ["age", "sibsp", "parch", "fare"]
_ENVELOPE_TYPES = {
    "feed_id": "bigint",
    "recorded_at": "timestamp",
    "received_at": "timestamp",
}
_FEED_COLUMNS = [*_ENVELOPE_TYPES, *RAW_COLUMNS]
_FEED_MISSING_COUNTS = missing_counts_sql(
    "feed", _FEED_COLUMNS, _ENVELOPE_TYPES | COLUMN_TYPES
)
_WITH_FEED = f"WITH feed AS (SELECT *, {ROW_FEATURE_EXPRS} FROM ({MESSAGES}))"
_WITH_NEW_PASSENGERS = f"WITH {derive_features_sql(NEW_PASSENGERS)}"
_RAW_WITH_QUARTILES = f"raw JOIN (SELECT scope, {quartiles(['age', 'fare'])} FROM raw GROUP BY 1) USING (scope)"
_IS_OUTLIER_EXPR = f"({outside_fences('age')} OR {outside_fences('fare')})"

EXPORTED_NEW_PASSENGERS_SQL = f"""
SELECT * REPLACE ({TOKENS_AS_NULL}) FROM (SELECT DISTINCT * FROM ({NEW_PASSENGERS}))
"""
EXPORTED_MESSAGES_SQL = f"{_WITH_FEED} SELECT feed_id, {listed(RAW_COLUMNS)} FROM feed"

FEED_OVERVIEW_SQL = f"""
{_WITH_FEED} SELECT ordinal, column_name, dtype, row_count, count(*) OVER () AS column_count
FROM ({_FEED_MISSING_COUNTS})
"""
FIRST_NEW_PASSENGERS_SQL = f"{NEW_PASSENGERS} ORDER BY passenger_id LIMIT 5"
NEW_PASSENGERS_QUALITY_SQL = (
    f"{_WITH_NEW_PASSENGERS} {quality_report_sql('raw', UNLABELLED_COLUMNS)}"
)
FEED_MISSING_VALUES_SQL = f"""
{_WITH_FEED} SELECT column_name, missing_count, missing_percent FROM ({_FEED_MISSING_COUNTS})
"""
FEED_MISSING_TOTAL_SQL = f"""
{_WITH_FEED} SELECT count(*) AS row_count, 15::BIGINT AS column_count,
    {null_count_sql(_FEED_COLUMNS)} AS missing_cells FROM feed
"""
FEED_DUPLICATE_COUNT_SQL = f"""
SELECT count(*) - count(DISTINCT ({listed(RAW_COLUMNS)})) AS duplicate_rows FROM ({MESSAGE_RECORDS})
"""
FEED_DISTINCT_RECORDS_SQL = f"SELECT DISTINCT * FROM ({MESSAGE_RECORDS})"
FEED_SURVIVAL_RATE_SQL = f"SELECT {rate()} AS target_rate FROM passenger_feed"

NEW_PASSENGERS_COMPLETENESS_CHECK_SQL = f"""
{_WITH_NEW_PASSENGERS} SELECT 'no_missing' AS check_name, {null_count_sql(UNLABELLED_COLUMNS)} AS violations,
    violations = 0 AS passed FROM raw
"""
NEW_PASSENGERS_UNIQUE_ID_CHECK_SQL = """
SELECT 'unique_id' AS check_name, count(*) AS violations, violations = 0 AS passed
FROM (SELECT 1 FROM new_passengers GROUP BY passenger_id HAVING count(*) > 1)
"""

NEW_PASSENGERS_HISTOGRAMS_SQL = f"{_WITH_NEW_PASSENGERS} {union_all_sql(lambda column: histogram_sql('raw', column), _NUMERIC_FEATURES)}"
NEW_PASSENGERS_FENCES_SQL = (
    f"{_WITH_NEW_PASSENGERS} {fence_report_sql('raw', _NUMERIC_FEATURES, [1.5])}"
)
NEW_PASSENGERS_WITHOUT_OUTLIERS_SQL = f"""
{_WITH_NEW_PASSENGERS} SELECT {listed(UNLABELLED_COLUMNS)} FROM {_RAW_WITH_QUARTILES} WHERE NOT {_IS_OUTLIER_EXPR}
"""
NEW_PASSENGERS_OUTLIERS_SQL = f"""
{_WITH_NEW_PASSENGERS} SELECT {listed(UNLABELLED_COLUMNS)}, {OUTLIER_REASON_EXPR} FROM {_RAW_WITH_QUARTILES} WHERE {_IS_OUTLIER_EXPR}
"""
NEW_PASSENGERS_FEATURES_SQL = f"{_WITH_NEW_PASSENGERS} SELECT passenger_id, {listed(CLEANED_COLUMNS[2:])} FROM derived"

MESSAGES_PER_TICKET_SQL = """
SELECT feed_id, ticket, nullif(count(ticket) OVER (PARTITION BY ticket), 0) AS group_size
FROM passenger_feed
"""
RAW_TITLES_SQL = f"SELECT passenger_id, {RAW_TITLE_EXPR} AS title FROM new_passengers"
RECODED_TITLES_SQL = f"""
SELECT passenger_id, CASE WHEN title IN ('Mlle', 'Ms') THEN 'Miss' WHEN title = 'Mme' THEN 'Mrs'
    ELSE title END AS title
FROM ({RAW_TITLES_SQL})
"""
COLLAPSED_TITLES_SQL = f"SELECT passenger_id, {TITLE_EXPR} AS title FROM new_passengers"
FAMILY_SIZES_SQL = f"{_WITH_FEED} SELECT feed_id, family_size FROM feed"
LONE_TRAVELLERS_SQL = f"{_WITH_FEED} SELECT feed_id, is_alone FROM feed"
FARES_PER_FAMILY_MEMBER_SQL = f"""
{_WITH_FEED} SELECT feed_id, fare / nullif(family_size, 0) AS fare_per_member FROM feed
"""
KNOWN_CABINS_SQL = f"{_WITH_FEED} SELECT feed_id, cabin_known FROM feed"
CABIN_DECKS_SQL = (
    f"{_WITH_FEED} SELECT feed_id, nullif(deck, 'Unknown') AS deck FROM feed"
)
FILLED_DECKS_SQL = f"{_WITH_FEED} SELECT feed_id, deck FROM feed"
CLASS_LABELS_SQL = "SELECT feed_id, pclass::VARCHAR AS pclass FROM passenger_feed"

GROUP_FILLED_AGES_SQL = f"""
WITH {recipe(NEW_PASSENGERS)}
SELECT passenger_id, coalesce(d.age, group_median, fallback) AS age,
    CASE WHEN d.age IS NOT NULL THEN 'given' WHEN group_median IS NOT NULL THEN 'group'
         WHEN fallback IS NOT NULL THEN 'overall' ELSE 'none' END AS fill_source
FROM derived d LEFT JOIN group_medians USING (scope, sex, pclass, title)
LEFT JOIN fallbacks USING (scope)
"""
MEDIAN_FILLED_NUMBERS_SQL = f"""
{_WITH_NEW_PASSENGERS} SELECT passenger_id, {listed(["age", "fare"], "coalesce({0}, median({0}) OVER ()) AS {0}")}
FROM raw
"""
MODE_FILLED_PORTS_SQL = """
SELECT feed_id, coalesce(embarked, (SELECT embarked FROM passenger_feed WHERE embarked IS NOT NULL
    GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked
FROM passenger_feed
"""
ENCODED_MESSAGES_SQL = """
SELECT feed_id,
    [(level IS NOT DISTINCT FROM sex)::BIGINT FOR level IN sexes IF level IS NOT NULL]
    || [(level IS NOT DISTINCT FROM embarked)::BIGINT FOR level IN ports IF level IS NOT NULL]
        AS indicators
FROM (SELECT *, list_sort(list(DISTINCT sex) OVER ()) AS sexes,
          list_sort(list(DISTINCT embarked) OVER ()) AS ports FROM passenger_feed)
"""
STANDARDIZED_MESSAGES_SQL = f"{_WITH_FEED} SELECT feed_id, {listed(_NUMERIC_FEATURES, Z_SCORE_TEMPLATE)} FROM feed"
