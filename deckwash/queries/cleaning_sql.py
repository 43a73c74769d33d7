"""DuckDB reference queries for the jobs in ``cleaning``."""

from deckwash.queries.common_sql import (
    FEATURED_COLUMNS,
    MESSAGE_RECORDS,
    MESSAGES,
    NEW_PASSENGERS,
    PASSENGERS,
    PREPARED_CTES,
    RAW_COLUMNS,
    ROW_FEATURE_EXPRS,
    RAW_TITLE_EXPR,
    derive_features_sql,
    listed,
    scale,
)

FEATURED_SQL = f"WITH {PREPARED_CTES} SELECT {listed(FEATURED_COLUMNS)} FROM featured"

FEATURED_PREVIEW_SQL = f"""
WITH {PREPARED_CTES}
SELECT passenger_id, sex, pclass, title, age, embarked, deck, cabin_known, family_size,
    ticket_group_size, fare_per_person
FROM featured ORDER BY passenger_id LIMIT 5
"""

RECORD_COPIES_SQL = f"""
SELECT min(feed_id) AS first_feed_id, {listed(RAW_COLUMNS)}, count(*) - 1 AS surplus_copies
FROM ({MESSAGES}) GROUP BY ALL
"""

REPEATED_IDS_SQL = f"""
SELECT passenger_id, count(*) AS row_count, count(DISTINCT ({listed(RAW_COLUMNS)})) AS version_count,
    [c FOR c IN [{listed(RAW_COLUMNS, "CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END")}]
        IF c IS NOT NULL] AS differing_columns
FROM ({MESSAGE_RECORDS}) WHERE passenger_id IS NOT NULL GROUP BY passenger_id HAVING count(*) > 1
"""

RAW_TITLE_COUNTS_SQL = f"""
WITH {derive_features_sql(PASSENGERS)}
SELECT spelling IS NOT NULL AS has_match, coalesce(spelling, '') AS raw_title, title,
    count(*) AS passenger_count
FROM (SELECT {RAW_TITLE_EXPR} AS spelling, title FROM derived) GROUP BY ALL
"""

ROW_FEATURES_SQL = f"""
SELECT passenger_id, {ROW_FEATURE_EXPRS}, pclass::VARCHAR AS pclass_label FROM new_passengers
"""

TICKET_GROUP_FARES_SQL = f"""
WITH {derive_features_sql(PASSENGERS)}
SELECT passenger_id, ticket, ticket_group_size, fare_per_person FROM derived
"""

FARES_FILLED_BY_TICKET_SQL = f"""
WITH by_ticket AS (
    SELECT passenger_id, fare AS given, coalesce(fare,
        CASE WHEN ticket IS NOT NULL THEN median(fare) OVER (PARTITION BY ticket) END) AS filled
    FROM (SELECT DISTINCT * FROM ({NEW_PASSENGERS})))
SELECT passenger_id, coalesce(filled, median(filled) OVER ()) AS fare,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN filled IS NOT NULL THEN 'group'
         WHEN fare IS NOT NULL THEN 'overall' ELSE 'none' END AS fill_source
FROM by_ticket
"""

_MODE_FILL_TEMPLATE = """coalesce({0}, (SELECT {0} FROM records WHERE {0} IS NOT NULL
    GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)) AS {0}"""
_CHANGED_FLAG_TEMPLATE = "(filled.{0} IS DISTINCT FROM records.{0})::BIGINT"

MODE_FILLED_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM ({NEW_PASSENGERS})),
filled AS (
    SELECT passenger_id, {listed(["pclass", "sex", "embarked"], _MODE_FILL_TEMPLATE)},
        coalesce(cabin, 'Unknown') AS cabin
    FROM records)
SELECT filled.*, {listed(["pclass", "sex", "embarked", "cabin"], _CHANGED_FLAG_TEMPLATE, " + ")} AS filled_cells
FROM filled JOIN records USING (passenger_id)
"""

IMPUTATION_DETAILS_SQL = f"""
WITH {PREPARED_CTES}
SELECT (SELECT count(*) FROM raw) - count(*) AS duplicate_rows_removed,
    count(*) - count(age) AS age_values_imputed,
    'Median within Sex x Pclass x Title groups; overall median fallback' AS age_imputation,
    count(*) - count(embarked) AS embarked_values_imputed,
    'Mode (' || (SELECT port FROM modes) || ')' AS embarked_imputation,
    'Converted to Deck and CabinKnown; missing decks marked Unknown' AS cabin_handling
FROM derived
"""

AGE_FILL_AUDIT_SQL = f"""
WITH {PREPARED_CTES}
SELECT sex, pclass, title, count(age) AS known_ages, count(*) - count(age) AS missing_ages,
    max(coalesce(group_median, fallback)) AS fill_value, count(group_median) = 0 AS uses_fallback,
    {scale("age", 0)} AS spread_before,
    {scale("coalesce(age, group_median, fallback)", 0)} AS spread_after
FROM derived LEFT JOIN group_medians USING (scope, sex, pclass, title)
LEFT JOIN fallbacks USING (scope) GROUP BY sex, pclass, title
"""

AGE_FILL_BACKTEST_SQL = f"""
WITH {derive_features_sql(PASSENGERS)},
known AS (SELECT *, (passenger_id % 5 + 5) % 5 AS fold FROM derived WHERE age IS NOT NULL),
evidence AS (
    SELECT * FROM (SELECT * EXCLUDE (fold), fold AS own, unnest(range(5)) AS fold FROM known)
    WHERE fold <> own),
guesses AS (
    SELECT fold, age, overall, coalesce(grouped, overall) AS by_group FROM known
    LEFT JOIN (SELECT fold, median(age) AS overall FROM evidence GROUP BY ALL) USING (fold)
    LEFT JOIN (SELECT fold, sex, pclass, title, median(age) AS grouped FROM evidence GROUP BY ALL)
        USING (fold, sex, pclass, title))
SELECT 'overall_median' AS fill_rule, fold, count(*) AS age_count,
    avg(abs(overall - age)) AS mean_abs_error FROM guesses GROUP BY fold
UNION ALL
SELECT 'group_median', fold, count(*), avg(abs(by_group - age)) FROM guesses GROUP BY fold
"""
