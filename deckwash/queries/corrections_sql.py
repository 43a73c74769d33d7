"""DuckDB reference queries for the jobs in ``corrections``."""

from deckwash.queries.common_sql import (
    FEATURED_COLUMNS,
    LATEST_MESSAGES,
    PASSENGERS,
    PREPARED_CTES,
    RAW_COLUMNS,
    listed,
    recipe,
)

CURRENT_PASSENGERS_SQL = f"""
WITH latest AS ({LATEST_MESSAGES})
SELECT * FROM latest
UNION ALL
SELECT DISTINCT *, NULL FROM ({PASSENGERS}) ANTI JOIN latest USING (passenger_id)
"""

CHANGED_FEATURES_SQL = f"""
WITH {PREPARED_CTES}, {recipe(f"SELECT {listed(RAW_COLUMNS)} FROM ({CURRENT_PASSENGERS_SQL})", "new_")}
SELECT passenger_id,
    CASE WHEN passenger_id NOT IN (SELECT passenger_id FROM passengers) THEN 'inserted'
         WHEN passenger_id IN (SELECT passenger_id FROM passenger_feed) THEN 'corrected'
         ELSE 'refitted' END AS change_kind,
    age, embarked, ticket_group_size, fare_per_person
FROM (SELECT {listed(FEATURED_COLUMNS)} FROM new_featured EXCEPT SELECT {listed(FEATURED_COLUMNS)} FROM featured)
"""
