"""DuckDB reference queries for the jobs in ``screening``."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from deckwash.queries.common_sql import (
    CLEANED_COLUMNS,
    FEATURED_COLUMNS,
    MULTIPLIERS,
    PASSENGERS,
    PREPARED_CTES,
    derive_features_sql,
    round_four_places,
    listed,
    outside_fences,
    quartiles,
    rate,
    union_all_sql,
)

OUTLIER_REASON_EXPR = f"""concat_ws(', ', CASE WHEN {outside_fences("age")} THEN 'age' END,
    CASE WHEN {outside_fences("fare")} THEN 'fare' END) AS outlier_reason"""

_FLAGGED_BY_MULTIPLIER = f"""(
    SELECT *, {outside_fences("age", "iqr_multiplier")} OR {outside_fences("fare", "iqr_multiplier")} AS removed
    FROM (SELECT *, {MULTIPLIERS} AS iqr_multiplier FROM flagged))"""


def fence_report_sql(
    table: str, columns: Iterable[str], multipliers: Iterable[float]
) -> str:
    """Build SQL for unrounded quartiles, fences and outlier counts per column and multiplier."""

    def fence_row_sql(column: str, multiplier: float) -> str:
        return f"""
        SELECT *, (SELECT count(*) FROM {table} WHERE {column} < lower_bound OR {column} > upper_bound)
            AS outlier_rows
        FROM (SELECT '{column}' AS feature, {multiplier}::DOUBLE AS iqr_multiplier,
                  count({column}) AS value_count, quantile_cont({column}, 0.25) AS q1,
                  quantile_cont({column}, 0.75) AS q3, q1 - iqr_multiplier * (q3 - q1) AS lower_bound,
                  q3 + iqr_multiplier * (q3 - q1) AS upper_bound FROM {table})"""

    return union_all_sql(
        lambda pair: fence_row_sql(*pair), product(columns, multipliers)
    )


CLEANED_SQL = f"WITH {PREPARED_CTES} SELECT {listed(CLEANED_COLUMNS)} FROM kept"

REMOVED_SQL = f"""
WITH {PREPARED_CTES} SELECT {listed(FEATURED_COLUMNS)}, {OUTLIER_REASON_EXPR} FROM flagged WHERE is_outlier
"""

OUTLIER_SUMMARY_SQL = f"""
WITH {PREPARED_CTES}
SELECT feature, iqr_multiplier,
    {listed(["q1", "q3", "iqr", "lower_bound", "upper_bound"], round_four_places("{0}") + " AS {0}")},
    outlier_rows, iqr_multiplier = 3 AS used_for_removal
FROM (SELECT *, q3 - q1 AS iqr FROM ({fence_report_sql("featured", ["age", "fare"], [1.5, 3.0])}))
"""

OUTLIER_FLAGS_SQL = f"""
WITH {derive_features_sql(PASSENGERS)}
SELECT passenger_id,
    {outside_fences("age", "1.5")} AS age_outlier, {outside_fences("fare", "1.5")} AS fare_outlier,
    age_outlier OR fare_outlier AS any_outlier,
    {outside_fences("age")} AS age_extreme, {outside_fences("fare")} AS fare_extreme,
    age_extreme OR fare_extreme AS any_extreme
FROM derived JOIN (SELECT scope, {quartiles(["age", "fare"])} FROM derived GROUP BY scope)
USING (scope)
"""

POLICY_IMPACT_SQL = f"""
WITH {PREPARED_CTES}
SELECT iqr_multiplier, count(*) FILTER (removed) AS rows_removed,
    count(*) FILTER (NOT removed) AS rows_kept, {rate("NOT removed")} AS target_rate,
    (SELECT {rate()} FROM raw) AS target_rate_before
FROM {_FLAGGED_BY_MULTIPLIER} GROUP BY iqr_multiplier
"""

SEGMENT_IMPACT_SQL = f"""
WITH {PREPARED_CTES}
SELECT iqr_multiplier, pclass, sex, count(*) FILTER (removed) AS rows_removed,
    count(*) FILTER (NOT removed) AS rows_kept, avg(survived) FILTER (removed) AS rate_removed,
    avg(survived) FILTER (NOT removed) AS rate_kept
FROM {_FLAGGED_BY_MULTIPLIER} GROUP BY ALL
"""

CLASS_FENCES_SQL = f"""
WITH {derive_features_sql(PASSENGERS)},
priced AS (SELECT * FROM derived WHERE fare IS NOT NULL),
classes AS (
    SELECT pclass, count(*) AS fare_count, quantile_cont(fare, 0.25) AS q1,
        quantile_cont(fare, 0.75) AS q3, q1 - 3 * (q3 - q1) AS lower_bound,
        q3 + 3 * (q3 - q1) AS upper_bound
    FROM priced GROUP BY pclass)
SELECT classes.*, count(*) FILTER (fare NOT BETWEEN lower_bound AND upper_bound) AS class_outliers,
    count(*) FILTER ({outside_fences("fare")}) AS overall_outliers,
    count(*) FILTER ({outside_fences("fare")} AND fare NOT BETWEEN lower_bound AND upper_bound)
        AS both_outliers
FROM priced JOIN classes ON priced.pclass = classes.pclass
JOIN (SELECT scope, {quartiles(["fare"])} FROM priced GROUP BY scope) USING (scope)
GROUP BY ALL
"""

_WINDOWED_QUARTILES = listed(
    ["age", "fare"],
    "quantile_cont({0}, 0.25) OVER same AS {0}_q1, quantile_cont({0}, 0.75) OVER same AS {0}_q3",
)
_FLAGGED_ROWS = f"""
    SELECT *, {outside_fences("age")} OR {outside_fences("fare")} AS removed
    FROM (SELECT *, {_WINDOWED_QUARTILES} FROM remaining WINDOW same AS (PARTITION BY round_no))"""

TRIMMING_HISTORY_SQL = f"""
WITH RECURSIVE {PREPARED_CTES},
remaining AS (
    SELECT 1::BIGINT AS round_no, age, fare FROM featured
    UNION ALL
    (SELECT round_no + 1, age, fare FROM ({_FLAGGED_ROWS})
     QUALIFY bool_or(removed) OVER () AND NOT removed))
SELECT round_no, count(*) AS rows_in, count(*) FILTER (removed) AS rows_removed,
    max(age_q1 - 3 * (age_q3 - age_q1)) AS age_lower,
    max(age_q3 + 3 * (age_q3 - age_q1)) AS age_upper,
    max(fare_q1 - 3 * (fare_q3 - fare_q1)) AS fare_lower,
    max(fare_q3 + 3 * (fare_q3 - fare_q1)) AS fare_upper
FROM ({_FLAGGED_ROWS}) GROUP BY round_no
"""

LINEITEM_FENCES_SQL = f"""
WITH finite AS (
    SELECT {listed(["l_quantity", "l_extendedprice"], "CASE WHEN isfinite({0}) THEN {0} END {0}")}
    FROM lineitem),
measures AS (SELECT *, l_extendedprice / nullif(l_quantity, 0) AS unit_price FROM finite)
{fence_report_sql("measures", ["l_quantity", "l_extendedprice", "unit_price"], [1.5, 3.0])}
"""
