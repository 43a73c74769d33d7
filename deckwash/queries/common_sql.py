"""The passenger preprocessing recipe as DuckDB CTEs, implemented independently of the library.

Every CTE has a ``scope`` column, the grouping key for fitted statistics. It is constant unless
the recipe runs per file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

# The passenger tables' columns at each stage, in order.
COLUMN_TYPES = {
    "passenger_id": "bigint",
    "survived": "bigint",
    "pclass": "bigint",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "bigint",
    "parch": "bigint",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
    "title": "string",
    "family_size": "bigint",
    "is_alone": "bigint",
    "ticket_group_size": "bigint",
    "fare_per_person": "double",
    "cabin_known": "bigint",
    "deck": "string",
}
FEATURED_COLUMNS = list(COLUMN_TYPES)
RAW_COLUMNS = FEATURED_COLUMNS[:12]
UNLABELLED_COLUMNS = [name for name in RAW_COLUMNS if name != "survived"]
CLEANED_COLUMNS = [
    "passenger_id",
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "title",
    "deck",
    "cabin_known",
    "family_size",
    "is_alone",
    "ticket_group_size",
    "fare_per_person",
]
CATEGORICAL_COLUMNS = ["pclass", "sex", "embarked", "title", "deck"]
NUMERIC_COLUMNS = [name for name in CLEANED_COLUMNS if name not in CATEGORICAL_COLUMNS]
SCALED_COLUMNS = [
    "age",
    "sibsp",
    "parch",
    "fare",
    "family_size",
    "ticket_group_size",
    "fare_per_person",
]

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"
RAW_TITLE_EXPR = rf"""CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\.') THEN regexp_replace(
    regexp_extract(name, '^[^,]*,([^.]*)\.', 1), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') END"""
TITLE_EXPR = f"""CASE {RAW_TITLE_EXPR} WHEN 'Mr' THEN 'Mr' WHEN 'Master' THEN 'Master'
    WHEN 'Miss' THEN 'Miss' WHEN 'Mlle' THEN 'Miss' WHEN 'Ms' THEN 'Miss'
    WHEN 'Mrs' THEN 'Mrs' WHEN 'Mme' THEN 'Mrs' ELSE 'Rare' END"""
ROW_FEATURE_EXPRS = f"""{TITLE_EXPR} AS title,
    sibsp + parch + 1 AS family_size,
    coalesce(sibsp + parch = 0, false)::BIGINT AS is_alone,
    (cabin IS NOT NULL)::BIGINT AS cabin_known,
    CASE WHEN cabin <> '' THEN chr(unicode(cabin)) ELSE 'Unknown' END AS deck"""
MULTIPLIERS = "unnest([1.5, 3.0]::DOUBLE[])"


def listed(names: Iterable[str], template: str = "{0}", separator: str = ", ") -> str:
    """Format ``template`` with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def union_all_sql(build_query: Callable[..., str], items: Iterable) -> str:
    """Build one query per item and combine them with UNION ALL."""
    return "\nUNION ALL ".join(f"({build_query(item)})" for item in items)


def nan_to_null_sql(table: str, columns: Iterable[str] = ("*",)) -> str:
    """Build a query that selects ``columns`` from a passenger table, replacing NaN with null."""
    replacements = listed(
        ["age", "fare"], "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"
    )
    return f"SELECT {listed(columns)} FROM (SELECT * REPLACE ({replacements}) FROM {table})"


def round_ratio_half_even(numerator: str, denominator: str, places: int) -> str:
    """Build SQL to round a ratio of non-negative integers half to even in integer arithmetic."""
    scaled = f"(({numerator}) * {10**places})"
    divisor = f"nullif({denominator}, 0)"
    floor = f"({scaled} // {divisor})"
    rounds_up = f"2 * ({scaled} % {divisor}) + {floor} % 2 > {divisor}"
    return f"(({floor} + ({rounds_up})::INT)::DOUBLE / {10**places})"


def round_four_places(expr: str) -> str:
    """Build SQL to round a double's decimal representation half to even at four places."""
    return f"round_even(({expr})::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE"


def rate(condition: str = "true") -> str:
    """Build an aggregate for the rounded survival rate of the rows matching ``condition``."""
    filtered_target = f"(survived) FILTER ({condition})"
    return round_ratio_half_even(f"sum{filtered_target}", f"count{filtered_target}", 4)


def scale(expr: str, if_constant: int = 1) -> str:
    """Build a population standard deviation aggregate, using ``if_constant`` for zero variance."""
    return f"CASE WHEN min({expr}) = max({expr}) THEN {if_constant} ELSE stddev_pop({expr}) END"


def outside_fences(name: str, multiplier: str = "3") -> str:
    """Build an IQR outlier predicate for a column from its ``_q1`` and ``_q3`` columns."""
    margin = f"{multiplier} * ({name}_q3 - {name}_q1)"
    return f"coalesce({name} < {name}_q1 - {margin} OR {name} > {name}_q3 + {margin}, false)"


def quartiles(columns: Iterable[str]) -> str:
    """Build aggregates for the first and third quartiles of each column."""
    return listed(
        columns,
        "quantile_cont({0}, 0.25) AS {0}_q1, quantile_cont({0}, 0.75) AS {0}_q3",
    )


def null_count_sql(columns: Iterable[str]) -> str:
    """Build an aggregate for the total null count across ``columns``."""
    return listed(columns, "count(*) - count({0})", " + ")


def unpivot_categories(table: str, columns: Iterable[str] = CATEGORICAL_COLUMNS) -> str:
    """Build SQL to unpivot non-null categories into ``place``, ``feature`` and ``level_name``."""
    return union_all_sql(
        lambda item: f"""SELECT *, {item[0]} AS place, '{item[1]}' AS feature,
            {item[1]}::VARCHAR AS level_name FROM {table} WHERE {item[1]} IS NOT NULL""",
        enumerate(columns),
    )


def derive_features_sql(source: str, prefix: str = "", scope: str = "0") -> str:
    """Build the ``raw`` and ``derived`` CTEs, which deduplicate ``source`` and add features."""
    return f"""
{prefix}raw AS (SELECT {scope} AS scope, * FROM ({source})),
{prefix}derived AS (
    SELECT *, {ROW_FEATURE_EXPRS},
        CASE WHEN ticket IS NOT NULL THEN count(*) OVER (PARTITION BY scope, ticket) END
            AS ticket_group_size,
        fare / ticket_group_size AS fare_per_person
    FROM (SELECT DISTINCT * FROM {prefix}raw))"""


def impute_sql(table: str, prefix: str = "") -> str:
    """Build a query that imputes ``age`` and ``embarked`` with the fitted medians and mode."""
    return f"""
    SELECT d.* REPLACE (
        coalesce(age, group_median, fallback) AS age, coalesce(embarked, port) AS embarked)
    FROM {table} d
    LEFT JOIN {prefix}group_medians USING (scope, sex, pclass, title)
    LEFT JOIN {prefix}fallbacks USING (scope)
    LEFT JOIN {prefix}modes USING (scope)"""


def flag_outliers_sql(
    table: str, prefix: str = "", multiplier: float | None = 3.0
) -> str:
    """Build a query that adds the fitted quartiles and ``is_outlier`` to a feature table."""
    k = "NULL" if multiplier is None else str(multiplier)
    return f"""SELECT *, {outside_fences("age", k)} OR {outside_fences("fare", k)} AS is_outlier
    FROM {table} LEFT JOIN {prefix}fences USING (scope)"""


def encode(table: str, prefix: str = "") -> str:
    """Build a query that computes z-scores and one-hot ``indicators`` from fitted parameters."""
    return f"""
    SELECT t.* REPLACE ({listed(SCALED_COLUMNS, "({0} - {0}_mean) / {0}_scale AS {0}")}),
        [coalesce(list_contains([{listed(CATEGORICAL_COLUMNS, "'{0}_' || {0}")}], n), false)::BIGINT
            FOR n IN names] AS indicators
    FROM {table} t LEFT JOIN {prefix}scalers USING (scope) LEFT JOIN {prefix}layout USING (scope)"""


def transform(table: str, prefix: str = "") -> str:
    """Build a query that applies the fitted imputation, outlier flagging and encoding."""
    return encode(
        f"({flag_outliers_sql(f'({impute_sql(table, prefix)})', prefix)})", prefix
    )


def recipe(
    source: str, prefix: str = "", scope: str = "0", multiplier: float | None = 3.0
) -> str:
    """Build the CTEs for every stage from ``raw`` to ``model``, including fitted parameters."""
    bounds_template = """{0}_q1 - 3 * ({0}_q3 - {0}_q1) AS {0}_lower,
        {0}_q3 + 3 * ({0}_q3 - {0}_q1) AS {0}_upper"""
    return f"""{derive_features_sql(source, prefix, scope)},
{prefix}group_medians AS (
    SELECT scope, sex, pclass, title, median(age) AS group_median FROM {prefix}derived
    WHERE sex IS NOT NULL AND pclass IS NOT NULL AND age IS NOT NULL GROUP BY ALL),
{prefix}fallbacks AS (
    SELECT scope, median(coalesce(age, group_median)) AS fallback
    FROM {prefix}derived LEFT JOIN {prefix}group_medians USING (scope, sex, pclass, title)
    GROUP BY scope),
{prefix}modes AS (
    SELECT scope, first(embarked ORDER BY n DESC, embarked) AS port
    FROM (SELECT scope, embarked, count(*) AS n FROM {prefix}derived
          WHERE embarked IS NOT NULL GROUP BY ALL)
    GROUP BY scope),
{prefix}featured AS ({impute_sql(f"{prefix}derived", prefix)}),
{prefix}fences AS (
    SELECT scope, {quartiles(["age", "fare"])}, {listed(["age", "fare"], bounds_template)}
    FROM {prefix}featured GROUP BY scope),
{prefix}flagged AS ({flag_outliers_sql(f"{prefix}featured", prefix, multiplier)}),
{prefix}kept AS (SELECT * FROM {prefix}flagged WHERE NOT is_outlier),
{prefix}scalers AS (
    SELECT scope, {listed(SCALED_COLUMNS, f"avg({{0}}) AS {{0}}_mean, {scale('{0}')} AS {{0}}_scale")}
    FROM {prefix}kept GROUP BY scope),
{prefix}levels AS (
    SELECT DISTINCT scope, place, feature, level_name FROM ({unpivot_categories(f"{prefix}kept")})),
{prefix}layout AS (
    SELECT scope, list(feature || '_' || level_name ORDER BY place, level_name) AS names
    FROM {prefix}levels GROUP BY scope),
{prefix}model AS ({encode(f"{prefix}kept", prefix)})"""


PASSENGERS = nan_to_null_sql("passengers")
NEW_PASSENGERS = nan_to_null_sql("new_passengers")
MESSAGES = nan_to_null_sql("passenger_feed")
MESSAGE_RECORDS = nan_to_null_sql("passenger_feed", RAW_COLUMNS)
TRAIN_SPLIT = f"{PASSENGERS} WHERE passenger_id % 5 <> 0"
LATEST_MESSAGES = f"""
    SELECT {listed(RAW_COLUMNS)}, feed_id AS last_feed_id FROM ({MESSAGES}) WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST, feed_id DESC) = 1"""
PREPARED_CTES = recipe(PASSENGERS)
