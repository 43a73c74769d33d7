"""DuckDB reference queries for the jobs in ``encoding``."""

from deckwash.queries.common_sql import (
    NEW_PASSENGERS,
    NUMERIC_COLUMNS,
    PASSENGERS,
    PREPARED_CTES,
    SCALED_COLUMNS,
    TRAIN_SPLIT,
    derive_features_sql,
    unpivot_categories,
    listed,
    outside_fences,
    quartiles,
    recipe,
    scale,
    union_all_sql,
    transform,
)

_NEW_PASSENGER_CTES = derive_features_sql(NEW_PASSENGERS, "new_")
_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
Z_SCORE_TEMPLATE = """({0} - avg({0}) OVER ()) / CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 1
    ELSE stddev_pop({0}) OVER () END AS {0}"""

MODEL_TABLE_SQL = (
    f"WITH {PREPARED_CTES} SELECT {listed(NUMERIC_COLUMNS)}, indicators FROM model"
)

SCALER_PARAMETERS_SQL = f"WITH {PREPARED_CTES} " + union_all_sql(
    lambda name: f"""SELECT '{name}' AS feature, {name}_mean AS mean_used_by_scaler,
        {name}_scale AS scale_used_by_scaler FROM scalers""",
    SCALED_COLUMNS,
)

ONE_HOT_INDICATORS_SQL = f"""
WITH {_NEW_PASSENGER_CTES},
cells AS ({unpivot_categories("new_derived", ["pclass", "sex", "embarked", "deck"])}),
placed AS (SELECT *, dense_rank() OVER (ORDER BY place, level_name) AS position FROM cells)
SELECT passenger_id, (SELECT max(position) FROM placed) AS indicator_count,
    list(feature || '_' || level_name ORDER BY position) AS hot_columns,
    list(position ORDER BY position) AS hot_positions
FROM placed GROUP BY passenger_id
"""

LINEITEM_Z_SCORES_SQL = f"""
SELECT l_orderkey, l_linenumber, {listed(_MEASURES, Z_SCORE_TEMPLATE)}
FROM (SELECT * REPLACE ({listed(_MEASURES, "CASE WHEN isfinite({0}) THEN {0} END AS {0}")})
      FROM lineitem)
"""

_FENCE_VALUES_TEMPLATE = """SELECT 'lower_fence', '{0}', '', {0}_lower FROM fences
    UNION ALL SELECT 'upper_fence', '{0}', '', {0}_upper FROM fences"""
_SCALER_VALUES_TEMPLATE = """SELECT 'mean', '{0}', '', {0}_mean FROM scalers
    UNION ALL SELECT 'scale', '{0}', '', {0}_scale FROM scalers"""

FITTED_VALUES_SQL = f"""
WITH {PREPARED_CTES}
SELECT * FROM (
    SELECT 'group_median' AS kind, 'age' AS feature, concat_ws('|', sex, pclass, title) AS label,
        group_median AS fitted_value FROM group_medians
    UNION ALL SELECT 'fallback_median', 'age', '', fallback FROM fallbacks
    UNION ALL SELECT 'mode', 'embarked', port, NULL FROM modes
    UNION ALL {listed(["age", "fare"], _FENCE_VALUES_TEMPLATE, " UNION ALL ")}
    UNION ALL {listed(SCALED_COLUMNS, _SCALER_VALUES_TEMPLATE, " UNION ALL ")}
    UNION ALL SELECT 'level', feature, level_name, row_number() OVER (ORDER BY place, level_name)
    FROM levels)
WHERE kind = 'mode' OR fitted_value IS NOT NULL
"""

TRANSFORMED_NEW_PASSENGERS_SQL = f"""
WITH {PREPARED_CTES}, {_NEW_PASSENGER_CTES}
SELECT passenger_id, {listed(NUMERIC_COLUMNS[2:])}, indicators, is_outlier FROM ({transform("new_derived")})
"""

TRAIN_AND_TEST_SQL = f"""
WITH {recipe(TRAIN_SPLIT)}, {derive_features_sql(f"{PASSENGERS} WHERE passenger_id % 5 = 0", "test_")}
SELECT {listed(NUMERIC_COLUMNS)}, indicators, 'train' AS side, is_outlier FROM model
UNION ALL
SELECT {listed(NUMERIC_COLUMNS)}, indicators, 'test', is_outlier FROM ({transform("test_derived")})
"""

LEAKAGE_GAP_SQL = f"WITH {PREPARED_CTES}, {recipe(TRAIN_SPLIT, 'train_')} " + union_all_sql(
    lambda name: f"""SELECT '{name}' AS feature,
        a.{name}_mean AS mean_all, a.{name}_scale AS scale_all,
        t.{name}_mean AS mean_train, t.{name}_scale AS scale_train,
        (mean_all - mean_train) / scale_train AS mean_gap, scale_all / scale_train AS scale_ratio
        FROM scalers a LEFT JOIN train_scalers t USING (scope)""",
    SCALED_COLUMNS,
)

UNSEEN_LEVELS_SQL = f"""
WITH {PREPARED_CTES}, {_NEW_PASSENGER_CTES}
SELECT feature, level_name, count(*) AS passenger_count, min(passenger_id) AS first_passenger_id
FROM ({unpivot_categories("new_derived")}) ANTI JOIN levels USING (feature, level_name) GROUP BY ALL
"""


def _drift_sql(name: str) -> str:
    inlier_expr = f"CASE WHEN NOT {outside_fences(name)} THEN {name} END"

    def profile_sql(table: str) -> str:
        return f"""(
        SELECT scope, 1 - count({name}) / count(*) AS missing_share,
            count(*) FILTER ({outside_fences(name)}) / nullif(count({name}), 0) AS outlier_share,
            avg({inlier_expr}) AS mean, {scale(inlier_expr)} AS scale
        FROM {table} JOIN (SELECT scope, {quartiles([name])} FROM derived GROUP BY scope)
        USING (scope) GROUP BY scope)"""

    return f"""
    SELECT '{name}' AS feature,
        o.missing_share AS old_missing_share, n.missing_share AS new_missing_share,
        o.outlier_share AS old_outlier_share, n.outlier_share AS new_outlier_share,
        o.mean AS old_mean, n.mean AS new_mean, o.scale AS old_scale,
        (n.mean - o.mean) / o.scale AS mean_shift
    FROM {profile_sql("derived")} o JOIN {profile_sql("new_derived")} n USING (scope)"""


DRIFT_SQL = (
    f"WITH {derive_features_sql(PASSENGERS)}, {_NEW_PASSENGER_CTES} "
    + union_all_sql(_drift_sql, ["age", "sibsp", "parch", "fare"])
)

FEATURE_CORRELATIONS_SQL = f"""
WITH {PREPARED_CTES},
cells AS (
    SELECT passenger_id, unnest(labels) AS label, generate_subscripts(labels, 1) AS ordinal,
        unnest([{listed(NUMERIC_COLUMNS[1:], "{0}::DOUBLE")}] || indicators::DOUBLE[]) AS cell
    FROM (SELECT model.*, [{listed(NUMERIC_COLUMNS[1:], "'{0}'")}] || names AS labels
          FROM model JOIN layout USING (scope)))
SELECT a.ordinal AS ordinal_a, b.ordinal AS ordinal_b, a.label AS column_a, b.label AS column_b,
    count(a.cell + b.cell) AS row_count,
    CASE WHEN min(a.cell + 0 * b.cell) < max(a.cell + 0 * b.cell)
        AND min(b.cell + 0 * a.cell) < max(b.cell + 0 * a.cell)
        THEN corr(a.cell, b.cell) END AS correlation
FROM cells a JOIN cells b ON a.passenger_id = b.passenger_id AND a.ordinal < b.ordinal
GROUP BY 1, 2, 3, 4
"""
