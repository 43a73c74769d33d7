"""DuckDB reference queries for the jobs in ``profiling``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from deckwash.queries.common_sql import (
    CATEGORICAL_COLUMNS,
    CLEANED_COLUMNS,
    COLUMN_TYPES,
    NEW_PASSENGERS,
    NUMERIC_COLUMNS,
    PASSENGERS,
    PREPARED_CTES,
    RAW_COLUMNS,
    UNLABELLED_COLUMNS,
    round_ratio_half_even,
    unpivot_categories,
    rate,
    union_all_sql,
)
from deckwash.queries.ingestion_sql import PARSED_LINES_CTES

_STAGES = {"before": "raw", "after": "kept"}


def missing_counts_sql(
    table: str, columns: Sequence[str], types: dict[str, str] = COLUMN_TYPES
) -> str:
    """Build SQL for each column's ordinal position, name, type and missing-value count."""
    return union_all_sql(
        lambda column: f"""SELECT {columns.index(column) + 1}::BIGINT AS ordinal,
            '{column}' AS column_name, '{types[column]}' AS dtype, count(*) AS row_count,
            count(*) - count({column}) AS missing_count,
            {round_ratio_half_even("100 * missing_count", "row_count", 2)} AS missing_percent FROM {table}""",
        columns,
    )


def quality_report_sql(table: str, columns: Sequence[str]) -> str:
    """Build SQL for the quality report, selecting example values by ascending ID."""
    return union_all_sql(
        lambda column: f"""SELECT '{column}' AS column_name, '{COLUMN_TYPES[column]}' AS dtype,
            count(*) AS row_count, count({column}) AS non_null_count,
            row_count - non_null_count AS missing_count,
            {round_ratio_half_even("100 * missing_count", "row_count", 2)} AS missing_percent,
            count(DISTINCT {column}) AS unique_values,
            coalesce(arg_min({column}, passenger_id)::VARCHAR, '') AS example_value FROM {table}""",
        columns,
    )


def histogram_sql(table: str, column: str) -> str:
    """Build SQL for a 25-bin histogram of a column."""
    return f"""
    SELECT '{column}' AS feature, bin, lo + (bin - 1) * width AS bin_low,
        lo + bin * width AS bin_high,
        (SELECT count(*) FROM {table} WHERE {column} >= lo + (bin - 1) * width
            AND (bin = 25 OR {column} < lo + bin * width)) AS row_count
    FROM (SELECT lo, (hi - lo) / 25 AS width, unnest(range(1, 26)) AS bin
          FROM (SELECT CASE WHEN min({column}) = max({column}) THEN 0.5 ELSE 0 END::DOUBLE AS margin,
                    min({column}) - margin AS lo, max({column}) + margin AS hi FROM {table})
          WHERE lo IS NOT NULL)"""


def _boxplot_sql(stage: str, column: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, '{column}' AS feature, whisker_low, q1, middle AS median, q3,
        whisker_high, count(*) FILTER (x < whisker_low OR x > whisker_high) AS flier_count
    FROM (SELECT *,
              least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) OVER ()) AS whisker_low,
              greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) OVER ()) AS whisker_high
          FROM (SELECT {column} AS x, quantile_cont({column}, 0.25) OVER () AS q1,
                    median({column}) OVER () AS middle, quantile_cont({column}, 0.75) OVER () AS q3
                FROM {_STAGES[stage]}))
    GROUP BY ALL"""


RAW_INSPECTION_SQL = f"""
WITH raw AS ({PASSENGERS})
SELECT column_name, ordinal, dtype, missing_count, missing_percent,
    row_number() OVER (ORDER BY missing_count DESC, ordinal) AS missing_rank,
    row_count, count(*) OVER () AS column_count,
    row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS duplicate_rows
FROM ({missing_counts_sql("raw", RAW_COLUMNS)})
"""

RAW_QUALITY_SQL = f"WITH raw AS ({PASSENGERS}) {quality_report_sql('raw', RAW_COLUMNS)}"

CLEANED_QUALITY_SQL = (
    f"WITH {PREPARED_CTES} {quality_report_sql('kept', CLEANED_COLUMNS)}"
)

QUALITY_BY_FILE_SQL = f"WITH {PARSED_LINES_CTES} " + union_all_sql(
    lambda column: f"""SELECT file_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS missing_count, missing_count / row_count AS missing_share,
        count(DISTINCT {column}) AS unique_values,
        coalesce(arg_min({column}, line_no)::VARCHAR, '') AS example_value
        FROM accepted GROUP BY file_name""",
    RAW_COLUMNS,
)

MISSING_BY_STAGE_SQL = f"""
WITH {PREPARED_CTES}
SELECT 'before' AS stage, ordinal, column_name, missing_count, missing_percent
FROM ({missing_counts_sql("raw", RAW_COLUMNS)})
UNION ALL
SELECT 'after', ordinal, column_name, missing_count, missing_percent
FROM ({missing_counts_sql("model", NUMERIC_COLUMNS)})
UNION ALL
SELECT 'after', 11 + generate_subscripts(names, 1), unnest(names), 0, 0 FROM layout
"""

INCOMPLETE_COLUMNS_SQL = f"""
WITH raw AS ({NEW_PASSENGERS})
SELECT row_number() OVER (ORDER BY missing_count DESC, ordinal) AS missing_rank,
    column_name, missing_count, missing_count / row_count AS missing_share
FROM ({missing_counts_sql("raw", UNLABELLED_COLUMNS)}) WHERE missing_count > 0
"""

CLASS_BALANCE_SQL = f"WITH {PREPARED_CTES} " + union_all_sql(
    lambda pair: f"""SELECT '{pair[0]}' AS stage, {pair[1]}::BIGINT AS label,
        count(*) FILTER (survived = {pair[1]}) AS row_count, {rate()} AS target_rate
        FROM {_STAGES[pair[0]]}""",
    product(_STAGES, (0, 1)),
)

BOXPLOTS_SQL = f"WITH {PREPARED_CTES} " + union_all_sql(
    lambda pair: _boxplot_sql(*pair), product(_STAGES, ("age", "fare"))
)

SCALING_HISTOGRAMS_SQL = f"""
WITH {PREPARED_CTES},
readable AS ({histogram_sql("kept", "age")} UNION ALL {histogram_sql("kept", "fare")}),
processed AS ({histogram_sql("model", "age")} UNION ALL {histogram_sql("model", "fare")})
SELECT 'readable' AS stage, * FROM readable
UNION ALL
SELECT 'processed', feature, bin, processed.bin_low, processed.bin_high, readable.row_count
FROM processed JOIN readable USING (feature, bin)
"""

SURVIVAL_BY_LEVEL_SQL = f"""
WITH {PREPARED_CTES}
SELECT feature, level_name, count(*) AS passenger_count,
    count(*) FILTER (survived = 1) AS survivor_count, avg(survived) AS survival_rate
FROM ({unpivot_categories("kept", [*CATEGORICAL_COLUMNS, "cabin_known", "is_alone"])}) GROUP BY ALL
"""
