"""DuckDB reference queries for the jobs in ``ingestion``."""

from string import ascii_lowercase, ascii_uppercase

from deckwash.queries.common_sql import (
    COLUMN_TYPES,
    PASSENGERS,
    RAW_COLUMNS,
    round_ratio_half_even,
    listed,
)

# CSV field values that are parsed as null.
NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
TEXT_COLUMNS = [name for name in RAW_COLUMNS if COLUMN_TYPES[name] == "string"]
RAW_NUMERIC_COLUMNS = [name for name in RAW_COLUMNS if name not in TEXT_COLUMNS]
TOKENS_AS_NULL = listed(
    TEXT_COLUMNS, f"CASE WHEN {{0}} NOT IN {NULL_TOKENS} THEN {{0}} END AS {{0}}"
)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_VALID_QUOTING_EXPR = (
    f"regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')"
)
_SPLIT_FIELDS_EXPR = f"""[CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1)]"""


def _cast_field_sql(field: str, dtype: str) -> str:
    if dtype == "bigint":
        return f"""CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *')
            THEN try_cast({field} AS BIGINT) END"""
    if dtype == "double":
        pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        return f"""CASE WHEN regexp_full_match({field}, '{pattern}')
            AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"""
    return f"CASE WHEN {field} NOT IN {NULL_TOKENS} THEN {field} END"


_CAST_EXPRS = ", ".join(
    f"{_cast_field_sql(f'{name}_text', COLUMN_TYPES[name])} AS {name}"
    for name in RAW_COLUMNS
)
_CAST_FAILURE_TEMPLATE = (
    f"CASE WHEN {{0}} IS NULL AND {{0}}_text NOT IN {NULL_TOKENS} THEN '{{0}}' END"
)

PARSED_LINES_CTES = f"""
texts AS (
    SELECT *, {", ".join(f"fields[{i}] AS {name}_text" for i, name in enumerate(RAW_COLUMNS, start=1))}
    FROM (SELECT *, {_SPLIT_FIELDS_EXPR} AS fields FROM manifest_lines
          WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *'))),
parsed AS (
    SELECT *, coalesce({listed(RAW_NUMERIC_COLUMNS, _CAST_FAILURE_TEMPLATE)}) AS unreadable,
        CASE WHEN NOT {_VALID_QUOTING_EXPR} THEN 'bad_quoting'
             WHEN len(fields) > 12 THEN 'too_many_fields'
             WHEN unreadable IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, {_CAST_EXPRS} FROM texts)),
accepted AS (SELECT file_name, line_no, {listed(RAW_COLUMNS)} FROM parsed WHERE reason IS NULL)"""

# A line starts a new record when the quotes before it are balanced.
_PARSED_FILES_CTES = f"""
pieces AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(
              regexp_replace(csv_text, '^\\x{{FEFF}}', ''), '[^\\n]*\\n|[^\\n]+') AS lines
          FROM manifest_files)),
joined AS (
    SELECT file_id, opening, regexp_replace(string_agg(line, '' ORDER BY place), '\\r?\\n$', '')
        AS line_text
    FROM (SELECT *, max(place) FILTER (balanced) OVER (PARTITION BY file_id ORDER BY place)
              AS opening
          FROM (SELECT *, (sum(quotes) OVER (PARTITION BY file_id ORDER BY place) - quotes) % 2 = 0
                    AS balanced
                FROM (SELECT *, length(line) - length(replace(line, '"', '')) AS quotes
                      FROM pieces)))
    GROUP BY file_id, opening),
records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY opening) - 1 AS record_no,
        {_VALID_QUOTING_EXPR} AS well_quoted, {_SPLIT_FIELDS_EXPR} AS fields
    FROM joined WHERE NOT regexp_full_match(line_text, ' *')),
files AS (
    SELECT file_id, file_name, first(fields ORDER BY record_no) AS header,
        count(record_no) - 1 AS row_count,
        CASE WHEN count(record_no) = 0 THEN 'no_record'
             WHEN NOT bool_and(well_quoted) THEN 'bad_quoting'
             WHEN max(len(fields)) > len(header) THEN 'too_many_fields'
             WHEN list_unique(header) < len(header) THEN 'repeated_header' END AS fault
    FROM manifest_files LEFT JOIN records USING (file_id) GROUP BY file_id, file_name),
body AS (SELECT * FROM records WHERE record_no > 0)"""

_NORMALIZED_HEADER_EXPR = (
    f"""[translate(h, '{ascii_uppercase}_', '{ascii_lowercase}') FOR h IN header]"""
)
_VALID_HEADER_EXPR = listed(
    RAW_COLUMNS, "len([n FOR n IN names IF n = replace('{0}', '_', '')]) = 1", " AND "
)
_FIELDS_BY_NAME_EXPRS = listed(
    RAW_COLUMNS, "fields[list_position(names, replace('{0}', '_', ''))] AS {0}_text"
)

# Parse both voyage manifests and agency files, matching columns by normalized header name.
PARSED_BY_HEADER_CTES = f"""{_PARSED_FILES_CTES},
export_headers AS (
    SELECT file_name, {_SPLIT_FIELDS_EXPR} AS header
    FROM (SELECT file_name, regexp_replace(line_text, '^\\x{{FEFF}}', '') AS line_text
          FROM manifest_lines WHERE line_no = 1)
    WHERE {_VALID_QUOTING_EXPR}),
headed AS (
    SELECT true AS is_strict, header, {_SPLIT_FIELDS_EXPR} AS fields
    FROM manifest_lines JOIN export_headers USING (file_name)
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *') AND {_VALID_QUOTING_EXPR}
    UNION ALL SELECT false, header, fields FROM body JOIN files USING (file_id)
    WHERE fault IS NULL),
listed AS (
    SELECT {listed(RAW_COLUMNS)}
    FROM (SELECT *, {_CAST_EXPRS}
          FROM (SELECT is_strict, {_FIELDS_BY_NAME_EXPRS} FROM (SELECT *, {_NORMALIZED_HEADER_EXPR} AS names FROM headed)
                WHERE len(fields) <= len(names) AND {_VALID_HEADER_EXPR}))
    WHERE NOT is_strict OR coalesce({listed(RAW_NUMERIC_COLUMNS, _CAST_FAILURE_TEMPLATE)}) IS NULL)"""

ACCEPTED_LINES_SQL = f"WITH {PARSED_LINES_CTES} SELECT * FROM accepted"

REJECTED_LINES_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT file_name, line_no, line_text, reason,
    CASE WHEN reason = 'bad_number' THEN unreadable END AS bad_column
FROM parsed WHERE reason IS NOT NULL
"""

INFERRED_TYPES_SQL = f"""
WITH {_PARSED_FILES_CTES},
headers AS (
    SELECT file_id, row_count, unnest(header) AS column_name,
        generate_subscripts(header, 1) AS ordinal
    FROM files WHERE fault IS NULL)
SELECT file_id, ordinal, column_name,
    CASE WHEN row_count = 0 THEN 'string'
         WHEN count({_cast_field_sql("field", "bigint")}) = row_count THEN 'bigint'
         WHEN count({_cast_field_sql("field", "double")}) = count({_cast_field_sql("field", "string")}) THEN 'double'
         ELSE 'string' END AS inferred_type,
    row_count, row_count - count({_cast_field_sql("field", "string")}) AS missing_count
FROM (SELECT headers.*, fields[ordinal] AS field FROM headers LEFT JOIN body USING (file_id))
GROUP BY file_id, ordinal, column_name, row_count
"""

FILE_PROFILES_SQL = f"""
WITH {_PARSED_FILES_CTES},
cells AS (
    SELECT *, CASE inferred_type WHEN 'bigint' THEN ({_cast_field_sql("field", "bigint")})::VARCHAR
        WHEN 'double' THEN ({_cast_field_sql("field", "double")})::VARCHAR
        ELSE {_cast_field_sql("field", "string")} END AS shown
    FROM (SELECT typed.*, record_no, fields[ordinal] AS field
          FROM ({INFERRED_TYPES_SQL}) typed LEFT JOIN body USING (file_id)))
SELECT file_id, ordinal, column_name, inferred_type AS dtype, row_count,
    count(shown) AS non_null_count, missing_count,
    {round_ratio_half_even("100 * missing_count", "row_count", 2)} AS missing_percent,
    count(DISTINCT CASE WHEN inferred_type = 'double' AND shown = '-0.0' THEN '0.0' ELSE shown END)
        AS unique_values,
    coalesce(first(shown ORDER BY record_no) FILTER (shown IS NOT NULL), '') AS example_value
FROM cells GROUP BY file_id, ordinal, column_name, inferred_type, row_count, missing_count
"""

RECORDS_BY_HEADER_SQL = f"""
WITH {_PARSED_FILES_CTES},
texts AS (
    SELECT file_id, record_no, {listed(RAW_COLUMNS, "fields[list_position(header, '{0}')] AS {0}_text")}
    FROM body JOIN files USING (file_id) WHERE fault IS NULL)
SELECT file_id, record_no, {listed(RAW_COLUMNS)},
    list_count([{listed(RAW_NUMERIC_COLUMNS, _CAST_FAILURE_TEMPLATE)}]) AS unreadable_fields
FROM (SELECT *, {_CAST_EXPRS} FROM texts)
"""

UNREADABLE_FILES_SQL = f"""
WITH {_PARSED_FILES_CTES} SELECT file_id, file_name, fault FROM files WHERE fault IS NOT NULL
"""

EXPORTED_PASSENGERS_SQL = f"SELECT * REPLACE ({TOKENS_AS_NULL}) FROM ({PASSENGERS})"
