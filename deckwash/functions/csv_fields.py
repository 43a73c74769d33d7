"""Expressions for parsing comma-delimited CSV with double quotes, escaped by doubling.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``7.5d``, so it cannot
identify the invalid records in an external file. These expressions can. All regex quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType

from deckwash.functions.missing import finite_or_null

# Tokens treated as null when they match an entire field. Empty fields are also null.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r',"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)'
_RECORD = r'(?:\A\uFEFF)?+((?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r?\n|\z)'
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def is_blank(record: Column) -> Column:
    """Return true if the record is empty or contains only spaces."""
    return ltrim(record) == ""


def split_records(document: Column) -> Column:
    """Split a file into records, dropping the BOM and blank lines but keeping quoted newlines."""
    records = regexp_extract_all(document, lit(_RECORD), 1)
    return F.filter(records, lambda record: ~is_blank(record))


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return regexp_replace(line, r"\A\uFEFF", "")


def is_well_quoted(record: Column) -> Column:
    """Return true if every field is either fully quoted or contains no quotes."""
    return record.rlike(_WELL_QUOTED)


def split_fields(record: Column) -> Column:
    """Split a validly quoted record into fields, removing outer quotes but keeping whitespace."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_CONTENT), 1)


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*_missing_token_literals()), text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is missing or malformed."""
    if isinstance(data_type, StringType):
        return null_if_missing(text)
    value = text.try_cast(data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), value)
    if isinstance(data_type, DoubleType):
        return finite_or_null(when(text.rlike(_DECIMAL), value))
    return value


def is_unparseable(text: Column, parsed_value: Column) -> Column:
    """Return true if ``parse_value`` returned null for a non-missing field."""
    return parsed_value.isNull() & null_if_missing(text).isNotNull()


def infer_column_type(
    n_rows: Column, n_present: Column, n_int: Column, n_number: Column
) -> Column:
    """Infer a column's type from its counts of rows, non-missing values, integers and numbers.

    Returns bigint if every field is an integer, double if every field is numeric or missing, and
    string otherwise or when there are no rows.
    """
    return (
        when(n_rows == 0, "string")
        .when(n_int == n_rows, "bigint")
        .when(n_number == n_present, "double")
        .otherwise("string")
    )


@cache
def _missing_token_literals() -> tuple[Column, ...]:
    return tuple(lit(token) for token in ("", *MISSING_TOKENS))
