"""Fixed-size row hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sha2, to_json, unhex

from deckwash.functions.names import quoted

# Serialize timestamps at full precision in UTC so that hashes don't depend on session config.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def record_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 row hash over ``columns``, treating -0.0 and 0.0 as equal."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    fields = [
        f"{quoted(name)}{' + 0' if name in float_columns else ''} AS `{index}`"
        for index, name in enumerate(columns)
    ]
    return unhex(sha2(to_json(expr(f"struct({', '.join(fields)})"), JSON_OPTIONS), 256))
