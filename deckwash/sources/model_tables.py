"""Write model tables in the wide format downstream tools expect: one column per indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deckwash.operators import encoding
from deckwash.sources.files import write_parquet

# Above this many indicators, rebuilding the array from stored columns costs more than re-encoding.
WIDE_INDICATOR_THRESHOLD = 100


def write_model_table(df: DataFrame, levels: encoding.Levels, path: str) -> DataFrame:
    """Write ``df`` as wide Parquet and return the same rows with indicators in one array column."""
    stored_df = write_parquet(encoding.spread_indicators(df, levels), path)
    if levels.total > WIDE_INDICATOR_THRESHOLD:
        return df
    start_index = df.columns.index(encoding.INDICATORS)
    return encoding.gather_indicators(stored_df, start_index, levels.total)
