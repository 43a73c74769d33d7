"""One-hot encoding with a 0/1 indicator per observed level, no cardinality cap and none dropped.

Levels match exactly and sort by code point. Null and unseen levels encode as all zeros. During
processing, indicators are kept in a single array column so the schema does not depend on the data.
``spread_indicators`` expands the array into named columns for storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    create_map,
    lit,
    row_number,
    stack,
    when,
)

from deckwash.functions import sql_text
from deckwash.functions.names import column, numbered_names, quoted
from deckwash.functions.text import as_label
from deckwash.operators.joins import join_lookup
from deckwash.operators.missing import nan_to_null
from deckwash.workspace import is_small, create_local_table, localize_if_small, stage

INDICATORS = "indicators"
LEVEL_SCHEMA = "feature string, level_name string, position bigint"

# Up to this cardinality, comparing against each level is faster than a lookup join.
FEW_LEVELS = 32


@dataclass(frozen=True)
class Levels:
    """A lookup table of categorical levels, each with a 1-based ``position`` across all categories.

    ``counts`` holds each category's cardinality, in order. Labels are collected to the driver only
    on demand, for example to build column names.
    """

    counts: Mapping[str, int]
    table: DataFrame

    @classmethod
    def number(cls, levels_df: DataFrame, categories: Sequence[str]) -> Levels:
        """Assign positions to distinct (``feature``, ``level_name``) pairs, staging large input."""
        if is_small(levels_df):
            pairs = sorted(
                levels_df.collect(), key=lambda row: (categories.index(row[0]), row[1])
            )
            counts = {name: sum(row[0] == name for row in pairs) for name in categories}
            rows = [(*pair, position) for position, pair in enumerate(pairs, start=1)]
            return cls(
                counts, create_local_table(levels_df.sparkSession, rows, LEVEL_SCHEMA)
            )
        # A single task sorts each category's levels, but one encoded row already holds that many.
        rank = row_number().over(Window.partitionBy("feature").orderBy("level_name"))
        ranked_df = stage(levels_df.withColumn("position", rank))
        counts = dict.fromkeys(categories, 0) | dict(
            ranked_df.groupBy("feature").count().collect()
        )
        offsets = create_map(
            *(lit(item) for pair in _category_offsets(counts).items() for item in pair)
        )
        position = offsets[col("feature")].cast("bigint") + col("position")
        return cls(counts, ranked_df.withColumn("position", position))

    @property
    def total(self) -> int:
        """The total number of indicators."""
        return sum(self.counts.values())

    @cached_property
    def names(self) -> list[str]:
        """The indicator column names, ``<category>_<level>``, in order."""
        return [f"{name}_{level}" for name in self.counts for level in self[name]]

    def of(self, category: str) -> DataFrame:
        """Return ``level_name`` and ``position`` for each level of ``category``."""
        return self.table.filter(col("feature") == category).drop("feature")

    def __getitem__(self, category: str) -> list[str]:
        """Return the sorted labels of ``category``."""
        if self.counts[category] <= FEW_LEVELS:
            return sorted(
                row.level_name for row in self._short_lists if row.feature == category
            )
        return sorted(row.level_name for row in self.of(category).collect())

    @cached_property
    def _short_lists(self) -> list[Row]:
        low_cardinality = [
            name for name, count in self.counts.items() if count <= FEW_LEVELS
        ]
        return self.table.filter(col("feature").isin(low_cardinality)).collect()


def level_cells(
    df: DataFrame, categories: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null category values into ``feature`` and ``level_name``, retaining ``keep``."""
    exprs = [
        expr for name in categories for expr in (lit(name), as_label(column(name)))
    ]
    stacked = stack(lit(len(categories)), *exprs).alias("feature", "level_name")
    return (
        nan_to_null(df)
        .select(*map(column, keep), stacked)
        .filter("level_name IS NOT NULL")
    )


def fit_levels(df: DataFrame, categories: Sequence[str]) -> Levels:
    """Find the distinct levels of each categorical column."""
    if not categories:
        return Levels({}, create_local_table(df.sparkSession, [], LEVEL_SCHEMA))
    return Levels.number(
        localize_if_small(level_cells(df, categories).distinct()), categories
    )


def one_hot(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace the categorical columns with a trailing ``indicators`` array column."""
    high_cardinality = [
        name for name, count in levels.counts.items() if count > FEW_LEVELS
    ]
    indexed_df, positions = _with_positions(df, levels, high_cardinality)
    offsets = _category_offsets(levels.counts)

    def encode_inline(*names: str) -> str:
        equals = "bigint(string({}) <=> {})".format
        return _flag_array_sql(
            [equals(quoted(n), sql_text.string(v)) for n in names for v in levels[n]]
        )

    def encode_by_position(name: str) -> str:
        count = levels.counts[name]
        index = f"int({positions[name]} - {offsets[name]} - 1)"
        return f"""if({positions[name]} IS NULL, array_repeat(0L, {count}), concat(
            array_repeat(0L, {index}), array(1L), array_repeat(0L, {count - 1} - {index})))"""

    arrays = (
        encode_by_position(name) if name in high_cardinality else encode_inline(name)
        for name in levels.counts
    )
    array_sql = (
        f"concat({', '.join(arrays)})"
        if high_cardinality
        else encode_inline(*levels.counts)
    )
    return indexed_df.withColumn(INDICATORS, F.expr(array_sql)).drop(
        *levels.counts, *positions.values()
    )


def hot_indicators(df: DataFrame, levels: Levels) -> DataFrame:
    """Return a sparse ``one_hot``: the indicator count plus the active names and positions."""
    indexed_df, positions = _with_positions(df, levels, list(levels.counts))
    active_names = [
        when(col(position).isNotNull(), concat(lit(f"{name}_"), as_label(column(name))))
        for name, position in positions.items()
    ]
    return indexed_df.select(
        *(column(name) for name in df.columns if name not in levels.counts),
        lit(levels.total).cast("bigint").alias("indicator_count"),
        array_compact(array(*active_names).cast("array<string>")).alias("hot_columns"),
        array_compact(array(*positions.values()).cast("array<bigint>")).alias(
            "hot_positions"
        ),
    )


def decode(df: DataFrame, levels: Levels) -> DataFrame:
    """Invert ``one_hot``. Levels are returned as strings, or null if no indicator is set."""
    for name, offset in _category_offsets(levels.counts).items():
        position = f"array_position(slice({INDICATORS}, {offset + 1}, {levels.counts[name]}), 1L)"
        indexed_df = df.withColumn(
            "_position", F.expr(f"{offset} + nullif({position}, 0)")
        )
        labels_df = levels.of(name).toDF(name, "_position")
        df = join_lookup(indexed_df, labels_df, ["_position"]).drop("_position")
    return df.drop(INDICATORS)


def spread_indicators(df: DataFrame, levels: Levels) -> DataFrame:
    """Expand the ``indicators`` array into one named column per indicator, at the same position."""
    array_index = df.columns.index(INDICATORS)
    before = df.columns[:array_index]
    after = df.columns[array_index + 1 :]
    exprs = [
        f"{INDICATORS}[{index}] AS {quoted(name)}"
        for index, name in enumerate(levels.names)
    ]
    return df.selectExpr(*map(quoted, before), *exprs, *map(quoted, after))


def gather_indicators(df: DataFrame, start: int, count: int) -> DataFrame:
    """Invert ``spread_indicators``: pack ``count`` columns from index ``start`` into the array."""
    names = df.columns
    aliases = numbered_names("cell", len(names))
    end = start + count
    array_sql = _flag_array_sql(aliases[start:end])
    packed_df = df.toDF(*aliases).selectExpr(
        *aliases[:start], array_sql, *aliases[end:]
    )
    return packed_df.toDF(*names[:start], INDICATORS, *names[end:])


def _with_positions(
    df: DataFrame, levels: Levels, categories: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Add a position column per category (null if unmatched) and also return the column names."""
    positions = dict(
        zip(categories, numbered_names("_position", len(categories)), strict=True)
    )
    for name, position in positions.items():
        labelled_df = df.withColumn("_label", as_label(column(name)))
        df = join_lookup(
            labelled_df, levels.of(name).toDF("_label", position), ["_label"]
        ).drop("_label")
    return df, positions


def _category_offsets(counts: Mapping[str, int]) -> dict[str, int]:
    """Return each category's 0-based offset in the indicator array."""
    return dict(zip(counts, accumulate(counts.values(), initial=0), strict=False))


def _flag_array_sql(flags: Sequence[str]) -> str:
    return f"array({', '.join(flags)})" if flags else "CAST(array() AS array<bigint>)"
