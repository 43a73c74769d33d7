"""Per-column data quality report for tables of any schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, to_json, when

from deckwash.functions.names import column, numbered_names, quoted
from deckwash.functions.numbers import percent, format_plain_decimal
from deckwash.operators.missing import nan_to_null
from deckwash.workspace import coalesce_if_small, pin

WEIGHT_COLUMN = "_cells"


def quality_report(
    df: DataFrame,
    order_by: str | None = None,
    *,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Report each column's type, missing count, exact distinct count and an example value.

    With ``by``, the report has one row per group and column. The example is the first non-missing
    value in ``order_by`` order, or the minimum if ``order_by`` is not set. It is an empty string
    if there are no values.

    The table is scanned once. Grouping by column and value distributes high-cardinality columns
    across all tasks and reduces low-cardinality columns before the shuffle.
    """
    names = list(columns or (name for name in df.columns if name not in by))
    dtypes = dict(df.dtypes)
    counts = _with_totals(
        _value_counts(_cast_unorderable_to_string(df), names, by, order_by)
    )
    return _build_quality_report(counts, {name: dtypes[name] for name in names}, by)


@dataclass(frozen=True)
class QualityStats:
    """Statistics from the quality report scan, which other reports can reuse without rescanning.

    ``counts`` has one row per distinct value of each ``listed`` column, and one per other column.
    """

    counts: DataFrame
    dtypes: Mapping[str, str]
    listed: Mapping[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: str | None, listed: Iterable[str]
    ) -> QualityStats:
        """Profile all columns, retaining per-value counts for the ``listed`` columns."""
        names = df.columns
        orderable_df = _cast_unorderable_to_string(df)
        slots = _slots(orderable_df.dtypes)
        positions = {name: names.index(name) for name in listed}
        is_listed = col("position").isin(list(positions.values()))
        listed_values = [
            when(is_listed, col(slot)).alias(slot) for slot in slots.values()
        ]
        counts = _with_totals(_value_counts(orderable_df, names, (), order_by))
        select_exprs = {
            name: f"if(position = {index}, {slots[orderable_df.dtypes[index][1]]}, NULL) AS {quoted(name)}"
            for name, index in positions.items()
        }
        return cls(
            pin(_add_up(counts.groupBy("position", *listed_values))),
            dict(df.dtypes),
            select_exprs,
        )

    def quality_report(self) -> DataFrame:
        """Build the table's `quality_report` from the precomputed counts."""
        return _build_quality_report(coalesce_if_small(self.counts), self.dtypes, ())

    def values(self, columns: Iterable[str] | None = None) -> DataFrame:
        """Return value counts for the given listed columns (all listed columns by default).

        Each row holds one value of one column, with its frequency in WEIGHT_COLUMN. When the
        counts are read from storage, pages that hold only other columns' counts are skipped.
        """
        select_exprs = (
            self.listed
            if columns is None
            else {name: self.listed[name] for name in columns}
        )
        positions = [
            index for index, name in enumerate(self.dtypes) if name in select_exprs
        ]
        counts = coalesce_if_small(self.counts.filter(col("position").isin(positions)))
        return counts.selectExpr(
            *select_exprs.values(), f"row_count AS {WEIGHT_COLUMN}"
        )


def _build_quality_report(
    totals: DataFrame, dtypes: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    keys = numbered_names("key", len(by))
    slots = [
        field
        for field in totals.schema["example"].dataType
        if field.name.startswith("slot")
    ]
    examples = [
        _cast_to_string(col(f"example.{s.name}"), s.dataType.simpleString())
        for s in slots
    ]
    return _add_up(totals.groupBy(*keys, "position")).select(
        *(col(key).alias(name) for key, name in zip(keys, by, strict=True)),
        expr("bigint(position + 1) AS ordinal"),
        get(lit(list(dtypes)), "position").alias("column_name"),
        get(lit(list(dtypes.values())), "position").alias("dtype"),
        "row_count",
        expr("row_count - missing_count AS non_null_count"),
        "missing_count",
        percent(col("missing_count"), col("row_count")).alias("missing_percent"),
        "unique_values",
        coalesce(*examples, lit("")).alias("example_value"),
    )


def _value_counts(
    df: DataFrame, names: Sequence[str], by: Sequence[str], order_by: str | None
) -> DataFrame:
    """Compute the count ``n`` and ``first_seen`` for each group, column position and value."""
    dtypes = dict(df.dtypes)
    slots = _slots((name, dtypes[name]) for name in names)
    group_keys = [*numbered_names("key", len(by)), "position", *slots.values()]
    stack_sql = _unpivot_sql(names, [dtypes[name] for name in names], list(slots))
    counts = (
        df.selectExpr(
            *map(quoted, by), stack_sql, quoted(order_by) if order_by else "0"
        )
        .toDF(*group_keys, "place")
        .groupBy(*group_keys)
        .agg(expr("count(1) AS n"), expr("min(place) AS first_seen"))
    )
    if by:
        return counts
    # Add a zero count per column so that an empty table still reports all its columns.
    positions = df.sparkSession.range(0, len(names), numPartitions=1)
    zero_counts = positions.selectExpr("int(id) AS position", "0L AS n")
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def _with_totals(counts: DataFrame) -> DataFrame:
    """Add each value's contribution to its column's report metrics."""
    slots = [name for name in counts.columns if name.startswith("slot")]
    is_present = " OR ".join(f"{slot} IS NOT NULL" for slot in slots)
    example_sql = f"struct(first_seen IS NULL, first_seen, {', '.join(slots)})"
    return counts.selectExpr(
        "*",
        "n AS row_count",
        f"if({is_present}, 0, n) AS missing_count",
        f"bigint({is_present}) AS unique_values",
        f"if({is_present}, {example_sql}, NULL) AS example",
    )


def _add_up(grouped: GroupedData) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("row_count", "missing_count", "unique_values")
    )
    return grouped.agg(*sums, F.min("example").alias("example"))


def _slots(dtypes: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each distinct data type to its slot, the column that holds its unpivoted values."""
    types = list(dict.fromkeys(dtype for _, dtype in dtypes))
    return dict(zip(types, numbered_names("slot", len(types)), strict=True))


def _cast_unorderable_to_string(df: DataFrame) -> DataFrame:
    """Serialize maps and variants to JSON, as they are not orderable, and replace NaN with null."""
    unorderable = [
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    ]
    return nan_to_null(df).withColumns(
        {name: to_json(column(name)) for name in unorderable}
    )


def _unpivot_sql(
    names: Sequence[str], dtypes: Sequence[str], slot_types: Sequence[str]
) -> str:
    """Build SQL that unpivots to one row per cell, with one slot per type to avoid string casts."""
    stack_rows = [
        ", ".join(
            [
                str(position),
                *(quoted(name) if t == dtype else "NULL" for t in slot_types),
            ]
        )
        for position, (name, dtype) in enumerate(zip(names, dtypes, strict=True))
    ]
    return f"stack({len(stack_rows)}, {', '.join(stack_rows)})"


def _cast_to_string(value: Column, dtype: str) -> Column:
    return format_plain_decimal(value) if dtype == "double" else value.cast("string")
