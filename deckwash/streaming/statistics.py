"""Streaming jobs that maintain running statistics by merging per-batch partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import LongType, StructField, StructType

from deckwash.concurrency import run_concurrently
from deckwash.functions.names import column, quoted
from deckwash.operators.duplicates import latest_per_key
from deckwash.operators.missing import missing_report, nan_to_null
from deckwash.operators.reshape import select_columns
from deckwash.operators.scaling import (
    merge_moments,
    compute_moments,
    with_scaler_parameters,
)
from deckwash.sources.incremental import MergeTable
from deckwash.streaming.job import StreamJob, deduplicate_stream, reused
from deckwash.workspace import stage


class DailyMissing(StreamJob):
    """Maintain a ``report`` of missing values per day and column.

    Late messages count toward their event date. Rows are deduplicated by ``message_id``.
    """

    SCHEMA = """record_day date, column_name string, message_count bigint, missing_count bigint,
        missing_share double"""
    KEYS = ("record_day", "column_name")

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        message_id: str,
        day: Column,
        columns: Sequence[str],
    ):
        # Only nullness matters, so shuffle flags instead of the actual values.
        not_null_flags = [
            when(column(name).isNotNull(), True).alias(name) for name in columns
        ]
        dedup_key = column(message_id).alias("_message")
        messages = nan_to_null(stream).select(
            dedup_key, day.alias("record_day"), *not_null_flags
        )
        super().__init__(
            deduplicate_stream(messages, "_message").drop("_message"), path
        )
        schema = StructType.fromDDL(self.SCHEMA)
        self.report = MergeTable(
            self.spark,
            f"{path}/report",
            schema,
            self.KEYS,
            self._add_up,
            compact_every=1,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_report_df = missing_report(batch, by=["record_day"]).selectExpr(
            "*",
            "row_count AS message_count",
            "missing_count / row_count AS missing_share",
        )
        self.report.merge(batch_report_df, batch_id)

    def _add_up(self, partial_counts_df: DataFrame) -> DataFrame:
        return partial_counts_df.groupBy(*self.KEYS).agg(
            expr("sum(message_count) AS message_count"),
            expr("sum(missing_count) AS missing_count"),
            expr("sum(missing_count) / sum(message_count) AS missing_share"),
        )


class RunningScalers(StreamJob):
    """Maintain scaler ``parameters`` equivalent to a single fit over all messages so far.

    Rows are deduplicated by ``message_id``.
    """

    SCHEMA = """feature string, value_count bigint, mean double, variance double, low double,
        high double, mean_used_by_scaler double, scale_used_by_scaler double"""

    def __init__(
        self, stream: DataFrame, path: str, message_id: str, columns: Sequence[str]
    ):
        messages = nan_to_null(select_columns(stream, [message_id, *columns]))
        super().__init__(deduplicate_stream(messages, message_id), path)
        self.columns = columns
        self.parameters = MergeTable(
            self.spark,
            f"{path}/parameters",
            StructType.fromDDL(self.SCHEMA),
            ["feature"],
            lambda moments_df: with_scaler_parameters(merge_moments(moments_df)),
            compact_every=1,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.parameters.merge(
            with_scaler_parameters(compute_moments(batch, self.columns)), batch_id
        )


class RunningGroupSizes(StreamJob):
    """Maintain group ``sizes`` as members join or move between groups.

    A member's group is determined by its latest row by ``order_by``, which ``members`` stores. Each
    batch looks up only its own members, decrements their previous groups and increments their new
    ones. Rows with a null member are dropped, and null group keys are not counted.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        member: str,
        key: str,
        order_by: Sequence[str],
    ):
        df = select_columns(stream, [member, key, *order_by]).filter(
            column(member).isNotNull()
        )
        super().__init__(df, path)
        self.key = key
        get_latest = partial(latest_per_key, keys=[member], order_by=order_by)
        self.members = MergeTable(
            self.spark, f"{path}/members", df.schema, [member], get_latest
        )
        schema = StructType([df.schema[key], StructField("group_size", LongType())])
        self.sizes = MergeTable(
            self.spark, f"{path}/sizes", schema, [key], self._add_up
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        key = quoted(self.key)
        with reused(self.members.combine(batch)) as updates_df:
            old_df = stage(self.members.read_keys(updates_df, before=batch_id))
            new_df = self.members.combine(old_df.unionByName(updates_df))
            deltas = old_df.selectExpr(key, "-1L AS group_size").union(
                new_df.selectExpr(key, "1L")
            )
            run_concurrently(
                self.spark,
                lambda: self.sizes.merge(deltas.filter(f"{key} IS NOT NULL"), batch_id),
                lambda: self.members.merge(updates_df, batch_id, combined=True),
            )

    def _add_up(self, deltas: DataFrame) -> DataFrame:
        totals_df = deltas.groupBy(column(self.key)).agg(
            expr("sum(group_size) AS group_size")
        )
        return totals_df.filter("group_size != 0")
