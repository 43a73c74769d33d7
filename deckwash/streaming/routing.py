"""Streaming job that transforms messages with fitted rules and routes them by data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from deckwash.concurrency import map_concurrently
from deckwash.functions.missing import all_present
from deckwash.functions.names import column
from deckwash.operators.joins import count_by_key, join_lookup
from deckwash.operators.reshape import select_columns, union_with_labels
from deckwash.plans.recipe import GroupSize
from deckwash.plans.rules import FittedRules
from deckwash.plans.stages import with_row_features, with_per_member_values
from deckwash.sources.incremental import AppendTable
from deckwash.streaming.job import StreamJob, deduplicate_stream, reused
from deckwash.workspace import create_local_table, pin

ROUTES = ("clean", "outlier", "incomplete")


def get_multi_member_group_sizes(df: DataFrame, group: GroupSize) -> DataFrame:
    """Return the sizes of groups with more than one member. ``df`` must be deduplicated."""
    sizes_df = count_by_key(
        df.filter(all_present([group.key])), [group.key], group.name
    )
    return pin(sizes_df.filter(column(group.name) > 1))


class CleanAndRoute(StreamJob):
    """Transform each message into model features and append it to exactly one of three ``outputs``.

    A message is an ``outlier`` if it falls outside the fitted bounds. Otherwise it is
    ``incomplete`` if its ID, target or a scaled feature is missing, and ``clean`` if not.

    Nothing is fitted on the stream, so messages are processed independently. Group sizes are looked
    up in ``known_groups`` (see ``get_multi_member_group_sizes``) and default to 1 for unknown keys.
    Rows are deduplicated by ``message_id``.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        message_id: str,
        rules: FittedRules,
        known_groups: DataFrame | None = None,
    ):
        if rules.recipe.group_size and known_groups is None:
            raise ValueError(
                "The recipe has a group size, so known_groups is required."
            )
        messages = with_row_features(stream, rules.recipe)
        input_cols = [
            name for name in messages.columns if name in rules.recipe.model_inputs
        ]
        projected_df = select_columns(messages, [message_id, *input_cols])
        super().__init__(deduplicate_stream(projected_df, message_id), path)
        self.message_id = message_id
        self.rules = rules
        self.known_groups = known_groups
        schema = (
            self._route(create_local_table(self.spark, [], self.stream.schema))
            .drop("route")
            .schema
        )
        self.outputs = {
            name: AppendTable(self.spark, f"{path}/{name}", schema) for name in ROUTES
        }

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch), reused(self._route(batch)) as routed_df:

            def write_route(route: str) -> None:
                self.outputs[route].append(
                    routed_df.filter(col("route") == route), batch_id
                )

            map_concurrently(self.spark, write_route, ROUTES)

    def routed(self) -> DataFrame:
        """Return all processed messages, with a ``route`` column naming their output table."""
        union_df = union_with_labels(
            {name: self.outputs[name].read() for name in ROUTES}, "route"
        )
        return select_columns(union_df, [*union_df.columns[1:], "route"])

    def _route(self, messages: DataFrame) -> DataFrame:
        recipe = self.rules.recipe
        if group := recipe.group_size:
            joined_df = join_lookup(messages, self.known_groups, [group.key])
            group_size = when(
                all_present([group.key]), coalesce(column(group.name), lit(1))
            )
            messages = with_per_member_values(
                joined_df.withColumn(group.name, group_size), group
            )
        encoded_df = self.rules.transform(messages, self.message_id)
        required_cols = {recipe.id_column, recipe.target, *recipe.scaled}
        is_complete = all_present(
            name for name in encoded_df.columns if name in required_cols
        )
        route = when(col("is_outlier"), "outlier").when(is_complete, "clean")
        return encoded_df.withColumn("route", route.otherwise("incomplete")).drop(
            "is_outlier"
        )
