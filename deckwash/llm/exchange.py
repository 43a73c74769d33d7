"""Corpus-wide aggregation over high-cardinality keys, such as the frequency of every n-gram.

The corpus is partitioned into shards of bounded size. Each shard pre-aggregates its keys and sends
them to the buckets that own them. Each bucket computes the aggregates and replies in request
order, so the keys are shuffled only once. Even a hot key is sent only once per shard. All keys
from one unit to another are packed into a single row of compressed arrays, so each key costs a few
bytes instead of a full row.

Shards and buckets are groups in a regular Spark shuffle, keyed by the ``unit`` column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from deckwash.llm.arrays import run_offsets
from deckwash.llm.packing import narrow, pack, unpack
from deckwash.llm.tables import estimate_row_bytes, row_digest, store
from deckwash.operators.joins import find_hot_keys
from deckwash.session import increase_shuffle_partitions
from deckwash.workspace import tidy

SHARD_BYTES = 6 * 1024**2
MIN_SHARDS = 4

# Above this many units, each sender-target pair would have too few keys to fill a row.
MAX_DIRECT_UNITS = 1024

MESSAGE_SCHEMA = "unit long, sender long, data binary"

# Sentinel sender for relayed messages, in which each entry carries its original sender's id.
RELAY_SENDER_ID = -1


@dataclass(frozen=True)
class Exchange:
    """Routes messages between ``units`` shards and the same number of buckets.

    With many units, they are split into groups of ``team_size``, and messages take a second shuffle
    through one relay per pair of groups. This limits the fan-out of each unit and relay to about
    the square root of the unit count.
    """

    units: int
    team_size: int | None

    @classmethod
    def among(cls, num_units: int) -> Exchange:
        """Create a direct exchange, or a relayed one above `MAX_DIRECT_UNITS` units."""
        return cls(
            num_units,
            math.isqrt(num_units) + 1 if num_units > MAX_DIRECT_UNITS else None,
        )

    def consult(
        self,
        shards: DataFrame,
        build_requests: Callable[[pa.Table], pa.Table],
        answer: Callable[..., Sequence[np.ndarray]],
        conclude: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run one request-reply round between shards and buckets.

        ``build_requests`` creates each shard's requests, ``answer`` handles each bucket's `Inbox`,
        and ``conclude`` combines each shard with its replies.
        """
        return pair_up(
            shards,
            self.replies_to(apply_per_unit(shards, build_requests), answer),
            conclude,
            schema,
        )

    def replies_to(
        self, questions: DataFrame, answer: Callable[..., Sequence[np.ndarray]]
    ) -> DataFrame:
        """Route requests to their buckets, apply ``answer`` to each `Inbox` and route replies back."""

        def handle_requests(messages: pa.Table) -> pa.Table:
            inbox = Inbox.open(messages)
            return self.reply(inbox, *answer(inbox))

        return self.deliver(apply_per_unit(self.deliver(questions), handle_requests))

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's bucket. Buckets are range partitions, so they preserve hash order."""
        return ((hashes >> 32) * np.uint64(self.units) >> 32).view(np.int64)

    def send(self, sender: int, targets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack the entries of ``columns`` into messages that `deliver` routes to ``targets``."""
        if self.team_size is None:
            return _build_messages(sender, targets, columns)
        relays = targets - targets % self.team_size + sender // self.team_size
        return _build_messages(sender, relays, [narrow(targets), *columns])

    def reply(self, inbox: Inbox, *columns: np.ndarray) -> pa.Table:
        """Build messages that return one reply per inbox entry to its sender."""
        return self.send(inbox.unit, inbox.senders, *columns)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Return the messages keyed by their target ``unit``, relaying them if needed."""
        messages = messages.select("unit", "sender", "data")
        return (
            messages
            if self.team_size is None
            else apply_per_unit(messages, _relay_messages)
        )


@dataclass(frozen=True)
class Inbox:
    """All entries sent to one unit, sorted by sender regardless of arrival order."""

    unit: int
    senders: np.ndarray
    columns: list[np.ndarray]

    @classmethod
    def open(cls, messages: pa.Table) -> Inbox:
        """Unpack a unit's messages. ``messages`` must not be empty."""
        messages = messages.sort_by("sender")
        payloads = [unpack(data) for data in messages["data"].to_pylist()]
        senders = np.repeat(
            messages["sender"].to_numpy(), [len(payload[0]) for payload in payloads]
        )
        columns = [np.concatenate(chunks) for chunks in zip(*payloads, strict=True)]
        if senders[0] == RELAY_SENDER_ID:
            order = _stable_argsort(columns[0])
            senders, *columns = (values[order] for values in columns)
        return cls(get_unit_id(messages), senders.astype(np.int64, copy=False), columns)


def assign_shards(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, Exchange]:
    """Return ``texts`` with ``row``, ``copies`` and ``unit`` added, and the shards' `Exchange`.

    Rows are hash-partitioned by `row_digest`, so duplicate texts with different ids are spread
    across shards. Identical rows with a hot id are collapsed into one and counted in ``copies``.
    """
    total_bytes = texts.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    increase_shuffle_partitions(texts.sparkSession, total_bytes)
    num_shards = max(math.ceil(total_bytes / shard_bytes), MIN_SHARDS)
    is_hot = find_hot_keys(texts, ["doc_id"])
    hot_rows = (
        texts.filter(is_hot).groupBy(*texts.columns).agg(count("*").alias("copies"))
    )
    rows = texts.filter(~is_hot).selectExpr("*", "1L AS copies").unionByName(hot_rows)
    shard_id = pmod(xxhash64("row"), lit(num_shards))
    return rows.withColumn("row", row_digest()).withColumn(
        "unit", shard_id
    ), Exchange.among(num_shards)


@tidy
def consult_in_waves(
    exchange: Exchange,
    shards: DataFrame,
    questions: DataFrame,
    answer: Callable[..., Sequence[np.ndarray]],
    conclude: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    size: float,
) -> DataFrame:
    """Run the equivalent of `Exchange.consult` in batches and materialize the result.

    ``size`` is the total request volume as a multiple of the batch size. Each batch recomputes the
    requests, delivers those for a subset of buckets and keeps only its replies on disk. Relays
    hold a second copy of the data, which doubles the number of batches.
    """
    group_size, num_copies = (exchange.team_size, 2) if exchange.team_size else (1, 1)
    num_batches = max(math.ceil(min(size * num_copies, exchange.units / group_size)), 1)
    batches = (
        questions.filter(f"(unit div {group_size}) % {num_batches} = {i}")
        for i in range(num_batches)
    )
    replies = [store(exchange.replies_to(batch, answer)) for batch in batches]
    return store(pair_up(shards, reduce(DataFrame.union, replies), conclude, schema))


def apply_per_unit(
    df: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Group by ``unit`` and apply ``work`` to each group."""
    return df.groupBy("unit").applyInArrow(lambda rows: work(rows), schema)


def pair_up(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup two DataFrames by ``unit`` and apply ``work`` to each pair of groups."""
    cogrouped = left.groupBy("unit").cogroup(right.groupBy("unit"))
    return cogrouped.applyInArrow(
        lambda rows, right_rows: work(rows, right_rows), schema
    )


def get_unit_id(rows: pa.Table) -> int:
    """Return the unit id shared by these rows."""
    return rows["unit"][0].as_py()


def read_replies(
    replies: pa.Table, targets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the ``width`` reply columns for the entries sent to ``targets``, in request order."""
    if not len(targets):
        return [np.zeros(0, np.int64)] * width
    inverse_order = np.empty(len(targets), np.int64)
    inverse_order[_stable_argsort(targets)] = np.arange(len(targets))
    return [values[inverse_order] for values in Inbox.open(replies).columns]


def _build_messages(
    sender: int, targets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    order = _stable_argsort(targets)
    targets, columns = targets[order], [values[order] for values in columns]
    offsets = run_offsets(targets)
    payloads = [
        pack(*(values[start:end] for values in columns))
        for start, end in pairwise(offsets)
    ]
    senders = np.full(len(payloads), sender, np.int64)
    return pa.table(
        {
            "unit": targets[offsets[:-1]],
            "sender": senders,
            "data": pa.array(payloads, pa.binary()),
        }
    )


def _relay_messages(messages: pa.Table) -> pa.Table:
    inbox = Inbox.open(messages)
    targets, *columns = inbox.columns
    return _build_messages(
        RELAY_SENDER_ID, targets.astype(np.int64), [narrow(inbox.senders), *columns]
    )


def _stable_argsort(unit_ids: np.ndarray) -> np.ndarray:
    return np.argsort(narrow(unit_ids), kind="stable")
