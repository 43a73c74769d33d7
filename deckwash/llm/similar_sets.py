"""Set similarity self-join using prefix filtering and bounded-size prefix trees.

Two similar sets must share a token in their prefixes (the first few tokens of each). Sets are
grouped into families by their most frequent prefix token, and large families are split into blocks.
Each set is compared against the blocks of every family that contains one of its prefix tokens. For
each block pair, one side is indexed in a `PrefixTree` and the other side probes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_set,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from deckwash.llm.arrays import list_values
from deckwash.llm.components import connected_components
from deckwash.llm.links import compare_in_cells
from deckwash.llm.prefix_tree import PrefixTree
from deckwash.llm.tables import skew_safe_left_join, store
from deckwash.workspace import tidy

# Target block size in tokens. Each set counts as at least 1 / SETS_PER_BLOCK of a block.
TOKENS_PER_BLOCK = 200_000
SETS_PER_BLOCK = 400

# The initial ring pass over a large family uses blocks that are smaller by this factor.
RING_BLOCKS_PER_BLOCK = 8


@dataclass(frozen=True)
class SimilarSetSearch:
    """Finds pairs of similar sets in ``members``.

    ``members`` is a materialized DataFrame with columns ``key``, ``id``, ``copies``, ``size`` and
    ``tokens``.
    """

    members: DataFrame
    threshold: Fraction
    block_tokens: int

    @tidy
    def links(self, *, every_link: bool) -> DataFrame:
        """Return `compare_in_cells` summaries with the same connectivity as the similarity graph.

        Set ``every_link`` to count every similar pair. Otherwise, an initial ring pass compares
        each block of a large family with two neighbours. Sets within a resulting large component
        are not compared with each other again, so the cost for a cluster of near-duplicates is
        roughly linear rather than quadratic.
        """
        postings = self._postings()
        most_frequent_token = F.max(struct("count", "token"))["token"].alias("family")
        families = store(postings.groupBy("key", "load").agg(most_frequent_token))
        families = families.withColumn("connected", lit(False))
        assignments = self._homes(families)
        if every_link or assignments.filter("blocks > 1").isEmpty():
            return self._compare(self._visits(postings, assignments))
        ring_summaries = self._compare(self._ring(assignments.filter("blocks > 1")))
        assignments = self._homes(self._regroup(families, ring_summaries))
        return ring_summaries.union(self._compare(self._visits(postings, assignments)))

    def _postings(self) -> DataFrame:
        """Return each set's prefix tokens that occur in multiple prefixes, with their ``count``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = f"({numerator} * size + {denominator - 1}) DIV {denominator}"
        prefixes = self.members.selectExpr(
            "key",
            f"greatest(size(tokens), {self.block_tokens // SETS_PER_BLOCK}) AS load",
            f"explode(slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))) AS token",
        )
        frequencies = store(prefixes.groupBy("token").count().filter("count > 1"))
        return store(
            skew_safe_left_join(prefixes, frequencies, "token").filter(
                "count IS NOT NULL"
            )
        )

    def _homes(self, families: DataFrame) -> DataFrame:
        """Add a ``blocks`` column with the number of blocks in each set's family."""
        joined = skew_safe_left_join(
            families, self._larger_than_a_block(families, "family"), "family"
        )
        return joined.withColumn("blocks", expr("nvl(blocks, 1)"))

    def _larger_than_a_block(self, sets: DataFrame, group_column: str) -> DataFrame:
        num_blocks = least(ceil(F.sum("load") / self.block_tokens), count("*")).alias(
            "blocks"
        )
        return store(sets.groupBy(group_column).agg(num_blocks).filter("blocks > 1"))

    def _regroup(self, families: DataFrame, summaries: DataFrame) -> DataFrame:
        """Reassign each large connected component to its own family, flagged as ``connected``."""
        components = connected_components(summaries.select("id", "root")).toDF(
            "id", "root"
        )
        linked = skew_safe_left_join(
            summaries.select("key", "id").distinct(), components, "id"
        )
        roots = linked.selectExpr("key", "nvl(root, id) AS root")
        labelled = store(families.join(roots, "key", "left"))
        joined = skew_safe_left_join(
            labelled, self._larger_than_a_block(labelled, "root"), "root"
        )
        family_sql = "if(blocks IS NULL, family, xxhash64(root)) AS family"
        return joined.selectExpr(
            "key", "load", family_sql, "blocks IS NOT NULL AS connected"
        )

    @staticmethod
    def _ring(assignments: DataFrame) -> DataFrame:
        """Pair each sub-block of a family with itself and its two neighbours in the ring."""
        ring_size = f"blocks * {RING_BLOCKS_PER_BLOCK}"
        own_block, *neighbours = (
            _block_name_sql("family", f"hash(key) + {n}L", ring_size)
            for n in (0, -1, 1)
        )
        candidate_blocks = (
            f"explode(array({own_block}, {', '.join(neighbours)})) AS other"
        )
        return assignments.selectExpr("key", f"{own_block} AS block", candidate_blocks)

    @staticmethod
    def _visits(postings: DataFrame, assignments: DataFrame) -> DataFrame:
        """Pair each set's ``block`` with every candidate block (``other``) that may match it."""
        family_struct = struct("family", "blocks", "connected").alias("home")
        family_postings = postings.select("key", "token").join(
            assignments.select("key", family_struct), "key"
        )
        token_families = family_postings.groupBy("token").agg(
            collect_set("home").alias("holders")
        )
        cross_family_tokens = store(token_families.filter("size(holders) > 1"))
        return (
            skew_safe_left_join(family_postings, cross_family_tokens, "token")
            .selectExpr("key", "home", "explode(nvl(holders, array(home))) AS host")
            .filter("host != home OR NOT home.connected")
            .distinct()
            .selectExpr("*", "explode(sequence(1, host.blocks)) AS part")
            .selectExpr(
                "key",
                f"{_block_name_sql('home', 'hash(key)', 'home.blocks')} AS block",
                f"{_block_name_sql('host', 'part', 'host.blocks')} AS other",
            )
        )

    def _compare(self, block_pairs: DataFrame) -> DataFrame:
        cell_key = {"low": least("block", "other"), "high": greatest("block", "other")}
        candidates = self.members.join(block_pairs, "key").withColumns(cell_key)
        return compare_in_cells(
            candidates, list(cell_key), partial(_similar_pairs, self.threshold)
        )


def _block_name_sql(family: str, number: str, num_blocks: str) -> str:
    """Build the SQL expression that hashes a family and block number into a block id."""
    return f"xxhash64({family}, pmod(bigint({number}), {num_blocks}))"


def _similar_pairs(
    threshold: Fraction, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens, token_offsets = list_values(rows["tokens"])
    sets = np.split(tokens, token_offsets[1:-1])
    sizes, block, low, high = (
        rows[name].to_numpy() for name in ("size", "block", "low", "high")
    )
    for start, end in pairwise(offsets):
        cell = np.arange(start, end)
        build_rows, probe_rows = (
            cell[block[cell] == low[start]],
            cell[block[cell] == high[start]],
        )
        if len(cell) < 2 or not len(build_rows) or not len(probe_rows):
            continue
        tree = PrefixTree([sets[row] for row in build_rows], sizes[build_rows])
        matches = dict(
            tree.matches(
                [sets[row] for row in probe_rows], sizes[probe_rows], threshold
            )
        )
        if matches:
            left = np.repeat(
                build_rows[list(matches)], [len(hits) for hits in matches.values()]
            )
            right = probe_rows[np.concatenate(list(matches.values()))]
            dedup_mask = (left < right) | (low[start] != high[start])
            yield left[dedup_mask], right[dedup_mask]
