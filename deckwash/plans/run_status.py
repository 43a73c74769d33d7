"""Track which run wrote an output directory and whether that run completed."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from deckwash.functions.digests import record_digest
from deckwash.plans.recipe import Recipe
from deckwash.sources import folders
from deckwash.sources.files import write_json
from deckwash.workspace import create_local_table

STATUS_DIR = "status"
STATUS_SCHEMA = "complete boolean, valid boolean, receipt string, fingerprint string"


@dataclass(frozen=True)
class RunStatus:
    """The persisted status of a run.

    ``receipt`` is the run id that tags its outputs. Resuming requires a matching ``fingerprint``.
    """

    complete: bool = False
    valid: bool | None = None
    receipt: str | None = None
    fingerprint: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> RunStatus:
        """Load the directory's run status, defaulting to an incomplete run if there is none."""
        path = f"{output_dir}/{STATUS_DIR}"
        if not folders.has_success_marker(spark, path):
            return cls()
        return cls(*spark.read.schema(STATUS_SCHEMA).json(path).first())

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Overwrite the directory's run status."""
        write_json(
            create_local_table(spark, [astuple(self)], STATUS_SCHEMA),
            f"{output_dir}/{STATUS_DIR}",
        )


def start_or_resume(
    spark: SparkSession, output_dir: str, fingerprint: str | None
) -> RunStatus:
    """Resume an incomplete run with a matching fingerprint, or start a new run."""
    if fingerprint:
        previous = RunStatus.load(spark, output_dir)
        if not previous.complete and previous.fingerprint == fingerprint:
            return previous
    status = RunStatus(receipt=uuid.uuid4().hex, fingerprint=fingerprint)
    status.save(spark, output_dir)
    return status


def mark_incomplete(spark: SparkSession, output_dir: str) -> None:
    """Reset a completed run's status to signal to readers that its output is about to change."""
    if is_complete(spark, output_dir):
        RunStatus().save(spark, output_dir)


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the most recent run in the directory completed."""
    return RunStatus.load(spark, output_dir).complete


def compute_run_fingerprint(raw: DataFrame, recipe: Recipe, *labels: str) -> str:
    """Hash the data, recipe and labels in a single pass, independently of row order."""
    row_hash = xxhash64(record_digest(raw, raw.columns)).cast("decimal(38)")
    checksum = tuple(raw.agg(count("*"), F.sum(row_hash)).first())
    config = replace(recipe, row_features=dict), recipe.row_features()
    return hashlib.sha256(
        repr((labels, raw.dtypes, checksum, config)).encode()
    ).hexdigest()
