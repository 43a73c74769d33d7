"""Materialization and cleanup of intermediate results.

A result that is read more than once is written as Parquet to the directory configured in
``spark.checkpoint.dir``. Unlike a cache, that copy survives executor loss, and later scans read
only the columns they need. Results measured as small are embedded in the plan as local relations.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from deckwash.functions import sql_text
from deckwash.functions.names import quoted
from deckwash.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Size limits for a result that `pin` converts to a local relation.
MAX_PINNED_ROWS = 50_000
MAX_PINNED_BYTES = 16 * 1024 * 1024
BYTES_PER_CELL = 16

# Maps each DataFrame returned by `stage` to its directory. Only these are ever released.
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Scratch tables created so far in the innermost call to a function decorated with `tidy`.
_scoped_scratch_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unset, in which case a temporary directory is used and
    deleted when Python exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _local_session_folder()


@cache
def _local_session_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="deckwash-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/deckwash-{label}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), rows_per_file: int = 0
) -> DataFrame:
    """Materialize ``df`` as a scratch table that exists until it is released or Spark exits.

    The ``partition_by`` columns come last in the schema, and filters on them prune partitions.
    If given, ``rows_per_file`` caps the number of rows in each file.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    try:
        df.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
    except Exception:
        folders.remove_scratch(spark, path)
        raise
    folders.remove_at_exit(spark, path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _scratch_folders[staged_df] = path
    _register_in_current_scope([staged_df])
    return staged_df


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _scratch_folders.pop(table, None):
            folders.remove_scratch(table.sparkSession, path)


def tidy[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate ``job`` to release its scratch tables, except those a returned DataFrame scans."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created, retained = [], []
        token = _scoped_scratch_tables.set(created)
        try:
            result = job(*args, **kwargs)
            if created and isinstance(result, DataFrame):
                input_path_parts = {
                    part for file in result.inputFiles() for part in file.split("/")
                }
                dir_names = (
                    _scratch_folders.get(table, "released").split("/")[-1]
                    for table in created
                )
                retained = [
                    table
                    for table, name in zip(created, dir_names, strict=True)
                    if name in input_path_parts
                ]
            return result
        finally:
            _scoped_scratch_tables.reset(token)
            _register_in_current_scope(retained)
            release_scratch_tables(
                *(table for table in created if table not in retained)
            )

    return wrapper


def pin(df: DataFrame) -> DataFrame:
    """Compute a table of unknown size now and once, so that later plans do not fit it again.

    It is stored and then measured on the executors. Within the size limits above it becomes a local
    table, which joins may broadcast. Beyond them it stays where it is.
    """
    staged_df = stage(df)
    pinned_df = localize_if_small(staged_df)
    if pinned_df is not staged_df:
        release_scratch_tables(staged_df)
    return pinned_df


def pin_report(report: DataFrame) -> DataFrame:
    """Collect a report with a fixed row count, such as one per column, into a local relation."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def localize_if_small(df: DataFrame) -> DataFrame:
    """Return ``df`` as a local relation if it is within the size limits, otherwise unchanged.

    A single task measures just enough rows to decide, and sends their values to the driver only
    if they are within the limits.
    """
    limited_df = (
        df.coalesce(1)
        .limit(MAX_PINNED_ROWS + 1)
        .withColumn("_task", spark_partition_id())
    )
    window_sql = "OVER (PARTITION BY _task)"
    within_row_limit = f"count(1) {window_sql} <= {MAX_PINNED_ROWS}"
    within_byte_limit = f"sum({_row_bytes_sql(df)}) {window_sql} <= {MAX_PINNED_BYTES}"
    flagged_df = limited_df.withColumn(
        "_fits", expr(f"{within_row_limit} AND {within_byte_limit}")
    )
    masked_columns = [
        f"if(_fits, {name}, NULL) AS {name}" for name in map(quoted, df.columns)
    ]
    arrow_table = flagged_df.selectExpr(*masked_columns, "_fits").toArrow()
    if len(arrow_table) and not arrow_table["_fits"][0].as_py():
        return df
    return df.sparkSession.createDataFrame(arrow_table.drop_columns("_fits"), df.schema)


def measure_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. Spark's own estimate uses compressed file sizes."""
    return df.selectExpr(f"coalesce(sum({_row_bytes_sql(df)}), 0)").first()[0]


def is_small(df: DataFrame) -> bool:
    """Return whether the plan reads only local relations and cannot exceed the row limit."""
    plan = df._jdf.queryExecution().analyzed()
    max_rows = plan.maxRows()
    if max_rows.isEmpty() or max_rows.get() > MAX_PINNED_ROWS:
        return False
    leaves = plan.collectLeaves()
    return all(
        leaves.apply(index).nodeName() == "LocalRelation"
        for index in range(leaves.size())
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition to avoid aggregation shuffles and small files."""
    return df.coalesce(1) if is_small(df) else df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few fitted values, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _register_in_current_scope(tables: list[DataFrame]) -> None:
    if (scoped_tables := _scoped_scratch_tables.get()) is not None:
        scoped_tables.extend(tables)


def _row_bytes_sql(df: DataFrame) -> str:
    length_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0L)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sql_text.total([f"{BYTES_PER_CELL * len(df.columns)}L", *length_exprs])
