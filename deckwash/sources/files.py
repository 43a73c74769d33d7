"""Read and write tables as directories of CSV, JSON or Parquet files.

Writes overwrite previous output at the same path, but fail on any other existing directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from deckwash.functions.csv_fields import infer_column_type, parse_value
from deckwash.functions.names import column, deduplicate_names, numbered_names
from deckwash.operators.missing import nan_to_null
from deckwash.session import increase_shuffle_partitions
from deckwash.sources import folders
from deckwash.workspace import coalesce_if_small

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # With the default value, the reader drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_RECORDS_PER_CSV_FILE = 2_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<base_dir>/<name>.parquet``.

    Also increases the session's shuffle partitions to suit the input size, which Spark already
    knows from listing the files.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    increase_shuffle_partitions(
        spark, df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    return df


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned DataFrame so expensive per-row work uses all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def table_path(base_dir: str, name: str) -> str:
    """Return the Parquet path used by ``read_table``."""
    return f"{base_dir}/{name}.parquet"


def write_parquet(
    df: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back to avoid recomputation.

    Column names that differ only in case get a suffix, as Spark cannot read them back otherwise.
    """
    df = coalesce_if_small(df).toDF(*deduplicate_names(df.columns))
    _create_writer(df, path).options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, including null fields, and read it back."""
    _create_writer(coalesce_if_small(df), path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header. Missing values become empty fields; text is never trimmed."""
    renamed_df = coalesce_if_small(df).toDF(*numbered_names("cell", len(df.columns)))
    _create_writer(nan_to_null(renamed_df).toDF(*df.columns), path).options(
        **CSV_OPTIONS,
        emptyValue="",
        lineSep=LINE_END,
        maxRecordsPerFile=MAX_RECORDS_PER_CSV_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read well-formed CSV files that share a layout, such as the output of ``write_csv``.

    Fields map to ``schema`` by position. Without a schema, column names come from the header and
    types are inferred with a full scan. Missing or unparseable fields become null. ``line_end``
    defaults to the first line separator in each file. To identify malformed records in external
    files, use ``csv_lines`` or ``csv_documents`` instead.
    """
    raw_df = read_csv_text(
        spark, path, () if schema is None else schema.names, line_end
    )
    schema = infer_schema(raw_df) if schema is None else schema
    parsed_cols = [
        parse_value(column(name), field.dataType)
        for name, field in zip(raw_df.columns, schema, strict=True)
    ]
    return raw_df.select(*parsed_cols).toDF(*schema.names)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with its original schema. Strict parsing is not needed."""
    names = deduplicate_names(schema.names)
    fields = [
        StructField(name, field.dataType)
        for name, field in zip(names, schema, strict=True)
    ]
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, maxColumns=len(fields) + 1
    )
    return reader.csv(path, StructType(fields), lineSep=LINE_END)


def read_csv_text(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV fields as raw strings, taking column names from ``names`` or the header."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    if names:
        fields = [StructField(name, StringType()) for name in deduplicate_names(names)]
        reader = reader.schema(StructType(fields))
    return reader.csv(path, lineSep=line_end)


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type for each raw string column by scanning all of its values."""
    types = raw_df.agg(
        *(_infer_column_type(column(name)) for name in raw_df.columns)
    ).first()
    fields = zip(raw_df.columns, types, strict=True)
    return StructType(
        [StructField(name, DataType.fromDDL(dtype)) for name, dtype in fields]
    )


def _infer_column_type(col: Column) -> Column:
    dtypes = (StringType(), LongType(), DoubleType())
    return infer_column_type(
        expr("count(1)"), *(count(parse_value(col, dtype)) for dtype in dtypes)
    )


def _create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite writer, forcing the success marker that batch readers rely on."""
    folders.reserve_output_path(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
