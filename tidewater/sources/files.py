"""Parquet and CSV scans and sinks.

Every reader takes an explicit schema where the layout is known, so partition
columns keep their types and an empty folder still has columns. Writers use
Spark's commit protocol: readers never see a half-written job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as a Parquet file or folder in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole Parquet folder; an explicit schema fixes types and order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists as a table folder or file.

    With a schema given, resolving the reader only lists files; no footer is
    read and no job runs.
    """
    try:
        spark.read.schema("_probe string").parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has committed a table folder at ``path``.

    Spark writes a ``_SUCCESS`` marker at the folder's root when a write job
    commits; resolving that one file is cheaper than listing a partitioned
    table. Use :func:`parquet_exists` for tables written by other tools.
    """
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: list[str] | None = None, dynamic: bool = False,
                 compression: str = "snappy") -> None:
    """Write ``df`` as Snappy Parquet.

    With ``dynamic=True`` and ``partition_by``, an overwrite replaces only the
    partitions present in ``df`` — a replayed batch replaces its own earlier
    copy and leaves every other partition alone.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def parquet_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet folder (not replay-safe on its own)."""
    parquet_sink(df, path, mode="append", partition_by=partition_by)


def sql_path_scan(spark: SparkSession, path: str, columns: str = "*") -> DataFrame:
    """Run SQL directly on a Parquet path (``parquet.`path` `` relation)."""
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {columns} FROM parquet.`{escaped}`")


def csv_scan(spark: SparkSession, path: str, sep: str = ",", quote: str = '"',
             escape: str = "\\") -> DataFrame:
    """Read CSV files with a header row; every column stays a string.

    Spark applies a user schema by position, not by header name, so columns
    are read as text here and mapped by name afterwards
    (:func:`tidewater.operators.columns.map_columns`). Files whose headers
    differ in column order need the per-file parser in
    :mod:`tidewater.sources.csv_lines`.
    """
    return (spark.read.option("header", True).option("sep", sep).option("quote", quote)
            .option("escape", escape).option("inferSchema", False).csv(path))
