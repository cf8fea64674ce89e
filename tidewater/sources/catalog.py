"""Catalog tables over explicit storage paths.

The storage path is the truth: a session catalog without a metastore forgets
tables between applications, so existence checks look at the path too, and
catalog entries are (re)registered over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.files import parquet_exists


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_schema(spark: SparkSession, name: str) -> None:
    """Create a namespace if it is absent."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(name)}")


def create_table(spark: SparkSession, name: str, schema: StructType, path: str | None = None,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty typed Parquet table if it is absent."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if path:
        sql += f" LOCATION '{path}'"
    spark.sql(sql)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table entry if it is present (files of external tables stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def table_scan(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table, whole or by column list."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def empty_like(spark: SparkSession, schema: StructType) -> DataFrame:
    """A zero-row frame with ``schema``; Catalyst folds joins against it away."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_or_empty(spark: SparkSession, name: str | None, schema: StructType,
                   path: str | None = None) -> DataFrame:
    """The table if it exists (by catalog name or by path), else an empty frame."""
    if name and spark.catalog.tableExists(name):
        return spark.table(name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if path and parquet_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_like(spark, schema)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   refresh: bool = True) -> None:
    """Point a catalog entry at a Parquet path, or refresh an existing one.

    The entry carries the full schema but declares no partitioning: partition
    folders under the path are discovered when the table is read (and pruned
    by filters), so no write has to re-list partitions into the catalog.
    """
    if spark.catalog.tableExists(name):
        if refresh:
            spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as catalog entries state it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def store_statistics(spark: SparkSession, name: str) -> None:
    """Store row count and column statistics of a table in the catalog.

    The planner sizes joins by them if ``spark.sql.cbo.enabled`` is on.
    """
    spark.sql(f"ANALYZE TABLE {_quote(name)} COMPUTE STATISTICS FOR ALL COLUMNS")


def restore_tables(spark: SparkSession, schema: str, paths: dict[str, str]) -> None:
    """Make stored Parquet tables readable as ``<schema>.<name>``, with statistics.

    ``paths`` maps names to where the files lie; they are neither changed nor copied. An entry that
    points elsewhere is replaced. One that owns its files is refused, since dropping it would delete them.
    """
    create_schema(spark, schema)
    for table, path in paths.items():
        name = f"{schema}.{table}"
        if spark.catalog.tableExists(name) and _location(spark, name) != _full_path(spark, path):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} owns files at another place; drop it by hand if they may go")
            drop_table(spark, name)
        register_table(spark, name, path, spark.read.parquet(path).schema)
        store_statistics(spark, name)


def null_counts(spark: SparkSession, schema: str, tables: list[str]) -> DataFrame:
    """Rows and NULLs of every column of catalog tables: ``table_name, column_name, rows, null_rows``."""
    out = None
    for table in tables:
        rows = table_scan(spark, f"{schema}.{table}")
        counted = rows.agg(F.count("*").alias("rows"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("null_rows")) for c in rows.columns]).alias("columns"))
        counted = counted.select(F.lit(table).alias("table_name"), "rows", F.inline("columns")) \
            .select("table_name", "column_name", "rows", "null_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def table_initial_load(df: DataFrame, name: str, path: str) -> None:
    """Create a table at an explicit path from its first rows."""
    df.write.mode("errorifexists").option("path", path).format("parquet").saveAsTable(name)


def table_overwrite(df: DataFrame, name: str, path: str) -> None:
    """Replace a table's whole content. ``df`` must not read from ``path``."""
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
