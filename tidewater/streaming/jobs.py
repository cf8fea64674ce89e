"""Streaming jobs over an append-only sales source.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Sinks are exactly-once: the Parquet file sink
commits through its own log, and ``foreachBatch`` writers replace a
partition named after the micro-batch id, so a replayed micro-batch
overwrites its own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater import sales
from tidewater.operators.upsert import upsert_by_key
from tidewater.plans.loads import classify_lines
from tidewater.plans.warehouse import Warehouse, add_silver_columns
from tidewater.sources.csv_lines import number_lines
from tidewater.sources.files import parquet_sink, table_written

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAM_BATCH = "stream_batch"
AVAILABLE_NOW = {"availableNow": True}


def exact_file_pattern(folder: str, name: str) -> str:
    """A glob that matches exactly ``<folder>/<name>.parquet``.

    A file stream reads a folder or a pattern; a table stored as one file is
    read through a pattern that can match only it.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def source_stream(spark: SparkSession, path: str, schema: StructType = sales.SOURCE_SCHEMA,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files arriving under ``path`` (folder or pattern) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start_silver_stream(stream: DataFrame, silver_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every source row, with its two derived columns, to the silver folder."""
    out = add_silver_columns(stream)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", silver_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_dedup_stream(stream: DataFrame, out_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Pass each distinct full row once, whichever copy arrives first.

    Seen rows live in the state store (RocksDB, spilling to local disk and
    checkpointed to ``checkpoint``), NULLs equal to NULLs.
    """
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    out = stream.dropDuplicates(list(stream.columns))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def _report_path(result_path: str, batch_id: int) -> str:
    return f"{result_path}/batch={batch_id}"


def read_units_report(spark: SparkSession, result_path: str) -> DataFrame:
    """The report after the last micro-batch that was written whole."""
    batches = spark.read.parquet(result_path).select("batch").distinct()
    for row in batches.orderBy(F.desc("batch")).toLocalIterator():
        if table_written(spark, _report_path(result_path, row["batch"])):
            return spark.read.parquet(_report_path(result_path, row["batch"]))
    raise ValueError(f"no complete report in {result_path}")


def start_units_report_stream(stream: DataFrame, result_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep total units per (YEAR, BranchName) current in a result table.

    Running sums live in checkpointed state; each micro-batch emits only the
    groups it changed (update mode), which replace their rows in the report before.
    Every micro-batch writes the whole report to a folder of its own, so one that
    is repeated after a crash starts from what it started from before.
    """
    keys = ["YEAR", "BranchName"]
    totals = stream.groupBy(*keys).agg(F.sum("Units_sold").cast("bigint").alias("Total_Units"))

    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        before = _report_path(result_path, batch_id - 1)
        if table_written(spark, before):
            changed = upsert_by_key(spark.read.schema(changed.schema).parquet(before), changed, keys)
        parquet_sink(changed, _report_path(result_path, batch_id))

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_star_schema_stream(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Load each micro-batch: silver, the four dimension upserts, then its fact rows.

    Fact rows go to ``<warehouse>/gold/fact_sales_stream`` partitioned by
    micro-batch id, so they are appended exactly once and never replace
    earlier rows.
    """
    warehouse.ensure()
    fact_path = stream_fact_path(warehouse)

    def load(batch: DataFrame, batch_id: int) -> None:
        token = f"stream_{batch_id:012d}"
        silver = add_silver_columns(batch.select(*sales.SOURCE_COLUMNS))
        parquet_sink(silver.withColumn("batch_lo", F.lit(token)), warehouse.silver_path,
                     partition_by=["batch_lo"], dynamic=True)
        silver = warehouse.read_silver(token=token)
        warehouse.load_dimensions(silver)
        rows = warehouse.new_fact_rows(silver).withColumn(STREAM_BATCH, F.lit(batch_id).cast("bigint"))
        parquet_sink(rows, fact_path, partition_by=[STREAM_BATCH], dynamic=True)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def stream_fact_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/gold/fact_sales_stream"


def read_stream_fact(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    return spark.read.schema(sales.FACT_SCHEMA).parquet(stream_fact_path(warehouse))


def start_csv_file_stream(spark: SparkSession, landing: str, source_path: str,
                          quarantine_path: str, checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                          max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest CSV files landing under ``landing``, each exactly once.

    A micro-batch takes seconds however little it holds, so where small files land in
    numbers, bound it by ``max_bytes_per_trigger`` and not by files.

    Files are read as ordinary split text (a large file is spread over many
    tasks) and their lines numbered per file, so each file's first line is
    its header. Accepted rows go to ``source_path`` and rejected lines to
    ``quarantine_path``, both partitioned by micro-batch id (``ingest_batch``)
    so a replayed micro-batch replaces its own output.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    files = reader.load(landing).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Tag lines with their split position and materialise them once, so
        # numbering is stable when a task or the micro-batch is re-run.
        tagged_path = f"{source_path.rstrip('/')}_staging/{batch_id:012d}/lines"
        tagged = batch.select(F.col("_file").alias("file_name"), F.col("_block").alias("block_start"),
                              F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"))
        parquet_sink(tagged, tagged_path)
        lines = number_lines(spark.read.parquet(tagged_path))
        classified = classify_lines(lines)
        staged = f"{source_path.rstrip('/')}_staging/{batch_id:012d}/classified"
        parquet_sink(classified, staged)
        classified = spark.read.parquet(staged).withColumn(
            "ingest_batch", F.lit(batch_id).cast("bigint"))
        parquet_sink(classified.where(F.col("reason").isNull())
                     .select(*sales.SOURCE_COLUMNS, "ingest_batch"),
                     source_path, partition_by=["ingest_batch"], dynamic=True)
        parquet_sink(classified.where(F.col("reason").isNotNull())
                     .select("file_name", "line_no", "line", "reason", "ingest_batch"),
                     quarantine_path, partition_by=["ingest_batch"], dynamic=True)

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
