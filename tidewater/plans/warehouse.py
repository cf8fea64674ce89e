"""The warehouse: bronze, silver and gold layers plus the stored mark.

Layout under one root folder (shared storage):

* ``bronze/`` and ``silver/`` — Parquet partitioned by ``batch_lo``, the
  batch's lower bound. The lower bound stays fixed until the mark moves, so a
  retried batch overwrites its own partition (dynamic partition overwrite)
  even when its upper bound grew meanwhile: no loss, no duplicates.
* ``gold/dim_*`` — one Parquet folder per type-1 dimension, partitioned by
  ``bucket`` (a hash of the business key). A load rewrites only the buckets
  in which a member is new or changed.
* ``gold/fact_sales`` — partitioned by ``date_block`` (a range of date
  surrogate keys). The fact merge key includes the date key, so an upsert
  rewrites only the blocks its batch touches.
* ``state/watermark`` — the one-row stored mark; ``state/layout`` — the widths of
  date blocks and the number of buckets that the stored tables were written with.
* ``staging/`` — merged results are written here first and then published,
  because overwriting a table that is being read would destroy it.

The mark advances last, after the fact is written; every step before it can
be repeated safely, so a stopped load is resumed by running it again.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType)

from tidewater import sales
from tidewater.functions.sales import category_before_hyphen, ratio_or_null
from tidewater.operators.dimensions import latest_members, next_key, upsert_dimension
from tidewater.operators.facts import business_key_view, star_join
from tidewater.operators.incremental import Bounds, high_water_mark, read_bounds, stored_mark, watermark_filter
from tidewater.operators.upsert import prior_rows_kept
from tidewater.sources.catalog import create_schema, register_table
from tidewater.sources.files import parquet_exists, parquet_sink, table_path, table_written
from tidewater.sources.literals import empty_frame, one_row

BATCH_COLUMN = "batch_lo"
# One row per step of a table replacement: which staged copies replace which
# table, and whether the replacement finished.
PUBLISH_LOG_SCHEMA = StructType([
    StructField("publish_id", StringType()),
    StructField("target", StringType()),
    StructField("sources", ArrayType(StringType())),
    StructField("schema_json", StringType()),
    StructField("partition_by", ArrayType(StringType())),
    StructField("dynamic", BooleanType()),
    StructField("state", StringType()),
])
BLOCK_COLUMN = "date_block"
BUCKET_COLUMN = "bucket"
LAYOUT_SCHEMA = StructType([StructField("date_block", LongType()), StructField("dimension_buckets", LongType())])
NO_LOWER_BOUND = "_start"
FULL_RELOAD = "_full"
FACT_KEYS = [d.surrogate_key for d in sales.DIMENSIONS]

# Names of the tables an existing warehouse hands over (see ``adopt``).
SEED_TABLES = {
    "model": "gold_dim_model",
    "branch": "gold_dim_branch",
    "dealer": "gold_dim_dealer",
    "date": "gold_dim_date",
    "fact": "gold_fact_sales",
    "state": "load_watermark",
}


def add_silver_columns(bronze: DataFrame) -> DataFrame:
    """Bronze plus ``model_category`` and ``RevenuePerUnit``; nothing filtered."""
    return bronze.select(
        *sales.SOURCE_COLUMNS,
        category_before_hyphen("Model_ID").alias("model_category"),
        ratio_or_null("Revenue", "Units_sold").alias("RevenuePerUnit"))


def batch_token(lo: str | None) -> str:
    """Partition value naming a batch by its lower bound."""
    return NO_LOWER_BOUND if lo is None else f"after_{lo}"


class Warehouse:
    """A star-schema warehouse stored under ``root``.

    ``catalog`` (optional) is a prefix for the catalog namespaces
    ``<catalog>_silver`` and ``<catalog>_gold`` in which the layers are
    registered for SQL users; storage paths stay the source of truth.
    ``date_block`` is how many consecutive date keys share a fact partition, and
    ``dimension_buckets`` into how many partitions each dimension is split. Both
    are stored with a new warehouse; one that exists keeps its own.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None,
                 date_block: int = 32, dimension_buckets: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self.wanted_layout = (date_block, dimension_buckets)

    @cached_property
    def layout(self) -> tuple[int, int]:
        """Date block width and number of dimension buckets, stored at first use."""
        path = f"{self.root}/state/layout"
        if not table_written(self.spark, path):
            parquet_sink(one_row(self.spark, self.wanted_layout, LAYOUT_SCHEMA), path)
        return tuple(self.spark.read.schema(LAYOUT_SCHEMA).parquet(path).first())

    # ----------------------------------------------------------------- paths
    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/gold/fact_sales"

    @property
    def state_path(self) -> str:
        return f"{self.root}/state/watermark"

    def dimension_path(self, dim: sales.Dimension) -> str:
        return f"{self.root}/gold/{dim.table}"

    @property
    def publish_log_path(self) -> str:
        return f"{self.root}/staging/_publish_log"

    def _log_path(self, target: str) -> str:
        # One log folder per table: concurrent jobs never share an output path.
        return f"{self.publish_log_path}/{target.rstrip('/').rsplit('/', 1)[-1]}"

    def _staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}/{uuid.uuid4().hex[:12]}"

    # --------------------------------------------------------------- schemas
    @property
    def bronze_schema(self) -> StructType:
        return StructType(sales.SOURCE_SCHEMA.fields + [StructField(BATCH_COLUMN, StringType())])

    @property
    def silver_schema(self) -> StructType:
        return StructType(sales.SILVER_SCHEMA.fields + [StructField(BATCH_COLUMN, StringType())])

    @property
    def fact_schema(self) -> StructType:
        return StructType(sales.FACT_SCHEMA.fields + [StructField(BLOCK_COLUMN, LongType())])

    def block_of(self, date_key) -> F.Column:
        return F.floor(date_key / F.lit(self.layout[0])).cast("bigint")

    def bucket_of(self, business_key: str) -> F.Column:
        return F.pmod(F.xxhash64(business_key), F.lit(self.layout[1])).cast("bigint")

    # ----------------------------------------------------------------- reads
    def read_state(self) -> DataFrame:
        return self.spark.read.schema(sales.WATERMARK_SCHEMA).parquet(self.state_path)

    def stored_dimension_schema(self, dim: sales.Dimension) -> StructType:
        return StructType(dim.schema.fields + [StructField(BUCKET_COLUMN, LongType())])

    def read_dimension(self, dim: sales.Dimension, buckets: list[int] | None = None) -> DataFrame:
        """A dimension, or those of its rows that lie in ``buckets``."""
        rows = self.spark.read.schema(self.stored_dimension_schema(dim)).parquet(self.dimension_path(dim))
        if buckets is not None:
            rows = rows.where(F.col(BUCKET_COLUMN).isin(buckets))
        return rows.select(*dim.columns)

    def in_buckets(self, dim: sales.Dimension, rows: DataFrame) -> DataFrame:
        """Rows of ``dim`` with the bucket that each is stored in."""
        return rows.select(*dim.columns, self.bucket_of(dim.business_key).alias(BUCKET_COLUMN))

    def write_dimension(self, dim: sales.Dimension, rows: DataFrame) -> None:
        """Write a whole dimension, which ``rows`` must not read."""
        parquet_sink(self.in_buckets(dim, rows).hint("rebalance", BUCKET_COLUMN), self.dimension_path(dim),
                     partition_by=[BUCKET_COLUMN])

    def read_fact(self) -> DataFrame:
        """The fact table with its seven columns."""
        return (self.spark.read.schema(self.fact_schema).parquet(self.fact_path)
                .select(*sales.FACT_COLUMNS))

    def read_bronze(self, bounds: Bounds | None = None, token: str | None = None) -> DataFrame:
        token = token or batch_token(bounds.lo)
        return (self.spark.read.schema(self.bronze_schema).parquet(self.bronze_path)
                .where(F.col(BATCH_COLUMN) == token).select(*sales.SOURCE_COLUMNS))

    def read_silver(self, bounds: Bounds | None = None, token: str | None = None) -> DataFrame:
        token = token or batch_token(bounds.lo)
        return (self.spark.read.schema(self.silver_schema).parquet(self.silver_path)
                .where(F.col(BATCH_COLUMN) == token).select(*sales.SILVER_COLUMNS))

    def fact_business_view(self, earlier: DataFrame | None = None) -> DataFrame:
        """The fact (over the fact ``earlier``, if given) with business keys in place of surrogate keys."""
        dims = [(self.read_dimension(d), d.business_key, d.surrogate_key) for d in sales.DIMENSIONS]
        fact = self.read_fact() if earlier is None else self.fact_over(earlier)
        return business_key_view(fact, dims, sales.FACT_MEASURES)

    # ------------------------------------------------------------- lifecycle
    def exists(self) -> bool:
        return table_written(self.spark, self.state_path)

    def ensure(self) -> None:
        """Finish interrupted table replacements, then create what is missing.

        Missing namespaces and empty typed tables are created on a first run.
        """
        self.recover()
        for dim in sales.DIMENSIONS:
            if not table_written(self.spark, self.dimension_path(dim)):
                self.write_dimension(dim, empty_frame(self.spark, dim.schema))
        if not table_written(self.spark, self.fact_path):
            parquet_sink(empty_frame(self.spark, self.fact_schema), self.fact_path,
                         partition_by=[BLOCK_COLUMN])
        if not table_written(self.spark, self.state_path):
            parquet_sink(empty_frame(self.spark, sales.WATERMARK_SCHEMA), self.state_path)
        self.register_catalog(refresh=False)

    def register_catalog(self, refresh: bool = True) -> None:
        """Register every layer in the catalog namespaces, if configured.

        With ``refresh``, entries that exist are refreshed so readers in this
        session see the files just written; jobs do that once, at their end.
        """
        if not self.catalog:
            return
        create_schema(self.spark, f"{self.catalog}_silver")
        create_schema(self.spark, f"{self.catalog}_gold")
        # Bronze and silver are only ever written per batch partition, which
        # leaves no commit marker at their root; the others are created whole.
        tables = [("silver", "bronze", self.bronze_path, self.bronze_schema, False),
                  ("silver", "sales", self.silver_path, self.silver_schema, False),
                  ("gold", "fact_sales", self.fact_path, self.fact_schema, True)]
        tables += [("gold", d.table, self.dimension_path(d), self.stored_dimension_schema(d), True) for d in sales.DIMENSIONS]
        for layer, name, path, schema, whole in tables:
            present = table_written(self.spark, path) if whole else parquet_exists(self.spark, path)
            if present:
                register_table(self.spark, f"{self.catalog}_{layer}.{name}", path, schema, refresh)

    def adopt(self, folder: str, tables: dict[str, str] | None = None,
              parts: tuple[str, ...] = ("model", "branch", "dealer", "date", "fact", "state")) -> None:
        """Take over gold tables and the stored mark written by earlier loads.

        ``folder`` holds ``<name>.parquet`` tables named as in ``tables``
        (default :data:`SEED_TABLES`); only ``parts`` are taken, the others
        and missing ones start empty.
        """
        tables = tables or SEED_TABLES
        spark = self.spark
        for dim in sales.DIMENSIONS:
            if dim.name not in parts:
                continue
            path = table_path(folder, tables[dim.name])
            if parquet_exists(spark, path):
                df = spark.read.parquet(path).select(
                    *[F.col(f.name).cast(f.dataType) for f in dim.schema.fields])
                self.write_dimension(dim, df)
        path = table_path(folder, tables["fact"])
        if "fact" in parts and parquet_exists(spark, path):
            fact = spark.read.parquet(path).select(
                *[F.col(f.name).cast(f.dataType) for f in sales.FACT_SCHEMA.fields])
            fact = fact.withColumn(BLOCK_COLUMN, self.block_of(F.col("dim_date_id")))
            parquet_sink(fact.hint("rebalance", BLOCK_COLUMN), self.fact_path,
                         partition_by=[BLOCK_COLUMN])
        path = table_path(folder, tables["state"])
        if "state" in parts and parquet_exists(spark, path):
            state = spark.read.parquet(path).select(F.col("last_load").cast("string"))
            parquet_sink(state.coalesce(1), self.state_path)
        self.ensure()

    # ------------------------------------------------------------ the steps
    def bounds(self, source: DataFrame, hi: str | None = None) -> Bounds:
        """``lo`` from the stored mark, ``hi`` from the source (or capped by ``hi``).

        Only rows above ``lo`` are scanned for ``hi``: the predicate reaches the
        Parquet reader, whose row-group statistics skip what earlier batches
        loaded. When nothing lies above ``lo`` the batch is empty and the mark
        stays, as it would with the source's overall maximum.
        """
        state = self.read_state() if table_written(self.spark, self.state_path) else None
        lo = stored_mark(state).first()["lo"] if state is not None else None
        fresh = watermark_filter(source, sales.WATERMARK_COLUMN, lo, None)
        top = high_water_mark(fresh, sales.WATERMARK_COLUMN).first()["max_date"]
        if hi is not None and top is not None:
            top = min(hi, top)
        return Bounds(lo, top)

    def extract(self, source: DataFrame, bounds: Bounds) -> None:
        """Copy the batch ``(lo, hi]`` to bronze, replacing an earlier copy."""
        batch = watermark_filter(source.select(*sales.SOURCE_COLUMNS),
                                 sales.WATERMARK_COLUMN, bounds.lo, bounds.hi)
        self.write_bronze(batch, bounds)

    def write_bronze(self, batch: DataFrame, bounds: Bounds) -> None:
        """Store rows already selected for ``bounds`` as that batch's bronze copy."""
        batch = batch.select(*sales.SOURCE_COLUMNS)
        parquet_sink(batch.withColumn(BATCH_COLUMN, F.lit(batch_token(bounds.lo))),
                     self.bronze_path, partition_by=[BATCH_COLUMN], dynamic=True)

    def build_silver(self, bounds: Bounds) -> None:
        """Derive the silver batch from its bronze copy, replacing an earlier one."""
        silver = add_silver_columns(self.read_bronze(bounds))
        parquet_sink(silver.withColumn(BATCH_COLUMN, F.lit(batch_token(bounds.lo))),
                     self.silver_path, partition_by=[BATCH_COLUMN], dynamic=True)

    def _publish(self, df: DataFrame, name: str, path: str,
                 partition_by: list[str] | None = None, dynamic: bool = False) -> None:
        """Stage ``df`` (which may read ``path``), then replace the table from the copy."""
        staged = self._staging(name)
        parquet_sink(df, staged, partition_by=partition_by)
        self._replace_from([staged], df.schema, path, partition_by, dynamic)

    def _log_publish(self, publish_id: str, target: str, sources: list[str], schema: StructType,
                     partition_by: list[str] | None, dynamic: bool, state: str) -> None:
        row = self.spark.range(1).select(
            F.lit(publish_id).alias("publish_id"), F.lit(target).alias("target"),
            F.array(*[F.lit(x) for x in sources]).alias("sources"),
            F.lit(schema.json()).alias("schema_json"),
            F.array(*[F.lit(x) for x in (partition_by or [])]).cast("array<string>").alias("partition_by"),
            F.lit(dynamic).alias("dynamic"), F.lit(state).alias("state"))
        parquet_sink(row.coalesce(1), self._log_path(target), mode="append")

    def _replace_from(self, sources: list[str], schema: StructType, target: str,
                      partition_by: list[str] | None = None, dynamic: bool = False) -> None:
        """Replace ``target`` with the union of complete staged copies.

        The replacement is logged as started before and done after, so an
        application that dies in between leaves a record that
        :meth:`recover` replays; staged copies are never removed.
        """
        publish_id = uuid.uuid4().hex
        self._log_publish(publish_id, target, sources, schema, partition_by, dynamic, "started")
        self._copy(sources, schema, target, partition_by, dynamic)
        self._log_publish(publish_id, target, sources, schema, partition_by, dynamic, "done")

    def _copy(self, sources: list[str], schema: StructType, target: str,
              partition_by: list[str] | None, dynamic: bool) -> None:
        frames = [self.spark.read.schema(schema).parquet(src) for src in sources]
        union = frames[0]
        for frame in frames[1:]:
            union = union.unionByName(frame)
        parquet_sink(union, target, partition_by=partition_by or None, dynamic=dynamic)

    def recover(self) -> int:
        """Replay table replacements that started but never finished.

        Returns how many were replayed. Replaying is safe: the staged copies
        are complete and a replacement from them gives the same table.
        """
        if not parquet_exists(self.spark, self.publish_log_path):
            return 0
        log = self.spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(f"{self.publish_log_path}/*")
        finished = log.where(F.col("state") == "done").select("publish_id")
        pending = log.where(F.col("state") == "started").join(finished, "publish_id", "left_anti")
        # One row per interrupted replacement: a handful at most.
        replayed = 0
        for row in pending.collect():
            schema = StructType.fromJson(json.loads(row["schema_json"]))
            self._copy(list(row["sources"]), schema, row["target"], list(row["partition_by"]),
                       row["dynamic"])
            self._log_publish(row["publish_id"], row["target"], list(row["sources"]), schema,
                              list(row["partition_by"]), row["dynamic"], "done")
            replayed += 1
        return replayed

    def load_dimension(self, dim: sales.Dimension, silver: DataFrame, rename: bool = True) -> None:
        """Type-1 upsert of ``dim`` from a silver batch.

        Only buckets that hold a new or changed member are read again and replaced; a
        batch that changes no member writes nothing. Without ``rename`` members that
        exist keep their attributes, as they must when the batch is older than they are.
        """
        members = latest_members(silver, dim.business_key, dim.attributes, sales.WATERMARK_COLUMN)
        prior = self.read_dimension(dim)
        renamed = [~F.col(f"_was_{a}").eqNullSafe(F.col(a)) for a in dim.attributes if rename]
        held = prior.select(dim.business_key, F.lit(True).alias("_held"), *[F.col(a).alias(f"_was_{a}") for a in dim.attributes])
        changed = members.join(held, dim.business_key, "left").where(reduce(or_, renamed, F.col("_held").isNull()))
        changed = changed.select(dim.business_key, *dim.attributes).distinct()
        staged = self._staging(f"{dim.table}_members")
        parquet_sink(changed.withColumn(BUCKET_COLUMN, self.bucket_of(dim.business_key)), staged)
        changed = self.spark.read.parquet(staged)
        # One value per bucket.
        buckets = sorted(r[0] for r in changed.select(BUCKET_COLUMN).distinct().collect())
        if buckets:
            start = next_key(prior, dim.surrogate_key).first()["next_key"]
            updated = upsert_dimension(self.read_dimension(dim, buckets), changed, dim.business_key,
                                       dim.attributes, dim.surrogate_key, start)
            self._publish(self.in_buckets(dim, updated), dim.table, self.dimension_path(dim), [BUCKET_COLUMN], dynamic=True)

    def load_dimensions(self, silver: DataFrame, parallel: bool = True, rename: bool = True) -> None:
        """Load all four dimensions from a silver batch.

        They share only their input, so with ``parallel`` their jobs are
        submitted together from threads and share the cluster's cores.
        """
        if not parallel:
            for dim in sales.DIMENSIONS:
                self.load_dimension(dim, silver, rename)
            return
        with ThreadPoolExecutor(max_workers=len(sales.DIMENSIONS)) as pool:
            for done in [pool.submit(self.load_dimension, dim, silver, rename) for dim in sales.DIMENSIONS]:
                done.result()

    def new_fact_rows(self, silver: DataFrame) -> DataFrame:
        dims = [(self.read_dimension(d), d.business_key, d.surrogate_key) for d in sales.DIMENSIONS]
        return star_join(silver, dims, sales.FACT_MEASURES)

    def _in_blocks(self, block: F.Column, blocks: list[int | None]) -> F.Column:
        return F.when(block.isNull(), F.lit(None in blocks)).otherwise(
            block.isin([b for b in blocks if b is not None]))

    def _near_blocks(self, blocks: list[int | None]) -> F.Column:
        """Whether a date key lies between the first and last of ``blocks``, which lets Parquet readers skip the others."""
        key, held = F.col(sales.DIM_DATE.surrogate_key), [b for b in blocks if b is not None]
        near = (key >= min(held) * self.layout[0]) & (key < (max(held) + 1) * self.layout[0]) if held else F.lit(False)
        return near | key.isNull() if None in blocks else near

    def _held_blocks(self) -> list[int | None]:
        """The date blocks that this warehouse has written, even if no row is left in them.

        One folder name each: bounded by the number of blocks.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.fact_path)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [entry.getPath().getName() for entry in files.listStatus(path)]
        values = [name.split("=", 1)[1] for name in names if name.startswith(f"{BLOCK_COLUMN}=")]
        return [int(v) if v.lstrip("-").isdigit() else None for v in values]

    def _fact_blocks(self, earlier: DataFrame | None = None) -> DataFrame:
        """The fact with its date blocks; blocks not written here come from the fact ``earlier``, if given."""
        own = self.spark.read.schema(self.fact_schema).parquet(self.fact_path)
        if earlier is None:
            return own
        rest = earlier.select(*sales.FACT_COLUMNS, self.block_of(F.col("dim_date_id")).alias(BLOCK_COLUMN))
        return rest.where(~self._in_blocks(F.col(BLOCK_COLUMN), self._held_blocks())).unionByName(own)

    def fact_over(self, earlier: DataFrame) -> DataFrame:
        """The fact ``earlier`` with the date blocks this warehouse holds in place of its own."""
        return self._fact_blocks(earlier).select(*sales.FACT_COLUMNS)

    def load_fact(self, silver: DataFrame, replace: bool = False, earlier: DataFrame | None = None) -> None:
        """Upsert (or with ``replace``, overwrite) the fact from a silver batch.

        An upsert reads only the date blocks that the batch touches, merges them
        (prior rows with a matching four-key grain, NULL equal to NULL, are
        replaced) and writes them back. Prior rows come from this warehouse, and for
        blocks that it has not written yet from the fact ``earlier``, whose other
        blocks are neither read nor copied.
        """
        new = self.new_fact_rows(silver).withColumn(BLOCK_COLUMN, self.block_of(F.col("dim_date_id")))
        # Rebalance (adaptive execution) before the partitioned write: file
        # sizes follow the data and a hot date block is split across tasks.
        spread = new.hint("rebalance", BLOCK_COLUMN)
        if replace:
            parquet_sink(spread, self.fact_path, partition_by=[BLOCK_COLUMN])
            return
        # One value per touched block: bounded by the number of blocks.
        blocks = [r[0] for r in new.select(BLOCK_COLUMN).distinct().collect()]
        if not blocks:
            return
        prior = self._fact_blocks(earlier).where(self._near_blocks(blocks) & self._in_blocks(F.col(BLOCK_COLUMN), blocks))
        if prior.isEmpty():
            # New date keys land in new blocks. Nothing is replaced, so the rows are
            # written once; if this stops halfway, the next run merges with what is there.
            parquet_sink(spread, self.fact_path, partition_by=[BLOCK_COLUMN], dynamic=True)
            return
        staged_new, staged_kept = self._staging("fact_new"), self._staging("fact_kept")
        parquet_sink(spread, staged_new, partition_by=[BLOCK_COLUMN])
        new = self.spark.read.schema(self.fact_schema).parquet(staged_new)
        parquet_sink(prior_rows_kept(prior, new, FACT_KEYS), staged_kept, partition_by=[BLOCK_COLUMN])
        self._replace_from([staged_kept, staged_new], self.fact_schema, self.fact_path,
                           [BLOCK_COLUMN], dynamic=True)

    def write_mark(self, value: str | None) -> None:
        """Replace the stored mark (one row) by a logged replacement.

        A run that dies between removing the old mark and writing the new one is
        finished by :meth:`recover`, so the next batch never starts from nothing.
        """
        self._publish(one_row(self.spark, (value,), sales.WATERMARK_SCHEMA), "state", self.state_path)

    # ------------------------------------------------------------------ jobs
    def incremental_load(self, source: DataFrame, hi: str | None = None,
                         earlier: DataFrame | None = None) -> Bounds:
        """One batch from the source through bronze and silver to gold.

        Returns the batch bounds. An empty batch changes nothing. The mark
        moves last, so a run stopped at any step is resumed by calling this
        again: every earlier step replaces what it wrote before. For ``earlier``
        see :meth:`load_fact`.
        """
        self.ensure()
        bounds = self.bounds(source, hi)
        if not bounds.is_empty:
            self.load_batch(watermark_filter(source, sales.WATERMARK_COLUMN, bounds.lo, bounds.hi), bounds, earlier)
        return bounds

    def load_batch(self, batch: DataFrame, bounds: Bounds, earlier: DataFrame | None = None) -> None:
        """Load rows already selected for ``bounds``, such as a range read from a database.

        The warehouse must be there (:meth:`ensure`) and ``bounds.lo`` be its stored mark.
        """
        self.write_bronze(batch, bounds)
        self.build_silver(bounds)
        silver = self.read_silver(bounds)
        self.load_dimensions(silver)
        self.load_fact(silver, earlier=earlier)
        self.write_mark(bounds.advanced)
        self.register_catalog()

    def reload_days(self, source: DataFrame, days: DataFrame, earlier: DataFrame | None = None) -> None:
        """Replace the fact rows of whole days, at or below the mark, by those of the source.

        ``days`` has one column, the watermark's. Members that the days add are inserted; those
        that exist keep their names, which may come from later sales. Only date blocks that hold
        one of the days are rewritten, the mark stays, and a second run changes nothing. Bronze
        and silver keep the batches as they were extracted. For ``earlier`` see :meth:`load_fact`.
        """
        self.ensure()
        batch = source.select(*sales.SOURCE_COLUMNS).join(days, sales.WATERMARK_COLUMN, "left_semi")
        staged = self._staging("days")
        parquet_sink(add_silver_columns(batch), staged)
        silver = self.spark.read.schema(sales.SILVER_SCHEMA).parquet(staged)
        self.load_dimensions(silver, rename=False)
        date = sales.DIM_DATE
        keys = self.read_dimension(date).join(days, date.business_key, "left_semi").select(date.surrogate_key)
        # One value per touched block: bounded by the number of blocks.
        blocks = [r[0] for r in keys.select(self.block_of(F.col(date.surrogate_key))).distinct().collect()]
        if not blocks:
            return
        prior = self._fact_blocks(earlier).where(self._in_blocks(F.col(BLOCK_COLUMN), blocks))
        new = self.new_fact_rows(silver).withColumn(BLOCK_COLUMN, self.block_of(F.col(date.surrogate_key)))
        merged = self._staging("fact_days")
        parquet_sink(prior.join(keys, date.surrogate_key, "left_anti").unionByName(new).hint("rebalance", BLOCK_COLUMN),
                     merged, partition_by=[BLOCK_COLUMN])
        self._replace_from([merged], self.fact_schema, self.fact_path, [BLOCK_COLUMN], dynamic=True)
        # A day may have two keys, of which new rows take one; the other's block may be left with no rows.
        left = {r[0] for r in self.spark.read.schema(self.fact_schema).parquet(merged).select(BLOCK_COLUMN).distinct().collect()}
        for block in set(blocks) - left:
            parquet_sink(empty_frame(self.spark, sales.FACT_SCHEMA), f"{self.fact_path}/{BLOCK_COLUMN}={block}")
        self.register_catalog()

    def withdraw_rows(self, source_path: str, rows: DataFrame, earlier: DataFrame | None = None) -> None:
        """Take ``rows``, such as those of a file loaded by mistake, out of the source table and the fact.

        One equal source row leaves for each of ``rows`` (NULL equal to NULL); equal rows from elsewhere stay. Only days
        that ``rows`` touch are compared, and only their fact rows are replaced; dimensions keep all members and keys. The
        source is replaced last, so a run that stops before is repeated whole. For ``earlier`` see :meth:`load_fact`.
        """
        self.ensure()
        column = sales.WATERMARK_COLUMN
        source = self.spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
        rows = self._stored(rows.select(*sales.SOURCE_COLUMNS), "withdrawn")
        days = self._stored(rows.select(column).distinct(), "withdrawn_days")
        touched = source[column].eqNullSafe(days[column])
        due, gone = source.join(days, touched, "left_semi"), self._stored(rows.distinct(), "withdrawn_once")
        # Only rows equal to a withdrawn one are counted against those; all others just stay.
        equal = reduce(and_, [due[c].eqNullSafe(gone[c]) for c in sales.SOURCE_COLUMNS])
        rest = due.join(gone, equal, "left_anti").unionByName(due.join(gone, equal, "left_semi").exceptAll(rows))
        rest = self._stored(rest, "source_days")
        self.reload_days(rest, days.where(F.col(column).isNotNull()), earlier)
        self._publish(source.join(days, touched, "left_anti").unionByName(rest), "source", source_path)

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = self._staging(name)
        parquet_sink(rows, path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def full_reload(self, source: DataFrame) -> Bounds:
        """Rebuild silver and the fact from the whole source, keeping dimension keys.

        Late rows that increments skipped are loaded; the mark becomes the
        source's greatest watermark value.
        """
        self.ensure()
        hi = read_bounds(source, None, sales.WATERMARK_COLUMN).hi
        bounds = Bounds(None, hi)
        batch = watermark_filter(source.select(*sales.SOURCE_COLUMNS),
                                 sales.WATERMARK_COLUMN, None, hi)
        parquet_sink(batch.withColumn(BATCH_COLUMN, F.lit(FULL_RELOAD)), self.bronze_path,
                     partition_by=[BATCH_COLUMN])
        silver = add_silver_columns(self.read_bronze(token=FULL_RELOAD))
        parquet_sink(silver.withColumn(BATCH_COLUMN, F.lit(FULL_RELOAD)), self.silver_path,
                     partition_by=[BATCH_COLUMN])
        silver = self.read_silver(token=FULL_RELOAD)
        self.load_dimensions(silver)
        self.write_mark(None)  # a run that stops while the fact is overwritten leaves all days due again
        self.load_fact(silver, replace=True)
        self.write_mark(hi)
        self.register_catalog()
        return bounds

    def catch_up(self, source: DataFrame, dates_per_batch: int = 30, max_batches: int | None = None,
                 earlier: DataFrame | None = None) -> list[Bounds]:
        """Run bounded incremental loads until the mark reaches the source maximum.

        Each batch ends at the ``dates_per_batch``-th distinct watermark value
        above the current mark. The mark is stored after every batch, so a
        stop between batches resumes where it left off. The source is read once, and its
        backlog stored by batch. For ``earlier`` see :meth:`load_fact`.
        """
        self.ensure()
        column, lo = sales.WATERMARK_COLUMN, stored_mark(self.read_state()).first()["lo"]
        # One value per day above the mark, read once for all batches.
        days = sorted(r[0] for r in watermark_filter(source, column, lo, None).select(column).distinct().collect())
        ends = [days[min(i + dates_per_batch, len(days)) - 1] for i in range(0, len(days), dates_per_batch)][:max_batches]
        if not ends:
            return []
        batches = self.spark.createDataFrame([(day, i // dates_per_batch) for i, day in enumerate(days) if day <= ends[-1]],
                                             f"{column} string, batch int")
        backlog = source.select(*sales.SOURCE_COLUMNS).join(self._stored(batches, "batches"), column)
        staged = self._staging("backlog")
        parquet_sink(backlog.hint("rebalance", "batch"), staged, partition_by=["batch"])
        backlog, done = self.spark.read.schema(backlog.schema).parquet(staged), []
        for batch, hi in enumerate(ends):
            done.append(Bounds(lo, hi))
            self.load_batch(backlog.where(F.col("batch") == batch), done[-1], earlier)
            lo = hi
        return done
