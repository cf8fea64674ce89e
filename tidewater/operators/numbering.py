"""Dense, deterministic row numbering without a single-partition window.

``row_number()`` over a window with no partitioning moves every row to one
task. Instead the rows are range-partitioned by the ordering key and
materialised (so the sampled range boundaries stay fixed), each partition's
size is counted, and every row's number is its partition's running offset
plus its position inside the partition. The result equals a global
``row_number()`` in key order, for any partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record position within the partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def dense_number(df: DataFrame, order_by: str, start: int, column: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``column`` = ``start``, ``start + 1``, ... in ascending ``order_by``.

    ``order_by`` must be unique and non-NULL (a business key of new members).
    Ties would be numbered in an arbitrary but fixed order. ``partitions``
    defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the range partitioning: its boundaries come from a sample,
    # and the counting job and the numbering job must see the same split.
    staged = (df.repartitionByRange(n, F.col(order_by))
              .sortWithinPartitions(F.col(order_by))
              .checkpoint(eager=True))
    mono = F.monotonically_increasing_id()
    positioned = staged.select("*", mono.alias("_mono"))
    positioned = positioned.select(
        "*",
        F.shiftright(F.col("_mono"), _POSITION_BITS).alias("_part"),
        F.col("_mono").bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"))
    # One row per partition: the window below sorts at most ``n`` rows.
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_part")
    key = F.lit(start) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")
    return numbered.select(*df.columns, key.cast("bigint").alias(column))
