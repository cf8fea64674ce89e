"""Intermediate tables in the cluster's shared working folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage, so a lost executor costs no recomputation, and
    joins on it start from a plain scan, whose hot keys adaptive execution can split.
    """
    return _written(df, f"{new_work_dir(df.sparkSession, purpose)}/rows")


@contextmanager
def stored_meanwhile(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`stored`, whose tables are removed at the end of the block.

    What is needed later must be stored otherwise before.
    """
    folder, names = new_work_dir(spark, purpose), count()
    try:
        yield lambda df: _written(df, f"{folder}/rows-{next(names)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
