"""tidewater: an incremental star-schema warehouse loader built on Spark.

It ingests sales files, extracts rows past a stored high-water mark into a
bronze layer, refines them into silver, maintains type-1 dimensions with
stable surrogate keys and upserts a fact table, all with built-in DataFrame
and Spark SQL operations. Reports, data-quality checks, sketches and
streaming variants of the load run over the same tables.
"""

__version__ = "0.1.0"
