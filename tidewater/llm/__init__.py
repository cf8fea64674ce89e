"""Preparation of text corpora for training: filters, deduplication, search,
source mixing and packing, all as Spark jobs over a ``documents``-like table.

Each module holds one operator that works on any DataFrame with the named
columns. :mod:`tidewater.llm.queries` applies them to whole stored tables.
Nothing outside this package imports it.
"""
