"""Small helpers for Arrow tables inside tasks."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc


def in_order(table: pa.Table, keys: list[tuple[str, str]]) -> pa.Table:
    """Rows of ``table`` sorted by ``(column, "ascending" or "descending")`` keys, in the calling thread.

    ``Table.sort_by`` runs a plan on Arrow's thread pool, which can stall in a forked worker.
    """
    return table.take(pc.sort_indices(table, sort_keys=keys))
