import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from tidewater.session import build_session, ensure_checkpoint_dir

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidewater-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="tidewater-checkpoints-"))
    yield session
    session.stop()


def normalise(value):
    if isinstance(value, float):
        # Sums of doubles depend on the order rows meet; keep 12 significant digits.
        return None if math.isnan(value) else float(f"{value:.12g}")
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``path`` registered as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}/{name}')")
    return con
