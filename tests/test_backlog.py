"""Loads over many batches or files read what is due only, not the whole source each time."""

import uuid

import pytest

from tidewater import sales
from tidewater.operators.incremental import Bounds
from tidewater.plans.loads import replay_file_history
from tidewater.plans.warehouse import Warehouse
from tidewater.session import checkpoint_root


@pytest.fixture
def root(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"


def write_source(spark, path, days):
    rows = [("B1", "D1", "M-1", 10, 1, day, 1, 1, 2021, "North", "Alpha", "Lake") for day in days]
    spark.createDataFrame(rows, sales.SOURCE_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_catch_up_reads_each_batch_from_its_own_files(spark, root, monkeypatch):
    source, seen = write_source(spark, f"{root}/source", ["DT1", "DT2", "DT2", "DT3", None, "DT4", "DT5"]), []
    monkeypatch.setattr(Warehouse, "load_batch", lambda self, batch, bounds, earlier=None: seen.append(
        (bounds, sorted(r[0] for r in batch.select("Date_ID").collect()), batch.inputFiles())))
    Warehouse(spark, f"{root}/warehouse").catch_up(source, dates_per_batch=2)
    assert [x[:2] for x in seen] == [(Bounds(None, "DT2"), ["DT1", "DT2", "DT2"]), (Bounds("DT2", "DT4"), ["DT3", "DT4"]),
                                     (Bounds("DT4", "DT5"), ["DT5"])]
    assert all("/warehouse/" in file for x in seen for file in x[2])


def test_replay_loads_only_files_with_days_above_the_mark(spark, root, monkeypatch):
    write_source(spark, f"{root}/car_sales_source.parquet", ["DT1", "DT4"])
    lines = [(name, n, line) for name, day in (("a", "DT5"), ("b", "DT3"), ("c", "DT7"), ("d", "DT1"))
             for n, line in ((1, ",".join(sales.CSV_COLUMNS)), (2, f"B1,D1,M-1,10,1,{day},1,1,2021,North,Lake,Alpha"))]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{root}/raw_sales_lines.parquet")
    seen, roots = [], set()

    def load(self, source, hi=None, earlier=None):
        seen.append(sorted(r[0] for r in source.select("Date_ID").collect()))
        roots.add(self.root)
        return Bounds(None, seen[-1][-1])

    monkeypatch.setattr(Warehouse, "incremental_load", load)
    replay_file_history(spark, root)
    assert seen == [["DT1", "DT4", "DT5"], ["DT7"]]
    assert spark.read.parquet(f"{roots.pop()}/source").count() == 6
