"""Small CSV files that land in numbers are ingested in few micro-batches, each file once."""

import uuid

from tests.conftest import bag
from tidewater import sales
from tidewater.session import checkpoint_root
from tidewater.streaming.jobs import start_csv_file_stream


def test_small_files_share_a_micro_batch(spark, tmp_path):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"
    want = []
    for wave in (range(5), range(5, 8)):
        for i in wave:
            row = f"B{i},D1,M-1,{i},1,DT00001,1,1,2021,North,Lake,Alpha"
            (tmp_path / f"{i}.csv").write_text(",".join(sales.CSV_COLUMNS) + f"\n{row}\n{row}\nbad\n")
            want += [(f"B{i}", i)] * 2
        start_csv_file_stream(spark, str(tmp_path), f"{root}/source", f"{root}/quarantine", f"{root}/checkpoint",
                              max_bytes_per_trigger=1 << 20).awaitTermination()
    got = spark.read.parquet(f"{root}/source")
    assert bag(got.select("Branch_ID", "Revenue").collect()) == bag(want)
    assert got.select("ingest_batch").distinct().count() == 2
    assert spark.read.parquet(f"{root}/quarantine").count() == 8
