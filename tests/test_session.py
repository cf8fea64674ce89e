"""A session can be built where Spark's defaults name no checkpoint folder."""

import os
import subprocess
import sys

SCRIPT = """
from tidewater.session import build_session, new_work_dir
spark = build_session(master="local[1]")
path = new_work_dir(spark, "probe")
spark.range(3).write.parquet(path)
print("rows", spark.read.parquet(path).count())
"""


def test_session_without_a_preset_folder(tmp_path):
    (tmp_path / "conf").mkdir()
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
