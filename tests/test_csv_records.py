"""Records with line breaks in quoted fields equal those of a character parser."""

import random
import uuid

import pytest

from tests.conftest import bag
from tidewater import sales
from tidewater.plans.loads import ingest_csv_files
from tidewater.session import checkpoint_root


def records(text):
    """Records of a file, character by character."""
    out, record, quoted, escaped = [], "", False, False
    for c in text:
        if c == "\n" and not quoted:
            out.append(record)
            record = ""
            continue
        record += c
        if escaped:
            escaped = False
        elif quoted and c == "\\":
            escaped = True
        elif c == '"':
            quoted = not quoted
    return out + [record] if record else out


def made_up_file(seed, pieces, closed=True):
    r = random.Random(seed)
    parts = [r.choice(pieces) for _ in range(4000)]
    text = "".join(parts)
    return text if not closed else text + ('"' if records(text + "\nx")[-1] != "x" else "") + "\nend\n"


def test_ingest_of_fields_with_line_breaks(spark, tmp_path):
    # Made up for the test: one name over three lines, one record with too few fields over two.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text(",".join(sales.CSV_COLUMNS) + '\n'
        'B1,D1,M-1,10,1,DT00001,1,1,2021,North,"Hill\n\nVale, \\"x\\"",Alpha\r\n"B2\nx",D1\nB3,D2,M-1,20,1,DT00001,1,1,2021,South,Lake,Alpha\n')
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"
    ingest_csv_files(spark, str(tmp_path / "in"), f"{root}/source", f"{root}/quarantine", multiline=True)
    got = spark.read.parquet(f"{root}/source").select("Branch_ID", "DealerName", "ModelName")
    assert bag(got.collect()) == bag([("B1", 'Hill\n\nVale, "x"', "Alpha"), ("B3", "Lake", "Alpha")])
    bad = spark.read.parquet(f"{root}/quarantine").select("line_no", "line", "reason").collect()
    assert [tuple(r) for r in bad] == [(5, '"B2\nx",D1', "field_count")]
