"""Every query that has an SQL statement of its result returns the same rows as DuckDB."""

import pytest

from tests.conftest import bag, duck, folder
from tidewater.plans import dimension_detail, loads, repairs, reports

ALIASES = {"high_water_mark": "source_high_water_mark"}


def _cases():
    out = []
    for module in (reports, loads, repairs, dimension_detail):
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(module, ALIASES.get(name, name))
                out.append(pytest.param(fn, getattr(module, attr), id=name))
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", _cases())
def test_matches_sql(spark, query, sql, data):
    path = folder(data)
    got = bag(query(spark, path).collect())
    expected = bag(duck(path).sql(sql).fetchall())
    assert got == expected


def test_report_order(spark):
    rows = reports.units_by_year_branch(spark, folder("sf0.001")).collect()
    expected = duck(folder("sf0.001")).sql(reports.UNITS_BY_YEAR_BRANCH_SQL).fetchall()
    assert [tuple(r) for r in rows] == expected
