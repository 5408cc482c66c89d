"""Every job that has reference SQL beside it gives the same multiset of rows as DuckDB.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_same, duck

MODULES = ["weir.plans.readings", "weir.plans.lines", "weir.plans.marks", "weir.plans.text", "weir.plans.streams",
           "weir.plans.user", "weir.plans.live", "weir.plans.levels", "weir.plans.series"]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, attr, id=job)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,job,sql_attr", list(_cases()))
def test_job_matches_sql(spark, data_dir, folder, mod_name, job, sql_attr):
    base = f"{data_dir}/{folder}"
    mod = importlib.import_module(mod_name)
    rows = assert_same(getattr(mod, job)(spark, base), duck(base), getattr(mod, sql_attr))
    assert rows > 0
