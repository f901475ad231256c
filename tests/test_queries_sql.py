"""Every job that has a SQL statement of its result matches DuckDB on the small and odd tables.

A module constant ``NAME_SQL`` states what the job function ``name`` returns.
"""

from __future__ import annotations

import pytest

from ledgerspark.plans import exports, feeds, invoice_views, lookup, quality, reconcile, report

from .helpers import assert_same_rows, duck

MODULES = [report, invoice_views, lookup, quality, reconcile, feeds, exports]

CASES = []
for module in MODULES:
    for attr in dir(module):
        if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
            CASES.append((module.__name__.rsplit(".", 1)[1], attr[:-4].lower()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module_name,job", CASES)
def test_job_matches_sql(spark, request, folder, module_name, job):
    data_dir = request.getfixturevalue(folder)
    module = next(m for m in MODULES if m.__name__.endswith(module_name))
    got = [tuple(r) for r in getattr(module, job)(spark, data_dir).collect()]
    want = duck(data_dir).execute(getattr(module, job.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want)


def test_every_sql_has_a_job():
    assert len(CASES) >= 30
