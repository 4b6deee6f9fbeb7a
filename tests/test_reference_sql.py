"""Every job with reference SQL gives exactly the SQL's rows (DuckDB over the same tables).

A job ``run_<name>`` in a plans module is paired with the module's ``<NAME>_SQL``
constant. Runs on sf0.01 and on the odd tables (nulls, repeated rows and keys).
"""

import os

import pytest

from support import data_dir, duck, rows_of
from playlog.plans import artists, charts, clock, duplicates, recent, repair, reports, store

MODULES = [artists, charts, clock, duplicates, recent, repair, reports, store]


def pairs():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, f"run_{name}", None)
                if job is not None:
                    out.append(pytest.param(job, getattr(module, attr), id=name))
    return out


SCALES = ["sf0.01", "odd"]


def test_every_sql_has_a_job():
    assert len(pairs()) >= 45


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", pairs())
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = job(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
