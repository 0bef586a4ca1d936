"""Every query that has reference SQL returns exactly the SQL's rows, on the
smallest generated tables and on the dirty copy (nulls, repeats, repeated
keys)."""

from __future__ import annotations

import pytest

from sightline import jobs
from sightline.plans import reference_sql

from compare import differences, duck

# queries run by a library job of the same name; stream runs are checked apart
SQL = {name: sql for name, sql in reference_sql().items() if hasattr(jobs, name)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, str(folder))
    problems = differences(df, con, SQL[name])
    assert not problems, "\n".join(problems)
