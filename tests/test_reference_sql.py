"""Every job that carries reference SQL must return exactly what the SQL
returns in DuckDB over the same tables, on clean and on dirty data."""

import importlib

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck

MODULES = ["ratings", "model", "scoring", "evaluation", "reports", "files", "training", "neighbors"]


def cases():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"factorflow.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.endswith("CTE_SQL") and hasattr(mod, name[:-4].lower()):
                out.append(pytest.param(mod, name[:-4].lower(), name, id=f"{m}.{name[:-4].lower()}"))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = f"{data_root()}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("mod,job,sql_name", cases())
def test_job_matches_reference_sql(spark, tables, mod, job, sql_name):
    d, con = tables
    assert_same(getattr(mod, job)(spark, d), con, getattr(mod, sql_name))
