"""Each job with a reference statement returns exactly what DuckDB computes from it."""

import importlib

import pytest

from candlewick.plans.reference_sql import all_reference_sql
from helpers import canon, data_dir, duck_rows, spark_rows

PLAN_MODULES = ["calendar", "quotes", "factors", "securities", "bars", "screening", "load",
                "backtest", "files", "indexes", "review"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"candlewick.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def library_job(name):
    try:
        job(name)
        return True
    except LookupError:
        return False


REFERENCE = {k: v for k, v in all_reference_sql().items() if library_job(k)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, folder, name):
    root = data_dir(folder)
    got = job(name)(spark, root)
    expected = canon(duck_rows(root, REFERENCE[name]))
    actual = canon(spark_rows(got))
    assert len(actual) == len(expected)
    assert actual == expected
