"""Each job with expected-result SQL returns exactly the rows the SQL states (sf0.01 and the odd tables)."""

from __future__ import annotations

import importlib

import pytest

from roadpulse.plans.sql import oracle_queries
from tests.conftest import data_dir, data_root
from tests.helpers import duckdb_result, normalise

MODULES = ["roadpulse.plans.feeds", "roadpulse.plans.congestion", "roadpulse.plans.tracks",
           "roadpulse.plans.routing", "roadpulse.plans.forecasting"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    got = job(name)(spark, folder).toPandas()
    want = duckdb_result(oracle_queries()[name], folder)
    assert list(got.columns) == list(want.columns)
    assert normalise(got) == normalise(want)
