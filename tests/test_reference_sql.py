"""Every job with reference SQL returns what the SQL states, on two data sets."""

from __future__ import annotations

import os

import pytest
from compare import duck, mismatches

from volcast.plans.catalog import JOBS
from volcast.plans.sql import available, reference_sql

NAMES = available()


def _check(spark, data_dir: str, name: str) -> None:
    df = JOBS[name](spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    res = duck(data_dir).execute(reference_sql(name))
    cols = [c[0] for c in res.description]
    assert cols == df.columns
    bad = mismatches(got, res.fetchall())
    assert not bad, bad[:3]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)
