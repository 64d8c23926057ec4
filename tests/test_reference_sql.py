"""Each job with a reference statement returns exactly the statement's rows,
on the regular tables and on the odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from schemashift.plans import jobs
from schemashift.plans.reference_sql import statements
from tests.reference import compare, duck

NAMES = sorted(statements())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, folder, name):
    con = duck(folder)
    df = getattr(jobs, name)(spark, folder)
    got, want = compare(df, con, statements()[name])
    assert len(got) == len(want)
    assert got == want
