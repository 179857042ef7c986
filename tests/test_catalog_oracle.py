"""Every catalogue job equals its reference SQL on a regular and an odd table set."""

import pytest

from reelcraft.plans import catalog
from reelcraft.plans.catalog_sql import ORACLES
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, tables_dir)
    assert_same_rows(df, ORACLES[name], tables_dir)
