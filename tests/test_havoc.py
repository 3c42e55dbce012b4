import pytest

from gridiron.plans import havoc, havoc_sql
from gridiron.testing import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_havoc_vs_success_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(havoc.havoc_vs_success(spark, root), root, havoc_sql.HAVOC_VS_SUCCESS_SQL,
                       rel=1e-7)
