"""Compare every SQL-expressible query with DuckDB on the sample, edge-case and empty datasets."""

import pytest

from tests.statements import STATEMENTS


@pytest.mark.sql_comparison
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    request.getfixturevalue(tables)
    comparisons[name, tables].result()
