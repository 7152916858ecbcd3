"""Every query with reference SQL matches DuckDB row for row, on the regular
tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import data_root
from quotelake.plans import catalog, reference_sql

PAIRS = sorted(
    (name[:-4].lower(), getattr(reference_sql, name))
    for name in dir(reference_sql)
    if name.endswith("_SQL") and name.isupper() and hasattr(catalog, name[:-4].lower())
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, folder, name, sql):
    tables = str(data_root() / folder)
    assert_same_rows(getattr(catalog, name)(spark, tables), tables, sql)
