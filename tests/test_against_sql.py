"""Every query with SQL stating its result agrees with that SQL, row for row, on the smallest
feeds and on the odd feeds (nulls, repeated rows, repeated keys)."""

import pytest

from tallyroll.plans import queries as q
from tallyroll.plans.oracles import oracle_queries
from tests.compare import differences, duckdb_over, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

# Query name -> library function of (spark, feeds folder).
FUNCTIONS = {
    "key_violations": q.key_violations_report,
}

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name, folder):
    feeds = data_dir(folder)
    fn = FUNCTIONS.get(name) or getattr(q, name)
    got = rows_of_spark(fn(spark, feeds))
    want = rows_of_sql(duckdb_over(feeds), oracle_queries()[name])
    assert got == want, differences(got, want)
