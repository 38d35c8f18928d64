import pytest

from skein.plans import ledger, sql_names, sql_text
from tests.oracle import assert_same

LEDGER_QUERIES = [n for n in sql_names() if hasattr(ledger, n)]


@pytest.mark.parametrize("name", LEDGER_QUERIES)
def test_ledger_query_matches_sql(spark, medium, name):
    assert_same(getattr(ledger, name)(spark, medium), medium, sql_text(name))
