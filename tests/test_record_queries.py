import pytest

from skein.plans import records, sql_names, sql_text
from tests.oracle import assert_same

RECORD_QUERIES = [n for n in sql_names() if hasattr(records, n)]


@pytest.mark.parametrize("name", RECORD_QUERIES)
def test_record_query_matches_sql(spark, medium, name):
    assert_same(getattr(records, name)(spark, medium), medium, sql_text(name))
