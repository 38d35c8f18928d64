import pytest

from skein.plans import sql_names, sql_text, text
from tests.oracle import assert_same

TEXT_QUERIES = [n for n in sql_names() if hasattr(text, n)]


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_text_query_matches_sql(spark, medium, name):
    assert_same(getattr(text, name)(spark, medium), medium, sql_text(name))
