import pytest

from skein.plans import outbox, progress, sql_names, sql_text
from tests.oracle import assert_same

CASES = [(m, n) for m in (outbox, progress) for n in sql_names() if hasattr(m, n)]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, medium, module, name):
    assert_same(getattr(module, name)(spark, medium), medium, sql_text(name))
