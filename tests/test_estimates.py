"""Estimated distinct counts stay within 5% and are exact below 100."""

from skein.plans import sql_text, text
from tests.oracle import duck


def _within(est: dict, exact: dict) -> None:
    assert est.keys() == exact.keys()
    for k, want in exact.items():
        got = est[k]
        if want < 100:
            assert got == want, (k, got, want)
        else:
            assert abs(got - want) <= 0.05 * want, (k, got, want)


def test_distinct_words_per_interval(spark, medium):
    est = {r[0]: r[1] for r in text.distinct_words_per_interval_approx(spark, medium).collect()}
    exact = {r[0].replace(tzinfo=None): r[1] for r in
             duck(medium).execute(sql_text("distinct_words_per_interval_exact")).fetchall()}
    _within({k.replace(tzinfo=None): v for k, v in est.items()}, exact)
