"""The consumer service and the payments job."""

import json
import os
import re
import threading
import time
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skein.sources.streams import record_table_stream
from skein.sources.tables import read_table
from skein.streaming import consumer, payments


def wait_for(condition):
    until = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < until
        time.sleep(0.2)


def plain_totals(rows):
    """Totals and unreadable positions, by Python's own JSON reader."""
    totals, bad = defaultdict(list), set()
    for position, (timestamp, value) in {(r.partition, r.offset): (r.timestamp, r.value) for r in rows}.items():
        if value is None:
            continue
        try:
            read = json.loads(value.decode(), parse_float=Decimal)
            amount, currency = read["amount"], read["currency"]
            if isinstance(amount, str):
                assert re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", amount)
            assert not isinstance(amount, bool) and isinstance(currency, str) and currency
            hour = timestamp.replace(minute=0, second=0, microsecond=0)
            totals[hour, currency.upper()].append(Decimal(amount))
        except (ValueError, KeyError, TypeError, AssertionError):
            bad.add(position)
    return {k: (len(v), sum(v), max(v)) for k, v in totals.items()}, bad


def check_payments(spark, root, job):
    rows = read_table(spark, root, "topic_records").filter("topic = 'payments'").collect()
    totals, bad = plain_totals(rows)
    got = payments.read_payment_totals(spark, job).collect()
    assert {(r.hour_start, r.currency): (r.n_payments, r.total, r.largest) for r in got} == totals
    assert {(r.partition, r.offset) for r in payments.read_quarantine(spark, job).collect()} == bad
    assert payments.read_quarantine(spark, job).count() == len(bad)
    sizes = payments.read_batch_sizes(spark, job).agg(F.sum("n_payments"), F.sum("n_quarantined")).first()
    assert tuple(sizes) == (sum(r.n_payments for r in got), len(bad))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_payment_totals_survive_a_crash_between_the_outputs(spark, request, scratch, folder):
    root, staged = request.getfixturevalue(folder), os.path.join(scratch, "in")
    records = read_table(spark, root, "topic_records")
    records.repartition(3, F.rand(1)).write.parquet(os.path.join(staged, "topic_records.parquet"))
    crashed = []

    def crash_once(batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("crash between totals and quarantine")

    def run():
        payments.run_payment_totals(spark, record_table_stream(spark, staged, ["payments"], 1),
                                    os.path.join(scratch, "job"), after_totals=crash_once)

    with pytest.raises(Exception):
        run()
    run()
    check_payments(spark, root, os.path.join(scratch, "job"))


def test_payment_values(spark):
    """Made-up values: only whole, plain and complete payments are read."""
    good = {'{"amount":"8.94","currency":"eur"}': ("8.94", "EUR"), '{"amount":12.50,"currency":"é"}': ("12.50", "É"),
            ' {"currency":"USD","x":{"amount":1},"amount":3}\n': ("3.00", "USD"),
            '{"amount":12345678901234567890123.10,"currency":"A"}': ("12345678901234567890123.10", "A"),
            '{"amount":"-7","currency":"A"}': ("-7.00", "A")}
    bad = ['', '{}', 'x', '[1]', '{"amount":"1","currency":""}', '{"amount":"1","currency":5}', '{"amount":"1"}',
           '{"amount":1.234,"currency":"A"}', '{"amount":"1.234","currency":"A"}', '{"amount":1e2,"currency":"A"}',
           '{"amount":" 1","currency":"A"}', '{"amount":true,"currency":"A"}', '{"amount":null,"currency":"A"}',
           '{"amount":[1],"currency":"A"}', '{"amount":1,"currency":"A"} x', '{"amount":1,"currency":"A"}{}',
           '{"amount":1,"currency":"A"}] [{}', '{"amount":1,"currency":"A"}, "b":{}', "{'amount':1,'currency':'A'}"]
    rows = spark.createDataFrame([(v,) for v in [*good, *bad]], "text string")
    got = {r.text: r.p for r in rows.select("text", payments.payment(F.encode("text", "UTF-8")).alias("p")).collect()}
    assert {t: (str(got[t].amount), got[t].currency) for t in good} == good
    assert [t for t in bad if got[t] is not None] == []
