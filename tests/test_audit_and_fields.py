"""The audit watch and the field report against plain Python."""

import json
import os
import re
from collections import defaultdict

import pytest

from skein import schemas
from skein.plans import records
from skein.sources.tables import read_table


def distinct_records(spark, root):
    return {(r.topic, r.partition, r.offset): r for r in read_table(spark, root, "topic_records").collect()}.values()


def text_of(value):
    try:
        return value.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


KINDS = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}


def unique(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a name occurs twice")
    return dict(pairs)


def plain_report(rows):
    types, times, readable = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        try:
            read = json.loads(text_of(r.value) or "", object_pairs_hook=unique)
        except ValueError:
            continue
        if not isinstance(read, dict):
            continue
        readable[r.topic] += 1
        for name, value in read.items():
            types[r.topic, name].add(KINDS[type(value)])
            times[r.topic, name].append(r.timestamp)
    return {k: (sorted(types[k]), len(v), len(v) / readable[k[0]], min(v), max(v)) for k, v in times.items()}


def check_report(spark, root):
    got = {(r.topic, r.field): tuple(r)[2:] for r in records.topic_field_report(spark, root).collect()}
    want = plain_report(distinct_records(spark, root))
    assert got.keys() == want.keys() and want
    assert all(got[k] == (want[k][0], want[k][1], pytest.approx(want[k][2]), *want[k][3:]) for k in want)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_fields_of_topics(spark, request, folder):
    check_report(spark, request.getfixturevalue(folder))


def test_fields_of_odd_values(spark, small, scratch):
    """Made-up values: nested, empty, escaped and broken JSON."""
    at = read_table(spark, small, "topic_records").first().timestamp
    texts = ['{}', '{"a":1}', '{"a":null,"A":[1],"":{"a":2}}', '{"a":1.5,"\\u0061b":true}', '{"a":1,"a":2}', '[{"a":1}]',
             ' {"a":"x"}\n', '{"a":1} {"b":1}', 'null', '', 'x', '{"x y.z[0]\'":1}']
    rows = [("t", 0, i, None, bytearray(t.encode()), at, 0, None) for i, t in enumerate(texts)]
    rows += [rows[1], ("t", 1, 0, None, None, at, 0, None), ("t", 1, 1, None, bytearray(b"\xff{}"), at, 0, None)]
    spark.createDataFrame(rows, schemas.RECORD).write.parquet(os.path.join(scratch, "topic_records.parquet"))
    check_report(spark, scratch)
