"""Property checks: the tokeniser against Java split rules, codec round trips,
capped batches against brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.functions.codecs import be4_to_int, int_to_be4, utf8_bytes, utf8_text
from skein.operators.offsets import capped_batches
from skein.operators.words import explode_tokens


def java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=[" ", "a", "B", "3", "\t", " ", "é"], max_size=12),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(lines)
def test_tokeniser_equals_java_split(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "line_id long, line string")
    got = {}
    for r in explode_tokens(df).orderBy("line_id", "pos").collect():
        got.setdefault(r.line_id, []).append(r.word)
    for i, line in enumerate(batch):
        assert got.get(i, []) == java_split(line), line


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1)), min_size=1, max_size=50),
       st.lists(st.one_of(st.none(), st.text(max_size=8)), min_size=1, max_size=50))
def test_codecs_round_trip(spark, keys, bodies):
    n = min(len(keys), len(bodies))
    df = spark.createDataFrame(list(zip(keys[:n], bodies[:n])), "k int, b string")
    for r in df.select("k", "b", be4_to_int(int_to_be4("k")).alias("k2"),
                       utf8_text(utf8_bytes("b")).alias("b2"),
                       F.octet_length(int_to_be4("k")).alias("n")).collect():
        assert r.k2 == r.k and r.b2 == r.b
        assert r.n == (None if r.k is None else 4)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=200, unique=True),
       st.integers(1, 40))
def test_capped_batches_equal_brute_force(spark, offsets, cap):
    df = spark.createDataFrame([("t", 1, o) for o in offsets],
                               "topic string, partition int, offset long")
    got = {r.offset: r.batch_id for r in capped_batches(df, cap).collect()}
    assert got == {o: i // cap for i, o in enumerate(sorted(offsets))}
