"""Tokens and positional fields against plain Python on generated lines."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowdeck.functions import columns as C
from flowdeck.plans import text_jobs as TJ

PIECES = st.sampled_from(["a", "A", "b", "é", "渠道", "x.", "|", "\t", "", "  ", " ", "1", "-2"])
LINES = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_word_count_matches_split(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.word: r["count"] for r in TJ.word_count(df).collect()}
    want = Counter(w for v in lines for w in v.split(" "))
    assert got == dict(want)
    assert sum(got.values()) == sum(v.count(" ") + 1 for v in lines)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES, sep=st.sampled_from(["|", "\t", " "]), index=st.integers(0, 3))
def test_field_at_matches_split(spark, lines, sep, index):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in df.select(C.field_at("value", sep, index)).collect()]
    want = [(v.split(sep)[index] if len(v.split(sep)) > index else None) for v in lines]
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.integers(-10**12, 10**12).map(str),
                                 st.sampled_from(["NA", "", "1.5", "+7", " 3", "0x1"])), max_size=30))
def test_field_stats_matches_python(spark, values):
    df = spark.createDataFrame([(f"id {v} F clerk",) for v in values], "value string")
    got = TJ.field_stats(df).first()
    used = []
    for v in values:
        field = f"id {v} F clerk".split(" ")[1]
        if field.lstrip("+-").isdigit() and field[:1] in "+-0123456789":
            used.append(int(field))
    assert got["count"] == len(used)
    assert got.total == (sum(used) if used else None)
    assert got.skipped == len(values) - len(used)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.dictionaries(st.text(alphabet="abcé渠 ", max_size=4), st.integers(1, 20), min_size=1, max_size=300))
def test_global_rank_matches_sort(spark, counts):
    from pyspark.sql import functions as F

    from flowdeck.operators.ranking import global_rank
    df = spark.createDataFrame(list(counts.items()), "word string, count bigint")
    got = sorted((r["rank"], r.word, r["count"]) for r in
                 global_rank(df, [F.col("count").desc(), F.col("word").asc()]).collect())
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(order)]
