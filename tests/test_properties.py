"""Property tests: lenient parsing and code padding agree with a plain-Python statement of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from literalake.functions import lenient_int, locale_number, pad_code

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
TEXT = st.lists(st.text(alphabet=" 0123456789+-.,eNa/", max_size=8) | st.none(), min_size=1, max_size=40)


def num(v):
    if v is None:
        return None
    s = v.strip(" ").replace(",", ".")
    return float(s) if PLAIN.fullmatch(s) else None


def half_away(x):
    if x is None:
        return None
    r = int(abs(x) + 0.5)
    out = r if x >= 0 else -r
    return out if -2**31 <= out < 2**31 else None


def code(v):
    if v is None:
        return None
    s = v.strip(" ")
    return s[:7] if len(s) >= 7 else s.rjust(7, "0")


@settings(max_examples=15, deadline=None)
@given(TEXT)
def test_parsing_and_padding_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(locale_number("x").alias("n"), lenient_int("x").alias("i"), pad_code("x").alias("c")).collect()
    for v, r in zip(values, rows):
        assert r.n == num(v)
        assert r.i == half_away(num(v))
        assert r.c == code(v)


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(0, 3) | st.none(),
        st.integers(0, 2),
        st.sampled_from(["r1", "r2", "r10"]),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=1,
    max_size=30,
)


def greatest_nulls_lowest(rows, order):
    def rank(r):
        return tuple((r[i] is not None, r[i] if r[i] is not None else 0) for i in order)

    return max(rows, key=rank)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_latest_per_key_matches_python(spark, rows):
    import datetime as dt

    from literalake.operators import latest_per_key

    base = dt.datetime(2025, 1, 1)
    data = [(k, v, base + dt.timedelta(days=d), run, p) for k, v, d, run, p in rows]
    df = spark.createDataFrame(data, "k string, v int, _ingested_at timestamp, _run_id string, p string")
    got = sorted(((r.k or ""), r.v, r._ingested_at, r._run_id, r.p or "") for r in latest_per_key(df, ["k"]).collect())
    groups = {}
    for r in data:
        groups.setdefault(r[0], []).append(r)
    # recency first (_ingested_at, _run_id), then the payload in column order (v, p)
    want = sorted(((w[0] or ""), w[1], w[2], w[3], w[4] or "") for w in (greatest_nulls_lowest(g, [2, 3, 1, 4]) for g in groups.values()))
    assert got == want
