"""Column functions and generic operators on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from literalake.functions import canonical_flag, lenient_int, locale_number, pad_code, round2, status_band
from literalake.operators import latest_per_key, surplus_rows, unpivot_columns
from literalake.plans import literacy as L


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_locale_number(spark):
    got = col_values(spark, [" 52,5 ", "1.234,5", "", "n/a", "NaN", "52", "-3.25", "+7", "52.", ".5", None, "1e3", "1.5d"], locale_number)
    assert got == [52.5, None, None, None, None, 52.0, -3.25, 7.0, None, None, None, None, None]


def test_lenient_int(spark):
    assert col_values(spark, ["3.0", " 4", "x", "", "2.5", "-2.5", None], lenient_int) == [3, 4, None, None, 3, -3, None]


def test_pad_code(spark):
    got = col_values(spark, [" 123 ", " ", "123456789", None, "2509000.0", "509570"], lambda c: pad_code(c, 7))
    assert got == ["0000123", "0000000", "1234567", None, "2509000", "0509570"]


def test_canonical_flag(spark):
    truthy, yes, no = L.PRESENCE
    got = col_values(spark, [" SIM ", "s", None, "Presente", "1", "P", "true", ""], lambda c: canonical_flag(c, truthy, yes, no))
    assert got == ["Presente", "Ausente", "Ausente", "Presente", "Presente", "Ausente", "Presente", "Ausente"]


def test_round2_half_away_from_zero_on_doubles(spark):
    got = col_values(spark, [1.005, 2.345, -2.345, 0.125, -0.001], round2, "double")
    # 1.005 * 100 is 100.49999999999999 in doubles, so it rounds down.
    assert got == [1.0, 2.35, -2.35, 0.13, 0.0]


def test_status_band(spark):
    df = spark.createDataFrame([(60.0, 60.0), (57.0, 60.0), (56.99, 60.0), (None, 60.0), (50.0, None)], "a double, t double")
    got = [r[0] for r in df.select(status_band("a", "t")).collect()]
    assert got == ["ATINGIDA", "ATENCAO", "CRITICO", "CRITICO", "SEM_META"]
    got = [r[0] for r in df.select(status_band("a", "t", missing_label="AGUARDANDO_RESULTADO", missing_when="actual")).collect()]
    assert got == ["ATINGIDA", "ATENCAO", "CRITICO", "AGUARDANDO_RESULTADO", "CRITICO"]


def test_latest_per_key_last_write_wins_and_ties(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [
        ("SP", 1.0, t1, "r1"),
        ("SP", 2.0, t2, "r1"),
        ("SP", 3.0, t2, "r2"),  # same instant, higher run id wins
        ("RJ", 9.0, t1, "r1"),  # missing from the newer runs: kept
        (None, 4.0, t1, "r1"),
        (None, 5.0, t1, "r1"),  # NULL keys group together; greater payload wins
    ]
    df = spark.createDataFrame(rows, "k string, v double, _ingested_at timestamp, _run_id string")
    got = sorted(((r.k or ""), r.v) for r in latest_per_key(df, ["k"]).collect())
    assert got == [("", 5.0), ("RJ", 9.0), ("SP", 3.0)]


def test_latest_per_key_independent_of_partitioning(spark):
    rows = [(i % 7, float(i % 5), dt.datetime(2025, 1, 1 + i % 3), f"r{i % 4}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v double, _ingested_at timestamp, _run_id string")
    a = sorted(latest_per_key(df, ["k"]).collect())
    b = sorted(latest_per_key(df.repartition(13), ["k"]).collect())
    c = sorted(latest_per_key(latest_per_key(df, ["k"]), ["k"]).collect())
    assert a == b == c


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "id string, m1 double, m2 double")
    out = unpivot_columns(df, ["id"], {2024: "m1", 2025: "m2"}, "ano_meta", "meta").orderBy("ano_meta").collect()
    assert [(r.ano_meta, r.meta) for r in out] == [(2024, 1.0), (2025, None)]


def test_surplus_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert surplus_rows(df, ["k"]).first()["observed"] == 3
    assert surplus_rows(df.where("k = 'b'"), ["k"]).first()["observed"] == 0
    assert surplus_rows(df.where("false"), ["k"]).first()["observed"] == 0
