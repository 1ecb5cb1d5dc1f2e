"""A refreshed Silver equals one built from all runs, and leaves untouched years alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from literalake.plans.refresh import FACTS, build_silver_release, read_silver, refresh_silver
from literalake.session import RunFolder
from literalake.sources.lake import MissingSourceError
from literalake.sources.releases import current_release
from literalake.streaming.events import accepted_events
from table_data import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refresh_equals_a_build_from_all_runs(spark, tables):
    folder = os.path.join(data_dir(), tables)
    bronze = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in FACTS}
    accepted = accepted_events(spark.read.parquet(f"{folder}/alunos_eventos.parquet"))
    last = max(df.agg(F.max("_ingested_at")).first()[0] for df in bronze.values())
    run = RunFolder.create(spark, "refresh")
    silver, whole = run.path("silver"), run.path("whole")
    with pytest.raises(MissingSourceError):
        refresh_silver(spark, bronze, silver)
    build_silver_release(spark, {n: df.where(F.col("_ingested_at") < last) for n, df in bronze.items()}, accepted, silver)
    stamps = {n: {(r.ano, r._processed_at) for r in read_silver(spark, silver, n).select("ano", "_processed_at").distinct().collect()} for n in FACTS}
    build_silver_release(spark, bronze, accepted, whole)

    rows = refresh_silver(spark, bronze, silver).collect()
    for name, df in bronze.items():
        new = {r.ano for r in df.where(F.col("_ingested_at") == last).select("ano").distinct().collect()}
        assert {r.ano for r in rows if r.table_name == name and r.rewritten} == new
        got, want = (read_silver(spark, s, name).drop("_processed_at") for s in (silver, whole))
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
        after = {(r.ano, r._processed_at) for r in read_silver(spark, silver, name).select("ano", "_processed_at").distinct().collect()}
        assert {s for s in after if s[0] not in new} == {s for s in stamps[name] if s[0] not in new}
        assert sum(r.rows for r in rows if r.table_name == name) == want.count()

    before = current_release(spark, silver)
    assert not any(r.rewritten for r in refresh_silver(spark, bronze, silver).collect())
    assert current_release(spark, silver) == before


def test_a_new_year_and_rows_without_one(spark):
    # Made-up state results: the second run adds a year and a row without a year.
    schema = FACTS["uf"].bronze_schema()
    lineage = "_ingested_at timestamp, _run_id string, _source string"

    def bronze(*runs):
        out = {}
        for name, c in FACTS.items():
            empty = spark.createDataFrame([], c.bronze_schema()).select("*", *[F.lit(None).cast(k.split()[1]).alias(k.split()[0]) for k in lineage.split(", ")])
            out[name] = empty
        for at, (run, years) in enumerate(runs, start=1):
            rows = spark.createDataFrame([(y, "SP", "2 ano", "Publica", *["1"] * 11) for y in years], schema)
            stamp = {"_ingested_at": F.lit(dt.datetime(2025, 1, at)), "_run_id": F.lit(run), "_source": F.lit("csv_snapshot")}
            out["uf"] = out["uf"].unionByName(rows.withColumns(stamp))
        return out

    silver = RunFolder.create(spark, "refresh-years").path("silver")
    build_silver_release(spark, bronze(("a", [2023])), None, silver)
    found = refresh_silver(spark, bronze(("a", [2023]), ("b", [2024, None])), silver).collect()
    assert {(r.ano, r.rows, r.rewritten) for r in found} == {(2023, 1, False), (2024, 1, True), (None, 1, True)}
    found = refresh_silver(spark, bronze(("a", [2023]), ("b", [2024, None]), ("c", [None])), silver).collect()
    assert {(r.ano, r.rows, r.rewritten) for r in found} == {(2023, 1, False), (2024, 1, False), (None, 1, True)}
