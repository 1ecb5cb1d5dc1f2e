"""Comparisons between runs, with student records and with the 2030 targets, and Gold freshness, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from literalake.plans import comparisons as C
from literalake.plans import literacy as L
from literalake.plans.profiles import batch_freshness
from literalake.plans.silver import silver_table

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DAYS = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]


def landed(spark, contract, rows):
    """Bronze rows of ``contract`` from (run number, values by column); the other columns are NULL."""
    schema = ", ".join([f"{n} {'int' if r == 'int' else 'string'}" for n, r in contract.fields] + ["_ingested_at timestamp", "_run_id string", "_source string"])
    return spark.createDataFrame([(*[v.get(c) for c in contract.columns], DAYS[run], f"r{run}", "csv_snapshot") for run, v in rows], schema)


def result(ano, code, rate, serie="2 ano"):
    return {"ano": ano, "id_municipio": code, "serie": serie, "rede": "Publica", "taxa_alfabetizacao": rate}


def target(ano, code, goal):
    return {"ano": ano, "id_municipio": code, "rede": "Publica", "meta_alfabetizacao_2024": goal, "meta_alfabetizacao_2030": goal}


def directory(spark):
    return spark.createDataFrame([("0000001", "Um", "SP", "Sao Paulo", "Sudeste")], "id_municipio string, nome_municipio string, sigla_uf string, nome_uf string, regiao string")


def test_runs_are_compared_by_cleaned_key(spark):
    rows = [
        (0, result(2024, "1", "52,7")), (0, result(2024, "2", "10")), (0, result(None, "3", "10")),
        (1, result(2024, "0000001", " 52.7 ")), (1, result(2024, "1", "52.7")), (1, result(None, "3", "11")), (1, result(2024, "4", "1")),
        (2, result(2024, "2", "10")),
    ]
    found = C.compare_runs(landed(spark, L.MUNICIPIO, rows), L.MUNICIPIO).orderBy("_run_id").collect()
    assert [tuple(r) for r in found] == [("municipio", "r1", "r0", 1, 1, 1, 1), ("municipio", "r2", "r1", 1, 3, 0, 0)]


def test_revisions_list_only_what_the_newest_run_changed(spark):
    results = [(0, result(2024, "1", "50")), (0, result(2024, "2", "60")), (0, result(2024, "3", "70")),
               (1, result(2024, "1", "55")), (1, result(2024, "2", "60,0")), (1, result(None, "5", None))]
    targets = landed(spark, L.META_MUNICIPIO, [(0, target(2024, "1", "52")), (0, target(2024, "3", "60"))])
    found = C.indicator_revisions(landed(spark, L.MUNICIPIO, results), targets, directory(spark), NOW).orderBy("id_municipio").collect()
    assert [(r.id_municipio, r.nome_municipio, r.taxa_antes, r.taxa_depois, r.meta_antes, r.meta_depois) for r in found] == [
        ("0000001", "Um", 50.0, 55.0, 52.0, 52.0), ("0000005", None, None, None, None, None)]
    assert (found[0].status_antes, found[0].status_depois, found[1].status_antes, found[1].status_depois) == (L.NEAR, L.MET, None, L.NO_TARGET)


def test_weights_decide_the_student_rate(spark):
    students = spark.createDataFrame(
        [(2024, "0000001", "2 ano", "Publica", "Presente", "Sim", 3.0), (2024, "0000001", "2 ano", "Publica", "Presente", None, 1.0),
         (2024, "0000001", "2 ano", "Publica", "Ausente", "Sim", 9.0), (2024, "0000001", "2 ano", "Publica", "Presente", "Sim", 0.0),
         (None, "0000001", "2 ano", "Publica", "Presente", "Nao", 2.0)],
        "ano int, id_municipio string, serie string, rede string, presenca string, alfabetizado string, peso_aluno double")
    results = silver_table(landed(spark, L.MUNICIPIO, [(0, result(2024, "1", "70")), (0, result(None, "1", "5"))]), L.MUNICIPIO, NOW)
    found = C.weighted_student_rates(students, results).orderBy(F.col("ano").asc_nulls_last()).collect()
    assert [tuple(r)[4:] for r in found] == [(2, 75.0, 70.0, 5.0), (1, 0.0, None, None)]


def test_pace_projects_first_to_last_year(spark):
    rows = [(0, result(2023, "1", "50")), (0, result(2024, "1", "90")), (0, result(2025, "1", "54")), (0, result(2026, "1", None)),
            (0, result(2022, "1", "1")), (0, result(2025, "2", "40"))]
    results = silver_table(landed(spark, L.MUNICIPIO, rows), L.MUNICIPIO, NOW)
    targets = silver_table(landed(spark, L.META_MUNICIPIO, [(0, target(2024, "1", "64")), (0, target(2023, "1", "99"))]), L.META_MUNICIPIO, NOW)
    one, two = C.pace_to_goal(results, targets, directory(spark)).orderBy("id_municipio").collect()
    assert tuple(one) == ("0000001", "Um", "SP", "2 ano", "Publica", 2023, 50.0, 2025, 54.0, 2.0, 64.0, 64.0, True)
    assert tuple(two)[5:] == (2025, 40.0, 2025, 40.0, None, None, None, None)


def test_gold_is_late_without_an_export_after_all_tables(spark):
    def attempts(day, hour, export, skip=None):
        at = dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)
        rows = [(at.date(), f"gold_{t}", at, at + dt.timedelta(minutes=10), "FAILED" if t == skip else "SUCCEEDED") for t in L.GOLD_TABLES]
        start = at + dt.timedelta(minutes=export)
        return [*rows, (at.date(), "export_gold_parquet", start, start + dt.timedelta(minutes=30), "SUCCEEDED")]

    # Day 1 is on time to the minute, 2 lacks a table, 3 has no rows, 4 exports too early, 5 is late.
    rows = attempts(1, 5, 30) + attempts(2, 4, 30, "resumo_uf") + attempts(4, 4, 5) + attempts(5, 6, 10)
    log = spark.createDataFrame(rows, "cycle_day date, job string, started_at timestamp, finished_at timestamp, state string")
    found = batch_freshness(log, share=0.2).orderBy("cycle_day").collect()
    assert [r.on_time for r in found] == [True, False, False, False, False]
    assert [r.published_at is None for r in found] == [False, True, True, True, False]
    assert found[0].on_time_share == 0.2 and found[0].objective_met
