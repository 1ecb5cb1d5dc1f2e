"""Silver cleaning and deduplication, Gold products and quality rules on made-up rows."""

import json
import datetime as dt


import pytest
from pyspark.sql import functions as F

from literalake.plans import gold as G
from literalake.plans import literacy as L
from literalake.plans import quality as Q
from literalake.plans import silver as S
from literalake.streaming import events as E

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def bronze(spark, contract, rows):
    schema = ", ".join([f"{n} {'int' if r == 'int' else 'string'}" for n, r in contract.fields] + ["_ingested_at timestamp", "_run_id string", "_source string"])
    return spark.createDataFrame(rows, schema)


def level_strings(total=100.0):
    """Nine shares summing to ``total``: the first absorbs the excess over 8 x 10."""
    return [str(round(total - 80, 1))] + ["10"] * 8


def city_results(spark, rows):
    return bronze(spark, L.MUNICIPIO, [(a, i, "2 ano", "Publica", rate, "700", *level_strings(), t, run, "csv_snapshot") for a, i, rate, t, run in rows])


def city_targets(spark, rows):
    out = []
    for a, i, rate, targets in rows:
        out.append((a, i, "Publica", rate, *targets, "3", "90", T1, "r1", "csv_snapshot"))
    return bronze(spark, L.META_MUNICIPIO, out)


def directory(spark, rows):
    return spark.createDataFrame(rows, "id_municipio string, nome_municipio string, sigla_uf string, nome_uf string, regiao string")


def test_clean_first_then_deduplicate(spark):
    rows = [
        (2024, " sp", "2 ano", "Publica", "50", "700", *level_strings(), T1, "r1", "csv_snapshot"),
        (2024, "SP", "2 ano", "Publica", "51,5", "700", *level_strings(), T2, "r1", "csv_snapshot"),
        (2024, "RJ", "2 ano", "Publica", "n/a", "700", *level_strings(), T1, "r1", "csv_snapshot"),
        (2024, "RJ", "2º ano", "Publica", "40", "700", *level_strings(), T1, "r1", "csv_snapshot"),
    ]
    out = S.silver_state_results(bronze(spark, L.UF, rows), NOW).orderBy("sigla_uf", "serie").collect()
    assert [(r.sigla_uf, r.serie, r.taxa_alfabetizacao) for r in out] == [("RJ", "2 ano", None), ("RJ", "2º ano", 40.0), ("SP", "2 ano", 51.5)]


def test_dimension_one_row_per_code_and_derived_region(spark):
    d = directory(spark, [
        ("1200401", "Rio Branco", " ac", "Acre", None),
        ("1200401 ", "RIO BRANCO", "AC", "Acre", "Norte"),
        ("3550308", "Sao Paulo", "SP", "Sao Paulo", " "),
        ("999", "Nowhere", "XX", "X", ""),
    ])
    out = {r.id_municipio: r for r in S.silver_city_dimension(d, NOW).collect()}
    assert out["1200401"].nome_municipio == "RIO BRANCO"  # binary order: upper case sorts first
    assert out["3550308"].regiao == "Sudeste"
    assert out["0000999"].regiao is None
    cloud = S.cloud_city_dimension(d).collect()
    assert sorted((r.id_municipio, r.regiao or "") for r in cloud) == [
        ("0000999", ""), ("1200401", ""), ("1200401", "Norte"), ("3550308", "Sudeste")
    ]


def test_city_indicator_statuses_and_orphans(spark):
    targets = ["60"] + ["64"] * 6
    res = S.silver_city_results(city_results(spark, [
        (2023, "1", "50", T1, "r1"),
        (2024, "1", "60", T1, "r1"),
        (2024, "2", "57", T1, "r1"),
        (2024, "3", "56,99", T1, "r1"),
        (2024, "4", None, T1, "r1"),
    ]), NOW)
    tgt = S.silver_city_targets(city_targets(spark, [(2024, i, "60", targets) for i in ("1", "2", "3", "4")]), NOW)
    dim = S.silver_city_dimension(directory(spark, [(str(i), f"M{i}", "SP", "Sao Paulo", None) for i in (1, 2, 3)]), NOW)
    ind = G.city_indicator(res, tgt, dim, NOW)
    got = {(r.ano, r.id_municipio): (r.status_meta, r.gap_meta_pp) for r in ind.collect()}
    assert got[(2023, "0000001")] == ("SEM_META", None)
    assert got[(2024, "0000001")] == ("ATINGIDA", 0.0)
    assert got[(2024, "0000002")] == ("ATENCAO", -3.0)
    assert got[(2024, "0000003")] == ("CRITICO", -3.01)
    assert got[(2024, "0000004")] == ("CRITICO", None)
    assert Q.check_enrichment(ind).first()["observed"] == 1
    assert Q.check_gold_grain(ind).first()["observed"] == 0


def test_target_horizon_spreads_latest_row(spark):
    tgt = S.silver_city_targets(city_targets(spark, [
        (2023, "1", "50", ["55"] * 7),
        (2024, "1", "52", [None, "60", "61", "62", "63", "64", "65"]),
    ]), NOW)
    res = S.silver_city_results(city_results(spark, [(2025, "1", "61", T1, "r1")]), NOW)
    dim = S.silver_city_dimension(directory(spark, [("1", "M1", "SP", "Sao Paulo", None)]), NOW)
    out = {r.ano_meta: (r.meta, r.resultado, r.status_meta) for r in G.target_horizon(tgt, res, dim, NOW).collect()}
    assert len(out) == 7
    assert out[2024] == (None, None, "AGUARDANDO_RESULTADO")  # the newest row's NULL is not back-filled
    assert out[2025] == (60.0, 61.0, "ATINGIDA")
    assert out[2026] == (61.0, None, "AGUARDANDO_RESULTADO")


def test_state_summary_targets_only_2024(spark):
    uf = bronze(spark, L.UF, [(y, "SP", "2 ano", "Publica", "60", "700", *level_strings(), T1, "r1", "x") for y in (2024, 2025)])
    tuf = bronze(spark, L.META_UF, [(y, "SP", "Publica", "60", "62", "66", "70", "74", "78", "82", "86", "90", T1, "r1", "x") for y in (2024, 2025)])
    out = {r.ano: (r.meta_ano, r.gap_meta_pp) for r in G.state_summary(S.silver_state_results(uf, NOW), S.silver_state_targets(tuf, NOW), NOW).collect()}
    assert out == {2024: (62.0, -2.0), 2025: (None, None)}


def students(spark, rows):
    full = [(2025, "1", "E1", sid, "C1", "2 ano", "Publica", pres, "Preenchido", alf, score, "1", T1, "r1", "x") for sid, pres, alf, score in rows]
    return bronze(spark, L.ALUNOS, full)


def test_stream_monitor_rate_can_exceed_100_and_is_null_without_present(spark):
    st = S.silver_students(students(spark, [("a", "Presente", "Sim", "750"), ("b", "Ausente", "Sim", None)]), None, NOW)
    dim = S.silver_city_dimension(directory(spark, [("1", "M1", "SP", "Sao Paulo", None)]), NOW)
    r = G.stream_monitor(st, dim, NOW).first()
    assert (r.alunos_recebidos, r.alunos_presentes, r.taxa_alfabetizacao_amostra, r.media_proficiencia) == (2, 1, 200.0, 750.0)
    st = S.silver_students(students(spark, [("a", "Ausente", "Sim", None)]), None, NOW)
    r = G.stream_monitor(st, dim, NOW).first()
    assert (r.taxa_alfabetizacao_amostra, r.media_proficiencia, r.ultimo_evento) == (None, None, None)


def test_literacy_cutoff_check(spark):
    st = S.silver_students(students(spark, [
        ("a", "Presente", "Nao", "743"),
        ("b", "Presente", "Sim", "742.9"),
        ("c", "Ausente", "Sim", "700"),
        ("d", "Presente", "Sim", "743"),
        ("e", "Presente", "Sim", None),
    ]), None, NOW)
    assert Q.check_literacy_cutoff(st).first()["observed"] == 2


def test_rate_and_level_rules(spark):
    rows = [(2024, str(i), "2 ano", "Publica", rate, "700", *shares, T1, "r1", "x") for i, (rate, shares) in enumerate([
        ("0", level_strings()), ("100", level_strings(100.5)), (None, level_strings(100.6)), ("100.1", [None] * 9),
    ])]
    res = S.silver_city_results(bronze(spark, L.MUNICIPIO, rows), NOW)
    silver = {t: res for t in Q.RATE_TABLES}
    rate = {r.table: r.observed for r in Q.check_rate_range(silver).collect()}
    assert rate["municipio"] == 1
    level = Q.check_level_distribution(silver).where("table = 'municipio'").first()
    assert (level.observed, level.severity, level.passed) == (2, "warning", False)


def test_cross_table_rate(spark):
    res = S.silver_city_results(city_results(spark, [(2024, "1", "60", T1, "r1"), (2024, "2", "60", T1, "r1"), (2024, "3", None, T1, "r1")]), NOW)
    tgt = S.silver_city_targets(city_targets(spark, [(2024, "1", "60.005", ["60"] * 7), (2024, "2", "60.02", ["60"] * 7), (2024, "3", "1", ["60"] * 7)]), NOW)
    assert Q.check_cross_table_rate(res, tgt).first()["observed"] == 1


def test_quality_score_verdicts(spark):
    def report(rows):
        return spark.createDataFrame(rows, Q.CHECK_SCHEMA)

    ok = ("a", "silver", "t", "critical", True, 0, "= 0")
    warn = ("b", "silver", "t", "warning", False, 2, "x")
    bad = ("c", "silver", "t", "critical", False, 1, "= 0")
    assert Q.quality_score(report([ok, ok])).first()["status"] == "PASS"
    s = Q.quality_score(report([ok, warn, ok])).first()
    assert (s.status, s.score, s.warnings) == ("WARN", 66.67, 1)
    g = Q.quality_gate(Q.quality_score(report([ok, warn, bad]))).first()
    assert (g.status, g.critical_failures, g.open) == ("FAIL", 1, False)


# Event lines below are made up for the test.
GOOD = '{"event_id":"e1","event_ts":"2025-03-01T10:00:00-03:00","event_date":"2025-03-01","ano":2025,"id_municipio":" 1","id_escola":"E1","id_aluno":"a","caderno":"C1","serie":"2 ano","rede":"Publica","presenca":"Presente","preenchimento_caderno":"Preenchido","alfabetizado":"Nao","proficiencia":700,"peso_aluno":null}'


def lines(spark, items):
    return spark.createDataFrame([(dt.datetime(2025, 3, 1, 13, i, tzinfo=dt.timezone.utc), f"f{i}", line) for i, line in enumerate(items)],
                                 "received_at timestamp, inbox_file string, line string")


def test_quarantine_reasons(spark):
    items = [
        GOOD,
        GOOD[:40],
        GOOD.replace('"peso_aluno":null', '"peso_aluno":null,"origem":"app"'),
        GOOD.replace('"id_aluno":"a"', '"id_aluno":null'),
        GOOD.replace('"ano":2025', '"ano":"2025"'),
        GOOD.replace('"proficiencia":700', '"proficiencia":"700,5"'),
        "   ",
        "{}",
    ]
    out = E.quarantine(lines(spark, items)).orderBy("received_at").collect()
    assert [r.reason for r in out] == [None, "malformed", "unknown_field", "missing_required", "wrong_type", "wrong_type", "missing_required"]
    first = out[0]
    assert first.event_ts == dt.datetime(2025, 3, 1, 13, 0) and first.ano == 2025 and first.proficiencia == 700.0


def test_event_clock_changes_the_winner(spark):
    # A correction with an older event time arrives after a newer one.
    late = GOOD.replace('"event_id":"e1"', '"event_id":"e2"').replace("10:00:00", "09:00:00").replace('"alfabetizado":"Nao"', '"alfabetizado":"Sim"')
    accepted = E.accepted_events(lines(spark, [GOOD, late]))
    batch = students(spark, [])
    by_arrival = S.silver_students(batch, accepted, NOW, "arrival").first()
    by_event = S.silver_students(batch, accepted, NOW, "event").first()
    assert by_arrival.event_id == "e2" and by_event.event_id == "e1"
    assert by_arrival.id_municipio == "0000001"


def test_snapshot_after_event_overrides_it(spark):
    accepted = E.accepted_events(lines(spark, [GOOD]))
    later = [(2025, "1", "E1", "a", "C1", "2 ano", "Publica", "Ausente", "Preenchido", "Nao", None, "1", dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), "r9", "x")]
    out = S.silver_students(bronze(spark, L.ALUNOS, later), accepted, NOW).collect()
    assert len(out) == 1 and out[0]._run_id == "r9" and out[0].event_id is None


def test_replaying_the_stream_leaves_silver_unchanged(spark):
    late = GOOD.replace('"event_id":"e1"', '"event_id":"e2"').replace('"alfabetizado":"Nao"', '"alfabetizado":"Sim"')
    once = E.accepted_events(lines(spark, [GOOD, late]))
    twice = once.unionByName(once)
    batch = students(spark, [("a", "Presente", "Nao", "700")])
    a = sorted(tuple(r) for r in S.silver_students(batch, once, NOW).collect())
    b = sorted(tuple(r) for r in S.silver_students(batch, twice, NOW).collect())
    assert a == b and len(a) == 1


def test_record_quality_keeps_other_runs(spark, workdir):
    report = spark.createDataFrame([("a", "silver", "t", "critical", True, 0, "= 0")], Q.CHECK_SCHEMA)
    score = Q.quality_score(report)
    first = Q.record_quality(report, workdir, "run-1", T1).collect()
    Q.record_quality(report, workdir, "run-2", T2)
    again = Q.record_quality(report, workdir, "run-2", T2).collect()
    assert [r.run_id for r in first] == ["run-1"] and [r.run_id for r in again] == ["run-2"]
    runs = sorted(d for d in __import__("os").listdir(f"{workdir}/checks") if d.startswith("run_id="))
    assert runs == ["run_id=run-1", "run_id=run-2"]
    latest = spark.read.json(f"{workdir}/latest/summary").first()
    assert latest.run_id == "run-2" and latest.status == "PASS"


def test_incremental_refresh_equals_full_rebuild(spark):
    import os

    from table_data import data_dir

    folder = os.path.join(data_dir(), "sf0.01")
    bronze = spark.read.parquet(f"{folder}/municipio.parquet")
    runs = sorted({(r._ingested_at, r._run_id) for r in bronze.select("_ingested_at", "_run_id").distinct().collect()})
    assert len(runs) >= 2
    first_at, first_run = runs[0]
    early = bronze.where((F.col("_ingested_at") == F.lit(first_at)) & (F.col("_run_id") == F.lit(first_run)))
    previous = S.silver_city_results(early, NOW)
    fresh = S.new_runs(bronze, previous)
    assert fresh.count() == bronze.count() - early.count()
    refreshed = sorted(tuple(r) for r in S.refresh_silver_table(previous, fresh, L.MUNICIPIO, NOW).collect())
    full = sorted(tuple(r) for r in S.silver_city_results(bronze, NOW).collect())
    assert refreshed == full


def test_only_one_whole_json_object_is_an_event(spark):
    """Lines made up for the test: text after the object, two objects, single quotes."""
    bad = [GOOD + " trailing", GOOD + GOOD, GOOD + "}", GOOD.replace('"', "'"), GOOD + "," + GOOD, "[" + GOOD + "]"]
    judged = {r.line: r.reason for r in E.quarantine(lines(spark, [GOOD, *bad])).collect()}
    assert judged == {GOOD: None} | dict.fromkeys(bad, "malformed")


def test_event_numbers_stay_as_written(spark):
    texts = ["740.50", "740.0", "1e3", "740", "-0.10"]
    made = [json.dumps(json.loads(GOOD) | {"proficiencia": "@", "id_escola": 'it\'s "proficiencia": 5'}).replace('"@"', t) for t in texts]
    found = {r.line: r.text_proficiencia for r in E.quarantine(lines(spark, made)).collect()}
    assert [found[m] for m in made] == texts


def test_gate_saves_its_decision_and_raises(spark, workdir):
    rows = [("a", "silver", "t", "critical", False, 3, "= 0"), ("b", "silver", "t", "warning", True, 0, "= 0")]
    report = spark.createDataFrame(rows, Q.CHECK_SCHEMA)
    with pytest.raises(Q.QualityGateClosed):
        Q.gate_publication(report, workdir, "run-1", T1)
    saved = Q.read_gate(spark, workdir, "run-1").first()
    assert (saved.status, saved.critical_failures, saved.open) == ("FAIL", 1, False)
    assert Q.gate_publication(report.where("passed"), workdir, "run-2", T2).first().open


def test_numbers_with_a_line_break_are_none(spark):
    from literalake.functions.numbers import locale_number

    rows = spark.createDataFrame([("52.7",), ("52.7\n",)], "x string").select(locale_number("x").alias("n")).collect()
    assert [r.n for r in rows] == [52.7, None]
