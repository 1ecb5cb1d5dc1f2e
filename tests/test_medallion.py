"""The end-to-end job on a small clean lake: it passes every check and publishes Gold;
with a critical failure it saves evidence and the manifest, raises, and keeps the
previously published Gold."""

import datetime as dt
import os

import pytest

from literalake.plans import jobs as J
from literalake.plans import literacy as L
from literalake.plans import medallion as M
from literalake.plans.jobs import MissingSourceError, load_sources
from literalake.session import RunFolder
from literalake.streaming.ingest import LINE_SCHEMA, line_stream

AT = dt.datetime(2025, 4, 1, 3, 0, tzinfo=dt.timezone.utc)
# Made-up places: two municipalities of one state.
PLACES = [("1200401", "Rio Branco", "AC", "Acre", "Norte", 52.0), ("1200203", "Cruzeiro do Sul", "AC", "Acre", "Norte", 49.0)]
LEVELS = ["8", "10", "12", "15", "16", "14", "10", "8", "7"]


def targets(rate):
    return [str(min(95.0, rate + 7 + 4 * i)) for i in range(7)]


def write_sources(folder, bad_rate=False):
    os.makedirs(folder, exist_ok=True)

    def csv(name, header, rows):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(",".join(header) + "\n")
            for r in rows:
                f.write(",".join(str(v) for v in r) + "\n")

    rate_uf = sum(p[5] for p in PLACES) / len(PLACES)
    csv("uf", L.UF.columns, [(2024, "AC", "2 ano", "Publica", rate_uf, 740, *LEVELS)])
    csv("meta_alfabetizacao_brasil", L.META_BRASIL.columns, [(2024, "Publica", rate_uf, *targets(rate_uf), 91)])
    csv("meta_alfabetizacao_uf", L.META_UF.columns, [(2024, "AC", "Publica", rate_uf, *targets(rate_uf), 92)])
    muni_rate = lambda p: 140.0 if bad_rate and p[0] == "1200401" else p[5]
    csv("municipio", L.MUNICIPIO.columns, [(2024, p[0], "2 ano", "Publica", muni_rate(p), 740, *LEVELS) for p in PLACES])
    csv("meta_alfabetizacao_municipio", L.META_MUNICIPIO.columns,
        [(2024, p[0], "Publica", muni_rate(p), *targets(p[5] - 5), 3, 90) for p in PLACES])
    students = []
    for p in PLACES:
        for s in range(1, 5):
            score = 700 + 20 * s
            students.append((2024, p[0], "E1", f"{p[0]}-{s}", "C1", "2 ano", "Publica", "Presente", "Preenchido",
                             "Sim" if score >= 743 else "Nao", score, 1))
    csv("alunos", L.ALUNOS.columns, students)


def directory(spark):
    return spark.createDataFrame([p[:5] for p in PLACES], "id_municipio string, nome_municipio string, sigla_uf string, nome_uf string, regiao string")


def run(spark, folder, lake, run_id, inbox):
    return M.run_medallion(spark, folder, lake, run_id, AT, line_stream(spark, inbox), directory=directory(spark))


def test_clean_run_publishes_and_failed_run_keeps_gold(spark):
    root = RunFolder.create(spark, "medallion-test")
    inbox = root.path("inbox")
    # One made-up event correcting a student of the first place.
    event = ('{"event_id":"ev-1","event_ts":"2025-03-31T12:00:00Z","event_date":"2025-03-31","ano":2024,"id_municipio":"1200401",'
             '"id_escola":"E1","id_aluno":"1200401-1","caderno":"C1","serie":"2 ano","rede":"Publica","presenca":"Presente",'
             '"preenchimento_caderno":"Preenchido","alfabetizado":"Nao","proficiencia":721,"peso_aluno":1}')
    spark.createDataFrame([(dt.datetime(2025, 3, 31, 12, 0, 5), "f1", event)], LINE_SCHEMA).write.parquet(inbox)

    write_sources(root.path("clean"))
    manifest = {r.stage: r for r in run(spark, root.path("clean"), root.path("lake"), "run-1", inbox).collect()}
    assert {r.status for r in manifest.values()} == {"PASS"}
    assert manifest["quality"].rows == 35 and manifest["bronze_stream"].rows == 1 and manifest["bronze_batch"].rows == 15
    _, products = J.read_gold(spark, root.path("lake", "gold"))
    gold = products["indicador_municipio"]
    assert gold.count() == 2
    assert {r.status_meta for r in gold.collect()} == {"ATENCAO"}

    write_sources(root.path("dirty"), bad_rate=True)
    with pytest.raises(M.PublicationBlocked) as blocked:
        run(spark, root.path("dirty"), root.path("lake"), "run-2", inbox)
    saved = {r.stage: r for r in M.read_manifest(spark, blocked.value.manifest_path).collect()}
    assert {r.status for r in saved.values()} == {"FAIL"} and saved["bronze_stream"].rows == 0
    evidence = spark.read.json(root.path("lake", "quality", "checks", "run_id=run-2"))
    assert evidence.where("not passed").count() >= 1
    still = J.read_gold(spark, root.path("lake", "gold"))[1]["indicador_municipio"]
    assert sorted(r.taxa_alfabetizacao for r in still.collect()) == [49.0, 52.0]


def test_readers_never_find_products_of_two_releases(spark):
    root = RunFolder.create(spark, "gold-releases")
    gold = root.path("gold")

    def products(n):
        return {name: spark.range(n).selectExpr("id", "2024 AS ano", "2024 AS ano_meta") for name in L.GOLD_TABLES}

    with pytest.raises(MissingSourceError):
        J.read_gold(spark, gold)
    J.publish_gold(spark, products(1), gold, "first")
    _, reading = J.read_gold(spark, gold)
    broken = products(2) | {"resumo_uf": products(2)["resumo_uf"].selectExpr("raise_error('made to fail') AS id", "ano")}
    with pytest.raises(Exception, match="made to fail"):
        J.publish_gold(spark, broken, gold, "second")
    label, found = J.read_gold(spark, gold)
    assert label == "first" and {df.count() for df in found.values()} == {1}
    J.publish_gold(spark, products(3), gold, "third")
    label, found = J.read_gold(spark, gold)
    assert label == "third" and {df.count() for df in found.values()} == {3}
    # Who began to read the first release goes on with it.
    assert {df.count() for df in reading.values()} == {1}


def test_missing_source_fails_before_any_work(spark):
    root = RunFolder.create(spark, "missing-source")
    with pytest.raises(MissingSourceError, match="municipio"):
        load_sources(spark, root.root)


def test_daily_cycle_twice_on_one_lake_keeps_one_day(spark):
    from pyspark.sql import functions as F

    from table_data import data_dir

    folder = os.path.join(data_dir(), "sf0.001")
    lake = RunFolder.create(spark, "daily-twice")
    today = {}
    for c in L.BATCH_CONTRACTS:
        src = spark.read.parquet(f"{folder}/{c.name}.parquet")
        src.withColumn("ingest_date", F.to_date("_ingested_at")).write.partitionBy("ingest_date").parquet(lake.path("bronze", c.name))
        top = src.agg(F.max(F.struct("_ingested_at", "_run_id")).alias("m")).first()["m"]
        rows = src.where((F.col("_ingested_at") == F.lit(top["_ingested_at"])) & (F.col("_run_id") == F.lit(top["_run_id"])))
        today[c.name] = (rows, top["_ingested_at"].date())
    day = max(d for _, d in today.values())
    lines = spark.read.parquet(f"{folder}/alunos_eventos.parquet")
    directory = spark.read.parquet(f"{folder}/municipios_referencia.parquet")
    results = []
    for _ in range(2):
        try:
            out = M.daily_cycle(spark, today, lake.root, lines, directory, day, AT)
        except M.CycleFailed as failed:
            out = M.cycle_results(spark, failed.results_path, day)
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1] and len(results[0]) == 7
    checks = spark.read.parquet(lake.path("quality", "checks"))
    assert checks.where(F.col("checked_day") == F.lit(day)).count() == 7
    rows, muni_day = today["municipio"]
    bronze = spark.read.parquet(lake.path("bronze", "municipio")).where(F.col("ingest_date") == F.lit(muni_day))
    assert bronze.count() == rows.where(F.col("ano").between(2023, 2030)).count()
