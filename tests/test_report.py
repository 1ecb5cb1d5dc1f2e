"""The 35-check report and the stream monitor recomputed in DuckDB over the Silver tables."""

import os

import duckdb
import pytest

from table_data import data_dir, normalise_rows
from literalake.plans.medallion import CycleFailed
from literalake.session import RunFolder
from literalake.plans import catalog
from literalake.plans import literacy as L
from literalake.plans.oracle import CITY_INDICATOR_SQL, DIMENSION_SQL, silver_sql

FACTS = {
    "uf": ("ano", "sigla_uf", "serie", "rede"),
    "meta_alfabetizacao_brasil": ("ano", "rede"),
    "meta_alfabetizacao_uf": ("ano", "sigla_uf", "rede"),
    "meta_alfabetizacao_municipio": ("ano", "id_municipio", "rede"),
    "municipio": ("ano", "id_municipio", "serie", "rede"),
    "alunos": ("ano", "id_aluno"),
}


def setup(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("uf", "municipio", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "municipios_referencia"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for c in (L.UF, L.META_BRASIL, L.META_UF, L.META_MUNICIPIO, L.MUNICIPIO):
        con.execute(f"CREATE TABLE s_{c.name} AS {silver_sql(c)}")
    students = catalog.silver_students(spark, folder).drop("_processed_at").toPandas()
    con.register("students_df", students)
    con.execute("CREATE TABLE s_alunos AS SELECT * FROM students_df")
    con.execute(f"CREATE TABLE dim AS {DIMENSION_SQL}")
    con.execute(f"CREATE TABLE ind AS {CITY_INDICATOR_SQL}")
    return con


def expected_report(con):
    rows = []

    def one(sql):
        return con.execute(sql).fetchone()[0]

    for t, keys in FACTS.items():
        n = one(f"SELECT count(*) FROM s_{t}")
        rows.append(("row_count", "silver", t, "critical", n > 0, n, "> 0"))
    for t, keys in FACTS.items():
        cond = " OR ".join(f"{k} IS NULL OR trim(CAST({k} AS VARCHAR), ' ') = ''" for k in keys)
        n = one(f"SELECT count(*) FILTER (WHERE {cond}) FROM s_{t}")
        rows.append(("not_null_key", "silver", t, "critical", n == 0, n, "= 0"))
    for t, keys in FACTS.items():
        n = one(f"SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM s_{t} GROUP BY {', '.join(keys)} HAVING count(*) > 1)")
        rows.append(("unique_key", "silver", t, "critical", n == 0, n, "= 0"))
    for t in ("uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "municipio"):
        n = one(f"SELECT count(*) FILTER (WHERE taxa_alfabetizacao IS NOT NULL AND (taxa_alfabetizacao < 0 OR taxa_alfabetizacao > 100)) FROM s_{t}")
        rows.append(("taxa_range", "silver", t, "critical", n == 0, n, "0 <= taxa <= 100"))
    total = " + ".join(f"coalesce({c}, 0)" for c in L.LEVEL_COLUMNS)
    for t in ("uf", "municipio"):
        n = one(f"SELECT count(*) FILTER (WHERE abs({total} - 100) > 0.5) FROM s_{t}")
        rows.append(("level_distribution_sum", "silver", t, "warning", n == 0, n, "soma = 100 +/- 0.5"))
    for t in ("meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio"):
        n = one(f"SELECT count(*) FILTER (WHERE percentual_participacao IS NOT NULL AND (percentual_participacao < 0 OR percentual_participacao > 100)) FROM s_{t}")
        rows.append(("participacao_range", "silver", t, "critical", n == 0, n, "0 <= percentual <= 100"))
    for t in ("municipio", "meta_alfabetizacao_municipio", "alunos"):
        n = one(f"SELECT count(*) FROM s_{t} f WHERE f.id_municipio IS NULL OR f.id_municipio NOT IN (SELECT id_municipio FROM dim WHERE id_municipio IS NOT NULL)")
        rows.append(("municipality_fk", "silver", t, "critical", n == 0, n, "= 0 orfaos"))
    n = one("SELECT count(*) FROM s_alunos WHERE presenca = 'Presente' AND proficiencia IS NOT NULL AND "
            "((proficiencia >= 743 AND alfabetizado <> 'Sim') OR (proficiencia < 743 AND alfabetizado <> 'Nao'))")
    rows.append(("literacy_cutoff_consistency", "silver", "alunos", "critical", n == 0, n, "alfabetizado equivale a proficiencia >= 743"))
    n = one("SELECT count(*) FROM s_municipio r JOIN s_meta_alfabetizacao_municipio t ON r.ano = t.ano AND r.id_municipio = t.id_municipio "
            "AND r.rede = t.rede WHERE abs(r.taxa_alfabetizacao - t.taxa_alfabetizacao) > 0.01")
    rows.append(("cross_table_rate", "silver", "municipio", "critical", n == 0, n, "taxas agregadas coincidem"))
    n = one("SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) c FROM ind GROUP BY ano, id_municipio, serie, rede HAVING count(*) > 1)")
    rows.append(("gold_grain", "gold", "indicador_municipio", "critical", n == 0, n, "= 0 duplicatas"))
    n = one("SELECT count(*) FROM ind WHERE nome_municipio IS NULL OR sigla_uf IS NULL")
    rows.append(("enrichment_complete", "gold", "indicador_municipio", "critical", n == 0, n, "= 0 sem diretorio municipal"))
    return rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quality_report_and_stream_monitor(spark, name):
    root = data_dir()
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    con = setup(spark, folder)
    want = expected_report(con)
    got = [tuple(r) for r in catalog.quality_report(spark, folder).collect()]
    assert len(got) == 35
    assert sorted(got) == sorted((a, b, c, d, bool(e), int(f), g) for a, b, c, d, e, f, g in want)

    score = catalog.quality_score(spark, folder).first()
    passed = sum(1 for r in want if r[4])
    assert (score.checks, score.passed) == (35, passed)

    sql = (
        "SELECT s.ano, s.id_municipio, d.nome_municipio, d.sigla_uf, s.rede, count(*) AS alunos_recebidos, "
        "count(*) FILTER (WHERE presenca = 'Presente') AS alunos_presentes, "
        "round(100.0 * count(*) FILTER (WHERE alfabetizado = 'Sim') / nullif(count(*) FILTER (WHERE presenca = 'Presente'), 0) * 100) / 100 AS taxa_alfabetizacao_amostra, "
        "round(CAST(sum(CAST(proficiencia AS DECIMAL(38,10))) FILTER (WHERE presenca = 'Presente') AS DOUBLE) "
        "/ count(proficiencia) FILTER (WHERE presenca = 'Presente') * 100) / 100 AS media_proficiencia, max(event_ts) AS ultimo_evento "
        "FROM s_alunos s LEFT JOIN dim d ON s.id_municipio = d.id_municipio GROUP BY ALL"
    )
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    want_rows = [dict(zip(cols, [v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) else v for v in row])) for row in res.fetchall()]
    df = catalog.stream_monitor(spark, folder)
    assert normalise_rows(df.select(*cols).collect(), cols) == normalise_rows(want_rows, cols)


def test_silver_layer_counts_equal_each_table(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    counts = {r.table_name: r.rows for r in catalog.build_silver_layer(spark, folder).collect()}
    jobs = {
        "uf": catalog.silver_state_results,
        "meta_alfabetizacao_brasil": catalog.silver_national_targets,
        "meta_alfabetizacao_uf": catalog.silver_state_targets,
        "meta_alfabetizacao_municipio": catalog.silver_city_targets,
        "municipio": catalog.silver_city_results,
        "alunos": catalog.silver_students,
        "dim_municipio": catalog.silver_city_dimension,
    }
    assert list(counts) == list(jobs)
    for name, job in jobs.items():
        assert counts[name] == job(spark, folder).count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_cloud_checks_agree_with_the_local_report(spark, name):
    root = data_dir()
    folder = os.path.join(root, name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    report = {(r.name, r.table): r.observed for r in catalog.quality_report(spark, folder).collect()}
    results = RunFolder.create(spark, "cycle-checks").path("results")
    with pytest.raises(CycleFailed):  # the sample tables fail critical checks
        catalog.cloud_quality_checks(spark, folder, results)
    cloud = {r.check_name: r for r in spark.read.parquet(results).collect()}
    assert len(cloud) == 7 and {r.severity for r in cloud.values()} == {"critical"}
    same = {
        "municipio_unique_key": ("unique_key", "municipio"),
        "alunos_not_null_key": ("not_null_key", "alunos"),
        "municipio_taxa_range": ("taxa_range", "municipio"),
        "municipio_fk": ("municipality_fk", "municipio"),
        "literacy_cutoff_consistency": ("literacy_cutoff_consistency", "alunos"),
        "gold_unique_key": ("gold_grain", "indicador_municipio"),
        "gold_enrichment": ("enrichment_complete", "indicador_municipio"),
    }
    for check, key in same.items():
        assert cloud[check].observed == report[key], check
        assert cloud[check].passed == (cloud[check].observed == 0)
