"""The rows behind failed checks add up to what the checks observed."""

import os

from pyspark.sql import functions as F

from literalake.plans import catalog
from table_data import data_dir


def test_failing_rows_add_up_to_the_report(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    rows = catalog.trace_quality_failures(spark, folder).persist()
    found = {(r.name, r.table): r["count"] for r in rows.groupBy("name", "table").count().collect()}
    report = {(r.name, r.table): r for r in catalog.quality_report(spark, folder).collect()}
    untraced = {"row_count", "unique_key", "gold_grain"}
    assert found == {k: r.observed for k, r in report.items() if k[0] not in untraced and r.observed}
    assert all(report[r.name, r.table].severity == r.severity for r in rows.select("name", "table", "severity").distinct().collect())

    key = ["name", "table", "ano", "place", "serie", "rede", "id_aluno"]
    assert rows.select(key).distinct().count() == rows.count()
    assert rows.where(F.col("_run_id").isNull() | F.col("_source").isNull()).count() == 0
    assert rows.where("table = 'meta_alfabetizacao_brasil' AND place IS NOT NULL").count() == 0

    # The mismatching rates are those that the comparison of both tables lists.
    pairs = {(r.ano, r.id_municipio, r.serie, r.rede) for r in catalog.rate_mismatches(spark, folder).collect()}
    traced = rows.where("name = 'cross_table_rate'").collect()
    assert pairs and pairs == {(r.ano, r.place, r.serie, r.rede) for r in traced}
