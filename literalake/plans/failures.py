"""The rows behind failed quality checks, with the snapshot run and source each came from.

Every Silver table is read once: all rules that point at single rows are judged side by side,
and a row comes out once for each rule it breaks. Failures that gather in one run point at a
faulty delivery, failures spread over all runs at faulty cleaning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from literalake.operators.joins import attach_targets, enrich
from literalake.plans import literacy as L
from literalake.plans import quality as Q

#: Column that names the place of a table's rows; the national targets have none.
PLACE = {"uf": "sigla_uf", "meta_alfabetizacao_uf": "sigla_uf", "meta_alfabetizacao_brasil": None}
_TARGET_RATE = "__target_rate"
_KNOWN = "__known_code"


def _broken(table: str, rule: Q.RowRule, violation: Column) -> Column:
    """The rule as (name, table, severity) where the row breaks it, else NULL."""
    names = {"name": rule.name, "table": table, "severity": rule.severity}
    return F.when(violation, F.struct(*[F.lit(v).alias(k) for k, v in names.items()]))


def failing_rows(silver: Mapping[str, DataFrame], table: str) -> DataFrame:
    """One row for each row of ``table`` and each rule it breaks."""
    df = silver[table]
    broken = [_broken(table, r, r.violation) for r in Q.row_rules(table) if r.violation is not None]
    if table in Q.FK_TABLES:
        directory = silver["dim_municipio"].withColumn(_KNOWN, F.lit(True))
        named = ["nome_municipio", "sigla_uf"] if table == "municipio" else []
        df = enrich(df, directory, "id_municipio", [_KNOWN, *named])
        broken.append(_broken(table, Q.FK, F.col(_KNOWN).isNull()))
    if table == "municipio":
        targets = silver["meta_alfabetizacao_municipio"].withColumn(_TARGET_RATE, F.col("taxa_alfabetizacao"))
        df = attach_targets(df, targets, ["ano", "id_municipio", "rede"], [_TARGET_RATE])
        broken.append(_broken(table, Q.CROSS_RATE, F.abs(F.col("taxa_alfabetizacao") - F.col(_TARGET_RATE)) > L.RATE_TOLERANCE))
        # The city indicator has one row for each of these rows and takes its names from the same directory.
        unnamed = Q.enriched_rule()
        broken.append(_broken(Q.INDICATOR, unnamed, unnamed.violation))
    place = PLACE.get(table, "id_municipio")
    columns = {"ano": "ano", "place": place, **{c: c for c in ("serie", "rede", "id_aluno", "_run_id", "_source")}}
    own = [(F.col(c) if c in silver[table].columns else F.lit(None)).cast("int" if name == "ano" else "string").alias(name) for name, c in columns.items()]
    return df.select(F.explode(F.array_compact(F.array(*broken))).alias("broken"), *own).select("broken.*", *columns)


def trace_quality_failures(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The failing rows of all six Silver fact tables; per rule and table as many as the check observed."""
    frames = [failing_rows(silver, table) for table in Q.SILVER_KEYS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
