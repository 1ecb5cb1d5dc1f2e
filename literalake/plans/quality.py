"""Data-quality rules, their report, score, gate and evidence.

Each rule yields one check row (name, layer, table, severity, passed, observed,
expectation). All row-level rules of one table are evaluated in a single aggregation
pass; key uniqueness is one grouped count and the foreign-key rule one anti join against
the broadcast directory. Only the final check rows (35 of them) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.functions.numbers import round2
from literalake.functions.text import trim_spaces
from literalake.operators.aggregates import count_where, distinct_deficit, surplus_rows
from literalake.operators.joins import mismatches, orphans
from literalake.plans import literacy as L

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.LongType()),
        T.StructField("expectation", T.StringType()),
    ]
)
CHECK_COLUMNS = tuple(CHECK_SCHEMA.fieldNames())
CRITICAL, WARNING = "critical", "warning"

# Natural keys of the Silver fact tables, in report order.
SILVER_KEYS = {
    "uf": ("ano", "sigla_uf", "serie", "rede"),
    "meta_alfabetizacao_brasil": ("ano", "rede"),
    "meta_alfabetizacao_uf": ("ano", "sigla_uf", "rede"),
    "meta_alfabetizacao_municipio": ("ano", "id_municipio", "rede"),
    "municipio": ("ano", "id_municipio", "serie", "rede"),
    "alunos": ("ano", "id_aluno"),
}
RATE_TABLES = ("uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "municipio")
LEVEL_TABLES = ("uf", "municipio")
PARTICIPATION_TABLES = ("meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio")
FK_TABLES = ("municipio", "meta_alfabetizacao_municipio", "alunos")
GOLD_GRAIN = ("ano", "id_municipio", "serie", "rede")
INDICATOR = "indicador_municipio"


@dataclass(frozen=True)
class RowRule:
    """A rule counted as rows matching ``violation``; passes when the count is 0 (or > 0 for ``at_least_one``)."""

    name: str
    violation: Column | None
    expectation: str
    severity: str = CRITICAL
    layer: str = "silver"
    at_least_one: bool = False


def _check_struct(table: str, rule: RowRule, observed: Column) -> Column:
    passed = observed > 0 if rule.at_least_one else observed == 0
    return F.struct(
        F.lit(rule.name).alias("name"),
        F.lit(rule.layer).alias("layer"),
        F.lit(table).alias("table"),
        F.lit(rule.severity).alias("severity"),
        passed.alias("passed"),
        observed.cast("long").alias("observed"),
        F.lit(rule.expectation).alias("expectation"),
    )


def row_checks(df: DataFrame, table: str, rules: Sequence[RowRule]) -> DataFrame:
    """Evaluate row-level rules of one table in one aggregation pass; one check row per rule."""
    counted = count_where(df, {f"__c{i}": F.lit(True) if r.violation is None else r.violation for i, r in enumerate(rules)})
    return counted.select(
        F.inline(F.array(*[_check_struct(table, r, F.col(f"__c{i}")) for i, r in enumerate(rules)]))
    )


def observed_check(observed: DataFrame, table: str, rule: RowRule) -> DataFrame:
    """Turn a one-row ``observed`` DataFrame into a check row."""
    return observed.select(F.inline(F.array(_check_struct(table, rule, F.col("observed")))))


# -- rule predicates -------------------------------------------------------------------

def key_missing(keys: Sequence[str]) -> Column:
    """Some key part is NULL or, as text trimmed of spaces, empty."""
    cond = None
    for k in keys:
        c = F.col(k).isNull() | (trim_spaces(F.col(k).cast("string")) == F.lit(""))
        cond = c if cond is None else cond | c
    return cond


def outside(col: str, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Not NULL and outside the inclusive range."""
    c = F.col(col)
    return c.isNotNull() & ~c.between(lo, hi)


def level_sum_off(columns: Sequence[str] = L.LEVEL_COLUMNS, total: float = 100.0, tol: float = L.LEVEL_SUM_TOLERANCE) -> Column:
    """Shares (NULL as 0) that do not sum to ``total`` within ``tol``; an all-NULL row fails."""
    s = None
    for c in columns:
        v = F.coalesce(F.col(c), F.lit(0.0))
        s = v if s is None else s + v
    return F.abs(s - F.lit(total)) > F.lit(tol)


def cutoff_disagrees(cutoff: float = L.LITERACY_CUTOFF) -> Column:
    """A present student with a score whose label disagrees with ``score >= cutoff``."""
    score = F.col("proficiencia")
    label = F.col("alfabetizado")
    present = (F.col("presenca") == F.lit(L.PRESENCE[1])) & score.isNotNull()
    yes, no = L.LITERATE[1], L.LITERATE[2]
    wrong = ((score >= cutoff) & ~label.eqNullSafe(F.lit(yes))) | ((score < cutoff) & ~label.eqNullSafe(F.lit(no)))
    return present & wrong


# -- rules, one function per rule ------------------------------------------------------

NOT_EMPTY = RowRule("row_count", None, "> 0", at_least_one=True)
KEY_PRESENT = "not_null_key"
UNIQUE = RowRule("unique_key", None, "= 0")
RATE_RANGE = "taxa_range"
LEVEL_SUM = "level_distribution_sum"
PARTICIPATION = "participacao_range"
FK = RowRule("municipality_fk", None, "= 0 orfaos")
CUTOFF = "literacy_cutoff_consistency"
CROSS_RATE = RowRule("cross_table_rate", None, "taxas agregadas coincidem")
GRAIN = RowRule("gold_grain", None, "= 0 duplicatas", layer="gold")
ENRICHED = "enrichment_complete"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_empty(silver: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_checks(silver[t], t, [NOT_EMPTY]) for t in SILVER_KEYS])


def check_key_present(silver: Mapping[str, DataFrame]) -> DataFrame:
    return _union([row_checks(silver[t], t, [RowRule(KEY_PRESENT, key_missing(k), "= 0")]) for t, k in SILVER_KEYS.items()])


def check_unique(df: DataFrame, table: str, keys: Sequence[str], rule: RowRule = UNIQUE) -> DataFrame:
    return observed_check(surplus_rows(df, keys), table, rule)


def check_unique_key(silver: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_unique(silver[t], t, k) for t, k in SILVER_KEYS.items()])


def check_rate_range(silver: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        [row_checks(silver[t], t, [RowRule(RATE_RANGE, outside("taxa_alfabetizacao"), "0 <= taxa <= 100")]) for t in RATE_TABLES]
    )


def check_level_distribution(silver: Mapping[str, DataFrame]) -> DataFrame:
    rule = RowRule(LEVEL_SUM, level_sum_off(), "soma = 100 +/- 0.5", severity=WARNING)
    return _union([row_checks(silver[t], t, [rule]) for t in LEVEL_TABLES])


def check_participation_range(silver: Mapping[str, DataFrame]) -> DataFrame:
    rule = RowRule(PARTICIPATION, outside("percentual_participacao"), "0 <= percentual <= 100")
    return _union([row_checks(silver[t], t, [rule]) for t in PARTICIPATION_TABLES])


def orphan_counts(df: DataFrame, dim: DataFrame, key: str = "id_municipio") -> DataFrame:
    """Rows per fact code that the dimension lacks (a NULL code is an orphan).

    Facts are first counted per code with map-side partial aggregation, so the anti join
    sees one row per distinct code instead of every fact row; a hot code costs nothing
    extra.
    """
    per_code = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return orphans(per_code, dim, key)


def check_foreign_key(df: DataFrame, dim: DataFrame, table: str, key: str = "id_municipio", rule: RowRule = FK) -> DataFrame:
    observed = orphan_counts(df, dim, key).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("observed"))
    return observed_check(observed, table, rule)


def check_municipality_fk(silver: Mapping[str, DataFrame], dim: DataFrame) -> DataFrame:
    return _union([check_foreign_key(silver[t], dim, t) for t in FK_TABLES])


def check_literacy_cutoff(students: DataFrame) -> DataFrame:
    rule = RowRule(CUTOFF, cutoff_disagrees(), "alfabetizado equivale a proficiencia >= 743")
    return row_checks(students, "alunos", [rule])


def rate_mismatches(results: DataFrame, targets: DataFrame, tol: float = L.RATE_TOLERANCE) -> DataFrame:
    """Result rows whose rate differs from the target table's rate by more than ``tol`` (same year, place, network)."""
    r = results.select("ano", "id_municipio", "serie", "rede", F.col("taxa_alfabetizacao").alias("taxa_resultado"))
    t = targets.select("ano", "id_municipio", "rede", F.col("taxa_alfabetizacao").alias("taxa_meta"))
    pairs = mismatches(r, t, ["ano", "id_municipio", "rede"], "taxa_resultado", "taxa_meta", tol)
    return pairs.select(
        "ano", "id_municipio", "serie", "rede", "taxa_resultado", "taxa_meta",
        (F.col("taxa_resultado") - F.col("taxa_meta")).alias("diferenca"),
    )


def check_cross_table_rate(results: DataFrame, targets: DataFrame) -> DataFrame:
    observed = rate_mismatches(results, targets).agg(F.count(F.lit(1)).alias("observed"))
    return observed_check(observed, "municipio", CROSS_RATE)


def check_gold_grain(indicator: DataFrame) -> DataFrame:
    return check_unique(indicator, INDICATOR, GOLD_GRAIN, GRAIN)


def enriched_rule() -> RowRule:
    return RowRule(ENRICHED, F.col("nome_municipio").isNull() | F.col("sigla_uf").isNull(), "= 0 sem diretorio municipal", layer="gold")


def check_enrichment(indicator: DataFrame) -> DataFrame:
    return row_checks(indicator, INDICATOR, [enriched_rule()])


def row_rules(table: str) -> list[RowRule]:
    """Every row-level rule the report applies to ``table``."""
    rules = [NOT_EMPTY, RowRule(KEY_PRESENT, key_missing(SILVER_KEYS[table]), "= 0")]
    if table in RATE_TABLES:
        rules.append(RowRule(RATE_RANGE, outside("taxa_alfabetizacao"), "0 <= taxa <= 100"))
    if table in LEVEL_TABLES:
        rules.append(RowRule(LEVEL_SUM, level_sum_off(), "soma = 100 +/- 0.5", severity=WARNING))
    if table in PARTICIPATION_TABLES:
        rules.append(RowRule(PARTICIPATION, outside("percentual_participacao"), "0 <= percentual <= 100"))
    if table == "alunos":
        rules.append(RowRule(CUTOFF, cutoff_disagrees(), "alfabetizado equivale a proficiencia >= 743"))
    return rules


def quality_report(silver: Mapping[str, DataFrame], dim: DataFrame, indicator: DataFrame) -> DataFrame:
    """All 35 checks of the local rule set as one table of check rows.

    Row-level rules are grouped by table, so each Silver table is scanned once for all of
    them; uniqueness, foreign keys and the cross-table rate add one aggregation each.
    """
    parts = [row_checks(silver[t], t, row_rules(t)) for t in SILVER_KEYS]
    parts += [check_unique_key(silver), check_municipality_fk(silver, dim)]
    parts.append(check_cross_table_rate(silver["municipio"], silver["meta_alfabetizacao_municipio"]))
    parts.append(check_gold_grain(indicator))
    parts.append(check_enrichment(indicator))
    return _union(parts).select(*CHECK_COLUMNS)


def orphan_codes(silver: Mapping[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Codes used by Silver facts that the directory lacks, with the number of rows using each."""
    frames = []
    for t in FK_TABLES:
        lost = orphan_counts(silver[t], dim, "id_municipio")
        frames.append(lost.select(F.lit(t).alias("table_name"), "id_municipio", F.col("rows").cast("long").alias("rows")))
    return _union(frames)


SCORE_COLUMNS = ("checks", "passed", "critical_failures", "warnings", "score", "status")


def quality_score(report: DataFrame) -> DataFrame:
    """One row: counts, unweighted pass percentage and a FAIL / WARN / PASS verdict."""
    failed = ~F.col("passed")
    agg = report.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("passed"), F.lit(1))).alias("passed"),
        F.count(F.when(failed & (F.col("severity") == CRITICAL), F.lit(1))).alias("critical_failures"),
        F.count(F.when(failed & (F.col("severity") == WARNING), F.lit(1))).alias("warnings"),
    )
    return agg.select(
        F.col("checks").cast("long"),
        F.col("passed").cast("long"),
        F.col("critical_failures").cast("long"),
        F.col("warnings").cast("long"),
        round2(F.try_divide(F.lit(100.0) * F.col("passed"), F.col("checks").cast("double"))).alias("score"),
        F.when(F.col("critical_failures") > 0, F.lit("FAIL")).when(F.col("warnings") > 0, F.lit("WARN")).otherwise(F.lit("PASS")).alias("status"),
    )


def quality_gate(score: DataFrame) -> DataFrame:
    """One row: status, critical failures and whether publication may proceed."""
    return score.select("status", "critical_failures", (F.col("critical_failures") == 0).alias("open"))


class QualityGateClosed(RuntimeError):
    """Raised when a critical check fails; evidence has been saved before."""


def enforce_gate(gate_row) -> None:
    if not gate_row["open"]:
        raise QualityGateClosed(f"quality gate closed: {gate_row['critical_failures']} critical check(s) failed")


EVIDENCE_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), *CHECK_SCHEMA.fields, T.StructField("checked_at", T.TimestampType())]
)


def record_quality(report: DataFrame, evidence_root: str, run_id: str, at: dt.datetime) -> DataFrame:
    """Save the check rows and the summary as JSON evidence of ``run_id`` and as the latest evidence.

    Per-run evidence lives under ``checks/run_id=<R>`` and ``summary/run_id=<R>``; writing
    a run again replaces only that run. Returns the per-run check evidence read back.
    """
    from literalake.sources.lake import validate_run_id

    validate_run_id(run_id)
    spark = report.sparkSession
    stamp = {"run_id": F.lit(run_id), "checked_at": F.lit(at).cast("timestamp")}
    checks = report.withColumns(stamp).select(*EVIDENCE_SCHEMA.fieldNames())
    checks.coalesce(1).write.mode("overwrite").json(f"{evidence_root}/checks/run_id={run_id}")
    latest_checks = spark.read.schema(EVIDENCE_SCHEMA).json(f"{evidence_root}/checks/run_id={run_id}")
    # The summary comes from the rows just saved, so the checks run once.
    score = quality_score(latest_checks)
    score.withColumns(stamp).coalesce(1).write.mode("overwrite").json(f"{evidence_root}/summary/run_id={run_id}")
    latest_checks.coalesce(1).write.mode("overwrite").json(f"{evidence_root}/latest/checks")
    summary_schema = T.StructType([*score.schema.fields, T.StructField("run_id", T.StringType()), T.StructField("checked_at", T.TimestampType())])
    spark.read.schema(summary_schema).json(f"{evidence_root}/summary/run_id={run_id}").coalesce(1).write.mode("overwrite").json(f"{evidence_root}/latest/summary")
    return spark.read.schema(EVIDENCE_SCHEMA).json(f"{evidence_root}/checks/run_id={run_id}")


def gate_publication(report: DataFrame, evidence_root: str, run_id: str, at: dt.datetime) -> DataFrame:
    """Save the evidence of a run and the gate's decision, then return that row or raise.

    Raises :class:`QualityGateClosed` when a critical check failed, so nothing after this
    call is published; the decision can be read with :func:`read_gate`.
    """
    evidence = record_quality(report, evidence_root, run_id, at)
    quality_gate(quality_score(evidence)).coalesce(1).write.mode("overwrite").json(f"{evidence_root}/gate/run_id={run_id}")
    decision = read_gate(report.sparkSession, evidence_root, run_id)
    enforce_gate(decision.first())
    return decision


def read_gate(spark: SparkSession, evidence_root: str, run_id: str) -> DataFrame:
    return spark.read.schema("status string, critical_failures bigint, open boolean").json(f"{evidence_root}/gate/run_id={run_id}")


# -- the daily cycle's seven checks -----------------------------------------------------

CLOUD_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.LongType()),
        T.StructField("expectation", T.StringType()),
        T.StructField("checked_day", T.DateType()),
    ]
)


def cloud_quality_checks(results: DataFrame, students: DataFrame, dim: DataFrame, indicator: DataFrame, day: dt.date) -> DataFrame:
    """The seven checks of the daily cycle, stamped with the check day."""
    parts = [
        observed_check(distinct_deficit(results, GOLD_GRAIN), "municipio", RowRule("municipio_unique_key", None, "= 0")),
        row_checks(
            students,
            "alunos",
            [RowRule("alunos_not_null_key", F.col("ano").isNull() | F.col("id_aluno").isNull() | (trim_spaces(F.col("id_aluno")) == ""), "= 0")],
        ),
        row_checks(results, "municipio", [RowRule("municipio_taxa_range", outside("taxa_alfabetizacao"), "= 0")]),
        check_foreign_key(results, dim, "municipio", rule=RowRule("municipio_fk", None, "= 0")),
        row_checks(students, "alunos", [RowRule(CUTOFF, cutoff_disagrees(), "alfabetizado equivale a proficiencia >= 743")]),
        observed_check(distinct_deficit(indicator, GOLD_GRAIN), INDICATOR, RowRule("gold_unique_key", None, "= 0", layer="gold")),
        row_checks(
            indicator,
            INDICATOR,
            [RowRule("gold_enrichment", F.col("nome_municipio").isNull() | F.col("sigla_uf").isNull(), "= 0", layer="gold")],
        ),
    ]
    out = _union(parts)
    return out.select(
        F.col("name").alias("check_name"),
        "layer",
        F.col("table").alias("table_name"),
        "severity",
        "passed",
        "observed",
        "expectation",
        F.lit(day).cast("date").alias("checked_day"),
    )

