"""Gold: denormalised indicator products built from Silver.

Dimensions stay below Spark's broadcast threshold, so the fact side is
never shuffled for them; aggregations group before joining the directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.functions.indicators import gap_points, safe_percent, status_band, target_for_period
from literalake.functions.numbers import round2
from literalake.operators.aggregates import conditional_metrics
from literalake.operators.joins import attach_results, attach_targets, enrich
from literalake.operators.reshape import unpivot_columns
from literalake.operators.versions import latest_period
from literalake.operators.windows import period_change
from literalake.plans import literacy as L


def _stamp(df: DataFrame, processed_at: dt.datetime) -> DataFrame:
    return df.withColumn("_gold_processed_at", F.lit(processed_at).cast("timestamp"))


CITY_INDICATOR_COLUMNS = (
    "ano",
    "id_municipio",
    "nome_municipio",
    "sigla_uf",
    "nome_uf",
    "regiao",
    "serie",
    "rede",
    "taxa_alfabetizacao",
    "media_portugues",
    "meta_ano",
    "nivel_alfabetizacao",
    "percentual_participacao",
    "gap_meta_pp",
    "status_meta",
    "_gold_processed_at",
)


def city_indicator(results: DataFrame, targets: DataFrame, dim: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """``indicador_municipio``: each municipal result against its own year's target.

    ``SEM_META`` when the year has no target; a NULL result with a target is ``CRITICO``.
    """
    r = results.select("ano", "id_municipio", "serie", "rede", "taxa_alfabetizacao", "media_portugues")
    t = targets.select(
        "ano", "id_municipio", "rede", *L.TARGET_COLUMNS.values(), "nivel_alfabetizacao", "percentual_participacao"
    )
    joined = attach_targets(
        r,
        t,
        ["ano", "id_municipio", "rede"],
        [*L.TARGET_COLUMNS.values(), "nivel_alfabetizacao", "percentual_participacao"],
    )
    joined = joined.withColumn("meta_ano", target_for_period("ano", L.TARGET_COLUMNS))
    joined = joined.withColumns(
        {
            "gap_meta_pp": gap_points("taxa_alfabetizacao", "meta_ano"),
            "status_meta": status_band(
                "taxa_alfabetizacao", "meta_ano", L.NEAR_MISS_BAND, L.NO_TARGET, "target", L.MET, L.NEAR, L.CRITICAL
            ),
        }
    )
    out = enrich(joined, dim, "id_municipio", ["nome_municipio", "sigla_uf", "nome_uf", "regiao"])
    return _stamp(out, processed_at).select(*CITY_INDICATOR_COLUMNS)


def latest_target_row(targets: DataFrame) -> DataFrame:
    """The newest year's whole target row per (municipality, network), NULLs not back-filled."""
    cols = ["ano", "id_municipio", "rede", "taxa_alfabetizacao", *L.TARGET_COLUMNS.values(), "nivel_alfabetizacao", "percentual_participacao"]
    return latest_period(targets.select(*cols), ["id_municipio", "rede"], "ano")


def unpivot_targets(targets: DataFrame) -> DataFrame:
    """Seven rows per target row, ``(ano_meta, meta)`` for 2024..2030, NULL targets kept."""
    return unpivot_columns(targets, ["ano", "id_municipio", "rede"], L.TARGET_COLUMNS, "ano_meta", "meta")


TARGET_HORIZON_COLUMNS = (
    "ano_meta",
    "id_municipio",
    "nome_municipio",
    "sigla_uf",
    "regiao",
    "rede",
    "meta",
    "resultado",
    "gap_meta_pp",
    "status_meta",
    "_gold_processed_at",
)


def target_horizon(targets: DataFrame, results: DataFrame, dim: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """``meta_resultado_municipio``: the latest target row spread over the target years, with results.

    Every result row of a target year (any grade) gives one row; years without a result
    give one ``AGUARDANDO_RESULTADO`` row; a result with a NULL target is ``CRITICO``.
    """
    latest = latest_target_row(targets)
    horizon = unpivot_columns(latest, ["id_municipio", "rede"], L.TARGET_COLUMNS, "ano_meta", "meta")
    r = results.select("ano", "id_municipio", "rede", F.col("taxa_alfabetizacao").alias("resultado"))
    joined = attach_results(horizon, r, [("ano_meta", "ano"), ("id_municipio", "id_municipio"), ("rede", "rede")], ["resultado"])
    joined = joined.withColumns(
        {
            "gap_meta_pp": gap_points("resultado", "meta"),
            "status_meta": status_band("resultado", "meta", L.NEAR_MISS_BAND, L.AWAITING, "actual", L.MET, L.NEAR, L.CRITICAL),
        }
    )
    out = enrich(joined, dim, "id_municipio", ["nome_municipio", "sigla_uf", "regiao"])
    return _stamp(out, processed_at).select(*TARGET_HORIZON_COLUMNS)


CITY_EVOLUTION_COLUMNS = (
    "ano",
    "id_municipio",
    "nome_municipio",
    "sigla_uf",
    "regiao",
    "rede",
    "taxa_alfabetizacao",
    "taxa_ano_anterior",
    "variacao_anual_pp",
    "_gold_processed_at",
)


def city_evolution(results: DataFrame, dim: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """``evolucao_municipio``: previous rate and change per municipality and network.

    Rows are ordered by year (NULL last) then grade; the previous row counts even across a
    missing year or a second grade of the same year.
    """
    r = results.select("ano", "id_municipio", "serie", "rede", "taxa_alfabetizacao")
    changed = period_change(r, ["id_municipio", "rede"], ["ano", "serie"], "taxa_alfabetizacao", "taxa_ano_anterior", "variacao_anual_pp")
    out = enrich(changed, dim, "id_municipio", ["nome_municipio", "sigla_uf", "regiao"])
    return _stamp(out, processed_at).select(*CITY_EVOLUTION_COLUMNS)


STATE_SUMMARY_COLUMNS = (
    "ano",
    "sigla_uf",
    "rede",
    "taxa_alfabetizacao",
    "media_portugues",
    "percentual_participacao",
    "meta_ano",
    "gap_meta_pp",
    "_gold_processed_at",
)


def state_summary(
    results: DataFrame,
    targets: DataFrame,
    processed_at: dt.datetime,
    target_years: tuple[int, ...] = L.STATE_SUMMARY_YEARS,
) -> DataFrame:
    """``resumo_uf``: each state result with participation, the target of ``target_years`` and the gap.

    A join of the state tables, not a roll-up of municipalities; years outside
    ``target_years`` get a NULL target.
    """
    r = results.select("ano", "sigla_uf", "rede", "taxa_alfabetizacao", "media_portugues")
    wanted = {y: L.TARGET_COLUMNS[y] for y in target_years}
    t = targets.select("ano", "sigla_uf", "rede", "percentual_participacao", *wanted.values())
    joined = attach_targets(r, t, ["ano", "sigla_uf", "rede"], ["percentual_participacao", *wanted.values()])
    joined = joined.withColumn("meta_ano", target_for_period("ano", wanted))
    joined = joined.withColumn("gap_meta_pp", gap_points("taxa_alfabetizacao", "meta_ano"))
    return _stamp(joined, processed_at).select(*STATE_SUMMARY_COLUMNS)


# Decimal type for exact sums of scores (13 integer digits, 10 decimals).
EXACT_SUM = "decimal(38,10)"

STREAM_MONITOR_COLUMNS = (
    "ano",
    "id_municipio",
    "nome_municipio",
    "sigla_uf",
    "rede",
    "alunos_recebidos",
    "alunos_presentes",
    "taxa_alfabetizacao_amostra",
    "media_proficiencia",
    "ultimo_evento",
    "_gold_processed_at",
)


def stream_monitor(students: DataFrame, dim: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """``monitoramento_stream``: per year, municipality and network, students received and present,
    the literate share of those present (may exceed 100), their mean score and the last event time.

    Grouping comes before the directory lookup and uses partial aggregation, so a hot
    municipality costs one partial row per task.
    """
    present = F.col("presenca") == F.lit(L.PRESENCE[1])
    metrics = {
        "alunos_recebidos": F.count(F.lit(1)),
        "alunos_presentes": F.count(F.when(present, F.lit(1))),
        "__literate": F.count(F.when(F.col("alfabetizado") == F.lit(L.LITERATE[1]), F.lit(1))),
        # Scores are summed exactly (as decimals) so the mean, and its rounding on a tie,
        # does not depend on the order partial sums arrive in. A score too long for that is no score.
        "__score_sum": F.sum(F.when(present, F.col("proficiencia").try_cast(EXACT_SUM))),
        "__scores": F.count(F.when(present, F.col("proficiencia").try_cast(EXACT_SUM))),
        "ultimo_evento": F.max("event_ts"),
    }
    grouped = conditional_metrics(students, ["ano", "id_municipio", "rede"], metrics)
    grouped = grouped.withColumns(
        {
            "taxa_alfabetizacao_amostra": safe_percent(F.col("__literate"), F.nullif(F.col("alunos_presentes"), F.lit(0))),
            "media_proficiencia": round2(F.try_divide(F.col("__score_sum").cast("double"), F.col("__scores").cast("double"))),
        }
    )
    out = enrich(grouped, dim, "id_municipio", ["nome_municipio", "sigla_uf"])
    return _stamp(out, processed_at).select(*STREAM_MONITOR_COLUMNS)


STATUS_BY_STATE_COLUMNS = (
    "ano",
    "sigla_uf",
    "rede",
    "resultados",
    "com_meta",
    "atingida",
    "atencao",
    "critico",
    "sem_meta",
    "percentual_atingida",
    "gap_medio_pp",
)


def status_by_state(indicator: DataFrame) -> DataFrame:
    """Status bands of the city indicator rolled up per year, state and network.

    Counts of indicator rows in each band, the share of rows with a target that met it
    (2 decimals, NULL without targets) and the mean gap in points, averaged over exact
    cents and rounded half away from zero. Partial aggregation
    keeps the shuffle to one row per group and task.
    """
    status = F.col("status_meta")
    metrics = {
        "resultados": F.count(F.lit(1)),
        "com_meta": F.count(F.when(status != F.lit(L.NO_TARGET), F.lit(1))),
        "atingida": F.count(F.when(status == F.lit(L.MET), F.lit(1))),
        "atencao": F.count(F.when(status == F.lit(L.NEAR), F.lit(1))),
        "critico": F.count(F.when(status == F.lit(L.CRITICAL), F.lit(1))),
        "sem_meta": F.count(F.when(status == F.lit(L.NO_TARGET), F.lit(1))),
        # Gaps carry two decimals: summing whole cents keeps the mean exact.
        "__gap_cents": F.sum(F.round(F.col("gap_meta_pp") * F.lit(100.0), 0).try_cast("long")),
        "__gaps": F.count("gap_meta_pp"),
    }
    grouped = conditional_metrics(indicator, ["ano", "sigla_uf", "rede"], metrics)
    grouped = grouped.withColumns(
        {
            "percentual_atingida": safe_percent(F.col("atingida"), F.nullif(F.col("com_meta"), F.lit(0))),
            "gap_medio_pp": F.round(F.try_divide(F.col("__gap_cents").cast("double"), F.col("__gaps").cast("double")), 0) / F.lit(100.0),
        }
    )
    return grouped.select(*STATUS_BY_STATE_COLUMNS)
