"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the raw tables registered as views under their own names and
restates the job's rules independently of the DataFrame code. Processing-time columns
(``_processed_at``, ``_gold_processed_at``) are left out: they hold the build instant.
"""

from __future__ import annotations

from literalake.plans import literacy as L

_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _num(x: str) -> str:
    t = f"replace(trim(CAST({x} AS VARCHAR), ' '), ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN CAST({t} AS DOUBLE) END)"


def _clean(contract, name: str) -> str:
    rule = contract.rule(name)
    if rule == "int":
        return f"CAST({name} AS INTEGER)"
    if rule == "text":
        return f"trim({name}, ' ')"
    if rule == "upper":
        return f"upper(trim({name}, ' '))"
    if rule == "code":
        return f"lpad(trim({name}, ' '), 7, '0')"
    if rule == "number":
        return _num(name)
    if rule == "level":
        return f"CAST(round({_num(name)}) AS INTEGER)"
    if rule == "flag":
        truthy, yes, no = contract.flags[name]
        words = ", ".join(f"'{w}'" for w in truthy)
        return f"(CASE WHEN lower(trim({name}, ' ')) IN ({words}) THEN '{yes}' ELSE '{no}' END)"
    raise ValueError(rule)


def silver_sql(contract) -> str:
    """Clean, then keep the latest row per cleaned natural key."""
    cleaned = ", ".join(f"{_clean(contract, c)} AS {c}" for c in contract.columns)
    payload = [c for c in contract.columns if c not in contract.key] + ["_source"]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_ingested_at", "_run_id", *payload])
    keys = ", ".join(contract.key)
    cols = ", ".join([*contract.columns, "_ingested_at", "_run_id", "_source"])
    return (
        f"SELECT {cols} FROM (SELECT {cleaned}, _ingested_at, _run_id, _source FROM {contract.name}) "
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"
    )


def _regions_case(col: str) -> str:
    parts = " ".join(
        f"WHEN {col} IN ({', '.join(repr(s) for s in states)}) THEN '{region}'" for region, states in L.REGIONS.items()
    )
    return f"(CASE {parts} END)"


DIMENSION_SQL = (
    "SELECT id_municipio, nome_municipio, sigla_uf, nome_uf, regiao FROM ("
    "SELECT id_municipio, nome_municipio, sigla_uf, nome_uf, "
    f"CASE WHEN regiao IS NULL OR regiao = '' THEN {_regions_case('sigla_uf')} ELSE regiao END AS regiao FROM ("
    "SELECT lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio, trim(nome_municipio, ' ') AS nome_municipio, "
    "upper(trim(sigla_uf, ' ')) AS sigla_uf, trim(nome_uf, ' ') AS nome_uf, trim(regiao, ' ') AS regiao "
    "FROM municipios_referencia)) "
    "QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY nome_municipio ASC NULLS LAST, sigla_uf ASC NULLS LAST, "
    "nome_uf ASC NULLS LAST, regiao ASC NULLS LAST) = 1"
)

CLOUD_DIMENSION_SQL = (
    "SELECT DISTINCT lpad(trim(id_municipio, ' '), 7, '0') AS id_municipio, trim(nome_municipio, ' ') AS nome_municipio, "
    f"upper(trim(sigla_uf, ' ')) AS sigla_uf, {_regions_case('sigla_uf')} AS regiao FROM municipios_referencia"
)


def _round2(x: str) -> str:
    return f"(round(({x}) * 100) / 100 + 0.0)"


def _target_case(year_col: str, prefix: str = "t.", years=L.TARGET_YEARS) -> str:
    whens = " ".join(f"WHEN {year_col} = {y} THEN {prefix}meta_alfabetizacao_{y}" for y in years)
    return f"(CASE {whens} END)"


_R = silver_sql(L.MUNICIPIO)
_T = silver_sql(L.META_MUNICIPIO)
_UF = silver_sql(L.UF)
_TUF = silver_sql(L.META_UF)

CITY_INDICATOR_SQL = (
    f"WITH r AS ({_R}), t AS ({_T}), d AS ({DIMENSION_SQL}), j AS ("
    "SELECT r.ano, r.id_municipio, d.nome_municipio, d.sigla_uf, d.nome_uf, d.regiao, r.serie, r.rede, "
    f"r.taxa_alfabetizacao, r.media_portugues, {_target_case('r.ano')} AS meta_ano, t.nivel_alfabetizacao, t.percentual_participacao "
    "FROM r LEFT JOIN t ON r.ano = t.ano AND r.id_municipio = t.id_municipio AND r.rede = t.rede "
    "LEFT JOIN d ON r.id_municipio = d.id_municipio) "
    f"SELECT *, {_round2('taxa_alfabetizacao - meta_ano')} AS gap_meta_pp, "
    "CASE WHEN meta_ano IS NULL THEN 'SEM_META' WHEN taxa_alfabetizacao >= meta_ano THEN 'ATINGIDA' "
    "WHEN taxa_alfabetizacao >= meta_ano - 3 THEN 'ATENCAO' ELSE 'CRITICO' END AS status_meta FROM j"
)

_LATEST_TARGET = (
    f"SELECT ano, id_municipio, rede, taxa_alfabetizacao, {', '.join(L.TARGET_COLUMNS.values())}, nivel_alfabetizacao, "
    f"percentual_participacao FROM ({_T}) QUALIFY row_number() OVER (PARTITION BY id_municipio, rede ORDER BY ano DESC NULLS LAST) = 1"
)

_UNPIVOT = " UNION ALL ".join(
    f"SELECT ano, id_municipio, rede, {y} AS ano_meta, meta_alfabetizacao_{y} AS meta FROM ({_T})" for y in L.TARGET_YEARS
)

TARGET_HORIZON_SQL = (
    f"WITH lt AS ({_LATEST_TARGET}), r AS ({_R}), d AS ({DIMENSION_SQL}), h AS ("
    + " UNION ALL ".join(f"SELECT id_municipio, rede, {y} AS ano_meta, meta_alfabetizacao_{y} AS meta FROM lt" for y in L.TARGET_YEARS)
    + "), j AS (SELECT h.ano_meta, h.id_municipio, d.nome_municipio, d.sigla_uf, d.regiao, h.rede, h.meta, "
    "r.taxa_alfabetizacao AS resultado FROM h LEFT JOIN r ON r.ano = h.ano_meta AND r.id_municipio = h.id_municipio AND r.rede = h.rede "
    "LEFT JOIN d ON h.id_municipio = d.id_municipio) "
    f"SELECT *, {_round2('resultado - meta')} AS gap_meta_pp, CASE WHEN resultado IS NULL THEN 'AGUARDANDO_RESULTADO' "
    "WHEN resultado >= meta THEN 'ATINGIDA' WHEN resultado >= meta - 3 THEN 'ATENCAO' ELSE 'CRITICO' END AS status_meta FROM j"
)

CITY_EVOLUTION_SQL = (
    f"WITH r AS ({_R}), d AS ({DIMENSION_SQL}), w AS (SELECT ano, id_municipio, rede, taxa_alfabetizacao, "
    "lag(taxa_alfabetizacao) OVER (PARTITION BY id_municipio, rede ORDER BY ano ASC NULLS LAST, serie ASC NULLS LAST) AS taxa_ano_anterior FROM r) "
    "SELECT w.ano, w.id_municipio, d.nome_municipio, d.sigla_uf, d.regiao, w.rede, w.taxa_alfabetizacao, w.taxa_ano_anterior, "
    f"{_round2('w.taxa_alfabetizacao - w.taxa_ano_anterior')} AS variacao_anual_pp FROM w LEFT JOIN d ON w.id_municipio = d.id_municipio"
)

STATE_SUMMARY_SQL = (
    f"WITH r AS ({_UF}), t AS ({_TUF}), j AS (SELECT r.ano, r.sigla_uf, r.rede, r.taxa_alfabetizacao, r.media_portugues, "
    f"t.percentual_participacao, {_target_case('r.ano', years=(2024,))} AS meta_ano FROM r LEFT JOIN t "
    "ON r.ano = t.ano AND r.sigla_uf = t.sigla_uf AND r.rede = t.rede) "
    f"SELECT *, {_round2('taxa_alfabetizacao - meta_ano')} AS gap_meta_pp FROM j"
)

RATE_MISMATCHES_SQL = (
    f"WITH r AS ({_R}), t AS ({_T}) SELECT r.ano, r.id_municipio, r.serie, r.rede, r.taxa_alfabetizacao AS taxa_resultado, "
    "t.taxa_alfabetizacao AS taxa_meta, r.taxa_alfabetizacao - t.taxa_alfabetizacao AS diferenca "
    "FROM r JOIN t ON r.ano = t.ano AND r.id_municipio = t.id_municipio AND r.rede = t.rede "
    "WHERE abs(r.taxa_alfabetizacao - t.taxa_alfabetizacao) > 0.01"
)


def _check(name: str, layer: str, table: str, severity: str, observed: str, passed: str, expectation: str) -> str:
    return (
        f"SELECT '{name}' AS name, '{layer}' AS layer, '{table}' AS \"table\", '{severity}' AS severity, "
        f"{passed} AS passed, observed, '{expectation}' AS expectation FROM (SELECT CAST(({observed}) AS BIGINT) AS observed)"
    )


CHECK_CROSS_TABLE_RATE_SQL = _check(
    "cross_table_rate", "silver", "municipio", "critical", f"SELECT count(*) FROM ({RATE_MISMATCHES_SQL})", "observed = 0", "taxas agregadas coincidem"
)

_SILVER_BY_TABLE = {c.name: silver_sql(c) for c in (L.UF, L.META_BRASIL, L.META_UF, L.META_MUNICIPIO, L.MUNICIPIO)}

CHECK_RATE_RANGE_SQL = " UNION ALL ".join(
    _check("taxa_range", "silver", t, "critical",
           f"SELECT count(*) FILTER (WHERE taxa_alfabetizacao IS NOT NULL AND NOT (taxa_alfabetizacao BETWEEN 0 AND 100)) FROM ({_SILVER_BY_TABLE[t]})",
           "observed = 0", "0 <= taxa <= 100")
    for t in ("uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "municipio")
)

_LEVEL_SUM = " + ".join(f"coalesce({c}, 0)" for c in L.LEVEL_COLUMNS)
CHECK_LEVEL_DISTRIBUTION_SQL = " UNION ALL ".join(
    _check("level_distribution_sum", "silver", t, "warning",
           f"SELECT count(*) FILTER (WHERE abs({_LEVEL_SUM} - 100) > 0.5) FROM ({_SILVER_BY_TABLE[t]})",
           "observed = 0", "soma = 100 +/- 0.5")
    for t in ("uf", "municipio")
)

CHECK_PARTICIPATION_RANGE_SQL = " UNION ALL ".join(
    _check("participacao_range", "silver", t, "critical",
           f"SELECT count(*) FILTER (WHERE percentual_participacao IS NOT NULL AND NOT (percentual_participacao BETWEEN 0 AND 100)) FROM ({_SILVER_BY_TABLE[t]})",
           "observed = 0", "0 <= percentual <= 100")
    for t in ("meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio")
)

CHECK_GOLD_GRAIN_SQL = _check(
    "gold_grain", "gold", "indicador_municipio", "critical",
    f"SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ({CITY_INDICATOR_SQL}) GROUP BY ano, id_municipio, serie, rede HAVING count(*) > 1)",
    "observed = 0", "= 0 duplicatas",
)

CHECK_ENRICHMENT_SQL = _check(
    "enrichment_complete", "gold", "indicador_municipio", "critical",
    f"SELECT count(*) FILTER (WHERE nome_municipio IS NULL OR sigla_uf IS NULL) FROM ({CITY_INDICATOR_SQL})",
    "observed = 0", "= 0 sem diretorio municipal",
)

LAYER_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{c.name}' AS table_name, _run_id, min(_ingested_at) AS _ingested_at, min(_source) AS _source, count(*) AS rows "
    f"FROM {c.name} GROUP BY _run_id"
    for c in L.BATCH_CONTRACTS
)

FLAG_SPELLING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{flag}' AS flag, {flag} AS raw, {_clean(L.ALUNOS, flag)} AS label, count(*) AS rows FROM alunos GROUP BY {flag}"
    for flag in ("presenca", "preenchimento_caderno", "alfabetizado")
)


def _unparsable(contract) -> str:
    parts = []
    for c in [n for n, r in contract.fields if r == "number"]:
        t = f"replace(trim(CAST({c} AS VARCHAR), ' '), ',', '.')"
        parts.append(
            f"SELECT '{contract.name}' AS table_name, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({t}, {_PLAIN})) AS unparsable, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND contains({c}, ',') AND regexp_full_match({t}, {_PLAIN})) AS comma_decimals "
            f"FROM {contract.name}"
        )
    return " UNION ALL ".join(parts)


UNPARSABLE_NUMBERS_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(_unparsable(c) for c in L.BATCH_CONTRACTS) + ") WHERE unparsable > 0"
)

_ALUNOS_COLS = ", ".join(L.ALUNOS.columns)
CAP_STUDENT_ROWS_SQL = (
    f"SELECT {_ALUNOS_COLS}, _ingested_at, _run_id, _source FROM alunos ORDER BY ano ASC NULLS FIRST, id_aluno ASC NULLS FIRST, "
    "_ingested_at ASC NULLS FIRST, _run_id ASC NULLS FIRST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in L.ALUNOS.columns if c not in ("ano", "id_aluno"))
    + ", _source ASC NULLS FIRST LIMIT 1000"
)

EXTRACT_YEAR_RANGE_SQL = f"SELECT {_ALUNOS_COLS} FROM alunos WHERE ano BETWEEN 2023 AND 2024"

_MET_SHARE = (
    "100.0 * count(*) FILTER (WHERE status_meta = 'ATINGIDA') / nullif(count(*) FILTER (WHERE status_meta <> 'SEM_META'), 0)"
)
STATUS_BY_STATE_SQL = (
    "SELECT ano, sigla_uf, rede, count(*) AS resultados, count(*) FILTER (WHERE status_meta <> 'SEM_META') AS com_meta, "
    "count(*) FILTER (WHERE status_meta = 'ATINGIDA') AS atingida, count(*) FILTER (WHERE status_meta = 'ATENCAO') AS atencao, "
    "count(*) FILTER (WHERE status_meta = 'CRITICO') AS critico, count(*) FILTER (WHERE status_meta = 'SEM_META') AS sem_meta, "
    f"{_round2(_MET_SHARE)} AS percentual_atingida, "
    "(round(CAST(sum(CAST(round(gap_meta_pp * 100) AS BIGINT)) AS DOUBLE) / count(gap_meta_pp)) / 100 + 0.0) AS gap_medio_pp "
    f"FROM ({CITY_INDICATOR_SQL}) GROUP BY ano, sigla_uf, rede"
)

ORACLE_SQL: dict[str, str] = {
    "status_by_state": STATUS_BY_STATE_SQL,
    "silver_state_results": _SILVER_BY_TABLE["uf"],
    "silver_national_targets": _SILVER_BY_TABLE["meta_alfabetizacao_brasil"],
    "silver_state_targets": _SILVER_BY_TABLE["meta_alfabetizacao_uf"],
    "silver_city_targets": _SILVER_BY_TABLE["meta_alfabetizacao_municipio"],
    "silver_city_results": _SILVER_BY_TABLE["municipio"],
    "silver_city_dimension": DIMENSION_SQL,
    "cloud_city_dimension": CLOUD_DIMENSION_SQL,
    "city_indicator": CITY_INDICATOR_SQL,
    "target_horizon": TARGET_HORIZON_SQL,
    "city_evolution": CITY_EVOLUTION_SQL,
    "state_summary": STATE_SUMMARY_SQL,
    "latest_target_row": _LATEST_TARGET,
    "unpivot_targets": _UNPIVOT,
    "rate_mismatches": RATE_MISMATCHES_SQL,
    "check_cross_table_rate": CHECK_CROSS_TABLE_RATE_SQL,
    "check_rate_range": CHECK_RATE_RANGE_SQL,
    "check_level_distribution": CHECK_LEVEL_DISTRIBUTION_SQL,
    "check_participation_range": CHECK_PARTICIPATION_RANGE_SQL,
    "check_gold_grain": CHECK_GOLD_GRAIN_SQL,
    "check_enrichment": CHECK_ENRICHMENT_SQL,
    "layer_metrics": LAYER_METRICS_SQL,
    "flag_spelling_profile": FLAG_SPELLING_PROFILE_SQL,
    "unparsable_numbers": UNPARSABLE_NUMBERS_SQL,
    "cap_student_rows": CAP_STUDENT_ROWS_SQL,
    "extract_year_range": EXTRACT_YEAR_RANGE_SQL,
}
