"""Contracts and constants of the literacy-results preset.

Results (rates per year, place, grade and network) are long; targets are wide, one
column per target year. Column names and labels are kept as the sources deliver them.
"""

from __future__ import annotations

from literalake.sources.contracts import TableContract

# Target years and the wide column holding each year's target.
TARGET_YEARS = tuple(range(2024, 2031))
TARGET_COLUMNS = {year: f"meta_alfabetizacao_{year}" for year in TARGET_YEARS}
# Proficiency levels 0..8 and their share columns.
LEVEL_COLUMNS = tuple(f"proporcao_aluno_nivel_{i}" for i in range(9))
# Score at or above which a student counts as literate.
LITERACY_CUTOFF = 743.0
# A result within this many points below its target is a near miss.
NEAR_MISS_BAND = 3.0
# Width of municipality codes.
CODE_WIDTH = 7
# Tolerance of the level-share sum and of the cross-table rate comparison.
LEVEL_SUM_TOLERANCE = 0.5
RATE_TOLERANCE = 0.01
# Years whose target the state summary reports.
STATE_SUMMARY_YEARS = (2024,)

# Status labels.
MET, NEAR, CRITICAL = "ATINGIDA", "ATENCAO", "CRITICO"
NO_TARGET, AWAITING = "SEM_META", "AGUARDANDO_RESULTADO"

# Flag vocabularies: spellings read as yes after trim and lower-case, then the two labels.
PRESENCE = (("presente", "sim", "1", "true"), "Presente", "Ausente")
BOOKLET = (("preenchido", "sim", "1", "true"), "Preenchido", "Nao preenchido")
LITERATE = (("sim", "s", "1", "true"), "Sim", "Nao")

# State codes of each of the five regions.
REGIONS = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}

_RESULT_MEASURES = (("taxa_alfabetizacao", "number"), ("media_portugues", "number")) + tuple(
    (c, "number") for c in LEVEL_COLUMNS
)
_TARGETS = tuple((c, "number") for c in TARGET_COLUMNS.values())

UF = TableContract(
    "uf",
    (("ano", "int"), ("sigla_uf", "upper"), ("serie", "text"), ("rede", "text")) + _RESULT_MEASURES,
    ("ano", "sigla_uf", "serie", "rede"),
    "State results per year, grade and network.",
)
MUNICIPIO = TableContract(
    "municipio",
    (("ano", "int"), ("id_municipio", "code"), ("serie", "text"), ("rede", "text")) + _RESULT_MEASURES,
    ("ano", "id_municipio", "serie", "rede"),
    "Municipal results per year, grade and network.",
)
META_BRASIL = TableContract(
    "meta_alfabetizacao_brasil",
    (("ano", "int"), ("rede", "text"), ("taxa_alfabetizacao", "number")) + _TARGETS + (("percentual_participacao", "number"),),
    ("ano", "rede"),
    "National rates, yearly targets and participation.",
)
META_UF = TableContract(
    "meta_alfabetizacao_uf",
    (("ano", "int"), ("sigla_uf", "upper"), ("rede", "text"), ("taxa_alfabetizacao", "number"))
    + _TARGETS
    + (("percentual_participacao", "number"),),
    ("ano", "sigla_uf", "rede"),
    "State rates, yearly targets and participation.",
)
META_MUNICIPIO = TableContract(
    "meta_alfabetizacao_municipio",
    (("ano", "int"), ("id_municipio", "code"), ("rede", "text"), ("taxa_alfabetizacao", "number"))
    + _TARGETS
    + (("nivel_alfabetizacao", "level"), ("percentual_participacao", "number")),
    ("ano", "id_municipio", "rede"),
    "Municipal rates, yearly targets, literacy level and participation.",
)
ALUNOS = TableContract(
    "alunos",
    (
        ("ano", "int"),
        ("id_municipio", "code"),
        ("id_escola", "text"),
        ("id_aluno", "text"),
        ("caderno", "text"),
        ("serie", "text"),
        ("rede", "text"),
        ("presenca", "flag"),
        ("preenchimento_caderno", "flag"),
        ("alfabetizado", "flag"),
        ("proficiencia", "number"),
        ("peso_aluno", "number"),
    ),
    ("ano", "id_aluno"),
    "Student answer sheets.",
    flags={"presenca": PRESENCE, "preenchimento_caderno": BOOKLET, "alfabetizado": LITERATE},
)
DIRECTORY = TableContract(
    "municipios_referencia",
    (
        ("id_municipio", "code"),
        ("nome_municipio", "text"),
        ("sigla_uf", "upper"),
        ("nome_uf", "text"),
        ("regiao", "text"),
    ),
    ("id_municipio",),
    "Municipality directory: name, state and region.",
)

# The six batch tables landed in Bronze, in landing order.
BATCH_CONTRACTS = (UF, META_BRASIL, META_UF, META_MUNICIPIO, MUNICIPIO, ALUNOS)
CONTRACTS = {c.name: c for c in (*BATCH_CONTRACTS, DIRECTORY)}

# Silver table names, keyed by source table.
SILVER_TABLES = {
    "uf": "uf",
    "meta_alfabetizacao_brasil": "meta_alfabetizacao_brasil",
    "meta_alfabetizacao_uf": "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio": "meta_alfabetizacao_municipio",
    "municipio": "municipio",
    "alunos": "alunos",
    "dim_municipio": "dim_municipio",
}
GOLD_TABLES = (
    "indicador_municipio",
    "meta_resultado_municipio",
    "evolucao_municipio",
    "resumo_uf",
    "monitoramento_stream",
)
