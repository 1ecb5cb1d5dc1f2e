"""Ready-to-run jobs over a folder of source tables, one function per product.

Every function takes ``(spark, folder)``: ``folder`` holds the raw tables as
``<name>.parquet`` (Bronze history of the six batch tables, the event-line table
``alunos_eventos`` and the directory ``municipios_referencia``). Each returns a DataFrame;
jobs whose product is a written table write it into a fresh folder of this run under
the session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from literalake.operators.ordering import cap_rows
from literalake.plans import comparisons as C
from literalake.plans import failures
from literalake.plans import gold as G
from literalake.plans import jobs as J
from literalake.plans import literacy as L
from literalake.plans.medallion import record_cycle_checks
from literalake.plans import quality as Q
from literalake.plans import silver as S
from literalake.plans import students
from literalake.plans import profiles as P
from literalake.streaming import monitors as M
from literalake.session import RunFolder
from literalake.sources.lake import (
    expire_partitions,
    export_parquet,
    export_sorted_csv,
    extract_range,
    file_skipping,
    read_csv_export,
    read_layer,
    save_header_csv,
    write_clustered,
    write_dimension,
    write_partitioned,
)
from literalake.streaming import events as E


def _sources(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return J.load_sources(spark, folder, names)


def _materialise(spark: SparkSession, df: DataFrame, run: RunFolder, name: str, by=("ano",)) -> DataFrame:
    """Write ``df`` partitioned by ``by`` inside this run's folder and read it back."""
    path = run.path(name)
    write_partitioned(df, path, by)
    return read_layer(spark, path, df.schema)


def _silver(spark: SparkSession, folder: str, name: str, clock: str = "arrival") -> DataFrame:
    return _silver_set(spark, folder, name, clock=clock)[name]


# -- Silver -----------------------------------------------------------------------------

def _silver_job(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run = RunFolder.create(spark, f"silver-{name}")
    df = _silver(spark, folder, name)
    if name == "dim_municipio":
        path = run.path(name)
        write_dimension(df, path)
        return read_layer(spark, path, df.schema)
    return _materialise(spark, df, run, name)


def silver_state_results(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``uf``, written partitioned by year and read back."""
    return _silver_job(spark, folder, "uf")


def silver_national_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``meta_alfabetizacao_brasil``, written partitioned by year and read back."""
    return _silver_job(spark, folder, "meta_alfabetizacao_brasil")


def silver_state_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``meta_alfabetizacao_uf``, written partitioned by year and read back."""
    return _silver_job(spark, folder, "meta_alfabetizacao_uf")


def silver_city_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``meta_alfabetizacao_municipio``, written partitioned by year and read back."""
    return _silver_job(spark, folder, "meta_alfabetizacao_municipio")


def silver_city_results(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``municipio``, written partitioned by year and read back."""
    return _silver_job(spark, folder, "municipio")


def silver_students(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``alunos`` (snapshots plus accepted stream events, arrival clock), written by year and read back."""
    return _silver_job(spark, folder, "alunos")


def silver_students_event_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``alunos`` with stream rows competing by event time."""
    return _silver(spark, folder, "alunos", clock="event")


def silver_city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ``dim_municipio``, written as one unpartitioned file and read back."""
    return _silver_job(spark, folder, "dim_municipio")


def cloud_city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The daily cycle's directory: distinct cleaned rows, region from the raw state code."""
    return S.cloud_city_dimension(_sources(spark, folder, "municipios_referencia")["municipios_referencia"])


def unify_student_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and accepted stream student rows stacked before deduplication."""
    src = _sources(spark, folder, "alunos", "alunos_eventos")
    return S.unify_student_sources(src["alunos"], E.accepted_events(src["alunos_eventos"]))


# -- Gold -------------------------------------------------------------------------------

# Raw tables each Silver table is built from.
SILVER_INPUTS = {
    "uf": ("uf",),
    "meta_alfabetizacao_brasil": ("meta_alfabetizacao_brasil",),
    "meta_alfabetizacao_uf": ("meta_alfabetizacao_uf",),
    "meta_alfabetizacao_municipio": ("meta_alfabetizacao_municipio",),
    "municipio": ("municipio",),
    "alunos": ("alunos", "alunos_eventos"),
    "dim_municipio": ("municipios_referencia",),
}


def _silver_set(spark: SparkSession, folder: str, *names: str, clock: str = "arrival") -> dict[str, DataFrame]:
    """Lazy Silver tables ``names``, built from the raw tables they need."""
    now = J.utc_now()
    needed = dict.fromkeys(t for n in names for t in SILVER_INPUTS[n])
    src = _sources(spark, folder, *needed)
    out = {}
    for n in names:
        if n == "alunos":
            out[n] = S.silver_students(src["alunos"], E.accepted_events(src["alunos_eventos"]), now, clock)
        elif n == "dim_municipio":
            out[n] = S.silver_city_dimension(src["municipios_referencia"], now)
        else:
            out[n] = S.silver_table(src[n], L.CONTRACTS[n], now)
    return out


# Gold products are partitioned by year; the target horizon by target year.
G_PARTITION = {"target_horizon": ("ano_meta",)}


def _gold_job(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    run = RunFolder.create(spark, f"gold-{name}")
    return _materialise(spark, df, run, name, G_PARTITION.get(name, ("ano",)))


def city_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Gold ``indicador_municipio``: each municipal result against its year's target, gap and status."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "dim_municipio")
    df = G.city_indicator(s["municipio"], s["meta_alfabetizacao_municipio"], s["dim_municipio"], J.utc_now())
    return _gold_job(spark, "city_indicator", df)


def target_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Gold ``meta_resultado_municipio``: latest targets spread over 2024-2030 with results."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "dim_municipio")
    df = G.target_horizon(s["meta_alfabetizacao_municipio"], s["municipio"], s["dim_municipio"], J.utc_now())
    return _gold_job(spark, "target_horizon", df)


def city_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Gold ``evolucao_municipio``: previous rate and change per municipality and network."""
    s = _silver_set(spark, folder, "municipio", "dim_municipio")
    df = G.city_evolution(s["municipio"], s["dim_municipio"], J.utc_now())
    return _gold_job(spark, "city_evolution", df)


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Gold ``resumo_uf``: state results with participation, the 2024 target and the gap."""
    s = _silver_set(spark, folder, "uf", "meta_alfabetizacao_uf")
    df = G.state_summary(s["uf"], s["meta_alfabetizacao_uf"], J.utc_now())
    return _gold_job(spark, "state_summary", df)


def stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Gold ``monitoramento_stream``: received, present, sample rate, mean score and last event."""
    s = _silver_set(spark, folder, "alunos", "dim_municipio")
    df = G.stream_monitor(s["alunos"], s["dim_municipio"], J.utc_now())
    return _gold_job(spark, "stream_monitor", df)


def status_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """City-indicator status bands per year, state and network, with the met share and mean gap."""
    return G.status_by_state(_indicator(spark, folder))


def compare_snapshot_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch table and run: keys added, removed, changed and unchanged since the run before."""
    return C.compare_snapshot_runs(_sources(spark, folder, *[c.name for c in L.BATCH_CONTRACTS]))


def indicator_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """City indicator rows that the newest snapshot run changed or added, with their values before and after."""
    src = _sources(spark, folder, "municipio", "meta_alfabetizacao_municipio")
    dim = _silver(spark, folder, "dim_municipio")
    return C.indicator_revisions(src["municipio"], src["meta_alfabetizacao_municipio"], dim, J.utc_now())


def weighted_student_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal literacy rates estimated from weighted student records, beside the published ones."""
    s = _silver_set(spark, folder, "alunos", "municipio")
    return C.weighted_student_rates(s["alunos"], s["municipio"])


def pace_to_2030(spark: SparkSession, folder: str) -> DataFrame:
    """Which municipalities reach their 2030 target if they keep their yearly pace."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "dim_municipio")
    return C.pace_to_goal(s["municipio"], s["meta_alfabetizacao_municipio"], s["dim_municipio"])


def exposed_student_results(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the published stream monitor that give away a single student's result or score."""
    return students.exposed_student_results(_silver(spark, folder, "alunos"))


def support_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """In how few schools half of each municipality's non-literate students are."""
    s = _silver_set(spark, folder, "alunos", "dim_municipio")
    return students.support_concentration(s["alunos"], s["dim_municipio"])


def latest_target_row(spark: SparkSession, folder: str) -> DataFrame:
    """Current target row per municipality and network (newest year, no back-filling)."""
    return G.latest_target_row(_silver_set(spark, folder, "meta_alfabetizacao_municipio")["meta_alfabetizacao_municipio"])


def unpivot_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Wide yearly targets as one row per target year, NULL targets kept."""
    return G.unpivot_targets(_silver_set(spark, folder, "meta_alfabetizacao_municipio")["meta_alfabetizacao_municipio"])


def indicator_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The city indicator as one sorted header CSV, read back typed."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "dim_municipio")
    df = G.city_indicator(s["municipio"], s["meta_alfabetizacao_municipio"], s["dim_municipio"], J.utc_now())
    run = RunFolder.create(spark, "indicator-csv")
    export_sorted_csv(df, run.path("indicador_municipio_csv"), J.INDICATOR_ORDER)
    return read_csv_export(spark, run.path("indicador_municipio_csv"), df.schema)


def indicator_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """The city indicator without its processing time, as a Snappy Parquet export read back."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "dim_municipio")
    df = G.city_indicator(s["municipio"], s["meta_alfabetizacao_municipio"], s["dim_municipio"], J.utc_now())
    run = RunFolder.create(spark, "indicator-parquet")
    export_parquet(df, run.path("export"), drop=["_gold_processed_at"])
    return spark.read.parquet(run.path("export"))


# -- quality ----------------------------------------------------------------------------

_FACTS = ("uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "municipio", "alunos")


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Rule row_count over the six Silver fact tables."""
    return Q.check_not_empty(_silver_set(spark, folder, *_FACTS))


def check_key_present(spark: SparkSession, folder: str) -> DataFrame:
    """Rule not_null_key over the six Silver fact tables."""
    return Q.check_key_present(_silver_set(spark, folder, *_FACTS))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rule unique_key over the six Silver fact tables."""
    return Q.check_unique_key(_silver_set(spark, folder, *_FACTS))


def check_rate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rule taxa_range over the five rate tables."""
    return Q.check_rate_range(_silver_set(spark, folder, *Q.RATE_TABLES))


def check_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rule level_distribution_sum (warning) over state and municipal results."""
    return Q.check_level_distribution(_silver_set(spark, folder, *Q.LEVEL_TABLES))


def check_participation_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rule participacao_range over the three target tables."""
    return Q.check_participation_range(_silver_set(spark, folder, *Q.PARTICIPATION_TABLES))


def check_municipality_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Rule municipality_fk: fact rows whose code the directory lacks."""
    s = _silver_set(spark, folder, *Q.FK_TABLES, "dim_municipio")
    return Q.check_municipality_fk(s, s["dim_municipio"])


def check_literacy_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Rule literacy_cutoff_consistency over Silver students."""
    return Q.check_literacy_cutoff(_silver_set(spark, folder, "alunos")["alunos"])


def check_cross_table_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rule cross_table_rate between municipal results and targets."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio")
    return Q.check_cross_table_rate(s["municipio"], s["meta_alfabetizacao_municipio"])


def trace_quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every row behind a failed check, with the rule it breaks and the run and source it came from."""
    return failures.trace_quality_failures(_silver_set(spark, folder, *_FACTS, "dim_municipio"))


def _indicator(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "dim_municipio")
    return G.city_indicator(s["municipio"], s["meta_alfabetizacao_municipio"], s["dim_municipio"], J.utc_now())


def check_gold_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Rule gold_grain: the city indicator is unique on year, municipality, grade and network."""
    return Q.check_gold_grain(_indicator(spark, folder))


def check_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Rule enrichment_complete: indicator rows carry a name and a state."""
    return Q.check_enrichment(_indicator(spark, folder))


def rate_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal results whose rate disagrees with the targets table by more than 0.01."""
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio")
    return Q.rate_mismatches(s["municipio"], s["meta_alfabetizacao_municipio"])


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality codes used by Silver facts that the directory lacks, with row counts."""
    s = _silver_set(spark, folder, *Q.FK_TABLES, "dim_municipio")
    return Q.orphan_codes(s, s["dim_municipio"])


def _built_layers(spark: SparkSession, folder: str, run: RunFolder):
    sources = J.load_sources(spark, folder)
    now = J.utc_now()
    silver, silver_counts = J.write_silver(spark, J.silver_frames(sources, now), run.root)
    gold, gold_counts = J.write_gold(spark, J.gold_frames(silver, now), run.root)
    return silver, gold, silver_counts, gold_counts


def _checked_layers(spark: SparkSession, folder: str, run: RunFolder):
    """Written Silver tables and the written city indicator: everything the 35 checks read."""
    sources = J.load_sources(spark, folder)
    now = J.utc_now()
    silver, _ = J.write_silver(spark, J.silver_frames(sources, now), run.root)
    indicator = G.city_indicator(silver["municipio"], silver["meta_alfabetizacao_municipio"], silver["dim_municipio"], now)
    return silver, _materialise(spark, indicator, run, "indicador_municipio")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 35 check rows over freshly built Silver tables and city indicator."""
    run = RunFolder.create(spark, "quality-report")
    silver, indicator = _checked_layers(spark, folder, run)
    report, _ = J.run_quality(silver, indicator)
    return report


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, pass percentage and verdict of the 35 checks."""
    return Q.quality_score(quality_report(spark, folder))


def quality_gate(spark: SparkSession, folder: str, evidence: str | None = None) -> DataFrame:
    """Save the evidence of the 35 checks, then let publication proceed or raise if a critical one failed."""
    evidence = evidence or RunFolder.create(spark, "quality-gate").path("evidence")
    return Q.gate_publication(quality_report(spark, folder), evidence, "quality-gate", J.utc_now())


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers, score them with the 35 checks, save the evidence, return the summary."""
    run = RunFolder.create(spark, "quality-run")
    silver, gold, _, _ = _built_layers(spark, folder, run)
    report, _ = J.run_quality(silver, gold["indicador_municipio"])
    evidence = Q.record_quality(report, run.path("evidence"), "quality-run", J.utc_now())
    return Q.quality_score(evidence)


def record_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Save the 35 check rows and the summary as run evidence; return the run's evidence read back."""
    run = RunFolder.create(spark, "record-quality")
    silver, gold, _, _ = _built_layers(spark, folder, run)
    report, _ = J.run_quality(silver, gold["indicador_municipio"])
    return Q.record_quality(report, run.path("evidence"), "quality-evidence", J.utc_now())


def cloud_quality_checks(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """The daily cycle's seven checks, recorded for today in place of the day's earlier rows; raises if a critical one failed."""
    results = results or RunFolder.create(spark, "cycle-checks").path("results")
    day = J.utc_now().astimezone(dt.timezone.utc).date()
    s = _silver_set(spark, folder, "municipio", "meta_alfabetizacao_municipio", "alunos", "dim_municipio")
    ind = G.city_indicator(s["municipio"], s["meta_alfabetizacao_municipio"], s["dim_municipio"], J.utc_now())
    return record_cycle_checks(Q.cloud_quality_checks(s["municipio"], s["alunos"], s["dim_municipio"], ind, day), results, day)


# -- layers -----------------------------------------------------------------------------

def build_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the seven Silver tables; one (table_name, rows) row per table."""
    run = RunFolder.create(spark, "silver-layer")
    sources = J.load_sources(spark, folder)
    _, counts = J.write_silver(spark, J.silver_frames(sources, J.utc_now()), run.root)
    return counts


def build_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Silver, then the five Gold products and the indicator CSV; one row per product."""
    run = RunFolder.create(spark, "gold-layer")
    _, _, _, gold_counts = _built_layers(spark, folder, run)
    return gold_counts


# -- lake I/O ---------------------------------------------------------------------------

def extract_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Student contract columns for 2023-2024, all rows, saved as a header CSV and returned."""
    alunos = _sources(spark, folder, "alunos")["alunos"]
    out = extract_range(alunos, L.ALUNOS.columns, 2023, 2024, 0)
    run = RunFolder.create(spark, "extract")
    save_header_csv(out, run.path("alunos_csv"))
    return out


def cap_student_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1,000 student rows in key order, a repeatable trial slice."""
    alunos = _sources(spark, folder, "alunos")["alunos"]
    order = ["ano", "id_aluno", "_ingested_at", "_run_id"] + [c for c in alunos.columns if c not in ("ano", "id_aluno", "_ingested_at", "_run_id")]
    return cap_rows(alunos.select(*L.ALUNOS.columns, "_ingested_at", "_run_id", "_source"), 1000, order, nulls_first=True)


def write_clustered_students(spark: SparkSession, folder: str) -> DataFrame:
    """Silver students written one folder per year, clustered by municipality and network; read back."""
    df = _silver(spark, folder, "alunos")
    run = RunFolder.create(spark, "clustered-students")
    write_clustered(df, run.path("alunos"), ["ano"], ["id_municipio", "rede"], spread_by=["id_aluno"])
    return read_layer(spark, run.path("alunos"), df.schema)


def file_skipping_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files that a query for one municipality reads in the clustered student table, per year."""
    run = RunFolder.create(spark, "file-skipping")
    write_clustered(_silver(spark, folder, "alunos"), run.path("alunos"), ["ano"], ["id_municipio", "rede"], spread_by=["id_aluno"])
    return file_skipping(spark, run.path("alunos"), "ano", "id_municipio")


def layer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per Bronze table and run, with the run's instant and source."""
    names = [c.name for c in L.BATCH_CONTRACTS]
    src = _sources(spark, folder, *names)
    frames = [
        src[n].groupBy("_run_id").agg(F.min("_ingested_at").alias("_ingested_at"), F.min("_source").alias("_source"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("table_name"), "_run_id", "_ingested_at", "_source", "rows")
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flag_spelling_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of the three student flags with counts and the label each receives."""
    return P.flag_spelling_profile(_sources(spark, folder, "alunos")["alunos"])


def unparsable_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric text that cleaning turns into NULL, and comma decimals that parse, per table and column."""
    names = [c.name for c in L.BATCH_CONTRACTS]
    return P.unparsable_numbers(_sources(spark, folder, *names))


# -- stream -----------------------------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _sources(spark, folder, "alunos_eventos")["alunos_eventos"]


def quarantine_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank event line judged: typed fields when valid, a rejection reason otherwise."""
    return E.quarantine(_lines(spark, folder)).select(*E.QUARANTINE_COLUMNS)


def land_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-mode landing: inbox files in arrival order up to the first invalid one, written by batch, date and year."""
    landed = M.fail_mode_landing(_lines(spark, folder))
    run = RunFolder.create(spark, "stream-landing")
    return _materialise(spark, landed, run, "alunos_stream", ("batch", "event_date", "ano"))


def require_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines that are not JSON objects or lack one of the 15 keys."""
    return M.require_event_fields(_lines(spark, folder))


def event_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and kinds of value that stream producers send, against the stream contract."""
    return M.event_schema_drift(_lines(spark, folder))


def guard_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids NULL or repeated inside one inbox file."""
    return M.guard_event_ids(_lines(spark, folder))


def dedup_events_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted event id: the first arrival and the number of deliveries."""
    return M.dedup_events_by_id(E.accepted_events(_lines(spark, folder)))


def stream_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Event-to-landing latency per arrival day against the five-minute P95 objective."""
    return M.stream_latency_daily(E.accepted_events(_lines(spark, folder)))


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct students per event-time hour and municipality."""
    return M.hourly_event_counts(E.accepted_events(_lines(spark, folder)))


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per arrival day and reason."""
    return M.dead_letter_summary(E.quarantine(_lines(spark, folder)))


def apply_stream_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted lines by event date, expire partitions older than 365 days before 2026-03-15, read back."""
    accepted = E.accepted_events(_lines(spark, folder)).select("received_at", "line", "event_date")
    run = RunFolder.create(spark, "stream-retention")
    write_partitioned(accepted, run.path("stream"), ["event_date"])
    expire_partitions(spark, run, "stream", "event_date", dt.date(2026, 3, 15), 365)
    return read_layer(spark, run.path("stream"), accepted.schema)


def stream_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows of undelivered lines against the 1,000-message alert threshold."""
    return M.stream_backlog(_lines(spark, folder))


def batch_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per cycle day, whether Gold was published by 06:00 UTC, and whether 99% of days were on time."""
    return P.batch_freshness(_sources(spark, folder, "execucoes_ciclo")["execucoes_ciclo"])
