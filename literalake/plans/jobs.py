"""Layer jobs: build Silver, build Gold, score quality, and the end-to-end run.

Each layer is written and read back before the next one uses it, which cuts lineage and
lets every downstream product reuse one materialised copy instead of recomputing the
deduplication windows.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from literalake.plans import gold as G
from literalake.plans import literacy as L
from literalake.plans import quality as Q
from literalake.plans import silver as S
from literalake.session import path_exists
from literalake.sources.lake import (
    MissingSourceError,
    export_sorted_csv,
    read_layer,
    rebuild_table,
    write_partitioned,
)
from literalake.sources.releases import current_release, release
from literalake.streaming import events as E
from literalake.streaming.events import accepted_events
from literalake.streaming.ingest import read_landed_events
from literalake.streaming.replay import judge_again, read_rejects, replay_rejects

# Raw inputs a full rebuild needs.
SOURCE_TABLES = (
    "uf",
    "municipio",
    "meta_alfabetizacao_brasil",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio",
    "alunos",
    "alunos_eventos",
    "municipios_referencia",
)
INDICATOR_ORDER = ("ano", "sigla_uf", "nome_municipio")


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load_sources(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read the named source tables from ``folder``; a missing one fails before any work starts."""
    missing = [n for n in names if not path_exists(spark, table_path(folder, n))]
    if missing:
        raise MissingSourceError(f"missing source tables: {', '.join(sorted(missing))}")
    return {n: spark.read.parquet(table_path(folder, n)) for n in names}


def silver_frames(
    sources: Mapping[str, DataFrame],
    processed_at: dt.datetime,
    clock: str = "arrival",
    accepted: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The seven Silver tables as lazy DataFrames, keyed by Silver table name."""
    if accepted is None and "alunos_eventos" in sources:
        accepted = accepted_events(sources["alunos_eventos"])
    return {
        "uf": S.silver_state_results(sources["uf"], processed_at),
        "meta_alfabetizacao_brasil": S.silver_national_targets(sources["meta_alfabetizacao_brasil"], processed_at),
        "meta_alfabetizacao_uf": S.silver_state_targets(sources["meta_alfabetizacao_uf"], processed_at),
        "meta_alfabetizacao_municipio": S.silver_city_targets(sources["meta_alfabetizacao_municipio"], processed_at),
        "municipio": S.silver_city_results(sources["municipio"], processed_at),
        "alunos": S.silver_students(sources["alunos"], accepted, processed_at, clock),
        "dim_municipio": S.silver_city_dimension(sources["municipios_referencia"], processed_at),
    }


SILVER_ORDER = ("uf", "meta_alfabetizacao_brasil", "meta_alfabetizacao_uf", "meta_alfabetizacao_municipio", "municipio", "alunos", "dim_municipio")


# Independent tables of one layer are written by concurrent Spark jobs, so small tables
# do not leave the cluster idle while they run one after another.
LAYER_WRITERS = 4


def write_tables(tasks) -> list:
    """Run the writers of independent tables side by side."""
    with ThreadPoolExecutor(max_workers=LAYER_WRITERS) as pool:
        return list(pool.map(lambda task: task(), tasks))


def write_silver(spark: SparkSession, frames: Mapping[str, DataFrame], lake: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write every Silver table (facts by ``ano``, the directory as one file) and read them back.

    Returns the read-back tables and a (table_name, rows) DataFrame of written counts.
    """
    def task(name):
        by = () if name == "dim_municipio" else ("ano",)
        return lambda: (name, rebuild_table(frames[name], lake, "silver", name, by))

    counts = write_tables([task(n) for n in SILVER_ORDER])
    out = {name: read_layer(spark, f"{lake}/silver/{name}", frames[name].schema) for name in SILVER_ORDER}
    return out, _counts(spark, counts)


def _counts(spark: SparkSession, counts) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


REPLAY_COLUMNS = ("received_at", "line", "reason", "remaining_reason", *E.QUARANTINE_COLUMNS[3:])


def replay_and_rebuild(spark: SparkSession, snapshots: DataFrame, rejects: str, sink: str, lake: str) -> DataFrame:
    """Replay the quarantined events that the corrected schema accepts and rebuild Silver students with them.

    Returns how every line that was ever rejected stands now: ``remaining_reason`` is NULL for replayed ones.
    """
    replay_rejects(spark, rejects, sink)
    students = S.silver_students(snapshots, read_landed_events(spark, sink), utc_now())
    rebuild_table(students, lake, "silver", "alunos", ("ano",))
    return judge_again(read_rejects(spark, rejects)).select(*REPLAY_COLUMNS)


def gold_frames(silver: Mapping[str, DataFrame], processed_at: dt.datetime) -> dict[str, DataFrame]:
    """The five Gold products as lazy DataFrames, keyed by product name."""
    dim = silver["dim_municipio"]
    return {
        "indicador_municipio": G.city_indicator(silver["municipio"], silver["meta_alfabetizacao_municipio"], dim, processed_at),
        "meta_resultado_municipio": G.target_horizon(silver["meta_alfabetizacao_municipio"], silver["municipio"], dim, processed_at),
        "evolucao_municipio": G.city_evolution(silver["municipio"], dim, processed_at),
        "resumo_uf": G.state_summary(silver["uf"], silver["meta_alfabetizacao_uf"], processed_at),
        "monitoramento_stream": G.stream_monitor(silver["alunos"], dim, processed_at),
    }


GOLD_PARTITION = {"meta_resultado_municipio": ("ano_meta",)}


def write_gold(spark: SparkSession, frames: Mapping[str, DataFrame], lake: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write the Gold products and the sorted indicator CSV; read the products back."""
    def task(name):
        return lambda: (name, rebuild_table(frames[name], lake, "gold", name, GOLD_PARTITION.get(name, ("ano",))))

    counts = write_tables([task(n) for n in L.GOLD_TABLES])
    out = {name: read_layer(spark, f"{lake}/gold/{name}", frames[name].schema) for name in L.GOLD_TABLES}
    export_sorted_csv(out["indicador_municipio"], f"{lake}/gold/exports/indicador_municipio_csv", INDICATOR_ORDER)
    return out, _counts(spark, counts)


def stage_gold(spark: SparkSession, frames: Mapping[str, DataFrame], staging: str) -> dict[str, DataFrame]:
    """Materialise Gold in a staging folder so it can be checked before publication."""
    def task(name):
        return lambda: write_partitioned(frames[name], f"{staging}/{name}", GOLD_PARTITION.get(name, ("ano",)))

    write_tables([task(n) for n in L.GOLD_TABLES])
    return {name: read_layer(spark, f"{staging}/{name}", frames[name].schema) for name in L.GOLD_TABLES}


def publish_gold(spark: SparkSession, frames: Mapping[str, DataFrame], gold: str, label: str) -> int:
    """Publish the Gold products in ``gold`` as one release named ``label``; returns its number.

    They are written beside the release in use, which readers keep until all products are complete.
    """
    folder = f"{label}-{uuid.uuid4().hex[:12]}"
    stage_gold(spark, frames, f"{gold}/{folder}")
    return release_gold(spark, gold, folder, label)


def release_gold(spark: SparkSession, gold: str, folder: str, label: str) -> int:
    """Make the complete products in ``gold/folder`` the ones that readers find."""
    return release(spark, gold, {"label": label, "folder": folder})


def read_gold(spark: SparkSession, gold: str) -> tuple[str, dict[str, DataFrame]]:
    """The published products and the label of their release; all of one release, also while the next is written."""
    record = current_release(spark, gold)
    if record is None:
        raise MissingSourceError(f"no Gold release in {gold}")
    return record["label"], {name: read_layer(spark, f"{gold}/{record['folder']}/{name}") for name in L.GOLD_TABLES}


def run_quality(silver: Mapping[str, DataFrame], indicator: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The 35-check report and its one-row score."""
    report = Q.quality_report(silver, silver["dim_municipio"], indicator)
    return report, Q.quality_score(report)


def save_manifest(spark: SparkSession, manifest: DataFrame, path: str) -> None:
    manifest.coalesce(1).write.mode("overwrite").json(path)


def stopwatch():
    start = time.perf_counter()
    return lambda: round(time.perf_counter() - start, 3)



def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)

