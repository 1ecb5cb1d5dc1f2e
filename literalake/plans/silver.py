"""Silver: typed, cleaned tables with one row per natural key.

Each table is rebuilt from all Bronze history. Cleaning comes first, so two spellings of
one key (``" sp"`` and ``"SP"``) collapse into one; then the last write wins by
``_ingested_at`` and ``_run_id``, and remaining ties go to the greatest cleaned payload,
which makes the result independent of file order and partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from literalake.functions.numbers import lenient_int, locale_number
from literalake.functions.text import canonical_flag, clean_text, map_to_group, pad_code
from literalake.operators.reshape import distinct_rows, unify_sources
from literalake.operators.versions import latest_per_key, one_per_key
from literalake.plans import literacy as L
from literalake.sources.contracts import TableContract
from literalake.streaming.events import STUDENT_FIELDS

LINEAGE = ("_ingested_at", "_run_id", "_source")
STREAM_RUN = "stream"


def clean_column(contract: TableContract, name: str, source: Column | None = None) -> Column:
    """The cleaned, typed value of one contract column."""
    c = F.col(name) if source is None else source
    rule = contract.rule(name)
    if rule == "int":
        return c.cast("int")
    if rule == "text":
        return clean_text(c)
    if rule == "upper":
        return clean_text(c, upper=True)
    if rule == "code":
        return pad_code(c, L.CODE_WIDTH)
    if rule == "number":
        return locale_number(c)
    if rule == "level":
        return lenient_int(c)
    if rule == "flag":
        truthy, yes, no = contract.flags[name]
        return canonical_flag(c, truthy, yes, no)
    raise ValueError(f"unknown rule {rule!r} for {contract.name}.{name}")


def conform(df: DataFrame, contract: TableContract, passthrough: tuple[str, ...] = LINEAGE) -> DataFrame:
    """Clean every contract column by its rule; ``passthrough`` columns are kept as they are."""
    cols = [clean_column(contract, n).alias(n) for n in contract.columns]
    cols += [F.col(p) for p in passthrough]
    return df.select(*cols)


def _stamp(df: DataFrame, processed_at: dt.datetime) -> DataFrame:
    return df.withColumn("_processed_at", F.lit(processed_at).cast("timestamp"))


def silver_table(bronze: DataFrame, contract: TableContract, processed_at: dt.datetime) -> DataFrame:
    """Conform all Bronze runs of a table and keep the latest row per cleaned natural key."""
    cleaned = conform(bronze, contract)
    payload = [c for c in contract.columns if c not in contract.key] + ["_source"]
    latest = latest_per_key(cleaned, contract.key, recency=("_ingested_at", "_run_id"), tie_break=payload)
    return _stamp(latest, processed_at).select(*contract.columns, *LINEAGE, "_processed_at")


def silver_state_results(bronze: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Silver ``uf``: upper-cased state codes, 11 numerics, latest row per key."""
    return silver_table(bronze, L.UF, processed_at)


def silver_national_targets(bronze: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Silver ``meta_alfabetizacao_brasil``: rate, seven targets and participation per year and network."""
    return silver_table(bronze, L.META_BRASIL, processed_at)


def silver_state_targets(bronze: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Silver ``meta_alfabetizacao_uf``: as the national table, per state."""
    return silver_table(bronze, L.META_UF, processed_at)


def silver_city_targets(bronze: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Silver ``meta_alfabetizacao_municipio``: padded codes and an integer literacy level."""
    return silver_table(bronze, L.META_MUNICIPIO, processed_at)


def silver_city_results(bronze: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Silver ``municipio``: padded codes, 11 numerics, latest row per key."""
    return silver_table(bronze, L.MUNICIPIO, processed_at)


# Text columns of the unified student rows, before cleaning.
UNIFIED_COLUMNS = (*STUDENT_FIELDS, "event_id", "event_ts", "_ingested_at", "_run_id", "_source", "origin")


def stream_student_rows(accepted: DataFrame, clock: str = "arrival") -> DataFrame:
    """Accepted stream events as student rows with stream lineage.

    ``clock="arrival"`` stamps ``_ingested_at`` with the arrival time, ``"event"`` with
    the event time, which decides how stream corrections compete with snapshots.
    """
    if clock not in ("arrival", "event"):
        raise ValueError("clock must be 'arrival' or 'event'")
    ingested = F.col("received_at") if clock == "arrival" else F.col("event_ts")
    cols = [F.col("ano").cast("int").alias("ano")]
    cols += [F.col(f"text_{k}").alias(k) for k in STUDENT_FIELDS if k != "ano"]
    cols += [
        F.col("event_id"),
        F.col("event_ts"),
        ingested.cast("timestamp").alias("_ingested_at"),
        F.lit(STREAM_RUN).alias("_run_id"),
        F.lit(STREAM_RUN).alias("_source"),
        F.lit("stream").alias("origin"),
    ]
    return accepted.select(*cols)


def unify_student_sources(batch: DataFrame, accepted: DataFrame | None, clock: str = "arrival") -> DataFrame:
    """Snapshot student rows stacked with accepted stream events, every row kept, uncleaned."""
    b = batch.select(
        F.col("ano").cast("int").alias("ano"),
        *[F.col(k).cast("string").alias(k) for k in STUDENT_FIELDS if k != "ano"],
        F.lit(None).cast("string").alias("event_id"),
        F.lit(None).cast("timestamp").alias("event_ts"),
        F.col("_ingested_at").cast("timestamp"),
        F.col("_run_id").cast("string"),
        F.col("_source").cast("string"),
        F.lit("batch").alias("origin"),
    )
    s = None if accepted is None else stream_student_rows(accepted, clock)
    return unify_sources(b, s, UNIFIED_COLUMNS)


def silver_students(batch: DataFrame, accepted: DataFrame | None, processed_at: dt.datetime, clock: str = "arrival") -> DataFrame:
    """Silver ``alunos``: snapshots plus stream corrections, flags canonicalised, one row per (ano, id_aluno).

    Order of precedence: ``_ingested_at``, ``_run_id``, ``event_ts``, ``event_id`` (NULLs
    lowest), then the greatest payload. Replaying the stream adds identical rows only,
    which cannot change the winner.
    """
    unified = unify_student_sources(batch, accepted, clock)
    cleaned = conform(unified, L.ALUNOS, passthrough=("event_id", "event_ts", *LINEAGE))
    payload = [c for c in L.ALUNOS.columns if c not in L.ALUNOS.key] + ["_source"]
    latest = latest_per_key(
        cleaned,
        L.ALUNOS.key,
        recency=("_ingested_at", "_run_id", "event_ts", "event_id"),
        tie_break=payload,
    )
    return _stamp(latest, processed_at).select(*L.ALUNOS.columns, "event_id", "event_ts", *LINEAGE, "_processed_at")


DIMENSION_COLUMNS = ("id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "regiao")


def silver_city_dimension(directory: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Silver ``dim_municipio``: one cleaned row per code, region derived from the state when missing.

    Among rows sharing a cleaned code, the smallest (name, state, state name, region)
    wins, ascending with NULLs last, so the choice is deterministic.
    """
    cleaned = conform(directory, L.DIRECTORY, passthrough=())
    supplied = F.col("regiao")
    derived = map_to_group(F.col("sigla_uf"), L.REGIONS)
    cleaned = cleaned.withColumn("regiao", F.when(supplied.isNull() | (supplied == ""), derived).otherwise(supplied))
    one = one_per_key(cleaned, ["id_municipio"], order=["nome_municipio", "sigla_uf", "nome_uf", "regiao"])
    return _stamp(one, processed_at).select(*DIMENSION_COLUMNS, "_processed_at")


def cloud_city_dimension(directory: DataFrame) -> DataFrame:
    """The daily cycle's directory: distinct cleaned rows with the region mapped from the raw state code.

    The supplied region and state name are ignored, and a code with two spellings keeps
    two rows.
    """
    rows = directory.select(
        pad_code(F.col("id_municipio"), L.CODE_WIDTH).alias("id_municipio"),
        clean_text(F.col("nome_municipio")).alias("nome_municipio"),
        clean_text(F.col("sigla_uf"), upper=True).alias("sigla_uf"),
        map_to_group(F.col("sigla_uf"), L.REGIONS).alias("regiao"),
    )
    return distinct_rows(rows, ["id_municipio", "nome_municipio", "sigla_uf", "regiao"])


def new_runs(bronze: DataFrame, previous: DataFrame) -> DataFrame:
    """Bronze rows of runs the previous Silver build has not seen.

    A run is identified by (_ingested_at, _run_id); the set of seen runs is one small
    row per run, so Spark broadcasts it for the anti join.
    """
    seen = previous.select("_ingested_at", "_run_id").distinct()
    return bronze.join(seen, ["_ingested_at", "_run_id"], "left_anti")


def refresh_silver_table(previous: DataFrame, fresh_bronze: DataFrame, contract: TableContract, processed_at: dt.datetime) -> DataFrame:
    """Incremental Silver: the previous Silver rows plus only the newly landed Bronze rows.

    "Greatest by (recency, payload)" is associative, so the winner over all history equals
    the winner over (previous winners + new rows): a refresh shuffles one row per key plus
    the new runs instead of every run ever landed. The result equals a full rebuild as
    long as landed runs are immutable; after re-landing an existing run id (which
    replaces that run's rows), rebuild in full.
    """
    cleaned = conform(fresh_bronze, contract)
    prior = previous.select(*contract.columns, *LINEAGE)
    payload = [c for c in contract.columns if c not in contract.key] + ["_source"]
    latest = latest_per_key(prior.unionByName(cleaned), contract.key, recency=("_ingested_at", "_run_id"), tie_break=payload)
    return _stamp(latest, processed_at).select(*contract.columns, *LINEAGE, "_processed_at")
