"""Comparisons that explain or extend the published indicator: between snapshot runs, with the students' own records, and with 2030."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from literalake.operators.joins import attach_targets, enrich
from literalake.operators.versions import latest_per_key
from literalake.plans import literacy as L
from literalake.plans.gold import city_indicator, latest_target_row
from literalake.plans.silver import conform, silver_table
from literalake.sources.contracts import TableContract

RUN = ("_ingested_at", "_run_id")
RATE_YEARS = (2023, 2030)
GOAL_YEAR = 2030
TOLERANCE = 0.000001


def compare_runs(bronze: DataFrame, contract: TableContract) -> DataFrame:
    """Keys added, removed, changed and unchanged by each snapshot run of a table against the run before it.

    Rows are cleaned and reduced to one per natural key inside their run, so spellings,
    repeated lines and row order are no change. Each key then looks at its neighbours in
    run order: one row per run and key, however often a delivery repeats it.
    """
    runs = bronze.select(*RUN).distinct()
    in_order = Window.orderBy(*RUN)
    runs = runs.select(*RUN, F.row_number().over(in_order).alias("run"), F.lag("_run_id").over(in_order).alias("previous_run_id"))

    payload = [c for c in contract.columns if c not in contract.key]
    reduced = latest_per_key(conform(bronze, contract), [*RUN, *contract.key], recency=(), tie_break=[*payload, "_source"])
    numbered = reduced.join(runs.select(*RUN, "run"), list(RUN)).select("run", *contract.key, F.struct(*payload).alias("payload"))
    by_key = Window.partitionBy(*contract.key).orderBy("run")
    seen = numbered.select(
        "run",
        F.coalesce(F.lag("run").over(by_key) == F.col("run") - 1, F.lit(False)).alias("known"),
        F.lag("payload").over(by_key).eqNullSafe(F.col("payload")).alias("same"),
        F.coalesce(F.lead("run").over(by_key) == F.col("run") + 1, F.lit(False)).alias("stays"),
    )
    fate = F.when(~F.col("known"), "added").when(F.col("same"), "unchanged").otherwise("changed")
    events = F.array(
        F.struct("run", fate.alias("fate")),
        F.struct((F.col("run") + 1).alias("run"), F.when(~F.col("stays"), "removed").alias("fate")),
    )
    kinds = ("added", "removed", "changed", "unchanged")
    counts = seen.select(F.inline(events)).groupBy("run").agg(*[F.count_if(F.col("fate") == k).alias(k) for k in kinds])
    compared = runs.where("run > 1").join(counts, "run", "left")
    return compared.select(F.lit(contract.name).alias("table_name"), "_run_id", "previous_run_id", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])


def compare_snapshot_runs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`compare_runs` of every batch table, to tell a faulty delivery from an ordinary one."""
    return reduce(DataFrame.unionByName, [compare_runs(tables[c.name], c) for c in L.BATCH_CONTRACTS])


def indicator_revisions(results: DataFrame, targets: DataFrame, dim: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """City indicator rows whose rate, target or status the newest snapshot run changed or added.

    ``results`` and ``targets`` are the landed municipal tables with all their runs. The
    indicator is built with and without the newest run; values before are NULL for new rows.
    """
    runs = results.select(*RUN).unionByName(targets.select(*RUN))
    newest = runs.agg(F.max(F.struct(*RUN)).alias("run")).select("run.*")

    def indicator(*bronze: DataFrame) -> DataFrame:
        silver = [silver_table(df, c, processed_at) for df, c in zip(bronze, (L.MUNICIPIO, L.META_MUNICIPIO))]
        return city_indicator(*silver, dim, processed_at)

    values = {"taxa": "taxa_alfabetizacao", "meta": "meta_ano", "status": "status_meta"}
    keys = L.MUNICIPIO.key
    earlier = [df.join(newest, list(RUN), "left_anti") for df in (results, targets)]
    before = indicator(*earlier).select(*[F.col(k).alias(f"__{k}") for k in keys], *[F.col(c).alias(f"{n}_antes") for n, c in values.items()])
    after = indicator(results, targets).withColumnsRenamed({c: f"{n}_depois" for n, c in values.items()})
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    revised = reduce(lambda a, b: a | b, [~F.col(f"{n}_antes").eqNullSafe(F.col(f"{n}_depois")) for n in values])
    pairs = [f"{n}_{when}" for n in values for when in ("antes", "depois")]
    return after.join(before, same_key, "left").where(revised).select("ano", "id_municipio", "nome_municipio", "sigla_uf", "serie", "rede", *pairs)


def weighted_student_rates(students: DataFrame, results: DataFrame) -> DataFrame:
    """Literacy rates estimated from the students present, by their sampling weights, beside the published rates.

    Labels count as recorded. Groups without a published rate keep NULL there.
    """
    keys = list(L.MUNICIPIO.key)
    present = students.where((F.col("presenca") == L.PRESENCE[1]) & (F.col("peso_aluno") > 0))
    literate = F.sum(F.when(F.col("alfabetizado") == L.LITERATE[1], F.col("peso_aluno")).otherwise(0.0))
    rates = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("alunos"), (100 * literate / F.sum("peso_aluno")).alias("taxa_ponderada"))
    published = results.select(*keys, F.col("taxa_alfabetizacao").alias("taxa_publicada"))
    joined = attach_targets(rates, published, keys, ["taxa_publicada"])
    return joined.withColumn("diferenca_pp", F.col("taxa_ponderada") - F.col("taxa_publicada"))


def pace_to_goal(results: DataFrame, targets: DataFrame, dim: DataFrame) -> DataFrame:
    """Whether each municipality, grade and network reaches its 2030 target at the yearly pace of its results so far.

    The pace runs from the first to the last year with a rate; one year alone gives none.
    """
    rated = results.where(F.col("ano").between(*RATE_YEARS) & F.col("taxa_alfabetizacao").isNotNull())
    point = F.struct("ano", "taxa_alfabetizacao")
    ends = rated.groupBy("id_municipio", "serie", "rede").agg(F.min(point).alias("a"), F.max(point).alias("b"))
    ends = ends.select(
        "id_municipio", "serie", "rede",
        F.col("a.ano").alias("ano_inicial"), F.col("a.taxa_alfabetizacao").alias("taxa_inicial"),
        F.col("b.ano").alias("ano_final"), F.col("b.taxa_alfabetizacao").alias("taxa_final"),
    )
    pace = F.try_divide(F.col("taxa_final") - F.col("taxa_inicial"), F.col("ano_final") - F.col("ano_inicial"))
    projected = ends.withColumn("ritmo_anual_pp", pace)
    projected = projected.withColumn("projecao_2030", F.col("taxa_final") + F.col("ritmo_anual_pp") * (GOAL_YEAR - F.col("ano_final")))
    goals = latest_target_row(targets).select("id_municipio", "rede", F.col(L.TARGET_COLUMNS[GOAL_YEAR]).alias("meta_2030"))
    joined = attach_targets(projected, goals, ["id_municipio", "rede"], ["meta_2030"])
    joined = joined.withColumn("no_ritmo", F.col("projecao_2030") >= F.col("meta_2030") - TOLERANCE)
    out = enrich(joined, dim, "id_municipio", ["nome_municipio", "sigla_uf"])
    return out.select("id_municipio", "nome_municipio", "sigla_uf", *[c for c in joined.columns if c != "id_municipio"])
