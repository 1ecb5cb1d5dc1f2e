"""Reports over the cleaned student records: privacy of the published groups, and where support is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from literalake.operators.joins import enrich
from literalake.operators.ordering import sorted_report
from literalake.plans import literacy as L

#: The groups that the stream monitor publishes.
GROUP = ("ano", "id_municipio", "rede")


def _present(students: DataFrame) -> DataFrame:
    return students.where(F.col("presenca") == L.PRESENCE[1])


def exposed_student_results(students: DataFrame) -> DataFrame:
    """Published groups that give away one student's result or score, in order of the group.

    If all present students of a group have the same result, whoever knows that a student took part
    knows it too (``resultado_comum``). If only one of them has a score, the published mean is
    that score (``nota_exposta``).
    """
    low, high = F.min("alfabetizado"), F.max("alfabetizado")
    groups = _present(students).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("alunos_presentes"),
        F.when(low == high, low).alias("resultado_comum"),
        (F.count("proficiencia") == 1).alias("nota_exposta"),
    )
    return sorted_report(groups.where(F.col("resultado_comum").isNotNull() | F.col("nota_exposta")), GROUP)


def support_concentration(students: DataFrame, dim: DataFrame) -> DataFrame:
    """In how few schools half of the non-literate students of a municipality and network are, in order of the group.

    ``escolas`` have present students, ``escolas_metade`` of them together at least half of ``nao_alfabetizados``.
    Students are counted per school first, so a crowded municipality weighs no more than its schools.
    """
    schools = _present(students).groupBy(*GROUP, "id_escola").agg(F.count_if(F.col("alfabetizado") == L.LITERATE[2]).alias("n"))
    group = Window.partitionBy(*GROUP)
    largest_first = group.orderBy(F.desc("n"), "id_escola")
    ranked = schools.select(
        *GROUP,
        "n",
        F.row_number().over(largest_first).alias("rank"),
        F.sum("n").over(largest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.sum("n").over(group).alias("total"),
    )
    counted = ranked.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("escolas"),
        F.sum("n").alias("nao_alfabetizados"),
        F.min(F.when(2 * F.col("running") >= F.col("total"), F.col("rank"))).cast("long").alias("escolas_metade"),
    )
    named = enrich(counted.where("nao_alfabetizados > 0"), dim, "id_municipio", ["nome_municipio", "sigla_uf"])
    share = (F.col("escolas_metade") / F.col("escolas")).alias("parcela_escolas")
    columns = ("ano", "id_municipio", "nome_municipio", "sigla_uf", "rede", "escolas", "nao_alfabetizados", "escolas_metade")
    return sorted_report(named.select(*columns, share), GROUP)
