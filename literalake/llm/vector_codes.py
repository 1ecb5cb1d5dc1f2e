"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Vectors are cut into equal parts, and every position of a part has a codebook of its own, which
a few rounds of Lloyd's algorithm fit to all vectors. The parts live with their codebook entry:
they are partitioned by position, entry and a salt that splits crowded entries. An entry is
updated from the parts that live with it, where partial sums leave one row for each partition, and
only parts that change their entry move in the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from literalake.llm.tables import stored

#: A component x counts as the integer floor(SCALE * x).
SCALE = 256
#: Components beyond this many steps count as this many, so that summed squares fit 64 bits.
LARGEST = 1 << 24
#: Most parts of one entry that share a salt, about.
RESIDENTS = 1_000_000


@dataclass(frozen=True)
class Codes:
    """``rows``: id, label, code and error of every vector; ``codebooks``: integers by position, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all integers of the codebooks in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vector.isNotNull() & F.forall(vector, finite)


def _nearest(codebooks: np.ndarray, position: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, the lower one on ties, and its squared distance."""
    entry, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
    for p in np.unique(position):
        at = np.flatnonzero(position == p)
        for some in np.array_split(at, len(at) // 4096 + 1):
            far = ((parts[some, None, :] - codebooks[p][None]) ** 2).sum(axis=2)
            entry[some] = far.argmin(axis=1)
            error[some] = far.min(axis=1)
    return entry, error


def _assigned(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``parts`` with ``entry`` and ``error`` under ``codebooks`` and the entry they had in ``was``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = batch.column("part").flatten().to_numpy().reshape(batch.num_rows, -1)
            entry, error = _nearest(codebooks, batch.column("position").to_numpy(), numbers)
            columns = [batch.column(c) for c in ("row", "position", "part", "entry")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(entry), pa.array(error)], ["row", "position", "part", "was", "entry", "error"])

    return parts.select("row", "position", "part", "entry").mapInArrow(assign, "row long, position int, part array<long>, was int, entry int, error long")


def _updated(residents: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry as the rounded-down mean of its residents; one without residents stays."""
    width = codebooks.shape[2]
    sums = [F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(width)]
    new = codebooks.copy()
    for r in residents.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        new[r.position, r.entry] = [r[f"s{i}"] // r.n for i in range(width)]
    return new


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> Codes:
    """Codebooks fitted to all vectors, and the code of each.

    ``code`` holds two hex digits for the entry of every part in order (at most 256 entries), ``error`` the
    squared distances summed over the parts. The codebooks start as the parts of the vectors with the
    ``entries`` smallest ids, fewer if there are fewer vectors; equal ids are ordered by their vectors. Rows whose
    vector is null or empty or has a null or non-finite component are left out. Repeated rows are coded each.
    All vectors must have the same length, a multiple of ``parts``; otherwise an error says so. An empty table gives
    an empty result and empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so at most 256 entries")
    number = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("long"))
    kept = vectors.where(_usable(F.col(vector_col)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), number.alias("vector"), F.monotonically_increasing_id().alias("row")
    )
    kept = stored(kept, "vectors")
    lengths = kept.agg(F.min(F.size("vector")).alias("low"), F.max(F.size("vector")).alias("high"), F.count(F.lit(1)).alias("n")).first()
    if not lengths.n:
        return Codes(kept.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64))
    if lengths.low != lengths.high or lengths.low % parts:
        raise ValueError(f"vectors of {lengths.low} to {lengths.high} components can't be cut into {parts} equal parts")
    width = lengths.low // parts
    first = [r.vector for r in kept.orderBy("id", "vector").select("vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    salts = 1 + lengths.n // RESIDENTS
    home = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts))]
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("vector", p * width + 1, F.lit(width)))
    loose = kept.select("row", F.posexplode(cut).alias("position", "part")).withColumn("entry", F.lit(-1))
    judged = residents = stored(_assigned(loose, codebooks).repartition(*home), "residents")
    for turn in range(rounds):
        codebooks = _updated(residents, codebooks)
        judged = stored(_assigned(residents, codebooks), "judged")
        if turn < rounds - 1:
            movers = judged.where("entry <> was").repartition(*home)
            residents = stored(judged.where("entry = was").unionByName(movers), "residents")
    digits = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda s: F.lpad(F.lower(F.hex(s["entry"])), 2, "0")), "")
    coded = judged.groupBy("row").agg(digits.alias("code"), F.sum("error").alias("error"))
    return Codes(kept.select("row", "id", "label").join(coded, "row").select("id", "label", "code", "error"), codebooks)


def with_label_error(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the error summed over all rows of the same label; rows without one form a group."""
    rows = stored(rows, "codes")
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
