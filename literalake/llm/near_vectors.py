"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes the vectors with its own random hyperplanes, orders them lexicographically
by the concatenated hash bits and compares every vector with its next neighbours in that
order. Similar vectors share leading bits, so a pair that one pass keeps apart another
brings together; verified pairs of all passes are united into components. The links of a
vector all lie in its component, where they are counted exactly. The more vectors there are
and the closer they crowd around a common direction, the more passes are made, so that the
share of pairs found does not fall as a table grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from literalake.llm.components import components
from literalake.llm.tables import key_runs, run_starts, stored

COSINE = 0.95
#: Least number of passes over the vectors, hash bits per pass, and neighbours compared on one side.
PASSES, BITS, WINDOW = 8, 62, 24
#: Expected share of the pairs at exactly ``COSINE`` that some pass brings together.
RECALL = 0.99
#: Vectors of one component that are compared at once; larger components are split into pairs of such blocks.
BLOCK = 2_000


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def passes_needed(count: int, spread: float = 1.0) -> int:
    """Passes that find ``RECALL`` of the lone pairs at ``COSINE`` among ``count`` vectors.

    ``spread`` is the mean square distance of the unit vectors from their mean, 1 if they
    point everywhere alike. A pass finds a pair if no plane parts it before its group has
    shrunk to two windows; below a spread of 0.1 nearly all vectors are similar anyway.
    """
    parted = math.acos(1 - (1 - COSINE) / max(spread, 0.1)) / math.pi
    found = (1 - parted) ** max(0.0, math.log2(max(count, 1) / (2 * WINDOW)))
    return PASSES if found == 1 else max(PASSES, math.ceil(math.log(1 - RECALL) / math.log(1 - found)))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the unit vectors of each length."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            unit = _unit(batch.column("vector").filter(pa.array(sizes == size)))
            yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([len(unit)]), pa.array([unit.sum(axis=0).tolist()])], ["size", "n", "total"])


def _means(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number and mean of the unit vectors of each length."""
    sums = vectors.select("size", "vector").mapInArrow(_sums, "size int, n long, total array<double>")
    sums = sums.select("size", "n", F.posexplode("total").alias("k", "x")).groupBy("size", "k").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
    found: dict[int, list] = {}
    for size, _, n, x in sorted(map(tuple, sums.collect())):
        found.setdefault(size, [n, []])[1].append(x / n)
    return {size: (n, np.array(mean)) for size, (n, mean) in found.items()}


def _hashed(number: int, means: dict[int, tuple[int, np.ndarray]]):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([number, size]).standard_normal((size, BITS))
                order = (_unit(rows.column("vector")) @ planes > means[size][1] @ planes) @ (1 << np.arange(BITS)[::-1])
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("size", "id", "vector")), pa.array(order)], ["size", "id", "vector", "order"])

    return hashed


_EDGE = "a long, b long, pass int, part int, at long, rows long, size int, id long, vector array<double>"
_PLACE = ["at", "size", "id", "vector"]


def _neighbours(number: int):
    """Verified pairs at most ``WINDOW`` apart in a partition, and its first and last rows for the windows that cross its borders."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("pass", pa.int32()), ("part", pa.int32()), ("at", pa.int64()), ("rows", pa.int64()), ("size", pa.int32()), ("id", pa.int64()), ("vector", pa.list_(pa.float64()))])

        def full(n: int, **columns: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        first, last, rows = [], None, 0

        def watched() -> Iterator[pa.RecordBatch]:
            nonlocal last, rows
            for batch in batches:
                placed = batch.append_column("at", pa.array(np.arange(rows, rows + batch.num_rows))).select(_PLACE)
                if rows < WINDOW:
                    first.append(placed.slice(0, WINDOW - rows))
                both = pa.Table.from_batches([placed] if last is None else [last, placed])
                last = both.slice(max(0, both.num_rows - WINDOW)).combine_chunks().to_batches(max_chunksize=WINDOW)[0] if both.num_rows else None
                rows += batch.num_rows
                yield batch

        for a, b in _pairs(_runs(_in_pieces(watched()), "size", "piece")):
            yield full(len(a), a=pa.array(a), b=pa.array(b))
        if rows:
            edge = pa.Table.from_batches([*first, last.slice(max(0, last.num_rows - max(0, rows - WINDOW)))]).combine_chunks()
            place = {c: edge.column(c).combine_chunks() for c in _PLACE}
            same = {"pass": number, "part": TaskContext.get().partitionId(), "rows": rows}
            yield full(edge.num_rows, **place, **{k: pa.array(np.full(edge.num_rows, v)) for k, v in same.items()})

    return neighbours


def _runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """One table for each key of a partition sorted by ``keys``."""
    for table in key_runs(batches, *keys):
        starts = [*run_starts(*(table.column(k).to_numpy() for k in keys)).tolist(), table.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield table.slice(a, b - a)


def _pairs(runs: Iterator[pa.Table]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Similar vectors at most ``WINDOW`` rows apart in each run."""
    for run in runs:
        ids, v = run.column("id").to_numpy(), _unit(run.column("vector").combine_chunks())
        for step in range(1, min(WINDOW + 1, len(ids))):
            near = np.flatnonzero((v[step:] * v[:-step]).sum(axis=1) >= COSINE)
            if len(near):
                yield ids[near], ids[near + step]


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches numbered as pieces, each opened by the last rows of the one before, so windows cross the cut."""
    tail = None
    for k, batch in enumerate(b for b in batches if b.num_rows):
        rows = batch if tail is None else pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
        tail = rows.slice(max(0, rows.num_rows - WINDOW))
        yield rows.append_column("piece", pa.array(np.full(rows.num_rows, k)))


def _across(edges: DataFrame) -> DataFrame:
    """Verified pairs whose windows cross the borders of partitions.

    A partition of more than two windows has rows in its middle that no edge holds, so its
    first rows end a run of neighbours and its last rows begin the next one. Smaller
    partitions lie in one run as a whole.
    """
    cut = F.col("rows") > 2 * WINDOW
    before = Window.partitionBy("pass").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = edges.where("at = 0").select("pass", "part", F.coalesce(F.sum(cut.cast("int")).over(before), F.lit(0)).alias("run"))
    placed = edges.join(runs, ["pass", "part"]).withColumn("run", F.col("run") + (cut & (F.col("at") >= WINDOW)).cast("int"))
    keys = ["pass", "run", "size"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _pairs(_runs(batches, *keys)):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    placed = placed.select(*keys, "part", "at", "id", "vector").repartition(*keys).sortWithinPartitions(*keys, "part", "at")
    return placed.mapInArrow(joined, "a long, b long")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors the ones of each block link with in the other block of the pair."""
    for run in _runs(batches, "component", "low", "high"):
        ids, block, copies = (run.column(c).to_numpy() for c in ("id", "block", "copies"))
        v, low, high = _unit(run.column("vector").combine_chunks()), run.column("low")[0].as_py(), run.column("high")[0].as_py()
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = v[one] @ v[two].T >= COSINE
        links = [(ids[one], near @ copies[two])]
        if low != high:
            links.append((ids[two], copies[one] @ near))
        a, n = (np.concatenate(x) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(n)], ["id", "n"])


def near_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: id, n_links, component_id and kept.

    Vectors link at a cosine of at least 0.95. ``n_links`` counts the other rows linked
    directly, copies included; the component is the smallest id reachable, and the row with
    that id is kept. Null, empty and zero vectors and those with a null or non-finite
    component link with nothing. Vectors of different lengths never link. Ids are whole
    numbers; other columns are ignored.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    alike = rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    alike = stored(alike.withColumn("size", F.size("vector")), "vectors")

    means, found = _means(alike), []
    for number in range(max([PASSES, *(passes_needed(n, 1 - float(mean @ mean)) for n, mean in means.values())])):
        hashed = alike.mapInArrow(_hashed(number, means), "size int, id long, vector array<double>, order long")
        ordered = hashed.repartitionByRange("size", "order", "id").sortWithinPartitions("size", "order", "id")
        found.append(stored(ordered.mapInArrow(_neighbours(number), _EDGE), "pairs"))
    found = reduce(DataFrame.unionByName, found)
    parts = components(found.where("a IS NOT NULL").select("a", "b").unionByName(_across(found.where("part IS NOT NULL"))))

    placed = alike.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    blocks = placed.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("members"))
    several = placed.join(blocks.where("members > 1"), "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    several = several.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    several = several.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    keys = ["component", "low", "high"]
    counted = several.select(*keys, "block", "id", "copies", "vector").repartition(*keys).sortWithinPartitions(*keys)
    links = counted.mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))

    named = placed.join(links, "id", "left").select("vector", "component", (F.coalesce("n", "copies") - 1).alias("n"))
    found = rows.withColumn("vector", F.when(sound, F.col("vector"))).join(named, "vector", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
