"""Exact similarity join of documents on word n-grams, and the components it forms.

A document is the set of its word n-grams, and two documents link when their Jaccard
similarity reaches the threshold. The join never looks at pairs that cannot link:

* equal sets are merged before anything is compared;
* a set can only link with one that shares an n-gram of its prefix, the few n-grams that are
  rarest in the corpus, so documents meet under those;
* documents that meet are indexed as points of a tree: n-grams are hashed into groups, a
  point counts them per group, and boxes of points or single points are left out when the
  summed coordinate minima stay below the overlap that a link needs;
* what survives is verified on the full sets.

A crowd of near copies would meet in all its pairs. So neighbours under each shared n-gram
are verified first and merged, round after round, until no neighbours from different
components link; the tree then sees only documents that are still apart.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm.components import components
from literalake.llm.stretches import StretchHashes
from literalake.llm.tables import Step, key_runs, release_shuffles, run_starts, stored, stored_step, text_or_empty

WORDS = 5
THRESHOLD = 80  # per cent
#: Counters of the n-gram frequencies, by which the rarest are told; a fixed 2**SLOT_BITS of them for any corpus.
SLOT_BITS = 20
_SLICES = 64
#: Groups of n-grams that a point counts, and points in a box.
GROUPS, LEAF = 512, 64
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _word_hashes(text: str) -> np.ndarray:
    """A hash for every word of ``text``, block by block, so that long texts need little memory."""
    raw, at, found = text.encode("utf-8", "replace").lower(), 0, [np.empty(0, np.uint64)]
    while at < len(raw):
        gap = _SPACE.search(raw, at + BLOCK)
        end = gap.end() if gap else len(raw)
        data = np.frombuffer(raw, np.uint8, end - at, at)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append(StretchHashes(data).of(edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found)


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of ``text``; of the whole sequence if it has fewer words."""
    h = _word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _ODD + h[k : len(h) - size + 1 + k]
    out = np.sort(_mixed(out))
    return out[run_starts(out)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            rows = batch.slice(k, 200)
            yield rows.column(0), [ngrams(t) for t in rows.column(1).to_pylist()]


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How common the n-grams of each slot are, on a logarithmic scale; counted over all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for _, sets in _texts(batches):
            slots = (np.concatenate(sets) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            np.add.at(total, slots, 1)
        if total.any():
            parts = [p.astype("<i8").tobytes() for p in np.split(total, _SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(counts, "<i8")
        scale = [np.round(4 * np.log2(1 + v)).astype(np.uint8).tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(scale, pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    found = docs.mapInArrow(counted, schema).repartition(_SLICES, "slice").mapInArrow(summed, schema).collect()
    scale = np.zeros((_SLICES, (1 << SLOT_BITS) // _SLICES), np.uint8)
    for row in found:
        scale[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return scale.reshape(-1)


def _profiles(docs: DataFrame, scale: np.ndarray) -> DataFrame:
    """Size, signature and prefix of every document's set."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _texts(batches):
            prefixes = []
            for s in sets:
                common = scale[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64)
                order = np.argsort((common << np.uint64(56)) | (s >> np.uint64(8)), kind="stable")
                prefixes.append(s[order[: len(s) - (THRESHOLD * len(s) + 99) // 100 + 1]])
            lengths = np.cumsum([0, *map(len, prefixes)])
            keys = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))
            signs = [pa.array([int(f(s)) for s in sets], pa.int64()) for f in (_signature, lambda s: _signature(_mixed(s)))]
            points = pa.array([_point(s).tobytes() for s in sets], pa.binary())
            sizes = pa.array(list(map(len, sets)), pa.int64())
            common = pa.array([_commonness(s, scale) for s in sets], pa.int32())
            yield pa.RecordBatch.from_arrays([ids, sizes, *signs, common, points, keys], ["id", "n", "s1", "s2", "common", "point", "keys"])

    return docs.mapInArrow(profiled, "id long, n long, s1 long, s2 long, common int, point binary, keys array<long>")


def _commonness(s: np.ndarray, scale: np.ndarray) -> int:
    """How common the n-grams of a set are on average. The original of a crowd of edited copies has more in common with it than each copy."""
    return int(1000 * scale[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].mean(dtype=np.float64)) if len(s) else 0


def _point(s: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each group, up to 255, then as four bytes how many those counts leave out."""
    counts = np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    capped = np.minimum(counts, 255).astype(np.uint8)
    return np.append(capped, np.array([len(s) - int(capped.sum())], "<u4").view(np.uint8))


def _points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts of each row, and what they leave out."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, GROUPS + 4)
    return rows[:, :GROUPS], np.ascontiguousarray(rows[:, GROUPS:]).view("<u4")[:, 0].astype(np.int64)


def _signature(s: np.ndarray) -> np.int64:
    return np.add.reduce(_mixed(s), dtype=np.uint64).view(np.int64)


def _still_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows under an n-gram that unites several components, each with two others that it may link with.

    Expects rows sorted by key. ``before`` is the row before, ``lead`` the one whose set is most common under the n-gram.
    """
    for run in key_runs(batches, "key"):
        key, n, ids, part, common = (run.column(c).to_numpy() for c in ("key", "n", "id", "component", "common"))
        starts = run_starts(key)
        sizes = np.diff(np.append(starts, len(key)))
        several = np.minimum.reduceat(part, starts) != np.maximum.reduceat(part, starts)
        keep = np.repeat(several, sizes) & _like_sized(key, n)
        by_common = np.lexsort((ids, -common, key))
        lead = np.repeat(by_common[starts], sizes)
        before = np.maximum(np.arange(len(key)) - 1, np.repeat(starts, sizes))
        others = []
        for other in (before, lead):
            may = (part != part[other]) & (100 * np.minimum(n, n[other]) >= THRESHOLD * np.maximum(n, n[other]))
            others.append(pa.array(ids[other][keep], pa.int64(), mask=~may[keep]))
        yield pa.RecordBatch.from_arrays([*(pa.array(v[keep]) for v in (key, n, ids, part, common)), *others], _APART)


def _like_sized(key: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether a row's size lets it link with that of another row under its key."""
    order = np.lexsort((n, key))
    key, n = key[order], n[order]
    fits = (key[1:] == key[:-1]) & (100 * n[:-1] >= THRESHOLD * n[1:])
    found = np.zeros(len(key), bool)
    found[order] = np.append(fits, False) | np.append(False, fits)
    return found


_APART = ["key", "n", "id", "component", "common", "before", "lead"]


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from different components whose counts allow a link, by a packed tree per n-gram.

    Expects rows sorted by key and size. Boxes are leaves of up to :data:`LEAF` points; pairs in them are bounded one by one.
    """
    for run in key_runs(batches, "key"):
        key, n, ids, part = (run.column(c).to_numpy() for c in ("key", "n", "id", "component"))
        points, over = _points(run.column("point"))
        found: list[np.ndarray] = []
        starts = run_starts(key)
        ends = np.append(starts[1:], len(key))
        # Rows of one leaf, for all n-grams at once: each with those up to LEAF - 1 places on.
        leaf = np.repeat(starts, ends - starts)
        leaf = leaf + (np.arange(len(key)) - leaf) // LEAF * LEAF
        for step in range(1, min(LEAF, int((ends - starts).max()))):
            left = np.flatnonzero(leaf[step:] == leaf[:-step])
            found.append(_bounded(left, left + step, n, part, points, over))
        for a, b in zip(starts[ends - starts > LEAF], ends[ends - starts > LEAF]):
            leaves = [(i, min(i + LEAF, b)) for i in range(a, b, LEAF)]
            tops = [(points[i:j].max(axis=0), over[i:j].max()) for i, j in leaves]
            for x, (i, j) in enumerate(leaves):
                for (k, m), (top, more) in zip(leaves[x + 1 :], tops[x + 1 :]):
                    if 100 * n[j - 1] < THRESHOLD * n[k]:
                        break
                    most = int(np.minimum(tops[x][0], top).sum(dtype=np.int64)) + min(tops[x][1], more)
                    if (100 + THRESHOLD) * most >= THRESHOLD * (n[i] + n[k]):
                        left, right = (v.ravel() for v in np.meshgrid(np.arange(i, j), np.arange(k, m)))
                        found.append(_bounded(left, right, n, part, points, over))
        pairs = np.sort(ids[np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)], axis=0)
        pairs = np.unique(pairs, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _bounded(left: np.ndarray, right: np.ndarray, n: np.ndarray, part: np.ndarray, points: np.ndarray, over: np.ndarray) -> np.ndarray:
    """Those pairs of rows from different components whose summed minima leave room for a link."""
    may = (part[left] != part[right]) & (100 * np.minimum(n[left], n[right]) >= THRESHOLD * np.maximum(n[left], n[right]))
    pairs = np.stack([left[may], right[may]])
    kept = [np.empty((2, 0), np.int64)]
    for some in np.array_split(pairs, pairs.shape[1] // 4096 + 1, axis=1):
        x, y = some
        shared = np.minimum(points[x], points[y]).sum(axis=1, dtype=np.int64) + np.minimum(over[x], over[y])
        kept.append(some[:, (100 + THRESHOLD) * shared >= THRESHOLD * (n[x] + n[y])])
    return np.concatenate(kept, axis=1)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _texts(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "grams"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose points leave room for a link: the summed minima bound the overlap."""
    for batch in batches:
        if not batch.num_rows:
            continue
        (x, more_x), (y, more_y) = (_points(batch.column(c)) for c in ("x", "y"))
        sizes = x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64) + more_x + more_y
        shared = np.minimum(x, y).sum(axis=1, dtype=np.int64) + np.minimum(more_x, more_y)
        yield batch.select(["a", "b"]).filter(pa.array((100 + THRESHOLD) * shared >= THRESHOLD * sizes))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= THRESHOLD * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sides(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both their documents, as x and y."""
    one, two = (rows.select(F.col("id").alias(i), F.col(column).alias(c)) for i, c in (("a", "x"), ("b", "y")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y")


def _verified(pairs: DataFrame, points: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that do link, written down.

    Full sets are made only for documents of pairs that their points leave possible.
    """
    possible = stored_step(_sides(pairs, points, "point").mapInArrow(_possible, "a long, b long"), "pairs")
    needed = stored_step(possible.rows.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "needed")
    sets = stored_step(texts.join(needed.rows, "id", "left_semi").mapInArrow(_sets, "id long, grams binary"), "sets")
    links = stored(_sides(possible.rows, sets.rows, "grams").mapInArrow(_linked, "a long, b long"), "links")
    for spent in (possible, needed, sets):
        spent.remove()
    return links


def _apart(rows: DataFrame, turn: int) -> Step:
    """:func:`_still_apart` with the documents under each n-gram in an order of its own every ``turn``."""
    schema = "key long, n long, id long, component long, common int, before long, lead long"
    ordered = rows.withColumn("order", F.xxhash64("id", F.lit(turn))).repartition("key").sortWithinPartitions("key", "order")
    return stored_step(ordered.mapInArrow(_still_apart, schema), "apart")


def _likeliest(apart: DataFrame) -> DataFrame:
    """For each document the neighbour and the leading document that it meets under most n-grams."""
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("other")) for i, c in enumerate(("before", "lead"))])
    votes = apart.select("id", F.inline(kinds)).where("other IS NOT NULL").groupBy("id", "kind", "other").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("id", "kind").agg(F.max_by("other", F.struct("n", "other")).alias("other"))
    return best.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _postings(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """A row for each prefix n-gram of the first document of each group of equal sets."""
    firsts = profiles.where("n > 0").join(groups.select(F.col("first").alias("id")), "id", "left_semi")
    return firsts.select(F.explode("keys").alias("key"), "n", "id", F.col("id").alias("component"), "common")


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles (its distinct 5-word n-grams) and component_id.

    Words are cut at ASCII white space and A-Z lower-cased. The component is the smallest id
    reachable over links, the own id included. A text of one to four words is one n-gram; a
    null text or one without words has none and links with nothing. Ids are whole numbers;
    rows without one keep none. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    profiles = stored(_profiles(texts, _frequencies(texts)), "profiles")
    groups = profiles.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members"))
    apart = _apart(_postings(profiles, groups), 0)
    release_shuffles(texts)
    points, links, known = profiles.select("id", "point"), None, 0
    for turn in itertools.count(1):
        new = _verified(_likeliest(apart.rows), points, texts)
        links = new if links is None else links.unionByName(new)
        more = new.count()
        if more <= known / 50:
            break
        known += more
        parts = components(links)
        now = apart.rows.drop("component", "before", "lead").join(parts.withColumnRenamed("node", "id"), "id", "left")
        now = now.select("key", "n", "id", F.coalesce("component", "id").alias("component"), "common")
        spent, apart = apart, _apart(now, turn)
        spent.remove()
    indexed = apart.rows.drop("before", "lead", "common").join(points, "id").repartition("key").sortWithinPartitions("key", "n", "id")
    rest = _verified(indexed.mapInArrow(_boxes, "a long, b long").distinct(), points, texts)
    parts = components(links.unionByName(rest))

    named = groups.join(parts.withColumnRenamed("node", "first"), "first", "left").where("members > 1 OR component IS NOT NULL")
    named = stored(named.select("n", "s1", "s2", F.coalesce("component", "first").alias("component_id")), "components")
    found = profiles.select("id", "n", "s1", "s2").join(named, ["n", "s1", "s2"], "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
