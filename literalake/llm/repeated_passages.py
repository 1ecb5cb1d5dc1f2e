"""Passages that an earlier document already has, byte for byte, and the texts without them.

A suffix array sorts all positions of a corpus by what follows them; here Spark ranks
positions by growing lengths instead and drops those that turn out unique:

1. Positions rank by the ``GRAM`` bytes that start there. Of every window of ``length``
   bytes only its least-ranked position is used, so equal windows use equal positions and
   most positions are never written.
2. Positions with equal rank are ranked again by all the windows they stand for at once. If
   an earlier document has the same, they are all repeats.
3. Where that leaves several different surroundings, the windows rank one by one at full
   length, past which no longer match matters.

Ranks are 64-bit hashes, compared only among positions whose shorter rank agrees.

A phrase that many documents share would give all its positions to one task. Such phrases
are spread over ``SHARES`` tasks by document: what a share of them already shows to be a
repeat is one, and the first document of each share meets those of the others afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm.stretches import StretchHashes
from literalake.llm.tables import run_starts, short_lived_shuffles, stored, text_or_empty

LENGTH, GRAM = 50, 20
#: Bytes of a text that are ranked at once; longer texts are taken piece by piece.
BLOCK = 1 << 20
#: Phrases found ``CROWD`` times among some ``SAMPLE`` documents (one in fifty) are spread over tasks, the ``PHRASES``
#: most frequent at most. This decides where positions are compared, not whether.
SAMPLE, CROWD, PHRASES, SHARES = 5_000, 100, 10_000, 32
#: A place is the first byte of its first window, whether its phrase is crowded, and the number of windows less one.
_FIRST, _CROWDED, _COUNT = 20, 1 << 19, (1 << 19) - 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _share(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What to add to the rank of a crowded phrase, so that its documents are dealt to ``SHARES`` groups."""
    mixed = (ids.view(np.uint64) ^ keys.view(np.uint64)) * _SPREAD
    return ((mixed >> np.uint64(40)) % np.uint64(SHARES) + np.uint64(1)) * _SPREAD


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Rank, surroundings, first window and number of windows of every position that stands for some."""
    ranks, windows = StretchHashes(data), len(data) - length + 1
    gram = ranks.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    width, span = length - GRAM + 1, 1
    least = np.arange(len(gram))
    while span < width:
        step = min(span, width - span)
        a, b = least[:-step], least[step:]
        least = np.where(gram[a] <= gram[b], a, b)
        span += step
    first = run_starts(least)
    count = np.diff(np.append(first, windows))
    return gram[least[first]], ranks.of(first, first + count + length - 1), first, count


def _positions(length: int, crowded: np.ndarray):
    """The ranked positions of every text; ``crowded`` holds the ranks of phrases to spread, in order, and is never empty."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = _share(batch.column("id").to_numpy(), batch.column("key").to_numpy())
            for doc, key, share, text in zip(batch.column("id"), batch.column("key"), shares, batch.column("text").to_pylist()):
                whole = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                for at in range(0, max(0, len(whole) - length + 1), BLOCK):
                    gram, around, first, count = _anchors(whole[at : at + BLOCK + length - 1], length)
                    crowd = crowded[np.searchsorted(crowded[:-1], gram)] == gram
                    place = ((first + at) << _FIRST) | (crowd * _CROWDED) | (count - 1)
                    ranks = [pa.array(v.view(np.int64)) for v in (np.where(crowd, gram + share, gram), around)]
                    yield pa.RecordBatch.from_arrays([*ranks, pa.repeat(doc, len(gram)), pa.repeat(key, len(gram)), pa.array(place)], ["gram", "around", "id", "key", "place"])

    return listed


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge positions of equal rank: repeats of an earlier document, open cases, or neither (left out).

    Expects rows sorted by gram, around and id. A rank that all documents share streams
    through; only the rows of its first surroundings' first document wait for the next. Of a
    crowded phrase only a share is seen here, so all that is no repeat is an open case.
    """
    gram = around = owner = None
    mixed, waiting = False, []
    for batch in batches:
        if not batch.num_rows:
            continue
        g, a, ids = (batch.column(c).to_numpy() for c in ("gram", "around", "id"))
        new_gram = np.append(g[0] != gram, g[1:] != g[:-1])
        new_around = new_gram | np.append(a[0] != around, a[1:] != a[:-1])
        start = np.maximum.accumulate(np.where(new_around, np.arange(len(g)), -1))
        least = np.where(start >= 0, ids[start], owner if owner is not None else ids[0])
        repeat = ids > least
        # A gram is mixed from its second surroundings on; its first ones learn that from what follows.
        group = np.cumsum(new_gram)
        crowd = batch.column("place").to_numpy() & _CROWDED > 0
        kinds = np.bincount(group, new_around + 2 * crowd, group[-1] + 1)
        carried_on = not new_gram[0]
        if carried_on:
            kinds[0] += 2 if mixed else 1
            if kinds[0] > 1:
                yield from waiting
                waiting = []
        else:
            waiting = []
        last = group == group[-1]
        open_case = ~repeat & (kinds[group] > 1)
        rows = batch.append_column("open", pa.array(open_case))
        out = rows.filter(pa.array(repeat | open_case))
        if out.num_rows:
            yield out
        if group[-1]:
            waiting = []
        if kinds[-1] <= 1:
            held = rows.filter(pa.array(~repeat & last))
            if held.num_rows:
                column = held.schema.get_field_index("open")
                waiting.append(held.set_column(column, "open", pa.array([True] * held.num_rows)))
        gram, around, owner, mixed = g[-1], a[-1], least[-1], bool(kinds[-1] > 1)


def _covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth)[:-1] > 0


def _windows(length: int):
    """Every window of the open positions, ranked at full length; ``spot`` is twice its start, plus one if its phrase is crowded."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = _share(batch.column("id").to_numpy(), batch.column("key").to_numpy())
            for doc, key, share, text, places in zip(batch.column("id"), batch.column("key"), shares, *(batch.column(c).to_pylist() for c in ("text", "open"))):
                whole = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                place = np.array(places, np.int64)
                for at in np.unique((place >> _FIRST) // BLOCK * BLOCK).tolist():
                    own = place[(place >> _FIRST) // BLOCK * BLOCK == at]
                    first, count = (own >> _FIRST) - at, (own & _COUNT) + 1
                    start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                    crowd = np.repeat(own & _CROWDED > 0, count)
                    rank = StretchHashes(whole[at : at + BLOCK + length - 1]).of(start, start + length)
                    rank = np.where(crowd, rank + share, rank).view(np.int64)
                    columns = [pa.array(rank), pa.repeat(doc, len(rank)), pa.repeat(key, len(rank)), pa.array((start + at) * 2 + crowd)]
                    yield pa.RecordBatch.from_arrays(columns, ["rank", "id", "key", "spot"])

    return ranked


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that a smaller id has too; expects rows sorted by rank and id.

    The first document of a share of a crowded phrase comes out as well, with the rank that
    the other shares know it by.
    """
    rank = owner = None
    for batch in batches:
        if not batch.num_rows:
            continue
        r, ids, keys, spot = (batch.column(c).to_numpy() for c in ("rank", "id", "key", "spot"))
        start = np.maximum.accumulate(np.where(np.append(r[0] != rank, r[1:] != r[:-1]), np.arange(len(r)), -1))
        least = np.where(start >= 0, ids[start], owner if owner is not None else ids[0])
        later = ids > least
        out = later | (spot & 1 > 0)
        common = (r.view(np.uint64) - _share(ids, keys)).view(np.int64)
        columns = [pa.array(common[out], mask=later[out]), *(pa.array(v[out]) for v in (ids, keys, spot >> 1))]
        yield pa.RecordBatch.from_arrays(columns, ["rank", "id", "key", "start"])
        rank, owner = r[-1], least[-1]


def _kept(length: int):
    """Texts without their repeated bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places, starts in zip(*(batch.column(c).to_pylist() for c in ("text", "places", "starts"))):
                raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                place, single = np.array(places or [], np.int64), np.array(starts or [], np.int64)
                first = np.concatenate([place >> _FIRST, single])
                end = np.concatenate([(place >> _FIRST) + (place & _COUNT), single]) + length
                gone = _covered(len(raw), first, end)
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans and kept (the remaining UTF-8 bytes).

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with
    a smaller id. Repeats inside one document stay. Matches are judged on the input texts, so
    the result does not depend on any order of removal. Null texts are empty and lose
    nothing. Ids are whole numbers. Rows that share an id are judged each by its own text and
    take nothing from one another; rows without an id neither lose bytes nor take any. Other
    columns are ignored.
    """
    texts = _keyed(docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")))
    with short_lived_shuffles(docs.sparkSession):
        places = _judged_positions(texts, length)
        starts = _repeated_windows(texts.join(places.where(F.size("open") > 0).select("id", "key", "open"), ["id", "key"]), length)
    repeats = places.select("id", "key", "places").join(starts, ["id", "key"], "left")
    found = texts.join(repeats, ["id", "key"], "left").select("id", "text", "places", "starts")
    kept = found.mapInArrow(_kept(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_col)


def _keyed(texts: DataFrame) -> DataFrame:
    """The texts with a ``key`` that tells different texts of one id apart; it is 0 where an id has one row."""
    shared = stored(texts.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("id IS NOT NULL AND rows > 1"), "shared_ids")
    if shared.isEmpty():
        return texts.select("id", F.lit(0).cast("long").alias("key"), "text")
    key = F.when(F.col("rows").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0)).alias("key")
    return texts.join(shared, "id", "left").select("id", key, "text")


_POSITION = "gram long, around long, id long, key long, place long"


def _crowded_phrases(texts: DataFrame, length: int) -> np.ndarray:
    """Ranks of the phrases that many documents of a sample share."""
    sample = texts.sample(min(1.0, SAMPLE / max(1, texts.count())), seed=1)
    counts = sample.mapInArrow(_positions(length, np.zeros(1, np.uint64)), _POSITION).groupBy("gram").count()
    often = counts.where(F.col("count") >= CROWD).orderBy(F.desc("count"), "gram").limit(PHRASES)
    return np.sort(np.array([0, *(r.gram for r in often.collect())], np.int64).view(np.uint64))


def _judged_positions(texts: DataFrame, length: int) -> DataFrame:
    """Per document, the positions whose windows all repeat an earlier one, and the open cases."""
    texts = texts.where("id IS NOT NULL")
    ranked = texts.mapInArrow(_positions(length, _crowded_phrases(texts, length)), _POSITION)
    ranked = ranked.repartition("gram").sortWithinPartitions("gram", "around", "id")
    judged = ranked.mapInArrow(_repeats, f"{_POSITION}, open boolean")
    kinds = {"places": ~F.col("open"), "open": F.col("open")}
    return stored(judged.groupBy("id", "key").agg(*[F.collect_list(F.when(test, F.col("place"))).alias(c) for c, test in kinds.items()]), "places")


def _repeated_windows(unsure: DataFrame, length: int) -> DataFrame:
    """Per document, the starts of single windows that an earlier document has too."""

    def judged(windows: DataFrame) -> DataFrame:
        return windows.repartition("rank").sortWithinPartitions("rank", "id").mapInArrow(_later, "rank long, id long, key long, start long")

    sure, first = F.when(F.col("rank").isNull(), F.col("start")), F.when(F.col("rank").isNotNull(), F.struct("rank", "start"))
    found = judged(unsure.mapInArrow(_windows(length), "rank long, id long, key long, spot long"))
    found = stored(found.groupBy("id", "key").agg(F.collect_list(sure).alias("starts"), F.collect_list(first).alias("first")), "windows")
    firsts = found.select("id", "key", F.inline("first")).select("rank", "id", "key", (F.col("start") * 2).alias("spot"))
    met = judged(firsts).groupBy("id", "key").agg(F.collect_list("start").alias("starts"))
    both = found.select("id", "key", "starts").unionByName(met)
    return stored(both.groupBy("id", "key").agg(F.flatten(F.collect_list("starts")).alias("starts")), "starts")
