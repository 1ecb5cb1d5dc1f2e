"""SentencePiece encoding and decoding of texts of any length, by a scan over chunks.

A byte-pair encoding is the only way to cut a text into pieces such that each piece and each
pair of neighbours encodes as itself. That makes it a best path whose steps weigh nothing
when neighbours agree and minus infinity when they do not, and a best path can be computed
in parallel: each chunk of a long text yields a max-plus matrix from the pieces that may
cross its left border to those that may cross its right one, the matrices of a document are
combined in order, and each chunk then traces its own pieces back between the two border
states. Where no piece of the vocabulary spans two letters, every path is cut, so matrices
are small and only stretches without such places need the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from literalake.llm.tables import text_or_empty

#: Letters of a chunk.
CHUNK = 1 << 16
SPACE = "▁"
_REMEMBERED = 200_000
#: Texts that a task holds as Python objects at a time.
_HELD = 64
_START = (-1, 0)


class Codec(dict):
    """Ids of text stretches that no piece crosses, encoded when first seen."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.name != "identity" or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only byte-pair models without normalisation are supported")
        self.pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        self.longest = max(map(len, self.pieces))
        joined = {piece[k : k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        letters = sorted(set("".join(joined)))
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = range(1, len(letters) + 1)
        self.joins = np.zeros((len(letters) + 1,) * 2, bool)
        for a, b in joined:
            self.joins[self.letter[ord(a)], self.letter[ord(b)]] = True
        self.agreed: dict[tuple[str, str], bool] = {}

    def __missing__(self, stretch: str) -> list[int]:
        # A line break is no part of any longer piece, so what follows it encodes as if it stood inside a text.
        self[stretch] = ids = self.library.encode("\n" + stretch)[2:]
        return ids

    def cuts(self, text: str) -> np.ndarray:
        """Places that no piece crosses, both ends included."""
        kind = self.letter[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return np.concatenate([[0], np.flatnonzero(~self.joins[kind[:-1], kind[1:]]) + 1, [len(text)]])

    def encode(self, text: str) -> list[int]:
        """Ids of a stretch that starts and ends at cuts."""
        if len(self) > _REMEMBERED:
            self.clear()
        cuts = self.cuts(text).tolist() if text else []
        return [i for a, b in zip(cuts, cuts[1:]) for i in self[text[a:b]]]

    def agree(self, a: str, b: str) -> bool:
        """Whether two neighbouring pieces stay as they are when encoded together."""
        if a == "":
            return len(self._apart(b)) == 1
        if (a, b) not in self.agreed:
            if len(self.agreed) > _REMEMBERED:
                self.agreed.clear()
            self.agreed[a, b] = self._apart(a + b) == [*self._apart(a), *self._apart(b)] and len(self._apart(b)) == 1 == len(self._apart(a))
        return self.agreed[a, b]

    def _apart(self, text: str) -> list[str]:
        """The pieces of ``text`` as strings; a letter outside the vocabulary is one."""
        out: list[str] = []
        at = 0
        for i in self[text]:
            piece = self.library.id_to_piece(i)
            if not self.library.is_byte(i):
                out.append(text[at : at + len(piece)])
                at += len(piece)
            elif int(piece[3:5], 16) & 0xC0 != 0x80:
                out.append(text[at])
                at += 1
        return out


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def paths(c: Codec, text: str, start: int, end: int, enter: tuple[int, int]) -> dict[tuple[int, int], tuple]:
    """All pieces reachable in ``text[start:end]`` from the piece ``enter`` = (begin, end), each with the one before it.

    A piece that begins before ``end`` may reach past it; those and the ones that end there are the exits.
    """
    found: dict[tuple[int, int], tuple] = {enter: ()}
    ending: dict[int, list[tuple[int, int]]] = {max(enter[1], start): [enter]}
    for at in range(max(enter[1], start), end):
        for before in ending.pop(at, []):
            left = text[before[0] : before[1]] if before[0] >= 0 else ""
            for size in range(1, min(c.longest, len(text) - at) + 1):
                piece = text[at : at + size]
                if (size == 1 or piece in c.pieces) and (at, at + size) not in found and c.agree(left, piece):
                    found[at, at + size] = before
                    ending.setdefault(at + size, []).append((at, at + size))
    return found


def scan(c: Codec, text: str, chunk: int = CHUNK) -> list[list[int]]:
    """Ids of each chunk of a stretch, through the matrices of the chunks."""
    borders = [*range(0, len(text), chunk), len(text)]
    entries, matrices = [_START], []
    for a, b in zip(borders, borders[1:]):
        matrix = {}
        for enter in entries:
            found = paths(c, text, a, b, enter)
            matrix[enter] = {p for p in found if p[1] >= b and p[0] < b}
        matrices.append(matrix)
        entries = sorted(set().union(*matrix.values()))
    exits = {(len(text) - k, len(text)) for k in range(1, c.longest + 1)}
    states = []
    for matrix in reversed(matrices):
        exits = {e for e in exits if any(e in out for out in matrix.values())}
        states.append(min(exits))
        exits = {enter for enter, out in matrix.items() if states[-1] in out}
    states = [_START, *reversed(states)]
    out = []
    for a, b, enter, leave in zip(borders, borders[1:], states, states[1:]):
        found, ids = paths(c, text, a, b, enter), []
        while leave != enter:
            ids.append(c[text[leave[0] : leave[1]]])
            leave = found[leave]
        out.append([i for piece in reversed(ids) for i in piece])
    return out


def _chunks(frames: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    """Long texts in chunks whose borders stand at cuts; a chunk without any is as long as its stretch."""
    for frame in frames:
        for row, key, text in zip(frame.row, frame.id, frame.text):
            text = SPACE + text.replace(" ", SPACE)
            cuts = codec(model).cuts(text)
            borders = np.unique(cuts[np.minimum(np.searchsorted(cuts, np.arange(0, len(text) + CHUNK, CHUNK)), len(cuts) - 1)]).tolist()
            rows = [(row, key, k, text[a:b]) for k, (a, b) in enumerate(zip(borders, borders[1:]))]
            yield pd.DataFrame(rows, columns=["row", "id", "chunk", "text"])


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: texts and ids take many times more room as Python objects than in a batch."""
    for batch in batches:
        yield from (batch.slice(k, _HELD) for k in range(0, batch.num_rows, _HELD))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk of a text: row, id, chunk (from 0) and ids, equal to the library's for the whole text.

    ``model`` is the content of a byte-pair model file. Only texts over ``CHUNK`` letters have
    several chunks, which then spread over the tasks. Null and empty texts have one chunk
    without ids. ``row`` numbers the input rows, so ids may repeat or be null.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    short = rows.where(F.char_length("text") < CHUNK).select("row", "id", F.lit(0).alias("chunk"), F.concat(F.when(F.col("text") != "", SPACE).otherwise(""), F.replace("text", F.lit(" "), F.lit(SPACE))).alias("text"))
    # Long texts have negative numbers, so the two parts of the table never share one.
    long = rows.where(F.char_length("text") >= CHUNK).withColumn("row", -1 - F.col("row"))
    long = long.mapInPandas(lambda frames: _chunks(frames, model), f"row long, id {kind}, chunk int, text string")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in _few(batches):
            texts = batch.column("text").to_pylist()
            ids = [c.encode(t) if len(t) <= CHUNK or len(c.cuts(t)) > 2 else [i for part in scan(c, t) for i in part] for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.list_(pa.int32()))], ["row", "id", "chunk", "ids"])

    schema = f"row long, id {kind}, chunk int, ids array<int>"
    both = short.mapInArrow(encoded, schema).unionByName(long.repartition("row", "chunk").mapInArrow(encoded, schema))
    return both.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The texts of :func:`encode`'s rows: id and text, chunks decoded apart and joined in order.

    A text comes back as it was, but that the sign U+2581 has become a blank.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = codec(model).library
        known = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.encode() for i, p in enumerate(map(library.id_to_piece, range(len(library))))]
        for batch in _few(batches):
            found = batch.column("ids").to_pylist()
            text = [b"".join([known[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ") for ids in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "chunk")), pa.array(map(len, found), pa.int64()), pa.array(text, pa.string())], ["row", "id", "chunk", "n", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    parts = encoded.withColumnRenamed(id_col, "id").mapInArrow(decoded, f"row long, id {kind}, chunk int, n long, text string")
    whole = parts.groupBy("row", "id").agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"), F.sum("n").alias("n_tokens"))
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "")
    return whole.select(F.col("id").alias(id_col), "n_tokens", F.substring(text, 2, 2**31 - 1).alias("text"))
