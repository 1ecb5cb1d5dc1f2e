"""Packing documents into training sequences of fixed length: concatenate and cut.

All documents form one stream of tokens. A first pass tokenizes them and adds up the
tokens of every partition; prefix sums over those totals give each document its place in
the stream, and the second pass cuts the stream into windows. Only the last window is
short, and each piece records where it came from and where it went.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from literalake.llm import pretokens
from literalake.llm.tables import stored, text_or_empty

#: Closes every document in the stream.
END_ID = 1


def token_stream(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Every document's ids (binary, little-endian 32-bit) with its place in its own partition, written down.

    The written table fixes order and partition for good, whatever is computed again later.
    """
    vocabulary = pretokens.read_vocabulary(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, merger = TaskContext.get().partitionId(), 0, pretokens.pieces(vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows = batch.slice(k, 500)
                ids = [merger.encode(t) + end for t in rows.column(1).to_pylist()]
                ends = at + np.cumsum([len(x) // 4 for x in ids])
                starts = np.concatenate([[at], ends[:-1]])
                at = int(ends[-1])
                columns = [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(encoded, f"id {kind}, part int, start long, ids binary"), "tokens")


def pack(
    docs: DataFrame, tokenizer: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per piece of a document in a sequence.

    id, start (ids of its document before it), length, ids_crc32, doc_tokens (with the end
    id), sequence_id, offset in that sequence and, ``with_ids``, the ids (binary). A null or empty text is one
    end id. Repeated rows are packed each. An empty table gives no pieces.
    """
    stream = token_stream(docs, tokenizer, id_col, text_col)
    totals = stream.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            source: list[int] = []
            for row, (at, ids) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                n, begin = len(ids) // 4, 0
                while begin < n:
                    sequence, offset = divmod(at + begin, length)
                    size = min(length - offset, n - begin)
                    piece = ids[4 * begin : 4 * (begin + size)]
                    out.append((begin, size, zlib.crc32(piece), n, sequence, offset, piece)[: len(names) - 1])
                    source.append(row)
                    begin += size
            columns = [pa.array(c, k) for c, k in zip(zip(*out), [*[pa.int64()] * 6, pa.binary()])]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names)

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    placed = stream.join(F.broadcast(bases), "part").select("id", (F.col("base") + F.col("start")).alias("at"), "ids")
    kind = stream.schema["id"].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"`{n}` {'binary' if n == 'ids' else 'long'}" for n in names[1:])])
    return placed.mapInArrow(cut, schema)
