"""Token counts without merging most words: the whole-token shortcut.

Once, before any document is read, every vocabulary string is tokenized by itself. Those
that come back as a single pre-token and a single id are proven whole: wherever a text has
such a pre-token it counts as one token. Only the other pre-tokens are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm import pretokens
from literalake.llm.tables import text_or_empty


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """Vocabulary strings proven to encode alone as one token."""
    found, merger = set(), pretokens.Pieces(vocabulary)
    for token, rank in merger.ranks.items():
        try:
            text = token.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if len(pretokens.split(text)) == 1 and merger[text] == rank.to_bytes(4, "little"):
            found.add(text)
    return frozenset(found)


class _Lengths(dict):
    """Tokens of each pre-token: 1 for the whole ones, merged when first seen for the rest."""

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        self._whole, self._merger = whole, pretokens.pieces(vocabulary)
        super().__init__(dict.fromkeys(whole, 1))

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self._merger._merge.encode_ordinary(piece))
        return n

    def count(self, text: str) -> int:
        if len(self) > len(self._whole) + pretokens.REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self._whole, 1))
        parts = self._merger.parts(text)
        return len(parts) // 2 + sum(sum(map(self.__getitem__, pretokens.split(p))) for p in parts[::2])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes (UTF-8) and n_tokens of the whole text.

    ``tokenizer`` is the path of a byte-level BPE file. Counts equal those of its library
    without added begin or end tokens; special strings inside a text count as one token.
    Null and empty texts have 0 of both. Rows may repeat, and other columns are ignored.
    """
    vocabulary = pretokens.read_vocabulary(tokenizer)
    whole = whole_tokens(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(vocabulary, whole)
        for batch in batches:
            n = [lengths.count(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
