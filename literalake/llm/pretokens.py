"""Byte-level BPE over pre-tokens: splitting a text as the tokenizer does, and each distinct piece merged once.

The tokenizer file is read on the driver and travels with the tasks (a vocabulary of fixed
size), so executors need no copy of it.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken
from tokenizers.pre_tokenizers import ByteLevel

#: Letters that follow an apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 200_000


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text, for the tasks."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library has it: Unicode versions differ in what they call a letter.

    The library cuts a text of all code points into runs of one class, and the first of each run is then tried
    beside a letter, a number and another sign.
    """
    library = ByteLevel(add_prefix_space=False)

    def kind(c: str) -> int:
        joined = (k for k, beside in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")) if len(library.pre_tokenize_str(beside + c)) == 1)
        return next(joined, _SPACE)

    table = np.zeros(0x110000, np.uint8)
    table[:0x80] = [kind(chr(c)) for c in range(0x80)]
    # No Unicode version has letters, numbers or blanks beyond these ranges.
    for first, end in ((0x80, 0xD800), (0xE000, 0x40000)):
        every = "".join(map(chr, range(first, end)))
        for _, (start, stop) in library.pre_tokenize_str(every):
            table[first + start : first + stop] = kind(every[start])
    return table


def split(text: str) -> list[str]:
    """The pre-tokens of ``text``: contractions, then words, numbers and other signs with one leading blank, then white space."""
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[codes]
    start = np.ones(len(codes) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=start[1:-1])
    last_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE))
    start[last_space] = True
    start[last_space[codes[last_space] == 32] + 1] = False
    marks = np.flatnonzero(codes[:-1] == 39)
    for p in marks[start[marks] & (kind[marks + 1] == _LETTER)].tolist():
        ending = next((c for c in CONTRACTIONS if text.startswith(c, p + 1)), None)
        if ending and start[p]:
            start[p + 1] = False
            start[p + 1 + len(ending)] = True
    cuts = np.flatnonzero(start).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class Pieces(dict):
    """From a pre-token to its ids, as little-endian 32-bit integers; merged when first seen."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        byte_of = _byte_letters()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        merged = [a + b for a, b in (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])]
        order = [spec["model"]["vocab"][t] for t in merged]
        if order != sorted(order):
            raise ValueError("the merges are not in the order of their ids")
        self.ranks = ranks
        self._merge = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._merge.encode_ordinary(piece), "<u4").tobytes()
        self[piece] = ids
        return ids

    def parts(self, text: str) -> list[str]:
        """``text`` cut at special tokens, which stand at the odd places."""
        if self._cut is None or not any(s in text for s in self.special):
            return [text]
        return self._cut.split(text)

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        out = []
        for k, part in enumerate(self.parts(text)):
            out.append(self.special[part] if k % 2 else b"".join(map(self.__getitem__, split(part))))
        return b"".join(out)


@lru_cache(maxsize=2)
def pieces(vocabulary: str) -> Pieces:
    return Pieces(vocabulary)


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}
