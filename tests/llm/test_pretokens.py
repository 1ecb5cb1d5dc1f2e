"""Pre-tokens and ids against the tokenizer library, on random strings of all kinds of code points."""

import random

import numpy as np
from tokenizers import Tokenizer

from literalake.llm import pretokens


def test_ids_equal_the_library_on_any_code_points(tokenizers):
    path = str(tokenizers / "byte_bpe_50k.json")
    library, merger = Tokenizer.from_file(path), pretokens.pieces(pretokens.read_vocabulary(path))
    rng = random.Random(8)
    # Letters, numbers and signs of recent Unicode versions, and code points that none has assigned.
    ranges = [(32, 127), (0x80, 0x3000), (0x10D40, 0x10D90), (0x1C80, 0x1C90), (0xA7C0, 0xA7E0), (0x2FA20, 0x32400), (0xE000, 0x110000)]
    for _ in range(20_000):
        text = "".join(rng.choice(["'", "'s", "'ll", " ", "a", "7", "\n", chr(rng.randrange(*rng.choice(ranges)))]) for _ in range(rng.randint(1, 12)))
        assert np.frombuffer(merger.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)
