"""Vector codes against a plain recomputation in one process."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from literalake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def plain(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for c in cut:
            for p, part in enumerate(c):
                members[p, nearest(p, part)[1]].append(part)
        for (p, k), group in members.items():
            books[p][k] = tuple(sum(x) // len(group) for x in zip(*group))
    coded = {}
    for (i, _, label), c in zip(kept, cut):
        found = [nearest(p, part) for p, part in enumerate(c)]
        coded[i] = ("".join(f"{k:02x}" for _, k in found), sum(e for e, _ in found), label)
    return coded, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


@pytest.mark.parametrize("rounds, residents", [(0, 1000), (2, 1000), (3, 20)])
def test_codes_equal_plain_lloyd(spark, monkeypatch, rounds, residents):
    monkeypatch.setattr(vector_codes, "RESIDENTS", residents)
    rng = random.Random(13)
    vectors = [[rng.choice([0.0, -0.5, 0.25]) + rng.gauss(0, 0.05) for _ in range(8)] for _ in range(120)]
    rows = [(i * 3, vectors[i // 2] if i % 9 == 0 else vectors[i], None if i % 5 == 0 else i % 3) for i in range(120)]
    rows += [(900, None, 1), (901, [], 1), (902, [None] + [0.0] * 7, 1), (903, [float("nan")] + [0.0] * 7, 1), (904, [float("-inf")] + [0.0] * 7, 1)]
    # What Spark stores are 32-bit floats.
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    want, digest = plain([(r.vec_id, r.embedding, r.label) for r in table.collect()], 4, 10, rounds)
    codes = vector_codes.compress(table, parts=4, entries=10, rounds=rounds)
    found = vector_codes.with_label_error(codes.rows).collect()
    assert {r.id: (r.code, r.error, r.label) for r in found} == want
    assert codes.digest() == digest
    sums = defaultdict(int)
    for _, error, label in want.values():
        sums[label] += error
    assert all(r.label_error == sums[r.label] for r in found)


def test_odd_tables(spark):
    empty = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(empty.rows).collect() == []
    again = spark.createDataFrame([(1, [1.0] * 16, 1, "x")] * 3 + [(None, [3e38] * 16, None, "x")], SCHEMA)
    rows = vector_codes.compress(again).rows.collect()
    assert len(rows) == 4 and all(r.error == 0 for r in rows)
    mixed = again.unionAll(spark.createDataFrame([(2, [1.0] * 8, 1, "x")], SCHEMA))
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(mixed)
