"""Rendezvous sharding: shares, slots, and what moves when shards come and go."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from literalake.llm import shards


def test_slots_sizes_and_growth(documents):
    texts = {i: None if i % 50 == 0 else f"é{i}" * (i % 7) for i in range(3000)}
    rows = shards.assign(documents(list(texts.items())).repartition(5), [1.0] * 8, grown=[1.0] * 9).collect()
    assert len(rows) == 3000
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        assert r.grown_shard in (r.shard, 8)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and all(280 < n < 470 for n in sizes.values())
    assert 230 < sum(r.grown_shard == 8 for r in rows) < 440
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))


def test_weights_and_removal(spark):
    ids = spark.range(20_000)
    won = ids.select("id", shards.shard_of(F.col("id"), [1, 3, 0]).alias("a"), shards.shard_of(F.col("id"), [1, 3, 4]).alias("b"))
    rows = won.collect()
    assert 4600 < sum(r.a == 0 for r in rows) < 5400 and not any(r.a == 2 for r in rows)
    assert 9600 < sum(r.b == 2 for r in rows) < 10400
    assert all(r.a == r.b for r in rows if r.b != 2)
    with pytest.raises(ValueError):
        shards.shard_of(F.col("id"), [0])


def test_odd_rows(spark, odd, documents):
    assert len({r.shard for r in shards.assign(odd.withColumn("doc_id", F.lit(None).cast("long")), [1, 1, 1]).collect()}) == 1
    twice = shards.assign(odd.unionAll(odd), [1, 1]).collect()
    assert len(twice) == 18 and len({(r.shard, r.slot) for r in twice}) == 18
    assert shards.assign(documents([]), [1, 1]).collect() == []


def test_written_shards_hold_whole_rows(spark, odd, workdir):
    shards.write_shards(odd, [1, 2, 1], f"{workdir}/shards")
    back = spark.read.parquet(f"{workdir}/shards")
    assert back.where(F.col("shard") != shards.shard_of(F.col("doc_id"), [1, 2, 1])).count() == 0
    assert sorted(map(str, back.select(odd.columns).collect())) == sorted(map(str, odd.collect()))
