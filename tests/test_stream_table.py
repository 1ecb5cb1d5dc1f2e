"""Compaction of the landed stream and its retention, on events made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from literalake.session import RunFolder, path_exists
from literalake.sources.releases import current_release, release
from literalake.streaming import stream_table
from literalake.streaming.ingest import ingest_events, line_stream
from literalake.streaming.stream_table import compact_stream, expire_stream, expired_folders, read_stream_table
from test_replay import event


class Stream:
    def __init__(self, spark, name):
        self.spark, run = spark, RunFolder.create(spark, name)
        self.inbox, self.ckpt, self.sink, self.rejects, self.compacted = (run.path(p) for p in ("inbox", "ckpt", "sink", "rejects", "compacted"))

    def land(self, *events):
        """One delivery: (number, day in March 2025, municipality) for each event."""
        rows = [(dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), "f", event(n, event_date=f"2025-03-{day:02d}", id_municipio=str(place))) for n, day, place in events]
        self.spark.createDataFrame(rows, "received_at timestamp, inbox_file string, line string").repartition(3).write.mode("append").parquet(self.inbox)
        ingest_events(line_stream(self.spark, self.inbox), self.ckpt, self.sink, self.rejects)

    def ids(self):
        return sorted(r.event_id for r in read_stream_table(self.spark, self.sink, self.compacted).collect())

    def compact(self):
        return {r.event_date.day: (r.rows, r.files_before, r.files_after) for r in compact_stream(self.spark, self.sink, self.compacted).collect()}


def test_crowded_dates_are_cut_along_municipalities(spark, monkeypatch):
    monkeypatch.setattr(stream_table, "ROWS_PER_FILE", 100)
    # So few rows would else meet in one task.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    s = Stream(spark, "crowded")
    s.land(*[(n, 1, 5 if n % 3 else n % 10) for n in range(280)], (900, 2, 1))
    s.land(*[(n, 1, n % 10) for n in range(300, 320)])
    result = s.compact()
    for k, v in before.items():
        spark.conf.set(k, v) if v else spark.conf.unset(k)
    assert result[2] == (1, 1, 1) and result[1][0] == 300 and 2 <= result[1][2] <= 3
    rows = read_stream_table(spark, s.sink, s.compacted).where("event_date = '2025-03-01'")
    ranges = rows.groupBy(F.input_file_name()).agg(F.min("id_municipio").alias("low"), F.max("id_municipio").alias("high"), F.count("*").alias("n"))
    files = sorted((r.low, r.high, r.n) for r in ranges.collect())
    assert all(a[1] <= b[0] for a, b in zip(files, files[1:])) and all(n < 200 for _, _, n in files)


def test_retention_reaches_partitions_of_earlier_runs(spark):
    s = Stream(spark, "retention")
    s.land((1, 1, 1), (2, 10, 1))
    s.compact()
    s.land((3, 2, 1), (4, 11, 1))
    as_of = dt.date(2026, 3, 5)
    going = expired_folders(spark, s.sink, s.compacted, as_of)
    assert sorted(f.rsplit("=", 1)[1] for f in going) == ["2025-03-01", "2025-03-01", "2025-03-02"]
    assert s.ids() == ["ev-1", "ev-2", "ev-3", "ev-4"]
    expire_stream(spark, s.compacted, as_of)
    assert s.ids() == ["ev-2", "ev-4"] and all(path_exists(spark, f) for f in going)
    s.land((5, 3, 1), (6, 12, 1))
    s.compact()
    expire_stream(spark, s.compacted, dt.date(2025, 6, 1))
    assert s.ids() == ["ev-2", "ev-4", "ev-6"]


def test_a_compaction_that_breaks_off_changes_nothing(spark, monkeypatch):
    s = Stream(spark, "broken-compaction")
    s.land((1, 1, 1), (2, 1, 2))

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(stream_table, "release", fail)
    with pytest.raises(RuntimeError):
        s.compact()
    assert s.ids() == ["ev-1", "ev-2"]
    monkeypatch.undo()
    s.compact()
    assert s.ids() == ["ev-1", "ev-2"]


def test_readers_see_whole_records(spark):
    folder = RunFolder.create(spark, "records").path("x")
    assert current_release(spark, folder) is None
    assert [release(spark, folder, {"n": n, "name": "é"}) for n in range(3)] == [1, 2, 3]
    assert current_release(spark, folder) == {"n": 2, "name": "é"}
