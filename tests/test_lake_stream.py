"""Lake I/O round trips, the streaming ingest with its checkpoint, and plan shape."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from table_data import data_dir
from literalake.plans import catalog
from literalake.plans import literacy as L
from literalake.session import RunFolder
from literalake.sources.lake import (
    MissingSourceError,
    append_snapshot,
    expire_partitions,
    read_bronze,
    read_contract_csv,
    rebuild_table,
    replace_daily_snapshot,
    type_landed,
    validate_run_id,
)
from literalake.streaming import events as E
from literalake.streaming import monitors as M
from literalake.streaming.ingest import InvalidBatchError, done_files, ingest_events, line_stream, read_fail_mode_landing

AT = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_read_by_name(spark, workdir):
    write_csv(f"{workdir}/uf.csv", "rede,extra,ano,sigla_uf,serie," + ",".join(c for c, _ in L.UF.fields[4:]) + "\n"
              + 'Publica,x,2024, sp,"2 ano",' + ",".join(['"52,5"'] + [""] * 10) + "\n")
    df = type_landed(read_contract_csv(spark, f"{workdir}/uf.csv", L.UF), L.UF)
    row = df.first()
    assert df.columns == L.UF.columns
    assert (row.ano, row.sigla_uf, row.rede, row.taxa_alfabetizacao, row.media_portugues) == (2024, " sp", "Publica", "52,5", None)
    write_csv(f"{workdir}/bad.csv", "ano,rede\n2024,Publica\n")
    with pytest.raises(MissingSourceError, match="media_portugues, proporcao_aluno_nivel_0"):
        read_contract_csv(spark, f"{workdir}/bad.csv", L.UF)
    with pytest.raises(MissingSourceError):
        read_contract_csv(spark, f"{workdir}/absent.csv", L.UF)


def test_snapshot_runs_replace_only_themselves(spark, workdir):
    with pytest.raises(ValueError):
        validate_run_id("bad id/..")
    schema = L.UF.bronze_schema()
    one = spark.createDataFrame([(2024, "SP", "2 ano", "Publica", *["1"] * 11)], schema)
    two = spark.createDataFrame([(2024, "RJ", "2 ano", "Publica", *["1"] * 11), (2025, "RJ", "2 ano", "Publica", *["1"] * 11)], schema)
    path = f"{workdir}/bronze/uf"
    assert append_snapshot(one, path, "007", AT, "csv_snapshot") == 1
    assert append_snapshot(two, path, "r2", AT, "csv_snapshot") == 2
    assert append_snapshot(one, path, "007", AT, "csv_snapshot") == 1  # rerun replaces run 007 only
    got = read_bronze(spark, path, L.UF)
    assert sorted((r._run_id, r.sigla_uf) for r in got.collect()) == [("007", "SP"), ("r2", "RJ"), ("r2", "RJ")]


def test_replace_daily_snapshot(spark, workdir):
    path = f"{workdir}/daily"
    rows = lambda n: spark.createDataFrame([(i,) for i in range(n)], "v int")
    replace_daily_snapshot(rows(3), path, dt.date(2025, 1, 1))
    replace_daily_snapshot(rows(2), path, dt.date(2025, 1, 2))
    replace_daily_snapshot(rows(1), path, dt.date(2025, 1, 2))
    counts = {r.ingest_date: r["count"] for r in spark.read.parquet(path).groupBy("ingest_date").count().collect()}
    assert counts == {dt.date(2025, 1, 1): 3, dt.date(2025, 1, 2): 1}
    replace_daily_snapshot(rows(0), path, dt.date(2025, 1, 2))
    assert spark.read.parquet(path).count() == 3


def test_rebuild_refuses_bronze(spark, workdir):
    df = spark.createDataFrame([(1, "a")], "ano int, v string")
    with pytest.raises(ValueError):
        rebuild_table(df, workdir, "bronze", "uf", ("ano",))
    assert rebuild_table(df, workdir, "silver", "uf", ("ano",)) == 1


def test_retention_expires_old_partitions(spark):
    run = RunFolder.create(spark, "retention-test")
    df = spark.createDataFrame([(dt.date(2025, 3, 14), 1), (dt.date(2025, 3, 15), 2)], "event_date date, v int")
    df.write.partitionBy("event_date").parquet(run.path("stream"))
    assert expire_partitions(spark, run, "stream", "event_date", dt.date(2026, 3, 15), 365) == ["2025-03-14"]
    assert [r.v for r in spark.read.parquet(run.path("stream")).collect()] == [2]


# Event lines below are made up for the test.
def event(i, eid=None):
    eid = eid or f"ev-{i}"
    return ('{"event_id":"%s","event_ts":"2025-03-01T10:00:0%dZ","event_date":"2025-03-01","ano":2025,"id_municipio":"1",'
            '"id_escola":"E1","id_aluno":"a%d","caderno":"C1","serie":"2 ano","rede":"Publica","presenca":"Presente",'
            '"preenchimento_caderno":"Preenchido","alfabetizado":"Sim","proficiencia":750.5,"peso_aluno":1}') % (eid, i, i)


def line_frame(spark, items, file="f1"):
    return spark.createDataFrame([(dt.datetime(2025, 3, 1, 10, 5, i, tzinfo=dt.timezone.utc), file, line) for i, line in enumerate(items)],
                                 "received_at timestamp, inbox_file string, line string")


def test_stream_consumes_each_line_once(spark):
    run = RunFolder.create(spark, "ingest-test")
    inbox, ckpt = run.path("inbox"), run.path("ckpt")
    line_frame(spark, [event(i) for i in range(5)] + ["  ", "not json"]).write.mode("append").parquet(inbox)
    first = ingest_events(line_stream(spark, inbox), ckpt, run.path("sink"), run.path("rejects"))
    assert (first.lines, first.landed, first.rejected) == (6, 5, 1)
    assert ingest_events(line_stream(spark, inbox), ckpt, run.path("sink"), run.path("rejects")).lines == 0
    line_frame(spark, [event(7), event(7)], "f2").write.mode("append").parquet(inbox)
    third = ingest_events(line_stream(spark, inbox), ckpt, run.path("sink"), run.path("rejects"))
    assert third.landed == 2
    rejects = spark.read.parquet(run.path("rejects")).collect()
    assert [r.reason for r in rejects] == ["malformed"]


def test_fail_mode_stops_on_repeated_id(spark):
    run = RunFolder.create(spark, "fail-test")
    inbox = run.path("inbox")
    line_frame(spark, [event(1), event(2, "dup"), event(3, "dup")]).write.mode("append").parquet(inbox)
    with pytest.raises(InvalidBatchError):
        ingest_events(line_stream(spark, inbox), run.path("ckpt"), run.path("sink"), on_invalid="fail")


def test_fail_mode_landing_stops_at_first_bad_file(spark):
    items = [("f1", event(1)), ("f1", "   "), ("f2", event(2, "x")), ("f2", event(3, "x")), ("f3", event(4))]
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 10, i, tzinfo=dt.timezone.utc), f, l) for i, (f, l) in enumerate(items)],
                               "received_at timestamp, inbox_file string, line string")
    landed = M.fail_mode_landing(df).collect()
    assert [(r.batch, r.event_id, r.proficiencia, r.peso_aluno) for r in landed] == [("f1", "ev-1", "750.5", "1")]
    ids = {(r.inbox_file, r.event_id): r.lines for r in M.guard_event_ids(df).collect()}
    assert ids == {("f2", "x"): 2}


def test_plans_stay_in_the_jvm_and_broadcast_the_directory(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    df = catalog._indicator(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for name in ("silver_students", "stream_monitor", "quarantine_event_stream"):
        out = getattr(catalog, name)(spark, folder)
        text = out._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_stream_aggregates_merge_over_restarts(spark):
    from literalake.streaming import aggregates as A
    from literalake.streaming import events as EV

    folder = os.path.join(data_dir(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/alunos_eventos.parquet").select("received_at", "inbox_file", "line")
    cut = lines.agg(F.median(F.unix_micros("received_at"))).first()[0]
    run = RunFolder.create(spark, "stream-aggregates")
    inbox = run.path("inbox")
    lines.where(F.unix_micros("received_at") <= cut).write.mode("append").parquet(inbox)
    A.dedup_events_stream(line_stream(spark, inbox), run.path("ck-dedup"), run.path("dedup"))
    A.hourly_counts_stream(line_stream(spark, inbox), run.path("ck-hourly"), run.path("hourly"))
    lines.where(F.unix_micros("received_at") > cut).write.mode("append").parquet(inbox)
    A.dedup_events_stream(line_stream(spark, inbox), run.path("ck-dedup"), run.path("dedup"))
    A.hourly_counts_stream(line_stream(spark, inbox), run.path("ck-hourly"), run.path("hourly"))

    accepted = EV.accepted_events(lines)
    want = sorted(tuple(r) for r in M.dedup_events_by_id(accepted).collect())
    got = sorted(tuple(r) for r in A.read_dedup_events(spark, run.path("dedup")).collect())
    assert got == want
    want = sorted(tuple(r) for r in M.hourly_event_counts(accepted).collect())
    got = sorted(tuple(r) for r in A.read_hourly_counts(spark, run.path("hourly")).collect())
    assert got == want


def test_backlog_equals_a_running_count(spark):
    # Made-up events: one per hour over three days, each delivered 30 minutes late;
    # on the second day one event arrives a day late.
    items = []
    for h in range(72):
        ts = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
        delay = dt.timedelta(days=1) if h == 30 else dt.timedelta(minutes=30)
        line = event(1).replace("2025-03-01T10:00:01Z", ts.strftime("%Y-%m-%dT%H:%M:%SZ"))
        items.append((ts + delay, "f", json.dumps(json.loads(line) | {"event_id": f"made-up-{h}"})))
    df = spark.createDataFrame(items, "received_at timestamp, inbox_file string, line string")
    rows = M.stream_backlog(df).collect()
    stamps = [(it[0], dt.datetime.fromisoformat(json.loads(it[2])["event_ts"].replace("Z", "+00:00"))) for it in items]
    for r in rows:
        end = r.window_end.replace(tzinfo=dt.timezone.utc)
        want = sum(1 for got, pub in stamps if pub < end) - sum(1 for got, pub in stamps if got < end)
        assert r.backlog == want


def test_backlog_counts_redeliveries_once_and_keeps_alerting_through_quiet_windows(spark):
    # Made-up events: two published at 10:00, delivered the next day, one of them twice.
    day = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    items = [(day, "f", event(1)), (day, "f", event(2)), (day + dt.timedelta(hours=1), "g", event(2))]
    df = spark.createDataFrame(items, "received_at timestamp, inbox_file string, line string")
    rows = M.stream_backlog(df, limit=1).orderBy("window_end").collect()
    assert sum(r.published for r in rows) == sum(r.delivered for r in rows) == 2
    assert len(rows) == 14 * 12 + 1 and [r.alert for r in rows] == [True] * (14 * 12) + [False]
    assert {(b.window_end - a.window_end).seconds for a, b in zip(rows, rows[1:])} == {300}


def test_text_inbox_files_are_consumed_once(spark):
    from literalake.streaming.ingest import text_inbox_stream

    run = RunFolder.create(spark, "text-inbox")
    inbox = run.path("inbox")
    os.makedirs(inbox, exist_ok=True)
    # Made-up JSONL inbox file: three events, a blank line and a cut-off line.
    with open(f"{inbox}/alunos-000001.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join([event(1), event(2), "", event(3)[:30], event(4)]) + "\n")
    stats = ingest_events(text_inbox_stream(spark, inbox), run.path("ckpt"), run.path("sink"), run.path("rejects"))
    assert (stats.landed, stats.rejected) == (3, 1)
    landed = spark.read.parquet(run.path("sink")).select("inbox_file", "received_at").distinct().collect()
    assert [r.inbox_file for r in landed] == ["alunos-000001.jsonl"] and landed[0].received_at is not None
    with open(f"{inbox}/alunos-000002.jsonl", "w", encoding="utf-8") as f:
        f.write(event(5) + "\n")
    again = ingest_events(text_inbox_stream(spark, inbox), run.path("ckpt"), run.path("sink"), run.path("rejects"))
    assert (again.lines, again.landed) == (1, 1)


def test_dedup_pre_reduces_before_the_shuffle(spark):
    from literalake.operators import latest_per_key

    # A third of the rows share one key; the plan must cut them per map task first.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, dt.datetime(2025, 1, 1), "r1") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int, _ingested_at timestamp, _run_id string")
    out = latest_per_key(df.repartition(6), ["k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert {r.k: r.v for r in out.collect()}["hot"] == 297


def test_dedup_deals_rows_out_before_it_sorts_them(spark):
    from literalake.operators import latest_per_key

    df = spark.range(1000).selectExpr("concat('k', id % 500) k", "id v", "timestamp'2025-01-01' _ingested_at", "'r1' _run_id").coalesce(1)
    out = latest_per_key(df, ["k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    # From the source upwards: no sort may stand below the shuffle that bounds its size.
    assert plan.rindex("Sort [") < plan.rindex("REBALANCE_PARTITIONS_BY_COL")
    assert sorted(r.v for r in out.collect()) == list(range(500, 1000))


def test_event_lines_of_one_file_are_dealt_out_before_the_parse(spark):
    from literalake.streaming.events import quarantine

    # Lines made up for the test.
    lines = spark.range(10).selectExpr("timestamp'2025-01-01' received_at", "concat('not json ', id) line").coalesce(1)
    judged = quarantine(lines)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Generate") < plan.rindex("REBALANCE_PARTITIONS_BY_COL")
    assert {(r.reason, r.line) for r in judged.collect()} == {("malformed", f"not json {i}") for i in range(10)}


def test_lines_are_searched_only_for_numbers_that_need_it(spark):
    # An expression that stands twice is worked out for every row, whatever its kind.
    assert str(E._as_written("proficiencia", F.col("line"))).count("regexp_extract") == 1


def test_fail_mode_stream_lands_files_before_the_bad_one(spark):
    run = RunFolder.create(spark, "fail-files")
    inbox = run.path("inbox")
    items = [("f1", event(1)), ("f2", event(2, "x")), ("f2", event(3, "x")), ("f3", event(4))]
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 10, i, tzinfo=dt.timezone.utc), f, l) for i, (f, l) in enumerate(items)],
                               "received_at timestamp, inbox_file string, line string")
    df.write.mode("append").parquet(inbox)
    for attempt in range(2):
        with pytest.raises(InvalidBatchError, match="f2"):
            ingest_events(line_stream(spark, inbox), run.path("ckpt"), run.path("sink"), on_invalid="fail")
        landed = spark.read.parquet(run.path("sink")).collect()
        assert [(r.batch, r.event_id) for r in landed] == [("f1", "ev-1")]


def test_fail_mode_commits_every_trigger_and_file_before_the_bad_one(spark):
    run = RunFolder.create(spark, "fail-triggers")
    inbox, sink, ckpt = run.path("inbox"), run.path("sink"), run.path("ckpt")
    deliveries = [[("f1", event(1)), ("f2", event(2))], [("f3", event(3))], [("in/f4", event(4)), ("f5", event(5)[:40]), ("f6", event(6))]]
    for i, items in enumerate(deliveries):
        rows = [(dt.datetime(2025, 3, 1 + i, 10, j, tzinfo=dt.timezone.utc), f, line) for j, (f, line) in enumerate(items)]
        spark.createDataFrame(rows, "received_at timestamp, inbox_file string, line string").coalesce(1).write.mode("append").parquet(inbox)
    for attempt in range(2):
        with pytest.raises(InvalidBatchError, match="f5"):
            ingest_events(line_stream(spark, inbox, max_files_per_trigger=1), ckpt, sink, on_invalid="fail")
        assert sorted(os.listdir(f"{ckpt}/commits"))[-2:] == ["0", "1"]
        assert {r.batch: r.batch_id for r in done_files(spark, f"{ckpt}/landed_files").collect()} == {"f1": 0, "f2": 0, "f3": 1, "in/f4": 2}
        landed = read_fail_mode_landing(spark, sink).collect()
        assert {(r.batch, r.event_id) for r in landed} == {("f1", "ev-1"), ("f2", "ev-2"), ("f3", "ev-3"), ("in/f4", "ev-4")}
        assert len(landed) == 4
    assert os.path.isdir(f"{sink}/batch=in%2Ff4/event_date=2025-03-01/ano=2025")


def test_a_backlog_is_taken_in_bounded_triggers(spark, monkeypatch):
    monkeypatch.setattr("literalake.streaming.ingest.TRIGGER_BYTES", 1000)
    run = RunFolder.create(spark, "bounded-triggers")
    for i in range(3):
        line_frame(spark, [event(i)], f"f{i}").write.mode("append").parquet(run.path("inbox"))
    stats = ingest_events(line_stream(spark, run.path("inbox")), run.path("ckpt"), run.path("sink"), run.path("rejects"))
    assert (stats.landed, stats.batches >= 3) == (3, True)


def test_missing_inbox_consumes_nothing(spark):
    from literalake.streaming.ingest import consume_inbox

    run = RunFolder.create(spark, "no-inbox")
    stats = consume_inbox(spark, run.path("inbox"), run.path("ckpt"), run.path("sink"), run.path("rejects"))
    assert (stats.lines, stats.batches) == (0, 0)
    line_frame(spark, [event(1)]).write.mode("append").parquet(run.path("inbox"))
    assert consume_inbox(spark, run.path("inbox"), run.path("ckpt"), run.path("sink"), run.path("rejects")).landed == 1
    assert consume_inbox(spark, run.path("inbox"), run.path("ckpt"), run.path("sink"), run.path("rejects")).lines == 0


def test_extract_range_rejects_bad_arguments(spark):
    from literalake.sources.lake import extract_range

    df = spark.createDataFrame([(2023, "a"), (2024, "b"), (2025, "c"), (None, "d")], "ano int, v string")
    with pytest.raises(ValueError):
        extract_range(df, ["ano", "v"], 2025, 2023)
    with pytest.raises(ValueError):
        extract_range(df, ["ano", "v"], 2023, 2024, -1)
    assert sorted(r.v for r in extract_range(df, ["ano", "v"], 2023, 2024).collect()) == ["a", "b"]


def test_csv_keeps_padding_line_breaks_and_order(spark, workdir):
    from literalake.sources.lake import export_sorted_csv, save_header_csv

    rows = [(k, f" {k % 7} ", "a\nb" if k == 3 else "x") for k in range(50)]
    df = spark.createDataFrame(rows, "n int, pad string, free string").repartition(8)
    save_header_csv(df, f"{workdir}/plain")
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{workdir}/plain")
    assert {(int(r.n), r.pad, r.free) for r in back.collect()} == set(rows)
    export_sorted_csv(df.drop("free"), f"{workdir}/sorted", ["pad", "n"])
    (part,) = [f for f in os.listdir(f"{workdir}/sorted") if f.startswith("part-")]
    with open(f"{workdir}/sorted/{part}", encoding="utf-8") as f:
        lines = [x.rstrip("\n").split(",") for x in f][1:]
    assert [(p, int(n)) for n, p in lines] == sorted((p, n) for n, p, _ in rows)


def test_retention_reaches_events_below_their_batch(spark):
    run = RunFolder.create(spark, "retention-batches")
    df = spark.createDataFrame([(0, dt.date(2020, 1, 1), 1), (1, dt.date(2026, 1, 1), 2)], "batch_id int, event_date date, v int")
    df.write.partitionBy("batch_id", "event_date").parquet(run.path("stream"))
    assert expire_partitions(spark, run, "stream", "event_date", dt.date(2026, 3, 15), 365) == ["2020-01-01"]
    assert [r.v for r in spark.read.parquet(run.path("stream")).collect()] == [2]


def test_landed_events_before_the_first_one_are_none(spark, workdir):
    from literalake.streaming.ingest import read_landed_events

    assert read_landed_events(spark, f"{workdir}/nothing-yet").count() == 0


def test_arrival_days_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = spark.sql("SELECT timestamp'2025-03-02 01:00:00Z' AS t UNION ALL SELECT timestamp'1969-12-31 23:00:00Z'")
        days = {str(r.d) for r in rows.select(M.utc_day("t").alias("d")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {"2025-03-02", "1969-12-31"}
