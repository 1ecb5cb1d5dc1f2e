"""Jobs without reference SQL checked against plain Python over whole tables."""

import os
from collections import Counter

import pandas as pd
import pytest

import reference_events as R
from table_data import data_dir
from literalake.plans import catalog

FOLDERS = ["sf0.01", "odd"]


def folder_of(name):
    root = data_dir()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def lines_of(folder):
    df = pd.read_parquet(f"{folder}/alunos_eventos.parquet")
    df["received_at"] = df["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_matches_python(spark, name):
    folder = folder_of(name)
    lines = lines_of(folder)
    want = Counter()
    typed = {}
    for rec in lines.itertuples():
        if R.blank(rec.line):
            continue
        why = R.reason(rec.line)
        want[why] += 1
        if why is None:
            obj = R.parse(rec.line)
            typed[(rec.received_at.to_pydatetime(), rec.line)] = (
                obj["event_id"], R.instant(obj["event_ts"]), R.day(obj["event_date"]), obj["ano"],
                obj["id_municipio"], obj["id_aluno"],
                None if obj.get("proficiencia") is None else float(obj["proficiencia"]),
                None if obj.get("peso_aluno") is None else float(obj["peso_aluno"]),
            )
    out = catalog.quarantine_event_stream(spark, folder).collect()
    assert Counter(r.reason for r in out) == want
    got = {(naive(r.received_at), r.line): (r.event_id, naive(r.event_ts), r.event_date, r.ano, r.id_municipio, r.id_aluno, r.proficiencia, r.peso_aluno)
           for r in out if r.reason is None}
    assert got == typed


@pytest.mark.parametrize("name", FOLDERS)
def test_require_event_fields_and_guard_ids_match_python(spark, name):
    folder = folder_of(name)
    lines = lines_of(folder)
    want_missing, want_ids = Counter(), Counter()
    for rec in lines.itertuples():
        if R.blank(rec.line):
            continue
        obj = R.parse(rec.line)
        if obj is None:
            want_missing[(rec.line, True, ())] += 1
            continue
        missing = tuple(sorted(set(R.KEYS) - set(obj)))
        if missing:
            want_missing[(rec.line, False, missing)] += 1
        want_ids[(rec.inbox_file, R.text(obj.get("event_id")))] += 1
    got = Counter((r.line, r.malformed, tuple(r.missing_keys)) for r in catalog.require_event_fields(spark, folder).collect())
    assert got == want_missing
    want = {k: n for k, n in want_ids.items() if k[1] is None or n > 1}
    got = {(r.inbox_file, r.event_id): r.lines for r in catalog.guard_event_ids(spark, folder).collect()}
    assert got == want


def clean_code(v):
    if v is None:
        return None
    s = v.strip(" ")
    return s.rjust(7, "0")[:7] if len(s) < 7 else s[:7]


def num(v):
    if v is None:
        return None
    s = str(v).strip(" ").replace(",", ".")
    import re
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


def flag(v, truthy, yes, no):
    return yes if v is not None and v.strip(" ").lower() in truthy else no


@pytest.mark.parametrize("clock", ["arrival", "event"])
@pytest.mark.parametrize("name", FOLDERS)
def test_silver_students_matches_pandas(spark, name, clock):
    folder = folder_of(name)
    batch = pd.read_parquet(f"{folder}/alunos.parquet")
    batch["_ingested_at"] = batch["_ingested_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    rows = []
    for d in batch.to_dict("records"):
        d = {k: (None if not isinstance(v, str) and pd.isna(v) else v) for k, v in d.items()}
        d.update(event_id=None, event_ts=None)
        rows.append(d)
    for rec in lines_of(folder).itertuples():
        if R.blank(rec.line) or R.reason(rec.line) is not None:
            continue
        obj = R.parse(rec.line)
        d = {k: R.text(obj.get(k)) for k in R.STUDENT}
        ingested = rec.received_at.to_pydatetime() if clock == "arrival" else R.instant(obj["event_ts"])
        d.update(ano=obj["ano"], event_id=obj["event_id"], event_ts=R.instant(obj["event_ts"]),
                 _ingested_at=ingested, _run_id="stream", _source="stream")
        rows.append(d)
    cleaned = []
    for d in rows:
        ano = d["ano"]
        c = {
            "ano": None if ano is None or pd.isna(ano) else int(ano),
            "id_municipio": clean_code(d["id_municipio"]),
            **{k: (None if d[k] is None else d[k].strip(" ")) for k in ("id_escola", "id_aluno", "caderno", "serie", "rede")},
            "presenca": flag(d["presenca"], ("presente", "sim", "1", "true"), "Presente", "Ausente"),
            "preenchimento_caderno": flag(d["preenchimento_caderno"], ("preenchido", "sim", "1", "true"), "Preenchido", "Nao preenchido"),
            "alfabetizado": flag(d["alfabetizado"], ("sim", "s", "1", "true"), "Sim", "Nao"),
            "proficiencia": num(d["proficiencia"]),
            "peso_aluno": num(d["peso_aluno"]),
            "event_id": d["event_id"],
            "event_ts": d["event_ts"],
            "_ingested_at": pd.Timestamp(d["_ingested_at"]).to_pydatetime(),
            "_run_id": d["_run_id"],
            "_source": d["_source"],
        }
        cleaned.append(c)
    order = ["_ingested_at", "_run_id", "event_ts", "event_id", "id_municipio", "id_escola", "caderno", "serie", "rede",
             "presenca", "preenchimento_caderno", "alfabetizado", "proficiencia", "peso_aluno", "_source"]

    def rank(c):
        # descending, NULL lowest: sort ascending on (is-not-null, value) and take the last
        return tuple((c[k] is not None, c[k] if c[k] is not None else 0) for k in order)

    best = {}
    for c in cleaned:
        key = (c["ano"], c["id_aluno"])
        if key not in best or rank(c) > rank(best[key]):
            best[key] = c
    job = catalog.silver_students if clock == "arrival" else catalog.silver_students_event_clock
    got = job(spark, folder).drop("_processed_at").collect()
    assert len(got) == len(best)
    for r in got:
        want = best[(r.ano, r.id_aluno)]
        have = r.asDict()
        have["event_ts"] = naive(have["event_ts"])
        have["_ingested_at"] = naive(have["_ingested_at"])
        assert have == want


def accepted_python(folder):
    out = []
    for rec in lines_of(folder).itertuples():
        if R.blank(rec.line) or R.reason(rec.line) is not None:
            continue
        obj = R.parse(rec.line)
        out.append((rec.received_at.to_pydatetime(), rec.inbox_file, rec.line, obj))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_stream_monitors_match_python(spark, name):
    folder = folder_of(name)
    acc = accepted_python(folder)
    first = {}
    for received, _, line, obj in acc:
        eid = obj["event_id"]
        cur = first.get(eid)
        if cur is None or (received, line) < cur[:2]:
            first[eid] = (received, line, (cur or (0, 0, 0))[2])
        first[eid] = (*first[eid][:2], first[eid][2] + 1)
    got = {r.event_id: (naive(r.received_at), r.line, r.deliveries) for r in catalog.dedup_events_by_id(spark, folder).collect()}
    assert got == first

    hourly = {}
    for _, _, _, obj in acc:
        ts = R.instant(obj["event_ts"]).replace(minute=0, second=0, microsecond=0)
        key = (ts, clean_code(obj["id_municipio"]))
        ev, st = hourly.get(key, (0, set()))
        st = st | ({obj["id_aluno"].strip(" ")} if obj["id_aluno"] is not None else set())
        hourly[key] = (ev + 1, st)
    want = {k: (e, len(s)) for k, (e, s) in hourly.items()}
    got = {(naive(r.window_start), r.id_municipio): (r.events, r.students) for r in catalog.hourly_event_counts(spark, folder).collect()}
    assert got == want

    per_day = {}
    for received, _, _, obj in acc:
        lat = (received - R.instant(obj["event_ts"])).total_seconds()
        per_day.setdefault(received.date(), []).append(lat)
    for r in catalog.stream_latency_daily(spark, folder).collect():
        lats = sorted(per_day[r.arrival_day])
        n = len(lats)
        rank = lambda q: lats[max(0, -(-int(q * n * 1000) // 1000) - 1)]
        assert r.events == n
        assert abs(r.max_latency_s - lats[-1]) < 1e-6
        assert abs(r.within_objective - sum(x <= 300 for x in lats) / n) < 1e-9
        assert rank(0.94) - 1e-6 <= r.p95_latency_s <= rank(0.96) + 1e-6
    assert len(per_day) == catalog.stream_latency_daily(spark, folder).count()

    dead = Counter()
    for rec in lines_of(folder).itertuples():
        if not R.blank(rec.line):
            why = R.reason(rec.line)
            if why is not None:
                dead[(rec.received_at.date(), why)] += 1
    got = {(r.arrival_day, r.reason): r.rejected for r in catalog.dead_letter_summary(spark, folder).collect()}
    assert got == dict(dead)


@pytest.mark.parametrize("name", FOLDERS)
def test_fail_mode_landing_matches_python(spark, name):
    folder = folder_of(name)
    lines = lines_of(folder)
    files = {}
    for rec in lines.itertuples():
        f = files.setdefault(rec.inbox_file, {"first": rec.received_at, "lines": []})
        f["first"] = min(f["first"], rec.received_at)
        if not R.blank(rec.line):
            f["lines"].append(rec)
    landed = []
    for fname, f in sorted(files.items(), key=lambda kv: (kv[1]["first"], kv[0])):
        objs = [R.parse(rec.line) for rec in f["lines"]]
        ids = Counter(R.text(o.get("event_id")) for o in objs if o is not None)
        bad = any(o is None or set(R.KEYS) - set(o) or o.get("event_id") is None for o in objs)
        bad = bad or any(n > 1 for i, n in ids.items() if i is not None)
        if bad:
            break
        landed += [(fname, R.text(o["event_id"]), rec.received_at.to_pydatetime()) for o, rec in zip(objs, f["lines"])]
    got = sorted((r.batch, r.event_id, naive(r._ingested_at)) for r in catalog.land_event_stream(spark, folder).collect())
    assert got == sorted(landed)


@pytest.mark.parametrize("name", FOLDERS)
def test_stream_products_match_their_definitions(spark, name):
    from pyspark.sql import functions as F

    from literalake.streaming import events as EV

    folder = folder_of(name)
    lines = spark.read.parquet(f"{folder}/alunos_eventos.parquet")
    accepted = EV.accepted_events(lines)

    kept = sorted(tuple(r) for r in accepted.where(F.col("event_date") >= F.lit("2025-03-15").cast("date"))
                  .select("received_at", "line", "event_date").collect())
    assert sorted(tuple(r) for r in catalog.apply_stream_retention(spark, folder).collect()) == kept

    unified = catalog.unify_student_sources(spark, folder)
    counts = {r.origin: r["count"] for r in unified.groupBy("origin").count().collect()}
    assert counts["batch"] == spark.read.parquet(f"{folder}/alunos.parquet").count()
    assert counts["stream"] == accepted.count()

    silver = sorted(tuple(repr(v) for v in r) for r in catalog.silver_students(spark, folder).drop("_processed_at").collect())
    clustered = sorted(tuple(repr(v) for v in r) for r in catalog.write_clustered_students(spark, folder).drop("_processed_at").collect())
    assert clustered == silver
