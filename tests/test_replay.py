"""Replay of quarantined events, on event lines made up for the tests."""

import datetime as dt
import json

from literalake.plans import jobs as J
from literalake.session import RunFolder
from literalake.streaming.ingest import ingest_events, line_stream, read_landed_events
from literalake.streaming.replay import judge_again, open_rejects, read_rejects, replay_rejects

FIELDS = {
    "event_ts": "2025-03-01T10:00:00Z", "event_date": "2025-03-01", "ano": 2025, "id_municipio": "1", "id_escola": "E1", "caderno": "C1",
    "serie": "2 ano", "rede": "Publica", "presenca": "Presente", "preenchimento_caderno": "Preenchido", "alfabetizado": "Sim",
    "proficiencia": 750.5, "peso_aluno": 1,
}


def event(n, **changes):
    return json.dumps({"event_id": f"ev-{n}", "id_aluno": f"a{n}"} | FIELDS | changes)


#: Lines, why they are rejected, and what still fails after the correction.
CASES = [
    (event(0), None, None),
    (event(1, origem="x"), "unknown_field", None),
    (event(2, ano="2025"), "wrong_type", None),
    (event(3, proficiencia="740,5", peso_aluno="n/a"), "wrong_type", None),
    (event(4, ano=" 2025"), "wrong_type", "wrong_type"),
    (event(5, ano="99999999999"), "wrong_type", "wrong_type"),
    (event(6, origem="x", id_aluno=None), "unknown_field", "missing_required"),
    (event(7, origem="x", event_ts="yesterday"), "unknown_field", "wrong_type"),
    (event(8, proficiencia=True), "wrong_type", "wrong_type"),
    (event(9)[:50], "malformed", "malformed"),
    ("{}", "missing_required", "missing_required"),
]


def deliver(spark, inbox, lines, hour=10):
    rows = [(dt.datetime(2025, 3, 1, hour, i, tzinfo=dt.timezone.utc), f"f{hour}", line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "received_at timestamp, inbox_file string, line string").write.mode("append").parquet(inbox)


def test_replay_lands_what_passes_once(spark):
    run = RunFolder.create(spark, "replay-test")
    inbox, sink, rejects = run.path("inbox"), run.path("sink"), run.path("rejects")
    assert read_rejects(spark, rejects).count() == 0
    deliver(spark, inbox, [line for line, _, _ in CASES] + [CASES[1][0]])

    def ingest():
        ingest_events(line_stream(spark, inbox), run.path("ckpt"), sink, rejects)

    ingest()
    found = {r.line: r for r in judge_again(read_rejects(spark, rejects)).collect()}
    assert {line: (r.reason, r.remaining_reason) for line, r in found.items()} == {line: (a, b) for line, a, b in CASES if a}
    assert (found[CASES[3][0]].proficiencia, found[CASES[3][0]].peso_aluno) == (740.5, None)
    assert (found[CASES[2][0]].ano, found[CASES[4][0]].event_id) == (2025, None)

    assert replay_rejects(spark, rejects, sink) == 1
    ids = lambda: sorted(r.event_id for r in read_landed_events(spark, sink).collect())
    assert ids() == ["ev-0", "ev-1", "ev-1", "ev-2", "ev-3"]
    assert open_rejects(spark, rejects, sink).count() == 7
    assert replay_rejects(spark, rejects, sink) == 2 and len(ids()) == 5

    # The same line rejected again later is a new delivery, which the next replay lands.
    deliver(spark, inbox, [CASES[1][0]], hour=11)
    ingest()
    replay_rejects(spark, rejects, sink)
    assert ids() == ["ev-0", "ev-1", "ev-1", "ev-1", "ev-2", "ev-3"]


def test_replayed_events_reach_the_students(spark):
    run = RunFolder.create(spark, "replay-students")
    deliver(spark, run.path("inbox"), [line for line, _, _ in CASES])
    ingest_events(line_stream(spark, run.path("inbox")), run.path("ckpt"), run.path("sink"), run.path("rejects"))
    text = ", ".join(f"{k} string" for k in ("id_municipio", "id_escola", "id_aluno", "caderno", "serie", "rede", "presenca", "preenchimento_caderno",
                                              "alfabetizado", "proficiencia", "peso_aluno"))
    snapshots = spark.createDataFrame([], f"ano int, {text}, _ingested_at timestamp, _run_id string, _source string")
    for _ in range(2):
        outcome = J.replay_and_rebuild(spark, snapshots, run.path("rejects"), run.path("sink"), run.path("lake"))
        assert outcome.count() == 10 and outcome.where("remaining_reason IS NULL").count() == 3
        students = {r.id_aluno: r.proficiencia for r in spark.read.parquet(run.path("lake", "silver", "alunos")).collect()}
        assert students == {"a0": 750.5, "a1": 750.5, "a2": 750.5, "a3": 740.5}
