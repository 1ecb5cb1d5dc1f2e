"""Reports on students, stream fields and data files, on rows made up for the tests and on the small tables."""

import json
import os
from collections import Counter, defaultdict

from literalake.plans import catalog
from literalake.plans.students import exposed_student_results, support_concentration
from literalake.streaming.monitors import event_schema_drift
from table_data import data_dir
from test_lake_stream import event, line_frame

STUDENT = "ano int, id_municipio string, rede string, id_escola string, presenca string, alfabetizado string, proficiencia double"


def test_groups_that_give_a_student_away(spark):
    rows = []

    def group(place, *students):
        rows.extend((2025, place, "Publica", "E", *s) for s in students)

    group("same", ("Presente", "Sim", 1.0), ("Presente", "Sim", 2.0), ("Ausente", "Nao", None))
    group("score", ("Presente", "Sim", 1.0), ("Presente", "Nao", None))
    group("safe", ("Presente", "Sim", 1.0), ("Presente", "Nao", 2.0))
    group(None, ("Presente", "Nao", None))
    group("absent", ("Ausente", "Nao", 1.0))
    found = exposed_student_results(spark.createDataFrame(rows, STUDENT)).collect()
    assert [(r.id_municipio, r.alunos_presentes, r.resultado_comum, r.nota_exposta) for r in found] == [
        ("same", 2, "Sim", False), ("score", 2, None, True), (None, 1, "Nao", False)
    ]


def test_support_concentration_equals_sorting_schools(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    schools = defaultdict(Counter)
    for r in catalog.silver_students(spark, folder).where("presenca = 'Presente'").collect():
        schools[r.ano, r.id_municipio, r.rede][r.id_escola] += r.alfabetizado == "Nao"
    want = {}
    for group, counts in schools.items():
        total, got, k = sum(counts.values()), 0, 0
        for n in sorted(counts.values(), reverse=True):
            if 2 * got >= total:
                break
            got, k = got + n, k + 1
        if total:
            want[group] = (len(counts), total, k, k / len(counts))
    rows = catalog.support_concentration(spark, folder).collect()
    assert {(r.ano, r.id_municipio, r.rede): tuple(r)[5:] for r in rows} == want
    assert len(rows) == len(want) and [r.ano for r in rows if r.ano] == sorted(r.ano for r in rows if r.ano)

    flat = spark.createDataFrame([(2025, "1", "P", f"E{i}", "Presente", "Nao", None) for i in range(5)], STUDENT)
    assert [tuple(r)[5:] for r in support_concentration(flat, spark.createDataFrame([], "id_municipio string, nome_municipio string, sigla_uf string")).collect()] == [(5, 5, 3, 0.6)]


def kind(v):
    names = {str: "string", bool: "boolean", int: "integer", float: "decimal", dict: "object", list: "array", type(None): "null"}
    return names[type(v)]


def test_schema_drift_equals_plain_json(spark):
    base = json.loads(event(1))
    odd = [{"ano": 2025.0, "novo": {"a": 1}}, {"ano": "2025", "novo": [1]}, {"ano": 10**25, "proficiencia": 1e300}, {"rede": None, "peso_aluno": True}]
    lines = [json.dumps(base | o) for o in odd] + ["{}", "[1]", "x", " ", "{}{}", event(2), event(2), '{"ano": "a", "ano": 7, "ANO": 1.50}', '{"ano": 1e3}']
    found = {(r.field, r.kind): r for r in event_schema_drift(line_frame(spark, lines)).collect()}
    want = Counter()
    for line in lines:
        try:
            sent = json.loads(line)
        except ValueError:
            continue
        if isinstance(sent, dict):
            want.update({k: kind(v) for k, v in sent.items()}.items())
            want.update((k, "absent") for k in base if k not in sent)
    assert {k: r.lines for k, r in found.items()} == want
    allowed = {k for k, r in found.items() if r.allowed}
    assert ("ano", "integer") in allowed and ("rede", "null") in allowed and ("peso_aluno", "integer") in allowed and ("rede", "absent") in allowed
    assert not allowed & {("ano", "absent"), ("ano", "decimal"), ("event_id", "absent"), ("novo", "object"), ("peso_aluno", "boolean"), ("ANO", "decimal")}


def test_municipalities_lie_together_in_files(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    rows = catalog.file_skipping_report(spark, folder).collect()
    students = Counter((r.ano, r.id_municipio) for r in catalog.silver_students(spark, folder).collect())
    assert {(r.ano, r.id_municipio): r.rows for r in rows} == students
    assert all(1 <= r.files <= min(r.rows, r.files_year) and r.files_shared <= min(2, r.files) for r in rows)
    assert len({(r.ano, r.files_year) for r in rows}) == len({r.ano for r in rows})
