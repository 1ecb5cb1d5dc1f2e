"""Plain-Python restatement of the event-line rules, used to brute-force check the Spark jobs."""

import datetime as dt
import json
import re

STUDENT = ["ano", "id_municipio", "id_escola", "id_aluno", "caderno", "serie", "rede", "presenca",
           "preenchimento_caderno", "alfabetizado", "proficiencia", "peso_aluno"]
KEYS = ["event_id", "event_ts", "event_date"] + STUDENT
REQUIRED = ["event_id", "event_ts", "event_date", "ano", "id_municipio", "id_aluno"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def blank(line):
    return line is None or bool(BLANK.match(line))


def parse(line):
    """The JSON object of a line, or None when it is not one."""
    try:
        obj = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def instant(text):
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def day(text):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def reason(line):
    obj = parse(line)
    if obj is None:
        return "malformed"
    if set(obj) - set(KEYS):
        return "unknown_field"
    if any(obj.get(k) is None for k in REQUIRED):
        return "missing_required"
    ok = is_int(obj["ano"]) and -2**31 <= obj["ano"] < 2**31
    ok = ok and isinstance(obj["event_ts"], str) and bool(ISO.match(obj["event_ts"])) and instant(obj["event_ts"]) is not None
    ok = ok and isinstance(obj["event_date"], str) and bool(DATE.match(obj["event_date"])) and day(obj["event_date"]) is not None
    for k in ("proficiencia", "peso_aluno"):
        ok = ok and (obj.get(k) is None or is_num(obj[k]))
    for k in KEYS:
        if k in ("ano", "event_ts", "event_date", "proficiencia", "peso_aluno"):
            continue
        ok = ok and (obj.get(k) is None or isinstance(obj[k], str))
    return None if ok else "wrong_type"


def text(v):
    """A JSON value as text: strings unchanged, numbers as Python prints them."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v) if not isinstance(v, (dict, list)) else json.dumps(v, separators=(",", ":"))
