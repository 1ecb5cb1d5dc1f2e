"""Validation and typing of JSON event lines, as DataFrame expressions.

A line's key list is read once with ``json_object_keys`` and its known values once with
``from_json`` into per-key variants; every check and every typed field is then a
JVM-side column expression, so validation runs inside whole-stage code generation on the
executors and works the same on a static table of lines and on a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from literalake.functions.numbers import locale_number
from literalake.functions.text import trim_spaces

# The 12 student fields an event carries, in contract order.
STUDENT_FIELDS = (
    "ano",
    "id_municipio",
    "id_escola",
    "id_aluno",
    "caderno",
    "serie",
    "rede",
    "presenca",
    "preenchimento_caderno",
    "alfabetizado",
    "proficiencia",
    "peso_aluno",
)
# Event envelope fields.
ENVELOPE_FIELDS = ("event_id", "event_ts", "event_date")
# All keys an event line must carry (an explicit null counts as present).
EVENT_KEYS = ENVELOPE_FIELDS + STUDENT_FIELDS
# Keys whose value may not be null for typed ingest.
REQUIRED_VALUES = ("event_id", "event_ts", "event_date", "ano", "id_municipio", "id_aluno")
# Keys that must be JSON numbers (or null) for typed ingest.
NUMERIC_FIELDS = ("proficiencia", "peso_aluno")
# ISO-8601 date-time with an explicit offset (Z or +hh:mm).
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Rejection reasons, in the order they are tested.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
MISSING_REQUIRED = "missing_required"
WRONG_TYPE = "wrong_type"

_K = "__event_keys"
_OBJECT = "__event_is_object"
_TEXT_PREFIX = "__text_"
_TYPE_PREFIX = "__type_"
_RAW_PREFIX = "__raw_"
_TEXT_COLUMNS = [f"{_TEXT_PREFIX}{k}" for k in EVENT_KEYS]
# Each known key's value as a variant; unknown keys are not materialised.
_VALUE_SCHEMA = T.StructType([T.StructField(k, T.VariantType()) for k in EVENT_KEYS])
_TYPE_COLUMNS = [f"{_TYPE_PREFIX}{k}" for k in EVENT_KEYS]


def _json_type(key: str) -> Column:
    """Type name of a top-level key's value (BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID for null, ...); NULL when absent."""
    return F.col(f"{_TYPE_PREFIX}{key}")


def value_text(key: str) -> Column:
    """A key's JSON value as text: strings as they are, numbers as written, NULL for null or absent."""
    return F.col(f"{_TEXT_PREFIX}{key}")


def is_blank(line: Column | str) -> Column:
    """Lines that hold only white space (or nothing)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNull() | c.rlike(r"^\s*$")


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator so each is evaluated exactly once per row.

    A plain projection would let the optimizer inline these (costly) expressions into
    every filter pushed below it and into every column that references them; a
    ``Generate`` node is a boundary that predicates referencing its output cannot cross.
    """
    return df.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))))


def one_object(line: Column) -> Column:
    """Whether the text is one JSON value and nothing else, with double quotes only.

    Spark's JSON functions read the first value and ignore what follows it, and they accept
    single quotes. Inside brackets a second value or stray text changes the array's length or
    breaks it; a single quote may stand only inside a string.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    quotes = line.contains("'") & F.regexp_replace(line, r'"(?:[^"\\]|\\.)*+"', "").contains("'")
    return F.coalesce(alone & ~quotes, F.lit(False))


def _as_written(key: str, line: Column) -> Column:
    """A key's value as text; numbers exactly as the line has them, like ``740.50`` or ``1e3``."""
    value, kind = F.col(f"{_RAW_PREFIX}{key}"), F.schema_of_variant(F.col(f"{_RAW_PREFIX}{key}"))
    text = F.variant_get(value, "$", "string")
    written = F.regexp_extract(line, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # The search stands here once only: what an expression names twice, Spark works out for every row, whatever its kind.
    same = F.get(F.filter(F.array(written), lambda w: w.try_cast("double") == text.try_cast("double")), F.lit(0))
    return F.when(_is_number(kind) & (kind != F.lit("BIGINT")), F.coalesce(same, text)).otherwise(text)


def with_parsed(df: DataFrame, line: str = "line") -> DataFrame:
    """Attach the parse of ``line`` (internal columns), each computed once per line.

    ``json_object_keys`` lists the top-level keys (NULL when the line is not a JSON
    object); one ``from_json`` reads each known key's value as a small variant, which
    gives its JSON type and its text. Unknown keys, however long, are skipped by the
    parser. Both parses are generator outputs, so the optimizer cannot copy a parse into
    each expression that reads it; types and texts are cheap reads of the small values.
    """
    clash = set(df.columns) & set(EVENT_KEYS)
    if clash:
        raise ValueError(f"input already has event key columns: {sorted(clash)}")
    keyed = computed_once(df, {_K: F.when(one_object(F.col(line)), F.json_object_keys(F.col(line)))})
    values = keyed.select("*", F.inline(F.array(F.from_json(F.col(line), _VALUE_SCHEMA))))
    raw = values.select(*keyed.columns, *[F.col(k).alias(f"{_RAW_PREFIX}{k}") for k in EVENT_KEYS])
    derived = {f"{_TYPE_PREFIX}{k}": F.schema_of_variant(F.col(f"{_RAW_PREFIX}{k}")) for k in EVENT_KEYS}
    derived.update({f"{_TEXT_PREFIX}{k}": _as_written(k, F.col(line)) for k in EVENT_KEYS})
    derived[_OBJECT] = F.col(_K).isNotNull()
    return raw.select(*keyed.columns, *[expr.alias(name) for name, expr in derived.items()])


def drop_parsed(df: DataFrame) -> DataFrame:
    return df.drop(_K, _OBJECT, *_TEXT_COLUMNS, *_TYPE_COLUMNS)


def malformed() -> Column:
    """Not a JSON object: unparsable, truncated, an array or a bare scalar."""
    return ~F.col(_OBJECT)


def lacking(present: Column, keys: Sequence[str] = EVENT_KEYS) -> Column:
    """Those of ``keys`` that are not in ``present``, sorted ascending."""
    return F.array_sort(F.array_except(F.array(*[F.lit(k) for k in keys]), F.coalesce(present, F.array().cast("array<string>"))))


def missing_keys(keys: Sequence[str] = EVENT_KEYS) -> Column:
    """Required keys absent from the object, sorted ascending (a key with a null value is present)."""
    return lacking(F.col(_K), keys)


def unknown_keys(keys: Sequence[str] = EVENT_KEYS) -> Column:
    return F.array_except(F.col(_K), F.array(*[F.lit(k) for k in keys]))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _null_or_absent(t: Column) -> Column:
    return t.isNull() | (t == F.lit("VOID"))


def rejection_reason(corrected: bool = False) -> Column:
    """First failing test among malformed, unknown_field, missing_required, wrong_type; NULL if valid.

    Under the ``corrected`` schema unknown fields are ignored, ``ano`` may be digits in quotes and scores may be text.
    """
    missing_value = None
    for k in REQUIRED_VALUES:
        c = _null_or_absent(_json_type(k))
        missing_value = c if missing_value is None else missing_value | c

    ts_text = value_text("event_ts")
    date_text = value_text("event_date")
    year = _json_type("ano") == F.lit("BIGINT")
    if corrected:
        year = year | ((_json_type("ano") == F.lit("STRING")) & value_text("ano").rlike(r"^[0-9]+\z"))
    ok = year & value_text("ano").try_cast("int").isNotNull()
    ok = ok & (_json_type("event_ts") == F.lit("STRING")) & ts_text.rlike(ISO_INSTANT)
    ok = ok & ts_text.try_cast("timestamp").isNotNull()
    ok = ok & (_json_type("event_date") == F.lit("STRING")) & date_text.rlike(ISO_DATE)
    ok = ok & date_text.try_cast("date").isNotNull()
    for k in NUMERIC_FIELDS:
        t = _json_type(k)
        ok = ok & (_null_or_absent(t) | _is_number(t) | ((t == F.lit("STRING")) & F.lit(corrected)))
    for k in EVENT_KEYS:
        if k in ("ano", "event_ts", "event_date") or k in NUMERIC_FIELDS:
            continue
        t = _json_type(k)
        ok = ok & (_null_or_absent(t) | (t == F.lit("STRING")))

    return (
        F.when(malformed(), F.lit(MALFORMED))
        .when((F.size(unknown_keys()) > 0) & ~F.lit(corrected), F.lit(UNKNOWN_FIELD))
        .when(missing_value, F.lit(MISSING_REQUIRED))
        .when(~ok, F.lit(WRONG_TYPE))
    )


def _score(key: str) -> Column:
    """A number, or the number that a text of the corrected schema holds (NULL for ``n/a`` and the like)."""
    return F.when(_is_number(_json_type(key)), value_text(key).try_cast("double")).otherwise(locale_number(value_text(key)))


def quarantine(lines: DataFrame, line: str = "line", received_at: str = "received_at", keep: Sequence[str] = (), corrected: bool = False) -> DataFrame:
    """Judge every non-blank line: typed fields for valid ones, a reason for the rest.

    Output columns: received_at, line, reason, event_id, event_ts, event_date, ano,
    id_municipio, id_aluno, proficiencia, peso_aluno, plus the text of the other student
    fields (``text_<field>``) and any ``keep`` columns. Rejected rows carry NULL fields.
    ``corrected`` judges by the widened schema of :func:`rejection_reason`.
    """
    # Lines compress well, so a single file can hold millions: deal them out before the costly parse.
    parsed = with_parsed(lines.where(~is_blank(F.col(line))).hint("rebalance", line), line)
    parsed = computed_once(parsed, {"reason": rejection_reason(corrected)})
    valid = F.col("reason").isNull()

    def typed(expr: Column, name: str) -> Column:
        return F.when(valid, expr).alias(name)

    cols = [F.col(received_at).alias("received_at"), F.col(line).alias("line"), F.col("reason")]
    cols += [
        typed(value_text("event_id"), "event_id"),
        typed(value_text("event_ts").try_cast("timestamp"), "event_ts"),
        typed(value_text("event_date").try_cast("date"), "event_date"),
        typed(value_text("ano").try_cast("int"), "ano"),
        typed(value_text("id_municipio"), "id_municipio"),
        typed(value_text("id_aluno"), "id_aluno"),
        *[typed(_score(k), k) for k in NUMERIC_FIELDS],
    ]
    cols += [typed(value_text(k), f"text_{k}") for k in STUDENT_FIELDS if k != "ano"]
    cols += [F.col(k) for k in keep]
    return parsed.select(*cols)


QUARANTINE_COLUMNS = (
    "received_at",
    "line",
    "reason",
    "event_id",
    "event_ts",
    "event_date",
    "ano",
    "id_municipio",
    "id_aluno",
    "proficiencia",
    "peso_aluno",
)


def accepted_events(lines: DataFrame, **kw) -> DataFrame:
    """Only the lines typed ingest accepts, with all typed and text fields."""
    return quarantine(lines, **kw).where(F.col("reason").isNull())


def lenient_fields(df: DataFrame) -> DataFrame:
    """Fail-mode extraction: every field as JSON text, ``ano`` as integer, instants in UTC.

    ``ano`` accepts a JSON integer or quoted digits (else NULL); ``event_ts`` is NULL when
    it is not a parsable instant.
    """
    ano_text = trim_spaces(value_text("ano"))
    cols = {
        "event_id": value_text("event_id"),
        "event_ts": value_text("event_ts").try_cast("timestamp"),
        "event_date": value_text("event_date").try_cast("date"),
        "ano": F.when(ano_text.rlike(r"^[+-]?[0-9]+\z"), ano_text.try_cast("int")),
    }
    for k in STUDENT_FIELDS:
        if k != "ano":
            cols[k] = value_text(k)
    return df.withColumns(cols)


def batch_failures(df: DataFrame, batch: str) -> DataFrame:
    """Per batch: whether any line fails fail-mode ingest.

    A batch fails when one of its non-blank lines is not a JSON object, lacks one of the
    15 keys, has a NULL event id, or shares its event id with another line of the batch.
    Expects :func:`with_parsed` columns and ``event_id`` text.
    """
    per_line = df.select(
        F.col(batch),
        F.col("event_id"),
        (malformed() | (F.size(missing_keys()) > 0) | F.col("event_id").isNull()).alias("__bad_line"),
    )
    repeated = (
        per_line.where(F.col("event_id").isNotNull())
        .groupBy(batch, "event_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(batch)
        .distinct()
        .withColumn("__repeat", F.lit(True))
    )
    bad = per_line.groupBy(batch).agg(F.max(F.col("__bad_line").cast("int")).alias("__bad"))
    return (
        bad.join(repeated, batch, "left")
        .select(batch, ((F.col("__bad") == 1) | F.coalesce(F.col("__repeat"), F.lit(False))).alias("failed"))
    )
