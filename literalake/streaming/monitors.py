"""Stream monitors over event lines: fail-mode landing, field and id guards,
deduplication, latency, hourly counts, dead letters and backlog.

Each is a DataFrame plan over a table of lines (``received_at``, ``inbox_file``,
``line``) -- the same lines a streaming query reads -- so the result equals what the
stream produces over all its micro-batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from literalake.functions.text import pad_code, trim_spaces
from literalake.streaming import events as E

# Latency objective (seconds) and the backlog alert threshold.
LATENCY_OBJECTIVE_S = 300.0
BACKLOG_LIMIT = 1000
BACKLOG_WINDOW = "5 minutes"

LANDED_COLUMNS = (
    "event_id",
    "event_ts",
    "event_date",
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
    "_ingested_at",
    "batch",
)


def first_failing_batch(lines: DataFrame, batch: str = "inbox_file"):
    """The earliest-arriving batch (inbox file) that fail-mode ingest rejects, or None.

    Returns ``(first_arrival, batch)`` -- the only value that reaches the driver -- and the
    per-batch arrival order (with the lines that are not blank) used to cut the landing there.
    """
    order = lines.groupBy(batch).agg(F.min("received_at").alias("__first"), F.count_if(~E.is_blank("line")).alias("lines"))
    body = lines.where(~E.is_blank(F.col("line")))
    parsed = E.with_parsed(body, "line").withColumn("event_id", E.value_text("event_id"))
    failures = E.batch_failures(parsed, batch).where("failed").join(order.drop("lines"), batch)
    first_bad = failures.select("__first", batch).orderBy(F.col("__first").asc(), F.col(batch).asc()).limit(1).collect()
    return (tuple(first_bad[0]) if first_bad else None), order


def arrived_before(cut, batch: str = "inbox_file") -> Column:
    """Whether a row of the arrival order lies before ``cut``; all do if there is none."""
    if cut is None:
        return F.lit(True)
    cut_at, cut_file = cut
    return (F.col("__first") < F.lit(cut_at)) | ((F.col("__first") == F.lit(cut_at)) & (F.col(batch) < F.lit(cut_file)))


def fail_mode_landing(lines: DataFrame, batch: str = "inbox_file", cut=None, order: DataFrame | None = None) -> DataFrame:
    """Lines landed by fail-mode ingest with one micro-batch per inbox file.

    Files are taken in order of their earliest arrival. Every file before the first
    failing one lands (blank lines skipped); the failing file and all later ones do not.
    """
    if order is None:
        cut, order = first_failing_batch(lines, batch)
    body = lines.where(~E.is_blank(F.col("line")))
    if cut is not None:
        ok = order.where(arrived_before(cut, batch)).select(batch)
        # Only the lines that land are parsed again. The file list is small, so Spark
        # sends it to the lines and one huge inbox file is never a hot shuffle key.
        body = body.join(ok, batch, "left_semi")
    landed = E.lenient_fields(E.with_parsed(body, "line"))
    return landed.select(
        *[c for c in LANDED_COLUMNS if c not in ("_ingested_at", "batch")],
        F.col("received_at").alias("_ingested_at"),
        F.col(batch).alias("batch"),
    )


def require_event_fields(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not JSON objects or lack one of the 15 keys (sorted)."""
    parsed = E.with_parsed(lines.where(~E.is_blank(F.col("line"))), "line")
    bad = E.malformed()
    missing = F.when(bad, F.array().cast("array<string>")).otherwise(E.missing_keys())
    out = parsed.select("received_at", "inbox_file", "line", bad.alias("malformed"), missing.alias("missing_keys"))
    return out.where(F.col("malformed") | (F.size("missing_keys") > 0))


#: Kinds of value that the stream contract takes for each field.
_TEXT, _NUMBER, _OPTIONAL = ("string",), ("integer", "decimal"), ("null", "absent")
ALLOWED_KINDS = {k: _TEXT if k in E.REQUIRED_VALUES else (_NUMBER if k in E.NUMERIC_FIELDS else _TEXT) + _OPTIONAL for k in E.EVENT_KEYS} | {"ano": ("integer",)}


def _kind(value: Column) -> Column:
    """JSON kind of a variant. Whole numbers beyond 64 bits are held as decimals without a fraction."""
    t = F.schema_of_variant(value)
    beyond = t.rlike(r"^DECIMAL\([0-9]+,0\)$") & (F.abs(F.try_variant_get(value, "$", "decimal(38,0)")) > 2**63 - 1)
    number = F.when((t == "BIGINT") | beyond, "integer").when(t.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "decimal")
    other = F.when(t == "VOID", "null").when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise(F.lower(t))
    return F.coalesce(number, other)


def event_schema_drift(lines: DataFrame) -> DataFrame:
    """Fields and kinds of value that producers send, with how often and when, and whether the contract allows them.

    Covers every line that is a JSON object. A known field that a line lacks has kind ``absent``; of a repeated
    field the last value counts. One row per field and kind.
    """
    values = F.when(E.one_object(F.col("line")) & F.json_object_keys("line").isNotNull(), F.from_json("line", "map<string, variant>"))
    sent = E.computed_once(lines.select("received_at", "line"), {"sent": values}).where(F.col("sent").isNotNull())
    names = F.map_keys("sent")
    # Each name stands for its last entry.
    last = F.filter(F.map_entries("sent"), lambda _, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), F.element_at(names, i + 1)))
    found = F.transform(last, lambda e: F.struct(e["key"].alias("field"), _kind(e["value"]).alias("kind")))
    absent = F.transform(E.lacking(names), lambda k: F.struct(k.alias("field"), F.lit("absent").alias("kind")))
    fields = sent.select("received_at", F.inline(F.concat(found, absent)))
    allowed = reduce(Column.__or__, [(F.col("field") == k) & F.col("kind").isin(*kinds) for k, kinds in ALLOWED_KINDS.items()])
    return fields.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")
    ).withColumn("allowed", allowed)


def guard_event_ids(lines: DataFrame) -> DataFrame:
    """Per inbox file, event ids held by two or more JSON-object lines, and the count of lines without an id."""
    parsed = E.with_parsed(lines.where(~E.is_blank(F.col("line"))), "line").where(~E.malformed())
    ids = parsed.select("inbox_file", E.value_text("event_id").alias("event_id"))
    counted = ids.groupBy("inbox_file", "event_id").agg(F.count(F.lit(1)).alias("lines"))
    return counted.where(F.col("event_id").isNull() | (F.col("lines") > 1))


def dedup_events_by_id(accepted: DataFrame) -> DataFrame:
    """One row per event id: the earliest arrival (ties: smaller line) and the number of deliveries."""
    agg = accepted.groupBy("event_id").agg(
        F.min(F.struct("received_at", "line")).alias("__first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select("event_id", F.col("__first.received_at").alias("received_at"), F.col("__first.line").alias("line"), "deliveries")


def utc_day(instant: str) -> F.Column:
    """The UTC date of an instant, whatever zone the session shows times in."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def latency_seconds() -> F.Column:
    return (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_ts"))) / F.lit(1_000_000.0)


def stream_latency_daily(accepted: DataFrame, objective_s: float = LATENCY_OBJECTIVE_S, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival day: events, approximate P95 and max latency, share within the objective.

    P95 comes from a mergeable quantile sketch (``percentile_approx``), so a busy day
    never has to be held in one task.
    """
    lat = accepted.select(utc_day("received_at").alias("arrival_day"), latency_seconds().alias("latency"))
    agg = lat.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("latency", 0.95, accuracy).alias("p95_latency_s"),
        F.max("latency").alias("max_latency_s"),
        F.avg((F.col("latency") <= F.lit(objective_s)).cast("double")).alias("within_objective"),
    )
    return agg.withColumn("meets", F.col("p95_latency_s") <= F.lit(objective_s))


def hourly_event_counts(accepted: DataFrame) -> DataFrame:
    """Events and distinct students per event-time hour and padded municipality code."""
    rows = accepted.select(
        F.date_trunc("hour", F.col("event_ts")).alias("window_start"),
        pad_code(F.col("id_municipio")).alias("id_municipio"),
        trim_spaces(F.col("id_aluno")).alias("id_aluno"),
    )
    return rows.groupBy("window_start", "id_municipio").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("id_aluno").alias("students")
    )


def dead_letter_summary(judged: DataFrame) -> DataFrame:
    """Rejected lines per UTC arrival day and reason."""
    rejected = judged.where(F.col("reason").isNotNull())
    return rejected.groupBy(utc_day("received_at").alias("arrival_day"), "reason").agg(F.count(F.lit(1)).alias("rejected"))


def stream_backlog(lines: DataFrame, limit: int = BACKLOG_LIMIT, window: str = BACKLOG_WINDOW) -> DataFrame:
    """Messages published but not yet delivered, at the end of each five-minute window.

    Every accepted event adds one to the backlog from its event time until its first
    arrival; redeliveries add nothing. Deltas are summed per window first (a grouped
    aggregate), then a two-level prefix sum runs: within each day (a window partitioned by
    day) plus the net change of all earlier days (a prefix over one row per day). No step
    holds more than a day of windows in one task. ``alert`` marks windows whose closing
    backlog exceeds ``limit``. Windows without traffic have a row while such an alert stands.
    """
    first = F.min(F.struct("received_at", "event_ts")).alias("first")
    accepted = E.accepted_events(lines).groupBy("event_id").agg(first).select("first.*")
    published = accepted.select(F.window("event_ts", window).end.alias("window_end"), F.lit(1).alias("published"), F.lit(0).alias("delivered"))
    delivered = accepted.select(F.window("received_at", window).end.alias("window_end"), F.lit(0).alias("published"), F.lit(1).alias("delivered"))
    per_window = (
        published.unionByName(delivered)
        .groupBy("window_end")
        .agg(F.sum("published").cast("long").alias("published"), F.sum("delivered").cast("long").alias("delivered"))
        .withColumns({"__day": F.to_date("window_end"), "__net": F.col("published") - F.col("delivered")})
    )
    days = per_window.groupBy("__day").agg(F.sum("__net").alias("__day_net"), F.min("window_end").alias("__opens"))
    by_day = Window.orderBy("__day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "__day", F.coalesce(F.sum("__day_net").over(before), F.lit(0)).alias("__offset"), F.lead("__opens").over(by_day).alias("__next_day")
    )
    in_day = Window.partitionBy("__day").orderBy("window_end")
    within = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_window.withColumns({"__running": F.sum("__net").over(within), "__next": F.lead("window_end").over(in_day)}).join(offsets, "__day")
    out = running.withColumn("backlog", (F.col("__offset") + F.col("__running")).cast("long")).withColumn("alert", F.col("backlog") > F.lit(limit))
    length = F.expr(f"INTERVAL {window}")
    resumes = F.coalesce("__next", "__next_day")
    standing = F.when(F.col("alert") & resumes.isNotNull(), F.sequence("window_end", resumes - length, length))
    out = out.withColumn("__end", F.explode(F.coalesce(standing, F.array("window_end"))))
    traffic = F.col("__end") == F.col("window_end")
    return out.select(
        (F.col("__end") - length).alias("window_start"),
        F.col("__end").alias("window_end"),
        F.when(traffic, F.col("published")).otherwise(0).alias("published"),
        F.when(traffic, F.col("delivered")).otherwise(0).alias("delivered"),
        "backlog",
        "alert",
    )
