"""Personal data in texts: confirmed formats, and look-alikes judged by boosted trees.

Two layers of spans. Base spans match a fixed format and pass its check (a card number its
checksum, an address its range). Besides, a generous generator proposes every number that
could be a contact or an account. Those that follow a word for one, like "phone", go as well,
and gradient-boosted trees learn from them which formats such numbers have, to find the same
formats without the word. Everything is DataFrame expressions.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from literalake.llm.tables import text_or_empty

#: Base formats in the order in which spans are listed. A match starts at the first place where it can, so where a run of
#: allowed characters cannot start one, no later place in the run can; the look-behinds and possessive loops skip those.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Every number of seven digits or more, with the signs that people put between them.
CANDIDATE = r"[+(]?[0-9](?:[ ().\/-]{0,2}[0-9]){6,}+"
#: A text must hold one of these for a format to occur in it.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
EXTRA = "number"
#: Words before a number that tell what it is.
HINTS = (
    r"(?i)(?:(?<!\p{L})(?:tel|fax|call|card|visa|iban|mobile|mobil|handy|carte|compte)(?!\p{L})|"
    r"(?:phone|account|telefon|teléfono|téléphone|konto|karte|kontonummer|cuenta|tarjeta)(?!\p{L}))[^0-9]{0,12}$"
)
#: Such words are taken to stand before at least this share of all personal numbers.
LEAST_TOLD = 0.2


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the checksum of payment cards."""
    back = F.reverse(digits)
    value = F.transform(
        F.sequence(F.lit(1), F.char_length(digits)),
        lambda i: F.when(i % 2 == 1, back.substr(i, F.lit(1)).cast("int")).otherwise(
            (back.substr(i, F.lit(1)).cast("int") * 2) % 10 + (back.substr(i, F.lit(1)).cast("int") / 5).cast("int")
        ),
    )
    return F.aggregate(value, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: Column, hit: Column) -> Column:
    """The check of each base format."""
    digits = _digits(hit)
    n = F.char_length(digits)
    small = F.forall(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    card = F.when(n.between(13, 19), _luhn(digits)).otherwise(False)
    return (
        F.when(kind == "email", True).when(kind == "ip", small).when(kind == "card", card).when(kind == "phone", n.between(9, 15)).otherwise(True)
    )


def _hits(docs: DataFrame, id_col: str, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """Every match with its place: one row per match, and one without for a text that has none.

    A text is cut at the matches; the lengths of the parts between and of the matches add up
    to the offsets, in code points.
    """
    text = F.col("text")

    def parts(kind: str, pattern: str) -> Column:
        found = F.zip_with(
            F.split(text, pattern, -1),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda gap, hit: F.struct(
                F.lit(kind).alias("kind"), hit.alias("hit"), F.right(gap, F.lit(24)).alias("before"),
                F.char_length(gap).alias("gap"), F.octet_length(gap).alias("gap_bytes"),
            ),
        )
        none = F.array().cast("array<struct<kind:string,hit:string,before:string,gap:int,gap_bytes:int>>")
        return F.when(text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]"), found).otherwise(none)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = F.flatten(F.array(*[parts(k, p) for k, p in patterns.items()]))
    rows = rows.select("row", "id", F.posexplode_outer(F.filter(found, lambda m: m["hit"].isNotNull())).alias("i", "m")).repartition("row")
    up_to = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("row", "id", "i", "m.*").withColumns({
        "end": F.sum(F.col("gap") + F.char_length("hit")).over(up_to),
        "end_byte": F.sum(F.col("gap_bytes") + F.octet_length("hit")).over(up_to),
    })
    return rows.withColumns({"start": F.col("end") - F.char_length("hit"), "start_byte": F.col("end_byte") - F.octet_length("hit")})


#: Features of a candidate: each has a few values, so all candidates of a corpus fall into a bounded number of cells.
FEATURES = ("digits", "signs", "plus", "groups", "lead")
#: The feature that tells kinds of candidates apart; each kind has its own threshold.
KIND = FEATURES.index("signs")


def _features(hit: Column, before: Column) -> list[Column]:
    digits = _digits(hit)
    signs = F.when(hit.rlike(r"^[0-9]+$"), 0).when(hit.rlike(r"^[0-9.]+$"), 1).when(hit.rlike(r"^[0-9 -]+$"), 2).otherwise(3)
    return [
        F.least(F.char_length(digits), F.lit(24)).alias("digits"),
        signs.alias("signs"),
        hit.startswith("+").cast("int").alias("plus"),
        F.least(F.size(F.split(hit, "[^0-9]+")), F.lit(6)).alias("groups"),
        F.when(before == "", 0).when(before.rlike(r"\s$"), 1).when(before.rlike(r"[\p{L}0-9=_#/-]$"), 2).otherwise(3).alias("lead"),
    ]


def _like_base(hit: Column, *kinds: str) -> Column:
    """Whether a candidate is by itself a valid span of one of these base formats."""
    return reduce(lambda a, b: a | b, [hit.rlike(f"^(?:{FORMATS[k]})$") & _valid(F.lit(k), hit) for k in kinds])


def boost(cells: list[tuple], rounds: int = 20, rate: float = 0.4) -> list[tuple]:
    """Gradient-boosted trees of depth two over weighted cells (features..., positives, total).

    Returns the prior's log-odds as ``((), value)`` and, for each leaf, its two conditions
    ``(feature, threshold, above)`` with its value.
    """
    good, total = sum(c[-2] for c in cells), sum(c[-1] for c in cells)
    prior = math.log((good + 1) / (total - good + 1))
    leaves, score = [((), prior)], [prior] * len(cells)
    cuts = [(f, t) for f in range(len(FEATURES)) for t in sorted({c[f] for c in cells})[:-1]]

    def best(rows: list[int], g: list[float], h: list[float]) -> tuple | None:
        def gain(part: list[int]) -> float:
            return sum(g[i] for i in part) ** 2 / (sum(h[i] for i in part) + 1)

        options = [(gain([i for i in rows if cells[i][f] <= t]) + gain([i for i in rows if cells[i][f] > t]), f, t) for f, t in cuts]
        return max(options)[1:] if options and rows else None

    for _ in range(rounds):
        p = [1 / (1 + math.exp(-s)) for s in score]
        g = [c[-2] - c[-1] * q for c, q in zip(cells, p)]
        h = [c[-1] * q * (1 - q) for c, q in zip(cells, p)]
        top = best(list(range(len(cells))), g, h)
        if top is None:
            break
        for above in (False, True):
            side = [i for i in range(len(cells)) if (cells[i][top[0]] > top[1]) == above]
            low = best(side, g, h)
            for deep in (False, True) if low else ():
                leaf = [i for i in side if (cells[i][low[0]] > low[1]) == deep]
                value = rate * sum(g[i] for i in leaf) / (sum(h[i] for i in leaf) + 1)
                leaves.append((((*top, above), (*low, deep)), value))
                for i in leaf:
                    score[i] += value
    return leaves


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.9) -> tuple[list[tuple], dict[int, float]]:
    """Trees, and for each kind of candidate the lowest log-odds at which they are personal with this precision.

    The trees tell numbers that follow a contact or account word from numbers in other
    contexts; base spans are settled and left out. Since personal numbers often stand without
    such a word, the share of valid cards and phones that have one tells how many more there
    are of a format. Counts cover all documents; what reaches the driver is one row per
    combination of feature values. A kind without a pure format has no threshold.
    """
    hits = _hits(docs, id_col, text_col, {EXTRA: CANDIDATE}).where("hit IS NOT NULL")
    hit, told = F.col("hit"), F.col("before").rlike(HINTS).cast("int").alias("told")
    flags = [(~_like_base(hit, "ip", "card", "phone")).cast("int").alias("open"), _like_base(hit, "card", "phone").cast("int").alias("known")]
    sums = [F.sum(F.col(a) * F.col(b)) for a, b in (("known", "told"), ("known", "known"), ("open", "told"), ("open", "open"))]
    rows = [tuple(r) for r in hits.select(*_features(hit, F.col("before")), told, *flags).groupBy(*FEATURES).agg(*sums).collect()]
    n = len(FEATURES)
    cells = sorted((*r[:n], *r[-2:]) for r in rows if r[-1])
    if not cells:
        return [((), 0.0)], {}
    known = sum(r[n + 1] for r in rows)
    share = max(LEAST_TOLD, sum(r[n] for r in rows) / known) if known else 1.0
    leaves, thresholds = boost(cells), {}
    for kind in {c[KIND] for c in cells}:
        good = total = 0.0
        ranked = sorted(((_log_odds(leaves, c), c[-2], c[-1]) for c in cells if c[KIND] == kind), reverse=True)
        for value, same in itertools.groupby(ranked, key=lambda r: r[0]):
            a, b = (sum(x) for x in list(zip(*same))[1:])
            good, total = good + min(b, a / share), total + b
            if good >= precision * total:
                thresholds[kind] = value
    return leaves, thresholds


def _log_odds(leaves: list[tuple], cell: tuple) -> float:
    return sum(v for tests, v in leaves if all((cell[f] > t) == above for f, t, above in tests))


def _log_odds_column(leaves: list[tuple]) -> Column:
    def holds(tests: tuple) -> Column:
        return reduce(lambda a, b: a & b, [(F.col(FEATURES[f]) > t) == F.lit(above) for f, t, above in tests], F.lit(True))

    return reduce(lambda a, b: a + b, [F.when(holds(tests), F.lit(v)).otherwise(F.lit(0.0)) for tests, v in leaves])


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``spans``, an array of (kind, start, end, start_byte, end_byte, base) in order.

    Start and end count code points, ends are exclusive. Kinds come in the order of
    :data:`FORMATS`, then the numbers added for the word before them or by the trees; those overlap no base span. Null
    and empty texts have no spans. Rows may repeat, and other columns are ignored.
    """
    leaves, thresholds = fit(docs, id_col, text_col)
    order = [*FORMATS, EXTRA]
    hits = _hits(docs, id_col, text_col, FORMATS | {EXTRA: CANDIDATE})
    judged = hits.withColumns({c: f for c, f in zip(FEATURES, _features(F.col("hit"), F.col("before")))})
    least = F.coalesce(*[F.when(F.col(FEATURES[KIND]) == k, F.lit(t - 1e-9)) for k, t in thresholds.items()], F.lit(math.inf))
    extra = F.col("before").rlike(HINTS) | (_log_odds_column(leaves) >= least)
    span = F.struct(
        F.array_position(F.array(*map(F.lit, order)), F.col("kind")).cast("int").alias("rank"), "start", "end", "kind", "start_byte", "end_byte"
    )
    keep = F.when(F.col("kind") == EXTRA, extra).otherwise(_valid(F.col("kind"), F.col("hit")))
    rows = judged.groupBy("row", "id").agg(F.array_sort(F.collect_list(F.when(keep, span))).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != EXTRA)
    free = F.filter("spans", lambda s: (s["kind"] == EXTRA) & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    out = F.transform(
        F.concat(base, free),
        lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "start_byte", "end_byte")], (s["kind"] != EXTRA).alias("base")),
    )
    return rows.select(F.col("id").alias(id_col), out.alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span that :func:`find` reports replaced by ``[kind]`` in the text.

    Overlapping spans become one. All rows and columns stay; a row whose id is null or
    repeated with other texts cannot be matched with its spans and must not occur.
    """
    found = find(docs, id_col, text_col).where(F.size("spans") > 0).select(F.col(id_col).alias("__id"), F.col("spans").alias("__spans")).distinct()
    raw = F.col(text_col).cast("binary")
    by_place = F.array_sort(F.transform("__spans", lambda s: F.struct(s["start_byte"].alias("a"), s["end_byte"].alias("b"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        plain = F.substring(raw, (done["at"] + 1).cast("int"), (s["a"] - done["at"]).cast("int")).cast("string")
        more = F.when(s["a"] >= done["at"], F.array(plain, F.concat(F.lit("["), s["kind"], F.lit("]")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], s["b"]).alias("at"), F.concat(done["parts"], more).alias("parts"))

    def finish(done: Column) -> Column:
        tail = F.substring(raw, (done["at"] + 1).cast("int"), F.lit(2**31 - 1)).cast("string")
        return F.concat(F.array_join(done["parts"], ""), tail)

    clean = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(F.aggregate(by_place, begin, step, finish))
    joined = docs.join(found, F.col(id_col) == F.col("__id"), "left")
    return joined.select(*[clean.alias(c) if c == text_col else F.col(c) for c in docs.columns])
