"""Main text of web pages by site style trees.

The pages of a host are built from one template. Their DOM trees are merged into one tree:
presentation nodes are the paths of block elements with their classes, content nodes the texts
that they hold. The entropy of a presentation node over the pages, and the share of pages that
repeat a content node, tell content, which differs, from furniture, which repeats. Branches of
low importance go, as do those that name their purpose, like ``nav``. Inside an ``article`` or
``main`` element, less importance is enough.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from literalake.llm.tables import stored, text_or_empty

# Attributes of a tag: only after an equals sign do quotes protect a ">".
_INSIDE = r"((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg)(?=[\s/>]){_INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*){_INSIDE}>|<[!?][^<>]*>|[^<]+|<",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Elements inside a line of text; all others begin a block.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without text of their own. A head is one, since its end may be left out: what follows belongs to the body.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements and class words that name what is not the article.
FURNITURE = frozenset("nav header footer aside form button select menu dialog iframe".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar aside cookie cookies "
    "consent notice popup modal newsletter subscribe share social related comment comments respond form login search".split()
)
#: Words that say nothing more than the furniture word before them, as in ``comments-area``; ``share-price`` is no furniture.
HOLDERS = frozenset(
    "area bar block body box button buttons card container content group holder icon icons inner item items link links list outer panel posts row section "
    "signup slot top unit widget widgets wrap wrapper".split()
)
ARTICLE = frozenset(("article", "main"))
#: Elements whose class words describe the layout of the page, not a part of it.
WHOLE = ARTICLE | {"html", "body"}
#: A node goes if its importance, from 0 to 1, is below this: inside an article, and elsewhere.
LEAST_IN_ARTICLE, LEAST_ELSEWHERE = 0.2, 0.5
#: Least share of its text that the tree leaves of a page. If less would stay, the pages are versions of one another.
LEAST_LEFT = 1 / 3


def _names_furniture(word: str, article: bool) -> bool:
    """Whether a class, id or role names furniture by its last telling part. Headers inside an article belong to it."""
    parts = re.split(r"[-_]+", word)
    while len(parts) > 1 and (parts[-1] in HOLDERS or parts[-1].isdigit() or not parts[-1]):
        parts.pop()
    return parts[-1] in FURNITURE_WORDS and not (article and parts[-1] == "header")


def blocks(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """Text blocks of a page in order: presentation path, whether named as furniture, whether in an article, text.

    The path has the class words of each element but for those with digits, which number a page or a part of it.
    """
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []

    def flush() -> Iterator[tuple[str, bool, bool, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield stack[-1][1], stack[-1][2], stack[-1][3], text

    for m in _TOKEN.finditer(page):
        name = (m[4] or "").lower()
        if not name:
            if not m[0].startswith("<") or m[0] == "<":
                parts.append(m[0])
            continue
        if name in INLINE:
            continue
        yield from flush()
        if m[3]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), None)
            if depth:
                del stack[depth:]
        elif name not in VOID and not m[5].endswith("/"):
            if name in ("p", "li", "tr", "td", "option") and stack[-1][0] == name:
                stack.pop()
            words = {"class": set(), "id": set(), "role": set()}
            if name not in WHOLE:
                for attribute, *values in _ATTRIBUTE.findall(m[5]):
                    words.get(attribute.lower(), set()).update("".join(values).lower().split())
            _, path, furniture, article = stack[-1]
            told = any(_names_furniture(w, article) for w in set().union(*words.values()))
            named = name in FURNITURE and not (article and name == "header") or told
            style = sorted(w for w in words["class"] if not re.search(r"\d", w))
            stack.append((name, f"{path}/{'.'.join([name, *style])}", furniture or named, article or name in ARTICLE))
    yield from flush()


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _node(path: str, article: bool, text: str = "") -> int:
    """Key of a presentation node, or of a content node below it."""
    return _hash(f"{path}\n{article}\n{text}")


def _nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The content nodes of every page, each with the presentation node above it and a hash of all of the page's text."""
    for frame in frames:
        rows = []
        for host, page in zip(frame.host, frame.html):
            found = [b for b in blocks(page) if not b[1]]
            whole = _hash("\n".join(text for *_, text in found))
            rows += {(host, _node(path, article), _node(path, article, text), article, whole) for path, _, article, text in found}
        yield pd.DataFrame(rows, columns=["host", "style", "content", "article", "page"])


def style_tree(pages: DataFrame) -> DataFrame:
    """Pages and importance (0: always the same, 1: always new) of the nodes of each ``host``.

    Copies of a page count once: what they repeat is no furniture. A node of one page is new.
    """
    nodes = pages.mapInPandas(_nodes, "host string, style long, content long, article boolean, page long").distinct()
    contents = nodes.groupBy("host", "style", "content", "article").agg(F.count(F.lit(1)).alias("n"))
    # Pages that hold a presentation node several times count once for it.
    held = nodes.select("host", "style", "page").distinct().groupBy("host", "style").agg(F.count(F.lit(1)).alias("pages"))
    shares = contents.join(held, ["host", "style"]).withColumn("alone", F.when(F.col("pages") > 1, 1 - F.log("n") / F.log("pages")).otherwise(1.0))
    styles = shares.groupBy("host", F.col("style").alias("node"), "article").agg(
        F.first("pages").alias("pages"), (F.sum(F.col("n") * F.col("alone")) / F.sum("n")).alias("importance")
    )
    return styles.unionByName(shares.select("host", F.col("content").alias("node"), "article", "pages", F.col("alone").alias("importance")))


def _main_text(page: str, unimportant: frozenset[int]) -> str:
    """The important blocks; all that no name rules out, if the important ones are the lesser part of the page's text."""
    found = [b for b in blocks(page) if not b[1]]
    if unimportant:
        important = [b for b in found if not unimportant & {_node(b[0], b[2]), _node(b[0], b[2], b[3])}]
        if sum(len(b[3]) for b in important) >= LEAST_LEFT * sum(len(b[3]) for b in found):
            found = important
    return " ".join(b[3] for b in found)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: id, url and text (empty if there is none).

    White space inside a block becomes one blank, and blocks join by one blank. A page that
    would lose most of its text to the style tree keeps what its element names allow. Pages
    without a url form one host; null pages are empty. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(text_or_empty(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), text_or_empty(html_col).alias("html"))
    low = style_tree(rows).where(F.col("importance") < F.when(F.col("article"), LEAST_IN_ARTICLE).otherwise(LEAST_ELSEWHERE))
    low = stored(low.groupBy("host").agg(F.collect_list("node").alias("low")), "branches")

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [_main_text(page, frozenset(() if paths is None else paths)) for page, paths in zip(frame.html, frame.low)]
            yield frame[["id", "url"]].assign(text=text)

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(low, "host", "left").select("id", "url", "html", "low").mapInPandas(extracted, f"id {kind}, url string, text string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
