"""The main text of web pages, as the best-scoring stretch of words and tags.

A page is read as one sequence.  Each word scores one point, each tag costs
what labelled pages teach: tags that stand inside articles next to nothing,
tags that only stand around them many words.  The stretch with the highest sum,
found in one linear scan, is the article.  Elements that are boilerplate by
their own name or class (menus, adverts, forms, comments, scripts) neither
score nor cost and are left out of the text, unless they hold most of the
article: then they are wrappers around it and count as plain tags.

Pages that mark their article with an ``<article>`` or ``<main>`` element are
the labelled ones: what lies inside it is text, the rest isn't, and nothing
outside is ever taken for it.  The costs learned there then serve pages without
such an element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages that the costs are learned from, at most; chosen by a hash of their ids.
SAMPLE = 2000
#: Words that a tag costs for each unit of its log odds to stand outside of articles.
SCALE = 10.0
#: Cost of tags that labelled pages don't show, and the least cost of any tag.
UNSEEN, LEAST = 0.1, 0.01

#: Elements that never hold main text.
SKIPPED = frozenset(
    "script style noscript template svg canvas iframe object head nav aside footer form button select textarea dialog menu".split()
)
#: Those of them that are skipped even around an article, and those skipped on pages that mark none, however long they are.
HIDDEN = SKIPPED - frozenset("nav aside footer form dialog menu".split())
UNMARKED = SKIPPED - {"form"}
#: Words in ``class``, ``id`` or ``role`` that mark menus, adverts, notices, sidebars, comments and the like.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert"
    r"|side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|comments?|disqus|repl(?:y|ies)|respond|shar(?:e|ing)|social|related"
    r"|recommend(?:ed|ations)?|newsletter|subscribe|sign-?up|log-?in|popup|modal|overlay|footer|site-header|masthead|toolbar"
    r"|widget|pagination|pager|search|contentinfo|complementary|skip-link)(?=$|[\s_-]|\d)",
    re.IGNORECASE,
)
#: Elements inside a line of text; all others part blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# A ``<`` outside of quotes ends every attempt to read a tag, so text full of them takes no longer than other text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^<>]*+>.*?(?:</\1\s*>|$)|<[!?][^<>]*+>"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE,
)
_MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_ARTICLE = ("article", "main")


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts as ``("", text, "")``, tags as ``(name, "" or "/", attributes)``."""
    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield "", page[at : found.start()], ""
        if found[3]:
            yield found[3].lower(), found[2], found[4]
        at = found.end()
    if at < len(page):
        yield "", page[at:], ""


def _content(page: str, inside: bool = False) -> list[tuple[str, str, str]]:
    """The tokens outside of boilerplate elements; one that is never closed is taken for a plain tag.

    So is one that holds most words of the longest ``<article>``, or else of the
    longest ``<main>``, or else of the page.  With ``inside``, only what lies in
    that element is returned.
    """
    tokens = list(_tokens(page))
    words, ends, opened = [0], {}, {}
    for k, (name, text, _) in enumerate(tokens):
        words.append(words[-1] + (0 if name else len(text.split())))
        if name and not text:
            opened.setdefault(name, []).append(k)
        elif name and opened.get(name):
            ends[opened[name].pop()] = k
    low, high, never = 0, len(tokens), UNMARKED
    for kind in _ARTICLE:
        found = [(words[end] - words[k], k, end) for k, end in ends.items() if tokens[k][0] == kind]
        if found and max(found)[0]:
            _, low, high = max(found)
            never = HIDDEN
            break
    kept, at = [], low if inside else 0
    articles = 0
    while at < (high if inside else len(tokens)):
        name, closing, attributes = tokens[at]
        if name in _ARTICLE:
            articles += -1 if closing else 1
        if at in ends and name not in VOID and name not in ("html", "body", *_ARTICLE):
            marked = any(MARKS.search(next(filter(None, x), "")) for x in _MARKED.findall(attributes))
            if marked or name in SKIPPED or (name == "header" and articles <= 0):
                held = words[max(low, min(high, ends[at]))] - words[min(high, max(low, at))]
                if name in never or 2 * held <= words[high] - words[low]:
                    at = ends[at] + 1
                    kept.append(("", " ", ""))
                    continue
        kept.append(tokens[at])
        at += 1
    return kept


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best-scoring stretch: blocks in order, joined by single spaces."""
    tokens = _content(page or "", inside=True)
    best = total = 0.0
    start, span = 0, (0, 0)
    for k, (name, text, _) in enumerate(tokens):
        if name:
            total -= costs.get(name, UNSEEN)
        else:
            if total <= 0:
                total, start = 0.0, k
            total += len(text.split())
            if total > best:
                best, span = total, (start, k + 1)
    pieces = [html.unescape(text) if not name else "" if name in INLINE else " " for name, text, _ in tokens[slice(*span)]]
    return " ".join("".join(pieces).split())


def learn_costs(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Costs of tags from at most ``sample`` pages that mark their article."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                tokens = _content(page)
                edges = [k for k, (name, _, _) in enumerate(tokens) if name in _ARTICLE]
                for k, (name, _, _) in enumerate(tokens):
                    if name:
                        (inside if edges and edges[0] < k < edges[-1] else outside)[name] += 1
        names = sorted(inside | outside)
        columns = [pa.array(names, pa.string()), *(pa.array([x[k] for k in names], pa.int64()) for x in (inside, outside))]
        yield pa.RecordBatch.from_arrays(columns, names=["tag", "inside", "outside"])

    labelled = pages.where(F.col("html").rlike("(?is)<(article|main)\\b.*</(article|main)\\s*>")).select("page_id", "html")
    chosen = labelled.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    counts = labelled.join(F.broadcast(chosen), "page_id").mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
    rows = counts.orderBy(F.desc("sum(outside)"), "tag").limit(1000).collect()
    return {tag: max(LEAST, SCALE * math.log((outside + 1) / (inside + 1))) for tag, inside, outside in rows}


def extract_main_text(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; null or empty pages have an empty text."""
    costs = learn_costs(pages) if costs is None else costs

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x.as_py(), costs) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kinds = {k: rows.schema[k].dataType.simpleString() for k in ("page_id", "url")}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
