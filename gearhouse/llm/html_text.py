"""Main text of web pages as the maximum-scoring run of a page's parts.

A page is read as a row of parts: tags and pieces of text.  Words score by the
element that holds them, tags cost a little, and one linear scan finds the run
with the highest sum, which is the content.  The scores come from labelled
pages: those that mark their content with an ``article`` or ``main`` element.
Parts of elements that score below zero (adverts, forms or comments inside an
article) are left out of the run.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000

# Most that tags, or asides within an article, can take off between two pieces of text: less than a word of content gains.
GAP = 0.2

# Comments, and elements whose content is no text, count as one part; unclosed ones run to the end, self-closed ones are empty.
PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg)\b(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[a-zA-Z!?/][^>]*(?:>|\Z)|[^<]+|<",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

LABEL = ("article", "main")
# Elements that hold other blocks, and those that stand within a line.
HOLDERS = frozenset(
    "html head title body header footer nav aside main article section div form ul ol table figure menu dialog button".split()
)
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr"
    " script style noscript template textarea select svg".split()
)
# What holders are for when no labelled page shows it.
ASIDE = re.compile(
    r"^(?:head|title|header|footer|nav|aside|form|menu|dialog|button)\b"
    r"|\b(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookie\w*|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)\b",
    re.I,
)


def parts(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """(kind, value, holder, labelled) of each part; kind is ``text``, ``inline`` or ``block``.

    ``holder`` names the innermost open element that holds blocks, with its
    class, id and role; ``labelled`` tells whether an ``article`` or ``main``
    element is open.  An element inside an aside belongs to that aside.
    """
    stack: list[tuple[str, str]] = [("body", "body")]
    labels = 0
    for m in PART.finditer(page):
        name = (m[3] or "").lower()
        if name:
            if name in HOLDERS:
                if m[2]:
                    if any(name == tag for tag, _ in stack[1:]):
                        while (closed := stack.pop()[0]) != name:
                            labels -= closed in LABEL
                        labels -= name in LABEL
                elif not m[4].endswith("/"):
                    named = " ".join(sorted({w for found in NAMED.findall(m[4]) for w in "".join(found).lower().split()}))
                    above = stack[-1][1]
                    own = above if ASIDE.search(above) and name not in LABEL else f"{name} {named}".strip()
                    stack.append((name, own))
                    labels += name in LABEL
            yield ("inline" if name in INLINE else "block"), name, stack[-1][1], labels > 0
        elif m[1] or re.match("<[a-zA-Z!?/]", m[0]):
            yield "inline", (m[1] or "comment").lower(), stack[-1][1], labels > 0
        else:
            yield "text", m[0], stack[-1][1], labels > 0


def learn(pages: DataFrame, page_id: str = "page_id", page: str = "html", sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Scores of a word by its holder, and of tags, from up to ``sample`` labelled pages.

    The sample is those pages that come first by a hash of their id.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["page"].to_pylist():
                for kind, value, holder, labelled in parts(text):
                    key, n = (f"in {holder}", len(value.split())) if kind == "text" else (f"tag {value}", 1)
                    seen[key, labelled and not ASIDE.search(holder)] += n
        keys = list(seen)
        yield pa.record_batch(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()), pa.array([seen[k] for k in keys], pa.int64())],
            names=["part", "inside", "n"],
        )

    marked = pages.where(F.col(page).rlike("(?i)<(?:article|main)[\\s>]")).select(
        F.xxhash64(page_id).alias("place"), F.col(page).alias("page")
    )
    # Only numbers pass through the one task that picks the sample, at most ``sample`` of them come back.
    chosen = F.broadcast(marked.select("place").distinct().orderBy("place").limit(sample))
    counted = marked.join(chosen, "place").select("page").mapInArrow(count, "part string, inside boolean, n bigint")
    totals: dict[str, list[int]] = {}
    for row in counted.groupBy("part", "inside").agg(F.sum("n").alias("n")).collect():
        totals.setdefault(row["part"], [0, 0])[row["inside"]] += row["n"]

    def score(part: str, outside: int, inside: int) -> float:
        if part.startswith("tag "):
            return -0.002 - 0.05 * outside / max(1, outside + inside)
        return max(-1.0, min(1.0, math.log((inside + 0.5) / (outside + 0.5))))

    return {part: score(part, *n) for part, n in totals.items()}


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """Text of the best run: blocks in page order joined by an empty line, "" if no word scores above zero."""
    row = []
    best, best_from, best_to = 0.0, 0, 0
    total, start, spent = 0.0, 0, 0.0
    for kind, value, holder, labelled in parts(page or ""):
        if kind == "text":
            value = " ".join(html.unescape(value).split()) if not value.isspace() else ""
            weight = scores.get(f"in {holder}", -1.0 if ASIDE.search(holder) else 0.5)
            # An aside inside the content must not outweigh even a single word after it.
            gain = max(weight * (value.count(" ") + 1), -GAP) if value else 0.0
        else:
            weight, gain = 0.0, scores.get(f"tag {value}", -0.01)
        if gain > 0:
            spent = 0.0
        elif kind != "text" or labelled:
            gain = max(gain, spent - GAP)
            spent -= gain
        if total <= 0:
            total, start = 0.0, len(row)
        total += gain
        row.append((kind, weight))
        if total > best:
            best, best_from, best_to = total, start, len(row)
    blocks, line = [], []
    for at, (kind, value, _, _) in enumerate(parts(page or "")):
        if not best_from <= at < best_to:
            continue
        if kind == "text" and row[at][1] > 0:
            line.append(value)
        elif kind == "block" or value == "br":
            line.append(" ")
            if kind == "block":
                blocks.append("".join(line))
                line = []
    blocks.append("".join(line))
    clean = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n\n".join(block for block in clean if block)


def extract(pages: DataFrame, scores: dict[str, float], page: str = "html", into: str = "text") -> DataFrame:
    """Replace the ``page`` column by the main text in column ``into``; NULL and empty pages give ""."""
    kept = [c for c in pages.columns if c not in (page, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(text, scores) for text in batch[page].to_pylist()], pa.string())
            yield pa.record_batch([*(batch[c] for c in kept), texts], names=[*kept, into])

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(*kept, page).mapInArrow(run, f"{fields + ', ' if fields else ''}`{into}` string")
