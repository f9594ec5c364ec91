"""Where regular expressions match inside a text, with JVM-side functions only.

Offsets count code points from 0 and exclude the end.  Java's ``split`` and
``regexp_extract_all`` walk the same leftmost, non-overlapping matches, so the
lengths of the gaps and of the matches add up to every match's place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``before`` holds what stands before the match, where asked for.
SPAN = "struct<kind:string,start:int,end:int,found:string,before:string>"
# Matches gathered in one list before the lists are joined, so that appending never copies a long one.
BLOCK = 256


def none() -> Column:
    """An empty list of spans."""
    return F.expr(f"cast(array() as array<{SPAN}>)")


def find(text: Column, pattern: str, kind: str, before: int = 0) -> Column:
    """Spans of ``pattern`` in ``text`` in text order.  ``pattern`` must not match the empty string.

    Each span comes with up to ``before`` characters that stand before it,
    earlier matches of the pattern left out.
    """

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        near = F.right(F.concat(state["before"], part["gap"]), F.lit(before)) if before else F.lit("")
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["found"].alias("found"), near.alias("before")
        )
        return F.when(part["found"].isNull(), state).otherwise(
            F.struct(end.alias("at"), near.alias("before"), F.array_append(state["spans"], span).alias("spans"))
        )

    def add_block(parts: Column, state: Column, first: Column) -> Column:
        return F.aggregate(
            F.slice(parts, first, F.lit(BLOCK)),
            F.struct(state["at"].alias("at"), state["before"].alias("before"), none().alias("spans")),
            add,
            lambda s: F.struct(
                s["at"].alias("at"), s["before"].alias("before"), F.array_append(state["blocks"], s["spans"]).alias("blocks")
            ),
        )

    def gather(parts: Column) -> Column:
        start = F.struct(
            F.lit(0).alias("at"), F.lit("").alias("before"), F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("blocks")
        )
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        return F.aggregate(firsts, start, lambda state, first: add_block(parts, state, first), lambda s: F.flatten(s["blocks"]))

    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )
    # The one-element array evaluates the matches once for all blocks.
    return F.when(text.rlike(pattern), F.flatten(F.transform(F.array(parts), gather))).otherwise(none())


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
