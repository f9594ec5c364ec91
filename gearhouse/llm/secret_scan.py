"""Secrets in texts: rules for known shapes, character Markov models for the rest.

Two models of character pairs are counted, one over random strings and one
over ordinary identifiers.  A long token that the rules do not cover counts as
a secret when the random-string model explains it better: the log-likelihood
ratio per character pair passes a threshold.  Dates, numbers and drawn lines
speak for neither model, so tokens made of them do not pass.  Counting is one grouped
aggregation, scoring one expression per row; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.llm import spans

# Known shapes; a match is dropped when its value is too short.
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
ASSIGN_VALUE = r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
LEAST_VALUE, LEAST_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "random")

# Tokens that the models judge, and the characters they know; others share one place.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]{5,}+"
# Parts of tokens that speak for neither model.  Numbers have at most 19 digits, as 64-bit ids do.
PLAIN = "|".join(
    (
        r"(?<![A-Za-z0-9])[A-Za-z]{1,4}[_-]?[0-9]{5,19}(?![A-Za-z0-9])",  # numbered files: IMG_20240115
        r"(?:(?<![A-Za-z0-9])|(?<=[0-9]T))[0-9]{1,19}(?:(?![A-Za-z0-9])|T(?=[0-9])|Z(?![A-Za-z0-9]))[+/_=-]?",  # dates and times
        r"(?<![0-9])[0-9]{5,19}(?![0-9])",  # numbers after a word
        r"[+/_=-]{3,}|([A-Za-z])\1{3,}",  # drawn lines, one letter over and over
    )
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
PLACES = len(ALPHABET) + 1
# Character pairs that the overall shares weigh after each first character.
FALL_BACK = 20.0


def known_secrets(text: Column) -> Column:
    """Spans of the known shapes, by kind; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(
        spans.find(text, ASSIGN, "assign"),
        lambda s: F.length(F.regexp_replace(s["found"], ASSIGN_VALUE, "")) >= LEAST_VALUE,
    )
    access = F.filter(spans.find(text, ACCESS, "access"), lambda s: F.length(s["found"]) >= LEAST_ACCESS)
    return F.concat(assign, access, spans.find(text, HEX, "hex"))


def _places(token: Column) -> Column:
    """Each character's place in the alphabet, 0 for any other."""
    return F.transform(F.split(token, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))


def _pairs(token: Column) -> Column:
    """Numbers of the character pairs of a token, PLACES * first + second."""
    places = F.filter(_places(token), lambda p: p >= 0)
    return F.zip_with(
        F.slice(places, F.lit(1), F.greatest(F.size(places) - 1, F.lit(0))),
        F.slice(places, F.lit(2), F.greatest(F.size(places) - 1, F.lit(0))),
        lambda a, b: a * PLACES + b,
    )


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratio of each character pair, random strings over identifiers; fixed size."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean ratio over the token's character pairs, those of its plain parts being 0; 0 for tokens of one character."""
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios)), ",").cast("array<double>")
        pairs = _pairs(F.regexp_replace(token, PLAIN, ""))
        total = F.aggregate(pairs, F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
        return total / F.greatest(F.length(token) - 1, F.lit(1))


def train(samples: DataFrame, token: str = "token", is_random: str = "is_random") -> MarkovRatio:
    """Count both models over labelled samples, all of them.

    After a character that a model has rarely seen, it falls back on how
    common the next one is on the whole.  Only the counts, at most
    ``2 * PLACES ** 2`` rows, reach the driver.  Without samples of one kind
    that model is uniform.
    """
    counted = (
        samples.where(F.col(token).isNotNull() & F.col(is_random).isNotNull())
        .select(F.col(is_random).alias("is_random"), F.explode(_pairs(F.col(token))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    counts = {True: [0.0] * PLACES**2, False: [0.0] * PLACES**2}
    for row in counted.collect():
        counts[row["is_random"]][row["pair"]] += row["count"]

    def logs(kind: bool) -> list[float]:
        rows = [counts[kind][i * PLACES : (i + 1) * PLACES] for i in range(PLACES)]
        common = [1 + sum(column) for column in zip(*rows, strict=True)]
        share = [n / sum(common) for n in common]
        return [math.log((n + FALL_BACK * p) / (sum(row) + FALL_BACK)) for row in rows for n, p in zip(row, share, strict=True)]

    return MarkovRatio(tuple(a - b for a, b in zip(logs(True), logs(False), strict=True)))


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples labelled by the rules: values of known secrets against identifiers in the same texts.

    Hexadecimal runs are left out of the random strings, as their alphabet
    would make every digit suspicious.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    secret = F.transform(
        F.filter(known_secrets(body), lambda s: s["kind"] != "hex"),
        lambda s: F.struct(F.regexp_replace(s["found"], ASSIGN_VALUE, "").alias("token"), F.lit(True).alias("is_random")),
    )
    # One identifier list per text that holds a secret keeps both sides comparable in origin.
    plain = F.transform(
        F.filter(F.regexp_extract_all(body, F.lit(IDENTIFIER), F.lit(0)), lambda t: t.rlike("^[A-Za-z_-]+[0-9]{0,4}$")),
        lambda t: F.struct(t.alias("token"), F.lit(False).alias("is_random")),
    )
    has_secret = body.rlike(f"{ASSIGN}|{ACCESS}")
    return docs.where(has_secret).select(F.inline(F.concat(secret, plain)))


def secrets(text: Column, model: MarkovRatio, threshold: float = 1.0) -> Column:
    """Spans of known shapes, then random-looking tokens outside them, sorted by start and kind.

    A token counts when it scores above ``threshold`` per character pair.
    NULL and empty texts have no spans.
    """
    body = F.coalesce(text, F.lit(""))
    rank = F.array(*map(F.lit, KINDS))

    def judge(known: Column) -> Column:
        free = F.filter(
            spans.find(body, TOKEN, "random"),
            lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
            & (model.score(s["found"]) > threshold),
        )
        keyed = F.transform(
            F.concat(known, free),
            lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s.alias("span")),
        )
        return F.transform(F.array_sort(keyed), lambda x: x["span"])

    # The one-element array evaluates the rules once for all their uses.
    return F.flatten(F.transform(F.array(known_secrets(body)), judge))
