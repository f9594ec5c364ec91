"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Regular expressions propose spans, validators (parts of an address up to 255,
Luhn, mod-97, digit counts) drop the impossible ones, and words near a span
raise its score.  Numbers without a checksum, such as phone numbers without a
country code, count only where such a word stands near.  Everything runs as DataFrame expressions inside one
projection: no shuffle, no Python, no state beyond one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.llm import spans

# Length of an international bank account number by country.
IBAN_LENGTH = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}


def _iban() -> str:
    """Account numbers of exactly their country's length, with or without spaces."""
    countries: dict[int, list[str]] = {}
    for country, length in IBAN_LENGTH.items():
        countries.setdefault(length, []).append(country)
    shapes = (rf"(?:{'|'.join(names)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in sorted(countries.items()))
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{'|'.join(shapes)})(?![A-Za-z0-9])"


# Possessive repeats and the look-behinds keep long runs of one character class
# linear; they do not change what matches.  The first look-ahead rejects most
# places at once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _iban(),
    # Not inside a number that begins with a country code.
    "local_phone": r"(?=[(0-9])(?<![A-Za-z0-9(.-])(?<!\+[\x20().0-9-]{1,20})"
    r"(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-]{1,2}[0-9]{3,4}(?:[\x20.-]?[0-9]{2,4}){0,2}(?![A-Za-z0-9]|[.-][0-9])",
    "social_security": r"(?=[0-9]{3}-)(?<![A-Za-z0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![A-Za-z0-9-])",
}

# Words that make a reading likelier when they stand close before a span.
CONTEXT = {
    "email": "e-?mail|mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|master(?:card)?|credit|karte|tarjeta|carte",
    "phone": "(?:tele)?phone|tel|call|mobile|cell|fax|telefon|tel[eé]fono|t[eé]l[eé]phone",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "social_security": "ssn|social security(?: number| no)?",
}
CONTEXT["local_phone"] = CONTEXT["phone"]

# How sure a span is without a context word nearby, and what such a word adds.
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "social_security": 0.4}
CONTEXT_GAIN = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod97(found: Column) -> Column:
    """Remainder of an account number in the order and letter values of its standard."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    return F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: F.forall(F.split(s, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
    "card": lambda s: F.length(_digits(s)).between(16, 19) & F.call_function("luhn_check", _digits(s)),
    "phone": lambda s: F.length(_digits(s)).between(8, 15),
    "iban": lambda s: _mod97(s) == 1,
    "local_phone": lambda s: F.length(_digits(s)).between(7, 12),
    "social_security": lambda s: F.lit(True),
}


def personal_data(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Confirmed spans of all kinds, each with its ``score``, by kind as listed in ``PATTERNS``, then by start.

    A span scores higher if a context word stands within the 40 characters
    before it, other finds of its kind left out, so that one word serves a
    whole list.  Spans below ``min_score`` are left out.  A NULL text counts
    as empty.  Spans of different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))

    def confirmed(kind: str) -> Column:
        valid = F.filter(spans.find(text, PATTERNS[kind], kind, CONTEXT_CHARS), lambda s: VALID[kind](s["found"]))
        near = rf"(?i)(?<![a-z])(?:{CONTEXT[kind]})(?![a-z])"

        def score(s: Column) -> Column:
            sure = F.when(s["before"].rlike(near), min(1.0, SCORE[kind] + CONTEXT_GAIN)).otherwise(SCORE[kind])
            return F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "found")), F.round(sure, 2).alias("score"))

        return F.filter(F.transform(valid, score), lambda s: s["score"] >= min_score)

    return F.concat(*map(confirmed, PATTERNS))


def redact(docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Replace personal data in the ``text`` column by ``<KIND>``; other columns and texts stay.

    Overlapping spans become one placeholder, that of the span starting first.
    NULL and empty texts stay as they are.
    """

    def cut(state: Column, s: Column) -> Column:
        # The last part closes the text; spans that begin inside the previous one are skipped or extend it.
        keep = F.substr(F.col(text), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], keep, mark).alias("out")
        )

    found = "_personal_data"
    while found in docs.columns:
        found += "_"
    marked = docs.withColumn(found, personal_data(F.col(text), min_score))
    ordered = F.array_sort(
        F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    clean = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        cut,
        lambda state: F.concat(state["out"], F.substr(F.col(text), state["at"] + 1)),
    )
    return marked.withColumn(text, F.when(F.size(found) > 0, clean).otherwise(F.col(text))).drop(found)
