"""Finds personal data in text with built-in SQL functions only.

Regular expressions propose spans. Checks confirm them: digit counts, the range of address parts, the
Luhn checksum of card numbers and the mod-97 checksum of bank account numbers. Each confirmed span has
a score, which rises if a word that announces its kind stands close before it.

The patterns never give characters back (possessive quantifiers) and start only where a run of their
characters starts or where the last match ended, so they take linear time on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which context words count, and what they add to its score.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

#: Length of a bank account number (IBAN) and the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_FORMS = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum is a multiple of ten: from the right, every second digit is doubled, less 9 if over 9."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def _is_iban(match: Column) -> Column:
    """Whether the number, its first four characters moved to the end and letters read as 10 to 35, is 1 mod 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code <= ord("9"), rest * 10 + code - ord("0")).otherwise(rest * 100 + code - ord("A") + 10) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    needs: str
    """A plain character class that every match holds; texts without it skip the pattern."""
    confirmed: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda m: F.lit(True),
        0.7,
        "e-?mail|contact|write to|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        lambda m: F.forall(F.split(m, r"\."), lambda part: part.cast("double") <= 255),
        0.5,
        r"\bip\b|address|host|server|adresse|direcci",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, 0.6, "card|visa|credit|karte|tarjeta|carte"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda m: F.length(_digits(m)).between(10, 15),
        0.5,
        r"phone|call|\btel|mobil|\bfax",
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{_IBAN_FORMS})(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        _is_iban,
        0.7,
        "iban|account|bank|konto|cuenta|compte",
    ),
)

_SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"


def _spans(kind: Kind, number: int, matches: Column, gaps: Column) -> Column:
    """Confirmed matches with their places, counted from the lengths of the matches and the texts between them."""
    parts = F.transform(matches, lambda m, i: F.struct(m.alias("match"), F.get(gaps, i).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        near = F.lower(F.right(part["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"), score.alias("score"))
        found = F.when(kind.confirmed(part["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(parts, start, add, lambda s: s["found"])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: an array of (``start``, ``kind``, ``end``, ``score``), sorted by start.

    ``kind`` is a position in ``KINDS``. Places count code points, and ``end`` is exclusive. Matches of a kind
    are leftmost and do not overlap; those that fail their check are dropped and not tried again shorter.
    NULL and empty texts have none. A column named ``personal_data`` is replaced.
    """
    keep = [c for c in docs.columns if c != "personal_data"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    none = F.array().cast("array<string>")
    for kind in KINDS:
        found = F.when(F.col("text").rlike(kind.needs), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(none)
        rows = rows.withColumn(kind.name, found)
    for kind in KINDS:
        rows = rows.withColumn(f"{kind.name}_gaps", F.when(F.size(kind.name) > 0, F.split("text", kind.pattern, -1)).otherwise(none))
    spans = [_spans(kind, i, F.col(kind.name), F.col(f"{kind.name}_gaps")) for i, kind in enumerate(KINDS)]
    return rows.select("row.*", F.array_sort(F.concat(*spans)).alias("personal_data"))
