"""Personal data in texts, found and checked with column expressions only.

A regular expression proposes spans of each kind.  A validator confirms them
(address ranges, digit counts, the Luhn sum of cards, the mod-97 remainder of
IBANs), and words near a span raise its score; spans that reach the threshold
are reported.  Everything runs inside Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns use possessive repeats and start only where a run of their
# characters starts, so that no text makes them slow or deep.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_SHORT_CARD = r"(?<![0-9+.-])[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9.-])"
_NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_SECRET = r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,64}(?![A-Za-z0-9])"

# Characters of an IBAN by country.  With a free length, a short word behind the number would count as part of it.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, codes in _IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always(match: Column) -> Column:
    return F.lit(True)


def _address(match: Column) -> Column:
    parts = F.split(match, r"\.")
    return F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _card(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(least, most) & F.call_function("luhn_check", _digits(match))


def _phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _iban(match: Column) -> Column:
    """The remainder of the moved number, letters standing for 10 to 35, is 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(rest: Column, sign: Column) -> Column:
        value = F.ascii(sign) - F.when(sign < "A", 48).otherwise(55)
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), step) == 1


# Matches whose spans are gathered together.
BLOCK = 128


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is what a confirmed match has by itself; one of the words of
    ``context`` (a regular expression) within 48 characters before or 24 after
    it, and not beyond another match, adds ``near``.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] = _always
    score: float = 1.0
    near: float = 0.0
    context: str = ""


BASE_KINDS = (
    Kind("email", _EMAIL),
    Kind("ip", _IP, _address),
    Kind("card", _CARD, _card(16, 19)),
    Kind("phone", _PHONE, _phone),
)
MORE_KINDS = (
    Kind("iban", _IBAN, _iban, 0.9),
    Kind("short_card", _SHORT_CARD, _card(15, 15), 0.4, 0.5, r"(?i)\b(card|credit|amex|visa|payment|cvv)\b"),
    Kind("national_id", _NATIONAL_ID, _always, 0.3, 0.6, r"(?i)\b(ssn|social security|national id|tax id)\b"),
    Kind("secret", _SECRET, _always, 0.2, 0.7, r"(?i)\b(token|secret|password|passwd|api[_ -]?key|private key)\b"),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, kind: Kind, threshold: float) -> Column:
    """Spans of one kind in order: start and end in characters, and the score."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    empty = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

    def place(parts: Column) -> Column:
        hits, between = parts["hits"], parts["between"]

        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(hits, i))
            score = F.lit(kind.score)
            if kind.context:
                around = F.concat(F.right(F.get(between, i), F.lit(48)), F.lit(" "),
                                  F.left(F.get(between, i + 1), F.lit(24)))
                score = score + F.when(around.rlike(kind.context), kind.near).otherwise(0.0)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            good = kind.valid(F.get(hits, i)) & (score >= threshold)
            return F.struct(end.alias("at"),
                            F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        def block(state: Column, number: Column) -> Column:
            """Appending copies a list, so spans are gathered in short lists first."""
            first = number * BLOCK
            places = F.sequence(first, F.least(first + BLOCK, F.size(hits)) - 1)
            done = F.aggregate(places, F.struct(state["at"].alias("at"), F.array().cast(empty).alias("spans")), step)
            return _once(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(state["blocks"], d["spans"]).alias("blocks")))

        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{empty}>").alias("blocks"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / BLOCK).cast("int"))
        return F.aggregate(numbers, start, block, lambda state: F.flatten(state["blocks"]))

    def split(hits: Column) -> Column:
        parts = F.struct(hits.alias("hits"), F.split(text, kind.pattern, -1).alias("between"))
        return F.when(F.size(hits) > 0, _once(parts, place)).otherwise(F.array().cast(empty))

    return _once(found, split)


def personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS,
                  threshold: float = 0.5, into: str = "spans") -> DataFrame:
    """``docs`` with a column of all spans of personal data.

    ``into`` is an array of (kind, start, end, score), ordered by kind as given
    and then by start; positions count characters and ``end`` is exclusive.
    Matches of one kind do not overlap, those of different kinds may.  A null
    or empty text has no spans.  All other columns and rows stay as they are.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans(value, kind, threshold) for kind in kinds]))


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS,
                       threshold: float = 0.5) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in square brackets.

    Overlapping spans become one mask that names the kind starting first.
    Texts without spans, nulls among them, stay as they are.
    """
    spans = "__spans"
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        piece = F.substr(F.col(text), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["parts"]).otherwise(F.array_append(
                            state["parts"], F.concat(piece, F.lit("["), F.upper(span["kind"]), F.lit("]")))).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(ordered, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substr(F.col(text), (state["at"] + 1).cast("int"))))
    found = personal_data(docs, text, kinds, threshold, spans)
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text))).drop(spans)
