"""Find personal data: patterns propose spans, checksums confirm them, context words adjust a score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

#: Kinds that are always kept, then kinds that are kept if their score reaches KEPT_SCORE.
CERTAIN_KINDS = ["email", "ip", "card", "phone"]
SCORED_KINDS = ["iban", "national_id", "local_phone"]
KINDS = CERTAIN_KINDS + SCORED_KINDS
KEPT_SCORE = 0.5

#: What a confirmed match is worth by itself, and by how much context words change it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3, "local_phone": 0.3}
CONTEXT_WEIGHT = 0.3
CONTEXT_CHARS = 40

#: Words nearby that speak for a kind, and words that speak against any.
FOR_KIND = {
    "email": "email mail e-mail contact correo courriel kontakt",
    "ip": "ip address server host login adresse",
    "card": "card credit visa mastercard payment carte tarjeta karte zahlung",
    "phone": "phone call tel telephone mobile fax cell telefon telefono handy",
    "iban": "iban account bank konto compte cuenta transfer",
    "national_id": "ssn social security insurance identity id",
    "local_phone": "phone call tel telephone mobile fax cell telefon telefono handy",
}
AGAINST = "example sample version order invoice isbn build part model"

CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(map(re.escape, words.split()))})\b", re.I) for kind, words in FOR_KIND.items()}
COUNTER_CONTEXT = re.compile(rf"\b(?:{'|'.join(AGAINST.split())})\b", re.I)

# Possessive parts keep every search linear in the text, however long its runs of digits are.
TELLING = re.compile(r"[0-9@]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBERS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check digits of international bank account numbers, without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of a local part, an @ and a dotted domain, found from the @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _small(number: str) -> bool:
    """At most 255; leading zeros don't count."""
    return len(number := number.lstrip("0")) <= 3 and int(number or 0) <= 255


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; capitals that follow after a space may be cut off again."""
    for found in IBAN.finditer(text):
        words = found[0].split(" ")
        for n in range(len(words), 0, -1):
            if len(account := "".join(words[:n])) >= 15 and passes_mod_97(account):
                yield found.start(), found.start() + len(" ".join(words[:n]))
                break


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of every kind that their validator confirms."""
    if not TELLING.search(text):
        return
    yield from (("email", *span) for span in _emails(text))
    for m in NUMBERS.finditer(text):
        if m[1] and all(map(_small, m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in _accounts(text))
    yield from (("national_id", *m.span()) for m in NATIONAL_ID.finditer(text))
    yield from (("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text))


def find_spans(text: str | None) -> list[dict]:
    """Personal data in a text by start, then kind; offsets are code points, ``end`` is exclusive."""
    found: list[dict] = []
    for kind, start, end in _confirmed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        context = bool(CONTEXT[kind].search(near)) - bool(COUNTER_CONTEXT.search(near))
        score = min(1.0, max(0.0, SCORES[kind] + CONTEXT_WEIGHT * context))
        taken = kind in SCORED_KINDS and any(s["start"] < end and start < s["end"] for s in found)
        if kind in CERTAIN_KINDS or score >= KEPT_SCORE and not taken:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def personal_data(text: Column | str) -> Column:
    """The spans of personal data in a text, as an array of kind, start, end and score.

    Kinds in CERTAIN_KINDS are always given, and may overlap one another; the others only with a
    score of at least KEPT_SCORE and apart from the rest.  A null or empty text has no spans.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array((find_spans(text.as_py()) for text in texts), pa.list_(kind))

    return find(text)


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        def one(text: str | None, spans: list[dict] | None) -> str | None:
            parts, at = [], 0
            for s in spans or []:
                if s["start"] >= at:
                    parts += [text[at : s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            return text if text is None else "".join([*parts, text[at:]])

        return pa.array([one(t.as_py(), s.as_py()) for t, s in zip(texts, found, strict=True)], pa.string())

    return replace(text, spans)
