"""Personal data and credentials in texts, by patterns, checksums and context.

A pattern proposes a span, a validator confirms it (Luhn for cards, mod-97 for
bank accounts, number ranges for addresses), and words nearby raise or lower its
score.  What reaches ``LEAST_SCORE`` is reported.  Patterns take every run of
characters once, so the time grows with the length of a text only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DATE = re.compile(r"([0-9]{4}([-./])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\3[0-9]{2,4})(?![0-9])")

LEAST_SCORE = 0.5
#: How many characters before and after a span are searched for context words.
NEARBY = 40

#: Lengths of international bank account numbers by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18,
    "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23,
    "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24,
    "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_end(span: str) -> int:
    """Where the bank account number at the start of ``span`` ends, 0 if there is none.

    The country sets the length, and the number, its first four characters moved
    to the end and letters read as 10 to 35, leaves 1 when divided by 97.
    """
    places = [i for i, c in enumerate(span) if c != " "][: IBAN_LENGTHS.get(span[:2], 0)]
    if not places or len(places) < IBAN_LENGTHS[span[:2]]:
        return 0
    code = "".join(span[i] for i in places)
    return places[-1] + 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else 0


def _card(span: str) -> int:
    return len(span) if 12 <= len(digits := _digits(span)) <= 19 and passes_luhn(digits) else 0


def _address(span: str) -> int:
    return len(span) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in span.split(".")) else 0


def _phone(least: int) -> Callable[[str], int]:
    return lambda span: len(span) if least <= len(_digits(span)) <= 15 else 0


def _local_phone(span: str) -> int:
    """Digits enough for a phone number that aren't written like a date."""
    return 0 if _DATE.match(span) else _phone(7)(span)


def _social_security(span: str) -> int:
    area, group, serial = span.split("-")
    return len(span) if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000" else 0


def _credential(span: str) -> int:
    """Keys and tokens mix letters and digits; words and numbers do not."""
    return len(span) if re.search("[0-9]", span) and re.search("[A-Za-z]", span) else 0


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` are characters without one of which no span can stand.  ``end``
    returns how much of a proposed span is confirmed, 0 for none.  Group 1 of
    ``pattern`` is the span; a match without it only skips its characters.
    """

    name: str
    needs: str
    pattern: str
    end: Callable[[str], int] = len
    score: float = 0.9
    likely: str = "(?!)"
    unlikely: str = "(?!)"


#: In this order, spans that start at one place are listed.  The first four always reach the least score.
KINDS = (
    Kind("email", "@", r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]++", likely="mail|contact"),
    Kind("ip", ".", r"([0-9]++(?:\.[0-9]++){3})|[0-9]++", _address, 0.7, r"\bip\b|address|host|server", "version|release"),
    Kind("card", "", r"([0-9](?:[\x20-]?[0-9])+)", _card, 0.8, "card|visa|master|credit|karte|carte|tarjeta", "order|serial"),
    Kind("phone", "+", r"(\+[0-9][\x20().0-9-]+[0-9])", _phone(9), 0.8, "phone|tel|call|fax|mobil"),
    Kind("iban", "", r"(?<![A-Za-z0-9])([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})", iban_end, 0.8, r"iban|account|konto|compte|cuenta"),
    Kind("ssn", "-", r"(?<![0-9-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])", _social_security, 0.4, r"\bssn\b|social security"),
    Kind("local_phone", "", r"(?<![0-9+])(\(?[0-9][\x20()./0-9-]{5,}[0-9])", _local_phone, 0.2, "phone|tel[.:ée]|call|fax|mobil", "order|serial"),
    Kind(
        "credential", "", r"(?<![A-Za-z0-9_+/=-])([A-Za-z0-9_+/=-]{16,}+)", _credential, 0.2,
        "token|secret|passw|api.?key|access.?key|private.?key|bearer",
    ),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])
CONTEXT_WEIGHT = 0.35

_PATTERNS = [
    (k, re.compile(k.pattern), re.compile(k.likely, re.IGNORECASE), re.compile(k.unlikely, re.IGNORECASE)) for k in KINDS
]
_DIGIT = re.compile("[0-9]")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of all personal data in a text, by start and order of kinds."""
    found: list[tuple[int, int, int, float]] = []
    has_digit = _DIGIT.search(text)
    for rank, (kind, pattern, likely, unlikely) in enumerate(_PATTERNS):
        if kind.needs not in text or not (has_digit or kind.name == "email"):
            continue
        for match in pattern.finditer(text):
            span = match[1]
            if span is None or not (size := kind.end(span)):
                continue
            start, end = match.start(1), match.start(1) + size
            around = text[max(0, start - NEARBY) : start] + "\n" + text[end : end + NEARBY]
            score = kind.score
            score += CONTEXT_WEIGHT * bool(likely.search(around)) - CONTEXT_WEIGHT / 2 * bool(unlikely.search(around))
            if rank < len(BASE_KINDS) or score >= LEAST_SCORE:
                found.append((rank, start, end, min(1.0, max(score, LEAST_SCORE))))
    return [(KINDS[rank].name, start, end, score) for rank, start, end, score in sorted(_apart(found), key=lambda s: (s[1], s[0]))]


def _apart(found: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Leave out spans of later kinds that overlap a span of an earlier one.

    The first four kinds stay whatever they overlap.
    """
    kept = [s for s in found if s[0] < len(BASE_KINDS)]
    for rank in range(len(BASE_KINDS), len(KINDS)):
        here = sorted((s for s in found if s[0] == rank), key=lambda s: s[1])
        if here:
            kept += _clear_of(here, sorted(kept, key=lambda s: s[1]))
    return kept


def _clear_of(spans: list[tuple], others: list[tuple]) -> Iterator[tuple]:
    """Those of ``spans`` that overlap none of ``others``; both come by start."""
    at, reach = 0, 0
    for span in spans:
        while at < len(others) and others[at][1] < span[2]:
            reach = max(reach, others[at][2])
            at += 1
        if reach <= span[1]:
            yield span


SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's ``doc_id`` and its ``spans`` of personal data.

    Places count characters from 0, ends excluded.  A null or empty text has no
    spans.  Repeated rows and null ids keep one row each, an empty table gives an
    empty result, and other columns of the input are not read.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = [], [0]
            for text in batch.column(1):
                found += find_spans(text.as_py() or "")
                ends.append(len(found))
            columns = list(zip(*found, strict=True)) or [()] * 4
            types = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            parts = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            spans = pa.StructArray.from_arrays(parts, ["kind", "start", "end", "score"])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), listed], ["doc_id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(tasks, f"doc_id {kind}, spans {SPANS_TYPE}")
