"""Personal data. All addresses, numbers and tokens in these texts are made up for the tests."""

from __future__ import annotations

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from erpmeld.llm.personal_data import BASE_KINDS, find_spans, iban_end, passes_luhn, personal_data
from erpmeld.llm.queries import personal_data_spans


def _kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _ in find_spans(text)]


def _plainly(text: str) -> list[tuple[str, int, int]]:
    """The first four kinds by the plainest patterns, which take long on long runs."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".") if kind == "ip"),
                "card": 12 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((match.start(), rank, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


PARTS = ["a", "@", ".", "-", "1", "2", "255", "256", "+", "(", ")", " ", "b.c", "%", "4539578763621486", "é", "\n", "0"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40).map("".join))
def test_first_four_kinds_are_what_plain_patterns_find(text):
    assert [span[:3] for span in find_spans(text) if span[0] in BASE_KINDS] == _plainly(text)


def test_luhn_and_mod_97():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")
    assert iban_end("DE89370400440532013000") == 22
    assert iban_end("GB82 WEST 1234 5698 7654 32 AND") == 27
    assert iban_end("DE88370400440532013000") == 0 and iban_end("DE8937") == 0 and iban_end("QQ893704004405") == 0


def test_context_decides_on_doubtful_spans():
    assert _kinds("call 555-0143-22 now") == [("local_phone", "555-0143-22")]
    assert _kinds("part 555-0143-22 now") == []
    assert _kinds("call before 2024-01-15") == []
    assert _kinds("social security 123-45-6789") == [("ssn", "123-45-6789")]
    assert _kinds('token = "a1b2c3d4e5f6a7b8c9"') == [("credential", "a1b2c3d4e5f6a7b8c9")]
    assert _kinds("commit a1b2c3d4e5f6a7b8c9") == []
    assert _kinds("IBAN DE89 3704 0044 0532 0130 00.") == [("iban", "DE89 3704 0044 0532 0130 00")]


def test_long_runs_take_linear_time():
    start = time.monotonic()
    for run in ("1", "a", "1.", "+1", "1-", "AB12", "(1 "):
        find_spans(run * (400_000 // len(run)))
    assert time.monotonic() - start < 60


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "é a.b@c.de", 0), (3, "é a.b@c.de", 0), (None, "+1 (017) 555-7713", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted((r.doc_id or 0, [tuple(s)[:3] for s in r.spans]) for r in personal_data(docs).collect())
    email = [("email", 2, 10)]
    assert got == [(0, [("phone", 0, 17)]), (1, []), (2, []), (3, email), (3, email)]
    assert personal_data(docs.limit(0)).count() == 0


def test_report_over_a_folder(spark, scratch):
    text = "from x@y.example to 10.0.0.1 and 10.0.0.2"
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_spans(spark, scratch).collect()}
    assert got[7].spans == "email:5:16,ip:20:28,ip:33:41"
    assert (got[7].n_email, got[7].n_ip, got[7].n_card, got[7].n_phone) == (1, 2, 0, 0)
    assert got[8].spans == "" and got[8].n_ip == 0
