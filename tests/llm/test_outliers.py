"""Text counts against plain definitions, and verdicts on ordinary and odd texts."""

from __future__ import annotations

import random
import re

from erpmeld.llm.outliers import judge_quality, text_counts


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered)


def test_counts_match_their_definitions():
    rng = random.Random(1)
    texts = [None, "", " ", "a", "a b c d e", "a b c d e f a b c d e", "x\nx\n\n\n x\nx", "é ü # <b> 日本\x1cx", "a " * 50]
    for _ in range(200):
        texts.append("".join(rng.choice(["a", "b", "é", "#", " ", " ", "\n", "\t"]) for _ in range(rng.randrange(120))))
    for text in texts:
        assert text_counts(text) == plain_counts(text), text


def test_ordinary_texts_stay_and_junk_goes(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=int(rng.lognormvariate(5, 1)) + 12)), rng.choice(["en", None]), rng.choice("ab")) for i in range(600)]
    junk = [(1000 + i, " ".join("".join(rng.choices("#$%&*<>|", k=40)) for _ in range(60)), "en", "a") for i in range(20)]
    odd = [(2000, None, "en", "a"), (2001, "too short", "en", None), (2002, "same words again and " * 40, "en", "a"), (2003, " ".join(rng.choices(words, k=50)), "only", "one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + junk + odd], "doc_id long, text string, lang string, source string, distance int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows + junk + odd)
    assert all(got[i].kept for i, *_ in rows)
    assert not any(got[i].kept or got[i].base_failed for i, *_ in junk)
    assert [got[i].base_failed for i in range(2000, 2004)] == [True, True, True, False] and got[2003].kept
    assert judge_quality(docs.limit(0)).count() == 0
