"""License notices planted in made-up texts."""

from __future__ import annotations

from erpmeld.llm.licenses import NOTICES, license_notices, license_texts


def test_notices_are_found_where_they_stand(spark):
    filler = "the quick brown fox jumps over the lazy dog under the bridge. " * 30
    rows = [(0, None), (1, ""), (2, filler), (3, "version license the of in under a this is")]
    for k, (name, text) in enumerate(NOTICES.items(), 10):
        rows.append((k, f"{filler}{text} {filler}"))
    changed = NOTICES["MIT-text"].replace("free of charge", "without any charge").replace("copy of this", "copy of\n  this")
    rows += [(500, filler + changed.upper()), (501, NOTICES["MIT"] + "\n" + NOTICES["CC-BY-NC-4.0"])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, license string, start int")
    got = license_notices(docs).collect()
    texts = dict(rows)
    found = {r.doc_id: r for r in got}
    for k, (name, text) in enumerate(NOTICES.items(), 10):
        assert (found[k].license, found[k].coverage) == (name, 1.0)
        assert texts[k][found[k].start : found[k].end] == text.strip('."')
    assert found[500].license == "MIT-text" and 0.8 <= found[500].coverage < 1
    assert [r.license for r in sorted((r for r in got if r.doc_id == 501), key=lambda r: r.start)] == ["MIT", "CC-BY-NC-4.0"]
    assert not {0, 1, 2, 3} & set(found)
    assert license_notices(docs.limit(0)).count() == 0


def test_whole_texts_versions_and_variants_are_told_apart(spark):
    texts = license_texts()
    rows = [(k, f"made up words before {text} made up words after") for k, text in enumerate(texts.values())]
    want = {(k, name) for k, name in enumerate(texts)}
    short = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY 9.0": None,
        NOTICES["MIT-text"][:180]: None,
    }
    for k, (text, name) in enumerate(short.items(), 100):
        rows.append((k, text))
        want |= {(k, name)} if name else set()
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == want and len(got) == len(want)
