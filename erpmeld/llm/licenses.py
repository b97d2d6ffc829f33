"""License notices in documents, found by fingerprints and confirmed by alignment.

Templates are cut into runs of ``GRAM`` words, winnowed to the smallest hash of
every ``WINDOW`` neighbouring runs, and kept in an inverted index.  A document
that shares a fingerprint is aligned with the template in a band around that
place, which tolerates changed, missing and added words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 3
#: Words that the document may be ahead of or behind the template.
BAND = 8
WORD = re.compile(r"\w+")

#: Share of a template's fingerprints that must lie near one place before it is aligned there.
SEEDS = 0.1
#: Templates with more words are whole texts, in which numbers of sections and years may differ.
NOTICE = 100
#: Words that tell licenses apart; a match has the same ones as its template, in the same order.
FAMILY = {"affero", "lesser"}
TELLING = FAMILY | set(
    "apache artistic boost bsd by cc0 clause documentation eclipse isc library mit mozilla nc nd noncommercial noderivatives noderivs sa sharealike unlicense zlib".split()
)

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def _notices() -> dict[str, str]:
    """Notices and standard headers that authors put into their works."""
    grant = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    found = {"MIT-text": MIT_TEXT, "GPL-text": f"{grant} General Public License"}
    for name in ("MIT", "ISC", "BSD", "zlib"):
        found[name] = f"Released under the {name} License."
    named = {"Apache-2.0": "Apache License, Version 2.0", "MPL-1.1": "Mozilla Public License, Version 1.1", "MPL-2.0": "Mozilla Public License, v. 2.0"}
    named |= {"EPL-1.0": "Eclipse Public License, Version 1.0", "EPL-2.0": "Eclipse Public License, Version 2.0", "BSL-1.0": "Boost Software License, Version 1.0"}
    for name, title in named.items():
        found[name] = f"Licensed under the {title}."
    found["MPL-2.0-header"] = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    gnu = {"GPL": ("", "1.0 2.0 3.0"), "LGPL": ("Lesser ", "2.1 3.0"), "LGPL-Library": ("Library ", "2.0"), "AGPL": ("Affero ", "3.0")}
    for family, (kind, versions) in gnu.items():
        for version in versions.split():
            name, number = f"{family.split('-')[0]}-{version}", version.removesuffix(".0")
            found[name] = f"This work is licensed under the GNU {kind}General Public License, version {number}."
            published = f"{grant} {kind}General Public License as published by the Free Software Foundation"
            found[f"{name}-header"] = f"{published}, either version {number} of the License, or (at your option) any later version."
            found[f"{name}-only-header"] = f"{published}, version {number} of the License."
    for version in ("1.1", "1.2", "1.3"):
        found[f"GFDL-{version}"] = f"This work is licensed under the GNU Free Documentation License, version {version}."
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        title = "-".join(parts[k] for k in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            area = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            found[f"CC-{kind}-{version}"] = f"Licensed under CC {kind} {version}."
            found[f"CC-{kind}-{version}-title"] = f"This work is licensed under a Creative Commons {title} {version} {area} License."
    return found


NOTICES = _notices()


def license_texts() -> dict[str, str]:
    """The whole texts of common licenses, without their instructions for use."""
    folder = files("erpmeld.llm") / "license_texts"
    return {f"{f.name.removesuffix('.txt')}-text": f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def telling(words: list[str], whole: bool) -> list[str]:
    return [w for w in words if w in FAMILY or not whole and (w in TELLING or w.isdigit())]


class TemplateIndex:
    """Winnowed fingerprints of templates; bounded by the templates, so every task holds it."""

    def __init__(self, templates: dict[str, str]):
        self.words = {name: [w.group().lower() for w in WORD.finditer(text)] for name, text in templates.items()}
        self.telling = {name: telling(words, len(words) > NOTICE) for name, words in self.words.items()}
        self.ids = {w: k for k, w in enumerate(sorted({w for ws in self.words.values() for w in ws}), 1)}
        self.places: dict[int, list[tuple[str, int]]] = {}
        self.seeds: dict[str, float] = {}
        for name, words in self.words.items():
            runs = [" ".join(words[k : k + GRAM]) for k in range(len(words) - GRAM + 1)]
            ranks = [xxhash.xxh64_intdigest(r) for r in runs]
            chosen = {min(range(k, min(k + WINDOW, len(runs))), key=ranks.__getitem__) for k in range(max(1, len(runs) - WINDOW + 1)) if runs}
            self.seeds[name] = SEEDS * len(chosen)
            codes = self._codes(words)
            for k in chosen:
                self.places.setdefault(int(codes[k]), []).append((name, k))
        self.codes = np.array(sorted(self.places), np.int64)

    def _codes(self, words: list[str]) -> np.ndarray:
        """One number for every run of words; unknown words count as 0."""
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.int64, len(words))
        codes = np.zeros(max(0, len(ids) - GRAM + 1), np.int64)
        for k in range(GRAM):
            codes = codes * (len(self.ids) + 1) + ids[k : k + len(codes)]
        return codes

    def candidates(self, words: list[str]) -> list[tuple[str, int]]:
        """Templates and the word of the document where each would start."""
        codes = self._codes(words)
        if not len(codes) or not len(self.codes):
            return []
        near = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        starts: dict[str, Counter] = {}
        for at in np.flatnonzero(self.codes[near] == codes).tolist():
            for name, k in self.places[int(codes[at])]:
                starts.setdefault(name, Counter())[at - k] += 1
        found = []
        for name, seen in starts.items():
            if seen.total() < self.seeds[name]:
                continue
            tried: set[int] = set()
            for start, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0])):
                around = range(start - BAND, start + BAND + 1)
                if sum(seen[s] for s in around if s in seen) >= self.seeds[name] and not any(s in tried for s in range(start - BAND // 2, start + BAND // 2 + 1)):
                    tried.add(start)
                    found.append((name, start))
        return sorted(found)


def align(template: list[str], words: list[str], start: int) -> tuple[int, int, int]:
    """The best local alignment within ``BAND`` of ``start``: matched words, first and end word.

    A match scores 2; a changed, missing or added word costs 1.
    """
    best, above = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i - BAND), min(len(words), start + i + BAND + 1)):
            score, matched, first = above.get(j - 1, (0, 0, j))
            here = (score + 2, matched + 1, first) if words[j] == word else (score - 1, matched, first)
            for score, matched, first in filter(None, (above.get(j), row.get(j - 1))):
                here = max(here, (score - 1, matched, first))
            if here[0] > 0:
                row[j] = here
                best = max(best, (here[0], here[1], -here[2], j + 1))
        above = row
    return best[1], -best[2], best[3]


def scan(text: str, index: TemplateIndex, coverage: float) -> list[tuple[str, float, int, int]]:
    """Notices in a text: template, share of its words matched, first and end character."""
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = []
    for name, start in index.candidates(words):
        matched, first, end = align(index.words[name], words, start)
        size = len(index.words[name])
        if matched >= coverage * size and telling(words[first:end], size > NOTICE) == index.telling[name]:
            found.append((matched, (name, matched / size, spans[first][0], spans[end - 1][1])))
    kept: list[tuple[str, float, int, int]] = []
    for _, hit in sorted(set(found), key=lambda f: (-f[0], -f[1][1], f[1][3] - f[1][2], f[1][2], f[1][0])):
        if all(hit[3] <= k[2] or hit[2] >= k[3] for k in kept):
            kept.append(hit)
    return sorted(kept, key=lambda h: h[2])


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice: ``doc_id, license, coverage, start, end`` (characters of the text).

    At least ``coverage`` of the template's words must match in order, and all
    that tell versions and variants apart.  Where notices overlap, the one with
    more matched words and then the better covered one is reported.
    Null and empty texts have none.
    """
    index = TemplateIndex(NOTICES | license_texts() if templates is None else templates)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *hit) for k, t in enumerate(batch.column(1)) if t.is_valid for hit in scan(t.as_py(), index, coverage)]
            at, names, shares, starts, ends = zip(*rows, strict=True) if rows else [()] * 5
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(tasks, f"doc_id {kind}, license string, coverage double, start long, end long")
