"""Open-source licence texts and notices inside documents.

Templates are fingerprinted by winnowing: of every few consecutive runs of words
the one with the lowest hash stands for them.  An inverted index of these
fingerprints picks the templates that a text may hold and about where; a banded
alignment of the words then measures how much of the template is there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.llm.common import in_slices, runs_of, word_hashes

# Names by which notices call the licences.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"),
}
NOTICES = tuple(f"{verb} under {article}{{name}}" for verb in ("licensed", "released", "distributed", "available")
                for article in ("", "the ", "a ")) + ("SPDX-License-Identifier: {id}",)
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version")
GNU_KINDS = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
             "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
# Words, besides short numbers, in which the notices of related licences differ.
TELLING = frozenset(b"lesser library affero sharealike noncommercial noderivatives sa nc nd agpl lgpl gpl mit isc bsd".split())

RUN = 3
WINDOW = 2
PART_WORDS = 40

# A-Z to a-z, and all other ASCII but letters and digits to blanks.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def plain_words(text: bytes) -> list[bytes]:
    """Words without case and punctuation."""
    return text.translate(_PLAIN).split()


def winnowed(hashes: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """(fingerprint, word number): the lowest hash of each window, the last of equals."""
    runs = runs_of(hashes, RUN)
    chosen = {min(range(i, min(i + window, len(runs))), key=lambda j: (runs[j], -j))
              for i in range(max(1, len(runs) - window + 1))} if len(runs) else set()
    return [(int(runs[i]), i) for i in sorted(chosen)]


@dataclass(frozen=True)
class Template:
    """A part of a licence's text, or a whole notice."""

    license: str
    words: np.ndarray
    part: int | None              # its number in the text; None for a notice
    size: int                     # words of the whole text or notice
    telling: list[bytes] | None   # of a notice
    hits: int                     # fingerprints that a text must share


def telling_words(words: list[bytes]) -> list[bytes]:
    return sorted(w for w in words if w in TELLING or len(w) < 3 and w.isdigit())


def license_texts() -> dict[str, str]:
    """The whole texts that the package holds, by licence."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}


def license_notices() -> dict[str, list[str]]:
    notices = {name: [notice.format(id=name, name=called) for called in names for notice in NOTICES]
               for name, names in NAMES.items()}
    for name, (kind, version) in GNU_KINDS.items():
        notices[name].append(GNU_NOTICE.format(kind=kind, version=version))
    return notices


@dataclass(frozen=True)
class Index:
    """Templates, and where each fingerprint stands in them."""

    templates: list[Template]
    places: dict[int, list[tuple[int, int]]]
    fingerprints: np.ndarray


def build_index(texts: Mapping[str, str], notices: Mapping[str, Iterable[str]]) -> Index:
    templates, places = [], defaultdict(list)

    def add(name: str, hashes: np.ndarray, part: int | None, size: int, telling: list[bytes] | None) -> None:
        found = winnowed(hashes)
        for fingerprint, at in found:
            places[fingerprint].append((len(templates), at))
        templates.append(Template(name, hashes, part, size, telling, max(1, len(found) // 10)))

    for name, text in texts.items():
        hashes = word_hashes(plain_words(text.encode()))
        for part, words in enumerate(np.array_split(hashes, max(1, len(hashes) // PART_WORDS))):
            add(name, words, part, len(hashes), None)
    for name, several in notices.items():
        for words in {tuple(plain_words(notice.encode())): None for notice in several}:
            add(name, word_hashes(list(words)), None, len(words), telling_words(list(words)))
    return Index(templates, dict(places), np.array(sorted(places), np.uint64))


def aligned(template: np.ndarray, text: np.ndarray, offset: int, band: int) -> tuple[int, int, int]:
    """Matched words, and the first and last matched word of ``text``, in the
    longest common subsequence within ``band`` words of the diagonal at ``offset``."""
    low = max(0, offset - band)
    near = dict(enumerate(text[low:max(0, offset + len(template) + band)].tolist(), low))
    nothing = (0, -1, 0)  # matched words, first, minus last: more words win, then the tighter span
    row = [nothing] * (2 * band + 2)
    for i, word in enumerate(template.tolist()):
        new = [nothing]
        for k in range(2 * band + 1):
            best, at = max(new[-1], row[k + 1]), offset + i - band + k
            if near.get(at) == word:
                matched, first, _ = row[k]
                best = max(best, (matched + 1, first if matched else at, -at))
            new.append(best)
        row = new[1:] + [nothing]
    matched, first, last = max(row)
    return matched, first, -last


def found_templates(words: list[bytes], index: Index, coverage: float) -> list[tuple[Template, int, int, int]]:
    """(template, matched words, first and last word) of all templates in a text."""
    hashes = word_hashes(words)
    runs = runs_of(hashes, RUN)
    place = np.minimum(np.searchsorted(index.fingerprints, runs), len(index.fingerprints) - 1)
    diagonals = defaultdict(list)
    for at in np.flatnonzero(index.fingerprints[place] == runs).tolist():
        for template, there in index.places[int(runs[at])]:
            diagonals[template].append(at - there)
    found = []
    for number, offsets in diagonals.items():
        template, last = index.templates[number], None
        size = len(template.words)
        band = max(2, size // 8)
        offsets.sort()
        for i, offset in enumerate(offsets):
            if last is not None and offset - last <= band:
                continue  # the band around an earlier diagonal holds this one
            if sum(1 for o in offsets[i:i + template.hits] if o <= offset + band) < template.hits:
                continue
            last = offset
            if offset >= 0 and np.array_equal(hashes[offset:offset + size], template.words):
                matched, begin, end = size, offset, offset + size - 1
            else:
                matched, begin, end = aligned(template.words, hashes, offset, band)
            if matched >= coverage * size and template.telling in (None, telling_words(words[begin:end + 1])):
                found.append((template, matched, begin, end))
    return found


def scan(text: bytes, index: Index, coverage: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first and last word) of the licences in a text."""
    found = found_templates(plain_words(text), index, coverage)
    # Related licences share passages: they belong to the one that has most of its
    # words here, then to the one that lacks fewest.
    totals: dict[str, int] = defaultdict(int)
    for template, matched, _, _ in found:
        totals[template.license] += matched
    found.sort(key=lambda f: (-totals[f[0].license], f[0].size, f[0].license, -f[1], f[2]))
    kept: list[tuple[Template, int, int, int]] = []
    for one in found:
        if not any(one[2] <= k[3] and k[2] <= one[3] for k in kept):
            kept.append(one)
    out: list[tuple[str, float, int, int]] = []
    before: Template | None = None
    for template, matched, begin, end in sorted(kept, key=lambda k: k[2]):
        share = matched / template.size
        follows = (before and before.license == template.license and None not in (before.part, template.part)
                   and before.part < template.part and begin - out[-1][3] <= PART_WORDS)
        if follows:  # parts of one text make one find
            name, so_far, first, _ = out.pop()
            share, begin = so_far + share, first
        out.append((template.license, share, begin, end))
        before = template
    return out


def license_scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 texts: Mapping[str, str] | None = None, notices: Mapping[str, Iterable[str]] | None = None,
                 coverage: float = 0.85) -> DataFrame:
    """One row per licence text or notice found in a document.

    Columns: the id, ``license``, ``coverage`` (the share of the licence's text, or of
    the notice, that stands there), ``start`` and ``end`` in code points, ``end``
    exclusive.  Texts are found from any 80 words on.  Case, punctuation and line breaks
    do not matter; up to 1 - ``coverage`` of the words of a part may differ or be
    missing, but not the version numbers and names that tell licences apart in a
    notice.  What several licences share, such as one condition of the BSD licences,
    goes to the one with most of its words in the document, then to the shortest.

    ``texts`` and ``notices`` replace the known ones, by licence.  The text of the AGPL
    counts as the GPL, from which few of its words differ; its notices are its own.

    Texts that are null, empty or without licences give no rows; repeated rows
    give repeated results.  Other columns are not read.
    """
    index = documents.sparkSession.sparkContext.broadcast(build_index(
        license_texts() if texts is None else texts, license_notices() if notices is None else notices))

    @F.pandas_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_slices(batches):
            out = []
            for text in texts:
                found = scan(text.encode(), index.value, coverage) if text else []
                spans = [m.span() for m in _WORD.finditer(text)] if found else []
                out.append([{"license": name, "coverage": share, "start": spans[a][0], "end": spans[b][1]}
                            for name, share, a, b in found])
            yield pd.Series(out, dtype=object)

    return documents.select(id_column, F.explode(find(text_column)).alias("found")).select(id_column, "found.*")
