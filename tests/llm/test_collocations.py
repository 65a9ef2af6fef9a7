"""Phrases of each language, against counting every phrase by itself."""

import random
import re
from collections import Counter, defaultdict

import pytest

from crankset.llm import collocations, queries

DOCUMENTS = "doc_id long, text string, lang string, n string"


def strongest_by_counting(rows, min_count, longest=5, per_language=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + n] for p in candidates for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if f[p[i:i + n]] <= f[p]}
        found = []
        for phrase in candidates - inside:
            score, k = min((1000 * f[phrase] * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            found.append((-score, -f[phrase], " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:per_language], 1)]
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(2)
    words = ["New", "york", "the", "é", "a\x00b", "日本", "of", "on ", "ÀB", "x\x1cy"]
    texts = [None, "", "...", " \t ", "new york " * 3000] + [
        "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(rng.randrange(80)))
        for _ in range(200)] + ["one two three four five six seven"] * 12
    rows = [(rng.choice(["en", "en", "de", None, "und"]), t) for t in texts]
    documents = spark.createDataFrame([(i, t, lang, None) for i, (lang, t) in enumerate(rows)], DOCUMENTS)
    for min_count, per_language in ((4, 2000), (10, 7)):
        got = collocations.collocations(documents, min_count=min_count, per_language=per_language).collect()
        expected = strongest_by_counting(rows, min_count, per_language=per_language)
        assert sorted(map(tuple, got)) == expected and len(expected) > 20


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stored_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    got = queries.document_collocations(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == strongest_by_counting(rows, 100)
