"""Benchmark passages in documents, against a plain search for every window."""

import random

from crankset.llm import contamination, queries

DOCUMENTS = "doc_id long, text string, n_hit string"
ITEMS = "item_id long, text string"


def words_of(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c if c > "\x7f" or c.isalnum() else " "
                   for c in text or "").split(" ")


def hits_by_search(text, items, length=10):
    words = [w for w in words_of(text) if w]
    joined, hit, found = f" {' '.join(words)} ", set(), set()
    for item, item_text in items:
        sought = [w for w in words_of(item_text) if w]
        size = min(length, len(sought))
        for start in range(len(sought) - size + 1 if size else 0):
            window, at = f" {' '.join(sought[start:start + size])} ", -1
            while (at := joined.find(window, at + 1)) >= 0:
                first = joined.count(" ", 0, at)
                hit |= set(range(first, first + size))
                found.add(str(item))
    return len(words), len(hit), found


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["a", "b", "Über", "x1", "the", "ночь"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9, 10, 11, 40])))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "..."), (93, "b " * 30), (items[3][0], items[3][1])]
    texts = [None, "", " -- ", "b " * 50, "a"] + [
        " ".join(rng.choices(vocabulary + ["other"], k=rng.randrange(60)) + words_of(items[rng.randrange(30)][1])[:12]
                 + rng.choices(vocabulary, k=5)) for _ in range(80)]
    texts += [items[5][1].upper().replace(" ", ",\n"), texts[7], texts[7], "word " * 30_000 + (items[6][1] or "")]
    return texts, items


def test_matches_equal_a_plain_search(spark):
    texts, items = made_up_tables()
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCUMENTS)
    for block_bytes in (1 << 20, 300):  # the second searches the items in several passes
        got = contamination.benchmark_matches(documents, spark.createDataFrame(items, ITEMS),
                                              block_bytes=block_bytes).collect()
        assert len(got) == len(texts)
        for row in got:
            assert (row.n_words, row.n_hit, {m["item"] for m in row.matches}) == hits_by_search(row.text, items)


def test_longest_matches_and_their_places(spark):
    words = [f"w{i}" for i in range(30)]
    text = " ".join(["before"] + words[4:20] + ["other"] + words[:9])
    documents = spark.createDataFrame([(1, text, None), (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8", None)], DOCUMENTS)
    benchmark = spark.createDataFrame([(7, " ".join(words))], ITEMS)
    first = contamination.benchmark_matches(documents, benchmark).where("doc_id = 1").first()
    assert [tuple(m) for m in first.matches] == [("7", 4, 1, 16)] and first.n_hit == 16
    assert [r.doc_id for r in contamination.without_benchmark(documents, benchmark).collect()] == [2]


def test_empty_tables(spark):
    documents, none = spark.createDataFrame([(1, "a b", None)], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit) for r in contamination.benchmark_matches(documents, none).collect()] == [(2, 0)]
    assert contamination.benchmark_matches(documents.limit(0), none).count() == 0


def test_stored_documents(spark, odd_dir):
    got = queries.contaminated_documents(spark, odd_dir).collect()
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    expected = {(r.doc_id, *hits_by_search(r.text, items)[:2]) for r in texts}
    assert {(r.doc_id, r.n_words, r.n_hit) for r in got} == expected and any(r.contaminated for r in got)
