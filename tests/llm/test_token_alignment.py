"""Alignment of two tokenizers, against a plain comparison of byte ranges."""

import os
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from crankset.llm import queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "naïve Ünïcode 日本語 😀 straße", "  two  blanks\n\n", "a▁b",
         "<|endoftext|> and <s>", "x\x00\x85y", "internationalisation 1234567 ½", "The cat", "The cat", "é Å",
         "ab " * 20_000, " " * 200_000, "q" * 3000]


def ranges(lengths):
    ends = np.cumsum(list(lengths), dtype=int).tolist()
    return list(zip([0] + ends, ends))


def aligned_by_ranges(texts):
    """(n_a, n_b, groups, links by id pair) of each text."""
    a = tokenizers.Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    spelled_a = token_alignment.byte_level_tokens(open(PATHS[0], encoding="utf-8").read()).spelled
    spelled_b = token_alignment.piece_tokens(open(PATHS[1], "rb").read()).spelled
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a, bytes_b = [spelled_a[i] for i in ids_a], [spelled_b[i] for i in ids_b]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        places_a, places_b = ranges(map(len, bytes_a)), ranges(map(len, bytes_b))
        links, first = Counter(), 0
        for i, (start, end) in zip(ids_a, places_a):
            while first < len(places_b) and places_b[first][1] <= start:
                first += 1
            j = first
            while j < len(places_b) and places_b[j][0] < end:
                links[i, ids_b[j]] += 1
                j += 1
        groups, start = [], 0
        for end in sorted({e for _, e in places_a} & {e for _, e in places_b}):
            groups.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, places) if start <= s < end)
                                   for ids, places in ((ids_a, places_a), (ids_b, places_b)))
                          if len(places_a) < 100 else "")
            start = end
        yield len(ids_a), len(ids_b), groups, links


def test_links_and_groups_equal_a_plain_comparison(spark, monkeypatch):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    aligned = token_alignment.aligned_tokens(documents, *PATHS)
    got = {r.doc_id: r for r in token_alignment.link_counts(aligned).collect()}
    expected = list(aligned_by_ranges(TEXTS))
    counts = sum((links for *_, links in expected), Counter())
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(got) == len(rows)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), links.total()), TEXTS[i]
        assert row.count_sum == sum(n * counts[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if counts[pair] == highest[pair[1]])
        if n_a < 100:
            assert row.groups == ";".join(groups)
            assert row.n_inside == sum((g.split("|")[0].count(",") + 1) * (g.split("|")[1].count(",") + 1) for g in groups)


def test_product_of_sparse_rows():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 2, (7, 9)), rng.integers(0, 2, (9, 5))

    def sparse(matrix):
        starts = np.concatenate([[0], np.cumsum(matrix.sum(axis=1))])
        return token_alignment.SparseRows(starts, np.nonzero(matrix)[1], matrix.shape[1])

    product = np.zeros((7, 5), int)
    row, column, value = sparse(left).times(sparse(right))
    product[row, column] = value
    assert (product == left @ right).all()
    assert (sparse(left).transposed().columns == sparse(left.T).columns).all()


def test_stored_documents(spark, odd_dir):
    got = queries.token_alignments(spark, odd_dir)
    assert got.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert got.where("n_links != n_a + n_b - n_groups or n_best > n_links").isEmpty()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.link_counts(token_alignment.aligned_tokens(empty, *PATHS)).count() == 0
