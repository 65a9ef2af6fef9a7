"""Mixing sources to weights, and sharding."""

import numpy as np

from crankset.llm import shards, source_mix

DOCUMENTS = "doc_id long, text string, source string, size string, shard string"


def test_targets_reshare_what_small_sources_cannot_give():
    targets = source_mix.target_sizes([100, 1000, 1000], [3, 1, 2], 1.5, 2)
    assert targets[0] == 200 and sum(targets) == 3150 and targets[2] == 2 * targets[1]
    assert source_mix.target_sizes([0, 0], [3, 1], 1.5, 2) == [0, 0]


def test_splitting_tree_keeps_quotas():
    blocks = np.array([1000, 1, 0, 357])
    quotas = source_mix.shard_quotas(blocks, 7, seed=1)
    assert (quotas.sum(axis=0) == blocks).all() and np.ptp(quotas.sum(axis=1)) <= 1 and (quotas >= 0).all()
    assert abs(quotas[:, 0] - 1000 / 7).max() < 40
    huge = source_mix.shard_quotas(np.array([3 * 10**9, 10**9]), 4, seed=1)
    assert huge.sum() == 4 * 10**9 and abs(huge[:, 0] / 10**9 - 0.75).max() < 0.001


def test_permutations():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(source_mix.permuted(np.arange(size), size, 3)) == list(range(size))


def mixed_rows():
    rows = [(i, "w " * (i % 40), f"s{i % 4}", None, None) for i in range(400)]
    rows += [(1000, "long " * 30_000, "s0", None, None), (1001, None, "s1", None, None), (1002, " \n", None, None, None)]
    return rows + [(1003 + i, "a b c", None, None, None) for i in range(30)]


def test_mix_takes_what_each_source_should_give(spark):
    table = spark.createDataFrame(mixed_rows(), DOCUMENTS)
    mix = source_mix.mix_sources(table, shards=5)
    rows = mix.collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(table.repartition(7), shards=5).collect()))
    texts = {r[0]: r[1:3] for r in mixed_rows()}
    taken, targets, places = {}, {}, set()
    for r in rows:
        text, source = texts[r.doc_id]
        assert r["size"] == len((text or "").split()) and r.taken <= 2 * r["size"]
        assert r.taken == sum(p.end - p.begin for p in r.pieces)
        taken[source], targets[source] = taken.get(source, 0) + r.taken, r.target
        places |= {p.shard for p in r.pieces}
    assert len(rows) == len(texts) and places == set(range(5))
    assert abs(sum(targets.values()) - 1.5 * sum(len((t or "").split()) for t, _ in texts.values())) < 1
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 1 for s in targets)
    made = source_mix.mixed_documents(table, mix)
    assert made.columns == table.columns
    words = {}
    for r in made.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert source_mix.mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, None, "a", None, None), (1, None, "a", None, None)], DOCUMENTS)
    assert [r.taken for r in source_mix.mix_sources(blank).collect()] == [0, 0]


def test_texts_of_partly_drawn_documents():
    turns, begins, ends = [0, 0, 0, 1], [0, 2, 4, 0], [2, 3, 5, 5]
    assert source_mix.taken_texts(" a b\nc d e ", turns, begins, ends) == ["a b\nc\ne", " a b\nc d e "]


def test_longest_first():
    placed = shards.longest_first([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2)
    assert placed == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_balanced_shards(spark):
    rows = [(i, "x" * (i * 37 % 900) + str(i % 700), None, None, None) for i in range(3000)]
    rows += [(5000 + i, "copy", None, None, None) for i in range(500)] + [(6000, None, None, None, None)] * 2
    got = shards.balanced_shards(spark.createDataFrame(rows, DOCUMENTS), shards=6).collect()
    assert len(got) == len(rows)
    loads, slots, homes = {}, {}, {}
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert r["size"] == len(texts[r.doc_id] or "") + 8
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert set(loads) == set(range(6)) and max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert shards.balanced_shards(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_blocks_of_a_huge_corpus_are_drawn_exactly():
    for words in (10**6, 10**11, 10**13, 10**15):
        plans = source_mix.plan_sources({"a": words, "b": 2 * words, "c": 1000, None: words // 3})
        assert sum(int(p.upto[-1]) for p in plans.values()) < 10**9
        for plan in plans.values():
            assert abs(int(plan.upto[-1]) * plan.block_words - plan.target) <= 0.01 * plan.target
        assert plans["b"].block_words == 256 or words > 10**10
