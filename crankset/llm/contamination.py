"""Benchmark passages inside training documents, found by suffix arrays.

Each task takes its documents in shards and sorts all positions of a shard by
the words that follow them: a suffix array.  Every position of the benchmark's
items is then searched in it by bisection, which gives all places where its next
words stand verbatim.  Places that follow each other make one longest match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankset.llm.common import in_sized_slices, runs_of, word_hashes
from crankset.session import saved

MATCHES = "array<struct<item:string,item_word:int,first_word:int,last_word:int>>"
SHARD_CHARACTERS = 6_000_000
# A-Z to a-z, and all other ASCII but letters and digits to blanks.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
BREAK = np.uint64(0)  # stands between documents; no word has it


def plain_hashes(text: str | None) -> np.ndarray:
    """A hash for each word: letters, digits and all beyond ASCII, without case."""
    return word_hashes(text.encode().translate(_PLAIN).split() if text else [])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` (small whole numbers) in the order of the ``depth``
    or more words that begin there, by doubling the sorted length."""
    rank, span = words.astype(np.int64), 1
    order = np.argsort(rank)
    while span < depth:
        after = np.zeros_like(rank)
        after[:-span] = rank[span:] + 1
        key = (rank << 32) | after
        order = np.argsort(key)
        in_order = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], in_order[1:] != in_order[:-1]]))
        span *= 2
    return order


def bisected(values: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray,
             sought: np.ndarray, after: bool) -> np.ndarray:
    """For each query the first place in ``order`` from ``low`` to ``high`` whose
    value is not below ``sought``, or with ``after`` is above it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = values[order[np.minimum(middle, len(order) - 1)]]
        right = open_ & ((value <= sought) if after else (value < sought))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


@dataclass(frozen=True)
class Windows:
    """The windows of all items: ``length`` consecutive words, or a shorter item whole."""

    items: list[str | None]
    words: np.ndarray     # of all items, as hashes, each item followed by a BREAK
    start: np.ndarray     # of each window in ``words``
    length: np.ndarray
    item: np.ndarray      # number of the window's item
    place: np.ndarray     # the window's first word in its item

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, str | None]], length: int) -> Windows:
        hashes = [plain_hashes(text) for _, text in items]
        # A window that an item repeats finds the same places: one of them will do.
        places = [np.sort(np.unique(runs_of(h, length), return_index=True)[1]) for h in hashes]
        starts = np.cumsum([0] + [len(h) + 1 for h in hashes])
        return cls([item for item, _ in items], _joined(hashes),
                   np.concatenate([np.zeros(0, np.int64)] + [s + p for s, p in zip(starts, places)]),
                   np.repeat([min(len(h), length) for h in hashes], [len(p) for p in places]),
                   np.repeat(np.arange(len(items)), [len(p) for p in places]),
                   np.concatenate([np.zeros(0, np.int64)] + places))

    def places_in(self, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers and the positions in ``shard`` where they stand."""
        longest = int(self.length.max())
        vocabulary, ids = np.unique(shard, return_inverse=True)
        order = suffix_array(ids, longest)
        ids = np.concatenate([ids, np.full(longest, -1)])  # what follows the last word
        sought = np.minimum(np.searchsorted(vocabulary, self.words), len(vocabulary) - 1)
        sought[vocabulary[sought] != self.words] = -2
        window = np.arange(len(self.start))
        low, high = np.zeros(len(window), np.int64), np.full(len(window), len(order))
        for i in range(longest):
            going = self.length[window] > i
            word = sought[np.where(going, self.start[window] + i, 0)]
            first = bisected(ids[i:], order, low, np.where(going, high, low), word, after=False)
            last = bisected(ids[i:], order, first, np.where(going, high, first), word, after=True)
            last = np.where(going, last, high)
            window, low, high = (x[first < last] for x in (window, first, last))
        times = high - low
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(window, times), order[np.repeat(low, times) + within]


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64)] + [x for h in hashes for x in (h, np.array([BREAK]))])


def matches_of(texts: Sequence[str | None], windows: Windows) -> pd.DataFrame:
    """The number of words and the matches of each text."""
    words = [plain_hashes(text) for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    out: list[list[dict]] = [[] for _ in words]
    if sizes.sum() and len(windows.start):
        window, at = windows.places_in(_joined(words))
        # Windows that follow each other both in the item and in the text are one match.
        item, place = windows.item[window], windows.place[window]
        rows = np.lexsort((at, at - place, item))
        item, place, at, size = item[rows], place[rows], at[rows], windows.length[window][rows]
        begins = np.ones(len(at), bool)
        begins[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.searchsorted(starts, at[first], "right") - 1
        for t, i, p, a, z in zip(*(x.tolist() for x in (
                text, item[first], place[first], at[first] - starts[text], at[last] + size[last] - 1 - starts[text]))):
            out[t].append({"item": windows.items[i], "item_word": p, "first_word": a, "last_word": z})
    return pd.DataFrame({"n_words": sizes, "matches": out})


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> list[DataFrame]:
    """The items (item, text) in blocks of about ``block_bytes`` of text, one at least."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text")) \
        .where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // block_bytes))
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number) for number in range(count)]


def _search(windows: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_sized_slices(batches, SHARD_CHARACTERS):
            yield matches_of(texts, windows.value)
    return search


def words_covered(matches: Column) -> Column:
    """How many words lie in one match or more."""
    def add(so_far: Column, match: Column) -> Column:
        new = match["z"] - F.greatest(match["a"] - 1, so_far["last"])
        return F.struct((so_far["n"] + F.greatest(new, F.lit(0))).alias("n"),
                        F.greatest(so_far["last"], match["z"]).alias("last"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"].alias("a"), m["last_word"].alias("z"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(spans, start, add, lambda total: total["n"]).cast("long")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", length: int = 10,
                      block_bytes: int = 16 << 20) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` and ``matches``.

    A match is a longest run of ``length`` words or more that an item and a text
    share; an item of fewer words must stand there whole.  Each has the ``item``,
    its first word there (``item_word``) and the ``first_word`` and ``last_word`` in
    the text, all counted from 0.  ``n_hit`` counts the words of a text that lie in
    matches.  Words are letters, digits and characters beyond ASCII, without case.

    Tasks hold up to ``block_bytes`` of the benchmark at once.  A larger one is
    searched in several passes over the documents, so neither side is limited.

    Null and empty texts have no words, and items without words match nothing.
    Items that repeat count once; one without id gives matches without item.
    Repeated documents give repeated results, and empty tables no matches.
    Columns with the names of the results are replaced.
    """
    blocks = _blocks(benchmark, item_column, item_text_column, block_bytes)
    found = documents.withColumn("matches", F.array().cast(MATCHES))
    for block in blocks:
        windows = Windows.of([(row["item"], row["text"]) for row in block.collect()], length)
        search = _search(documents.sparkSession.sparkContext.broadcast(windows))
        found = found.withColumn("__found", search(F.col(text_column))).withColumns(
            {"n_words": F.col("__found.n_words"), "matches": F.concat("matches", "__found.matches")}).drop("__found")
        if len(blocks) > 1:
            found = saved(found)  # one block in memory at a time
    return found.withColumn("n_hit", words_covered(F.col("matches")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **settings: Any) -> DataFrame:
    """``documents`` without those that share a match with the benchmark; the
    parameters are those of ``benchmark_matches``."""
    return benchmark_matches(documents, benchmark, **settings).where("n_hit = 0").select(*documents.columns)
