"""Phrases whose words stand together more often than by chance.

The texts form a weighted de Bruijn graph: an edge is a run of as many words as
the longest phrase, between the nodes of its first and of its last words.  Only
edges are counted over all texts.  What flows through a node gives the counts of
shorter phrases: the edges that leave it, and the pieces that end in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crankset.llm.common import mix64, return_memory, runs_of, sized_slices, word_hashes, written

_U = np.uint64
# A-Z to a-z, tabs to blanks, and what ends a piece to full stops.
_PLAIN = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
END = b"."
CELL_BITS = 24
SLICE_CHARACTERS = 2_000_000


def words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, words and their hashes of a few texts (lang, text) at a time;
    an ``END`` stands behind each piece."""
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text")
        for rows in sized_slices(texts, SLICE_CHARACTERS):
            for lang in sorted(set(langs[rows])):
                joined = END.join(t for t, own in zip(texts[rows].to_pylist(), langs[rows]) if own == lang)
                words = (joined + END).translate(_PLAIN).replace(END, b" . ").split()
                yield lang, words, word_hashes(words)
    return_memory()


def pair_cells(lang: str, hashes: np.ndarray) -> np.ndarray:
    """The cell in which each word is counted with the next one of its piece; -1 at
    the end of a piece."""
    end = _U(xxhash.xxh3_64_intdigest(END))
    cells = mix64(runs_of(np.append(hashes, end), 2) ^ _U(xxhash.xxh3_64_intdigest(lang.encode()))) >> _U(64 - CELL_BITS)
    return np.where((hashes == end) | (np.append(hashes[1:], end) == end), -1, cells.astype(np.int64))


def frequent_cells(texts: DataFrame, min_count: int) -> bytes:
    """One bit for each cell, set where its word pairs occur ``min_count`` times.

    Pairs share cells, so a rare pair may pass, but a frequent one always does.
    The result has a fixed size, whatever the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for lang, _, hashes in words_by_language(batches):
            cells = pair_cells(lang, hashes)
            np.add.at(counts, cells[cells >= 0], 1)
        used = np.flatnonzero(counts)
        for start in range(0, len(used), 1 << 16):
            part = used[start:start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["cell", "n"])

    rows = texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count).groupBy(F.shiftright("cell", 15).alias("part")) \
        .agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(32767).cast("long")).alias("bits")).collect()
    bits = bytearray((1 << CELL_BITS) // 8)
    for row in rows:
        bits[row["part"] * 4096:(row["part"] + 1) * 4096] = row["bits"]
    return bytes(bits)


def edges(texts: DataFrame, longest: int, frequent: Broadcast) -> DataFrame:
    """(lang, phrase, n): for each word the run of up to ``longest`` words that begins
    there.  It ends early with its piece, and before a rare pair of words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.append(np.unpackbits(np.frombuffer(frequent.value, np.uint8), bitorder="little").astype(bool), False)
        for lang, words, hashes in words_by_language(batches):
            goes_on = np.concatenate([passes[pair_cells(lang, hashes)], np.zeros(longest, bool)])
            length, going, key = np.ones(len(words), np.int64), np.ones(len(words), bool), hashes.copy()
            after = np.concatenate([hashes, np.zeros(longest, _U)])
            for i in range(1, longest):
                going = going & goes_on[i - 1:len(words) + i - 1]
                length += going
                key = np.where(going, mix64(key * _U(0x9E3779B97F4A7C15) + after[i:len(words) + i]), key)
            _, first, times = np.unique(key, return_index=True, return_counts=True)
            phrases = [b" ".join(words[i:i + n]) for i, n in zip(first.tolist(), length[first].tolist())]
            kept = np.array([p != END for p in phrases], bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times)],
                ["lang", "phrase", "n"]).filter(pa.array(kept))

    return texts.mapInArrow(find, "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def first_words(phrase: Column, count: Column | int) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), F.lit(count) if isinstance(count, int) else count)


def phrase_counts(documents: DataFrame, lang_column: str = "lang", text_column: str = "text",
                  longest: int = 5, min_count: int = 100) -> DataFrame:
    """(lang, phrase, words, n): the phrases of up to ``longest`` words that occur
    ``min_count`` times in a language, and all its words together as an empty phrase."""
    texts = documents.select(F.coalesce(lang_column, F.lit("und")).alias("lang"),
                             F.col(text_column).cast("binary").alias("text")).where("text is not null")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_cells(texts, min_count))
    size = F.size(F.split("phrase", " ")).cast("int")
    runs = written(edges(texts, longest, frequent).withColumn("words", size), "phrase-edges")
    level, counted = runs.where(F.col("words") == longest), None
    for words in range(longest, -1, -1):
        if words < longest:  # what flows on from a node, and what ends there
            shorter = first_words(F.col("phrase"), words) if words else F.lit("")
            onward = level.select("lang", shorter.alias("phrase"), "n")
            level = written(onward.union(runs.where(F.col("words") == words).select("lang", "phrase", "n"))
                            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-nodes")
        found = level.where(F.col("n") >= (min_count if words else 0)).select("lang", "phrase", F.lit(words).alias("words"), "n")
        counted = found if counted is None else counted.union(found)
    return counted


def longest_of_paths(candidates: DataFrame) -> DataFrame:
    """``candidates`` without phrases that always stand inside one longer phrase.

    Such phrases lie on a path without branches, on which each phrase is as frequent
    as the next longer one: one step decides for the whole path.
    """
    ends = F.array(first_words(F.col("phrase"), F.col("words") - 1), first_words(F.col("phrase"), 1 - F.col("words")))
    longer = candidates.where("words > 2").select("lang", F.explode(ends).alias("phrase"), F.col("n").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return candidates.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < n").drop("longer")


def collocations(documents: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 5,
                 min_count: int = 100, per_language: int = 2000) -> DataFrame:
    """The ``per_language`` strongest phrases of each language, by rank.

    A phrase has 2 to ``longest`` words of one piece of a text, pieces ending at
    ``. , ; : ! ?`` and line breaks, and occurs ``min_count`` times or more.  Cut in
    two parts that occur ``l`` and ``r`` times, it occurs ``a`` times where chance would
    have ``l * r / n``, with ``n`` words in the language.  ``score`` is 1000 times that
    ratio, rounded down, for the cut at which it is lowest, the first of equals.
    Ties of the score go to the more frequent phrase, then to the first in byte order.
    Phrases that only occur inside a longer one are left out.

    Case is ignored for A to Z.  A null language is ``und``; null and empty texts have
    no words, repeated rows count each time, and an empty table gives no rows.

    Rare word pairs are kept out of the counted edges by a filter of fixed size.  It
    works as long as a cell counts fewer than ``min_count`` pairs on average; beyond
    that more edges are shuffled, and the result is the same.
    """
    counts = written(phrase_counts(documents, lang_column, text_column, longest, min_count), "phrase-counts")
    candidates = counts.where("words > 1")
    parts = counts.where("words > 0")

    def part(name: str, count: str) -> DataFrame:
        return parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cut = longest_of_paths(candidates).withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cut = cut.withColumns({"left": first_words(F.col("phrase"), F.col("k")),
                           "right": first_words(F.col("phrase"), F.col("k") - F.col("words"))}) \
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]) \
        .join(counts.where("words = 0").select("lang", "n"), "lang")
    # Products of two counts fit into 38 digits, not always into 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    lowest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
