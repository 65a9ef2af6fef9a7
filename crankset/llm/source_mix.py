"""Mixing the sources of a corpus to target weights.

The words of a source, in id order, form one stream that is cut into blocks of
equal length.  A source's target is a number of its blocks.  A splitting tree
deals these quotas to the output shards: at each node one half of the shards
gets its share of all blocks by a multivariate hypergeometric draw, as if the
blocks were shuffled and cut in two.  Every shard then draws its blocks from a
keyed permutation of the source, so draws are disjoint without any exchange of
lists, and each shard orders its blocks by a local shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.llm.common import in_slices, mix64
from crankset.operators.windows import chunked_row_number
from crankset.session import saved

WORD = r"[^\x20\x09-\x0D]+"
MOST_BLOCKS = 900_000_000  # drawn in all; the exact sampler ends at a billion
_U = np.uint64


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, where a
    source gives at most ``most`` times its size and others take up the excess."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(share, most) * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def hypergeometric(rng: np.random.Generator, blocks: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` blocks come from each source, drawn without return.

    Beyond a billion blocks, which ``plan_sources`` never asks for, the normal limit
    of the same distribution is rounded; the quotas still add up exactly.
    """
    out, rest = np.zeros_like(blocks), int(blocks.sum())
    for i, good in enumerate(map(int, blocks)):
        low, high = max(0, drawn - (rest - good)), min(good, drawn)
        if rest < 1_000_000_000:
            out[i] = rng.hypergeometric(good, rest - good, drawn) if drawn else 0
        else:
            mean = drawn * (good / rest)
            spread = (mean * (1 - good / rest) * (rest - drawn) / (rest - 1)) ** 0.5
            out[i] = min(high, max(low, round(rng.normal(mean, spread))))
        drawn, rest = drawn - int(out[i]), rest - good
    return out


def shard_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by halving the
    shards; shard totals differ by one block at most."""
    quotas = np.zeros((shards, len(blocks)), np.int64)

    def split(own: np.ndarray, first: int, last: int, ends: np.ndarray) -> None:
        if last - first == 1:
            quotas[first] = own
            return
        middle = (first + last) // 2
        left = hypergeometric(np.random.default_rng([seed, first, last]), own, int(ends[middle] - ends[first]))
        split(left, first, middle, ends)
        split(own - left, middle, last, ends)

    split(blocks, 0, shards, np.arange(shards + 1, dtype=object) * int(blocks.sum()) // shards)
    return quotas


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of ``index`` in a keyed permutation of 0 to ``size`` - 1: a
    Feistel network over the next power of four, walked until it is back inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = _U((1 << half) - 1)
    out, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        high, low = out[outside] >> _U(half), out[outside] & mask
        for turn in range(4):
            stir = mix64(low + mix64(np.array([key * 4 + turn], np.uint64)))
            high, low = low, high ^ (stir & mask)
        out[outside] = (high << _U(half)) | low
        outside = out >= size
    return out.astype(np.int64)


@dataclass(frozen=True)
class SourcePlan:
    """What the mix takes from one source; ``upto`` ends each shard's places."""

    number: int
    words: int
    target: float
    block_words: int
    blocks: int
    upto: np.ndarray


def plan_sources(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                 most: int = 2, block_words: int = 256, shards: int = 16,
                 seed: int = 11) -> dict[str | None, SourcePlan]:
    """The mix of sources of the given sizes; ``weights`` repeat over the names in
    code point order, the null source last.

    A block has ``block_words`` words, or a 200th of a source that is so small
    that such blocks would be too coarse for its target.  In a huge corpus blocks
    are longer, so that their number stays within what can be drawn exactly.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    words = [sizes[name] for name in names]
    targets = target_sizes(words, [weights[i % len(weights)] for i in range(len(names))], share, most)
    block_words = max(block_words, math.ceil(sum(targets) / MOST_BLOCKS))
    lengths = [max(1, min(block_words, n // 200)) for n in words]
    counts = [-(-n // length) for n, length in zip(words, lengths)]
    taken = np.array([round(target * count / max(n, 1)) for target, count, n in zip(targets, counts, words)],
                     np.int64)
    ends = shard_quotas(taken, shards, seed).cumsum(axis=0)
    return {name: SourcePlan(i, words[i], targets[i], lengths[i], counts[i], ends[:, i])
            for i, name in enumerate(names)}


PIECE = ("turn", "shard", "place", "begin", "end")


def drawn_blocks(plan: SourcePlan, first: np.ndarray, words: np.ndarray, seed: int) -> pd.DataFrame:
    """The drawn pieces of documents that hold ``words`` words each, from word
    ``first`` of their source on: number of the document, pass over the source,
    shard, order in the shard, and first and end word within the document."""
    begin, end = first // plan.block_words, -(-(first + words) // plan.block_words)
    counts = np.where(words > 0, end - begin, 0)
    document = np.repeat(np.arange(len(first)), counts)
    blocks = np.arange(len(document)) - np.repeat(counts.cumsum() - counts - begin, counts)
    parts = []
    for turn in range(-(-int(plan.upto[-1]) // max(plan.blocks, 1))):
        place = permuted(blocks, plan.blocks, (seed * 1000 + plan.number) * 1000 + turn) + turn * plan.blocks
        taken = place < plan.upto[-1]
        place, own = place[taken], document[taken]
        start = blocks[taken] * plan.block_words - first[own]
        parts.append(pd.DataFrame({
            "document": own, "turn": turn, "shard": np.searchsorted(plan.upto, place, side="right"),
            "place": mix64(place.astype(_U) + _U(plan.number << 40)).view(np.int64),
            "begin": start.clip(0), "end": np.minimum(start + plan.block_words, words[own])}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["document", *PIECE], dtype="int64")


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: int = 2, block_words: int = 256, shards: int = 16, seed: int = 11) -> DataFrame:
    """One row per document: what the mix takes of it.

    The mix has ``share`` times the words of all documents.  Columns: the id,
    ``size`` (words), ``source_size``, ``target`` (words the mix wants of the
    source), ``taken`` (words it takes of the document, repeats counted) and
    ``pieces``: for each drawn block its pass over the source, shard, order in
    the shard, and first and end word within the document.

    The result depends on the ids, sizes and sources only, so reruns agree.  Null
    and blank texts have size 0 and give nothing; a null source is a source.
    Repeated rows are separate documents.  Only one row per source reaches the
    Spark driver; a source's own rows stay spread over tasks.  An empty table
    gives an empty result; other columns are not read.
    """
    sizes = saved(documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = {r["source"]: r["words"] for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    plans = plan_sources(totals, weights, share, most, block_words, shards, seed)
    placed = chunked_row_number(sizes, ["source"], "id", ["size"], 4096, {"upto": F.col("size")})

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, rows in batch.groupby("source", dropna=False, sort=False):
                plan, words = plans[source if isinstance(source, str) else None], rows["size"].to_numpy()
                pieces = drawn_blocks(plan, rows["upto"].to_numpy() - words, words, seed).sort_values(
                    ["document", "turn", "begin"])
                ends = np.searchsorted(pieces["document"], np.arange(len(rows)), side="right")[:-1]
                taken = np.bincount(pieces["document"], pieces["end"] - pieces["begin"], len(rows))
                yield pd.DataFrame({"id": rows["id"], "size": words, "source_size": plan.words, "target": plan.target,
                                    "taken": taken.astype("int64")}
                                   | {c: np.split(pieces[c].to_numpy(), ends) for c in PIECE})

    kind = "id long, size long, source_size long, target double, taken long, " \
           "turn array<int>, shard array<int>, place array<long>, begin array<long>, end array<long>"
    return (placed.select("id", "source", "size", "upto").mapInPandas(draw, kind)
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "taken",
                    F.arrays_zip(*PIECE).alias("pieces")))


def mixed_documents(documents: DataFrame, mix: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The text that ``mix`` takes, in the columns of ``documents``: one row for
    each document and pass over its source.

    A document taken whole keeps its text as it is; of others the drawn blocks
    stay, joined by a line break where something between them is left out.
    Documents of which nothing is taken have no row.
    """
    name = "__pieces"

    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in in_slices(batches):
            yield pd.Series([taken_texts(*row) for row in zip(*columns)], dtype=object)

    drawn = mix.where("taken > 0").select(F.col(id_column).alias("__id"), F.col("pieces").alias(name))
    joined = documents.join(drawn, documents[id_column] == drawn["__id"])
    others = [F.col(c) for c in documents.columns if c != text_column]
    return (joined.select(*others, F.explode(cut(text_column, *[F.col(name)[c] for c in ("turn", "begin", "end")]))
                          .alias(text_column))
            .select(*documents.columns))


def taken_texts(text: str, turns: Sequence[int], begins: Sequence[int], ends: Sequence[int]) -> list[str]:
    """The text of each pass: its drawn word ranges, adjacent ones united."""
    words = [m.span() for m in re.finditer(WORD, text)]
    out = []
    for turn in sorted(set(turns)):
        ranges: list[list[int]] = []
        for begin, end in sorted((b, e) for t, b, e in zip(turns, begins, ends) if t == turn):
            if ranges and ranges[-1][1] == begin:
                ranges[-1][1] = end
            else:
                ranges.append([begin, end])
        whole = ranges == [[0, len(words)]]
        out.append(text if whole else "\n".join(text[words[b][0]:words[e - 1][1]] for b, e in ranges))
    return out
