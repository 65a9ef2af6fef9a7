"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the split pattern; each distinct piece is folded by ranked
merges over its bytes once per task, and repeated pieces are looked up.  Token
ids travel as one binary value (little-endian unsigned 32-bit integers), the
form in which training shards store them.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.common import in_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces that a task remembers; beyond it forgets them and starts anew.
REMEMBERED_PIECES = 200_000
# Up to this many bytes a plain search for the next merge is fastest.
SHORT_PIECE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent parts whose union ranks lowest merge
    first, the leftmost of equals, until no union has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    return (merge_short if len(piece) <= SHORT_PIECE else merge_long)(piece, ranks)


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    rank_of, none = ranks.get, len(ranks) + 1
    parts = [piece[i:i + 1] for i in range(len(piece))]
    unions = [rank_of(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while unions and (lowest := min(unions)) != none:
        i = unions.index(lowest)
        parts[i] += parts.pop(i + 1)
        del unions[i]
        if i < len(unions):
            unions[i] = rank_of(parts[i] + parts[i + 1], none)
        if i:
            unions[i - 1] = rank_of(parts[i - 1] + parts[i], none)
    return [ranks[part] for part in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a text without white space: candidates wait in a heap and
    parts are linked by their ends, so n bytes take n log n steps."""
    size = len(piece)
    end = list(range(1, size + 1))
    before = list(range(-1, size))
    waiting = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, stop = heapq.heappop(waiting)
        middle = end[start]
        if not 0 < middle < size or end[middle] != stop:
            continue  # one of the parts has merged otherwise since
        end[start], end[middle], before[stop] = stop, 0, start
        for left, right in ((start, end[stop] if stop < size else 0), (before[start], stop)):
            if left >= 0 and right and (rank := ranks.get(piece[left:right])) is not None:
                heapq.heappush(waiting, (rank, left, right))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


class Encoder(dict):
    """Pieces of text to their packed token ids, folded when first asked for."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks, self.pieces_of = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        ids = merge(piece.encode(), self.ranks)
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces_of(text))) if text else b""

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))) if ids else b""


class ByteBpe:
    """Column functions that encode and decode by one rank table.

    The table is broadcast; it has as many entries as the vocabulary.  Token ids
    are one binary value.  Null and empty texts, and null ids, give empty values.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(ranks)

        def column_function(kind: str, convert: Callable[[Encoder, Any], Any]) -> Callable[[Column], Column]:
            @F.pandas_udf(kind)
            def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
                encoder = Encoder(shared.value, pattern)
                for values in in_slices(batches):
                    yield pd.Series([convert(encoder, v) for v in values], dtype=object)
            return run

        self.encode = column_function("binary", Encoder.encode)
        self.decode = column_function("binary", Encoder.decode)
        self.both = column_function("array<binary>", lambda e, text: [ids := e.encode(text), e.decode(ids)])


def tokenized_columns(documents: DataFrame, bpe: ByteBpe, text_column: str = "text") -> DataFrame:
    """``documents`` with ``ids``, ``n_tokens`` and the ``decoded`` bytes.

    Whole texts are encoded without special tokens; null counts as empty.
    Columns of these names are replaced, repeated rows give repeated results and
    an empty table gives none.
    """
    both = documents.withColumn("ids", bpe.both(F.col(text_column)))
    return both.withColumns({"n_tokens": (F.length(F.col("ids")[0]) / 4).cast("long"),
                             "decoded": F.col("ids")[1], "ids": F.col("ids")[0]})
