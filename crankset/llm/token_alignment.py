"""How the tokens of two tokenizers cover the same text.

A tokenised text is a matrix of tokens by bytes, held as compressed sparse rows.
Row by row, the product of one tokenizer's matrix with the transposed other one
gives the bytes that two tokens share: the overlap links.  Where tokens of both
end together a group ends; the same product of tokens by groups gives the links
inside groups, which are counted and not written out, since groups may be long.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crankset.llm.byte_bpe import SPLIT_PATTERN
from crankset.llm.common import in_sized_slices, written

# Links of documents that share one block: what a task later holds at once.
BLOCK_LINKS = 4_000_000
SLICE_CHARACTERS = 1_000_000


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix: row i has its columns at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def runs(cls, lengths: np.ndarray) -> SparseRows:
        """Row i covers the next ``lengths[i]`` columns."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @property
    def rows(self) -> np.ndarray:
        """The row number of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))]),
                          self.rows[order], len(self.starts) - 1)

    def times(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product: each row adds up the rows of
        ``other`` that its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        before = np.cumsum(sizes) - sizes
        taken = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - before, sizes)
        row, column = np.repeat(self.rows, sizes), other.columns[taken]
        key = row * other.width + column
        if (key[1:] < key[:-1]).any():
            key = np.sort(key)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else key
        return key[first] // other.width, key[first] % other.width, np.diff(np.append(first, len(key)))


@dataclass(frozen=True)
class Tokens:
    """A tokenizer: the ids of a text, and the bytes that each id stands for."""

    encode: Callable[[str], np.ndarray]
    spelled: list[bytes]

    def checked(self, text: str, expected: bytes) -> np.ndarray | None:
        """The ids, or None if they do not spell ``expected``."""
        ids = self.encode(text)
        return ids if b"".join(map(self.spelled.__getitem__, ids.tolist())) == expected else None


def byte_level_tokens(definition: str) -> Tokens:
    """From the JSON of a byte-level BPE tokenizer.

    The vocabulary is in the order of its merges, so the ids are also ranks, by
    which the faster library gives the same ids.  That one gives up on very long
    runs of blanks, which the JSON's own library then encodes.
    """
    own = tokenizers.Tokenizer.from_str(definition)
    own.encode_special_tokens = True  # their strings inside a text are plain text
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items()
             if all(c in byte_of for c in token) and token not in {t.content for t in own.get_added_tokens_decoder().values()}}
    fast = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(" " + text).astype(np.int64)
        except ValueError:
            return np.array(own.encode(" " + text, add_special_tokens=False).ids, np.int64)

    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return Tokens(encode, spelled)


def piece_tokens(model: bytes) -> Tokens:
    """From the model of a piece tokenizer, which puts a blank before the text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spell(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    return Tokens(lambda text: np.array(pieces.encode(text, num_threads=1), np.int64),
                  [spell(i) for i in range(pieces.vocab_size())])


class Aligner:
    """Aligns the tokens of two tokenizers, many texts at a time."""

    def __init__(self, a: Tokens, b: Tokens):
        self.sides = a, b
        self.lengths = [np.array([len(t) for t in side.spelled], np.int64) for side in self.sides]
        self.digits = len(str(max(len(side.spelled) for side in self.sides)))
        # The decimal form of each id in fixed width; unused places are zero bytes.
        numbers = np.arange(max(len(side.spelled) for side in self.sides)).astype(f"S{self.digits}")
        self.written = numbers.view(np.uint8).reshape(len(numbers), self.digits)

    def tokens(self, text: str | None) -> list[np.ndarray]:
        none = [np.zeros(0, np.int64)] * 2
        if not text:
            return none
        expected = b" " + text.encode()
        ids = [side.checked(text, expected) for side in self.sides]
        return none if any(i is None for i in ids) else ids

    def align(self, texts: Sequence[str | None]) -> pd.DataFrame:
        each = [self.tokens(text) for text in texts]
        ids = [np.concatenate([t[side] for t in each]) for side in (0, 1)]
        counts = [np.array([len(t[side]) for t in each]) for side in (0, 1)]
        sizes = [lengths[i] for lengths, i in zip(self.lengths, ids)]
        a, b, _ = SparseRows.runs(sizes[0]).times(SparseRows.runs(sizes[1]).transposed())
        # Texts end where both have a token end, so groups and links never cross them.
        text_a = np.repeat(np.arange(len(each)), counts[0])
        ends = [np.cumsum(size) for size in sizes]
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, end) for end in ends]
        inside = np.bincount(groups[0], minlength=len(shared)) * np.bincount(groups[1], minlength=len(shared))
        text_of_group = text_a[np.searchsorted(ends[0], shared)]
        # Equal id pairs of a text are counted together.
        key = (text_a[a] * len(self.lengths[0]) + ids[0][a]) * len(self.lengths[1]) + ids[1][b]
        key, times = np.unique(key, return_counts=True)
        rest, pair_b = np.divmod(key, len(self.lengths[1]))
        pair_text, pair_a = np.divmod(rest, len(self.lengths[0]))
        cuts = np.searchsorted(pair_text, np.arange(1, len(each)))
        return pd.DataFrame({
            "n_a": counts[0], "n_b": counts[1], "n_groups": np.bincount(text_of_group, minlength=len(each)),
            "n_links": np.bincount(text_a[a], minlength=len(each)),
            "n_inside": _sums(inside, np.searchsorted(text_of_group, np.arange(len(each) + 1))),
            "groups": self.group_lists(ids, groups, counts),
            "pairs": np.split((pair_a << 32) | pair_b, cuts), "times": np.split(times.astype(np.int32), cuts)})

    def group_lists(self, ids: list[np.ndarray], groups: list[np.ndarray], counts: list[np.ndarray]) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text: the ids of each group, A's first."""
        total = len(ids[0]) + len(ids[1])
        written = np.zeros((total, self.digits + 1), np.uint8)
        # A token stands behind those of its own kind, and the other kind's of earlier groups (for B: up to its own).
        for side, other, mark, until in ((0, 1, b"|", "left"), (1, 0, b";", "right")):
            place = np.arange(len(ids[side])) + np.searchsorted(groups[other], groups[side], until)
            last = np.append(groups[side][1:] != groups[side][:-1], True)[:len(place)]
            written[place, :-1] = self.written[ids[side]]
            written[place, -1] = np.where(last, ord(mark), ord(","))
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        return [written[start:end].tobytes().translate(None, b"\0")[:-1].decode() for start, end in zip([0] + ends, ends)]


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The sum of each stretch between two cuts; empty ones give 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[cuts])


def aligned_tokens(documents: DataFrame, byte_level_path: str, piece_path: str, text_column: str = "text") -> DataFrame:
    """``documents`` with the tokens of two tokenizers laid against each other.

    ``n_a`` and ``n_b`` count the tokens of the byte-level tokenizer (A) and of the
    piece tokenizer (B), both over a blank and the text.  ``groups`` lists the ids of
    each smallest stretch at whose end tokens of both end, as ``a1,a2|b1;a3|b2,b3``;
    there are ``n_groups``.  ``n_links`` counts the pairs of an A and a B token that
    share bytes, ``n_inside`` all pairs inside groups.  ``pairs`` has each linked pair
    of ids once (A's id in the upper 32 bits) and ``times`` how often it is linked.
    ``block`` numbers runs of documents of bounded size, for ``link_counts``.

    Texts that are null or empty, or that tokens of either kind do not spell byte
    by byte, have no tokens: zeros and empty values.  Special tokens inside a text
    are plain text.  Repeated rows give repeated results and empty tables none;
    columns with the names of the results are replaced.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        files = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, n_inside long, groups string, pairs array<long>, "
                  "times array<int>, block long")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner, block, links = Aligner(byte_level_tokens(files.value[0]), piece_tokens(files.value[1])), 0, BLOCK_LINKS
        for texts in in_sized_slices(batches, SLICE_CHARACTERS):
            if links >= BLOCK_LINKS:
                block, links = uuid.uuid4().int >> 65, 0
            found = aligner.align(texts)
            links += int(found["n_links"].sum())
            yield found.assign(block=block)

    found = documents.withColumn("__found", align(F.col(text_column)))
    return found.withColumns({name: F.col(f"__found.{name}") for name in found.schema["__found"].dataType.names}) \
        .drop("__found")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with two figures on how usual its links are.

    An id pair's count is the number of its links in all documents.  ``count_sum``
    adds up the counts of a document's links, and ``n_best`` counts the links whose
    count no other pair with the same B id exceeds.  ``aligned`` comes from
    ``aligned_tokens``, perhaps without columns that are not needed; ``pairs``,
    ``times`` and ``block`` are used up.

    Documents are a sparse matrix of documents by pairs, the counts a vector.  Each
    block of documents gets the part of the vector that it uses, so no task and no
    broadcast holds all pairs.
    """
    aligned = written(aligned, "aligned-tokens")
    used = written(aligned.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
                   .groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("times")), "aligned-pairs")
    totals = used.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.expr("pair & 4294967295"))
    highest = totals.groupBy("b").agg(F.max("count").alias("highest"))
    vector = used.select("block", "pair").join(
        totals.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair")
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "block", "n_best", "count_sum")]
    names = [f.name for f in kept]

    def multiply(documents: pa.Table, vector: pa.Table) -> pa.Table:
        vector = vector.sort_by("pair")
        pairs, times = (documents[name].combine_chunks() for name in ("pairs", "times"))
        cuts = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
        times = times.flatten().to_numpy()
        place = np.searchsorted(vector["pair"].to_numpy(), pairs.flatten().to_numpy())
        best = vector["best"].to_numpy()[place]
        return documents.select(names).append_column("n_best", pa.array(_sums(times * best, cuts))) \
            .append_column("count_sum", pa.array(_sums(times * vector["count"].to_numpy()[place], cuts)))

    schema = T.StructType(kept + [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.groupBy("block").cogroup(vector.groupBy("block")).applyInArrow(multiply, schema)
