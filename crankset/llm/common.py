"""Small helpers that several operators of this package share."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from crankset.session import new_work_dir

_U = np.uint64


def return_memory() -> None:
    """Give freed memory back to the system.  Idle Python workers live on beside the
    next stages of an executor, and allocators would keep it for them."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError):  # only the GNU C library has this call
        ctypes.CDLL(None).malloc_trim(0)


def in_slices(batches: Iterator[Any], rows: int = 500) -> Iterator[Any]:
    """Batches of one column, or of a tuple of columns, cut into pieces of ``rows`` rows.

    A batch of long texts is large.  Cut up, its results are handed on a few at a
    time, and it is freed before the next one is read.
    """
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for start in range(0, len(columns[0]), rows):
            part = tuple(c.iloc[start:start + rows].copy() for c in columns)
            yield part if isinstance(batch, tuple) else part[0]
        del batch, columns
    return_memory()


def sized_slices(texts: pd.Series | pa.Array, characters: int) -> Iterator[slice]:
    """Consecutive rows with about ``characters`` in all; a longer text has one of its own."""
    if isinstance(texts, pa.Array):
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    else:
        lengths = [len(t) if t else 0 for t in texts]
    start = total = 0
    for row, length in enumerate(lengths):
        if total and total + length > characters:
            yield slice(start, row)
            start, total = row, 0
        total += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def in_sized_slices(batches: Iterator[pd.Series], characters: int) -> Iterator[pd.Series]:
    """Batches of texts cut into pieces of about ``characters``, however long the texts are."""
    for batch in batches:
        for rows in sized_slices(batch, characters):
            yield batch.iloc[rows].copy()
        del batch
    return_memory()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again: it cuts the
    lineage as a checkpoint does, and large tables take less room."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: A-Z lower-cased, cut at ASCII white space."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, in text order.

    Fewer words than that make one run; no words make none.
    """
    length = min(length, len(hashes))
    if not length:
        return hashes
    last = len(hashes) - length + 1
    out = np.full(last, length, np.uint64)
    for i in range(length):
        out = mix64(out * _U(0x9E3779B97F4A7C15) + hashes[i:last + i])
    return out


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words of a text."""
    return np.unique(runs_of(word_hashes(words_of(text)), length))
