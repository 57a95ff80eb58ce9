"""Arrow batches cut into slices of bounded text size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``most`` bytes of ``column`` each.

    A row larger than ``most`` forms a slice of its own; no row is cut.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, null as the empty text."""
    return batch.column(column).fill_null("").to_pylist()


def extended(df: DataFrame, **columns: DataType) -> StructType:
    """The schema of ``df`` with further columns."""
    return StructType([*df.schema.fields, *[StructField(name, kind) for name, kind in columns.items()]])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds:
    """Token ids of words already seen, so that each distinct word is encoded once.

    ``encode`` takes new words and returns their ids in one array and how many
    each has. Beyond ``most`` words the table starts afresh, which bounds memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 800_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.ids = np.empty(0, dtype=np.uint32)
        self.starts = np.empty(0, dtype=np.int64)
        self.lengths = np.empty(0, dtype=np.int64)

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has."""
        if len(self.slot) > self.most:
            self.forget()
        if new := list(set(words).difference(self.slot)):
            ids, lengths = self.encode(new)
            self.slot.update(zip(new, range(len(self.slot), len(self.slot) + len(new))))
            self.starts = np.append(self.starts, np.cumsum(lengths) - lengths + len(self.ids))
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, ids)
        slots = np.fromiter(map(self.slot.__getitem__, words), dtype=np.int64, count=len(words))
        return self.ids[spread(self.starts[slots], self.lengths[slots])], self.lengths[slots]

    def of_texts(self, split: list[list[str]]) -> list[np.ndarray]:
        """Ids of each list of words."""
        ids, lengths = self.of_words(list(chain.from_iterable(split)))
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, split)])]
        return [ids[start:end] for start, end in zip(ends, ends[1:])]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal keys in sorted batches, as one table each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *starts], [*starts, len(keys)]):
            if held and held[-1].column(key)[-1].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def roots(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches through its links."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(near, right, most).min(axis=1, initial=most))
        new_right = np.minimum(right, np.where(near, new_left[:, None], most).min(axis=0, initial=most))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right
