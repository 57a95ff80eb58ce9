"""Order MinHash: document fingerprints that follow edit distance.

Every k-mer of a text is numbered by its occurrence, so repeats count apart. For
each of many hash functions the smallest few k-mers are selected, put back in
text order and hashed together. Two texts agree in an entry when they share those
k-mers in the same order, so moved or replaced passages lower the likeness that a
plain MinHash would still report.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.batches import mix, slices, texts

HEX_DIGITS = 4  # of each entry
MIX, NUMBERED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
CELLS = 131_072  # hash values held at once


class OrderMinHash:
    """``entries`` hash functions, each selecting ``selected`` k-mers of ``k`` code points.

    ``k`` must be a power of two. A shorter text is one k-mer, the empty text too.
    """

    def __init__(self, k: int = 8, selected: int = 2, entries: int = 64):
        if k < 1 or k & (k - 1):
            raise ValueError("k must be a power of two")
        self.k, self.selected, self.entries = k, selected, entries
        self.factors = np.random.default_rng(1).integers(0, 2**31, entries, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def kmers(self, text: str) -> np.ndarray:
        """A hash of each occurrence-numbered k-mer, in text order."""
        hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4") * MIX + MIX
        if len(hashes) < self.k:
            return mix(np.array([hash_of_few(hashes)], dtype=np.uint64))
        width, power = 1, int(MIX)
        while width < self.k:
            hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
            width, power = width * 2, power * power % 2**64
        # Sorted with their positions in the low bits, equal k-mers lie together in text order.
        bits = np.uint64(len(hashes).bit_length())
        keyed = np.sort((hashes * MIX) >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
        value = keyed >> bits
        again = np.flatnonzero(value[1:] == value[:-1]) + 1
        if len(again):
            run = np.maximum.accumulate(np.where(np.diff(again, prepend=-1) != 1, again, 0))
            hashes[(keyed[again] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] += (again - run + 1).astype(np.uint64) * NUMBERED
        return mix(hashes)

    def sketch(self, text: str) -> np.ndarray:
        """The entries of a text, 16 bits each."""
        kmers = self.kmers(text)
        short = (kmers >> np.uint64(32)).astype(np.uint32)
        at = np.empty((self.entries, self.selected), dtype=np.int64)
        step = max(1, CELLS // len(kmers))
        for start in range(0, self.entries, step):
            values = self.factors[start : start + step, None] * short
            for n in range(self.selected):
                lowest = values.argmin(axis=1)
                at[start : start + step, n] = lowest
                values[np.arange(len(values)), lowest] = np.iinfo(np.uint32).max
        at.sort(axis=1)
        joint = np.zeros(self.entries, dtype=np.uint64)
        for n in range(self.selected):
            joint = mix(joint * MIX + kmers[at[:, n]])
        return (joint >> np.uint64(48)).astype(">u2")


def hash_of_few(hashes: np.ndarray) -> int:
    """One hash for a short run of hashes."""
    out = len(hashes)
    for x in hashes.tolist():
        out = (out * int(MIX) + x) % 2**64
    return out


def fingerprints(docs: DataFrame, columns: Sequence[str], omh: OrderMinHash | None = None) -> DataFrame:
    """Replace each named text column by its fingerprint, a text of hex digits.

    Other columns are kept. Null counts as the empty text. A text that occurs again
    nearby, in any of the columns, is fingerprinted once.
    """
    omh = omh or OrderMinHash()
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                found = {c: texts(part, c) for c in columns}
                prints = {t: omh.sketch(t).tobytes().hex() for t in set().union(*found.values())}
                made = {c: pa.array([prints[t] for t in found[c]], pa.string()) for c in columns}
                yield pa.RecordBatch.from_arrays([made.get(c, part.column(c)) for c in part.schema.names], part.schema.names)

    return docs.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of the entries in which two fingerprints agree, 0 to 1."""
    entries = F.length(a) / HEX_DIGITS
    entry = lambda fingerprint, k: F.substring(fingerprint, k * HEX_DIGITS + 1, F.lit(HEX_DIGITS))
    same = F.filter(F.sequence(F.lit(0), entries.cast("int") - 1), lambda k: entry(a, k) == entry(b, k))
    return F.size(same) / entries
