"""Near-duplicate documents: a Jaccard join of word n-grams through MinHash bands.

Texts with the same set of n-grams form one class, which takes part once. Classes
that share the hash of a band meet in a bucket. A pair is looked at only in the
first band in which it agrees, and its similarity is measured on the full n-gram
sets. Large buckets are cut into blocks, so a task holds two blocks at most, and
what leaves a task is a count of links and a root per class, never the pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.llm.batches import groups, mix, roots, slices, texts
from spendrisk.llm.components import connected_components
from spendrisk.session import stash

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1_000_000
CELLS = 131_072  # hash values held at once
COLUMNS = 8_000_000  # cells of an n-gram matrix held at once


def banding(similarity: float, recall: float, most_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows: the most selective banding that finds a pair of that similarity with that recall."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("this recall needs more hash functions")
    return best


@functools.cache
def word_characters() -> np.ndarray:
    """The lower-case code of letters, digits and the underscore, and 0 for any other code point."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalnum() or c == "_":
            table[code] = ord(c.lower()[0])
    return table


@functools.cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count, base, dtype=np.uint64)))


def word_hashes(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in order, and the text each stands in."""
    codes = word_characters()[np.frombuffer(("\n".join(["", *batch, ""])).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    inside = codes != 0
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # A running polynomial hash; scaled back by its start, a word's part is the same anywhere.
    size = 1 << len(codes).bit_length()
    running = np.cumsum(codes * _powers(BASE, size)[: len(codes)])
    hashes = (running[ends - 1] - running[starts - 1]) * _powers(pow(BASE, -1, 2**64), size)[starts]
    return mix(hashes), np.searchsorted(np.cumsum([len(t) + 1 for t in batch]), starts - 1, side="right")


@dataclass(frozen=True)
class Shingles:
    """Sets of hashed word n-grams and their MinHash bands.

    Words are runs of letters, digits and underscores in lower case. A text with
    fewer than ``words`` of them has one n-gram, a text without any has none.
    """

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.999

    def gram_sets(self, batch: list[str]) -> list[np.ndarray]:
        """The sorted distinct n-gram hashes of each text."""
        word, text = word_hashes(batch)
        bounds = np.searchsorted(text, np.arange(len(batch) + 1))
        gram = np.zeros(max(0, len(word) - self.words + 1), dtype=np.uint64)
        for k in range(self.words):
            gram = gram * np.uint64(BASE) + word[k : len(gram) + k]
        gram, out = mix(gram), []
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= self.words:
                out.append(np.unique(gram[start : end - self.words + 1]))
            else:
                whole = np.full(min(1, end - start), end - start, dtype=np.uint64)
                for k in range(start, end):
                    whole = mix(whole * np.uint64(BASE) + word[k : k + 1])
                out.append(whole)
        return out

    def factors(self) -> np.ndarray:
        bands, rows = banding(self.similarity, self.recall)
        return np.random.default_rng(7).integers(0, 2**31, (bands, rows), dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def bands(self, grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """One hash per band; the hashes of different bands differ."""
        flat, short = factors.reshape(-1, 1), (grams >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(flat), np.iinfo(np.uint32).max, dtype=np.uint32)
        step = max(1, CELLS // len(flat))
        for start in range(0, len(short), step):
            lowest = np.minimum(lowest, (flat * short[start : start + step]).min(axis=1))
        out = np.arange(1, len(factors) + 1, dtype=np.uint64)
        for row in lowest.reshape(factors.shape).T:
            out = mix(out * np.uint64(0xC2B2AE3D27D4EB4F) + row)
        return out.view(np.int64)


def signatures(docs: DataFrame, shingles: Shingles) -> DataFrame:
    """doc_id, grams (how many), gram_set (equal for equal sets) and bands of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = shingles.factors()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingles.gram_sets(texts(part, "text"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array([shingles.bands(s, factors) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "grams", "gram_set", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, grams long, gram_set binary, bands array<long>")


def _gram_sets(docs: DataFrame, shingles: Shingles) -> DataFrame:
    """gram_set, as in ``signatures``, and the n-gram hashes themselves as binary, once for each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = [s.tobytes() for s in shingles.gram_sets(texts(part, "text"))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (map(xxhash.xxh128_digest, sets), sets)], ["gram_set", "set"])

    return docs.select("text").mapInArrow(run, "gram_set binary, set binary").groupBy("gram_set").agg(F.first("set").alias("set"))


def _first_meetings(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the members of either block, and which pairs agree in no earlier band."""
    bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
    side, band = group["side"].to_numpy(), group["band"][0].as_py()
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    new = np.ones((len(left), len(right)), dtype=bool)
    for k in range(band):
        new &= bands[left, k][:, None] != bands[right, k]
    if side.min() == side.max():
        np.fill_diagonal(new, False)
        if not group["within"][0].as_py():  # the other block has no members
            new[:] = False
    return left, right, new


def _common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    gram, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    kept = shared[column]
    member, column = member[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    common, step = np.zeros((len(sets), len(sets)), dtype=np.float64), max(1, COLUMNS // len(sets))
    for start in range(0, int(shared.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        matrix = np.zeros((len(sets), min(step, int(shared.sum()) - start)), dtype=np.float32)
        matrix[member[low:high], column[low:high] - start] = 1
        common += matrix @ matrix.T
    return common


def near_duplicates(docs: DataFrame, shingles: Shingles = Shingles(), block: int = 256) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    ``class_id`` is the smallest doc_id that the document reaches through links,
    itself included; ``n_links`` counts the other documents it is linked to
    directly, exact copies among them. Texts without a word (null and empty ones
    too) have no links. Every row is a document, also where ids repeat or are null;
    a class has a null id only if all of its documents do.
    """
    signed = stash(signatures(docs, shingles), "signatures")
    classes = stash(
        signed.where("grams > 0")
        .groupBy("gram_set")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands"))
        .withColumn("member", F.monotonically_increasing_id()),  # fixed once written
        "gram-classes",
    )
    buckets = classes.select("member", F.posexplode("bands").alias("band", "bucket"))
    full = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = (
        buckets.join(full, "bucket")
        .withColumns({"blocks": blocks, "side": F.pmod(F.xxhash64("member"), blocks).cast("int")})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "member",
            "band",
            "side",
            (F.col("side") == F.col("other")).alias("within"),
            F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("meeting"),
        )
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = lambda rows: rows.repartition(parts, "meeting").sortWithinPartitions("meeting")

    # Who meets a partner for the first time, and where. Only those need their n-gram sets there.
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "meeting"):
            left, right, new = _first_meetings(group)
            here = np.union1d(left[new.any(axis=1)], right[new.any(axis=0)])
            if len(here):
                yield from group.take(here).to_batches()

    candidates = dealt.join(classes.select("member", "copies", "grams", "bands"), "member")
    meetings = stash(together(candidates).mapInArrow(meet, candidates.schema), "meetings")
    involved = classes.join(meetings.select("member").distinct(), "member", "left_semi").select("member", "gram_set", F.col("doc_id").alias("first_id"))
    texts_of = docs.join(involved.select("first_id").distinct(), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = stash(involved.join(_gram_sets(texts_of, shingles), "gram_set").select("member", "set"), "gram-sets")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "meeting"):
            left, right, new = _first_meetings(group)
            common = _common_grams([np.frombuffer(s, dtype=np.uint64) for s in group["set"].to_pylist()])[np.ix_(left, right)]
            size, copies, member = (group[c].to_numpy() for c in ("grams", "copies", "member"))
            near = new & (common >= shingles.similarity * (size[left][:, None] + size[right] - common) - 1e-9)
            if not near.any():
                continue
            links, root = np.zeros(len(group), dtype=np.int64), member.copy()
            links[right] = near.T @ copies[left]
            links[left] = near @ copies[right]
            root[left], root[right] = roots(near, member[left], member[right])
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (member, links, root)], ["member", "links", "root"])

    found = stash(together(meetings.join(sets, "member")).mapInArrow(verify, "member long, links long, root long"), "links")
    reached = connected_components(found.select("member", "root")).select(F.col("node").alias("member"), "component").join(classes.select("member", "doc_id"), "member")
    lowest = reached.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    linked = classes.select("gram_set", "member", "doc_id", "copies").join(found.groupBy("member").agg(F.sum("links").alias("links")), "member", "left")
    named = linked.join(reached.join(lowest, "component").select("member", "lowest"), "member", "left").select(
        "gram_set", F.coalesce("lowest", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    has_words = F.col("grams") > 0
    return signed.join(named, "gram_set", "left").select(
        "doc_id", F.when(has_words, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame, shingles: Shingles = Shingles()) -> DataFrame:
    """The documents that stay: the one with the smallest doc_id of each class.

    Rows count one by one, so of rows with equal ids and texts one stays. A null
    doc_id comes after all others. Texts without a word all stay.
    """
    # Written once, as row numbers may differ from one reading of a plan to the next.
    rows = stash(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingles).select(F.col("doc_id").alias("_row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)
