"""Near-duplicate vectors: an epsilon grid order join by cosine similarity.

Vectors of unit length whose cosine is at least c lie within sqrt(2 - 2c) of each
other. They are sorted by label and by grid cells of that width along a few
principal dimensions, and cut into blocks. Starting from whole labels, pairs of
block sequences are split again and again; a pair whose boxes lie further apart
than that width is dropped with all that it holds. The block pairs that remain are
compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.llm.batches import roots
from spendrisk.llm.components import connected_components
from spendrisk.session import stash

FAN_OUT = 8  # parts into which a sequence of blocks is split


def principal_axes(vectors: DataFrame, axes: int, sample: int = 4_096) -> np.ndarray:
    """Leading principal directions, one per column, from ``sample`` vectors picked by hash.

    They only steer the sort order; links don't depend on them.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    width = max((len(r.embedding) for r in rows), default=0)
    unit = np.zeros((len(rows) + 1, width))
    for k, row in enumerate(rows):
        unit[k, : len(row.embedding)] = row.embedding
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    return np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][:axes].T


def _unit(embeddings: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width in double precision, scaled to length 1 without overflow."""
    x = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, axes: np.ndarray, reach: float, size: int) -> DataFrame:
    """The vectors in grid order, packed into blocks of one label with their bounding boxes."""
    dims = axes.shape[1]
    names = [f"cell{k}" for k in range(dims)]
    cell_type = "".join(f", {n} long" for n in names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            cells = np.zeros((len(batch), dims), dtype=np.int64)
            for width in np.unique(widths):
                rows, used = np.flatnonzero(widths == width), min(int(width), len(axes))
                unit = _unit(batch.column("embedding").take(pa.array(rows)), int(width))
                cells[rows] = np.floor(unit[:, :used] @ axes[:used] / reach)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(widths), *map(pa.array, cells.T)], [*batch.schema.names, "width", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("label", "width")])
            turns = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(batch)]
            rows = []
            for begin, end in zip(turns, turns[1:]):
                for start in range(begin, end, size):
                    part = batch.slice(start, min(size, end - start))
                    width = part.column("width")[0].as_py()
                    # Boxes of the points themselves are tighter than those of their cells.
                    unit = _unit(part.column("embedding"), width)
                    at = unit[:, : len(axes)] @ axes[:width]
                    ids = part.column("vec_id").to_numpy()
                    first = [part.column(n)[0].as_py() for n in names]
                    rows.append((keys[0, start], width, first, ids.tobytes(), unit.tobytes(), at.min(axis=0), at.max(axis=0), int(ids[0])))
            types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.int64()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], ["label", "width", "cells", "ids", "unit", "low", "high", "first_id"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["label", "width", *names, "vec_id"]
    placed = vectors.mapInArrow(place, f"vec_id long, label long, embedding array<double>, width int{cell_type}")
    return (
        placed.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(cut, "label long, width int, cells array<long>, ids binary, unit binary, low array<double>, high array<double>, first_id long")
    )


def _close_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs a <= b of the blocks of a label whose boxes, and those of all sequences around them, lie within reach."""
    boxes = blocks.select("label", "width", F.col("place").alias("node"), "low", "high")
    levels, last = [boxes], blocks.agg(F.max("place")).first()[0] or 0
    corner = lambda of, column: F.array(*[of(F.col(column)[k]) for k in range(dims)])
    dims = len(blocks.select("low").first().low) if last or not blocks.isEmpty() else 0
    while last:
        last //= FAN_OUT
        below = levels[-1].withColumn("node", F.floor(F.col("node") / FAN_OUT))
        levels.append(below.groupBy("label", "width", "node").agg(corner(F.min, "low").alias("low"), corner(F.max, "high").alias("high")))
    pairs = levels.pop().select("label", "width", F.col("node").alias("a"), F.col("node").alias("b"))
    gap = F.aggregate(
        F.sequence(F.lit(0), F.size("low") - 1),
        F.lit(0.0),
        lambda total, k: total + F.pow(F.greatest(F.lit(0.0), F.col("low")[k] - F.col("high_b")[k], F.col("low_b")[k] - F.col("high")[k]), F.lit(2)),
    )
    while levels:
        parts = levels.pop()
        left = parts.select("label", "width", F.floor(F.col("node") / FAN_OUT).alias("a"), F.col("node").alias("next_a"), "low", "high")
        right = parts.select(
            "label", "width", F.floor(F.col("node") / FAN_OUT).alias("b"), F.col("node").alias("next_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b")
        )
        split = pairs.join(left, ["label", "width", "a"]).join(right, ["label", "width", "b"])
        pairs = split.where("next_a <= next_b").where(gap <= (reach + 1e-6) ** 2).select("label", "width", F.col("next_a").alias("a"), F.col("next_b").alias("b"))
    return pairs


def vector_links(vectors: DataFrame, similarity: float = 0.98, axes: int = 4, block: int = 512) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` has vec_id, embedding and label. Two vectors are linked when their
    labels and widths are equal and their cosine in double precision is at least
    ``similarity``. ``n_links`` counts a vector's direct links, ``component_id`` is
    the smallest vec_id it reaches and ``kept`` marks that vector. Vectors that are
    null, empty, zero or hold a null or non-finite component have no links, nor have
    those without a label. Vectors have distinct ids.
    """
    reach = math.sqrt(2 - 2 * similarity)
    size = F.col("embedding")
    finite = F.forall(size, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .where(finite & F.exists(size, lambda x: x != 0))
    )
    directions = principal_axes(usable, axes)
    if not directions.size:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    cut = _blocks(usable, directions, reach, block)
    # One light row per block is numbered here, not the vectors.
    order = Window.partitionBy("label", "width").orderBy("cells", "first_id")
    blocks = stash(cut, "vector-blocks")
    numbers = stash(blocks.select("label", "width", "cells", "first_id", "low", "high").withColumn("place", F.row_number().over(order) - 1), "block-numbers")
    placed = blocks.select("first_id", "ids", "unit").join(numbers.select("first_id", "label", "width", "place"), "first_id").drop("first_id")
    pairs = _close_blocks(numbers, reach)
    side = lambda name: placed.select("label", "width", F.col("place").alias(name), F.col("ids").alias(f"ids_{name}"), F.col("unit").alias(f"unit_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b, width, ids_a, unit_a, ids_b, unit_b = (batch.column(c)[row].as_py() for c in ("a", "b", "width", "ids_a", "unit_a", "ids_b", "unit_b"))
                left, right = np.frombuffer(ids_a, np.int64), np.frombuffer(ids_b, np.int64)
                near = np.frombuffer(unit_a).reshape(-1, width) @ np.frombuffer(unit_b).reshape(-1, width).T >= similarity
                if a == b:
                    np.fill_diagonal(near, False)
                root_left, root_right = roots(near, left, right)
                found = [(left, near.sum(axis=1), root_left)] + [(right, near.sum(axis=0), root_right)] * (a != b)
                ids, links, root = (np.concatenate(x) for x in zip(*found))
                linked = links > 0
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(x[linked].astype(np.int64)) for x in (ids, links, root)], ["vec_id", "links", "root"])

    compared = pairs.join(side("a"), ["label", "width", "a"]).join(side("b"), ["label", "width", "b"])
    found = stash(compared.mapInArrow(compare, "vec_id long, links long, root long"), "vector-links")
    components = connected_components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (
        vectors.select("vec_id")
        .join(links, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
