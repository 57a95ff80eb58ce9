"""Score the quality of documents with gradient-boosted trees over text statistics.

Each document is reduced to a few statistics of its characters, words and lines.
Boosted trees are fitted to labelled documents with histograms: the values of a
statistic fall into bins, and the sums per bin show the best cut. The fitted trees lie
in flat arrays, so that numpy takes a whole batch of documents down all trees at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spendrisk.llm.batches import extended, mix, slices, texts

SLICE_BYTES = 1_000_000
#: Kinds of characters, by their place in this list.
BLANK, BREAK, SMALL, CAPITAL, LETTER, DIGIT, STOP, MARK = range(8)
STATISTICS = (
    "characters", "words", "word_length", "capitals", "other_letters", "digits", "stops", "marks",
    "blanks", "breaks", "distinct_words", "commonest_word", "repeated_neighbours", "distinct_lines", "line_length",
)


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, MARK, dtype=np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            kinds[code] = SMALL if c.islower() else CAPITAL if c.isupper() else LETTER
        elif c.isdigit():
            kinds[code] = DIGIT
        elif c.isspace():
            kinds[code] = BREAK if c == "\n" else BLANK
    kinds[[ord(c) for c in ".,;:!?'\"()-"]] = STOP
    return kinds


def _runs(codes: np.ndarray, inside: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of characters inside words or lines, and the text it stands in.

    Every text ends outside, so no run spans two texts.
    """
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    scrambled = np.where(inside, mix(codes.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)), np.uint64(0))
    return np.add.reduceat(scrambled, starts) + (ends - starts).astype(np.uint64), text[starts]


def _variety(runs: np.ndarray, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: runs, distinct runs and how often the most frequent one occurs."""
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    first = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))[: len(runs)])
    most = np.zeros(count, dtype=np.int64)
    np.maximum.at(most, text[first], np.diff(first, append=len(runs)))
    return np.bincount(text, minlength=count), np.bincount(text[first], minlength=count), most


def statistics(batch: list[str]) -> np.ndarray:
    """The statistics of each text, one row per text; all zero for an empty one."""
    codes = np.frombuffer("\n".join([*batch, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    n, kind = len(batch), character_kinds()[codes]
    sizes = np.array([len(t) for t in batch])
    text = np.repeat(np.arange(n), sizes + 1)
    kinds = np.bincount(text * 8 + kind, minlength=8 * n).reshape(n, 8)
    kinds[:, BREAK] -= 1  # the one added after each text
    words, word_text = _runs(codes, kind > BREAK, text)
    lines, line_text = _runs(codes, kind != BREAK, text)
    n_words, distinct_words, commonest = _variety(words, word_text, n)
    n_lines, distinct_lines, _ = _variety(lines, line_text, n)
    same = (words[1:] == words[:-1]) & (word_text[1:] == word_text[:-1])
    neighbours = np.bincount(word_text[1:][same], minlength=n)
    share = lambda part, whole: part / np.maximum(whole, 1)
    letters = kinds[:, [SMALL, CAPITAL, LETTER]].sum(axis=1)
    return np.stack(
        [
            np.log1p(sizes),
            np.log1p(n_words),
            share(kinds[:, SMALL:].sum(axis=1), n_words),
            share(kinds[:, CAPITAL], letters),
            share(kinds[:, LETTER], letters),
            *[share(kinds[:, k], sizes) for k in (DIGIT, STOP, MARK, BLANK, BREAK)],
            share(distinct_words, n_words),
            share(commonest, n_words),
            share(neighbours, n_words),
            share(distinct_lines, n_lines),
            np.log1p(share(sizes, n_lines)),
        ],
        axis=1,
    )


@dataclass
class Trees:
    """Boosted trees in flat arrays: a node's statistic, cut, children and value. Leaves lead to themselves."""

    statistic: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        node, row = np.repeat(self.roots[None], len(x), axis=0), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[row, self.statistic[node]] <= self.cut[node], self.low[node], self.high[node])
        return 1 / (1 + np.exp(-self.start - self.value[node].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 2.0) -> Trees:
    """Fit boosted trees to rows of statistics and labels 0 and 1.

    Each tree follows the slope and curvature of the logistic loss. ``least`` is the
    curvature that either side of a cut must keep. With one label alone, or none, every
    text gets nearly that label's score, or 0.5.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) if len(x) else x.astype(int)
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    total, width = np.full(len(y), start), x.shape[1]
    nodes: list[list] = []  # statistic, cut, low, high, value
    first_nodes = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - y, chance * (1 - chance)
        at = np.zeros(len(y), dtype=np.int64)
        level = [len(nodes)]
        first_nodes.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
        for deep in range(depth + 1):
            live = at >= 0
            size = len(level) * width * bins
            cell = ((at[live, None] * width + np.arange(width)) * bins + binned[live]).ravel()
            sums = [np.bincount(cell, np.repeat(v[live], width), size).reshape(len(level), width, bins) for v in (slope, curve)]
            below = [s.cumsum(axis=2) for s in sums]
            whole = [b[:, :1, -1:] for b in below]
            worth = lambda s, c: s**2 / (c + 1)
            gain = worth(*below) + worth(whole[0] - below[0], whole[1] - below[1]) - worth(*whole)
            gain[(below[1] < least) | (whole[1] - below[1] < least)] = 0
            best = gain.reshape(len(level), -1).argmax(axis=1)
            grown, moved = [], np.full(len(y), -1)
            for k, node in enumerate(level):
                statistic, cut = divmod(int(best[k]), bins)
                here = at == k
                if deep < depth and gain[k, statistic, cut] > 1e-6:
                    nodes[node][:4] = [statistic, float(cuts[statistic][cut]), len(nodes), len(nodes) + 1]
                    moved[here] = len(grown) + (binned[here, statistic] > cut)
                    grown += [len(nodes), len(nodes) + 1]
                    nodes += [[0, 0.0, n, n, 0.0] for n in grown[-2:]]
                else:
                    nodes[node][4] = float(-rate * whole[0][k, 0, 0] / (whole[1][k, 0, 0] + 1))
                    total[here] += nodes[node][4]
            if not grown:
                break
            level, at = grown, moved
    statistic, cut, low, high, value = map(np.array, zip(*nodes))
    return Trees(statistic, cut, low, high, value, np.array(first_nodes), depth, start)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Trees:
    """Fit trees to ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    About ``most`` labelled documents take part, picked by a hash of their ids; whole
    texts are read where they lie, and only their statistics come to the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(statistics(texts(part, "text"))), pa.list_(pa.float64()))], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality").mapInArrow(measure, "quality int, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist()).reshape(-1, len(STATISTICS))
    # The order in which rows arrive differs from run to run; sums in a fixed order give the same trees.
    order = np.lexsort([*x.T, rows["quality"].to_numpy()])
    return fit_trees(x[order], rows["quality"].to_numpy()[order].astype(np.float64))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``score``, the chance of quality 1 by the whole ``text``, replacing a column of that name.

    A null text scores as an empty one.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                scores = shared.value.scores(statistics(texts(part, "text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.mapInArrow(run, extended(docs, score=DoubleType()))
