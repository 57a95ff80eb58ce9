"""Filter audits, whitened vectors and quality scores on small built rows, held against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from spendrisk.llm import filter_audit, quality_trees, whitening
from tests.conftest import data_root

WORDS = [f"word{k}" for k in range(300)]


def test_bit_counts_equal_a_plain_count():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 7, 1000):
        words = rng.integers(0, 2**32, size, dtype=np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(k) & 1).sum()) for k in range(32)]


def test_filter_reports_equal_filters_applied_in_turn(spark):
    # Texts are made up for this test; some rows repeat, some lack an id, a text or a language.
    long, short, junk = " ".join(WORDS), "a few words", " ".join(WORDS[:90]) + " $"
    texts = [long, long, short, junk, None, "", long.upper(), "same " * 400, "same " * 400, short, long + " %", "x\x0by z " * 70]
    rows = [(k, t, (None, "", "en", "de")[k % 4]) for k, t in enumerate(texts)] + [(1, long, "de"), (None, short, "de"), (None, "alone", "de")]
    labels = [(0, 1, 0), (1, 1, 1), (2, 0, 1), (3, None, None), (6, 1, 0), (6, 0, 1), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, good boolean").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *m in labels if i is not None and m[k] == 1} for k in (0, 1))
    order = lambda i: float("inf") if i is None else i
    parts: dict[str, list] = {}
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and order(i) < order(doc_id) for i, t, _ in rows),
        }
        parts.setdefault(lang or "", []).append(({k for k in fails if fails[k]}, doc_id in good, doc_id in toxic))
    want = {}
    for part, judged in parts.items():
        removed_by = Counter()
        for names in permutations("ABCDE"):
            left = judged
            for step, name in enumerate(names, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                removed_by[name] += len(gone)
                failing = sum(name in d[0] for d in judged)
                want[part, "".join(names), step] = [len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in judged), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, names, step), row in want.items():
            if p == part:
                row.append(removed_by[names[step - 1]])
    found = filter_audit.audit_filters(docs, marks).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found} == want
    assert len(found) == len(want) and filter_audit.audit_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("values", [[9, 4, 2, 1, 0.5], [3, 3, 3, 3, 3, 1], [5, 5 - 1e-10, 1e-3, 1e-6, 1e-9, 0], [7], [0, 0], [2, 0, 0]])
def test_leading_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, [v for v in sorted(values, reverse=True)[:4] if v > 0], rtol=1e-6, atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(len(found)))


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 6)) * [3, 2, 1.5, 1, 0.3, 0.1]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(base)] + [(60, base[0].tolist(), "x"), (60, base[0].tolist(), "x"), (61, None, "x"), (62, [1.0, None], "x"), (63, [float("nan")] * 6, "x"), (64, [float("inf")] * 6, "x"), (65, [0.5], "x"), (None, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    kept = [(i, [*v, *[0.0] * (6 - len(v))]) for i, v, _ in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(np.array([v for _, v in kept]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    spread = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    want = (x - total / n) @ (axes / np.sqrt(values))[:, ::-1][:, :4]
    found = whitening.whiten(frame).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found if r.vec_id == 60] == [(60, 1), (60, 1), (60, 2), (60, 2), (60, 3), (60, 3), (60, 4), (60, 4)]
    sign = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in found if r.vec_id == 0}
    place = {i: k for k, (i, _) in enumerate(kept)}
    for r in found:
        k = place[r.vec_id]
        assert (r.n, int(r.deviation)) == (n, int(((n * x[k] - total) ** 2).sum())) and r.identity_error < 1e-9
        assert abs(r.whitened * sign[r.component] - want[k, r.component - 1]) < 1e-9 and abs(r.explained - values[-r.component] / np.trace(spread)) < 1e-12
    assert len(found) == 4 * len(kept)
    assert whitening.whiten(frame.limit(0)).count() == whitening.whiten(frame.where("vec_id = 60")).count() == 0


def test_deviations_stay_exact_for_large_numbers():
    x = np.array([[3 * 10**9, -(10**9)], [5, 7]])
    fit = whitening.Whitening(10**9, [10**17, -5 * 10**16], np.eye(2), [])
    assert fit.deviations(x) == [sum((fit.n * int(c) - t) ** 2 for c, t in zip(row, fit.total)) for row in x]


def test_text_statistics():
    text = "The cat, the Cat.\nthe the\nthe the\n\nÉ1"
    empty, row, _ = (dict(zip(quality_trees.STATISTICS, s)) for s in quality_trees.statistics(["", text, "\n"]))
    words = text.split()
    assert not any(empty.values())
    assert np.isclose(np.expm1(row["words"]), len(words)) and np.isclose(np.expm1(row["characters"]), len(text))
    assert np.isclose(row["distinct_words"], len(set(words)) / len(words)) and np.isclose(row["commonest_word"], 5 / len(words))
    assert np.isclose(row["distinct_lines"], 3 / 4) and np.isclose(row["repeated_neighbours"], 3 / len(words))
    assert np.isclose(row["capitals"], 3 / sum(c.isalpha() for c in text))


def test_flat_trees_follow_every_cut():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    trees = quality_trees.fit_trees(x[:3000], y[:3000])
    scores = trees.scores(x)
    for k in range(0, 40):  # one row at a time, node by node
        total = trees.start
        for node in trees.roots:
            while trees.low[node] != node:
                node = (trees.low if x[k, trees.statistic[node]] <= trees.cut[node] else trees.high)[node]
            total += trees.value[node]
        assert np.isclose(scores[k], 1 / (1 + np.exp(-total)))
    assert ((scores[3000:] >= 0.5) == y[3000:]).mean() > 0.95


def test_quality_of_documents_held_out(spark):
    folder = data_root() / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels"))
    trees = quality_trees.fit_quality(docs.where("doc_id % 3 != 1"), labels)
    scored = quality_trees.score_quality(docs.where("doc_id % 3 = 1"), trees).join(labels, "doc_id").select("score", "quality").toPandas()
    assert ((scored.score >= 0.5) == scored.quality).mean() > 0.98
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "x" * 3_000_000, "c")], "doc_id long, text string, score string")
    scores = [r.score for r in quality_trees.score_quality(odd, trees).collect()]
    assert len(scores) == 3 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    untaught = quality_trees.fit_quality(docs, labels.limit(0))
    assert [r.score for r in quality_trees.score_quality(odd, untaught).collect()] == [0.5] * 3
