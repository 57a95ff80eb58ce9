"""Classification metrics, ROC analysis and exact global ranks.

Ranks over the whole table (a ROC curve, a stratified cut, the first n
records) are computed without a single-partition window over the rows:

* a ROC works on the distinct scores, grouped first; cumulative class counts
  over them come from ``ordered_totals``, which buckets the distinct scores by
  approximate quantiles, totals each bucket, turns the bucket totals into
  offsets with a window over at most ``buckets`` rows and finishes with a
  window inside each bucket;
* a cut at the k-th row of an order (``cut_keys``) counts rows per hash
  bucket, finds the one bucket holding the cut and ranks only that bucket's
  rows, which yields a single boundary key per group; the caller decides every
  row by a narrow comparison with that key.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendrisk.session import stash


def classification_report(df: DataFrame, label: str = "impulse_label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support for both classes, accuracy and averages.

    An undefined ratio is 0. The accuracy row carries the share of correct
    predictions in f1 and leaves precision and recall null.
    """
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    acc = ratio(tp + tn, n)

    def row(name, pr, rc, f, sup):
        return F.struct(
            F.lit(name).alias("class"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("long").alias("support"),
        )

    def wavg(a: Column, b: Column) -> Column:
        return ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("Normal", p0, r0, f1_0, s0),
        row("Impulse", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return counts.select(F.inline(rows))


def score_classes(df: DataFrame, score: str, label: str) -> DataFrame:
    """Rows per distinct score: positives and negatives."""
    return df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def ordered_totals(df: DataFrame, order: str, values: list[str], buckets: int = 1024, descending: bool = False) -> DataFrame:
    """Add ``<v>_upto`` = sum of v over all rows at or before each row, per ``order``.

    ``order`` must be unique per row (group first). The rows are spread over
    buckets cut at approximate quantiles, so no task holds more than about
    1/buckets of them.
    """
    key = (-F.col(order)) if descending else F.col(order)
    keyed = df.withColumn("_key", key.cast("double"))
    cuts = keyed.approxQuantile("_key", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep").transform(keyed)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_{v}_b") for v in values])
    offsets = totals.select(
        "_bucket",
        *[
            F.coalesce(
                F.sum(f"_{v}_b").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias(f"_{v}_off")
            for v in values
        ],
    )
    inner = Window.partitionBy("_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(F.broadcast(offsets), "_bucket").select(
        "*", *[(F.col(f"_{v}_off") + F.sum(v).over(inner)).alias(f"{v}_upto") for v in values]
    )
    return out.drop("_bucket", "_key", *[f"_{v}_off" for v in values])


def roc_auc_exact(df: DataFrame, score: str = "impulse_risk_score", label: str = "impulse_label") -> DataFrame:
    """n_pos, n_neg and the exact area under the ROC curve (ties count half)."""
    classes = stash(score_classes(df, score, label), "score-classes")
    cum = ordered_totals(classes, "score", ["neg"])
    area = cum.agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_upto") - F.col("neg") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
    )
    return area.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / F.col("n_pos") / F.col("n_neg")).alias(
            "auc"
        ),
    )


def roc_curve(spark: SparkSession, df: DataFrame, score: str = "impulse_risk_score", label: str = "impulse_label") -> DataFrame:
    """Point 0 at (0, 0), then one point per distinct score in descending order."""
    classes = stash(score_classes(df, score, label), "score-classes")
    totals = classes.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    n_pos = totals.select("P").scalar()
    n_neg = totals.select("N").scalar()
    cum = ordered_totals(classes.withColumn("one", F.lit(1)), "score", ["pos", "neg", "one"], descending=True)
    curve = cum.select(
        F.col("one_upto").cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        F.try_divide(F.col("neg_upto").cast("double"), n_neg).alias("fpr"),
        F.try_divide(F.col("pos_upto").cast("double"), n_pos).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    return origin.unionByName(curve)


def roc_auc_binned(df: DataFrame, score: str = "impulse_risk_score", label: str = "impulse_label", bins: int = 1000) -> DataFrame:
    """Area under the ROC curve over equal-width score bins, counting a bin's
    positive-negative pairs as half; close to the exact area."""
    lo = df.agg(F.min(score)).scalar()
    hi = df.agg(F.max(score)).scalar()
    width = F.when(hi > lo, (hi - lo) / bins).otherwise(F.lit(1.0))
    b = F.least(F.floor((F.col(score) - lo) / width), F.lit(bins - 1)).cast("int")
    binned = df.groupBy(b.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    below = F.coalesce(F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    area = binned.select("*", below.alias("_below")).agg(
        F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / F.col("P") / F.col("N")).alias("auc_approx"))


def cut_keys(df: DataFrame, group: str, order_key: Column, tie_key: str, bucket_key: Column, take: Column) -> DataFrame:
    """Per group, the key ``_last`` of its ``take``-th row in (order_key, tie_key) order.

    ``bucket_key`` must be monotone in ``order_key`` with few distinct values,
    such as a hash prefix. ``take`` is an expression over the group's row count,
    available as column ``_m``. A group of which no row is taken is left out.
    """
    keyed = df.select(group, order_key.alias("_ok"), bucket_key.alias("_bk"), tie_key)
    in_group = Window.partitionBy(group)
    before = F.sum("_n").over(in_group.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))
    edge = (
        keyed.groupBy(group, "_bk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumns({"_before": F.coalesce(before, F.lit(0)), "_m": F.sum("_n").over(in_group)})
        .withColumn("_need", take.cast("long") - F.col("_before"))
        .filter(F.col("_need").between(1, F.col("_n")))
        .select(group, "_bk", "_need")
    )
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_ok", tie_key))
    return (
        keyed.join(F.broadcast(edge), [group, "_bk"])
        .withColumn("_r", rank)
        .filter(F.col("_r") == F.col("_need"))
        .select(group, F.struct("_ok", tie_key).alias("_last"))
    )
