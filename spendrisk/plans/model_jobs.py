"""The model half of the batch job: feature matrix, split, forest, scores, profiles.

``score_feed`` is the whole batch run: it cleans the feed, derives features,
labels by rule, writes the labelled feature table once (cutting the lineage
before the forest's many passes), fits the forest on the training part of the
stratified split, scores every row, writes the two exports and the model, and
reports the riskiest cards. The registered queries are views of that run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.operators import evaluation
from spendrisk.operators.evaluation import cut_keys
from spendrisk.operators.forest import (
    ForestBundle,
    category_codes,
    class_weights as _class_weights,
    feature_importances as _feature_importances,
    feature_matrix,
    fit_forest,
    predict,
)
from spendrisk.operators.history import card_features
from spendrisk.operators.profiles import card_impulse_profiles as _card_impulse_profiles
from spendrisk.operators.rule import with_label
from spendrisk.plans.common import cleaned, feed, materialize, work_dir
from spendrisk.plans.export_reports import top_risk_cards_of
from spendrisk.session import stash, subfolders, temporary_tables
from spendrisk.sources.exports import read_profile_table, read_profiles, write_profiles, write_scores
from spendrisk.sources.feed import clean_feed, clean_transactions

# Columns kept beside the features so that scores and profiles need no re-join.
CONTEXT_COLUMNS = ("card_id", "ts", "category")


def model_table(
    clean: DataFrame, codes: DataFrame, cfg: Config = DEFAULT_CONFIG, keep: tuple[str, ...] = ()
) -> DataFrame:
    """txn_id, context and ``keep`` columns, the model features and the label of every row."""
    lab = with_label(card_features(clean, cfg), cfg)
    return feature_matrix(lab, codes, cfg, keep=(*CONTEXT_COLUMNS, *keep))


def split_flags(labelled: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Add is_test: within each label class of size m, the first round(0.2 m)
    rows by MD5 of '<seed>:<txn_id>' (then txn_id) are test rows.

    ``labelled`` is read twice, so it should be a written table. The cuts are one
    key per class; the rows themselves are neither shuffled nor written again."""
    digest = F.md5(F.concat(F.lit(f"{cfg.split_seed}:"), F.col("txn_id").cast("string")))
    take = F.rint(F.lit(cfg.test_fraction) * F.col("_m"))
    cuts = stash(cut_keys(labelled, "impulse_label", digest, "txn_id", F.substring(digest, 1, 4), take), "split-cuts")
    is_test = F.coalesce(F.struct(digest.alias("_ok"), "txn_id") <= F.col("_last"), F.lit(False))
    return labelled.join(F.broadcast(cuts), "impulse_label", "left").withColumn("is_test", is_test.cast("int")).drop("_last")


def _matrix_from_feed(spark: SparkSession, data_dir: str, cfg: Config) -> DataFrame:
    clean = cleaned(spark, data_dir).clean
    # Written first, the codes have a known size, so the feature rows aren't shuffled by category.
    codes = stash(category_codes(clean), "category-codes")
    return feature_matrix(with_label(card_features(clean, cfg), cfg), codes, cfg)


def model_feature_matrix(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The 24 model features as doubles (missing as 0) and the rule label of every row."""
    return _matrix_from_feed(spark, data_dir, cfg)


def stratified_split(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Deterministic 80/20 split per label class, by MD5 order of '42:<txn_id>'."""
    clean = cleaned(spark, data_dir).clean
    lab = materialize(spark, with_label(card_features(clean, cfg), cfg).select("txn_id", "impulse_label"), "labels")
    return split_flags(lab, cfg).select("txn_id", "impulse_label", "is_test")


def class_weights(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Balanced class weights from the training rows of the split."""
    train = stratified_split(spark, data_dir, cfg).filter(F.col("is_test") == 0)
    return _class_weights(train)


@dataclass
class ScoringRun:
    """What one batch run leaves behind, as paths and lazily read frames."""

    out_dir: str
    scored: DataFrame  # txn_id, card_id, ts, amt, category, impulse_risk_score, impulse_label
    profiles: DataFrame  # the profile export
    test_predictions: DataFrame  # txn_id, impulse_label, prediction, probability
    top_cards: DataFrame
    bundle: ForestBundle

    @property
    def scores_path(self) -> str:
        return f"{self.out_dir}/txn_scores"

    @property
    def profiles_path(self) -> str:
        return f"{self.out_dir}/card_risk_profiles"

    @property
    def model_path(self) -> str:
        return f"{self.out_dir}/model"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"


SCORED_COLUMNS = ("txn_id", "card_id", "ts", "amt", "category", "impulse_risk_score", "impulse_label")
# Feature flags the card profiles count, kept with the scored rows.
PROFILE_FLAGS = ("is_night", "is_weekend", "eom_spike", "rapid_repeat")


def score_feed(
    spark: SparkSession, raw: DataFrame, out_dir: str, cfg: Config = DEFAULT_CONFIG, fmt: str = "parquet"
) -> ScoringRun:
    """Run the whole batch job on a raw feed and write its outputs under out_dir.

    ``fmt`` is the format of the two exports, ``parquet`` or ``csv``.

    Every write overwrites its folder, so a rerun after a stop leaves complete
    exports without duplicate rows.
    """
    split = clean_feed(raw)
    split.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = split.clean
    codes = category_codes(clean)
    codes.write.mode("overwrite").parquet(f"{out_dir}/category_codes")
    codes = spark.read.parquet(f"{out_dir}/category_codes")
    model_table(clean, codes, cfg).write.mode("overwrite").parquet(f"{out_dir}/model_table")
    rows = split_flags(spark.read.parquet(f"{out_dir}/model_table"), cfg)
    model = fit_forest(rows.filter(F.col("is_test") == 0), cfg)
    bundle = ForestBundle(model, codes)
    bundle.save(f"{out_dir}/model")

    scored = predict(model, rows, cfg)
    scored.select(*SCORED_COLUMNS, "is_test", "probability", "prediction", *PROFILE_FLAGS).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    write_scores(scored, f"{out_dir}/txn_scores", fmt)
    profiles = _card_impulse_profiles(_profile_input(scored), cfg)
    write_profiles(profiles, f"{out_dir}/card_risk_profiles", fmt)
    profiles = read_profiles(spark, f"{out_dir}/card_risk_profiles", fmt)
    top = top_risk_cards_of(profiles, cfg.top_cards)
    top.write.mode("overwrite").parquet(f"{out_dir}/top_risk_cards")
    test_predictions = scored.filter(F.col("is_test") == 1).select(
        "txn_id", "impulse_label", F.col("prediction").cast("int"), "probability"
    )
    return ScoringRun(
        out_dir=out_dir,
        scored=scored.select(*SCORED_COLUMNS),
        profiles=profiles,
        test_predictions=test_predictions,
        top_cards=spark.read.parquet(f"{out_dir}/top_risk_cards"),
        bundle=ForestBundle.load(spark, f"{out_dir}/model"),
    )


def _profile_input(scored: DataFrame) -> DataFrame:
    return scored.select(
        "card_id",
        "amt",
        "category",
        "impulse_label",
        "impulse_risk_score",
        F.col("is_night").cast("int").alias("is_night"),
        F.col("is_weekend").cast("int").alias("is_weekend"),
        F.col("eom_spike").cast("int").alias("eom_spike"),
        F.col("rapid_repeat").cast("int").alias("rapid_repeat"),
    )


_RUNS: dict = {}


def _input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Identity of the feed files: path, size and modification time of each."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/card_txns.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.listStatus(path)
    return tuple(sorted((str(s.getPath()), s.getLen(), s.getModificationTime()) for s in status))


def run_scoring(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> ScoringRun:
    """The batch run for a data folder, fitted once per session and input.

    The queries that view the run (scores, profiles, held-out metrics,
    importances, rescoring) share one fitted forest instead of refitting.
    """
    key = (spark.sparkContext.applicationId, data_dir, cfg, _input_signature(spark, data_dir))
    run = _RUNS.get(key)
    if run is None:
        run = score_feed(spark, feed(spark, data_dir), work_dir(spark, "score"), cfg)
        _RUNS[key] = run
    return run


def score_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch job; returns the scored rows it exported."""
    return run_scoring(spark, data_dir).scored


def card_impulse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile export of the batch job, under the canonical card column name."""
    return run_scoring(spark, data_dir).profiles.withColumnRenamed("cc_num", "card_id")


def train_impulse_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the forest's impulse probability and prediction."""
    return run_scoring(spark, data_dir).test_predictions


def held_out_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the forest on the held-out rows."""
    return evaluation.classification_report(run_scoring(spark, data_dir).test_predictions)


def held_out_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the forest's probability on the held-out rows."""
    preds = run_scoring(spark, data_dir).test_predictions
    auc = evaluation.roc_auc_exact(preds, score="probability")
    return auc.select((F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc")


def held_out_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the forest's probability on the held-out rows, one point per
    distinct probability, from (0, 0) to (1, 1)."""
    preds = run_scoring(spark, data_dir).test_predictions
    return evaluation.roc_curve(spark, preds, score="probability")


def feature_importances(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The fifteen most important features of the fitted forest, normalised to sum to 1."""
    return _feature_importances(spark, run_scoring(spark, data_dir, cfg).bundle.model, cfg)


# Incremental scoring ---------------------------------------------------------


def score_new_rows(clean: DataFrame, is_new: Column, bundle: ForestBundle, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Scores of the new rows of ``clean``, which has posted_at, by a fitted model.

    Features need whole histories, so those of the cards with new rows are recomputed.
    """
    touched = clean.filter(is_new).select("card_id").distinct()
    history = clean.join(touched, "card_id", "left_semi")
    rows = model_table(history, bundle.codes, cfg, keep=("posted_at",)).filter(is_new)
    return predict(bundle.model, rows, cfg).select(*SCORED_COLUMNS, "posted_at")


def rescore(
    spark: SparkSession,
    raw: DataFrame,
    cutoff,
    bundle: ForestBundle,
    scores_path: str | None = None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Score the records posted after ``cutoff`` with a fitted model.

    With ``scores_path`` the new scores join the export there, see ``append_scores``.
    """
    clean = clean_transactions(raw, keep=("posted_at",))
    scored = stash(score_new_rows(clean, F.col("posted_at") > cutoff, bundle, cfg), "rescored")
    if scores_path is not None:
        append_scores(spark, scored, scores_path)
    return scored.select("txn_id", "card_id", "impulse_risk_score", "impulse_label")


def append_scores(spark: SparkSession, scored: DataFrame, scores_path: str) -> None:
    """Add scores to an export without rewriting older ones or adding a transaction twice.

    Each addition is a folder named after the posting times that it spans, in
    microseconds. What was posted within the span of an earlier addition is in the export
    already, so runs may overlap. An addition that stopped midway doesn't count, and
    running it again replaces what it left.
    """
    posted = F.unix_micros(F.col("posted_at").cast("timestamp"))
    spans = [tuple(map(int, name.split("=")[1].split("_"))) for name in subfolders(spark, scores_path, complete=True)]
    for low, high in spans:
        scored = scored.where(~posted.between(low, high))
    first, last = scored.agg(F.min(posted), F.max(posted)).first()
    if first is None:
        return
    # Rows before, between and after earlier additions go to folders of their own, so that no span covers another.
    starts = [first, *sorted(high + 1 for _, high in spans if first < high < last)]
    for start, end in zip(starts, [*starts[1:], last + 1]):
        part = scored.where(posted.between(start, end - 1))
        low, high = part.agg(F.min(posted), F.max(posted)).first()
        if low is not None:
            write_scores(part, f"{scores_path}/posted={low}_{high}")


def default_cutoff(raw: DataFrame):
    """A cutoff 30 days before the latest posting: the recent deliveries."""
    return raw.agg(F.max("posted_at") - F.expr("INTERVAL 30 DAYS")).scalar()


def rescore_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last 30 days of postings with the model saved by a batch run."""
    run = run_scoring(spark, data_dir)
    raw = feed(spark, data_dir)
    bundle = ForestBundle.load(spark, run.model_path)
    cutoff = default_cutoff(raw)
    # An export that ends at the cutoff, for the new scores to join.
    export = work_dir(spark, "rescored-export")
    older = raw.filter(F.col("posted_at") <= cutoff).select(F.col("row_index").alias("txn_id"), "posted_at")
    append_scores(spark, run.scored.join(older, "txn_id"), export)
    return rescore(spark, raw, cutoff, bundle, scores_path=export)


def retrain_and_score_month(spark: SparkSession, clean: DataFrame, month: str, out_dir: str, cfg: Config = DEFAULT_CONFIG) -> None:
    """Fit a forest on what was posted before ``month`` (yyyy-MM) and score what the month brought.

    ``clean`` has posted_at. The model, the scores and their area under the ROC curve go to
    folders of the month, which running it again replaces. The rows before the month
    must hold both labels.
    """
    start = F.lit(f"{month}-01").cast("timestamp")
    end = F.add_months(F.lit(f"{month}-01").cast("date"), 1).cast("timestamp")
    with temporary_tables():
        before = clean.where(F.col("posted_at") < start)
        codes = stash(category_codes(before), "category-codes")
        rows = split_flags(stash(model_table(before, codes, cfg), "model-table"), cfg)
        ForestBundle(fit_forest(rows.where("is_test = 0"), cfg), codes).save(f"{out_dir}/models/run_month={month}")
        bundle = ForestBundle.load(spark, f"{out_dir}/models/run_month={month}")
        scored = score_new_rows(clean.where(F.col("posted_at") < end), F.col("posted_at") >= start, bundle, cfg)
        path = f"{out_dir}/scores/run_month={month}"
        scored.select("txn_id", "card_id", "impulse_label", "impulse_risk_score").write.mode("overwrite").parquet(path)
        evaluation.roc_auc_exact(spark.read.parquet(path)).write.mode("overwrite").parquet(f"{out_dir}/areas/run_month={month}")


def retrain_and_score(spark: SparkSession, raw: DataFrame, out_dir: str, first_month: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Run ``retrain_and_score_month`` for every posting month from ``first_month`` on; returns the whole export."""
    clean = clean_transactions(raw, keep=("posted_at",))
    month = F.date_format("posted_at", "yyyy-MM")
    for row in clean.where(month >= first_month).select(month.alias("month")).distinct().orderBy("month").collect():
        retrain_and_score_month(spark, clean, row.month, out_dir, cfg)
    columns = "txn_id bigint, card_id bigint, run_month string, impulse_label int, impulse_risk_score double"
    if not subfolders(spark, f"{out_dir}/scores"):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{out_dir}/scores").select("txn_id", "card_id", "run_month", "impulse_label", "impulse_risk_score")


def monthly_retrain_and_score(spark: SparkSession, data_dir: str, first_month: str = "2024-04", cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every posting month from April 2024 on, scored by a forest that knows only what came before it."""
    return retrain_and_score(spark, feed(spark, data_dir), work_dir(spark, "monthly"), first_month, cfg)


def merge_profiles(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace the profiles of cards in ``batch`` and add its new cards.

    Both frames use the profile export columns; ``batch`` profiles must be
    computed over each card's whole history. Adds ``profile_change``:
    'updated', 'added' or 'kept'.
    """
    known = existing.select("cc_num").withColumn("_known", F.lit(True))
    kept = existing.join(batch.select("cc_num"), "cc_num", "left_anti").withColumn("profile_change", F.lit("kept"))
    fresh = batch.join(known, "cc_num", "left").withColumn(
        "profile_change", F.when(F.col("_known"), F.lit("updated")).otherwise(F.lit("added"))
    ).drop("_known")
    return kept.unionByName(fresh.select(*kept.columns))


def upsert_card_profiles(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Merge profiles of the cards with records from the last 30 days of
    postings into the stored profile export."""
    run = run_scoring(spark, data_dir, cfg)
    raw = feed(spark, data_dir)
    clean = clean_transactions(raw, keep=("posted_at",))
    cutoff = default_cutoff(raw)
    touched = clean.filter(F.col("posted_at") > cutoff).select("card_id").distinct()
    scored = spark.read.parquet(f"{run.out_dir}/scored").join(touched, "card_id", "left_semi")
    batch = _card_impulse_profiles(_profile_input(scored), cfg).withColumnRenamed("card_id", "cc_num")
    existing = read_profile_table(spark, f"{data_dir.rstrip('/')}/card_risk_profiles.parquet")
    return merge_profiles(existing, batch)
