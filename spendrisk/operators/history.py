"""Per-card history features, computed with windows that stay bounded under skew.

A card's history is its cleaned rows ordered by (ts, txn_id). The features
look back along that order:

* rolling mean and sample deviation of the amount over the last 7 and 30 rows;
* the impulse-category share of the last 10 rows;
* seconds since the previous row;
* the number of rows in the six hours up to and including the row
  (``velocity``), where equal times count in (ts, txn_id) order;
* the row's 1-based position in the history.

A plain ``Window.partitionBy("card_id")`` puts one card in one task. Real
feeds have shared fleet cards that hold a large share of all rows, so a card
with more than ``hot_card_rows`` rows is cut into time-ordered chunks of about
that many rows, between minutes or, where one minute holds too many rows, between
seconds or records. Each chunk is processed in its own window
partition, ``(card_id, chunk)``, and is given the context it needs from before
its start:

* the rows of the minutes holding the 29 rows just before it (row halo), so the
  row frames, the lag and the row numbers continue exactly across the boundary;
* the per-second row counts of the six hours just before it (count halo), which
  makes the six-hour count exact with at most 21,600 extra rows per chunk,
  however dense the card is.

Cards at or below the threshold form a single chunk and get no halo, so the
plan then reduces to one exchange on (card_id, chunk) and one sort. Card-wide
statistics (mean, deviation, end-of-month baseline, row count) come from one
partial aggregate and are joined on (card_id, chunk), the key the windows are
already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.functions import epoch_seconds, to_cents
from spendrisk.session import stash

# Numbers that units of one minute can take, and pieces that a second is cut into at most.
UNITS_PER_MINUTE = 4096
CUTS_PER_SECOND = 64

KIND_COUNT = 0  # per-second count carried from before a chunk
KIND_HALO = 1  # row copied from before a chunk
KIND_MAIN = 2  # the chunk's own row


def with_time_keys(clean: DataFrame) -> DataFrame:
    """Add epoch seconds and minute number, the keys the history windows use."""
    return clean.withColumn("ts_unix", epoch_seconds(F.col("ts"))).withColumn(
        "_minute", F.floor(F.col("ts_unix") / 60).cast("long")
    )


def card_statistics(keyed: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row per card: row count, mean and sample deviation of amt, and the
    end-of-month baseline with the exact parts of its mean (sum in cents, count).
    """
    early = F.dayofmonth("ts") < cfg.end_of_month_day
    return keyed.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_in_card"),
        F.avg("amt").alias("card_mean_spend"),
        F.coalesce(F.stddev_samp("amt"), F.lit(0.0)).alias("card_std_spend"),
        F.avg(F.when(early, F.col("amt"))).alias("eom_baseline"),
        F.sum(F.when(early, to_cents(F.col("amt")))).alias("_base_cents"),
        F.count(F.when(early, F.lit(1))).alias("_base_n"),
    )


def _units(keyed: DataFrame, hot: DataFrame, cfg: Config) -> DataFrame:
    """Add ``_unit``: pieces of a card's history, in order, that chunks are made of.

    A unit is a minute. Where a minute holds more than a chunk's rows, its seconds are
    units, and a second with too many rows is cut further along txn_id.
    """
    rows = keyed.join(hot, "card_id", "left_semi")
    # One unit per minute; the numbers between are for cut minutes.
    whole_minute = F.col("_minute") * UNITS_PER_MINUTE
    heavy = rows.groupBy("card_id", "_minute").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cfg.hot_card_rows).select("card_id", "_minute")
    heavy = stash(heavy, "heavy-minutes")
    if heavy.isEmpty():
        return keyed.withColumn("_unit", whole_minute)
    cuts = F.percentile_approx("txn_id", [k / CUTS_PER_SECOND for k in range(1, CUTS_PER_SECOND)], 10_000)
    seconds = rows.join(heavy, ["card_id", "_minute"], "left_semi").groupBy("card_id", "ts_unix").agg(F.count(F.lit(1)).alias("n"), cuts.alias("cuts"))
    seconds = stash(seconds.select("card_id", "ts_unix", F.when(F.col("n") > cfg.hot_card_rows, F.col("cuts")).alias("cuts"), F.lit(True).alias("_heavy")), "heavy-seconds")
    passed = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("txn_id"))), F.lit(0))
    inside = F.when(F.col("_heavy"), F.pmod("ts_unix", F.lit(60)) * CUTS_PER_SECOND + F.when(F.col("cuts").isNull(), 0).otherwise(passed)).otherwise(0)
    return keyed.join(seconds, ["card_id", "ts_unix"], "left").withColumn("_unit", whole_minute + inside).drop("cuts", "_heavy")


def _chunk_plan(rows: DataFrame, cfg: Config):
    """Chunks of the hot cards' ``rows``, with what forms their halos.

    Returns (unit_chunks, chunks, row_halo_units, count_rows):

    * unit_chunks: card_id, _unit, chunk for every unit of a hot card;
    * chunks: card_id, chunk, chunk_start (rows before the chunk), first unit;
    * row_halo_units: card_id, _unit, target chunk whose row halo it feeds;
    * count_rows: the rows per second, ``_w``, of the six hours before each chunk.

    They are small and derived from the rows per unit and second, written once.
    """
    size = cfg.hot_card_rows
    reach = cfg.long_window_rows - 1
    seconds = stash(rows.groupBy("card_id", "_unit", "ts_unix").agg(F.count(F.lit(1)).alias("_w")), "hot-seconds")
    by_time = Window.partitionBy("card_id").orderBy("_unit")
    units = (
        seconds.groupBy("card_id", "_unit")
        .agg(F.sum("_w").alias("_u_rows"))
        .withColumn(
            "_before",
            F.coalesce(F.sum("_u_rows").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("chunk", F.floor(F.col("_before") / size).cast("long"))
    )
    units = stash(units, "hot-units")
    chunks = units.groupBy("card_id", "chunk").agg(
        F.min("_before").alias("chunk_start"), F.min("_unit").alias("_first_unit")
    )
    # A unit feeds the row halo of chunk c when it ends inside the `reach`
    # rows before c starts. Only two chunk numbers can qualify.
    after = F.col("_before") + F.col("_u_rows")
    candidates = units.select(
        "card_id",
        "_unit",
        after.alias("_after"),
        F.array_distinct(
            F.array(
                F.floor(after / size).cast("long"), F.floor((after + reach - 1) / size).cast("long")
            )
        ).alias("_cands"),
    ).select("card_id", "_unit", "_after", F.explode("_cands").alias("chunk"))
    row_halo = (
        candidates.join(chunks, ["card_id", "chunk"])
        .filter(
            (F.col("_after") <= F.col("chunk_start"))
            & (F.col("_after") > F.col("chunk_start") - reach)
        )
        .select("card_id", "_unit", F.col("chunk").alias("_target"))
    )
    span = (cfg.velocity_seconds + 59) // 60
    minute = lambda unit: F.floor(F.col(unit) / UNITS_PER_MINUTE)
    count_halo = chunks.filter(F.col("chunk_start") > 0).select(
        "card_id",
        F.col("chunk").alias("_target"),
        "_first_unit",
        F.explode(F.sequence(minute("_first_unit") - span, minute("_first_unit"))).alias("_minute"),
    )
    # Of the minute in which a chunk begins, the units before it count.
    count_rows = (
        seconds.withColumn("_minute", minute("_unit"))
        .join(count_halo, ["card_id", "_minute"])
        .filter(F.col("_unit") < F.col("_first_unit"))
        .groupBy("card_id", "_target", "ts_unix")
        .agg(F.sum("_w").alias("_w"))
        .select("card_id", F.col("_target").alias("chunk"), "ts_unix", F.lit(KIND_COUNT).alias("_kind"), "_w")
    )
    return units.select("card_id", "_unit", "chunk"), chunks, row_halo, count_rows


def history_windows(keyed: DataFrame, stats: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Attach the look-back features to every row of ``keyed``.

    ``keyed`` is the cleaned feed with ``with_time_keys`` applied and an
    ``is_impulse_cat`` flag; every other column is carried through unchanged.
    ``stats`` is ``card_statistics(keyed)``, best written once, since it is
    read several times. Without hot cards no chunk plan is built and the plan
    is a single exchange on the card.
    """
    if cfg.hot_card_rows < cfg.long_window_rows:
        raise ValueError("hot_card_rows must be at least long_window_rows, so a halo spans at most two chunks")
    carried = [c for c in keyed.columns if c not in ("card_id", "_minute")]
    hot = stats.filter(F.col("n_in_card") > cfg.hot_card_rows).select("card_id")
    if hot.isEmpty():
        chunks = None
        stacked = keyed.drop("_minute").withColumns(
            {"chunk": F.lit(0).cast("long"), "_kind": F.lit(KIND_MAIN), "_w": F.lit(1).cast("long")}
        )
    else:
        placed = _units(keyed, hot, cfg)
        unit_chunks, chunks, row_halo, count_rows = _chunk_plan(placed.join(hot, "card_id", "left_semi"), cfg)
        main = (
            placed.join(unit_chunks, ["card_id", "_unit"], "left")
            .withColumn("chunk", F.coalesce(F.col("chunk"), F.lit(0).cast("long")))
            .withColumn("_kind", F.lit(KIND_MAIN))
            .withColumn("_w", F.lit(1).cast("long"))
        )
        halo_rows = placed.join(row_halo, ["card_id", "_unit"]).select(
            "card_id",
            F.col("_target").alias("chunk"),
            "ts",
            "ts_unix",
            "txn_id",
            "amt",
            "is_impulse_cat",
            F.lit(KIND_HALO).alias("_kind"),
            F.lit(0).cast("long").alias("_w"),
        )
        stacked = main.drop("_minute", "_unit").unionByName(halo_rows, allowMissingColumns=True).unionByName(
            count_rows, allowMissingColumns=True
        )

    # Velocity: rows at or before this one minus rows at least six hours older.
    in_chunk = Window.partitionBy("card_id", "chunk")
    upto = in_chunk.orderBy("ts_unix", "txn_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    older = in_chunk.orderBy("ts_unix").rangeBetween(Window.unboundedPreceding, -cfg.velocity_seconds)
    stacked = stacked.withColumn(
        "txn_velocity_6h",
        F.sum("_w").over(upto) - F.coalesce(F.sum("_w").over(older), F.lit(0)),
    )

    # Row frames over real rows only: count rows sit in their own partition.
    ghost = (F.col("_kind") == KIND_COUNT).alias("_ghost")
    stacked = stacked.withColumn("_ghost", ghost)
    rows = Window.partitionBy("card_id", "chunk", "_ghost").orderBy("ts_unix", "txn_id")
    whole = Window.partitionBy("card_id", "chunk", "_ghost")

    def frame(n: int):
        return rows.rowsBetween(-(n - 1), Window.currentRow)

    short, long_, drift = cfg.short_window_rows, cfg.long_window_rows, cfg.drift_window_rows
    featured = stacked.select(
        "*",
        F.row_number().over(rows).alias("_rn"),
        F.sum(F.when(F.col("_kind") == KIND_HALO, 1).otherwise(0)).over(whole).alias("_halo_n"),
        F.avg("amt").over(frame(short)).alias(f"rolling_mean_{short}"),
        F.coalesce(F.stddev_samp("amt").over(frame(short)), F.lit(0.0)).alias(f"rolling_std_{short}"),
        F.avg("amt").over(frame(long_)).alias(f"rolling_mean_{long_}"),
        F.coalesce(F.stddev_samp("amt").over(frame(long_)), F.lit(0.0)).alias(f"rolling_std_{long_}"),
        F.avg("is_impulse_cat").over(frame(drift)).alias(f"impulse_cat_ratio_last{drift}"),
        F.lag("ts_unix", 1).over(rows).alias("_prev_ts"),
    ).filter(F.col("_kind") == KIND_MAIN)

    if chunks is None:
        card_chunks = stats.withColumns({"chunk": F.lit(0).cast("long"), "chunk_start": F.lit(0).cast("long")})
    else:
        card_chunks = (
            stats.join(chunks.select("card_id", "chunk", "chunk_start"), "card_id", "left")
            .withColumn("_chunk", F.coalesce(F.col("chunk"), F.lit(0).cast("long")))
            .drop("chunk")
            .withColumnRenamed("_chunk", "chunk")
        )
    joined = featured.join(card_chunks, ["card_id", "chunk"])
    seq = F.coalesce(F.col("chunk_start"), F.lit(0)) + F.col("_rn") - F.col("_halo_n")
    gap = F.coalesce(F.col("ts_unix") - F.col("_prev_ts"), F.lit(0)).cast("long")
    out = joined.withColumn("seq_no", seq.cast("long")).withColumn("time_since_last_txn", gap)
    produced = [
        "seq_no",
        "n_in_card",
        f"rolling_mean_{short}",
        f"rolling_std_{short}",
        f"rolling_mean_{long_}",
        f"rolling_std_{long_}",
        "txn_velocity_6h",
        f"impulse_cat_ratio_last{drift}",
        "time_since_last_txn",
        "card_mean_spend",
        "card_std_spend",
        "eom_baseline",
        "_base_cents",
        "_base_n",
    ]
    return out.select("card_id", *carried, *produced)


def impulse_flag(category: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """1 when the category is exactly one of the impulse categories."""
    return category.isin(*cfg.impulse_categories).cast("int")


def essential_flag(category: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """1 when the category is exactly one of the essential categories."""
    return category.isin(*cfg.essential_categories).cast("int")


def calendar_columns(ts: Column, cfg: Config = DEFAULT_CONFIG) -> dict[str, Column]:
    """Calendar parts and timing flags of a zone-free timestamp (Monday = 0)."""
    hour = F.hour(ts)
    dow = F.weekday(ts)
    day = F.dayofmonth(ts)
    return {
        "hour": hour.cast("int"),
        "dayofweek": dow.cast("int"),
        "day": day.cast("int"),
        "month": F.month(ts).cast("int"),
        "is_weekend": dow.isin(5, 6).cast("int"),
        "is_night": hour.isin(*cfg.night_hours).cast("int"),
        "is_late_night": hour.isin(*cfg.late_night_hours).cast("int"),
        "is_end_of_month": (day >= cfg.end_of_month_day).cast("int"),
    }


def end_of_month_spike(cfg: Config = DEFAULT_CONFIG) -> Column:
    """1 for an amount late in the month above ``spike_num / spike_den`` times the card's baseline.

    Reads ts, amt and the baseline columns of ``card_statistics``.
    """
    is_eom = F.dayofmonth("ts") >= cfg.end_of_month_day
    # The mean of the early amounts is rounded in its last digits. Where that could
    # decide, whole cents do.
    level = F.col("eom_baseline") * F.lit(cfg.spike_num / cfg.spike_den)
    close = (F.abs(F.col("amt") - level) < 1e-6) & (F.abs(level) < 1e9)
    amt_c = F.round(F.col("amt") * 100).try_cast("decimal(18,0)")
    exact = amt_c * F.col("_base_n") * F.lit(cfg.spike_den) > F.col("_base_cents").try_cast("decimal(28,0)") * F.lit(cfg.spike_num)
    spike = is_eom & (F.col("_base_n") > 0) & F.when(close, exact).otherwise(F.col("amt") > level)
    return F.when(spike, 1).otherwise(0)


def card_features(clean: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every per-row feature of the rule and the model, for every cleaned row.

    Adds calendar parts and flags, category flags, ts_unix, the history
    features, the z-score, the rapid-repeat and end-of-month-spike flags,
    card statistics, ``gender_enc``, ``seq_no`` and ``n_in_card``.
    """
    keyed = with_time_keys(clean).withColumn("is_impulse_cat", impulse_flag(F.col("category"), cfg))
    stats = stash(card_statistics(keyed, cfg), "card-stats")
    return with_row_features(history_windows(keyed, stats, cfg), cfg)


def with_row_features(hist: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Add the features that follow from a row and its history features."""
    long_ = cfg.long_window_rows
    out = hist.withColumns(calendar_columns(F.col("ts"), cfg)).withColumns(
        {
            "is_essential_cat": essential_flag(F.col("category"), cfg),
            "amt_zscore": (F.col("amt") - F.col(f"rolling_mean_{long_}"))
            / (F.col(f"rolling_std_{long_}") + F.lit(cfg.zscore_eps)),
            "rapid_repeat": (F.col("time_since_last_txn") < cfg.rapid_repeat_seconds).cast("int"),
            "eom_spike": end_of_month_spike(cfg),
            "gender_enc": F.col("gender").eqNullSafe("M").cast("int"),
        }
    )
    return out.drop("_base_cents", "_base_n")
