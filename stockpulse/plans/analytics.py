"""Demand analytics: quantiles, heavy hitters, smoothing, forecasting and a
customer lapse-risk model.

Everything here is built from per-item or per-customer aggregates.  The
movement table is first reduced to weekly units per item (at most one row per
item and week, whatever the number of movements), so windows partitioned by
item hold a bounded number of rows even for an item with a large share of
all movements.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.divisions import division_name
from stockpulse.functions.periods import parse_as_of, shift_days, ts_lit, week_start
from stockpulse.functions.stock import QTY_SUM_TYPE
from stockpulse.plans.planning import movements_once
from stockpulse.plans.sales import revenue_invoices

Tables = Mapping[str, DataFrame]
log = logging.getLogger(__name__)


def outbound_movements(t: Tables, extra: Column | None = None) -> DataFrame:
    """Outbound movements of known item ids, copies counted once."""
    cond = (F.col("quantity") < 0) & F.col("item_id").isNotNull()
    if extra is not None:
        cond = cond & extra
    return movements_once(t, cond)


def consumption_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of outbound movement size
    per division.

    ``percentile_approx`` keeps a fixed-size quantile summary per group that
    merges across partitions, so a division with most of the movements costs
    no more memory than a small one.  Its rank error is 1 / ``accuracy``.
    Movements meet the item-to-division lookup (one row per item) in a join
    on ``item_id``: the planner broadcasts the lookup when its measured size
    allows, and otherwise adaptive execution splits the partition of an item
    that holds a large share of all movements into several tasks.
    """
    moves = (movements_once(t, F.col("quantity") < 0)
             .select("item_id", (-F.col("quantity")).alias("size")))
    item_div = (t["item"].select("item_id", "class_id")
                .join(F.broadcast(t["item_class"].select("class_id", "class_code")), "class_id")
                .select("item_id", division_name("class_code").alias("division_name")))
    rows = moves.join(item_div, "item_id")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("division_name").agg(F.count(F.lit(1)).alias("movement_count"),
                                            q.alias("_q"))
    return agg.select("division_name", "movement_count",
                      *[F.col("_q")[i].cast("decimal(18,4)").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_consumed_items(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of all outbound movements.

    Counting per item is a partially aggregated group-by, so the shares are
    exact and cheap; the total sums the same counts.
    """
    per_item = outbound_movements(t).groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_item.agg(F.sum("_n").alias("_total")).scalar()
    shares = per_item.select("item_id", (F.col("_n") / total).alias("estimated_share"))
    return shares.where(F.col("estimated_share") >= min_share)


def weekly_outbound(t: Tables) -> DataFrame:
    """Outbound units per item and Monday-started week."""
    return (outbound_movements(t)
            .groupBy("item_id", week_start("transaction_date").alias("week_start"))
            .agg(F.sum(-F.col("quantity")).cast(QTY_SUM_TYPE).alias("units")))


def level_shifts(units: np.ndarray, least_weeks: int = 13, weight: float = 3.0) -> list[tuple[int, float, float]]:
    """Where a series moves to a new level: (start, mean before, mean after) of each period but the first.

    Of all splits into periods of ``least_weeks`` or more, the one with the
    lowest sum of squared deviations from the periods' means is taken, where
    each further period costs ``weight`` x ln(n) x the variance of the series.
    """
    n = len(units)
    if n < 2 * least_weeks or (units == units[0]).all():
        return []
    centred = units - units.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    penalty = weight * np.log(n) * squares[-1] / n
    best, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(least_weeks, n + 1):
        start = np.arange(end - least_weeks + 1)
        cost = best[start] + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        came_from[end] = cost.argmin()
        best[end] = cost[came_from[end]]
    bounds = [n]
    while bounds[-1]:
        bounds.append(int(came_from[bounds[-1]]))
    bounds.reverse()
    means = [float(units[a:b].mean()) for a, b in zip(bounds, bounds[1:])]
    return list(zip(bounds[1:-1], means, means[1:]))


def demand_change_points(t: Tables) -> DataFrame:
    """Weeks in which an item's outbound units moved to a new level, with the mean before and after.

    An item's weeks run from its first outbound week to the last of the whole
    table.  Only its weekly totals reach Python, at most one per calendar week.
    """
    weekly = weekly_outbound(t)
    last = weekly.agg(F.max("week_start")).scalar()
    week = (F.datediff("week_start", "_first") / 7).cast("int")
    first = F.min("week_start").over(Window.partitionBy("item_id"))
    series = (weekly.withColumn("_first", first).groupBy("item_id", "_first")
              .agg(F.collect_list(F.struct(week.alias("week"), F.col("units").cast("double").alias("units"))).alias("w")))

    @F.pandas_udf("array<struct<week:int,before:double,after:double>>")
    def shifts(weeks: pd.Series, units: pd.Series, n: pd.Series) -> pd.Series:
        found = []
        for at, moved, length in zip(weeks, units, n):
            dense = np.zeros(length)
            dense[at] = moved
            found.append([{"week": w, "before": a, "after": b} for w, a, b in level_shifts(dense)])
        return pd.Series(found)

    length = (F.datediff(last, "_first") / 7 + 1).cast("int")
    return series.select("item_id", "_first", F.inline(shifts("w.week", "w.units", length))).select(
        "item_id", F.date_add("_first", F.col("week") * 7).alias("change_week"),
        F.col("before").alias("units_before"), F.col("after").alias("units_after"))


def smoothed_weekly_demand(t: Tables, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed weekly outbound units per item.

    Each item's weeks run from its first outbound week to the last outbound
    week of the whole table, zero-filled.  The first week's value is its
    units; each later one is alpha * units + (1 - alpha) * the value before.

    The value is carried along an item's sorted weekly totals, of which there
    is at most one per calendar week, and decays by (1 - alpha) for every week
    without movement.  Those weeks are added after it, so a history of any
    length and any alpha from 0 to 1 give the plain recurrence.
    """
    weekly = weekly_outbound(t)
    # Copies of a movement do not change the last week.
    last = (t["inventory_transaction"]
            .where((F.col("quantity") < 0) & F.col("item_id").isNotNull())
            .agg(F.max(week_start("transaction_date")).alias("_last")).scalar())
    decay = F.lit(1.0 - alpha)
    following = F.lead("week_start").over(Window.partitionBy("item_id").orderBy("week_start"))
    totals = (weekly.withColumn("_end", F.coalesce(F.date_sub(following, 7), last))
              .groupBy("item_id")
              .agg(F.sort_array(F.collect_list(F.struct("week_start", "units", "_end"))).alias("_w")))

    def carry(done: Column, week: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        gap = F.datediff(week["week_start"], before["week_start"]) / 7
        units = week["units"].cast("double")
        value = F.coalesce(F.lit(alpha) * units + before["smoothed"] * F.pow(decay, gap), units)
        return F.array_append(done, F.struct(
            week["week_start"].alias("week_start"), week["units"].alias("units"),
            week["_end"].alias("_end"), value.alias("smoothed")))

    none = F.array().cast(f"array<struct<week_start:date,units:{QTY_SUM_TYPE},_end:date,smoothed:double>>")
    runs = totals.select("item_id", F.inline(F.aggregate("_w", none, carry)))
    weeks = runs.withColumns({
        "_moved": F.col("week_start"),
        "week_start": F.explode(F.sequence("week_start", "_end", F.expr("INTERVAL 7 DAYS")))})
    empty = F.datediff("week_start", "_moved") / 7
    return weeks.select(
        "item_id", "week_start",
        F.when(empty == 0, F.col("units")).otherwise(F.lit(0).cast(QTY_SUM_TYPE)).alias("units"),
        (F.col("smoothed") * F.pow(decay, empty)).alias("smoothed"))


def demand_forecast(t: Tables, as_of, history_weeks: int = 52, horizon_weeks: int = 4,
                    block_weeks: int = 4) -> DataFrame:
    """Weekly outbound forecast per item for the weeks after ``as_of``.

    Only movements before ``as_of`` are used.  For each item with outbound
    movements in the last ``history_weeks`` complete weeks, the forecast of
    every future week is the median of its rolling ``block_weeks``-week
    totals over that history, divided by ``block_weeks``.  The median of
    block totals is robust to the lumpy, intermittent demand of spare parts
    and targets the absolute error of multi-week totals; in backtests over
    the movement history it beat the mean of the last 12 weeks.
    """
    as_of = parse_as_of(as_of)
    this_monday = dt.datetime.combine(as_of.date() - dt.timedelta(days=as_of.weekday()),
                                      dt.time())
    first_week = this_monday - dt.timedelta(weeks=history_weeks)
    # One pass over the movements of the history gives the weekly totals and
    # the items that moved within ``history_weeks`` of ``as_of``.
    since = ts_lit(shift_days(as_of, -7 * history_weeks))
    per_week = (outbound_movements(t, (F.col("transaction_date") >= ts_lit(first_week))
                                   & (F.col("transaction_date") < ts_lit(as_of)))
                .groupBy("item_id", week_start("transaction_date").alias("week_start"))
                .agg(F.sum(-F.col("quantity")).cast(QTY_SUM_TYPE).alias("units"),
                     F.max(F.col("transaction_date") >= since).alias("_recent")))
    weekly = (per_week.where(F.col("week_start") < F.lit(this_monday.date()))
              .select("item_id", "week_start", "units"))
    recent = per_week.where("_recent").select("item_id").distinct()
    weeks = F.sequence(F.lit(first_week.date()),
                       F.lit((this_monday - dt.timedelta(weeks=1)).date()),
                       F.expr("INTERVAL 7 DAYS"))
    grid = recent.select("item_id", F.explode(weeks).alias("week_start"))
    filled = (grid.join(weekly, ["item_id", "week_start"], "left")
              .withColumn("units", F.coalesce(F.col("units").cast("double"), F.lit(0.0))))
    block = Window.partitionBy("item_id").orderBy("week_start").rowsBetween(1 - block_weeks, 0)
    pos = Window.partitionBy("item_id").orderBy("week_start")
    blocks = (filled.withColumns({"_total": F.sum("units").over(block),
                                  "_pos": F.row_number().over(pos)})
              .where(F.col("_pos") >= block_weeks))
    level = blocks.groupBy("item_id").agg(F.median("_total").alias("_median"))
    next_monday = this_monday + dt.timedelta(weeks=1)
    future = F.sequence(F.lit(next_monday.date()),
                        F.lit((next_monday + dt.timedelta(weeks=horizon_weeks - 1)).date()),
                        F.expr("INTERVAL 7 DAYS"))
    return level.select(
        "item_id", F.explode(future).alias("week_start"),
        F.greatest(F.col("_median") / F.lit(float(block_weeks)), F.lit(0.0))
         .alias("forecast_units"))


# --------------------------------------------------------------------------
# Customer lapse risk


def _cutoffs(cutoffs: list[dt.datetime]) -> Column:
    return F.explode(F.array(*[ts_lit(c) for c in cutoffs]))


def customer_features_at(t: Tables, cutoffs: list[dt.datetime],
                         active_days: int = 365) -> DataFrame:
    """Recency, frequency and value features of each customer at each
    cut-off ``_at``, from one scan of the invoices.

    Each revenue invoice is tagged with the cut-offs it precedes, then one
    aggregation per (customer, cut-off) builds all snapshots at once.  Only
    invoices dated before a cut-off count for it; customers with an invoice
    in the last ``active_days`` days before it count as active.
    """
    inv = (revenue_invoices(t)
           .where(F.col("customer_id").isNotNull()
                  & (F.col("create_date") < ts_lit(max(cutoffs))))
           .select("customer_id", "create_date", "total_amount", _cutoffs(cutoffs).alias("_at"))
           .where(F.col("create_date") < F.col("_at")))
    at = F.col("_at")
    year_ago = at - F.expr("INTERVAL 365 DAYS")
    quarter_ago = at - F.expr("INTERVAL 90 DAYS")
    feats = inv.groupBy("customer_id", "_at").agg(
        F.max("create_date").alias("last_invoice"),
        F.min("create_date").alias("first_invoice"),
        F.count(F.lit(1)).alias("invoices_all"),
        F.count_if(F.col("create_date") >= year_ago).alias("invoices_365d"),
        F.count_if(F.col("create_date") >= quarter_ago).alias("invoices_90d"),
        F.coalesce(F.sum(F.when(F.col("create_date") >= year_ago, F.col("total_amount"))),
                   F.lit(0)).cast("double").alias("revenue_365d"))
    at_date = F.to_date("_at")
    tenure = F.greatest(F.datediff(at_date, F.to_date("first_invoice")), F.lit(1))
    active = F.col("last_invoice") >= at - F.expr(f"INTERVAL {int(active_days)} DAYS")
    return (feats.where(active)
            .select("customer_id", "_at",
                    F.datediff(at_date, F.to_date("last_invoice")).cast("double")
                     .alias("days_since_last"),
                    tenure.cast("double").alias("tenure_days"),
                    F.col("invoices_365d").cast("double").alias("invoices_365d"),
                    F.col("invoices_90d").cast("double").alias("invoices_90d"),
                    F.log1p(F.greatest("revenue_365d", F.lit(0.0))).alias("log_revenue_365d"),
                    (tenure / F.col("invoices_all")).cast("double").alias("mean_gap_days")))


def customer_features(t: Tables, at: dt.datetime, active_days: int = 365) -> DataFrame:
    """Features of each customer active at ``at`` (see ``customer_features_at``)."""
    return customer_features_at(t, [at], active_days).drop("_at")


FEATURES = ("days_since_last", "tenure_days", "invoices_365d", "invoices_90d",
            "log_revenue_365d", "mean_gap_days")


def lapse_labels_at(t: Tables, cutoffs: list[dt.datetime], horizon_days: int) -> DataFrame:
    """``(customer_id, _at)`` of customers with a revenue invoice in
    [cut-off, cut-off + horizon), for every cut-off, from one scan."""
    horizon = F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    return (revenue_invoices(t)
            .where(F.col("customer_id").isNotNull()
                   & (F.col("create_date") >= ts_lit(min(cutoffs)))
                   & (F.col("create_date") < ts_lit(shift_days(max(cutoffs), horizon_days))))
            .select("customer_id", "create_date", _cutoffs(cutoffs).alias("_at"))
            .where((F.col("create_date") >= F.col("_at"))
                   & (F.col("create_date") < F.col("_at") + horizon))
            .select("customer_id", "_at").distinct().withColumn("_bought", F.lit(1)))


def lapse_labels(t: Tables, at: dt.datetime, horizon_days: int) -> DataFrame:
    """Customers with a revenue invoice in [at, at + horizon), marked ``_bought``."""
    return lapse_labels_at(t, [at], horizon_days).drop("_at")


def lapse_training_set(t: Tables, as_of: dt.datetime, horizon_days: int = 60,
                       windows: int = 4, active_days: int = 365) -> DataFrame:
    """Labelled examples from past cut-offs whose outcome is already known.

    Cut-offs step back ``horizon_days`` at a time from ``as_of -
    horizon_days``, so every label window closes before ``as_of``.  All
    snapshots and labels come from one scan of the invoices each.
    """
    cutoffs = [shift_days(as_of, -horizon_days * i) for i in range(1, windows + 1)]
    feats = customer_features_at(t, cutoffs, active_days)
    labels = lapse_labels_at(t, cutoffs, horizon_days)
    return (feats.join(labels, ["customer_id", "_at"], "left")
            .withColumn("label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0))
            .drop("_bought", "_at"))


def fit_lapse_model(train: DataFrame):
    """Logistic regression on standardised features (Spark ML pipeline)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01, probabilityCol="_prob"),
    ])
    return pipe.fit(train)


def customer_lapse_model(t: Tables, as_of, horizon_days: int = 60) -> DataFrame:
    """Risk that each active customer places no revenue invoice in the next
    ``horizon_days`` days.

    A logistic regression is trained on customer snapshots taken at earlier
    cut-offs, whose outcomes are already known before ``as_of``, and applied
    to the customers active at ``as_of``.  Higher ``lapse_risk`` means a
    customer is more likely to go quiet.
    """
    from pyspark.ml.functions import vector_to_array

    as_of = parse_as_of(as_of)
    train = lapse_training_set(t, as_of, horizon_days)
    current = customer_features(t, as_of)
    if train.select("label").distinct().count() < 2:
        # Without both outcomes in the history there is nothing to learn;
        # the active customers are listed with an unknown risk.
        scored = current.withColumn("_risk", F.lit(None).cast("double"))
    else:
        scored = (fit_lapse_model(train).transform(current)
                  .withColumn("_risk", vector_to_array("_prob")[1]))
    named = scored.join(t["party"].select("customer_id", "customer_name"), "customer_id", "left")
    return named.select(
        "customer_id", "customer_name",
        F.col("_risk").alias("lapse_risk"),
        F.col("days_since_last").cast("int").alias("days_since_last_invoice"),
        F.col("invoices_365d").cast("bigint").alias("invoices_365d"),
        F.col("mean_gap_days").alias("mean_gap_days"))


def customer_lapse_model_evaluation(t: Tables, as_of, horizon_days: int = 60) -> DataFrame:
    """Lapse scores of recently active customers beside what they then did.

    The last ``horizon_days`` before ``as_of`` are held out: the model learns
    from earlier invoices only, scores the customers who bought in as many
    days before that window, and ``lapsed`` tells whether they bought in it.
    The window and the area under the ROC curve go to the log.  Without both
    outcomes in the history every score is 0.5.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    as_of = parse_as_of(as_of)
    start = shift_days(as_of, -horizon_days)
    train = lapse_training_set(t, start, horizon_days, active_days=horizon_days).persist()
    active = customer_features(t, start, active_days=horizon_days)
    if train.select("label").distinct().count() < 2:
        scored = active.withColumn("lapse_score", F.lit(0.5))
    else:
        scored = fit_lapse_model(train).transform(active).withColumn("lapse_score", vector_to_array("_prob")[1])
    train.unpersist()
    result = (scored.join(lapse_labels(t, start, horizon_days), "customer_id", "left")
              .select("customer_id", "lapse_score", F.col("_bought").isNull().alias("lapsed")))
    judged = result.select("lapse_score", F.col("lapsed").cast("double").alias("label"))
    area = BinaryClassificationEvaluator(rawPredictionCol="lapse_score", numBins=0).evaluate(judged)
    log.info("lapse scores from %s to %s: area under the ROC curve %.3f", start, as_of, area)
    return result
