"""Planning reports: consumption, work-order horizons and reorder points.

The movement and work-order extracts are the large tables.  They are reduced
before any join: movements are filtered (pushed into the scan), de-duplicated
by ``transaction_id`` and aggregated per item; work orders are collapsed to
their current version and aggregated per item.  Only these per-item results,
at most one row per item, meet the stock position.  Per-item aggregation
has a map-side partial step, so one item holding a large share of all rows
does not concentrate work in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.divisions import division_name, with_division
from stockpulse.functions.periods import parse_as_of, shift_days, ts_lit, week_start
from stockpulse.functions.predicates import (
    has_demand, is_open, is_recent_consumption, needs_reorder_review)
from stockpulse.functions.stock import QTY_SUM_TYPE, VALUE_TYPE
from stockpulse.operators.dedup import distinct_copies, latest_versions
from stockpulse.operators.ranking import global_rank, ordered, top_k
from stockpulse.plans.inventory import _stock, stock_position

Tables = Mapping[str, DataFrame]

OPEN_STATUS = 2


# --------------------------------------------------------------------------
# Movements


def movements_once(t: Tables, where: Column | None = None) -> DataFrame:
    """Stock movements with repeated deliveries counted once.

    ``where`` is applied before the de-duplication: copies are identical, so
    the filter keeps both or neither, and it reaches the Parquet scan.
    """
    tx = t["inventory_transaction"]
    if where is not None:
        tx = tx.where(where)
    return distinct_copies(tx, ["transaction_id"])


def consumption(t: Tables, as_of: dt.datetime, lookback_days: int = 90) -> DataFrame:
    """Per item: units consumed and outbound movements since the cut-off.

    Every negative movement dated at or after ``as_of - lookback_days`` (same
    time of day) is consumption, including movements dated after ``as_of``.
    """
    out = movements_once(t, is_recent_consumption(as_of, lookback_days)
                         & F.col("item_id").isNotNull())
    return (out.groupBy("item_id")
               .agg(F.sum(-F.col("quantity")).cast(QTY_SUM_TYPE).alias("units_consumed"),
                    F.count(F.lit(1)).alias("movement_count")))


def consumption_velocity(t: Tables, as_of, lookback_days: int = 90) -> DataFrame:
    """Units each item consumed in the look-back window and units per day."""
    as_of = parse_as_of(as_of)
    return consumption(t, as_of, lookback_days).withColumn(
        "daily_velocity", F.col("units_consumed").cast("double") / F.lit(float(lookback_days)))


# --------------------------------------------------------------------------
# Work orders


def current_work_orders(t: Tables) -> DataFrame:
    """The current version (latest ``modified_at``) of every work order."""
    return latest_versions(t["work_order"], "work_order_id", "modified_at")


def open_work_orders(t: Tables) -> DataFrame:
    return current_work_orders(t).where(is_open("status", OPEN_STATUS))


def horizon_bounds(as_of: dt.datetime, near_days: int, far_days: int):
    return ts_lit(shift_days(as_of, near_days)), ts_lit(shift_days(as_of, far_days))


def horizon(as_of: dt.datetime, near_days: int = 30, far_days: int = 90) -> Column:
    """Due-date horizon of an order: due_30d (overdue included), due_31_90d,
    beyond_90d, or no_due_date."""
    near, far = horizon_bounds(as_of, near_days, far_days)
    due = F.col("due_date")
    return (F.when(due.isNull(), "no_due_date")
             .when(due <= near, "due_30d")
             .when(due <= far, "due_31_90d")
             .otherwise("beyond_90d"))


def work_order_horizons(t: Tables, as_of, near_days: int = 30, far_days: int = 90) -> DataFrame:
    """Per item, open current work orders counted by due-date horizon."""
    as_of = parse_as_of(as_of)
    near, far = horizon_bounds(as_of, near_days, far_days)
    due = F.col("due_date")
    in_near = due <= near
    return (open_work_orders(t).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.coalesce(F.sum(F.when(in_near, F.col("quantity_required"))), F.lit(0))
         .cast(QTY_SUM_TYPE).alias("near_term_quantity"),
        F.count_if(F.coalesce(in_near, F.lit(False))).alias("due_30d"),
        F.count_if(F.coalesce((due > near) & (due <= far), F.lit(False))).alias("due_31_90d"),
        F.count_if(F.coalesce(due > far, F.lit(False))).alias("due_beyond_90d"),
        F.min("due_date").alias("earliest_due"),
        F.max("due_date").alias("latest_due")))


DEMAND_CLARITY_COLUMNS = (
    "item_id", "part_number", "description", "class_code", "class_name", "quantity_on_hand",
    "quantity_demand", "quantity_work_in_process", "quantity_ordered", "quantity_on_dock",
    "average_cost", "inventory_value", "true_qoh", "near_term_adjusted_qoh", "wos_due_in_30d",
    "wos_due_31_to_90d", "wos_beyond_90d", "earliest_wo_due", "latest_wo_due",
    "last_transaction_date", "lead_time", "reorder_point", "division_name", "division_label",
)


def demand_clarity(t: Tables, as_of, near_days: int = 30, far_days: int = 90,
                   stock: DataFrame | None = None) -> DataFrame:
    """Items with recorded demand: stock net of near-term work orders and
    open orders by due horizon, by stock value.  No row limit."""
    h = work_order_horizons(t, as_of, near_days, far_days)
    rows = (_stock(t, stock).where(has_demand())
            .join(h, "item_id", "left")
            .withColumns({
                "true_qoh": F.col("quantity_on_hand"),
                "near_term_adjusted_qoh": (F.col("quantity_on_hand")
                                           - F.coalesce("near_term_quantity", F.lit(0)))
                                          .cast(QTY_SUM_TYPE),
                "wos_due_in_30d": F.coalesce("due_30d", F.lit(0).cast("bigint")),
                "wos_due_31_to_90d": F.coalesce("due_31_90d", F.lit(0).cast("bigint")),
                "wos_beyond_90d": F.coalesce("due_beyond_90d", F.lit(0).cast("bigint")),
                "earliest_wo_due": F.col("earliest_due"),
                "latest_wo_due": F.col("latest_due"),
            }))
    return ordered(with_division(rows), ["inventory_value"], ["item_id"]).select(
        *DEMAND_CLARITY_COLUMNS)


def near_term_shortfalls(t: Tables, as_of, near_days: int = 30) -> DataFrame:
    """Items whose stock net of work orders due soon is below the reorder point."""
    h = work_order_horizons(t, as_of, near_days).select("item_id", "near_term_quantity")
    rows = (stock_position(t)
            .where((F.col("reorder_point") > 0) & F.col("quantity_on_hand").isNotNull())
            .join(h, "item_id", "left")
            .withColumn("near_term_quantity",
                        F.coalesce("near_term_quantity", F.lit(0)).cast(QTY_SUM_TYPE))
            .withColumn("near_term_adjusted_qoh",
                        (F.col("quantity_on_hand") - F.col("near_term_quantity"))
                        .cast(QTY_SUM_TYPE))
            .where(F.col("near_term_adjusted_qoh") < F.col("reorder_point")))
    return rows.select(
        "item_id", "quantity_on_hand", "near_term_quantity", "near_term_adjusted_qoh",
        "reorder_point",
        (F.col("reorder_point") - F.col("near_term_adjusted_qoh")).cast(QTY_SUM_TYPE)
        .alias("shortfall"),
        division_name("class_code").alias("division_name"))


def work_order_backlog_by_division(t: Tables, as_of, near_days: int = 30,
                                   far_days: int = 90) -> DataFrame:
    """Open work orders and required quantity per division and horizon.

    Orders are first reduced to one row per (item, horizon); only that
    reduced set meets the item and class tables.
    """
    as_of = parse_as_of(as_of)
    per_item = (open_work_orders(t)
                .withColumn("horizon", horizon(as_of, near_days, far_days))
                .groupBy("item_id", "horizon")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.sum("quantity_required").alias("quantity")))
    item_div = (t["item"].select("item_id", "class_id")
                .join(F.broadcast(t["item_class"].select("class_id", "class_code")), "class_id")
                .select("item_id", division_name("class_code").alias("division_name")))
    return (per_item.join(item_div, "item_id")
            .groupBy("division_name", "horizon")
            .agg(F.sum("order_count").cast("bigint").alias("order_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast(QTY_SUM_TYPE).alias("quantity")))


def work_order_due_calendar(t: Tables) -> DataFrame:
    """Open work-order quantity due per item and Monday-started week."""
    return (open_work_orders(t).where(F.col("due_date").isNotNull())
            .groupBy("item_id", week_start("due_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("quantity_required"), F.lit(0)).cast(QTY_SUM_TYPE)
                  .alias("open_quantity")))


def demand_reconciliation(t: Tables) -> DataFrame:
    """Recorded demand against the quantity of open work orders per item."""
    wo = (open_work_orders(t).groupBy("item_id")
          .agg(F.count(F.lit(1)).alias("open_wo_count"),
               F.coalesce(F.sum("quantity_required"), F.lit(0)).alias("open_wo_quantity")))
    rows = (stock_position(t).select("item_id", "quantity_demand")
            .join(wo, "item_id", "left")
            .withColumns({
                "open_wo_count": F.coalesce("open_wo_count", F.lit(0).cast("bigint")),
                "open_wo_quantity": F.coalesce("open_wo_quantity", F.lit(0)).cast(QTY_SUM_TYPE),
            })
            .where(F.coalesce(F.col("quantity_demand") > 0, F.lit(False))
                   | (F.col("open_wo_count") > 0)))
    diff = (F.col("quantity_demand") - F.col("open_wo_quantity")).cast(QTY_SUM_TYPE)
    status = (F.when(F.col("open_wo_count") == 0, "no_orders")
               .when(F.coalesce(F.col("quantity_demand") <= 0, F.lit(True)), "no_demand")
               .when(diff == 0, "match")
               .when(diff > 0, "demand_higher")
               .otherwise("demand_lower"))
    return rows.select("item_id", "quantity_demand", "open_wo_quantity", "open_wo_count",
                       diff.alias("difference"), status.alias("status"))


# --------------------------------------------------------------------------
# Reorder points


def _dec(x) -> Column:
    return F.lit(Decimal(str(x)))


def _units_for_value() -> Column:
    """Units as decimal(19,4): times a decimal(18,4) cost the product is an
    exact decimal(38,8); a wider operand would make Spark drop scale."""
    return F.col("units_consumed").cast("decimal(19,4)")


def _units_needed(units: Column, lead_time: Column, factor) -> Column:
    """units x lead time x factor as an exact decimal; over the look-back days it is a quantity."""
    base = (units.cast("decimal(24,4)") * lead_time.cast("decimal(10,0)")).cast("decimal(30,4)")
    return (base * _dec(factor)).cast("decimal(30,6)")


def recommended_reorder_point(units: str, lead_time: str, lookback_days: int = 90,
                              safety_factor: float = 0.5) -> Column:
    """Reorder point from the units consumed in the look-back window; halves round away from zero."""
    needed = _units_needed(F.col(units), F.col(lead_time), 1 + Decimal(str(safety_factor)))
    return F.round(needed / F.lit(lookback_days).cast("decimal(5,0)"), 0).cast("bigint")


def with_reorder_point(stock: DataFrame, used: DataFrame, lookback_days: int = 90,
                       default_lead_time: int = 14, safety_factor: float = 0.5,
                       tolerance: float = 0.2) -> DataFrame:
    """Recommended reorder point, safety stock, gap and status per item.

    target = units x lead time x (1 + safety_factor) / lookback_days.  The
    numerator is kept as an exact decimal and every comparison is made on
    it, so exact halves round away from zero and items on the tolerance
    band are classed exactly; division happens only for output.
    """
    units = F.coalesce(F.col("units_consumed"), F.lit(0)).cast("decimal(24,4)")
    lt = F.coalesce(F.col("lead_time"), F.lit(default_lead_time))
    current = F.coalesce(F.col("reorder_point"), F.lit(0)).cast("decimal(18,4)")
    lb = F.lit(lookback_days).cast("decimal(5,0)")
    numer = _units_needed(units, lt, 1 + Decimal(str(safety_factor)))
    safety = _units_needed(units, lt, safety_factor)
    scaled_current = (current * lb).cast("decimal(30,6)")
    gap = (numer - scaled_current).cast("decimal(30,6)")
    status = (F.when((current == 0) & (units > 0), "NOT_SET")
               .when(numer > scaled_current * _dec(1 + Decimal(str(tolerance))), "TOO_LOW")
               .when(numer < scaled_current * _dec(1 - Decimal(str(tolerance))), "TOO_HIGH")
               .otherwise("OK"))
    return (stock.join(used.select("item_id", "units_consumed"), "item_id", "left")
            .withColumns({
                "current_rop": F.col("reorder_point"),
                "lead_time_days": lt.cast("int"),
                "units_consumed_90d": units.cast(QTY_SUM_TYPE),
                "daily_velocity": units.cast("double") / F.lit(float(lookback_days)),
                "recommended_rop": F.round(numer / lb, 0).cast("bigint"),
                "recommended_safety_stock": F.round(safety / lb, 0).cast("bigint"),
                "rop_gap": F.round(gap / lb, 0).cast("bigint"),
                "rop_status": status,
                "_abs_gap_scaled": F.abs(gap),
            }))


REORDER_POINT_COLUMNS = (
    "item_id", "current_rop", "lead_time_days", "units_consumed_90d", "daily_velocity",
    "recommended_rop", "recommended_safety_stock", "rop_gap", "rop_status",
)


def _reorder_points(t: Tables, as_of, lookback_days, default_lead_time, safety_factor,
                    tolerance, stock: DataFrame | None = None) -> DataFrame:
    as_of = parse_as_of(as_of)
    used = consumption(t, as_of, lookback_days)
    return with_reorder_point(_stock(t, stock), used, lookback_days, default_lead_time,
                              safety_factor, tolerance)


def reorder_points_all(t: Tables, as_of, lookback_days: int = 90, default_lead_time: int = 14,
                       safety_factor: float = 0.5, tolerance: float = 0.2) -> DataFrame:
    """Reorder-point recommendation and status for every stock-position item."""
    return _reorder_points(t, as_of, lookback_days, default_lead_time, safety_factor,
                           tolerance).select(*REORDER_POINT_COLUMNS)


REORDER_RECOMMENDATION_COLUMNS = (
    "item_id", "part_number", "description", "class_code", "class_name", "quantity_on_hand",
    "average_cost", "current_rop", "minimum_quantity_order", "maximum_quantity_on_hand",
    "lead_time_days", "daily_velocity", "units_consumed_90d", "recommended_rop",
    "recommended_safety_stock", "rop_gap", "rop_status", "last_transaction_date",
    "estimated_annual_usage", "division_name", "division_label",
)


def reorder_recommendations(t: Tables, as_of, lookback_days: int = 90,
                            default_lead_time: int = 14, safety_factor: float = 0.5,
                            tolerance: float = 0.2, limit: int | None = 200,
                            stock: DataFrame | None = None) -> DataFrame:
    """Items whose reorder point disagrees with consumption, largest
    unrounded gap first."""
    rows = _reorder_points(t, as_of, lookback_days, default_lead_time, safety_factor,
                           tolerance, stock).where(needs_reorder_review())
    ranked = top_k(rows, ["_abs_gap_scaled"], ["item_id"], limit)
    return with_division(ranked).select(*REORDER_RECOMMENDATION_COLUMNS)


def reorder_status_by_class(t: Tables, as_of, lookback_days: int = 90) -> DataFrame:
    """Item counts and total absolute gap per class code and reorder status."""
    rows = _reorder_points(t, as_of, lookback_days, 14, 0.5, 0.2)
    return (rows.groupBy("class_code", "rop_status")
                .agg(F.count(F.lit(1)).alias("item_count"),
                     F.sum(F.abs("rop_gap")).cast("bigint").alias("total_abs_gap")))


def days_of_cover(t: Tables, as_of, lookback_days: int = 90,
                  default_lead_time: int = 14) -> DataFrame:
    """Days current stock lasts at the recent consumption rate."""
    as_of = parse_as_of(as_of)
    used = consumption(t, as_of, lookback_days).where(F.col("units_consumed") > 0)
    rows = stock_position(t).join(used, "item_id")
    cover = (F.col("quantity_on_hand").cast("double") * F.lit(float(lookback_days))
             / F.col("units_consumed").cast("double"))
    lt = F.coalesce(F.col("lead_time"), F.lit(default_lead_time)).cast("int")
    return rows.select(
        "item_id", "quantity_on_hand",
        F.col("units_consumed").alias("units_consumed_90d"),
        cover.alias("days_of_cover"), lt.alias("lead_time_days"),
        (cover < lt).alias("runs_out_before_lead_time"))


# --------------------------------------------------------------------------
# Stock history and checks


def abc_classification(t: Tables, as_of, lookback_days: int = 365,
                       a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Class items A, B or C by their share of cumulative usage value."""
    as_of = parse_as_of(as_of)
    used = consumption(t, as_of, lookback_days).select("item_id", "units_consumed")
    cost = F.col("average_cost")
    usage = F.when(cost.isNull() | (cost == 0) | F.col("units_consumed").isNull(),
                   F.lit(0)).otherwise(_units_for_value() * cost).cast(VALUE_TYPE)
    items = (stock_position(t).select("item_id", "average_cost")
             .join(used, "item_id", "left")
             .select("item_id", usage.alias("usage_value")))
    with_total = global_rank(items, [F.col("usage_value").desc(), F.col("item_id").asc()],
                             "usage_value", "rank", "_cum", "_total")
    share_before = F.col("_cum") - F.col("usage_value")
    abc = (F.when(F.col("usage_value") == 0, "C")
            .when(share_before < F.col("_total") * _dec(a_share), "A")
            .when(share_before < F.col("_total") * _dec(b_share), "B")
            .otherwise("C"))
    return with_total.select(
        "item_id", "usage_value", "rank",
        F.when(F.col("_total") != 0,
               F.col("_cum").cast("double") / F.col("_total").cast("double"))
         .alias("cumulative_share"),
        abc.alias("abc_class"))


def stock_level_as_of(t: Tables, as_of) -> DataFrame:
    """On hand at a past time: current stock less the movements after it."""
    as_of = parse_as_of(as_of)
    later = (movements_once(t, (F.col("transaction_date") > ts_lit(as_of))
                            & F.col("item_id").isNotNull())
             .groupBy("item_id").agg(F.sum("quantity").alias("later_net")))
    items = (t["item"].select("item_id", "inventory_id")
             .join(t["item_inventory"].select("inventory_id", "quantity_on_hand")
                   .where(F.col("quantity_on_hand").isNotNull()), "inventory_id"))
    rows = items.join(later, "item_id", "left").withColumn(
        "later_net", F.coalesce("later_net", F.lit(0)).cast(QTY_SUM_TYPE))
    return rows.select("item_id", "quantity_on_hand", "later_net",
                       (F.col("quantity_on_hand") - F.col("later_net")).cast(QTY_SUM_TYPE)
                       .alias("on_hand_as_of"))


def inventory_turnover(t: Tables, as_of, lookback_days: int = 365) -> DataFrame:
    """Per division, value consumed over the look-back against stock value."""
    as_of = parse_as_of(as_of)
    used = consumption(t, as_of, lookback_days).select("item_id", "units_consumed")
    cost = F.col("average_cost")
    qoh = F.col("quantity_on_hand")
    known = cost.isNotNull() & (cost != 0)
    rows = (stock_position(t).join(used, "item_id", "left")
            .withColumn("division_name", division_name("class_code"))
            .groupBy("division_name")
            .agg(F.coalesce(F.sum(F.when(known, _units_for_value() * cost)), F.lit(0))
                  .cast(VALUE_TYPE).alias("consumed_value"),
                 F.coalesce(F.sum(F.when(known & qoh.isNotNull(), qoh * cost)), F.lit(0))
                  .cast(VALUE_TYPE).alias("inventory_value")))
    return rows.withColumn(
        "turnover",
        F.when(F.col("inventory_value") > 0,
               F.col("consumed_value").cast("double") / F.col("inventory_value").cast("double")))


def last_movement_check(t: Tables) -> DataFrame:
    """Recorded last-transaction date against the latest movement found."""
    seen = (movements_once(t, F.col("item_id").isNotNull())
            .groupBy("item_id").agg(F.max("transaction_date").alias("observed_last"),
                                    F.count(F.lit(1)).alias("movement_count")))
    items = (t["item"].select("item_id", "inventory_id")
             .join(t["item_inventory"].select(
                 "inventory_id", F.col("last_transaction_date").alias("recorded_last")),
                 "inventory_id"))
    rows = items.join(seen, "item_id", "left")
    rec, obs = F.col("recorded_last"), F.col("observed_last")
    status = (F.when(obs.isNull(), "no_movements")
               .when(rec.isNull(), "never_recorded")
               .when(rec == obs, "match")
               .when(rec > obs, "recorded_later")
               .otherwise("recorded_earlier"))
    return rows.select("item_id", "recorded_last", "observed_last",
                       F.coalesce("movement_count", F.lit(0).cast("bigint"))
                        .alias("movement_count"),
                       status.alias("status"))


def late_transactions(t: Tables, max_delay_hours: float = 72.0) -> DataFrame:
    """Movements recorded more than ``max_delay_hours`` late, or ahead of time."""
    delay = (F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("entered_at"))
             .cast("double") / F.lit(3_600_000_000.0))
    flagged = movements_once(t, (delay > max_delay_hours) | (delay < 0))
    return flagged.select(
        "transaction_id", "item_id", "transaction_date", "entered_at",
        delay.alias("delay_hours"),
        F.when(delay < 0, "ahead").otherwise("late").alias("kind"))


def stock_value_history(t: Tables, as_of) -> DataFrame:
    """Month-end stock units and value per division, rebuilt from current
    stock and the movements since.

    For every month from the first month with a movement up to the month
    before ``as_of``, each stock-position item's on hand at the end of the
    month is its current on hand less the net of its movements dated from
    the start of the next month on (movements counted once).  Stock is valued
    at the item's current average cost; a zero or NULL cost adds no value.
    Movements are first summed per item and month, so the window over each
    item's months holds one row per month, however many movements it has.
    """
    as_of = parse_as_of(as_of)
    this_month = F.lit(dt.date(as_of.year, as_of.month, 1))
    stock = (stock_position(t).where(F.col("quantity_on_hand").isNotNull())
             .select("item_id", "class_code", "quantity_on_hand", "average_cost"))
    # All that moved since the start of the as-of month counts as one month.
    known = F.col("item_id").isNotNull() & F.col("transaction_date").isNotNull()
    month = F.least(F.trunc(F.to_date("transaction_date"), "month"), this_month)
    monthly = (movements_once(t, known).groupBy("item_id", month.alias("month"))
               .agg(F.sum("quantity").alias("net")))
    # Copies do not change the first month, so it needs no de-duplication.
    first = t["inventory_transaction"].where(known).agg(F.min(month)).scalar()
    months = F.sequence(first, this_month, F.expr("INTERVAL 1 MONTH"))
    rows = (stock.select("*", F.explode(months).alias("month"))
            .join(monthly, ["item_id", "month"], "left"))
    later = Window.partitionBy("item_id").orderBy(F.col("month").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    on_hand = (F.col("quantity_on_hand")
               - F.coalesce(F.sum(F.coalesce("net", F.lit(0))).over(later), F.lit(0))
               ).cast("decimal(19,4)")
    cost = F.col("average_cost")
    valued = rows.select(
        F.last_day("month").alias("month_end"),
        division_name("class_code").alias("division_name"),
        on_hand.alias("on_hand"), cost).where(F.col("month_end") < this_month)
    return valued.groupBy("month_end", "division_name").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("on_hand").cast(QTY_SUM_TYPE).alias("on_hand_units"),
        F.coalesce(F.sum(F.when(cost.isNotNull() & (cost != 0), F.col("on_hand") * cost)),
                   F.lit(0)).cast(VALUE_TYPE).alias("stock_value"))
