"""Stock-health reports over the current stock position.

Every report here starts from ``stock_position``: active items (inventoriable,
not on hold) of reportable classes, joined to their inventory row and class.
The class table is a fixed dimension of a few dozen rows, so it is broadcast;
the item-to-inventory join is left to the planner, which broadcasts only
when the measured size of one side is under the broadcast threshold and
otherwise shuffles both sides on ``inventory_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.divisions import (
    division_label, division_label_of, division_name, in_division_order, is_reportable_class,
    with_division)
from stockpulse.functions.periods import days_since, parse_as_of
from stockpulse.functions.stock import (
    QTY_SUM_TYPE, VALUE_TYPE, excess_qty, excess_value, inventory_value, is_active_item,
    is_overstock, is_slow_mover, is_stockout)
from stockpulse.operators.ranking import top_k

Tables = Mapping[str, DataFrame]

STOCK_POSITION_COLUMNS = (
    "item_id", "part_number", "description", "class_code", "class_name",
    "quantity_on_hand", "quantity_demand", "quantity_work_in_process", "quantity_ordered",
    "quantity_on_dock", "average_cost", "standard_cost", "last_transaction_date",
    "last_sell_date", "last_sell_price", "reorder_point", "maximum_quantity_on_hand",
    "minimum_quantity_order", "lead_time", "estimated_annual_usage", "inventory_value",
)


def reportable_classes(t: Tables) -> DataFrame:
    return t["item_class"].where(is_reportable_class("class_code"))


def stock_position(t: Tables) -> DataFrame:
    """Active items of reportable classes with their stock and class.

    One row per item that matches both an inventory row and a class; a NULL
    flag or key drops the item.  ``inventory_value`` is on hand times average
    cost, NULL when the cost is zero or unknown.
    """
    items = t["item"].where(is_active_item()).drop("inventoriable", "on_hold")
    classes = F.broadcast(reportable_classes(t))
    joined = (items.join(t["item_inventory"], "inventory_id")
                   .join(classes, "class_id"))
    return joined.withColumn("inventory_value", inventory_value()).select(*STOCK_POSITION_COLUMNS)


def _stock(t: Tables, stock: DataFrame | None) -> DataFrame:
    """The given stock position, or a new one built from the tables."""
    return stock if stock is not None else stock_position(t)


def with_health_flags(stock: DataFrame, as_of: dt.datetime, idle_days: int = 90) -> DataFrame:
    return stock.withColumns({
        "is_stockout": is_stockout(),
        "is_overstock": is_overstock(),
        "is_slow_mover": is_slow_mover(as_of, idle_days),
        "days_since_last_transaction": days_since("last_transaction_date", as_of),
    })


def class_divisions(t: Tables) -> DataFrame:
    """Every product class with its reportable flag, division and label."""
    return t["item_class"].select(
        "class_id", "class_code", "class_name",
        is_reportable_class("class_code").alias("reportable"),
        division_name("class_code").alias("division_name"),
        division_label("class_code", "class_name").alias("division_label"))


def item_health_flags(t: Tables, as_of, idle_days: int = 90) -> DataFrame:
    """Per stock-position item: stockout, overstock and slow-mover flags."""
    as_of = parse_as_of(as_of)
    return with_health_flags(stock_position(t), as_of, idle_days).select(
        "item_id", "class_code", "is_stockout", "is_overstock", "is_slow_mover",
        "days_since_last_transaction", "inventory_value")


def _health_measures():
    return [
        F.count(F.lit(1)).alias("total_parts"),
        F.sum("inventory_value").cast(VALUE_TYPE).alias("total_inventory_value"),
        F.count_if("is_stockout").alias("stockout_count"),
        F.count_if("is_overstock").alias("overstock_count"),
        F.count_if("is_slow_mover").alias("slow_mover_count"),
    ]


def class_summary(t: Tables, as_of, idle_days: int = 90) -> DataFrame:
    """Parts, stock value and problem counts per (class code, class name).

    The value is NULL when every item of the class has an unknown value.
    """
    as_of = parse_as_of(as_of)
    flags = with_health_flags(stock_position(t), as_of, idle_days)
    return (flags.groupBy("class_code", "class_name").agg(*_health_measures())
                 .orderBy("class_code", "class_name"))


def inventory_summary(t: Tables, as_of, idle_days: int = 90,
                      stock: DataFrame | None = None) -> DataFrame:
    """Stock health per division in the fixed division order.

    Equivalent to summing ``class_summary`` rows per division with NULL
    values counted as 0, but aggregated straight from the items in one pass.
    """
    as_of = parse_as_of(as_of)
    flags = with_health_flags(_stock(t, stock), as_of, idle_days)
    rolled = (flags.withColumn("division_name", division_name("class_code"))
                   .groupBy("division_name").agg(*_health_measures()))
    return (rolled.select(
                "division_name",
                division_label_of().alias("division_label"),
                "total_parts",
                F.coalesce("total_inventory_value", F.lit(0).cast(VALUE_TYPE))
                 .cast(VALUE_TYPE).alias("total_inventory_value"),
                "stockout_count", "overstock_count", "slow_mover_count")
            .transform(in_division_order))


STOCKOUT_COLUMNS = (
    "item_id", "part_number", "description", "class_code", "class_name", "quantity_on_hand",
    "quantity_demand", "true_available", "reorder_point", "quantity_ordered", "quantity_on_dock",
    "last_transaction_date", "average_cost", "last_sell_date", "last_sell_price", "lead_time",
    "division_name", "division_label",
)


def stockouts(t: Tables, limit: int | None = 300, stock: DataFrame | None = None) -> DataFrame:
    """Replenished parts with nothing on hand, largest reorder point first."""
    rows = (_stock(t, stock).where(is_stockout())
            .withColumn("true_available", F.col("quantity_on_hand")))
    ranked = top_k(rows, ["reorder_point"], ["item_id"], limit)
    return with_division(ranked).select(*STOCKOUT_COLUMNS)


OVERSTOCK_COLUMNS = (
    "item_id", "part_number", "description", "class_code", "class_name", "quantity_on_hand",
    "quantity_demand", "maximum_quantity_on_hand", "reorder_point", "average_cost", "excess_qty",
    "excess_value", "last_transaction_date", "lead_time", "division_name", "division_label",
)


def overstock(t: Tables, limit: int | None = 300, stock: DataFrame | None = None) -> DataFrame:
    """Parts above their maximum, by value of the excess (NULL values last)."""
    rows = _stock(t, stock).where(is_overstock()).withColumns({
        "excess_qty": excess_qty(), "excess_value": excess_value()})
    ranked = top_k(rows, ["excess_value"], ["item_id"], limit)
    return with_division(ranked).select(*OVERSTOCK_COLUMNS)


SLOW_MOVER_COLUMNS = (
    "item_id", "part_number", "description", "class_code", "class_name", "quantity_on_hand",
    "average_cost", "standard_cost", "inventory_value", "last_transaction_date",
    "days_since_last_transaction", "estimated_annual_usage", "last_sell_date", "lead_time",
    "division_name", "division_label",
)


def slow_movers(t: Tables, as_of, idle_days: int = 90, limit: int | None = 300,
                stock: DataFrame | None = None) -> DataFrame:
    """Stock idle for ``idle_days`` or never moved, by stock value."""
    as_of = parse_as_of(as_of)
    rows = (_stock(t, stock).where(is_slow_mover(as_of, idle_days))
            .withColumn("days_since_last_transaction",
                        days_since("last_transaction_date", as_of)))
    ranked = top_k(rows, ["inventory_value"], ["item_id"], limit)
    return with_division(ranked).select(*SLOW_MOVER_COLUMNS)


def age_band(days: str = "days_since_last_transaction"):
    d = F.col(days)
    return (F.when(d.isNull(), "never")
             .when(d <= 180, "90-180")
             .when(d <= 365, "181-365")
             .when(d <= 730, "366-730")
             .otherwise("731+"))


def slow_mover_aging(t: Tables, as_of, idle_days: int = 90) -> DataFrame:
    """Slow movers per division and idle-age band, with counts and value."""
    as_of = parse_as_of(as_of)
    flags = with_health_flags(stock_position(t), as_of, idle_days).where("is_slow_mover")
    return (flags.select(division_name("class_code").alias("division_name"),
                         age_band().alias("age_band"), "inventory_value")
            .groupBy("division_name", "age_band")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.coalesce(F.sum("inventory_value"), F.lit(0)).cast(VALUE_TYPE)
                  .alias("inventory_value")))


def inventory_valuation(t: Tables) -> DataFrame:
    """Stock value per division at average and standard cost."""
    sp = stock_position(t)
    qoh = F.col("quantity_on_hand")

    def valued(cost: str):
        c = F.col(cost)
        return F.when(c.isNotNull() & (c != 0) & qoh.isNotNull(), qoh * c)

    zero = F.lit(0).cast(VALUE_TYPE)
    return (sp.withColumn("division_name", division_name("class_code"))
              .groupBy("division_name")
              .agg(F.count(F.lit(1)).alias("item_count"),
                   F.coalesce(F.sum(valued("average_cost")), zero).cast(VALUE_TYPE)
                    .alias("value_at_average_cost"),
                   F.coalesce(F.sum(valued("standard_cost")), zero).cast(VALUE_TYPE)
                    .alias("value_at_standard_cost"),
                   F.count_if(F.coalesce(F.col("average_cost") == 0, F.lit(True)))
                    .alias("unknown_cost_count"),
                   F.count_if(F.coalesce(qoh < 0, F.lit(False))).alias("negative_stock_count")))


def overstock_by_division(t: Tables) -> DataFrame:
    """Uncapped overstock count, excess quantity and excess value per division."""
    rows = stock_position(t).where(is_overstock()).withColumns({
        "excess_qty": excess_qty(), "excess_value": excess_value(),
        "division_name": division_name("class_code")})
    return (rows.groupBy("division_name")
                .agg(F.count(F.lit(1)).alias("item_count"),
                     F.sum("excess_qty").cast(QTY_SUM_TYPE).alias("excess_qty"),
                     F.coalesce(F.sum("excess_value"), F.lit(0)).cast(VALUE_TYPE)
                      .alias("excess_value"),
                     F.count_if(F.col("average_cost").isNull()).alias("unknown_cost_count")))
