"""Supply reports: what to buy, which orders lack material, how old the stock
is, and how long suppliers really take."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.periods import days_since, parse_as_of, ts_lit
from stockpulse.functions.stock import QTY_SUM_TYPE, VALUE_TYPE
from stockpulse.operators.dedup import distinct_copies
from stockpulse.operators.ranking import global_rank
from stockpulse.plans.inventory import stock_position
from stockpulse.plans.planning import consumption, movements_once, open_work_orders, with_reorder_point

Tables = Mapping[str, DataFrame]


def _value(quantity: str):
    """Quantity times average cost; a cost of 0 or NULL is unknown.  19 + 18
    digits leave room for all eight decimals of the product."""
    return (F.col(quantity).cast("decimal(19,4)")
            * F.nullif(F.col("average_cost"), F.lit(0))).cast(VALUE_TYPE)


def purchase_proposals(t: Tables, as_of) -> DataFrame:
    """Items whose stock and incoming goods are below the recommended reorder
    point, with the quantity to order and its value.

    An order fills the item up to its maximum stock, or to the reorder point
    when that is higher, and is never below the item's minimum order.
    """
    rows = with_reorder_point(stock_position(t), consumption(t, parse_as_of(as_of)))
    incoming = F.coalesce("quantity_ordered", F.lit(0)) + F.coalesce("quantity_on_dock", F.lit(0))
    point = F.col("recommended_rop").cast(QTY_SUM_TYPE)
    most = F.col("maximum_quantity_on_hand").cast(QTY_SUM_TYPE)
    missing = (F.col("target_level") - F.col("available_quantity")).cast(QTY_SUM_TYPE)
    return (rows.withColumn("available_quantity", (F.col("quantity_on_hand") + incoming).cast(QTY_SUM_TYPE))
            .where(F.col("available_quantity") < point)
            .withColumn("target_level", F.greatest(most, point))
            .withColumn("order_quantity",
                        F.greatest(missing, F.col("minimum_quantity_order").cast(QTY_SUM_TYPE)))
            .select("item_id", "available_quantity", "recommended_rop", "target_level", "order_quantity",
                    _value("order_quantity").alias("order_value")))


def work_order_allocation(t: Tables) -> DataFrame:
    """Every open work order with the share of its item's stock that is left
    for it when earlier due dates are served first.

    The quantity ahead of an order is a running total over all orders less
    the total at which its item begins, so an item with very many orders is
    spread over many tasks.
    """
    required = F.greatest(F.coalesce("quantity_required", F.lit(0)), F.lit(0))
    orders = (open_work_orders(t).select("work_order_id", "item_id", "due_date", "quantity_required")
              .withColumn("_required", required.cast(QTY_SUM_TYPE)))
    queue = global_rank(orders, [F.col("item_id").asc_nulls_last(), F.col("due_date").asc_nulls_last(),
                                 F.col("work_order_id").asc()], "_required", running_col="_running")
    ahead = (F.col("_running") - F.col("_required")).cast(QTY_SUM_TYPE)
    begins = queue.groupBy("item_id").agg(F.min(ahead).alias("_begins"))
    on_hand = (t["item"].select("item_id", "inventory_id")
               .join(t["item_inventory"].select("inventory_id", "quantity_on_hand"), "inventory_id")
               .join(begins, "item_id").select("item_id", "_begins", "quantity_on_hand"))
    left = F.col("quantity_on_hand") - (ahead - F.col("_begins"))
    share = F.greatest(F.least(F.coalesce(left, F.lit(0)), F.col("_required")), F.lit(0))
    status = (F.when(F.col("short_quantity") == 0, "covered")
               .when(F.col("allocated_quantity") > 0, "partial").otherwise("short"))
    return (queue.join(on_hand, "item_id", "left")
            .withColumn("allocated_quantity", share.cast(QTY_SUM_TYPE))
            .withColumn("short_quantity",
                        (F.col("_required") - F.col("allocated_quantity")).cast(QTY_SUM_TYPE))
            .select("work_order_id", "item_id", "due_date",
                    F.col("_required").cast("decimal(18,4)").alias("quantity_required"),
                    "allocated_quantity", "short_quantity", status.alias("supply_status")))


def stock_age_layers(t: Tables, as_of) -> DataFrame:
    """Stock on hand by the day it came in, when the oldest leaves first.

    Receipts are summed per item and day before anything else, so an item has
    at most one row per calendar day in the window.  Stock that no receipt
    explains stands in a layer without a day.
    """
    as_of = parse_as_of(as_of)
    came_in = (F.col("quantity") > 0) & (F.col("transaction_date") <= ts_lit(as_of))
    days = (movements_once(t, came_in & F.col("item_id").isNotNull())
            .groupBy("item_id", F.to_date("transaction_date").alias("received_day"))
            .agg(F.sum("quantity").cast(QTY_SUM_TYPE).alias("_received")))
    stock = (stock_position(t).where(F.col("quantity_on_hand") > 0)
             .select("item_id", "quantity_on_hand", "average_cost"))
    undated = stock.select("item_id", F.lit(None).cast("date").alias("received_day"),
                           F.lit(None).cast(QTY_SUM_TYPE).alias("_received"))
    later = F.sum("_received").over(Window.partitionBy("item_id").orderBy(F.desc_nulls_last("received_day"))
                                    .rowsBetween(Window.unboundedPreceding, -1))
    # least() skips the NULL of the undated layer, which so takes all that is left.
    remaining = F.least("_received", F.col("quantity_on_hand") - F.coalesce(later, F.lit(0)))
    return (days.unionByName(undated).join(stock, "item_id")
            .withColumn("remaining_quantity", remaining.cast(QTY_SUM_TYPE))
            .where(F.col("remaining_quantity") > 0)
            .select("item_id", "received_day", "remaining_quantity",
                    days_since("received_day", as_of).alias("age_days"),
                    _value("remaining_quantity").alias("layer_value")))


def supplier_lead_time_check(t: Tables, default_lead_time: int = 14) -> DataFrame:
    """Recorded lead time of each item against the delays of its deliveries.

    Goods received before their order was placed are misdated and only
    counted.  The exact median keeps one counter per distinct delay, so an
    item with very many deliveries needs little memory.
    """
    receipts = (distinct_copies(t["purchase_receipt"].where(F.col("quantity_received") > 0), ["receipt_id"])
                .select("purchase_order_id", "received_at"))
    orders = (t["purchase_order"].where(F.col("order_date").isNotNull() & F.col("item_id").isNotNull())
              .select("purchase_order_id", "item_id", "order_date"))
    lead_time = F.coalesce("lead_time", F.lit(default_lead_time)).cast("int")
    items = t["item"].select("item_id", lead_time.alias("lead_time_days"))
    days = F.datediff(F.to_date("received_at"), F.to_date("order_date"))
    delay = F.when(F.col("_days") >= 0, F.col("_days"))
    return (receipts.join(orders, "purchase_order_id").withColumn("_days", days).join(items, "item_id")
            .groupBy("item_id", "lead_time_days")
            .agg(F.count(delay).alias("delivery_count"), F.avg(delay).alias("mean_delay_days"),
                 F.median(delay).alias("median_delay_days"),
                 F.count_if(F.coalesce(delay > F.col("lead_time_days"), F.lit(False))).alias("late_count"),
                 F.count_if(F.col("_days") < 0).alias("misdated_count")))


def stock_projection(t: Tables, as_of, default_lead_time: int = 14) -> DataFrame:
    """Each item's stock day by day from what is on order and what open work orders need.

    A purchase order brings what it has not delivered yet, one lead time after
    its date; what was due before ``as_of`` counts on that day.  One row per
    item and day on which stock moves.
    """
    today = F.to_date(ts_lit(parse_as_of(as_of)))
    items = stock_position(t).where(F.col("quantity_on_hand").isNotNull()).select(
        "item_id", "quantity_on_hand", F.coalesce("lead_time", F.lit(default_lead_time)).alias("lead_time"))
    received = (distinct_copies(t["purchase_receipt"], ["receipt_id"]).groupBy("purchase_order_id")
                .agg(F.sum("quantity_received").alias("received")))
    incoming = (t["purchase_order"].where(F.col("status") == 2).join(received, "purchase_order_id", "left")
                .join(items.select("item_id", "lead_time"), "item_id")
                .select("item_id", F.date_add(F.to_date("order_date"), F.col("lead_time")).alias("due"),
                        (F.col("quantity_ordered") - F.coalesce("received", F.lit(0))).alias("incoming")))
    outgoing = open_work_orders(t).select("item_id", F.to_date("due_date").alias("due"),
                                          F.col("quantity_required").alias("outgoing"))
    moves = incoming.where("incoming > 0").unionByName(outgoing.where("outgoing > 0"), allowMissingColumns=True)
    days = (moves.where(F.col("due").isNotNull()).groupBy("item_id", F.greatest("due", today).alias("day"))
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(QTY_SUM_TYPE).alias(f"{c}_quantity")
                   for c in ("incoming", "outgoing"))))
    so_far = F.sum(F.col("incoming_quantity") - F.col("outgoing_quantity")).over(
        Window.partitionBy("item_id").orderBy("day"))
    projected = (F.col("quantity_on_hand") + so_far).cast(QTY_SUM_TYPE)
    return days.join(items, "item_id").withColumn("projected_quantity", projected).select(
        "item_id", "day", "incoming_quantity", "outgoing_quantity", "projected_quantity",
        (F.col("projected_quantity") < 0).alias("is_short"))
