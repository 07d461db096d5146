"""How recommended reorder points would have done in the past.

Stock at a past midnight is today's stock less all movements since.  All times
this needs are midnights, so movements are first summed per item and day; an
item then has at most one row a day, however many movements it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.periods import parse_as_of
from stockpulse.functions.stock import QTY_SUM_TYPE
from stockpulse.plans.inventory import stock_position
from stockpulse.plans.planning import movements_once, recommended_reorder_point

EPOCH = dt.date(1970, 1, 1)


def daily_movements(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per item and day (counted from 1970): net and outbound quantity."""
    out = F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(0)
    return (movements_once(t, F.col("item_id").isNotNull())
            .groupBy("item_id", F.unix_date(F.to_date("transaction_date")).alias("day"))
            .agg(F.sum("quantity").cast(QTY_SUM_TYPE).alias("net"), F.sum(out).cast(QTY_SUM_TYPE).alias("out")))


def reorder_point_backtest(t: Mapping[str, DataFrame], as_of, lookback_days: int = 90,
                           default_lead_time: int = 14, safety_factor: float = 0.5) -> DataFrame:
    """Per item: past stockouts, and those its recommended reorder point would have prevented.

    A stockout is a day that is over by ``as_of``, starts with stock and ends
    without.  The last chance to reorder was the midnight ``lead_time`` days
    before; the stockout is prevented if stock was then at or below the reorder
    point recommended from the ``lookback_days`` before that midnight.
    Stockouts whose look-back window begins before the first movement of the
    whole table are left out, as are items of unknown stock.
    """
    today = (parse_as_of(as_of).date() - EPOCH).days
    stock = stock_position(t).where(F.col("quantity_on_hand").isNotNull()).select(
        "item_id", "quantity_on_hand", F.coalesce("lead_time", F.lit(default_lead_time)).alias("lead_time"))
    moves = daily_movements(t).join(stock, "item_id")
    by_day = Window.partitionBy("item_id").orderBy("day")

    since = F.sum("net").over(by_day.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    start = F.col("quantity_on_hand") - F.col("since")
    # A probe is a row without movements on the day of a stockout's last chance to reorder.
    probes = (moves.withColumn("since", since).where((start > 0) & (start + F.col("net") <= 0) & (F.col("day") < today))
              .select("item_id", (F.col("day") - F.col("lead_time")).alias("day"), F.lit(0).cast(QTY_SUM_TYPE).alias("net"),
                      F.lit(0).cast(QTY_SUM_TYPE).alias("out"), "quantity_on_hand", "lead_time",
                      F.lit(True).alias("probe")))
    used = F.sum("out").over(by_day.rangeBetween(-lookback_days, -1))
    tested = (moves.withColumn("probe", F.lit(False)).unionByName(probes)
              .withColumns({"since": since, "used": F.coalesce(used, F.lit(0))}).where("probe"))
    first = t["inventory_transaction"].agg(F.min("transaction_date")).scalar()
    tested = tested.where(F.date_from_unix_date("day") >= first + F.expr(f"interval {int(lookback_days)} days"))
    point = recommended_reorder_point("used", "lead_time", lookback_days, safety_factor)
    prevented = F.count_if(F.col("quantity_on_hand") - F.col("since") <= point)
    return (tested.groupBy("item_id").agg(F.count(F.lit(1)).alias("stockout_count"), prevented.alias("prevented_count"))
            .withColumn("prevented_share", F.col("prevented_count") / F.col("stockout_count")))
