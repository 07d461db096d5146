"""Chains of items that many customers buy one after another.

Chains grow by one item a round.  A chain can only be frequent if it is so
without its first and without its last item, so two frequent chains that
overlap are joined for each customer who follows both.  Of a customer's history
only one thing matters for a chain: the earliest day by which the customer has
followed it, and the days on which the last item was bought.

A customer who buys nearly everything follows nearly every pair of chains, most
of which hardly anyone else does.  Therefore each chain first sets aside its
largest followers, fewer than a frequent chain needs.  Whoever follows a longer
chain follows both of its parts, so a frequent one keeps enough followers that
neither part has set aside.  Only the chains found so are then looked up among
those set aside, and every follower counts in the end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.plans.sales import revenue_invoices

Tables = Mapping[str, DataFrame]


def _purchase_days(t: Tables) -> DataFrame:
    """(customer_id, item_id, day): the days on which each customer bought each item."""
    heads = revenue_invoices(t).where("customer_id is not null and create_date is not null").select(
        "invoice_id", "customer_id", F.to_date("create_date").alias("day"))
    lines = t["invoice_line"].where("item_id is not null").select("invoice_id", "item_id")
    return lines.join(heads, "invoice_id").select("customer_id", "item_id", "day").distinct()


def _count(followed: DataFrame, least: int) -> DataFrame:
    """(chain, customer_count) of the chains with at least ``least`` rows."""
    return followed.groupBy("chain").agg(F.count(F.lit(1)).alias("customer_count")).where(
        F.col("customer_count") >= least)


def _set_aside(followed: DataFrame, largest: int) -> DataFrame:
    """``followed`` with ``aside``: whether the customer is among the ``largest`` largest that follow the chain."""
    by_size = Window.partitionBy("chain").orderBy(F.desc("items"), "customer_id")
    aside = (followed.select("chain", "customer_id", "items").withColumn("place", F.row_number().over(by_size))
             .where(F.col("place") <= largest).select("chain", "customer_id", F.lit(True).alias("found")))
    return followed.join(aside, ["chain", "customer_id"], "left").withColumn(
        "aside", F.col("found").isNotNull()).drop("found")


def _longer(heads: DataFrame, tails: DataFrame, on: list[str]) -> DataFrame:
    """Who follows the chain of ``heads`` and then buys the last item of ``tails``, as rows of ``followed``."""
    day = F.array_min(F.filter("days", lambda d: d > F.col("since")))
    return (heads.join(tails, on).where(F.col("chain")[0] != F.col("next"))
            .select("customer_id", "items", F.concat("chain", F.array("next")).alias("chain"), day.alias("day"), "days")
            .where("day is not null"))


def purchase_sequences(t: Tables, min_customers: int = 20) -> DataFrame:
    """Chains of two or more different items that at least ``min_customers`` customers follow.

    Each item is bought on a later day than the one before it; other purchases
    may lie between.  ``follow_rate`` is the share of those customers that
    followed the chain up to its last item and then bought that too.  Every
    round is checkpointed, so a lost executor costs one round at most.
    """
    bought = _purchase_days(t).groupBy("customer_id", "item_id").agg(F.collect_list("day").alias("days"))
    sold = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_customers)
    # An item that few customers buy is in no chain, so its purchases can go.
    bought = bought.join(sold.select("item_id"), "item_id", "left_semi").checkpoint()
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("items"))
    followed = bought.join(sizes, "customer_id").select(
        "customer_id", "items", F.array("item_id").alias("chain"), F.array_min("days").alias("day"), "days")
    shorter = _count(followed, min_customers).checkpoint()
    largest = min_customers // 2
    found = None
    while True:
        followed = _set_aside(followed, largest).checkpoint()
        # Chains that agree but for the first item of one and the last of the other.
        heads = followed.select("customer_id", "items", "chain", F.col("day").alias("since"), F.col("aside").alias("a"),
                                F.expr("slice(chain, 2, size(chain) - 1)").alias("shared"))
        tails = followed.select("customer_id", F.col("chain").alias("tail"), "days", F.col("aside").alias("b"),
                                F.expr("slice(chain, 1, size(chain) - 1)").alias("shared"),
                                F.element_at("chain", -1).alias("next"))
        most = _longer(heads.where("not a"), tails.where("not b"), ["customer_id", "shared"])
        likely = _count(most, min_customers - largest).select(
            F.col("chain").alias("whole"), F.expr("slice(chain, 1, size(chain) - 1)").alias("chain"),
            F.expr("slice(chain, 2, size(chain) - 1)").alias("tail")).checkpoint()
        most = most.join(likely.select(F.col("whole").alias("chain")), "chain", "left_semi")
        # Followers that the first part has set aside, then those that only the second has.
        first = _longer(heads.where("a").join(likely.drop("whole"), "chain"), tails.drop("shared"),
                        ["customer_id", "tail"])
        second = _longer(heads.where("not a"), tails.where("b").drop("shared").join(likely.drop("whole"), "tail"),
                         ["customer_id", "chain"])
        reached = most.unionByName(first).unionByName(second).checkpoint()
        longer = _count(reached, min_customers).checkpoint()
        rated = longer.withColumn("before", F.expr("slice(chain, 1, size(chain) - 1)")).join(
            shorter.toDF("before", "customers_before"), "before").select(
            "chain", "customer_count", (F.col("customer_count") / F.col("customers_before")).alias("follow_rate"))
        found = rated if found is None else found.unionByName(rated)
        if longer.isEmpty():
            return found
        followed = reached.join(longer.select("chain"), "chain", "left_semi")
        shorter = longer
