"""Customer reports: top and lapsed customers, recency, period revenue,
duplicates and lapse risk.

Invoices are aggregated per customer before they meet the customer table, so
the join carries at most one row per customer.  Per-customer grouping has a
map-side partial step: a customer owning a large share of all invoices does
not concentrate rows in one task.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.periods import Periods, days_since, parse_as_of, shift_days, ts_lit
from stockpulse.functions.predicates import is_lapsed
from stockpulse.operators.ranking import top_k
from stockpulse.plans.sales import MONEY_SUM, revenue_invoices

Tables = Mapping[str, DataFrame]


def _sum_when(cond: Column, amount: str = "total_amount") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).cast(MONEY_SUM)


def top_customers(t: Tables, as_of, limit: int | None = 50) -> DataFrame:
    """Customers by this year's revenue, with month and last-year revenue.

    Revenue invoices from 1 January of last year onwards count; a customer
    with only last year's invoices qualifies with ``revenue_ytd`` 0.
    """
    as_of = parse_as_of(as_of)
    p = Periods(as_of)
    inv = revenue_invoices(t).where(p.contains("since_last_year"))
    per_customer = inv.groupBy("customer_id").agg(
        _sum_when(p.contains("mtd")).alias("revenue_mtd"),
        _sum_when(p.contains("ytd")).alias("revenue_ytd"),
        _sum_when(p.contains("last_year")).alias("revenue_last_year"),
        F.count_if(p.contains("ytd")).alias("invoices_ytd"),
        F.max("create_date").alias("last_invoice_date"))
    named = per_customer.join(t["party"], "customer_id")
    best = top_k(named, ["revenue_ytd"], ["customer_id"], limit)
    return best.select(
        "customer_id", "customer_name", "short_name", "revenue_mtd", "revenue_ytd",
        "revenue_last_year", "invoices_ytd", "last_invoice_date",
        days_since("last_invoice_date", as_of).alias("days_since_last_order"))


def inactive_customers(t: Tables, as_of, inactive_days: int = 60, max_years: int = 2,
                       limit: int | None = 100) -> DataFrame:
    """Customers whose last revenue invoice is over ``inactive_days`` but at
    most ``max_years`` old, by last year's revenue.

    ``total_invoices_ly`` counts revenue invoices over all time, as the
    established report does.
    """
    as_of = parse_as_of(as_of)
    p = Periods(as_of)
    per_customer = revenue_invoices(t).groupBy("customer_id").agg(
        F.max("create_date").alias("last_invoice_date"),
        _sum_when(p.contains("last_year")).alias("revenue_last_year"),
        F.count(F.lit(1)).alias("total_invoices_ly"))
    lapsed = per_customer.where(is_lapsed("last_invoice_date", as_of, inactive_days, max_years))
    named = lapsed.join(t["party"], "customer_id")
    best = top_k(named, ["revenue_last_year"], ["customer_id"], limit)
    return best.select(
        "customer_id", "customer_name", "short_name", "last_invoice_date",
        days_since("last_invoice_date", as_of).alias("days_since_last_order"),
        "revenue_last_year", "total_invoices_ly")


def customer_recency(t: Tables, as_of) -> DataFrame:
    """First and last revenue invoice per customer, and days since the last."""
    as_of = parse_as_of(as_of)
    per_customer = (revenue_invoices(t).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.min("create_date").alias("first_invoice_date"),
                         F.max("create_date").alias("last_invoice_date"),
                         F.count(F.lit(1)).alias("invoice_count")))
    return per_customer.select(
        "customer_id", "first_invoice_date", "last_invoice_date",
        days_since("last_invoice_date", as_of).alias("days_since_last_order"),
        "invoice_count")


def customer_period_revenue(t: Tables, as_of) -> DataFrame:
    """Uncapped month, year, last-year and same-period revenue per customer."""
    p = Periods(parse_as_of(as_of))
    start, _ = p.bounds("last_year")
    _, end = p.bounds("ytd")
    inv = revenue_invoices(t).where(
        F.col("customer_id").isNotNull()
        & (F.col("create_date") >= ts_lit(start)) & (F.col("create_date") < ts_lit(end)))
    return inv.groupBy("customer_id").agg(
        _sum_when(p.contains("mtd")).alias("revenue_mtd"),
        _sum_when(p.contains("ytd")).alias("revenue_ytd"),
        _sum_when(p.contains("last_year")).alias("revenue_last_year"),
        _sum_when(p.contains("same_period_ly")).alias("revenue_same_period_ly"),
        F.count_if(p.contains("ytd")).alias("invoices_ytd"))


def customer_revenue_yoy(t: Tables, as_of) -> DataFrame:
    """January-to-this-month revenue per customer against the same months
    last year."""
    as_of = parse_as_of(as_of)
    p = Periods(as_of)
    y, m = as_of.year, as_of.month
    end_month = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    this = ((F.col("create_date") >= ts_lit(dt.datetime(y, 1, 1)))
            & (F.col("create_date") < ts_lit(end_month)))
    last = p.contains("same_period_ly")
    inv = revenue_invoices(t).where(F.col("customer_id").isNotNull() & (this | last))
    per_customer = inv.groupBy("customer_id").agg(
        _sum_when(this).alias("revenue_this_period"),
        _sum_when(last).alias("revenue_same_period_ly"))
    named = per_customer.join(t["party"].select("customer_id", "customer_name"),
                              "customer_id", "left")
    ly = F.col("revenue_same_period_ly")
    return named.select(
        "customer_id", "customer_name", "revenue_this_period", "revenue_same_period_ly",
        (F.col("revenue_this_period") - ly).cast(MONEY_SUM).alias("change"),
        F.when(ly > 0, F.col("revenue_this_period").cast("double") / ly.cast("double") - 1)
         .alias("change_ratio"))


def new_customers(t: Tables, as_of) -> DataFrame:
    """Customers whose first revenue invoice falls in the current year."""
    p = Periods(parse_as_of(as_of))
    ytd = p.contains("ytd")
    per_customer = (revenue_invoices(t).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.min("create_date").alias("first_invoice_date"),
                         _sum_when(ytd).alias("revenue_ytd"),
                         F.count_if(ytd).alias("invoice_count")))
    fresh = per_customer.where(p.contains("ytd", "first_invoice_date"))
    return fresh.join(t["party"].select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "first_invoice_date", "revenue_ytd", "invoice_count")


# --------------------------------------------------------------------------
# Duplicate customer records


def normalize_name(name: str | None) -> str | None:
    """NFKC form, case-folded, trimmed, inner white space collapsed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    out = " ".join(folded.split())
    return out or None


@F.pandas_udf(T.StringType())
def normalized_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def duplicate_customers(t: Tables) -> DataFrame:
    """Customer records that are the same firm by normalised name.

    Groups are counted with an aggregation (one row per name) and joined back
    to the customers, so a very common name never builds a single in-memory
    group.
    """
    named = (t["party"].select("customer_id", "customer_name")
             .withColumn("normalized_name", normalized_name_udf("customer_name"))
             .where(F.col("normalized_name").isNotNull()))
    groups = (named.groupBy("normalized_name")
              .agg(F.min("customer_id").alias("group_id"),
                   F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return named.join(groups, "normalized_name").select(
        "customer_id", "customer_name", "normalized_name", "group_id", "group_size")


def customer_survival(t: Tables, as_of, lapse_days: int = 60) -> DataFrame:
    """Share of customers still buying, by days since their first invoice and starting year.

    The product-limit estimate: a customer without an invoice for
    ``lapse_days`` lapsed on the day of its last one; the others may still buy
    and count as at risk up to theirs.
    """
    as_of = parse_as_of(as_of)
    lapsed = F.col("last") < ts_lit(shift_days(as_of, -lapse_days))
    spans = (revenue_invoices(t).where(F.col("customer_id").isNotNull() & (F.col("create_date") <= ts_lit(as_of)))
             .groupBy("customer_id").agg(F.min("create_date").alias("first"), F.max("create_date").alias("last")))
    days = (spans.groupBy(F.year("first").alias("start_year"), F.datediff("last", "first").alias("days_active"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(lapsed).alias("lapsed_count")))
    # One row per day of activity from here on, whatever the number of customers.
    by_day = Window.partitionBy("start_year").orderBy("days_active")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = 1 - F.col("lapsed_count") / F.col("at_risk")
    return days.withColumn("at_risk", at_risk).select(
        "start_year", "days_active", "at_risk", "lapsed_count", F.product(staying).over(by_day).alias("survival_rate"))
