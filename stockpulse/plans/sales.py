"""Sales reports: revenue invoices, period revenue, open orders, line revenue.

Revenue invoices are posted invoices (status 2 or 5) that are not credits.
Period membership is a half-open timestamp range, so a period filter reaches
the Parquet scan as a pushed range predicate.

Invoice lines are the largest sales table.  Line-level reports first join the
lines to the (small) item-and-class dimension, then to the revenue-invoice
headers, and reduce to one row per (group, invoice) before counting distinct
customers and invoices; only one distinct count remains per aggregation, so
Spark plans no row-multiplying Expand.  All grouping has a map-side partial
step, so a customer or class holding a large share of the rows does not
overload one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.divisions import (
    division_label, division_label_of, division_name, in_division_order, is_reportable_class)
from stockpulse.functions.periods import Periods, days_since, month_start, parse_as_of, ts_lit
from stockpulse.functions.predicates import is_open
from stockpulse.functions.stock import QTY_SUM_TYPE
from stockpulse.operators.asof import with_last_before
from stockpulse.operators.ranking import ordered, top_k

Tables = Mapping[str, DataFrame]

REVENUE_STATUSES = (2, 5)
OPEN_STATUS = 2
MONEY_SUM = QTY_SUM_TYPE  # decimal(38,4)


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _period_sum(cond: Column, amount: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), _zero()).cast(MONEY_SUM)


# --------------------------------------------------------------------------
# Invoices


def is_revenue_invoice() -> Column:
    """Posted (status 2 or 5) and not a credit; NULL status or flag drops."""
    return F.col("status").isin(*REVENUE_STATUSES) & (F.col("is_credit") == F.lit(False))


def revenue_invoices(t: Tables) -> DataFrame:
    """Invoices that count as revenue, all columns unchanged."""
    return t["invoice"].where(is_revenue_invoice())


def invoice_periods(t: Tables, as_of) -> DataFrame:
    """Revenue invoices marked with the five calendar periods of ``as_of``."""
    p = Periods(parse_as_of(as_of))
    return revenue_invoices(t).select(
        "invoice_id", "customer_id", "create_date", "total_amount",
        *[p.contains(n).alias(f"in_{n}") for n in
          ("mtd", "ytd", "last_year", "same_period_ly", "since_last_year")])


def open_order_lines_with_order(t: Tables) -> DataFrame:
    lines = t["sales_order_line"].where(is_open("line_status", OPEN_STATUS))
    orders = (t["sales_order"].where(is_open("status", OPEN_STATUS))
              .select("sales_order_id", "customer_id", "order_date"))
    return lines.join(orders, "sales_order_id").withColumn(
        "unshipped_amount", F.col("extended_amount") - F.col("shipped_amount"))


def open_order_lines(t: Tables) -> DataFrame:
    """Open lines of open sales orders with their unshipped value."""
    return open_order_lines_with_order(t).select(
        "sales_order_line_id", "sales_order_id", "customer_id", "item_id", "extended_amount",
        "shipped_amount", "unshipped_amount")


def open_order_value(t: Tables) -> DataFrame:
    """One row: unshipped value of open lines of open orders, NULL if none."""
    return open_order_lines_with_order(t).agg(
        F.sum("unshipped_amount").cast(MONEY_SUM).alias("open_order_value"))


def sales_summary(t: Tables, as_of) -> DataFrame:
    """One row of period revenue, invoice and customer counts and open
    sales-order value.

    Over posted invoices, credits (and NULL credit flags) are left out inside
    each measure rather than filtered, so credit-only input gives 0 while no
    posted invoice at all gives NULL sums and counts.  Every period lies in
    last year or this year, so only that date range is aggregated (the range
    reaches the Parquet scan); whether any posted invoice exists at all is an
    EXISTS subquery that stops at the first match.
    """
    p = Periods(parse_as_of(as_of))
    posted = t["invoice"].where(F.col("status").isin(*REVENUE_STATUSES))
    start, _ = p.bounds("last_year")
    _, end = p.bounds("ytd")
    recent = posted.where((F.col("create_date") >= ts_lit(start))
                          & (F.col("create_date") < ts_lit(end)))
    not_credit = F.coalesce(F.col("is_credit") == F.lit(False), F.lit(False))
    ytd = not_credit & p.contains("ytd")
    any_posted = posted.exists()

    def when_posted(c: Column) -> Column:
        return F.when(any_posted, F.coalesce(c, F.lit(0)))

    def rev(name: str) -> Column:
        total = F.sum(F.when(not_credit & p.contains(name), F.col("total_amount")))
        return when_posted(total).cast(MONEY_SUM).alias(f"revenue_{name}")

    head = recent.agg(
        rev("mtd"), rev("ytd"), rev("last_year"), rev("same_period_ly"),
        when_posted(F.count_if(ytd)).cast("bigint").alias("invoice_count_ytd"),
        F.count_distinct(F.when(ytd, F.col("customer_id"))).alias("unique_customers_ytd"))
    # The open order value is an uncorrelated scalar subquery.
    return head.select(
        "revenue_mtd", "revenue_ytd", "revenue_last_year", "revenue_same_period_ly",
        open_order_value(t).scalar().alias("open_order_value"),
        "invoice_count_ytd", "unique_customers_ytd")


def open_order_value_by_customer(t: Tables) -> DataFrame:
    """Unshipped value of open orders per customer, largest first."""
    per_customer = (open_order_lines(t).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("open_line_count"),
                         F.count_distinct("sales_order_id").alias("open_order_count"),
                         F.sum("unshipped_amount").cast(MONEY_SUM).alias("open_order_value")))
    named = per_customer.join(t["party"].select("customer_id", "customer_name"),
                              "customer_id", "left")
    return ordered(named, ["open_order_value"], ["customer_id"]).select(
        "customer_id", "customer_name", "open_line_count", "open_order_count",
        "open_order_value")


def invoice_line_reconciliation(t: Tables) -> DataFrame:
    """Header total of every invoice against the sum of its lines."""
    lines = (t["invoice_line"].groupBy("invoice_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum("extended_amount").cast(MONEY_SUM).alias("line_total")))
    rows = t["invoice"].select("invoice_id", "total_amount").join(lines, "invoice_id", "left")
    return rows.select(
        "invoice_id", "total_amount",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        "line_total",
        (F.col("total_amount") - F.col("line_total")).cast(MONEY_SUM).alias("difference"))


def credit_invoice_summary(t: Tables) -> DataFrame:
    """Posted credit invoices per customer and calendar year."""
    credits = t["invoice"].where(
        F.col("status").isin(*REVENUE_STATUSES) & (F.col("is_credit") == F.lit(True))
        & F.col("customer_id").isNotNull() & F.col("create_date").isNotNull())
    return (credits.groupBy("customer_id", F.year("create_date").alias("year"))
                   .agg(F.count(F.lit(1)).alias("credit_count"),
                        F.sum("total_amount").cast(MONEY_SUM).alias("credit_total")))


# --------------------------------------------------------------------------
# Invoice lines


def item_classes(t: Tables, reportable_only: bool = False) -> DataFrame:
    """``item_id, class_id, class_code`` of items whose class exists."""
    classes = t["item_class"].select("class_id", "class_code")
    if reportable_only:
        classes = classes.where(is_reportable_class("class_code"))
    # The class table is a fixed dimension of a few dozen rows.
    return (t["item"].select("item_id", "class_id")
            .join(F.broadcast(classes), "class_id")
            .select("item_id", "class_id", "class_code"))


def classified_invoice_lines(t: Tables) -> DataFrame:
    """Invoice lines with their header, item and class; unmatched lines drop."""
    lines = t["invoice_line"].select("invoice_line_id", "invoice_id", "item_id",
                                     "extended_amount")
    heads = t["invoice"].select("invoice_id", "customer_id", "status", "is_credit",
                                "create_date")
    return (lines.join(item_classes(t), "item_id").join(heads, "invoice_id")
            .select("invoice_line_id", "invoice_id", "customer_id", "status", "is_credit",
                    "create_date", "item_id", "class_id", "class_code", "extended_amount"))


def counted_lines(t: Tables, invoice_filter: Column | None = None) -> DataFrame:
    """Lines of revenue invoices on items of reportable classes.

    Item flags are not tested.  ``invoice_filter`` narrows the invoices (for
    example to a date range) before the join.
    """
    heads = revenue_invoices(t)
    if invoice_filter is not None:
        heads = heads.where(invoice_filter)
    heads = heads.select("invoice_id", "customer_id", "create_date")
    lines = t["invoice_line"].select("invoice_line_id", "invoice_id", "item_id", "quantity",
                                     "extended_amount")
    return (lines.join(item_classes(t, reportable_only=True), "item_id")
                 .join(heads, "invoice_id"))


def _per_invoice(lines: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Reduce lines to one row per (keys, invoice) with the summed amount."""
    return (lines.groupBy(*keys, "invoice_id", "customer_id", "create_date")
                 .agg(F.sum("extended_amount").alias("amount"),
                      F.count(F.lit(1)).alias("lines")))


def _period_measures(p: Periods) -> list[Column]:
    return [_period_sum(p.contains(n), "amount").alias(f"revenue_{n}")
            for n in ("mtd", "ytd", "last_year", "same_period_ly")]


def sales_by_class(t: Tables, as_of) -> DataFrame:
    """Period revenue, customers and invoices per class code with its division.

    ``unique_customers_ytd`` and ``invoice_count_ytd`` count over all time,
    as the established report does; distinct counts cannot be summed into
    divisions (see ``division_sales``).
    """
    p = Periods(parse_as_of(as_of))
    per_inv = _per_invoice(counted_lines(t), ["class_code"])
    agg = per_inv.groupBy("class_code").agg(
        *_period_measures(p),
        F.count_distinct("customer_id").alias("unique_customers_ytd"),
        F.count(F.lit(1)).alias("invoice_count_ytd"))
    tagged = agg.withColumns({
        "division_name": division_name("class_code"),
        "division_label": division_label("class_code", "class_code")})
    return ordered(tagged, ["revenue_ytd"], ["class_code"])


def division_sales(t: Tables, as_of) -> DataFrame:
    """Period revenue, distinct customers and invoices per division."""
    p = Periods(parse_as_of(as_of))
    lines = counted_lines(t).withColumn("division_name", division_name("class_code"))
    per_inv = _per_invoice(lines, ["division_name"])
    agg = per_inv.groupBy("division_name").agg(
        *_period_measures(p),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("invoice_count"))
    return (agg.withColumn("division_label", division_label_of())
            .transform(in_division_order)
            .select("division_name", "division_label", "revenue_mtd", "revenue_ytd",
                    "revenue_last_year", "revenue_same_period_ly", "customer_count",
                    "invoice_count"))


def customer_class_revenue(t: Tables, as_of) -> DataFrame:
    """Revenue per customer and class code, this year and last year."""
    p = Periods(parse_as_of(as_of))
    lines = counted_lines(t, F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id", "class_code").agg(
        _period_sum(p.contains("ytd"), "extended_amount").alias("revenue_ytd"),
        _period_sum(p.contains("last_year"), "extended_amount").alias("revenue_last_year"),
        F.count(F.lit(1)).alias("line_count"))


def _dated_lines(t: Tables) -> DataFrame:
    """Counted lines of dated invoices with their division and month."""
    return (counted_lines(t, F.col("create_date").isNotNull())
            .withColumns({"division_name": division_name("class_code"),
                          "month_start": month_start("create_date")}))


def revenue_cube(t: Tables) -> DataFrame:
    """Revenue, invoices and customers by month, division and customer, with all totals.

    Flags tell the dimensions a row sums over; a NULL customer without its flag
    stands for invoices that name none.  An invoice has one month and one
    customer but lines in several divisions, so invoices are counted as rows,
    once per division and once over all, before the levels are summed.
    """
    def levels(rows: DataFrame, keep_division: bool) -> DataFrame:
        kept = ["division_name"] if keep_division else []
        month, customer = F.col("month_start"), F.col("customer_id")
        small = rows.groupBy(month, customer, *kept).agg(
            F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("invoices"))
        sets = [[*kept, *more] for more in ([month, customer], [month], [customer], [])]
        return small.groupingSets(sets, month, customer, *kept).agg(
            F.grouping(month).cast("boolean").alias("all_months"),
            F.lit(not keep_division).alias("all_divisions"),
            F.grouping(customer).cast("boolean").alias("all_customers"),
            F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SUM).alias("revenue"),
            F.sum("invoices").cast("bigint").alias("invoice_count"),
            F.count_distinct(customer).alias("customer_count"))

    per_division = (_dated_lines(t).groupBy("month_start", "division_name", "customer_id", "invoice_id")
                    .agg(F.sum("extended_amount").alias("amount")))
    per_invoice = (per_division.groupBy("month_start", "customer_id", "invoice_id")
                   .agg(F.sum("amount").alias("amount")))
    return levels(per_division, True).unionByName(levels(per_invoice, False), allowMissingColumns=True).select(
        "month_start", "division_name", "customer_id", "all_months", "all_divisions", "all_customers",
        "revenue", "invoice_count", "customer_count")


def monthly_gross_margin(t: Tables) -> DataFrame:
    """Margin per month and division, each line at the cost its item had when it was invoiced.

    Lines of items without a cost at that time, or with a cost of 0, count as
    revenue but not in the margin.
    """
    lines = _dated_lines(t).where(F.col("extended_amount").isNotNull()).select(
        "month_start", "division_name", "item_id", "create_date", "quantity", "extended_amount")
    costed = with_last_before(lines, t["item_cost_history"], "item_id", "create_date", "valid_from",
                              "cost_change_id", "cost")
    unit = F.nullif(F.col("cost.average_cost"), F.lit(0).cast("decimal(18,4)"))
    costed = costed.withColumn("unit_cost", unit)
    known = F.col("unit_cost").isNotNull()
    sums = costed.groupBy("month_start", "division_name").agg(
        F.sum("extended_amount").cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum(F.when(known, F.col("extended_amount"))), _zero()).cast(MONEY_SUM).alias("costed_revenue"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0).cast("decimal(38,8)")).alias("cost_of_sales"),
        F.count_if(~known).alias("uncosted_lines"))
    margin = (F.col("costed_revenue").cast("decimal(37,8)") - F.col("cost_of_sales")).cast("decimal(38,8)")
    rate = F.when(F.col("costed_revenue") > 0, F.col("gross_margin").cast("double") / F.col("costed_revenue").cast("double"))
    return sums.withColumn("gross_margin", margin).withColumn("margin_rate", rate).select(
        "month_start", "division_name", "revenue", "costed_revenue", "cost_of_sales", "gross_margin",
        "margin_rate", "uncosted_lines")


def monthly_revenue_by_division(t: Tables) -> DataFrame:
    """Line revenue, invoices and lines per calendar month and division."""
    lines = _dated_lines(t)
    per_inv = (lines.groupBy("month_start", "division_name", "invoice_id")
               .agg(F.sum("extended_amount").alias("amount"),
                    F.count(F.lit(1)).alias("lines")))
    return per_inv.groupBy("month_start", "division_name").agg(
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("lines").cast("bigint").alias("line_count"))


def top_items_by_revenue(t: Tables, as_of, k: int | None = 100) -> DataFrame:
    """The ``k`` items with the most line revenue on this year's invoices.

    Only the ``k`` winners are joined to the item table for their part
    numbers, then put back in ranking order.
    """
    p = Periods(parse_as_of(as_of))
    heads = revenue_invoices(t).where(p.contains("ytd")).select("invoice_id")
    lines = (t["invoice_line"].where(F.col("item_id").isNotNull())
             .select("invoice_id", "item_id", "quantity", "extended_amount")
             .join(heads, "invoice_id"))
    per_item = lines.groupBy("item_id").agg(
        F.sum("extended_amount").cast(MONEY_SUM).alias("revenue_ytd"),
        F.sum("quantity").cast(MONEY_SUM).alias("quantity_ytd"),
        F.count(F.lit(1)).alias("line_count"))
    best = top_k(per_item, ["revenue_ytd"], ["item_id"], k)
    named = best.join(t["item"].select("item_id", "part_number"), "item_id", "left")
    return ordered(named, ["revenue_ytd"], ["item_id"]).select(
        "item_id", "part_number", "revenue_ytd", "quantity_ytd", "line_count")


def item_sales_margin(t: Tables, as_of) -> DataFrame:
    """Margin per item on this year's sales at current average cost.

    Shows parts sold below cost.  An average cost of 0 or NULL is unknown, and
    so then are cost and margin.  Lines are summed per item before they meet
    the item and stock tables.
    """
    heads = revenue_invoices(t).where(Periods(parse_as_of(as_of)).contains("ytd")).select("invoice_id")
    sold = (t["invoice_line"].where(F.col("item_id").isNotNull() & F.col("extended_amount").isNotNull())
            .select("invoice_id", "item_id", "quantity", "extended_amount").join(heads, "invoice_id")
            .groupBy("item_id").agg(F.sum("quantity").cast(MONEY_SUM).alias("quantity_sold"),
                                    F.sum("extended_amount").cast(MONEY_SUM).alias("revenue")))
    costs = t["item"].select("item_id", "inventory_id").join(
        t["item_inventory"].select("inventory_id", "average_cost"), "inventory_id")
    # 19 + 18 digits leave room for all eight decimals of the product.
    cost = F.col("quantity_sold").cast("decimal(19,4)") * F.expr("nullif(average_cost, 0)")
    rate = F.when(F.col("revenue") > 0, F.col("margin").cast("double") / F.col("revenue").cast("double"))
    return (sold.join(costs, "item_id").withColumn("cost", cost.cast("decimal(38,8)"))
            .withColumn("margin", (F.col("revenue").cast("decimal(30,8)") - F.col("cost").cast("decimal(36,8)")).cast("decimal(38,8)"))
            .select("item_id", "quantity_sold", "revenue", "cost", "margin", rate.alias("margin_rate"),
                    (F.col("margin") < 0).alias("sold_below_cost")))


def items_bought_together(t: Tables, min_invoices: int = 3) -> DataFrame:
    """Pairs of items that meet on at least ``min_invoices`` revenue invoices.

    ``lift`` above 1 means they meet more often than by chance.  An item on
    fewer invoices than that cannot be part of a pair, so such items leave
    before lines of one invoice are paired.
    """
    heads = revenue_invoices(t).select("invoice_id")
    bought = (t["invoice_line"].where(F.col("item_id").isNotNull()).select("invoice_id", "item_id")
              .join(heads, "invoice_id", "left_semi").distinct())
    sold = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("invoices")).where(
        F.col("invoices") >= min_invoices)
    frequent = bought.join(sold.select("item_id"), "item_id", "left_semi")
    pairs = (frequent.withColumnRenamed("item_id", "item_a")
             .join(frequent.withColumnRenamed("item_id", "item_b"), "invoice_id")
             .where(F.col("item_a") < F.col("item_b")).groupBy("item_a", "item_b")
             .agg(F.count(F.lit(1)).alias("invoice_count")).where(F.col("invoice_count") >= min_invoices))
    invoices = bought.agg(F.count_distinct("invoice_id")).scalar()
    chance = F.col("invoices_a").cast("double") * F.col("invoices_b")
    return (pairs.join(sold.toDF("item_a", "invoices_a"), "item_a")
            .join(sold.toDF("item_b", "invoices_b"), "item_b")
            .select("item_a", "item_b", "invoice_count", "invoices_a", "invoices_b",
                    (F.col("invoice_count").cast("double") * invoices / chance).alias("lift")))


def order_age_band(days: Column) -> Column:
    return (F.when(days < 0, "future")
             .when(days <= 30, "0-30")
             .when(days <= 90, "31-90")
             .when(days <= 365, "91-365")
             .otherwise("366+"))


def sales_order_backlog_aging(t: Tables, as_of) -> DataFrame:
    """Open sales-order value per division and order-age band."""
    as_of = parse_as_of(as_of)
    lines = open_order_lines_with_order(t).select("item_id", "order_date", "unshipped_amount")
    divs = item_classes(t).select("item_id", division_name("class_code").alias("_div"))
    rows = lines.join(divs, "item_id", "left").select(
        F.coalesce("_div", F.lit("Unknown")).alias("division_name"),
        order_age_band(days_since("order_date", as_of)).alias("age_band"),
        "unshipped_amount")
    return rows.groupBy("division_name", "age_band").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("unshipped_amount").cast(MONEY_SUM).alias("open_value"))


# --------------------------------------------------------------------------
# Sketches


def approx_customers_by_class(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers and invoices per class code.

    HyperLogLog sketches (mergeable, fixed size per group) replace the exact
    distinct counts; small counts are held exactly by the sketch's list mode.
    With ``lg_config_k`` 14 the relative standard error is about 0.8%, so a
    5% error is about six standard errors away.
    """
    lines = counted_lines(t)
    return lines.groupBy("class_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
         .cast("double").alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_id", lg_config_k))
         .cast("double").alias("approx_invoices"))


def approx_distinct_items_sold(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct items on revenue invoice lines per calendar month."""
    heads = (revenue_invoices(t).where(F.col("create_date").isNotNull())
             .select("invoice_id", month_start("create_date").alias("month_start")))
    lines = (t["invoice_line"].where(F.col("item_id").isNotNull())
             .select("invoice_id", "item_id").join(heads, "invoice_id"))
    return lines.groupBy("month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_config_k))
         .cast("double").alias("approx_distinct_items"))
