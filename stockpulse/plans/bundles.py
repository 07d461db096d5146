"""Report bundles: several reports for one as-of time, delivered together.

The inventory bundle reads the item, inventory and class tables once: the
stock position they form is persisted and shared by all six sections, and the
movement and work-order tables are each scanned once (for consumption and
for horizons).  The bundle is written as a single JSON document in one Spark
job, so either every section is delivered or none is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.divisions import division_rank
from stockpulse.functions.periods import parse_as_of
from stockpulse.plans import inventory, planning, sales
from stockpulse.sources.sinks import Section, section_counts, write_json_document

Tables = Mapping[str, DataFrame]


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def inventory_sections(t: Tables, as_of, stock: DataFrame) -> list[Section]:
    """The six inventory sections with the order each report is sorted by."""
    as_of = parse_as_of(as_of)
    return [
        Section("summary", inventory.inventory_summary(t, as_of, stock=stock),
                [division_rank("division_name")]),
        Section("stockouts", inventory.stockouts(t, stock=stock),
                [_desc("reorder_point"), F.col("item_id")]),
        Section("overstock", inventory.overstock(t, stock=stock),
                [_desc("excess_value"), F.col("item_id")]),
        Section("slow_movers", inventory.slow_movers(t, as_of, stock=stock),
                [_desc("inventory_value"), F.col("item_id")]),
        Section("demand_clarity", planning.demand_clarity(t, as_of, stock=stock),
                [_desc("inventory_value"), F.col("item_id")]),
        _recommendations_section("rop_recommendations",
                                 planning.reorder_recommendations(t, as_of, stock=stock)),
    ]


def _recommendations_section(name: str, rows: DataFrame) -> Section:
    # The recommendations are ranked on an unrounded gap that is not an
    # output column.  The top-k result is a single ordered partition, so
    # numbering it keeps that order.
    numbered = rows.withColumn("_position", F.monotonically_increasing_id())
    return Section(name, numbered, [F.col("_position")], columns=list(rows.columns))


def inventory_bundle(spark: SparkSession, t: Tables, as_of, path: str,
                     generated_at: dt.datetime | None = None) -> DataFrame:
    """Write the six inventory reports as one document under ``path``.

    Returns one row per section: name, position and row count.
    """
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    stock = inventory.stock_position(t).persist(StorageLevel.MEMORY_AND_DISK)
    sections = inventory_sections(t, as_of, stock)
    return deliver(spark, sections, path, generated_at, [stock])


def deliver(spark: SparkSession, sections: list[Section], path: str,
             generated_at: dt.datetime, held: list[DataFrame]) -> DataFrame:
    """Materialise each section once (each is at most one row per item),
    count it, write the document from the stored rows, then release them."""
    try:
        for s in sections:
            s.rows = s.rows.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(s.rows)
        n = section_counts(sections)
        counts = [(s.name, i, n[i - 1]) for i, s in enumerate(sections, start=1)]
        write_json_document(spark, sections, path, generated_at, n)
    finally:
        for df in held:
            df.unpersist()
    return spark.createDataFrame(counts, "section string, position int, row_count bigint")


def sales_sections(t: Tables, as_of) -> list[Section]:
    return [
        Section("summary", sales.sales_summary(t, as_of), [], as_object=True),
        # One row per class code: bounded by the class table.
        Section("by_division", sales.sales_by_class(t, as_of),
                [_desc("revenue_ytd"), F.col("class_code")]),
    ]


def sales_bundle(spark: SparkSession, t: Tables, as_of, path: str,
                 generated_at: dt.datetime | None = None) -> DataFrame:
    """Write the sales summary and sales by class as one document."""
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    return deliver(spark, sales_sections(t, as_of), path, generated_at, [])


# Single reports as documents --------------------------------------------------

def report_section(name: str, rows: DataFrame) -> Section:
    """The rows of one service report as a ``data`` section in the report's order."""
    if name == "reorder_recommendations":
        return _recommendations_section("data", rows)
    orders = {
        "inventory_summary": [division_rank("division_name")],
        "stockouts": [_desc("reorder_point"), F.col("item_id")],
        "overstock": [_desc("excess_value"), F.col("item_id")],
        "slow_movers": [_desc("inventory_value"), F.col("item_id")],
        "demand_clarity": [_desc("inventory_value"), F.col("item_id")],
        "sales_summary": [],
        "sales_by_class": [_desc("revenue_ytd"), F.col("class_code")],
        "top_customers": [_desc("revenue_ytd"), F.col("customer_id")],
        "inactive_customers": [_desc("revenue_last_year"), F.col("customer_id")],
    }
    return Section("data", rows, orders[name])


def deliver_report(spark: SparkSession, name: str, rows: DataFrame, path: str,
                   generated_at: dt.datetime | None = None) -> DataFrame:
    """Write one service report as ``{"timestamp": ..., "data": [rows]}``.

    Returns one row: the section and its row count.
    """
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    return deliver(spark, [report_section(name, rows)], path, generated_at, [])
