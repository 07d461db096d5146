"""JSON outputs, checked loading and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse import reports
from stockpulse.plans import bundles, inventory, planning
from stockpulse.sources import loading, sinks
from stockpulse.sources.tables import SchemaMismatch, SourceTables, load_table


def _read_parts(folder: str) -> str:
    return "".join(open(f, encoding="utf-8").read()
                   for f in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_json_records_keep_order_nulls_and_decimals(spark, odd):
    t = SourceTables(spark, odd)
    df = inventory.slow_movers(t, reports.REPORT_AS_OF)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "slow_movers")
    sinks.write_json_records(df, folder)
    records = [json.loads(line) for line in _read_parts(folder).splitlines() if line]
    rows = df.collect()
    assert [r["item_id"] for r in records] == [r.item_id for r in rows]
    assert all(set(r) == set(df.columns) for r in records)
    assert any(r["days_since_last_transaction"] is None for r in records)
    for rec, row in zip(records, rows):
        assert (rec["inventory_value"] is None) == (row.inventory_value is None)
        if row.inventory_value is not None:
            assert str(row.inventory_value).rstrip("0").rstrip(".") == \
                repr(rec["inventory_value"]).rstrip("0").rstrip(".") or \
                float(row.inventory_value) == rec["inventory_value"]
    back = sinks.read_json_records(spark, folder, df.schema)
    assert back.count() == len(rows)


def test_inventory_bundle_document(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "bundle")
    t = SourceTables(spark, sf001)
    counts = {r.section: r.row_count for r in
              bundles.inventory_bundle(spark, t, reports.REPORT_AS_OF, folder).collect()}
    doc = json.loads(_read_parts(folder))
    assert list(doc) == ["timestamp", "summary", "stockouts", "overstock", "slow_movers",
                         "demand_clarity", "rop_recommendations"]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", doc["timestamp"])
    assert {k: len(v) for k, v in doc.items() if k != "timestamp"} == counts
    # Sections keep their report order.
    want = [r.item_id for r in planning.reorder_recommendations(t, reports.REPORT_AS_OF).collect()]
    assert [r["item_id"] for r in doc["rop_recommendations"]] == want
    assert "_position" not in doc["rop_recommendations"][0]
    # The summary counts are the uncapped list lengths.
    flags = inventory.item_health_flags(t, reports.REPORT_AS_OF)
    assert sum(r["stockout_count"] for r in doc["summary"]) == flags.where("is_stockout").count()


def test_envelope_object_and_empty_sections(spark, sf001):
    t = SourceTables(spark, sf001)
    at = dt.datetime(2026, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc)
    empty = inventory.stockouts(t).where(F.lit(False))
    sections = bundles.sales_sections(t, reports.REPORT_AS_OF) + [
        sinks.Section("nothing", empty, [F.col("item_id")])]
    (row,) = sinks.json_envelope(spark, sections, at).collect()
    doc = json.loads(row.document)
    assert row.section_count == 3
    assert doc["timestamp"] == "2026-01-02T03:04:05.678Z"
    assert isinstance(doc["summary"], dict) and set(doc["summary"]) >= {"revenue_ytd"}
    assert isinstance(doc["by_division"], list) and doc["nothing"] == []


def test_load_fails_on_missing_or_mistyped_column(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    src = load_table(spark, sf001, "party")
    src.drop("short_name").write.parquet(os.path.join(folder, "party.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column short_name"):
        loading.check_files(spark, folder, ["party"])
    folder2 = tempfile.mkdtemp(prefix="run-")
    src.withColumn("customer_id", F.col("customer_id").cast("string")) \
        .write.parquet(os.path.join(folder2, "party.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "published")
    with pytest.raises(SchemaMismatch, match="customer_id is string"):
        loading.load_source_tables(spark, folder2, target, ["party"])
    assert not os.path.exists(target)


def test_load_widens_compatible_types_and_publishes(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    src = load_table(spark, sf001, "item_class")
    src.withColumn("class_id", F.col("class_id").cast("int")).withColumn("extra", F.lit(1)) \
        .write.parquet(os.path.join(folder, "item_class.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "published")
    (stats,) = loading.load_source_tables(spark, folder, target, ["item_class"]).collect()
    assert stats.row_count == src.count() and stats.null_key_count == 0
    published = loading.read_published(spark, target, "item_class")
    assert published.schema == load_table(spark, sf001, "item_class").schema


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


SERVICE = ["inventory_summary", "stockouts", "overstock", "slow_movers", "demand_clarity",
           "reorder_recommendations", "sales_summary", "sales_by_class", "top_customers",
           "inactive_customers"]


@pytest.mark.parametrize("name", SERVICE)
def test_service_reports_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["stockouts", "overstock", "slow_movers",
                                  "reorder_recommendations", "top_customers",
                                  "inactive_customers"])
def test_capped_lists_use_top_k(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_demand_clarity_scans_work_orders_once(spark, sf001):
    plan = _plan(reports.demand_clarity(spark, sf001))
    assert len(re.findall(r"FileScan parquet [^\n]*work_order\.parquet", plan)) == 1


def test_movement_filters_reach_the_scan(spark, sf001):
    df = reports.consumption_velocity(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                                "formatted")
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(quantity", plan)
    assert "GreaterThanOrEqual(transaction_date" in plan


@pytest.mark.parametrize("name", ["stockouts", "inventory_summary", "reorder_recommendations",
                                  "demand_clarity", "inactive_customers"])
@pytest.mark.parametrize("one_task_rows", [0, sinks.ONE_TASK_ROWS])
def test_single_report_document(spark, sf001, name, one_task_rows, monkeypatch):
    monkeypatch.setattr(sinks, "ONE_TASK_ROWS", one_task_rows)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), name)
    (count,) = bundles.deliver_report(spark, name, getattr(reports, name)(spark, sf001), folder).collect()
    doc = json.loads(_read_parts(folder))
    assert list(doc) == ["timestamp", "data"]
    rows = getattr(reports, name)(spark, sf001).collect()
    assert count.row_count == len(rows) == len(doc["data"])
    assert list(doc["data"][0]) == list(rows[0].asDict())
    key = "division_name" if name == "inventory_summary" else (
        "customer_id" if name == "inactive_customers" else "item_id")
    assert [r[key] for r in doc["data"]] == [r[key] for r in rows]


def test_frames_with_other_column_names_are_renamed(spark, sf001):
    src = load_table(spark, sf001, "item_class")
    renamed = src.select(F.col("class_id").alias("ItemClassPK"), F.col("class_code").alias("Code"),
                         F.col("class_name").alias("Name"))
    t = SourceTables(spark, frames={"item_class": renamed}, column_maps={
        "item_class": {"ItemClassPK": "class_id", "Code": "class_code", "Name": "class_name"}})
    assert t["item_class"].schema == src.schema
    assert sorted(t["item_class"].collect()) == sorted(src.collect())
