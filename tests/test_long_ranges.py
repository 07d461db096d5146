"""Cases that need many rows or long ranges of dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse import reports
from stockpulse.operators.ranking import global_rank
from stockpulse.plans.analytics import smoothed_weekly_demand
from stockpulse.session import checkpoint_root
from stockpulse.sources.sinks import read_json_records, write_json_records


@pytest.mark.parametrize("alpha", [0.3, 1.0])
def test_smoothed_demand_follows_the_recurrence_over_decades(spark, alpha):
    moves = {dt.datetime(1970, 1, 5, 8): 10, dt.datetime(1970, 1, 19): 4, dt.datetime(2025, 6, 2): 7}
    rows = [(i, 1, "SHIP", -q, day, day) for i, (day, q) in enumerate(moves.items())]
    frame = spark.createDataFrame(rows, "transaction_id long, item_id long, transaction_type string, "
                                        "quantity int, transaction_date timestamp_ntz, "
                                        "entered_at timestamp_ntz")
    table = frame.withColumn("quantity", F.col("quantity").cast("decimal(18,4)"))
    got = smoothed_weekly_demand({"inventory_transaction": table}, alpha).orderBy("week_start").collect()

    week, value, want = dt.date(1970, 1, 5), None, []
    while week <= dt.date(2025, 6, 2):
        units = sum(q for day, q in moves.items() if week <= day.date() < week + dt.timedelta(7))
        value = units if value is None else alpha * units + (1 - alpha) * value
        want.append((week, units, value))
        week += dt.timedelta(7)
    assert [(r.week_start, r.units) for r in got] == [w[:2] for w in want]
    assert [r.smoothed for r in got] == pytest.approx([w[2] for w in want], abs=1e-12)


def test_global_rank_numbers_many_wide_unsorted_rows(spark):
    n = 600_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("value"), F.repeat(F.lit("x"), 200).alias("wide"))
    ranked = global_rank(rows.withColumn("one", F.lit(1).cast("long")), [F.col("value"), F.col("id")],
                         "one", "rank", "run")
    found = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (n, 1, n)


def test_records_read_back_equal_in_value_and_order(spark, sf001, tmp_path):
    late = reports.late_transactions(spark, sf001).repartition(3).sortWithinPartitions("transaction_id")
    late = spark.createDataFrame(late.collect(), late.schema).coalesce(3)
    write_json_records(late, str(tmp_path / "late"))
    assert read_json_records(spark, str(tmp_path / "late"), late.schema).collect() == late.collect()


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)
