"""Streaming jobs end in the same state as the batch jobs, across a stop and restart."""

import os
from datetime import datetime, timezone
from callrefinery.operators.profile import row_reconciliation
from callrefinery.operators.rollup import customer_rollup
from callrefinery.operators.silver import silver_detail
from callrefinery.streaming import calls as streams

# Made-up bronze rows: a copy re-sent later from a smaller file name, a reject, a null customer.
ROWS = [
    ("C1", "U1", "2026-10-21T04:27:51", "2026-10-21T04:29:01", "70", "VOICE", "CL", "CL", "3", "2026-10-21", None, "m.csv", 1),
    ("C2", "U2", "2026-10-21T05:00:00", "2026-10-21T05:01:00", "60", "sms", "CL", "US", "0.5", "2026-10-21", None, "m.csv", 1),
    ("C3", None, "2026-10-21T06:00:00", "2026-10-21T06:01:00", "-50", "DATA", "PT", "PT", "1", "2026-10-21", "OK", "n.csv", 2),
    ("C1", " U1 ", "2026-10-21T04:27:51", "2026-10-21T04:29:01", "70", "voice", "cl", "CL", "3.00", "2026-10-21", None, "a.csv", 3),
    ("C4", None, "2026-10-22T01:00:00", "2026-10-22T01:00:30", "30", "VOICE", "ES", "ES", "0.2", "2026-10-22", None, "a.csv", 3),
]


def land(spark, folder, rows, tag):
    frame = spark.createDataFrame(
        [r[:-1] + (datetime(2026, 10, 20 + r[-1], tzinfo=timezone.utc),) for r in rows], streams.BRONZE_SCHEMA
    )
    frame.coalesce(1).write.parquet(f"{folder}-{tag}")
    part = [n for n in os.listdir(f"{folder}-{tag}") if n.endswith(".parquet")][0]
    os.rename(f"{folder}-{tag}/{part}", f"{folder}/{tag}.parquet")


def run_twice(spark, scratch, start):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for tag, rows in (("first", ROWS[:3]), ("second", ROWS[3:])):
        land(spark, landing, rows, tag)
        start(streams.bronze_stream(spark, landing), os.path.join(scratch, "checkpoint")).awaitTermination()


def batch(spark):
    frame = spark.createDataFrame(
        [r[:-1] + (datetime(2026, 10, 20 + r[-1], tzinfo=timezone.utc),) for r in ROWS], streams.BRONZE_SCHEMA
    )
    return frame.drop("record_status", "landed_at")


def test_totals_and_counters_equal_batch(spark, scratch):
    totals = os.path.join(scratch, "totals")
    run_twice(spark, os.path.join(scratch, "t"), lambda s, c: streams.customer_totals(s, totals, c))
    expected = sorted(tuple(r) for r in customer_rollup(silver_detail(batch(spark))).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(totals).collect()) == expected
    state = os.path.join(scratch, "state")
    run_twice(spark, os.path.join(scratch, "c"), lambda s, c: streams.quality_counters(s, state, c))
    assert spark.read.parquet(f"{state}/counters").collect()[0] == row_reconciliation(batch(spark)).collect()[0]
    # The counters add up changes; they do not read the silver rows again.
    assert not [f for f in streams.counters(spark, state).inputFiles() if "/silver/" in f]


def test_dedup_loses_no_record_when_files_land_out_of_order(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "deduped")
    os.makedirs(landing)
    # The newest rows first, one file per trigger, with rows ten days older than the bound after them.
    late = [r[:-1] + (r[-1] + days,) for days in (0, -15) for r in ROWS]
    for k, row in enumerate(sorted(late, key=lambda r: -r[-1])):
        land(spark, landing, [row], f"f{k}")
    streams.dedup_within_lateness(streams.bronze_stream(spark, landing), table, os.path.join(scratch, "cp")).awaitTermination()
    kept = [r["record_hash"] for r in spark.read.parquet(table).collect()]
    expected = {r["record_hash"] for r in silver_detail(batch(spark)).collect()}
    assert set(kept) == expected and len(kept) == 2 * len(expected)


def test_credit_alerts_are_given_once(spark, scratch):
    # U1 owes 3 dollars for a call that arrives twice.
    for limit, expected in ((3, []), (2.99, [("U1", "2026-10-01")]), (0.2, [("U1", "2026-10-01"), ("U2", "2026-10-01")])):
        root = f"{scratch}/{limit}"
        os.makedirs(root)
        run_twice(spark, root, lambda s, c: streams.credit_limit_alerts(s, f"{root}/alerts", c, limit))
        alerts = spark.read.schema("customer_id string, month date, epoch bigint").parquet(f"{root}/alerts")
        assert sorted((r["customer_id"], r["month"].isoformat()) for r in alerts.collect()) == expected
