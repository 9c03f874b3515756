"""Largest number of simultaneous calls, against a look at every start."""

import random
from datetime import datetime, timedelta, timezone

from callrefinery.operators.concurrency import peak_concurrent_calls
from callrefinery.plans import calls

SCHEMA = "record_hash string, customer_id string, call_id string, call_start timestamp, call_end timestamp"


def expected(rows):
    known = {}
    for h, customer, call, start, end in rows:
        if customer is not None and start is not None and end is not None and end > start:
            known.setdefault(customer, set()).add((call, start, end, h if call is None else None))
    peaks = {}
    for customer, spans in known.items():
        best = max((sum(s[1] <= t[1] < s[2] for s in spans), -t[1].timestamp()) for t in spans)
        peaks[customer] = (best[0], datetime.fromtimestamp(-best[1], timezone.utc).replace(tzinfo=None))
    return peaks


def found(frame):
    return {r["customer_id"]: (r["peak_calls"], r["peak_start"].astimezone(timezone.utc).replace(tzinfo=None)) for r in frame.collect()}


def test_peaks_of_busy_and_quiet_customers(spark):
    rng = random.Random(8)
    start = datetime(2026, 3, 1, 22, tzinfo=timezone.utc)
    rows = []
    for i in range(1500):
        begin = start + timedelta(minutes=rng.randrange(60 * 30), seconds=rng.choice([0, 0, 30]))
        length = rng.choice([0, 0, 60, 600, 3600, 7200, 100_000, -60])
        # A third of the calls belong to one customer.
        rows.append((f"h{i}", "hot" if i % 3 == 0 else f"U{rng.randrange(60)}", rng.choice([None, f"C{rng.randrange(400)}"]), begin, begin + timedelta(seconds=length)))
    rows += [(f"again{i}", *rows[i][1:]) for i in range(0, 900, 7)]
    rows += [("n1", None, "C", start, start + timedelta(1)), ("n2", "U1", "C", None, start), ("n3", "U1", "C", start, None)]
    # One call ends as the next begins; both ends of the time line lie before 1970.
    old = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    rows += [("t1", "touch", "a", old, old + timedelta(minutes=30)), ("t2", "touch", "b", old + timedelta(minutes=30), old + timedelta(minutes=50))]
    got = found(peak_concurrent_calls(spark.createDataFrame(rows, SCHEMA)))
    assert got == expected(rows) and got["touch"][0] == 1


def test_odd_call_records(spark, data_root):
    silver = calls.silver_detail(spark, f"{data_root}/odd").select("record_hash", "customer_id", "call_id", "call_start", "call_end")
    rows = [(*r[:3], *(t and t.astimezone(timezone.utc) for t in r[3:])) for r in silver.collect()]
    assert found(calls.peak_concurrent_calls(spark, f"{data_root}/odd")) == expected(rows)
