"""Merged calls, statements and restated figures against plain-Python readings of the same rules."""

import math
from collections import Counter, defaultdict
from datetime import date, timezone

import plain_python as model
import pyarrow.parquet as pq
import pytest
from callrefinery.operators import billing
from callrefinery.operators.normalize import normalize
from callrefinery.plans import calls
from pyspark.sql import functions as F

RAW = ", ".join(f"{c} string" for c in model.CONTRACT) + ", source_file string, landed_at string"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def raws(odd):
    return pq.read_table(f"{odd}/call_records.parquet").to_pylist()


def plain(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6) + 0.0 if math.isfinite(value) else value
    return value.astimezone(timezone.utc) if hasattr(value, "astimezone") else value


def rows(frame):
    return Counter(tuple(plain(v) for v in r) for r in frame.collect())


def order(value):
    """NaN above all numbers, text by its bytes."""
    return value.encode() if isinstance(value, str) else (isinstance(value, float) and math.isnan(value), value)


def merged(raws):
    groups = defaultdict(list)
    for raw in raws:
        row = model.normalize(raw)
        if (row["duration_seconds"] or 0) >= 0:
            key = (row["call_id"], row["customer_id"], row["call_start"])
            code = model.record_hash(row)
            groups[code if None in key else key].append((row, raw["landed_at"], code))
    out = []
    for versions in groups.values():
        call = {}
        for c in model.CONTRACT:
            known = [(-at.timestamp(), row["source_file"].encode(), order(row[c]), row[c]) for row, at, _ in versions if row[c] is not None]
            call[c] = min(known, key=lambda k: k[:3])[3] if known else None
        out.append({**call, "versions": len({code for _, _, code in versions})})
    return out


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_merged_calls_and_statements(spark, odd, raws):
    expected = merged(raws)
    assert max(c["versions"] for c in expected) > 1
    assert rows(calls.merged_calls(spark, odd)) == Counter(tuple(plain(v) for v in c.values()) for c in expected)
    sums = defaultdict(list)
    for c in expected:
        if c["customer_id"] is not None:
            month = c["call_start"] and c["call_start"].date().replace(day=1)
            countries = (c["origin_country"], c["destination_country"])
            abroad = None if None in countries else countries[0] != countries[1]
            for line in ((True, None, None), (False, c["call_type"], abroad)):
                sums[(c["customer_id"], month, *line)].append(c)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in calls.monthly_statements(spark, odd).collect()}
    assert got.keys() == sums.keys()
    for key, billed in sums.items():
        seconds, cost = total(c["duration_seconds"] for c in billed), total(c["cost_usd"] for c in billed)
        assert got[key][0] == len(billed)
        assert got[key][1:] == pytest.approx((None if seconds is None else seconds / 60, cost), abs=0.00501, nan_ok=True)


def test_a_late_copy_without_a_cost_does_not_hide_the_known_cost(spark):
    # Made-up calls.
    call = ["C1", "U1", "2026-10-21T04:27:51", None, "70", "voice", "CL", "CL", "3", "2026-10-21"]
    later = [*call[:3], "2026-10-21T04:29:01", "71", "VOICE", None, "CL", None, "2026-10-22"]
    first, second = "2026-10-21", "2026-10-22"
    made = [(*call, "b.csv", first), (*later, "a.csv", second), (*call, "a.csv", first), (*call[:4], "-1", *call[5:], "z.csv", second)]
    frame = spark.createDataFrame(made, RAW).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    got = billing.merged_calls(normalize(frame, keep=("landed_at",))).collect()
    assert len(got) == 1
    assert (got[0]["duration_seconds"], got[0]["cost_usd"], got[0]["origin_country"], got[0]["ingestion_date"], got[0]["versions"]) == (71, 3.0, "CL", date(2026, 10, 22), 2)


def test_resent_calls(spark, odd, raws):
    groups = defaultdict(list)
    for row in model.silver(raws).values():
        if row["customer_id"] is not None:
            groups[tuple(plain(row[c]) for c in model.CONTRACT[:9])].append(row)
    expected = defaultdict(list)
    for same in groups.values():
        expected[same[0]["customer_id"]] += same[1:]
    got = {r[0]: tuple(r)[1:] for r in calls.resent_call_overcount(spark, odd).collect()}
    assert got and got.keys() == {c for c, extra in expected.items() if extra}
    for customer, found in got.items():
        extra = expected[customer]
        sums = (total(r["call_duration_minutes"] for r in extra), total(r["cost_usd"] for r in extra))
        assert found[0] == len(extra) and found[1:] == pytest.approx(sums, abs=0.00501, nan_ok=True)


def test_restated_figures(spark, odd, raws):
    known = {}
    for raw in raws:
        code = model.record_hash(model.normalize(raw))
        day = raw["landed_at"].astimezone(timezone.utc).date()
        known[code] = min(known.get(code, day), day)
    silver = model.silver(raws)
    days = {(row["ingestion_date"], known[code]) for code, row in silver.items()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in calls.restated_daily_figures(spark, odd).collect()}
    assert got.keys() == days
    for (ingested, day), found in got.items():
        upto = [r for code, r in silver.items() if r["ingestion_date"] == ingested and known[code] <= day]
        sums = (total(r["call_duration_minutes"] for r in upto), total(r["cost_usd"] for r in upto))
        assert found[0] == len(upto) and found[1:] == pytest.approx(sums, nan_ok=True)
