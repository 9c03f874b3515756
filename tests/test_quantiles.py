"""Distributed running totals, exact quintiles and tails against brute force."""

import math
import random

import plain_python as model
from pyspark.sql import functions as F
from callrefinery.operators.ordering import in_ranges, ranked
from callrefinery.operators.quantiles import approx_quintiles, quintiles, tail_outliers


def test_rank_is_the_position_across_ranges(spark):
    keys = [f"U{i}" for i in range(500)] + ["u1", "U10", "Z", "a", "\tx"]
    random.Random(3).shuffle(keys)
    frame = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {(r["k"], r["rank"]) for r in ranked(frame, "k").collect()}
    assert got == {(k, i + 1) for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}


def test_ranges_are_sorted_and_cover_every_row(spark):
    # Without merging small ranges, as on a table that fills many tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        values = [i * 37 % 1009 for i in range(1009)] * 2
        frame = spark.createDataFrame([(v,) for v in values], "v long")
        rows = in_ranges(frame, F.desc("v")).collect()
        assert len({r["_range"] for r in rows}) > 3
        assert [r["v"] for r in sorted(rows, key=lambda r: (r["_range"], r["_place"]))] == sorted(values, reverse=True)
        got = sorted((r["rank"], r["v"]) for r in ranked(frame, F.desc("v")).collect())
        assert got == list(enumerate(sorted(values, reverse=True), 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def silver_of(spark, durations, costs):
    return spark.createDataFrame(list(zip(durations, costs)), "duration_seconds long, cost_usd double")


def test_quintiles_match_nearest_rank(spark):
    rnd = random.Random(11)
    durations = [rnd.choice([0, 0, 0, 5, 60, 61, 300, None]) for _ in range(997)]
    costs = [rnd.choice([0.1, 0.25, 1.0, 3.5, float("nan"), None, float("inf"), -0.05]) for _ in range(997)]
    got = {r["measure"]: r for r in quintiles(silver_of(spark, durations, costs)).collect()}
    for name, values in (("duration_seconds", [None if d is None else float(d) for d in durations]), ("cost_usd", costs)):
        row = got[name]
        assert row["n"] == sum(1 for v in values if v is not None and not math.isnan(v))
        for k in range(1, 5):
            assert row[f"p{20 * k}"] == model.nearest_rank(values, k)


def test_tails_count_nan_above(spark):
    costs = [1.0, 2.0, 3.0, 4.0, 5.0, float("nan"), None, 0.5, 6.0, 6.0]
    durations = [None] * len(costs)
    got = {r["measure"]: r for r in tail_outliers(silver_of(spark, durations, costs)).collect()}
    p20, p80 = model.nearest_rank(costs, 1), model.nearest_rank(costs, 4)
    lower = sum(1 for c in costs if c is not None and not math.isnan(c) and c < p20)
    upper = sum(1 for c in costs if c is not None and (math.isnan(c) or c > p80))
    assert (got["cost_usd"]["lower_tail_count"], got["cost_usd"]["upper_tail_count"]) == (lower, upper)
    assert got["cost_usd"]["outlier_candidate_count"] == lower + upper
    assert tuple(got["duration_seconds"])[1:] == (0, 0, 0)


def test_empty_constant_and_approximate(spark):
    frame = silver_of(spark, [7, 7, 7], [None, None, None])
    got = {r["measure"]: r for r in quintiles(frame).collect()}
    assert [got["duration_seconds"][f"p{20 * k}"] for k in range(1, 5)] == [7.0] * 4
    assert got["cost_usd"]["n"] == 0 and got["cost_usd"]["p20"] is None
    none = {r["measure"]: r for r in approx_quintiles(frame).collect()}
    assert none["cost_usd"]["n"] == 0 and none["cost_usd"]["p80"] is None and none["duration_seconds"]["p20"] == 7.0
    rnd = random.Random(5)
    values = [rnd.randint(0, 5000) for _ in range(4000)]
    approx = {r["measure"]: r for r in approx_quintiles(silver_of(spark, values, [1.0] * 4000)).collect()}
    ordered = sorted(values)
    n = len(values)
    for k in range(1, 5):
        v = approx["duration_seconds"][f"p{20 * k}"]
        lo = ordered.index(v) + 1
        hi = n - ordered[::-1].index(v)
        target = -(-k * n // 5)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert approx["duration_seconds"]["n"] == n


def test_bounds_fall_in_any_range(spark):
    rnd = random.Random(23)
    durations = [rnd.randint(0, 900) for _ in range(3000)]
    costs = [round(rnd.uniform(-1, 50), 2) for _ in range(2000)] + [7.25] * 1000  # a third holds one value
    expected = {"duration_seconds": [model.nearest_rank([float(d) for d in durations], k) for k in range(1, 5)],
                "cost_usd": [model.nearest_rank(costs, k) for k in range(1, 5)]}
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        try:
            for row in quintiles(silver_of(spark, durations, costs)).collect():
                assert list(row[2:]) == expected[row[0]]
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
