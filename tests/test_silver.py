"""Silver build, rollup and profiles checked against the plain-Python model on the odd table."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import plain_python as model
from callrefinery.operators import audit, rollup
from callrefinery.operators.normalize import normalize
from callrefinery.operators.silver import silver_detail, valid_duration_filter
from callrefinery.plans import calls


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_valid_filter_keeps_null_and_zero(spark):
    rows = [(v,) for v in ["-0.5", "n/a", None, "-1", "0"]]
    frame = spark.createDataFrame(rows, "duration_seconds string")
    raw = frame.select(*[F.lit(None).cast("string").alias(c) for c in model.CONTRACT if c != "duration_seconds"],
                       "duration_seconds", F.lit("f.csv").alias("source_file"))
    kept = [r["duration_seconds"] for r in valid_duration_filter(normalize(raw)).collect()]
    assert Counter(kept) == Counter([0, None, None, 0])


def test_customer_key_variants(spark):
    # Made-up silver rows whose customer ids differ only by case and white space.
    rows = [("h1", "U1"), ("h2", "u1"), ("h3", "\tU1"), ("h4", "U2"), ("h5", "U1"), ("h6", None)]
    silver = spark.createDataFrame(rows, "record_hash string, customer_id string")
    got = audit.customer_key_variants(silver).collect()
    assert len(got) == 1
    assert got[0]["canonical_key"] == "U1" and list(got[0]["variants"]) == ["\tU1", "U1", "u1"]
    assert got[0]["silver_rows"] == 4


def test_quality_report_agrees_with_its_parts(spark, odd):
    from callrefinery.plans import sinks

    spark.catalog.clearCache()
    figures = {(r["section"], r["metric"], r["subject"]): r["value"] for r in sinks.quality_report(spark, odd).collect()}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    rec = calls.row_reconciliation(spark, odd).collect()[0]
    assert figures[("quality_checks", "raw_record_count", "")] == rec["raw_rows"]
    assert figures[("quality_checks", "negative_duration", "")] == rec["rejected_rows"]
    assert figures[("quality_checks", "duplicates_removed", "")] == rec["duplicates_removed"]
    assert figures[("outputs", "customer_aggregate_rows", "")] == rec["rollup_rows"]
    for r in calls.rows_per_file(spark, odd).collect():
        assert figures[("input", "records_by_file", r["source_file"])] == r["rows"]
    for r in calls.quintiles(spark, odd).collect():
        for k in (20, 40, 60, 80):
            assert figures[("quality_checks", f"p{k}", r["measure"])] == r[f"p{k}"]
    for r in calls.tail_outliers(spark, odd).collect():
        assert figures[("quality_checks", "outlier_candidate_count", r["measure"])] == r["outlier_candidate_count"]
    for r in calls.null_profile(spark, odd).collect():
        assert figures[("quality_checks", "null_percentage", r["column_name"])] == r["null_percentage"]
