"""Whole jobs on small made-up batches written to fresh folders: CSV ingest, the batch
job and its reruns, merges, partition overwrite and day-by-day backfill."""

import json
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

import plain_python as model
from callrefinery.operators.rollup import customer_rollup
from callrefinery.operators.silver import silver_detail
from callrefinery import session as rsession
from callrefinery.plans import publish, refine, replace

H = model.CONTRACT
R1 = ["C1", " U1 ", "2026-10-21T04:27:51", "2026-10-21T04:29:01", "70", "voice", "CL", "CL", "3", "2026-10-21"]
R2 = ["C2", "U2", "2026-10-21T05:00:00", "2026-10-21T05:01:00", "60", "SMS", "CL", "US", "0.5", "2026-10-21"]
R3 = ["C3", "", "bad", "", "-50", "DATA", "PT", "", "n/a", "2026/10/21"]
R4 = ["C4", "U1", "2026-10-20T23:00:00", "2026-10-20T23:10:00", "600", "VOICE", "ES", "ES", "1.25", "2026-10-22"]


def write(folder, name, header, rows, bom=False):
    # Made-up batch files with drifting headers.
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        if header is not None:
            f.write(("\ufeff" if bom else "") + ",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


@pytest.fixture()
def batch_folder(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "archive"))
    write(folder, "b_first.csv", H, [R1, R2, R3])
    order = list(reversed(H))
    write(folder, "a b+é.csv", order, [[dict(zip(H, r))[c] for c in order] for r in (R1, R4)], bom=True)
    write(folder, "c.csv", H + ["record_status"], [R2 + ["OK"], R4 + ["REVIEW"]])
    no_cost = [c for c in H if c != "cost_usd"]
    write(folder, "d.csv", no_cost, [[dict(zip(H, R2))[c] for c in no_cost]])
    write(folder, "e.csv", None, [])
    write(folder, "F.CSV", H, [R1])
    write(folder, "_SUCCESS", None, [])
    write(os.path.join(folder, "archive"), "old.csv", H, [R1])
    return folder


def expected_raw():
    def pick(header, r):
        d = dict(zip(H, r))
        return tuple((d[c] or None) if c in header else None for c in H)
    rows = [pick(H, r) + ("b_first.csv",) for r in (R1, R2, R3)]
    rows += [pick(H, r) + ("a b+é.csv",) for r in (R1, R4)]
    rows += [pick(H, r) + ("c.csv",) for r in (R2, R4)]
    rows += [pick([c for c in H if c != "cost_usd"], R2) + ("d.csv",)]
    return Counter(rows)


def snapshot(spark, out):
    silver = sorted(tuple(r) for r in spark.read.parquet(f"{out}/silver/cdr_calls").collect())
    rollup = [tuple(r) for r in spark.read.parquet(f"{out}/silver/customer_aggregates").collect()]
    csvs = {}
    for rel in ("csv/cdr_calls", "csv/customer_aggregates"):
        parts = [n for n in os.listdir(f"{out}/{rel}") if n.startswith("part-")]
        assert len(parts) == 1
        with open(f"{out}/{rel}/{parts[0]}", encoding="utf-8") as f:
            csvs[rel] = sorted(f.read().splitlines())
    with open(f"{out}/reports/data_quality_report.json", encoding="utf-8") as f:
        report = f.read()
    return silver, rollup, csvs, report


def run_state(out):
    with open(f"{out}/_run.json", encoding="utf-8") as f:
        return json.load(f)["state"]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["write_silver", "write_rollup", "write_csv_copies", "write_report", "publish_run", 0, 1, 2])
def test_a_run_that_stops_leaves_one_whole_run(spark, batch_folder, scratch, monkeypatch, step):
    out = os.path.join(scratch, "out")
    refine.refine_folder(spark, os.path.join(batch_folder, "b_first.csv"), out)
    with open(f"{out}/notes.txt", "w", encoding="utf-8") as f:
        f.write("not an output of the job")
    old = snapshot(spark, out)

    def stop(*args, **kwargs):
        raise Stopped

    with monkeypatch.context() as patch:
        if isinstance(step, str):
            patch.setattr(publish, step, stop)
        else:  # among the renames that publish the run
            real, publish_run = rsession.rename, publish.publish_run
            left = [step]

            def rename(*args):
                left[0] -= 1
                return real(*args) if left[0] >= 0 else stop()

            def publishing(*args, **kwargs):
                patch.setattr(rsession, "rename", rename)
                publish_run(*args, **kwargs)

            patch.setattr(publish, "publish_run", publishing)
        with pytest.raises(Stopped):
            refine.refine_folder(spark, batch_folder, out)
    replace.settle(spark, out)
    left_behind = snapshot(spark, out)
    assert run_state(out) == "complete"
    refine.refine_folder(spark, batch_folder, out)
    new = snapshot(spark, out)
    assert left_behind == (old if isinstance(step, str) else new) and old != new
    assert os.path.exists(f"{out}/notes.txt")


def test_one_file_as_input_and_nothing_published(spark, batch_folder):
    before = sorted(os.listdir(batch_folder))
    got = refine.refine_folder(spark, os.path.join(batch_folder, "b_first.csv"))
    assert {r["source_file"] for r in got.silver.collect()} == {"b_first.csv"}
    assert got.rollup.count() == 2
    assert got.report["quality_checks"]["raw_record_count"] == 3
    assert got.output is None and sorted(os.listdir(batch_folder)) == before


def test_report_reads_back_with_names_that_differ_in_case(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    write(folder, "a.csv", H, [R1])
    write(folder, "A.csv", H, [R2, R4])
    out = os.path.join(scratch, "out")
    refine.refine_folder(spark, folder, out)
    row = publish.read_report(spark, out).first().asDict(recursive=True)
    assert row["input"]["records_by_file"] == {"a.csv": 1, "A.csv": 2}
    assert row["input"]["files"]["a.csv"]["columns"] == H
    assert row["quality_checks"]["quintile_outlier_candidates"]["duration_seconds"]["quintiles"]["p80"] == 600.0
    assert row["idempotency"]["key_column"] == "record_hash"



def test_csv_copy_joins_many_parts_in_order(spark, scratch):
    frame = spark.range(5000).selectExpr("id", "if(id % 7 = 0, null, concat('a \"quoted\", name ', id)) AS name").repartition(12).orderBy("id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            publish.write_csv(frame, f"{scratch}/copy")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [n for n in os.listdir(f"{scratch}/copy") if not n.startswith(".")] == ["part-00000.csv"]
    with open(f"{scratch}/copy/part-00000.csv", encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "id,name" and [int(line.split(",")[0]) for line in lines[1:]] == list(range(5000))
    back = publish.read_csv(spark, f"{scratch}/copy", "id long, name string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, frame.collect()))
    publish.write_csv(frame.where("id < 0"), f"{scratch}/none")
    with open(f"{scratch}/none/part-00000.csv", encoding="utf-8") as f:
        assert f.read() == "id,name\n"
