"""Recalled files, rewritten and compared silver tables, and stops in the middle of a change."""

import glob
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from callrefinery import session as rsession
from callrefinery.operators.rollup import customer_rollup
from callrefinery.operators.silver import silver_detail
from callrefinery.plans import recall, replace
from callrefinery.sources.tables import call_records


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def rows(frame):
    return Counter(tuple(plain(v) for v in r) for r in frame.collect())


class Stopped(Exception):
    pass


def stop_at(monkeypatch, number):
    """Renames work until the given one, which fails as if the job had been killed."""
    real, left = rsession.rename, [number]

    def rename(*args):
        if left[0] == 0:
            raise Stopped
        left[0] -= 1
        return real(*args)

    monkeypatch.setattr(rsession, "rename", rename)


def test_call_store_is_written_without_an_intermediate_copy(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(recall, "stored", None)
    store = os.path.join(scratch, "direct")
    recall.store_calls(spark, call_records(spark, odd), store)
    assert sorted(n for n in os.listdir(store) if n[0] not in "._") == ["cdr_calls", "customer_aggregates", "other_copies"]


def stored_rejects(spark, odd):
    from callrefinery.operators.silver import quarantine

    return quarantine(call_records(spark, odd)).collect()
