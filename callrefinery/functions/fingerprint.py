"""Content fingerprint of a typed record.

Each typed value is rendered as Spark renders it when cast to string
(timestamps ``yyyy-MM-dd HH:mm:ss`` in the session zone, which the jobs pin to
UTC; doubles in Java form such as ``3.0``, ``1.0E7`` or ``NaN``), null becomes
the contract's null token, and the ten texts form a compact JSON array whose
UTF-8 bytes are hashed with SHA-256.  Lineage and derived columns take no part,
so re-sent copies of a call from any file share one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..contract import CALLS, Contract


def canonical_text(columns, null_token: str) -> Column:
    """The JSON array that is hashed."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_token)) for c in columns]
    return F.to_json(F.array(*parts))


def record_hash(contract: Contract = CALLS) -> Column:
    """SHA-256 (64 lower-case hex digits) of the contract columns' canonical text."""
    return F.sha2(canonical_text(contract.columns, contract.null_token), 256)
