"""Copies of the silver calls for outside analysts, with keys in place of the ids."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import SILVER_COLUMNS

#: Ids and the keys that stand in for them.
KEYS = {"customer_id": "customer_key", "call_id": "call_key"}
#: Without record_hash, which could be matched by trying out ids, and source_file.
COLUMNS = ["customer_id", "customer_id_is_null", "call_id", *SILVER_COLUMNS[5:]]


def pseudonymous_silver(silver: DataFrame, secret: bytes) -> DataFrame:
    """``silver`` with each customer and call id replaced by its HMAC-SHA-256 under ``secret``.

    One id has one key in every copy made with the same secret, whatever else the table holds, so
    copies of several months can be joined; without the secret no key can be traced by trying out
    ids.  Null ids stay null.  The secret travels inside the serialized function only: as a
    literal it would show up in query plans and event logs.
    """

    def key_of(kind: str):
        def key(value: str) -> str:
            found = value
            # A very short id could turn up in its own key by chance.
            while value in found:
                found = hmac.new(secret, f"{kind}:{found}".encode(), hashlib.sha256).hexdigest()
            return found

        @F.pandas_udf("string")
        def keys(ids: pd.Series) -> pd.Series:
            return ids.map(key, na_action="ignore")

        return keys

    return silver.select(*[key_of(c)(c).alias(KEYS[c]) if c in KEYS else F.col(c) for c in COLUMNS])
