"""Bronze to typed rows: one ``select`` generated from the contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import CALLS, Contract
from ..functions import clean, parse_field


def conform(frame: DataFrame, contract: Contract = CALLS, keep=()) -> DataFrame:
    """Bind a frame to the contract by name: absent contract columns become null strings,
    other columns are dropped, and the lineage column (plus ``keep``) is passed through."""
    present = set(frame.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in contract.columns
    ]
    return frame.select(*cols, contract.lineage_column, *keep)


def blank_to_null(raw: DataFrame, contract: Contract = CALLS, keep=()) -> DataFrame:
    """Every contract value trimmed of ASCII spaces, empty results turned to null."""
    return raw.select(
        *[clean(c).alias(c) for c in contract.columns], contract.lineage_column, *keep
    )


def normalize(raw: DataFrame, contract: Contract = CALLS, keep=()) -> DataFrame:
    """Trim, null out blanks and type every contract column; row count is unchanged."""
    return raw.select(
        *[parse_field(f.name, f.kind, contract).alias(f.name) for f in contract.fields],
        contract.lineage_column,
        *keep,
    )
