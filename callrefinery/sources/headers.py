"""Header audit expressions shared by the file and the line-table sources.

A header is split on commas in file order (byte-order mark and line ending
removed).  Matching against the contract is exact and case-sensitive: a name
not in the contract is unexpected (repeats kept), a contract name absent from
the header is missing, and a contract name present twice is neither, although
ingest cannot bind it and fills it with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..contract import CALLS, Contract

BOM = "\ufeff"


def header_line(line: Column) -> Column:
    """Line 1 without a leading byte-order mark or a trailing carriage return."""
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def header_columns(line: Column) -> Column:
    """Header names in file order; the empty list for a file without lines."""
    return F.when(line.isNull(), F.array().cast("array<string>")).otherwise(F.split(header_line(line), ",", -1))


def _contract_array(contract: Contract) -> Column:
    return F.array(*[F.lit(c) for c in contract.columns])


def unexpected_columns(names: Column, contract: Contract = CALLS) -> Column:
    wanted = _contract_array(contract)
    return F.filter(names, lambda n: ~F.array_contains(wanted, n))


def missing_columns(names: Column, contract: Contract = CALLS) -> Column:
    return F.filter(_contract_array(contract), lambda c: ~F.array_contains(names, c))


def unbound_columns(names: Column, contract: Contract = CALLS) -> Column:
    """Contract names the header does not supply once: absent or repeated."""
    return F.filter(
        _contract_array(contract),
        lambda c: F.size(F.filter(names, lambda n: n == c)) != 1,
    )


def contract_positions(names: Column, contract: Contract = CALLS) -> Column:
    """Struct of 1-based header positions per contract column, null where unbound."""
    fields = []
    for c in contract.columns:
        hits = F.filter(
            F.transform(names, lambda n, i: F.when(n == F.lit(c), i + 1)), lambda p: p.isNotNull()
        )
        fields.append(F.when(F.size(hits) == 1, hits[0]).alias(c))
    return F.struct(*fields)


def audit_columns(line: Column, contract: Contract = CALLS) -> list[Column]:
    names = header_columns(line)
    return [
        names.alias("header_columns"),
        unexpected_columns(names, contract).alias("unexpected_columns"),
        missing_columns(names, contract).alias("missing_columns"),
    ]
