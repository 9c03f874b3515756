"""A plain-Python model of the call contract, row by row, to check the Spark jobs against.

It follows the written rules directly (no Spark), so agreement on small and
odd inputs is evidence that the Spark expressions mean what the rules say.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

CONTRACT = [
    "call_id", "customer_id", "call_start", "call_end", "duration_seconds",
    "call_type", "origin_country", "destination_country", "cost_usd", "ingestion_date",
]
KINDS = ["string", "string", "timestamp", "timestamp", "long", "code", "code", "code", "double", "date"]
CRITICAL = CONTRACT[:9]
NULL_TOKEN = "__NULL__"


def clean(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def parse_long(v):
    v = clean(v)
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return None
    n = int(v.split(".")[0])
    return n if -(2**63) <= n < 2**63 else None


def parse_double(v):
    v = clean(v)
    if v is None:
        return None
    if v in ("NaN", "Infinity", "-Infinity"):
        return float(v.replace("Infinity", "inf"))
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    return None


def parse_timestamp(v):
    v = clean(v)
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return datetime.strptime(v, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def parse_date(v):
    v = clean(v)
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return date.fromisoformat(v)
    except ValueError:
        return None


def typed(kind, v):
    if kind == "string":
        return clean(v)
    if kind == "code":
        c = clean(v)
        return None if c is None else c.upper()
    return {"timestamp": parse_timestamp, "date": parse_date, "long": parse_long, "double": parse_double}[kind](v)


def normalize(raw: dict) -> dict:
    out = {c: typed(k, raw.get(c)) for c, k in zip(CONTRACT, KINDS)}
    out["source_file"] = raw["source_file"]
    return out


def java_double(x: float) -> str:
    """Java's Double.toString for the values used in tests."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        if "e" in s or "E" in s:
            s = format(x, "f")
        return s if "." in s else s + ".0"
    d = Decimal(repr(x)).normalize()
    sign, digits, _ = d.as_tuple()
    ds = "".join(map(str, digits))
    return f"{'-' if sign else ''}{ds[0]}.{ds[1:] or '0'}E{d.adjusted()}"


def text_of(kind, v):
    if v is None:
        return NULL_TOKEN
    if kind == "timestamp":
        return v.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    if kind == "date":
        return v.isoformat()
    if kind == "long":
        return str(v)
    if kind == "double":
        return java_double(v)
    return v


def record_hash(norm: dict) -> str:
    texts = [text_of(k, norm[c]) for c, k in zip(CONTRACT, KINDS)]
    payload = json.dumps(texts, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()


def silver(raws: list[dict]) -> dict:
    """record_hash -> silver row (dict) by the contract rules."""
    best = {}
    for raw in raws:
        n = normalize(raw)
        d = n["duration_seconds"]
        if d is not None and d < 0:
            continue
        h = record_hash(n)
        row = dict(n)
        row["record_hash"] = h
        row["customer_id_is_null"] = n["customer_id"] is None
        row["call_duration_minutes"] = None if d is None else d / 60.0
        o, t = n["origin_country"], n["destination_country"]
        row["is_international_call"] = None if o is None or t is None else o != t
        if h not in best or row["source_file"].encode() < best[h]["source_file"].encode():
            best[h] = row
    return best


def half_up(x, places=2):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def rollup(silver_rows: dict) -> dict:
    acc = {}
    for r in silver_rows.values():
        c = r["customer_id"]
        if c is None:
            continue
        a = acc.setdefault(c, [0, None, None])
        a[0] += 1
        if r["call_duration_minutes"] is not None:
            a[1] = (a[1] or 0.0) + r["call_duration_minutes"]
        if r["cost_usd"] is not None:
            a[2] = (a[2] or 0.0) + r["cost_usd"]
    return {c: (n, half_up(m), half_up(s)) for c, (n, m, s) in acc.items()}


def nearest_rank(values: list[float], k: int):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    r = -(-k * len(vals) // 5)
    return vals[r - 1]
