"""Per-document JSON helpers run as Arrow-batched pandas UDFs.

Spark's ``try_parse_json`` stops after the first JSON value and ignores what
follows, so it cannot tell a body with trailing text from a good one. These helpers
use Python's strict JSON parser per body instead; Spark still partitions the work
and every aggregation over their output runs on the JVM.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType)


# Ship this module's code with each UDF so executors need not have the package
# installed (on a cluster it may also be distributed with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Invalid(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Invalid("duplicate object key")
    return dict(pairs)


def _reject_constant(name):
    raise _Invalid(f"non-standard number {name}")


def load_strict(text: str):
    """Decode one RFC 8259 JSON text: no NaN or Infinity, no duplicate object keys,
    nothing but white space around the value. Raises ValueError otherwise."""
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)


#: Marks a number that Python cannot write back, until its text is put in place again.
_AS_WRITTEN = "number as written 6f1d0c5e: "


def _integer(text: str):
    return _AS_WRITTEN + text if text == "-0" else int(text)


def _decimal(text: str):
    value = float(text)
    return _AS_WRITTEN + text if math.isinf(value) else value


def _load_ordered(text: str):
    """Decode keeping each object's key order (dicts keep insertion order)."""
    return json.loads(text, parse_constant=_reject_constant, parse_int=_integer, parse_float=_decimal)


def _top_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


CHECK_TYPE = StructType([
    StructField("valid", BooleanType(), False),
    StructField("top_type", StringType(), True),
    StructField("n_records", IntegerType(), True),
    StructField("total", LongType(), True),
])


def _check_one(body, key):
    if body is None:
        return (False, None, None, None)
    try:
        v = load_strict(body)
    except (ValueError, RecursionError):
        return (False, None, None, None)
    n = total = None
    if isinstance(v, dict):
        arr = v.get(key) if key is not None else None
        if isinstance(arr, list):
            n = len(arr)
        t = v.get("total")
        if isinstance(t, int) and not isinstance(t, bool) and -(2 ** 63) <= t < 2 ** 63:
            total = t
    return (True, _top_type(v), n, total)


@F.pandas_udf(CHECK_TYPE)
def check_json(body: pd.Series, key: pd.Series) -> pd.DataFrame:
    """struct(valid, top_type, n_records, total) of one body: ``n_records`` is the
    length of the array under member ``key``, ``total`` the integer member ``total``."""
    out = pd.DataFrame([_check_one(b, k) for b, k in zip(body, key)], columns=["valid", "top_type", "n_records", "total"], dtype=object)
    return out.astype({"valid": bool, "n_records": "Int32", "total": "Int64"})  # a null must not turn the others into floats


def landed_text(body: str) -> str:
    """The landed form of a document: two-space indent, original key order, non-ASCII
    escaped as \\uXXXX, integers as written, other numbers in shortest round-trip form.
    Numbers beyond the range of a double stay as written too."""
    return re.sub(f'"{_AS_WRITTEN}([^"]*)"', r"\1", json.dumps(_load_ordered(body), indent=2, ensure_ascii=True))


@F.pandas_udf(StringType())
def landed_form(body: pd.Series) -> pd.Series:
    """``landed_text`` of each body; null when the body is not valid JSON."""
    def one(b):
        if b is None:
            return None
        try:
            load_strict(b)
            return landed_text(b)
        except (ValueError, RecursionError):
            return None
    return pd.Series([one(b) for b in body], dtype=object)


PATHS_TYPE = ArrayType(StructType([
    StructField("path", StringType(), False),
    StructField("n_records", LongType(), False),
    StructField("n_null", LongType(), False),
]))


def _walk(value, prefix: str, seen: dict) -> None:
    """Record every field path below an object value: path -> holds a JSON null."""
    if isinstance(value, dict):
        for k, v in value.items():
            p = f"{prefix}.{k}" if prefix else k
            seen[p] = seen.get(p, False) or v is None
            _walk(v, p, seen)
    elif isinstance(value, list):
        for item in value:
            if isinstance(item, (dict, list)):
                _walk(item, f"{prefix}[]", seen)


def field_paths_of(body: str, key: str) -> list[tuple[str, int, int]]:
    """(path, records holding it, records where it is null) over the records of
    array member ``key`` of one document; empty when the body is not valid."""
    try:
        doc = load_strict(body)
    except (ValueError, RecursionError):
        return []
    records = doc.get(key) if isinstance(doc, dict) else None
    if not isinstance(records, list):
        return []
    counts: dict[str, list[int]] = {}
    for rec in records:
        if not isinstance(rec, dict):
            continue
        seen: dict[str, bool] = {}
        _walk(rec, "", seen)
        for p, is_null in seen.items():
            c = counts.setdefault(p, [0, 0])
            c[0] += 1
            c[1] += int(is_null)
    return [(p, c[0], c[1]) for p, c in counts.items()]


@F.pandas_udf(PATHS_TYPE)
def field_paths(body: pd.Series, key: pd.Series) -> pd.Series:
    """Per document, the field paths of its records with counts (pre-aggregated per
    document, so the shuffle carries one row per document and path)."""
    return pd.Series([[{"path": p, "n_records": n, "n_null": z} for p, n, z in field_paths_of(b, k)]
                      if b is not None else [] for b, k in zip(body, key)], dtype=object)
