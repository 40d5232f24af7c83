"""API jobs against plain-Python versions computed from the same rows, and the
JSON checks on made-up bodies with every kind of fault."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from comparison import data_root, rows_of
from strata.operators import api as A
from strata.plans import api

FOLDERS = ["sf0.001", "odd"]


def _responses(folder):
    return pq.read_table(os.path.join(data_root(), folder, "api_responses.parquet")).to_pylist()


def _strict(body):
    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate")
        return dict(kv)

    def bad_constant(_):
        raise ValueError("constant")
    return json.loads(body, object_pairs_hook=pairs, parse_constant=bad_constant)


def _good(rows, endpoint):
    for r in rows:
        if r["status"] != 200 or r["body"] is None or r["endpoint"] != endpoint:
            continue
        try:
            doc = _strict(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            yield r, doc


def _products(rows):
    out = []
    for r, doc in _good(rows, "products"):
        for p in doc.get("products") or []:
            dims = p.get("dimensions") or {}
            price = p.get("price")
            out.append((r["response_id"], r["fetched_ts"], p.get("id"), p.get("title"), p.get("category"),
                        p.get("brand"), None if price is None else Decimal(str(price)).quantize(Decimal("0.01")),
                        p.get("stock"), p.get("tags"), dims.get("width"), dims.get("height"), dims.get("depth"),
                        len(p.get("reviews") or [])))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_json(spark, folder):
    got = api.read_json_job(spark, os.path.join(data_root(), folder)).collect()
    assert rows_of(got) == rows_of(_products(_responses(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_latest(spark, folder):
    recs = _products(_responses(folder))
    best, seen = {}, {}
    for rec in recs:
        pid = rec[2]
        if pid not in best or (rec[1], rec[0]) > (best[pid][1], best[pid][0]):
            best[pid] = rec
        lo, hi = seen.get(pid, (rec[1], rec[1]))
        seen[pid] = (min(lo, rec[1]), max(hi, rec[1]))
    want = [(pid, r[3], r[4], r[5], r[6], r[7], *seen[pid]) for pid, r in best.items()]
    got = api.products_latest_job(spark, os.path.join(data_root(), folder)).collect()
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_latest(spark, folder):
    best = {}
    for r, doc in _good(_responses(folder), "users"):
        for u in doc.get("users") or []:
            addr, comp = u.get("address") or {}, u.get("company") or {}
            rec = (u.get("id"), u.get("firstName"), u.get("lastName"), u.get("age"), u.get("email"),
                   addr.get("city"), addr.get("state"), addr.get("postalCode"), comp.get("name"))
            key = (r["fetched_ts"], r["response_id"])
            if rec[0] not in best or key > best[rec[0]][0]:
                best[rec[0]] = (key, rec)
    got = api.users_latest_job(spark, os.path.join(data_root(), folder)).collect()
    assert rows_of(got) == rows_of([rec for _, rec in best.values()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_history(spark, folder):
    obs = {}
    for rec in _products(_responses(folder)):
        k = (rec[2], rec[1])
        if k not in obs or rec[0] > obs[k][0]:
            obs[k] = (rec[0], rec[6])
    per_product = {}
    for (pid, ts), (_, price) in sorted(obs.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        per_product.setdefault(pid, []).append((ts, price))
    want = []
    for pid, series in per_product.items():
        starts = [series[0]] + [series[i] for i in range(1, len(series)) if series[i][1] != series[i - 1][1]]
        for i, (ts, price) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want.append((pid, ts, nxt, price, nxt is None))
    got = api.price_history_job(spark, os.path.join(data_root(), folder)).collect()
    assert rows_of(got) == rows_of(want)


def _paths(value, prefix, seen):
    if isinstance(value, dict):
        for k, v in value.items():
            p = f"{prefix}.{k}" if prefix else k
            seen[p] = seen.get(p, False) or v is None
            _paths(v, p, seen)
    elif isinstance(value, list):
        for item in value:
            _paths(item, prefix + "[]", seen)


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_inventory(spark, folder):
    acc = {}
    rows = _responses(folder)
    for endpoint in ("products", "users"):
        for r, doc in _good(rows, endpoint):
            for rec in doc.get(endpoint) or []:
                seen = {}
                _paths(rec, "", seen)
                for p, is_null in seen.items():
                    a = acc.setdefault((endpoint, p), [0, 0, r["fetched_ts"], r["fetched_ts"]])
                    a[0] += 1
                    a[1] += int(is_null)
                    a[2], a[3] = min(a[2], r["fetched_ts"]), max(a[3], r["fetched_ts"])
    got = api.field_inventory_job(spark, os.path.join(data_root(), folder)).collect()
    assert rows_of(got) == rows_of([(e, p, *a) for (e, p), a in acc.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_gate(spark, folder):
    want = []
    for r in _responses(folder):
        s = r["status"]
        ok = r["error"] is None and s is not None and not 400 <= s <= 599
        reason = None if ok else ("transport" if s is None else f"http_{s}")
        want.append((r["response_id"], r["endpoint"], s, ok, reason))
    got = api.status_gate_job(spark, os.path.join(data_root(), folder)).collect()
    assert rows_of(got) == rows_of(want)
    if not all(w[3] for w in want):
        with pytest.raises(RuntimeError):
            api.status_gate_job(spark, os.path.join(data_root(), folder), mode="raise")


# Made-up response bodies covering each way a body can be malformed.
BODIES = [
    ('{"products": [{"id": 1}], "total": 7}', (True, "object", 1, 7)),
    ('  {"products": []}\n', (True, "object", 0, None)),
    ('{"products": [1]} <!-- cache -->', (False, None, None, None)),
    ('{"products": [1, 2', (False, None, None, None)),
    ('', (False, None, None, None)),
    ('{"a": NaN}', (False, None, None, None)),
    ('{"a": 1, "a": 2}', (False, None, None, None)),
    ('{"a": 01}', (False, None, None, None)),
    ('[1, 2]', (True, "array", None, None)),
    ('"text"', (True, "string", None, None)),
    ('3.5', (True, "number", None, None)),
    ('false', (True, "boolean", None, None)),
    ('null', (True, "null", None, None)),
    ('{"products": {"id": 1}, "total": 2.5}', (True, "object", None, None)),
]


def test_parse_report_on_odd_bodies(spark):
    rows = [(i, "products", b) for i, (b, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "response_id BIGINT, endpoint STRING, body STRING")
    got = {r.response_id: (r.valid, r.top_type, r.n_records, r.total) for r in A.parse_report(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(BODIES)}


def test_landed_form(spark):
    body = '{"b": [], "a": {"x": "ü😀", "y": [1.50, 10, {}]},"n": null}'
    rows = [(1, "products", "u", 1, None, 200, None, body), (2, "products", "u", 1, None, 200, None, '{"a":1} x'),
            (3, "products", "u", 1, None, 503, None, '{"a": 1}')]
    df = spark.createDataFrame(rows, "response_id BIGINT, endpoint STRING, url STRING, page INT, "
                                     "fetched_ts TIMESTAMP_NTZ, status INT, error STRING, body STRING")
    got = A.landed_documents(df).collect()
    assert [r.response_id for r in got] == [1]
    want = ('{\n  "b": [],\n  "a": {\n    "x": "\\u00fc\\ud83d\\ude00",\n    "y": [\n      1.5,\n      10,\n'
            '      {}\n    ]\n  },\n  "n": null\n}')
    assert got[0].landed_text == want
    assert got[0].size_bytes == len(want.encode("utf-8"))
