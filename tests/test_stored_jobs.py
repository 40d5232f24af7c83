"""Jobs that check keys or store tables, against DuckDB and plain Python; and the estimates
against their error bounds."""

from __future__ import annotations

import math
import os
import re
import tempfile
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from comparison import data_root, duck
from strata.plans import reports
from strata.plans.reference_sql import statement

FOLDERS = pytest.mark.parametrize("data_dir", [os.path.join(data_root(), f) for f in ("sf0.001", "odd")], ids=["regular", "odd"])


def _select(con, name: str, columns: str, group: str = "") -> list:
    """``columns`` over the rows of a stated query."""
    return con.execute(f"SELECT {columns} FROM ({statement(name)}) {group}").fetchall()


def test_estimates_keep_their_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    con = duck(data_dir)
    want = {(m, s): n for m, s, n in con.execute("""SELECT strftime(purchase_ts, '%Y-%m'), coalesce(nullif(upper(trim(state, ' \t\r\n')), ''), 'unknown'), count(DISTINCT person_id)
        FROM purchases JOIN shoppers USING (shopper_id) GROUP BY 1, 2""").fetchall()}
    found = {(r.order_month, r.state): r.n_persons for r in reports.approx_distinct_buyers(spark, data_dir).collect()}
    assert found.keys() == want.keys() and all(found[k] == n for k, n in want.items() if n < 100)
    assert sum(abs(found[k] - n) <= 0.05 * n for k, n in want.items()) >= 0.95 * len(want)

    con.execute(f"CREATE TABLE facts AS {statement('line_facts')}")
    con.execute(f"CREATE TABLE products AS {statement('product_dimension')}")
    prices = defaultdict(list)
    for label, price in con.execute("SELECT coalesce(category_label, 'unknown'), CAST(revenue AS DOUBLE) FROM facts LEFT JOIN products USING (product_id)").fetchall():
        prices[label].append(price)
    rows = reports.approx_price_quantiles(spark, data_dir).collect()
    assert {r.category: r.n_lines for r in rows} == {label: len(x) for label, x in prices.items()}
    for r in rows:
        own, slack = sorted(prices[r.category]), max(1, 0.01 * r.n_lines)
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(own) if x == value]
            assert ranks and ranks[0] - slack <= q * r.n_lines <= ranks[-1] + slack


def _strip(text):
    return text.strip() if text is not None else None


def _address(zip_prefix, city, state):
    digits = _strip(zip_prefix) or ""
    state = (_strip(state) or "").upper()
    city = unicodedata.normalize("NFC", re.sub(r"\s+", " ", _strip(city)).lower())
    return digits.zfill(5) if re.fullmatch(r"[0-9]{1,5}", digits) else None, city, state if re.fullmatch("[A-Z]{2}", state) else None


def _cents(amount):
    return None if amount is None else Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
