"""Merged customer records, and sales without traceable ids, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest

from adega.plans import sharing
from adega.sources import tables


SECRET = b"made up for the test"


@pytest.mark.parametrize("scale, secret", [("sf0.01", SECRET), ("odd", SECRET * 9)])
def test_shared_sales_equal_brute_force(spark, data_root, scale, secret):
    sales = tables.wine_sales(spark, f"{data_root}/{scale}")
    rows = sales.collect()
    states, cities = defaultdict(set), defaultdict(set)
    for r in rows:
        states[r.state].add(r.customer_id)
        cities[r.city, r.state].add(r.customer_id)
    key = lambda kind, i: hmac.new(secret, f"{kind}:{i}".encode(), hashlib.sha256).hexdigest()
    expected = Counter(
        (key("sale", r.sale_id), key("customer", r.customer_id), r.sale_date,
         r.city if len(cities[r.city, r.state]) >= 5 else None, r.state if len(states[r.state]) >= 5 else None,
         r.category, r.label, r.price, r.quantity, r.status)
        for r in rows
    )
    shared = sharing.share_sales(sales, secret)
    assert Counter(map(tuple, shared.collect())) == expected
    assert any(r[3] is None for r in expected)
    plan = shared._jdf.queryExecution().toString()
    assert secret.decode() not in plan and secret.hex() not in plan.lower()


def test_keys_need_a_secret_and_change_with_it(spark, sf0001, monkeypatch):
    sales = tables.wine_sales(spark, sf0001)
    with pytest.raises(ValueError):
        sharing.share_sales(sales, b"")
    keys = lambda: {r[0] for r in sharing.run_share_deidentified_sales(spark, sf0001).select("sale_key").collect()}
    assert not keys() & keys()
    monkeypatch.setenv(sharing.SECRET_VARIABLE, "made up")
    assert keys() == keys()
