"""Erasing shoppers. All people and addresses are made up for the test."""

from __future__ import annotations

import datetime as dt

from minimarket import BASE, ts, write_market

from mercato.plans import privacy
from mercato.sources import snapshot


def test_shoppers_are_forgotten(spark, tmp_path):
    shoppers = BASE["shoppers"] + [
        ("ANA@example.com", "Ana Lind", "h3", dt.date(1990, 1, 1), None, "Dünmark", ts(2), 35, '["5551234"]', 3),
        ("cy@example.com", "Cy Dahl", "h4", dt.date(1980, 1, 1), None, "Dünmark", ts(2), 45, '["5550000"]', 4)]
    reviews = [("SKU-2", "Ana@Example.com", 2, "Mail me: ana@example.com", ts(7), 1), ("SKU-1", "cy@example.com", 1, None, ts(7), 2),
               ("SKU-1", "bo@example.com", 4, "Fine", ts(5), 3), ("SKU-1", "bo@example.com", 4, "Fine", ts(5), 3)]
    root = write_market(spark, str(tmp_path / "feeds"), shoppers=shoppers, reviews=reviews)
    requests = spark.createDataFrame([("ana@example.com ",), ("cy@example.com",), ("cy@example.com",), ("nobody@example.com",)], "email string")
    out = str(tmp_path / "out")
    got = sorted(tuple(r) for r in privacy.erase_shoppers(spark, root, requests, out).collect())
    ana = "shopper-1@erased-1.invalid"
    assert got == [
        ("reviews", 1, "pseudonymised", ana), ("reviews", 2, "deleted", None), ("reviews", 3, "kept", "bo@example.com"),
        ("shop_orders", 1, "kept", "bo@example.com"), ("shop_orders", 2, "pseudonymised", ana),
        ("shoppers", 1, "pseudonymised", ana), ("shoppers", 2, "kept", "bo@example.com"),
        ("shoppers", 3, "pseudonymised", ana), ("shoppers", 4, "deleted", None)]

    stored = {name: snapshot.stored_table(spark, out, name).collect() for name in privacy.EMAILS}
    assert {name: len(rows) for name, rows in stored.items()} == {"shoppers": 3, "shop_orders": 2, "reviews": 2}
    text = repr(stored).lower()
    assert not any(word in text for word in ("ana@", "lind", "cy@", "h1", "h3", "2 road", "5551234", "mail me"))
    assert "bo ek" in text and "1 road" in text and "fine" in text
    assert {r["rating"] for r in stored["reviews"]} == {2, 4}


def test_pseudonyms_are_new(spark, tmp_path):
    taken = ("shopper-1@ERASED-7.invalid", *BASE["shoppers"][0][1:9], 9)
    root = write_market(spark, str(tmp_path), shoppers=BASE["shoppers"] + [taken])
    requests = spark.createDataFrame([("bo@example.com",)], "email string")
    names = {r["user_email"] for r in privacy.erase_shoppers(spark, root, requests, str(tmp_path / "out")).where(
        "action = 'pseudonymised'").collect()}
    assert names == {"shopper-2@erased-8.invalid"}
