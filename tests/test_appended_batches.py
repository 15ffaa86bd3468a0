"""Batches appended to stored tables, returned goods and text imports, on a small marketplace made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal as D

from minimarket import ts
from mercato.sources import snapshot, text_import


def line(order, scu, quantity, day, seq, tax=None):
    return order, scu, quantity, D("0.00"), "USD", D("0.00"), tax, ts(day, 13), seq


def order(code, day, seq, buyer="bo@example.com", country="Pélune", city="Town"):
    return code, buyer, country, city, None, "1 Road", "Home", D("0.00"), ts(day), "OK", seq


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_bad_values_cost_one_record(spark, tmp_path):
    good = {"order_code": "O", "stock_control_unit": "S", "quantity": " 2 ", "tax_rate": None, "received_at": "2026-02-03 10:00:00"}
    changes = [{}, {"quantity": None}, {"quantity": "3000000000"}, {"quantity": "two"}, {"received_at": "2026-02-30 10:00:00"},
               {"order_code": "x" * 41}, {"tax_rate": "1234.5"}, {"tax_rate": "7.5", "received_at": "2026-02-03 10:00:00+02:00"}]
    texts = [json.dumps({**good, **c, "ingest_seq": str(i)}) for i, c in enumerate(changes)]
    texts.append(json.dumps({k: v for k, v in good.items() if k != "quantity"} | {"ingest_seq": "8"}))
    texts.append("no record")
    spark.createDataFrame([(t,) for t in texts], "value string").write.text(str(tmp_path / "text"))
    out = str(tmp_path / "store")
    got = {r["ingest_seq"]: r for r in text_import.import_order_lines(spark, str(tmp_path / "text"), out).collect()}
    assert {k: (r["rule"], r["bad_column"]) for k, r in got.items()} == {
        0: (None, None), 1: ("missing", "quantity"), 2: ("bad_value", "quantity"), 3: ("bad_value", "quantity"), 4: ("bad_value", "received_at"),
        5: ("too_long", "order_code"), 6: ("bad_value", "tax_rate"), 7: (None, None), 8: (None, None), None: ("bad_record", None)}
    assert got[0]["quantity"] == 2 and got[8]["quantity"] == 1 and got[7]["tax_rate"] == D("7.50")
    assert (got[0]["received_at"] - got[7]["received_at"]).total_seconds() == 7200
    assert {r["value"] for r in snapshot.stored_table(spark, out, "quarantine").collect()} == {texts[i] for i in (1, 2, 3, 4, 5, 6, 9)}
