"""Order facts, merchant scorecard, price list, demand forecast and customer scores, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from minimarket import BASE, UTC, ts, write_market

from mercato.operators.ranks import count_below
from mercato.plans import catalog


def order(code: str, status: str, at: dt.datetime, seq: int) -> tuple:
    return (code, "ana@example.com", "Dünmark", "City", None, "2 Road", "Home", D("0.00"), at, status, seq)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """The small market with a cancelled and refunded order, an order without lines, and returned lamps."""
    return write_market(
        spark, str(tmp_path_factory.mktemp("wide")),
        shop_orders=BASE["shop_orders"] + [order("ORD-3", "Canceled ", ts(4), 3), order("ORD-4", "OK", dt.datetime(2025, 4, 1, tzinfo=UTC), 4)],
        order_lines=BASE["order_lines"] + [("ORD-3", "SCU-2", 1, D("0.00"), "USD", D("0.00"), None, ts(4, 13), 3)],
        payments=BASE["payments"] + [("ORD-3", D("0.00"), "USD", D("380.00"), "CASH ", ts(4, 14), 3)],
        merchants=BASE["merchants"] + [("Idle Shop", "Pélune", "TX-3", None, "company", 3)],
        order_returns=[("ord-1", "SCU-1", 2, ts(8), 1), ("ORD-1", "SCU-1", 2, ts(9), 2)])  # the second asks for too many


def test_price_list(spark, tmp_path):
    root = write_market(spark, str(tmp_path / "feeds"), fx_rates=[r for r in BASE["fx_rates"] if r[:2] != ("PEL", "DUN")],
                        country_currency=BASE["country_currency"] + [("Ostmark", "DUN")])
    got = sorted(tuple(r) for r in catalog.publish_price_list(spark, root, str(tmp_path / "out")).collect())
    # 1.25 x 0.1 is half a cent above 0.12; there is no rate from PEL to DUN, and two countries share DUN.
    assert got == [("SCU-1", "DUN", D("1.25")), ("SCU-1", "PEL", D("0.13")), ("SCU-2", "PEL", D("40.00"))]


def test_demand_forecast(spark, tmp_path):
    root = write_market(spark, str(tmp_path))
    got = {r["stock_control_unit"]: tuple(r)[1:] for r in catalog.forecast_demand(spark, root, as_of=ts(26)).collect()}
    # ORD-1 is of Sunday 2 March, ORD-2 of the Monday after; the last whole week begins on 17 March.
    first, second = (0.1 + 0.9 / 4) * 0.9 ** 3, (0.1 + 0.9 / 3) * 0.9 ** 2
    assert got == {"SCU-1": (4, 1, pytest.approx(first), pytest.approx(3), pytest.approx(3 * first)),
                   "SCU-2": (3, 1, pytest.approx(second), pytest.approx(1), pytest.approx(second))}
    assert catalog.forecast_demand(spark, root, as_of=ts(3)).count() == 1


@pytest.mark.parametrize("values", [[], [5], [3, 1, 1, None, 2, 1, 3, None], [i * 7 % 50 for i in range(400)]])
def test_count_below(spark, values):
    got = count_below(spark.createDataFrame([(v,) for v in values], "v long"), "v", "below").collect()
    low = [-1 if v is None else v for v in values]
    assert sorted((-1 if v is None else v, n) for v, n in got) == sorted((v, sum(x < v for x in low)) for v in low)
