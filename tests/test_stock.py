"""Stock allocation: the set-based plan against a row-at-a-time model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.operators import stock
from mercato.operators.stock import allocate

SCHEMA = "seq bigint, variant string, opening bigint, qty int, static string, okey string"


def model(rows):
    """One line at a time per variant, in arrival order: no_stock, static rule, duplicate."""
    out = {}
    state = {}
    for seq, variant, opening, qty, static, okey in sorted(rows, key=lambda r: r[0]):
        left, taken = state.setdefault(variant, [opening, set()])
        if left < qty:
            out[seq] = (False, "no_stock", left)
        elif static is not None:
            out[seq] = (False, static, left)
        elif okey in taken:
            out[seq] = (False, "duplicate", left)
        else:
            left -= qty
            taken.add(okey)
            state[variant][0] = left
            out[seq] = (True, None, left)
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = allocate(df, part="variant", order="seq", quantity="qty", opening="opening",
                   static_rule="static", dup_key=["okey"]).collect()
    return {r["seq"]: (r["accepted"], r["alloc_rule"], r["stock_after"]) for r in got}


def test_worked_example_quarantine(spark):
    # stock 5; demands 3, 4, 2 -> accept, reject, accept; stock ends at 0
    rows = [(1, "v", 5, 3, None, "a"), (2, "v", 5, 4, None, "b"), (3, "v", 5, 2, None, "c")]
    got = run(spark, rows)
    assert got == {1: (True, None, 2), 2: (False, "no_stock", 2), 3: (True, None, 0)}


def test_rejected_line_takes_nothing(spark):
    # quantity 5 failing another rule, then a valid quantity 5: the second is accepted
    rows = [(1, "v", 5, 5, "bad_tax", "a"), (2, "v", 5, 5, None, "b")]
    assert run(spark, rows) == {1: (False, "bad_tax", 5), 2: (True, None, 0)}


def test_hot_variant_spans_buckets(spark, monkeypatch):
    monkeypatch.setattr(stock, "BUCKET_SPAN", 4)
    rows = [(i, "hot", 10**9, 1, None, f"o{i}") for i in range(1, 40)]
    rows += [(100 + i, "cold", 3, 1, None, f"c{i}") for i in range(6)]
    got = run(spark, rows)
    assert got == model(rows)


line = st.tuples(
    st.sampled_from(["v1", "v2", "v3"]),
    st.integers(min_value=-2, max_value=6),
    st.sampled_from([None, None, None, "bad_tax"]),
    st.sampled_from(["a", "b", "c", "d"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(line, min_size=1, max_size=30), st.dictionaries(st.sampled_from(["v1", "v2", "v3"]),
                                                                st.integers(min_value=-1, max_value=12)))
def test_matches_row_model(spark, lines, openings):
    rows = [(i + 1, v, openings.get(v, 5), q, s, k) for i, (v, q, s, k) in enumerate(lines)]
    assert run(spark, rows) == model(rows)


def test_stock_is_conserved(spark, small_root):
    """Opening stock equals closing stock plus the units of accepted lines, per variant."""
    from pyspark.sql import functions as F

    from mercato.plans.market import Market

    m = Market(spark, small_root)
    taken = m.allocation.filter("accepted").groupBy(F.col("_variant").alias("stock_control_unit")).agg(
        F.sum("quantity").cast("bigint").alias("taken"))
    opening = m.feeds.firsts("product_variants").select("stock_control_unit", F.col("stock_number").alias("opening"))
    closing = m.closing_stock.select("stock_control_unit", F.col("stock_number").alias("closing"))
    bad = (opening.join(closing, "stock_control_unit").join(taken, "stock_control_unit", "left")
           .filter(F.col("opening").cast("bigint") != F.col("closing") + F.coalesce("taken", F.lit(0))))
    assert bad.count() == 0


def test_repeated_keys_are_found_in_one_shuffle(spark, capsys):
    rows = [(1, "v", 5, 1, "bad_tax", "a"), (2, "v", 5, 1, None, "a"), (3, "v", 5, 1, None, "a"), (4, "w", 5, 1, None, "a")]
    lines = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"static": "_static", "okey": "_dkey"})
    marked = stock._with_takers(lines, "variant", "seq")
    marked.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    got = {r["seq"]: (r["_repeats"], r["_takes"], r["_taken_at"]) for r in marked.collect()}
    assert got == {1: (True, False, 2), 2: (True, True, 2), 3: (True, False, 2), 4: (False, True, 4)}
