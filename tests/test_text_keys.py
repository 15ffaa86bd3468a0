"""Text keys: which spellings match, and that they are compared as plain strings."""

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.functions.text import BASE_LETTERS, EXPANDED, key, key_join

SPELLINGS = [("Dünmark", "DUNMARK  ", True), ("İskarpa", "iskarpa", True), ("søren@mail.test", "Soren@mail.test", True),
             ("Straße", "STRASSE", True), ("café", "CAFÉ", True), ("ΣΊΓΜΑΣ", "σιγμας", True),
             ("Çınar", "Cinar", False), (" a", "a", False), ("a-1", "a1", False), ("йод", "иод", False), (None, None, None)]


def test_spellings_match_ignoring_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame(SPELLINGS, "a string, b string, same boolean")
    assert [r[0] for r in df.select(key("a") == key("b")).collect()] == [same for _, _, same in SPELLINGS]


def test_every_folded_letter_matches_as_in_the_root_collation(spark):
    pairs = [(f"x{a}x", f"x{b}x") for a, b in {**BASE_LETTERS, **EXPANDED}.items()]
    root = [F.collate(c, "UNICODE_CI_AI_RTRIM") for c in ("a", "b")]
    assert spark.createDataFrame(pairs, "a string, b string").filter((root[0] != root[1]) | (key("a") != key("b"))).collect() == []


def test_keys_are_plain_strings_that_joins_sort_without_a_collator(spark, capsys):
    df = spark.createDataFrame([("É1", 1), ("e1 ", 2)], "a string, n int")
    assert df.select(key("a").alias("k")).schema["k"].dataType == StringType()
    joined = key_join(df, df.select(F.col("a").alias("b"), F.col("n").alias("m")), [("a", "b")])
    assert joined.count() == 4
    joined.explain()
    assert "collat" not in capsys.readouterr().out.lower()
