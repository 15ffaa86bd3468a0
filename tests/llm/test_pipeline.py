"""The corpus pipeline from documents to packed sequences, on small rows made up for the test."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, version string, kept string, score int, "
           "lang_pred string, dropped int")


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def write(spark, folder, texts, items):
    rows = [(i, t, "en", "s", len(t or ""), "v", "k", 5, "xx", 1) for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    line, passage = "a line that many documents repeat, and that is long", words(500, 20)
    texts = [(i, f"{words(i, 60)}\n{line}") for i in range(8)]
    texts += [(10, words(3, 60)), (11, words(11, 50)), (11, words(11, 50)), (None, words(11, 50)), (12, words(12, 50))]
    texts += [(12, f"{words(12, 30)} {passage}"), (None, words(13, 50)), (14, None), (15, "12 !"), (16, f"{words(16, 2000)} {passage}")]
    write(spark, tmp_path, texts, [passage, None])
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.tables.saved(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        left.append(sorted((-1 if r["doc_id"] is None else r["doc_id"] for r in docs.collect())))
        assert {tuple(r) for r in docs.select("version", "kept", "score", "lang_pred", "dropped").collect()} == {("v", "k", 5, "xx", 1)}
    everything = sorted(-1 if i is None else i for i, _ in texts)
    assert left[0] == left[1] == [i for i in everything if i not in (14, 15)]
    assert left[2] == [-1, *range(8), 11, 12, 12, 16]
    assert left[3] == [-1, *range(8), 11, 12]
    assert [r["doc_id"] for r in docs.where(f"text like '%{line}%'").collect()] == [7]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in packed) == left[3]
    places = defaultdict(list)
    for r in packed:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert all(sorted(p)[0][0] == 0 for p in places.values())


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
