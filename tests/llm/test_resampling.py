"""Importance resampling against a plain model that counts every word by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from mercato.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score int, n long, term string, rank int"


def texts(spark, rows):
    """Numbered texts, with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, 0, 0, None, 0) for i, t in rows], DOCS)


def features(text: str | None, pairs: bool) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])] * pairs


def model(docs, target, pairs, percent=10, least_words=20):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    corpus, wanted = (Counter(bucket(f) for _, t in rows for f in features(t, pairs)) for rows in (docs, target))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    out = []
    for i, text in docs:
        found = features(text, pairs)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r, (_, t) in zip(out, docs) if len(features(t, False)) >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:len(able) * percent // 100], 1):
        r[4] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("pairs", [False, True])
def test_draw_matches_the_plain_model(spark, monkeypatch, pairs):
    monkeypatch.setattr(resampling, "HEAD", 60)  # so that many words belong to the tail
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("abcÉé日K9"), 1 + i % 5)) for i in range(300)]
    some = lambda n: ", ".join(vocabulary[i] for i in (300 * rng.random(n) ** 3).astype(int))
    docs = [(i, some(int(rng.integers(0, 80)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "-- \n"), (403, "x" * 90 + " K Z")]
    target = [(i, some(40)) for i in range(9)] + [(9, None)]
    got = resampling.draw(resampling.weigh(texts(spark, docs), texts(spark, target), pairs))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r[c] for c in columns) for r in got.collect()), key=repr) == model(docs, target, pairs)


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, " ".join(["ship" if i % 10 == 0 else "tree", f"w{i}"] * 15)) for i in range(300)]
    got = resampling.draw(resampling.weigh(texts(spark, docs), texts(spark, [(0, "ship " * 300)])))
    assert {r["doc_id"] % 10 for r in got.where("rank is not null").collect()} == {0}


def test_repeated_rows_and_empty_tables(spark):
    same = [(7, "one two three " * 9)] * 30
    got = resampling.draw(resampling.weigh(texts(spark, same), texts(spark, []))).collect()
    assert len(got) == 30 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert resampling.draw(resampling.weigh(texts(spark, []), texts(spark, []))).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 5)
    text = b"A bb  ccccccccc d, eeeee ffff-g h"
    assert sum(resampling.words_of(text), []) == text.lower().replace(b",", b" ").replace(b"-", b" ").split()
