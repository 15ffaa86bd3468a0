"""Licence notices against a plain model that looks at every place and every block."""

from __future__ import annotations

import re

import numpy as np
import pytest

from mercato.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, word string, label int, first string, version int"


def documents(spark, texts):
    """Numbered texts, with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, "x", 1, None, 2) for i, t in texts], DOCS)


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def places(text, templates) -> set[tuple]:
    """(label, phrase, first word, share) of every template that ``text`` holds."""
    said, out = words(text), set()
    for label, wording, share, phrase in templates:
        want = words(wording)
        for first in range(0, len(said) if want else 0, 1 if phrase else len(want) or 1):
            block = said[first:first + len(want) * (1 if phrase else 2)]
            held = len(set(block) & set(want)) / len(set(want))
            if block == want if phrase else held >= share - 1e-9:
                out.add((label, phrase, first, round(held, 9)))
    return out


@pytest.mark.parametrize("stretch", [4, 256])
def test_every_block_is_found(spark, monkeypatch, stretch):
    monkeypatch.setattr(licenses, "STRETCH", stretch)
    templates = [("a", "a b", 1.0, True), ("aba", "a b a", 1.0, True), ("set", "a b c d e", 0.8, False),
                 ("rare", "f, a! g É h", 0.6, False), ("one", "k", 1.0, False), ("none", "--", 1.0, False)]
    rng = np.random.default_rng(3)
    letters, often = list("ABabcdefghÉék"), np.array([9, 9, 9, 9, 4, 4, 4, 1, 1, 1, 1, 1, 1]) / 54
    texts = [(i, "-".join(rng.choice(letters, int(rng.integers(0, 70)), p=often))) for i in range(200)]
    texts += [(200, None), (201, ""), (None, "k a b a b a"), (202, "a b"), (202, "a b"), (202, "b a b")]
    table = spark.createDataFrame(templates, "label string, text string, share double, phrase boolean")
    got = licenses.find_templates(documents(spark, texts), table).collect()
    want = sorted({(i, t, *p) for i, t in texts for p in places(t, templates)}, key=repr)
    assert len(got) == len(want)
    assert sorted(((r["doc_id"], r["label"], r["phrase"], r["first"], round(r["held"], 9)) for r in got), key=repr) == sorted(
        ((i, *p) for i, _, *p in want), key=repr)


def test_documents_with_notices(spark, tmp_path):
    # Invented texts around usual licence lines. The last letter C is a Cyrillic one.
    texts = [(1, "Text.\nLicensed under CC BY-NC 4.0.\nCC\nBY cc by"), (2, "GNU General Public License; All rights  reserved."),
             (3, "Nothing here"), (4, None), (5, "released, under the well-known MIT license"), (5, "All rights reserved"),
             (6, "All rights reserved. " * 3000), (7, licenses.NOTICES[4][1].replace("program", "tool")), (8, "Kc by")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((tuple(r) for r in licenses.document_licenses(spark, str(tmp_path)).collect()), key=lambda r: r[:2])
    assert [r[:7] for r in got] == [
        (1, 12, 3, 3, 10, "cc-by", "cc-by,cc-by-nc"), (2, 7, 2, 1, 4, "gpl,reserved", "gpl,reserved"), (3, 2, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""), (5, 3, 1, 0, 0, "reserved", "reserved"), (5, 7, 0, None, None, "", "mit"),
        (6, 9000, 3000, 0, 8997, "reserved", "reserved"), (7, 29, 1, 19, 19, "gpl", "gpl"), (8, 2, 0, None, None, "", "")]
    assert [r[7] == 0 for r in got] == [r[6] == "" for r in got] and max(r[7] for r in got) == 1


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.document_licenses(spark, str(tmp_path)).count() == 0
    none = licenses.usual_templates(spark).limit(0)
    assert licenses.find_templates(documents(spark, [(1, "All rights reserved")]), none).count() == 0
