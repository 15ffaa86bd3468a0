"""The training-data operators against plain models, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from mercato.llm import (chat, components, decontaminate, language_id, line_dedup, near_duplicates, neighbours, packing,
                         personal_data, shards, site_templates)

DOCS = "doc_id long, text string, version string, part int, unit string, cell string"
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


def documents(spark, texts):
    """Numbered texts, with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in texts], DOCS)


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n)]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


OPERATORS = {
    "packing": lambda d: packing.pack_documents(d),
    "lines": lambda d: line_dedup.kept_lines(d, line_dedup.repeated_lines(d)),
    "near": lambda d: near_duplicates.near_duplicates(d),
    "personal": lambda d: personal_data.find_spans(d),
    "language": lambda d: language_id.predict(d, language_id.learn(d.selectExpr("*", "'en' as lang"))),
    "items": lambda d: decontaminate.find_items(d, d.selectExpr("doc_id as item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(spark, name):
    assert OPERATORS[name](documents(spark, [])).count() == 0
    odd = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (2 ** 60 + 1, "9 ! 9"), (None, "no id")]
    found = OPERATORS[name](documents(spark, odd)).collect()
    if name != "items":  # nothing here is long enough to be an item
        assert Counter(r["doc_id"] for r in found) == Counter(i for i, _ in odd)


def test_pieces_round_trip_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, packing.VOCABULARY)
    texts = ["", "It's a test, İ. (a.,b) x\x1cy", "日本語。 Été,", *(" ".join(words(i, 40 * i)) for i in range(12))]
    pieces = packing.tokenize(documents(spark, enumerate(texts)), path, length=64)
    tokenizer, got = Tokenizer.from_file(path), defaultdict(bytes)
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(got[r["doc_id"]]) and r["length"] * 4 == len(r["ids"]) <= 256
        got[r["doc_id"]] += r["ids"]
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]

    filled = defaultdict(list)
    for r in packing.pack(pieces.drop("ids"), 64).collect():
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_is_close_to_the_bound():
    lengths = np.sort(np.random.default_rng(0).integers(1, 4097, 4000))[::-1]
    sequence, _ = packing.place(lengths, 4096)
    assert np.bincount(sequence, lengths).max() <= 4096
    large = (lengths > 2048).sum()  # no two of these share a sequence
    assert sequence.max() + 1 <= 1.01 * max(large, lengths.sum() / 4096)


def test_shards_balance_bytes_and_keep_groups(spark):
    sizes = np.random.default_rng(1).integers(1, 5000, 900)
    groups = spark.createDataFrame([(int(i), int(b)) for i, b in enumerate(sizes)], "unit long, bytes long")
    placed = {r["unit"]: r["shard"] for r in shards.assign(groups, 8, per_cell=100).collect()}  # several levels
    total = np.bincount([placed[i] for i in range(900)], sizes, minlength=8)
    assert len(placed) == 900 and total.max() - total.min() <= 0.001 * total.mean()

    numbered = shards.numbered(spark.range(50).selectExpr("id % 3 as s", "id"), "s", ["id"], "slot", per_task=10)
    slots = defaultdict(list)
    for r in numbered.collect():
        slots[r["s"]].append(r["slot"])
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)).round(3))]
    vectors += [(i, [1.0] * 8) for i in range(300, 350)]  # one vector many times: ties
    bad = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8), (904, [1.0])]
    table = spark.createDataFrame(vectors + bad, "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in neighbours.search(table, table.where("vec_id % 10 = 0"), nearest=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    matrix = np.array([v for _, v in vectors])
    assert set(found) == set(range(0, 350, 10))
    for q, got in found.items():
        scores = (matrix @ matrix[q]).round(9)
        scores[q] = -np.inf
        assert got == np.lexsort((np.arange(350), -scores))[:5].tolist()
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_learned_partitions_keep_recall():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 4000)] + 0.3 * rng.normal(size=(4000, 16))
    graph = neighbours.neighbour_graph(vectors)
    part = neighbours.cut(graph, vectors, 16)
    assert np.bincount(part).max() <= 1.1 * 4000 / 16 + 1
    likely = np.argsort(-neighbours.Router(vectors, part, 16).probabilities(vectors), axis=1)[:, :6]
    assert (part[graph][:, :, None] == likely[:, None, :]).any(axis=2).mean() > 0.9


def test_vectors_without_clusters_keep_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 100)  # many parts from few vectors
    matrix = np.random.default_rng(6).normal(size=(4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, vector array<double>")
    found = defaultdict(set)
    for r in neighbours.search(table, table.where("vec_id % 10 = 0")).collect():
        found[r["query_id"]].add(r["vec_id"])
    scores = matrix[::10] @ matrix.T
    scores[np.arange(400), np.arange(0, 4000, 10)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[10 * i] & set(t.tolist())) / 20 for i, t in enumerate(true)]) >= 0.9


def test_near_duplicates_match_exact_pairs(spark):
    texts = []
    for family in range(12):
        base = words(family, 120)
        for k in range(5):  # copies with k changed words, and one exact copy
            changed = list(base)
            for at in range(k):
                changed[at * 25 + 3] = f"new{family}x{k}x{at}"
            texts.append(" ".join(changed))
        texts.append(" ".join(base).upper() + "!")
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    links, root = Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = near_duplicates.near_duplicates(documents(spark, enumerate(texts))).select("doc_id", "class_id", "n_links")
    assert rows(got) == sorted([(i, root[i], links[i]) for i in range(len(texts))], key=repr)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    assert {tuple(r) for r in components.connected(edges).collect()} == {
        *((i, 0) for i in range(41)), (100, 100), (101, 100)}


def test_personal_data_spans():
    # Invented addresses and numbers.
    text = "Mail x.y@mail.example.org, ip 10.0.0.300 1.2.3.4.5.6.7.8 card 4111 1111 1111 1111, 4111111111111112 " \
           "+1 (555) 010-9999 iban DE89 3704 0044 0532 0130 00."
    found = [(k, text[a:b]) for k, a, b, _ in personal_data.find(text)]
    assert found == [
        ("email", "x.y@mail.example.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "DE89 3704 0044 0532 0130 00")]


def test_ibans_before_other_words_in_capitals():
    # Invented texts around published example numbers; XX is no country.
    found = lambda text: [text[a:b] for k, a, b, _ in personal_data.find(text) if k == "iban"]
    account = "DE89 3704 0044 0532 0130 00"
    assert found(f"{account} BIC COBADEFFXXX") == found(f"AB12 {account} 17 EUR") == [account]
    assert found(f"{account} GB82WEST12345698765432 OK") == [account, "GB82WEST12345698765432"]
    unknown = next(f"XX{n:02} 3704 0044 0532 0130" for n in range(2, 99) if personal_data.mod97(f"XX{n:02}3704004405320130"))
    assert found(f"Part {unknown}.") == [] and found(f"Account {unknown}.") == [unknown]


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(len(p.lstrip("0")) < 4 and int("0" + p.lstrip("0")) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[ -]", "", t)) <= 19 and personal_data.luhn(re.sub("[ -]", "", t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= sum(map(str.isdigit, t)) <= 15),
}


@pytest.mark.parametrize("letters", ["ab@@..- é", "0125.. a", "0010 -48", "+0123 ().-", "+01.@a -9"])
def test_spans_match_the_plain_patterns(letters):
    rng = np.random.default_rng(4)
    for size in [*([16] * 1500), *([60] * 500)]:
        text = "".join(rng.choice(list(letters), size))
        want = [(k, *m.span()) for k, (p, sound) in PLAIN.items() for m in re.finditer(p, text) if sound(m[0])]
        assert [x[:3] for x in personal_data.find(text) if x[0] in PLAIN] == want


def test_very_long_numbers():
    zeros = "0" * 5000 + ".1.1.1"  # made up: more digits than a number may have
    assert [x[:3] for x in personal_data.find(f"{zeros} {'9' * 6000}.1.1.1")] == [("ip", 0, len(zeros))]


def test_repeated_lines_stay_in_the_last_document(spark):
    line, long = "A line that is long enough to be counted, É.", "\n".join(f"{i} " + "filler " * 9 for i in range(150))
    texts = [f"{line}\nown {i}" for i in range(6)] + [f"{long}\n  {line.replace('A', 'a')}\t\nend", f"{line}\n{line}"]
    docs = documents(spark, enumerate(texts))
    got = {r["doc_id"]: r for r in line_dedup.kept_lines(docs, line_dedup.repeated_lines(docs)).collect()}
    assert [got[i]["kept"] for i in range(6)] == [f"own {i}" for i in range(6)]
    assert got[6]["kept"] == f"{long}\nend" and got[6]["n_dropped"] == 1 and got[6]["n_lines"] == 152
    assert got[7]["kept"] == texts[7] and got[7]["n_dropped"] == 0


def test_main_text_leaves_out_the_template(spark):
    # Invented pages. The last notice has no telling name: only counting finds it.
    page = ("<html><body><div class='x'>We moved to a new office</div><nav><p>Menu</nav><h1>T{0}</h1><p>Body &amp; {0}"
            "<br>more<p>Same line<script>var a='</p>';</script><form>Search</form></body>")
    pages = [(i, f"https://site.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "<p>a<")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_templates.main_text(table).collect()}
    assert got[3].startswith("T3\nBody & 3 more") and "office" not in got[3] and "Menu" not in got[3]
    assert got[8] == "" and got[9].startswith("a") and len(got) == 10
    article = "<article><h1>T</h1><p>Same</p><div class='ad'>Buy</div><p>a\n b</p></article><footer>f</footer>"
    assert site_templates.read_page(article)[0] == "T\nSame\na b"


def test_rotating_notices_go_and_copied_articles_stay(spark):
    # Invented pages: notices without a telling name, each on 2 % of a host, and one article copied under changing dates.
    text = lambda seed: " ".join(words(seed, 30))
    pages = [(i, "//a.example/", f"<h1>T{i}</h1><div><p>Notice {i % 50} {text(i % 50)}</div><p>{text(100 + i)}") for i in range(300)]
    box = f"<p>{text(1)}<p>{text(2)}"
    pages += [(i, "//b.example/", f"<title>T</title><div>Day {i}</div><div><h1>T</h1>{box}</div>") for i in range(300, 310)]
    pages += [(i, "//c.example/", f"<div>Day {i}</div><article><h1>T</h1><div>{box}</div></article>") for i in range(310, 320)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for page, _, got in site_templates.main_text(table).collect():
        if page < 300:
            assert got == f"T{page}\n{text(100 + page)}"
        else:
            assert got.endswith(f"T\n{text(1)}\n{text(2)}")


def test_article_text_is_not_taken_for_something_else():
    # Invented fragments of an article whose attributes only look like those of adverts and menus.
    read = lambda body: site_templates.read_page(f"<article><h1>T</h1>{body}</article>")[0].split("\n")[1:]
    assert read('<p>See <a href="/story?id=7&share=1">the story</a> now') == ["See the story now"]
    assert read('<p class="share price">1<p id="social-history">2<div id="social-history">3</div>') == ["1", "2", "3"]
    assert read("<table><tr><td>a</td><td>b</td><tr><th>c<td>d</table>") == ["a", "b", "c", "d"]
    assert read('<div class="x ad">Buy</div><div data-id="ad">1</div><section id=sidebar-left>2</section>') == ["1"]


def test_counting_alone_finds_the_template(spark):
    # Invented pages without <article> and without telling elements or names.
    text = lambda seed: " ".join(words(seed, 30))
    page = "<div><div>Start</div><div>About us</div></div><h1>T{0}</h1><p>{1}<p>{2}<div>All about ships</div><div>Call us</div>"
    table = spark.createDataFrame([(i, "//a.example/", page.format(i, text(i), text(50 + i))) for i in range(6)],
                                  "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in site_templates.main_text(table).collect()} == {
        i: f"T{i}\n{text(i)}\n{text(50 + i)}" for i in range(6)}


@pytest.mark.parametrize("part", ["<a id=id=", "id=", "</i>", "<b>", "<b><p></p>", "<p", "<td>x", "<!--", "&amp", "<a b='"])
def test_very_long_pages_take_little_time(part):
    began = time.process_time()
    site_templates.read_page("<p " + part * (1_000_000 // len(part)))
    site_templates.read_page("<i><p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30


def test_items_are_found_in_long_documents(spark):
    item, other = words(1, 30), words(2, 12)
    partly = item[:27] + ["changed"] + item[28:]  # lacks three of 26 shingles
    texts = [" ".join(words(9, 4000) + item + words(8, 4000)), " ".join(partly).title() + ".", " ".join(item[:15]),
             " ".join(other), None, "This is too, Short!", "too long, short"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, ", ".join(other)), (3, None), (4, "too short")],
                                  "item_id long, text string")
    found = decontaminate.find_items(documents(spark, enumerate(texts)), items)
    assert [r[:2] for r in rows(found)] == [(0, 1), (1, 1), (3, 2), (5, 4)]


def test_conversations_read_back(spark):
    # Invented turns, some with control strings in what is said.
    said = [(1, 0, "user", "hi <|end|> <||"), (1, 1, "assistant", " <|turn|>ok é😀 <"), (1, 2, "assistant", "|> more "),
            (2, 0, None, None), (2, 1, "assistant", "")]
    got = chat.digests(chat.format_conversations(
        spark.createDataFrame(said, "conv_id long, turn long, role string, text string")))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    spoken = " <|turn|>ok é😀 <|> more "
    first, second = rows(got)
    assert first[:5] == (1, 3, sha("".join(f"{r}\n{t}\n" for _, _, r, t in said[:3])), len(spoken), sha(spoken))
    assert second[:5] == (2, 2, sha("\n\nassistant\n\n"), 0, sha(""))


def test_documents_without_labels_stay(spark):
    docs = documents(spark, [(1, "A text"), (2, None), (3, "12 !"), (4, "é")]).selectExpr("*", "cast(null as string) as lang")
    assert [r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").orderBy("doc_id").collect()] == [1, 4]


def test_languages_of_held_out_documents(spark, small_root):
    got = language_id.document_languages(spark, small_root)
    labels = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "lang")
    held = got.join(labels, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in held)
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)
