"""Searches against brute force and infilling against a plain version, on small, partly odd rows made up here."""

import collections
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tiffin.llm import infilling, lexical_search, threshold_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VOCABULARY = [f"word{i}" for i in range(60)] + ["Größe", "漢字", "NAÏVE", "x9"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_neighbours(rows, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries & set(whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", ["even", "clustered"])
def test_neighbours_match_brute_force(spark, monkeypatch, spread):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    vector = lambda i: [rng.gauss(0, 0.2 if spread == "clustered" else 1) + (c if spread == "clustered" else 0) for c in centres[i % 4]]
    rows = [(i, vector(i)) for i in range(700)]
    # Many equal vectors, so that ids decide; then vectors that take no part.
    rows += [(i, rows[5][1]) for i in range(700, 900)]
    rows += [(900, None), (901, []), (902, [None] * 6), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5), (None, rows[1][1]), (905, [9.0] * 3)]
    monkeypatch.setattr(threshold_search, "CANDIDATE_ROWS", 300)
    monkeypatch.setattr(threshold_search, "QUERY_ROWS", 10)
    data = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, rank string")
    found = threshold_search.nearest(data, F.col("vec_id") % 20 == 0, k=5)
    assert {tuple(r) for r in found.collect()} == brute_neighbours(rows, set(range(0, 1000, 20)), 5)
    few = threshold_search.nearest(data.where("vec_id < 3"), F.col("vec_id") == 0, k=5)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2]
    assert threshold_search.nearest(data.where("false"), F.lit(True)).count() == 0


def test_search_stops_before_all_rows_are_scored():
    import numpy as np
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal(0, 3, (5000, 4)), [[500, 400, 300, 200]] * 8]).round()
    lists = threshold_search.SortedLists(rows)
    query = np.array([[9.0, 5, 3, 1]])
    assert lists.bound(query, 64)[0] < 500 * 9 + 400 * 5 + 300 * 3 + 200
    for seen in (1, 64, 2000):
        assert (query @ rows[lists.order[seen:]].T).max() <= lists.bound(query, seen)[0]


def brute_search(docs, items, k):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    found = [(i, collections.Counter(TERM.findall(lower(t)))) for i, t in docs]
    n, total = sum(bool(d) for _, d in found), sum(d.total() for _, d in found)
    df = collections.Counter(t for _, d in found for t in d)
    out = set()
    for item, text in items:
        scores = []
        for i, d in found:
            m = 100 - 25 + 25 * d.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * m))
                        for t in TERM.findall(lower(text)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_lexical_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(VOCABULARY[:rng.choice([5, 64])]) + rng.choice(" .,-\n_") for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(900, 940)] + [(940, None), (941, ""), (942, "...\n"), (943, text(20000)), (None, text(9))]
    items = [(i, text(12)) for i in range(12)] + [(12, None), (13, "nowhere"), (14, docs[7][1]), (15, "x9 X9 größe GRÖßE")]
    # Few coordinates make terms collide, small batches and blocks make several of each.
    monkeypatch.setattr(lexical_search, "COORDINATES", 16)
    monkeypatch.setattr(lexical_search, "BATCH_QUERIES", 9)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in lexical_search.search(table, asked).collect()} == brute_search(docs, items, 20)
    assert lexical_search.search(table.where("false"), asked).count() == 0
    assert lexical_search.search(table, asked.where("false")).count() == 0


def test_infilling_matches_a_plain_version(spark):
    rng = random.Random(6)
    texts = ["\n".join(rng.choice(["line", "größer", "漢字 🙂", ""]) for _ in range(rng.randrange(1, 9))) for _ in range(200)]
    texts += [None, "", "\n", "one", "a <S> b", "ends with <", "<P", "long line\n" * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    made = infilling.infilling_examples(docs)
    back = {r["doc_id"]: r for r in infilling.restored_texts(made).select("row.row.doc_id", "row.row.output", "text", "text_sha256").collect()}
    forms = collections.Counter()
    for r in made.select("row.doc_id", "form", "n_lines", "prefix_chars", "middle_chars", F.col("output"), "output_sha256").collect():
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(digest(f"7:{r.doc_id}")[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        form, sizes = "spm" if h[3] % 100 < 50 else "psm", (len(prefix), len(middle))
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        if not text or "<S>" in text:
            form, sizes, output = "plain", (None, None), text
        assert (r.form, r.n_lines, r.prefix_chars, r.middle_chars, r.output, r.output_sha256) == (form, len(lines), *sizes, output, digest(output))
        assert (back[r.doc_id].text, back[r.doc_id].text_sha256, back[r.doc_id].output) == (text, digest(text), "x")
        forms[form] += 1
    assert min(forms["psm"], forms["spm"]) > 50 and forms["plain"] >= 3
    none = infilling.infilling_examples(docs, rates=infilling.Rates(rearranged=0))
    assert none.where("form != 'plain'").count() == 0
    assert infilling.restored_texts(infilling.infilling_examples(docs.where("false"))).count() == 0


def test_pieces_are_cut_and_permuted_without_copies():
    text = "αβ\ncd\n".encode()
    table = infilling.PieceTable.of(text).cut(0, 5, 5)
    assert [table.arrange([i]).text().decode() for i in range(4)] == ["", "αβ\n", "", "cd\n"]
    assert all(buffer is text for buffer, _, _ in table.arrange([3, 1]).pieces)
    again = table.arrange([3, 1]).cut(1, 3)
    assert [again.arrange([i]).text().decode() for i in range(len(again.pieces))] == ["c", "d\n", "", "αβ\n"]
    assert table.characters() == [0, 3, 0, 3]
