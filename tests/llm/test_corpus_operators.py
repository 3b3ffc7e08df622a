"""Corpus operators against brute-force versions and round trips on small, partly odd rows made up here."""

import collections
import hashlib
import itertools
import math
import os
import pathlib
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tiffin.llm import (line_dedup, mixing, ngram_join, pieces, quality_rules, site_quality,
                        spot_signatures, toxicity, url_filter, warc)

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORDS = "the of and river stone bridge market garden winter copper signal planet letter window harbour".split()
SCHEMA = "doc_id long, text string, lang string, source string, row string, n int"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words_of(text):
    return [w for w in re.split(f"[{SPACE}]+", text or "") if w]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", str(rng.randrange(50))]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared lines, NULLs, empty and long texts, repeated ids aside."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(3, 120)) for _ in range(40)]
    base = prose(rng, 100)
    texts += [base] * 3 + [base.replace(w, "changed", 1) for w in base.split()[:3]] + [base.upper()]
    texts += [None, "", " \t ", "\n\n", "one", "one two", prose(rng, 6000), "Menü · 漢字 🙂 ▁ x", "the same words here now " * 30]
    texts = [t if i % 4 or t is None else f"{t}\n  Shared LINE \t\n{i}" for i, t in enumerate(texts)]
    return [(i, t, ("en", "de", None)[i % 3], ("a", "a", "b", None)[i % 4], "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_shared_by_many_documents_go(docs, rows, nothing):
    key = lambda line: lower(line.strip(SPACE))
    counts = collections.Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    out = line_dedup.drop_common_lines(docs).select("row.doc_id", "row.row", "text", "n_lines", "n_dropped").collect()
    assert len(out) == len(rows) and {r.row for r in out} == {"x"}
    for r in out:
        lines = (rows[r.doc_id][1] or "").split("\n")
        kept = [x for x in lines if not (key(x) and counts[key(x)] >= 10)]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in out) >= 10
    assert line_dedup.without_common_lines(docs).columns == docs.columns
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    index = line_dedup.MinimalPerfectHash.load([p for p in line_dedup.MinimalPerfectHash.build(keys).dump()])
    assert sorted(index.places(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(docs, rows, nothing, n, percent):
    sets = {}
    for r in rows:
        w = words_of(lower(r[1] or ""))
        sets[r[0]] = {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()
    top = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                top[a] = top[b] = min(top[a], top[b])
    out = ngram_join.similar_groups(docs, n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_grams, r.component) for r in out} == {i: (len(sets[i]), top[i]) for i in sets}
    if n == 5:
        assert {r.doc_id for r in ngram_join.first_of_each_group(docs).collect()} == set(top.values())
        assert ngram_join.similar_groups(nothing).count() == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    rng = random.Random(8)
    base, clean, other, late = (prose(rng, 60) for _ in range(4))
    texts = [(1, base), (2, base), (2, clean), (3, other), (3, other), (3, other), (5, late), (4, late), (None, base), (6, ""), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", "x", 1) for i, t in texts], SCHEMA.replace("row string", "Row_Number string")).repartition(3)
    kept = ngram_join.first_of_each_group(docs)
    assert {r["Row_Number"] for r in kept.collect()} == {"x"}
    assert kept.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(
        [(1, base), (2, clean), (3, other), (4, late), (None, base), (6, ""), (6, "")])


def test_mix_reaches_its_targets(spark, nothing):
    rng = random.Random(2)
    made = [(i, prose(rng, rng.randrange(5, 40)), "en", rng.choice(["a", "a", "a", "b", "c", None]), "x", 1) for i in range(1500)]
    docs = spark.createDataFrame(made + [(9000, None, "en", "d", "x", 1), (9001, "", None, "a", "x", 1)], SCHEMA)
    out = mixing.mix_sources(docs).collect()
    size = collections.Counter()
    for r in out:
        assert r["size"] == len(words_of(next((m[1] for m in made if m[0] == r.doc_id), "")))
        size[r.source] += r["size"]
    weight = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    target, open_ = {}, set(size)
    while True:
        left = sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            break
        target.update({s: 3 * size[s] for s in full})
        open_ -= full
    target.update(share)
    taken = collections.Counter()
    for r in out:
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - target[s]) <= 40 for s in size)
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in out}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(again.values())
    assert mixing.mix_sources(nothing).count() == 0


def test_equal_rows_meet_their_target_too(spark):
    made = [(1, "ten words of a text that is repeated very often", "en", "a", "x", 1)] * 400 + [(i, prose(random.Random(i), 10), "en", "b", "x", 1) for i in range(2, 800)]
    docs = spark.createDataFrame(made, SCHEMA).repartition(3)
    totals = mixing.mix_sources(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 20 for r in totals.collect())
    taken = mixing.mixed_documents(docs).groupBy("source").count().collect()
    assert all(abs(10 * r["count"] - t.target) <= 100 for r in taken for t in totals.collect() if t.source == r.source)


def test_longer_documents_have_higher_odds(spark):
    made = [(i, " ".join(["word"] * (8 if i % 2 else 128)), "en", "ab"[i % 20 == 0], "x", 1) for i in range(4000)]
    out = mixing.mix_sources(spark.createDataFrame(made, SCHEMA)).where("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share"), F.first("target").alias("target"))
    share = {r["size"]: r.share for r in out.collect()}
    odds = lambda p: p / (1 - p)
    assert 3 < odds(share[128]) / odds(share[8]) < 5.4


def test_quality_measures_match_brute_force(docs, rows, nothing):
    for r in quality_rules.quality_report(docs).collect():
        text = rows[r.doc_id][1] or ""
        w = words_of(text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        assert r.base_failed == failed and (not failed or not r.kept)
    assert quality_rules.quality_report(nothing).count() == 0


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(3)
    normal = [(i, "The " + prose(rng, 80) + ".", "en", "a", "x", 1) for i in range(60)]
    noise = [(100, " ".join(f"{w.upper()}!!" for w in prose(rng, 80).split()), "en", "a", "x", 1)]
    docs = spark.createDataFrame(normal + noise, SCHEMA)
    kept = {r.doc_id for r in quality_rules.good_documents(docs).collect()}
    assert kept == {r.doc_id for r in quality_rules.quality_report(docs).where("kept").collect()}
    assert 100 not in kept and len(kept) == 60


def test_junk_does_not_become_the_norm_by_its_number(spark):
    rng = random.Random(4)
    normal = [(i, "The " + prose(rng, 80) + ".", "en", "a", "x", 1) for i in range(60)]
    # Made-up junk: one text that holds a third of all rows, and different texts that repeat themselves.
    junk = " ".join(f"{w.upper()}!!" for w in prose(rng, 80).split())
    copies = [(100 + i, junk, "en", "a", "x", 1) for i in range(60)]
    repeats = [(200 + i, f"BUY {i} NOW!! " * 30, "en", "a", "x", 1) for i in range(60)]
    out = quality_rules.quality_report(spark.createDataFrame(normal + copies + repeats, SCHEMA)).collect()
    assert {r.doc_id for r in out if r.base_failed} == set(range(200, 260))
    assert {r.doc_id for r in out if r.kept} == set(range(60))


def test_no_number_of_different_junk_texts_moves_a_reference(spark):
    rng = random.Random(5)
    normal = [(i, "The " + prose(rng, 80) + ".", "en", "a", "x", 1) for i in range(60)]
    # Made-up junk of three kinds, five times as much as prose.
    kinds = ["".join(rng.choice(letters) for _ in range(5)) for letters in ("#$%&*|0123456789", "ABCDEFGHIJ", "bcdfgxyz!?;") for _ in range(40)]
    junk = [(100 + i, " ".join(rng.choice(kinds[i % 3 * 40:i % 3 * 40 + 40]) + str(rng.randrange(99)) for _ in range(60 + i % 50)), "en", "a", "x", 1)
            for i in range(300)]
    report = quality_rules.quality_report(spark.createDataFrame(normal + junk, SCHEMA)).collect()
    assert {r.doc_id for r in report if r.kept} == set(range(60))


def test_next_document_and_fingerprints(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(spot_signatures, "BUCKET_CHARS", 3000)
    out = {r.doc_id: r for r in spot_signatures.fingerprint_edits(docs).collect()}
    assert len(out) == len(rows)
    prints = collections.defaultdict(set)
    for i, r in out.items():
        text, after = rows[i][1] or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        assert r.edited == text[:len(text) - half] + after[:half]
        own, changed, following = (set(x.split()) for x in (r.fingerprint, r.edited_fingerprint, out[(i + 1) % len(rows)].fingerprint))
        for value, other in ((r.near_edited, changed), (r.near_next, following)):
            assert value == pytest.approx(len(own & other) / len(own | other))
        prints[text].add(r.fingerprint)
    assert all(len(x) == 1 for x in prints.values())
    assert spot_signatures.fingerprint_edits(nothing).count() == 0


def test_slight_likeness_is_reported(spark):
    long = prose(random.Random(6), 400)
    docs = spark.createDataFrame([(1, " ".join(long.split()[:20]), "en", "a", "x", 1), (2, long, "en", "a", "x", 1)], SCHEMA)
    assert all(0 < r.near_next < 0.1 for r in spot_signatures.fingerprint_edits(docs).collect())


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_fingerprints_are_found(spark, nothing, least):
    rng = random.Random(7)
    # Made-up texts in families: cut short, edited and lengthened copies of a few.
    texts = [None, "", "short"]
    for _ in range(6):
        base = [f"the {rng.choice(WORDS[3:])}{rng.randrange(30)}" for _ in range(60)]
        texts += [" ".join(base[:n]) for n in (60, 60, 55, 45, 30, 12)] + [" ".join(base + ["the end"] * k + base[:k]) for k in (1, 9, 40)]
        texts += [" ".join(f"the new{i}" if rng.random() < share else w for i, w in enumerate(base)) for share in (0.02, 0.1, 0.3)]
    docs = spark.createDataFrame([(i, t, "en", "a", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    sets = {r.doc_id: frozenset(r.s) for r in docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()}
    classes = collections.defaultdict(list)
    for i, s in sets.items():
        classes[s].append(i)
    expected = {(q, min(ids), len(ids)): len(sets[q] & s) / len(sets[q] | s) for q in sets if q % 3 == 0 for s, ids in classes.items()}
    found = spot_signatures.find_similar(docs, docs.where("doc_id % 3 = 0"), least).collect()
    assert {(r.query_id, r.id, r.copies): pytest.approx(r.likeness) for r in found} == {k: v for k, v in expected.items() if v >= least}
    assert len(found) > 1.5 * len({r.query_id for r in found})
    assert spot_signatures.find_similar(nothing, docs, least).count() == 0


def test_sets_that_may_be_alike_are_in_neighbouring_partitions(spark):
    sizes = spark.range(1, 3000).select("id", spot_signatures.length_partition(F.col("id"), 0.5).alias("p"))
    parts = {r.id: r.p for r in sizes.collect()}
    assert all(parts[2 * a] == parts[a] + 1 for a in range(1, 1499)) and parts[2999] - parts[1] == 11


def test_nested_url_rules_equal_a_plain_search(spark):
    draw = random.Random(5)
    path = lambda longest: "/" + "".join(draw.choice("ab/é") for _ in range(draw.randrange(longest)))
    # Most rules are on one host; "" starts every path, also an empty one.
    rules = list({(draw.choice(["org", "x.org", "x.org", "x.org"]), path(7)) for _ in range(300)}) + [("y.x.org", "")]
    pages = [(i, draw.choice(["org", "x.org", "y.x.org", "zx.org"]), draw.choice([path(12), path(3), ""])) for i in range(500)]
    got = url_filter.filter_urls(
        spark.createDataFrame([(i, f"http://{h}{p}") for i, h, p in pages], "page_id long, url string"),
        spark.createDataFrame([("block", *r) for r in rules], "verdict string, host string, path string")).collect()
    found = {r.page_id: r.rule for r in got}
    for i, host, at in pages:
        fits = [(len(h + p), len(h), h + p) for h, p in rules if f".{host}".endswith(f".{h}") and at.startswith(p)]
        assert found[i] == (max(fits)[2] if fits else None)


def test_no_pages_and_no_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://x.org/"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert {(r.page_id, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()} == {(1, None, "allow"), (None, None, "allow")}
    assert url_filter.filter_urls(pages.limit(0), url_filter.rules_table(spark, url_filter.RULES)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "example.org", "/es/ok"), ("block", "com", "/de/")]
    urls = ["https://WWW.example.org/es/1?q", "http://example.org/es/ok/2#x", "http://notexample.org/es/1", "http://a.b.com/de/",
            "http://com/de", None, "", "no address", "http://example.org", "http://example.org/es", "x://org/a://b/c"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + urls[:2])], "page_id long, url string, host string")

    def judge(url):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = lower(host)
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        return host, path, best[1], best[2]

    out = url_filter.filter_urls(pages, url_filter.rules_table(spark, rules)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out} == {i: judge(u) for i, u in enumerate(urls + urls[:2])}
    none = url_filter.filter_urls(pages, url_filter.rules_table(spark, []), default="block").collect()
    assert len(none) == len(urls) + 2 and {r.verdict for r in none} == {"block"}


def test_web_archive_round_trip(spark, tmp_path):
    long, tricky = "<p>" + "x" * 120, "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 80 + "\r\n\r\n"
    pages = [(3, "http://a.org/3", long), (1, "http://a.org/1", long), (2, None, long), (4, "u\nv", None), (5, "u", "short"),
             (6, "u", "short"), (7, "http://b/7", tricky), (8, "http://b/8", tricky)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{tmp_path}/archives"
    warc.write_captures(frame, path)
    got = {}
    for r in warc.read_captures(spark, path).collect():
        refers = int(r.original.fields["page-id"]) if r.type == "revisit" else None
        got[int(r.metadata.fields["page-id"])] = (bytes(r.response.payload), r.response.payload_digest, r.type, refers)
        assert r.request.head.startswith("GET /")
    want = {}
    for i, _, html in pages:
        body = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "").encode() == body)
        again = len(body) >= 100 and first != i
        want[i] = (body, hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first if again else None)
    assert got == want


def test_archives_are_cut_by_bytes(spark, tmp_path):
    sizes = [10, 90_000, 400, 15_000, 300_000, 30_000] * 40
    pages = [(i, f"http://a/{i}", f"{i} " + "x" * n) for i, n in enumerate(sizes)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    path, most = f"{tmp_path}/archives", 200_000
    warc.write_captures(frame, path, codec="none", archive_bytes=most)
    archives = [f for f in pathlib.Path(path).rglob("*.txt")]
    over = [f for f in archives if f.stat().st_size > most]
    assert len(over) == 40 and all(f.read_bytes().count(b"WARC/1.1\r\n") == 3 for f in over)  # single pages above the limit
    assert len(archives) < 200
    assert sorted(r.response.payload_bytes for r in warc.read_captures(spark, path).collect()) == sorted(len(h) for _, _, h in pages)


def test_no_pages_make_no_captures(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.run_warc_round_trip(spark, str(tmp_path)).count() == 0


def test_repeated_pages_all_come_back(spark, tmp_path):
    long = "<p>" + "x" * 120
    pages = [(1, "u", long)] * 3 + [(2, "u", long)] * 2 + [(None, "v", "short")] * 2 + [(3, "u", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    out = collections.Counter((r.page_id, r.payload_bytes, r.record_type) for r in warc.run_warc_round_trip(spark, str(tmp_path)).collect())
    assert out == {(1, 123, "response"): 3, (2, 123, "revisit"): 2, (None, 5, "response"): 2, (3, 5, "response"): 1}


def test_pieces_restore_every_text(docs, nothing):
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    marked = docs.select("doc_id", "text", F.col("text").alias("ids"))
    encoded = pieces.encode_texts(marked, vocabulary)
    decoded = pieces.decode_ids(encoded.select("row.doc_id", F.col("row.text").alias("was"), "ids"), vocabulary)
    assert decoded.where(~F.col("text").eqNullSafe(F.col("row.was"))).count() == 0
    assert pieces.encode_texts(nothing, vocabulary).count() == 0


def test_ids_are_those_of_the_model(rows):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    encoder = pieces.Encoder(pieces.load_vocabulary(pieces.default_model()))
    rng = random.Random(9)
    # The mark that stands for a space is kept apart from spaces here, unlike in the library.
    texts = [r[1] for r in rows if r[1] and pieces.SPACE not in r[1]]
    texts += ["".join(rng.choice("aabeelnorst  \n.1é漢") for _ in range(200)) for _ in range(200)] + ["a" * 50, " " * 40 + "x", "!!!???" * 9]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)


def test_unigram_segmentations_score_best():
    rng = random.Random(10)
    score = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 5))): -rng.random() * 9 for _ in range(60)} | {"a": -5.0, "b": -6.0, "c": -7.0}
    encoder = pieces.Encoder(pieces.Vocabulary(tuple(score), tuple(score.values()), (), 0))

    def best(text):
        return max([score.get(text, -math.inf)] + [score[text[:k]] + best(text[k:]) for k in range(1, len(text)) if text[:k] in score], default=0)

    for _ in range(50):
        word = "".join(rng.choice("abc") for _ in range(9))
        ids = encoder.segment(word)
        assert "".join(list(score)[i] for i in ids) == word
        assert sum(list(score.values())[i] for i in ids) == pytest.approx(best(word))


def test_toxic_words_are_learned_from_positives_alone(spark, nothing):
    rng = random.Random(4)
    # Made-up texts: "grumblefish" stands for an insult.
    made = [(i, prose(rng, 40) + (" Grumblefish!" if i % 8 == 0 else ""), "en", "a", "x", 1) for i in range(1200)]
    docs = spark.createDataFrame(made + [(5000, None, None, None, None, None), (5001, "", "en", "a", "x", 1)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 1200, 2)] + [(3, None)], "doc_id long, toxic int")
    out = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, usable=F.col("doc_id") % 5 != 0).collect()}
    wrong = [i for i in range(1200) if (out[i] >= 0.5) != (i % 8 == 0)]
    assert len(out) == 1202 and not wrong and out[5000] == out[5001] < 0.5
    assert toxicity.score_toxicity(docs, labels.where("toxic = 0")).where("score > 0.01").count() == 0
    assert toxicity.score_toxicity(nothing, labels).count() == 0


def test_sites_inform_quality_and_small_ones_shrink(spark, nothing):
    evidence = [("good", "p", 1.0)] * 200 + [("bad", "p", 0.0)] * 150 + [("bad", "q", 0.0)] * 50 + [("tiny", None, 0.0), (None, "p", 1.0)]
    sites, mean = site_quality.site_posteriors(spark.createDataFrame(evidence, "host string, path string, good double"))
    at = {(r.host, r.path): r.site_quality for r in sites.collect()}
    assert at["bad", "p"] < at["tiny", None] < mean < at[None, "p"] < at["good", "p"]
    rng = random.Random(6)
    made = [(i, prose(rng, 60) if i % 3 else "$$$ ### " * 30, "en", "a", "x", 1) for i in range(300)] + [(900, None, None, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)], "doc_id long, quality int")
    out = {r.doc_id: r.kept for r in site_quality.score_quality(spark.createDataFrame(made, SCHEMA), labels).collect()}
    assert len(out) == 301 and all(out[i] == (i % 3 > 0) for i in range(300))
    assert site_quality.score_quality(nothing, labels).count() == 0


def test_pipeline_keeps_the_columns(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    assert 0 < corpus_pipeline.run(spark, root).where("size(ids) = n_tokens").count()
