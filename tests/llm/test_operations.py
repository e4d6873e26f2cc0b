"""Each operation on small rows, odd ones included, against a plain version of what it promises."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplestat.llm import (bpe, components, cover_tree, decontaminate, language, licenses, near_duplicates, pii,
                            repeats, token_counts, toxicity)

DOCS = "doc_id long, text string, lang string, source string, score double"


def words(n, seed, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty, blank, long and repeated texts, a row without an id, and columns named like results."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 1.0), (3, " \n\t ", "en", "a", 1.0), (4, "one two", "en", "b", 1.0),
            (5, words(20_000, 1), "en", "b", 1.0), (6, "one two", "en", "b", 1.0), (6, "one two", "en", "b", 1.0),
            (None, "one two", "en", "b", 1.0), (7, "1234 !?", "fr", None, 0.0), (8, "x" * 50_000, "fr", "c", 0.0)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def operations(spark, vocabulary):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    bench = spark.createDataFrame([(1, "one two"), (2, None), (3, "")], "item_id long, text string")
    return {
        "bpe": lambda d: bpe.encode_documents(spark, d, vocabulary),
        "language": lambda d: language.identify_language(spark, d, language.train_on(d)),
        "recognised": lambda d: language.keep_recognised(spark, d, language.train_on(d)),
        "toxicity": lambda d: toxicity.score_toxicity(spark, d, toxicity.train_on(d, d.selectExpr("doc_id", "int(doc_id % 3) as grade"))),
        "pii": lambda d: pii.find_personal_data(spark, d, pii.train_on(d)),
        "redacted": lambda d: pii.redact_documents(spark, d, pii.train_on(d)),
        "near": near_duplicates.near_duplicates,
        "repeats": repeats.remove_repeats,
        "leaks": lambda d: decontaminate.find_leaks(spark, d, bench),
        "clean": lambda d: decontaminate.drop_leaking(spark, d, bench),
        "licenses": licenses.scan_licenses,
        "counts": lambda d: token_counts.count_tokens(spark, d, ranks, "v1"),
    }


@pytest.mark.parametrize("name", ["bpe", "language", "recognised", "toxicity", "pii", "redacted", "near", "repeats", "leaks",
                                  "clean", "licenses", "counts"])
def test_odd_and_empty_tables(spark, odd, vocabulary, name):
    run = operations(spark, vocabulary)[name]
    assert run(odd.limit(0)).collect() == []
    rows = run(odd).collect()
    if name in ("leaks", "recognised", "clean"):
        assert {r.doc_id for r in rows} == {"leaks": {4, 6, None}, "recognised": {4, 5, 6, 8, None}, "clean": {1, 2, 3, 5, 7, 8}}[name]
    else:
        assert len(rows) == odd.count()


def test_encoding_equals_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_str(vocabulary), bpe.WordBpe(vocabulary)
    rng = random.Random(2)
    texts = ["", "It's I'LL can''t", "a<|endoftext|>b <|ENDOFTEXT|>", "İstanbul ΣΑΣ ß ﬁ", "a\x1cb\x1fc\x85d\xa0e g",
             "日本語 🎉🎉 한국어 한", "aaaa aaaaa ababab", "x" * 700, "".join(rng.choices("abcdefghij", k=2000)),
             *("".join(rng.choices("abcé '12.!\n\tΣst", k=80)) for _ in range(300))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = words(60, group).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(60)] = "new" + str(rng.random())
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy).upper()))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for _, t in rows)]
    want = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 75 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    assert got == dict(enumerate(want))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (101, 100)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeats_equal_marking_every_string(spark):
    a, b = words(200, 5), words(60, 6)
    texts = [a, a[:500] + "#" + a[501:], "start " + b[:260], b[:260] + " end", b[:199], "ab" * 200, "é" * 120, a[100:320] + b[10:230], None]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in data:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    for i, t in enumerate(data):
        gone = [any(seen[t[s:s + 200]] > 1 for s in range(max(0, k - 199), min(k, len(t) - 200) + 1)) for k in range(len(t))]
        kept = bytes(x for x, g in zip(t, gone) if not g)
        assert bytes(got[i].kept) == kept and got[i].n_removed == sum(gone)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeats_late_in_a_very_long_text(spark):
    passage = words(100, 8)
    long = np.random.default_rng(9).integers(97, 123, 17_500_000, np.uint8).tobytes().decode()
    rows = [(1, long + "#" + passage + "#"), (2, "<" + passage + ">")]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), texts=False).collect()}
    assert {i: (r.n_removed, r.n_spans) for i, r in got.items()} == {1: (len(passage), 1), 2: (len(passage), 1)}
    assert got[1].kept_sha256 == hashlib.sha256((long + "##").encode()).hexdigest()


def test_a_passage_in_many_contexts_is_spread_over_tasks(spark, monkeypatch):
    passage, indexed = words(60, 10), []
    texts = [words(40, 100 + i) + passage + words(40, 900 + i) for i in range(60)] + [words(40, 100)[-60:] + passage[:250]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    read = lambda: sorted((r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(frame).collect())
    whole, covered = read(), repeats._covered

    def count(surroundings):
        indexed.extend(r["count"] for r in surroundings.groupBy("anchor", "block").count().collect())
        return covered(surroundings)

    monkeypatch.setattr(repeats, "_covered", count)
    monkeypatch.setattr(repeats, "CROWD", 20)
    assert read() == whole and all(n >= len(passage) for _, n, _, _ in whole[:60])
    assert 20 < max(indexed) <= 40 and len(indexed) > 3  # blocks are dealt by a hash


def test_anchors_that_occur_once_are_dropped_before_the_join(spark, monkeypatch):
    passage, found = words(60, 15), []
    texts = [words(200, 300 + i) + (f"{i}{passage}" if i < 2 else "") for i in range(60)]
    anchored = repeats._anchored
    monkeypatch.setattr(repeats, "_anchored", lambda *args: found.append(anchored(*args)) or found[-1])
    removed = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts=False)
    assert {r.doc_id: r.n_removed for r in removed.collect()} == {i: len(passage) if i < 2 else 0 for i in range(60)}
    joined = found[-1].groupBy("anchor").count().collect()
    assert joined and sum(r["count"] == 1 for r in joined) < 5 and found[0].count() > 1_000


def test_near_copies_leave_few_contexts_to_compare(spark, monkeypatch):
    text, looked_up = words(120, 14), []
    # Near copies made up for the test: each has another letter changed.
    texts = [text[:201 + i] + "#" + text[202 + i:] for i in range(250)]
    across = repeats._covered_across_blocks

    def count(contexts, covered):
        looked_up.append(contexts.filter("blocks > 1").count())
        return across(contexts, covered)

    monkeypatch.setattr(repeats, "_covered_across_blocks", count)
    monkeypatch.setattr(repeats, "CROWD", 60)
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts=False)
    assert {(r.n_removed, r.n_spans) for r in found.collect()} == {(len(text) - 1, 2)}
    assert looked_up == [0]


def test_a_passage_in_5000_contexts_equals_marking_every_string(spark):
    passage, texts = words(60, 12), []
    rng = random.Random(13)
    for i in range(5_000):
        copy = passage[:330] if i % 2 else passage
        # Half of the texts hold the passage with a letter changed, as near copies do.
        at = rng.randrange(len(copy)) if i % 4 > 1 else 0
        texts.append(words(8, 20_000 + i) + copy[:at] + rng.choice("xyz") + copy[at + 1:] + words(8, 40_000 + i))
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts=False)
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in found.collect()}
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for i, text in enumerate(texts):
        kept, end = [], 0
        for start in (s for s in range(len(text) - 199) if seen[text[s:s + 200]] > 1):
            kept.append(text[end:start])
            end = max(end, start + 200)
        kept = "".join([*kept, text[end:]])
        assert got[i] == (len(text) - len(kept), hashlib.sha256(kept.encode()).hexdigest()), i


def test_lists_of_spans_are_not_broadcast(spark):
    text = words(100, 11)
    found = repeats.remove_repeats(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert [r.n_removed for r in found.collect()] == [len(text)] * 2
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" in plan and "strategy=broadcast" not in plan
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_search_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (300, 6))
    vectors[100:150] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in cover_tree.top_k(spark, frame.filter("vec_id < 120"), frame, 7).collect()]
    scores = vectors @ vectors.T
    want = [(q, k + 1, c, int(scores[q, c])) for q in range(120)
            for k, c in enumerate(sorted((c for c in range(300) if c != q), key=lambda c: (-scores[q, c], c))[:7])]
    assert sorted(got) == want


def test_tree_search_leaves_far_groups_out():
    rng = np.random.default_rng(5)
    points = np.rint(np.concatenate([rng.normal(c, 1, (500, 4)) for c in (-900, 0, 900)]))
    search = cover_tree.DualSearch(points[-50:], np.arange(1450, 1500), points, np.arange(1500), 5).run()
    assert search.compared < 50 * 1000 and len(search.results()) == 250


def _best(vectors, queries, k):
    scores = vectors @ vectors.T
    return [(q, i + 1, int(c), int(scores[q, c])) for q in queries
            for i, c in enumerate(sorted((c for c in range(len(vectors)) if c != q), key=lambda c: (-scores[q, c], c))[:k])]


def test_whole_query_groups_are_left_out_before_their_leaves():
    rng = np.random.default_rng(7)
    points = np.rint(np.concatenate([rng.normal(c, 2, (2_000, 3)) for c in (-900, 900)])).astype(int)
    floors = np.partition(points @ points.T, -4, axis=1)[:, -4].astype(float)
    search = cover_tree.DualSearch(points.astype(float), np.arange(4_000), points.astype(float), np.arange(4_000), 3, floors)
    handed, visit = [], search._visit
    search._visit = lambda group, nodes: (handed.append((len(group.rows), sum(len(n.rows) for n in nodes))), visit(group, nodes))
    search.run()
    assert search.compared <= 4_000 * 2_000
    # A group within one half is handed no candidates of the other half.
    assert all(candidates <= 2_000 for queries, candidates in handed if queries < 2_000)
    got = search.results().sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    some = got[got.query_id % 400 == 0]
    assert [(*r,) for r in some[["query_id", "vec_id", "score"]].itertuples(index=False)] == [
        (q, c, s) for q, _, c, s in _best(points, range(0, 4_000, 400), 3)]


def test_search_skips_groups_that_cannot_hold_a_result(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "QUERIES", 40)
    monkeypatch.setattr(cover_tree, "CANDIDATES", 150)
    rng = np.random.default_rng(8)
    corners = 1_000 * np.eye(6)
    vectors = np.rint(np.concatenate([rng.normal(c, 5, (200, 6)) for c in corners])).astype(int)
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, score string")
    met, plain = [], cover_tree.meeting_groups
    monkeypatch.setattr(cover_tree, "meeting_groups", lambda *sides: met.extend(plain(*sides)) or met)
    got = cover_tree.top_k(spark, frame.filter("vec_id % 5 = 0"), frame, 4).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == _best(vectors, range(0, 1_200, 5), 4)
    groups = {a for a, *_ in met}
    assert len(groups) >= 6 and len(met) < len(groups) ** 2 / 2


def test_search_of_empty_tables_and_unusable_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, None), (5, [None, 1.0]), (6, [-0.5, 0.3])],
                                  "vec_id long, embedding array<float>")
    vectors = cover_tree.whole_numbers(frame, "embedding", 64)
    assert {(r.vec_id, *r.vector) for r in vectors.collect()} == {(1, 64, 128), (6, -32, 19)}
    assert [tuple(r) for r in cover_tree.top_k(spark, vectors.filter("vec_id = 1"), vectors, 3).collect()] == [(1, 1, 6, 384)]
    none = vectors.filter("vec_id = 0")
    for queries, candidates in ((none, vectors), (vectors, none), (none, none)):
        assert cover_tree.top_k(spark, queries, candidates, 3).count() == 0


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)

    def plain(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        luhn = lambda d: sum(c - 9 * (c > 9) for i, x in enumerate(reversed(d)) for c in [int(x) * (1 + i % 2)]) % 10 == 0
        out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
        out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
        return sorted(out + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])

    for text in ["a@b.c_d@e.f", "4111 1111 1111 1111", *("".join(rng.choices("ab12 34.-+@(_é", k=150)) for _ in range(3000))]:
        assert pii.pattern_spans(text) == plain(text), text


def test_address_with_thousands_of_leading_zeros():
    # A made-up address.
    text = "0" * 5000 + "1.2.3.4"
    assert (0, 1, len(text)) in pii.pattern_spans(text)


def test_repeated_number_is_labelled_like_its_full_form():
    # Made-up numbers: each document writes one in full.
    model = pii.SkipChain([f"call +1 (2{i:02}) 555-{1000 + i} now, room 12" for i in range(90)])
    text = "call +1 (743) 555-3824 or later 555-3824 in room 12"
    found = pii.pattern_spans(text)
    added = model.added(text, found)
    assert [text[a:b] for a, _, b in added] == ["555-3824"]
    assert pii.redact(text, [*found, *added]) == "call [PHONE] or later [PHONE] in room 12"


def test_severity_grows_with_harmful_words():
    # Made-up words stand for insults.
    rng = random.Random(7)
    grades = [rng.choice([0, 0, 1, 2]) for _ in range(900)]
    texts = [" ".join([words(30, i), *rng.sample(["zork", "quix", "vlam"], g)]) for i, g in enumerate(grades)]
    model = toxicity.train(texts, grades)
    low, middle, high = (model.exceeds(words(30, 9999) + x).sum() for x in ("", " zork", " zork quix"))
    assert low < 0.5 < middle < 1.5 < high


def test_language_on_texts_that_training_did_not_see():
    texts = [(words(40, i, letters), name) for i in range(150) for letters, name in (("abcdefg", "x"), ("mnopqrs", "y"), ("éüabmno", "z"))]
    model = language.train([t for t, _ in texts[:300]], [n for _, n in texts[:300]])
    best, score = model.predict([t for t, _ in texts[300:]])
    assert np.mean([model.languages[b] == n for b, (_, n) in zip(best, texts[300:])]) > 0.97
    assert ((score > 0) & (score <= 1)).all()


def _plain_tiling(item, text, shortest=5):
    """Mark the longest common free run, the first in the item and then in the text, until none is left."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] is not None and item[i + n] == text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < shortest:
            return tiles
        tiles.append((i, j, size))
        item[i:i + size], text[j:j + size] = [None] * size, [None] * size


def test_tiling_equals_marking_the_longest_run_again_and_again():
    rng = random.Random(14)
    for _ in range(300):
        item, text = ([rng.choice(b"ab" if rng.random() < 0.9 else b"abc").to_bytes() for _ in range(rng.randrange(40))] for _ in range(2))
        assert decontaminate.tile(item, text) == _plain_tiling(item, text)


def test_tiling_of_one_word_repeated_very_often_is_quick():
    start = time.perf_counter()
    assert decontaminate.tile([b"la"] * 2_000, [b"la"] * 100_000) == [(0, 0, 2_000)]
    assert len(decontaminate.tile([b"la"] * 2_000, ([b"la"] * 7 + [b"x"]) * 12_000)) == 286
    assert time.perf_counter() - start < 20


def test_tiling_finds_reordered_passages():
    item, text = "a b c d e f g h i j k l".split(), "x g h i j k l y a b c d e f".split()
    to_bytes = lambda ws: [w.encode() for w in ws]
    assert decontaminate.tile(to_bytes(item), to_bytes(text)) == [(0, 8, 6), (6, 1, 6)]
    assert decontaminate.tile(to_bytes(item), to_bytes("a b c d x e f g h".split())) == []


def test_licence_rules_follow_sentence_order():
    scan = licenses.SentenceRules(licenses.SENTENCES, licenses.RULES)
    s = licenses.SENTENCES
    named = lambda text: [x[0] for x in scan.licenses(scan.sentences(text))]
    assert named(f"{s['bsd-forms']}:\n1. {s['bsd-source']}.\n2. {s['bsd-binary']}.") == ["BSD-2-Clause"]
    assert named(f"{s['bsd-binary']}. {s['bsd-source']}. {s['bsd-forms']}.") == []
    assert named("Some words.\nreleased under\nthe MIT license. More.") == ["MIT"]
    assert named("It was not released under the MIT License agreement") == []


def test_licences_of_common_notices():
    scan = licenses.SentenceRules(licenses.SENTENCES, licenses.RULES)
    named = lambda text: [x[0] for x in scan.licenses(scan.sentences(text))]
    gnu = ("# This {} is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} Public\n"
           "# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your option) any later version.\n")
    for work, kind, version, licence in (("program", "General", "2", "GPL-2.0-or-later"), ("library", "Lesser General", "2.1", "LGPL-2.1-or-later"),
                                         ("program", "Lesser General", "3", "LGPL-3.0-or-later"), ("program", "Affero General", "3", "AGPL-3.0-or-later"),
                                         ("program", "General", "3", "GPL-3.0-or-later")):
        assert named(gnu.format(work, kind, version)) == [licence]
    assert named("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy") == ["Unlicense"]
    s = licenses.SENTENCES
    for holder in ("the copyright holder", "Google Inc.", "the University of California, Berkeley,"):
        endorse = s["bsd-endorse"].replace("<holder>", holder)
        assert named(f"{s['bsd-forms']}:\n* {s['bsd-source']}.\n* {s['bsd-binary']}.\n* {endorse}.") == ["BSD-3-Clause"]


def test_tokens_of_very_long_white_space():
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    whole = token_counts._encodings(ranks)[0]
    for blank in (" ", "\n", " \n\t", "\u3000 "):
        for text in ("a{}b", "a{}", "{}b", "{}", "a{}'s {} 12", "a\x1c{}\x1c"):
            text = text.replace("{}", blank * 12_000)
            assert token_counts.token_count(text, ranks) == len(whole.encode_ordinary(text))
    assert token_counts.token_count("a" + " " * 1_000_000 + "b", ranks) > 2


def test_token_totals_follow_signed_changes(spark, scratch):
    totals = token_counts.TokenTotals(spark, scratch + "/totals")
    schema = "change string, doc_id long, tokenizer string, source string, lang string, n_tokens long"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    read = lambda: {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in totals.totals().collect()}
    first = frame([("insert", 1, "v1", "a", "en", 10), ("insert", 2, "v1", "a", "en", 5), ("insert", 2, "v1", "a", "en", 5),
                   ("insert", 3, "v1", None, None, None), ("insert", None, "v1", "a", "en", 7)])
    assert totals.apply("first", first) and not totals.apply("first", first)
    assert read() == {("a", "en", "v1"): (2, 15), (None, None, "v1"): (1, 0)}
    assert totals.apply("second", frame([("delete", 1, "v1", None, None, None), ("revise", 2, "v1", "b", "en", 8),
                                         ("delete", 9, "v1", "a", "en", 1), ("insert", 1, "v2", "a", "en", 4)]))
    assert read() == {("b", "en", "v1"): (1, 8), (None, None, "v1"): (1, 0), ("a", "en", "v2"): (1, 4)}
    assert totals.apply("third", frame([("insert", 1, "v1", "a", "en", 3)]))
    assert read()["a", "en", "v1"] == (1, 3)
