"""Each corpus operator against a brute-force version, a round trip or held-out texts, on small odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, language_model
from skyledger.llm.bpe import encode_and_decode
from skyledger.llm.exact_dedup import exact_duplicates
from skyledger.llm.fingerprints import add_fingerprint, add_likeness
from skyledger.llm.language_model import score_texts
from skyledger.llm.licenses import find_licenses
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import keep_one_of_each_class, near_duplicates
from skyledger.llm.passage_dedup import remove_repeated_passages
from skyledger.llm.sampling import draw_distinct
from skyledger.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity
from skyledger.llm.urls import Rule, judge_urls
from skyledger.operators.graph import component_labels

SCHEMA = "doc_id long, text string, source string, kept string, size string, score string, document string"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    """Texts invented for the tests: random words, with edited copies and shared passages."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    passage = " ".join(draw.choices(words, k=30))
    texts = []
    for k in range(n):
        text = draw.choices(words, k=draw.randint(1, 150))
        if k % 4 == 1 and texts:
            text = draw.choice(texts).split(" ")
            text[draw.randrange(len(text))] = "edited"
        if k % 7 == 3:
            text.append(passage)
        texts.append(" ".join(text))
    return texts


@pytest.fixture(scope="module")
def rows():
    """Odd rows too: null, empty, blank, long and repeated texts, a repeated row and a null id."""
    texts = [*made_up_texts(60), None, "", " \n ", "é" * 30_000, "same  text", "same text", "same\ttext"]
    rows = [(k * 3, text, None if k % 9 == 0 else f"s{k % 4}") for k, text in enumerate(texts)]
    return [(*r, "x", "y", "z", "w") for r in [*rows, rows[5], (None, "no id here", "s1")]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_smallest_id(docs, rows, empty):
    got = exact_duplicates(docs).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for row in got:
        group = groups[re.sub(r"[ \t-\r]+", " ", row.document.text or "")]
        assert row.keep_id == min((x for x in group if x is not None), default=None)
        assert row.group_size == len(group)
    assert exact_duplicates(empty).count() == 0


def test_mix_reaches_targets_and_reruns_agree(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 20).cast("int")).alias("text"), F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "mid").alias("source"))
    weights = spark.createDataFrame([("big", 1), ("mid", 1), (None, 8)], "source string, weight int")
    mixed = mix_sources(many, weights)
    by = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("copies").alias("copies")).collect()}
    assert by[None].target == 3 * by[None].size == by[None].taken
    for row in by.values():
        assert abs(row.taken - row.target) <= 40 and row.copies <= 3
    again = mix_sources(many.repartition(5), weights)
    assert mixed.select("doc_id", "taken").exceptAll(again.select("doc_id", "taken")).count() == 0
    assert mix_sources(docs, jobs.rotating_weights(docs)).count() == docs.count()
    assert mix_sources(empty, weights).count() == 0


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    sets = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", text or "")
        if doc_id is not None:
            sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    links = [0] * len(sets)
    parts = {doc_id: {doc_id} for doc_id, _ in sets}
    for i, (a, x) in enumerate(sets):
        for j, (b, y) in enumerate(sets[:i]):
            if x and y and len(x & y) >= 0.8 * len(x | y):
                links[i] += 1
                links[j] += 1
                whole = parts[a] | parts[b]
                parts.update(dict.fromkeys(whole, whole))
    assert any(links)
    for (doc_id, _), n in zip(sets, links):
        assert (got[doc_id].class_id, got[doc_id].n_links) == (min(parts[doc_id]), n)
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {min(p) for p in parts.values()} | {None}
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(101, 100), (7, 7)], "a long, b long"))
    assert {(r.node, r.component) for r in component_labels(links).collect()} == {*((k, 0) for k in range(60)), (100, 100), (101, 100)}


def test_repeated_passages_equal_brute_force(spark, docs, rows, empty):
    # Made up: a passage that a third of all documents share, and long repetitive texts.
    shared = "This very passage stands in every third document of the corpus, whatever else is there."
    more = [(2000 + k, f"{k} " * 9 + (shared if k % 3 == 0 else "") + f" {k * k}" * 8) for k in range(300)] + [(3000 + k, "ab" * (900 * k + 30) + str(k)) for k in range(4)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = [*rows, *more]
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    seen = set()
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        removed = set()
        for k, passage in enumerate(own):
            if passage in seen:
                removed.update(range(k, k + 50))
        seen.update(own)
        assert (got[doc_id].n_removed, got[doc_id].n_spans) == (len(removed), sum(k - 1 not in removed for k in removed))
        assert bytes(got[doc_id].kept) == bytes(x for k, x in enumerate(data) if k not in removed)
    assert remove_repeated_passages(empty).count() == 0


def test_tokens_equal_the_tokenizers_library(docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(jobs.default_vocabulary())
    library.no_truncation()
    odd = ["aaaa aaa", "ΑΣ don't I'LL ½ 日本 😀", "a<|endoftext|>b", "\x1c\x85 x", None]
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, x) for k, x in enumerate(odd)], "doc_id long, text string"))
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in texts.collect()}
    for row in encode_and_decode(texts, jobs.default_vocabulary()).collect():
        ids = want[row.doc_id]
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(empty, jobs.default_vocabulary()).count() == 0
    blank = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.n_tokens, bytes(r.ids), r.decoded) for r in encode_and_decode(blank, jobs.default_vocabulary()).collect()} == {(k, 0, b"", "") for k in (1, 2, 3)}


def test_toxicity_separates_held_out_texts(spark, docs, empty):
    # Invented insults stand for toxic language.
    texts = made_up_texts(900, seed=3)
    rows = [(k, f"{text} zonker {('grobnik', 'flimwit')[k % 2]}" if k % 5 == 0 else text) for k, text in enumerate(texts)]
    many = spark.createDataFrame(rows, "doc_id long, text string")
    labels = many.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(many, labels, F.col("doc_id") < 600)
    held = score_toxicity(many.where("doc_id >= 600"), model).collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert score_toxicity(docs, model).count() == docs.count()
    assert remove_toxic(docs, model).columns == docs.columns
    assert score_toxicity(empty, fit_toxicity(empty, labels, F.lit(True))).count() == 0


def test_text_probabilities(docs, rows, empty):
    got = score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    tokens = [(doc_id, [*re.findall(r"[^ \t-\r]+", (text or "").lower()), None]) for doc_id, text, *_ in rows]
    seen = Counter(token for doc_id, text in tokens if doc_id is not None and doc_id % 2 == 0 for token in text)
    room = seen.total() + len(seen) + 1
    want = {doc_id: (len(text), sum(x in seen for x in text), sum(math.log10((seen[x] + 1) / room) for x in text)) for doc_id, text in tokens}
    for row in got:
        assert (row.n_tokens, row.n_known, row.train_tokens) == (*want[row.doc_id][:2], seen.total())
        assert row.base_score == pytest.approx(want[row.doc_id][2])
    assert len(got) == docs.count() and all(r.score < 0 and r.base_score < 0 and 0 < r.n_tokens for r in got)
    assert all(r.n_known == r.n_tokens for r in got if r.doc_id is not None and r.doc_id % 2 == 0)
    assert score_texts(empty, F.lit(True)).count() == 0


def test_invented_words_are_less_likely_than_known_ones(spark, docs):
    known = [w for w in made_up_texts(60)[0].split(" ")][:30]
    texts = [(5001, " ".join(known)), (5003, " ".join(f"zz{k}" for k in range(len(known))))]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: r.score for r in score_texts(both, F.col("doc_id") % 2 == 0).where("doc_id > 5000").collect()}
    assert got[5003] < got[5001] - len(known) * 0.1


def test_pairs_seen_once_count(spark):
    texts = spark.createDataFrame([(1, "p q r s"), (2, "s r q p")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(texts, F.col("doc_id") == 1).collect()}
    assert got[1] > got[2] + 0.1


def test_distributed_filter_scores_alike(docs, monkeypatch):
    def scores():
        return sorted((r.doc_id or -1, r.n_tokens, r.score) for r in score_texts(docs, F.col("doc_id") % 2 == 0).collect())

    whole = scores()
    monkeypatch.setattr(language_model, "MOST_BROADCAST", 0)
    monkeypatch.setattr(language_model, "FREQUENT", 300)
    apart = scores()
    assert [r[:2] for r in apart] == [r[:2] for r in whole]
    assert [r[2] for r in apart] == pytest.approx([r[2] for r in whole], rel=1e-12)


def test_likeness_of_unequal_lengths(spark, docs):
    words = [f"w{k}" for k in range(20_000)]
    texts = [" ".join(x) for x in (words, words[:5000], words[9000:9077], [f"x{k}" for k in range(77)], ["other"] * 9, words[7:12], ["two", "words"], [])] + [None]
    sets = [{tuple(x[i : i + 5]) for i in range(max(1, len(x) - 4))} if x else set() for x in ((text or "").split() for text in texts)]
    rows = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    pairs = spark.createDataFrame(rows, "i int, j int, a string, b string")
    pairs = add_fingerprint(add_fingerprint(pairs, "a", "a_print"), "b", "b_print")
    for row in add_likeness(pairs, "near", ("a", "a_print"), ("b", "b_print")).collect():
        a, b = sets[row.i], sets[row.j]
        assert row.near == pytest.approx(len(a & b) / min(len(a), len(b)) if a and b else float(a == b))
    # One part of the hash range for all texts: a sketch holds that of each part of its text.
    long, short = (pairs.where(f"i = {i} AND j = 0").first().a_print for i in (0, 2))
    assert set(short) <= set(long) and 0.23 < len(long) / len(sets[0]) < 0.27
    assert add_fingerprint(docs, "text", "sketch").where("sketch IS NULL").count() == 0


def test_urls_follow_the_longest_rule(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/x/")]
    urls = ["http://B.com/x/1", "http://m.a.com/x/1?q", "https://a.com/y", "http://xa.com/x/", "nothing", None, "http://a.org/x/#f"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [got[k].rule for k in range(7)] == ["com/", "a.com/x/", "com/", "com/", None, None, None]
    assert (got[0].host, got[0].path, got[4].host, got[6].path) == ("b.com", "/x/1", "", "/x/")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_urls_without_a_rule_are_told_apart(spark):
    # Invented hosts that the labelled table lacks.
    bad = ["casino-palace.test/en/4", "www.bigbets.test/fr/odds", "m.poker-bonus.test/x", "spam-links.test/de/8", "ads-clicks.test/en/1", "sexcams.test/live"]
    good = ["evening-news.test/en/4", "www.botany-institute.test/fr/people", "m.thelston.test/es/6", "blog.shipwright.test/de/8", "library-club.test/en/1", "weather-map.test/live"]
    pages = spark.createDataFrame([(n, f"https://{url}") for n, url in enumerate(bad + good)] + [(12, None), (13, "casino")], "page_id long, url string")
    judged = judge_urls(pages.withColumn("verdict", F.lit("x")), [])
    verdicts = [r.verdict for r in judged.orderBy("page_id").collect()]
    assert verdicts[:6].count("block") >= 5 and verdicts[6:] == ["allow"] * 8
    assert judge_urls(pages.limit(0), [Rule("allow", "com", "/")]).count() == 0


def test_licenses_are_found(spark, docs):
    notices = spark.createDataFrame([(5000, "some words\nReleased under the MIT License."), (5001, "This work is licensed under the GNU General Public License, version 2.")], "doc_id long, text string")
    got = {r.doc_id: r.families for r in find_licenses(docs.select("doc_id", "text").union(notices)).collect()}
    assert got.pop(5000) == ["MIT"] and got.pop(5001) == ["GPL"] and not any(got.values())


def test_wrapped_licenses_are_found(spark, docs):
    texts = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
        "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
        "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    }
    rows = [(5000 + k, f"some words\n\n{text}\n\nmore words\n") for k, text in enumerate(texts.values())]
    found = find_licenses(docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))).where("doc_id >= 5000")
    got = {r.doc_id: r for r in found.collect()}
    assert [got[k].families for k, _ in rows] == [[family] for family in texts]
    assert [(got[k].n_notices, got[k].n_paragraphs) for k, _ in rows] == [(1, text.count("\n") + 1) for _, text in rows]


def test_licenses_are_told_from_all_other_text(spark):
    # Every line counts: a form of words that one in ten of them has, invented here, is known as other text.
    odd = "this permission to deal in the software is subject to the conditions of the license"
    texts = [odd if k % 10 == 0 else f"plain words of text {k}" for k in range(4000)] + ["Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert len(got) == 4001 and got[4000].families == ["MIT"]
    assert not any(got[k].families for k in range(4000)) and max(got[k].best_score for k in range(0, 4000, 10)) < 0.6


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(20_000).selectExpr("CASE WHEN id % 3 > 0 THEN id % 9000 END AS value", "id")
    drawn = [r.value for r in draw_distinct(rows, "value", 500).collect()]
    assert 400 < len(drawn) < 600 and len(set(drawn)) == len(drawn) and None not in drawn
    assert sorted(drawn) == sorted(r.value for r in draw_distinct(rows.repartition(7), "value", 500).collect())
    assert draw_distinct(rows, "value", 10_000).count() == 6_000 and draw_distinct(rows.limit(0), "value", 5).count() == 0


def test_jobs_run_on_a_folder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert jobs.source_mix(spark, folder).count() == jobs.exact_copies(spark, folder).count() == n
    assert all(r.text_sha256 != hashlib.sha256(b"x").hexdigest() for r in jobs.exact_copies(spark, folder).collect())
