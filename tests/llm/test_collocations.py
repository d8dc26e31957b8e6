"""Collocations against counts of every phrase, and automata against the windows they were built from."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import collocations
from skyledger.llm.collocations import build_automaton, find_collocations, read_automaton

SCHEMA = "doc_id long, text string, lang string, word string, f int"


def made_up_texts(n: int) -> list[tuple[str, str | None]]:
    """Texts invented for the test, with phrases that recur more often than chance."""
    draw = random.Random(9)
    words = ["a", "the", "É", "of", "x.y", *("".join(draw.choices("abcdeFG", k=3)) for _ in range(40))]
    phrases = [" ".join(draw.choices(words, k=draw.randint(2, 7))) for _ in range(12)]
    return [
        ("".join(draw.choice([*phrases, *words]) + draw.choice([" ", " ", " ", "  \t", ", ", ".\n", " "]) for _ in range(draw.randint(1, 60))), draw.choice(["en", "en", "de", None, "und"]))
        for _ in range(n)
    ]


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total: Counter = Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for m in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in chosen.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if len(part := p[i:j]) < len(p) and a >= f[part]}
        found = []
        for p, a in chosen.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("positions", [1 << 21, 700])
def test_phrases_equal_full_counts(spark, monkeypatch, positions):
    monkeypatch.setattr(collocations, "RANGE_POSITIONS", positions)
    rows = [*made_up_texts(400), (None, "en"), ("", "fr"), ("one", "fr"), ("b a " * 5000, "en")]
    rows += rows[:3]
    docs = spark.createDataFrame([(k, *row, "x", 1) for k, row in enumerate(rows)], SCHEMA).repartition(3)
    want = expected(rows, 20, 60)
    assert len(want) > 100
    assert sorted(tuple(r) for r in find_collocations(docs, least=20, top=60).collect()) == want


def test_words_spelled_like_languages(spark):
    # Texts made up for the test.
    rows = [("en de en de es x und " * 6, lang) for lang in ["en", "de", "es", None]] * 5
    docs = spark.createDataFrame([(k, *row, "x", 1) for k, row in enumerate(rows)], SCHEMA)
    assert sorted(tuple(r) for r in find_collocations(docs, least=20, top=60).collect()) == expected(rows, 20, 60)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automata_give_back_their_windows():
    windows = np.unique(np.random.default_rng(4).integers(0, 9, (3000, 5)).astype(np.uint64), axis=0)
    weights = np.random.default_rng(5).integers(1, 4, len(windows))
    automaton = build_automaton(windows, weights)
    again, counts = read_automaton(*automaton)
    assert (again == windows).all() and (counts == weights).all()
    # Equal endings are stored once, so there are fewer arcs than prefixes.
    assert len(automaton[2]) < 0.9 * sum(len(np.unique(windows[:, : k + 1], axis=0)) for k in range(5))
