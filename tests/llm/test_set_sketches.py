"""Components of near duplicates against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from skyledger.llm.set_sketches import BANDS, ROWS, group_near_duplicates, may_reach, registers

SCHEMA = "doc_id long, text string, content string, size int, kept string"


def made_up_texts(n: int, seed: int = 5) -> list[str]:
    """Texts invented for the test: random words, and copies with more and more of them changed."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(300)]
    texts = []
    for k in range(n):
        text = draw.choices(words, k=draw.randint(1, 200))
        if k % 3 and texts:
            text = texts[k - 1].split(" ")
            for _ in range(draw.randint(1, 3)):
                text[draw.randrange(len(text))] = draw.choice(words).upper()
        texts.append(" ".join(text))
    return texts


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Number of shingles and component of each id, from all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parts = {doc_id: {doc_id} for doc_id in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and 100 * len(x & y) >= 85 * len(x | y) and parts[a] is not parts[b]:
                whole = parts[a] | parts[b]
                parts.update(dict.fromkeys(whole, whole))
    return {doc_id: (len(sets[doc_id]), min(part)) for doc_id, part in parts.items()}


@pytest.mark.parametrize("block", [1024, 7])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("skyledger.llm.set_sketches.BLOCK_ROWS", block)
    texts = [*made_up_texts(150), None, "", " \n", "one two", "One  TWO", "É a", "é a", "w " * 40_000]
    rows = [(7 * k % 1009, text, "x", 1, "y") for k, text in enumerate(texts)]
    want = expected(rows)
    docs = spark.createDataFrame([*rows, rows[4], (None, texts[4], "x", 1, "y"), (None, None, "x", 1, "y")], SCHEMA).repartition(3)
    got = group_near_duplicates(docs).collect()
    assert len(got) == len(rows) + 3 and len({component for _, component in want.values()}) < 0.8 * len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == want[row.doc_id] and row.kept == (row.doc_id == row.component_id)


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_likelihood_keeps_pairs_at_the_threshold_and_drops_others():
    draw = np.random.default_rng(1)
    kept = {}
    for shared in (500, 919, 1000):
        # Sets of 1,000 values: similarity 1/3, 0.85 and 1.
        pairs = [draw.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64) for _ in range(200)]
        sketches = [registers(np.concatenate([x[:1000] for x in pairs]), np.arange(201) * 1000), registers(np.concatenate([x[-1000:] for x in pairs]), np.arange(201) * 1000)]
        kept[shared] = int(may_reach(*sketches, np.full(200, 1000), np.full(200, 1000), 85).sum())
        equal = (sketches[0] == sketches[1]).sum() / (200 * BANDS * ROWS)
        assert equal == pytest.approx(shared / (2000 - shared), abs=0.02)
    assert kept == {500: 0, 919: 200, 1000: 200}


def test_registers_merge_by_their_maximum():
    values = np.random.default_rng(2).integers(0, 1 << 63, 900, dtype=np.uint64)
    part, other, whole = (registers(x, np.array([0, len(x)]))[0] for x in (values[:600], values[300:], values))
    assert (np.maximum(part, other) == whole).all()
