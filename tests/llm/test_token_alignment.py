"""Token alignment against tokens cut one by one and links counted pair by pair."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from skyledger.llm.token_alignment import align_tokenizers, merge_ends, rate_links

SCHEMA = "doc_id long, text string, pairs string, row int, docs string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(text: str | None, library: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, token by token."""
    if not text:
        return []
    a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    # Byte-level decoding of one id at a time; characters from 256 on stand for unprintable bytes.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}
    bytes_a = [bytes(value[c] for c in library.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
    groups, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a, ends_a) if last < e <= end], [i for i, e in zip(b, ends_b) if last < e <= end]))
        last = end
    return groups


def test_links_equal_pairwise_counts(spark, files):
    draw = random.Random(6)
    texts = ["Hello unbelievable world, it's", None, "", " ", "  a  b\t\n", "é日本語😀 <s><|endoftext|>▁x", "a" * 3000, " " * 2500 + "x", "\n" * 1200, "\x00\x1c\x85"]
    texts += ["".join(draw.choices("abcdefgh é日😀\n  ▁", k=draw.randint(1, 500))) for _ in range(30)] + texts[:1]
    docs = spark.createDataFrame([*((k, x, "x", 1, "y") for k, x in enumerate(texts)), (None, texts[0], "x", 1, "y")], SCHEMA).repartition(3)
    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    want = {k: expected(x, library, pieces) for k, x in [*enumerate(texts), (None, texts[0])]}
    links = {k: Counter((a, b) for left, right in groups for a in left for b in right) for k, groups in want.items()}
    counts = Counter(pair for own in links.values() for pair in own)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))

    rows = rate_links(align_tokenizers(docs, *files)).collect()
    assert len(rows) == len(want)
    for row in rows:
        groups, own = want[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (row.n_links, row.count_sum) == (sum(own.values()), sum(n * counts[p] for p, n in own.items()))
        assert row.n_best == sum(n for p, n in own.items() if counts[p] == best[p[0]])


def test_empty_table(spark, files):
    assert rate_links(align_tokenizers(spark.createDataFrame([], SCHEMA), *files)).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 256])
def test_pieces_of_a_merge_are_joined(piece):
    draw = np.random.default_rng(3)
    total = 500
    a, b = (np.append(np.sort(draw.choice(np.arange(1, total), 200, replace=False)), total) for _ in range(2))
    common = np.intersect1d(a, b)
    for got, ends in zip(merge_ends(a, b, piece), (a, b)):
        assert (got == np.searchsorted(common, ends)).all()
