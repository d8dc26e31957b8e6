"""Byte-pair encoding and decoding of whole text columns with a published vocabulary."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import slices

#: Text whose distinct words are merged together.
SLICE_BYTES = 16 << 20


class BytePairCodec:
    """Encodes words by applying each merge once, to all places where its pair stands.

    Reads a vocabulary file whose normaliser is NFC, white-space folding and lower case, whose
    words are the matches of a pattern, and whose last symbol of a word carries a suffix.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, suffix = parsed["model"], parsed["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.pieces = {i: piece for piece, i in vocabulary.items()}
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.pieces |= {i: piece for piece, i in self.special.items()}
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # \s of the vocabulary's own engine is the Unicode property, without the control characters Python adds.
        self.words = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}"))
        self.around_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        # Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + suffix] for c in letters], np.int32)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left, self.right, self.joined = (
            np.array(x, np.int64) for x in zip(*((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs))
        )
        self.scale = max(self.pieces) + 1
        keys = self.left * self.scale + self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.sorted_keys = keys[self.rank_order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where no merge joins it."""
        keys = left.astype(np.int64) * self.scale + right
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == keys, self.rank_order[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and where each word starts."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        raw = [w.encode("utf-8") for w in words]
        ends = np.cumsum([len(w) for w in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        # Neighbours of each symbol that still stands; -1 beyond a word.
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Note under each rank the places whose symbol forms its pair with the next one."""
            ranks = self._ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(at) else [], np.split(at, cuts)):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(part)

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(places.pop(rank)))
            a, b = self.left[rank], self.right[rank]
            at = at[(symbols[at] == a) & (after[at] >= 0)]
            at = at[symbols[after[at]] == b]
            if a == b and len(at) > 1:
                # In a run of equal symbols every other one starts a pair.
                first = np.concatenate([[True], before[at[1:]] != at[:-1]])
                number = np.arange(len(at))
                at = at[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            rest = after[gone]
            symbols[at], symbols[gone], after[at] = self.joined[rank], -1, rest
            after[gone] = -1
            before[rest[rest >= 0]] = at[rest >= 0]
            index(np.concatenate([at[rest >= 0], before[at][before[at] >= 0]]))

        kept = symbols >= 0
        return symbols[kept].astype(np.uint32), np.concatenate([[0], np.cumsum(kept)[ends - 1]])

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Special tokens written out in a text keep their own ids."""
        number: dict[str, int] = {}
        rows = []
        for text in texts:
            if self.around_special and "<|" in text:
                row = []
                for k, part in enumerate(self.around_special.split(text)):
                    row += [-1 - self.special[part]] if k % 2 else [number.setdefault(w, len(number)) for w in self.split(part)]
            else:
                row = [number.setdefault(w, len(number)) for w in self.split(text)]
            rows.append(np.array(row, np.int64))
        ids, starts = self.encode_words(list(number))
        special = np.arange(self.scale, dtype=np.uint32)
        ids, starts, counts = np.concatenate([ids, special]), np.concatenate([starts[:-1], len(ids) + np.arange(self.scale)]), np.concatenate([np.diff(starts), np.ones(self.scale, np.int64)])
        out = []
        for row in rows:
            row = np.where(row >= 0, row, len(number) - 1 - row)
            n = counts[row]
            out.append(ids[np.arange(n.sum()) + np.repeat(starts[row] - (np.cumsum(n) - n), n)])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Pieces of the ids with spaces between them, as the vocabulary file has no decoder of its own."""
        return " ".join([self.pieces[i] for i in ids.tolist()])


codec_of = lru_cache(maxsize=2)(BytePairCodec)


def _transcode(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    codec = codec_of(definition)
    for batch in batches:
        for row, end, _, _ in slices(batch["text"], SLICE_BYTES):
            ids = codec.encode([x or "" for x in batch["text"].slice(row, end - row).to_pylist()])
            # Few rows at a time, so that neither side holds the output of a whole slice.
            for k in range(0, len(ids), 500):
                part = ids[k : k + 500]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row + k, len(part)),
                        pa.array([len(x) for x in part], pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in part], pa.binary()),
                        pa.array([codec.decode(x) for x in part], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each text with the BPE vocabulary file at ``vocabulary`` and decode the ids again.

    The distinct words of a slice of texts are encoded together. An index maps each pair of
    symbols to all its places; merges are applied in ascending rank to every place of their pair
    at once, and only the pairs beside a merged one are indexed anew. There is no shuffle.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit integers, packed) and ``decoded``.

    Null, empty and blank texts have no tokens and decode to an empty text. Long texts are
    encoded whole. Repeated rows and null ids pass through; other input columns are ignored.
    """
    definition = "".join(row.value for row in docs.sparkSession.read.text(vocabulary, wholetext=True).collect())
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _transcode(batches, definition), "doc_id bigint, n_tokens bigint, ids binary, decoded string")
