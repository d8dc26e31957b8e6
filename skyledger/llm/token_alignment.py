"""Token groups that two tokenizers have in common, and how often their tokens stand for each other."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import slices
from skyledger.sources.storage import new_run_folder

#: Token ends that one piece of a merge takes.
PIECE_ENDS = 256
#: Bits of a token id in a packed key.
ID_BITS = 18
ID_MASK = (1 << ID_BITS) - 1
#: Text whose distinct parts are aligned together; 27 bits of a key number them.
SLICE_BYTES = 4 << 20

#: Words of a byte-level BPE vocabulary; runs are possessive, so that long ones need no stack.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space goes to one word up to its last character, which belongs to the next: a safe place to cut.
LONG_SPACE = regex.compile(r"\p{White_Space}{999,}+")

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<struct<a:int,b:int,n:bigint>>"


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token of two tokenisations of the same bytes, given where their tokens end.

    A group closes where tokens of both sides end. The ends are merged along a path that
    diagonals cut into pieces of ``piece`` ends each; a binary search on a diagonal finds where
    the path crosses it. The pieces then advance side by side, one end at a time. Each end closes
    an overlap of one token of each side, or a group. Groups are numbered within a piece first;
    adding the number closed by earlier pieces joins those that a diagonal had cut.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    a, b = (np.append(x, np.iinfo(np.int64).max) for x in (a, b))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[middle] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)

    i, j = low, diagonal - low
    shape = (piece, len(diagonal))
    of_a, of_b, closes = np.empty(shape, np.int64), np.empty(shape, np.int64), np.empty(shape, bool)
    for step in range(piece):
        next_a, next_b = a[i], b[j]
        from_a = next_a <= next_b
        of_a[step], of_b[step] = i, j
        # Of two equal ends that of A comes first, so B's closes the group.
        closes[step] = ~from_a & (i > 0) & (a[i - 1] == next_b)
        i, j = np.minimum(i + from_a, len(a) - 1), np.minimum(j + ~from_a, len(b) - 1)

    within = np.cumsum(closes, axis=0)
    earlier = np.concatenate([[0], np.cumsum(within[-1])[:-1]]) if len(diagonal) else 0
    group = (within - closes + earlier).T.ravel()[:total]
    of_a, of_b, overlap = (x.T.ravel()[:total] for x in (of_a, of_b, ~closes))
    groups = np.empty(len(a) - 1, np.int64), np.empty(len(b) - 1, np.int64)
    groups[0][of_a[overlap]] = group[overlap]
    groups[1][of_b[overlap]] = group[overlap]
    return groups


def _runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one run after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class _Tokens:
    """The bytes and the decimal form of a vocabulary's ids, as arrays."""

    def __init__(self, of_id: dict[int, bytes]):
        texts = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
        self.length = np.array([len(x) for x in texts], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        if len(texts) > 1 << ID_BITS:
            raise ValueError(f"vocabularies may have {1 << ID_BITS} ids")
        self.digits = np.frombuffer(b"".join(str(i).encode().rjust(7, b"\0") for i in range(len(texts))), np.uint8).reshape(-1, 7)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        return self.data[np.repeat(self.start[ids], length) + _runs(length)]


class Aligner:
    """Encodes texts with a byte-level BPE vocabulary (A) and a piece model (B) and aligns their tokens."""

    def __init__(self, definition: str, model: bytes):
        vocabulary = json.loads(definition)["model"]["vocab"]
        # Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        value = {chr(b if b in printable else next(others)): b for b in range(256)}
        ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if all(c in value for c in token)}
        special = {token: i for token, i in vocabulary.items() if token.startswith("<|") and token.endswith("|>")}
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        self.encoder_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a = _Tokens({i: token for token, i in ranks.items()})
        self.encoder_b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.encoder_b
        self.lone_space = [pieces.piece_to_id("▁")]
        # No token of either side goes on over a space behind a visible character, so texts are cut there
        # and repeated parts are aligned once. A model with such pieces takes texts whole.
        crosses = any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size()))
        self.cuts = re.compile(r"(?!)" if crosses else r"(?<=[^\s▁]) ")
        self.b = _Tokens(
            {
                i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
                for i in range(pieces.get_piece_size())
            }
        )

    def _encode_a(self, text: str) -> list[int]:
        if len(text) < 1000:
            return self.encoder_a.encode_ordinary(text)
        cuts = [0, *(run.end() - 1 for run in LONG_SPACE.finditer(text) if run.end() < len(text)), len(text)]
        return [i for start, end in zip(cuts, cuts[1:]) for i in self.encoder_a.encode_ordinary(text[start:end])]

    def encode(self, parts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids and tokens per part of A and B, and where both sides give back a space and the part."""
        raw = [(" " + part).encode() for part in parts]
        size = np.array([len(x) for x in raw], np.int64)
        # The model gives no token for an empty text, so the lone space behind a text gets its own.
        rows = [self._encode_a(" " + part) for part in parts], [ids or self.lone_space for ids in self.encoder_b.encode(parts, num_threads=1)]
        counts = [np.array([len(x) for x in side], np.int64) for side in rows]
        ids = [np.fromiter((i for row in side for i in row), np.int64, int(n.sum())) for side, n in zip(rows, counts)]
        whole = np.ones(len(parts), bool)
        for side, tokens, n in zip(ids, (self.a, self.b), counts):
            whole &= np.bincount(np.repeat(np.arange(len(n)), n), tokens.length[side], len(n)) == size
        data, part = np.frombuffer(b"".join(x for x, ok in zip(raw, whole) if ok), np.uint8), np.repeat(np.arange(len(parts)), size * whole)
        same = whole.copy()
        for side, tokens, n in zip(ids, (self.a, self.b), counts):
            same[part[tokens.joined(side[np.repeat(whole, n)]) != data]] = False
        return [side[np.repeat(same, n)] for side, n in zip(ids, counts)], [n * same for n in counts], same

    def align(self, texts: list[str], texts_each: int = 250) -> Iterator[list[pa.Array]]:
        """The columns of :func:`align_tokenizers` but the first, for a few texts at a time."""
        number: dict[str, int] = {}
        rows = [np.array([number.setdefault(part, len(number)) for part in self.cuts.split(text)] if text else [], np.int32) for text in texts]
        aligned = self._align_parts(list(number))
        del number
        for start in range(0, len(rows), texts_each):
            yield self._compose(rows[start : start + texts_each], *aligned)

    def _compose(self, rows: list[np.ndarray], of_parts: list[np.ndarray], described: list[str], pairs: tuple[np.ndarray, np.ndarray], same: np.ndarray) -> list[pa.Array]:
        """The columns of some texts, each given as the numbers of its parts."""
        rows = [row if same[row].all() else row[:0] for row in rows]
        length = np.array([len(row) for row in rows], np.int64)
        part, text = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), length)
        sums = [np.bincount(text, column[part], len(rows)).astype(np.int64) for column in of_parts]
        groups = pa.array([";".join([described[i] for i in row.tolist()]) for row in rows], pa.string())

        keys, times = pairs
        own, repeats = np.unique(text << 32 | part, return_counts=True)
        text, part = own >> 32, own & 0xFFFFFFFF
        start, end = (np.searchsorted(keys, x << 2 * ID_BITS) for x in (part, part + 1))
        width = end - start
        at = np.repeat(start, width) + _runs(width)
        keys, times = _add_up(np.repeat(text, width) << 2 * ID_BITS | keys[at] & ((1 << 2 * ID_BITS) - 1), times[at] * np.repeat(repeats, width))
        sides = pa.array((keys >> ID_BITS & ID_MASK).astype(np.int32)), pa.array((keys & ID_MASK).astype(np.int32)), pa.array(times)
        starts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(rows) + 1))
        return [*map(pa.array, sums), groups, pa.ListArray.from_arrays(starts.astype(np.int32), pa.StructArray.from_arrays(sides, ["a", "b", "n"]))]

    def _align_parts(self, parts: list[str]) -> tuple[list[np.ndarray], list[str], tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Of each part the numbers of tokens, groups and links, its groups in words, and its pairs; and which parts are whole."""
        (a, b), (n_a, n_b), same = self.encode(parts)
        group_a, group_b = merge_ends(np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b]))
        groups = int(group_a[-1]) + 1 if len(a) else 0
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        before_a, before_b = (np.concatenate([[0], np.cumsum(x)]) for x in (in_a, in_b))
        part = np.searchsorted(np.cumsum(n_a), before_a[:-1], side="right")
        n_groups, n_links = np.bincount(part, minlength=len(parts)), np.bincount(part, in_a * in_b, len(parts))

        # A's tokens of a group, then B's, each with the sign that follows it.
        place = np.concatenate([np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + before_a[group_b + 1]])
        signs = np.full(len(place), ord(","), np.uint8)
        signs[before_a[1:] - 1] = ord("|")
        signs[len(a) + before_b[1:] - 1] = ord(";")
        signs[len(a) + np.cumsum(n_b)[n_b > 0] - 1] = 0
        letters = np.empty((len(place), 8), np.uint8)
        letters[place, :7] = np.concatenate([self.a.digits[a], self.b.digits[b]])
        letters[place, 7] = signs
        ends = np.concatenate([[0], np.cumsum((letters > 0).sum(axis=1))])[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        letters = letters[letters > 0].tobytes().decode()
        described = [letters[start:end] for start, end in zip(ends, ends[1:])]

        # Each distinct id of one side with each of the other, so a long group takes no more than its ids.
        (key_a, times_a), (key_b, times_b) = (np.unique(group << ID_BITS | ids, return_counts=True) for group, ids in ((group_a, a), (group_b, b)))
        group = key_a >> ID_BITS
        starts = np.searchsorted(key_b >> ID_BITS, np.arange(groups + 1))
        partners = np.diff(starts)[group]
        left, right = np.repeat(np.arange(len(key_a)), partners), np.repeat(starts[group], partners) + _runs(partners)
        pairs = _add_up(part[group[left]] << 2 * ID_BITS | (key_a[left] & ID_MASK) << ID_BITS | key_b[right] & ID_MASK, times_a[left] * times_b[right])
        return [n_a, n_b, n_groups, n_links], described, pairs, same


def _add_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the times of equal ones added up."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


_aligner = lru_cache(maxsize=1)(Aligner)


def _align(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(definition, model)
    for batch in batches:
        for row, end, _, _ in slices(batch["text"], SLICE_BYTES):
            for columns in aligner.align([x or "" for x in batch["text"].slice(row, end - row).to_pylist()]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(columns[0])), *columns], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])
                row += len(columns[0])


def align_tokenizers(docs: DataFrame, bytes_vocabulary: str, piece_model: str) -> DataFrame:
    """Encode each text with two tokenizers and cut it where tokens of both end.

    ``bytes_vocabulary`` is the path of a byte-level BPE vocabulary (side A), ``piece_model`` that of
    a sentence-piece model with byte fallback (side B). Both encode a space and the text, and special
    tokens written out in a text are plain text.

    Returns one row per input row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links`` (pairs of an A and a B token in one group), ``groups`` (ids such as
    ``17,4|9;5|8,2``: A's and B's of each group) and ``pairs`` (each linked pair of ids and how
    often it is linked).

    Null and empty texts have no tokens, nor have texts that a side can't give back byte for byte:
    their counts are 0, ``groups`` is empty. Long texts are encoded whole. Repeated rows and null ids
    pass through; an empty table gives an empty result; other input columns are ignored.
    """
    spark = docs.sparkSession
    definition = "".join(row.value for row in spark.read.text(bytes_vocabulary, wholetext=True).collect())
    model = b"".join(bytes(row.content) for row in spark.read.format("binaryFile").load(piece_model).select("content").collect())
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _align(batches, definition, model), ALIGNED)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how usual each document's links are, by the number of documents that have each pair of ids.

    ``aligned`` has the column ``pairs`` of :func:`align_tokenizers`, which is replaced by
    ``n_best``, the links to the B token that most documents link with the A token (ties
    included), and ``count_sum``, the document counts of all links added up. Both are 0 without links.

    The rows are written once to the shared folder. Links meet the counts of their pairs in a shuffle,
    since the distinct pairs grow with the corpus.
    """
    spark = aligned.sparkSession
    root = new_run_folder(spark, "token_alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/aligned")
    rows = spark.read.parquet(f"{root}/aligned")
    links = rows.select("row", F.explode("pairs").alias("pair")).select("row", "pair.*")
    # An A token has at most as many partners as B has ids, so no window grows with the corpus.
    same_a = Window.partitionBy("a")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    counts = counts.select("a", "b", "docs", (F.col("docs") == F.max("docs").over(same_a)).alias("best"))
    rated = (
        links.join(counts.hint("shuffle_hash"), ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    )
    return rows.drop("pairs").join(rated, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
