"""Documents whose word shingles overlap: a Jaccard join with Bayesian pruning of candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import mixed, shingle_hashes, slices, word_hashes
from skyledger.operators.graph import component_labels
from skyledger.sources.storage import ensure_checkpoint_dir

BANDS, ROWS = 25, 5
#: MinHash values compared before each decision to drop a pair.
STEPS = (16, 32, 64, BANDS * ROWS)
#: Texts of one block; two blocks are compared in one task.
BLOCK_TEXTS = 1024

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def min_hashes(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """MinHash values of each document, one row each; all ones for a document without shingles."""
    full = np.diff(firsts) > 0
    values = np.full((len(full), BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    if full.any():
        high = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(BANDS * ROWS):
            values[full, k] = np.minimum.reduceat(high * _FACTORS[k] + _SHIFTS[k], firsts[:-1][full])
    return values


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` that leave a pair a chance.

    With every similarity equally likely beforehand, the chance that it reaches ``threshold``
    after m equal values is the binomial chance of at most m hits in ``compared + 1`` tries.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def _content(words: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """A 16-byte digest of each document's words in order."""
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(firsts[:-1], np.diff(firsts)).astype(np.uint64)
    halves = [
        np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mixed(words ^ mixed(place + np.uint64(seed))), dtype=np.uint64)])[firsts])
        for seed in (1, 1 << 40)
    ]
    return [row.tobytes() for row in np.stack(halves, axis=1)]


def _describe(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    """Content digest and LSH band keys of each text; no bands for a text without words."""
    salt = mixed(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"]):
            words, firsts = word_hashes(data, offsets)
            hashes, starts = shingle_hashes(words, firsts, words_each)
            values = min_hashes(hashes, starts).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(salt, values.shape[:2])
            for k in range(ROWS):
                keys = mixed(keys + values[:, :, k])
            full = np.diff(starts) > 0
            bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32), pa.array(keys[full].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, end - row), pa.array(_content(words, firsts), pa.binary()), bands], ["doc_id", "content", "bands"])


def _compare(group: pd.DataFrame, threshold: float, tolerance: float, words_each: int) -> pd.DataFrame:
    """Links among the texts of one block, or between two blocks, as counts and a common root for each text."""
    _, _, data, offsets = next(slices(pa.array(group["text"], pa.string()), 1 << 62))
    words, firsts = word_hashes(data, offsets)
    # A repeated id can bring a text twice, or one that isn't asked for.
    asked = np.array([x == y for x, y in zip(_content(words, firsts), group["content"])])
    asked &= ~group["content"].where(asked).duplicated().to_numpy()
    hashes, starts = shingle_hashes(words, firsts, words_each)
    sets = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    values = min_hashes(hashes, starts)
    sizes = np.array([len(x) for x in sets])
    ids, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
    across = group["low"].iloc[0] != group["high"].iloc[0]
    least = [least_matches(n, threshold, tolerance) for n in STEPS]

    links, root, marks = np.zeros(len(group), np.int64), list(range(len(group))), np.zeros(len(ids), bool)

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i in np.flatnonzero(asked):
        others = np.arange(i + 1, len(group))
        others = others[asked[i + 1 :] & ((block[i + 1 :] != block[i]) | (not across))]
        equal, done = np.zeros(len(others), np.int64), 0
        for n, enough in zip(STEPS, least):
            equal += (values[others, done:n] == values[i, done:n]).sum(axis=1)
            others, equal, done = others[equal >= enough], equal[equal >= enough], n
        if not len(others):
            continue
        own = flat[ends[i] - sizes[i] : ends[i]]
        marks[own] = True
        there = np.concatenate([flat[ends[j] - sizes[j] : ends[j]] for j in others])
        shared = np.add.reduceat(marks[there].astype(np.int64), np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        marks[own] = False
        for j in others[shared >= threshold * (sizes[i] + sizes[others] - shared)]:
            links[i] += copies[j]
            links[j] += copies[i]
            root[max(top(i), top(j))] = min(top(i), top(j))
    roots = [group["content"].iloc[top(i)] for i in range(len(group))]
    return pd.DataFrame({"content": group["content"], "root": roots, "links": links})[asked]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4, words_each: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``threshold`` of their word shingles.

    Texts with the same words are first taken together, so copies cost no comparisons. Texts
    that agree on one of 25 bands of 5 MinHash values fall into one cluster (at similarity 0.8
    a pair agrees on none with a chance of 5 in 100,000). Pairs within a cluster are compared on
    more and more MinHash values and dropped once the posterior probability of reaching the
    threshold is below ``tolerance``; the rest are checked exactly on their sets of shingles.
    A large cluster is cut into blocks, and each pair of blocks is a task of its own, so no
    task holds more than two blocks. Tasks return counts and a root for each text, never pairs.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest id of all documents that
    links connect), ``class_size`` and ``n_links`` (other documents similar to this one).

    Null, empty and blank texts have no shingles and stay alone. A text of fewer words than a
    shingle is one shingle. Rows without an id are not compared: their class is null. Rows that
    repeat an id and text count as copies. An empty table gives an empty result; further input
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    rows = named.mapInArrow(lambda batches: _describe(batches, words_each), "doc_id bigint, content binary, bands array<bigint>").checkpoint()
    texts = rows.where(F.size("bands") > 0).groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))

    node = F.xxhash64("content")
    banded = rows.select(node.alias("node"), F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("band", "least")
    clusters = component_labels(banded.join(buckets, "band").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())

    members = texts.withColumn("node", node).join(clusters, "node").drop("node")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("content", "first_id"), F.col("blocks"))
    tasks = (
        members.join(blocks, "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("component", "content", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.col("first_id").alias("doc_id"))
    )
    compared = (
        named.join(tasks, "doc_id")
        .groupBy("component", "low", "high")
        .applyInPandas(lambda group: _compare(group, threshold, tolerance, words_each), "content binary, root binary, links bigint")
        .checkpoint()
    )
    classes = component_labels(compared.where("links > 0").select(F.col("content").alias("a"), F.col("root").alias("b")))
    linked = compared.groupBy("content").agg(F.sum("links").alias("links")).join(classes.withColumnRenamed("node", "content"), "content")
    known = texts.join(linked, "content", "left").withColumn("component", F.coalesce("component", "content"))
    sizes = known.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    known = known.join(sizes, "component").select("content", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))

    alone = rows.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"), F.lit(0).cast("bigint").alias("n_links"))
    nameless = docs.where("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"), F.lit(0).cast("bigint").alias("n_links"))
    return rows.where(F.size("bands") > 0).join(known, "content").select("doc_id", "class_id", "class_size", "n_links").union(alone).union(nameless)


def keep_one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, less near duplicates of a row with a smaller id.

    Rows without an id are kept, and so are rows that repeat an id.
    """
    later = near_duplicates(docs, threshold).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
