"""Near duplicates found by SetSketch registers: banded, compared by likelihood, then verified."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import mixed, shingle_hashes, slices, word_hashes
from skyledger.operators.graph import component_labels
from skyledger.sources.storage import ensure_checkpoint_dir

BANDS, ROWS = 20, 5
#: Registers hold the logarithm of their minimum to this base, scaled by this rate, up to this value.
BASE, RATE, HIGHEST = 1.001, 20.0, 65535
#: Log-likelihood that a pair may lack at the threshold; one in a million true pairs lacks more.
SLACK = 14.0
#: Rows of one block; a task compares one block or two.
BLOCK_ROWS = 1024

_draw = np.random.default_rng(23)
_FACTORS = _draw.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def registers(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """SetSketch of each set, one row each; zeros for an empty set.

    Every element draws an exponentially distributed value for each register. A register keeps
    the least one, as a step on an exponential scale, so the larger of two registers is the
    register of the union.
    """
    full = np.diff(firsts) > 0
    least = np.zeros((int(full.sum()), BANDS * ROWS), np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    if len(least):
        for k in range(BANDS * ROWS):
            least[:, k] = np.minimum.reduceat(high * _FACTORS[k] + _SHIFTS[k], firsts[:-1][full])
    value = -np.log1p(-(least + 0.5) / 2**32) / RATE
    sketch = np.zeros((len(full), BANDS * ROWS), np.uint16)
    sketch[full] = np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, HIGHEST)
    return sketch


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sketches may have a Jaccard similarity of ``percent`` or more.

    How many registers are greater, less and equal gives the likelihood of a similarity, given
    both set sizes. A pair stays if the likelihood still rises at the threshold, or has not fallen
    there by more than ``SLACK`` from the best fit of the three counts.
    """
    threshold = percent / 100
    greater, less = (a > b).sum(axis=-1).astype(float), (a < b).sum(axis=-1).astype(float)
    equal = BANDS * ROWS - greater - less
    u = size_a / (size_a + size_b)
    only_a, only_b = u - (1 - u) * threshold, (1 - u) - u * threshold
    possible = (only_a >= -1e-12) & (only_b >= -1e-12)
    step = (BASE - 1) / BASE
    only_a, only_b = np.maximum(only_a, 1e-9), np.maximum(only_b, 1e-9)
    chance_a, chance_b = (-np.log1p(-x * step) / math.log(BASE) for x in (only_a, only_b))
    slope_a, slope_b = (step / (1 - x * step) / math.log(BASE) for x in (only_a, only_b))
    same = 1 - chance_a - chance_b
    rises = equal * ((1 - u) * slope_a + u * slope_b) / same >= greater * (1 - u) * slope_a / chance_a + less * u * slope_b / chance_b
    lack = sum(n * np.log(np.maximum(n, 1) / (BANDS * ROWS) / p) for n, p in ((greater, chance_a), (less, chance_b), (equal, same)))
    return possible & (rises | (lack <= SLACK))


def _describe(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    """Set size, sketch and band keys of each text; no bands for a text without words."""
    salt = mixed(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"]):
            hashes, starts = shingle_hashes(*word_hashes(_LOWER[data], offsets), words_each)
            sketch = registers(hashes, starts)
            keys = np.broadcast_to(salt, (len(sketch), BANDS))
            for k in range(ROWS):
                keys = mixed(keys + sketch.reshape(-1, BANDS, ROWS)[:, :, k])
            full = np.diff(starts) > 0
            sizes = [len(np.unique(hashes[a:b])) for a, b in zip(starts[:-1], starts[1:])]
            bands = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32), pa.array(keys[full].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row), batch["content"].slice(row, end - row), pa.array(sizes, pa.int64()), pa.array([x.tobytes() for x in sketch], pa.binary()), bands],
                ["doc_id", "content", "size", "sketch", "bands"],
            )


class _Forest:
    """Nodes of one task and the links that join them; a link within a tree is never needed."""

    def __init__(self, group: pd.DataFrame):
        self.label = np.arange(len(group))
        self.block = group["block"].to_numpy()
        self.across = (group["low"] != group["high"]).to_numpy()
        self.links: list[tuple[int, int]] = []

    def apart(self, i: int, end: int) -> np.ndarray:
        """Later nodes up to ``end`` that ``i`` isn't joined with and that this task compares it with."""
        others = np.arange(i + 1, end)
        return others[(self.label[others] != self.label[i]) & ((self.block[others] != self.block[i]) | ~self.across[i])]

    def join(self, i: int, j: int, start: int, end: int) -> None:
        if self.label[i] != self.label[j]:
            part = self.label[start:end]
            part[part == self.label[j]] = self.label[i]
            self.links.append((i, j))

    def table(self, names: pd.Series) -> pd.DataFrame:
        a, b = zip(*self.links) if self.links else ((), ())
        return pd.DataFrame({"a": names.to_numpy()[list(a)], "b": names.to_numpy()[list(b)]})


def _stretches(group: pd.DataFrame) -> list[tuple[int, int]]:
    """First and end row of each compared set in a sorted task."""
    keys = group[["key", "low", "high"]]
    edges = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
    return list(zip(edges.tolist(), [*edges[1:].tolist(), len(group)]))


def _sketches(group: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(group["sketch"]), np.uint16).reshape(-1, BANDS * ROWS)


def _join_likely(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join the texts of a bucket whose sketches may reach the threshold."""
    group = group.sort_values(["key", "low", "high", "node"], ignore_index=True)
    sketch, size, forest = _sketches(group), group["size"].to_numpy(), _Forest(group)
    stretches = _stretches(group)
    # The first text of each bucket is compared with all others in one step.
    first = np.repeat([a for a, _ in stretches], [b - a for a, b in stretches])
    near = may_reach(sketch[first], sketch, size[first], size, percent)
    for start, end in stretches:
        for j in forest.apart(start, end):
            if near[j]:
                forest.join(start, j, start, end)
        for i in range(start + 1, end):
            others = forest.apart(i, end)
            if len(others):
                for j in others[may_reach(sketch[i], sketch[others], size[i], size[others], percent)]:
                    forest.join(i, j, start, end)
    return forest.table(group["node"])


def _join_similar(group: pd.DataFrame, percent: int, words_each: int) -> pd.DataFrame:
    """Links that join the texts of a cluster whose shingles overlap enough."""
    # A repeated row can bring a text twice.
    group = group.drop_duplicates(["key", "low", "high", "content"]).sort_values(["key", "low", "high", "content"], ignore_index=True)
    sketch, size, forest = _sketches(group), group["size"].to_numpy(), _Forest(group)
    _, _, data, offsets = next(slices(pa.array(group["text"], pa.string()), 1 << 62))
    hashes, starts = shingle_hashes(*word_hashes(_LOWER[data], offsets), words_each)
    shingles = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    del data, hashes
    for start, end in _stretches(group):
        for i in range(start, end):
            others = forest.apart(i, end)
            if len(others):
                others = others[may_reach(sketch[i], sketch[others], size[i], size[others], percent)]
                others = others[np.argsort(-(sketch[others] == sketch[i]).sum(axis=1), kind="stable")]
            for j in others:
                # Once a tree has joined, its other texts needn't be looked at.
                if forest.label[i] != forest.label[j]:
                    shared = _shared(shingles[i], shingles[j])
                    if 100 * shared >= percent * (size[i] + size[j] - shared):
                        forest.join(i, j, start, end)
    return forest.table(group["content"])


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted sets have in common."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _compare_in_blocks(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], node: str, add: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (``a``, ``b``) that ``compare`` finds among the rows of each ``key``.

    Keys with few rows share tasks. A key with many is cut into blocks, and each pair of its
    blocks is a task, so no task holds more than about two blocks.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    tasks = max(1, rows.count() // BLOCK_ROWS)
    dealt = (
        rows.join(sizes, "key")
        .withColumn("block", F.pmod(F.xxhash64(node, "key"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("key"), F.lit(tasks))).otherwise(F.xxhash64("key", "low", "high")))
        .drop("blocks", "other")
    )
    kind = dict(rows.dtypes)[node]
    return add(dealt).groupBy("task").applyInPandas(compare, f"a {kind}, b {kind}").checkpoint()


def group_near_duplicates(docs: DataFrame, percent: int = 85, words_each: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more of their word shingles.

    Letters A to Z are lower-cased. Equal texts are taken together first. Texts that agree on one of 20
    bands of 5 SetSketch registers share a bucket (at similarity 0.85 a pair shares none with a
    chance of 8 in a million). In a bucket, sketches are compared by likelihood
    (:func:`may_reach`), which joins texts into clusters; in a cluster, links are confirmed on the
    full sets. Texts already joined aren't compared again, so a large group of near copies takes
    few comparisons, and a task returns fewer links than it has texts. Large buckets and
    clusters are cut into blocks compared in tasks of their own.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct ones), ``component_id``
    (smallest id that links reach, its own included) and ``kept`` (whether that is its own).

    A text of fewer words than a shingle is one shingle. Null, empty and blank texts have none and
    stay alone. Rows without an id are compared with nothing: their component is null, and they
    are kept. Rows that repeat an id are treated alike by text. An empty table gives an empty result; other
    input columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("content"))
    rows = named.mapInArrow(lambda batches: _describe(batches, words_each), "doc_id bigint, content binary, size bigint, sketch binary, bands array<bigint>").checkpoint()
    texts = rows.where("size > 0 AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    texts = texts.withColumn("node", F.xxhash64("content")).checkpoint()

    banded = texts.select("node", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("key")
    buckets = banded.join(shared, "key").checkpoint()
    sketches = texts.select("node", "size", "sketch")
    likely = _compare_in_blocks(buckets, lambda group: _join_likely(group, percent), "node", lambda dealt: dealt.join(sketches, "node"))

    members = component_labels(likely).withColumnRenamed("component", "key")
    members = texts.drop("bands").join(members, "node").select("key", "content", "size", "sketch", F.col("first_id").alias("doc_id")).checkpoint()
    similar = _compare_in_blocks(members, lambda group: _join_similar(group, percent, words_each), "content", lambda dealt: named.join(dealt, ["doc_id", "content"]))

    parts = component_labels(similar).withColumnRenamed("node", "content")
    known = texts.select("content", "first_id").join(parts, "content")
    least = known.groupBy("component").agg(F.min("first_id").alias("least"))
    reached = texts.select("content", "first_id").join(known.join(least, "component").select("content", "least"), "content", "left").select("content", F.coalesce("least", "first_id").alias("least"))
    own = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "content", "size")
        .join(reached, "content", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
