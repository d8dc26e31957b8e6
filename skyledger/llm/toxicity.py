"""Toxicity scores from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import prefix_sums, slices, span_hashes, word_spans

BUCKETS = 1 << 20
#: Inner substrings of words, in bytes, that count as features beside whole words.
GRAM = 5
#: Features below this G-test value are taken for chance and left out.
LEAST_SURPRISE = 25.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters, digits and the bytes of characters beyond ASCII make words.
_NO_WORD = np.ones(256, bool)
_NO_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that tell; ``weights`` is zero at every other bucket."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, bucket) pairs of words and their inner substrings, in order; only ``wanted`` buckets if given."""
    data = _LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, _NO_WORD)
    sums = prefix_sums(data)
    grams = np.maximum(ends - starts - GRAM + 1, 0)
    word = np.repeat(np.arange(len(starts)), grams)
    at = np.arange(len(word)) - np.repeat(np.cumsum(grams) - grams, grams) + starts[word]
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    buckets = np.concatenate([span_hashes(sums, starts, ends), ~span_hashes(sums, at, at + GRAM)]) >> np.uint64(44)
    docs = np.concatenate([doc, doc[word]])
    if wanted is not None:
        there = wanted[buckets]
        docs, buckets = docs[there], buckets[there]
    pairs = np.unique(docs * BUCKETS + buckets.astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


def _rows(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    for row, _, data, offsets in slices(texts):
        docs, buckets = _features(data, offsets, wanted)
        yield docs + row, buckets


def train(positive: pa.Array, unlabelled: pa.Array, prior: float, features: int = 1024, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit a logistic classifier by the non-negative positive-unlabelled risk.

    ``prior`` is the share of toxic texts in the corpus. The risk of calling a clean text toxic
    is estimated as that on unlabelled texts less ``prior`` times that on toxic ones. It can't
    be negative; where its estimate is, the model has begun to overfit, and the step goes back.
    """
    if not len(positive) or not len(unlabelled):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    shares = []
    for texts in (positive, unlabelled):
        seen = np.zeros(BUCKETS)
        for _, buckets in _rows(texts):
            seen += np.bincount(buckets, minlength=BUCKETS)
        shares.append((seen + 0.5) / (len(texts) + 1))
    toxic, mixed = shares
    clean = np.clip((mixed - prior * toxic) / (1 - prior), 0.5 / (len(unlabelled) + 1), 1 - 1e-6)
    # How surprising a feature's count in toxic texts would be at its share of clean ones (a G-test).
    surprise = 2 * len(positive) * (toxic * np.log(toxic / clean) + (1 - toxic) * np.log((1 - toxic) / (1 - clean)))
    telling = np.abs(toxic - clean) / np.sqrt(toxic * (1 - toxic) / len(positive) + mixed * (1 - mixed) / len(unlabelled))
    chosen = np.sort(np.argsort(np.where(surprise >= LEAST_SURPRISE, -telling, 0), kind="stable")[: min(features, int((surprise >= LEAST_SURPRISE).sum()))])
    wanted = np.zeros(BUCKETS, bool)
    wanted[chosen] = True

    tables = []
    for texts in (positive, unlabelled):
        table = np.zeros((len(texts), len(chosen)), np.float32)
        for docs, buckets in _rows(texts, wanted):
            table[docs, np.searchsorted(chosen, buckets)] = 1
        tables.append(table)
    p, u = tables

    w, b = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    speed, scale = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        on_p, on_u = 1 / (1 + np.exp(-(p @ w + b))), 1 / (1 + np.exp(-(u @ w + b)))
        # Logistic loss of calling a text clean is -log(1 - score); its slope is the score.
        risk = np.mean(-np.log(1 - on_u + 1e-12)) - prior * np.mean(-np.log(1 - on_p + 1e-12))
        clean_slope = np.append(on_u @ u, on_u.sum()) / len(u) - prior * np.append(on_p @ p, on_p.sum()) / len(p)
        if risk >= 0:
            slope = prior * np.append((on_p - 1) @ p, (on_p - 1).sum()) / len(p) + clean_slope
        else:
            slope = -clean_slope
        slope[:-1] += decay * w
        speed, scale = 0.9 * speed + 0.1 * slope, 0.999 * scale + 0.001 * slope**2
        move = rate * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = w
    return ToxicityModel(weights, float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, most_positive: int = 2000, most_unlabelled: int = 5000) -> ToxicityModel:
    """Train on toxic and unlabelled texts of the rows where ``learn_from`` (on ``doc_id``) holds.

    Takes at most ``most_positive`` texts with label ``toxic`` 1 and ``most_unlabelled`` of all
    texts, whatever their label, chosen by a hash of the id. The share of toxic texts is that
    among the labelled rows. Null labels, ids and texts are not learned from.
    """
    order = F.xxhash64("doc_id")
    usable = labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    prior = min(max(usable.agg(F.avg("toxic")).first()[0] or 0.0, 0.001), 0.5)
    texts = docs.where(learn_from & F.col("text").isNotNull()).select("doc_id", "text")
    # Ids are chosen first, so that texts aren't sorted.
    toxic = usable.where("toxic = 1").join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(order, "doc_id").limit(most_positive).select("doc_id")
    any_kind = texts.select("doc_id").orderBy(order, "doc_id").limit(most_unlabelled)
    positive, unlabelled = (
        texts.join(F.broadcast(ids), "doc_id", "left_semi").select("text").toArrow()["text"].combine_chunks() for ids in (toxic, any_kind)
    )
    return train(positive, unlabelled, prior)


def _scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    wanted = model.weights != 0
    scores = [np.zeros(0)]
    for _, _, data, offsets in slices(texts):
        found, buckets = _features(data, offsets, wanted)
        total = np.bincount(found, model.weights[buckets], len(offsets) - 1) + model.bias
        scores.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
    return np.concatenate(scores)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Score each whole text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    A feature counts once per text. There is no shuffle. Null and empty texts get the score of a
    text without telling features. Repeated rows and null ids pass through; other input columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], shared.value))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)
