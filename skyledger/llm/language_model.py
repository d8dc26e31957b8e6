"""Text probabilities from n-gram counts in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import mixed, prefix_sums, slices, span_hashes, word_spans
from skyledger.sources.storage import ensure_checkpoint_dir, new_run_folder

#: Text whose n-grams are combined before they leave a task, and text scored at a time.
COUNT_BYTES, SCORE_BYTES = 3 << 20, 1 << 20
#: The filter is cut into segments of this size; their number follows the stored levels.
SEGMENT_BITS = 1 << 20
#: Bytes of a filter that every worker may hold. A larger one stays distributed.
MOST_BROADCAST = 128 << 20
PROBES = 3
#: Bits per stored level; with three probes about one absent n-gram in 30 seems present.
BITS_PER_LEVEL = 8
#: A level stands for counts up to this many times the last one's.
STEP = 1.5
#: Words this frequent (one of FREQUENT tokens) have exact counts on every worker; there are at most FREQUENT.
FREQUENT = 1 << 22
#: Weight of word pairs against single words.
PAIR_WEIGHT = 0.2

_END = np.uint64(0x1234567 << 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's words and a final end token: keys of tokens, keys of pairs, documents.

    The lowest bit of a key is 1 for a pair. A document's first word is paired with the end token.
    """
    data = _LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(prefix_sums(data), starts, ends) & ~np.uint64(1)
    tokens = np.insert(words, firsts[1:], _END)
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts) + 1)
    before = np.concatenate([[_END], tokens[:-1]])
    return tokens, mixed(tokens + np.uint64(3) * mixed(before)) | np.uint64(1), doc


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in slices(batch["text"], COUNT_BYTES):
            tokens, pairs, _ = _tokens(data, offsets)
            grams, n = np.unique(np.concatenate([tokens, pairs]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])


def _places(grams: np.ndarray, level: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bits that stand for a count of at least ``level``, within the n-gram's own segment."""
    first = mixed(grams ^ mixed(np.atleast_1d(np.asarray(level, np.uint64)) + np.uint64(99)))
    for k in range(PROBES):
        yield ((first >> np.uint64(20 * k)) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)


def _segment(segments: int) -> Column:
    """Segment of the column ``gram``, by the highest 31 bits of the hash."""
    return F.shiftrightunsigned(F.shiftrightunsigned("gram", 33) * F.lit(segments).cast("bigint"), 31).cast("int")


def _levels(bits: np.ndarray, starts: np.ndarray, grams: np.ndarray, highest: int) -> np.ndarray:
    """Probe for one level after another until one is missing; ``starts`` has the first bit of each n-gram's segment."""
    found, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for level in range(1, highest + 1):
        there = np.ones(len(left), bool)
        for place in _places(grams[left], level):
            place += starts[left]
            there &= (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
        left = left[there]
        if not len(left):
            break
        found[left] = level
    return found


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter segments, from n-grams sorted by segment; only the last one of a batch can go on in the next."""
    segments: dict[int, np.ndarray] = {}

    def packed(numbers: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([np.packbits(segments.pop(x)).tobytes() for x in numbers], pa.binary())], ["segment", "bits"])

    for batch in batches:
        number, grams, levels = batch["segment"].to_numpy(), batch["gram"].to_numpy().view(np.uint64), batch["level"].to_numpy()
        edges = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:]):
            bits = segments.setdefault(int(number[start]), np.zeros(SEGMENT_BITS, bool))
            n = levels[start:end]
            level = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1
            for place in _places(np.repeat(grams[start:end], n), level):
                bits[place] = True
        yield packed(list(segments)[:-1])
    yield packed(list(segments))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key is among the sorted ``keys``, and its value or 0."""
    at = np.searchsorted(keys, wanted)
    there = at < len(keys)
    there[there] = keys[at[there]] == wanted[there]
    found = np.zeros(len(wanted), np.int64)
    found[there] = values[at[there]]
    return there, found


@dataclass(frozen=True)
class LanguageModel:
    """Counts of frequent words, and a filter from which the levels of all n-grams are read."""

    #: The whole filter, or nothing if it stays distributed.
    bits: np.ndarray
    segments: int
    #: Mean count of the n-grams of each level; by level, for words and for pairs.
    mean_counts: tuple[np.ndarray, np.ndarray]
    #: Tokens kept for words never seen: as many as words occur once.
    unseen_tokens: int
    #: Estimated number of words never seen, which share those tokens.
    unseen_types: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    #: With a distributed filter, the frequent words and pairs and their levels.
    hot: np.ndarray
    hot_levels: np.ndarray
    n_tokens: int
    n_types: int

    @property
    def highest(self) -> int:
        return max(map(len, self.mean_counts)) - 1

    def levels(self, grams: np.ndarray) -> np.ndarray:
        segment = ((grams >> np.uint64(33)) * np.uint64(self.segments)) >> np.uint64(31)
        return _levels(self.bits, segment.astype(np.int64) * SEGMENT_BITS, grams, self.highest)

    def counts(self, levels: np.ndarray, order: int) -> np.ndarray:
        # A false hit can lead to a level that no n-gram has.
        return self.mean_counts[order][np.minimum(levels, len(self.mean_counts[order]) - 1)]


def _sorted_columns(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("gram", value).toArrow()
    keys = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table[value].to_numpy()[order]


def fit_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """Count all words and word pairs of ``docs`` and store the counts' logarithms in a Bloom filter.

    Every n-gram is stored: the filter has ``BITS_PER_LEVEL`` bits for each level, however many
    there are. Up to ``MOST_BROADCAST`` bytes it is part of the model. Returns the model, the exact
    counts of all words (``gram``, ``n``) and the filter's segments (``segment``, ``bits``).
    """
    spark = docs.sparkSession
    level = (F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(STEP)) + 1e-9) + 1).cast("int")
    # Parquet takes a third of the room of a checkpoint.
    folder = new_run_folder(spark, "language_model")
    docs.select("text").mapInArrow(_count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.schema("gram bigint, n bigint").parquet(folder).withColumn("level", level)
    pair = F.col("gram").bitwiseAND(F.lit(1)) == 1

    sizes = {(row.pair, row.level): (row.types, row.tokens) for row in counts.groupBy(pair.cast("int").alias("pair"), "level").agg(F.count("*").alias("types"), F.sum("n").alias("tokens")).collect()}
    segments = -(-sum(k * types for (_, k), (types, _) in sizes.items()) * BITS_PER_LEVEL // SEGMENT_BITS) or 1
    filled = counts.select(_segment(segments).alias("segment"), "gram", "level").repartition("segment").sortWithinPartitions("segment").mapInArrow(_fill, "segment int, bits binary")

    means = []
    for order in (0, 1):
        mean = np.zeros(max((k for o, k in sizes if o == order), default=0) + 1)
        for (o, k), (types, tokens) in sizes.items():
            if o == order:
                mean[k] = tokens / types
        means.append(np.maximum.accumulate(mean))
    words = {k: v for (order, k), v in sizes.items() if order == 0}
    n_tokens = sum(tokens for _, tokens in words.values())
    often = counts.where(F.col("n") >= max(n_tokens / FREQUENT, 1))

    # Levels 1 and 2 are words seen once and twice, from which the number of unseen words is estimated.
    once, twice = (words.get(k, (0, 0))[0] for k in (1, 2))
    unseen = max(once, 1), max(once * (once - 1) / (2 * (twice + 1)), once, 1.0)

    bits, hot = np.zeros(0, np.uint8), (np.zeros(0, np.uint64), np.zeros(0, np.int32))
    if segments * SEGMENT_BITS // 8 <= MOST_BROADCAST:
        bits = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
        for row in filled.collect():
            bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    else:
        # The segments are read twice. Frequent n-grams are looked up like others, or their scores would differ.
        filled.write.parquet(f"{folder}_filter")
        filled = spark.read.schema("segment int, bits binary").parquet(f"{folder}_filter")
        asked = often.select(F.lit(0).cast("bigint").alias("row"), "gram", _segment(segments).alias("segment"))
        hot = _sorted_columns(_ask(filled, asked, max(map(len, means)) - 1), "level")
    model = LanguageModel(bits.ravel(), segments, (means[0], means[1]), *unseen, *_sorted_columns(often.where(~pair), "n"), *hot, n_tokens, sum(types for types, _ in words.values()))
    return model, counts.where(~pair).select("gram", "n"), filled


def _probe(batches: Iterator[pa.RecordBatch], highest: int) -> Iterator[pa.RecordBatch]:
    """Levels of the n-grams asked for, from rows sorted by segment, in each of which the filter's bits come first."""
    current, bits = -1, np.zeros(SEGMENT_BITS // 8, np.uint8)
    for batch in batches:
        number, grams = batch["segment"].to_numpy(), pc.fill_null(batch["gram"], 0).to_numpy().view(np.uint64)
        levels = np.zeros(len(grams), np.int32)
        edges = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:]):
            if number[start] != current:
                current, bits = number[start], np.zeros(SEGMENT_BITS // 8, np.uint8)
            if batch["bits"][start].is_valid:
                bits = np.frombuffer(batch["bits"][start].as_py(), np.uint8)
                start += 1
            levels[start:end] = _levels(bits, np.zeros(end - start, np.int64), grams[start:end], highest)
        found = np.flatnonzero(levels)
        yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(found)), pa.array(grams[found].view(np.int64)), pa.array(levels[found])], ["row", "gram", "level"])


def _ask(filled: DataFrame, asked: DataFrame, highest: int) -> DataFrame:
    """Levels of the n-grams ``asked`` for (``row``, ``gram``, ``segment``), each read off its segment of the filter."""
    met = filled.unionByName(asked, allowMissingColumns=True).repartition("segment").sortWithinPartitions("segment", F.col("bits").isNull())
    return met.mapInArrow(lambda batches: _probe(batches, highest), "row bigint, gram bigint, level int")


def _look_up(docs: DataFrame, shared: Broadcast[LanguageModel], filled: DataFrame) -> DataFrame:
    """Add ``known``, the n-grams of each text and their levels, from a distributed filter.

    Each document asks once for an n-gram, and frequent ones are known on the spot, so no segment is hot.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for row, _, data, offsets in slices(batch["text"], SCORE_BYTES):
                tokens, pairs, doc = _tokens(data, offsets)
                grams, doc = np.concatenate([tokens, pairs]), np.concatenate([doc, doc])
                _, once = np.unique(grams ^ mixed(doc.astype(np.uint64)), return_index=True)
                once = once[~_find(m.hot, m.hot_levels, grams[once])[0]]
                yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(doc[once] + row)), pa.array(grams[once].view(np.int64))], ["row", "gram"])

    # Row numbers of a checkpoint stay the same however often it is read.
    docs = docs.checkpoint().withColumn("row", F.monotonically_increasing_id())
    asked = docs.select("row", "text").mapInArrow(ask, "row bigint, gram bigint").withColumn("segment", _segment(shared.value.segments))
    levels = _ask(filled, asked, shared.value.highest)
    return docs.join(levels.groupBy("row").agg(F.collect_list(F.struct("gram", "level")).alias("known")), "row", "left").drop("row")


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of each text by a model of the rows where ``learn_from`` holds.

    Tokens are the lower-cased (A-Z) words between white space and an end token. The model mixes
    the share of a word after the one before it with its share of all tokens, both from counts
    read off the filter. Unknown words have the chance of words seen once, shared among as many
    words as are estimated to be missing, so none is likelier than a known one. ``base_score`` takes
    exact counts with one added instead. Frequent words are counted on the spot, and only the
    others are joined with the table of counts, so no key of that join is hot.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``. Null and empty texts hold the end token only. Repeated rows and
    null ids pass through. Without rows to learn from, every word is unknown. An empty table
    gives an empty result; other input columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    model, counts, filled = fit_language_model(docs.where(learn_from))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", "text")
    if not len(model.bits):
        texts = _look_up(texts, shared, filled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"], SCORE_BYTES):
                tokens, pairs, doc = _tokens(data, offsets)
                types, at = np.unique(tokens, return_inverse=True)
                two, pair_at = np.unique(pairs, return_inverse=True)
                n = end - row
                grams = np.concatenate([types, two])
                if len(m.bits):
                    levels = m.levels(grams)
                else:
                    known = batch["known"].slice(row, n).flatten()
                    keys, first = np.unique(known.field("gram").to_numpy().view(np.uint64), return_index=True)
                    levels = _find(keys, known.field("level").to_numpy()[first], grams)[1] + _find(m.hot, m.hot_levels, grams)[1]
                single, double = m.counts(levels[: len(types)], 0), m.counts(levels[len(types) :], 1)
                before = np.concatenate([[_END], tokens[:-1]])
                context = single[np.searchsorted(types, before)]
                alone = np.where(single > 0, single, m.unseen_tokens / m.unseen_types)[at] / (m.n_tokens + m.unseen_tokens)
                after = np.minimum(double[pair_at] / np.maximum(context, 1), 1)
                # An unknown word tells nothing of the next one.
                weight = np.where(context > 0, PAIR_WEIGHT, 0)
                chance = np.log10(weight * after + (1 - weight) * alone)

                there, exact = _find(m.frequent, m.frequent_counts, types)
                exact, rare = exact[at], ~there[at]
                base = np.where(rare, 0, np.log10((exact + 1) / (m.n_tokens + m.n_types + 1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, n),
                        pa.array(np.bincount(doc, minlength=n)),
                        pa.array(np.bincount(doc, ~rare, n).astype(np.int64)),
                        pa.array(np.bincount(doc, base, n)),
                        pa.array(np.bincount(doc, chance, n)),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(doc, rare, n))]).astype(np.int32), pa.array(tokens[rare].view(np.int64))),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base", "score", "rare"],
                )

    scored = texts.mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>")
    # Row numbers of a checkpoint stay the same however often it is read.
    scored = scored.checkpoint().withColumn("row", F.monotonically_increasing_id())
    count = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("gram"))
        .join(counts, "gram", "left")
        .groupBy("row")
        .agg(F.sum(F.log10((count + 1) / F.lit(float(model.n_tokens + model.n_types + 1)))).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
