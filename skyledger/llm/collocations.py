"""Phrases whose words occur together more often than their parts suggest, counted by weighted automata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import mixed, prefix_sums, slices, span_hashes, word_spans
from skyledger.sources.storage import ensure_checkpoint_dir

LONGEST = 5
#: Text of one shard.
SHARD_BYTES = 8 << 20
#: Word positions that one prefix range holds, about.
RANGE_POSITIONS = 1 << 21
#: Bits of each filter, of frequent words and of frequent pairs. They have this size for any corpus; fuller ones only prune less.
FILTER_BITS = 1 << 27
SEGMENT_BITS = 15
#: Bits that the first, second, ... word give to the place of a phrase among the prefix ranges.
PLACE_BITS = (24, 20, 12, 8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_OUTSIDE = _BREAKS | np.isin(np.arange(256), [9, 32])

AUTOMATON = "range int, alphabet array<bigint>, fanout array<int>, label array<int>, weight array<int>, target array<int>"


class _Words:
    """Lower-cased words of some texts: their hashes, which differ by language, and where pieces end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array):
        self.data = _LOWER[data]
        self.start, self.end, firsts = word_spans(self.data, offsets, _OUTSIDE)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        names = languages.dictionary_encode()
        seeds = span_hashes(*_joined(names.dictionary))
        # Languages are mixed once more than words, or a word spelled like its language would cancel out.
        seeds = mixed(seeds + np.uint64(1))
        self.hash = mixed(span_hashes(prefix_sums(self.data), self.start, self.end) ^ seeds[names.indices.to_numpy()][self.text])
        breaks = np.cumsum(_BREAKS[self.data])
        # The last word of a piece has nothing after it.
        piece = (breaks[self.start] if len(self.start) else self.start) + self.text
        self.goes_on = np.append(piece[1:] == piece[:-1], False)[: len(piece)]


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [x.encode() for x in texts.to_pylist()]
    ends = np.cumsum([len(x) for x in raw], dtype=np.int64)
    return prefix_sums(np.frombuffer(b"".join(raw), np.uint8)), ends - [len(x) for x in raw], ends


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"], SHARD_BYTES):
            languages = batch["lang"].slice(row, end - row)
            words = _Words(data, offsets, languages)
            hashes, first, n = np.unique(words.hash, return_index=True, return_counts=True)
            start, stop = words.start[first], words.end[first]
            length = stop - start
            letters = words.data[np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)]
            spelled = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int64)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(words.text[first])), pa.array(hashes.view(np.int64)), spelled.cast(pa.string()), pa.array(n)], ["lang", "hash", "word", "f"])


def _holds(bits: np.ndarray, position: np.ndarray) -> np.ndarray:
    return (bits[position >> np.uint64(3)] >> (position & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent_pairs(words: _Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of frequent words that another one follows, and the filter position of each such pair."""
    common = _holds(frequent, words.hash & np.uint64(FILTER_BITS - 1))
    at = np.flatnonzero(words.goes_on & common & np.append(common[1:], False)[: len(common)])
    return at, mixed(words.hash[at] + mixed(words.hash[at + 1])) & np.uint64(FILTER_BITS - 1)


def _count_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often pairs of frequent words take each filter position, by segment of the filter."""
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"], SHARD_BYTES):
            _, position = _frequent_pairs(_Words(data, offsets, batch["lang"].slice(row, end - row)), frequent)
            position, n = np.unique(position.astype(np.int64), return_counts=True)
            segment, first = np.unique(position >> SEGMENT_BITS, return_index=True)
            inside = (position & ((1 << SEGMENT_BITS) - 1)).astype(np.uint16)
            lists = [pa.ListArray.from_arrays(np.append(first, len(position)).astype(np.int32), pa.array(x)) for x in (inside.view(np.int16), n.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(segment.astype(np.int32)), *lists], ["segment", "place", "n"])


def _pair_bits(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """A bit for each filter position that pairs take ``least`` times, from all counts of some segments."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, segment in enumerate(batch["segment"].to_pylist()):
            total = counts.setdefault(segment, np.zeros(1 << SEGMENT_BITS, np.int64))
            total[batch["place"][k].values.to_numpy().view(np.uint16)] += batch["n"][k].values.to_numpy()
    bits = [np.packbits(total >= least, bitorder="little").tobytes() for total in counts.values()]
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array(bits, pa.binary())], ["segment", "bits"])


def _windows(words: _Words, filters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Up to ``LONGEST`` words from each place on, one row each, as far as every pair is frequent; then 0."""
    at, position = _frequent_pairs(words, filters[0])
    goes_on = np.zeros(len(words.hash), bool)
    goes_on[at[_holds(filters[1], position)]] = True
    windows = np.zeros((int(goes_on.sum()), LONGEST), np.uint64)
    at = np.flatnonzero(goes_on)
    row = np.arange(len(at))
    windows[:, 0] = words.hash[at]
    for k in range(1, LONGEST):
        windows[row, k] = words.hash[at + k]
        open_ = goes_on[at + k]
        row, at = row[open_], at[open_]
    return windows


def _places(windows: np.ndarray) -> np.ndarray:
    """Where windows stand among the prefix ranges; those that share first words lie together."""
    place = np.zeros(len(windows), np.uint64)
    for k, bits in enumerate(PLACE_BITS):
        place = place << np.uint64(bits) | windows[:, k] >> np.uint64(64 - bits)
    return place


def build_automaton(windows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Acyclic automaton of sorted, distinct windows: each arc has a word, a count and a state.

    States are added from the last word to the first. The count of an arc is the number of times its
    prefix leads over it. A state with one arc out is shared by all that have an equal one.

    Returns the alphabet (hashes in order), the number of arcs of each state, and the arcs' words
    (places in the alphabet), counts and states. State 0 is the end; the last one is the start.
    """
    alphabet, ids = np.unique(windows, return_inverse=True)
    ids = ids.reshape(windows.shape)
    differs = np.ones(windows.shape, bool)
    differs[1:] = np.maximum.accumulate(windows[1:] != windows[:-1], axis=1)
    fanout, arcs, states = [np.zeros(1, np.int64)], [], 1
    target = np.zeros(len(windows), np.int64)
    for k in range(windows.shape[1] - 1, -1, -1):
        arc = np.flatnonzero(differs[:, k])
        label, weight = ids[arc, k], np.add.reduceat(weights, arc)
        parent = np.flatnonzero(differs[arc, k - 1]) if k else np.zeros(1, np.int64)
        width = np.diff(np.append(parent, len(arc)))
        # Only arcs whose numbers fit one key take part, so equal keys are equal arcs.
        fits = (width == 1) & (label[parent] < 1 << 21) & (weight[parent] < 1 << 20) & (target[parent] < 1 << 22)
        key = np.where(fits, label[parent] << 42 | weight[parent] << 22 | target[parent], -1 - np.arange(len(parent)))
        _, first, same = np.unique(key, return_index=True, return_inverse=True)
        out = np.repeat(parent[first], width[first]) + _runs(width[first])
        fanout.append(width[first])
        arcs.append((label[out], weight[out], target[out]))
        target = states + same
        states += len(first)
    return alphabet, np.concatenate(fanout), *(np.concatenate(x) for x in zip(*arcs))


def _runs(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def read_automaton(alphabet: np.ndarray, fanout: np.ndarray, label: np.ndarray, weight: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows and counts that an automaton holds, in order: every way from its start to the end."""
    first = np.cumsum(fanout) - fanout
    state, windows, arc = np.array([len(fanout) - 1]), np.zeros((1, 0), np.uint64), np.zeros(0, np.int64)
    while state[0]:
        width = fanout[state]
        arc = np.repeat(first[state], width) + _runs(width)
        windows = np.column_stack([np.repeat(windows, width, axis=0), alphabet[label[arc]]])
        state = target[arc]
    return windows, weight[arc]


def _sorted_sums(windows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows in order, with the weights of equal ones added up."""
    order = np.lexsort(windows.T[::-1])
    windows, weights = windows[order], weights[order]
    first = np.flatnonzero(np.append(True, (windows[1:] != windows[:-1]).any(axis=1))[: len(windows)])
    return windows[first], np.add.reduceat(weights, first) if len(first) else weights


def _build_shards(batches: Iterator[pa.RecordBatch], filters: tuple[np.ndarray, np.ndarray], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One automaton for each shard and prefix range."""
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"], SHARD_BYTES):
            windows = _windows(_Words(data, offsets, batch["lang"].slice(row, end - row)), filters)
            part = np.searchsorted(bounds, _places(windows), side="right")
            order = np.argsort(part, kind="stable")
            windows, part = windows[order], part[order]
            cuts = np.flatnonzero(np.diff(part)) + 1
            for number, group in zip(part[np.append(0, cuts)] if len(part) else [], np.split(windows, cuts)):
                alphabet, *arrays = build_automaton(*_sorted_sums(group, np.ones(len(group), np.int64)))
                lists = [pa.array([alphabet.view(np.int64)]), *(pa.array([x.astype(np.int32)]) for x in arrays)]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *lists], ["range", "alphabet", "fanout", "label", "weight", "target"])


def _unite(table: pa.Table, bounds: np.ndarray, least: int) -> pa.Table:
    """Phrases of one prefix range with ``least`` occurrences, and those that other ranges may share."""
    names = ["alphabet", "fanout", "label", "weight", "target"]
    read = [read_automaton(*(table[name][k].values.to_numpy().view(np.uint64 if name == "alphabet" else np.int32) for name in names)) for k in range(len(table))]
    windows, weights = _sorted_sums(np.concatenate([x for x, _ in read]), np.concatenate([x for _, x in read]).astype(np.int64))
    differs = np.ones(windows.shape, bool)
    differs[1:] = np.maximum.accumulate(windows[1:] != windows[:-1], axis=1)
    phrases, counts = [], []
    for k in range(2, LONGEST + 1):
        first = np.flatnonzero(differs[:, k - 1])
        total = np.add.reduceat(weights, first)
        low = _places(np.where(np.arange(LONGEST) < k, windows[first], np.uint64(0)))
        high = low | np.uint64((1 << sum(PLACE_BITS[k:])) - 1)
        split = np.searchsorted(bounds, low, side="right") != np.searchsorted(bounds, high, side="right")
        kept = (windows[first, k - 1] > 0) & ((total >= least) | split)
        phrases += windows[first[kept], :k].view(np.int64).tolist()
        counts.append(total[kept])
    return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "f": pa.array(np.concatenate(counts))})


def _frequent_filter(words: DataFrame) -> np.ndarray:
    """A bit for the hash of each frequent word, in ``FILTER_BITS`` bits."""
    position = F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1
    parts = words.groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS >> SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for part in parts:
        bits[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return bits.ravel()


def _pair_filter(texts: DataFrame, frequent, least: int) -> np.ndarray:
    """A bit for each pair of frequent words with ``least`` occurrences, in ``FILTER_BITS`` bits."""
    counted = texts.mapInArrow(lambda batches: _count_pairs(batches, frequent.value), "segment int, place array<smallint>, n array<int>")
    # The number of tasks is fixed, so each adds up a bounded part of the filter, whatever the corpus.
    parts = counted.repartition(64, "segment").mapInArrow(lambda batches: _pair_bits(batches, least), "segment int, bits binary").collect()
    bits = np.zeros((FILTER_BITS >> SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for part in parts:
        bits[part.segment] = np.frombuffer(part.bits, np.uint8)
    return bits.ravel()


def _range_bounds(docs: DataFrame, filters, positions: int) -> np.ndarray:
    """Places that cut the windows into ranges of about ``RANGE_POSITIONS``, from a sample of the texts.

    The sample only decides how even the ranges are: some 64 positions for each range, 400,000 at least.
    """
    ranges = -(-positions // RANGE_POSITIONS)
    if ranges < 2:
        return np.zeros(0, np.uint64)
    share = min(1.0, max(400_000, 64 * ranges) / positions)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch["text"], SHARD_BYTES):
                place = _places(_windows(_Words(data, offsets, batch["lang"].slice(row, end - row)), filters.value))[::16]
                yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64))], ["place"])

    drawn = docs.where(F.xxhash64("text", F.lit(3)) < int(2**64 * share - 2**63)) if share < 1 else docs
    sample = np.sort(drawn.mapInArrow(places, "place bigint").toPandas()["place"].to_numpy().view(np.uint64))
    return np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample


def find_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of 2 to 5 words that stand out most in each language.

    Letters A to Z are lower-cased. Pieces end at ``.,;:!?`` and line ends, words at spaces and tabs. Phrases
    lie within pieces and have ``least`` occurrences, overlaps included. A phrase is cut in two where
    that gives the lowest score, ``1000 * a * n / (l * r)`` rounded down: ``a``, ``l`` and ``r`` are the
    occurrences of the phrase and its two parts, ``n`` all words of the language. Phrases inside a longer one
    that occurs as often are dropped.

    Only runs of frequent words whose pairs are frequent too can hold such a phrase. Each shard of text turns its runs into
    acyclic automata with counts, one for each range of prefixes (:func:`build_automaton`). A task
    unites the automata of a range and adds up the counts below each prefix. Ranges follow the
    text, so a frequent word or pair is spread over several; what a bound cuts is added up afterwards.
    Parts are looked up by joining phrases with the counts.

    Returns ``lang``, ``rank`` (from 1, by score, then ``a``, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
    ``top`` rows of a language at most.

    Null texts are empty, a null language is ``und``. Ids aren't read, so repeated rows count each time.
    An empty table gives an empty result; other input columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_count_words, "lang string, hash bigint, word string, f bigint").groupBy("lang", "hash", "word").agg(F.sum("f").alias("f")).checkpoint()
    common = words.where(F.col("f") >= least)
    frequent = spark.sparkContext.broadcast(_frequent_filter(common))
    filters = spark.sparkContext.broadcast((frequent.value, _pair_filter(texts, frequent, least)))
    bounds = _range_bounds(texts, filters, common.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0])

    automata = texts.mapInArrow(lambda batches: _build_shards(batches, filters.value, bounds), AUTOMATON)
    united = automata.groupBy("range").applyInArrow(lambda table: _unite(table, bounds, least), "words array<bigint>, f bigint")
    phrases = united.groupBy("words").agg(F.sum("f").alias("a")).where(F.col("a") >= least).checkpoint()

    counts = phrases.union(common.select(F.array("hash"), "f"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    parts = phrases.select("words", "a", cut.alias("k")).select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    sized = parts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    named = common.select(F.col("hash").alias("head"), "lang").join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang")
    # Products exceed 64 bits; integer division of decimals is exact.
    score = F.expr("(CAST(1000 * CAST(a AS DECIMAL(19, 0)) AS DECIMAL(23, 0)) * CAST(n AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = (
        sized.withColumn("head", F.col("words")[0])
        .join(named, "head")
        .select("words", "a", "lang", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
        .groupBy("words", "a", "lang", "n")
        .agg(F.min("cut").alias("cut"))
    )
    inside = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = phrases.where(F.size("words") > 2).select(inside.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, "words", "left").where("longer IS NULL OR longer < a")
    # Only phrases that can be among the first are spelled; those that tie with the last one are too.
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = kept.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top).drop("rank").checkpoint()

    spelled = (
        best.select("words", F.posexplode("words").alias("place", "hash"))
        .join(common.select("hash", "word"), "hash")
        .groupBy("words")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .select("words", F.array_join("spelled.word", " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.join(spelled, "words")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
