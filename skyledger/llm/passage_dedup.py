"""Passages that an earlier document already has, removed byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.text_arrays import mixed, prefix_sums, slices, span_hashes

#: Bytes hashed at each place; a passage's anchor is the least of its hashes.
GRAM = 16
#: Passages in one segment, and in all segments that are put in suffix order together.
MOST_PASSAGES, MOST_SORTED = 1024, 1 << 18


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages of ``length`` bytes with one anchor: anchor, document, first passage, number of passages.

    A passage's anchor depends on its bytes alone, so equal passages always meet under one anchor.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - GRAM + 1)
    least, span, width = span_hashes(prefix_sums(data), at, at + GRAM), 1, length - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    first = np.flatnonzero(doc[: len(least)] == doc[length - 1 :])
    least, doc = least[first], doc[first]
    new = np.ones(len(first), bool)
    # Repetitive text has one anchor all along; cutting its runs bounds what one segment holds.
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | ((first[1:] - offsets[doc[1:]]) % MOST_PASSAGES == 0)
    run = np.flatnonzero(new)
    return least[run], doc[run], first[run], np.diff(np.append(run, len(first)))


def _rows_of(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _list_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in slices(batch["text"]):
            anchor, doc, _, _ = _anchors(data, offsets, length)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), batch["doc_id"].take(pa.array(doc + row))], ["anchor", "doc_id"])


def _cut_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that a document shares with another one."""
    for batch in batches:
        shared = batch["anchors"]
        for row, end, data, offsets in slices(batch["text"]):
            anchor, doc, first, count = _anchors(data, offsets, length)
            asked = shared.slice(row, end - row)
            owner = mixed(pc.list_parent_indices(asked).to_numpy().astype(np.uint64))
            wanted = np.isin(anchor ^ mixed(doc.astype(np.uint64)), asked.flatten().to_numpy().view(np.uint64) ^ owner)
            anchor, doc, first, count = anchor[wanted], doc[wanted], first[wanted], count[wanted]
            sizes = count + length - 1
            segments = pa.Array.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(data[_rows_of(first, sizes)])]
            )
            rows = pa.array(doc + row)
            yield pa.RecordBatch.from_arrays(
                [pa.array((anchor >> np.uint64(33)).astype(np.int32)), batch["doc_id"].take(rows), pa.array((first - offsets[doc]).astype(np.int32)), segments.cast(pa.binary())],
                ["anchor", "doc_id", "start", "segment"],
            )


def _reach_of_smaller(docs: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """How much each suffix shares with the nearest one before it that has a smaller document.

    ``common`` is what each shares with its predecessor. All suffixes jump back at once, over those
    that earlier jumps have passed, and stop where less than ``length`` is left in common.
    """
    before, reach = np.arange(len(docs)) - 1, common.copy()
    while len(at := np.flatnonzero((reach >= length) & (docs[before] >= docs))):
        reach[at], before[at] = np.minimum(reach[at], reach[before[at]]), before[before[at]]
    return reach


def earlier_matches(segments: pa.Array, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segment and offset of each passage of ``length`` bytes that a smaller document also has.

    Passages are put in suffix order. The longest previous factor of a passage is the greater of
    what it shares with the previous and with the next one of a smaller document in that order,
    as far as ``length``. Also returns segment and offset of the first of all equal passages.
    """
    _, _, data, offsets = next(slices(segments, 1 << 62))
    counts = np.diff(offsets) - length + 1
    at = _rows_of(offsets[:-1], counts)
    segment = np.repeat(np.arange(len(counts)), counts)
    passages = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[at]).view(f"S{length}").ravel()
    order = np.argsort(passages, kind="stable")
    passages = passages[order]
    common = np.zeros(len(order) + 1, np.int64)
    common[1:-1] = np.where(passages[1:] == passages[:-1], length, 0)
    ordered = docs[segment[order]]
    previous = _reach_of_smaller(ordered, common[:-1], length)
    following = _reach_of_smaller(ordered[::-1], common[:0:-1], length)[::-1]
    found, first = np.sort(order[np.maximum(previous, following) >= length]), order[common[:-1] < length]
    return segment[found], at[found] - offsets[segment[found]], segment[first], at[first] - offsets[segment[first]]


def _find_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges that earlier documents have, from segments sorted by anchor and document.

    Of an anchor that goes on, one of each distinct passage is carried over, with its first document.
    """
    carried = None
    for batch in batches:
        passages = np.cumsum(pc.binary_length(batch["segment"]).to_numpy() - length + 1)
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(passages, MOST_SORTED + (passages[row - 1] if row else 0), side="right")))
            table = pa.Table.from_batches([batch.slice(row, end - row)])
            row = end
            old = carried.num_rows if carried else 0
            table = (pa.concat_tables([carried, table]) if carried else table).combine_chunks()
            docs, anchors = table["doc_id"].to_numpy(), table["anchor"].to_numpy()
            segment, offset, first, at = earlier_matches(table["segment"].combine_chunks(), docs, length)
            segment, offset = segment[segment >= old], offset[segment >= old]
            new = np.ones(len(segment), bool)
            new[1:] = (segment[1:] != segment[:-1]) | (offset[1:] != offset[:-1] + 1)
            run = np.flatnonzero(new)
            start = table["start"].to_numpy()[segment[run]] + offset[run]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[segment[run]]), pa.array(start.astype(np.int32)), pa.array((start + np.diff(np.append(run, len(segment))) + length - 1).astype(np.int32))],
                ["doc_id", "start", "stop"],
            )
            # In the order of documents, so that the next sort finds the first one first.
            goes_on = anchors[first] == anchors[-1]
            first, at = first[goes_on], at[goes_on]
            by_doc = np.argsort(first, kind="stable")
            first, at = first[by_doc], at[by_doc]
            _, _, data, offsets = next(slices(table["segment"].combine_chunks(), 1 << 62))
            kept = data[_rows_of(offsets[first] + at, np.full(len(first), length))]
            passage = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((np.arange(len(first) + 1) * length).astype(np.int32)), pa.py_buffer(kept)])
            carried = pa.table([pa.array(anchors[first]), pa.array(docs[first]), pa.array(np.zeros(len(first), np.int32)), passage], schema=table.schema)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in slices(batch["text"]):
            part = batch.slice(row, end - row)
            ranges = part["ranges"]
            doc, bounds = pc.list_parent_indices(ranges).to_numpy(), ranges.flatten().flatten()
            edges = np.zeros(len(data) + 1, np.int64)
            for bound, step in zip(bounds, (1, -1)):
                np.add.at(edges, np.minimum(offsets[doc] + bound.to_numpy(), offsets[doc + 1]), step)
            removed = np.cumsum(edges)[:-1] > 0
            opens = removed & ~np.concatenate([[False], removed[:-1]])[: len(removed)]
            firsts = offsets[:-1][np.diff(offsets) > 0]
            opens[firsts] = removed[firsts]
            total, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (removed, opens))
            kept = pa.Array.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer((offsets - total).astype(np.int64)), pa.py_buffer(data[~removed])])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(total)), pa.array(np.diff(spans)), kept.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that a document with a smaller id also has.

    Whole copies of a text are found first, by digest, and go without further comparison. In the
    other texts each string is assigned to an anchor, the least hash of the short strings in it.
    Anchors found in one document only are set aside. For the rest, the bytes around them are
    gathered by anchor, put in suffix order, and compared by longest previous factor
    (:func:`earlier_matches`). All strings are judged on the texts as given. An anchor's rows are
    read as a sorted stream, of which a task holds a bounded part and the distinct passages of one anchor.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, concatenated; a cut may split a character).

    Null texts are empty; texts shorter than ``length`` stay whole. Rows that repeat an id count as
    one document: they don't repeat each other, and what is removed from one is removed from all.
    Rows without an id stay whole and count for no other. An empty table gives an empty result;
    other input columns are ignored.
    """
    named = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    digests = named.select("doc_id", F.octet_length("text").alias("stop"), F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = digests.join(firsts, "digest").where(F.col("doc_id") > F.col("first_id")).select("doc_id", F.lit(0).alias("start"), "stop")

    # Every join with the texts is by id, so that they are shuffled once.
    originals = named.join(copies.select("doc_id"), "doc_id", "left_anti")
    anchors = originals.mapInArrow(lambda b: _list_anchors(b, length), "anchor bigint, doc_id bigint")
    same = Window.partitionBy("anchor")
    shared = (
        anchors.select("anchor", "doc_id", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most"))
        .where("least < most")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    segments = named.join(shared, "doc_id").mapInArrow(lambda b: _cut_segments(b, length), "anchor int, doc_id bigint, start int, segment binary")
    repeats = segments.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(lambda b: _find_repeats(b, length), "doc_id bigint, start int, stop int")
    ranges = repeats.union(copies.where(F.col("stop") >= length)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    nothing = F.array().cast("array<struct<start:int,stop:int>>")
    judged = named.join(ranges, "doc_id", "left").withColumn("ranges", F.coalesce("ranges", nothing))
    nameless = docs.select("doc_id", "text").where("doc_id IS NULL").withColumn("ranges", nothing)
    return judged.union(nameless).mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
