"""Remove byte strings that occur more than once, with common-prefix interval trees.

1. In every window of ``window`` bytes the smallest hashed ``GRAM``-byte string is its anchor, so
   equal windows have equal anchors at equal places.  Anchors that occur once
   are dropped; most text ends there.
2. Around each repeated anchor, the bytes of all windows that it stands for are sent to the
   anchor's group.
3. A group sorts its strings by what follows the anchor.  A stack scan over the common prefixes
   of neighbours gives the interval tree.  Inside an interval, strings are compared by
   what precedes the anchor; where left and right together reach ``window`` bytes, the
   string is a repeat, and every occurrence is reported.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.arrays import covered, lowest, mix, text_slices
from gridpulse.llm.frames import dealt, materialise, quoted, text_groups

#: Bytes of an anchor; a power of two.
GRAM = 128
_PLACE = np.uint64((1 << 30) - 1)


def anchors(data: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Row, place, hash, first and last window start of every anchor."""
    grams, size = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)), 8
    grams = mix(grams)
    while size < gram:
        grams = (grams[:-size] * np.uint64(0x9E3779B97F4A7C15)) + grams[size:]
        grams ^= grams >> np.uint64(29)
        size *= 2
    low = lowest((mix(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
    starts = np.arange(min(len(low), bounds[-1]))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(starts)]
    starts = starts[starts + window <= bounds[row + 1]]
    row, place = row[starts], (low[starts] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.nonzero(new)[0]
    last = np.r_[first[1:], len(starts)] - 1
    return row[first], place[first], grams[place[first]].astype(np.int64), starts[first], starts[last]


def _list_anchors(window: int, gram: int):
    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, bounds in text_slices(batch.column(1)):
                if bounds[-1] >= window:
                    row, _, hashes, _, _ = anchors(data, bounds, window, gram)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first:last][row]), pa.array(hashes)], names=["id", "anchor"])
    return list_anchors


def _surroundings(window: int, gram: int):
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, repeated = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for top, last, data, bounds in text_slices(batch.column(1)):
                row, place, hashes, first, final = anchors(data, bounds, window, gram)
                listed = repeated[top:last].flatten().to_numpy(zero_copy_only=False)
                at = np.nonzero(np.isin(hashes, listed))[0]
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at]), pa.array(ids[top:last][row[at]]), pa.array(first[at] - bounds[row[at]]),
                     pa.array(place[at] - first[at]),
                     pa.array([raw[a:b + window] for a, b in zip(first[at].tolist(), final[at].tolist())], pa.binary())],
                    names=["anchor", "id", "start", "before", "bytes"])
    return surroundings


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "little") ^ int.from_bytes(b[:size], "little")
    return ((differ & -differ).bit_length() - 1) >> 3


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Nodes (depth, first, last) of the interval tree over sorted strings whose neighbours share ``common`` bytes."""
    stack = [(0, 0)]
    for i, depth in enumerate([*common, 0]):
        first = i
        while stack[-1][0] > depth:
            deep, first = stack.pop()
            yield deep, first, i
        if stack[-1][0] < depth:
            stack.append((depth, first))


def repeats_around(strings: list[tuple[bytes, bytes]], window: int) -> dict[int, list[tuple[int, int]]]:
    """For different strings (reversed bytes before an anchor, bytes from it on): what each shares with others.

    Returns pairs (bytes before the anchor, bytes from it on) that together have ``window`` bytes or more.
    """
    order = sorted(range(len(strings)), key=lambda i: strings[i][1])
    found = defaultdict(list)
    for depth, first, last in prefix_intervals([common_prefix(strings[a][1], strings[b][1]) for a, b in zip(order, order[1:])]):
        inside = [i for i in order[first:last + 1] if len(strings[i][0]) + depth >= window]
        inside.sort(key=lambda i: strings[i][0])
        for a, b in zip(inside, inside[1:]):
            left = common_prefix(strings[a][0], strings[b][0])
            if left + depth >= window:
                found[a].append((left, depth))
                found[b].append((left, depth))
    return found


def _groups(window: int):
    def groups(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        by_anchor = defaultdict(lambda: defaultdict(list))
        for anchor, doc, start, before, held in zip(rows.anchor, rows.id, rows.start, rows.before, rows.bytes):
            by_anchor[anchor][before, held].append((doc, start))
        found = []
        for strings in by_anchor.values():
            split = [(held[:before][::-1], held[before:]) for before, held in strings]
            shared = repeats_around(split, window) if len(split) > 1 else {}
            for i, ((before, held), places) in enumerate(strings.items()):
                for doc, start in places:
                    if len(places) > 1:
                        found.append((doc, start, start + len(held)))
                    else:
                        found += [(doc, start + before - left, start + before + right) for left, right in shared.get(i, ())]
        return pd.DataFrame(found, columns=["id", "first", "last"]).astype("int64")
    return groups


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, found = batch.column(1).fill_null("").cast(pa.binary()), []
        for text, spans in zip(texts, batch.column(2)):
            text, at, kept = text.as_py(), 0, []
            spans = np.array([[s["first"], s["last"]] for s in spans.as_py() or ()], np.int64).reshape(-1, 2)
            firsts, lasts = covered(spans[:, 0], spans[:, 1])
            for a, b in zip(firsts.tolist(), lasts.tolist()):
                kept.append(text[at:a])
                at = b
            kept = b"".join([*kept, text[at:]])
            found.append((len(text), len(text) - len(kept), len(firsts), firsts.tolist(), lasts.tolist(), kept,
                          hashlib.sha256(kept).hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(v, k) for v, k in zip(zip(*found), kinds)]],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "firsts", "lasts", "kept", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """Remove every byte that lies in a ``window``-byte string which also starts anywhere else.

    All occurrences go, in the same document or others, overlapping or not.  Returns one row
    per input row that has an id: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), their
    bounds ``firsts`` and ``lasts``, the bytes ``kept`` and their ``kept_sha256``.  A null text is empty.  What is
    left may not be whole UTF-8 characters.  Ids must be unique.
    """
    gram = GRAM
    while 2 * gram > window:
        gram //= 2
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text")).where("id is not null")
    listed = materialise(texts.mapInArrow(_list_anchors(window, gram), "id long, anchor long"), "repeated_bytes")
    often = listed.groupBy("anchor").count().where("count > 1").select("anchor")
    marked = listed.join(often, "anchor", "left_semi").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    around = texts.join(marked, "id").select("id", "text", "anchors").mapInArrow(
        _surroundings(window, gram), "anchor long, id long, start long, before long, bytes binary")
    parts = text_groups(texts)
    spans = dealt(around.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts))), parts) \
        .applyInPandas(_groups(window), "id long, first long, last long") \
        .distinct().groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, firsts array<long>, lasts array<long>, kept binary, kept_sha256 string") \
        .withColumnRenamed("id", id_col)
