"""Remove passages that earlier text already has, by hashes of word windows dealt into groups by prefix.

Every word starts a suffix.  Suffixes are dealt by a prefix of variable length: it
runs up to the smallest hashed word n-gram among the suffix's first ``window`` words, so
suffixes that agree on those words always meet, and neighbouring suffixes mostly travel
together.  No tree is built: suffixes whose first ``window`` words have the same 64-bit hash make
a node.  One suffix of a node comes first, the others repeat it.  Overlapping
repeats join into maximal ones when they return to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.arrays import covered, grouped, lowest, mix, runs, text_slices, word_codes, words
from gridpulse.llm.frames import dealt, quoted, text_groups

#: Words of the n-gram that ends a prefix.
ANCHOR = 8
#: A packed row: documents, first suffix and number of suffixes of each run, and a hash of each suffix's first words.
DEALT = "part int, docs binary, starts binary, lengths binary, nodes binary"


def _rows(part, docs, starts, lengths, nodes=None) -> Iterator[dict]:
    """Deal runs of suffixes, given in order, to their parts."""
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(lengths)
    for first, count in zip(*grouped(part[order])):
        at = order[first:first + count]
        if nodes is None:
            held = b""
        else:
            size = lengths[at]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            held = nodes[np.repeat(ends[at] - size, size) + step].tobytes()
        yield {"part": int(part[at[0]]), "docs": docs[at].astype(np.int64).tobytes(),
               "starts": starts[at].astype(np.int32).tobytes(), "lengths": lengths[at].astype(np.int32).tobytes(), "nodes": held}


def _owner(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _repeats(docs: np.ndarray, places: np.ndarray, parts: int, sign: int = 1) -> list[dict]:
    """Runs of neighbouring repeated suffixes, dealt by document; below 0 they only pass through the trees."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    first, length = grouped(docs.astype(np.uint64) * np.uint64(1 << 32) + (places - np.arange(len(places))).astype(np.uint64))
    part = _owner(docs[first], parts)
    return list(_rows(part if sign > 0 else -1 - part, docs[first], places[first], length))


def _suffixes(window: int, parts: int):
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("docs", "starts", "lengths", "nodes")])
        anchor = min(ANCHOR, window)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, bounds in text_slices(batch.column(1)):
                begin, end, row = words(data, bounds)
                codes = word_codes(data, begin, end)
                nodes = runs(codes, window)
                inside = np.nonzero(row[:len(nodes)] == row[window - 1:])[0] if len(nodes) else np.zeros(0, np.int64)
                if not len(inside):
                    continue
                prefix = lowest(runs(codes, anchor), window - anchor + 1)[inside]
                nodes, row_of = nodes[inside], row[inside]
                place = inside - np.searchsorted(row, row_of)
                docs = ids[first:last][row_of]
                # the first suffix of each node in this slice travels; the slice itself shows that the others repeat it
                order = np.lexsort((place, docs, nodes))
                leading = np.zeros(len(nodes), bool)
                leading[order[grouped(nodes[order])[0]]] = True
                out = _repeats(docs[~leading], place[~leading], parts, -1)
                docs, place, prefix, nodes = docs[leading], place[leading], prefix[leading], nodes[leading]
                new = np.ones(len(docs), bool)
                new[1:] = (docs[1:] != docs[:-1]) | (prefix[1:] != prefix[:-1]) | (place[1:] != place[:-1] + 1)
                start = np.nonzero(new)[0]
                out += _rows((mix(prefix[start]) % np.uint64(parts)).astype(np.int64), docs[start], place[start],
                             np.diff(np.r_[start, len(docs)]), nodes)
                yield pa.RecordBatch.from_pylist(out, schema)
    return suffixes


def _unpack(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in (
        ("docs", np.int64), ("starts", np.int32), ("lengths", np.int32), ("nodes", np.uint64))]


def _trees(parts: int):
    """Find the nodes with several suffixes and return all but the first suffix of each."""
    def trees(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return rows.assign(part=-1 - rows.part)
        docs, starts, lengths, nodes = _unpack(rows)
        place = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(nodes))
        order = np.argsort(nodes, kind="stable")
        first, count = grouped(nodes[order])
        shared = order[np.repeat(count > 1, count)]
        docs, place, nodes = np.repeat(docs, lengths)[shared], place[shared], nodes[shared]
        order = np.lexsort((place, docs, nodes))
        later = np.ones(len(order), bool)
        later[grouped(nodes[order])[0]] = False
        return pd.DataFrame(_repeats(docs[order[later]], place[order[later]], parts),
                            columns=["part", "docs", "starts", "lengths", "nodes"])
    return trees


def _spans(window: int):
    def spans(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        docs, starts, lengths, _ = _unpack(rows)
        order = np.argsort(docs, kind="stable")
        first, count = grouped(docs[order])
        found = []
        for f, c in zip(first, count):
            at = order[f:f + c]
            a, b = covered(starts[at].astype(np.int64), starts[at].astype(np.int64) + lengths[at] + window - 1)
            found.append((docs[at[0]], a, b))
        return pd.DataFrame(found, columns=["_id", "first_words", "last_words"])
    return spans


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Maximal runs of words that lie in ``window``-word strings which earlier text has too.

    Earlier means a smaller id, or the same id and an earlier start.  Returns (``_id``,
    ``first_words``, ``last_words``) with the bounds of the runs, counted in words from 0, the end not
    included; only documents with a run are listed.
    """
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text")).where("id is not null")
    parts = text_groups(texts)
    repeats = dealt(texts.mapInArrow(_suffixes(window, parts), DEALT), parts).applyInPandas(_trees(parts), DEALT)
    return dealt(repeats, parts).applyInPandas(_spans(window), "_id long, first_words array<long>, last_words array<long>")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = batch.column(0), {"n_words": [], "n_removed": [], "kept": [], "kept_sha256": []}
        firsts, lasts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for top, last, data, bounds in text_slices(batch.column(1)):
            begin, end, row = words(data, bounds)
            raw = data.tobytes()
            edges = np.searchsorted(row, np.arange(last - top + 1))
            for i in range(last - top):
                a, b = begin[edges[i]:edges[i + 1]], end[edges[i]:edges[i + 1]]
                keep = np.ones(len(a), bool)
                for x, y in zip(firsts[top + i] or (), lasts[top + i] or ()):
                    keep[x:y] = False
                kept = b" ".join([raw[x:y] for x, y in zip(a[keep].tolist(), b[keep].tolist())])
                for name, value in zip(found, (len(a), int((~keep).sum()), kept.decode(), hashlib.sha256(kept).hexdigest())):
                    found[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(found["n_words"], pa.int64()), pa.array(found["n_removed"], pa.int64()),
             pa.array(found["kept"], pa.string()), pa.array(found["kept_sha256"], pa.string())],
            names=["id", "n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """Remove every word that lies in a ``window``-word string which also starts earlier.

    Returns one row per input row that has an id: the id, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by one blank) and its ``kept_sha256``.  Texts are compared as they are.
    A null text has no words.  Ids must be unique; a repeated row stays as it is, because
    its copy has the same places.
    """
    spans = repeated_passages(docs, id_col=id_col, text_col=text_col, window=window)
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text")).where("id is not null")
    return texts.join(spans, F.col("id") == F.col("_id"), "left") \
        .select("id", "text", "first_words", "last_words") \
        .mapInArrow(_cut, "id long, n_words long, n_removed long, kept string, kept_sha256 string") \
        .withColumnRenamed("id", id_col)
