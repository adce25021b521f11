"""Near-duplicate texts: an exact Jaccard join of word n-gram sets that treats small and large sets differently.

1. Every text becomes a set of hashed n-grams.  Packed arrays of hashes are dealt
   by hash; n-grams that only one text has are dropped there.
2. What is left is dealt by document.  Two sets can only be similar enough if
   most of each set is shared, so most documents end here.
3. Small sets list all their subsets that are large enough to be the common part of a
   link; sets that meet in a subset are linked without a comparison.
4. Large sets enter the inverted lists of their rarest n-grams only.  Documents
   that lists connect are compared exactly.

Which sets are small is decided by the cost of either way for a set's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.arrays import grouped, lower_ascii, mix, runs, text_slices, word_codes, words
from gridpulse.llm.components import components
from gridpulse.llm.frames import dealt, materialise, quoted, text_groups

#: Documents that one comparison task holds at most, about.
BLOCK = 4096
#: Arrays of one packed row: documents, n-grams of each in this row, size of each one's whole set, n-gram hashes, and how many documents have each.
PACKED = "part int, docs binary, counts binary, sizes binary, grams binary, spread binary"


def _least_common(size: int, percent: int) -> int:
    """Members that a set of ``size`` has in common with any partner, at least."""
    return -(-size * percent // 100)


def small_limit(percent: int) -> int:
    """Largest size at which listing subsets costs less than list entries and a shipped set."""
    size = 1
    while sum(comb(size + 1, k) for k in range(_least_common(size + 1, percent), size + 2)) \
            <= 2 * (size + 1) - _least_common(size + 1, percent) + 1:
        size += 1
    return size


def _pack(part, docs, sizes, grams, spread) -> Iterator[dict]:
    """Rows of ``PACKED`` from arrays with an entry per n-gram, in order of document within each part."""
    order = np.argsort(part, kind="stable")
    for start, length in zip(*grouped(part[order])):
        at = order[start:start + length]
        first, counts = grouped(docs[at])
        yield {"part": int(part[at[0]]), "docs": docs[at][first].tobytes(), "counts": counts.astype(np.int32).tobytes(),
               "sizes": sizes[at][first].astype(np.int32).tobytes(), "grams": grams[at].tobytes(),
               "spread": spread[at].astype(np.int32).tobytes()}


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    docs, counts, sizes, grams, spread = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (
        ("docs", np.int64), ("counts", np.int32), ("sizes", np.int32), ("grams", np.uint64), ("spread", np.int32)))
    return docs, counts, sizes, grams, spread


def _part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct word n-grams of each text, in order of row; a shorter text is one n-gram."""
    data = lower_ascii(data)
    starts, ends, row = words(data, bounds)
    codes = word_codes(data, starts, ends)
    grams = runs(codes, n)
    whole = row[:len(grams)] == row[n - 1:] if len(grams) else np.zeros(0, bool)
    rows, grams = [row[:len(grams)][whole]], [grams[whole]]
    first, count = grouped(row)
    for size in range(1, n):
        short = first[count == size]
        rows.append(row[short])
        total = np.full(len(short), size, np.uint64)
        for i in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[short + i]
        grams.append(mix(total + np.uint64(size)))
    rows, grams = np.concatenate(rows), np.concatenate(grams)
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return rows[new], grams[new]


def _post(n: int, parts: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("docs", "counts", "sizes", "grams", "spread")])
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, bounds in text_slices(batch.column(1)):
                rows, grams = shingle_sets(data, bounds, n)
                sizes = np.bincount(rows, minlength=last - first)
                own = ids[first:last]
                packed = list(_pack((grams >> np.uint64(32)).astype(np.int64) % parts, own[rows], sizes[rows], grams,
                                    np.zeros(len(rows))))
                nothing = np.zeros(0, np.int32).tobytes()
                packed.append({"part": -1 - int(own[0] % parts), "docs": own.astype(np.int64).tobytes(),
                               "counts": np.zeros(len(own), np.int32).tobytes(), "sizes": sizes.astype(np.int32).tobytes(),
                               "grams": nothing, "spread": nothing})
                yield pa.RecordBatch.from_pylist(packed, schema)
    return post


def _shared(parts: int):
    """Keep the n-grams that several documents have, and deal them by document."""
    def shared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        docs, counts, sizes, grams, _ = _unpack(rows)
        if key[0] < 0:  # set sizes only
            part, out = _part_of(docs, parts), []
            for p in np.unique(part):
                at = part == p
                out.append({"part": int(p), "docs": docs[at].tobytes(), "counts": counts[at].tobytes(),
                            "sizes": sizes[at].tobytes(), "grams": b"", "spread": b""})
            return pd.DataFrame(out)
        docs, sizes = np.repeat(docs, counts), np.repeat(sizes, counts)
        order = np.argsort(grams, kind="stable")
        _, length = grouped(grams[order])
        spread = np.empty(len(grams), np.int64)
        spread[order] = np.repeat(length, length)
        at = np.nonzero(spread > 1)[0]
        at = at[np.argsort(docs[at], kind="stable")]
        return pd.DataFrame(list(_pack(_part_of(docs[at], parts), docs[at], sizes[at], grams[at], spread[at])),
                            columns=["part", "docs", "counts", "sizes", "grams", "spread"])
    return shared


def _candidates(percent: int):
    """One row per document; ``grams`` only where enough of its set is shared, rarest first."""
    def candidates(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        docs, counts, sizes, grams, spread = _unpack(rows)
        every, place = np.unique(docs, return_inverse=True)
        size = np.zeros(len(every), np.int64)
        np.maximum.at(size, place, sizes)
        owner = np.repeat(place, counts)
        order = np.lexsort((grams, spread, owner))
        owner, grams = owner[order], grams[order]
        new = np.ones(len(grams), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
        owner, grams = owner[new], grams[new]
        ends = np.cumsum(np.bincount(owner, minlength=len(every)))
        kept, digest = [None] * len(every), np.zeros(len(every), np.int64)
        for i, (end, start) in enumerate(zip(ends, np.r_[0, ends[:-1]])):
            if end > start and 100 * (end - start) >= percent * size[i]:
                kept[i] = grams[start:end].tobytes()
                # equal digests mean equal sets, so a set with members of its own gets one that no other has
                own = grams[start:end] if end - start == size[i] else every[i:i + 1].astype(np.uint64)
                digest[i] = mix(own).sum(dtype=np.uint64).astype(np.int64)
        return pd.DataFrame({"id": every, "n": size, "grams": kept, "digest": digest})
    return candidates


def _keys(percent: int, limit: int):
    """Keys under which possible partners meet: subsets of small sets, rare n-grams of large ones."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, n, packed in batch.itertuples(index=False, name=None):
                grams = np.frombuffer(packed, np.uint64)
                if n <= limit:
                    for size in range(_least_common(n, percent), len(grams) + 1):
                        for subset in combinations(mix(grams), size):
                            found.append((int(np.array(subset).sum(dtype=np.uint64).astype(np.int64)), size, doc, n))
                if n > limit or n * 100 >= (limit + 1) * percent:
                    # unshared n-grams come before all others in this order and use up part of the prefix
                    prefix = n - _least_common(n, percent) + 1 - (n - len(grams))
                    found += [(int(g), 0, doc, n) for g in grams[:max(0, prefix)].astype(np.int64)]
            yield pd.DataFrame(found, columns=["key", "common", "id", "n"]).astype("int64")
    return keys


def _compare(percent: int):
    """Walk from document to similar document until all groups of a clump are found."""
    def compare(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(g, np.uint64) for g in rows.grams]
        lengths = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(lengths)
        ids, n = rows.id.values, rows.n.values
        pool, pool_codes = np.arange(len(ids)), codes
        marked, found = np.zeros(codes.max() + 1, bool), []
        while len(pool):
            root, queue = pool[0], [pool[0]]
            keep = np.ones(len(pool), bool)
            keep[0] = False
            while True:
                if not keep.all():
                    pool_codes = pool_codes[np.repeat(keep, lengths[pool])]
                    pool = pool[keep]
                if not queue or not len(pool):
                    break
                at = queue.pop()
                own = codes[ends[at] - lengths[at]:ends[at]]
                marked[own] = True
                common = np.add.reduceat(marked[pool_codes], np.r_[0, np.cumsum(lengths[pool])[:-1]], dtype=np.int64)
                marked[own] = False
                near = 100 * common >= percent * (n[pool] + n[at] - common)
                queue += list(pool[near])
                found += [(ids[root], ids[i]) for i in pool[near]]
                keep = ~near
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")
    return compare


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group texts whose sets of lower-cased word ``n``-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per id: the id, ``n_shingles`` and ``component_id``, the smallest id that
    is reachable by links.  A text of fewer than ``n`` words is one n-gram; an
    empty or null text has none and links with nothing.  Rows that repeat an id
    count as one document.  Rows without an id are left out.
    """
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text")).where("id is not null")
    parts, limit = text_groups(texts), small_limit(percent)
    shared = dealt(texts.mapInArrow(_post(n, parts), PACKED), parts).applyInPandas(_shared(parts), PACKED)
    sets = materialise(dealt(shared, parts).applyInPandas(
        _candidates(percent), "id long, n long, grams binary, digest long"), "near_duplicates")

    possible = sets.where("grams is not null")
    equal = possible.groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    distinct = possible.join(equal.select(F.col("first").alias("id")), "id", "left_semi")
    copies = possible.select("id", "digest", "n").join(equal.where("rows > 1"), ["digest", "n"]) \
        .select(F.col("first").alias("a"), F.col("id").alias("b"))

    keys = materialise(distinct.select("id", "n", "grams").mapInPandas(
        _keys(percent, limit), "key long, common long, id long, n long"), "near_duplicates")
    first = keys.groupBy("key", "common").agg(F.min(F.struct("n", "id")).alias("hub"), F.count("*").alias("rows")).where("rows > 1")
    met = keys.join(first, ["key", "common"]).where("id <> hub.id")
    small = met.where((F.col("common") > 0) & (100 * F.col("common") >= percent * (F.col("n") + F.col("hub.n") - F.col("common")))) \
        .select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
    clumps = components(met.where("common = 0").select(F.col("hub.id").alias("a"), F.col("id").alias("b")))
    clumps = clumps.union(clumps.select(F.col("component").alias("id"), "component").distinct())

    blocks = clumps.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    paired = clumps.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    large = paired.join(distinct.select("id", "n", "grams"), "id") \
        .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .applyInPandas(_compare(percent), "a long, b long")

    groups = components(copies.union(small).union(large)).withColumnRenamed("id", "_id")
    return sets.join(groups, F.col("id") == F.col("_id"), "left") \
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
