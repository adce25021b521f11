"""Select documents that resemble a target set, by importance resampling.

Two generative models of hashed byte n-grams are counted, one over the target texts and one over
all texts.  A document's log importance weight is the sum, over its n-grams, of the log ratio of
the two.  Gumbel noise on the weights and a top-k draw a sample without replacement.  Texts that hold
words known from harmful ones take no part in the draw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.arrays import text_slices
from gridpulse.llm.frames import materialise, quoted, without
from gridpulse.llm.telltale import telltale_words

ADDED = ["log_weight", "kept"]
#: Bytes whose strings are hashed at once, also inside a long text.
STEP = 1 << 19


def _buckets(data: np.ndarray, bounds: np.ndarray, n: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash bucket of every ``n``-byte string that lies in one text, so many bytes at a time."""
    grams = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    for first in range(0, int(bounds[-1]), STEP):
        last = min(first + STEP, int(bounds[-1]))
        row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(np.clip(bounds, first, last)))
        inside = np.nonzero(np.arange(first + n, last + n) <= bounds[row + 1])[0].astype(np.int32)
        hashed = (grams[first:last][inside] << np.uint64(64 - 8 * n)) * np.uint64(0x9E3779B97F4A7C15)
        yield row[inside], (hashed >> np.uint64(64 - bits)).astype(np.int32)


def _count(target: np.ndarray, n: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << bits), np.int64)
        for batch in batches:
            chosen = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), target)
            for first, last, data, bounds in text_slices(batch.column(1)):
                for row, bucket in _buckets(data, bounds, n, bits):
                    counts[0] += np.bincount(bucket, minlength=1 << bits)
                    counts[1] += np.bincount(bucket[chosen[first:last][row]], minlength=1 << bits)
        used = np.nonzero(counts[0])[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         names=["bucket", "every", "target"])
    return count


def importance_weights(docs: DataFrame, target: np.ndarray, *, id_col: str, text_col: str, n: int, bits: int):
    """A function of a text column that gives the log importance weight of each text, per 1,000 n-grams.

    Also gives the root mean square of what single n-grams of target texts weigh, on the same scale.
    ``target`` has the ids of the target documents; all texts count for the other model.  The models have
    2 ** ``bits`` entries whatever the size of the corpus.
    """
    counts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text")) \
        .mapInArrow(_count(target, n, bits), "bucket long, every long, target long") \
        .groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("target").alias("target")).toPandas()
    every, wanted = np.ones(1 << bits), np.ones(1 << bits)
    every[counts.bucket] += counts.every
    wanted[counts.bucket] += counts.target
    ratios = np.log(wanted / wanted.sum()) - np.log(every / every.sum()) if len(target) else np.zeros(1 << bits)
    ratio = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for first, last, data, bounds in text_slices(texts):
            total, number = np.zeros(last - first), np.zeros(last - first, np.int64)
            for row, bucket in _buckets(data, bounds, n, bits):
                total += np.bincount(row, weights=ratio.value[bucket], minlength=last - first)
                number += np.bincount(row, minlength=last - first)
            found.append(1000 * total / np.maximum(1, number))
        return pa.array(np.round(np.concatenate(found), 6))
    return weigh, 1000 * float(np.sqrt(np.average(ratios ** 2, weights=wanted)))


def _threshold(keys: DataFrame, k: int, rows: int) -> float:
    """The ``k``-th largest of ``rows`` keys: sketched quantiles bracket it, and only the bracket is sorted."""
    if k >= rows:
        return float("-inf")
    if k <= 0:
        return float("inf")
    at, around = 1 - k / rows, 2e-4
    low, high = keys.agg(F.percentile_approx("key", [max(0.0, at - around), min(1.0, at + around)], 20_000)).first()[0]
    above = keys.where(F.col("key") > high).count()
    if above >= k:  # many equal keys
        return high
    inside = keys.where(F.col("key").between(low, high)).orderBy(F.desc("key")).limit(k - above)
    return inside.agg(F.min("key")).first()[0]


def _sample(labelled: DataFrame, id_col: str, most: int, seed: int) -> np.ndarray:
    """At most ``most`` of the ids, in a seeded order."""
    ids = labelled.select(F.col(quoted(id_col)).cast("long").alias("id")).where("id is not null").distinct() \
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(most).collect()
    return np.array([r.id for r in ids], np.int64)


def resample(docs: DataFrame, good: DataFrame, harmful: DataFrame | None = None, *, id_col: str = "doc_id", text_col: str = "text",
             share: float | None = None, lost: float = 0.005, lost_to_words: float = 0.005, n: int = 3, bits: int = 16, max_known: int = 50_000,
             seed: int = 11) -> DataFrame:
    """Mark the documents that an importance sample keeps.

    ``good`` has the ids of documents known to be wanted; a seeded sample of at most ``max_known`` is used.  Four
    fifths of it make the target model.  The rest shows how much such texts weigh: the sample is as large as the
    number of documents that weigh at least as much as all but the fraction ``lost`` of them.  ``share`` sets the
    sample's part of all rows instead.  Weights are taken per 1,000 n-grams, so that long texts aren't judged by length.
    The mean over a few n-grams says little, so without a ``share`` each document is judged by its weight plus twice
    the sampling error for its length.  Texts without any n-gram are kept then.

    ``harmful`` has the ids of documents known to be harmful, sampled alike.  A document with a word or word pair typical
    of them is never kept, however good the rest of it; about the fraction ``lost_to_words`` of the good ones may have one.

    Adds ``log_weight`` and ``kept``; columns of these names are replaced.  Empty and null texts weigh 0.  Rows with
    equal ids and texts share one draw.  Without any known document all weights are 0 and all rows are kept.
    """
    known = _sample(good, id_col, max_known, seed)
    held_out = np.arange(len(known)) % 5 == 4
    weigh, spread = importance_weights(docs, known[~held_out], id_col=id_col, text_col=text_col, n=n, bits=bits)
    banned = _sample(harmful, id_col, max_known, seed) if harmful is not None else known[:0]
    tells = telltale_words(docs, banned, known[~held_out], known[held_out], id_col=id_col, text_col=text_col, lost=lost_to_words)
    # drawn from the id, so that a repeated task draws the same noise
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(quoted(id_col))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # neighbouring n-grams overlap, so only every n-th counts as a draw of its own
    draws = F.greatest(F.lit(1), F.octet_length(F.col(quoted(text_col))) - (n - 1)) / n
    judged = F.col("log_weight") + (2 * spread / F.sqrt(draws) if share is None else F.lit(0.0))
    weighed = without(docs, [a for a in ADDED if a not in (id_col, text_col)]).withColumn("log_weight", weigh(F.col(quoted(text_col)))) \
        .withColumn("_key", F.when(~tells(F.col(quoted(text_col))), F.round(judged - F.log(-F.log(uniform)), 6)))
    keys = materialise(weighed.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col("_key").alias("key"), judged.alias("judged")), "resample")
    rows, keys = keys.count(), keys.where("key is not null")
    harmless = keys.count()
    if share is None:
        like = docs.sparkSession.createDataFrame([(int(i),) for i in known[held_out]], "id long")
        least = keys.join(like, "id").agg(F.percentile("judged", F.lit(lost))).first()[0]
        size = harmless if least is None else keys.where(F.col("judged") >= least).count()
    else:
        size = round(share * rows)
    return weighed.withColumn("kept", F.coalesce(F.col("_key") >= _threshold(keys, size, harmless), F.lit(False))).drop("_key")
