"""Find texts that hold words known from unwanted texts.

A few abusive words vanish in the mean over a long text.  So each word and each pair of neighbouring words is
judged by itself, by how many more unwanted than wanted texts have it, and a text by the strongest one in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridpulse.llm.arrays import runs, text_slices, word_codes, words
from gridpulse.llm.frames import materialise, quoted

_UNWANTED, _WANTED, _HELD_OUT = 0, 1, 2
#: Bytes of text whose terms are looked at together.
SLICE = 1 << 19
#: ASCII letters in lower case, digits and all bytes of other letters; a blank for the rest.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and every pair of neighbouring words, whatever their punctuation."""
    plain = _PLAIN[data]
    starts, ends, row = words(plain, bounds)
    codes = word_codes(plain, starts, ends)
    same = row[1:] == row[:-1]
    return np.r_[row, row[1:][same]], np.r_[codes, runs(codes, 2)[same]].view(np.int64)


def _once(row: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The codes of every row, each once a row."""
    order = np.lexsort((codes, row))
    row, codes = row[order], codes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (codes[1:] != codes[:-1])
    return codes[new]


def _places(codes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``codes`` are among the sorted ``known`` ones, and where there."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    found = np.nonzero(known[at] == codes)[0]
    return found, at[found]


def _count(known: np.ndarray | None):
    """Number of texts that have each term; of the ``known`` terms only, if given."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0), SLICE):
                row, codes = _terms(data, bounds)
                if known is not None:
                    found, _ = _places(codes, known)
                    row, codes = row[found], codes[found]
                code, texts = np.unique(_once(row, codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(texts)], names=["code", "texts"])
    return count


def telltale_words(docs: DataFrame, unwanted: np.ndarray, wanted: np.ndarray, held_out: np.ndarray, *, id_col: str,
                   text_col: str, lost: float, least: int = 3) -> Callable[[Column], Column]:
    """A function of a text column that tells whether a text has a word or word pair typical of unwanted texts.

    ``unwanted``, ``wanted`` and ``held_out`` have ids of documents; the last are wanted too.  A term that at least
    ``least`` unwanted texts have weighs the log ratio of its frequencies in unwanted and wanted texts, less the
    ratio's standard error.  The limit is such that about the fraction ``lost`` of the held-out texts exceeds it.
    """
    none = lambda texts: F.lit(False)
    if not (len(unwanted) and len(wanted) and len(held_out)):
        return none
    spark = docs.sparkSession
    parts = spark.createDataFrame([(int(i), part) for part, ids in ((_UNWANTED, unwanted), (_WANTED, wanted), (_HELD_OUT, held_out))
                                   for i in ids], "id long, part int")
    sample = materialise(docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
                         .join(F.broadcast(parts), "id").select("text", "part"), "telltale")
    texts = lambda part: sample.where(F.col("part") == part).select("text")
    counted = lambda part, known: texts(part).mapInArrow(_count(known), "code long, texts long") \
        .groupBy("code").agg(F.sum("texts").alias("texts"))
    terms = counted(_UNWANTED, None).where(F.col("texts") >= least).toPandas().sort_values("code")
    if terms.empty:
        return none
    known, bad, good = terms.code.to_numpy(), terms.texts.to_numpy() + 0.5, np.full(len(terms), 0.5)
    also = counted(_WANTED, known).toPandas()
    good[np.searchsorted(known, also.code)] += also.texts
    weights = np.log(bad / len(unwanted)) - np.log(good / len(wanted)) - np.sqrt(1 / bad + 1 / good)

    @F.arrow_udf("double")
    def strongest(column: pa.Array) -> pa.Array:
        top = [np.zeros(0)]
        for first, last, data, bounds in text_slices(column, SLICE):
            row, codes = _terms(data, bounds)
            found, at = _places(codes, known)
            top.append(np.zeros(last - first))
            np.maximum.at(top[-1], row[found], weights[at])
        return pa.array(np.concatenate(top))

    limit = texts(_HELD_OUT).agg(F.percentile(strongest("text"), F.lit(1 - lost))).first()[0]
    telling = known[weights > (limit or 0.0)]
    if not len(telling):
        return none
    first_bits = np.zeros(1 << 20, bool)  # rules out most words at once
    first_bits[telling.view(np.uint64) >> np.uint64(44)] = True
    model = spark.sparkContext.broadcast((telling, first_bits))

    @F.arrow_udf("boolean")
    def tells(column: pa.Array) -> pa.Array:
        telling, first_bits = model.value
        told = [np.zeros(0, bool)]
        for first, last, data, bounds in text_slices(column, SLICE):
            row, codes = _terms(data, bounds)
            maybe = np.nonzero(first_bits[codes.view(np.uint64) >> np.uint64(44)])[0]
            found, _ = _places(codes[maybe], telling)
            told.append(np.zeros(last - first, bool))
            told[-1][row[maybe[found]]] = True
        return pa.array(np.concatenate(told))
    return tells
