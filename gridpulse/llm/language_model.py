"""Score texts with a language model of word pairs whose counts lie in a Bloom filter.

The filter stores how often a pair occurs on a logarithmic scale: a pair on level q is entered q times, as (pair, 1) to
(pair, q).  A reader asks for level after level until one is missing.  A level costs a few bits, so the filter is
much smaller than a table of pairs.  Single words, far fewer, keep their exact counts.

The model is cut into parts by the second word of a pair.  Every word of a text adds to its score by itself, so the
parts can be sent to the workers in blocks of bounded size, however large the model gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridpulse.llm.arrays import grouped, lower_ascii, mix, text_slices, word_codes, words
from gridpulse.llm.frames import materialise, quoted, without

ADDED = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
#: Bytes of text for each part of the model, of the model in one broadcast, of the model that workers hold at once, and of text looked at together.
PART, PIECE, BLOCK, SLICE = 8 << 20, 16 << 20, 256 << 20, 1 << 20
#: Bits of the filter for each entry, and number of them that an entry sets.
BITS, SET = 8, 4
#: Added to the count of each word, and number of words that the frequency of single words weighs against those of pairs.
EXTRA, PRIOR = 0.1, 300.0
#: What stands before the first word and after the last one.
START, END = np.uint64(0x9B05688C2B3E6C1F), np.uint64(0x5BE0CD19137E2179)

MODEL = "part int, words binary, counts binary, filter binary, tokens long"
PARTIAL = "struct<tokens:bigint,known:bigint,base:double,score:double>"


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and predecessor of each word and of each text's end."""
    data = lower_ascii(data)
    begin, end, row = words(data, bounds)
    texts = len(bounds) - 1
    row = np.r_[row, np.arange(texts)]
    order = np.argsort(row, kind="stable")
    row, code = row[order], np.r_[word_codes(data, begin, end), np.full(texts, END)][order]
    before = np.r_[START, code[:-1]]
    before[1:][row[1:] != row[:-1]] = START
    return row, code, before


def _pairs(before: np.ndarray, code: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + code)


def _part(code: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word; parts follow the order of codes."""
    return (((code >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _entry(pairs: np.ndarray, level: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of a filter of ``size`` cells in which an entry lies, and the bits that it sets there."""
    hashed = mix(pairs + np.uint64(level * 0xD6E8FEB86659FD93 & (1 << 64) - 1))
    bits = np.zeros(len(pairs), np.uint64)
    for i in range(SET):
        bits |= np.uint64(1) << ((hashed >> np.uint64(6 * i)) & np.uint64(63))
    return (((hashed >> np.uint64(32)) * np.asarray(size, np.uint64)) >> np.uint64(32)).astype(np.int64), bits


def _count(parts: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0), SLICE):
                _, code, before = _tokens(data, bounds)
                word, counts = np.unique(code, return_counts=True)
                pair, first, pair_counts = np.unique(_pairs(before, code), return_index=True, return_counts=True)
                of = _part(code[first], parts)
                order = np.argsort(of, kind="stable")
                edges, pair_edges = (np.searchsorted(x, np.arange(parts + 1)) for x in (_part(word, parts), of[order]))
                pair, pair_counts = pair[order], pair_counts[order].astype(np.uint32)
                out = [(part, word[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(), pair[x:y].tobytes(), pair_counts[x:y].tobytes())
                       for part, (a, b, x, y) in enumerate(zip(edges, edges[1:], pair_edges, pair_edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), [pa.int32()] + 4 * [pa.binary()])],
                    names=["part", "words", "counts", "pairs", "pair_counts"])
    return count


def _total(keys: pd.Series, counts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    keys, counts = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.uint32)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first, _ = grouped(keys)
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _store(rows: pd.DataFrame) -> pd.DataFrame:
    """One part of the model from the counts of all slices of text."""
    word, counts = _total(rows.words, rows.counts)
    pair, pair_counts = _total(rows.pairs, rows.pair_counts)
    levels = np.frexp(pair_counts)[1]
    size = 1 + int(levels.sum()) * BITS // 64
    cells = np.zeros(size, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        cell, bits = _entry(pair[levels >= level], level, size)
        np.bitwise_or.at(cells, cell, bits)
    small = counts.astype(np.min_scalar_type(int(counts.max())))
    return pd.DataFrame({"part": [rows.part.iloc[0]], "words": [word.tobytes()], "counts": [small.tobytes()],
                         "filter": [cells.tobytes()], "tokens": [int(counts.sum())]})


def _piece(rows: list, parts: int) -> tuple[np.ndarray, ...]:
    """Neighbouring parts of a model: words, exact counts, where each part's filter begins and how many cells it has, and the cells.

    Parts of the model that aren't here have no cells.
    """
    starts, sizes = np.zeros(parts, np.int64), np.zeros(parts, np.int64)
    held = [r.part for r in rows]
    sizes[held] = [len(r.filter) // 8 for r in rows]
    starts[held] = np.cumsum(sizes[held]) - sizes[held]
    counts = [np.frombuffer(r.counts, f"u{len(r.counts) * 8 // len(r.words)}") for r in rows]
    return (np.frombuffer(b"".join(r.words for r in rows), np.uint64), np.concatenate(counts), starts, sizes,
            np.frombuffer(b"".join(r.filter for r in rows), np.uint64))


def _count_words(piece: tuple[np.ndarray, ...], code: np.ndarray) -> np.ndarray:
    known, counts = piece[:2]
    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
    return np.where(known[at] == code, counts[at], 0)


def _count_pairs(piece: tuple[np.ndarray, ...], pairs: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The middle of the level that each pair has in the filter, 0 for one that isn't in it."""
    starts, sizes, cells = piece[2:]
    found, todo, level = np.zeros(len(pairs)), np.nonzero(sizes[part])[0], 1
    while len(todo):
        cell, bits = _entry(pairs[todo], level, sizes[part[todo]])
        todo = todo[cells[starts[part[todo]] + cell] & bits == bits]
        found[todo] = (2 ** (level - 1) + 2 ** level - 1) / 2
        level += 1
    return found


def _score(pieces: list, first: int, last: int, parts: int, tokens: int, distinct: int):
    """What the words of the parts ``first`` to ``last`` - 1 add to each text's scores."""
    def score(texts: pa.Array) -> pa.Array:
        found = [[np.zeros(0)] for _ in range(4)]
        for _, _, data, bounds in text_slices(texts, SLICE):
            row, code, before = _tokens(data, bounds)
            part = _part(code, parts)
            here = np.nonzero((part >= first) & (part < last))[0]
            row, code, pairs, part = row[here], code[here], _pairs(before[here], code[here]), part[here]
            word, of = np.unique(code, return_inverse=True)
            count, pair_count = np.zeros(len(word)), np.zeros(len(code))
            for piece in pieces:
                count += _count_words(piece.value, word)
                pair_count += _count_pairs(piece.value, pairs, part)
            single = (count + EXTRA) / (tokens + EXTRA * (distinct + 1))
            # a pair is no more frequent than its second word, whatever the filter says
            score = np.log10(np.minimum(pair_count, count[of]) + PRIOR * single[of]) \
                - np.where(word == END, 0.0, np.log10(count + PRIOR))[of]  # the word is also the next one's predecessor
            for sums, values in zip(found, (None, (count > 0)[of], np.log10(single)[of], score)):
                sums.append(np.bincount(row, weights=values, minlength=len(bounds) - 1))
        sums = [np.concatenate(x) for x in found]
        return pa.StructArray.from_arrays([pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])],
                                          names=["tokens", "known", "base", "score"])
    return score


def _blocks(sizes: list[tuple[int, int]], most: int) -> list[list[int]]:
    """Neighbouring parts, given as (part, bytes), in blocks of at most ``most`` bytes; a larger part stays alone."""
    blocks, held = [[]], 0
    for part, size in sizes:
        if blocks[-1] and held + size > most:
            blocks.append([])
            held = 0
        blocks[-1].append(part)
        held += size
    return blocks


def score_texts(docs: DataFrame, held_out: Column, *, text_col: str = "text", part_bytes: int = PART, block_bytes: int = BLOCK) -> DataFrame:
    """Log10 probability of every text under a model learnt from the texts that are not ``held_out``.

    Words are separated by white space and compared with A to Z in lower case.  Every text has one more token, its end.  The
    probability of a word is (pairs + ``PRIOR`` * single) / (predecessors + ``PRIOR``), with the counts of the word after its
    predecessor and of the predecessor, and the smoothed frequency of the word itself: its count plus 0.1 over that of all tokens, with one
    more word for the unknown ones.

    Adds ``held_out``, ``n_tokens``, ``n_known`` (tokens that the model has seen), ``train_tokens`` (tokens it learnt from), ``base_score``
    (from single words alone) and ``score``; columns of these names are replaced.  A null text is an empty one.  Repeated rows count
    as often as they occur.  A null in ``held_out`` counts as false.  Without a text to learn from all scores are 0.

    The work takes one pass over the texts for every ``block_bytes`` of the model.
    """
    spark, text = docs.sparkSession, F.col(quoted(text_col))
    marked = docs.select(text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    parts = 1 + (marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    model = materialise(marked.where("not held_out").select("text").mapInArrow(
        _count(parts), "part int, words binary, counts binary, pairs binary, pair_counts binary")
        .groupBy("part").applyInPandas(_store, MODEL), "language_model")
    sizes = model.select("part", (F.octet_length("words") + F.octet_length("counts") + F.octet_length("filter")).alias("size"),
                         (F.octet_length("words") / 8).cast("long").alias("distinct"), "tokens").orderBy("part").collect()
    tokens, distinct = sum(r.tokens for r in sizes), sum(r.distinct for r in sizes)
    texts = marked.where("not held_out").count() if tokens else 0

    taken = [a for a in ADDED if a != text_col]
    scored = without(docs.withColumn("_held_out", F.coalesce(held_out, F.lit(False))), taken)
    blocks, sums = _blocks([(r.part, r.size) for r in sizes], block_bytes), []
    edges = [0, *[block[0] for block in blocks[1:]], parts]
    size = {r.part: r.size for r in sizes}
    for i, block in enumerate(blocks):
        pieces = []
        for held in _blocks([(part, size[part]) for part in block], PIECE) if block else []:
            rows = model.where(F.col("part").between(held[0], held[-1])).orderBy("part").collect()
            pieces.append(spark.sparkContext.broadcast(_piece(rows, parts)))
        if i:
            scored = materialise(scored, "language_model")
        score = F.arrow_udf(_score(pieces, edges[i], edges[i + 1], parts, tokens, distinct), PARTIAL)
        scored = scored.withColumn(f"_block{i}", score(text))
        sums.append(f"_block{i}")
    total = lambda field: sum((F.col(f"{name}.{field}") for name in sums[1:]), F.col(f"{sums[0]}.{field}"))
    return scored.select(
        *[F.col(quoted(c)) for c in without(docs, taken).columns], F.col("_held_out").alias("held_out"), total("tokens").alias("n_tokens"),
        total("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), total("base").alias("base_score"),
        (total("score") - float(np.log10(texts + PRIOR))).alias("score"))
