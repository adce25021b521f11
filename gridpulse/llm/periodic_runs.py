"""Find passages that repeat themselves at once, such as a phrase written five times in a row.

The words of a text go one by one through its suffix automaton.  Every state stands for strings that end at the
same places.  Appending a word gives all suffixes of the text so far a new last end, so the path from the newest
state to the root is recoloured, as in a link-cut tree's access.  The old colours lie on that path in few
segments.  Where the old and the new end are no further apart than the strings of the segment are
long, two equal strings meet: a square, which is then extended to the whole run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.arrays import grouped, mix, runs, text_slices, word_codes, words
from gridpulse.llm.frames import quoted, without

#: A run is at least this many words long and holds its period at least this many times.
SHORTEST, TIMES = 6, 4
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _automaton(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``text``: longest string and link of each state, and the state of each prefix."""
    length, link, step, prefixes, last = [0], [-1], [{}], [], 0
    for code in text:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            to = step[at][code]
            if length[to] != length[at] + 1:  # only the shorter strings of this state gain the new end
                short = len(length)
                length.append(length[at] + 1)
                link.append(link[to])
                step.append(step[to].copy())
                link[to] = short
                while at >= 0 and step[at].get(code) == to:
                    step[at][code] = short
                    at = link[at]
                to = short
            link[new] = to
        prefixes.append(new)
        last = new
    return length, link, prefixes


def _heads(length: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy path on which each state lies, so that any path to the root meets few of them."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    for state in order[1:]:
        up = link[state]
        if not heavy[up] or size[state] > size[heavy[up]]:
            heavy[up] = state
    head = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def _squares(text: list[int]):
    """Last place and period of squares, by last place; each run of the text begins with one."""
    length, link, prefixes = _automaton(text)
    head = _heads(length, link)
    # of every heavy path: its coloured segments, the top one last, as (longest string, last end)
    segments: list[list] = [None] * len(length)
    for end, state in enumerate(prefixes):
        while state > 0:
            top, longest = head[state], length[state]
            path = segments[top]
            if path is None:
                segments[top] = [(longest, end)]
            else:
                above = length[link[top]] if top else 0
                while path and path[-1][0] <= longest:
                    below, before = path.pop()
                    if above < end - before <= below:
                        yield end, end - before
                    above = below
                if path and above < end - path[-1][1] <= longest:
                    yield end, end - path[-1][1]
                path.append((longest, end))
            state = link[top]


def periodic_runs(text: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a sequence of numbers, by start and period."""
    found, done = [], {}
    for end, period in _squares(text):
        if done.get(period, -1) >= end:
            continue
        start, size = end - 2 * period + 1, len(text)
        end += 1
        while end < size and text[end] == text[end - period]:
            end += 1
        done[period] = end - 1
        if end - start >= max(SHORTEST, TIMES * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _covered(codes: np.ndarray, row: np.ndarray, size: int, times: int) -> np.ndarray:
    """Which words lie in a string of ``size`` words that its text has ``times`` times or more."""
    inside = np.zeros(len(codes) + 1, np.int64)
    grams = runs(codes, size)
    whole = np.nonzero(row[:len(grams)] == row[size - 1:])[0] if len(grams) else np.zeros(0, np.int64)
    grams = mix(grams[whole] + row[whole].astype(np.uint64))
    order = np.argsort(grams, kind="stable")
    _, count = grouped(grams[order])
    at = whole[order[np.repeat(count >= times, count)]]
    np.add.at(inside, at, 1)
    np.add.at(inside, at + size, -1)
    return np.cumsum(inside[:-1]) > 0


def _candidates(codes: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of one text that hold all its runs: there, each 3 words occur three times and each 5 words twice."""
    inside = _covered(codes, row, 3, 3)
    inside &= _covered(codes, row, 5, 2)
    at = np.nonzero(inside)[0]
    if not len(at):
        return []
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]])]
    first = np.nonzero(new)[0]
    last = np.r_[first[1:], len(at)]
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(first, last) if b - a >= SHORTEST]


def _collapse(texts: pa.Array) -> pa.Array:
    found, collapsed = [], []
    for first, last, data, bounds in text_slices(texts):
        begin, end, row = words(data, bounds)
        codes = word_codes(data, begin, end)
        edges = np.searchsorted(row, np.arange(last - first + 1))
        keep, listed = np.ones(len(codes), bool), [[] for _ in range(last - first)]
        for a, b in _candidates(codes, row):
            text = int(row[a])
            for start, length, period in periodic_runs(np.unique(codes[a:b], return_inverse=True)[1].tolist()):
                keep[a + start + period:a + start + length] = False
                listed[text].append({"start": a + start - int(edges[text]), "length": length, "period": period})
        raw = data.tobytes()
        for i in range(last - first):
            at = np.nonzero(keep[edges[i]:edges[i + 1]])[0] + edges[i]
            collapsed.append(b" ".join([raw[x:y] for x, y in zip(begin[at].tolist(), end[at].tolist())]).decode())
        found += listed
    return pa.StructArray.from_arrays(
        [pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))), pa.array(collapsed, pa.string())],
        names=["runs", "collapsed"])


def collapse_runs(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """List the periodic runs of every text and write each repeated phrase once.

    A run is a stretch of words in which each word equals the one a period before, as long as possible, with at least
    6 words and 4 times its smallest period.  Adds ``runs``, an array of (start, length, period) counted in words from 0 and
    ordered by start and period, and ``collapsed``, the words joined by one blank, without those that a run repeats.
    Columns of these names are replaced.  A null or empty text has no runs and collapses to an empty one.  Rows
    don't affect each other, so repeated rows get equal results.  Words are compared by 64-bit hashes.  A text is
    handled by one task; of its words, only those in strings that recur in it go through the automaton.
    """
    return docs.withColumn("_found", F.arrow_udf(_collapse, FOUND)(quoted(text_col))).select(
        *[F.col(quoted(c)) for c in without(docs, ["runs", "collapsed"]).columns],
        F.col("_found.runs").alias("runs"), F.col("_found.collapsed").alias("collapsed"))
