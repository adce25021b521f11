"""Group the spelling variants of words with k-d trees over their letter counts.

Inserting or deleting a letter changes one letter count by one, and replacing a letter changes two.  So the
counts of words that are one edit apart differ by two at most.  For each word length a k-d
tree cuts the space of letter counts into cells.  Every word visits the cells of its own and the next greater
length that such an edit can reach.  There a finer tree, built from all words of the cell, prunes the search
again, and the order of the letters decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.frames import materialise, quoted

#: Runs of Latin letters (with the two signs between them in the character table).
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that a cell should hold, words in a leaf of the tree built there, and words that place the cuts between cells.
CELL, LEAF, SAMPLE = 16_384, 48, 1 << 17


def count_words(docs: DataFrame, *, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(``word``, ``n``) of every run of letters, A to Z in lower case, with the given length and number of places."""
    found = F.regexp_extract_all(F.translate(quoted(text_col), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(F.explode(found).alias("word")).where(F.length("word") >= min_length) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _letters(words: pd.Series) -> np.ndarray:
    """The letters of words of one length, a row for each word."""
    joined = "".join(words).encode("latin-1")
    return np.frombuffer(joined, np.uint8).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the letters a to z and À to ÿ is in each word."""
    column = np.where(letters >= 0xC0, letters - np.uint8(0xC0 - 26), letters - np.uint8(97)).astype(np.int64)
    flat = np.bincount((np.arange(len(letters))[:, None] * 90 + column).ravel(), minlength=len(letters) * 90)
    return flat.reshape(-1, 90).astype(np.uint8)


@dataclass
class Tree:
    """A k-d tree: points whose count of ``letter`` is at most ``cut`` lie in the lower child of a node.

    The children of node i are ``lower[i]`` and ``upper[i]``; leaf k is written as -1 - k.
    """
    letter: list[int]
    cut: list[int]
    lower: list[int]
    upper: list[int]
    root: int
    leaves: int

    @staticmethod
    def build(counts: np.ndarray, leaf: float) -> tuple[Tree, list[np.ndarray]]:
        """Halve the points until at most ``leaf`` are left; also gives the points of each leaf."""
        tree, leaves = Tree([], [], [], [], -1, 0), []

        def grow(at: np.ndarray) -> int:
            if len(at) > leaf:
                here = counts[at]
                below = np.stack([(here <= cut).sum(0) for cut in range(3)])
                cut, letter = np.unravel_index(np.argmin(np.abs(2 * below - len(at))), below.shape)
                if 0 < below[cut, letter] < len(at):
                    node, low = len(tree.letter), here[:, letter] <= cut
                    for values, value in ((tree.letter, letter), (tree.cut, cut), (tree.lower, 0), (tree.upper, 0)):
                        values.append(int(value))
                    tree.lower[node], tree.upper[node] = grow(at[low]), grow(at[~low])
                    return node
            leaves.append(at)
            return -len(leaves)

        tree.root = grow(np.arange(len(counts)))
        tree.leaves = len(leaves)
        return tree, leaves

    def reach(self, counts: np.ndarray, more: int, fewer: int):
        """For each leaf, the rows of ``counts`` that get there with so many letters more and fewer."""
        todo = [(self.root, np.arange(len(counts)), np.full(len(counts), more, np.int16), np.full(len(counts), fewer, np.int16))]
        while todo:
            node, at, more_left, fewer_left = todo.pop()
            if not len(at):
                continue
            if node < 0:
                yield -1 - node, at
                continue
            over = counts[at, self.letter[node]].astype(np.int16) - self.cut[node]
            low, high = fewer_left - np.maximum(over, 0), more_left - np.maximum(1 - over, 0)
            for child, left, ups, downs in ((self.lower[node], low, more_left, low), (self.upper[node], high, high, fewer_left)):
                ok = left >= 0
                todo.append((child, at[ok], ups[ok], downs[ok]))


def _place(trees: dict[int, Tree]):
    """Deal each word to its own cell, and to those of its length and one letter more that an edit can reach."""
    def place(batches):
        for batch in batches:
            out = []
            for length, rows in batch.groupby(batch.word.str.len()):
                counts = _letter_counts(_letters(rows.word))
                for wanted, size, more, fewer in ((False, length, 0, 0), (True, length, 1, 1), (True, length + 1, 1, 0)):
                    if size in trees:
                        out += [rows.iloc[at].assign(size=size, leaf=leaf, wanted=wanted)
                                for leaf, at in trees[size].reach(counts, more, fewer)]
            yield pd.concat(out)[["size", "leaf", "wanted", "word", "n"]] if out else pd.DataFrame(
                {"size": [], "leaf": [], "wanted": [], "word": [], "n": []})
    return place


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters become equal when one letter is replaced, or one is left out of ``long``."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    same = np.ones((len(short), 1), bool)
    front = np.logical_and.accumulate(np.hstack([same, short == long[:, :-1]]), 1)
    back = np.logical_and.accumulate(np.hstack([same, (short == long[:, 1:])[:, ::-1]]), 1)[:, ::-1]
    return (front & back).any(1)


def _presence(counts: np.ndarray) -> np.ndarray:
    """A bit for each letter in the word; one edit flips two of them at most."""
    bits = np.uint64(1) << (np.arange(90) % 64).astype(np.uint64)
    return np.bitwise_xor.reduce(np.where(counts > 0, bits, np.uint64(0)), 1)


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of words in one cell that are one edit apart, each pair in both directions."""
    held, seeking, found = rows[~rows.wanted].reset_index(drop=True), rows[rows.wanted], []
    if len(held):
        letters = _letters(held.word)
        counts = _letter_counts(letters)
        tree, leaves = Tree.build(counts, LEAF)
        present = _presence(counts)
        for length, wanted in seeking.groupby(seeking.word.str.len()):
            asked = _letters(wanted.word)
            asked_counts = _letter_counts(asked)
            asked_present, words, n = _presence(asked_counts), wanted.word.to_numpy(), wanted.n.to_numpy()
            same = length == letters.shape[1]
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for leaf, at in tree.reach(asked_counts, 1, 1 if same else 0):
                for block in np.array_split(leaves[leaf], 1 + len(leaves[leaf]) // 1024):  # words with equal counts share a leaf
                    for part in np.array_split(at, 1 + len(at) // 4096):
                        x, y = np.nonzero(np.bitwise_count(asked_present[part][:, None] ^ present[block]) <= 2)
                        ok = _one_edit(asked[part[x]], letters[block[y]])
                        a.append(part[x[ok]])
                        b.append(block[y[ok]])
            a, b = np.concatenate(a), np.concatenate(b)
            other, other_n = held.word.to_numpy()[b], held.n.to_numpy()[b]
            found.append(pd.DataFrame({"word": words[a], "n": n[a], "near": other, "near_n": other_n}))
            if not same:  # words of one length look for each other, others only once
                found.append(pd.DataFrame({"word": other, "n": other_n, "near": words[a], "near_n": n[a]}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n": [], "near": [], "near_n": []})


def near_words(words: DataFrame, *, cell: int = CELL) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word`` strings of ``LETTERS`` in lower case and their number ``n``.  Returns (``word``, ``n``,
    ``near``, ``near_n``).  At most about ``SAMPLE`` words, picked by hash, place the cuts between cells; all words are then dealt and compared.
    """
    total = words.count()
    sampled = words.where(F.pmod(F.xxhash64("word"), F.lit(1 + total // SAMPLE)) == 0).select("word").toPandas().word
    trees = {int(length): Tree.build(_letter_counts(_letters(some)), cell * len(sampled) / total)[0]
             for length, some in sampled.groupby(sampled.str.len())}
    for length, in words.select(F.length("word")).distinct().collect():
        trees.setdefault(length, Tree([], [], [], [], -1, 1))  # too few words of this length to be in the sample
    pairs = "word string, n long, near string, near_n long"
    return words.select("word", "n").mapInPandas(_place(trees), "size int, leaf int, wanted boolean, word string, n long") \
        .groupBy("size", "leaf").applyInPandas(_near, pairs)


def spelling_variants(words: DataFrame, *, factor: int = 2, cell: int = CELL) -> DataFrame:
    """Map every word to the more frequent spelling that it is probably a variant of.

    ``words`` is a table of (``word``, ``n``) as ``count_words`` gives it.  A word's ``form`` is the most frequent word one edit away
    (the first by code points, if several are), if it is at least ``factor`` times as frequent, else null.  ``root`` is reached by going
    from form to form; a word without a form is its own root.  Also returns ``form_n`` and ``n_near``, the
    number of words one edit away.  Without words there are no rows.
    """
    if factor <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = materialise(words, "words")
    near = near_words(words, cell=cell).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = F.when(-F.col("best.less") >= factor * F.col("n"), F.col("best"))
    judged = materialise(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), found["near"].alias("form"), (-found["less"]).alias("form_n")), "forms")

    # each round doubles the way that every word has gone; frequencies double from form to form, so there are few
    ways = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialise(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if ways.where("next is not null").isEmpty():
            break
        ways = ways.drop("next")
    return judged.join(ways.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
