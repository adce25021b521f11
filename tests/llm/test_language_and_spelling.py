"""Language scores, spelling variants and periodic runs against plain Python versions, on made-up texts with odd rows."""

import random
import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import language_model, periodic_runs, spelling

DOC = "doc_id long, text string, word string, runs string, Score int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own", 1) for i, t in enumerate(texts)], DOC).repartition(3)


def scores(texts, learn):
    """The same model with exact sets instead of a filter."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    single = Counter(w for ws, ok in zip(words, learn) if ok for w in ws)
    pairs = Counter(p for ws, ok in zip(words, learn) if ok for p in zip([0, *ws], ws))
    before = {**single, 0: sum(learn)}
    total, out = single.total(), []
    middle = lambda n: (2 ** (n.bit_length() - 1) + 2 ** n.bit_length() - 1) / 2 if n else 0
    for ws in words:
        share = [(single[w] + 0.1) / (total + 0.1 * (len(single) + 1)) for w in ws]
        score = sum(log10((min(middle(pairs[p]), single[p[1]]) + language_model.PRIOR * s) / (before.get(p[0], 0) + language_model.PRIOR))
                    for p, s in zip(zip([0, *ws], ws), share))
        out.append((len(ws), sum(single[w] > 0 for w in ws), total, sum(map(log10, share)), score))
    return out


@pytest.mark.parametrize("sizes", [{}, {"part_bytes": 4000, "block_bytes": 6000}])
def test_language_scores(spark, sizes):
    draw = random.Random(1)
    texts = [None, "", " \n", "Word WORD", "x" * 9000] + [" ".join(draw.choices(["a", "b", "c", "Dé", "e" * 20, str(i)], k=i)) for i in range(150)]
    texts += texts[-20:]
    scored = language_model.score_texts(frame(spark, texts), F.col("doc_id") % 7 == 0, **sizes)
    assert scored.columns == ["doc_id", "text", "word", "runs", *language_model.ADDED]
    got = [tuple(r) for r in scored.orderBy("doc_id").select("n_tokens", "n_known", "train_tokens", "base_score", "score").collect()]
    want = scores(texts, [i % 7 > 0 for i in range(len(texts))])
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-6 for g, w in zip(got, want))
    # the filter takes a few pairs for known ones, and never misses one
    assert all(w[4] - 1e-6 <= g[4] for g, w in zip(got, want))
    assert sum(g[4] - w[4] for g, w in zip(got, want)) < 0.02 * sum(g[0] for g in got)


def test_nothing_to_learn_from(spark):
    rows = language_model.score_texts(frame(spark, ["a b", None]), F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.score, 9)) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert language_model.score_texts(frame(spark, ["a"]).limit(0), F.lit(False)).count() == 0


def variants(count):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    around = {a: [b for b in count if near(a, b)] for a in count}
    best = {a: min(bs, key=lambda b: (-count[b], b)) for a, bs in around.items() if bs}
    form = {a: b for a, b in best.items() if count[b] >= 2 * count[a]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(a, form.get(a), root(a), count[a], len(around[a]), count.get(form.get(a))) for a in count}


@pytest.mark.parametrize("cell", [8, 10_000])
def test_spelling_variants(spark, cell):
    draw = random.Random(2)
    some = {"".join(draw.choices("abcÿ", k=draw.randint(5, 8))) for _ in range(250)} | {"ababab", "bababa", "aabbba", "ababa" * 5}
    words = list(some) + ["house", "houses", "hause", "hous", "Mouse"]
    texts = [f"{w.upper() if w.isascii() else w}, {w}-{w}" for w in words for _ in range(draw.choice([0, 1, 2, 5, 11]))]
    texts += [None, "", "1234567 %%%%%%%", "rare1rare"]
    docs = frame(spark, texts)
    count = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").lower()) if len(w) >= 5)
    got = spelling.spelling_variants(spelling.count_words(docs), cell=cell)
    assert {tuple(r) for r in got.collect()} == variants({w: n for w, n in count.items() if n >= 3})


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.count_words(frame(spark, ["few", None]))).count() == 0


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def test_periodic_runs(spark):
    draw = random.Random(3)
    texts = [None, "", "one", "ha " * 5, "ha\t" * 6, "a b " * 3000, "a  b\n" * 4 + "a", "Ha ha " * 4]
    for _ in range(120):
        phrase = draw.choices("abc", k=draw.randint(1, 7))
        texts.append(" ".join(draw.choices("abcd", k=draw.randint(0, 30)) + phrase * draw.randint(2, 7) + phrase[:2] + draw.choices("ab", k=9)))
    found = periodic_runs.collapse_runs(frame(spark, texts))
    assert found.columns == ["doc_id", "text", "word", "Score", "runs", "collapsed"]
    for row in found.collect():
        words = (texts[row.doc_id] or "").split()
        want = runs_of(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(found.limit(0)).count() == 0
