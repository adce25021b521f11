"""Text operators against plain Python versions, on made-up documents with odd rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import byte_dedup, decontamination, frames, importance, jaccard_join, line_dedup, passage_dedup
from tests.llm import brute_force

DOC = "doc_id long, text string, lang string, source string, n_chars long, size string, Shard int"


def made_up(seed=3, count=60):
    """Random words with copies, edited copies, shared passages, long words and empty texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdéß", k=draw.randint(1, 4)))
    passage = " ".join(word() for _ in range(45))
    texts = [None, "", " \t\n", "one", "One", "a b c d", "x" * 700, "ab" * 600, "same words " * 90, "z" * 70_000]
    for _ in range(count):
        words = [word() for _ in range(draw.choice([3, 6, 9, 10, 40, 150]))]
        texts.append(" ".join(words))
        if draw.random() < 0.3:
            texts.append(texts[-1])
        if draw.random() < 0.4:
            words[draw.randrange(len(words))] = "edited"
            texts.append("\n".join(words))
        if draw.random() < 0.3:
            texts.append(" ".join(words[:20]) + "  " + passage + "\x0b" + " ".join(words[20:]))
    draw.shuffle(texts)
    return list(enumerate(texts, 5))


def frame(spark, docs):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}", None, "big", 1) for i, t in docs], DOC).repartition(3)


def test_near_duplicates(spark):
    docs = made_up()
    got = jaccard_join.near_duplicates(frame(spark, docs))
    assert {tuple(r) for r in got.collect()} == brute_force.near_duplicates(docs)


def test_near_duplicates_of_small_sets(spark):
    draw = random.Random(1)
    docs = [(i, " ".join(draw.choices("abc", k=draw.randint(1, 14)))) for i in range(300)]
    got = jaccard_join.near_duplicates(frame(spark, docs), n=2)
    sets = {i: brute_force.shingles(t, 2) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {r.doc_id: r.component_id for r in got.collect()} == brute_force.groups(sets, links)


def test_repeated_passages(spark):
    docs = made_up(4)
    got = passage_dedup.remove_repeated_passages(frame(spark, docs))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == brute_force.removed_words(docs)


def test_repeated_bytes(spark):
    docs = made_up(5)
    got = byte_dedup.remove_repeated_bytes(frame(spark, docs))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == brute_force.removed_bytes(docs)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in got.collect())


@pytest.mark.parametrize("sites", [1, 3, 12])
def test_shared_lines(spark, sites):
    rows = [(i, f"only {i}\n common \n\nfew", f"s{i}" if i else None) for i in range(sites)] + [(99, None, "s1"), (0, "only 0", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {(r.doc_id, r.text, r.n_removed) for r in line_dedup.remove_shared_lines(docs, 3).collect()}
    kept = {(i, f"only {i}\n", 2) if sites >= 3 else (i, rows[i][1], 0) for i in range(sites)}
    assert got == kept | {(99, None, 0), (0, "only 0", 0)}


def test_leaks_survive_replaced_words(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch the boxing match"
    words = item.split()
    docs = [(1, "Before: " + item.upper() + "! after"), (2, " ".join("new" if i in (4, 9, 13) else w for i, w in enumerate(words))),
            (3, " ".join(words[:7]) + " something else altogether follows here and goes on"), (4, None), (5, ""), (6, "the")]
    bench = spark.createDataFrame([(8, item), (9, None), (None, "a b"), (8, item), (7, "short")], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.leaked_items for r in decontamination.mark_leaks(docs, bench).collect()}
    assert got == {1: [8], 2: [8], 3: [], 4: [], 5: [], 6: []}
    assert decontamination.mark_leaks(docs, bench.limit(0)).where("size(leaked_items) > 0").count() == 0


def test_long_texts_may_match_at_every_place(spark):
    """Texts and items longer than a piece, with matches at either end, and made-up texts that repeat an item thousands of times."""
    words = [f"w{i}" for i in range(400)]
    bench = spark.createDataFrame([(1, " ".join(words[:10])), (2, " ".join(words[390:])), (3, " ".join(f"v{w}" for w in words)),
                                   (4, " ".join(words[120:136]))], "item_id long, text string")
    texts = [" ".join(words), " ".join(words[10:390]), "a " + " ".join(f"v{w}" for w in words[120:140]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(
        spark.range(4, 8, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit(texts[0][:30]), 3000), "id").alias("text")))
    got = {r.doc_id: r.leaked_items for r in decontamination.mark_leaks(docs, bench).collect()}
    assert got == {0: [1, 2, 4], 1: [4], 2: [3], 3: []} | {i: [1] for i in range(4, 8)}


def test_short_items_are_found_whole(spark):
    bench = spark.createDataFrame([(1, "Seven wise owls"), (2, "owls"), (3, ""), (4, "?!"), (5, "one two three four five six seven")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "There sat seven wise, owls."), (2, "seven owls"), (3, "seven wise"), (4, ""), (5, None), (6, "..."),
                                  (7, "zero one two three four five six seven eight"), (8, "one two three four five six")], "doc_id long, text string")
    got = {r.doc_id: r.leaked_items for r in decontamination.mark_leaks(docs, bench).collect()}
    assert got == {1: [1, 2], 2: [2], 3: [], 4: [], 5: [], 6: [], 7: [5], 8: []}


@pytest.mark.parametrize("run", [passage_dedup.remove_repeated_passages, jaccard_join.near_duplicates, byte_dedup.remove_repeated_bytes])
def test_the_number_of_groups_follows_the_text(spark, monkeypatch, run):
    docs = frame(spark, made_up(6, 30))
    few = sorted(run(docs).collect())
    monkeypatch.setattr(frames, "GROUP_BYTES", 8000)
    assert frames.text_groups(docs) > 8
    assert sorted(run(docs).collect()) == few


def test_held_out_accuracy(spark):
    draw = random.Random(2)
    good = lambda: " ".join(draw.choice(["river", "stone", "meadow", "cloud", "and", "the"]) for _ in range(60))
    bad = lambda: " ".join(draw.choice(["BUY!!", "$$$", "CLICK>>", "the"]) for _ in range(60))
    docs = spark.createDataFrame([(i, bad() if i % 4 == 0 else good()) for i in range(800)] + [(None, None)], "doc_id long, text string")
    known = spark.createDataFrame([(i,) for i in range(0, 400) if i % 4], "doc_id long")
    kept = {r.doc_id: r.kept for r in importance.resample(docs, known).collect()}
    new = range(400, 800)
    assert sum(kept[i] == (i % 4 > 0) for i in new) >= 0.97 * len(new)
    assert importance.resample(docs, known, share=0.25).where("kept").count() == 200


def test_short_texts_are_judged_with_their_sampling_error(spark):
    draw = random.Random(4)
    good = lambda: " ".join(draw.choice(["river", "stone", "meadow", "cloud", "and", "the"]) for _ in range(60))
    bad = lambda: " ".join(draw.choice(["BUY!!", "$$$", "CLICK>>", "the"]) for _ in range(60))
    short = dict(enumerate(["the", "and the", "The", "a", "", None], 1000))
    docs = spark.createDataFrame([(i, bad() if i % 4 == 0 else good()) for i in range(800)] + [*short.items()], "doc_id long, text string")
    known = spark.createDataFrame([(i,) for i in range(0, 400) if i % 4], "doc_id long")
    kept = {r.doc_id: r.kept for r in importance.resample(docs, known).collect()}
    assert all(kept[i] for i in short)
    assert not any(kept[i] for i in range(0, 800, 4))


def test_one_harmful_word_in_a_good_text(spark):
    draw = random.Random(3)
    plain = ["river", "stone", "meadow", "cloud", "and", "the", "old", "bridge"]

    def text(i):  # made up for the test: "blorg" stands for an insult, and so does the pair "old stone"
        words = [draw.choice(plain[:-2]) for _ in range(300)]
        if i % 5 == 0:
            words[draw.randrange(300)] = "Blorg!" if i % 2 else "old stone"
        return " ".join(words + ["stone bridge, old"])
    docs = spark.createDataFrame([(i, text(i)) for i in range(1000)] + [(None, None)], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(600) if i % 5], "doc_id long")
    harmful = spark.createDataFrame([(i,) for i in range(0, 600, 5)], "doc_id long")
    kept = {r.doc_id: r.kept for r in importance.resample(docs, good, harmful).collect()}
    assert not any(kept[i] for i in range(600, 1000, 5))
    assert sum(kept[i] for i in range(600, 1000) if i % 5) >= 0.97 * 320


@pytest.mark.parametrize("run", [jaccard_join.near_duplicates, passage_dedup.remove_repeated_passages, byte_dedup.remove_repeated_bytes,
                                 lambda d: line_dedup.remove_shared_lines(d, 2), lambda d: importance.resample(d, d)])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], DOC)).count() == 0
