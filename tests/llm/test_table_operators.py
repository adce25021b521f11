"""Vectors, mixing, shards and archives, on made-up rows that include odd ones."""

import hashlib
import random
import tempfile
import zlib

import numpy as np
import pandas as pd

from gridpulse.llm import mixing, sharding, vector_join, warc
from tests.llm import brute_force


def test_linked_vectors(spark):
    draw = random.Random(6)
    base = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(12)]
    rows = [[x + draw.gauss(0, draw.choice([0, 0.1, 0.3])) for x in draw.choice(base)] for _ in range(150)]
    rows += [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    rows = list(enumerate(rows + rows[-6:], 3))
    got = vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in got.collect()} == brute_force.linked_vectors(rows)


def test_no_vectors(spark):
    assert vector_join.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_cells_share_every_close_pair(spark, monkeypatch):
    """Many pivots and small blocks change nothing."""
    monkeypatch.setattr(vector_join, "BLOCK", 40)
    monkeypatch.setattr(vector_join.math, "ceil", lambda x: 9 if 0 < x < 1 else int(-(-x // 1)))
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1) for _ in range(3)]) for i in range(300)]
    got = vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in got.collect()} == brute_force.linked_vectors(rows)


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    docs = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", "b", "b", "c", None])) for i in range(900)] + [(None, None, "d")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as Copies", "2 as target")
    rows = mixing.mix_sources(frame, (5, 2, 1), share=1.5, max_epochs=2).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(frame.repartition(7), (5, 2, 1), share=1.5, max_epochs=2).collect()))
    size = {s: sum(len((t or "").split()) for _, t, x in docs if x == s) for s in ("a", "b", "c", "d", None)}
    # the sources in order: a, b, c, d, none; redistribute by hand until no source is above twice its size
    weight, target, left = dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2))), {}, 1.5 * sum(size.values())
    while over := [s for s in weight if s not in target and left * weight[s] / sum(w for x, w in weight.items() if x not in target) >= 2 * size[s]]:
        target |= {s: 2 * size[s] for s in over}
        left = 1.5 * sum(size.values()) - sum(target.values())
    rest = sum(w for s, w in weight.items() if s not in target)
    target |= {s: left * w / rest for s, w in weight.items() if s not in target}
    for s in weight:
        own = [r for r in rows if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == size[s] and 0 <= r.copies <= 2 for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - target[s]) <= 20


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(4)
    docs = [(i // 2, "é" * draw.randint(0, 90)) for i in range(1500)] + [(None, None), (3, "x" * 500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'old' as SHARD")
    rows = sharding.shard_by_bytes(frame, 7).collect()
    assert len(rows) == len(docs)
    total, sizes = sum(r["size"] for r in rows), []
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes.append(sum(r["size"] for r in own))
    assert sum(sizes) == total and max(abs(s - total / 7) for s in sizes) <= 516
    assert all(r["size"] == len((r.text or "").encode()) + 16 and r.text_crc32 == zlib.crc32((r.text or "").encode()) for r in rows)
    assert sharding.shard_by_bytes(frame.limit(0), 7).count() == 0


def test_archive_round_trip(spark):
    page = "<p>ü\r\n\r\n</p>" * 20
    pages = [(4, "http://a.example/?q=ä b\r\nX: 1", page), (2, None, page), (9, "http://b.example", page), (5, "u", None), (6, "u", ""),
             (7, "u", "short"), (8, "u", "short"), (1, "u", "y" * 300_000)]
    folder = tempfile.mkdtemp() + "/archive"
    index = warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder, frame_bytes=5000)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert len(got) == index.count() == len(pages)
    for page_id, _, html in pages:
        row, data = got[page_id], (html or "").encode()
        copy = page_id in (4, 9)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to, row.html) == (("revisit", 2, None) if copy else ("response", None, html or ""))
    for bundle, in index.select("bundle").distinct().collect():
        frames = {(r.frame_start, r.frame_bytes) for r in index.where(index.bundle == bundle).collect()}
        sizes = [packed for packed, _ in warc.seek_table(bundle)]
        assert sorted(frames) == [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def test_vectors_are_sent_to_their_cells_in_bounded_pieces(monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 10)
    draw = np.random.default_rng(3)
    batch = pd.DataFrame({"id": range(40), "copies": 1, "vector": list(draw.normal(size=(40, 8)))})
    sent = list(vector_join._deal(vector_join._unit(list(draw.normal(size=(16, 8)))), 2.0)([batch]))
    assert max(map(len, sent)) == 10
    home = pd.concat(sent).query("home")
    assert sorted(home.id) == list(range(40)) and sum(map(len, sent)) > 80
