"""Mixing, web archives, URL rules, vectors, components and the pipeline against plain versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from smogwatch.llm import mixing, neighbours, urlfilter, warc
from smogwatch.llm.components import connected_components


def plain_targets(sizes):
    names = sorted(k for k in sizes if k is not None) + [None] * (None in sizes)
    weight = {k: (5, 2, 1)[i % 3] for i, k in enumerate(names)}
    target, free, whole = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        left, total = whole - sum(target.values()), sum(weight[k] for k in free)
        full = {k for k in free if left * weight[k] / total > 2 * sizes[k]}
        target |= {k: 2 * sizes[k] if full else left * weight[k] / total for k in full or free}
        free -= full or free
    return target


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(4)
    sources = ["b", "a", None, "c", "", "d"]
    rows = [(i, "w " * int(rng.integers(0, 900)), sources[min(5, int(rng.exponential(1.5)))], "x") for i in range(600)]
    rows += [(7, None, "a", "x"), (None, "a b", "only", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    found = mixing.mix_documents(frame).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").split())) for i, t, *_ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes)
    by_source = {r.source_size: r.target for r in found}
    assert all(abs(by_source[sizes[s]] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes)
    taken = Counter()
    for r in found:
        taken[r.source_size] += r.taken
    assert all(abs(taken[sizes[s]] - want[s]) <= 0.02 * want[s] + mixing.BLOCK_WORDS for s in sizes)
    assert Counter(map(tuple, mixing.mix_documents(frame).collect())) == Counter(map(tuple, found))
    assert mixing.mix_documents(frame.where("false")).count() == 0
    assert [r.taken for r in mixing.mix_documents(frame.where("text IS NULL")).collect()] == [0]


def test_mix_takes_small_sources_spread_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 256)
    rows = [(i, "large", 200) for i in range(100)] + [(1000 + i, "small", 3) for i in range(30)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    for source, target in (("large", 1.5 * 20090 - 180), ("small", 180)):
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= mixing.BLOCK_WORDS


def test_many_small_sources_come_near_their_targets(spark):
    rows = [(i, f"s{i}", 12) for i in range(500)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert sum(r.taken for r in found) == 9000 and all(abs(r.taken - r.target) <= 1 for r in found)


def test_block_quotas_follow_highest_quotients(spark):
    shards = [[50.0, 30.0, 20.5, 0.0, 7.1], [float(i * i + 3) * 40 for i in range(40)], [1.0] * 9]
    rows = [(s, f"{i:02}", t) for s, targets in enumerate(shards) for i, t in enumerate(targets)]
    found = {(r.shard, r.source): r.blocks for r in mixing.block_quotas(
        spark.createDataFrame(rows, "shard long, source string, target double"), 8).collect()}
    for s, targets in enumerate(shards):
        won = [0] * len(targets)
        for _ in range(round(sum(targets) / 8)):
            won[max(range(len(won)), key=lambda i: (targets[i] / (2 * won[i] + 1), -i))] += 1
        assert [found.get((s, f"{i:02}"), 0) for i in range(len(won))] == won


def test_archives_round_trip(spark):
    page = "<p>" + "long enough to be shared " * 8
    rows = [(5, "http://b.example.com/x", page), (3, "http://a.example.com/", page), (9, None, page), (4, "u", "short"),
            (6, "http://a.example.com/", "short"), (7, "http://a.example.com/", None), (None, "n", page), (3, "twice", page),
            (8, "http://c.example.com/\r\nX: y", "é\r\n\r\nWARC/1.1\r\n" * 40)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.archive_pages(frame).collect()

    def want(page_id, html):
        payload = (html or "").encode()
        revisit = html == page and page_id not in (3, None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *(("revisit", 3) if revisit else ("response", None))

    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == Counter(
        want(i, html) for i, _, html in rows)
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys)
    assert warc.archive_pages(frame.where("false")).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8, 13])
def test_merge_of_sorted_runs(count):
    rng = np.random.default_rng(count)
    runs = [sorted((int(x), i) for x in rng.integers(0, 30, int(rng.integers(0, 12)))) for i in range(count)]
    assert [k for k, _ in warc.merged([iter(r) for r in runs])] == sorted(k for run in runs for k, _ in run)


def test_url_verdicts(spark):
    cases = {
        "http://WWW.Example.COM/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://shop.example.com/en/": ("shop.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com": ("com", "", None, "allow"),
        "https://a.net/es/?q": ("a.net", "/es/", "net/es/", "block"),
        "a://b://c/d?e#f": ("b:", "//c/d", None, "allow"),
        "http://casino.example.org/": ("casino.example.org", "/", None, "block"),
        "http://sussex.org/casinos": ("sussex.org", "/casinos", None, "allow"),
        "http://poker.org/bonus": ("poker.org", "/bonus", None, "block"),
        "http://poker.org/poker": ("poker.org", "/poker", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, host string")
    found = urlfilter.judge_urls(frame).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 1.5, (1500, 1))
    vectors[100:140] = vectors[100]
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [float("nan")] * 24), (None, [1.0] * 24), (2080, [None] * 24)]
    frame = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, 20).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    assert set(found.query_id) == set(range(0, 1500, 20))
    recall = []
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        assert np.allclose(group.score, scores[query, group.vec_id]) and (np.diff(group.score) <= 0).all()
        recall.append((group.score >= np.sort(scores[query])[-20] - 1e-9).mean())
    assert np.mean(recall) > 0.9
    few = neighbours.nearest(frame.where("vec_id < 5"), 2).groupBy("query_id").count().collect()
    assert {(r.query_id, r["count"]) for r in few} == {(0, 4), (2, 4), (4, 4)}
    assert neighbours.nearest(frame.where("false"), 20).count() == 0


def test_nearest_of_many_copies_have_the_least_ids(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[200:500] = 3 * vectors[200]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, 20).orderBy("query_id", "rank").toPandas().groupby("query_id").vec_id.apply(list)
    for query in range(200, 500, 20):
        assert found[query] == [i for i in range(200, 222) if i != query][:20]


def test_walks_go_on_while_they_find_nearer_vectors(spark):
    points = neighbours.indexed_vectors(spark.createDataFrame(
        [(i, [float(i + 1), 1.0]) for i in range(9)], "vec_id long, embedding array<float>"), 1)
    node = {r.ids[0]: r.node for r in points.collect()}
    chain = spark.createDataFrame([(node[i], node[i + 1], float(i)) for i in range(8)], neighbours.LINKS)
    found = neighbours.walked(chain.where(F.col("node") == node[0]), chain, points, 1)
    assert node[8] in {r.neighbour for r in found.collect()}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}
    assert found == want


def test_pipeline_stages(spark):
    rng = np.random.default_rng(8)
    words = "the of and to in a is that for it was on are with as house garden river stone cloud paper window".split()
    rows = [(i, " ".join(rng.choice(words, 80)), "en", f"s{i % 3}", 0, "x") for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 0, "x"), (101, None, None, None, None, None), (None, rows[1][1] + " and more of it", "en", None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == corpus_pipeline.COLUMNS
        ids = {r.doc_id for r in docs.collect()}
        assert 101 not in ids and (100 not in ids or name == "quality")
    last = corpus_pipeline.encode(spark, docs, "")
    assert last.count() == docs.count() and last.where(F.size("ids") != F.col("n_tokens")).count() == 0


def test_one_document_of_each_group_stays(spark):
    prose = [" ".join(f"{w}{i}" for w in "the quick brown fox jumps over a lazy dog near the river bank today".split()) for i in range(4)]
    rows = [(1, prose[0]), (1, prose[1]), (1, prose[1]), (2, prose[1]), (None, prose[2]), (None, prose[2]), (None, prose[0]), (3, prose[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        [(1, prose[0]), (1, prose[1]), (None, prose[2]), (3, prose[3])])
