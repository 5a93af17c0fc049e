"""Token counts, exact clusters and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from smogwatch.llm import centroids, dialogue, tokencounts


# --- token counts ---------------------------------------------------------------------------

def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = ["", None, "Two words", "Two \n\t words", "two words", "<|endoftext|> inside", "<|ENDOFTEXT|>", "don't é é 12,5 €",
         "line\r\nline\n\n\nline", " ", " no-break space", "long " * 60_000, "x" * 50_000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, scratch, name):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "x"), (2, "Two words", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, content string")
    found = tokencounts.count_tokens(frame, tokenizer_path(name), scratch, limit=3)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer_path(name))
        encode = lambda text: library.encode(text, add_special_tokens=False).ids
    want = Counter()
    for i, text, _ in rows:
        n = len(encode(text or ""))
        want[(i, len((text or "").encode()), n, n > 3)] += 1
    assert Counter(map(tuple, found.collect())) == want
    assert tokencounts.count_tokens(frame.where("false"), tokenizer_path(name)).count() == 0


def test_only_new_texts_are_encoded(spark, scratch):
    path, schema = tokenizer_path("word_bpe_49k.json"), "doc_id long, text string"
    cache = f"{scratch}/{tokencounts.tokenizer_digest(path)}"
    first = tokencounts.count_tokens(spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], schema), path, scratch)
    assert {r.doc_id: r.n_tokens for r in first.collect()} == {1: 2, 2: 2, 3: 1}
    assert spark.read.parquet(cache).count() == 2  # white space makes no difference to this tokenizer
    spark.createDataFrame([(tokencounts.hashlib.sha256(b"known").hexdigest(), 77)], tokencounts.COUNTS).write.mode(
        "append").parquet(cache)
    again = tokencounts.count_tokens(spark.createDataFrame([(1, "a b"), (4, "known"), (5, "new")], schema), path, scratch)
    assert {r.doc_id: r.n_tokens for r in again.collect()} == {1: 2, 4: 77, 5: 1}  # a stored count is taken as it is
    assert spark.read.parquet(cache).count() == 4


# --- clusters -------------------------------------------------------------------------------

def plain_clusters(rows, k, rounds, seed, width):
    points = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
              if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest()))[:k]
    middles = [v for _, v in start]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles)) for _, v in points]

    for _ in range(rounds):
        chosen = assigned()
        for c in range(len(middles)):
            own = [v for (_, v), (_, to) in zip(points, chosen) if to == c]
            if own:
                middles[c] = [sum(column) // len(own) for column in zip(*own)]
    chosen = assigned()
    inertia = Counter()
    for distance, c in chosen:
        inertia[c] += distance
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    return Counter((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for (i, _), (d, c) in zip(points, chosen))


@pytest.mark.parametrize("k", [1, 2, 8, 23])
def test_clusters_are_exact(spark, k):
    rng = random.Random(k)
    rows = [(i, [rng.choice([-1.5, -0.001, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(300)]
    rows += rows[:40] + [(400 + i, [0.25] * 6) for i in range(30)]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [float("nan")] * 6),
             (905, [float("inf")] + [0.0] * 5), (None, [0.1] * 6)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(frame, clusters=k, rounds=4, seed=5, components=6)
    assert Counter(map(tuple, found.collect())) == plain_clusters(rows, k, 4, 5, 6)


def test_few_vectors_give_few_clusters(spark):
    schema = "vec_id long, embedding array<double>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    one = centroids.cluster_vectors(spark.createDataFrame([(1, [100000.0, -100000.0]), (2, [1e30, 0.0])], schema), components=2)
    assert [(r.vec_id, r.cluster, r.distance) for r in one.collect()] == [(1, 0, 0)]


def test_tree_search_equals_full_comparison():
    rng = np.random.default_rng(2)
    middles = rng.integers(-3, 4, (200, 3))
    points = rng.integers(-4, 5, (3000, 3))
    chosen, distance = centroids.nearest_centroids(points, middles, centroids.vantage_tree(middles))
    every = ((points[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


# --- conversations --------------------------------------------------------------------------

def plain_repair(rows):
    """Faults and the least cheapest script, by trying all edits from the last turn back.

    rows: (turn, role, text), in order."""
    seen, marks = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        marks.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}
    for (_, role, _), mark in zip(reversed(rows), reversed(marks)):
        behind, best = best, {}
        for last, then in following.items():
            ways = [(4 + behind[last][0], "D" + behind[last][1])]
            if mark not in ("blank", "duplicate"):
                more = 3 * (mark == "truncated")
                ways.append((3 + more + behind[then][0], "R" + behind[then][1]))
                if role[:1] == then or (last, role[:1]) == ("", "s"):
                    ways.append((more + behind[role[:1]][0], "K" + behind[role[:1]][1]))
            best[last] = min(ways)
        for _ in range(4):
            best = {last: min(way, (3 + best[following[last]][0], "I" + best[following[last]][1])) for last, way in best.items()}
    cost, script = best[""]
    lines, waiting, last = [], iter(rows), ""
    for letter in script:
        _, role, text = (None, "", "") if letter == "I" else next(waiting)
        if letter != "D":
            role = role if letter == "K" else {"u": "user", "a": "assistant"}[following[last]]
            last = role[:1]
            lines.append(f"{role}:{text}")
    numbers = [turn for turn, *_ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(marks.count, ("blank", "duplicate", "truncated")), illegal, cost, script,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(rng, count):
    """Turns made up for this test, many of them broken."""
    turn, rows = 0, []
    for _ in range(count):
        turn += rng.choice([0, 1, 1, 1, 4])
        rows.append((None if rng.random() < 0.05 else turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                     rng.choice(["Yes.", "no", "Why?\n", " \n", "", "A longer answer!", "cut of", f"{rng.random()}."])))
    return rows


def test_repairs_are_cheapest(spark):
    rng = random.Random(11)
    table = {i: made_up_turns(rng, rng.randint(1, 9)) for i in range(400)} | {
        1000: made_up_turns(rng, 700), 1001: [(i, "user", f"{i}.") for i in range(300)], None: made_up_turns(rng, 5)}
    rows = [(i, *row, "x") for i, turns in table.items() for row in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {row.conv_id: tuple(row)[1:] for row in dialogue.repair_conversations(frame).collect()}

    def ordered(turns):
        digest = lambda role, text: hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        return sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(r[1], r[2])))

    assert found == {i: plain_repair(ordered(turns)) for i, turns in table.items()}


def test_conversations_without_turns_and_nulls(spark):
    schema = "conv_id long, turn long, role string, text string"
    empty = spark.createDataFrame([], schema)
    assert dialogue.repair_conversations(empty).count() == 0
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.repair_conversations(
        spark.createDataFrame([(2, 5, None, None), (2, None, "user", "Hi.")], schema), ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    repaired = hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    assert found == {1: nothing, None: nothing, 2: (0, 1, 0, 0, 1, 7, "KDI", repaired)}
