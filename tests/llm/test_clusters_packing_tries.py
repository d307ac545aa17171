"""Clusters, packed sequences and conversation tries against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowdeck.llm.centroid_clusters import cluster_vectors, nearest_centroids, distances
from flowdeck.llm.document_packing import cut_documents, filled_sequences, packing_plan, place_pieces
from flowdeck.llm.prefix_trie import NO_ENDS, prefix_trie


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def clusters_by_brute_force(vectors, clusters, rounds, dims, scale):
    points = {i: [math.floor(scale * float(x)) for x in vector] for i, vector in vectors.items()}
    digest = {i: hashlib.sha256(f"1:{i}".encode()).hexdigest() for i in points}
    centroids = [points[i] for i in sorted(points, key=digest.get)[:clusters]]

    def nearest():
        return {i: min((sum((a - b) ** 2 for a, b in zip(point, centre)), number)
                       for number, centre in enumerate(centroids)) for i, point in points.items()}

    for _ in range(rounds):
        found = nearest()
        for number in range(len(centroids)):
            own = [points[i] for i in points if found[i][1] == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    found = nearest()
    inertia = [sum(d for d, number in found.values() if number == each) for each in range(len(centroids))]
    return {i: (number, distance, inertia[number], sum(inertia),
                hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
            for i, (distance, number) in found.items()}


def test_clusters(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(7, 6))
    vectors = {i: (centres[i % 7] + 0.3 * draw.normal(size=6)).tolist() for i in range(400)}
    vectors |= {400 + i: vectors[i] for i in range(60)}  # equal vectors, equal distances
    vectors |= {500 + i: [float(i % 2)] * 6 for i in range(10)}
    odd = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [1.0] * 5), (904, [float("inf")] * 6), (905, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(5) \
        .withColumns({"cluster": F.lit("clash"), "point": F.lit(1), "distance": F.lit(None)})
    for clusters, rounds in ((5, 3), (16, 2), (1, 1)):
        found = {row.vec_id: tuple(row)[1:] for row in cluster_vectors(frame, clusters, rounds, 6, 8).collect()}
        assert found == clusters_by_brute_force(vectors, clusters, rounds, 6, 8)
    few = cluster_vectors(frame.where("vec_id < 3"), 5, 2, 6, 8)
    assert few.where("distance = 0").count() == 3
    huge = spark.createDataFrame([(1, [1e300] * 6), (2, [-1e300] * 6), (None, [0.0] * 6)], "vec_id long, embedding array<double>")
    assert cluster_vectors(huge, 2, 2, 6, 8).count() == 3
    assert cluster_vectors(frame.limit(0)).count() == 0


def test_pivots_rule_out_far_centroids():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-500, 500, size=(20, 4))
    points = centroids[draw.integers(0, 20, size=1000)] + draw.integers(-5, 5, size=(1000, 4))
    pivots = points[:6]
    _, best, compared = nearest_centroids(points, distances(points, pivots), centroids, distances(centroids, pivots))
    assert (best == ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)).all()
    assert compared < 4 * len(points)


def test_pieces_fill_sequences(spark, docs, no_docs, texts):
    library = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    ids = {i: library.encode(text or "", add_special_tokens=False).ids + [2] for i, text in texts.items()}
    pieces = cut_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"), 256)
    placed = place_pieces(pieces.withColumns({"sequence_id": F.lit("clash"), "_before": F.lit(0)}), 256)
    rows = placed.collect()
    for i, own in ids.items():
        found = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.piece)
        assert np.frombuffer(b"".join(row.ids for row in found), "<u4").tolist() == own
        assert [row.piece for row in found] == list(range(len(found)))
        assert [row.start for row in found] == [sum(row.length for row in found[:k]) for k in range(len(found))]
        assert all(row.length == 256 for row in found[1:]) and len(found) == -(-len(own) // 256)
        assert all(row.length == len(row.ids) // 4 for row in found)
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(sequences.get(row.sequence_id, b"")) // 4  # no gap, no overlap
        sequences[row.sequence_id] = sequences.get(row.sequence_id, b"") + row.ids
    assert max(map(len, sequences.values())) <= 4 * 256
    assert {row.sequence_id: bytes(row.ids) for row in filled_sequences(placed).collect()} == sequences
    assert place_pieces(cut_documents(no_docs, vocabulary_file("byte_bpe_50k.tiktoken"))).count() == 0


def test_plan_uses_every_length_and_wastes_little():
    draw = np.random.default_rng(3)
    for size, wasted in ((200, 0.05), (20_000, 0.01), (2_000_000, 0.001)):
        lengths = np.minimum(draw.lognormal(4.5, 1, size=size).astype(int) + 1, 512)
        counts = np.bincount(lengths, minlength=513)
        plan = packing_plan(counts)
        used = np.zeros_like(counts)
        for pattern, times in plan:
            assert 0 < sum(pattern) <= 512
            np.add.at(used, list(pattern), times)
        assert (used == counts).all()
        assert sum(times for _, times in plan) <= (1 + wasted) * lengths.sum() / 512 + 1
    assert packing_plan(np.zeros(10, dtype=int)) == []


def test_library_and_rank_vocabulary_agree_on_odd_text(spark):
    # Made up: marks, broken words, blanks of all kinds and one very long word.
    odd = ["<|endoftext|>a <|endoftext|>", " 's'S 're ", "\x00\x1c\x85 　 x  \n\n y\t", "a" * 300_000, " " * 300_000,
           "𝟙½²", "é🤝🏽", "\n" * 50_000 + "x"]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    library = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    for row in cut_documents(frame, vocabulary_file("byte_bpe_50k.tiktoken"), 10 ** 6).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(odd[row.doc_id], add_special_tokens=False).ids + [2]


def trie_by_brute_force(conversations):
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = sorted(i for i in own if len(conversations[i]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_conversation_trie(spark):
    draw = random.Random(8)
    # Made-up chats over few different turns, so that many begin alike.
    turns = [("user", "hi"), ("bot", "hi"), ("user", "né?"), ("", ""), ("user", "a longer question")]
    chats = {i: draw.choices(turns, [9, 3, 3, 1, 1], k=draw.choice([0, 1, 1, 2, 3, 5, 8])) for i in range(150)}
    chats |= {200 + i: chats[7] for i in range(40)} | {300: [turns[0]] * 60, 301: [turns[0]] * 61, -5: [turns[0]] * 2}
    rows = [(i, None if at == 0 and i % 2 else at, role or None, text or None)
            for i, chat in chats.items() for at, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4) \
        .withColumns({"path": F.lit("clash"), "rank": F.lit(0), "shard": F.lit(0)})
    every = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    expected = trie_by_brute_force(chats)
    for shard in (1, 2, 7, 2048):
        assert sorted(map(tuple, prefix_trie(frame, every, shard).collect()), key=str) == expected
    lost = frame.withColumn("conv_id", F.lit(None).cast("long"))
    assert prefix_trie(frame.unionByName(lost)).count() == len(trie_by_brute_force({i: c for i, c in chats.items() if c}))
    silent = prefix_trie(frame.limit(0), every.where("conv_id = 3")).collect()
    assert list(map(tuple, silent)) == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
    assert prefix_trie(frame.limit(0)).count() == 0 and len(NO_ENDS) == 64
