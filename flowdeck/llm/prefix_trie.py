"""The trie of shared conversation beginnings.

Every distinct sequence of first turns is a node; its members are the
conversations that start with it. The trie shows how much of a chat corpus is
told again and again, and how many tokens a shared prefix saves.

Equal conversations are collapsed first. The others are put in the order of
their turns, which keeps the members of every node together, and cut into
shards of ``SHARD`` neighbours, however common a first turn is. A shard keeps
vertical bitmaps: for each (position, turn) the set of its conversations with
that turn there. A node's children come from intersecting its own bitmap with
the bitmaps of the next position, its size from counting bits, and its smallest
member from the lowest bit. Only nodes on the border between shards are known in
part; their parts are added up afterwards. Texts are reduced to 128-bit digests
at the very start and never shuffled.

A conversation's digests (24 bytes a turn) must fit in one task. Ids of equal
conversations are hashed as one sorted stream, in constant memory.

Defined results: a null role or text counts as an empty one. Turns are ordered
by ``turn``, nulls first, and equal numbers by the digests of their words, so
repeated rows are turns of their own. Rows without a conversation id are left
out. An empty table gives an empty result, other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowdeck.operators.ranking import global_rank
from flowdeck.sinks.tables import stage

SHARD = 2048
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
NODE_TYPES = {name: {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind]
              for name, kind in (field.split() for field in NODE.split(", "))}
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: per conversation the digests and byte lengths of its turns, in order.

    ``conversations`` can name further ids (``conv_id``) that have no turns.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").alias("at"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).alias("n")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # Nulls are not collected, so a conversation without turns gets an empty path.
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("path")) \
        .select("conv_id", F.transform("path", lambda turn: turn.dropFields("at")).alias("path"))


def _end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal ``a, b``: smallest id, number of ids, and the hash of all, in the order given."""
    open_run, state = None, None

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.string()))],
            ["conv_id", "copies", "ends_sha256"])

    for batch in batches:
        done = []
        a, b, ids = (batch.column(name).to_numpy() for name in ("a", "b", "conv_id"))
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else []
        for start, stop in zip(starts, [*starts[1:], len(a)]):
            run, listed = (a[start], b[start]), ",".join(map(str, ids[start:stop])).encode()
            if run != open_run:
                if state:
                    done.append((state[0], state[1], state[2].hexdigest()))
                open_run, state = run, [int(ids[start]), 0, hashlib.sha256()]
            else:
                listed = b"," + listed
            state[1] += int(stop - start)
            state[2].update(listed)
        yield finished(done)
    if state:
        yield finished([(state[0], state[1], state[2].hexdigest())])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``conv_id, path, copies, ends_sha256``: every distinct path once, with the smallest id of its conversations."""
    ends = (paths.select(F.xxhash64("path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b"), "conv_id")
            .repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_end_lists, "conv_id long, copies long, ends_sha256 string"))
    return paths.join(ends, "conv_id")


def shared_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many first rows two arrays have in common."""
    n = min(len(one), len(other))
    differ = np.flatnonzero((one[:n] != other[:n]).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _prefix_keys(path: np.ndarray, length: int) -> list[bytes]:
    """Keys of the first 0, 1, ... ``length`` turns of ``path``."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for turn in path[:length]:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def shard_nodes(paths: list[np.ndarray], sizes: list[np.ndarray], ids: np.ndarray, copies: np.ndarray, ends: list[str],
                before: np.ndarray | None, after: np.ndarray | None) -> list[list]:
    """The trie nodes of neighbouring distinct ``paths``, as columns of ``NODE`` without the shard.

    ``before`` and ``after`` are the paths next to these. Nodes that they share
    get a key. What belongs to a node once, whatever the number of shards, is
    counted in its first shard only.
    """
    count = len(paths)
    bits = np.empty(count, dtype=np.int64)
    bits[np.argsort(ids, kind="stable")] = np.arange(count)  # the lowest bit of a set is its smallest id
    row_of = np.argsort(bits)
    lengths = np.array([len(path) for path in paths])
    # Postings for every (position, turn) that several conversations have.
    where = np.concatenate([np.arange(n) for n in lengths]) if count else np.empty(0, np.int64)
    turns = np.column_stack([where, np.concatenate(paths)]) if len(where) else np.empty((0, 3), np.int64)
    _, codes, often = np.unique(turns, axis=0, return_inverse=True, return_counts=True)
    codes = codes.ravel()
    owner = np.repeat(np.arange(count), lengths)
    postings: dict[int, int] = {}
    for at in np.flatnonzero(often[codes] > 1):
        postings[codes[at]] = postings.get(codes[at], 0) | (1 << int(bits[owner[at]]))
    starts = np.cumsum(lengths) - lengths
    # Copies are kept bit by bit too, so the conversations of a set are counted in a few steps.
    planes = [sum(1 << int(bits[i]) for i in np.flatnonzero((copies >> k) & 1))
              for k in range(int(copies.max()).bit_length())]

    first_keys = [] if before is None else _prefix_keys(paths[0], shared_length(before, paths[0]))
    last_keys = [] if after is None else _prefix_keys(paths[-1], shared_length(paths[-1], after))
    first_bit, last_bit = 1 << int(bits[0]), 1 << int(bits[-1])

    nodes: list[list] = []
    stack = [((1 << count) - 1, 0, -1, 0)]
    while stack:
        members, depth, parent, size = stack.pop()
        known_before = depth < len(first_keys) and bool(members & first_bit)
        known_after = depth < len(last_keys) and bool(members & last_bit)
        key = first_keys[depth] if known_before else last_keys[depth] if known_after else None
        own = row_of[(members & -members).bit_length() - 1]
        n_convs = sum((members & plane).bit_count() << k for k, plane in enumerate(planes))
        at, end, children, childless, left = len(nodes), None, 0, not known_after, members
        while left:
            lowest = left & -left
            row = row_of[lowest.bit_length() - 1]
            if lengths[row] == depth:  # only one distinct path ends here
                end, left = ends[row], left ^ lowest
                continue
            child = members & postings.get(codes[starts[row] + depth], lowest)
            left &= ~child
            stack.append((child, depth + 1, at, int(sizes[row][depth])))
            childless = False
            children += not (depth + 1 < len(first_keys) and child & first_bit)
        above = nodes[parent] if parent >= 0 else None
        nodes.append([key, above and above[0], int(ids[own]), depth, above[2] if above and above[0] is None else None,
                      n_convs, children, int(childless), n_convs * size - (0 if known_before else size), end, parent])
    for node in reversed(nodes):  # children come after their parents
        if node[-1] >= 0:
            nodes[node[-1]][7] += node[7]
            nodes[node[-1]][8] += node[8]
    return [list(column) for column in zip(*nodes)][:-1]


def _digests(column: pa.ChunkedArray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per row of ``path`` its digests (two columns) and its byte lengths."""
    column = column.combine_chunks()
    flat = column.flatten()
    a, b, n = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "n"))
    bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])[1:-1]
    return np.split(np.column_stack([a, b]).astype(np.int64), bounds), np.split(n.astype(np.int64), bounds)


def _shard_table(table: pa.Table) -> pa.Table:
    table = table.sort_by("rank")
    paths, sizes = _digests(table["path"])
    shard = table["shard"][0].as_py()
    own = np.flatnonzero(table["home"].to_numpy() == shard)
    if not len(own):  # the last path was shown to a shard behind the end
        return pa.table({name: pa.array([], kind) for name, kind in NODE_TYPES.items()})
    first, last = int(own[0]), int(own[-1])
    columns = shard_nodes(
        paths[first:last + 1], sizes[first:last + 1], table["conv_id"].to_numpy()[own], table["copies"].to_numpy()[own],
        table["ends_sha256"].to_pylist()[first:last + 1], paths[first - 1] if first else None,
        paths[last + 1] if last + 1 < len(paths) else None)
    return pa.table({name: pa.array(column, kind) for column, (name, kind) in zip(
        [[shard] * len(columns[0]), *columns], NODE_TYPES.items())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    A node is named by ``conv_id``, its smallest member, and ``depth``, its
    number of turns. ``n_convs`` counts its members, ``n_children`` its
    children and ``n_leaves`` the childless nodes of its subtree.
    ``saved_tokens`` adds up the bytes of repeated turns over its subtree, and
    ``ends_sha256`` hashes the ids of members that end here.
    """
    distinct = stage(distinct_paths(stage(turn_paths(turns, conversations), "turn_paths")), "distinct_paths")
    rank = F.col("rank") - 1
    ranked = global_rank(distinct, [F.col("path")]).select("*", F.floor(rank / shard_size).cast("long").alias("home"))
    # The first and last path of a shard are also shown to the shard next to it.
    beside = F.when((rank % shard_size == 0) & (rank > 0), F.col("home") - 1)
    ahead = F.when(rank % shard_size == shard_size - 1, F.col("home") + 1)
    dealt = ranked.select("*", F.explode(F.array_compact(F.array("home", beside, ahead))).alias("shard"))
    nodes = stage(dealt.groupBy("shard").applyInArrow(_shard_table, NODE), "trie_nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    borders = nodes.where("key IS NOT NULL")
    merged = stage(borders.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                                              F.max("depth").alias("depth"), F.max("ends_sha256").alias("ends_sha256"), *sums),
                   "border_nodes")
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Names go to the shards first: the root's children then meet it shard by shard, not all in one task.
    by_shard = borders.select("shard", F.col("key").alias("parent_key")).distinct().join(names, "parent_key")
    inner = nodes.where("key IS NULL")
    result = (inner.where("parent_key IS NULL").select(COLUMNS)
              .unionByName(inner.where("parent_key IS NOT NULL").drop("parent_conv_id")
                           .join(by_shard, ["shard", "parent_key"]).select(COLUMNS))
              .unionByName(merged.join(names, "parent_key", "left").select(COLUMNS)))
    return result.fillna(NO_ENDS, "ends_sha256")
