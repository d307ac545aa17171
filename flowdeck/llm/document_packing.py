"""Pack tokenised documents into few training sequences of a fixed length.

Documents become token ids with an end mark, and only those longer than a
sequence are cut. What matters for packing is how many pieces there are of each
length, a histogram that is small however large the corpus is. All patterns of
two or three lengths that fill a sequence exactly are enumerated. Non-negative
least squares finds how often to use each pattern so that the histogram is
used up; the counts are rounded. Lengths that remain are combined by best fit,
still as patterns with counts. Every piece then looks up its place from its
number among the pieces of its length, so no piece is ever compared with another.

Defined results: a null text counts as an empty one and becomes the end mark
alone. Rows that repeat an id are documents of their own. Very long texts are
encoded whole. An empty table gives an empty result. Other columns of the pieces
are kept, unless they bear the name of a result column.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowdeck.llm.workers import kept
from flowdeck.sinks.tables import stage
from flowdeck.sources.tables import read_table

END = 2
STEPS = 400
ROWS = 2048  # pieces per output batch
# How the vocabulary's own library parts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary in rank format, with its end-of-text string."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    found = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=found, special_tokens={"<|endoftext|>": len(found)})


def cut_documents(docs: DataFrame, ranks_path: str, most: int = 1024, end: int = END) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of every document in pieces of at most ``most``.

    ``ids`` holds them as little-endian 32-bit numbers. All pieces but a
    document's first are full.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    key = uuid.uuid4().hex

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(key, lambda: byte_encoder(shared.value))
        rows: list[tuple] = []

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end).astype("<u4")
                stops = range((len(ids) - 1) % most + 1, len(ids) + 1, most)
                for piece, stop in enumerate(stops):
                    start = max(stop - most, 0)
                    rows.append((doc_id.as_py(), piece, start, stop - start, ids[start:stop].tobytes()))
                    if len(rows) >= ROWS:
                        yield packed()
        yield packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """All sets of two or three lengths that add up to the longest one; 0 stands for no third length.

    ``counts`` holds the number of pieces per length, from 0 on. Lengths without pieces are not used.
    """
    most = len(counts) - 1
    one, two = np.triu_indices(most)
    three = most - one - two
    fits = (one <= two) & (two <= three) & (two > 0) & (three > 0)
    fits &= ((one == 0) | (counts[one] > 0)) & (counts[two] > 0)
    found = np.column_stack([one[fits], two[fits], three[fits]])
    return found[counts[found[:, 2]] > 0]


def fit_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each pattern: non-negative numbers whose lengths come nearest to ``counts``.

    Minimises the squared error by accelerated projected gradients. The
    patterns act as a sparse matrix that is never built.
    """
    wanted = counts.astype(np.float64)
    wanted[0] = 0

    def lengths_used(times: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(patterns[:, k], times, len(counts)) for k in range(3))
        used[0] = 0
        return used

    def per_pattern(lengths: np.ndarray) -> np.ndarray:
        return lengths[patterns].sum(axis=1)

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = per_pattern(lengths_used(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    step = 0.9 / norm
    times = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        moved = np.maximum(ahead - step * per_pattern(lengths_used(ahead) - wanted), 0)
        faster = (1 + (1 + 4 * pace ** 2) ** 0.5) / 2
        ahead = moved + (pace - 1) / faster * (moved - times)
        times, pace = moved, faster
    return times


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; they use up ``counts`` exactly."""
    left = counts.astype(np.int64)
    left[0] = 0
    most = len(left) - 1
    plan = [((most,), int(left[most]))]
    left[most] = 0

    def use(lengths: tuple[int, ...], times: int) -> None:
        each, needed = np.unique(lengths, return_counts=True)
        times = min(times, int((left[each] // needed).min()))
        if times > 0:
            left[each] -= times * needed
            plan.append((lengths, times))

    patterns = full_patterns(left)
    if len(patterns):
        # Rounding the running total keeps the sum right even if every single count is below one.
        whole = np.diff(np.floor(np.cumsum(fit_counts(patterns, left)) + 0.5), prepend=0).astype(np.int64)
        for at in np.argsort(-whole, kind="stable")[:np.count_nonzero(whole)]:
            use(tuple(int(n) for n in patterns[at][::-1] if n), int(whole[at]))
    while left.any():
        free, chosen = left.copy(), []
        room = most
        while room and (fitting := np.flatnonzero(free[:room + 1])).size:
            length = int(fitting[-1])
            times = min(int(free[length]), room // length)
            chosen += [length] * times
            free[length] -= times
            room -= times * length
        use(tuple(chosen), int(left.max()))
    return [(lengths, times) for lengths, times in plan if times]


def place_pieces(pieces: DataFrame, most: int = 1024) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``most``) with ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps.
    """
    # The caller's columns travel as one, so their names can't meet those used here.
    own = pieces.drop("sequence_id", "offset")
    pieces = own.select(F.struct(own.columns).alias("row"), F.col("length").cast("int").alias("length"))
    own_fields = pieces.schema.fields[0]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(most + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            runs = np.bincount(lengths, minlength=most + 1)
            numbers = np.empty(len(lengths), dtype=np.int64)
            numbers[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(seen, runs)
            seen += runs
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)),
                                              pa.array(numbers)], ["row", "length", "task", "number"])

    numbered = stage(pieces.mapInArrow(number, T.StructType([
        own_fields, T.StructField("length", T.IntegerType()), T.StructField("task", T.IntegerType()),
        T.StructField("number", T.LongType())])), "numbered_pieces")
    # One row per task and length at most.
    by_task = stage(numbered.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece_lengths")
    counts = np.zeros(most + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect():
        counts[row.length] = row.n
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    runs, sequence, used = [], 0, np.zeros(most + 1, dtype=np.int64)
    for lengths, times in packing_plan(counts):
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    starts = table[:, 0] << 44 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", "number"))
            run = table[np.searchsorted(starts, lengths << 44 | numbers, side="right") - 1]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(run[:, 2] + numbers - run[:, 1]),
                                              pa.array(run[:, 3])], ["row", "sequence_id", "offset"])

    known = numbered.join(before, ["task", "length"]).select("row", "length", (F.col("number") + F.col("before")).alias("number"))
    places = known.mapInArrow(place, T.StructType([
        own_fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    return places.select("row.*", "sequence_id", "offset")


def filled_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of every sequence, from placed pieces that kept their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def document_packing_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Where every piece of ``documents`` stands in sequences of 1024 tokens, with a checksum of its ids."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = cut_documents(read_table(spark, folder, "documents"), path)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
